"""Find license notices in documents: MinHash bands over overlapping windows, then exact containment.

Texts and templates are compared by runs of five words, without case and punctuation. Templates of
similar size share windows that overlap so far that each notice lies whole in one. A band is one
minimum; there are enough bands that a notice with the least containment meets its template in one
of them with the asked probability. The template's runs found in the window decide.

Notices under five words are compared as a whole. An SPDX tag names its license itself, so any
expression after it is reported as it is written. A null or empty text holds no notice.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicforge.llm.decontaminate import rolling
from topicforge.llm.license_texts import known_notices
from topicforge.llm.texts import LETTERS, LOWER, Hashes, chunks, id_and_text, mix, word_spans
from topicforge.session import ship_library

SHINGLE = 5
CONTAINMENT = 0.8
CERTAINTY = 0.9999
NOTICES = known_notices()
TAG = b"SPDX-License-Identifier:"
_ID = rb"\(*[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?\)*"
TAGGED = re.compile(TAG + rb"[ \t]*(" + _ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _ID + rb")*)")
_LOWER = np.frombuffer(LOWER, np.uint8)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, the words' bytes, and each text's first word."""
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, LETTERS)
    return Hashes(data).of(starts, ends), starts, ends, first


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of the run of words at each word, also where it leaves the text."""
    return mix(rolling(words, size))


class Templates:
    """Templates of one size class: their runs of words, and the minima that retrieve them."""

    def __init__(self, notices: dict[tuple[str, int], np.ndarray], containment: float, certainty: float) -> None:
        self.runs = runs = {name: np.unique(r) for name, r in notices.items()}
        self.lengths = {name: len(r) for name, r in notices.items()}
        largest, least = max(map(len, notices.values())), min(map(len, runs.values()))
        self.step = max(1, largest // 2)
        self.blocks = -(-(largest + self.step - 1) // self.step)
        alike = containment * least / (self.blocks * self.step + (1 - containment) * least)
        bands = 1 if largest == 1 else math.ceil(math.log(1 - certainty) / math.log(1 - alike))
        with np.errstate(over="ignore"):
            self.bands = mix(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
        self.minima = {name: [(r * band).min() for band in self.bands] for name, r in runs.items()}

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
        """By template, the first words of windows that share a band with it."""
        heads = np.arange(0, len(hashes), self.step)
        found = {name: np.zeros(len(heads), bool) for name in self.runs}
        for n, band in enumerate(self.bands):
            least = np.minimum.reduceat(hashes * band, heads)
            window = least.copy()
            for i in range(1, self.blocks):
                np.minimum(window[:-i], least[i:], out=window[:-i])
            for name, minima in self.minima.items():
                found[name] |= window == minima[n]
        for name, hit in found.items():
            yield name, heads[hit]


def prepared(notices: Mapping[str, str | Sequence[str]], containment: float, certainty: float) -> tuple[list[Templates], dict[int, dict[int, str]]]:
    """Templates in classes whose sizes differ by less than a factor of two; and by number of words, the shorter notices by hash."""
    classes: dict[int, dict[tuple[str, int], np.ndarray]] = {}
    short: dict[int, dict[int, str]] = {}
    for name, texts in notices.items():
        for n, text in enumerate([texts] if isinstance(texts, str) else texts):
            raw = text.encode()
            words = word_hashes(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0]
            if not len(words):
                raise ValueError(f"{name}: a notice needs words")
            if len(words) < SHINGLE:
                short.setdefault(len(words), {})[int(shingles(words, len(words))[0])] = name
            else:
                runs = shingles(words)
                classes.setdefault(len(runs).bit_length(), {})[name, n] = runs
    return [Templates(runs, containment, certainty) for runs in classes.values()], short


def short_notices(words: np.ndarray, first: np.ndarray, short: dict[int, dict[int, str]]) -> Iterator[tuple[int, int, int, str]]:
    """Text, first and last word and name of each notice too short for runs."""
    for size, names in short.items():
        hashes = shingles(words, size)
        hits = np.flatnonzero(np.isin(hashes, np.array(list(names), np.uint64)))
        text = np.searchsorted(first, hits, side="right") - 1
        inside = hits + size <= first[text + 1]
        for hit, one in zip(hits[inside].tolist(), text[inside].tolist(), strict=True):
            yield one, hit, hit + size - 1, names[int(hashes[hit])]


def tags(raw: bytes, offsets: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, str]]:
    """Text, first and last word and license expression of each SPDX tag."""
    at = raw.find(TAG)
    while at >= 0:
        text = int(np.searchsorted(offsets, at, side="right")) - 1
        if match := TAGGED.match(raw, at, int(offsets[text + 1])):
            name = match[1].decode()
            extra = max(0, name.count(")") - name.count("("))
            last = int(np.searchsorted(starts, match.end())) - 1
            yield text, int(np.searchsorted(starts, at, side="right")) - 1, last, name[: len(name) - extra]
        at = raw.find(TAG, at + len(TAG))


def stretches(at: list[int], runs: list[int], length: int, least: float) -> Iterator[tuple[int, int, int]]:
    """Different runs, first and last place of each stretch of ``length`` words' places with at least ``least`` different runs."""
    inside: Counter[int] = Counter()
    end = 0
    for n, start in enumerate(at):
        while end < len(at) and at[end] < start + length:
            inside[runs[end]] += 1
            end += 1
        if len(inside) >= least:
            yield len(inside), start, at[end - 1]
        inside[runs[n]] -= 1
        if not inside[runs[n]]:
            del inside[runs[n]]


def notices_in(
    hashes: np.ndarray, first: np.ndarray, templates: list[Templates], containment: float, whole: Iterator[tuple[int, int, int, str]] = iter(())
) -> list[tuple[int, int, int, str, float]]:
    """Text, first and last word, name and containment of each notice, with those found ``whole``; of overlapping ones the most contained."""
    found = [(text, -1.0, 0, start, end, name) for text, start, end, name in whole]
    for group in templates if len(hashes) else ():
        span = group.blocks * group.step
        for name, heads in group.candidates(hashes):
            runs = group.runs[name]
            near = np.unique((heads[:, None] + np.arange(span)).ravel()) if len(heads) else heads
            near = near[near < len(hashes)]
            near = near[np.isin(hashes[near], runs)]
            text = np.searchsorted(first, near, side="right") - 1
            inside = near + SHINGLE <= first[text + 1]
            near, text = near[inside], text[inside]
            for one in np.unique(text).tolist():
                at = near[text == one]
                for count, start, end in stretches(at.tolist(), hashes[at].tolist(), group.lengths[name], containment * len(runs)):
                    found.append((one, -count / len(runs), -len(runs), start, end + SHINGLE - 1, name[0]))
    kept: list[tuple[int, int, int, str, float]] = []
    last: dict[int, list[tuple[int, int]]] = {}
    for text, share, _, start, end, name in sorted(found):
        if all(end < a or start > b for a, b in last.get(text, ())):
            last.setdefault(text, []).append((start, end))
            kept.append((text, start, end, name, -share))
    return sorted(kept)


def find_licenses(
    docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, containment: float = CONTAINMENT, certainty: float = CERTAINTY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each notice in a document: ``doc_id``, ``license``, ``containment``, ``start`` and ``end`` in code points."""
    ship_library()
    prepared(notices, containment, certainty)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, short = prepared(notices, containment, certainty)
        for ids, data, offsets in chunks(batches):
            words, starts, ends, first = word_hashes(data, offsets)
            whole = chain(short_notices(words, first, short), tags(data.tobytes(), offsets, starts))
            if found := notices_in(shingles(words), first, templates, containment, whole):
                text, head, last, name, share = zip(*found, strict=True)
                places = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                base = places[offsets[list(text)]]
                columns = [ids.take(pa.array(text)), pa.array(name), pa.array(share), pa.array(places[starts[list(head)]] - base), pa.array(places[ends[list(last)]] - base)]
                yield pa.record_batch(columns, ["doc_id", "license", "containment", "start", "end"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(scanned, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, license string, containment double, start bigint, end bigint")
