"""Fill-in-middle: cut texts in three and reorder the parts, so that a model learns to fill a gap.

A text is counted once, in fixed blocks of bytes. A Fenwick tree over the blocks holds how many
units (characters, words or lines) and how many code points start in each; descending it by binary
lifting finds the block of a cut, and only that block is searched for the place.

Where a text is cut, and its form, follow from a hash of the seed and its id, so a repeated run
gives the same result, and rows that repeat an id are cut at the same draw. A null text counts as
empty and an id that is null as an empty one. Empty texts, and texts that hold one of the marks,
stay plain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.llm.texts import BLANK_SEPARATED, beside_id, chunks, id_and_text
from topicforge.session import ship_library

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 1024
#: What a text is cut into: a word takes the blanks after it, and a line its line feed.
UNITS = ("characters", "words", "lines")


def unit_starts(data: np.ndarray, units: str) -> np.ndarray:
    """Where in the UTF-8 bytes of one text a unit starts."""
    if units == "characters":
        return (data & 0xC0) != 0x80
    starts = np.zeros(len(data), bool)
    if units == "words":
        inside = BLANK_SEPARATED[data]
        starts[1:] = inside[1:] & ~inside[:-1]
    else:
        starts[1:] = data[:-1] == 0x0A
    starts[:1] = True
    return starts


class BlockTree:
    """Fenwick tree over the blocks of one text: units and code points that start in each."""

    def __init__(self, data: np.ndarray, units: str = "characters", block: int = BLOCK_BYTES) -> None:
        self.block, self.size = block, len(data)
        self.points = (data & 0xC0) != 0x80
        self.starts = self.points if units == "characters" else unit_starts(data, units)
        edges = np.arange(0, len(data), block)
        sums = np.zeros((len(edges) + 1, 2), np.int64)
        if len(edges):
            sums[1:, 0] = np.add.reduceat(self.starts, edges, dtype=np.int64)
            sums[1:, 1] = np.add.reduceat(self.points, edges, dtype=np.int64)
        self.units, self.code_points = sums.sum(0).tolist()
        step = 1
        while 2 * step < len(sums):
            parents = sums[2 * step :: 2 * step]
            parents += sums[step :: 2 * step][: len(parents)]
            step *= 2
        self.sums, self.top = sums.tolist(), step

    def cut(self, units: int) -> tuple[int, int]:
        """Byte after the first ``units`` units, and the code points before it."""
        if units >= self.units:
            return self.size, self.code_points
        at, points, step = 0, 0, self.top
        while step:
            if at + step < len(self.sums) and self.sums[at + step][0] <= units:
                at += step
                units -= self.sums[at][0]
                points += self.sums[at][1]
            step >>= 1
        first = at * self.block
        place = int(np.flatnonzero(self.starts[first : first + self.block])[units])
        return first + place, points + int(np.count_nonzero(self.points[first : first + place]))


def rearranged(text: bytes, draws: list[int], units: str, plain_percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form, code points of prefix and middle, and the text in its new order."""
    tree = BlockTree(np.frombuffer(text, np.uint8), units)
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
        return tree.units, "plain", None, None, text
    (a, before), (b, until) = (tree.cut(n) for n in sorted(d % (tree.units + 1) for d in draws[:2]))
    prefix, middle, suffix = marks[0] + text[:a], marks[2], marks[1] + text[b:]
    suffix_first = draws[3] % 100 < suffix_first_percent
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    return tree.units, "spm" if suffix_first else "psm", before, until - before, b"".join((*parts, text[a:b]))


def fill_in_middle(
    docs: DataFrame,
    units: str = "characters",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document cut in three and reordered: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` counts the units of the text. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain`` (unchanged, without counts). Of the texts, ``plain_percent`` stay plain, and of
    the others ``suffix_first_percent`` start with the suffix.
    """
    if units not in UNITS:
        raise ValueError(f"units must be one of {', '.join(UNITS)}")
    ship_library()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in chunks(batches):
            raw, rows = data.tobytes(), []
            for key, a, b in zip(ids.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
                rows.append(rearranged(raw[a:b], np.frombuffer(digest[:16], ">u4").tolist(), units, plain_percent, suffix_first_percent))
            n, form, prefix, middle, output = zip(*rows, strict=True)
            columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
            yield pa.record_batch([ids, *columns, pa.array(output, pa.binary()).cast(pa.string())], names)

    rows = id_and_text(docs, id_col, text_col)
    schema = beside_id(rows, "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    names = schema.names
    return rows.mapInArrow(cut, schema)


def restored(output: Column, form: Column) -> Column:
    """The original text, put together from ``output`` of the given ``form``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
