"""Find test passages in documents by greedy string tiling, so that reordered ones count too.

Runs of five words that a document shares with a test item are seeds, found with rolling
(Karp-Rabin) hashes and compared word by word. Of the matches they form, the longest is marked,
again and again, never overlapping another in the document or the item. An item whose words are
covered to at least the threshold has leaked. Case and punctuation do not count.

Null texts and items of fewer than five words share nothing. Test items are read in blocks of
bounded size, each compared with all documents.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.texts import LETTERS, LOWER, Hashes, chunks, id_and_text, word_spans
from topicforge.session import ship_library

SHORTEST = 5
COVERAGE = 0.5
#: Characters of test items compared at once.
BLOCK_CHARS = 8_000_000
_LOWER = np.frombuffer(LOWER, np.uint8)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_COLUMNS = "item_words bigint, covered_words bigint, coverage double"


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; empty if there are fewer."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * _BASE + hashes[i : i + count]
    return out


def tiles(seeds: list[tuple[int, int]], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Greedy tiling of the matches that ``seeds`` (places of a shared run in document and item) form: place, place, length."""
    waiting, marked, in_doc, in_item = [], [], set(), set()
    for i, j in sorted(seeds, key=lambda s: (s[0] - s[1], s[0])):
        if waiting and i - j == waiting[-1][1] - waiting[-1][2] and i == waiting[-1][1] - waiting[-1][0] - shortest + 1:
            waiting[-1] = (waiting[-1][0] - 1, *waiting[-1][1:])
        else:
            waiting.append((-shortest, i, j))
    heapq.heapify(waiting)
    while waiting:
        length, i, j = heapq.heappop(waiting)
        free = [t for t in range(-length) if i + t not in in_doc and j + t not in in_item]
        if len(free) == -length:
            marked.append((i, j, -length))
            in_doc.update(range(i, i - length))
            in_item.update(range(j, j - length))
            continue
        at = 0
        while at < len(free):
            end = at + 1
            while end < len(free) and free[end] == free[end - 1] + 1:
                end += 1
            if end - at >= shortest:
                heapq.heappush(waiting, (at - end, i + free[at], j + free[at]))
            at = end
    return marked


class Items:
    """Test items as lower-cased words, with the places of each run of words by its hash."""

    def __init__(self, ids: pa.Array, texts: pa.Array, shortest: int) -> None:
        self.ids, self.words, self.places, self.shortest = ids, [], defaultdict(list), shortest
        for _, data, offsets in chunks(iter([pa.record_batch([ids, texts], ["id", "text"])])):
            raw = _LOWER[data]
            starts, ends, first = word_spans(raw, offsets, LETTERS)
            hashes, flat = Hashes(raw).of(starts, ends), raw.tobytes()
            for a, b in zip(first[:-1], first[1:], strict=True):
                for j, h in enumerate(rolling(hashes[a:b], shortest).tolist()):
                    self.places[h].append((len(self.words), j))
                self.words.append([flat[s:e] for s, e in zip(starts[a:b], ends[a:b], strict=True)])
        self.known = np.zeros(1 << 20, bool)
        self.known[np.array([h >> 44 for h in self.places], np.int64)] = True

    def leaks(self, words: list[bytes], hashes: list[int], at: list[int]) -> dict[int, int]:
        """Covered words by item, for a document's words and the hashes of its runs at places ``at``."""
        seeds = defaultdict(list)
        for h, i in zip(hashes, at, strict=True):
            for item, j in self.places.get(h, ()):
                if words[i : i + self.shortest] == self.words[item][j : j + self.shortest]:
                    seeds[item].append((i, j))
        return {item: sum(n for _, _, n in tiles(found, self.shortest)) for item, found in seeds.items()}


def _item_blocks(items: DataFrame) -> Iterator[pa.Table]:
    rows, size = [], 0
    for row in items.toLocalIterator():
        rows.append(row)
        size += len(row.text or "")
        if size > BLOCK_CHARS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = COVERAGE, shortest: int = SHORTEST, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and the covered share of the item, for each item that a document covers to ``threshold``."""
    ship_library()
    rows, items = id_and_text(docs, id_col, text_col), id_and_text(items, "item_id", "text").withColumnRenamed("doc_id", "item_id")
    kind = items.schema["item_id"].dataType
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id {kind.simpleString()}, {_COLUMNS}"

    def against(block: list) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast([(r.item_id, r.text) for r in block])

        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_type

            tests = Items(pa.array([i for i, _ in sent.value], to_arrow_type(kind)), pa.array([t for _, t in sent.value], pa.string()), shortest)
            for ids, data, offsets in chunks(batches):
                data = _LOWER[data]
                starts, ends, first = word_spans(data, offsets, LETTERS)
                hashes = rolling(Hashes(data).of(starts, ends), shortest)
                hits = np.flatnonzero(tests.known[(hashes >> np.uint64(44)).astype(np.int64)])
                doc = np.searchsorted(first, hits, side="right") - 1
                inside = hits + shortest <= first[doc + 1]
                hits, doc = hits[inside], doc[inside]
                hit = np.fromiter((h in tests.places for h in hashes[hits].tolist()), bool, len(hits))
                hits, doc, found = hits[hit], doc[hit], []
                for row in np.unique(doc).tolist():
                    at, (a, b) = hits[doc == row], first[[row, row + 1]]
                    flat, base = data[offsets[row] : offsets[row + 1]].tobytes(), offsets[row]
                    words = [flat[s:e] for s, e in zip((starts[a:b] - base).tolist(), (ends[a:b] - base).tolist(), strict=True)]
                    for item, covered in tests.leaks(words, hashes[at].tolist(), (at - a).tolist()).items():
                        if covered >= threshold * len(tests.words[item]):
                            found.append((row, item, len(tests.words[item]), covered, covered / len(tests.words[item])))
                if found:
                    doc, item, size, covered, share = zip(*found, strict=True)
                    yield pa.record_batch(
                        [ids.take(pa.array(doc)), tests.ids.take(pa.array(item)), pa.array(size), pa.array(covered), pa.array(share)],
                        ["doc_id", "item_id", "item_words", "covered_words", "coverage"],
                    )

        return rows.mapInArrow(compared, schema)

    found = [against(block) for block in _item_blocks(items)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose own text holds no test item, whatever their ids: rows are matched by a hash of the text."""
    keyed = docs.withColumn("_content", F.xxhash64(docs[text_col]))
    leaks = find_leaks(keyed, items, id_col="_content", text_col=text_col).select(F.col("doc_id").alias("_content")).distinct()
    return keyed.join(leaks, "_content", "left_anti").drop("_content")
