"""Importance resampling: draw the documents that look most like a target collection.

Every run of one to ``longest`` words is a feature, and the CRC-32 of its text names its bucket. A
bucket that is commoner in the target than in the corpus has a positive gain, and a document's
weight is the sum of the gains of its features. Documents are drawn by weight plus Gumbel noise,
which equals drawing without replacement in proportion to the exponential of the weight.

Each task keeps a dictionary of the distinct words it has met, bounded by blanks, in an Aho-Corasick
automaton whose matches carry the word's CRC-32 and length. The code of a longer feature is composed
from those of its words, so no feature's text is ever built or hashed again. Words not yet in the
automaton are hashed directly and join it later; that also covers all words beyond its largest size.

A null text has no words. An id that is null counts as an empty one; rows that repeat an id share
their noise, and ties between them are broken in an order of their own.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.llm.components import saved
from topicforge.llm.texts import LETTERS, LOWER, beside_id, chunks, id_and_text
from topicforge.session import ship_library

BUCKETS = 10_000
#: Most words an automaton holds; others are hashed wherever they occur.
DICTIONARY_WORDS = 1 << 18

_BLANK = 0x20
_NORMAL = np.where(LETTERS, np.frombuffer(LOWER, np.uint8), _BLANK).astype(np.uint8)


def _zero_byte_tables() -> np.ndarray:
    """For each power of two: what that many zero bytes after a text do to its CRC-32, by byte of the code."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    one = np.stack([(v := np.arange(256, dtype=np.uint32) << np.uint32(8 * i)) >> np.uint32(8) ^ table[v & 0xFF] for i in range(4)])
    tables = [one]
    for _ in range(31):
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    return tables[0][codes & 0xFF] ^ tables[1][codes >> 8 & 0xFF] ^ tables[2][codes >> 16 & 0xFF] ^ tables[3][codes >> 24]


_ZERO_BYTES = _zero_byte_tables()
_BLANK_CODE = np.uint32(zlib.crc32(b" "))


def joined_codes(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts put together, from those of both and the length of the right ones."""
    left, power = left.copy(), 0
    while (rest := length >> power).any():
        odd = (rest & 1).astype(bool)
        left[odd] = _through(left[odd], _ZERO_BYTES[power])
        power += 1
    return left ^ right


class WordCodes:
    """CRC-32 and length of every word of successive texts, found by an automaton of the words met before."""

    def __init__(self, most: int = DICTIONARY_WORDS) -> None:
        self.most, self.waiting = most, {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.codes, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _learn(self) -> None:
        """Move the waiting words into the automaton once they are many beside those it holds."""
        if self.waiting and 4 * len(self.waiting) >= len(self.codes) and len(self.codes) + len(self.waiting) <= self.most:
            for n, word in enumerate(self.waiting, len(self.codes)):
                self.automaton.add_word(f" {word.decode('latin-1')} ", n)
            self.automaton.make_automaton()
            self.codes = np.r_[self.codes, np.fromiter(self.waiting.values(), np.uint32)]
            self.lengths = np.r_[self.lengths, np.fromiter(map(len, self.waiting), np.int64)]
            self.waiting = {}

    def of(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC-32 and length of the words of normal text, which begins and ends with a blank."""
        edge = text == _BLANK
        starts = np.flatnonzero(edge[:-1] & ~edge[1:]) + 1
        ends = np.flatnonzero(~edge[:-1] & edge[1:]) + 1
        lengths, codes, known = ends - starts, np.zeros(len(starts), np.uint32), np.zeros(len(starts), bool)
        raw = text.tobytes()
        if len(self.codes):
            # As Latin-1 text, each byte is one character, so places stay the same.
            hits = np.fromiter(chain.from_iterable(self.automaton.iter(raw.decode("latin-1"))), np.int64)
            word = np.searchsorted(ends, hits[::2])
            codes[word], lengths[word], known[word] = self.codes[hits[1::2]], self.lengths[hits[1::2]], True
        for i in np.flatnonzero(~known).tolist():
            word = raw[starts[i] : ends[i]]
            code = self.waiting.get(word)
            if code is None:
                code = zlib.crc32(word)
                if len(self.waiting) < self.most:
                    self.waiting[word] = code
            codes[i] = code
        self._learn()
        return starts, codes, lengths


def features(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of documents: ids, words per document, and document and bucket of every feature."""
    words = WordCodes()
    for ids, data, offsets in chunks(batches):
        owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
        text = np.full(len(data) + len(ids) + 1, _BLANK, np.uint8)
        text[np.arange(1, len(data) + 1) + owner] = _NORMAL[data]
        starts, single, lengths = words.of(text)
        owner = np.searchsorted(offsets[1:] + np.arange(1, len(ids) + 1), starts, side="right")
        codes, found = single, [(owner, single % buckets)]
        for n in range(1, longest):
            spaced = joined_codes(np.full(max(len(single) - n, 0), _BLANK_CODE), single[n:], lengths[n:])
            codes = joined_codes(codes[: len(spaced)], spaced, lengths[n:] + 1)
            inside = owner[: len(spaced)] == owner[n:]
            found.append((owner[n:][inside], codes[inside] % buckets))
        yield ids, np.bincount(owner, minlength=len(ids)), *(np.concatenate(part) for part in zip(*found, strict=True))


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all ``docs`` fall in each bucket; each task sums up its own first."""
    ship_library()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for *_, bucket in features(batches, longest, buckets):
            total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select(F.lit(None).cast("string").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    sums = rows.mapInArrow(counted, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, each count raised by one."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    ratios = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("bigint")


def places(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``place`` in ``order``, from 1: sorted in ranges, each counted on from those before."""
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    own = F.monotonically_increasing_id()
    sorted_ = saved(sorted_.select("*", F.shiftright(own, 33).alias("_range"), own.bitwiseAND((1 << 33) - 1).alias("_own")))
    before, bases = 0, []
    for r in sorted_.groupBy("_range").count().orderBy("_range").collect():
        bases.append((r["_range"], before))
        before += r["count"]
    bases = rows.sparkSession.createDataFrame(bases, "_range bigint, _before bigint")
    return sorted_.join(F.broadcast(bases), "_range").withColumn("place", F.col("_before") + F.col("_own") + 1).drop("_range", "_own", "_before")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` among the drawn.

    Drawn are ``percent`` of the documents of at least ``least_words`` words, rounded down: those of the
    highest scores, ties to the smaller id. The others have no rank. ``target`` holds texts in ``text_col``.
    """
    gain = gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, text_col))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, owner, bucket in features(batches, longest, buckets):
            order = np.argsort(owner, kind="stable")
            sums = np.r_[0, np.cumsum(gain[bucket[order]])]
            ends = np.cumsum(n := np.bincount(owner, minlength=len(ids)))
            weight = sums[ends] - sums[ends - n]
            yield pa.record_batch([ids, pa.array(words >= least_words), pa.array(n), pa.array(weight)], names)

    rows = id_and_text(docs, id_col, text_col)
    schema = beside_id(rows, "enough boolean, n_features bigint, weight bigint")
    names = schema.names
    scored = rows.mapInArrow(weighed, schema).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = saved(scored.withColumn("_row", F.monotonically_increasing_id()))
    drawn = scored.where("enough").count() * percent // 100
    placed = places(scored, F.desc("enough"), F.desc("score"), F.asc("doc_id"), F.asc("_row"))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
