"""Near-duplicates by SimHash: fingerprints, pigeonhole blocks, and components of close fingerprints.

A fingerprint has a bit set where more than half of a text's shingle hashes have it. Two
fingerprints that differ in at most ``distance`` bits agree in at least two of ``distance + 2``
blocks, so they meet under one pair of blocks. Equal fingerprints are one row there, and a bucket
returns a spanning forest of its links, never all pairs, so large groups of copies stay small.

A null, empty or blank text has fingerprint zero and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.components import connected_components, saved
from topicforge.llm.texts import LOWER, beside_id, chunks, id_and_text
from topicforge.session import ship_library

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text over its shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    flat = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]].tolist()
    ends = (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(flat[a:b], SEED) for a, b in zip(starts, ends, strict=False)], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its 64-bit fingerprint as a signed ``bits``."""
    ship_library()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in chunks(batches):
            raw = data.tobytes()
            found = np.array([fingerprint(raw[a:b], shingle) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.uint64)
            yield pa.record_batch([ids, pa.array(found.view(np.int64))], ["doc_id", "bits"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(hashed, beside_id(rows, "bits bigint"))


def forest(bits: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever close values of one bucket connect: from each value to those it reaches first."""
    left = bits[1:]
    stack = [bits[:1]]
    while len(left):
        if not stack:
            stack, left = [left[:1]], left[1:]
            continue
        from_ = stack.pop()
        near = np.bitwise_count(left ^ from_[0]) <= distance
        reached, left = left[near], left[~near]
        if len(reached):
            yield np.repeat(from_[:1], len(reached)), reached
            stack += [reached[i : i + 1] for i in range(len(reached))]


def bucket_links(keys: np.ndarray, bits: np.ndarray, distance: int, small: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets of equal key: pairwise in small buckets, a spanning forest in larger ones."""
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    sizes = np.diff(np.r_[heads, len(keys)])
    found = [(bits[:0], bits[:0])]
    for head, size in zip(heads[sizes > small], sizes[sizes > small], strict=True):
        found += forest(bits[head : head + size], distance)
    keep = np.repeat((sizes > 1) & (sizes <= small), sizes)
    keys, bits = keys[keep], bits[keep]
    for step in range(1, small):
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(bits[step:] ^ bits[:-step]) <= distance)
        found.append((bits[:-step][near], bits[step:][near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def close_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct ``bits`` differing in at most ``distance`` bits."""
    ship_library()
    cuts = [round(64 * i / (distance + 2)) for i in range(distance + 3)]
    blocks = [F.expr(f"shiftrightunsigned(bits, {a}) & {(1 << b - a) - 1}L") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    pairs = [F.xxhash64(F.lit(n), blocks[i], blocks[j]) for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in batches if b.num_rows]:
            table = pa.Table.from_batches(parts)
            a, b = bucket_links(table["key"].to_numpy(), table["bits"].to_numpy().view(np.uint64), distance)
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return distinct.select(F.explode(F.array(*pairs)).alias("key"), "bits").repartition("key").mapInArrow(linked, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over close fingerprints."""
    rows = saved(fingerprints(docs, shingle, id_col, text_col))
    first = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    found = connected_components(close_links(first.select("bits"), distance))
    first = first.join(found.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = first.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = first.join(least, "root").select("bits", "component_id")
    return rows.join(ids, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with only one row of each group of near-duplicates: the one of the smallest id, or any if none has an id.

    A row is known by its id and a hash of its text; of rows equal in both, one stays.
    """
    row = F.struct(docs["doc_id"].isNull().alias("none"), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("content"))
    keyed = docs.withColumn("_row", row)
    found = near_duplicates(keyed, shingle, distance, id_col="_row").groupBy(F.col("doc_id").alias("_row"), "component_id").count()
    found = saved(found.where("_row <> component_id or count > 1"))
    repeated = found.where("_row = component_id").select("_row")
    once = keyed.join(found.select("_row"), "_row", "left_anti")
    return once.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).drop("_row")
