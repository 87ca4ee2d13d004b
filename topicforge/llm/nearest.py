"""Nearest neighbours by multi-index hashing of learned binary codes, reranked by the vectors.

A rotation learned on a sample turns each vector into bits; several rotations give longer codes.
A code is cut into substrings, each with an index from its value to the rows that have it. Codes
within a radius of a query agree with it up to a share of that radius in some substring, so probing
the near values of every substring retrieves them all. The rows within the radius are then ranked
by their inner product with the query.

The index is made per shard of rows, over every row; the queries pass all shards in blocks. The
radius comes from the sample: it is the one that holds the asked share of true neighbours there.
Where a shard has fewer rows within it than neighbours asked for, all its rows are ranked.

Null vectors, those with null or non-finite components, of zero length or of another dimension than
most take no part. Equal vectors tie and go by id. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.session import ship_library

ROTATIONS = 4
#: Most rows the rotations and the radius are learned from.
SAMPLE_ROWS = 5_000
SHARD_ROWS = 20_000
BLOCK_QUERIES = 2_000


def learned_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings the vectors close to the corners of a cube (iterative quantisation)."""
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(vectors.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ turn))
        turn = left @ right
    return turn


def codes_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Codes as rows of bytes; each byte is a substring."""
    return np.packbits(vectors @ rotations > 0, axis=1)


def learn(vectors: np.ndarray, neighbours: int, recall: float, seed: int = 3) -> tuple[np.ndarray, int]:
    """Rotations, and the radius that holds ``recall`` of the nearest neighbours within the sample."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rotations = np.hstack([learned_rotation(unit, seed + i) for i in range(ROTATIONS)])
    codes, asked = codes_of(vectors, rotations), np.arange(min(500, len(vectors)))
    score = vectors[asked] @ vectors.T
    score[asked, asked] = -np.inf
    nearest = np.argsort(-score, axis=1)[:, : min(neighbours, len(vectors) - 1)]
    apart = np.bitwise_count(codes[asked, None] ^ codes[nearest]).sum(2)
    return rotations, int(np.quantile(apart, recall)) if apart.size else 8 * codes.shape[1]


class SubstringIndexes:
    """For each substring of the codes, the rows by its value, as bit sets."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows = np.zeros((codes.shape[1], 256, -(-len(codes) // 8)), np.uint8)
        for i in range(codes.shape[1]):
            for value in np.unique(codes[:, i]).tolist():
                self.rows[i, value] = np.packbits(codes[:, i] == value)
        values = np.arange(256, dtype=np.uint8)
        self.apart = np.bitwise_count(values[:, None] ^ values)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits."""
        probe = self.apart[code] <= radius // len(code)
        found = np.bitwise_or.reduce(self.rows[probe], axis=0)
        rows = np.flatnonzero(np.unpackbits(found, count=len(self.codes)))
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, neighbours: int = 20, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 3
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest rows to each row for which ``queries`` holds."""
    ship_library()
    spark, schema = vectors.sparkSession, "query_id bigint, vec_id bigint, score double"
    rows = vectors.select(vectors[id_col].cast("bigint").alias("id"), vectors[vector_col].cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == size["size"])
    sample = rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    rotations, radius = learn(np.array(sample.vector.tolist()), neighbours, recall, seed)
    model = spark.sparkContext.broadcast((rotations, radius))
    shards, blocks = (max(1, -(-n // most)) for n, most in ((size["count"], SHARD_ROWS), (rows.where("asked").count(), BLOCK_QUERIES)))

    def search(index: pa.Table, block: pa.Table) -> pa.Table:
        rotations, radius = model.value
        out = []
        if index.num_rows and block.num_rows:
            index, block = index.sort_by("id"), block.combine_chunks()
            of = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            ids, known, asked = index["id"].to_numpy(), of(index), of(block)
            indexes, codes = SubstringIndexes(codes_of(known, rotations)), codes_of(asked, rotations)
            for query, vector, code in zip(block["id"].to_pylist(), asked, codes, strict=True):
                found = indexes.within(code, radius)
                if len(found) <= neighbours:
                    found = np.arange(len(ids))
                found = found[ids[found] != query]
                score = (known[found] * vector).sum(1)
                best = np.lexsort((ids[found], -score))[:neighbours]
                out.append((np.full(len(best), query), ids[found[best]], score[best]))
        parts = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([pa.array(p) for p in parts], ["query_id", "vec_id", "score"])

    # A pair of shard and block is a task of its own; neither side grows with the table.
    deal = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = rows.select("id", "vector", deal(shards, 1).alias("shard"), every(blocks).alias("block"))
    asked = rows.where("asked").select("id", "vector", deal(blocks, 2).alias("block"), every(shards).alias("shard"))
    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
