"""Prepare a corpus for training: drop toxic, copied and leaked documents, hide secrets, mix sources.

Each stage takes the session, the documents left so far and the folder of tables, and returns
documents with the same columns; the last adds the column ``mix`` (place in the mix, tokens, epoch).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.llm import decontaminate, queries, secret_scan, simhash_dedup, toxicity
from topicforge.session import work_root
from topicforge.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the model of toxic words rejects."""
    chain = toxicity.fit_labelled(docs, read_table(spark, sf_dir, "labels").where(~queries.held_out()))
    return toxicity.without_toxic(docs, chain, queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each group of near-duplicates."""
    return simhash_dedup.one_of_each_group(docs).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen, some repeatedly, so that their tokens follow the target weights."""
    return queries.mixed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("secrets", hide_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is a table of its own in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{work_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
