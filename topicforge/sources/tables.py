"""Batch readers for the tables of an ingestion workload stored as Parquet.

Every reader takes the folder holding the tables; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicforge.session import configure

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "timestamp_type", "key", "value"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer splits than cores.

    Parsing and checking payloads is CPU-bound per row. A large export scans as thousands of
    splits and is left alone; a small or coarsely written file (one row group) would otherwise
    run in a single task. The round-robin exchange is deterministic on retry (rows are sorted
    before being dealt out).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record fetched from a topic: the topic envelope plus key and value bytes."""
    return read_table(spark, root, "messages")


def index_mappings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_mappings")


def field_contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_contracts")


def stored_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_docs")


def bulk_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bulk_responses")


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits")


def search_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_log")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that Spark reads it from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_new(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Append those of ``rows`` whose ``key`` the table at ``path`` lacks; returns the table.

    Repeating a run therefore adds nothing. The table is created where it is absent.
    """
    spark = rows.sparkSession
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*key), key, "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)
