"""Streaming readers for message topics.

A live topic is read with Spark's Kafka source; offline, a folder of Parquet files with the
same envelope (``topic, partition, offset, timestamp, timestamp_type, key, value``) is read
as a file stream. Both give the same columns, so every transformation downstream is shared.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.session import configure

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary"
)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Read ``topic`` from the earliest offset (needs the Kafka connector on the classpath)."""
    configure(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset", "timestamp", raw["timestampType"].alias("timestamp_type"), "key", "value"
    )


def file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet message exports, or one export file, as a stream.

    New files appearing in the folder are picked up by later micro-batches. A single file is
    read through its folder with a file-name filter.
    """
    configure(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


EARLIEST = -2


def starting_offsets(commits: DataFrame, topic: str, partitions: Iterable[int]) -> str:
    """Kafka ``startingOffsets`` JSON resuming ``topic`` after a stopped job's last commits.

    Kafka's source wants every one of the topic's ``partitions`` named: one with a commit resumes at the
    largest committed next offset, any other starts at its earliest. Partitions known only from
    commits are named too. There is one maximum per topic partition, few enough for the driver.
    """
    rows = commits.where(F.col("topic") == topic).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
    starts = {**dict.fromkeys(partitions, EARLIEST), **{r.partition: int(r.next_offset) for r in rows.collect()}}
    return json.dumps({topic: {str(p): starts[p] for p in sorted(starts)}})
