"""Keyed upsert: which version of each document is current.

Upsert order follows the topic: within a partition a higher offset is newer; across
partitions the per-partition winners are ordered by producer timestamp, ties going to the
higher partition. A newer version replaces the document whole.

Both selections are ``row_number() = 1`` filters, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle and a final one after it. A hot id therefore
collapses to one row per map task before it is exchanged, so an id that holds a large share
of all messages never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.operators.validate import POSITION


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    partition: str = "partition",
    offset: str = "offset",
    timestamp: str = "timestamp",
) -> DataFrame:
    """Keep the current row of every key of ``df``: one row per distinct ``keys``."""
    in_partition = Window.partitionBy(*keys, partition).orderBy(F.col(offset).desc())
    across = Window.partitionBy(*keys).orderBy(F.col(timestamp).desc(), F.col(partition).desc())
    newest_in_partition = df.withColumn("__rank", F.row_number().over(in_partition)).where("__rank = 1")
    return (
        newest_in_partition.drop("__rank")
        .withColumn("__rank", F.row_number().over(across))
        .where("__rank = 1")
        .drop("__rank")
    )


def version_counts(df: DataFrame, keys: list[str], name: str = "versions") -> DataFrame:
    """Number of distinct positions per key; replayed copies of a position count once.

    Only the key and position columns are shuffled; both aggregations combine map-side, so a
    hot key costs one row per map task in the second exchange.
    """
    positions = df.select(*keys, *POSITION).distinct()
    return positions.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def latest_keys_with_versions(keys: DataFrame, group: list[str]) -> DataFrame:
    """Latest position and version count of every key, from one pass over narrow key rows.

    ``keys`` holds ``group`` columns plus partition, offset and timestamp, copies included.
    Three aggregations, each combining map-side: positions (copies collapse), per partition
    the highest offset and its timestamp with the partition's version count, and across
    partitions the latest (timestamp, partition) with the total. Returns ``group``,
    partition, offset, timestamp and versions.
    """
    positions = keys.groupBy(*group, *POSITION).agg(F.min("timestamp").alias("timestamp"))
    per_partition = positions.groupBy(*group, "partition").agg(
        F.max("offset").alias("offset"),
        F.max_by("timestamp", "offset").alias("timestamp"),
        F.count(F.lit(1)).alias("n"),
    )
    newest = F.max(F.struct("timestamp", "partition", "offset")).alias("newest")
    per_key = per_partition.groupBy(*group).agg(newest, F.sum("n").alias("versions"))
    return per_key.select(
        *group,
        F.col("newest.partition").alias("partition"),
        F.col("newest.offset").alias("offset"),
        F.col("newest.timestamp").alias("timestamp"),
        "versions",
    )
