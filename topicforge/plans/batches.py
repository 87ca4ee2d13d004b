"""Batching reports over accepted messages, and lineage stamping by write batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.operators import batching
from topicforge.operators.validate import POSITION
from topicforge.plans.workload import Workload


def accepted_positions(w: Workload) -> DataFrame:
    """One row per accepted position: topic, partition, offset, timestamp."""
    return w.classified().where(F.col("outcome") == "accepted").select(*POSITION, "timestamp").distinct()


def count_batches(w: Workload, n: int = batching.BATCH_SIZE) -> DataFrame:
    out = batching.count_batches(accepted_positions(w), n)
    return out.select(*POSITION, "batch_no", "batch_size")


def timeout_batches(w: Workload, t_ms: int = batching.TIMEOUT_MS) -> DataFrame:
    out = batching.timeout_batches(accepted_positions(w), t_ms)
    return out.select(*POSITION, "slot_start", "batch_size")


def count_or_timeout_batches(w: Workload, n: int = batching.BATCH_SIZE, t_ms: int = batching.TIMEOUT_MS) -> DataFrame:
    out = batching.count_or_timeout_batches(accepted_positions(w), n, t_ms)
    return out.select(*POSITION, "batch_no", "batch_size")


def batch_id(topic, partition, batch_no):
    """Stable id of a write batch: hex SHA-256 of 'topic:partition:batch_no'."""
    return F.sha2(F.concat_ws(":", topic, partition.cast("string"), batch_no.cast("string")), 256)


def stamp_lineage(w: Workload) -> DataFrame:
    """Lineage of every accepted message: source topic, its count batch's id and processing time."""
    batches = batching.count_batches(accepted_positions(w))
    return batches.select(
        *POSITION,
        F.col("topic").alias("_source_topic"),
        batch_id(F.col("topic"), F.col("partition"), F.col("batch_no")).alias("batch_id"),
        F.unix_millis(F.current_timestamp()).alias("processed_time"),
    )
