"""Live outcome counters and per-minute rates over a message stream, exact under replays.

A message is known by its position, so replayed copies count once and messages that arrive out of
order count too. Each micro-batch

1. reads the positions that earlier epochs counted, within the offsets it has itself,
2. keeps its rows of other positions, one per position,
3. writes its count deltas and positions under its own ``epoch=<n>`` folder.

Positions are stored in offset order, so the first step skips all files but those that overlap
the batch. Replaying an epoch after a failure reads the same earlier positions and rewrites the
same folder, so nothing is counted twice; the live table is the sum of the deltas over epochs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.contracts import Contract
from topicforge.operators.validate import POSITION, classify

SEEN_SCHEMA = "topic string, partition int, offset bigint, epoch int"


class ReplaySafeCounter:
    """Fold each micro-batch's new positions into per-epoch deltas under ``base``."""

    def __init__(self, spark: SparkSession, base: str, contracts: dict[str, Contract]):
        self.spark = spark
        self.base = base
        self.contracts = contracts

    def _seen_before(self, epoch: int) -> DataFrame:
        path = os.path.join(self.base, "seen")
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        if not hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        return self.spark.read.schema(SEEN_SCHEMA).parquet(path).where(F.col("epoch") < epoch)

    def new_rows(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Rows of positions not counted by earlier epochs, one per position, classified."""
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        seen = self._seen_before(epoch).where(F.col("offset").between(F.lit(low), F.lit(high)))
        fresh = batch.join(seen, POSITION, "left_anti")
        return classify(fresh, self.contracts).select(*POSITION, "timestamp", "outcome").distinct()

    def write(self, rows: DataFrame, deltas: DataFrame, epoch: int) -> None:
        rows.persist()
        deltas.write.mode("overwrite").parquet(os.path.join(self.base, f"deltas/epoch={epoch}"))
        seen = rows.select(*POSITION).repartitionByRange("offset").sortWithinPartitions("offset")
        seen.write.mode("overwrite").parquet(os.path.join(self.base, f"seen/epoch={epoch}"))
        rows.unpersist()

    def totals(self, keys: list[str], measures: list[str]) -> DataFrame:
        deltas = self.spark.read.parquet(os.path.join(self.base, "deltas"))
        return deltas.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])


def outcome_deltas(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "invalid_json").alias("invalid_json"),
        F.count_if(F.col("outcome") == "invalid_schema").alias("invalid_schema"),
    )


def minute_deltas(rows: DataFrame) -> DataFrame:
    """Received and accepted per topic and one-minute window of producer time.

    A late message (any lateness) counts in the window of its own timestamp.
    """
    return rows.groupBy("topic", F.window("timestamp", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if(F.col("outcome") == "accepted").alias("accepted")
    )


def run_counter(
    spark: SparkSession,
    messages: DataFrame,
    base: str,
    contracts: dict[str, Contract],
    deltas_of,
    trigger: dict | None = None,
):
    """Start the replay-safe counting stream; returns (query, counter)."""
    counter = ReplaySafeCounter(spark, base, contracts)

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = counter.new_rows(batch, epoch_id)
        counter.write(rows, deltas_of(rows), epoch_id)

    query = (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(base, "_checkpoint"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query, counter
