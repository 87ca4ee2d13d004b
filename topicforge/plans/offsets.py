"""Topic-position reports: offset ranges, gaps, lag, late messages and resuming a stopped job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.payload import decode_utf8
from topicforge.operators.sequence import next_within, running_max_before
from topicforge.operators.validate import POSITION, classify
from topicforge.plans.documents import commit_horizon
from topicforge.plans.ingest import ingest_all
from topicforge.plans.streams import new_folder
from topicforge.plans.workload import Workload
from topicforge.sources.tables import table_exists

PARTITION = ["topic", "partition"]


def positions(w: Workload) -> DataFrame:
    """One row per distinct position with its timestamp and copy count (narrow columns only)."""
    return w.messages().groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp")
    )


def partition_offset_ranges(w: Workload) -> DataFrame:
    """Per topic partition: offset range, distinct messages, replayed copies and time range."""
    return positions(w).groupBy(*PARTITION).agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def offset_gaps(w: Workload) -> DataFrame:
    """Maximal runs of offsets missing between a partition's smallest and largest present offset."""
    present = w.messages().select(*POSITION).distinct()
    nexts = next_within(present, PARTITION, "offset", "next_offset")
    gaps = nexts.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        *PARTITION,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def consumer_lag(w: Workload) -> DataFrame:
    """How far each partition's last commit is behind the end of the topic."""
    commits = w.table("offset_commits")
    committed = commits.groupBy(*PARTITION).agg(
        F.max("next_offset").alias("committed"),
        F.max_by("committed_at", F.struct("committed_at", "commit_id")).alias("last_commit_at"),
    )
    present = w.messages().select(*POSITION).distinct()
    ends = present.groupBy(*PARTITION).agg(F.max("offset").alias("max_offset"))
    with_commit = present.join(committed.select(*PARTITION, "committed"), PARTITION, "left")
    pending = with_commit.groupBy(*PARTITION).agg(
        F.count_if(F.col("offset") >= F.coalesce("committed", F.lit(0))).alias("pending")
    )
    out = ends.join(committed, PARTITION, "left").join(pending, PARTITION)
    committed_or_zero = F.coalesce("committed", F.lit(0)).cast("bigint")
    return out.select(
        *PARTITION,
        committed_or_zero.alias("committed"),
        (F.col("max_offset") + 1).alias("end_offset"),
        (F.col("max_offset") + 1 - committed_or_zero).alias("lag"),
        "pending",
        "last_commit_at",
    )


def late_message_report(w: Workload) -> DataFrame:
    """Messages whose timestamp is older than that of some smaller offset in the same partition."""
    pos = w.messages().select(*POSITION, "timestamp").distinct()
    pos = pos.withColumn("ts_us", F.unix_micros("timestamp"))
    before = running_max_before(pos, PARTITION, "offset", "ts_us", "max_before_us")
    late = before.where(F.col("max_before_us") > F.col("ts_us"))
    return late.select(
        *POSITION,
        "timestamp",
        F.floor((F.col("max_before_us") - F.col("ts_us")) / 1000).cast("bigint").alias("lateness_ms"),
    )


def pending(w: Workload, commits: DataFrame) -> DataFrame:
    """Raw messages at or above the last commit of their partition; all of a partition without one."""
    todo = w.messages().join(commit_horizon(commits), PARTITION, "left")
    return todo.where(F.col("offset") >= F.coalesce("horizon", F.lit(0))).drop("horizon")


def resume_ingest_after_stop(w: Workload, target: str | None = None) -> DataFrame:
    """Ingest the messages that a stopped job left, commit their offsets, and list them with their outcomes.

    ``target`` (a new folder by default) keeps the indexes and this job's own commits, one
    folder a run. Offsets are committed after all indexes are written, so a run that fails is
    repeated whole, under the same epoch; the next run starts from the new commits.
    """
    target = target or new_folder(w, "resumed")
    own, commits, run = f"{target}/commits", w.table("offset_commits").select(*PARTITION, "next_offset"), 0
    if table_exists(w.spark, own):
        earlier = w.spark.read.parquet(own)
        run = earlier.agg(F.coalesce(F.max("run"), F.lit(-1))).first()[0] + 1
        commits = commits.unionByName(earlier.drop("run"))
    todo = pending(w, commits)
    outcomes = classify(todo, w.contracts).select(*POSITION, "outcome", "reason").distinct()
    outcomes.write.mode("overwrite").parquet(f"{target}/outcomes/epoch={run}")
    ingest_all(w, target, epoch=run, messages=todo)
    done = w.spark.read.parquet(f"{target}/outcomes/epoch={run}")
    ends = done.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("next_offset"))
    ends.withColumn("run", F.lit(run)).write.mode("append").parquet(own)
    return done


def approx_top_keys(w: Workload, report_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Heaviest message keys per topic from a mergeable top-k sketch.

    Keys whose estimated count reaches ``report_share`` of the topic's keyed messages are
    reported. The sketch tracks ``tracked`` keys per topic, so its count error is far below
    the gap between the reporting threshold and the shares that must (2%) or must not (0.5%)
    be reported.
    """
    keyed = w.messages().where(F.col("key").isNotNull()).select(*POSITION, "key").distinct()
    keyed = keyed.withColumn("key_text", decode_utf8(F.col("key")))
    k = int(1 / report_share) + 1
    sketch = keyed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(key_text, {k}, {tracked})").alias("top")
    )
    items = sketch.select("topic", "n", F.explode("top").alias("t"))
    items = items.select("topic", "n", F.col("t.item").alias("key_text"), F.col("t.count").cast("bigint").alias("est_count"))
    return items.where(F.col("est_count") >= F.col("n") * report_share).select("topic", "key_text", "est_count")


# Reference SQL (DuckDB dialect) stating what the reports above return; the tests compare.

PARTITION_OFFSET_RANGES_SQL = """
WITH p AS (
  SELECT topic, partition, "offset", count(*) AS copies, min(timestamp) AS ts
  FROM messages GROUP BY topic, partition, "offset")
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS messages, sum(copies) - count(*) AS replayed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM p GROUP BY topic, partition
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM messages),
n AS (SELECT topic, partition, "offset",
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM p)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

CONSUMER_LAG_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM messages),
c AS (SELECT topic, partition, max(next_offset) AS committed, max(committed_at) AS last_commit_at
      FROM offset_commits GROUP BY topic, partition)
SELECT p.topic, p.partition, coalesce(any_value(c.committed), 0) AS committed,
       max(p."offset") + 1 AS end_offset,
       max(p."offset") + 1 - coalesce(any_value(c.committed), 0) AS lag,
       count(*) FILTER (WHERE p."offset" >= coalesce(c.committed, 0)) AS pending,
       any_value(c.last_commit_at) AS last_commit_at
FROM p LEFT JOIN c USING (topic, partition)
GROUP BY p.topic, p.partition
"""

LATE_MESSAGE_REPORT_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM messages),
m AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p)
SELECT topic, partition, "offset", timestamp,
       CAST(floor((epoch_us(before) - epoch_us(timestamp)) / 1000) AS BIGINT) AS lateness_ms
FROM m WHERE before > timestamp
"""
