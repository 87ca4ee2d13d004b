"""Approximate reports stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from conftest import MEDIUM
from pyspark.sql import functions as F

from topicforge.plans import queries
from topicforge.plans.workload import Workload


def test_hot_keys_bounds(spark):
    keyed = (
        spark.read.parquet(f"{MEDIUM}/messages.parquet")
        .where(F.col("key").isNotNull())
        .select("topic", "partition", "offset", F.make_valid_utf8(F.col("key").cast("string")).alias("k"))
        .distinct()
    )
    exact = {(r.topic, r.k): r["count"] for r in keyed.groupBy("topic", "k").count().collect()}
    n = {r.topic: r["count"] for r in keyed.groupBy("topic").count().collect()}
    got = {(r.topic, r.key_text): r.est_count for r in queries.approx_top_keys(spark, MEDIUM).collect()}
    for (topic, key), count in exact.items():
        if count >= 0.02 * n[topic]:
            assert (topic, key) in got
    for (topic, key), est in got.items():
        assert exact[(topic, key)] >= 0.005 * n[topic]
        assert abs(est - exact[(topic, key)]) <= 0.005 * n[topic]


def test_distinct_ids_within_five_percent(spark):
    w = Workload(spark, MEDIUM)
    exact = {
        r.topic: r.ids
        for r in w.accepted_all().groupBy("topic").agg(F.countDistinct("_id").alias("ids")).collect()
    }
    for r in queries.approx_distinct_ids(spark, MEDIUM).collect():
        assert abs(r.approx_ids - exact[r.topic]) <= 0.05 * exact[r.topic]
