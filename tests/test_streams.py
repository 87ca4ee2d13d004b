"""Live counters equal the batch counts, with replayed copies spread over micro-batches and a
restart between them."""

from __future__ import annotations

import json

import pytest
from conftest import MESSAGE_SCHEMA, message
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from topicforge.plans import documents, queries, streams
from topicforge.plans.ingest import IngestJob
from topicforge.plans.workload import Workload
from topicforge.sources.topic import file_stream, starting_offsets
from topicforge.streaming.counters import minute_deltas, outcome_deltas, run_counter


def rows():
    # Made-up messages over two topics and two partitions, spaced 40 s apart, some late.
    out = []
    for p in range(2):
        for o in range(30):
            topic = "countries" if o % 3 else "flowers"
            payload = json.dumps({"name": f"N{o}", "capital": "C", "population": o}) if o % 7 else "[]"
            seconds = o * 40 - (300 if o % 10 == 9 else 0)
            out.append(message(topic, p, o, payload, seconds=seconds))
    return out


def test_counters_survive_replays_and_restarts(spark, make_tables, tmp_path):
    data = rows()
    root = make_tables(data)
    w = Workload(spark, root)
    export = tmp_path / "export"
    # Three files in offset order per partition; the last one replays copies of earlier rows.
    chunks = [
        [r for r in data if r[2] < 10],
        [r for r in data if 10 <= r[2] < 20],
        [r for r in data if r[2] >= 20] + [r for r in data if r[2] in (3, 12)],
    ]
    base = str(tmp_path / "counters")
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(export / f"f{i}"))
        query, counter = run_counter(
            spark, file_stream(spark, str(export / "*"), files_per_trigger=1), base, w.contracts, outcome_deltas
        )
        query.awaitTermination()
    live = {r.topic: tuple(r)[1:] for r in counter.totals(["topic"], ["received", "accepted", "invalid_json", "invalid_schema"]).collect()}
    batch = {r.topic: tuple(r)[1:] for r in queries.validation_counts(spark, root).collect()}
    assert live == batch


def test_rate_per_minute_counts_late_messages(spark, make_tables):
    root = make_tables(rows())
    got = {(r.topic, r.window_start): (r.received, r.accepted) for r in queries.ingest_rate_per_minute(spark, root).collect()}
    w = Workload(spark, root)
    per_position = w.classified().select("topic", "partition", "offset", "timestamp", "outcome").distinct()
    expected = {
        (r.topic, r.w): (r.received, r.accepted)
        for r in per_position.groupBy("topic", F.date_trunc("minute", "timestamp").alias("w"))
        .agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("outcome") == "accepted").alias("accepted"))
        .collect()
    }
    assert got == expected


def test_an_index_that_fails_holds_up_no_other_and_catches_up(spark, make_tables, tmp_path, monkeypatch):
    data = rows()
    w, target = Workload(spark, make_tables([r for r in data if r[2] < 15])), str(tmp_path / "indexes")
    write, broken = IngestJob.write_epoch, ["countries"]

    def failing(job, *args, **kwargs):
        if job.topic in broken:
            raise OSError("made-up fault of one index for the test")
        write(job, *args, **kwargs)

    monkeypatch.setattr(IngestJob, "write_epoch", failing)
    with pytest.raises(StreamingQueryException):
        streams.stream_ingest_all(w, target)
    broken.clear()
    late = [r for r in data if r[2] >= 15] + data[:4]  # with replayed copies
    spark.createDataFrame(late, MESSAGE_SCHEMA).write.mode("append").parquet(f"{w.root}/messages.parquet")
    for _ in range(2):  # the second call finds nothing new
        counts = {r.index_name: tuple(r)[1:] for r in documents.ingest_all_topics(w, target).collect()}
        received = {t: sum(r[0] == t for r in data) for t in ("countries", "flowers")}
        assert {t: c[0] for t, c in counts.items() if c[0]} == received
        job = IngestJob(spark, "countries", w.contracts["countries"], w.mapping("countries"), target)
        same = ["_id", "name", "capital", "population", "_source_topic"]
        assert sorted(job.current().select(same).collect()) == sorted(w.current("countries").select(same).collect())


def test_a_topic_without_an_index_is_an_error(spark, make_tables):
    w = Workload(spark, make_tables([message("strangers", 0, 0, "{}")]))
    with pytest.raises(ValueError, match="strangers"):
        streams.stream_ingest_all(w)


def test_ingest_of_one_topic_continues_in_its_index(spark, make_tables, tmp_path):
    data = rows()
    w = Workload(spark, make_tables([r for r in data if r[2] < 15]))
    first = documents.ingest(w, "countries", str(tmp_path / "one")).count()
    spark.createDataFrame([r for r in data if r[2] >= 10], MESSAGE_SCHEMA).write.mode("append").parquet(f"{w.root}/messages.parquet")
    for _ in range(2):
        assert documents.ingest(w, "countries", str(tmp_path / "one")).count() == w.current("countries").count() > first


def test_starting_offsets_name_every_partition(spark):
    commits = spark.createDataFrame([("a", 0, 5), ("a", 0, 9), ("a", 3, 1), ("b", 1, 7)], "topic string, partition int, next_offset bigint")
    assert json.loads(starting_offsets(commits, "a", range(3))) == {"a": {"0": 9, "1": -2, "2": -2, "3": 1}}
