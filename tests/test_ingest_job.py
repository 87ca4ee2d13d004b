"""The write path: table creation, idempotent epochs, streaming equal to batch, restarts."""

from __future__ import annotations

import json
import os

from conftest import message

from topicforge.plans.ingest import IngestJob
from topicforge.plans.workload import Workload
from topicforge.sources.topic import file_stream

LINEAGE = {"processed_time", "batch_id"}


def countries_rows():
    # Made-up country messages with updates, case variants, replays and rejects.
    rows = []
    for i in range(40):
        name = ["Aland", "ALAND", "Borva", "Cerin", "Dovo"][i % 5]
        payload = json.dumps({"name": name, "capital": f"C{i}", "population": i * 1000})
        if i % 11 == 0:
            payload = '{"name": "broken"'
        rows.append(message("countries", i % 2, i, payload))
    return rows + rows[:4]


def table(df):
    return sorted(tuple(r[c] for c in df.columns if c not in LINEAGE) for r in df.collect())


def test_epochs_are_idempotent_and_equal_batch(spark, make_tables, tmp_path):
    root = make_tables(countries_rows())
    w = Workload(spark, root)
    job = IngestJob(spark, "countries", w.contracts["countries"], w.mapping("countries"), str(tmp_path / "idx"))
    assert job.ensure_table() and not job.ensure_table()
    assert job.current().count() == 0 and job.current().columns[0] == "_id"
    msgs = w.messages()
    job.write_epoch(msgs.where("offset < 20"), 0)
    job.write_epoch(msgs.where("offset >= 20"), 1)
    job.write_epoch(msgs.where("offset >= 20"), 1)  # a replayed epoch
    assert table(job.current()) == table(w.current("countries"))
    rejects = job.rejects().collect()
    assert sorted(r.offset for r in rejects) == [0, 11, 22, 33]
    m = job.metrics().collect()[0]
    assert (m.accepted + m.invalid_json + m.invalid_schema) == m.received
    before = table(job.current())
    job.compact(1)
    assert table(job.current()) == before
    # A later epoch after compaction: reads combine the snapshot with the new changes only.
    late = [message("countries", 1, 100, json.dumps({"name": "Borva", "capital": "Late", "population": 1}), seconds=-50)]
    fresh = [message("countries", 0, 101, json.dumps({"name": "Elm", "capital": "E", "population": 2}))]
    schema = "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary"
    job.write_epoch(spark.createDataFrame(late + fresh, schema), 2)
    full = IngestJob(spark, "countries", w.contracts["countries"], w.mapping("countries"), str(tmp_path / "idx2"))
    full.write_epoch(msgs, 0)
    full.write_epoch(spark.createDataFrame(late + fresh, schema), 2)
    assert table(job.current()) == table(full.current())
    job.compact(2)
    assert table(job.current()) == table(full.current())


def test_stream_with_restart_equals_batch(spark, make_tables, tmp_path):
    rows = countries_rows()
    root = make_tables(rows)
    w = Workload(spark, root)
    export = tmp_path / "export"
    parts = [[r for r in rows if lo <= r[2] < hi] for lo, hi in [(0, 15), (15, 30), (30, 40)]]
    target = str(tmp_path / "stream_idx")
    job = IngestJob(spark, "countries", w.contracts["countries"], w.mapping("countries"), target)
    schema = "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary"
    for i, part in enumerate(parts[:2]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(export / f"part{i}"))
    q = job.start_stream(file_stream(spark, str(export / "*"), files_per_trigger=1))
    q.awaitTermination()
    spark.createDataFrame(parts[2], schema).coalesce(1).write.parquet(str(export / "part2"))
    q = job.start_stream(file_stream(spark, str(export / "*"), files_per_trigger=1))
    q.awaitTermination()
    assert table(job.current()) == table(w.current("countries"))
    assert len(os.listdir(os.path.join(target, "countries", "changes"))) >= 4


def test_ingest_all_routes_every_topic(spark, make_tables, tmp_path):
    from topicforge.plans import queries
    from topicforge.plans.ingest import ingest_all

    rows = countries_rows() + [
        message("flowers", 0, i, json.dumps({"flowerId": f"F{i % 3}", "name": "R", "price": 1.5})) for i in range(7)
    ]
    root = make_tables(rows)
    w = Workload(spark, root)
    jobs = ingest_all(w, str(tmp_path / "all"))
    assert set(jobs) == set(w.topics)
    report = {r.index_name: r for r in queries.ingest_all_topics(spark, root).collect()}
    for topic, job in jobs.items():
        assert job.current().count() == report[topic].documents
    assert report["flowers"].documents == 3 and report["singers"].documents == 0


def test_starting_offsets_resume_after_last_commit(spark):
    import json as js
    from datetime import datetime, timezone

    from topicforge.sources.topic import starting_offsets

    when = datetime(2026, 3, 1, tzinfo=timezone.utc)
    commits = spark.createDataFrame(
        [(1, "countries", 0, 10, when), (2, "countries", 0, 25, when), (3, "countries", 1, 4, when), (4, "flowers", 0, 9, when)],
        "commit_id bigint, topic string, partition int, next_offset bigint, committed_at timestamp",
    )
    assert js.loads(starting_offsets(commits, "countries", range(2))) == {"countries": {"0": 25, "1": 4}}
