"""Plan shapes the jobs rely on at scale, read from ``explain``."""

from __future__ import annotations

from conftest import SMALL

from topicforge.plans import documents, queries
from topicforge.plans.ingest import IngestJob
from topicforge.plans.workload import Workload


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def changes(spark, topic):
    """The checked and typed messages from which an ingest of ``topic`` writes all its tables."""
    w = Workload(spark, SMALL)
    return IngestJob(spark, topic, w.contracts[topic], w.mapping(topic), "unused").prepare(w.messages(topic), 0)


def test_ingest_pushes_topic_filter_and_limits_windows_map_side(spark, capsys):
    text = plan(changes(spark, "countries"), capsys)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,countries)]" in text
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in text
    text = plan(queries.ingest_countries(spark, SMALL), capsys)
    # Partial and final limits around each of the two upsert exchanges.
    assert text.count("WindowGroupLimit") >= 8


def test_each_payload_is_parsed_once(spark, capsys):
    for df in (
        queries.classify_messages(spark, SMALL),
        changes(spark, "singers"),
        documents.reject_quarantine(Workload(spark, SMALL)),
    ):
        text = plan(df, capsys)
        physical = text.split("== Physical Plan ==")[-1]
        body = physical.split("\n\n", 1)[1]
        assert body.count("parseJson") == 1, body


def test_latest_per_id_is_map_side_aggregation(spark, capsys):
    text = plan(queries.latest_per_id(spark, SMALL), capsys)
    assert "Window" not in text.split("== Physical Plan ==")[-1].split("\n\n")[0]
    assert text.count("HashAggregate") >= 6
