"""Jobs that keep what they report: their tables hold each message once, however often a job runs."""

from __future__ import annotations

import json

import pytest
from conftest import T0, message

from topicforge.plans import documents, offsets, validation
from topicforge.plans.ingest import IngestJob
from topicforge.plans.workload import Workload

COMMITS = "commit_id bigint, topic string, partition int, next_offset bigint, committed_at timestamp"
STORED = "index_name string, doc_id string, version bigint, stored_at timestamp, source string"
RESPONSES = (
    "request_id bigint, batch_id string, attempt int, sent_at timestamp, took_ms int, item_no int, index_name string, "
    "doc_id string, op string, status int, error_type string, error_reason string"
)


def country(offset, name, population=1, partition=0):
    return message("countries", partition, offset, json.dumps({"name": name, "capital": "C", "population": population}), key=name)


@pytest.fixture()
def w(spark, make_tables):
    # Made-up messages: two versions of one country, a broken payload, a number too large to type, a replayed copy.
    rows = [country(0, "Aland"), country(1, "ALAND", 2), message("countries", 0, 2, "{'name'"), country(3, "Big", 10**30), country(4, "Borva")]
    rows += [country(0, "Cerin", partition=1), rows[0], rows[2]]
    extra = {
        "offset_commits": spark.createDataFrame([(1, "countries", 0, 1, T0), (2, "countries", 0, 3, T0)], COMMITS),
        "stored_docs": spark.createDataFrame([("countries", "aland", 5, T0, '{"old":1}'), ("countries", "zora", 2, T0, '{"old":2}')], STORED),
        "bulk_responses": spark.createDataFrame([(1, "b", 1, T0, 5, 0, "countries", "aland", "index", 201, None, None)], RESPONSES),
    }
    return Workload(spark, make_tables(rows, extra))


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_rejects_are_kept_once(w, tmp_path):
    for _ in range(2):
        kept = documents.keep_rejects(w, str(tmp_path / "rejects"))
        assert rows(kept, "offset", "reason", "detail")[1] == (3, "untypable", "population")
        assert rows(kept, "offset", "payload")[0] == (2, "{'name'") and kept.count() == 2


def test_audit_log_holds_every_message_once(w, tmp_path):
    for _ in range(2):
        kept = validation.keep_audit_log(w, str(tmp_path / "audit"))
        assert rows(kept, "partition", "offset", "outcome") == [
            (0, 0, "accepted"), (0, 1, "accepted"), (0, 2, "invalid_json"), (0, 3, "accepted"), (0, 4, "accepted"), (1, 0, "accepted"),
        ]
    assert {r.key for r in kept.collect()} == {"Aland", "ALAND", None, "Big", "Borva", "Cerin"}


def test_all_topics_are_counted_from_their_tables(w):
    found = {r.index_name: tuple(r)[1:] for r in documents.ingest_all_topics(w).collect()}
    assert found.pop("countries") == (6, 5, 1, 0, 1, 3)
    assert len(found) == 6 and set(found.values()) == {(0, 0, 0, 0, 0, 0)}


def test_compaction_drops_older_versions(w):
    found = {r.index_name: tuple(r)[1:] for r in documents.compact_change_log(w).collect()}
    assert found.pop("countries") == (4, 3, 1)
    assert len(found) == 6 and set(found.values()) == {(0, 0, 0)}


def test_merged_index_is_a_new_version(w, spark, tmp_path):
    merged = documents.merge_into_stored_index(w, str(tmp_path), version=7)
    assert rows(merged, "doc_id", "origin", "offset", "version") == [
        ("aland", "message", 1, 7), ("borva", "message", 4, 1), ("cerin", "message", 0, 1), ("zora", "stored", None, 2),
    ]
    source = {r.doc_id: json.loads(r.source) for r in spark.read.parquet(str(tmp_path / "index/v7")).collect()}
    assert source["aland"] == {"name": "ALAND", "capital": "C", "population": 2} and source["zora"] == {"old": 2}


def test_resumed_ingest_commits_what_it_wrote(w, tmp_path):
    first = offsets.resume_ingest_after_stop(w, str(tmp_path))
    assert rows(first, "partition", "offset", "outcome") == [(0, 3, "accepted"), (0, 4, "accepted"), (1, 0, "accepted")]
    job = IngestJob(w.spark, "countries", w.contracts["countries"], w.mapping("countries"), str(tmp_path))
    assert rows(job.current(), "_id") == [("borva",), ("cerin",)]
    assert offsets.resume_ingest_after_stop(w, str(tmp_path)).count() == 0
    assert rows(job.current(), "_id") == [("borva",), ("cerin",)]
