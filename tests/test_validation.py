"""Contract checks: one case per branch, first failure winning."""

from __future__ import annotations

from conftest import message

from topicforge.operators import validate
from topicforge.plans import queries
from topicforge.plans.workload import Workload

# Payloads made up for the test, covering every validation branch of the countries contract.
CASES = [
    ('{"name":"A","capital":"B","population":1}', "accepted", None, None),
    ('{"name":"A","capital":"B","population":-1.5}', "accepted", None, None),
    ('{"name":"","capital":"","population":0}', "accepted", None, None),
    ('{"name":1,"name":"Z","capital":"B","population":1}', "accepted", None, None),
    ('{"name":"A","capital":"B","population":1} x', "accepted", None, None),
    ('{"name":"A","capital":"B","population":123456789012345678901234567890}', "accepted", None, None),
    ('{"name":', "invalid_json", "invalid_json", None),
    ("{'name':'A'}", "invalid_json", "invalid_json", None),
    ('[{"name":"A"}]', "invalid_json", "invalid_json", None),
    ("null", "invalid_json", "invalid_json", None),
    ('{"name":"A","capital":"B","population":1,}', "invalid_json", "invalid_json", None),
    ('{"name":"A","capital":"B","population":NaN}', "invalid_json", "invalid_json", None),
    ("", "invalid_json", "invalid_json", None),
    (None, "invalid_json", "invalid_json", None),
    ('{"Name":"A","capital":"B","population":1}', "invalid_schema", "unknown_field", "Name"),
    ('{"name":"A","capital":"B","population":1,"x":null}', "invalid_schema", "unknown_field", "x"),
    ('{"b":1,"name":"A","a":2,"b":3,"capital":"B","population":1}', "invalid_schema", "unknown_field", "b, a"),
    ("{}", "invalid_schema", "invalid_field", "name"),
    ('{"name":1,"capital":"B","population":1}', "invalid_schema", "invalid_field", "name"),
    ('{"name":"A","capital":null,"population":1}', "invalid_schema", "invalid_field", "capital"),
    ('{"name":"A","capital":"B","population":"1"}', "invalid_schema", "invalid_field", "population"),
    ('{"name":"A","population":"1"}', "invalid_schema", "invalid_field", "capital"),
]


def test_every_branch(spark, make_tables):
    rows = [message("countries", 0, i, p) for i, (p, *_rest) in enumerate(CASES)]
    root = make_tables(rows)
    got = {r.offset: r for r in queries.classify_messages(spark, root).collect()}
    assert len(got) == len(CASES)
    for i, (payload, outcome, reason, detail) in enumerate(CASES):
        r = got[i]
        assert (r.outcome, r.reason, r.detail) == (outcome, reason, detail), payload


def test_counts_reconcile_and_copies_count_once(spark, make_tables):
    rows = [message("countries", 0, i, p) for i, (p, *_rest) in enumerate(CASES)]
    rows += rows[:3]  # replayed copies
    root = make_tables(rows)
    received = {r.topic: r for r in queries.received_count(spark, root).collect()}["countries"]
    assert (received.rows, received.received, received.replayed) == (len(CASES) + 3, len(CASES), 3)
    v = {r.topic: r for r in queries.validation_counts(spark, root).collect()}["countries"]
    assert v.received == len(CASES) == v.accepted + v.invalid_json + v.invalid_schema
    assert v.accepted == sum(1 for c in CASES if c[1] == "accepted")


def test_decode_replaces_invalid_bytes(spark, make_tables):
    # Made-up payloads for the test, one with deliberately invalid UTF-8 bytes.
    payloads = [b'{"name":"A\xff","capital":"B","population":1}', b"\xc3\xa9", None, b""]
    root = make_tables([message("countries", 0, i, p) for i, p in enumerate(payloads)])
    got = {r.offset: r for r in queries.decode_payloads(spark, root).collect()}
    for i, p in enumerate(payloads):
        expected = None if p is None else p.decode("utf-8", "replace")
        assert got[i].payload == expected
    assert got[0].bad_bytes and not got[1].bad_bytes and not got[3].bad_bytes


def test_unknown_fields_and_parse_flags(spark, make_tables):
    # Made-up payloads for the test.
    payloads = ['{"b":1,"name":"A","a":2,"b":3}', "[1]", '{"name":"A"}']
    root = make_tables([message("countries", 0, i, p) for i, p in enumerate(payloads)])
    parsed = {r.offset: r for r in queries.parse_messages(spark, root).collect()}
    assert [parsed[i].is_object for i in range(3)] == [True, False, True]
    assert [parsed[i].n_keys for i in range(3)] == [3, None, 1]
    unknown = {r.offset: r for r in queries.unknown_field_report(spark, root).collect()}
    assert unknown[0].unknown == ["b", "a"] and unknown[0].n_unknown == 2
    assert unknown[2].unknown == [] and 1 not in unknown


# Payloads made up for the test: odd names and deep values, next to plain ones.
ORDERS = [
    '{"order_id":"A","customer_id":"C","items":[{"quantity":1}],"total_amount":1.5}',
    '{"order_id":"A","customer_id":"C","items":[],"status":null}',
    '{"order_id":"A","customer_id":"C","items":[[[[[[[1]]]]]]]}',
    '{"order_id":"A","customer_id":"C","items":[{"a b":1,"x>, evil: <STRING":2}]}',
    '{"order_id":"A","customer_id":"C","items":[1],"metadata>, status: STRING":2}',
    '{"order_id":"A","customer_id":"C","items":[1],"metadata":{"evil":true},"evil":1}',
    '{"order_id":"A","customer_id":"C","items":{"quantity":1}}',
    '{"order_id":"A","customer_id":"C","items":null}',
    '{"order_id":1,"items":[1]}',
    '{"items":[1]}',
    '{"evil":1,"items":[1],"order_id":"A","customer_id":"C"}',
    "{}",
    "[1]",
]


def test_a_schema_that_conforms_saves_the_closer_look(spark, make_tables, monkeypatch):
    rows = [message("purchase_orders", 0, i, p) for i, p in enumerate(ORDERS)]
    rows += [message("countries", 0, i, p) for i, (p, *_rest) in enumerate(CASES)]
    w = Workload(spark, make_tables(rows))
    columns = ["topic", "offset", "unknown", "failed_field", "outcome", "reason", "detail"]
    quick = w.classified()
    conforming = {r.offset for r in quick.where("conforms and topic = 'purchase_orders'").select("offset").collect()}
    assert conforming == {0, 1}
    monkeypatch.setattr(validate, "conforms_sql", lambda contracts: "false")
    assert sorted(map(repr, quick.select(*columns).collect())) == sorted(map(repr, w.classified().select(*columns).collect()))
