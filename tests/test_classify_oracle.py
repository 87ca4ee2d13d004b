"""Every message of the medium tables classified by a plain-Python brute force."""

from __future__ import annotations

import json

from conftest import MEDIUM

from topicforge.plans import queries

WS = " \t\n\r"


def reject_constant(name):
    raise ValueError(name)


def parse_first_object(payload):
    """The first JSON value of ``payload`` if it is an object (last repeated key wins), else None."""
    if payload is None:
        return None
    text = payload.lstrip(WS)
    try:
        value, _end = json.JSONDecoder(parse_constant=reject_constant).raw_decode(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def keys_in_order(payload):
    # The outermost object's hook runs last: collect every object's keys and keep the last list.
    lists = []

    def collect(pairs):
        lists.append([k for k, _ in pairs])
        return dict(pairs)

    json.JSONDecoder(object_pairs_hook=collect, parse_constant=reject_constant).raw_decode(payload.lstrip(WS))
    out = []
    for k in lists[-1]:
        if k not in out:
            out.append(k)
    return out


def kind_ok(value, json_type):
    if json_type == "string":
        return isinstance(value, str)
    if json_type == "number":
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if json_type == "array":
        return isinstance(value, list)
    return value is not None


def brute_classify(topic, payload, contracts):
    obj = parse_first_object(payload)
    if obj is None:
        return ("invalid_json", "invalid_json", None)
    fields = contracts.get(topic, [])
    allowed = {f for f, *_ in fields}
    unknown = [k for k in keys_in_order(payload) if k not in allowed]
    if unknown:
        return ("invalid_schema", "unknown_field", ", ".join(unknown))
    for name, _ordinal, json_type, required in sorted(fields, key=lambda f: f[1]):
        if required and (name not in obj or not kind_ok(obj[name], json_type)):
            return ("invalid_schema", "invalid_field", name)
    return ("accepted", None, None)


def test_classification_matches_brute_force(spark):
    contracts = {}
    for r in spark.read.parquet(f"{MEDIUM}/field_contracts.parquet").collect():
        contracts.setdefault(r.contract, []).append((r.field, r.ordinal, r.json_type, r.required))
    messages = spark.read.parquet(f"{MEDIUM}/messages.parquet").select("topic", "partition", "offset", "value").collect()
    expected = {}
    for m in messages:
        payload = None if m.value is None else bytes(m.value).decode("utf-8", "replace")
        expected[(m.topic, m.partition, m.offset)] = brute_classify(m.topic, payload, contracts)
    got = {
        (r.topic, r.partition, r.offset): (r.outcome, r.reason, r.detail)
        for r in queries.classify_messages(spark, MEDIUM).collect()
    }
    assert got.keys() == expected.keys()
    diff = {k: (got[k], expected[k]) for k in got if got[k] != expected[k]}
    assert not diff, list(diff.items())[:10]
