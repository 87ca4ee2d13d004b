"""Mapping compilation and document typing."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from conftest import SMALL

from topicforge.operators.mapping import UnsupportedMapping, parse_mapping, type_documents
from topicforge.plans.workload import Workload


def test_all_mappings_load_and_unknown_types_raise(spark):
    w = Workload(spark, SMALL)
    assert sorted(w.mappings) == ["countries", "customers", "employees", "flowers", "inventory", "purchase_orders", "singers"]
    assert w.mapping_errors["venues"].path == "location"
    with pytest.raises(UnsupportedMapping):
        parse_mapping("x", json.dumps({"properties": {"a": {"type": "object", "properties": {"b": {"type": "geo_shape"}}}}}))


def flower(i, **fields):
    doc = {"flowerId": f"F-{i}", "name": "Rose", "price": 1.25}
    doc.update(fields)
    return json.dumps(doc)


# Documents made up for the test, one typing rule each.
FLOWER_CASES = [
    (dict(quantity=12.7), "quantity", 12, None),
    (dict(quantity=-3.9), "quantity", -3, None),
    (dict(quantity="12"), None, None, "quantity"),
    (dict(quantity=3_000_000_000), None, None, "quantity"),
    (dict(lastUpdated="2026-03-05T08:10:00Z"), "lastUpdated", datetime(2026, 3, 5, 8, 10), None),
    (dict(lastUpdated="2026-03-05T09:10:00.500+01:00"), "lastUpdated", datetime(2026, 3, 5, 8, 10, 0, 500000), None),
    (dict(lastUpdated="2026-03-05"), "lastUpdated", datetime(2026, 3, 5), None),
    (dict(lastUpdated=1709251200000), "lastUpdated", datetime(2024, 3, 1), None),
    (dict(lastUpdated="05/03/2026 10:00"), None, None, "lastUpdated"),
    (dict(lastUpdated=-9223372036854775808), None, None, "lastUpdated"),
    (dict(lastUpdated=1.5e12), None, None, "lastUpdated"),
    (dict(supplier=None), "supplier", None, None),
    (dict(supplier="acme"), None, None, "supplier"),
    (dict(supplier={"id": 5, "name": "Acme"}), "supplier", ("5", "Acme", None), None),
    (dict(supplier={"id": [1]}), None, None, "supplier.id"),
    (dict(color=7), "color", "7", None),
    (dict(price=1e39), None, None, "price"),
    (dict(color=1.0), "color", "1.0", None),
    (dict(color=-2.50), "color", "-2.5", None),
    (dict(color=1e5), "color", "100000.0", None),
    (dict(color=True), "color", "true", None),
    (dict(color=12345678901234567890), "color", "12345678901234567890", None),
    (dict(color=10**45 + 7), "color", str(10**45 + 7), None),
    (dict(supplier={"name": 10**45 + 7}), "supplier", (None, str(10**45 + 7), None), None),
    (dict(lastUpdated="2026-03-05T08:10Z"), "lastUpdated", datetime(2026, 3, 5, 8, 10), None),
    (dict(lastUpdated="2026-03-05T08:10:30+01"), "lastUpdated", datetime(2026, 3, 5, 7, 10, 30), None),
    (dict(lastUpdated="2026-03-05T08:10-0130"), "lastUpdated", datetime(2026, 3, 5, 9, 40), None),
    (dict(lastUpdated="2026-03-05T08:10"), None, None, "lastUpdated"),
]


def test_open_objects_keep_all_their_fields(spark):
    fields = {"id": {"type": "keyword"}, "extra": {"type": "object"}, "list": {"type": "nested", "properties": {"x": {"type": "object"}}}}
    mapping = parse_mapping("things", json.dumps({"properties": fields}))
    texts = ['{"extra": {"a": {"b": [1, null]}, "c": 1.5}, "list": [{"x": {"y": 2}}]}', '{"extra": null}', "{}", '{"extra": [1]}', '{"list": {"x": 3}}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string").selectExpr("n", "parse_json(t) v")
    typed = type_documents(df, mapping).selectExpr("n", "to_json(doc.extra) extra", "to_json(doc.list[0].x) x", "bad_field").orderBy("n").collect()
    assert [r.bad_field for r in typed] == [None, None, None, "extra", "list.x"]
    assert json.loads(typed[0].extra) == {"a": {"b": [1, None]}, "c": 1.5} and json.loads(typed[0].x) == {"y": 2}
    assert typed[1].extra is None and typed[2].extra is None
