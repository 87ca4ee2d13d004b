"""Typing in one pass over the messages, whatever form their documents have."""

from __future__ import annotations

import json

from conftest import message

from topicforge.operators.mapping import FieldSpec, in_doubt, type_documents
from topicforge.plans.search import searchable_documents
from topicforge.plans.workload import Workload


def scans(df) -> int:
    """How many times a query reads files."""
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_all_indexes_are_typed_in_one_reading(spark, make_tables):
    w = Workload(spark, make_tables([message("countries", 0, 0, '{"name": "A", "capital": "B", "population": 1}')]))
    searches = spark.createDataFrame([("countries",), ("flowers",)], "index_name string")
    for df in (w.indexed(), w.typability(), w.current_all(), searchable_documents(w, searches)):
        assert scans(df) == 1


# Documents made up for the test: lists of one, mixed dates, nulls, and values out of range.
DOCUMENTS = {
    "singers": [
        {"name": "A", "genres": "pop", "albums": {"name": "L", "releaseDate": 1709251200000, "songs": {"title": "s", "duration": 3}}},
        {"genres": ["a", None], "albums": [{"releaseDate": "2026-03-05"}, None, {"releaseDate": 5, "songs": []}], "awards": [None]},
        {"genres": [], "albums": [], "birthDate": "2026-03-05T08:10Z", "activeYears": {"start": 1999, "end": None}, "socialMedia": {}},
        {"albums": [{"releaseDate": "2026-13-05"}]},
        {"albums": [{"releaseDate": "1709251200000"}, {"releaseDate": 7}]},
        {"albums": [{"releaseDate": {"a": 1}}, {"releaseDate": "2026-03-05"}]},
        {"albums": [{"songs": [{"duration": 3_000_000_000}]}], "awards": {"year": 1}},
        {"monthlyListeners": 2**62, "birthDate": -9223372036854775808},
        {},
    ],
    "purchase_orders": [
        {"items": [{"quantity": 1, "unit_price": 1.25}, {"quantity": None, "unit_price": 3}], "shipping_address": {"city": "C"}, "total_amount": 1e3},
        {"items": {"unit_price": 1e39}},
        {"items": None, "metadata": {"last_modified": 12, "notes": "n"}},
    ],
}


def test_a_document_types_the_same_with_a_further_field(spark, make_tables):
    """A field that the mapping lacks makes each value be looked at by itself, which must not change any."""
    w = Workload(spark, make_tables([message("countries", 0, 0, "{}")]))
    for topic, documents in DOCUMENTS.items():
        rows = [(i, further, json.dumps(d | ({"zz": 1} if further else {}))) for i, d in enumerate(documents) for further in (False, True)]
        df = spark.createDataFrame(rows, "n int, further boolean, text string").selectExpr("*", "parse_json(text) v")
        typed = type_documents(df, w.mapping(topic), raw="text").select("n", "further", "doc", "bad_field").collect()
        found = {(r.n, r.further): (r.bad_field, r.bad_field or r.doc) for r in typed}
        assert len(found) == 2 * len(documents)
        for i, document in enumerate(documents):
            assert found[i, False] == found[i, True], document


def test_checks_read_only_values_whose_schema_leaves_doubt(spark, make_tables):
    w = Workload(spark, make_tables([message("countries", 0, 0, "{}")]))
    read = lambda topic: in_doubt(FieldSpec(topic, "object", w.mapping(topic).document_fields))
    assert read("countries") is None
    assert [f.name for f in read("flowers").children] == ["price", "quantity", "lastUpdated"]
    assert "shipping_address" not in [f.name for f in read("purchase_orders").children]
