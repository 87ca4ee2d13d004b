"""The runbook's twenty countries, and upserts by lower-cased name."""

from __future__ import annotations

import json

from conftest import message

from topicforge.plans import queries

COUNTRIES = [
    ("Japan", "Tokyo", 125836021),
    ("Germany", "Berlin", 83783942),
    ("France", "Paris", 65273511),
    ("Italy", "Rome", 60461826),
    ("Spain", "Madrid", 46754778),
    ("United States", "Washington, D.C.", 331002651),
    ("Canada", "Ottawa", 37742154),
    ("Mexico", "Mexico City", 128932753),
    ("Brazil", "Brasília", 212559417),
    ("Argentina", "Buenos Aires", 45195774),
    ("China", "Beijing", 1402112000),
    ("India", "New Delhi", 1380004385),
    ("Australia", "Canberra", 25687041),
    ("Russia", "Moscow", 144104080),
    ("South Africa", "Pretoria", 59308690),
    ("Egypt", "Cairo", 102334403),
    ("United Kingdom", "London", 67886011),
    ("South Korea", "Seoul", 51269185),
    ("Turkey", "Ankara", 84339067),
    ("Indonesia", "Jakarta", 273523621),
]


def payload(name, capital, population):
    return json.dumps({"name": name, "capital": capital, "population": population})


def test_runbook_search(spark, make_tables):
    root = make_tables([message("countries", 0, i, payload(*c)) for i, c in enumerate(COUNTRIES)])
    docs = queries.ingest_countries(spark, root).collect()
    assert len(docs) == 20
    assert {d._id for d in docs} == {c[0].lower() for c in COUNTRIES}
    assert len({d.batch_id for d in docs}) >= 1 and all(d._source_topic == "countries" for d in docs)
    matches = queries.range_filter(spark, root).collect()
    assert len(matches) == 11
    first = queries.country_range_search(spark, root).orderBy("rank").collect()
    capitals = [r.capital for r in first]
    assert capitals == ["Ankara", "Berlin", "Cairo", "London", "Mexico City", "Moscow", "Paris", "Pretoria", "Rome", "Seoul"]
    assert [r.rank for r in first] == list(range(1, 11)) and {r.total for r in first} == {11}
    second = queries.search_page(spark, root).collect()
    assert [(r.rank, r.capital) for r in second] == [(11, "Tokyo")]


def test_overwrite_keeps_latest_whole_document(spark, make_tables):
    # Made-up updates of one country, differing only in case and a trailing blank.
    rows = [
        message("countries", 0, 0, payload("Japan", "Tokyo", 1)),
        message("countries", 0, 1, payload("JAPAN", "Kyoto", 2)),
        message("countries", 0, 2, payload("Japan ", "Osaka", 3)),
    ]
    root = make_tables(rows)
    docs = {d._id: d for d in queries.ingest_countries(spark, root).collect()}
    assert set(docs) == {"japan", "japan "}
    assert (docs["japan"].name, docs["japan"].capital, docs["japan"].population) == ("JAPAN", "Kyoto", 2)
    collisions = queries.case_collision_report(spark, root).collect()
    assert [(c._id, c.spellings, c.messages) for c in collisions] == [("japan", ["JAPAN", "Japan"], 2)]


def test_upsert_order_across_partitions(spark, make_tables):
    # Partition 0: offset 5 at t=10s, then offset 7 at t=8s (late). Partition 1: offset 3 at t=9s.
    rows = [
        message("countries", 0, 5, payload("X", "p0-o5", 1), seconds=10),
        message("countries", 0, 7, payload("X", "p0-o7", 1), seconds=8),
        message("countries", 1, 3, payload("X", "p1-o3", 1), seconds=9),
        message("countries", 2, 1, payload("Y", "p2", 1), seconds=5),
        message("countries", 3, 1, payload("Y", "p3", 1), seconds=5),
    ]
    root = make_tables(rows)
    docs = {d._id: d.capital for d in queries.ingest_countries(spark, root).collect()}
    assert docs == {"x": "p1-o3", "y": "p3"}
    latest = {r._id: r for r in queries.latest_per_id(spark, root).collect()}
    assert (latest["x"].partition, latest["x"].offset, latest["x"].versions) == (1, 3, 3)


def test_population_typing(spark, make_tables):
    # Made-up countries with fractional and out-of-range populations.
    rows = [
        message("countries", 0, 0, payload("A", "a", 1.9)),
        message("countries", 0, 1, payload("B", "b", -1.9)),
        message("countries", 0, 2, '{"name":"C","capital":"c","population":123456789012345678901}'),
    ]
    root = make_tables(rows)
    docs = {d._id: d.population for d in queries.ingest_countries(spark, root).collect()}
    assert docs == {"a": 1, "b": -1}
    rejects = {r.offset: (r.reason, r.detail) for r in queries.reject_quarantine(spark, root).collect()}
    assert rejects == {2: ("untypable", "population")}


def test_redundant_writes_compare_typed_content(spark, make_tables):
    rows = [
        message("countries", 0, 0, '{"name":"A","capital":"B","population":1}'),
        message("countries", 0, 1, '{"capital": "B", "name": "A", "population": 1.0}'),
        message("countries", 0, 2, '{"name":"A","capital":"C","population":1}'),
        message("countries", 1, 0, '{"name":"a","capital":"C","population":1}'),
    ]
    rows += rows[:1]
    root = make_tables(rows)
    got = {r.index_name: r for r in queries.redundant_writes(spark, root).collect()}["countries"]
    # name keeps its case in the document, so "a" differs from "A" though the id is the same.
    assert (got.messages, got.distinct_versions, got.redundant) == (4, 3, 1)
