"""The logged searches against a brute-force evaluation over the current documents."""

from __future__ import annotations

import json
import math

from conftest import MEDIUM, message

from topicforge.plans import queries
from topicforge.plans.search import _field, covering_blocks


def sort_value(v):
    if isinstance(v, str):
        return v.encode("utf-8")
    return v


def brute_force(spark, root):
    log = spark.read.parquet(f"{root}/search_log.parquet").collect()
    docs = {}
    out = {}
    for req in log:
        if req.index_name not in docs:
            docs[req.index_name] = getattr(queries, f"ingest_{req.index_name}")(spark, root).collect()
        rf, sf = _field(req.range_field), _field(req.sort_field)
        lo = -math.inf if req.gte is None else req.gte
        hi = math.inf if req.lte is None else req.lte
        matches = [d for d in docs[req.index_name] if d[rf] is not None and lo <= float(d[rf]) <= hi]
        desc = (req.sort_order or "asc").lower() == "desc"
        with_value = [d for d in matches if d[sf] is not None]
        without = [d for d in matches if d[sf] is None]
        with_value.sort(key=lambda d: d["_id"].encode("utf-8"))
        with_value.sort(key=lambda d: sort_value(d[sf]), reverse=desc)
        without.sort(key=lambda d: d["_id"].encode("utf-8"))
        ordered = with_value + without
        start = req.from_rank or 0
        size = 10 if req.size is None else req.size
        for rank in range(start + 1, min(start + size, len(ordered)) + 1):
            out[(req.request_id, rank)] = (ordered[rank - 1]["_id"], len(ordered))
    return out


def test_batch_range_search_matches_brute_force(spark):
    got = {(r.request_id, r.rank): (r._id, r.total) for r in queries.batch_range_search(spark, MEDIUM).collect()}
    expected = brute_force(spark, MEDIUM)
    assert got == expected


def test_few_blocks_cover_any_range(spark):
    ends = [(lo, hi) for lo in range(20) for hi in range(lo + 1, 21)]
    rows = spark.createDataFrame(ends, "lo bigint, hi bigint").withColumn("blocks", covering_blocks(4)).collect()
    for r in rows:
        covered = [p for b in r.blocks for p in range(b.block << 2 * b.level, b.block + 1 << 2 * b.level)]
        assert sorted(covered) == list(range(r.lo, r.hi)) and len(r.blocks) <= 3 * (r.hi - r.lo).bit_length()


# Made-up countries: very many share one population, some lack a capital of their own.
def test_runs_of_equal_values_are_searched_by_blocks(spark, make_tables):
    people = [5] * 40 + list(range(10))
    rows = [message("countries", 0, i, json.dumps({"name": f"N{i}", "capital": f"C{i % 7}", "population": n})) for i, n in enumerate(people)]
    schema = "request_id bigint, requested_at timestamp, index_name string, range_field string, gte double, lte double, sort_field string, sort_order string, size int, from_rank int"
    asked = [(n, None, index, field, gte, lte, "capital.keyword", order, size, skip) for n, (index, field, gte, lte, order, size, skip) in enumerate([
        ("countries", "population", 5.0, 5.0, "desc", 3, 20), ("countries", "population", None, 4.5, None, None, None),
        ("countries", "population", 9.0, 1.0, None, 5, 0), ("countries", "nothing", None, None, None, 5, 0), ("strangers", "population", None, None, None, 5, 0),
    ])]
    root = make_tables(rows, {"search_log": spark.createDataFrame(asked, schema)})
    got = {(r.request_id, r.rank): (r._id, r.total) for r in queries.batch_range_search(spark, root).collect()}
    order = sorted((i for i, n in enumerate(people) if n == 5), key=lambda i: (-(i % 7), f"n{i}"))
    few = sorted((i for i, n in enumerate(people) if n < 4.5), key=lambda i: (i % 7, f"n{i}"))
    assert got == {(0, r + 1): (f"n{order[r]}", 41) for r in range(20, 23)} | {(1, r + 1): (f"n{i}", 5) for r, i in enumerate(few)}
