"""Reports whose result plain SQL states, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from conftest import MEDIUM

from topicforge.plans import queries
from topicforge.plans.oracle import ORACLE_SQL

TABLES = ["messages", "offset_commits", "bulk_responses", "field_contracts", "index_mappings"]


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def as_set(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{MEDIUM}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, duck, name):
    df = getattr(queries, name)(spark, MEDIUM)
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    columns = [d[0] for d in duck.description]
    assert columns == df.columns
    assert as_set(df.collect()) == as_set(expected)
