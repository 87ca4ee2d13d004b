"""The documents of a folder of tables as plain Python values, for tests that compare jobs with plain versions."""

from __future__ import annotations


def read_contracts(spark, path):
    found = {}
    for r in spark.read.parquet(path).collect():
        found.setdefault(r.contract, []).append((r.field, r.ordinal, r.json_type, r.required))
    return found


def latest(rows):
    """Of (partition, offset, timestamp) rows, the newest: per partition the highest offset, then the latest time."""
    last = {}
    for row in rows:
        last[row[0]] = max(last.get(row[0], row), row, key=lambda r: r[1])
    return max(last.values(), key=lambda r: (r[2], r[0]))
