"""Past states of the indexes against plain versions on the medium tables."""

from __future__ import annotations

import json

import numpy as np
import pytest

from topicforge.operators.sequence import previous_row, running_total


def test_totals_and_previous_rows_of_groups_over_many_ranges(spark):
    rows = [(g, float(n * 7 % 100), n, n % 5) for g in ("a", "b") for n in range(100 if g == "a" else 3)]
    df = spark.createDataFrame(rows, "g string, x double, n int, v int").repartition(5)
    order = lambda g: sorted((r for r in rows if r[0] == g), key=lambda r: r[1:3])
    totals, before = {}, {}
    for g in ("a", "b"):
        for i, r in enumerate(order(g)):
            totals[g, r[2]] = sum(o[3] for o in order(g)[: i + 1])
            before[g, r[2]] = order(g)[i - 1][2] if i else None
    assert {(r.g, r.n): r.total for r in running_total(df, ["g"], ["x", "n"], "v", "total").collect()} == totals
    assert {(r.g, r.n): r.p and r.p.n for r in previous_row(df, ["g"], ["x", "n"], ["n", "v"], "p").collect()} == before


def number(declared, value):
    """A typed value as the double that range searches compare; None if it cannot be typed."""
    if declared != "date" and (not isinstance(value, (int, float)) or isinstance(value, bool)):
        return None
    return float(np.float32(value)) if declared == "float" else float(int(value)) if declared in ("long", "integer") else float(value)
