"""Jobs over several indexes against plain versions, on the medium tables and on made-up hierarchies."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from topicforge.operators.hierarchy import reporting_lines


def lines_of(parents):
    """(parent, depth, top, below) of every node, by walking up from each."""
    below, found = Counter(), {}
    for node in parents:
        line, at = [], node
        while parents[at] is not None and parents[at] not in line:
            at = parents[at]
            line.append(at)
        below.update(set(line) - {node})
        found[node] = (parents[node], len(line), at) if parents[at] is None else (parents[node], None, None)
    return {node: (*row, below[node]) for node, row in found.items()}


def test_lines_of_deep_wide_and_circular_hierarchies(spark):
    deal = random.Random(2)
    chain = {i: i - 1 if i else None for i in range(150)}
    tree = {1000 + i: 1000 + deal.randrange(i) if i else None for i in range(200)}
    rings = {2000: 2000, 2001: 2002, 2002: 2001, **{2100 + i: 2100 + (i + 1) % 37 for i in range(37)}}
    tails = {3000 + i: deal.choice([2000, 2001, 2105, *range(3000, 3000 + i)]) for i in range(60)}
    parents = {**chain, **tree, **rings, **tails}
    got = reporting_lines(spark.createDataFrame(list(parents.items()), "node bigint, parent bigint")).collect()
    assert {r.node: tuple(r)[1:] for r in got} == lines_of(parents)
    assert reporting_lines(spark.createDataFrame([], "node string, parent string")).count() == 0


def listed(value):
    return value if isinstance(value, list) else [] if value is None else [value]
