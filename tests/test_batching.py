"""Batching and sequence operators against brute-force versions, with tiny buckets and chunks
so that bucket and chunk boundaries are crossed many times."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from topicforge.operators import batching
from topicforge.operators.sequence import next_within, rank_within, running_max_before

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def random_rows(seed: int, partitions: int = 3, n: int = 60):
    rng = random.Random(seed)
    rows = []
    for p in range(partitions):
        offset, clock = 0, 0.0
        for _ in range(n + p * 7):
            offset += rng.choice([1, 1, 1, 2, 5])
            clock += rng.choice([0.1, 0.5, 1.0, 2.5, 4.0])
            late = rng.random() < 0.1
            ts = clock - (rng.uniform(1, 6) if late else 0)
            rows.append(("t", p, offset, T0 + timedelta(seconds=ts)))
    return rows


def brute_count_or_timeout(rows, n, t_ms):
    out = {}
    by_part = {}
    for topic, p, off, ts in rows:
        by_part.setdefault((topic, p), []).append((off, int(ts.timestamp() * 1000)))
    for key, items in by_part.items():
        items.sort()
        batch, count, deadline = -1, 0, 0
        for off, ms in items:
            if count == 0 or count >= n or ms >= deadline:
                batch, count, deadline = batch + 1, 1, ms + t_ms
            else:
                count += 1
            out[(*key, off)] = batch
    sizes = {}
    for k, b in out.items():
        sizes[(k[0], k[1], b)] = sizes.get((k[0], k[1], b), 0) + 1
    return {k: (b, sizes[(k[0], k[1], b)]) for k, b in out.items()}


@pytest.mark.parametrize("chunk", [1, 4, 7, 1000])
def test_count_or_timeout_matches_sequential_rule(spark, chunk):
    rows = random_rows(seed=chunk)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    got = batching.count_or_timeout_batches(df, n=5, t_ms=3000, chunk=chunk).collect()
    expected = brute_count_or_timeout(rows, 5, 3000)
    assert {(r.topic, r.partition, r.offset): (r.batch_no, r.batch_size) for r in got} == expected


def test_count_batches(spark):
    rows = random_rows(seed=3)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    got = batching.count_batches(df, n=5).collect()
    by_part = {}
    for _, p, off, _ts in rows:
        by_part.setdefault(p, []).append(off)
    for r in got:
        offs = sorted(by_part[r.partition])
        i = offs.index(r.offset)
        assert r.batch_no == i // 5
        assert r.batch_size == min(5, len(offs) - (i // 5) * 5)


def test_sequence_helpers_cross_buckets(spark):
    rows = random_rows(seed=11)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    df = df.selectExpr("topic", "partition", "offset", "unix_micros(timestamp) AS us")
    ranked = {(r.partition, r.offset): r.rank for r in rank_within(df, ["topic", "partition"], "offset", bits=2).collect()}
    nxt = {(r.partition, r.offset): r.next for r in next_within(df, ["topic", "partition"], "offset", bits=2).collect()}
    mx = {
        (r.partition, r.offset): r.m
        for r in running_max_before(df, ["topic", "partition"], "offset", "us", "m", bits=2).collect()
    }
    by_part = {}
    for _, p, off, ts in rows:
        by_part.setdefault(p, []).append((off, int(ts.timestamp() * 1_000_000)))
    for p, items in by_part.items():
        items.sort()
        best = None
        for i, (off, us) in enumerate(items):
            assert ranked[(p, off)] == i + 1
            assert nxt[(p, off)] == (items[i + 1][0] if i + 1 < len(items) else None)
            assert mx[(p, off)] == best
            best = us if best is None else max(best, us)
