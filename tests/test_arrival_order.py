"""Messages that arrive late or out of order are neither lost nor put in the wrong batch."""

from __future__ import annotations

import json
import time

import pandas as pd
import pytest
from conftest import MESSAGE_SCHEMA, message

from topicforge.plans import queries
from topicforge.plans.workload import Workload
from topicforge.sources.topic import file_stream
from topicforge.streaming.batches import add_seen, flush_batches
from topicforge.streaming.counters import outcome_deltas, run_counter


class State:
    """A group's state as the stream keeps it between micro-batches."""

    def __init__(self, value=None, timed_out=False):
        self.get, self.exists, self.hasTimedOut = value, value is not None, timed_out

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def arrive(state, offsets, n=5, t_ms=200):
    frame = pd.DataFrame({"offset": offsets, "accepted": [True] * len(offsets)})
    return [(b.offset.tolist(), b.flushed_by[0]) for b in flush_batches(n, t_ms)(("countries", 0), iter([frame]), state)]


def test_overdue_batch_is_flushed_before_new_messages_join():
    now = int(time.time() * 1000)
    assert arrive(State(([1, 2], now - 600, 0, [1, 3])), [3]) == [([1, 2], "timeout")]
    assert arrive(State(([1, 2], now, 0, [1, 3])), [3], t_ms=60_000) == []


def test_late_offsets_count_and_copies_do_not():
    state = State()
    assert arrive(state, [11, 12]) == []
    assert arrive(state, [3, 11, 12, 4, 5], t_ms=60_000) == [([11, 12, 3, 4, 5], "count")]
    assert add_seen([1, 4, 6, 7], [0, 2, 4, 5, 9]) == ([0, 4, 5, 9], [0, 7, 9, 10])


def test_counters_take_files_in_any_order(spark, make_tables, tmp_path):
    # Made-up messages; the file of the higher offsets comes first.
    rows = [message("countries", 0, o, json.dumps({"name": f"N{o}", "capital": "C", "population": o})) for o in range(20)]
    w = Workload(spark, make_tables(rows))
    for name, part in (("a", rows[12:]), ("b", rows[:14])):
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "export" / name))
        stream = file_stream(spark, str(tmp_path / "export/*"), files_per_trigger=1)
        query, counter = run_counter(spark, stream, str(tmp_path / "counters"), w.contracts, outcome_deltas)
        query.awaitTermination()
    assert [tuple(r) for r in counter.totals(["topic"], ["received", "accepted"]).collect()] == [("countries", 20, 20)]


def test_topic_without_index_is_an_error(spark, make_tables):
    root = make_tables([message("unheard_of", 0, 0, "{}")])
    with pytest.raises(ValueError, match="unheard_of"):
        queries.ingest_all_topics(spark, root)
