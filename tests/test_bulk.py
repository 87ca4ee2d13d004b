"""Bulk requests: bounded retries with linear back-off, and the partition writer."""

from __future__ import annotations

import json
import os
import time

import pandas as pd
import pytest
from topicforge.sinks import BulkRequestFailed, FileTransport, bulk_write, send_batches, send_with_retry


class Flaky:
    """Fails the first ``failures`` requests, then accepts every item."""

    def __init__(self, failures: int, error=ConnectionError):
        self.failures, self.error = failures, error
        self.calls = 0

    def send(self, index, body):
        self.calls += 1
        if self.calls <= self.failures:
            raise self.error("made-up outage for the test")
        return [True] * (body.count("\n") // 2)


def test_two_failures_then_success():
    waits = []
    t = Flaky(2)
    assert send_with_retry(t, "idx", "a\nb\n", 3, 1.0, waits.append) == 3
    assert waits == [1.0, 2.0] and t.calls == 3


def test_errors_of_a_client_library_are_retried():
    class ClientError(Exception):
        pass

    assert send_with_retry(Flaky(1, ClientError), "idx", "a\nb\n", 3, 0.0) == 2
    with pytest.raises(BulkRequestFailed) as failure:
        send_with_retry(Flaky(3, ClientError), "idx", "a\nb\n", 3, 0.0)
    assert isinstance(failure.value.__cause__, ClientError)


def test_three_failures_raise():
    waits = []
    with pytest.raises(BulkRequestFailed):
        send_with_retry(Flaky(3), "idx", "a\nb\n", 3, 1.0, waits.append)
    assert waits == [1.0, 2.0]


def test_item_failure_counts_as_failed_attempt():
    class Rejecting:
        def send(self, index, body):
            return [True, False]

    with pytest.raises(BulkRequestFailed):
        send_with_retry(Rejecting(), "idx", "a\nb\nc\nd\n", 2, 0.0, lambda s: None)
    with pytest.raises(ValueError):
        send_with_retry(Rejecting(), "idx", "", 0, 0.0, lambda s: None)


def test_partition_writer_sends_one_request_per_batch(spark, tmp_path):
    rows = [
        ("t", p, o, o // 5, f"b{p}-{o // 5}", '{"index":{}}', f'{{"o":{o}}}')
        for p in range(3)
        for o in range(23)
    ]
    lines = spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, batch_no bigint, batch_id string, action string, document string"
    )
    folder = str(tmp_path / "bulk")
    result = bulk_write(lines, lambda: FileTransport(folder), 3, 0.0).collect()
    assert len(result) == 3 * 5 and all(r.ok and r.attempts == 1 for r in result)
    assert sorted(r.items for r in result if r.partition == 0) == [3, 5, 5, 5, 5]
    files = os.listdir(os.path.join(folder, "t"))
    assert 1 <= len(files) <= 8  # one per task, whatever the number of requests
    total_lines = sum(open(os.path.join(folder, "t", f)).read().count("\n") for f in files)
    assert total_lines == 2 * 69


def requests(folder):
    """Action and document of every line pair under ``folder``."""
    lines = [line for path in sorted(folder.glob("*/*.ndjson")) for line in path.read_text().splitlines()]
    return [(json.loads(a)["index"], json.loads(d)) for a, d in zip(lines[::2], lines[1::2], strict=True)]


def test_many_small_requests_cost_little_each():
    requests = 20_000
    rows = [("t", 0, 2 * i + o, i, f"b{i}", f"a{i}", f"d{o}") for i in range(requests) for o in (1, 0)]
    pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "batch_no", "batch_id", "action", "document"])
    sent = []

    class Kept:
        def send(self, index, body):
            sent.append(body)
            return [True]

    start = time.process_time()
    results = pd.concat(send_batches(iter([pdf[:10_001], pdf[10_001:]]), Kept(), 3, 0.0))
    assert time.process_time() - start < 3
    assert sent == [f"a{i}\nd0\na{i}\nd1\n" for i in range(requests)]
    assert list(results["batch_no"]) == list(range(requests)) and set(results["items"]) == {2}
