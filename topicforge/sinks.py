"""Bulk writes of documents to an external index, with bounded retries.

Each write batch becomes one bulk request: an action line and a document line per document,
newline-delimited. A request is sent up to ``max_attempts`` times; after a failed attempt the
writer waits ``backoff_s`` times the attempt number (1 s, then 2 s by default). A request still
failing after the last attempt raises, which fails the Spark task and so the job: documents
are never dropped silently. Writes are keyed by ``_id``, so a task retried by Spark resends
documents already written without changing the index.

A transport is any object with ``send(index, body) -> list[bool]`` (one success flag per
item) and, if it holds something open, ``close()``. It is created on the executors by a picklable factory, one per partition.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RESULT_SCHEMA = (
    "topic string, partition int, batch_no bigint, batch_id string, items int, attempts int, ok boolean"
)

# Columns that tell the requests apart.
REQUEST = ["topic", "partition", "batch_no"]


class BulkRequestFailed(RuntimeError):
    """A bulk request failed on every attempt."""


class FileTransport:
    """Writes bulk request bodies to NDJSON files under ``folder``, one file per index and task.

    ``folder`` is a local path or any URI Arrow's filesystem layer opens (for example a shared
    object store), so executors on different machines write to the same place. Useful to stage
    bulk files for a loader, and as the offline sink of tests and examples.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self._files: dict[str, object] = {}

    def send(self, index: str, body: str) -> list[bool]:
        from pyarrow import fs

        if index not in self._files:
            store, root = fs.FileSystem.from_uri(self.folder if "://" in self.folder else os.path.abspath(self.folder))
            store.create_dir(f"{root.rstrip('/')}/{index}", recursive=True)
            self._files[index] = store.open_output_stream(f"{root.rstrip('/')}/{index}/{uuid.uuid4().hex}.ndjson")
        self._files[index].write(body.encode("utf-8"))
        return [True] * (body.count("\n") // 2)

    def close(self) -> None:
        for file in self._files.values():
            file.close()
        self._files = {}


def send_with_retry(
    transport, index: str, body: str, max_attempts: int, backoff_s: float, sleep: Callable[[float], None] = time.sleep
) -> int:
    """Send one request; returns the attempts used or raises :class:`BulkRequestFailed`.

    An attempt fails if any item fails or the transport raises, whatever its client library raises.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be at least 1")
    error = None
    for attempt in range(1, max_attempts + 1):
        try:
            if all(transport.send(index, body)):
                return attempt
        except Exception as e:
            error = e
        if attempt < max_attempts:
            sleep(backoff_s * attempt)
    raise BulkRequestFailed(f"bulk request to {index!r} failed after {max_attempts} attempts") from error


def write_partitions(make_transport: Callable[[], object], max_attempts: int, backoff_s: float):
    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        try:
            yield from send_batches(batches, transport, max_attempts, backoff_s)
        finally:
            if hasattr(transport, "close"):
                transport.close()

    return fn


def send_batches(batches: Iterator[pd.DataFrame], transport, max_attempts: int, backoff_s: float) -> Iterator[pd.DataFrame]:
    """Send every request as soon as its rows are complete; the last one may continue in the next Arrow batch."""
    pending: pd.DataFrame | None = None
    for pdf in batches:
        pending = pdf if pending is None else pd.concat([pending, pdf], ignore_index=True)
        keys = pending[REQUEST].drop_duplicates()
        if len(keys) <= 1:
            continue
        last = tuple(keys.iloc[-1])
        done_mask = ~(
            (pending["topic"] == last[0]) & (pending["partition"] == last[1]) & (pending["batch_no"] == last[2])
        )
        yield _send_groups(pending[done_mask], transport, max_attempts, backoff_s)
        pending = pending[~done_mask]
    if pending is not None and len(pending):
        yield _send_groups(pending, transport, max_attempts, backoff_s)


def _send_groups(pdf: pd.DataFrame, transport, max_attempts: int, backoff_s: float) -> pd.DataFrame:
    """Send the requests that ``pdf`` holds whole, in the order in which they come.

    Requests are small and many, so rows are put in order together and a request is a slice of their lines.
    """
    number = pdf.groupby(REQUEST, sort=False).ngroup().to_numpy()
    order = np.lexsort((pdf["offset"].to_numpy(), number))
    order = order[number[order] >= 0]
    pdf, number = pdf.iloc[order], number[order]
    lines = [f"{a}\n{d}\n" for a, d in zip(pdf["action"], pdf["document"])]
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    ends = np.append(starts[1:], len(pdf))
    sent = pdf.iloc[starts][[*REQUEST, "batch_id"]].reset_index(drop=True)
    attempts = [
        send_with_retry(transport, topic, "".join(lines[start:end]), max_attempts, backoff_s)
        for topic, start, end in zip(sent["topic"], starts, ends[: len(starts)])
    ]
    return sent.assign(items=ends[: len(starts)] - starts, attempts=attempts, ok=True)


def bulk_write(
    lines: DataFrame,
    make_transport: Callable[[], object],
    max_attempts: int = 3,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Send ``lines`` (topic, partition, offset, batch_no, batch_id, action, document) as bulk
    requests, one per (topic, partition, batch_no); returns one result row per request.

    Batches are spread over tasks by their key, so a hot topic partition is split across many
    tasks; rows of one batch stay together and in offset order.
    """
    keyed = lines.repartition("topic", "partition", "batch_no").sortWithinPartitions(
        "topic", "partition", "batch_no", "offset"
    )
    return keyed.mapInPandas(write_partitions(make_transport, max_attempts, backoff_s), RESULT_SCHEMA)
