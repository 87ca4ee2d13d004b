"""Live count-or-timeout write batches with Structured Streaming state.

Per (topic, partition) the state holds the open batch: at most ``n - 1`` accepted messages, the
processing time it opened, the next batch number, and the offsets seen so far as ranges, so that
replayed copies are skipped and messages that arrive out of order are not. Each micro-batch first
flushes an open batch whose time is over, then appends the new accepted messages in offset order,
emits every batch that reaches ``n`` messages, and keeps the rest open with a processing-time
timeout of ``t_ms`` from the moment the batch opened. State lives in the checkpoint, so open
batches carry across micro-batches and restarts.
"""

from __future__ import annotations

import time
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = "topic string, partition int, offset bigint, batch_no bigint, batch_size int, flushed_by string"
STATE_SCHEMA = "offsets array<bigint>, opened_ms bigint, next_batch bigint, seen array<bigint>"


def _emit(key, offsets: list[int], batch_no: int, reason: str) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "topic": [key[0]] * len(offsets),
            "partition": [key[1]] * len(offsets),
            "offset": offsets,
            "batch_no": [batch_no] * len(offsets),
            "batch_size": [len(offsets)] * len(offsets),
            "flushed_by": [reason] * len(offsets),
        }
    )


def add_seen(seen: list[int], offsets: list[int]) -> tuple[list[int], list[int]]:
    """Offsets not in ``seen`` (ascending bounds: start, end, start, end ...), and ``seen`` with them."""
    new = [o for o in sorted(set(offsets)) if bisect_right(seen, o) % 2 == 0]
    merged: list[int] = []
    for start, end in sorted([*zip(seen[::2], seen[1::2], strict=True), *((o, o + 1) for o in new)]):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return new, merged


def flush_batches(n: int, t_ms: int):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        offsets, opened_ms, next_batch, seen = state.get if state.exists else ([], 0, 0, [])
        offsets, now_ms = list(offsets), int(time.time() * 1000)
        if offsets and (state.hasTimedOut or now_ms >= opened_ms + t_ms):
            yield _emit(key, offsets, next_batch, "timeout")
            offsets, next_batch = [], next_batch + 1
        accepted: dict[int, bool] = {}
        for pdf in [] if state.hasTimedOut else pdfs:
            accepted.update(zip(pdf["offset"].astype(int).tolist(), pdf["accepted"].tolist(), strict=True))
        new, seen = add_seen(list(seen), list(accepted))
        for off in new:
            if not accepted[off]:
                continue
            if not offsets:
                opened_ms = now_ms
            offsets.append(off)
            if len(offsets) == n:
                yield _emit(key, offsets, next_batch, "count")
                offsets, next_batch = [], next_batch + 1
        state.update((offsets, opened_ms, next_batch, seen))
        if offsets:
            state.setTimeoutDuration(max(1, opened_ms + t_ms - now_ms))

    return fn


def live_batches(received: DataFrame, n: int = 5, t_ms: int = 3000) -> DataFrame:
    """Streaming batches of accepted messages, of all ``received`` (topic, partition, offset, accepted)."""
    return received.groupBy("topic", "partition").applyInPandasWithState(
        flush_batches(n, t_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )


__all__ = ["live_batches", "GroupStateTimeout"]
