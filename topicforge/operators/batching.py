"""Write batches: by count, by time slot, and by count-or-timeout.

Inputs are narrow rows ``topic, partition, offset, timestamp`` with one row per position.

* ``count_batches``: every ``n`` messages of a topic partition in offset order.
* ``timeout_batches``: fixed slots of ``t_ms`` milliseconds of the message timestamp.
* ``count_or_timeout_batches``: a batch closes at ``n`` messages, or when a message arrives at
  or after the deadline of the batch (its first message's timestamp + ``t_ms``).

The count-or-timeout rule is sequential: where a batch starts depends on where the previous
one started. It is computed as a chunked scan so that no topic partition is processed whole
by one task: partitions are cut into chunks of ``chunk`` consecutive messages; for each chunk
and each of the ``n`` possible states on entry (where the first batch starting in the chunk
begins), the state on exit and the number of batches started follow from where a batch starting at
each row would end, which shifted comparisons of whole columns give. The
per-partition composition of these small transfer tables fixes each chunk's real entry state,
and a last pass numbers the batches inside each chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.operators.sequence import rank_within

PARTITION = ["topic", "partition"]
BATCH_SIZE = 5
TIMEOUT_MS = 3000
CHUNK_ROWS = 262_144


def count_batches(rows: DataFrame, n: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_no`` (0-based) and ``batch_size``: batches of ``n`` in offset order per partition."""
    ranked = rank_within(rows, PARTITION, "offset")
    totals = rows.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("__total"))
    out = ranked.withColumn("batch_no", F.floor((F.col("rank") - 1) / n).cast("bigint"))
    out = out.join(totals, PARTITION)
    size = F.least(F.lit(n), F.col("__total") - F.col("batch_no") * n).cast("int")
    return out.withColumn("batch_size", size).drop("__total")


def timeout_batches(rows: DataFrame, t_ms: int = TIMEOUT_MS) -> DataFrame:
    """Add ``slot_start`` (start of the ``t_ms`` slot holding the timestamp) and ``batch_size``."""
    slot = F.floor(F.unix_millis("timestamp") / t_ms) * t_ms
    out = rows.withColumn("slot_start", F.timestamp_millis(slot.cast("bigint")))
    # Sizes come from a map-side-combined count joined back, so a burst of messages sharing one
    # slot is never gathered into a single window task.
    sizes = out.groupBy(*PARTITION, "slot_start").agg(F.count(F.lit(1)).cast("int").alias("batch_size"))
    return out.join(sizes, [*PARTITION, "slot_start"])


def following_starts(ts: np.ndarray, n: int, t_ms: int) -> np.ndarray:
    """For a batch starting at each position, where the next one starts: at most ``n`` rows ahead."""
    ahead = np.full(len(ts), n)
    for k in range(min(n, len(ts)) - 1, 0, -1):
        ahead[:-k][ts[k:] >= ts[:-k] + t_ms] = k
    return np.minimum(np.arange(len(ts)) + ahead, len(ts))


def starts_from(entry: int, following: np.ndarray) -> np.ndarray:
    """All batch starts once one is at ``entry``, and the end of the rows; each round doubles how many are known."""
    jump, found = np.r_[following, len(following)], np.array([entry])
    while found[-1] < len(following):
        found, jump = np.r_[found, jump[found]], jump[jump]
    return found[: np.searchsorted(found, len(following)) + 1]


def _transfer(n: int, t_ms: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["halo", "pos"])
        own = int((~pdf["halo"]).sum())
        following, out, key = following_starts(pdf["ts_ms"].to_numpy(), n, t_ms), [], pdf.iloc[0]
        for entry in range(min(n, own)):
            starts = starts_from(entry, following)
            started = int(np.searchsorted(starts, own))
            out.append((key["topic"], key["partition"], key["chunk"], entry, int(starts[started]) - own, started))
        return pd.DataFrame(out, columns=["topic", "partition", "chunk", "entry", "exit", "started"])

    return fn


def _compose(chunk: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        table = {(r.chunk, r.entry): (r.exit, r.started) for r in pdf.itertuples()}
        chunks = sorted(pdf["chunk"].unique())
        entry, base, out = 0, 0, []
        key = pdf.iloc[0]
        for c in chunks:
            out.append((key["topic"], key["partition"], c, entry, base))
            if (c, entry) in table:
                exit_, started = table[(c, entry)]
                entry, base = exit_, base + started
            else:
                # The open batch covers this whole (full) chunk: no batch starts here.
                entry -= chunk
        return pd.DataFrame(out, columns=["topic", "partition", "chunk", "entry", "base"])

    return fn


def _assign(n: int, t_ms: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        entry, base = int(pdf["entry"].iloc[0]), int(pdf["base"].iloc[0])
        following = following_starts(pdf["ts_ms"].to_numpy(), n, t_ms)
        starts = np.zeros(len(pdf) + 1, bool)
        starts[starts_from(min(entry, len(pdf)), following)] = True
        batch = base - 1 + np.cumsum(starts[:-1])
        return pd.DataFrame(
            {
                "topic": pdf["topic"].to_numpy(),
                "partition": pdf["partition"].to_numpy(),
                "offset": pdf["offset"].to_numpy(),
                "batch_no": batch.astype("int64"),
            }
        )

    return fn


def count_or_timeout_batches(
    rows: DataFrame, n: int = BATCH_SIZE, t_ms: int = TIMEOUT_MS, chunk: int = CHUNK_ROWS
) -> DataFrame:
    """``topic, partition, offset, batch_no, batch_size`` under the count-or-timeout rule."""
    ranked = rank_within(rows.select(*PARTITION, "offset", "timestamp"), PARTITION, "offset")
    ranked = ranked.select(
        *PARTITION,
        "offset",
        F.unix_millis("timestamp").alias("ts_ms"),
        F.floor((F.col("rank") - 1) / chunk).cast("bigint").alias("chunk"),
        ((F.col("rank") - 1) % chunk).cast("bigint").alias("pos"),
    )
    main = ranked.withColumn("halo", F.lit(False))
    # Each chunk also sees the n - 1 rows that follow it (its halo), which may span several
    # chunks when chunks are shorter than a batch.
    r = F.col("chunk") * chunk + F.col("pos")
    first_served = F.greatest(F.lit(0), F.ceil((r - (n - 2)) / chunk) - 1)
    halo = (
        ranked.where(F.col("chunk") > 0)
        .withColumn("served", F.explode(F.sequence(first_served.cast("bigint"), F.col("chunk") - 1)))
        .where((F.col("served") < F.col("chunk")) & (r - (F.col("served") + 1) * chunk <= n - 2))
        .select(
            *PARTITION,
            "offset",
            "ts_ms",
            F.col("served").alias("chunk"),
            (r - (F.col("served") + 1) * chunk).alias("pos"),
            F.lit(True).alias("halo"),
        )
    )
    transfer_schema = "topic string, partition int, chunk bigint, entry bigint, exit bigint, started bigint"
    transfers = main.unionByName(halo).groupBy(*PARTITION, "chunk").applyInPandas(_transfer(n, t_ms), transfer_schema)
    plan = transfers.groupBy(*PARTITION).applyInPandas(
        _compose(chunk), "topic string, partition int, chunk bigint, entry bigint, base bigint"
    )
    joined = main.join(plan, [*PARTITION, "chunk"])
    assigned = joined.groupBy(*PARTITION, "chunk").applyInPandas(
        _assign(n, t_ms), "topic string, partition int, offset bigint, batch_no bigint"
    )
    size = F.count(F.lit(1)).over(Window.partitionBy(*PARTITION, "batch_no"))
    return assigned.withColumn("batch_size", size.cast("int"))
