"""Streaming jobs over a message export read as a file stream.

Each job writes under a new folder of the session's work root (``spark.checkpoint.dir``),
runs until the available input is consumed, and returns the table it maintains.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.operators.upsert import latest_keys_with_versions
from topicforge.operators.validate import POSITION, classify
from topicforge.plans.ingest import IngestJob
from topicforge.plans.workload import Workload
from topicforge.session import work_root
from topicforge.sources.topic import MESSAGE_SCHEMA, file_stream
from topicforge.streaming.batches import OUTPUT_SCHEMA, live_batches
from topicforge.streaming.counters import minute_deltas, outcome_deltas, run_counter


def new_folder(w: Workload, job: str) -> str:
    return os.path.join(work_root(w.spark), "topicforge", job, uuid.uuid4().hex)


def messages_path(w: Workload) -> str:
    return os.path.join(w.root, "messages.parquet")


def stream_ingest(w: Workload, topic: str, target: str | None = None, files_per_trigger: int | None = None) -> IngestJob:
    """Ingest ``topic`` from the export read as a stream; returns the job once input is consumed."""
    job = IngestJob(w.spark, topic, w.contracts[topic], w.mapping(topic), target or new_folder(w, f"ingest_{topic}"))
    query = job.start_stream(file_stream(w.spark, messages_path(w), files_per_trigger))
    query.awaitTermination()
    return job


def stream_ingest_countries(w: Workload) -> DataFrame:
    """The countries index maintained by the streaming ingest."""
    return stream_ingest(w, "countries").current()


def stream_ingest_all(w: Workload, target: str | None = None, files_per_trigger: int | None = None) -> dict[str, IngestJob]:
    """Ingest all topics from one subscription, each into its own index under ``target``; returns the jobs.

    The subscription lands every message once, in a folder per topic, and commits to its own checkpoint.
    Each index reads on from there by a stream and checkpoint of its own, so one that stops or fails
    changes no other, and a later call continues all of them where they were. It returns once the input is
    exhausted. A topic without a contract or a loadable mapping is an error, as is a failed index.
    """
    target = target or new_folder(w, "ingest_all")
    landed = os.path.join(target, "_landed")
    writer = file_stream(w.spark, messages_path(w), files_per_trigger).writeStream.format("parquet").partitionBy("topic")
    writer = writer.option("path", landed).option("checkpointLocation", os.path.join(target, "_subscription"))
    writer.trigger(availableNow=True).start().awaitTermination()
    w.require_indexes(w.spark.read.schema(MESSAGE_SCHEMA).parquet(landed))

    jobs = {t: IngestJob(w.spark, t, w.contracts[t], w.mapping(t), target) for t in w.topics}
    queries = []
    for topic, job in jobs.items():
        stream = w.spark.readStream.schema(MESSAGE_SCHEMA).parquet(landed)
        queries.append(job.start_stream(stream.where(F.col("topic") == topic)))
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as e:
            failures.append(e)
    if failures:
        raise failures[0]
    return jobs


def stream_ingest_all_topics(w: Workload) -> DataFrame:
    """The message behind every current document of all indexes, as the streaming ingest keeps them."""
    keys = [job.changes().select(*POSITION, "timestamp", "_id") for job in stream_ingest_all(w).values()]
    latest = latest_keys_with_versions(reduce(DataFrame.unionByName, keys), ["topic", "_id"])
    return latest.select(F.col("topic").alias("index_name"), "_id", F.col("topic").alias("_source_topic"), "partition", "offset", "versions")


def stream_validation_counts(w: Workload) -> DataFrame:
    """Running outcome counters per topic, exact under replayed copies and restarts."""
    base = new_folder(w, "validation_counts")
    query, counter = run_counter(w.spark, file_stream(w.spark, messages_path(w)), base, w.contracts, outcome_deltas)
    query.awaitTermination()
    return counter.totals(["topic"], ["received", "accepted", "invalid_json", "invalid_schema"])


def ingest_rate_per_minute(w: Workload) -> DataFrame:
    """Received and accepted messages per topic and minute of producer time, late ones included."""
    base = new_folder(w, "rate_per_minute")
    query, counter = run_counter(w.spark, file_stream(w.spark, messages_path(w)), base, w.contracts, minute_deltas)
    query.awaitTermination()
    return counter.totals(["topic", "window_start"], ["received", "accepted"])


def stream_count_or_timeout_batches(w: Workload, n: int = 5, t_ms: int = 3000) -> DataFrame:
    """Write batches formed live: flushed at ``n`` accepted messages or ``t_ms`` after opening.

    Runs a micro-batch query with processing-time timeouts until every accepted message has been
    flushed, then stops it. An error of the stream is raised.
    """
    base = new_folder(w, "live_batches")
    stream = classify(file_stream(w.spark, messages_path(w)), w.contracts)
    received = stream.select("topic", "partition", "offset", (F.col("outcome") == "accepted").alias("accepted"))
    out_path = os.path.join(base, "batches")
    query = (
        live_batches(received, n, t_ms)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", os.path.join(base, "_checkpoint"))
        .outputMode("append")
        .trigger(processingTime="1 second")
        .start()
    )
    expected = w.classified().where(F.col("outcome") == "accepted").select("topic", "partition", "offset").distinct().count()
    # With processing-time timeouts the query keeps running no-data micro-batches to fire them,
    # so it never goes idle: poll the sink until every accepted message is flushed, then stop.
    try:
        while query.isActive:
            time.sleep(1.0)
            if query.lastProgress is None:
                continue
            if w.spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).count() >= expected:
                break
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return w.spark.read.parquet(out_path)
