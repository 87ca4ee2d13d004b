"""Message-level reports: decoding, parsing, contract checks and outcome counts.

Each function takes a :class:`Workload` and returns a DataFrame with one row per distinct
message position or per topic. Row-level results are computed on every message row and then
deduplicated on the narrow result columns, so replayed copies are collapsed without
shuffling payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.payload import decode_utf8
from topicforge.operators.validate import POSITION
from topicforge.plans.streams import new_folder
from topicforge.plans.workload import Workload
from topicforge.sources.tables import MESSAGE_COLUMNS, append_new


def received_count(w: Workload) -> DataFrame:
    """Messages per topic before validation: all rows, distinct positions and replayed copies."""
    per_position = w.messages().groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_position.groupBy("topic")
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("received"))
        .withColumn("replayed", F.col("rows") - F.col("received"))
        .select("topic", "rows", "received", "replayed")
    )


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """received, accepted, invalid_json, invalid_schema per topic from one row per position."""
    return outcomes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "invalid_json").alias("invalid_json"),
        F.count_if(F.col("outcome") == "invalid_schema").alias("invalid_schema"),
    )


def validation_counts(w: Workload) -> DataFrame:
    """Outcome counts per topic in one pass; each position counted once."""
    return outcome_counts(w.outcomes())


def dedupe_replayed_messages(w: Workload) -> DataFrame:
    """The message export with replayed copies removed: one row per (topic, partition, offset).

    Copies of a position are identical, so a distinct over all columns keeps exactly one of them.
    """
    return w.messages().select(*MESSAGE_COLUMNS).distinct()


def decode_payloads(w: Workload) -> DataFrame:
    """Value bytes as UTF-8 text with replacement, and whether any byte was replaced."""
    df = w.messages().select(
        *POSITION,
        decode_utf8(F.col("value")).alias("payload"),
        F.coalesce(~F.is_valid_utf8(F.col("value").cast("string")), F.lit(False)).alias("bad_bytes"),
    )
    return df.distinct()


def parse_messages(w: Workload) -> DataFrame:
    """Whether each payload is one JSON object, and its number of distinct top-level keys."""
    return w.classified().select(*POSITION, "is_object", "n_keys").distinct()


def unknown_field_report(w: Workload) -> DataFrame:
    """Top-level keys of each JSON object that its topic's contract does not allow, input order."""
    df = w.classified().where(F.col("is_object"))
    return df.select(*POSITION, "unknown", F.size("unknown").cast("int").alias("n_unknown")).distinct()


def required_field_check(w: Workload) -> DataFrame:
    """First required field (by ordinal) of each JSON object that is missing, null or mistyped."""
    return w.classified().where(F.col("is_object")).select(*POSITION, "failed_field").distinct()


def classify_messages(w: Workload) -> DataFrame:
    """Outcome, reason and detail of every distinct message, first failing check winning."""
    return w.classified().select(*POSITION, "outcome", "reason", "detail").distinct()


def skip_empty_documents(w: Workload) -> DataFrame:
    """Accepted messages whose object has at least one key, with that key count."""
    df = w.classified().where((F.col("outcome") == "accepted") & (F.col("n_keys") > 0))
    return df.select(*POSITION, "n_keys").distinct()


def normalize_accepted_json(w: Workload) -> DataFrame:
    """Each accepted document written as compact JSON (last value of repeated keys kept)."""
    df = w.classified().where(F.col("outcome") == "accepted")
    return df.select(*POSITION, F.to_json(F.col("v")).alias("doc")).distinct()


def message_audit_log(w: Workload) -> DataFrame:
    """Every distinct message with its envelope, decoded key and payload, and outcome."""
    df = w.classified().select(
        *POSITION,
        "timestamp",
        decode_utf8(F.col("key")).alias("key"),
        "payload",
        "outcome",
    )
    return df.distinct()


def keep_audit_log(w: Workload, table: str | None = None) -> DataFrame:
    """Append the received messages to the audit ``table`` (a new one by default), each once; returns it."""
    return append_new(message_audit_log(w), table or new_folder(w, "audit"), POSITION)


# Reference SQL (DuckDB dialect) stating what the reports above return; the tests compare.

RECEIVED_COUNT_SQL = """
SELECT topic, count(*) AS rows,
       count(DISTINCT (partition, "offset")) AS received,
       count(*) - count(DISTINCT (partition, "offset")) AS replayed
FROM messages GROUP BY topic
"""

DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp, timestamp_type, key, value FROM messages
"""
