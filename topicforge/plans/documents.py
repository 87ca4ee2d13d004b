"""Document-level jobs: ids, the change log, current documents and their reports."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.operators.upsert import latest_keys_with_versions, latest_per_key, version_counts
from topicforge.operators.validate import POSITION
from topicforge.plans.ingest import OUTCOME_COUNTS, ingest_all
from topicforge.plans.streams import new_folder, stream_ingest, stream_ingest_all
from topicforge.plans.workload import Workload
from topicforge.sources.tables import append_new


def document_ids(w: Workload) -> DataFrame:
    """Id of every accepted message: lower-cased id field text, or the coordinate hash."""
    df = w.accepted_all().select(
        *POSITION,
        "_id",
        F.when(F.col("id_text").isNotNull(), F.lit("field")).otherwise(F.lit("fallback")).alias("id_source"),
    )
    return df.distinct()


def ingest(w: Workload, topic: str, target: str | None = None) -> DataFrame:
    """Ingest ``topic`` into its index under ``target`` (a new folder by default) and return the index table.

    The job keeps its change log, the quarantined messages, the outcome counts and its checkpoint there. A
    later call with the same folder continues from that checkpoint with what has arrived since; one
    that was interrupted is made good without losing or doubling documents.
    """
    return stream_ingest(w, topic, target).current()


def latest_per_id(w: Workload) -> DataFrame:
    """For each (topic, _id): the message that is current after all upserts, and its version count."""
    return latest_keys_with_versions(w.all_changes_keys(), ["topic", "_id"])


def most_updated_documents(w: Workload, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` ids with the most accepted typable versions and their share of the topic."""
    versions = version_counts(w.all_changes_keys(), ["topic", "_id"])
    ranked = versions.withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("versions"), "_id"))
    ).where(F.col("rank") <= k)
    totals = versions.groupBy("topic").agg(F.sum("versions").alias("total"))
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "_id",
        "versions",
        (F.col("versions") / F.col("total")).alias("share"),
    )


def case_collision_report(w: Workload) -> DataFrame:
    """Ids whose accepted messages spell the id field in more than one way."""
    positions = w.accepted_all().where(F.col("id_text").isNotNull()).select(*POSITION, "_id", "id_text").distinct()
    per_spelling = positions.groupBy("topic", "_id", "id_text").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_spelling.groupBy("topic", "_id").agg(
        F.array_sort(F.collect_list("id_text")).alias("spellings"), F.sum("n").alias("messages")
    )
    return per_id.where(F.size("spellings") >= 2).select("topic", "_id", "spellings", "messages")


def key_id_mismatch(w: Workload) -> DataFrame:
    """Accepted messages whose envelope key text differs from the document's id field text."""
    df = w.accepted_all().where(F.col("key").isNotNull())
    df = df.withColumn("key_text", F.make_valid_utf8(F.col("key").cast("string")))
    df = df.where(~F.col("key_text").eqNullSafe(F.col("id_text")))
    return df.select(*POSITION, "key_text", "id_text").distinct()


def approx_distinct_ids(w: Workload) -> DataFrame:
    """Per topic: exact accepted message count and an HLL estimate of the distinct ids."""
    positions = w.accepted_all().select(*POSITION, "_id").distinct()
    return positions.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_id", 14)).alias("approx_ids"),
    )


def rejected(checked: DataFrame) -> DataFrame:
    """The rejected rows of :meth:`Workload.typability`, each message once, with its payload and reason."""
    df = checked.where((F.col("outcome") != "accepted") | F.col("bad_field").isNotNull())
    untypable = F.col("outcome") == "accepted"
    return df.select(
        *POSITION,
        "timestamp",
        "payload",
        F.when(untypable, F.lit("untypable")).otherwise(F.col("reason")).alias("reason"),
        F.when(untypable, F.col("bad_field")).otherwise(F.col("detail")).alias("detail"),
    ).distinct()


def reject_quarantine(w: Workload) -> DataFrame:
    """Every rejected message, and every accepted one its mapping cannot type, with its reason."""
    return rejected(w.typability())


def keep_rejects(w: Workload, table: str | None = None) -> DataFrame:
    """Add the rejected messages to the reject ``table`` (a new one by default), each once; returns it."""
    return append_new(reject_quarantine(w), table or new_folder(w, "rejects"), POSITION)


def reject_reason_summary(w: Workload) -> DataFrame:
    """Rejected messages per topic, reason and detail, with the time span they cover."""
    return (
        reject_quarantine(w)
        .groupBy("topic", "reason", "detail")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_offset_ts"),
            F.max("timestamp").alias("last_offset_ts"),
        )
    )


def typing_stats(rows: DataFrame) -> DataFrame:
    """Per topic: accepted messages its mapping cannot type, and current document count.

    ``rows`` has one row per position with outcome, _id and bad_field.
    """
    accepted = rows.where(F.col("outcome") == "accepted")
    per_id = accepted.groupBy("topic", "_id").agg(
        F.count_if(F.col("bad_field").isNull()).alias("ok"),
        F.count_if(F.col("bad_field").isNotNull()).alias("bad"),
    )
    return per_id.groupBy("topic").agg(
        F.sum("bad").alias("untypable"), F.count_if(F.col("ok") > 0).alias("documents")
    )


def _per_index(w: Workload, parts: list[DataFrame]) -> DataFrame:
    """The rows of ``parts`` by ``index_name``, with zeros for an index that has none."""
    indexes = w.spark.createDataFrame([(t,) for t in w.topics], "index_name string")
    return indexes.join(reduce(DataFrame.unionByName, parts), "index_name", "left").fillna(0)


def ingest_all_topics(w: Workload, target: str | None = None) -> DataFrame:
    """Ingest every topic into its own index table; outcome counts and current documents of each.

    The tables are kept under ``target`` (a new folder by default), where a later call continues. A topic
    without a contract or a loadable mapping is an error.
    """
    jobs = stream_ingest_all(w, target)
    counts = [job.counts().withColumn("index_name", F.lit(topic)) for topic, job in jobs.items()]
    documents = [
        job.current().agg(F.count(F.lit(1)).alias("documents")).withColumn("index_name", F.lit(topic))
        for topic, job in jobs.items()
    ]
    return _per_index(w, counts).join(_per_index(w, documents), "index_name").select("index_name", *OUTCOME_COUNTS, "documents")


def table_stats(w: Workload) -> DataFrame:
    """Current documents per index table; an index with no documents shows 0."""
    stats = typing_stats(w.indexed().select(*POSITION, "outcome", "_id", "bad_field").distinct())
    indexes = w.spark.createDataFrame([(t,) for t in w.topics], "topic string")
    return indexes.join(stats, "topic", "left").select(
        F.col("topic").alias("index_name"), F.coalesce("documents", F.lit(0)).cast("bigint").alias("docs")
    )


def compact_change_log(w: Workload) -> DataFrame:
    """Write and compact every index's change log; per index its rows, current rows, and rows dropped.

    The compacted copy goes to a new folder of the index. Readers use it once it is complete and
    the whole log until then.
    """
    parts = []
    for topic, job in ingest_all(w, new_folder(w, "compact")).items():
        job.compact(version=1)
        log = job.changes().select(*POSITION).distinct().agg(F.count(F.lit(1)).alias("log_rows"))
        current = job.current().agg(F.count(F.lit(1)).alias("current_rows"))
        parts += [
            log.select(F.lit(topic).alias("index_name"), "log_rows", F.lit(0).alias("current_rows")),
            current.select(F.lit(topic).alias("index_name"), F.lit(0).alias("log_rows"), "current_rows"),
        ]
    sums = reduce(DataFrame.unionByName, parts).groupBy("index_name").agg(
        F.sum("log_rows").alias("log_rows"), F.sum("current_rows").alias("current_rows")
    )
    return sums.withColumn("dropped", F.col("log_rows") - F.col("current_rows"))


AS_OF_DEFAULT = datetime(2026, 3, 9, tzinfo=timezone.utc)


def commit_horizon(commits: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per (topic, partition): the largest committed next_offset, optionally up to ``as_of``."""
    if as_of is not None:
        commits = commits.where(F.col("committed_at") <= F.lit(as_of))
    return commits.groupBy("topic", "partition").agg(F.max("next_offset").alias("horizon"))


def table_as_of(w: Workload, as_of: datetime = AS_OF_DEFAULT) -> DataFrame:
    """Which message was current for each id using only offsets committed by ``as_of``."""
    horizon = commit_horizon(w.table("offset_commits"), as_of)
    keys = w.all_changes_keys().join(horizon, ["topic", "partition"], "left")
    keys = keys.where(F.col("offset") < F.coalesce(F.col("horizon"), F.lit(0)))
    return latest_per_key(keys, ["topic", "_id"]).select("topic", "_id", "partition", "offset")


def merge_into_stored_index(w: Workload, target: str | None = None, version: int = 1) -> DataFrame:
    """Upsert every accepted typable message into the stored snapshot; one row per stored or new id."""
    return merged_documents(w, target, version).drop("timestamp", "source")


def merged_documents(w: Workload, target: str | None = None, version: int = 1) -> DataFrame:
    """The merged index with each document's JSON as ``source`` and the time of its message.

    It is written as ``version`` under ``target`` (a new folder by default); the snapshot stays as it is.
    """
    target = target or new_folder(w, "merged")
    source = F.get_json_object("payload", "$").alias("source")
    log = w.indexed().where(F.col("bad_field").isNull()).select(*POSITION, "timestamp", "_id", source)
    log.write.mode("overwrite").parquet(f"{target}/changes/version={version}")
    log = w.spark.read.parquet(f"{target}/changes/version={version}")
    touched = latest_keys_with_versions(log.drop("source"), ["topic", "_id"])
    content = log.join(touched.select(*POSITION), POSITION, "left_semi").groupBy(*POSITION).agg(F.first("source").alias("source"))
    touched = touched.join(content, POSITION).withColumns({"index_name": F.col("topic"), "doc_id": F.col("_id")})
    stored = w.table("stored_docs").groupBy("index_name", "doc_id", F.col("version").alias("stored_version")).agg(
        F.min("source").alias("stored_source")
    )
    merged = stored.join(touched, ["index_name", "doc_id"], "full_outer").select(
        "index_name",
        "doc_id",
        F.when(F.col("topic").isNotNull(), F.lit("message")).otherwise(F.lit("stored")).alias("origin"),
        *POSITION,
        "timestamp",
        (F.coalesce("stored_version", F.lit(0)) + F.coalesce("versions", F.lit(0))).alias("version"),
        F.when(F.col("topic").isNotNull(), F.col("source")).otherwise(F.col("stored_source")).alias("source"),
    )
    merged.write.mode("errorifexists").parquet(f"{target}/index/v{version}")
    return w.spark.read.parquet(f"{target}/index/v{version}")


def redundant_writes(w: Workload) -> DataFrame:
    """Per index: writes that repeat content an id already had, which a content-aware sink skips.

    ``messages`` counts accepted typable positions; ``distinct_versions`` the distinct
    (``_id``, typed content) pairs among them; ``redundant`` the difference. Content is compared
    by a hash of the typed document, so spelling differences of the same values (spacing, key
    order, number format) count as the same content. Both aggregations combine map-side, so a
    hot id costs one row per map task.
    """
    df = w.typed_columns(w.accepted_all()).where(F.col("bad_field").isNull())
    content = None
    for i, t in enumerate(w.topics):
        text = F.to_json(F.col(f"doc{i}"))
        content = F.when(F.col("topic") == t, text) if content is None else content.when(F.col("topic") == t, text)
    hashed = df.select(*POSITION, "_id", F.xxhash64(content).alias("content")).distinct()
    per_version = hashed.groupBy("topic", "_id", "content").agg(F.count(F.lit(1)).alias("n"))
    out = per_version.groupBy("topic").agg(F.sum("n").alias("messages"), F.count(F.lit(1)).alias("distinct_versions"))
    return out.select(
        F.col("topic").alias("index_name"),
        "messages",
        "distinct_versions",
        (F.col("messages") - F.col("distinct_versions")).alias("redundant"),
    )
