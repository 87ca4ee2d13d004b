"""Moving indexes to changed contracts and mappings: rebuild them, and give rejected messages another try."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.operators.upsert import latest_keys_with_versions, latest_per_key
from topicforge.operators.validate import POSITION
from topicforge.plans.documents import merged_documents, rejected
from topicforge.plans.ingest import IngestJob, ingest_all, side_by_side
from topicforge.plans.streams import new_folder
from topicforge.plans.workload import Workload


def reindex_with_next_mapping(w: Workload, target: str | None = None) -> DataFrame:
    """Rebuild every index under its next mapping, in new tables; which documents type, and their open content.

    The documents are those of the stored index merged with all messages that count today. The present
    tables stay as they are. An ingest under the next mappings can continue in the new ones.
    """
    later, target = w.next_generation(), target or new_folder(w, "reindexed")
    documents = merged_documents(w, f"{target}/_merged")
    names = [r.index_name for r in documents.select("index_name").distinct().collect()]
    jobs = {name: IngestJob(w.spark, name, None, later.mapping(name), target) for name in sorted(names)}
    columns = ["doc_id", "source", "partition", "offset", "timestamp"]
    side_by_side(w.spark, lambda name: jobs[name].load_documents(documents.where(F.col("index_name") == name).select(*columns)), jobs)
    return reduce(DataFrame.unionByName, [part for name, job in jobs.items() for part in _reindexed(name, job)])


def _reindexed(name: str, job: IngestJob) -> list[DataFrame]:
    """What became of the documents of one rebuilt index: those in it, and those it could not take."""
    held = [F.col(f.name) for f in job.mapping.document_fields if f.is_open]
    content = F.when(F.coalesce(*held).isNotNull(), F.to_json(F.struct(*held))) if held else F.lit(None)
    report = lambda df, bad, content: df.select(
        F.lit(name).alias("index_name"),
        F.col("_id").alias("doc_id"),
        bad.isNull().alias("typable"),
        bad.cast("string").alias("bad_field"),
        content.cast("string").alias("open_content"),
    )
    untypable = job.spark.read.parquet(job.path("untypable"))
    return [report(job.changes(), F.lit(None), content), report(untypable, F.col("bad_field"), F.lit(None))]


def is_newer(than: str) -> str:
    """SQL: the row's message replaces the one whose position and time are in the struct ``than``."""
    return (
        f"{than} IS NULL OR if(partition = {than}.partition, offset > {than}.offset, "
        f"(timestamp, partition) > ({than}.timestamp, {than}.partition))"
    )


def replay(later: Workload, quarantine: DataFrame, current: DataFrame, target: str, run: int = 0) -> DataFrame:
    """Check ``quarantine`` by the contracts and mappings of ``later``; write what is newer than ``current``.

    ``quarantine`` holds rejected messages with their payload, ``current`` the position and timestamp of
    every id's present message. Under ``target``, the messages that win go whole into their indexes, and
    those rejected again into ``quarantine/run=<run>`` with their new reason; recovered ones leave it.
    Returns the fate of every message. Repeating a run replaces what it wrote.
    """
    messages = quarantine.select(*POSITION, "timestamp", F.col("payload").cast("binary").alias("value"))
    columns = [*POSITION, "timestamp", "payload", "outcome", "reason", "detail", "_id", "bad_field"]
    later.typability(messages).select(*columns).write.mode("overwrite").parquet(f"{target}/rechecked/run={run}")
    checked = later.spark.read.parquet(f"{target}/rechecked/run={run}")

    failed = rejected(checked)
    failed.write.mode("overwrite").parquet(f"{target}/quarantine/run={run}")
    recovered = checked.where("outcome = 'accepted' and bad_field is null").select(*POSITION, "timestamp", "_id").distinct()
    known = current.select("topic", "_id", F.struct("partition", "offset", "timestamp").alias("known"))
    winners = latest_per_key(recovered, ["topic", "_id"]).join(known, ["topic", "_id"], "left").where(is_newer("known"))
    fate = recovered.join(winners.select(*POSITION, F.lit("upserted").alias("status")), POSITION, "left")
    nothing = F.lit(None).cast("string")
    fates = fate.select(*POSITION, F.coalesce("status", F.lit("superseded")).alias("status"), nothing.alias("reason"), nothing.alias("detail"), "_id")
    again = failed.select(*POSITION, F.lit("rejected").alias("status"), "reason", "detail", nothing.alias("_id"))
    fates.unionByName(again).write.mode("overwrite").parquet(f"{target}/fates/run={run}")
    fates = later.spark.read.parquet(f"{target}/fates/run={run}")

    upserted = messages.join(fates.where("status = 'upserted'").select(*POSITION), POSITION, "left_semi")
    ingest_all(later, target, epoch=run, messages=upserted)
    return fates


def reject_replay(w: Workload, target: str | None = None) -> DataFrame:
    """Give every rejected message another try under the next contracts and mappings (see :func:`replay`)."""
    target = target or new_folder(w, "replayed")
    columns = [*POSITION, "timestamp", "payload", "outcome", "reason", "detail", "_id", "bad_field"]
    w.typability().select(*columns).write.parquet(f"{target}/checked")
    checked = w.spark.read.parquet(f"{target}/checked")
    counted = checked.where(F.col("topic").isin(*w.topics) & (F.col("outcome") == "accepted") & F.col("bad_field").isNull())
    return replay(w.next_generation(), rejected(checked), latest_keys_with_versions(counted, ["topic", "_id"]), target)
