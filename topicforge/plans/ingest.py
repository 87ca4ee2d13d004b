"""The ingest job: topic messages in, a typed keyed index table out, restartably.

Layout under a target folder, per index::

    <target>/<index>/changes/epoch=<n>/   change log: every accepted, typable message, typed,
                                          stamped with lineage, with its topic coordinates
    <target>/<index>/rejects/epoch=<n>/   rejected messages with coordinates, payload, reason
    <target>/<index>/metrics/epoch=<n>/   outcome counts of the epoch
    <target>/<index>/_checkpoint/         streaming offsets and commit log
    <target>/<index>/compacted/v=<n>/     optional compacted copies of the current table

An epoch is one batch run or one streaming micro-batch. Each epoch overwrites only its own
``epoch=<n>`` folders, so replaying an epoch after a failure rewrites the same files instead
of adding copies. The current table is the latest change per ``_id`` (see
:mod:`topicforge.operators.upsert`); a replayed copy of a message is the same change and
collapses there. ``epoch=-1`` holds the empty seed written when the table is created, so the
table has its typed schema before the first write.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicforge.operators.contracts import Contract
from topicforge.operators.mapping import Mapping, type_documents
from topicforge.operators.upsert import latest_per_key
from topicforge.operators.validate import POSITION, classify
from topicforge.plans.workload import batch_id, id_text_sql
from topicforge.functions.ids import document_id
from topicforge.functions.payload import parse_json
from topicforge.session import configure
from topicforge.sources.tables import spread

SEED_EPOCH = -1
OUTCOME_COUNTS = ["received", "accepted", "invalid_json", "invalid_schema", "untypable"]


def change_log_schema(mapping: Mapping):
    from pyspark.sql import types as T

    table = mapping.table_schema()
    extra = [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
    return T.StructType(list(table.fields) + extra)


class IngestJob:
    """Ingest one topic into the index table of the same name under ``target``."""

    def __init__(self, spark: SparkSession, topic: str, contract: Contract | None, mapping: Mapping, target: str):
        self.spark = configure(spark)
        self.topic = topic
        self.contract = contract
        self.mapping = mapping
        self.base = os.path.join(target, mapping.table_name)

    # -- layout ---------------------------------------------------------------------------
    def path(self, part: str) -> str:
        return os.path.join(self.base, part)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    def ensure_table(self) -> bool:
        """Create the empty typed table if it does not exist; never alters an existing one.

        Returns whether it was created.
        """
        seed = self.path(f"changes/epoch={SEED_EPOCH}")
        empty = self.spark.createDataFrame([], change_log_schema(self.mapping))
        existed = self._exists(self.path("changes"))
        empty.write.mode("ignore").parquet(seed)
        return not existed

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    # -- one epoch --------------------------------------------------------------------------
    def prepare(self, messages: DataFrame, epoch: int, clock_ms: int | None = None) -> DataFrame:
        """``messages`` of this topic, each checked and typed once, with the columns of the index.

        ``outcome``, ``reason`` and ``detail`` tell what became of a row; one that the mapping cannot
        type is accepted with the reason ``untypable``. Only rows with a reason keep their payload.
        """
        df = classify(spread(messages.where(F.col("topic") == self.topic)), {self.topic: self.contract})
        df = df.withColumn("id_text", F.expr(f"CASE WHEN outcome = 'accepted' THEN {id_text_sql(self.mapping.id_field)} END"))
        df = df.withColumn("_id", document_id(F.col("id_text"), F.col("topic"), F.col("partition"), F.col("offset")))
        df = type_documents(df, self.mapping, only_where="outcome = 'accepted'", raw="payload")
        clock = F.lit(clock_ms).cast("bigint") if clock_ms is not None else F.unix_millis(F.current_timestamp())
        untypable = F.col("bad_field").isNotNull()
        reason = F.when(untypable, F.lit("untypable")).otherwise(F.col("reason"))
        lineage = {
            "processed_time": clock,
            "batch_id": batch_id(F.col("topic"), F.col("partition"), epoch),
            "_source_topic": F.col("topic"),
        }
        return df.select(
            "_id",
            F.struct(
                *[F.col(f"doc.{f.name}").alias(f.name) for f in self.mapping.document_fields],
                *[column.alias(name) for name, column in lineage.items()],
            ).alias("doc"),
            *POSITION,
            "timestamp",
            "outcome",
            reason.alias("reason"),
            F.when(untypable, F.col("bad_field")).otherwise(F.col("detail")).alias("detail"),
            F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
        )

    def write_epoch(self, messages: DataFrame, epoch: int, clock_ms: int | None = None) -> None:
        """Write one epoch's change log, rejects and metrics, replacing any earlier attempt of it.

        The checked and typed messages are written once to a folder of this call, from which the
        three tables are taken, so no message is parsed again.
        """
        self.ensure_table()
        staged = self.path(f"_staged/{uuid.uuid4().hex}")
        try:
            self.prepare(messages, epoch, clock_ms).write.parquet(staged)
            rows = self.spark.read.parquet(staged)
            changes = rows.where(F.col("reason").isNull()).select("_id", "doc.*", *POSITION, "timestamp")
            changes.write.mode("overwrite").parquet(self.path(f"changes/epoch={epoch}"))
            rejects = rows.where(F.col("reason").isNotNull()).select(*POSITION, "timestamp", "payload", "reason", "detail")
            rejects.write.mode("overwrite").parquet(self.path(f"rejects/epoch={epoch}"))
            metrics = rows.select(*POSITION, "outcome", "reason").distinct().groupBy("topic").agg(
                F.count(F.lit(1)).alias("received"),
                *[F.count_if(F.col("outcome") == o).alias(o) for o in ("accepted", "invalid_json", "invalid_schema")],
                F.count_if(F.col("reason") == "untypable").alias("untypable"),
            )
            metrics.write.mode("overwrite").parquet(self.path(f"metrics/epoch={epoch}"))
        finally:
            self._delete(staged)

    def load_documents(self, documents: DataFrame, epoch: int = 0) -> None:
        """Write stored documents, typed anew by this job's mapping, as one epoch of the change log.

        ``documents`` holds ``doc_id``, the document's JSON as ``source``, and the partition, offset and
        timestamp of its message, which are null where there is none. Those that the mapping cannot type
        go to the table ``untypable`` with the first path that fails. Later epochs continue from here.
        """
        self.ensure_table()
        staged = self.path(f"_staged/{uuid.uuid4().hex}")
        try:
            rows = documents.withColumnRenamed("doc_id", "_id").withColumn("v", parse_json(F.col("source")))
            typed = type_documents(rows, self.mapping, raw="source")
            source = F.when(F.col("bad_field").isNotNull(), F.col("source")).alias("source")
            typed.select("_id", "partition", "offset", "timestamp", "bad_field", source, "doc").write.parquet(staged)
            rows = self.spark.read.parquet(staged)
            lineage = {
                "processed_time": F.unix_millis(F.current_timestamp()),
                "batch_id": batch_id(F.lit(self.topic), F.coalesce("partition", F.lit(-1)), epoch),
                "_source_topic": F.lit(self.topic),
                "topic": F.lit(self.topic),
            }
            changes = rows.where(F.col("bad_field").isNull()).select("_id", "doc.*", "partition", "offset", "timestamp").withColumns(lineage)
            changes.write.mode("overwrite").parquet(self.path(f"changes/epoch={epoch}"))
            untypable = rows.where(F.col("bad_field").isNotNull()).select("_id", "partition", "offset", "bad_field", "source")
            untypable.write.mode("overwrite").parquet(self.path(f"untypable/epoch={epoch}"))
        finally:
            self._delete(staged)

    def _delete(self, own: str) -> None:
        """Delete a folder that this job made for the running call."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    # -- reads ------------------------------------------------------------------------------
    def changes(self) -> DataFrame:
        return self.spark.read.schema(change_log_schema(self.mapping)).parquet(self.path("changes"))

    def _epochs(self) -> DataFrame:
        """The change log with its ``epoch`` partition column."""
        schema = change_log_schema(self.mapping).add("epoch", "integer")
        return self.spark.read.schema(schema).parquet(self.path("changes"))

    def _snapshot(self) -> tuple[DataFrame | None, int]:
        """Newest complete compacted snapshot and the last epoch it covers (or None, -1)."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path("compacted"))
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None, -1
        best = None
        for version in fs.listStatus(root):
            for upto in fs.listStatus(version.getPath()):
                done = jvm.org.apache.hadoop.fs.Path(upto.getPath(), "_SUCCESS")
                name_v, name_u = version.getPath().getName(), upto.getPath().getName()
                if not (name_v.startswith("v=") and name_u.startswith("upto=") and fs.exists(done)):
                    continue
                key = (int(name_v[2:]), int(name_u[5:]), upto.getPath().toString())
                best = key if best is None or key > best else best
        if best is None:
            return None, -1
        snapshot = self.spark.read.schema(change_log_schema(self.mapping)).parquet(best[2])
        return snapshot, best[1]

    def current(self) -> DataFrame:
        """The index table: the latest change of every ``_id``.

        Reads the newest complete compacted snapshot plus the epochs written after it, so a
        read costs the snapshot and the new changes rather than the whole history.
        """
        snapshot, upto = self._snapshot()
        newer = self._epochs().where(F.col("epoch") > upto).drop("epoch")
        rows = newer if snapshot is None else snapshot.unionByName(newer)
        latest = latest_per_key(rows, ["_id"])
        return latest.select(*[f.name for f in self.mapping.table_schema().fields])

    def rejects(self) -> DataFrame:
        """Every rejected message once, however often its epoch was written or replayed."""
        if not self._exists(self.path("rejects")):
            return self.spark.createDataFrame(
                [], "topic string, partition int, offset bigint, timestamp timestamp, payload string, reason string, detail string"
            )
        return self.spark.read.parquet(self.path("rejects")).drop("epoch").distinct()

    def metrics(self) -> DataFrame:
        """Per-epoch outcome counts summed over epochs."""
        m = self.spark.read.parquet(self.path("metrics"))
        return m.groupBy("topic").agg(*[F.sum(c).alias(c) for c in OUTCOME_COUNTS])

    def counts(self) -> DataFrame:
        """Outcome counts over all epochs, each message once even if it was replayed in a later one."""
        kept = self.changes().select(*POSITION, F.lit(None).cast("string").alias("reason"))
        rows = kept.unionByName(self.rejects().select(*POSITION, "reason")).distinct()
        reason = F.col("reason")
        return rows.agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(reason.isNull() | (reason == "untypable")).alias("accepted"),
            F.count_if(reason == "invalid_json").alias("invalid_json"),
            F.count_if(reason.isin("unknown_field", "invalid_field")).alias("invalid_schema"),
            F.count_if(reason == "untypable").alias("untypable"),
        )

    def compact(self, version: int) -> str:
        """Write a compacted snapshot of the change log to a new folder and return its path.

        The snapshot keeps, per ``_id`` and topic partition, the newest change: later epochs
        only add higher offsets per partition, so the snapshot plus later epochs give exactly
        the same current table as the whole log, even when a late message in a later epoch
        changes which partition wins. Readers use the newest snapshot whose write completed,
        so they see either the old or the new one, never a partial one.
        """
        snapshot, upto = self._snapshot()
        epochs = self._epochs().where(F.col("epoch") > upto)
        last = epochs.agg(F.max("epoch")).collect()[0][0]
        if last is None:
            last = upto
        rows = epochs.where(F.col("epoch") <= last).drop("epoch")
        if snapshot is not None:
            rows = snapshot.unionByName(rows)
        newest = Window.partitionBy("_id", "partition").orderBy(F.col("offset").desc())
        kept = rows.withColumn("__rank", F.row_number().over(newest)).where("__rank = 1").drop("__rank")
        dest = self.path(f"compacted/v={version}/upto={last}")
        kept.write.mode("errorifexists").parquet(dest)
        return dest

    # -- streaming ----------------------------------------------------------------------------
    def start_stream(self, messages: DataFrame, trigger: dict | None = None):
        """Run the ingest over a streaming DataFrame of messages; returns the StreamingQuery.

        Offsets and the commit log live in the job's checkpoint; each micro-batch is written by
        :meth:`write_epoch` under its batch id, so a micro-batch replayed after a failure
        replaces its own output.
        """
        self.ensure_table()

        def write(batch: DataFrame, epoch_id: int) -> None:
            self.write_epoch(batch, epoch_id)

        writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()


def ensure_all_tables(w, target: str) -> dict[str, bool]:
    """Create the typed table of every loadable mapping under ``target`` if absent.

    Returns, per index, whether it was created now. Mappings that cannot load are skipped (see
    :func:`topicforge.plans.schemas.ensure_tables_report`); existing tables are never altered.
    """
    created = {}
    for name, mapping in w.mappings.items():
        created[name] = IngestJob(w.spark, name, w.contracts.get(name), mapping, target).ensure_table()
    return created


def side_by_side(spark: SparkSession, run, topics) -> None:
    """Call ``run`` for every topic at the same time, so that small ones do not leave the cluster idle.

    One that fails does not stop the others; its error is raised once all are done.
    """
    topics = list(topics)
    with ThreadPoolExecutor(max(1, len(topics))) as pool:
        found = [pool.submit(inheritable_thread_target(spark)(run), topic) for topic in topics]
    for future in found:
        future.result()


def ingest_all(w, target: str, epoch: int = 0, messages: DataFrame | None = None) -> dict[str, IngestJob]:
    """Run the ingest of every topic that has a contract and a mapping into its own index.

    Each index gets its own change log, reject table, metrics and checkpoint folder under
    ``target``; re-running an epoch replaces that epoch's output. ``messages`` stands for the
    workload's own.
    """
    w.require_indexes()
    jobs = {t: IngestJob(w.spark, t, w.contracts[t], w.mapping(t), target) for t in w.topics}

    def run(topic: str) -> None:
        rows = w.messages(topic) if messages is None else messages
        jobs[topic].write_epoch(rows, epoch)

    side_by_side(w.spark, run, jobs)
    return jobs
