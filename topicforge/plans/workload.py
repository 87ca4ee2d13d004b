"""The derived DataFrames every job builds on.

``Workload`` binds a session to a folder of tables and exposes the stages of the ingest
path as lazily built DataFrames:

``messages`` -> ``classified`` (decode, parse, contract checks) -> ``accepted`` (with ids) ->
``typed`` (typed by the topic's mapping) -> ``changes`` (accepted, typable: the change log)
-> ``current`` (latest row per id, stamped with lineage).

Per-topic stages filter on ``topic`` first, which reaches the Parquet scan as a pushed
filter (and prunes whole directories when the export is partitioned by topic).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.ids import document_id
from topicforge.functions.payload import get_field
from topicforge.operators.contracts import Contract, load_contracts
from topicforge.operators.mapping import (
    DEFAULT_ID_FIELD,
    Mapping,
    UnsupportedMapping,
    fenced_sql,
    load_mappings,
    sql_get,
    sql_string,
    type_documents,
    typed_document,
)
from topicforge.operators.upsert import latest_per_key
from topicforge.operators.validate import POSITION, classify, sql_by_topic
from topicforge.session import configure
from topicforge.sources import tables

OUTCOME_COLUMNS = ["topic", "partition", "offset", "timestamp", "outcome", "reason", "detail"]


def id_text_sql(id_field: str, v: str = "v") -> str:
    """SQL: text of the id field when it is a JSON string, else null."""
    x = sql_get(v, id_field)
    return f"(CASE WHEN schema_of_variant({x}) = 'STRING' THEN try_variant_get({x}, '$', 'string') END)"


def id_text(v: Column, id_field: str) -> Column:
    """Text of the id field when it is a JSON string, else null."""
    x = get_field(v, id_field)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def batch_id(topic: Column, partition: Column, run_id: int) -> Column:
    """Id shared by the documents one run writes for one topic partition; stable on re-runs."""
    return F.sha2(F.concat_ws(":", topic, partition.cast("string"), F.lit(str(run_id))), 256)


def stamp_lineage(df: DataFrame, run_id: int = 0) -> DataFrame:
    """Set ``_source_topic``, ``batch_id`` and ``processed_time`` (epoch ms of this run's clock)."""
    return df.withColumns(
        {
            "processed_time": F.unix_millis(F.current_timestamp()),
            "batch_id": batch_id(F.col("topic"), F.col("partition"), run_id),
            "_source_topic": F.col("topic"),
        }
    )


class Workload:
    """The tables of one ingestion workload and the stages derived from them."""

    def __init__(self, spark: SparkSession, root: str, contracts: str = "field_contracts", mappings: str = "index_mappings"):
        self.spark = configure(spark)
        self.root = root
        self._contracts_table, self._mappings_table = contracts, mappings

    def next_generation(self) -> Workload:
        """The same tables under the contracts and mappings that are about to replace the present ones."""
        return Workload(self.spark, self.root, "next_field_contracts", "next_index_mappings")

    # -- configuration --------------------------------------------------------------------
    @cached_property
    def contracts(self) -> dict[str, Contract]:
        return load_contracts(self.table(self._contracts_table))

    @cached_property
    def _mappings(self) -> tuple[dict[str, Mapping], dict[str, UnsupportedMapping]]:
        return load_mappings(self.table(self._mappings_table))

    @property
    def mappings(self) -> dict[str, Mapping]:
        return self._mappings[0]

    @property
    def mapping_errors(self) -> dict[str, UnsupportedMapping]:
        return self._mappings[1]

    @property
    def topics(self) -> list[str]:
        """Topics that have both a contract and a loadable mapping, i.e. an index to write."""
        return [t for t in self.contracts if t in self.mappings]

    def require_indexes(self, messages: DataFrame | None = None) -> None:
        """Raise if a topic of ``messages`` (by default the workload's own) has no index to go to."""
        messages = self.messages() if messages is None else messages
        missing = {r.topic for r in messages.select("topic").distinct().collect()} - set(self.topics)
        if missing:
            raise ValueError(f"no contract or no loadable mapping for topics: {', '.join(sorted(missing))}")

    def mapping(self, topic: str) -> Mapping:
        if topic not in self.mappings:
            raise KeyError(f"no loadable mapping for topic {topic!r}")
        return self.mappings[topic]

    def id_field(self, topic: str) -> str:
        m = self.mappings.get(topic)
        return m.id_field if m else DEFAULT_ID_FIELD

    # -- tables ---------------------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    def messages(self, topic: str | None = None) -> DataFrame:
        df = tables.messages(self.spark, self.root)
        return df if topic is None else df.where(F.col("topic") == topic)

    # -- stages ---------------------------------------------------------------------------
    def classified(self, topic: str | None = None, messages: DataFrame | None = None) -> DataFrame:
        """Every message row (copies included) with its validation columns; ``messages`` stands for the workload's own."""
        contracts = self.contracts
        if topic is not None:
            contracts = {topic: contracts[topic]} if topic in contracts else {}
        return classify(tables.spread(self.messages(topic)) if messages is None else messages, contracts)

    def outcomes(self) -> DataFrame:
        """One row per distinct position: topic, partition, offset, timestamp, outcome, reason, detail."""
        return self.classified().select(*OUTCOME_COLUMNS).distinct()

    def accepted(self, topic: str) -> DataFrame:
        """Accepted message rows of ``topic`` (copies included) with ``id_text`` and ``_id``."""
        df = self.classified(topic).where(F.col("outcome") == "accepted")
        df = df.withColumn("id_text", id_text(F.col("v"), self.id_field(topic)))
        return df.withColumn(
            "_id", document_id(F.col("id_text"), F.col("topic"), F.col("partition"), F.col("offset"))
        )

    def _id_text(self) -> Column:
        """Text of the id field of a row's own topic when it is a JSON string, else null."""
        per_topic = {t: id_text_sql(self.id_field(t)) for t in self.contracts}
        return F.expr(sql_by_topic(per_topic, id_text_sql(DEFAULT_ID_FIELD)))

    def accepted_all(self, topics: list[str] | None = None) -> DataFrame:
        """Accepted message rows of every topic, or of ``topics`` (copies included) with ``id_text`` and ``_id``."""
        messages = None if topics is None else tables.spread(self.messages().where(F.col("topic").isin(*topics)))
        df = self.classified(messages=messages).where(F.col("outcome") == "accepted")
        df = df.withColumn("id_text", self._id_text())
        return df.withColumn(
            "_id", document_id(F.col("id_text"), F.col("topic"), F.col("partition"), F.col("offset"))
        )

    def typability(self, messages: DataFrame | None = None) -> DataFrame:
        """Every message row with its outcome and, for accepted rows, ``_id`` and ``bad_field`` (the first path
        its topic's mapping cannot type; null when typable). Rejected rows keep null ``_id`` and ``bad_field``.

        All topics are read, parsed and typed in one pass.
        """
        accepted = F.col("outcome") == "accepted"
        df = self.classified(messages=messages)
        df = df.withColumn("id_text", F.when(accepted, self._id_text()))
        ids = document_id(F.col("id_text"), F.col("topic"), F.col("partition"), F.col("offset"))
        bad = {t: f"{typed_document(self.mapping(t), with_doc=False, raw='payload', schema='schema')}.bad" for t in self.topics}
        checked = fenced_sql(f"CASE WHEN outcome = 'accepted' THEN {sql_by_topic(bad, 'CAST(NULL AS STRING)')} END")
        return df.withColumns({"_id": F.when(accepted, ids), "bad_field": F.expr(checked)})

    def typed_columns(self, rows: DataFrame, index: str = "topic", raw: str | None = None) -> DataFrame:
        """Parsed documents ``v`` of every index, typed each by the mapping that column ``index`` names, in one pass.

        The typed struct goes to column ``doc{i}`` for the i-th topic of :attr:`topics` (null on rows of other
        topics) and the first untypable path to ``bad_field``. Rows of no index are left out.
        """
        rows = rows.where(F.col(index).isin(*self.topics))
        typed = {
            f"__typed{i}": F.expr(fenced_sql(f"CASE WHEN {index} = {sql_string(t)} THEN {typed_document(self.mapping(t), raw=raw)} END"))
            for i, t in enumerate(self.topics)
        }
        docs = {f"doc{i}": F.col(f"__typed{i}.doc") for i in range(len(self.topics))}
        bad = F.coalesce(F.lit(None).cast("string"), *[F.col(f"{name}.bad") for name in typed])
        return rows.withColumns(typed).withColumns({**docs, "bad_field": bad}).drop(*typed)

    def current_all(self) -> DataFrame:
        """Current documents of every index: topic, _id and ``doc{i}`` per topic."""
        docs = [f"doc{i}" for i in range(len(self.topics))]
        df = self.typed_columns(self.accepted_all(), raw="payload")
        df = df.where(F.col("bad_field").isNull()).select(*POSITION, "timestamp", "_id", *docs)
        return latest_per_key(df, ["topic", "_id"]).select("topic", "_id", *docs)

    def indexed(self) -> DataFrame:
        """:meth:`typability` restricted to accepted messages of topics that have an index."""
        return self.typability().where(F.col("topic").isin(*self.topics) & (F.col("outcome") == "accepted"))

    def typed(self, topic: str) -> DataFrame:
        """Accepted rows of ``topic`` with ``doc`` (typed by its mapping) and ``bad_field``."""
        return type_documents(self.accepted(topic), self.mapping(topic), raw="payload")

    def changes(self, topic: str) -> DataFrame:
        """The change log of ``topic``: accepted, typable rows with position, timestamp, _id and doc."""
        df = self.typed(topic).where(F.col("bad_field").isNull())
        return df.select(*POSITION, "timestamp", "_id", "doc")

    def current(self, topic: str, run_id: int = 0) -> DataFrame:
        """Current documents of ``topic``'s index: the table rows, lineage stamped."""
        latest = latest_per_key(self.changes(topic), ["_id"])
        stamped = stamp_lineage(latest, run_id)
        mapping = self.mapping(topic)
        doc_cols = [F.col(f"doc.{f.name}").alias(f.name) for f in mapping.document_fields]
        return stamped.select("_id", *doc_cols, "processed_time", "batch_id", "_source_topic")

    def current_keys(self, topic: str) -> DataFrame:
        """topic, _id, partition, offset, timestamp of each id's current message."""
        keys = self.changes(topic).select(*POSITION, "timestamp", "_id")
        return latest_per_key(keys, ["topic", "_id"])

    def all_changes_keys(self) -> DataFrame:
        """Change-log keys of every topic with an index: topic, partition, offset, timestamp, _id."""
        df = self.indexed().where(F.col("bad_field").isNull())
        return df.select(*POSITION, "timestamp", "_id")
