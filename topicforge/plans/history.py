"""What indexes held in the past: spellings of ids from version to version, and what searches met at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.operators.mapping import Mapping
from topicforge.operators.sequence import previous_row, running_max_before, running_total
from topicforge.operators.validate import POSITION
from topicforge.plans.schemas import stored_typed
from topicforge.plans.workload import Workload
from topicforge.session import saved

RANGE_TYPES = ("long", "integer", "float", "double", "date")


def id_field_history(w: Workload) -> DataFrame:
    """Versions whose id field is spelled otherwise than in the version before.

    A message takes effect at the earliest time among itself and its id's later offsets in the partition,
    which keeps a partition's versions in offset order. Only ids with several spellings are put in order.
    """
    document = ["topic", "_id"]
    versions = saved(w.indexed().where("bad_field is null and id_text is not null").select(*POSITION, "timestamp", "_id", "id_text").distinct())
    spelled = versions.groupBy(*document).agg(F.min("id_text").alias("a"), F.max("id_text").alias("b")).where("a <> b")
    backwards = versions.join(spelled.select(*document), document, "left_semi").withColumns({"back": -F.col("offset"), "early": -F.unix_micros("timestamp")})
    timed = running_max_before(backwards, [*document, "partition"], "back", "early", "later").withColumn("effective", -F.greatest("early", "later"))
    both = previous_row(timed, document, ["effective", "partition", "offset"], ["partition", "offset", "id_text"], "previous")
    changed = both.where("id_text <> previous.id_text")
    previous = [F.col(f"previous.{c}").alias(f"previous_{n}") for c, n in [("partition", "partition"), ("offset", "offset"), ("id_text", "text")]]
    return changed.select(*POSITION, "_id", F.col("id_text").alias("text"), *previous)


def _range_values(mapping: Mapping, doc: str) -> Column:
    """The fields of a typed document that a range search can compare, as doubles; nulls are left out."""
    values = [F.struct(F.lit(f.name).alias("field"), F.col(f"{doc}.{f.name}").cast("double").alias("value")) for f in mapping.document_fields if f.declared in RANGE_TYPES]
    return F.filter(F.array(*values).cast("array<struct<field:string,value:double>>"), lambda v: v["value"].isNotNull())


def _by_topic(w: Workload, key: str) -> Column:
    """:func:`_range_values` of the document in the column of its own topic."""
    return F.coalesce(*[F.when(F.col(key) == t, _range_values(w.mapping(t), f"doc{i}")) for i, t in enumerate(w.topics)])


def committed_at(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """``positions`` with ``seen``, the time in microseconds of the first commit past them; those of none are left out.

    Positions and commits are merged from the highest offset down, carrying the earliest commit.
    """
    partition = ["topic", "partition"]
    marks = commits.select(*partition, (-2 * F.col("next_offset")).alias("back"), (-F.unix_micros("committed_at")).alias("early"))
    merged = positions.withColumn("back", -2 * F.col("offset") - 1).unionByName(marks, allowMissingColumns=True)
    found = running_max_before(merged, partition, "back", "early", "latest").where("offset is not null and latest is not null")
    return found.withColumn("seen", -F.col("latest")).drop("back", "early", "latest")


def current_over_time(versions: DataFrame, partitions: int) -> DataFrame:
    """Which version of each id was current from when until when: topic, _id, since, until, partition, offset.

    Of the versions that one commit reveals in a partition, only the newest counts, so an id of very many
    versions has at most one row for each commit here.
    """
    document = ["topic", "_id"]
    newest = versions.groupBy(*document, "partition", "seen").agg(F.max(F.struct("offset", "timestamp")).alias("n"))
    so_far = Window.partitionBy(*document).orderBy("seen").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    version = F.struct("n.timestamp", "partition", "n.offset")
    last = [F.last(F.when(F.col("partition") == p, version), ignorenulls=True).over(so_far) for p in range(partitions)]
    best = newest.select(*document, "seen", F.greatest(*last, F.lit(None)).alias("best")).distinct()
    in_order = Window.partitionBy(*document).orderBy("seen")
    changes = best.withColumn("former", F.lag("best").over(in_order)).where("former is null or former <> best")
    until = F.lead("seen").over(in_order).alias("until")
    return changes.select(*document, F.col("seen").alias("since"), until, "best.partition", "best.offset")


DIGIT = 4  # bits of a time's rank that one level of blocks covers


def counts_at(points: DataFrame, searches: DataFrame, group: list[str]) -> DataFrame:
    """For each search, the sum of ``weight`` over points of its ``group`` no later than it and within its range.

    ``points`` have ``time``, ``value`` and ``weight``; ``searches`` have ``request_id``, ``time``, ``gte`` and
    ``lte`` (null: open). The times up to a search are cut into blocks of a power of 16 of successive times. A point
    lies in one block of each size, and a search meets at most 15 of each, where one running total by value
    answers it. So the work grows with the logarithm of the number of times, not with points per search.
    """
    times = points.select("time", F.lit(1).alias("is_time")).distinct()
    asked = searches.select("time", F.lit(0).alias("is_time")).distinct()
    ranks = running_total(times.unionByName(asked).withColumn("asks", 1 - F.col("is_time")), [], ["time", "asks"], "is_time", "rank")
    ranks = saved(ranks.select("time", "is_time", F.col("rank").cast("bigint").alias("rank")))
    levels = -(-(int(ranks.agg(F.max("rank")).first()[0] or 0) + 1).bit_length() // DIGIT)

    at = points.join(ranks.where("is_time = 1"), "time")
    own = F.expr(f"transform(sequence(0, {levels - 1}), l -> struct(l AS level, shiftright(rank, {DIGIT} * l) AS block))")
    summed = at.withColumn("b", F.explode(own)).groupBy(*group, "b.level", "b.block", "value").agg(F.sum("weight").alias("weight"))
    summed = summed.withColumn("turn", F.lit(1))

    end = f"shiftright(rank + 1, {DIGIT} * l)"
    first = f"shiftleft(shiftright({end}, {DIGIT}), {DIGIT})"
    met = f"if({first} < {end}, transform(sequence({first}, {end} - 1), b -> struct(l AS level, b AS block)), array())"
    blocks = F.expr(f"flatten(transform(sequence(0, {levels - 1}), l -> {met}))")
    ends = F.array(
        F.struct(F.coalesce("lte", F.lit(float("inf"))).alias("value"), F.lit(2).alias("turn"), F.lit(1).alias("sign")),
        F.struct(F.coalesce("gte", F.lit(float("-inf"))).alias("value"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
    )
    asking = searches.join(ranks.where("is_time = 0"), "time").withColumn("b", F.explode(blocks)).withColumn("e", F.explode(ends))
    asking = asking.select("request_id", *group, "b.level", "b.block", "e.value", "e.turn", "e.sign", F.lit(0).cast("bigint").alias("weight"))
    total = running_total(summed.unionByName(asking, allowMissingColumns=True), [*group, "level", "block"], ["value", "turn"], "weight", "n")
    return total.where("request_id is not null").groupBy("request_id").agg(F.sum(F.col("sign") * F.col("n")).alias("n"))


def search_log_latency(w: Workload) -> DataFrame:
    """How many documents each logged search met in its index, and how many of them matched its range.

    A search sees the messages committed by its time, and the stored snapshot for ids without any.
    """
    typed = w.typed_columns(w.accepted_all(), raw="payload").where("bad_field is null")
    messages = saved(typed.select(*POSITION, "timestamp", "_id", _by_topic(w, "topic").alias("values")).dropDuplicates(POSITION))
    seen = committed_at(messages.drop("values"), w.table("offset_commits"))
    partitions = (messages.agg(F.max("partition")).first()[0] or 0) + 1
    held = saved(current_over_time(seen, partitions))
    stored = saved(stored_typed(w).select(F.col("index_name").alias("topic"), F.col("doc_id").alias("_id"), _by_topic(w, "index_name").alias("values")))

    start = F.lit(-(1 << 62))
    first = held.groupBy("topic", "_id").agg(F.min("since").alias("until"))
    before = stored.join(first, ["topic", "_id"], "left").withColumn("since", start)
    spans = held.join(messages.select(*POSITION, "values"), POSITION).select("topic", "since", "until", "values").unionByName(before.select("topic", "since", "until", "values"))
    edges = spans.select("topic", F.explode("values").alias("v"), F.explode(F.array(F.struct(F.col("since").alias("time"), F.lit(1).alias("weight")), F.struct(F.col("until").alias("time"), F.lit(-1).alias("weight")))).alias("e"))
    log = w.table("search_log").withColumns({"topic": F.col("index_name"), "field": F.regexp_replace("range_field", r"\.keyword$", ""), "time": F.unix_micros("requested_at")})
    log = saved(log.select("request_id", "topic", "field", "time", F.col("gte").cast("double").alias("gte"), F.col("lte").cast("double").alias("lte")))
    points = edges.select("topic", "v.field", "v.value", "e.time", "e.weight").where("time is not null").join(log.select("topic", "field").distinct(), ["topic", "field"], "left_semi")
    matched = counts_at(points, log.where("gte is null or lte is null or gte <= lte"), ["topic", "field"])

    new = first.join(stored, ["topic", "_id"], "left_anti").select("topic", F.col("until").alias("time")).unionByName(stored.select("topic", start.alias("time")))
    arrivals = new.groupBy("topic", "time").agg(F.count("*").alias("weight")).withColumn("turn", F.lit(0))
    asked = log.select("request_id", "topic", "time", F.lit(0).cast("bigint").alias("weight"), F.lit(1).alias("turn"))
    documents = running_total(arrivals.unionByName(asked, allowMissingColumns=True), ["topic"], ["time", "turn"], "weight", "documents").where("request_id is not null")

    found = documents.join(matched, "request_id", "left").withColumn("matched", F.coalesce("n", F.lit(0)).cast("bigint"))
    share = F.when(F.col("documents") > 0, F.col("matched") / F.col("documents"))
    return found.select("request_id", F.col("topic").alias("index_name"), F.col("documents").cast("bigint"), "matched", share.alias("share"), (2 * F.col("matched") > F.col("documents")).alias("scans_most"))
