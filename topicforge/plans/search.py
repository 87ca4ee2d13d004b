"""Searches over current documents: range filters, exact-text sorts, paging and the search log.

Filters always apply to current documents (after the upsert), so a superseded version never
matches. Sorting compares strings in binary UTF-8 order, nulls last; ties go to ``_id``.
Top-k reads plan as ``TakeOrderedAndProject``: each task keeps only its best rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.operators.sequence import running_total
from topicforge.operators.upsert import latest_per_key
from topicforge.operators.validate import POSITION
from topicforge.plans.workload import Workload
from topicforge.session import saved

# The runbook's search: countries with a population of 50 to 200 million, by capital.
RUNBOOK_GTE = 50_000_000
RUNBOOK_LTE = 200_000_000
PAGE_SIZE = 10


def sort_key(df: DataFrame, field: str, descending: bool = False) -> list[Column]:
    """Order columns for a search sort on ``field`` (a '.keyword' suffix names the field itself)."""
    if field.endswith(".keyword"):
        field = field[: -len(".keyword")]
    c = F.col(field)
    primary = c.desc_nulls_last() if descending else c.asc_nulls_last()
    return [primary, F.col("_id").asc()]


def in_range(c: Column, gte: float | None, lte: float | None) -> Column:
    """Inclusive range test; a None bound is open, null values never match."""
    cond = c.isNotNull()
    if gte is not None:
        cond = cond & (c >= F.lit(gte))
    if lte is not None:
        cond = cond & (c <= F.lit(lte))
    return cond


def page(df: DataFrame, order: list[Column], start: int, size: int) -> DataFrame:
    """Rows ``start + 1`` to ``start + size`` of ``df`` in ``order``, with their 1-based ``rank``.

    Only the first ``start + size`` rows survive the per-task top-k; the rank is numbered over
    those few rows.
    """
    top = df.orderBy(*order).limit(start + size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > start)


def with_total(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``total``: the number of rows of ``matches``, as a scalar subquery."""
    return df.withColumn("total", matches.select(F.count(F.lit(1))).scalar())


def countries(w: Workload) -> DataFrame:
    return w.current("countries")


def search_all(w: Workload) -> DataFrame:
    """The first ten current countries by _id and the total number of current countries."""
    docs = countries(w)
    first = page(docs, [F.col("_id").asc()], 0, PAGE_SIZE)
    return with_total(first, docs).select("rank", "_id", "name", "capital", "population", "total")


def range_filter(w: Workload, gte: int = RUNBOOK_GTE, lte: int = RUNBOOK_LTE) -> DataFrame:
    """Current countries whose population lies in [gte, lte]."""
    return countries(w).where(in_range(F.col("population"), gte, lte)).select("_id", "population")


def keyword_sort_topk(w: Workload, k: int = PAGE_SIZE) -> DataFrame:
    """The first ``k`` current countries by exact capital text, missing capitals last."""
    return page(countries(w), sort_key(countries(w), "capital.keyword"), 0, k).select("rank", "_id", "capital")


def runbook_matches(w: Workload) -> DataFrame:
    return countries(w).where(in_range(F.col("population"), RUNBOOK_GTE, RUNBOOK_LTE))


def country_range_search(w: Workload) -> DataFrame:
    """The runbook query: first page of countries with 50-200 million people, by capital."""
    matches = runbook_matches(w)
    first = page(matches, sort_key(matches, "capital.keyword"), 0, PAGE_SIZE)
    return with_total(first, matches).select("rank", "_id", "name", "capital", "population", "total")


def search_page(w: Workload, start: int = PAGE_SIZE, size: int = PAGE_SIZE) -> DataFrame:
    """A deeper page of the runbook query (by default positions 11 to 20)."""
    matches = runbook_matches(w)
    return page(matches, sort_key(matches, "capital.keyword"), start, size).select(
        "rank", "_id", "capital", "population"
    )


SHAPE = ["index_name", "range_field", "sort_field", "descending"]
SCALARS = ("text", "keyword", "long", "integer", "float", "double", "date")


def _field(name: str) -> str:
    return name[: -len(".keyword")] if name.endswith(".keyword") else name


def searchable_documents(w: Workload, searches: DataFrame) -> DataFrame:
    """Current documents of the indexes that ``searches`` name: index_name, _id and ``fields``, each single value by its field's name.

    Numbers and dates are in ``num`` as doubles, texts in ``str``.
    """

    def value(doc: str, spec) -> Column:
        c = F.col(f"{doc}.{spec.name}")
        number = spec.spark_type.simpleString() != "string"
        return F.struct((c if number else F.lit(None)).cast("double").alias("num"), (F.lit(None) if number else c).cast("string").alias("str"))

    named = {r.index_name for r in searches.where(F.col("index_name").isin(*w.topics)).select("index_name").distinct().collect()}
    if not named:
        return w.spark.createDataFrame([], "index_name string, _id string, fields map<string, struct<num: double, str: string>>")
    nothing = F.lit(None).cast("map<string, struct<num: double, str: string>>")
    by_name = []
    for i, index in enumerate(w.topics):
        fields = [f for f in w.mapping(index).document_fields if f.declared in SCALARS and not f.multi_valued]
        values = F.create_map(*[part for f in fields for part in (F.lit(f.name), value(f"doc{i}", f))])
        if fields and index in named:
            by_name.append(F.when(F.col("topic") == index, values))
    typed = w.typed_columns(w.accepted_all(sorted(named)), raw="payload").where("bad_field is null")
    latest = latest_per_key(typed.select(*POSITION, "timestamp", "_id", F.coalesce(*by_name, nothing).alias("fields")), ["topic", "_id"])
    return latest.select(F.col("topic").alias("index_name"), "_id", "fields")


def sort_columns(value: str, descending: str = "descending") -> list[Column]:
    """``num`` and ``str`` of a value, which sort ascending in the order asked for; nulls stay null.

    For a descending order, numbers are negated and texts become the inverted hex digits of their bytes
    and a mark above all digits, which reverses binary order including prefixes.
    """
    num, text, down = F.col(f"{value}.num"), F.col(f"{value}.str"), F.col(descending)
    inverted = F.concat(F.translate(F.hex(text.cast("binary")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    return [F.when(down, -num).otherwise(num).alias("num"), F.when(down, inverted).otherwise(text).alias("str")]


DIGIT = 2  # bits by which the blocks of one level are longer than those of the level before


def covering_blocks(levels: int) -> Column:
    """The fewest blocks that make up the positions from ``lo`` to before ``hi``, at most six of each level.

    A block of level ``l`` holds ``4^l`` successive positions.
    """
    start = lambda l: f"shiftright(lo + shiftleft(1L, {DIGIT} * ({l})) - 1, {DIGIT} * ({l}))"
    end = lambda l: f"shiftright(hi, {DIGIT} * ({l}))"
    run = lambda a, b: f"if({a} < {b}, sequence({a}, {b} - 1), array())"
    inner_start, inner_end = f"shiftleft({start('l + 1')}, {DIGIT})", f"shiftleft({end('l + 1')}, {DIGIT})"
    edges = f"concat({run(start('l'), inner_start)}, {run(inner_end, end('l'))})"
    at_level = f"if({inner_start} < {inner_end}, {edges}, {run(start('l'), end('l'))})"
    return F.expr(f"flatten(transform(sequence(0, {levels - 1}), l -> transform({at_level}, b -> struct(l AS level, b AS block))))")


def batch_range_search(w: Workload) -> DataFrame:
    """Answer every logged search: inclusive range on one field, sort on another, one page.

    Per (index, range field, sort field, order) shape, documents take positions by their range value, and
    blocks of 1, 4, 16 ... successive positions keep their first rows in sort order. A search's range is a run of
    positions, whose length is its total and which at most six blocks of each size make up; the first rows of
    these hold its page. So a search reads a number of rows that grows with the logarithm of the index, also
    where very many documents share a value.
    """
    page_end = F.coalesce("from_rank", F.lit(0)) + F.coalesce("size", F.lit(10))
    log = w.table("search_log").select(
        "index_name", "range_field", "sort_field", F.coalesce(F.lower("sort_order") == "desc", F.lit(False)).alias("descending"),
        "request_id", F.coalesce(F.col("gte").cast("double"), F.lit(float("-inf"))).alias("gte"),
        F.coalesce(F.col("lte").cast("double"), F.lit(float("inf"))).alias("lte"),
        F.coalesce("from_rank", F.lit(0)).alias("skip"), page_end.alias("page_end"),
    ).where("gte <= lte")
    log = saved(log)
    # One row per index, with the pairs of its fields that are searched.
    shapes = log.groupBy("index_name").agg(F.collect_set(F.struct(*SHAPE[1:])).alias("shapes"))
    named = lambda c: F.element_at("fields", F.regexp_replace(c, r"\.keyword$", ""))
    docs = searchable_documents(w, log).join(F.broadcast(shapes), "index_name").select("index_name", "_id", "fields", F.explode("shapes").alias("s"))
    docs = docs.select("index_name", "s.*", "_id", named("s.range_field")["num"].alias("value"), named("s.sort_field").alias("sort"))
    docs = docs.where("value is not null").select(*SHAPE, "_id", "value", *sort_columns("sort"), F.lit(1).alias("turn"), F.lit(1).alias("one"))

    ends = F.explode(F.array(F.struct(F.col("gte").alias("value"), F.lit(0).alias("turn")), F.struct(F.col("lte").alias("value"), F.lit(2).alias("turn"))))
    asked = log.select(*SHAPE, "request_id", ends.alias("e")).select(*SHAPE, "request_id", "e.*", F.lit(0).alias("one"))
    placed = saved(running_total(docs.unionByName(asked, allowMissingColumns=True), SHAPE, ["value", "turn", "_id"], "one", "before"))
    ranges = placed.where("turn <> 1").groupBy("request_id").agg(F.max(F.when(F.col("turn") == 0, F.col("before"))).alias("lo"), F.max(F.when(F.col("turn") == 2, F.col("before"))).alias("hi"))
    ranges = ranges.where("lo < hi")

    most, longest = placed.agg(F.max("before")).first()[0] or 0, log.agg(F.max("page_end")).first()[0] or 0
    levels, order = int(most).bit_length() // DIGIT + 1, [F.col("num").asc_nulls_last(), F.col("str").asc_nulls_last(), F.col("_id")]
    blocks = F.expr(f"transform(sequence(0, {levels - 1}), l -> struct(l AS level, shiftright(before - 1, {DIGIT} * l) AS block))")
    held = placed.where("turn = 1").withColumn("b", F.explode(blocks)).select(*SHAPE, "b.*", "_id", "num", "str")
    in_block = F.row_number().over(Window.partitionBy(*SHAPE, "level", "block").orderBy(*order))
    first = held.withColumn("own", in_block).where(F.col("own") <= int(longest))

    reads = log.join(ranges, "request_id").withColumn("b", F.explode(covering_blocks(levels))).select(*SHAPE, "b.*", "request_id", "skip", "page_end", (F.col("hi") - F.col("lo")).alias("total"))
    met = reads.join(first, [*SHAPE, "level", "block"]).where("own <= page_end")
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order)))
    return ranked.where("rank > skip and rank <= page_end").select("request_id", F.col("rank").cast("int"), "_id", F.col("total").cast("bigint"))
