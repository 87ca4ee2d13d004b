"""Order-dependent operators over long sequences (offsets within a topic partition).

A topic partition can hold billions of messages, so nothing here sorts a whole partition in
one task. Values are cut into fixed-width buckets of the ordering column; each bucket is
small and handled by an ordinary window, and what crosses bucket boundaries (counts, maxima,
the next value) is carried by a small per-bucket summary with one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.session import saved

# 2^16 consecutive offsets per bucket: each bucket window holds at most 65,536 rows.
BUCKET_BITS = 16


def _bucketed(df: DataFrame, order: str, bits: int) -> DataFrame:
    return df.withColumn("__bucket", F.shiftright(F.col(order), bits))


def rank_within(df: DataFrame, group: list[str], order: str, name: str = "rank", bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` by ``order``.

    ``order`` is integral and unique within a group (deduplicate positions first). Equivalent
    to ``row_number()`` over the whole group, without putting the group in one task.
    """
    b = _bucketed(df, order, bits)
    local = b.withColumn(
        "__local", F.row_number().over(Window.partitionBy(*group, "__bucket").orderBy(order))
    )
    counts = b.groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = counts.withColumn(
        "__base",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__n")
    out = local.join(before, [*group, "__bucket"])
    return out.withColumn(name, F.col("__base") + F.col("__local")).drop("__bucket", "__local", "__base")


def next_within(df: DataFrame, group: list[str], order: str, name: str = "next", bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``name``: the next larger ``order`` value in the same group, null for the last."""
    b = _bucketed(df, order, bits)
    local = b.withColumn("__next", F.lead(order).over(Window.partitionBy(*group, "__bucket").orderBy(order)))
    firsts = b.groupBy(*group, "__bucket").agg(F.min(order).alias("__first"))
    following = firsts.withColumn(
        "__following", F.lead("__first").over(Window.partitionBy(*group).orderBy("__bucket"))
    ).drop("__first")
    out = local.join(following, [*group, "__bucket"])
    return out.withColumn(name, F.coalesce("__next", "__following")).drop("__bucket", "__next", "__following")


def running_max_before(
    df: DataFrame, group: list[str], order: str, value: str, name: str, bits: int = BUCKET_BITS
) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows of the group with a smaller ``order``."""
    b = _bucketed(df, order, bits)
    local = b.withColumn(
        "__local",
        F.max(value).over(
            Window.partitionBy(*group, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    maxima = b.groupBy(*group, "__bucket").agg(F.max(value).alias("__bmax"))
    carried = maxima.withColumn(
        "__carry",
        F.max("__bmax").over(
            Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("__bmax")
    out = local.join(carried, [*group, "__bucket"])
    return out.withColumn(name, F.greatest("__local", "__carry")).drop("__bucket", "__local", "__carry")


def in_ranges(df: DataFrame, *order: str) -> DataFrame:
    """``df`` sorted into ranges of ``order`` that each fit a task, numbered by ``__range``.

    For orders that are not integral. The rows are saved, so that a range keeps its rows and number.
    """
    return saved(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row of its group in ``order``, however large the group.

    Each range of rows is summed on its own and continues from the totals of the ranges before it. The
    ``group`` columns are never null.
    """
    ranged = in_ranges(df, *group, *order)
    own = Window.partitionBy(*group, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy(*group, "__range").agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*group, "__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    joined = ranged.withColumn("__own", F.sum(value).over(own)).join(before, [*group, "__range"])
    return joined.withColumn(name, F.col("__before") + F.col("__own")).drop("__range", "__own", "__before")


def previous_row(df: DataFrame, group: list[str], order: list[str], columns: list[str], name: str) -> DataFrame:
    """Add ``name``: the ``columns`` of the row before in its group by ``order``, as a struct; null for the first.

    Only the first row of a range looks at the range before. The ``group`` columns are never null.
    """
    ranged, row = in_ranges(df, *group, *order), F.struct(*columns)
    last = ranged.groupBy(*group, "__range").agg(F.max_by(row, F.struct(*order)).alias("__row"))
    before = last.select(*group, "__range", F.lag("__row").over(Window.partitionBy(*group).orderBy("__range")).alias("__before"))
    own = F.lag(row).over(Window.partitionBy(*group, "__range").orderBy(*order))
    joined = ranged.withColumn("__own", own).join(before, [*group, "__range"])
    return joined.withColumn(name, F.coalesce("__own", "__before")).drop("__range", "__own", "__before")
