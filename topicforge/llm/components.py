"""Connected components of a graph that no machine could hold, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut from its lineage, in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``links`` (columns a, b).

    Large-star and small-star steps attach each node to ever smaller neighbours until every
    component is a star; rounds grow with the logarithm of its size. Links to itself and nulls
    are ignored; an empty graph has no components.
    """
    edge = lambda x, y: links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges, seen = saved(edge("a", "b").where("a <> b").distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = saved(small.select(F.col("e.a").alias("a"), F.col("e.least").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
