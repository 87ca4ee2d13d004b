"""Hierarchies stored as links to a parent, of any depth and with cycles in them.

Every node jumps to its parent, then to that node's own jump, and so on: the distance covered doubles
each round, so the rounds grow with the logarithm of the depth. Nothing loops over levels, and each
round is joins and sums with one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.session import saved


def _ways_up(links: DataFrame) -> DataFrame:
    """``node``, ``parent``, ``steps`` to its ``top``, and ``jump``, null but for nodes whose way ends in a cycle.

    Once a round ends no further way, all open ones run into cycles; once it no longer lessens the
    nodes they jump to, these are exactly the nodes on cycles.
    """
    parent = F.col("parent")
    state = saved(links.select("node", parent, parent.alias("jump"), parent.isNotNull().cast("int").alias("steps"), F.when(parent.isNull(), F.col("node")).alias("top")))
    before = None
    while True:
        open_ = tuple(state.where("jump is not null").agg(F.count("*"), F.count_distinct("jump")).first())
        if open_ == before or not open_[0]:
            return state
        before = open_
        ahead = state.select(F.col("node").alias("jump"), F.col("jump").alias("further"), F.col("steps").alias("more"), F.col("top").alias("end"))
        steps = F.col("steps") + F.coalesce("more", F.lit(0))
        state = saved(state.join(ahead, "jump", "left").select("node", "parent", F.col("further").alias("jump"), steps.alias("steps"), F.coalesce("top", "end").alias("top")))


def _sizes(links: DataFrame) -> DataFrame:
    """``node`` and ``size``, the nodes of its tree with itself; ``links`` has no cycles."""
    state = saved(links.select("node", F.col("parent").alias("jump"), F.lit(1).cast("bigint").alias("size")))
    while not state.where("jump is not null").isEmpty():
        added = state.where("jump is not null").groupBy(F.col("jump").alias("node")).agg(F.sum("size").alias("added"))
        ahead = state.select(F.col("node").alias("jump"), F.col("jump").alias("further"))
        size = (F.col("size") + F.coalesce("added", F.lit(0))).alias("size")
        state = saved(state.join(added, "node", "left").join(ahead, "jump", "left").select("node", F.col("further").alias("jump"), size))
    return state.select("node", "size")


def _cycles(ring: DataFrame) -> DataFrame:
    """``node`` and ``cycle``, the least node of its cycle; ``ring`` holds only nodes on cycles."""
    state = saved(ring.select("node", F.col("parent").alias("jump"), F.col("node").alias("cycle")))
    changed = True
    while changed:
        ahead = state.select(F.col("node").alias("jump"), F.col("jump").alias("further"), F.col("cycle").alias("seen"))
        lesser = F.least("cycle", "seen")
        state = saved(state.join(ahead, "jump").select("node", F.col("further").alias("jump"), lesser.alias("cycle"), (lesser < F.col("cycle")).alias("changed")))
        changed = not state.where("changed").isEmpty()
    return state.select("node", "cycle")


def reporting_lines(links: DataFrame) -> DataFrame:
    """For each ``node`` with its ``parent``: ``depth`` below its ``top``, and ``below``, the nodes it is above of.

    ``links`` has one row per node; a parent that is not null is a node too. A node whose way up runs into
    a cycle has no depth and no top. Nodes of one cycle are all above of each other.
    """
    ways = _ways_up(links)
    ring = ways.where("jump is not null").select(F.col("jump").alias("node")).distinct().withColumn("on_cycle", F.lit(True))
    marked = saved(ways.join(ring, "node", "left"))
    found = marked.join(_sizes(marked.select("node", F.when(F.col("on_cycle").isNull(), F.col("parent")).alias("parent"))), "node")
    size = F.col("size")
    if not marked.where("on_cycle").isEmpty():
        cycles = _cycles(marked.where("on_cycle"))
        totals = found.join(cycles, "node").groupBy("cycle").agg(F.sum("size").alias("total"))
        found, size = found.join(cycles.join(totals, "cycle").select("node", "total"), "node", "left"), F.coalesce("total", "size")
    depth = F.when(F.col("top").isNotNull(), F.col("steps"))
    return found.select("node", "parent", depth.alias("depth"), "top", (size - 1).alias("below"))
