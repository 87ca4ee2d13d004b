"""Mix sources to target weights: budgets down a tree, and a seeded token prefix of every leaf.

The tree's levels are columns, such as domain, language and source. A node's budget goes to its
children by their weights. A child that cannot fill its share, even when repeated for all allowed
epochs, leaves the rest to its siblings; only what they cannot take either goes back to the
ancestors' other branches. Each leaf then gives whole epochs and, in a seeded order of its own,
the documents of one more epoch up to its budget.

All steps are DataFrame operations. A leaf is cut into buckets of its order, so that no task
orders a whole leaf. A null level value is a value of its own; documents without words are not
chosen; repeated rows stay together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.llm.components import saved

BLANKS = " \t\n\x0b\f\r"
BUCKET_DOCUMENTS = 20_000
#: Leaves up to this number are sent to all executors; beyond it the documents are joined by shuffle.
BROADCAST_LEAVES = 10_000


def word_count(text: Column) -> Column:
    """Words between blanks; 0 for a null or blank text."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(bare, F.lit("")) == "", 0).otherwise(F.size(F.split(bare, r"[ \t-\r]+"))).cast("bigint")


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Split ``above``, the budget of each parent, over its children by ``weight``, none beyond its ``capacity``.

    Children fill up in the order of capacity to weight; the level at which the budget ends is the
    largest that any place in this order gives for those not yet full.
    """
    siblings = Window.partitionBy(*parents)
    earlier = siblings.orderBy(F.col("capacity") / F.col("weight"), "node").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0.0))
    level = (F.col("above") - before("capacity")) / (F.sum("weight").over(siblings) - before("weight"))
    return nodes.withColumn("level", level).withColumn("budget", F.least("capacity", F.col("weight") * F.max("level").over(siblings))).drop("level", "above")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], tokens: Column, epochs: int) -> DataFrame:
    """Each leaf's ``budget`` in tokens, of a total of ``tokens`` (an aggregate of the leaves' ``tokens``)."""
    above, path = leaves.agg(tokens.cast("double").alias("budget")), []
    # Branches left out have no capacity, so their share goes to others.
    for level in levels:
        if left_out := [value for value, weight in weights.get(level, {}).items() if not weight]:
            leaves = leaves.where(~F.col(level).isin(left_out))
    for level in levels:
        given = F.lit(1.0)
        for value, weight in weights.get(level, {}).items():
            given = F.when(F.col(level) == value, float(weight)).otherwise(given)
        nodes = leaves.groupBy(*path, level).agg((F.sum("tokens") * float(epochs)).alias("capacity")).withColumns({"weight": given, "node": F.col(level)})
        above = above.select(*path, F.col("budget").alias("above"))
        nodes = nodes.join(above, path) if path else nodes.join(F.broadcast(above))
        above = share_out(nodes, path or [F.lit(0)]).select(*path, level, "budget")
        path.append(level)
    return leaves.join(above, path)


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column | None = None,
    epochs: int = 4,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` chosen to the weights, with the column ``mix``: the leaf's levels, the row's ``tokens`` and its ``epoch`` (from 0).

    ``levels`` names the tree's levels from the top and how a row gives them; ``weights`` has the
    weight of values by level (1 where none is named, 0 leaves a branch out). ``tokens`` is the
    total, as an aggregate of a column ``tokens``; by default all tokens that ``docs`` has.
    """
    names = list(levels)
    leaf = {f"_mix_{n}": F.coalesce(c.cast("string"), F.lit("")) for n, c in levels.items()}
    keys = list(leaf)
    known = docs.withColumns(leaf | {"_mix_tokens": word_count(docs[text_col]), "_mix_order": F.xxhash64(docs[id_col], docs[text_col], F.lit(seed))})
    rows = saved(known.where("_mix_tokens > 0").select(*keys, F.col("_mix_tokens").alias("tokens"), F.col("_mix_order").alias("order")))
    leaves = rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    by_key = {f"_mix_{n}": w for n, w in weights.items()}
    budgets = leaf_budgets(leaves, keys, by_key, F.sum("tokens") if tokens is None else tokens, epochs)
    full = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    budgets = saved(budgets.select(*keys, full.alias("full"), (F.col("budget") - full * F.col("tokens") + 0.5).alias("rest"), F.ceil(F.col("docs") / BUCKET_DOCUMENTS).alias("buckets")))
    sent = F.broadcast(budgets) if budgets.count() <= BROADCAST_LEAVES else budgets

    # The order of the last epoch: its upper 31 bits pick the bucket, in proportion.
    dealt = rows.join(sent, keys).withColumn("order", F.xxhash64("order", "full"))
    dealt = dealt.withColumn("bucket", F.floor(F.shiftrightunsigned("order", 33) * F.col("buckets") / F.lit(float(1 << 31))))
    place = F.shiftrightunsigned("order", 1)
    sums = dealt.groupBy(*keys, "bucket", "rest").agg(F.sum("tokens").alias("tokens"))
    until = Window.partitionBy(*keys).orderBy("bucket")
    sums = sums.withColumn("upto", F.sum("tokens").over(until))
    split = sums.where("upto > rest and upto - tokens <= rest").select(*keys, "bucket", (F.col("upto") - F.col("tokens")).alias("before"))
    within = Window.partitionBy(*keys, "bucket").orderBy(place).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cut = dealt.join(split, [*keys, "bucket"]).withColumn("upto", F.col("before") + F.sum("tokens").over(within))
    cut = cut.groupBy(*keys).agg(F.min(F.when(F.col("upto") > F.col("rest"), place)).alias("end"))
    chosen = budgets.join(cut, keys, "left").select(*keys, F.col("full").alias("_mix_full"), F.col("end").alias("_mix_end"))
    chosen = F.broadcast(chosen) if budgets.count() <= BROADCAST_LEAVES else chosen
    last = F.shiftrightunsigned(F.xxhash64("_mix_order", "_mix_full"), 1) < F.coalesce("_mix_end", F.lit((1 << 63) - 1))
    times = F.col("_mix_full") + F.when(last, 1).otherwise(0)
    found = known.where("_mix_tokens > 0").join(chosen, keys).withColumn("_mix_times", times).where("_mix_times > 0")
    found = found.withColumn("_mix_epoch", F.explode(F.sequence(F.lit(0), F.col("_mix_times").cast("int") - 1)))
    about = F.struct(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.col("_mix_tokens").alias("tokens"), F.col("_mix_epoch").alias("epoch"))
    return found.select(*[F.col(f"`{c}`") for c in docs.columns if c != "mix"], about.alias("mix"))
