"""Judge URLs by rules, and by boosted trees on their spelling where no rule fits.

A rule is a host and a beginning of the path; it fits the host and its subdomains, and the longest
fitting rule decides. The URLs that rules decide label the others' model: trees on length, depth,
digits, entropy, parameters, and how often the host's suffix was blocked, overall and under the same
first directory. A URL's own host, with some others, is left out of those shares, so that the model
learns from what it will also have for hosts that no rule decides.

A null URL, or one without ``://``, has an empty host and path and no rule. Repeated rows are judged alike. Without labels of both
kinds, the model allows all, or blocks all if every labelled URL is blocked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled URLs the trees are fitted on; a random choice beyond that. Suffix statistics use all.
FIT_URLS = 20_000
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Parts that hosts are dealt to; a URL's shares of blocked neighbours come from the other parts.
PARTS = 5
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "labels", "suffix_blocked", "suffix_seen", "section_blocked", "section_seen"]


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        found = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), rule).otherwise(found)
    return found


def spelling(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Features of a URL's text; all are 0 for a null URL."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1)).cast("double")
    count = lambda c, of=text: (F.length(of) - F.length(F.replace(of, F.lit(c), F.lit("")))).cast("double")
    letters = F.array_distinct(F.split(text, ""))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    entropy = F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": count("/", path),
        "digits": (F.length(text) - F.length(F.translate(text, "0123456789", ""))) / size,
        "entropy": entropy,
        "parameters": F.when(text.contains("?"), count("&") + 1).otherwise(0.0),
        "hyphens": count("-"),
        "labels": count(".", host),
    }


def with_neighbours(rows: DataFrame, key: str) -> DataFrame:
    """Add how many labelled URLs of other parts share ``key`` (``<key>_seen``, logarithmic) and their share of blocked ones."""
    part = F.pmod(F.xxhash64("host"), F.lit(PARTS)).cast("int")
    by_part = lambda value: F.array(*[F.sum(F.when(part == i, value).otherwise(0.0)) for i in range(PARTS)])
    known = rows.where("label is not null").groupBy(key).agg(by_part(F.col("label")).alias("_bad"), by_part(F.lit(1.0)).alias("_all"))
    others = lambda name: F.coalesce(F.aggregate(name, F.lit(0.0), lambda a, b: a + b) - F.get(name, part), F.lit(0.0))
    bad, all_ = others("_bad"), others("_all")
    return rows.join(known, key, "left").withColumns({f"{key}_blocked": (bad + 1) / (all_ + 2), f"{key}_seen": F.log1p(all_)}).drop("_bad", "_all")


def judge_urls(
    pages: DataFrame, rules: Mapping[str, str] = RULES, id_col: str = "page_id", url_col: str = "url", most: int = FIT_URLS, seed: int = 5, taught: Column | None = None
) -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, the ``rule`` that fits, ``blocked`` (the model's chance) and the ``verdict``.

    ``taught`` limits what the model learns from to some of the URLs that rules decide, to measure it on the others.
    """
    teaches = F.lit(True) if taught is None else taught
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"), teaches.alias("teaches"))
    rows = rows.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rows = rows.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    blocking = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    rows = rows.withColumns({"suffix": F.substring_index("host", ".", -2), "label": F.when(F.col("rule").isNotNull() & F.col("teaches"), blocking.cast("double"))})
    rows = rows.withColumn("section", F.concat("suffix", F.lit("/"), F.split_part("path", F.lit("/"), F.lit(2))))
    rows = with_neighbours(with_neighbours(rows, "suffix"), "section")
    rows = rows.withColumns(spelling(F.col("url"), F.col("host"), F.col("path")))
    sample = rows.where("label is not null").orderBy(F.xxhash64("url", F.lit(seed)), "page_id").limit(most).select("label", *FEATURES).persist()
    kinds = [r.label for r in sample.select("label").distinct().collect()]
    if len(kinds) == 2:
        gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, seed=seed).fit(gather.transform(sample).select("features", "label"))
        rows = model.transform(gather.transform(rows)).withColumn("blocked", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("blocked", F.lit(float(kinds == [1.0])))
    sample.unpersist()
    by_rule = F.when(blocking, "block").when(F.col("rule").isNotNull(), "allow")
    verdict = F.coalesce(by_rule, F.when(F.col("blocked") >= 0.5, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked")
