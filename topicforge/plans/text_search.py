"""Full-text searches over current documents, ranked by how telling and how frequent the searched words are.

The relevance is Okapi BM25: a word that few documents have counts more, repeats count ever less, and long
texts count less than short ones.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.plans.search import PAGE_SIZE, searchable_documents
from topicforge.plans.workload import Workload
from topicforge.session import saved

SATURATION, LENGTH_SHARE = 1.2, 0.75
FIELD = ["index_name", "field"]
BLOCK = 300_000  # pairs of a document and a searched word that are looked at together


def tokens(text: Column) -> Column:
    """Lower-cased words: the longest runs of letters, marks and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{Nd}]+)")), F.lower)


def best_in_block(found: pd.DataFrame, asked: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best documents of one block for every query that has a word there.

    ``matches`` is the number of all documents of the block that match, on the first row of a query only.
    """
    document, ids = pd.factorize(found["_id"], sort=True)
    rows, part = found.groupby("word").indices, found["part"].to_numpy()
    hits = []
    for query, words in groupby(asked.sort_values(["query", "word"]).itertuples(index=False), lambda a: a.query):
        words = list(words)
        where = np.concatenate([document[rows[a.word]] for a in words])
        score = np.concatenate([a.weight * part[rows[a.word]] for a in words])
        least = words[0].needed if words[0].every else 1
        if len(words) > 1:
            met, score = np.bincount(where), np.bincount(where, score)
            where = np.flatnonzero(met >= least)
            score = score[where]
        elif least > 1:
            continue
        if not len(where):
            continue
        score, matches = np.round(score, 6), len(where)
        if matches > most:
            good = score >= np.partition(score, -most)[-most]
            where, score = where[good], score[good]
        best = np.lexsort((where, -score))[:most]
        hits.append((np.full(len(best), query), ids[where[best]], score[best], np.where(np.arange(len(best)) == 0, matches, 0)))
    columns = [np.concatenate(c) for c in zip(*hits)] if hits else [[]] * 4
    return pd.DataFrame(dict(zip(("query", "_id", "score", "matches"), columns)))


def rank_documents(texts: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The ``most`` best documents of every query: query, rank, _id, score and the ``total`` of matches.

    ``texts`` hold index_name, field, _id and ``words``; ``queries`` hold ``query``, index_name, field, ``words``
    and ``every``, whether all words must occur. Only words that some query has leave the texts. Their
    occurrences are dealt out in blocks of documents. Each block adds up the scores of the queries that
    have a word there and gives back only its best documents and its number of matches.
    """
    texts = texts.where(F.size("words") > 0).withColumn("length", F.size("words"))
    sizes = texts.groupBy(*FIELD).agg(F.count("*").alias("texts"), F.avg("length").alias("usual"))
    asked = queries.select("query", *FIELD, "every", F.size(F.array_distinct("words")).alias("needed"), F.explode("words").alias("word"))
    asked = saved(asked.groupBy("query", *FIELD, "every", "needed", "word").agg(F.count("*").alias("times")))
    found = texts.select(*FIELD, "_id", "length", F.explode("words").alias("word")).join(asked.select(*FIELD, "word").distinct(), [*FIELD, "word"], "left_semi")
    found = saved(found.groupBy(*FIELD, "word", "_id", "length").agg(F.count("*").alias("f")))
    # One row per searched field.
    sizes = saved(sizes.join(found.groupBy(*FIELD).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), FIELD))

    length = F.lit(1 - LENGTH_SHARE) + LENGTH_SHARE * F.col("length") / F.col("usual")
    part = (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    found = found.join(F.broadcast(sizes), FIELD).select(*FIELD, F.pmod(F.xxhash64("_id"), "blocks").alias("block"), "word", "_id", part.alias("part"))
    spread = found.groupBy(*FIELD, "word", "block").agg(F.count("*").alias("here"))
    n = F.sum("here").over(Window.partitionBy(*FIELD, "word"))
    rarity = F.log(1 + (F.col("texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    spread = spread.withColumn("n", n).join(F.broadcast(sizes), FIELD).select(*FIELD, "word", "block", rarity.alias("rarity"))
    weighed = asked.join(spread, [*FIELD, "word"]).select(*FIELD, F.col("block").alias("in_block"), "query", "every", "needed", "word", (F.col("times") * F.col("rarity")).alias("weight"))

    together = found.groupBy(*FIELD, "block").cogroup(saved(weighed).groupBy(*FIELD, "in_block"))
    hits = saved(together.applyInPandas(lambda found, asked: best_in_block(found, asked, most), "query string, _id string, score double, matches bigint"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("_id"))
    top = hits.drop("matches").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return top.join(hits.groupBy("query").agg(F.sum("matches").alias("total")), "query")


def full_text_search(w: Workload) -> DataFrame:
    """The first page of every logged full-text search; requests that ask the same are answered once."""
    words = F.array_sort(tokens(F.col("query_text")))
    log = w.table("text_searches").select("request_id", *FIELD, words.alias("words"), F.coalesce(F.lower("operator") == "and", F.lit(False)).alias("every"), F.coalesce("size", F.lit(PAGE_SIZE)).alias("size"))
    log = saved(log.where(F.size("words") > 0).withColumn("query", F.sha2(F.to_json(F.struct(*FIELD, "words", "every")), 256)))
    texts = searchable_documents(w, log).select("index_name", "_id", F.explode("fields").alias("field", "value"))
    texts = saved(texts.join(F.broadcast(log.select(*FIELD).distinct()), FIELD, "left_semi").select(*FIELD, "_id", tokens(F.col("value.str")).alias("words")))
    most = log.agg(F.max("size")).first()[0] or 0
    if most < 1:
        return w.spark.createDataFrame([], "request_id bigint, rank int, _id string, score double, total bigint")
    answers = rank_documents(texts, log.select("query", *FIELD, "words", "every").dropDuplicates(["query"]), int(most))
    hits = log.select("request_id", "query", "size").join(answers, "query").where("rank <= size")
    return hits.select("request_id", F.col("rank").cast("int"), "_id", "score", F.col("total").cast("bigint"))
