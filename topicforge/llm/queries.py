"""The jobs of this package over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.llm import chosen_paths, decontaminate, fill_middle, license_scan, mixing, nearest, repeats, resample, secret_scan, simhash_dedup, toxicity, url_filter
from topicforge.sources.tables import read_table

TOXIC_FROM = 0.7
#: Shares of the mix by language; other values weigh 1.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}


def held_out() -> Column:
    """Documents whose labels are kept for measuring: every third, by a hash of the id."""
    return F.expr("crc32(cast(doc_id as string)) % 3 = 1")


def toxic_chain(spark: SparkSession, tables: str) -> toxicity.Chain:
    """The model of toxic words, fitted on documents that are not held out."""
    labels = read_table(spark, tables, "labels").where(~held_out())
    return toxicity.fit_labelled(read_table(spark, tables, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document for toxicity and mark the words that speak for it."""
    found = toxicity.score_toxicity(read_table(spark, tables, "documents"), toxic_chain(spark, tables))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Find credentials in every document: numbers by kind, places, and a digest of the places."""
    return secret_scan.secret_digest(read_table(spark, tables, "documents"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, tables, "pages"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose fingerprints are linked by few differing bits."""
    return simhash_dedup.near_duplicates(read_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """List the documents that hold a benchmark item, also in another order."""
    return decontaminate.find_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def mixed(docs: DataFrame) -> DataFrame:
    """Long and short documents in equal parts, languages by weight, sources evenly, as many tokens as ``docs`` has."""
    form = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return mixing.mix_sources(docs, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, {"lang": LANGUAGE_WEIGHTS})


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Choose documents, some of them repeatedly, so that their tokens follow the target weights."""
    return mixed(read_table(spark, tables, "documents")).select("doc_id", "mix.*")


def repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages of words that an earlier document has too; a digest stands for what is kept."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents"), repeats.WORDS)
    return found.select("doc_id", F.col("units").alias("n_words"), F.col("removed").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Remove byte strings that an earlier document has too; a digest stands for what is kept."""
    found = repeats.remove_repeats(read_table(spark, tables, "documents"), repeats.BYTES)
    return found.select("doc_id", F.col("units").alias("n_bytes"), F.col("removed").alias("n_removed"), F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """List the license notices in all documents, with their places."""
    return license_scan.find_licenses(read_table(spark, tables, "documents"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest of all vectors to every twentieth."""
    return nearest.nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group the documents that share most of their word shingles, and name the one of each group to keep."""
    found = chosen_paths.near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_like(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those that read like the benchmark's texts."""
    return resample.resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), percent=10)


def gap_filling_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Reorder every document for learning to fill gaps; digests stand for the text made and the text restored from it."""
    found = fill_middle.fill_in_middle(read_table(spark, tables, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
