"""The corpus pipeline as a whole, and the rule that held-out labels teach nothing."""

from __future__ import annotations

from conftest import SMALL
from pyspark.sql import functions as F

import corpus_pipeline
from topicforge.llm import decontaminate, queries, secret_scan, simhash_dedup


def test_pipeline_leaves_only_what_its_stages_allow(spark):
    documents = spark.read.parquet(f"{SMALL}/documents.parquet")
    made = corpus_pipeline.run(spark, SMALL).cache()
    assert made.columns == [*documents.columns, "mix"]
    once = made.drop("mix").dropDuplicates(["doc_id"]).cache()
    kept = {r.doc_id for r in once.collect()}
    assert kept <= {r.doc_id for r in documents.collect()} and len(kept) > documents.count() // 3
    toxic = {r.doc_id for r in queries.toxicity_scores(spark, SMALL).where("predicted = 1").collect()}
    assert toxic and not toxic & kept
    groups = simhash_dedup.near_duplicates(documents.join(once, "doc_id", "left_semi")).groupBy("component_id").count()
    assert groups.where("count > 1").isEmpty()
    assert decontaminate.find_leaks(once, spark.read.parquet(f"{SMALL}/benchmark.parquet")).isEmpty()
    found = secret_scan.secret_digest(once).agg(F.sum("n_assign"), F.sum("n_access"), F.sum("n_hex")).first()
    assert tuple(found) == (0, 0, 0)


def test_scores_do_not_depend_on_labels_held_out(spark, tmp_path):
    labels = spark.read.parquet(f"{SMALL}/labels.parquet")
    turned = labels.withColumn("toxic", F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert turned.exceptAll(labels).count() > 0
    turned.write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{SMALL}/documents.parquet").write.parquet(str(tmp_path / "documents.parquet"))
    scores = lambda tables: {r.doc_id: (r.held_out, r.score) for r in queries.toxicity_scores(spark, tables).collect()}
    assert scores(str(tmp_path)) == scores(SMALL)
