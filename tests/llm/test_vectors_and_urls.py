"""Nearest neighbours against all pairs, and URLs by rule and by model, on small made-up tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from topicforge.llm import nearest, url_filter


def test_nearest_neighbours(spark):
    deal = np.random.default_rng(6)
    vectors = deal.normal(size=(400, 16))
    vectors[7] = vectors[9] = vectors[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), *odd]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, neighbours=5).orderBy("query_id", "rank").collect()
    assert len(got) == 20 * 5
    hit = 0
    for q in range(0, 400, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        mine = [r for r in got if r.query_id == q]
        hit += len({r.vec_id for r in mine} & set(best))
        assert all(np.isclose(r.score, score[r.vec_id]) for r in mine)
    assert hit >= 90
    assert [r.vec_id for r in got[:2]] == [7, 9]
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_urls(spark):
    rules = {
        "https://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12#z": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "x://notcom/fr/": ("notcom", "/fr/", None, None),
        "x://a.org": ("a.org", "", None, None),
        "no scheme.org/": ("", "", None, None),
    }
    pages = spark.createDataFrame([*enumerate(rules), (98, None), (98, None)], "page_id bigint, url string").withColumn("host", F.lit("?"))
    got = url_filter.judge_urls(pages).collect()
    assert len(got) == len(pages.collect())
    for r in got:
        if r.page_id < 90:
            host, path, rule, verdict = list(rules.values())[r.page_id]
            assert (r.host, r.path, r.rule) == (host, path, rule)
            assert r.verdict == (verdict or r.verdict)
        assert r.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_tells_hidden_hosts_apart(spark):
    """Hosts whose verdicts the model never saw: what rules block gets a higher chance than what they allow."""
    hosts = [f"{name}.example.{end}" for name in ("aa", "bb", "cc", "dd", "ee", "ff", "gg", "hh", "ii") for end in ("org", "com")]
    urls = [f"http://{host}/{lang}/{900 + 7 * i}" for host in hosts for lang in ("de", "es", "fr") for i in range(6)]
    hidden = F.col("url").rlike("//(aa|ee|ii)")
    pages = spark.createDataFrame([*enumerate(urls)], "page_id bigint, url string")
    got = url_filter.judge_urls(pages, taught=~hidden).where(F.col("host").rlike("^(aa|ee|ii)") & F.col("rule").isNotNull()).collect()
    assert {r.verdict for r in got} == {"allow", "block"}
    right = [(r.blocked >= 0.5) == (r.verdict == "block") for r in got]
    assert sum(right) >= 0.9 * len(right)
