"""Full-text searches against a plain version on the medium tables."""

from __future__ import annotations

import math
import unicodedata

from topicforge.plans import text_search


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text or "")
    return [w.lower() for w in kept.split()]


def test_searches_are_not_paired_with_all_their_documents(spark, monkeypatch):
    """200 texts that hold both of 20 pairs of words each: 4,000 matches, of which no table is kept."""
    kept, plain_saved = [], text_search.saved
    monkeypatch.setattr(text_search, "saved", lambda df: kept.append(plain_saved(df)) or kept[-1])
    monkeypatch.setattr(text_search, "BLOCK", 100, raising=False)
    pairs = [["a", f"w{i}"] for i in range(20)]
    texts = spark.createDataFrame([("i", "f", f"{n:03}", ["a"] * (1 + n % 3) + (["w0"] if n % 2 else [])) for n in range(200)], "index_name string, field string, _id string, words array<string>")
    asked = spark.createDataFrame([(f"{i}{every}", "i", "f", words, every) for i, words in enumerate(pairs) for every in (False, True)], "query string, index_name string, field string, words array<string>, every boolean")
    got = {}
    for r in text_search.rank_documents(texts, asked, 2).collect():
        got.setdefault(r["query"], {})[r["rank"]] = (r._id, r.total)
    # Of three a the shortest text without w0 is best; with w0, those of one a and w0 are.
    assert set(got) == {f"{i}False" for i in range(20)} | {"0True"}
    assert all(total == 200 for i in range(20) for _, total in got[f"{i}False"].values())
    assert got["5False"] == {1: ("002", 200), 2: ("008", 200)}
    assert [total for _, total in got["0True"].values()] == [100, 100] and got["0True"] == {k: (v[0], 100) for k, v in got["0False"].items()}
    assert max(df.count() for df in kept) < 2000
