"""Near-duplicate sets, resampling and gap filling against plain versions, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicforge.llm import chosen_paths, fill_middle, resample

BLANK = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
#: Columns whose names the operators use themselves.
SCHEMA = "doc_id bigint, text string, row bigint, size bigint, output string, bucket string, `set` string"


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, 1, 2, "x", "y", "z") for i, t in zip(ids or range(len(texts)), texts, strict=True)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: edited copies of a few, texts around one shared passage, and odd ones."""
    deal = random.Random(5)
    write = lambda n: [deal.choice("ab cd éf GH ij, kl".split()) + str(deal.randrange(60)) for _ in range(n)]
    bases, found = [write(deal.randrange(30, 90)) for _ in range(6)], []
    for base in bases:
        for _ in range(12):
            words = list(base)
            for _ in range(deal.randrange(4)):
                words[deal.randrange(len(words))] = write(1)[0]
            found.append(deal.choice([" ", "\n ", "\t"]).join(words))
    passage = " ".join(write(25))
    found += [f"{' '.join(write(15))} {passage} {' '.join(write(15))}" for _ in range(20)]
    return [*found, found[3].upper(), None, "", " \t\n", "one", "One", "one two", "ONE  two", "one two three", "日本 <P> x", "a" * 5000, " ".join(write(9000))]


def components(texts, percent=85):
    sets = []
    for text in texts:
        words = BLANK.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("limits", [{}, {"node_sets": 4, "group_shingles": 300}])
def test_near_duplicates_are_the_components_of_all_pairs(spark, texts, limits):
    got = chosen_paths.near_duplicates(table(spark, texts), **limits).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts)


def test_near_duplicates_with_repeated_rows_and_without_ids(spark):
    text = "some words that are written here once more"
    got = chosen_paths.near_duplicates(table(spark, [text, text, text, None, text + " and then some others"], [4, 4, None, None, 9])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("4", "4"), ("4", "4"), ("9", "9"), ("None", "4"), ("None", "None")]
    assert chosen_paths.near_duplicates(table(spark, [])).count() == 0


def test_branches_of_a_large_node_keep_similar_sets_together():
    deal = np.random.default_rng(1)
    sketch = deal.integers(0, 256, (2000, chosen_paths.NODE_SKETCH), np.uint8)
    sketch[:, :20] = 1  # what all sets of a shared passage have in common
    sketch[1::2] = np.where(deal.random((1000, 1)) < 0.5, sketch[::2], sketch[1::2])
    pairs = np.flatnonzero((sketch[::2] == sketch[1::2]).all(1)) * 2
    met = set()
    for seed in range(chosen_paths.trees_for(0.999, 0.85)):
        for i, others in chosen_paths.node_links(sketch, seed, 43, 0.85):
            met |= {(min(i, o), max(i, o)) for o in others.tolist()}
    assert met == {(p, p + 1) for p in pairs.tolist()}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_counts_and_scores(spark, texts, longest):
    target = [texts[0], "one two three", None, ""]
    buckets = 500

    def bags(texts):
        for text in texts:
            words = WORD.findall((text or "").translate(LOWER))
            runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
            yield len(words), Counter(zlib.crc32(r.encode()) % buckets for r in runs)

    s, t = (sum((bag for _, bag in bags(part)), Counter()) for part in (texts, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    want = {}
    for i, (words, bag) in enumerate(bags(texts)):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in bag.items())
        want[i] = [bag.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20]
    able = sorted((i for i in want if want[i][3]), key=lambda i: (-want[i][2], i))
    ranks = {i: n for n, i in enumerate(able[: 30 * len(able) // 100], 1)}
    got = resample.resample(table(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest, buckets=buckets)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == {i: (*w[:3], ranks.get(i)) for i, w in want.items()}


def test_resampling_of_ties_and_empty_tables(spark):
    copies = table(spark, ["word " * 30] * 50, [None] * 25 + [7] * 25)
    empty = spark.createDataFrame([], "text string")
    assert sorted(r["rank"] or 0 for r in resample.resample(copies, empty, 50).collect()) == [0] * 25 + list(range(1, 26))
    assert resample.resample(copies.limit(0), empty, 50).count() == 0


def test_words_are_coded_alike_before_and_after_the_automaton_knows_them():
    text = np.frombuffer(b" ab c ab  abc c ", np.uint8)
    for most in (0, 2, 100):
        words = resample.WordCodes(most)
        for _ in range(3):
            starts, codes, lengths = words.of(text)
            assert codes.tolist() == [zlib.crc32(w) for w in text.tobytes().split()]
            assert lengths.tolist() == [2, 1, 2, 3, 1] and starts.tolist() == [1, 4, 6, 10, 14]


def test_gap_filling_cuts_every_text_as_a_plain_version_does(spark, texts):
    for r in fill_middle.fill_in_middle(table(spark, texts)).withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect():
        text, h = texts[r.doc_id] or "", hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(h[i : i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        p, m, s = text[:a], text[a:b], text[b:]
        made = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        counts = (None, None) if form == "plain" else (a, b - a)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (len(text), form, *counts, made, text)


@pytest.mark.parametrize("units", fill_middle.UNITS)
def test_block_tree_finds_every_cut(units):
    pattern = {"characters": r"(?s).", "words": r"[\x20\x09-\x0D]+|[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "lines": r"[^\n]*\n|[^\n]+"}[units]
    for text in ("", "x", "\n\n a  bç日\nx y\n", "ab çd\n" * 40, " lead"):
        parts = re.findall(pattern, text)
        for block in (1, 3, 8, 1024):
            tree = fill_middle.BlockTree(np.frombuffer(text.encode(), np.uint8), units, block)
            assert tree.units == len(parts)
            for n in range(len(parts) + 1):
                before = "".join(parts[:n])
                assert tree.cut(n) == (len(before.encode()), len(before))


def test_gap_filling_repeats_and_empty_tables(spark):
    rows = table(spark, ["some text", "some text", None], [3, 3, None])
    got = fill_middle.fill_in_middle(rows).collect()
    assert got[0] == got[1] and (got[2].n, got[2].form, got[2].output) == (0, "plain", "")
    assert fill_middle.fill_in_middle(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_middle.fill_in_middle(rows, units="pages")
