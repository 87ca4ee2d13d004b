"""Toxic passages by a linear-chain conditional random field over words.

Documents are labelled, words are not. A few words and beginnings of words that together explain
the toxic documents, and that clean ones lack, label the tokens; a two-state chain is fitted on
windows of labelled tokens. Over each whole text, forward-backward marginals give every word its
chance of being toxic, and the chance that any word is gives the document's score.

Null, empty and wordless texts get the lowest score of the model. Without toxic or without clean
labels, every score is the labelled rate of toxic documents (0 without labels).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.texts import LETTERS, LOWER, Hashes, beside_id, chunks, id_and_text, mix, word_spans
from topicforge.session import ship_library

#: Most labelled documents read for fitting, by class; a random choice of them beyond that.
FIT_DOCUMENTS = 600
FEATURE_BITS = 18
WINDOW = 9
BLOCK = 64
_LOWER = np.frombuffer(LOWER, np.uint8)


def features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """By word: hashes of the word, of its first three to eight bytes if it is longer, and of its last three."""
    hashes = Hashes(_LOWER[data])
    parts = [(starts, ends, ends > starts), *((starts, starts + n, ends > starts + n) for n in range(3, 9)), (ends - 3, ends, ends > starts + 3)]
    out = np.zeros((len(starts), len(parts)), np.uint64)
    for n, (a, b, has) in enumerate(parts):
        out[has, n] = mix(hashes.of(a[has], b[has]) + np.uint64(n + 1)) | np.uint64(1)
    return out


def slots(hashes: np.ndarray) -> np.ndarray:
    """Places of features in the weights; absent ones share place 0, whose weight stays 0, and every word has place 1."""
    places = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) * (hashes != 0)
    return np.c_[places, np.ones(len(places), np.int64)]


@dataclass
class Chain:
    """Weights of the field: ``weights`` by feature, ``moves`` by (state before, state after), ``scale`` of scores."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(1 << FEATURE_BITS))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0, 0.0]))
    rate: float | None = None

    def marginals(self, emitted: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of the toxic state of each word; ``first``: each text's first word, and the end."""
        ahead = one_way(emitted, first, self.moves)
        back = one_way(emitted[::-1], len(emitted) - first[::-1], self.moves.T)[::-1]
        return ahead + back - emitted

    def score(self, odds: np.ndarray, first: np.ndarray) -> np.ndarray:
        if self.rate is not None:
            return np.full(len(first) - 1, self.rate)
        return logistic(evidence(odds, first) @ self.scale)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def one_way(emitted: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log ratio of the two states after each word, from the text's start on.

    A step multiplies the pair of states by a matrix, so long texts are cut into blocks: first each
    block's product, for all blocks at once, then the states before each block, then all words.
    """
    (a, b), (c, d) = np.exp(moves)
    sizes = np.diff(first)
    blocks = -(-sizes // BLOCK)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    heads = np.repeat(first[:-1], blocks) + number * BLOCK
    lengths = np.minimum(np.repeat(first[1:], blocks) - heads, BLOCK)
    lift = np.exp(np.clip(emitted, -50, 50))
    product = np.tile(np.eye(2), (len(heads), 1, 1))
    inner = np.flatnonzero(lengths == BLOCK)
    for t in range(BLOCK if number.any() else 0):
        p, e = product[inner], lift[heads[inner] + t][:, None]
        p = np.stack([a * p[:, 0] + c * p[:, 1], e * (b * p[:, 0] + d * p[:, 1])], 1)
        product[inner] = p / p.max((1, 2), keepdims=True)
    before = np.zeros(len(heads))
    by_number = np.argsort(number, kind="stable")
    bounds = np.searchsorted(number[by_number], np.arange(number.max(initial=0) + 2))
    for n in range(1, len(bounds) - 1):
        at = by_number[bounds[n] : bounds[n + 1]]
        p, e = product[at - 1], np.exp(before[at - 1])
        before[at] = np.clip(np.log((p[:, 1, 0] + p[:, 1, 1] * e) / (p[:, 0, 0] + p[:, 0, 1] * e) + 1e-22), -50, 50)
    out = np.empty(len(emitted))
    order = np.argsort(-lengths, kind="stable")
    heads, now, lengths = heads[order], before[order], lengths[order]
    for t in range(int(lengths[0]) if len(lengths) else 0):
        count = int(np.searchsorted(-lengths, -t, side="left"))
        e = np.exp(now[:count])
        now = np.clip(emitted[heads[:count] + t] + np.log((b + d * e) / (a + c * e)), -50, 50)
        out[heads[:count] + t] = now
    return out


def evidence(odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """By text: one, the log odds that any of its words is toxic, and the logarithm of the toxic share of its words."""
    none = np.log1p(np.exp(np.clip(odds, -50, 50)))
    total = np.r_[0, np.cumsum(np.where(none > 0.01, none, 0))]
    some = np.maximum(total[first[1:]] - total[first[:-1]], 0)
    return np.c_[np.ones(len(some)), np.log(np.expm1(np.clip(some, 5e-4, 10))), np.log((some + 0.05) / (np.diff(first) + 20))]


def telling_features(hashes: np.ndarray, doc: np.ndarray, toxic: np.ndarray, cost: float = 5.0, share: float = 0.005) -> np.ndarray:
    """Few features that explain the toxic documents: each in turn explains most of those not yet explained.

    Its rate among clean documents counts ``cost`` times against it. The choice ends where one gains
    under ``share`` of the toxic documents, or under three.
    """
    names, docs = hashes[:, :-1].ravel(), np.repeat(doc, hashes.shape[1] - 1)
    _, once = np.unique(names ^ mix(docs.astype(np.uint64)), return_index=True)
    once = once[names[once] != 0]
    docs = docs[once]
    kinds, of = np.unique(names[once], return_inverse=True)
    bad = toxic[docs]
    against = cost * np.bincount(of[~bad], minlength=len(kinds)) * toxic.sum() / (~toxic).sum()
    least = max(3, share * toxic.sum())
    keep = bad & (np.bincount(of[bad], minlength=len(kinds)) - against >= least)[of]
    of, docs = of[keep], docs[keep]
    chosen = []
    while len(of):
        gain = np.bincount(of, minlength=len(kinds)) - against
        best = int(np.argmax(gain))
        if gain[best] < least:
            break
        chosen.append(kinds[best])
        left = ~np.isin(docs, docs[of == best])
        of, docs = of[left], docs[left]
    return np.array(chosen, np.uint64)


def fit(texts: list[str], toxic: np.ndarray, seed: int = 7, steps: int = 150) -> Chain:
    """Fit the chain by gradient steps on labelled windows, then scale the scores on the same documents."""
    chain = Chain()
    if toxic.all() or not toxic.any():
        chain.rate = float(len(toxic) > 0 and toxic.all())
        return chain
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    starts, ends, first = word_spans(data, np.cumsum([0, *map(len, raw)]), LETTERS)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    hashes = features(data, starts, ends)
    place = slots(hashes)
    telling = np.isin(hashes, telling_features(hashes, doc, toxic)).any(1)
    marked = telling & toxic[doc]
    rng = np.random.default_rng(seed)
    middle = np.r_[np.flatnonzero(telling), rng.integers(0, max(1, len(doc)), min(len(doc), 20_000))]
    middle = rng.permutation(middle[(middle >= WINDOW) & (middle < len(doc) - WINDOW)])[:40_000]
    rows = middle[:, None] + np.arange(WINDOW) - WINDOW // 2
    rows = rows[doc[rows[:, 0]] == doc[rows[:, -1]]] if len(rows) else rows
    if len(rows):
        part, y, ends_ = place[rows], marked[rows].astype(float), np.arange(len(rows) + 1) * WINDOW
        past, past_moves = np.full(len(chain.weights), 1e-6), np.full((2, 2), 1e-6)
        pairs = lambda p: np.array([[(x[:, :-1] * z[:, 1:]).mean() for z in (1 - p, p)] for x in (1 - p, p)])
        for _ in range(steps):
            # Half of the features are left out each time, so that unseen words count as clean.
            slot = part * (rng.random(part.shape) < 0.5)
            slot[..., -1] = 1
            chance = logistic(chain.marginals(chain.weights[slot].sum(-1).ravel(), ends_)).reshape(y.shape)
            slope = np.bincount(slot.ravel(), np.repeat((y - chance).ravel(), slot.shape[-1]), len(past)) / len(rows) - 1e-6 * chain.weights
            slope[0] = 0
            past += slope**2
            chain.weights += 0.5 * slope / np.sqrt(past)
            turn = pairs(y) - pairs(chance)  # of neighbours' marginals, in place of their joint chance
            past_moves += turn**2
            chain.moves = chain.moves + 0.05 * turn / np.sqrt(past_moves)
    x, scale = evidence(chain.marginals(chain.weights[place].sum(1), first), first), np.zeros(3)
    for _ in range(30):
        p = logistic(x @ scale)
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * scale)
    chain.scale = scale
    return chain


def fit_labelled(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS, seed: int = 7) -> Chain:
    """Fit on at most ``most`` labelled documents of each class, chosen by a hash of their id."""
    ids = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    dealt = F.xxhash64("doc_id", F.lit(seed))
    chosen = [ids.where(kind).orderBy(dealt, "doc_id").limit(most) for kind in ("toxic", "not toxic")]
    texts = id_and_text(docs, "doc_id", "text").where("text is not null")
    rows = texts.join(chosen[0].unionByName(chosen[1]), "doc_id")
    ship_library()

    def fitted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *parts]).sort_values(["doc_id", "text"])
        yield pd.DataFrame({"model": [pickle.dumps(vars(fit(found.text.tolist(), found.toxic.to_numpy(bool), seed)))]})

    # One task fits the model, as the sample is bounded; only the weights come back.
    return Chain(**pickle.loads(rows.repartition(1).mapInPandas(fitted, "model binary").first().model))


def score_toxicity(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``score`` and ``toxic_spans``: start and end code point of each word likelier toxic than not."""
    ship_library()
    model = docs.sparkSession.sparkContext.broadcast(vars(chain))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = Chain(**model.value)
        for ids, data, offsets in chunks(batches):
            starts, ends, first = word_spans(data, offsets, LETTERS)
            odds = chain.marginals(chain.weights[slots(features(data, starts, ends))].sum(1), first)
            spans: list[list] = [[] for _ in range(len(ids))]
            hits = np.flatnonzero(odds > 0)
            places = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            for hit, row in zip(hits, np.searchsorted(first, hits, side="right") - 1, strict=True):
                spans[row].append(tuple((places[[starts[hit], ends[hit]]] - places[offsets[row]]).tolist()))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([ids, pa.array(chain.score(odds, first)), pa.array(spans, kind)], ["doc_id", "score", "toxic_spans"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(scored, beside_id(rows, "score double, toxic_spans array<struct<start:bigint,end:bigint>>"))


def without_toxic(docs: DataFrame, chain: Chain, score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose own text scores under ``score``, whatever their ids."""
    rows = docs.select(F.struct("*").alias("row"), docs[text_col].alias("text"))
    return score_toxicity(rows, chain, "row").where(F.col("score") < score).select("doc_id.*")
