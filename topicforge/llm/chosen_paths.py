"""Near-duplicates by a chosen-path set similarity join over word shingles.

Documents with equal shingle sets are one set. Sets branch from the root of each of several trees by
the least hashes of their shingles, so that similar sets mostly take the same ways; a node that is
still large branches again by further hashes of its members. Small nodes are compared exhaustively
by sketches of 64 bytes. Each choice of hashes follows a set on ``1 / similarity`` ways on average, which
keeps a similar pair together down the tree with a known chance, and the number of independent trees
follows from the recall asked for.

Sets that sketches connect form a group. Within it, the full shingle sets are compared and only
links that reach the similarity count. Groups and nodes too large for a task are dealt out in blocks
that share some members; whatever these do not connect is then compared with all blocks, so no link is
skipped.

Copies and rows that repeat an id are documents like any other. A null or blank text has an empty set
and links with nothing; its component is its own id. Equal sets are told by a 64-bit hash.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.components import connected_components, saved
from topicforge.llm.texts import BLANK_SEPARATED, LOWER, Hashes, beside_id, chunks, id_and_text, mix, word_spans
from topicforge.session import ship_library, work_root

SHINGLE_WORDS = 3
PERCENT = 85
RECALL = 0.9999
LEVELS = 6
#: Sets compared in one task at most, and shingles held by one task at most (but for a single longer text).
NODE_SETS, GROUP_SHINGLES = 1 << 16, 1 << 22
SKETCH, NODE_SKETCH = 128, 64
#: Nodes of up to this many sets are compared pair by pair; larger ones branch within their task.
SMALL_NODE = 256

_ODD = np.random.default_rng(7).integers(1 << 62, 1 << 63, 256, np.uint64) | np.uint64(1)
_LOWER = np.frombuffer(LOWER, np.uint8)


def trees_for(recall: float, similarity: float, levels: int = LEVELS) -> int:
    """Trees needed so that a pair of the given similarity meets in one of them with the chance ``recall``."""
    together, twice = 1.0, 1 / similarity - 1
    for _ in range(levels):
        apart = 1 - similarity * together
        together = 1 - apart * (1 - twice + twice * apart)
    return int(np.ceil(np.log(1 - recall) / np.log(1 - together)))


def least_agreement(percent: int, size: int) -> int:
    """Equal places of two sketches that a pair of the given similarity has but for four standard deviations."""
    p = percent / 100
    return int(size * p - 4 * (size * p * (1 - p)) ** 0.5)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each document's word shingles; a shorter text is one shingle."""
    data = _LOWER[data]
    starts, ends, first = word_spans(data, offsets, BLANK_SEPARATED)
    words = Hashes(data).of(starts, ends)
    count = max(len(words) - shingle + 1, 0)
    runs = mix(sum((words[k : k + count] * _ODD[k] for k in range(shingle)), np.zeros(count, np.uint64)))
    whole = lambda a, b: mix((words[a:b] * _ODD[: b - a]).sum(keepdims=True) + np.uint64(b - a))
    return [
        np.unique(runs[a : b - shingle + 1]) if b - a >= shingle else whole(a, b) if b > a else words[:0]
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)
    ]


def signed_documents(docs: DataFrame, shingle: int, roots: int) -> DataFrame:
    """Each document with its text, shingle count, set hash, root nodes and sketch."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, offsets in chunks(batches):
            sets = shingle_sets(data, offsets, shingle)
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            least = np.zeros((len(filled), SKETCH + roots), np.uint64)
            if len(filled):
                flat, heads = np.concatenate(sets), np.r_[0, np.cumsum(sizes[filled])[:-1]]
                for k in range(SKETCH + roots):
                    least[:, k] = np.minimum.reduceat(flat * _ODD[k], heads)
            sketch = (least[:, :SKETCH] >> np.uint64(8)).astype(np.uint8)
            nodes = mix(least[:, SKETCH:] ^ _ODD[:roots]).view(np.int64)
            place = np.full(len(sets), -1)
            place[filled] = np.arange(len(filled))
            text = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
            columns = [
                text.cast(pa.string()),
                pa.array(sizes, pa.int64()),
                pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                pa.array([nodes[i] if i >= 0 else None for i in place], pa.list_(pa.int64())),
                pa.array([sketch[i].tobytes() if i >= 0 else None for i in place], pa.binary()),
            ]
            yield pa.record_batch([ids, *columns], names)

    rows = id_and_text(docs, "doc_id", "text")
    schema = beside_id(rows, "text string, n_shingles bigint, set bigint, nodes array<bigint>, sketch binary")
    names = schema.names
    return rows.mapInArrow(signed, schema)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``key``, in tables that hold all rows of each of their keys, and where these start and end."""
    held = []
    for batch in chain(batches, [None]):
        held += [] if batch is None else [batch]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table["key"].to_numpy()
        end = len(keys) if batch is None or not len(keys) else int(np.searchsorted(keys, keys[-1]))
        held = [table.slice(end).combine_chunks().to_batches()[0]] if end < len(keys) else []
        if end:
            yield table.slice(0, end), np.r_[0, np.flatnonzero(np.diff(keys[:end])) + 1, end]


def sketch_rows(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Sketches of equal length as rows of bytes."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, size)


def forest(members: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever ``near`` connects: from each member to those it reaches first."""
    stack, left = members[:1].tolist(), members[1:]
    while len(left):
        if not stack:
            stack, left = [left[0]], left[1:]
            continue
        from_ = stack.pop()
        close = near(from_, left)
        if close.any():
            yield from_, left[close]
            stack += left[close].tolist()
            left = left[~close]


def node_links(sketch: np.ndarray, seed: int, agree: int, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Links between the sets of one node: it branches by places of the sketches until nodes are small or dense."""
    near = lambda i, others: np.count_nonzero(sketch[others] == sketch[i], axis=1) >= agree
    stack = [(np.arange(len(sketch)), seed & (1 << 63) - 1, 0)]
    while stack:
        node, key, level = stack.pop()
        if len(node) <= SMALL_NODE or level == LEVELS or near(node[0], node).mean() >= 0.5:
            yield from forest(node, near)
            continue
        deal = np.random.default_rng([key, level])
        for place in deal.choice(NODE_SKETCH, 1 + (deal.random() < 1 / similarity - 1), replace=False).tolist():
            order = node[np.argsort(sketch[node, place], kind="stable")]
            parts = np.split(order, np.flatnonzero(np.diff(sketch[order, place])) + 1)
            stack += [(part, key ^ int(_ODD[place]) >> 1 ^ int(sketch[part[0], place]), level + 1) for part in parts if len(part) > 1]


def compare_sketches(percent: int) -> Callable:
    """Compares the sets of each node by their sketches."""
    agree = least_agreement(percent, NODE_SKETCH)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, keys, sketch = table["id"].to_numpy(), table["key"].to_numpy(), sketch_rows(table["sketch"], NODE_SKETCH)
            pairs = np.flatnonzero(np.diff(bounds) == 2)
            a = bounds[pairs][np.count_nonzero(sketch[bounds[pairs]] == sketch[bounds[pairs] + 1], axis=1) >= agree]
            found = [(ids[a], ids[a + 1])]
            for n in np.flatnonzero(np.diff(bounds) > 2).tolist():
                own = slice(bounds[n], bounds[n + 1])
                for i, others in node_links(sketch[own], int(keys[own.start]), agree, percent / 100):
                    found.append((np.repeat(ids[own][i], len(others)), ids[own][others]))
            yield pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*found, strict=True)], ["a", "b"])

    return linked


def set_links(sets: list[np.ndarray], sketch: np.ndarray, agree: int, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect the sets of one group whose full comparison reaches ``percent``."""
    sizes = np.array([len(s) for s in sets])
    heads = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    member = np.zeros(len(codes), bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        close = np.count_nonzero(sketch[others] == sketch[i], axis=1) >= agree
        if len(some := others[close]):
            own, n = codes[heads[i] : heads[i] + sizes[i]], sizes[some]
            first = np.cumsum(n) - n
            member[own] = True
            shared = np.add.reduceat(member[codes[np.repeat(heads[some] - first, n) + np.arange(n.sum())]], first, dtype=np.int64)
            member[own] = False
            close[close] = 100 * shared >= percent * (sizes[i] + n - shared)
        return close

    return forest(np.arange(len(sets)), near)


def compare_sets(percent: int, shingle: int) -> Callable:
    """Compares the full shingle sets of each group."""
    agree = least_agreement(percent, SKETCH)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, sketch, texts = table["id"].to_numpy(), sketch_rows(table["sketch"], SKETCH), table.select(["id", "text"]).to_batches()
            sets = [s for _, data, offsets in chunks(texts) for s in shingle_sets(data, offsets, shingle)]
            found = [(ids[:0], ids[:0])]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                for i, others in set_links(sets[a:b], sketch[a:b], agree, percent) if b - a > 1 else ():
                    found.append((np.repeat(ids[a + i], len(others)), ids[a + others]))
            yield pa.record_batch([pa.array(np.concatenate(part)) for part in zip(*found, strict=True)], ["a", "b"])

    return linked


def links_in_groups(rows: DataFrame, compare: Callable, limit: int) -> DataFrame:
    """Links ``a``, ``b`` that ``compare`` finds between rows of equal ``key``, however many rows a key has.

    ``size`` is a row's share of ``limit``, what a task may hold. Larger groups are dealt out in blocks that
    all share some of the members. Then the members outside the group's main component meet every block.
    """
    run = lambda part: part.select(rows.columns).repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint")
    blocks = lambda total: F.ceil(F.col(total) / (limit // 2)).cast("int")
    large = saved(rows.groupBy("key").agg(F.sum("size").alias("_total")).where(F.col("_total") > limit).select("key", blocks("_total").alias("_blocks")))
    if large.isEmpty():
        return run(rows)
    dealt = rows.join(large, "key", "left").withColumn("_block", F.expr("pmod(xxhash64(id), coalesce(_blocks, 1))").cast("int"))
    everywhere = F.expr("if(pmod(xxhash64(id, 1), _blocks) = 0, sequence(0, _blocks - 1), array(_block))")
    found = saved(run(dealt.withColumn("_part", F.explode(everywhere)).withColumn("key", F.xxhash64("key", "_part"))))

    dealt = dealt.where("_blocks is not null")
    roots = connected_components(found).withColumnRenamed("node", "id")
    named = dealt.select("key", "id", "size").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    main = named.groupBy("key", "root").count().groupBy("key").agg(F.max_by("root", "count").alias("_main"))
    rest = saved(named.join(main, "key").where("root <> _main").select("key", "id", "size"))
    if rest.isEmpty():
        return found
    others = rest.groupBy("key").agg(F.sum("size").alias("_rest")).select("key", blocks("_rest").alias("_others"))
    dealt = dealt.join(others, "key")
    outside = dealt.join(rest.select("key", "id"), ["key", "id"], "left_semi").withColumn("_other", F.expr("pmod(xxhash64(id, 2), _others)").cast("int"))
    outside = outside.withColumn("_block", F.explode(F.expr("sequence(0, _blocks - 1)")))
    everyone = dealt.withColumn("_other", F.explode(F.expr("sequence(0, _others - 1)")))
    met = outside.unionByName(everyone).withColumn("key", F.xxhash64("key", "_block", "_other"))
    return found.unionByName(run(met))


def branched(nodes: DataFrame, level: int, similarity: float) -> DataFrame:
    """The members of ``nodes`` under the next nodes of their paths."""
    twice = int(1000 * (1 / similarity - 1))
    place = lambda n: f"pmod(xxhash64(key, {level}, {n}), {NODE_SKETCH})"
    places = F.expr(f"if(pmod(xxhash64(key, {level}), 1000) < {twice}, array({place(0)}, {place(1)}), array({place(0)}))")
    return nodes.withColumn("_place", F.explode(places)).withColumn("key", F.expr("xxhash64(key, _place, substring(sketch, int(_place) + 1, 1))")).drop("_place")


def near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    recall: float = RECALL,
    node_sets: int = NODE_SETS,
    group_shingles: int = GROUP_SHINGLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Documents link if they share at least ``percent`` of all shingles that either has.
    """
    ship_library()
    spark, similarity = docs.sparkSession, percent / 100
    folder = f"{work_root(spark).rstrip('/')}/near-copies-{uuid.uuid4().hex}"
    roots = int(np.ceil(trees_for(recall, similarity) / similarity))
    signed = signed_documents(id_and_text(docs, id_col, text_col), shingle, roots)
    signed.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    docs = spark.read.parquet(folder)
    firsts = saved(docs.where("n_shingles > 0").groupBy("set").agg(F.min("row").alias("row"), F.min("doc_id").alias("first")))

    sets = saved(docs.select("row", "nodes", F.substring("sketch", 1, NODE_SKETCH).alias("sketch")).join(firsts.select("row", "set"), "row"))
    nodes = sets.select(F.explode("nodes").alias("key"), F.col("set").alias("id"), F.lit(1).alias("size"), "sketch")
    leaves = []
    for level in range(LEVELS):
        large = saved(nodes.groupBy("key").count().where(F.col("count") > node_sets).select("key"))
        if large.isEmpty():
            break
        leaves.append(links_in_groups(nodes.join(large, "key", "left_anti"), compare_sketches(percent), node_sets))
        nodes = saved(branched(nodes.join(large, "key", "left_semi"), level, similarity))
    close = reduce(DataFrame.unionByName, leaves, links_in_groups(nodes, compare_sketches(percent), node_sets))

    groups = connected_components(close).select(F.col("node").alias("set"), F.col("root").alias("key"))
    texts = docs.select("row", "text", "sketch", F.col("n_shingles").alias("size"))
    members = groups.join(firsts.select("row", "set"), "set").join(texts, "row").select("key", F.col("set").alias("id"), "size", "sketch", "text")
    found = connected_components(links_in_groups(members, compare_sets(percent, shingle), group_shingles)).withColumnRenamed("node", "set")
    joined = firsts.join(found, "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = joined.join(least, "root").select("set", "component_id")
    every = docs.select("doc_id", "n_shingles", F.coalesce("set", "row").alias("set")).join(ids, "set", "left")
    return every.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
