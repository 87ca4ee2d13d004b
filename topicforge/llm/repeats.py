"""Remove passages that an earlier document has too, over any number of documents.

A window is ``length`` consecutive units (words or bytes) of one document; a document loses every
unit covered by a window that also starts in a document with a smaller id. Windows are judged on
the input, not on what is left.

1. Each window is named by the smallest hash among its short runs of units, so equal windows have
   equal names wherever they stand. Successive windows of one name form a stretch.
2. Documents are dealt to buckets by a hash of their id. A bucket sends each of its names once to the
   name's shard, which tells it those that other documents have too.
3. A bucket sends each distinct stretch of such a name once, with the first and last document that has
   it. The shard indexes stretches of earlier documents and streams those of later ones through the
   index. Where the match is as long as a window, the first document that has it is known.
4. The bucket applies the answers to all places of the stretch in its documents.

So a passage that very many documents share costs a shard one text for each bucket, not for each document.
Documents are dealt to buckets once; all steps read the same exchange. As for any shuffle,
``spark.sql.shuffle.partitions`` should make a partition's share fit in memory.

A null text has no units. Rows without an id keep all and count against no other; rows of equal id
are one document and do not count against each other. Texts shorter than a window keep all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.suffixes import Runs, SuffixIndex, WaveletMatrix
from topicforge.llm.texts import BLANK_SEPARATED, Hashes, chunks, word_spans
from topicforge.session import ship_library

#: Units compared at once, if one name has not more.
INDEX_UNITS = 300_000

#: Windows of one text that pass through an index one after another; the pieces of longer texts pass side by side.
PIECE_WINDOWS = 128

#: Stands for a document where there is none.
NOWHERE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Units:
    """What a window counts, its length, the length of the runs that name it, and what counts its symbols in an index."""

    words: bool
    length: int
    run: int
    counter: type

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """A value of each unit (a word's hash or a byte), its start and end byte, and each text's first unit."""
        if self.words:
            starts, ends, first = word_spans(data, offsets, BLANK_SEPARATED)
            return Hashes(data).of(starts, ends), starts, ends, first
        at = np.arange(len(data) + 1)
        return data, at[:-1], at[1:], offsets

    def names(self, values: np.ndarray) -> np.ndarray:
        """The name of the window at each unit: the smallest hash of its runs."""
        count = len(values) - self.run + 1
        if len(values) < self.length:
            return np.zeros(0, np.uint64)
        at = np.arange(count)
        least, covered, wanted = Hashes(values).of(at, at + self.run), 1, self.length - self.run + 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            least, covered = np.minimum(least[:-step], least[step:]), covered + step
        return least

    def stretches(self, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Name, first unit, number of windows and text of each run of windows with one name."""
        names = self.names(values)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(names)]
        whole = np.arange(len(names)) + self.length <= first[text + 1]
        new = np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])][: len(names)]
        heads = np.flatnonzero(new)
        sizes = np.diff(np.r_[heads, len(names)])
        keep = whole[heads]
        heads, sizes = heads[keep], sizes[keep]
        return names[heads], heads, sizes, text[heads]


WORDS = Units(True, 13, 4, WaveletMatrix)
BYTES = Units(False, 50, 16, Runs)


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed differences."""
    return pa.compress(np.diff(values, prepend=values.dtype.type(0)).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int, kind: type = np.int64) -> np.ndarray:
    raw = pa.decompress(packed, count * np.dtype(kind).itemsize, "zstd", asbytes=True) if count else b""
    return np.cumsum(np.frombuffer(raw, kind), dtype=kind)


def _dealt(to: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each value of ``to``, with its part of every column packed."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    heads = np.flatnonzero(np.r_[True, to[1:] != to[:-1]][: len(to)])
    bounds = np.r_[heads, len(to)]
    parts = {name: [_pack(x[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)] for name, column in columns.items() for x in [column[order]]}
    return pa.record_batch([pa.array(to[heads].astype(np.int32)), pa.array(np.diff(bounds)), *(pa.array(p, pa.binary()) for p in parts.values())], ["shard", "count", *parts])


def _column(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """A packed column of all rows of ``table``, one after another."""
    return np.concatenate([np.zeros(0, kind), *(_unpack(p, n, kind) for p, n in zip(table[name].to_pylist(), table["count"].to_pylist(), strict=True))])


def _gathered(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def _documents(table: pa.Table) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """A bucket's documents in a fixed order, in chunks: their places in it, ids, text bytes and offsets."""
    table, at = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")]), 0
    for ids, data, offsets in chunks(iter(table.combine_chunks().to_batches())):
        yield np.arange(at, at + len(ids)), ids, data, offsets
        at += len(ids)


def _short(names: np.ndarray) -> np.ndarray:
    """Names as they are sent, without their lowest 16 bits; two that then look alike cost a comparison, no more."""
    return names >> np.uint64(16)


def _find_names(units: Units, shards: int) -> Callable:
    """The names in a bucket, by shard, each once with the first and last document that has it."""

    def found(docs: pa.Table) -> pa.Table:
        names, doc = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, ids, data, offsets in _documents(docs.filter(docs["doc_id"].is_valid())):
            values, _, _, first = units.split(data, offsets)
            name, _, _, text = units.stretches(values, first)
            names.append(_short(name))
            doc.append(ids.to_numpy(zero_copy_only=False)[text])
        names, doc = np.concatenate(names), np.concatenate(doc)
        order = np.argsort(names, kind="stable")  # documents come by id
        names, doc = names[order], doc[order]
        new = np.r_[True, names[1:] != names[:-1]][: len(names)]
        heads, ends = np.flatnonzero(new), np.flatnonzero(np.r_[new[1:], True][: len(new)])
        out = pa.Table.from_batches([_dealt((names[heads] % np.uint64(shards)).astype(np.int64), {"name": names[heads], "first": doc[heads], "last": doc[ends]})])
        return out.append_column("bucket", pa.array(np.full(len(out), docs["shard"][0].as_py()), pa.int32()))

    return found


def _shared_names() -> Callable:
    """Of the names of a shard, those in two or more documents, back to the buckets that have them."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (table := _gathered(batches)):
            return
        names, first, last = _column(table, "name", np.uint64), _column(table, "first"), _column(table, "last")
        bucket = np.repeat(table["bucket"].to_numpy(), table["count"].to_numpy())
        order = np.argsort(names)
        names, first, last, bucket = names[order], first[order], last[order], bucket[order]
        new = np.r_[True, names[1:] != names[:-1]]
        heads = np.flatnonzero(new)
        many = (np.minimum.reduceat(first, heads) < np.maximum.reduceat(last, heads))[np.cumsum(new) - 1]
        if many.any():
            yield _dealt(bucket[many], {"name": names[many]})

    return shared


_STRETCHES = {"shard": pa.int32(), "count": pa.int64(), "number": pa.binary(), "first": pa.binary(), "last": pa.binary(), "size": pa.binary(), "row": pa.binary(), "unit": pa.binary(), "bucket": pa.int32(), "text": pa.binary()}
_ANSWERS = {"shard": pa.int32(), "count": pa.int64(), "number": pa.binary(), "start": pa.binary(), "size": pa.binary(), "owner": pa.binary(), "row": pa.binary(), "unit": pa.binary()}


def _rows(kinds: dict[str, pa.DataType], columns: pa.RecordBatch | pa.Table) -> pa.Table:
    """``columns`` in the order of ``kinds``, with nulls for those it lacks."""
    have = set(columns.schema.names)
    return pa.table([columns[n].cast(k) if n in have else pa.nulls(columns.num_rows, k) for n, k in kinds.items()], schema=pa.schema(kinds))


def _send_stretches(units: Units, shards: int) -> Callable:
    """A bucket's distinct stretches with shared names, by shard, and for the bucket itself all their places."""

    def sent(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not shared.num_rows or not docs.num_rows:
            return pa.schema(_STRETCHES).empty_table()
        bucket, wanted = docs["shard"][0].as_py(), np.sort(_column(shared, "name", np.uint64))
        known, texts, found = np.zeros(0, np.uint64), [], []
        for place, ids, data, offsets in _documents(docs):
            values, starts, ends, first = units.split(data, offsets)
            names, heads, sizes, text = units.stretches(values, first)
            near = np.minimum(np.searchsorted(wanted, _short(names)), len(wanted) - 1)
            keep = np.asarray(ids.is_valid())[text] & (wanted[near] == _short(names)) if len(names) else np.zeros(0, bool)
            names, heads, sizes, text = names[keep], heads[keep], sizes[keep], text[keep]
            content = Hashes(values).of(heads, heads + sizes + units.length - 1)
            distinct, at = np.unique(content, return_index=True)
            new = ~np.isin(distinct, known)
            known, at, flat = np.r_[known, distinct[new]], at[new], data.tobytes()
            texts += [flat[a:b] for a, b in zip(starts[heads[at]].tolist(), ends[heads[at] + sizes[at] + units.length - 2].tolist(), strict=True)]
            found.append((content, _short(names), sizes, ids.fill_null(0).to_numpy(zero_copy_only=False)[text], place[text], heads - first[text]))
        content, names, sizes, doc, row, unit = (np.concatenate(c) for c in zip(*found, strict=True))
        if not len(content):
            return pa.schema(_STRETCHES).empty_table()
        order = np.argsort(content, kind="stable")  # documents come by id
        heads = np.flatnonzero(np.r_[True, content[order][1:] != content[order][:-1]])
        number = np.repeat(np.arange(len(heads)), np.diff(np.r_[heads, len(order)]))
        places = _dealt(np.full(len(order), bucket), {"number": number, "row": row[order], "unit": unit[order]})
        one, last = order[heads], doc[order[np.r_[heads[1:], len(order)] - 1]]
        shard, text_at = (names[one] % np.uint64(shards)).astype(np.int64), np.argsort(known)
        by_shard = np.argsort(shard, kind="stable")
        bounds = np.flatnonzero(np.r_[True, np.diff(shard[by_shard]) != 0, True]).tolist()
        packed, between = [], b" " if units.words else b""
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            joined = between.join([texts[i] for i in text_at[by_shard[a:b]].tolist()])
            packed.append(len(joined).to_bytes(8, "little") + pa.compress(joined, "zstd", asbytes=True))
        out = pa.Table.from_batches([_dealt(shard, {"number": np.arange(len(one)), "first": doc[one], "last": last, "size": sizes[one]})])
        out = out.append_column("text", pa.array(packed, pa.binary())).append_column("bucket", pa.array(np.full(len(out), bucket), pa.int32()))
        return pa.concat_tables([_rows(_STRETCHES, out), _rows(_STRETCHES, places)])

    return sent


def earlier_documents(units: Units, values: np.ndarray, heads: np.ndarray, lengths: np.ndarray, names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each window of each stretch, a document before the stretch's ``first`` that has it, or the largest integer.

    Stretches are distinct, and only those of one name can share windows. The places in a name's order of
    documents are numbers; for each of their bits, stretches without it are indexed and those with it pass
    through the index. So each meets all earlier ones. A window that is found passes no further index.
    """
    order = np.lexsort((first, names))
    place = np.empty(len(heads), np.int64)
    place[order] = np.arange(len(heads)) - np.searchsorted(names[order], names[order])
    windows = lengths - units.length + 1
    at = np.cumsum(windows) - windows
    whose = np.repeat(np.arange(len(heads)), windows)
    found = np.full(len(whose), NOWHERE)

    def gathered(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of some texts with a gap after each, and where they start."""
        to = np.cumsum(sizes + 1) - sizes - 1
        return values[np.minimum(np.repeat(starts - to, sizes + 1) + np.arange(int(sizes.sum()) + len(sizes)), len(values) - 1)], to

    for bit in reversed(range(int(place.max(initial=0)).bit_length())):
        later = (place >> bit & 1).astype(bool)
        asked = np.flatnonzero((found == NOWHERE) & later[whose])
        known = np.flatnonzero(~later & np.isin(names, names[whose[asked]]))
        if not len(asked):
            continue
        run = np.flatnonzero(np.r_[True, (asked[1:] != asked[:-1] + 1) | (whose[asked[1:]] != whose[asked[:-1]])])
        inside = np.arange(len(asked)) - np.repeat(run, np.diff(np.r_[run, len(asked)]))
        piece = np.flatnonzero(inside % PIECE_WINDOWS == 0)
        begins, sizes = asked[piece], np.diff(np.r_[piece, len(asked)]) + units.length - 1
        text, starts = gathered(heads[known], lengths[known])
        other, other_starts = gathered(heads[whose[begins]] + begins - at[whose[begins]], sizes)
        both = np.r_[text, other]
        codes = np.unique(both, return_inverse=True)[1] + 1 if units.words else both.astype(np.int64) + 1
        text, other = codes[: len(text)], codes[len(text) :]
        text[starts + lengths[known]] = 0
        index = SuffixIndex(text, np.repeat(first[known], lengths[known] + 1), units.length, int(codes.max()), units.counter)
        matched, owner = index.matches(other, other_starts, sizes)
        found[asked] = np.where((matched >= units.length) & (owner < first[whose[asked]]), owner, NOWHERE)
    return found


def _match_stretches(units: Units) -> Callable:
    """Windows of a shard's stretches that an earlier document has, back to the stretches' buckets; places just pass."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (table := _gathered(batches)):
            return
        passing = table["text"].is_null()
        yield from _rows(_ANSWERS, table.filter(passing).drop_columns("size")).to_batches()
        table = table.filter(table["text"].is_valid())
        if not table.num_rows:
            return
        number, first, last, sizes = (_column(table, c) for c in ("number", "first", "last", "size"))
        bucket = np.repeat(table["bucket"].to_numpy(), table["count"].to_numpy())
        values = []
        for packed in table["text"].to_pylist():
            data = np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), np.uint8)
            values.append(units.split(data, np.array([0, len(data)]))[0])
        values = np.concatenate(values)
        lengths = sizes + units.length - 1
        heads = np.cumsum(lengths) - lengths
        content, names = np.zeros(len(heads), np.uint64), np.zeros(len(heads), np.uint64)
        at = 0
        while at < len(heads):  # in parts, for memory
            end = max(at + 1, int(np.searchsorted(heads, heads[at] + INDEX_UNITS)))
            part = values[heads[at] : heads[end - 1] + lengths[end - 1]]
            local = heads[at:end] - heads[at]
            content[at:end] = Hashes(part).of(local, local + lengths[at:end])
            names[at:end] = units.names(part)[local]
            at = end
        order = np.lexsort((content, names))
        new = np.r_[True, content[order][1:] != content[order][:-1]]
        members = np.flatnonzero(new)
        kinds, of = order[new], np.cumsum(new) - 1  # a distinct stretch each
        earliest = np.minimum.reduceat(first[order], members)
        members = np.r_[members, len(order)]
        renamed = np.flatnonzero(np.r_[True, names[kinds][1:] != names[kinds][:-1]])
        upto = np.r_[0, np.cumsum(lengths[kinds] + 1)]
        at = 0
        while at < len(renamed):
            end = max(at + 1, int(np.searchsorted(upto[renamed], upto[renamed[at]] + INDEX_UNITS)))
            a, b = renamed[at], renamed[end] if end < len(renamed) else len(kinds)
            at = end
            some = kinds[a:b]
            owner = earlier_documents(units, values, heads[some], lengths[some], names[some], earliest[a:b])
            # After its first document, all of a stretch is repeated.
            owner = np.minimum(owner, np.repeat(earliest[a:b], sizes[some]))
            # All buckets that have these stretches, each with the windows of its stretch.
            rows = order[members[a] : members[b]]
            kind = of[members[a] : members[b]] - a
            count = sizes[rows]
            window = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            owner = owner[np.repeat((np.cumsum(sizes[some]) - sizes[some])[kind], count) + window]
            own = owner < np.repeat(last[rows], count)
            edge = np.r_[True, (owner[1:] != owner[:-1]) | (own[1:] != own[:-1]) | (window[1:] == 0), True]
            begins, stops = np.flatnonzero(edge[:-1] & own), np.flatnonzero(edge[1:] & own)
            if len(begins):
                whose = np.repeat(rows, count)[begins]
                answers = {"number": number[whose], "start": window[begins], "size": stops - begins + units.length, "owner": owner[begins]}
                yield from _rows(_ANSWERS, _dealt(bucket[whose], answers)).to_batches()

    return matched


def _covered(answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first unit, number of units and first document of every place that an answer is about, by row."""
    places, answers = answers.filter(answers["row"].is_valid()), answers.filter(answers["row"].is_null())
    number, row, unit = (_column(places, c) for c in ("number", "row", "unit"))  # in order of numbers
    asked, start, size, owner = (_column(answers, c) for c in ("number", "start", "size", "owner"))
    from_, to = np.searchsorted(number, asked), np.searchsorted(number, asked, side="right")
    answer = np.repeat(np.arange(len(asked)), to - from_)
    place = np.arange(len(answer)) + np.repeat(from_ - np.cumsum(to - from_) + (to - from_), to - from_)
    order = np.argsort(row[place], kind="stable")
    answer, place = answer[order], place[order]
    return row[place], unit[place] + start[answer], size[answer], owner[answer]


def _remove(units: Units) -> Callable:
    """A bucket's documents without their covered units."""

    def removed(docs: pa.Table, covered: pa.Table) -> pa.Table:
        row, unit, size, owner = _covered(covered)
        out = []
        for place, ids, data, offsets in _documents(docs) if docs.num_rows else ():
            _, starts, ends, first = units.split(data, offsets)
            a, b = np.searchsorted(row, [place[0], place[-1] + 1])
            text = row[a:b] - place[0]
            earlier = owner[a:b] < ids.fill_null(0).to_numpy(zero_copy_only=False)[text]
            from_ = (first[text] + unit[a:b])[earlier]
            depth = np.bincount(from_, minlength=len(starts) + 1) - np.bincount(from_ + size[a:b][earlier], minlength=len(starts) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            total = np.r_[0, np.cumsum(gone)]
            lost = total[first[1:]] - total[first[:-1]]
            opens = gone & ~np.r_[False, gone[:-1]]
            edges = first[:-1][np.diff(first) > 0]
            opens[edges] = gone[edges]
            spans = np.r_[0, np.cumsum(opens)]
            flat, kept = data.tobytes(), []
            for i in range(len(ids)):
                a, b = first[i], first[i + 1]
                if units.words:
                    words = flat[offsets[i] : offsets[i + 1]].split()
                    kept.append(b" ".join([w for w, g in zip(words, gone[a:b].tolist(), strict=True) if not g] if lost[i] else words))
                else:
                    kept.append(data[a:b][~gone[a:b]].tobytes() if lost[i] else flat[a:b])
            out.append(pa.table([ids, pa.array(np.diff(first)), pa.array(lost), pa.array(spans[first[1:]] - spans[first[:-1]]), pa.array(kept, pa.binary())], ["doc_id", "units", "removed", "spans", "kept"]))
        kinds = [("doc_id", pa.int64()), ("units", pa.int64()), ("removed", pa.int64()), ("spans", pa.int64()), ("kept", pa.binary())]
        return pa.concat_tables(out) if out else pa.schema(kinds).empty_table()

    return removed


def remove_repeats(docs: DataFrame, units: Units, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id``, its ``units``, how many were ``removed`` in how many ``spans``, and the bytes ``kept``.

    Ids are integers. Kept words are joined by one space; kept bytes follow each other.
    """
    ship_library()
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    bucket = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))), F.lit(shards)).cast("int")
    dealt = rows.withColumn("shard", bucket)
    to = lambda df: df.repartitionById(shards, F.col("shard"))
    by_bucket = lambda other: dealt.groupBy("shard").cogroup(other.groupBy("shard"))
    names = dealt.groupBy("shard").applyInArrow(_find_names(units, shards), "shard int, count bigint, name binary, first binary, last binary, bucket int")
    shared = to(names).mapInArrow(_shared_names(), "shard int, count bigint, name binary")
    ddl = lambda kinds: ", ".join(f"{name} {'binary' if kind == pa.binary() else 'bigint' if kind == pa.int64() else 'int'}" for name, kind in kinds.items())
    sent = by_bucket(shared).applyInArrow(_send_stretches(units, shards), ddl(_STRETCHES))
    covered = to(sent).mapInArrow(_match_stretches(units), ddl(_ANSWERS))
    return by_bucket(covered).applyInArrow(_remove(units), "doc_id bigint, units bigint, removed bigint, spans bigint, kept binary")
