"""Documents of an Arrow batch as flat byte arrays, and their words as positions in them.

Every operator on texts works on these arrays: a null text counts as empty, and texts are
taken whole, in chunks of documents that keep the memory of a task bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

_byte = np.arange(256)
#: Bytes of a word split at blanks: all but space, tab, line feed, vertical tab, form feed and return.
BLANK_SEPARATED = (_byte != 0x20) & ((_byte < 0x09) | (_byte > 0x0D))
#: Bytes of a word of letters and digits: ASCII ones, and all bytes of other characters.
LETTERS = (_byte >= 0x80) | np.isin(_byte, np.frombuffer(b"0123456789", np.uint8)) | ((_byte | 0x20) >= 0x61) & ((_byte | 0x20) <= 0x7A) & (_byte >= 0x41)
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def chunks(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, text bytes and offsets of successive documents; a chunk is at most ``size`` bytes or one text."""
    for batch in batches:
        ids, column = batch.column(0), pc.fill_null(batch.column(1), "")
        if not len(column):
            continue
        wide = column.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        offsets = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(wide):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield ids.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end


def word_spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each run of ``letters``, never across documents, and each document's first word."""
    inside = letters[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns the operators read, whatever else the table holds."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))


def beside_id(rows: DataFrame, columns: str) -> StructType:
    """Schema of the id of ``rows``, which may be a whole row as a struct, and ``columns``."""
    return StructType([rows.schema["doc_id"], *StructType.fromDDL(columns)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection, so equal values stay equal)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWER = np.uint64(0x9E3779B97F4A7C15)
_POWERS: list[np.ndarray] = []


class Hashes:
    """64-bit hashes of any stretches of ``data``, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray) -> None:
        if not _POWERS or len(_POWERS[0]) < len(data) + 1:
            size = max(len(data), CHUNK_BYTES) + 1
            inverse = np.uint64(pow(int(_POWER), -1, 1 << 64))
            _POWERS[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_POWER, inverse)]
        self.total = np.zeros(len(data) + 1, np.uint64)
        values = data.astype(np.uint64)
        values += np.uint64(1)
        values *= _POWERS[0][: len(data)]
        np.cumsum(values, out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * _POWERS[1][starts])
