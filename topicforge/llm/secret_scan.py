"""Find credentials in texts: keyword automaton first, anchored patterns near its hits, then checksums.

One Aho-Corasick automaton runs over each text with its letters folded; only where a keyword (or
sixteen hexadecimal digits in a row) ends is a pattern tried, anchored at the keyword. Kinds:

* ``assign``: a name such as ``password`` or ``api_key``, ``:`` or ``=``, and a value of 12 or more characters;
* ``access``: ``AKIA`` and capitals or digits, 18 or more characters in all;
* ``hex``: 16 or more lower-case hexadecimal digits;
* ``checked``: a prefixed token whose last six characters are the base-62 CRC-32 of its first thirty.

A null or empty text has no secrets. Repeated rows each give a row of their own.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.llm.texts import beside_id, chunks, id_and_text
from topicforge.session import ship_library

KINDS = ("assign", "access", "hex", "checked")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Prefixes of tokens that carry a checksum.
CHECKED_PREFIXES = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASSIGN = re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX, ANY_HEX = re.compile(rb"[0-9a-f]+"), re.compile(rb"[0-9a-fA-F]+")
CHECKED = re.compile(rb"[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
#: Hexadecimal digits fold to one symbol, so a run of them is a keyword too.
_HEX = b"0123456789abcdefABCDEF"
FOLD = bytes(0 if b in _HEX else 1 if b == 0 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def checksum(body: bytes) -> bytes:
    """CRC-32 of ``body`` as six base-62 digits."""
    value, digits = zlib.crc32(body), []
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return "".join(reversed(digits)).encode()


def keyword_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    fold = lambda word: word.encode().translate(FOLD).decode("latin-1")
    for kind, names in (("assign", NAMES), ("access", ["AKIA"]), ("checked", CHECKED_PREFIXES)):
        for name in names:
            found.add_word(fold(name), (kind, len(name)))
    found.add_word("\0" * 16, ("hex", 16))
    found.make_automaton()
    return found


def secrets_in(text: bytes, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Secrets of one UTF-8 text as (kind, start, end) in code points, by start and then kind."""
    found, over = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in keywords.iter(text.translate(FOLD).decode("latin-1")):
        start = last + 1 - length
        if start < over[kind]:
            continue
        if kind == "hex":
            run = ANY_HEX.match(text, start)
            over[kind] = run.end()
            found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, run.end()) if m.end() - m.start() >= 16]
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        if kind == "checked":
            if checksum(match[1]) != match[2]:
                continue
        over[kind] = match.end()
        if kind == "assign" and len(match[2]) < 12 or kind == "access" and len(match[0]) < 18:
            continue
        found.append((start, KINDS.index(kind), match.end()))
    found.sort()
    if text.isascii():
        return [(KINDS[kind], start, end) for start, kind, end in found]
    places, at, count = {}, 0, 0
    for byte in sorted({x for start, _, end in found for x in (start, end)}):
        count += len(text[at:byte].decode())
        places[byte], at = count, byte
    return [(KINDS[kind], places[start], places[end]) for start, kind, end in found]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and its ``secrets``, an array of kind, start and end (code points, end exclusive)."""
    ship_library()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = keyword_automaton()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for ids, data, offsets in chunks(batches):
            raw = data.tobytes()
            found = [secrets_in(raw[a:b], keywords) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch([ids, pa.array(found, kind)], ["doc_id", "secrets"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(scan, beside_id(rows, f"secrets {SPANS}"))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each stretch covered by secrets replaced by ``mark``."""
    start = F.struct(F.lit(1).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        new = span["start"] + 1 >= done["at"]
        before = F.when(new, F.concat(text.substr(done["at"].cast("int"), (span["start"] + 1 - done["at"]).cast("int")), F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], span["end"] + 1).alias("at"), F.concat(done["out"], before).alias("out"))

    end = lambda done: F.concat(done["out"], text.substr(done["at"].cast("int"), F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, end)).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with secrets in the text replaced by a mark; columns and rows stay otherwise as they are, with or without ids."""
    found = find_secrets(docs.select(F.struct("*").alias("row"), docs[text_col].alias("text")), "row")
    value = lambda c: found["doc_id"].getField(c)
    return found.select(*[(redacted(value(c), F.col("secrets")) if c == text_col else value(c)).alias(c) for c in docs.columns])


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets by kind, a digest of the base kinds' spans, and all spans as text."""
    base = F.filter("secrets", lambda s: s["kind"] != "checked")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"), count("checked")
    )
