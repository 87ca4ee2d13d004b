"""Decoding message bytes and parsing JSON payloads, as Column expressions.

All of these run inside the JVM (no Python per row) and keep whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def has_bad_bytes(value: Column) -> Column:
    """True when decoding ``value`` had to replace invalid bytes; null for a null value."""
    return ~F.is_valid_utf8(value.cast("string"))


def parse_json(payload: Column) -> Column:
    """Payload text to a variant, or null when it is not JSON.

    Text after the first complete value is ignored and repeated keys keep the last value
    (with ``spark.sql.variant.allowDuplicateKeys``). Single quotes, trailing commas and NaN
    are rejected.
    """
    return F.try_parse_json(payload)


def json_path(name: str) -> str:
    """A variant path selecting the top-level key ``name``, quoting it when needed."""
    if name.isidentifier():
        return f"$.{name}"
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def get_field(v: Column, name: str) -> Column:
    """The variant value of key ``name`` of object ``v``; SQL null when the key is absent."""
    return F.try_variant_get(v, json_path(name), "variant")


def object_keys(payload: Column) -> Column:
    """Distinct top-level keys of a JSON object payload, in first-seen order."""
    return F.array_distinct(F.json_object_keys(payload))


def computed_once(column: Column) -> Column:
    """``column`` unchanged, but marked so the optimizer keeps filters above its projection.

    Catalyst pushes a filter below a projection by substituting the projected expressions into
    the filter. For a filter on a validation outcome that would re-parse the payload and re-run
    every check inside the filter, once per reference. A projection holding a nondeterministic
    expression is never pushed through; ``spark_partition_id() >= 0`` is always true and costs a
    comparison, so wrapping the outcome in it keeps one parse per message.
    """
    return F.when(F.spark_partition_id() >= 0, column)
