"""Message validation: decode, parse, check unknown and required fields, classify.

Checks run in a fixed order and the first failure wins:

1. ``invalid_json``  - the payload is not one JSON object (null or empty bytes, truncated
   text, single quotes, trailing commas, NaN, plain words, arrays, scalars, ``null``);
2. ``unknown_field`` - the object has a top-level key its topic's contract does not allow;
3. ``invalid_field`` - a required field is absent, JSON null or of the wrong JSON kind.

Everything is a projection: the contracts are compiled into per-topic ``CASE`` expressions,
so classifying a message needs no join and no shuffle, and runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.functions.payload import (
    computed_once,
    decode_utf8,
    has_bad_bytes,
    object_keys,
    parse_json,
)
from topicforge.operators.contracts import Contract
from topicforge.operators.mapping import sql_get, sql_kind, sql_string

POSITION = ["topic", "partition", "offset"]

OUTCOMES = ("accepted", "invalid_json", "invalid_schema")


def by_topic(topic: Column, per_topic: dict[str, Column], default: Column) -> Column:
    """``CASE topic WHEN t THEN per_topic[t] ... ELSE default END``."""
    expr = None
    for name, value in per_topic.items():
        expr = F.when(topic == name, value) if expr is None else expr.when(topic == name, value)
    return default if expr is None else expr.otherwise(default)


def sql_by_topic(per_topic: dict[str, str], default: str) -> str:
    """SQL ``CASE topic WHEN t THEN per_topic[t] ... ELSE default END``."""
    if not per_topic:
        return default
    branches = " ".join(f"WHEN topic = {sql_string(t)} THEN {v}" for t, v in per_topic.items())
    return f"(CASE {branches} ELSE {default} END)"


def decode(messages: DataFrame) -> DataFrame:
    """Add ``payload`` (value as UTF-8 text with replacement) and ``bad_bytes``."""
    return messages.withColumns(
        {"payload": decode_utf8(F.col("value")), "bad_bytes": has_bad_bytes(F.col("value"))}
    )


def parse(decoded: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed variant), its ``schema``, ``is_object``, ``keys`` (first-seen order) and ``n_keys``."""
    df = decoded.withColumn("v", parse_json(F.col("payload"))).withColumn("schema", F.schema_of_variant(F.col("v")))
    is_object = F.coalesce(F.col("schema").startswith("OBJECT"), F.lit(False))
    df = df.withColumn("is_object", is_object)
    keys = F.when(F.col("is_object"), object_keys(F.col("payload")))
    return df.withColumn("keys", keys).withColumn("n_keys", F.size("keys").cast("int"))


def allowed_fields_sql(contracts: dict[str, Contract]) -> str:
    def array(names: list[str]) -> str:
        return f"CAST(array({', '.join(sql_string(n) for n in names)}) AS ARRAY<STRING>)"

    return sql_by_topic({t: array(c.allowed) for t, c in contracts.items()}, array([]))


# What a variant's schema shows within the brackets of a list or object, up to four levels down. Names that need
# quotes are left out, so that brackets always belong to types.
INNER = "[^<>`]*+"
for _ in range(4):
    INNER = f"(?:[^<>`]++|<{INNER}>)*+"

# Pattern of the schema of a value, not null, of each JSON type that a contract may ask for.
SCHEMA_OF = {
    "string": "STRING",
    "number": r"(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))",
    "array": f"ARRAY<{INNER}>",
}
SCHEMA_OF["any"] = f"(?:{'|'.join(SCHEMA_OF.values())}|BOOLEAN|OBJECT<{INNER}>)"


def conforming_schema(contract: Contract) -> str | None:
    """Pattern of the schemas of objects that surely keep ``contract``; null if its fields' names need quotes.

    A variant lists the fields of an object by name.
    """
    if not all(f.name.isascii() and f.name.isidentifier() for f in contract.fields):
        return None
    fields = ""
    for f in sorted(contract.fields, key=lambda f: f.name):
        value = SCHEMA_OF[f.json_type] if f.required else f"(?:{SCHEMA_OF['any']}|VOID)"
        fields += f"(?:{f.name}: {value}(?:, |(?=>$))){'' if f.required else '?'}"
    return f"^OBJECT<{fields}>$"


def conforms_sql(contracts: dict[str, Contract]) -> str:
    """SQL: the schema of ``v`` alone shows that the message keeps its topic's contract; others need a closer look."""
    patterns = {t: conforming_schema(c) for t, c in contracts.items()}
    return sql_by_topic({t: f"coalesce(schema RLIKE {sql_string(p)}, false)" for t, p in patterns.items() if p}, "false")


def unknown_fields(parsed: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Add ``unknown``: keys outside the topic's contract, input order, exact case; null if not an object."""
    allowed = allowed_fields_sql(contracts)
    # The parsed object tells whether there are any; only then is the text read again for their order.
    extra = f"array_except(map_keys(try_variant_get(v, '$', 'map<string,variant>')), {allowed})"
    in_order = f"array_except(array_distinct(json_object_keys(payload)), {allowed})"
    unknown = f"CASE WHEN is_object THEN CASE WHEN conforms OR size({extra}) = 0 THEN CAST(array() AS ARRAY<STRING>) ELSE {in_order} END END"
    return parsed.withColumn("unknown", F.expr(unknown))


def field_passes_sql(name: str, json_type: str) -> str:
    """SQL: required field ``name`` of object ``v`` is present, not null and of ``json_type``."""
    kind = sql_kind(sql_get("v", name))
    if json_type == "any":
        return f"({kind} NOT IN ('missing', 'null'))"
    return f"({kind} = {sql_string(json_type)})"


def first_failed_field_sql(contract: Contract) -> str:
    if not contract.required:
        return "CAST(NULL AS STRING)"
    branches = " ".join(
        f"WHEN NOT {field_passes_sql(f.name, f.json_type)} THEN {sql_string(f.name)}" for f in contract.required
    )
    return f"(CASE {branches} END)"


def required_fields(parsed: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Add ``failed_field``: the first required field (by ordinal) that fails; null if none or not an object."""
    per_topic = {t: first_failed_field_sql(c) for t, c in contracts.items()}
    failed = f"CASE WHEN is_object AND NOT conforms THEN {sql_by_topic(per_topic, 'CAST(NULL AS STRING)')} END"
    return parsed.withColumn("failed_field", F.expr(failed))


def classify(messages: DataFrame, contracts: dict[str, Contract]) -> DataFrame:
    """Add every validation column and the outcome of each message.

    Adds ``payload``, ``bad_bytes``, ``v``, ``schema``, ``is_object``, ``keys``, ``n_keys``, ``conforms``,
    ``unknown``, ``failed_field``, ``reason`` (invalid_json, unknown_field, invalid_field or null),
    ``outcome`` (accepted, invalid_json, invalid_schema) and ``detail``.
    """
    df = parse(decode(messages)).withColumn("conforms", F.expr(conforms_sql(contracts)))
    df = required_fields(unknown_fields(df, contracts), contracts)
    reason = (
        F.when(~F.col("is_object"), F.lit("invalid_json"))
        .when(F.size("unknown") > 0, F.lit("unknown_field"))
        .when(F.col("failed_field").isNotNull(), F.lit("invalid_field"))
    )
    df = df.withColumn("reason", reason)
    outcome = (
        F.when(F.col("reason").isNull(), F.lit("accepted"))
        .when(F.col("reason") == "invalid_json", F.lit("invalid_json"))
        .otherwise(F.lit("invalid_schema"))
    )
    detail = (
        F.when(F.col("reason") == "unknown_field", F.array_join("unknown", ", "))
        .when(F.col("reason") == "invalid_field", F.col("failed_field"))
    )
    return df.withColumns({"outcome": computed_once(outcome), "detail": detail})
