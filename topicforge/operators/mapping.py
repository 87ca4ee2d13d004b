"""Index mappings: compile a mapping document into a Spark schema and type documents by it.

A mapping is a JSON document of field types, read either at its top level or under a
``mappings`` object. Supported types and their Spark types:

====================  =========================
mapping type          Spark type
====================  =========================
text, keyword         string
long                  bigint
integer               int
float                 float
double                double
date                  timestamp (UTC instant)
object                struct of its properties; variant if it declares none
nested                array of struct
====================  =========================

An object without properties is open: it may hold any fields and keeps all of them.

A ``text`` field may declare a ``keyword`` sub-field; it resolves to the same column. The
keyword fields that hold one value or many (``tags``, ``skills``, ``genres``) are typed
``array<string>``. A field marked ``"id_field": true`` identifies the document; without one
the id is ``name``.

Mappings are configuration of fixed, small size: they are compiled on the driver into
Column expressions. Typing a document is then one projection over the parsed variant,
with no Python per row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicforge.functions.payload import json_path
from topicforge.operators.contracts import collect_config

SUPPORTED_TYPES = ("text", "keyword", "long", "integer", "float", "double", "date", "object", "nested")

# Keyword fields that carry one value or a list of values; typed as array<string>.
MULTI_VALUED_FIELDS = ("tags", "skills", "genres")

# Fields the ingest job stamps on every document; they are declared in mappings but never
# taken from the input.
LINEAGE_FIELDS = ("processed_time", "batch_id", "_source_topic")

DEFAULT_ID_FIELD = "name"

# Largest number of epoch milliseconds that a timestamp can hold (in microseconds).
MAX_EPOCH_MILLIS = ((1 << 63) - 1) // 1000

ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


class UnsupportedMapping(ValueError):
    """A mapping uses a type the typing step cannot represent."""

    def __init__(self, mapping_name: str, path: str, declared: str):
        super().__init__(f"mapping {mapping_name!r}: field {path!r} has unsupported type {declared!r}")
        self.mapping_name = mapping_name
        self.path = path
        self.declared = declared


@dataclass(frozen=True)
class FieldSpec:
    name: str
    declared: str
    children: tuple["FieldSpec", ...] = ()
    keyword_subfield: bool = False
    multi_valued: bool = False
    is_id: bool = False

    @property
    def spark_type(self) -> T.DataType:
        if self.declared in ("text", "keyword"):
            return T.ArrayType(T.StringType()) if self.multi_valued else T.StringType()
        if self.declared == "long":
            return T.LongType()
        if self.declared == "integer":
            return T.IntegerType()
        if self.declared == "float":
            return T.FloatType()
        if self.declared == "double":
            return T.DoubleType()
        if self.declared == "date":
            return T.TimestampType()
        if self.is_open:
            return T.VariantType()
        struct = T.StructType([T.StructField(c.name, c.spark_type) for c in self.children])
        return T.ArrayType(struct) if self.declared == "nested" else struct

    @property
    def is_open(self) -> bool:
        """An object that declares no properties, so that it may hold any."""
        return self.declared == "object" and not self.children

    @property
    def is_leaf(self) -> bool:
        return self.declared not in ("object", "nested")


@dataclass(frozen=True)
class Mapping:
    name: str
    fields: tuple[FieldSpec, ...]
    id_field: str = DEFAULT_ID_FIELD

    @property
    def table_name(self) -> str:
        return self.name.lower()

    @property
    def document_fields(self) -> tuple[FieldSpec, ...]:
        """Fields taken from the input document, in mapping order (lineage excluded)."""
        return tuple(f for f in self.fields if f.name not in LINEAGE_FIELDS)

    @property
    def lineage_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.name in LINEAGE_FIELDS)

    def document_schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type) for f in self.document_fields])

    def table_schema(self) -> T.StructType:
        """Schema of the index table: ``_id``, the document fields, then the lineage fields."""
        fields = [T.StructField("_id", T.StringType())]
        fields += [T.StructField(f.name, f.spark_type) for f in self.document_fields]
        fields += [
            T.StructField("processed_time", T.LongType()),
            T.StructField("batch_id", T.StringType()),
            T.StructField("_source_topic", T.StringType()),
        ]
        return T.StructType(fields)

    def field_rows(self) -> list[tuple[str, str, str, bool]]:
        """(path, declared, spark_type, is_id) for every field path, in document order."""
        rows: list[tuple[str, str, str, bool]] = []

        def walk(specs: tuple[FieldSpec, ...], prefix: str) -> None:
            for s in specs:
                path = prefix + s.name
                rows.append((path, s.declared, s.spark_type.simpleString(), s.is_id))
                if s.keyword_subfield:
                    rows.append((path + ".keyword", "keyword", "string", False))
                walk(s.children, path + ".")

        walk(self.fields, "")
        return rows

    def leaf_count(self) -> int:
        def count(specs: tuple[FieldSpec, ...]) -> int:
            return sum(1 if s.is_leaf else count(s.children) for s in specs)

        return count(self.fields)


def _properties(doc: dict) -> dict:
    if isinstance(doc.get("mappings"), dict) and "properties" in doc["mappings"]:
        return doc["mappings"]["properties"] or {}
    return doc.get("properties") or {}


def parse_mapping(name: str, mapping_json: str) -> Mapping:
    """Compile a mapping document; raises :class:`UnsupportedMapping` at the first bad field."""
    doc = json.loads(mapping_json)
    id_fields: list[str] = []

    def build(props: dict, prefix: str, top: bool) -> tuple[FieldSpec, ...]:
        specs = []
        for fname, fdef in props.items():
            fdef = fdef or {}
            declared = fdef.get("type", "object" if "properties" in fdef else None)
            path = prefix + fname
            if declared not in SUPPORTED_TYPES:
                raise UnsupportedMapping(name, path, str(declared))
            children: tuple[FieldSpec, ...] = ()
            if declared in ("object", "nested"):
                children = build(fdef.get("properties") or {}, path + ".", False)
            subfields = fdef.get("fields") or {}
            keyword_sub = declared == "text" and any(
                (d or {}).get("type") == "keyword" for d in subfields.values()
            )
            is_id = bool(fdef.get("id_field")) and top
            if is_id:
                id_fields.append(fname)
            specs.append(
                FieldSpec(
                    name=fname,
                    declared=declared,
                    children=children,
                    keyword_subfield=keyword_sub,
                    multi_valued=declared == "keyword" and fname in MULTI_VALUED_FIELDS,
                    is_id=is_id,
                )
            )
        return tuple(specs)

    fields = build(_properties(doc), "", True)
    id_field = id_fields[0] if id_fields else DEFAULT_ID_FIELD
    if not id_fields:
        fields = tuple(
            FieldSpec(f.name, f.declared, f.children, f.keyword_subfield, f.multi_valued, f.name == id_field)
            for f in fields
        )
    return Mapping(name=name, fields=fields, id_field=id_field)


def load_mappings(index_mappings: DataFrame) -> tuple[dict[str, Mapping], dict[str, UnsupportedMapping]]:
    """Compile every row of the mapping table: (loadable mappings, errors) keyed by mapping name."""
    rows = collect_config(index_mappings.select("mapping_name", "mapping_json"), "index_mappings")
    ok: dict[str, Mapping] = {}
    errors: dict[str, UnsupportedMapping] = {}
    for r in sorted(rows, key=lambda r: r.mapping_name):
        try:
            ok[r.mapping_name] = parse_mapping(r.mapping_name, r.mapping_json)
        except UnsupportedMapping as e:
            errors[r.mapping_name] = e
    return ok, errors


# ---------------------------------------------------------------------------------------------
# Typing documents
#
# Typing expressions are generated as Spark SQL text and handed to the JVM with one ``F.expr``
# call per column: a mapping with nested lists expands to thousands of expression nodes, and
# building them node by node from Python would cost one gateway round trip each.


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_get(x: str, name: str) -> str:
    """Variant value of key ``name`` of object ``x`` (SQL null when absent)."""
    return f"try_variant_get({x}, {sql_string(json_path(name))}, 'variant')"


# JSON kind by the first two letters of a variant's type.
KINDS = {"VO": "null", "ST": "string", "BO": "boolean", "OB": "object", "AR": "array"}
_KIND_MAP = f"str_to_map('{','.join(f'{k}:{v}' for k, v in [*KINDS.items(), *[(n, 'number') for n in ('BI', 'DE', 'DO')]])}')"


def kind_of_type(schema: str) -> str:
    """JSON kind of a value by the type that its variant has: string, number, boolean, object, array, null, or missing."""
    return f"coalesce(element_at({_KIND_MAP}, substr({schema}, 1, 2)), 'missing')"


def sql_kind(x: str) -> str:
    """JSON kind of variant ``x`` (see :func:`kind_of_type`)."""
    return kind_of_type(f"schema_of_variant({x})")


def sql_elements(x: str, kind: str) -> str:
    """Elements of a nested or multi-valued field: the list, or a one-element list for one value."""
    return (
        f"(CASE WHEN {kind} = 'array' THEN try_variant_get({x}, '$', 'array<variant>') "
        f"WHEN {kind} IN ('object', 'string', 'number', 'boolean') THEN array({x}) END)"
    )


def _text(x: str) -> str:
    return f"try_variant_get({x}, '$', 'string')"


# Numbers from here on are kept as doubles by a variant, also integers, whose digits only the payload has.
FEWEST_LOST_DIGITS = "1E38"


def _scalar_text(x: str, kind: str, raw: str | None = None) -> str:
    """SQL: text of a string, boolean or number; a number reads as in JSON, so ``1.0`` stays ``1.0``.

    A variant holds ``1.0`` as a decimal without places, where an integer of that size is a bigint.
    ``raw`` is SQL of the value's own JSON text, for integers longer than a variant can hold.
    """
    whole = f"schema_of_variant({x}) LIKE 'DECIMAL(%,0)' AND try_variant_get({x}, '$', 'bigint') IS NOT NULL"
    long = f"WHEN schema_of_variant({x}) = 'DOUBLE' AND abs(try_variant_get({x}, '$', 'double')) >= {FEWEST_LOST_DIGITS} THEN {raw} " if raw else ""
    number = f"CASE WHEN {whole} THEN concat({_text(x)}, '.0') {long}ELSE {_text(x)} END"
    return f"CASE WHEN {kind} IN ('string', 'boolean') THEN {_text(x)} WHEN {kind} = 'number' THEN {number} END"


def _sql_scalar_string(x: str, kind: str, raw: str | None) -> tuple[str, str]:
    return f"({_scalar_text(x, kind, raw)})", f"({kind} IN ('object', 'array'))"


def _sql_multi_string(x: str, kind: str, arr: str, depth: int) -> tuple[str, str]:
    e = f"e{depth}"
    value = f"(CASE WHEN {kind} IN ('array', 'string', 'number', 'boolean') THEN transform({arr}, {e} -> {_scalar_text(e, sql_kind(e))}) END)"
    fails = f"({kind} = 'object' OR ({kind} = 'array' AND exists({arr}, {e} -> {sql_kind(e)} IN ('object', 'array'))))"
    return value, fails


def _sql_integral(x: str, kind: str, sql_type: str) -> tuple[str, str]:
    value = f"(CASE WHEN {kind} = 'number' THEN try_variant_get({x}, '$', '{sql_type}') END)"
    fails = f"(({kind} = 'number' AND {value} IS NULL) OR {kind} IN ('string', 'boolean', 'object', 'array'))"
    return value, fails


def _sql_floating(x: str, kind: str, sql_type: str) -> tuple[str, str]:
    rounded = f"CAST(CASE WHEN {kind} = 'number' THEN try_variant_get({x}, '$', 'double') END AS {sql_type})"
    value = f"(CASE WHEN NOT isnan({rounded}) AND abs({rounded}) != CAST('Infinity' AS DOUBLE) THEN {rounded} END)"
    fails = f"(({kind} = 'number' AND {value} IS NULL) OR {kind} IN ('string', 'boolean', 'object', 'array'))"
    return value, fails


def text_date(text: str) -> str:
    """SQL: the instant that an ISO date or date-time names; null for other text."""
    with_seconds = f"if(substr({text}, 17, 1) = ':', {text}, concat(substr({text}, 1, 16), ':00', substr({text}, 17)))"
    return (
        f"CASE WHEN {text} RLIKE {sql_string(ISO_DATE_TIME)} THEN try_cast({with_seconds} AS TIMESTAMP) "
        f"WHEN {text} RLIKE {sql_string(ISO_DATE)} THEN try_cast(concat({text}, 'T00:00:00Z') AS TIMESTAMP) END"
    )


def _sql_date(x: str, kind: str) -> tuple[str, str]:
    from_text = text_date(f"(CASE WHEN {kind} = 'string' THEN {_text(x)} END)")
    millis = f"(CASE WHEN {kind} = 'number' AND schema_of_variant({x}) = 'BIGINT' THEN try_variant_get({x}, '$', 'bigint') END)"
    from_millis = f"CASE WHEN {millis} BETWEEN -{MAX_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS} THEN timestamp_millis({millis}) END"
    value = f"coalesce({from_text}, {from_millis})"
    fails = f"(({kind} IN ('string', 'number') AND {value} IS NULL) OR {kind} IN ('boolean', 'object', 'array'))"
    return value, fails


def check_paths(spec: FieldSpec, path: str) -> list[str]:
    """Dotted paths of the checks :func:`typed_field` returns, in the same order."""
    paths = [path]
    for c in spec.children:
        paths += check_paths(c, f"{path}.{c.name}")
    return paths


def child_check_paths(spec: FieldSpec) -> list[str]:
    """Paths, relative to ``spec``, of the checks of its children in mapping order."""
    paths: list[str] = []
    for c in spec.children:
        paths += check_paths(c, c.name)
    return paths


# Index meaning "no child check failed in any element".
NO_FAILURE = 1 << 30


def first_failing_child(spec: FieldSpec, arr: str, depth: int = 0) -> str:
    """Smallest index (in :func:`child_check_paths` order) of a child check failing in any element.

    Each element's checks form one ``CASE`` giving its first failing index; the list's answer is
    the minimum over its elements (``NO_FAILURE`` when none fails).
    """
    e = f"e{depth}"
    conds: list[str] = []
    for c in spec.children:
        conds += [cond for _, cond in typed_field(c, sql_get(e, c.name), "", depth=depth + 1)[1]]
    if not conds:
        return str(NO_FAILURE)
    branches = " ".join(f"WHEN coalesce({cond}, false) THEN {j}" for j, cond in enumerate(conds))
    return f"coalesce(array_min(transform({arr}, {e} -> CASE {branches} ELSE {NO_FAILURE} END)), {NO_FAILURE})"


def typed_field(
    spec: FieldSpec,
    x: str,
    path: str,
    kind: str | None = None,
    arr: str | None = None,
    first: str | None = None,
    depth: int = 0,
    raw: str | None = None,
) -> tuple[str, list[tuple[str, str]]]:
    """SQL of the typed value of variant ``x`` under ``spec``, and its checks in mapping order.

    Each check is (dotted path, SQL condition); the condition is true when that path cannot be
    typed. Missing and JSON null values give null and never fail. ``kind``, ``arr`` (see
    :func:`sql_elements`) and, for nested fields, ``first`` (see :func:`first_failing_child`)
    may name columns that already hold them. ``depth`` keeps lambda variables of nested lists
    apart. ``raw`` is the column of the document's JSON text, where ``path`` starts at its top.
    """
    if kind is None:
        kind = sql_kind(x)
    if spec.declared in ("text", "keyword"):
        if spec.multi_valued:
            value, fails = _sql_multi_string(x, kind, arr or sql_elements(x, kind), depth)
        else:
            json_text = f"get_json_object({raw}, {sql_string('$' + ''.join(f'[{chr(39)}{p}{chr(39)}]' for p in path.split('.')))})" if raw else None
            value, fails = _sql_scalar_string(x, kind, json_text)
        return value, [(path, fails)]
    if spec.declared == "long":
        value, fails = _sql_integral(x, kind, "bigint")
        return value, [(path, fails)]
    if spec.declared == "integer":
        value, fails = _sql_integral(x, kind, "int")
        return value, [(path, fails)]
    if spec.declared in ("float", "double"):
        value, fails = _sql_floating(x, kind, spec.declared)
        return value, [(path, fails)]
    if spec.declared == "date":
        value, fails = _sql_date(x, kind)
        return value, [(path, fails)]
    if spec.declared == "object":
        if spec.is_open:
            return f"(CASE WHEN {kind} = 'object' THEN {x} END)", [(path, f"({kind} IN ('string', 'number', 'boolean', 'array'))")]
        parts = [typed_field(c, sql_get(x, c.name), f"{path}.{c.name}", depth=depth, raw=raw) for c in spec.children]
        fields = ", ".join(f"{sql_string(c.name)}, {v}" for (v, _), c in zip(parts, spec.children))
        value = f"(CASE WHEN {kind} = 'object' THEN named_struct({fields}) END)"
        checks = [(path, f"({kind} IN ('string', 'number', 'boolean', 'array'))")]
        for _, child_checks in parts:
            checks += child_checks
        return value, checks
    # nested: a list of objects; one object stands for a one-element list
    arr = f"(CASE WHEN {kind} IN ('array', 'object') THEN {arr or sql_elements(x, kind)} END)"
    e = f"e{depth}"
    fields = ", ".join(
        f"{sql_string(c.name)}, {typed_field(c, sql_get(e, c.name), '', depth=depth + 1)[0]}" for c in spec.children
    )
    value = f"transform({arr}, {e} -> CASE WHEN {sql_kind(e)} = 'object' THEN named_struct({fields}) END)"
    self_fails = (
        f"({kind} IN ('string', 'number', 'boolean') OR exists({arr}, {e} -> {sql_kind(e)} NOT IN ('object', 'null')))"
    )
    if first is None:
        first = first_failing_child(spec, arr, depth)
    checks = [(path, self_fails)]
    for j, child_path in enumerate(child_check_paths(spec)):
        checks.append((f"{path}.{child_path}", f"({first} = {j})"))
    return value, checks


# Types that a variant's schema may show for a leaf that needs no look at single values, and the type its values
# are read as at first.
PLAIN_LEAVES = {
    "text": ("STRING", "string"),
    "keyword": ("STRING", "string"),
    "date": ("(?:STRING|BIGINT|VARIANT)", "variant"),
    "long": ("BIGINT", "bigint"),
    "integer": ("BIGINT", "bigint"),
    "float": (r"(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))", "double"),
    "double": (r"(?:BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))", "double"),
}
PLAIN_LIST_OR_TEXT = (r"(?:STRING|ARRAY<(?:STRING|VOID)>)", "variant")


def plain_form(spec: FieldSpec) -> tuple[str, str] | None:
    """Pattern of the schema of well-typed values of a field, and the type to read them as.

    None if some field below can take forms that one schema does not tell apart.
    """
    if spec.is_leaf:
        return PLAIN_LIST_OR_TEXT if spec.multi_valued else PLAIN_LEAVES[spec.declared]
    parts = {c.name: plain_form(c) for c in spec.children}
    if not parts or None in parts.values() or not all(name.isidentifier() for name in parts):
        return None
    # A variant lists the fields of an object by name.
    fields = "".join(f"(?:{name}: (?:{parts[name][0]}|VOID)(?:, |(?=>)))?" for name in sorted(parts))
    struct = f"struct<{','.join(f'`{name}`:{read}' for name, (_, read) in parts.items())}>"
    return (f"(?:ARRAY<(?:OBJECT<{fields}>|VOID)>|OBJECT<{fields}>)", "variant") if spec.declared == "nested" else (f"OBJECT<{fields}>", struct)


def one_or_many(x: str, read_as: str) -> str:
    """SQL: the list that variant ``x`` is, or of the one value that it is, with elements of type ``read_as``."""
    one = f"try_variant_get({x}, '$', '{read_as}')"
    return f"coalesce(try_variant_get({x}, '$', 'array<{read_as}>'), CASE WHEN {one} IS NOT NULL THEN array({one}) END)"


def refined(spec: FieldSpec, value: str, depth: int = 0) -> tuple[str, str]:
    """SQL of a value read as :func:`plain_form` says in its final type, and whether any part of it does not fit that."""
    if spec.declared == "date":
        of_text = f"transform(array(try_variant_get({value}, '$', 'string')), d -> {text_date('d')})[0]"
        millis = f"try_variant_get({value}, '$', 'bigint')"
        of_millis = f"CASE WHEN {millis} BETWEEN -{MAX_EPOCH_MILLIS} AND {MAX_EPOCH_MILLIS} THEN timestamp_millis({millis}) END"
        typed = f"CASE schema_of_variant({value}) WHEN 'STRING' THEN {of_text} WHEN 'BIGINT' THEN {of_millis} END"
        return typed, f"({typed} IS NULL AND schema_of_variant({value}) <> 'VOID')"
    if spec.declared == "integer":
        return f"try_cast({value} AS INT)", f"({value} NOT BETWEEN -2147483648 AND 2147483647)"
    if spec.declared in ("float", "double"):
        typed = f"CAST({value} AS {spec.declared})"
        return typed, f"(abs({typed}) = CAST('Infinity' AS DOUBLE))"
    if spec.multi_valued:
        return one_or_many(value, "string"), "false"
    if spec.is_leaf:
        return value, "false"
    e = f"r{depth}" if spec.declared == "nested" else value
    parts = [refined(c, f"{e}.`{c.name}`", depth + 1) for c in spec.children]
    struct = f"named_struct({', '.join(f'{sql_string(c.name)}, {typed}' for c, (typed, _) in zip(spec.children, parts))})"
    struct = f"CASE WHEN {e} IS NOT NULL THEN {struct} END"
    misfit = " OR ".join(f"coalesce({bad}, false)" for _, bad in parts if bad != "false") or "false"
    if spec.declared == "nested":
        items = one_or_many(value, plain_form(replace(spec, declared="object"))[1])
        return f"transform({items}, {e} -> {struct})", "false" if misfit == "false" else f"exists({items}, {e} -> {misfit})"
    return struct, f"({misfit})"


def in_doubt(spec: FieldSpec) -> FieldSpec | None:
    """``spec`` with only the fields whose values may not fit although their schema does; None if it has none.

    Those are dates, and numbers that may be out of range.
    """
    if spec.is_leaf:
        return None if refined(spec, "x")[1] == "false" else spec
    children = tuple(c for c in map(in_doubt, spec.children) if c)
    return replace(spec, children=children) if children else None


def untyped_paths(spec: FieldSpec, x: str, typed: str, path: str) -> list[tuple[str, str]]:
    """Checks, in mapping order, that variant ``x`` has no value, or null, wherever ``typed`` has none."""
    checks = [(path, f"(schema_of_variant({x}) <> 'VOID' AND {typed} IS NULL)")]
    for c in spec.children:
        checks += untyped_paths(c, sql_get(x, c.name), f"{typed}.`{c.name}`", f"{path}.{c.name}")
    return checks


def fenced_sql(sql: str) -> str:
    """SQL twin of :func:`topicforge.functions.payload.computed_once`."""
    return f"CASE WHEN spark_partition_id() >= 0 THEN {sql} END"


def sql_let(name: str, columns: dict[str, str], body: str) -> str:
    """SQL of ``body``, in which ``name`` is a struct of ``columns``, each computed once and only where ``body`` is."""
    fields = ", ".join(f"{sql_string(column)}, {sql}" for column, sql in columns.items())
    return f"transform(array(named_struct({fields})), {name} -> {body})[0]"


def _result(mapping: Mapping, bad: str, values: list[str] | None) -> str:
    """SQL of the struct that :func:`typed_document` returns."""
    doc = ""
    if values is not None:
        struct = ", ".join(f"{sql_string(spec.name)}, {value}" for spec, value in zip(mapping.document_fields, values))
        doc = f", 'doc', CAST(named_struct({struct}) AS {mapping.document_schema().simpleString()})"
    return f"named_struct('bad', CAST({bad} AS STRING){doc})"


def _typed_by_field(mapping: Mapping, v: str, with_doc: bool, raw: str | None) -> str:
    """:func:`typed_document` for documents of any form: looks at every value by itself.

    It finds each top-level field's variant and JSON kind, the element list of nested and multi-valued fields,
    the first failing child check of each nested list, and then the typed values.
    """
    specs = mapping.document_fields
    listed = [i for i, s in enumerate(specs) if s.declared == "nested" or s.multi_valued]
    nested = [i for i in listed if specs[i].declared == "nested"]
    values: dict[str, str] = {}
    checks: list[tuple[str, str]] = []
    for i, spec in enumerate(specs):
        arr, first = f"pa.a{i}" if i in listed else None, f"pf.f{i}" if i in nested else None
        value, field_checks = typed_field(spec, f"px.x{i}", spec.name, f"pk.k{i}", arr, first, raw=raw)
        if with_doc or i not in listed:
            values[f"t{i}"] = f"CAST({value} AS {spec.spark_type.simpleString()})"
        checks += field_checks if i in listed else untyped_paths(spec, f"px.x{i}", f"pt.t{i}", spec.name)
    branches = " ".join(f"WHEN coalesce({cond}, false) THEN {sql_string(path)}" for path, cond in checks)
    sql = _result(mapping, f"CASE {branches} END", [f"pt.t{i}" for i in range(len(specs))] if with_doc else None)
    firsts = {f"f{i}": first_failing_child(specs[i], f"(CASE WHEN pk.k{i} IN ('array', 'object') THEN pa.a{i} END)") for i in nested}
    steps = {
        "px": {f"x{i}": sql_get(v, s.name) for i, s in enumerate(specs)},
        "pk": {f"k{i}": sql_kind(f"px.x{i}") for i in range(len(specs))},
        "pa": {f"a{i}": sql_elements(f"px.x{i}", f"pk.k{i}") for i in listed},
        "pf": firsts,
        "pt": values,
    }
    for name, columns in reversed(steps.items()):
        sql = sql_let(name, columns, sql) if columns else sql
    return sql


def typed_document(mapping: Mapping, v: str = "v", with_doc: bool = True, raw: str | None = None, schema: str | None = None) -> str:
    """SQL that types the parsed document ``v``: a struct of ``bad``, the first untypable path, and ``doc``.

    A document whose schema shows that all its values are well typed is read at once; only others, and
    those with dates or numbers out of range, are looked at field by field. ``doc`` is left out unless
    ``with_doc``. ``raw`` names the column of the documents' JSON text, which has the digits of very long integers,
    and ``schema`` one that holds the schema of ``v``, if there is any.
    """
    if not mapping.document_fields:
        return _result(mapping, "NULL", [] if with_doc else None)
    by_field = _typed_by_field(mapping, v, with_doc, raw)
    whole = FieldSpec(mapping.name, "object", mapping.document_fields)
    form = plain_form(whole)
    if form is None:
        return by_field
    pattern, read_as = form
    fits = f"{schema or f'schema_of_variant({v})'} RLIKE {sql_string(f'^{pattern}$')}"
    if not with_doc:
        whole = in_doubt(whole)
        if whole is None:
            return f"CASE WHEN {fits} THEN {_result(mapping, 'NULL', None)} ELSE {by_field} END"
        read_as = plain_form(whole)[1]
    read = f"CASE WHEN {fits} THEN try_variant_get({v}, '$', '{read_as}') END"
    misfit = refined(whole, "pd.d")[1]
    values = [refined(spec, f"pd.d.`{spec.name}`", 1)[0] for spec in mapping.document_fields] if with_doc else None
    plain = _result(mapping, "NULL", values)
    return sql_let("pd", {"d": read}, f"CASE WHEN pd.d IS NOT NULL AND NOT {misfit} THEN {plain} ELSE {by_field} END")


def type_documents(
    df: DataFrame,
    mapping: Mapping,
    v: str = "v",
    out: str = "doc",
    bad: str = "bad_field",
    only_where: str | None = None,
    raw: str | None = None,
) -> DataFrame:
    """Add ``out`` (typed struct of the document fields) and ``bad`` (first untypable path or null).

    ``only_where`` (SQL) restricts the work to matching rows; others get nulls. ``raw`` is as in
    :func:`typed_document`.
    """
    typed = typed_document(mapping, f"`{v}`", raw=raw)
    df = df.withColumn("__typed", F.expr(fenced_sql(f"CASE WHEN {only_where or 'true'} THEN {typed} END")))
    return df.withColumns({out: F.col("__typed.doc"), bad: F.col("__typed.bad")}).drop("__typed")
