"""Field contracts: which top-level fields a topic's messages may carry and which are required.

A contract is configuration, not data: a handful of rows per topic. It is read once on the
driver and compiled into Column expressions, so the per-message checks need no join and
no shuffle. The row count is checked before collecting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Largest configuration table the driver accepts; a contract table is a few rows per topic.
MAX_CONFIG_ROWS = 100_000

JSON_TYPES = ("string", "number", "array", "any")


@dataclass(frozen=True)
class ContractField:
    name: str
    ordinal: int
    json_type: str
    required: bool


@dataclass(frozen=True)
class Contract:
    """The allowed fields of one topic, in check order."""

    topic: str
    fields: tuple[ContractField, ...]

    @property
    def allowed(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def required(self) -> list[ContractField]:
        return [f for f in self.fields if f.required]


# Contract of the countries topic: the fields every country document must carry.
COUNTRIES = Contract(
    "countries",
    (
        ContractField("name", 1, "string", True),
        ContractField("capital", 2, "string", True),
        ContractField("population", 3, "number", True),
    ),
)


def collect_config(df: DataFrame, what: str) -> list:
    """Collect a small configuration table, refusing one that is not small."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not configuration")
    return rows


def load_contracts(field_contracts: DataFrame) -> dict[str, Contract]:
    """Compile the contract table (contract, field, ordinal, json_type, required) by topic."""
    rows = collect_config(
        field_contracts.select("contract", "field", "ordinal", "json_type", "required"), "field_contracts"
    )
    # Rows repeating a (contract, field) are copies; keep one.
    unique = {(r.contract, r.field): r for r in rows}
    by_topic: dict[str, list[ContractField]] = {}
    for r in unique.values():
        if r.json_type not in JSON_TYPES:
            raise ValueError(f"contract {r.contract}: unknown json_type {r.json_type!r} for {r.field!r}")
        by_topic.setdefault(r.contract, []).append(
            ContractField(r.field, int(r.ordinal), r.json_type, bool(r.required))
        )
    return {
        topic: Contract(topic, tuple(sorted(fields, key=lambda f: (f.ordinal, f.name))))
        for topic, fields in sorted(by_topic.items())
    }
