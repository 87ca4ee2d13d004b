"""Shared fixtures: a local session and small message tables built by the tests."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.001")
MEDIUM = os.path.join(DATA_DIR, "sf0.01")

MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary"
)
T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("topicforge-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def message(topic, partition, offset, payload, seconds=None, key=None):
    """A message row; ``payload`` is text (encoded as UTF-8), bytes, or None."""
    if isinstance(payload, str):
        payload = payload.encode("utf-8")
    if isinstance(key, str):
        key = key.encode("utf-8")
    ts = T0 + timedelta(seconds=offset if seconds is None else seconds)
    return (topic, partition, offset, ts, 0, key, payload)


@pytest.fixture()
def make_tables(spark, tmp_path):
    """Write a tables folder holding the given messages and the standard contracts and mappings."""

    def build(rows, extra: dict | None = None) -> str:
        folder = tmp_path / "tables"
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(folder / "messages.parquet"))
        for name in ("field_contracts", "index_mappings"):
            spark.read.parquet(f"{SMALL}/{name}.parquet").write.parquet(str(folder / f"{name}.parquet"))
        for name, df in (extra or {}).items():
            df.write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return build
