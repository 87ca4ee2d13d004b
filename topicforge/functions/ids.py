"""Document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fallback_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable id from the message's coordinates: hex SHA-256 of 'topic:partition:offset'."""
    return F.sha2(F.concat_ws(":", topic, partition.cast("string"), offset.cast("string")), 256)


def document_id(id_text: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Lower-cased id field text (Unicode lower case, untrimmed), else the coordinate fallback."""
    return F.coalesce(F.lower(id_text), fallback_id(topic, partition, offset))
