"""Reference SQL (DuckDB dialect) of the reports whose result plain SQL states exactly.

Each statement lives beside its job and reads the tables registered as views under their own
names, returning the same columns as the job of the same name.
"""

from __future__ import annotations
from topicforge.plans.offsets import (
    CONSUMER_LAG_SQL,
    LATE_MESSAGE_REPORT_SQL,
    OFFSET_GAPS_SQL,
    PARTITION_OFFSET_RANGES_SQL,
)
from topicforge.plans.validation import DEDUPE_REPLAYED_MESSAGES_SQL, RECEIVED_COUNT_SQL

ORACLE_SQL = {
    "received_count": RECEIVED_COUNT_SQL,
    "dedupe_replayed_messages": DEDUPE_REPLAYED_MESSAGES_SQL,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
}
