"""Entry points: one function per job, each taking a session and the folder holding the tables.

Reports are built lazily; jobs that keep tables write them when called and return what they wrote. The
folder must hold the Parquet tables ``messages``, ``field_contracts``, ``index_mappings`` and, for the jobs that
read them, ``stored_docs``, ``bulk_responses``, ``offset_commits``, ``search_log``, ``text_searches`` and the
next generation of contracts and mappings.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from topicforge.plans import batches, documents, generations, history, offsets, relations, search, streams, text_search, validation
from topicforge.plans.workload import Workload
from topicforge.session import work_root


def over_tables(job: Callable[..., DataFrame], *args: str) -> Callable[[SparkSession, str], DataFrame]:
    """``job``, which takes a :class:`Workload`, as a function of the session and the tables folder."""

    @wraps(job)
    def run(spark: SparkSession, root: str) -> DataFrame:
        return job(Workload(spark, root), *args)

    return run


received_count = over_tables(validation.received_count)
validation_counts = over_tables(validation.validation_counts)
dedupe_replayed_messages = over_tables(validation.dedupe_replayed_messages)
decode_payloads = over_tables(validation.decode_payloads)
parse_messages = over_tables(validation.parse_messages)
unknown_field_report = over_tables(validation.unknown_field_report)
required_field_check = over_tables(validation.required_field_check)
classify_messages = over_tables(validation.classify_messages)
skip_empty_documents = over_tables(validation.skip_empty_documents)
normalize_accepted_json = over_tables(validation.normalize_accepted_json)
message_audit_log = over_tables(validation.keep_audit_log)
document_ids = over_tables(documents.document_ids)
latest_per_id = over_tables(documents.latest_per_id)
most_updated_documents = over_tables(documents.most_updated_documents)
case_collision_report = over_tables(documents.case_collision_report)
key_id_mismatch = over_tables(documents.key_id_mismatch)
approx_distinct_ids = over_tables(documents.approx_distinct_ids)
reject_quarantine = over_tables(documents.keep_rejects)
reject_reason_summary = over_tables(documents.reject_reason_summary)
ingest_all_topics = over_tables(documents.ingest_all_topics)
table_stats = over_tables(documents.table_stats)
compact_change_log = over_tables(documents.compact_change_log)
table_as_of = over_tables(documents.table_as_of)
merge_into_stored_index = over_tables(documents.merge_into_stored_index)
search_all = over_tables(search.search_all)
range_filter = over_tables(search.range_filter)
keyword_sort_topk = over_tables(search.keyword_sort_topk)
country_range_search = over_tables(search.country_range_search)
search_page = over_tables(search.search_page)
partition_offset_ranges = over_tables(offsets.partition_offset_ranges)
offset_gaps = over_tables(offsets.offset_gaps)
consumer_lag = over_tables(offsets.consumer_lag)
late_message_report = over_tables(offsets.late_message_report)
resume_ingest_after_stop = over_tables(offsets.resume_ingest_after_stop)
approx_top_keys = over_tables(offsets.approx_top_keys)
count_batches = over_tables(batches.count_batches)
timeout_batches = over_tables(batches.timeout_batches)
count_or_timeout_batches = over_tables(batches.count_or_timeout_batches)
stamp_lineage = over_tables(batches.stamp_lineage)
ingest_countries = over_tables(documents.ingest, "countries")
ingest_flowers = over_tables(documents.ingest, "flowers")
ingest_inventory = over_tables(documents.ingest, "inventory")
ingest_purchase_orders = over_tables(documents.ingest, "purchase_orders")
ingest_customers = over_tables(documents.ingest, "customers")
ingest_employees = over_tables(documents.ingest, "employees")
ingest_singers = over_tables(documents.ingest, "singers")
stream_ingest_countries = over_tables(streams.stream_ingest_countries)
stream_validation_counts = over_tables(streams.stream_validation_counts)
ingest_rate_per_minute = over_tables(streams.ingest_rate_per_minute)
stream_count_or_timeout_batches = over_tables(streams.stream_count_or_timeout_batches)
batch_range_search = over_tables(search.batch_range_search)
redundant_writes = over_tables(documents.redundant_writes)
reindex_with_next_mapping = over_tables(generations.reindex_with_next_mapping)
reject_replay = over_tables(generations.reject_replay)
employee_reporting_lines = over_tables(relations.employee_reporting_lines)
dangling_references = over_tables(relations.dangling_references)
build_order_line_index = over_tables(relations.build_order_line_index)
stream_ingest_all_topics = over_tables(streams.stream_ingest_all_topics)
id_field_history = over_tables(history.id_field_history)
search_log_latency = over_tables(history.search_log_latency)
full_text_search = over_tables(text_search.full_text_search)
