"""Structured Streaming jobs: continuous ingest, live counters, live batching."""
