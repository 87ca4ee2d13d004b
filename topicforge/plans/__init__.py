"""Jobs and reports over an ingestion workload, each a function of (spark, tables folder)."""
