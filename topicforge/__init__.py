"""topicforge: validated, restartable ingestion of JSON message streams into typed, keyed tables.

The library reads a message export (or a live topic), checks every payload against a
field contract, types accepted documents by an index mapping, upserts the latest
document per id, and answers range and top-k searches over the resulting tables.
Every step is a DataFrame transformation, so the same code runs as a batch job over a
Parquet export and as a Structured Streaming query over a topic.
"""

__version__ = "0.1.0"
