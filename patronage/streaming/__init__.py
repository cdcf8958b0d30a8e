"""Structured Streaming jobs: exactly-once landing ingestion, a continuously deduplicated table,
and running monitors over the customers table read as a stream."""
