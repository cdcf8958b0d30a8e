"""patronage: customer-record ingestion, validation, deduplication and reporting on Spark.

Batches of customer records land as CSV (or JSON Lines) files in dated landing
folders. This package parses and validates them, appends them to a customers
table, keeps the newest row per email, and publishes daily summary and
top-profession snapshots. Every transform is a DataFrame-to-DataFrame function
so Catalyst can prune columns, push filters down and pick the physical plan.
"""

__version__ = "0.1.0"
