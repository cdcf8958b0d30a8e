"""Running reports over the customers table read as a stream, run until caught up.

Each plan streams ``customer_rows`` under ``root``, keeps its state in a fresh
checkpoint under the session's checkpoint folder, publishes each complete
result into a catalog table, and returns that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.common import scratch_database
from patronage.streaming import monitors
from patronage.streaming.sources import table_stream


def _run(spark: SparkSession, root: str, build, purpose: str, finish=None) -> DataFrame:
    db, home = scratch_database(spark, purpose)
    report = build(table_stream(spark, root, "customer_rows"))
    result = f"{db}.result"
    monitors.publish_complete(report, result, f"{home}/result", f"{home}/checkpoint", finish)
    spark.catalog.refreshTable(result)
    return spark.table(result)


def stream_running_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer count and mean age kept current while the table streams in."""
    return _run(spark, root, monitors.running_summary, "running-summary")


STREAM_RUNNING_SUMMARY_SQL = """
SELECT COUNT(*) AS total_customers, AVG(age) AS avg_age FROM customer_rows WHERE created_at IS NOT NULL
"""


def stream_top_professions(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most frequent jobs kept current while the table streams in."""
    return _run(
        spark, root, monitors.running_profession_counts, "running-top", lambda df: monitors.top_of_counts(df, k)
    )


STREAM_TOP_PROFESSIONS_SQL = """
SELECT job AS profession, COUNT(*) AS profession_count FROM customer_rows WHERE job IS NOT NULL
GROUP BY job ORDER BY profession_count DESC, profession LIMIT 10
"""


def stream_duplicate_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Number of repeated email values seen so far while the table streams in."""
    return _run(spark, root, monitors.rows_by_email, "duplicate-monitor", monitors.repeated_emails)


STREAM_DUPLICATE_MONITOR_SQL = """
SELECT COUNT(*) AS duplicate_count FROM (SELECT email FROM customer_rows GROUP BY email HAVING COUNT(*) > 1)
"""


def stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per UTC clock hour of creation while the table streams in."""
    return _run(spark, root, monitors.hourly_counts, "hourly-counts")


STREAM_HOURLY_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', created_at AT TIME ZONE 'UTC')) AS window_start,
       timezone('UTC', date_trunc('hour', created_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AS window_end,
       COUNT(*) AS rows
FROM customer_rows WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def stream_daily_distinct_emails(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct emails per creation date while the table streams in."""
    return _run(spark, root, monitors.daily_distinct_emails, "daily-emails")


STREAM_DAILY_DISTINCT_EMAILS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date, COUNT(DISTINCT email) AS emails
FROM customer_rows WHERE created_at IS NOT NULL GROUP BY 1
"""
