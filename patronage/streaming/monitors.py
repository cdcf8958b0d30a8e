"""Running reports over the customers table read as a stream.

The state of each report is kept by Spark in the checkpoint, so a restarted
query resumes its counts. No watermark is set: a record is never dropped for
arriving late, and the state is what the report needs and no more (one row per
hour, per date, per job, or per email for the duplicate monitor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import utc_date
from patronage.sinks import tables
from patronage.streaming.runner import run


def running_summary(records: DataFrame) -> DataFrame:
    """Rows with a creation time and their mean age, over all rows seen so far."""
    timed = records.where(F.col("created_at").isNotNull())
    return timed.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("age").alias("_age_sum"),
        F.count("age").alias("_age_n"),
    ).select(
        "total_customers",
        F.when(F.col("_age_n") > 0, F.col("_age_sum").cast("double") / F.col("_age_n")).alias("avg_age"),
    )


def running_profession_counts(records: DataFrame) -> DataFrame:
    """Rows per non-NULL job over all rows seen so far."""
    return (
        records.where(F.col("job").isNotNull())
        .groupBy(F.col("job").alias("profession"))
        .agg(F.count(F.lit(1)).alias("profession_count"))
    )


def top_of_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest counts of a (complete) count table; ties go to the smaller value."""
    return counts.orderBy(F.col("profession_count").desc(), F.col("profession")).limit(k)


def hourly_counts(records: DataFrame) -> DataFrame:
    """Rows per UTC clock hour of creation, late rows included."""
    return (
        records.where(F.col("created_at").isNotNull())
        .groupBy(F.window("created_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "rows",
        )
    )


def daily_distinct_emails(records: DataFrame) -> DataFrame:
    """Exact distinct emails per UTC creation date; dates whose rows lack emails count 0.

    Streaming deduplication keeps each (date, email) pair once in state, and a
    count over the deduplicated stream gives the exact number.
    """
    pairs = records.where(F.col("created_at").isNotNull()).select(
        utc_date("created_at").alias("created_date"), "email"
    )
    return (
        pairs.dropDuplicates(["created_date", "email"])
        .groupBy("created_date")
        .agg(F.count("email").alias("emails"))
    )


def rows_by_email(records: DataFrame) -> DataFrame:
    """Rows per email value (NULL as one) over all rows seen so far."""
    return records.groupBy("email").agg(F.count(F.lit(1)).alias("rows"))


def repeated_emails(counts: DataFrame) -> DataFrame:
    """Number of email values seen in more than one row, from a (complete) count table; it never decreases."""
    return counts.where(F.col("rows") > 1).agg(F.count(F.lit(1)).alias("duplicate_count"))


def publish_complete(
    report: DataFrame, table: str, home: str, checkpoint: str, finish=None, every: str | None = None
):
    """Run a running report and keep catalog table ``table`` holding its latest complete result.

    Each micro-batch's complete result (reshaped by ``finish``, for example
    to keep the top ten) replaces the table as a new version, so a reader sees
    one whole result, never a half-written one. The table is created under
    ``home`` on the first batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        session = out.sparkSession
        if not session.catalog.tableExists(table):
            tables.create_table(session, table, out.schema, home)
        tables.replace_table(out.repartition(1), table)

    writer = report.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return run(writer, every)
