"""The whole daily cycle by one command: load a landing date, deduplicate if an email repeats, publish both reports.

Every date's outcome is stored in a table of runs, once after loading and once
after publishing. A cycle that was stopped goes on from there; a load or
report that was stopped halfway replaces what it had written. A date without batch
files is published too, since the reports describe the table of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators import reports
from patronage.plans import jobs
from patronage.sinks import tables
from patronage.sources import landing

RUN_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("avg_age", T.DoubleType()),
    ]
)


def load_day(
    spark: SparkSession, objects: DataFrame, lines: DataFrame, day: dt.date, table: str, home: str, quarantine_table: str
) -> tuple[str, int]:
    """Load one landing date and deduplicate if an email repeats; returns what happened and the number of loaded rows.

    Malformed lines go to ``quarantine_table`` with the reason. A date without batch files leaves the customers table as it is.
    """
    landed = landing.landed_on(objects, [day])
    if landing.list_landing_files(landed, [day]).isEmpty():
        return "skipped", 0
    load = f"day-{day}"
    jobs.load_setting_aside(landed, lines, table, quarantine_table, home, load)
    loaded = spark.table(table).where(F.col(tables.LOAD_COLUMN) == load).count()
    return "deduplicated" if jobs.deduplicate_if_repeated(spark, table) else "loaded", loaded


def replay_daily_runs(
    spark: SparkSession, objects: DataFrame, lines: DataFrame, first: dt.date | str, last: dt.date | str, table: str, home: str,
    runs_table: str = "daily_runs", quarantine_table: str = "customers_quarantine",
    summary_table: str = "customer_aggregates", professions_table: str = "top_professions",
) -> DataFrame:
    """Run the daily cycle for every date from ``first`` to ``last`` that has no outcome in ``runs_table`` yet.

    ``objects`` and ``lines`` describe the landing zone. Tables that don't exist are created under ``home``. Returns the outcomes of
    the dates: ``snapshot_date, status`` (skipped, loaded or deduplicated), ``loaded_rows, table_rows, total_customers, avg_age``.
    """
    first, last = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    between = F.col("snapshot_date").between(F.lit(first), F.lit(last))
    tables.create_table(spark, runs_table, RUN_SCHEMA, f"{home}/{runs_table}")
    outcomes = {r["snapshot_date"]: r for r in spark.table(runs_table).where(between).collect()}  # one row a day

    def note(*outcome) -> None:
        tables.replace_snapshot(spark.createDataFrame([outcome], RUN_SCHEMA), runs_table, outcome[0])

    def run(day: dt.date, outcome: tuple | None) -> None:
        loaded = None if outcome else load_day(spark, objects, lines, day, table, home, quarantine_table)
        profile = reports.job_profile(spark.table(table)).persist()  # read once: for the row count, and by publish_snapshot
        try:
            if loaded:
                outcome = (day, *loaded, profile.agg(F.sum("rows")).first()[0] or 0, None, None)
                note(*outcome)  # without published figures: a stopped cycle goes on from here
            jobs.publish_snapshot(spark, table, day, home, summary_table, professions_table)
        finally:
            profile.unpersist()
        published = spark.table(summary_table).where(F.col("snapshot_date") == F.lit(day)).first()
        note(*outcome[:4], published["total_customers"], published["avg_age"])

    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    files = landing.landed_on(objects, [d for d in days if d not in outcomes]).where(landing.is_csv_batch())
    lines = lines.join(files, "file_id", "left_semi").persist()  # so that not every date reads the landing zone anew
    try:
        for day in days:
            if day not in outcomes or outcomes[day]["total_customers"] is None:
                run(day, outcomes.get(day))
    finally:
        lines.unpersist()
    return spark.table(runs_table).where(between)
