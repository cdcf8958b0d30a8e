"""Moving a customers table from batch loads to continuous file intake, with every file loaded once.

A table of claims names the files that each batch load takes, before it takes
them. A load that was stopped is done again for just those files, and the
stream passes over all claimed files, which still lie in the landing zone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans import jobs
from patronage.sinks import tables
from patronage.sources.landing import is_csv_batch
from patronage.streaming import ingest


def _loads(spark: SparkSession, table: str) -> set[str]:
    """Names of the loads that a table has a partition for."""
    if not spark.catalog.tableExists(table):
        return set()
    return {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def load_claimed(
    spark: SparkSession, objects: DataFrame, lines: DataFrame, last: dt.date | str, table: str, quarantine_table: str,
    home: str, claims_table: str,
) -> None:
    """Load the CSV batches landed up to ``last`` that no earlier call has loaded, after finishing any stopped load.

    Good records are appended to ``table``, malformed lines with reasons to ``quarantine_table``. Tables that don't exist
    are created under ``home``. Deduplicating ``table`` in between does no harm.
    """
    files = objects.where(is_csv_batch()).withColumn("source_file", F.col("file_name"))
    claim = files.select("ds", "source_file").distinct()
    tables.create_load_table(spark, claims_table, claim.schema, f"{home}/claims")

    def load(name: str) -> None:
        claimed = spark.table(claims_table).where(F.col(tables.LOAD_COLUMN) == name)
        taken = files.join(claimed, ["ds", "source_file"], "left_semi").select(*objects.columns)
        jobs.load_setting_aside(taken, lines, table, quarantine_table, home, name)

    # Malformed lines are stored last, so a load without a partition for them was stopped.
    for name in sorted(_loads(spark, claims_table) - _loads(spark, quarantine_table)):
        load(name)
    fresh = claim.where(F.col("ds") <= F.lit(str(last)).cast("date"))
    fresh = fresh.join(spark.table(claims_table), ["ds", "source_file"], "left_anti")
    if not fresh.isEmpty():
        name = f"batch-{uuid.uuid4().hex[:12]}"
        tables.replace_load(fresh, claims_table, name)
        load(name)


def ingest_unclaimed(
    spark: SparkSession, landing_root: str, table: str, quarantine_table: str, home: str, checkpoint: str, claims_table: str,
    max_files_per_trigger: int | None = None, every: str | None = None,
):
    """Like :func:`ingest.ingest_new_files`, but passes over files that :func:`load_claimed` has taken.

    Start it once the batch loads have ended: a file that both could take must be claimed before the stream meets it.
    """
    parsed = ingest.csv_record_stream(spark, landing_root, max_files_per_trigger)
    unclaimed = parsed.join(spark.table(claims_table).drop(tables.LOAD_COLUMN), ["ds", "source_file"], "left_anti")
    return ingest.store_stream(unclaimed.select(*parsed.columns), table, quarantine_table, home, checkpoint, every)
