"""Exactly-once ingestion of landing files, and a table kept at the newest row per email.

The file source's checkpoint records every object taken, and a micro-batch that
runs again replaces the rows it wrote before; together a file is loaded once
however often the job stops and restarts. Malformed lines go to a quarantine
table and never stop the stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from patronage.plans import jobs
from patronage.sinks import tables
from patronage.sources import batches
from patronage.streaming.runner import run
from patronage.streaming.sources import landing_line_stream, landing_object_stream

CSV_BATCH_GLOB = "data_*.csv"
JSON_BATCH_GLOB = "data_*.json"


def csv_record_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed lines of arriving CSV batches: record columns, provenance and reject reason."""
    lines = landing_line_stream(landing_object_stream(spark, landing_root, CSV_BATCH_GLOB, max_files_per_trigger))
    record_lines = lines.where((lines["line_no"] > 1) & (lines["line"] != ""))
    return batches.parse_record_lines(record_lines)


def json_record_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed non-empty lines of arriving JSON Lines batches, with provenance and reject reason."""
    lines = landing_line_stream(landing_object_stream(spark, landing_root, JSON_BATCH_GLOB, max_files_per_trigger))
    return batches.parse_json_lines(lines.where(lines["line"] != ""))


def load_name(checkpoint: str, batch_id: int) -> str:
    """Name of a micro-batch's rows: the same whenever the batch runs again, and no other stream's."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def store_stream(
    parsed: DataFrame,
    table: str,
    quarantine_table: str,
    home: str,
    checkpoint: str,
    every: str | None = None,
    keep_bad: bool = False,
):
    """Append a stream of parsed lines to catalog tables: records to one, malformed lines to the other.

    With ``keep_bad`` a malformed line is also a record, with NULL for what can't be read.

    Each micro-batch is parsed once and written as a load of its own, named by
    the checkpoint folder and the batch number. A micro-batch that runs again
    after a crash, even one between the two writes, replaces its own rows, so
    every line is stored once.
    """
    jobs.create_parsed_tables(parsed, table, quarantine_table, home)

    def store(batch: DataFrame, batch_id: int) -> None:
        jobs.store_parsed(batch, table, quarantine_table, home, load_name(checkpoint, batch_id), keep_bad)

    query = run(parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), every)
    for name in (table, quarantine_table):
        parsed.sparkSession.catalog.refreshTable(name)
    return query


def ingest_new_files(
    spark: SparkSession,
    landing_root: str,
    table: str,
    quarantine_table: str,
    home: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Append the records of every newly landed CSV batch to ``table``, exactly once; bad lines to ``quarantine_table``.

    By default runs until all landed files are taken; call it again (same
    checkpoint) to take files landed since. With ``every`` (e.g. ``"1 minute"``)
    the query keeps running and is returned. Tables that don't exist are created under ``home``.
    """
    parsed = csv_record_stream(spark, landing_root, max_files_per_trigger)
    return store_stream(parsed, table, quarantine_table, home, checkpoint, every)


def ingest_json_files(
    spark: SparkSession,
    landing_root: str,
    table: str,
    quarantine_table: str,
    home: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Like :func:`ingest_new_files` for JSON Lines batches.

    Every non-empty line is a record of ``table``, with NULL for what can't be
    read. Malformed lines (not JSON, or an age or time that cannot be typed)
    also go to ``quarantine_table`` with the reason.
    """
    parsed = json_record_stream(spark, landing_root, max_files_per_trigger)
    return store_stream(parsed, table, quarantine_table, home, checkpoint, every, keep_bad=True)


def maintain_latest_records(
    records: DataFrame,
    table: str,
    checkpoint: str,
    keys: tuple[str, ...] = ("email",),
    every: str | None = None,
):
    """Keep catalog table ``table`` at the newest row per key while ``records`` (a stream) flows in.

    Each micro-batch is merged into the table (only the keys it touches are
    re-ranked) and the table is replaced atomically. A late record is never
    rejected; it wins only if newer. Merging is idempotent, so a micro-batch
    replayed after a crash changes nothing. Each micro-batch rewrites the
    table, so triggers should be infrequent (the default run takes everything
    available as one micro-batch).
    """
    spark = records.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        jobs.merge_into_latest(batch.sparkSession, table, batch, keys)
        spark.catalog.refreshTable(table)

    return run(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), every)


def maintain_latest(
    spark: SparkSession,
    landing_root: str,
    table: str,
    quarantine_table: str,
    home: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    every: str | None = None,
):
    """Keep catalog table ``table`` at the newest row per email while CSV batches land.

    Malformed lines go to ``quarantine_table``, created under ``home`` if absent.
    """
    parsed = csv_record_stream(spark, landing_root, max_files_per_trigger)
    tables.create_load_table(spark, quarantine_table, batches.bad_lines(parsed).schema, home)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            tables.replace_load(batches.bad_lines(batch), quarantine_table, load_name(checkpoint, batch_id))
            jobs.merge_into_latest(batch.sparkSession, table, batches.good_records(batch))
        finally:
            batch.unpersist()

    query = run(parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), every)
    for name in (table, quarantine_table):
        spark.catalog.refreshTable(name)
    return query
