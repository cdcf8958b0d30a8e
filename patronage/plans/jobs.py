"""End-to-end jobs over catalog tables: load and validate, deduplicate, publish snapshots, expire.

These are plain functions a scheduler calls; each decides what to run with a
few small driver-side checks (is there a file, is there a repeated key) and
leaves all row work to Spark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators import dedupe, quality, reports, retention
from patronage.schema import TABLE_COLUMNS
from patronage.sinks import tables
from patronage.sources import batches, landing

#: Up to so many repeated keys are sent to every executor as a list of hashes (some 100 MB), to leave all other rows in place.
MAX_LISTED_KEYS = 2_000_000
#: Up to so many emails of inactive customers are sent to every executor as they are (some 50 MB), for the same reason.
MAX_LISTED_EMAILS = 500_000


@dataclass
class LoadReport:
    """Outcome of :func:`load_and_validate`."""

    status: str  # skipped, loaded, deduplicated or failed
    duplicate_count: int | None = None
    error: str | None = None


def batch_records(objects: DataFrame, lines: DataFrame, dates: Sequence[str], strict: bool = True) -> DataFrame:
    """Records of the CSV batches of ``dates``; ``strict`` fails on any malformed line."""
    parsed = batches.parse_record_lines(batches.batch_record_lines(landing.landed_on(objects, dates), lines))
    return batches.strict_records(parsed) if strict else batches.good_records(parsed)


def append_batches(
    objects: DataFrame, lines: DataFrame, dates: Sequence[str], table: str, home: str | None = None
) -> None:
    """Append the dates' parsed CSV batches to ``table`` (created under ``home`` if absent), no dedup.

    A malformed line fails the append and the table stays as it was.
    """
    tables.append_table(batch_records(objects, lines, dates), table, home)


def load_setting_aside(
    objects: DataFrame, lines: DataFrame, table: str, quarantine_table: str, home: str, load: str
) -> None:
    """Load every CSV batch: good records to ``table``, malformed lines with reasons to ``quarantine_table``.

    A bad line never fails the load. Both tables are created under ``home`` if
    absent. Running the load named ``load`` again replaces its own rows.
    """
    store_parsed(batches.parse_record_lines(batches.batch_record_lines(objects, lines)), table, quarantine_table, home, load)


def store_parsed(
    parsed: DataFrame, table: str, quarantine_table: str, home: str, load: str, keep_bad: bool = False
) -> None:
    """Write the good records and the malformed lines of one load to their tables, from one parse.

    With ``keep_bad`` a malformed line is also a record, with NULL for what can't be read.
    """
    create_parsed_tables(parsed, table, quarantine_table, home)
    parsed = parsed.persist()
    try:
        records = parsed.select(*TABLE_COLUMNS) if keep_bad else batches.good_records(parsed)
        tables.replace_load(records, table, load)
        tables.replace_load(batches.bad_lines(parsed), quarantine_table, load)
    finally:
        parsed.unpersist()


def create_parsed_tables(parsed: DataFrame, table: str, quarantine_table: str, home: str) -> None:
    """Create the tables that ``store_parsed`` fills, if absent."""
    spark = parsed.sparkSession
    tables.create_load_table(spark, table, batches.good_records(parsed).schema, f"{home}/records")
    tables.create_load_table(spark, quarantine_table, batches.bad_lines(parsed).schema, f"{home}/quarantine")


def remove_duplicates(
    spark: SparkSession, table: str, keys: Sequence[str] = ("email",), repeated_keys: DataFrame | None = None
) -> None:
    """Rewrite ``table`` to its newest whole row per key (NULL keys collapse to one row).

    Where few keys repeat, as after each daily load of a deduplicated table,
    only their rows are shuffled and ranked. Those keys are found by hash: a key that
    shares the hash of another is ranked as well, which changes nothing. A caller that knows all keys held by more than one row
    gives them as ``repeated_keys``, and the table isn't searched for them again.
    """
    rows = spark.table(table).withColumn("_hash", F.xxhash64(*keys))
    if repeated_keys is None:
        repeated = rows.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash").persist()
    else:
        repeated = repeated_keys.select(F.xxhash64(*keys).alias("_hash")).persist()
    try:
        if repeated.count() > MAX_LISTED_KEYS:
            tables.replace_table(dedupe.dedupe_latest(spark.table(table), keys), table)
            return
        listed = F.broadcast(repeated)
        ranked = dedupe.dedupe_latest(rows.join(listed, "_hash", "left_semi").drop("_hash"), keys)
        tables.replace_table(ranked, table, unchanged=rows.join(listed, "_hash", "left_anti").drop("_hash"))
    finally:
        repeated.unpersist()


def deduplicate_if_repeated(spark: SparkSession, table: str) -> int:
    """Rewrite ``table`` to its newest row per email if an email repeats; returns how many emails repeated.

    The repeated emails are looked up once, for the check and for the rewrite.
    """
    rows = spark.table(table)
    repeated = quality.duplicate_keys(rows).persist()
    try:
        count = int(quality.duplicate_gate(rows).first()["duplicate_count"])  # counts the persisted emails
        if count:
            remove_duplicates(spark, table, repeated_keys=repeated)
        return count
    finally:
        repeated.unpersist()


def load_and_validate(
    spark: SparkSession,
    objects: DataFrame,
    lines: DataFrame,
    dates: Sequence[str],
    table: str,
    home: str | None = None,
    raise_on_failure: bool = True,
) -> LoadReport:
    """Load the dates' CSV batches, count repeated emails, and deduplicate only when one repeats.

    Skips when the dates hold no batch file. A malformed line fails the append
    and leaves the table unchanged. The duplicate check covers the whole table.
    """
    files = landing.list_landing_files(objects, dates)
    if files.isEmpty():
        return LoadReport("skipped")
    try:
        append_batches(objects, lines, dates, table, home)
    except Exception as exc:
        if raise_on_failure or not batches.is_malformed_line_error(exc):
            raise
        return LoadReport("failed", error=str(exc).splitlines()[0] if str(exc) else repr(exc))
    count = deduplicate_if_repeated(spark, table)
    return LoadReport("deduplicated" if count else "loaded", count)


def publish_snapshot(
    spark: SparkSession,
    source_table: str,
    as_of: dt.date | str,
    home: str,
    summary_table: str = "customer_aggregates",
    professions_table: str = "top_professions",
    k: int = 10,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
) -> None:
    """Compute the day's summary and top professions from one table state and replace that day's slices.

    Both reports come from one pass over the customers table that keeps one
    row per job value; that small result is cached, so the table is scanned
    once and both reports describe the same table state. Rerunning a date
    replaces it. With ``jdbc_url`` the same rows also replace the day's rows
    of the relational serving tables of the same names, one transaction per
    table.
    """
    from patronage.sinks.jdbc import export_snapshot_jdbc

    tables.ensure_snapshot_tables(spark, home, summary_table, professions_table)
    profile = reports.job_profile(spark.table(source_table)).cache()
    try:
        summary = reports.summary_from_profile(profile, as_of)
        top = reports.top_professions_from_profile(profile, as_of, k)
        tables.replace_snapshot(summary, summary_table, as_of)
        tables.replace_snapshot(top, professions_table, as_of)
        if jdbc_url:
            for report, name in ((summary, summary_table), (top, professions_table)):
                export_snapshot_jdbc(report, jdbc_url, name.split(".")[-1], as_of, jdbc_properties)
    finally:
        profile.unpersist()


def expire_landing_partitions(
    spark: SparkSession, landing_tables: Sequence[str], as_of: dt.date | str, days: int = 365
) -> list[str]:
    """Take landing dates that lie ``days`` or more before ``as_of`` out of the landing tables.

    ``landing_tables`` are external tables partitioned by ``ds``: the files of a
    dropped partition stay until whoever owns the storage deletes them. A managed table is
    refused, since it would delete them at once. Only the partition list (one entry per
    landing day) comes to the driver. Returns the dropped dates.
    """
    for name in landing_tables:
        if not tables.is_external(spark, name):
            raise ValueError(f"{name} is a managed table: dropping its partitions would delete their files")
    cutoff = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days)
    dropped: set[str] = set()
    for name in landing_tables:
        parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
        expired = [p.split("=", 1)[1] for p in parts if dt.date.fromisoformat(p.split("=", 1)[1]) <= cutoff]
        if expired:
            specs = ", ".join(f"PARTITION (ds = DATE '{d}')" for d in expired)
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
            dropped.update(expired)
    return sorted(dropped)


def merge_into_latest(
    spark: SparkSession, table: str, source: DataFrame, keys: Sequence[str] = ("email",)
) -> None:
    """Upsert ``source`` into a newest-row-per-key table: new keys inserted, a row replaced only by a newer one.

    In a table made by :func:`tables.create_email_table` only the parts that hold
    an email of ``source`` are read and written. Any other table is rewritten, but only keys of ``source`` are
    ranked again: rows of other keys pass through an anti join. NULL keys match NULL. Merging the same rows again changes no row.
    """
    keys = list(keys)
    source = tables.in_columns_of(source, table).persist()
    try:
        target = spark.table(table)
        if tables.EMAIL_PART in target.columns and keys == ["email"]:
            parts = [r[0] for r in source.select(tables.EMAIL_PART).distinct().collect()]  # at most the table's number of parts
            if parts:
                current = target.where(F.col(tables.EMAIL_PART).isin(parts))
                tables.replace_partitions(dedupe.dedupe_latest(current.unionByName(source), keys), table, parts)
            return
        source_keys = source.select(*[F.col(k).alias(f"_src_{k}") for k in keys]).distinct()
        cond = F.lit(True)
        for k in keys:
            cond = cond & target[k].eqNullSafe(source_keys[f"_src_{k}"])
        untouched = target.join(source_keys, cond, "left_anti")
        touched = target.join(source_keys, cond, "left_semi")
        tables.replace_table(untouched.unionByName(dedupe.dedupe_latest(touched.unionByName(source), keys)), table)
    finally:
        source.unpersist()


def forget_inactive_customers(spark: SparkSession, table: str, as_of: dt.date | str, days: int = 365) -> list[str]:
    """Erase the personal data of customers not seen for ``days`` from a customers table.

    All rows stay, so published counts and means don't change. Running it again, also after a stop, gives the same table.
    Unless very many customers are inactive, no row of the table is shuffled for the rewrite.
    Returns the files and folders of earlier versions: the erasure is complete once whoever owns the storage has deleted them.
    """
    rows = spark.table(table)
    gone = retention.inactive_emails(rows, as_of, days).persist()
    try:
        count = gone.count()
        listed = count <= MAX_LISTED_EMAILS
        marked = retention.mark_inactive(rows, as_of, days, F.broadcast(gone) if listed else gone)
        # An email is personal data, so only where none is left to erase must the other rows be searched for some.
        without_email = marked.where(F.col("email").isNull() & F.col("inactive") & retention.has_personal_data())
        if count or not without_email.isEmpty():
            tables.replace_table(tables.in_columns_of(retention.erase_inactive(marked), table), table, rebalance=not listed)
    finally:
        gone.unpersist()
    return tables.earlier_versions(spark, table)
