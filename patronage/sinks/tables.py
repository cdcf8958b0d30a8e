"""Catalog tables stored as Parquet, with appends, whole-table replacement and per-date slices.

A table is a catalog entry pointing at a folder. Replacing a table writes the
new version to a fresh folder and only then repoints the entry, so readers see
the old version or the new one, never a half-written mix, and a failed write
leaves the table as it was. A partitioned table is repointed one partition at a
time, so that no row is ever missing in between. Earlier version folders are
left in place for readers that still use them. Published snapshot tables are
replaced the same way, one day's slice at a time.

Two layouts hold customer records. Tables that loads append to keep the rows
of each load in a partition, so that a repeated load replaces its own rows. Tables with
one row per email are partitioned by a hash of the email, so that a merge reads and writes only
the partitions of the emails it brings.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.schema import SUMMARY_SCHEMA, TOP_PROFESSIONS_SCHEMA
from patronage.sources.tables import folder_names

#: Partition column naming the load (a micro-batch, or one run of a batch job) that brought a row.
LOAD_COLUMN = "load_id"
#: Partition column of tables that are kept by email: a hash of it, below the table's number of parts.
EMAIL_PART = "email_part"
_PARTS_PROPERTY = "email_parts"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, table: str) -> str:
    """The folder a catalog table currently points at."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    if not rows:
        raise ValueError(f"table {table} has no location")
    return rows[0]["data_type"]


def is_external(spark: SparkSession, table: str) -> bool:
    """Whether a table's files stay when the table or a partition is dropped."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").first()["data_type"] == "EXTERNAL"


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    home: str,
    partition_cols: tuple[str, ...] = (),
) -> None:
    """Create a Parquet table under ``home`` if it does not exist; existing rows are kept.

    Partition columns go last in the stored schema, as Spark requires.
    """
    if spark.catalog.tableExists(table):
        return
    fields = [f for f in schema.fields if f.name not in partition_cols] + [
        f for f in schema.fields if f.name in partition_cols
    ]
    parts = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    location = f"{home.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(T.StructType(fields))}) USING parquet{parts} "
        f"LOCATION {_quote(location)}"
    )


def create_load_table(spark: SparkSession, table: str, schema: T.StructType, home: str) -> None:
    """Create a table whose rows remember the load that brought them, if it does not exist."""
    if spark.catalog.tableExists(table) and LOAD_COLUMN not in spark.table(table).columns:
        raise ValueError(f"{table} has no column {LOAD_COLUMN}; let append_table create it")
    fields = [*schema.fields, T.StructField(LOAD_COLUMN, T.StringType())]
    create_table(spark, table, T.StructType(fields), home, (LOAD_COLUMN,))


def replace_load(df: DataFrame, table: str, load: str) -> None:
    """Store ``df`` as the rows of one load; rows of an earlier try of the same load go, all others stay.

    The files are complete before the table points at them, so readers find either try whole.
    """
    spark = df.sparkSession
    location = f"{table_location(spark, table).rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.select(*[c for c in spark.table(table).columns if c != LOAD_COLUMN]).write.parquet(location)
    partition = f"PARTITION ({LOAD_COLUMN} = {_quote(load)})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {_quote(location)}")
    _repoint(spark, table, partition, location)
    spark.catalog.refreshTable(table)


def create_email_table(spark: SparkSession, table: str, schema: T.StructType, home: str, parts: int = 64) -> None:
    """Create a table partitioned by a hash of the email into ``parts``, if it does not exist.

    A part should hold some hundred megabytes, since a merge rewrites whole parts.
    """
    create_table(spark, table, T.StructType([*schema.fields, T.StructField(EMAIL_PART, T.IntegerType())]), home, (EMAIL_PART,))
    if _email_parts(spark, table) is None:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PARTS_PROPERTY}' = '{parts}')")


def _email_parts(spark: SparkSession, table: str) -> int | None:
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return int(found[_PARTS_PROPERTY]) if _PARTS_PROPERTY in found else None


def in_columns_of(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the column order of ``table``, with the partition of each row; rows that no load brought have no load."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    if LOAD_COLUMN in cols and LOAD_COLUMN not in df.columns:
        df = df.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
    if EMAIL_PART in cols:
        df = df.withColumn(EMAIL_PART, F.pmod(F.xxhash64("email"), F.lit(_email_parts(spark, table))).cast("int"))
    return df.select(*cols)


def append_table(df: DataFrame, table: str, home: str | None = None) -> None:
    """Append rows by column name as a load of their own, creating the table under ``home`` when absent.

    The append commits only when every task has succeeded, so a failure inside
    the job (for example a malformed input line) leaves the table unchanged.
    Appending the same rows twice stores them twice.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        if home is None:
            raise ValueError(f"table {table} does not exist and no home folder was given")
        create_load_table(spark, table, df.schema, home)
    if LOAD_COLUMN in spark.table(table).columns and LOAD_COLUMN not in df.columns:
        df = df.withColumn(LOAD_COLUMN, F.lit(f"append-{uuid.uuid4().hex[:12]}"))
    in_columns_of(df, table).write.insertInto(table)


def replace_table(df: DataFrame, table: str, unchanged: DataFrame | None = None, rebalance: bool = True) -> str:
    """Replace a table's rows with ``df``, which may read the same table; returns the new folder.

    The new version is written next to the current one; the catalog entry is
    repointed only after that write has committed. Rows of the table that stay as they are can be given as
    ``unchanged``: each task writes those it reads, so they aren't shuffled. With ``rebalance=False`` the same holds for ``df``, for
    a change that leaves every row in the task that read it.
    """
    spark = df.sparkSession
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        return replace_partitions(df, table, unchanged=unchanged, rebalance=rebalance)
    new_location = f"{_versions_home(spark, table)}/v-{uuid.uuid4().hex[:12]}"
    rows = df if unchanged is None else unchanged.unionByName(df)
    rows.select(*spark.table(table).columns).write.mode("errorifexists").parquet(new_location)
    _repoint(spark, table, "", new_location)
    spark.catalog.refreshTable(table)
    return new_location


def _repoint(spark: SparkSession, table: str, partition: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {_quote(location)}")


def replace_partitions(
    df: DataFrame, table: str, replaced: Collection | None = None, unchanged: DataFrame | None = None, rebalance: bool = True
) -> str:
    """Replace whole partitions of a table with ``df``, which may read the same table; returns the new folder.

    ``replaced`` lists the partition values that ``df`` stands for (default: all); the
    files of others are not touched. Nothing changes before all new files are
    written. Then each partition is repointed, and those without rows are dropped last: a reader in
    between, or after a stop, finds every partition whole, old or new. Running the replacement again completes it.
    ``unchanged`` rows are written too, and ``rebalance`` works, as in :func:`replace_table`.
    """
    spark = df.sparkSession
    (column,) = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    new_location = f"{table_location(spark, table).rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    rows = df.select(*spark.table(table).columns)
    if rebalance:  # gives each partition few files, and splits one that is very large
        rows = rows.hint("rebalance", F.col(column))
    if unchanged is not None:
        rows = unchanged.select(*rows.columns).unionByName(rows)
    rows.write.partitionBy(column).parquet(new_location)
    written = {unquote(name.split("=", 1)[1]): f"{new_location}/{name}" for name in folder_names(spark, new_location) if "=" in name}
    current = {unquote(r["partition"].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for value, location in written.items():
        partition = f"PARTITION (`{column}` = {_quote(value)})"
        if value in current:
            _repoint(spark, table, partition, location)
        else:
            spark.sql(f"ALTER TABLE {table} ADD {partition} LOCATION {_quote(location)}")
    emptied = current - written.keys() if replaced is None else (current & set(map(str, replaced))) - written.keys()
    for value in emptied:
        # Dropping a managed partition deletes the folder it points at, so let it point at none.
        _repoint(spark, table, f"PARTITION (`{column}` = {_quote(value)})", f"{new_location}/none")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{column}` = {_quote(value)})")
    spark.catalog.refreshTable(table)
    return new_location


def _versions_home(spark: SparkSession, table: str) -> str:
    """The folder that holds all versions of a table's files."""
    location = table_location(spark, table).rstrip("/")
    parent, name = location.rsplit("/", 1)
    partitioned = any(c.isPartition for c in spark.catalog.listColumns(table))
    return parent if name.startswith("v-") and not partitioned else location


def earlier_versions(spark: SparkSession, table: str) -> list[str]:
    """Files and folders of earlier versions of a table, from which the table itself no longer reads anything.

    Replacements leave them for readers that still use them. Whoever owns the
    storage may delete them; this library does not.
    """
    home = _versions_home(spark, table)

    def steps(path: str) -> list[str]:
        return path.split(":", 1)[-1].strip("/").split("/")

    depth = len(steps(home))
    used = {unquote(steps(file)[depth]) for file in spark.table(table).inputFiles()}  # the planned scan lists these files too
    used.add(table_location(spark, table).rstrip("/").rsplit("/", 1)[1])
    return sorted(f"{home}/{name}" for name in folder_names(spark, home) if name not in used)


def ensure_snapshot_tables(
    spark: SparkSession,
    home: str,
    summary_table: str = "customer_aggregates",
    professions_table: str = "top_professions",
) -> None:
    """Create both published snapshot tables if absent; existing rows are kept."""
    create_table(spark, summary_table, SUMMARY_SCHEMA, f"{home}/{summary_table}")
    create_table(spark, professions_table, TOP_PROFESSIONS_SCHEMA, f"{home}/{professions_table}")


def replace_snapshot_slices(df: DataFrame, table: str, dates: list | None = None) -> str:
    """Replace the rows of the given dates (default: every date in ``df``) with ``df``; other dates stay.

    Snapshot tables are small by construction (one summary row and at most
    ten profession rows per day), so a replacement rewrites the table as a new
    version and repoints it: readers never see a day half replaced, a failed
    run leaves the previous version, and a date whose new slice is empty ends
    with no rows. The result is written as one file.
    """
    spark = df.sparkSession
    cols = spark.table(table).columns
    current = spark.table(table)
    if dates is None:
        replaced = df.select("snapshot_date").distinct()
        kept = current.join(replaced, "snapshot_date", "left_anti")
    else:
        kept = current.where(~F.col("snapshot_date").isin([dt.date.fromisoformat(str(d)) for d in dates]))
    return replace_table(kept.select(*cols).unionByName(df.select(*cols)).repartition(1), table)


def replace_snapshot_range(df: DataFrame, table: str, start: dt.date | str, end: dt.date | str) -> str:
    """Replace every slice from ``start`` to ``end`` inclusive with ``df``; dates outside stay."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    lo, hi = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    kept = spark.table(table).where(~F.col("snapshot_date").between(lo, hi))
    return replace_table(kept.select(*cols).unionByName(df.select(*cols)).repartition(1), table)


def replace_snapshot(df: DataFrame, table: str, as_of: dt.date | str) -> str:
    """Replace the ``as_of`` slice of a snapshot table with ``df``; an empty ``df`` clears the day."""
    return replace_snapshot_slices(df, table, [as_of])


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A snapshot table with its columns in published order (date first)."""
    return spark.table(table).select(*schema.fieldNames())
