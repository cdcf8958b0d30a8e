"""Writing batches into dated landing folders, and compacting a landing day.

CSV batches have a header line and every field quoted, inner quotes doubled
and backslashes literal, times in ISO form with six fraction digits. Rows are
written under ``<root>/ds=<date>/``. Landed files are never replaced: writing a
date that has a folder already fails and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions import iso_timestamp
from patronage.sources.csv_files import read_csv_batch_files
from patronage.schema import RECORD_COLUMNS, TABLE_SCHEMA
from patronage.sources.tables import folder_names, path_exists

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Rows per written file: keeps each file of a large landing day at a readable size.
MAX_RECORDS_PER_FILE = 1_000_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": ISO_FORMAT,
    "lineSep": "\n",
}


def _refuse_landed_dates(df: DataFrame, root: str, partition_col: str) -> None:
    """Fail if ``root`` has a folder for a date of ``df``."""
    spark = df.sparkSession
    names = folder_names(spark, root) if path_exists(spark, root) else []
    dates = [name.split("=", 1)[1] for name in names if name.startswith(f"{partition_col}=")]
    if dates and not df.where(F.coalesce(F.col(partition_col).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")).isin(dates)).isEmpty():
        raise FileExistsError(f"{root} already holds files of dates that are to be written")


def write_quoted_csv(df: DataFrame, root: str, partition_col: str = "ds") -> None:
    """Write records as fully quoted CSV batches, one folder per landing date."""
    _refuse_landed_dates(df, root, partition_col)
    out = df.select(
        *[iso_timestamp(c).alias(c) if c == "created_at" else F.col(c) for c in RECORD_COLUMNS],
        partition_col,
    )
    (
        # Each date to few tasks, or every task would write a file for every date; large dates are split.
        out.hint("rebalance", partition_col).write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy(partition_col)
        .csv(root)
    )


def land_by_date(df: DataFrame, root: str, run_date) -> None:
    """File a batch of records under the landing folder of ``run_date``, whatever their own times say."""
    write_quoted_csv(df.withColumn("ds", F.lit(str(run_date)).cast("date")), root)


def read_quoted_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read CSV batches written by :func:`write_quoted_csv` back by the load's rules.

    Fields bind by position, '' is NULL, age and time are typed, ``ds`` comes
    from the folder; a value that cannot be typed fails the read.
    """
    return read_csv_batch_files(spark, root, glob="*.csv").select(*RECORD_COLUMNS, "ds")


def write_json_batches(df: DataFrame, root: str, partition_col: str = "ds") -> None:
    """Write records as JSON Lines, one object per line, one folder per landing date.

    Keys are the table's column names; NULL is written as JSON null and the
    empty string stays an empty string.
    """
    _refuse_landed_dates(df, root, partition_col)
    out = df.select(*RECORD_COLUMNS, partition_col)
    (
        # Each date to few tasks, or every task would write a file for every date; large dates are split.
        out.hint("rebalance", partition_col).write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("timestampFormat", ISO_FORMAT)
        .option("ignoreNullFields", "false")
        .partitionBy(partition_col)
        .json(root)
    )


def read_json_batches_files(spark: SparkSession, root: str) -> DataFrame:
    """Read JSON Lines batches written by :func:`write_json_batches`, ``ds`` from the folder."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields if f.name in RECORD_COLUMNS)
    raw = (
        spark.read.schema(schema + ", `ds` date")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
        .json(root)
    )
    return raw.select(*RECORD_COLUMNS, "ds")


def write_compacted_day(records: DataFrame, root: str, ds: str) -> None:
    """Store the records of landing date ``ds`` as a few Parquet files; fails if ``root`` holds that day already.

    The ``rebalance`` hint lets adaptive execution merge the many tiny batch
    files into partitions of the advisory size before writing.
    """
    records.drop("ds").hint("rebalance").write.mode("errorifexists").parquet(f"{root}/ds={ds}")
