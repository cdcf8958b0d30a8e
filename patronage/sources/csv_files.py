"""Reading CSV batch files straight from storage with Spark's CSV reader.

Files live under ``<root>/<yyyy-MM-dd>/`` (or ``<root>/ds=<yyyy-MM-dd>/``).
Each file's first line is a header and is skipped whatever it names; fields
bind to the record columns by position. Files are parsed whole, so a quoted
field may hold line breaks. The landing date and file name come from each
file's path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.transforms import conform_schema
from patronage.schema import RECORD_COLUMNS, TABLE_COLUMNS

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
    "recursiveFileLookup": "true",
}
_CORRUPT = "_corrupt_record"


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        if hp.getFileSystem(conf).exists(hp):
            out.append(p)
    return out


def read_csv_batch_files(
    spark: SparkSession,
    root: str,
    dates: Iterable | None = None,
    glob: str = "data_*.csv",
    strict: bool = True,
    empty_as_null: bool = True,
) -> DataFrame:
    """Typed records of the CSV batch files under ``root`` (only the ``dates`` folders if given).

    ``strict`` fails the whole read on a record with another field count, an
    age that is not an integer (with an optional zero fraction) or a time that
    is not ISO; otherwise such records are left out (see
    :func:`read_csv_batch_rejects` for them).
    """
    root = root.rstrip("/")
    folders = [root] if dates is None else [f"{root}/{d}" for d in dates] + [f"{root}/ds={d}" for d in dates]
    folders = _existing(spark, folders)
    if not folders:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in TABLE_COLUMNS)).select(
            *[F.lit(None).cast(t).alias(c) for c, t in _table_types()]
        )
    text_schema = ", ".join(f"`{c}` string" for c in RECORD_COLUMNS) + f", `{_CORRUPT}` string"
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("pathGlobFilter", glob)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .schema(text_schema)
        .csv(folders)
    )
    path = F.col("_metadata.file_path")
    located = raw.select(
        "*",
        F.col("age").alias("_age_text"),
        F.col("created_at").alias("_time_text"),
        F.to_date(F.regexp_extract(path, r"/(?:ds=)?([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)).alias("ds"),
        F.regexp_extract(path, r"/([^/]+)$", 1).alias("source_file"),
    )
    typed = conform_schema(located, empty_as_null=empty_as_null)
    bad = (
        F.col(_CORRUPT).isNotNull()
        | (F.nullif("_age_text", F.lit("")).isNotNull() & F.col("age").isNull())
        | (F.nullif("_time_text", F.lit("")).isNotNull() & F.col("created_at").isNull())
    )
    if strict:
        message = F.concat(F.lit("malformed CSV batch record in "), F.col("source_file"))
        typed = typed.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    else:
        typed = typed.where(~bad)
    return typed.select(*TABLE_COLUMNS)


def _table_types():
    from patronage.schema import TABLE_SCHEMA

    return [(f.name, f.dataType.simpleString()) for f in TABLE_SCHEMA.fields]
