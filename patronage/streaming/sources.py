"""Streaming sources: a stored table read as an unbounded stream, and arriving landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Table ``<root>/<name>.parquet`` read as a stream: each new file is taken once.

    The schema is taken from the stored table (streams need it up front). A
    table stored as a single file is streamed from its folder through a file
    name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def landing_object_stream(
    spark: SparkSession, landing_root: str, glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Objects arriving under ``<landing_root>/<yyyy-MM-dd>/``, one row per object with its whole text.

    The file source records every taken path in the checkpoint, so each
    object is taken exactly once across restarts; a copy of a name in another
    folder is another path and is taken again.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_root.rstrip("/"))
    path = F.col("_metadata.file_path")
    return raw.select(
        path.alias("full_path"),
        F.to_date(F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)).alias("ds"),
        F.regexp_extract(path, r"/([^/]+)$", 1).alias("source_file"),
        F.col("value").alias("text"),
    )


def landing_line_stream(objects: DataFrame) -> DataFrame:
    """Lines of arriving objects, numbered from 1: ``file_id, line_no, line, ds, source_file``."""
    lines = F.when(
        F.length("text") > 0, F.split(F.regexp_replace("text", r"\r?\n$", ""), r"\r?\n")
    )
    return objects.select(
        F.xxhash64("full_path").alias("file_id"),
        "ds",
        "source_file",
        F.posexplode(lines).alias("_pos", "line"),
    ).select("file_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "ds", "source_file")
