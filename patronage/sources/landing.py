"""The landing zone: dated folders of uploaded batch objects.

The zone is modelled as two DataFrames, so the same checks run over a stored
listing and over live storage:

* objects: ``file_id, path, ds, file_name, size_bytes, landed_at``, one row per object;
* lines: ``file_id, line_no, line``, one row per line of an object (no line ending).

``scan_landing_zone`` builds both from files under ``<root>/<yyyy-MM-dd>/``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_PREFIX = "data_"
CSV_SUFFIX = ".csv"
JSON_SUFFIX = ".json"


def is_csv_batch(file_name: Column | str = "file_name") -> Column:
    """File names ``data_*.csv``; both tests are case-sensitive."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.startswith(BATCH_PREFIX) & c.endswith(CSV_SUFFIX)


def is_json_batch(file_name: Column | str = "file_name") -> Column:
    """File names ``data_*.json``; both tests are case-sensitive."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.startswith(BATCH_PREFIX) & c.endswith(JSON_SUFFIX)


def _date_list(dates: Iterable) -> list[Column]:
    return [F.lit(str(d)).cast("date") for d in dates]


def landed_on(objects: DataFrame, dates: Iterable) -> DataFrame:
    """The objects in the landing folders of ``dates``."""
    return objects.where(F.col("ds").isin(*_date_list(dates)))


def list_landing_files(objects: DataFrame, dates: Iterable) -> DataFrame:
    """CSV batch files in the landing folders of ``dates``: path, ds and size.

    Zero-byte and header-only files are listed; a date without files adds
    nothing. An empty result means the load has nothing to do.
    """
    return landed_on(objects, dates).where(is_csv_batch()).select("path", "ds", "size_bytes")


def landing_day_summary(objects: DataFrame) -> DataFrame:
    """Per landing folder: objects, batch files and their bytes, empty files, other objects."""
    batch = is_csv_batch()
    return (
        objects.groupBy("ds")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.count_if(batch).alias("batch_files"),
            F.coalesce(F.sum(F.when(batch, F.col("size_bytes"))), F.lit(0)).cast("long").alias("batch_bytes"),
            F.count_if(batch & (F.col("size_bytes") == 0)).alias("empty_files"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .select(
            "ds",
            "objects",
            "batch_files",
            "batch_bytes",
            "empty_files",
            (F.col("objects") - F.col("batch_files")).alias("other_objects"),
            "first_landed",
            "last_landed",
        )
    )


def repeated_uploads(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Batch file names stored in more than one object, and whether all copies hold the same lines.

    Copies are compared in one pass over their lines, grouped by (name, line
    number): the copies agree when every line number is present in all of
    them with one single text. No copy is paired with another, so a name
    uploaded many times costs one row per stored line.
    """
    named = objects.where(F.col("file_name").startswith(BATCH_PREFIX)).select("file_id", "file_name", "ds")
    repeated = (
        named.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"))
        .where(F.col("copies") > 1)
    )
    copy_ids = named.join(repeated.select("file_name", "copies"), "file_name").select("file_id", "file_name", "copies")
    per_line = (
        lines.join(copy_ids, "file_id")
        .groupBy("file_name", "line_no")
        .agg(
            F.count(F.lit(1)).alias("_holders"),
            F.count_distinct("line").alias("_texts"),
            F.first("copies").alias("copies"),
        )
    )
    differing = (
        per_line.where((F.col("_holders") != F.col("copies")) | (F.col("_texts") != 1))
        .select("file_name")
        .distinct()
        .withColumn("_differs", F.lit(True))
    )
    return repeated.join(differing, "file_name", "left").select(
        "file_name",
        "copies",
        "first_ds",
        "last_ds",
        F.col("_differs").isNull().alias("same_content"),
    )


def _folders(root: str, dates: Iterable | None) -> list[str]:
    return [root] if dates is None else [f"{root}/{d}" for d in dates]


def list_objects(spark: SparkSession, root: str, dates: Iterable | None = None) -> DataFrame:
    """Objects stored under ``<root>/<yyyy-MM-dd>/``, from file-system metadata only.

    The listing goes through the Hadoop file system API (the way Spark's own
    file index lists a table), so zero-byte objects are included and no
    object is opened. With ``dates`` only those landing folders are listed,
    so the listing grows with the days asked for, not with the whole zone.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for folder in _folders(root, dates):
        base = jvm.org.apache.hadoop.fs.Path(folder)
        fs = base.getFileSystem(conf)
        if not fs.exists(base):
            continue
        it = fs.listFiles(base, True)
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    listing = spark.createDataFrame(entries, "full_path string, length bigint, mtime bigint")
    rel = F.regexp_extract("full_path", r"([0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+)$", 1)
    return listing.select(
        F.xxhash64("full_path").alias("file_id"),
        rel.alias("path"),
        F.to_date(F.regexp_extract(rel, r"^([0-9-]{10})/", 1)).alias("ds"),
        F.regexp_extract(rel, r"/([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.timestamp_millis("mtime").alias("landed_at"),
    ).where(F.col("ds").isNotNull())


def list_landing_files_at(spark: SparkSession, root: str, dates: Iterable) -> DataFrame:
    """The CSV batch files stored in the landing folders of ``dates`` under ``root`` (metadata only)."""
    return list_landing_files(list_objects(spark, root, dates), dates)


def scan_landing_zone(
    spark: SparkSession, root: str, glob: str = "*", dates: Iterable | None = None
) -> tuple[DataFrame, DataFrame]:
    """Objects and lines of the files stored under ``<root>/<yyyy-MM-dd>/<name>`` (only ``dates`` if given).

    Lines come from reading each object whole (batch files are small) and
    splitting it at line endings, so every line keeps its 1-based position in
    its file. ``landed_at`` is the object's modification time and ``file_id``
    a hash of its full path.
    """
    root = root.rstrip("/")
    objects = list_objects(spark, root, dates)
    folders = [f for f in _folders(root, dates) if _exists(spark, f)]
    reader = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
    )
    if not folders:
        return objects, spark.createDataFrame([], "file_id bigint, line_no int, line string")
    texts = reader.load(folders).select(F.col("_metadata.file_path").alias("_path"), "value")
    lines = split_object_text(texts, "_path", "value")
    return objects, lines


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def split_object_text(texts: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """One row per line of each object's text, numbered from 1; a final line ending adds no line."""
    body = F.regexp_replace(F.col(text_col), r"\r?\n$", "")
    return texts.select(
        F.xxhash64(path_col).alias("file_id"),
        F.posexplode(F.when(F.length(F.col(text_col)) > 0, F.split(body, r"\r?\n"))).alias("_pos", "line"),
    ).select("file_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")
