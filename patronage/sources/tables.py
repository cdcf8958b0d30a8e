"""Reading stored Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """The whole current version of a catalog table."""
    return spark.table(table)


def with_row_identity(df: DataFrame, name: str = "row_uid", folder: str = "") -> DataFrame:
    """Add a stable identity for each stored row: its file and row position in that file.

    The value does not depend on how the scan is split into partitions, so
    seeded draws keyed on it are the same on any cluster layout. ``df`` must be
    a direct scan of Parquet files (it uses the file-source ``_metadata`` column).
    Files of one name may lie in several partition folders, so the path counts;
    with ``folder``, the name of the table's folder, only its part below that
    does, and a moved table keeps its identities.
    """
    meta = F.col("_metadata")
    path = meta.getField("file_path")
    return df.withColumn(
        name,
        F.concat_ws(":", F.substring_index(path, f"/{folder}", -1) if folder else path, meta.getField("row_index").cast("string")),
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders right below ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet data at ``path`` with ``schema``; no rows when nothing was ever written there."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
