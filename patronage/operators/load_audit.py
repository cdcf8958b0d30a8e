"""Comparing the customers table with the records that landed, copy by copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.schema import TABLE_COLUMNS


def copy_balance(landed: DataFrame, stored: DataFrame, load_column: str) -> DataFrame:
    """How many copies of each record landed, lie in each load of the table, and should.

    Returns the table's columns with ``load_column`` and, as numbers of equal rows, ``landed``, ``missing``,
    ``copies`` and ``keep``. A record has one row for the landing zone (``copies`` and ``keep`` are 0) and one for each load that
    holds it (``landed`` and ``missing`` are 0). Earlier loads, by name, keep their copies first.

    Equal rows are counted before they are shuffled, so a record loaded a million times costs one row per task.
    """
    zone = landed.groupBy(*TABLE_COLUMNS).agg(F.count(F.lit(1)).alias("landed"))
    loads = stored.groupBy(*TABLE_COLUMNS, load_column).agg(F.count(F.lit(1)).alias("copies"))
    both = (
        zone.withColumns({load_column: F.lit(None).cast("string"), "copies": F.lit(0).cast("long"), "in_zone": F.lit(True)})
        .unionByName(loads.withColumns({"landed": F.lit(0).cast("long"), "in_zone": F.lit(False)}))
    )
    same = Window.partitionBy(*TABLE_COLUMNS)
    earlier = same.orderBy(F.col("in_zone").desc(), F.col(load_column)).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("landed").over(same) - F.coalesce(F.sum("copies").over(earlier), F.lit(0))
    lacking = F.greatest(F.col("landed") - F.sum("copies").over(same), F.lit(0))
    return both.select(
        *TABLE_COLUMNS, load_column, "landed", "copies",
        F.when(F.col("in_zone"), lacking).otherwise(0).alias("missing"),
        F.least("copies", F.greatest(left, F.lit(0))).alias("keep"),
    )


def file_report(files: DataFrame, balance: DataFrame) -> DataFrame:
    """Per landed file (``ds``, ``source_file``): records landed, rows in the table, rows missing there and surplus."""
    sums = {
        "landed_rows": F.sum("landed"),
        "table_rows": F.sum("copies"),
        "missing_rows": F.sum("missing"),
        "surplus_rows": F.sum(F.col("copies") - F.col("keep")),
    }
    counted = balance.groupBy("ds", "source_file").agg(*[total.alias(name) for name, total in sums.items()])
    return files.join(counted, ["ds", "source_file"], "left").select(
        "ds", F.col("source_file").alias("file_name"), *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in sums]
    )


def repeat_rows(balance: DataFrame, times: Column | str) -> DataFrame:
    """Each row of ``balance`` as often as ``times`` says, 0 times included."""
    times = F.col(times) if isinstance(times, str) else times
    return balance.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).drop("_copy")
