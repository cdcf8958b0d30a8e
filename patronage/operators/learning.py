"""Filling in missing professions from the rows that have one.

The model is a frequency classifier on the creation hour: for each UTC hour,
the profession most often recorded at that hour among labelled rows (labels
folded to the usual profession names by trimming and ignoring case). Hours
without labelled rows fall back to the most frequent profession of their
hour band, then to the overall most frequent one. The model has at most 24 +
3 + 1 rows, so joining it to the rows to fill is a broadcast of a proven size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import day_part, utc_hour
from patronage.schema import USUAL_PROFESSIONS


def canonical_profession(job: Column) -> Column:
    """The usual profession a job value names, ignoring case and outer spaces; else NULL."""
    folded = F.lower(F.trim(job))
    out = F.lit(None).cast("string")
    for name in reversed(USUAL_PROFESSIONS):
        out = F.when(folded == F.lit(name.lower()), F.lit(name)).otherwise(out)
    return out


def _argmax(counts: DataFrame, by: str, out: str) -> DataFrame:
    best = counts.withColumn(
        "_r", F.row_number().over(Window.partitionBy(by).orderBy(F.col("_n").desc(), F.col("_label")))
    ).where(F.col("_r") == 1)
    return best.select(by, F.col("_label").alias(out))


def fit_profession_model(train: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Most frequent usual profession per hour, per hour band, and overall.

    The labelled rows are counted once per (hour, profession); the band and
    overall counts are sums of those at most 24 x 11 counts.
    """
    labelled = train.where(F.col("created_at").isNotNull() & F.col("job").isNotNull()).select(
        utc_hour("created_at").alias("_hour"),
        canonical_profession(F.col("job")).alias("_label"),
    ).where(F.col("_label").isNotNull())
    per_hour = labelled.groupBy("_hour", "_label").agg(F.count(F.lit(1)).alias("_n"))
    band = F.when(F.col("_hour").between(8, 12), F.lit("morning")).when(
        F.col("_hour").between(18, 20), F.lit("evening")
    ).otherwise(F.lit("other"))
    per_band = per_hour.groupBy(band.alias("_band"), "_label").agg(F.sum("_n").alias("_n"))
    overall = (
        per_hour.groupBy("_label")
        .agg(F.sum("_n").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("_label"))
        .limit(1)
        .select("_label")
        .scalar()
    )
    return _argmax(per_hour, "_hour", "_by_hour"), _argmax(per_band, "_band", "_by_band"), overall


def impute_profession(targets: DataFrame, model: tuple[DataFrame, DataFrame, Column]) -> DataFrame:
    """Add ``predicted_job`` to rows with a creation time, from the fitted model."""
    by_hour, by_band, overall = model
    keyed = targets.withColumn("_hour", utc_hour("created_at")).withColumn("_band", day_part("created_at"))
    joined = keyed.join(F.broadcast(by_hour), "_hour", "left").join(F.broadcast(by_band), "_band", "left")
    return joined.withColumn("predicted_job", F.coalesce("_by_hour", "_by_band", overall, F.lit(USUAL_PROFESSIONS[0]))).drop(
        "_hour", "_band", "_by_hour", "_by_band"
    )
