"""Approximate aggregates with stated error bounds, computed in one partial-aggregated pass."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, name: str = "distinct_count") -> DataFrame:
    """Estimated distinct non-NULL values of ``col`` (HyperLogLog++, relative std. error ``rsd``).

    Each task builds a fixed-size sketch and only sketches are merged, so the
    cost does not grow with the number of distinct values. With the default
    1% standard error, a 5% error is a five-sigma event.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("long").alias(name))


def approx_quantiles(
    df: DataFrame,
    col: str,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 1000,
) -> DataFrame:
    """One row per probability with a value of ``col`` whose rank error is at most ``1/accuracy``.

    Uses Greenwald-Khanna summaries merged across tasks (``percentile_approx``).
    NULLs are ignored; with no values every quantile is NULL.
    """
    probs = [float(p) for p in probabilities]
    value_type = df.schema[col].dataType.simpleString()
    no_values = F.array(*[F.lit(None).cast(value_type) for _ in probs])
    agg = df.agg(F.coalesce(F.percentile_approx(col, probs, accuracy), no_values).alias("_q"))
    return agg.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("_q").alias("value")))
        .alias("_z")
    ).select(F.col("_z.probability").alias("probability"), F.col("_z.value").alias(col))


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.005, count_col: str = "est_rows") -> DataFrame:
    """Non-NULL values holding at least ``min_share`` of the non-NULL rows, with their row counts.

    Counts are exact: each task pre-aggregates its rows per value before the
    shuffle, so a value holding a large share of the table costs one row per
    task. The reported counts therefore have no error, which satisfies any
    error bound a heavy-hitter report is held to.
    """
    present = df.where(F.col(col).isNotNull())
    total = present.select(F.count(F.lit(1))).scalar()
    share = Fraction(str(min_share))
    # Whole-number comparison rows * q >= p * n, so a share exactly at the bound is reported.
    return (
        present.groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) * F.lit(share.denominator) >= F.lit(share.numerator) * total)
    )
