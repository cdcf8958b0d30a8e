"""Data-quality checks on the customers table: repeated keys, missing values, skew, bad values."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import day_part, normalize_email, profession_fits_band
from patronage.schema import MAX_AGE, MIN_AGE


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("email",), count_col: str = "cnt") -> DataFrame:
    """Key values held by more than one row, with their row counts. NULL is one key value."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def duplicate_count(df: DataFrame, keys: Sequence[str] = ("email",)) -> DataFrame:
    """One row: the number of key values held by more than one row (not the surplus rows)."""
    return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias("duplicate_count"))


def duplicate_gate(df: DataFrame, keys: Sequence[str] = ("email",)) -> DataFrame:
    """One row: how many key values repeat, and whether the deduplication rewrite must run.

    Three rows with one email add 1, not 2. An empty table gives (0, false).
    """
    return duplicate_count(df, keys).select("duplicate_count", (F.col("duplicate_count") > 0).alias("needs_dedup"))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column, in one pass over the table.

    Empty strings and white space are values, not NULL.
    """
    cols = list(cols or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("_c")
    return counts.select(stacked, "_rows").select(
        "_c.column_name", "_c.null_count", F.col("_rows").alias("row_count")
    )


def hot_keys(df: DataFrame, key: str = "email", min_share: float = 0.01) -> DataFrame:
    """Key values holding at least ``min_share`` of all rows: the skew that makes per-key work uneven.

    NULL counts as one key value. The table size is a scalar subquery, so no
    grouped row is shipped to one task to compute shares.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    share = Fraction(str(min_share))
    # Whole-number comparison rows * q >= p * n, so a share exactly at the bound is kept.
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") * F.lit(share.denominator) >= F.lit(share.numerator) * total)
        .select(key, "rows", (F.col("rows") / total).alias("share"))
    )


def exact_duplicate_rows(
    df: DataFrame, file_cols: Sequence[str] = ("source_file", "ds")
) -> DataFrame:
    """Batch files whose rows occur more than once in the table (files appended twice).

    Rows are identical when every column is equal, NULL equal to NULL.
    """
    file_cols = list(file_cols)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*file_cols)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("extra_rows") > 0)
    )


def invalid_ages(df: DataFrame, lo: int = MIN_AGE, hi: int = MAX_AGE) -> DataFrame:
    """Rows per non-NULL age outside [lo, hi]."""
    return (
        df.where((F.col("age") < lo) | (F.col("age") > hi))
        .groupBy("age")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def profession_band_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose job is not exactly one the source draws for the hour band of ``created_at``."""
    banded = df.where(F.col("job").isNotNull() & F.col("created_at").isNotNull()).select(
        day_part("created_at").alias("band"), "job"
    )
    return (
        banded.where(~profession_fits_band("job", "band"))
        .groupBy("band", "job")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def email_case_collisions(df: DataFrame) -> DataFrame:
    """Raw emails that differ only by letter case or outer spaces from another raw email.

    Rows are first reduced to one row per raw email, so the window over the
    normalized email sees only a handful of spellings per customer.
    """
    per_raw = (
        df.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized_email", normalize_email("email"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_email"))
    return (
        per_raw.withColumn("_spellings", spellings)
        .where(F.col("_spellings") >= 2)
        .select("normalized_email", "email", "rows")
    )
