"""Reproducible random operations keyed on a stable row identity.

Draws come from a hash of (seed, salt, row id), not from ``rand(seed)``, so
the same seed gives the same rows on any number of partitions or executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import seeded_uniform
from patronage.session import scratch_path

# Cells the record source may leave empty: all but gender and the creation time.
NULLABLE_RECORD_COLUMNS = [
    "first_name",
    "last_name",
    "age",
    "address",
    "email",
    "phone_number",
    "job",
    "manager",
]


def inject_nulls(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str] = NULLABLE_RECORD_COLUMNS,
    p: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Set each cell of ``cols`` to NULL independently with probability ``p``.

    Every row is kept; other columns and already-NULL cells are unchanged.
    Each column uses its own salt so the NULL patterns are independent.
    """
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.when(seeded_uniform(seed, f"null:{c}", *id_cols) >= p, F.col(c)).alias(c))
        elif c not in id_cols:
            out.append(F.col(c))
    return df.select(*out)


def stratified_sample(
    df: DataFrame, stratum: str, id_cols: Sequence[str], per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Keep each row with probability ``min(1, per_stratum / stratum size)``.

    Strata with at most ``per_stratum`` rows are kept whole; NULL is one
    stratum. Stratum sizes are counted first and stored, so that Spark knows
    how small they are and joins them back without moving the rows.
    """
    counts = df.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_size"))
    path = scratch_path(df.sparkSession, "stratum-sizes")
    counts.write.parquet(path)
    sizes = df.sparkSession.read.schema(counts.schema).parquet(path)
    joined = df.join(sizes, df[stratum].eqNullSafe(sizes["_stratum"]))
    rate = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("_size"))
    kept = joined.where(seeded_uniform(seed, "sample", *id_cols) < rate)
    return kept.select(*[c for c in df.columns if c not in id_cols])
