"""Flagging landed batch files that look unusual before they are loaded.

Each CSV batch file is described by a few features computed from its parsed
lines: record count, bytes per record, the share of empty cells, the share of
professions that do not fit the hour band of their creation time, the distance
of its profession shares from the usual ones of the same hour bands, and the
share of malformed lines. Each feature is compared with the robust centre and
spread of all files (median and median absolute deviation, from merged
quantile sketches), with a floor on the spread per feature. A file is flagged when any feature lies more than
``threshold`` robust standard deviations from the centre, or when its
validation status is not ``ok``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import day_part, profession_fits_band
from patronage.session import checkpoint_root
from patronage.sources import batches

FEATURES = ["records", "bytes_per_record", "null_rate", "mismatch_rate", "mix_distance", "bad_rate"]
_NULLABLE = ["first_name", "last_name", "age", "address", "email", "phone_number", "job", "manager"]
# Scale making the median absolute deviation estimate a normal standard deviation.
_MAD_SCALE = 1.4826
# Smallest spread per feature: when most files agree exactly (say no mismatches at
# all), a deviation must still exceed this to count as unusual.
MIN_SPREAD = {
    "records": 5.0,
    "bytes_per_record": 10.0,
    "null_rate": 0.05,
    "mismatch_rate": 0.05,
    "mix_distance": 0.1,
    "bad_rate": 0.05,
}


def mix_distances(counts: DataFrame) -> DataFrame:
    """How far each file's professions are from the usual mix: ``file_id, mix_distance`` (0 to 1).

    ``counts`` has the rows ``n`` of each ``file_id, band, job``. Per hour band
    the distance is the share of rows that would need another profession to
    give the shares of all files together, less what chance alone makes of it
    in so few rows; the bands count by their rows.
    """
    usual = counts.groupBy("band", "job").agg(F.sum("n").alias("_rows"))
    of_band = usual.groupBy("band").agg(F.sum("_rows").alias("_band_rows"))
    usual = usual.join(of_band, "band").select("band", "job", (F.col("_rows") / F.col("_band_rows")).alias("_usual"))
    # Mean deviation of a drawn share, summed over the professions and halved, times the root of the rows drawn.
    chance = usual.groupBy("band").agg((F.sum(F.sqrt(F.col("_usual") * (1 - F.col("_usual")))) / math.sqrt(2 * math.pi)).alias("_chance"))
    in_band = F.sum("n").over(Window.partitionBy("file_id", "band"))
    surplus = F.greatest(F.col("n") - F.col("_usual") * F.col("_in_band"), F.lit(0.0))
    per_band = (
        counts.withColumn("_in_band", in_band)
        .join(usual, ["band", "job"])
        .groupBy("file_id", "band")
        .agg(F.sum("n").alias("_in_band"), F.sum(surplus).alias("_surplus"))
        .join(chance, "band")
    )
    beyond = F.sum(F.col("_surplus") - F.col("_chance") * F.sqrt("_in_band")) / F.sum("_in_band")
    return per_band.groupBy("file_id").agg(F.greatest(beyond, F.lit(0.0)).alias("mix_distance"))


def batch_features(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Per CSV batch file: validation verdict plus the numeric features, from one pass over its lines."""
    good = batches.good_record()
    empty_cells = sum(F.col(c).isNull().cast("int") for c in _NULLABLE)
    labelled = good & F.col("job").isNotNull() & F.col("created_at").isNotNull()
    fits = profession_fits_band(F.col("job"), day_part("created_at"))
    checkpoint_root(lines.sparkSession)
    verdicts = batches.validate_batch_files(
        objects,
        lines,
        {
            "_good": F.count_if(good),
            "_empty_cells": F.sum(F.when(good, empty_cells)),
            "_labelled": F.count_if(labelled),
            "_misfits": F.count_if(labelled & ~fits),
        },
        {"_band": F.when(labelled, day_part("created_at")), "_job": F.when(labelled, F.col("job"))},
    ).checkpoint()
    counts = verdicts.select("file_id", F.inline("parts")).where(F.col("_band").isNotNull())
    mixes = mix_distances(counts.select("file_id", F.col("_band").alias("band"), F.col("_job").alias("job"), F.col("_labelled").alias("n")))
    sizes = objects.select("file_id", "size_bytes")
    return verdicts.join(sizes, "file_id").join(mixes, "file_id", "left").select(
        "file_id",
        "path",
        "ds",
        "status",
        F.col("records").cast("double").alias("records"),
        (F.col("size_bytes") / F.greatest(F.col("records"), F.lit(1))).alias("bytes_per_record"),
        F.coalesce(F.col("_empty_cells") / F.greatest(F.col("_good") * len(_NULLABLE), F.lit(1)), F.lit(0.0)).alias(
            "null_rate"
        ),
        F.coalesce(F.col("_misfits") / F.greatest(F.col("_labelled"), F.lit(1)), F.lit(0.0)).alias("mismatch_rate"),
        F.coalesce("mix_distance", F.lit(0.0)).alias("mix_distance"),
        (F.col("bad_lines") / F.greatest(F.col("records"), F.lit(1))).alias("bad_rate"),
    )


def flag_anomalous_batches(features: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of every feature, the largest as ``anomaly_score``, reasons and a flag.

    The features (one row per file) are checkpointed once to the shared
    checkpoint folder; the centre and spread are two one-row aggregates over
    them whose few numbers come back to the driver and enter the scoring as
    literals, so neither the lines nor the files are read again.
    """
    checkpoint_root(features.sparkSession)
    feats = features.checkpoint()
    usable = feats.where(F.col("status").isin("ok", "bad"))
    centre = usable.agg(*[F.percentile_approx(f, 0.5, 10_000).alias(f) for f in FEATURES]).first()
    spread = usable.agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.lit(centre[f])), 0.5, 10_000).alias(f) for f in FEATURES]
    ).first()
    zs = []
    for f in FEATURES:
        scale = F.greatest(F.lit(spread[f]) * _MAD_SCALE, F.lit(MIN_SPREAD[f]))
        zs.append((F.abs(F.col(f) - F.lit(centre[f])) / scale).alias(f"z_{f}"))
    scored = feats.select(*feats.columns, *zs)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("status") != "ok", F.concat(F.lit("status:"), F.col("status"))),
            *[F.when(F.col(f"z_{f}") > threshold, F.lit(f)) for f in FEATURES],
        )
    )
    score = F.greatest(*[F.coalesce(F.col(f"z_{f}"), F.lit(0.0)) for f in FEATURES])
    return scored.select(
        *feats.columns,
        score.alias("anomaly_score"),
        reasons.alias("reasons"),
        (F.size(reasons) > 0).alias("flagged"),
    )
