"""Customer segments by how often, how recently and at what time of day people come."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import day_part, utc_date

MEASURES = ["visit_days", "days_since_last", "morning_share"]


def visit_measures(df: DataFrame) -> DataFrame:
    """Per email: days with a visit, days from the last one to the table's latest, and the share of morning rows.

    Rows without an email or a time are left out. They are first reduced to one per email and day.
    """
    per_day = (
        df.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("email", utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(day_part("created_at") == "morning").alias("mornings"))
    )
    latest = df.agg(F.max(utc_date(F.when(F.col("email").isNotNull(), F.col("created_at"))))).first()[0]
    return per_day.groupBy("email").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.date_diff(F.lit(latest).cast("date"), F.max("day")).alias("days_since_last"),
        (F.sum("mornings") / F.sum("rows")).alias("morning_share"),
    )


def customer_segments(df: DataFrame, segments: int = 5, tries: int = 3, seed: int = 1) -> DataFrame:
    """Put every email into one of ``segments`` by k-means over its scaled visit measures.

    The logarithm of the visit days and the two other measures are scaled to mean 0 and deviation 1; a constant one is 0.
    Customers with equal measures are one weighted point, so the clustering reads far fewer rows
    than there are customers. Of ``tries`` starts the tightest result counts. With fewer different points than segments, each is one.
    """
    measures = visit_measures(df).persist()
    raw = [F.log("visit_days"), F.col("days_since_last").cast("double"), F.col("morning_share")]
    stats = measures.agg(*[f(c) for c in raw for f in (F.avg, F.stddev_pop)]).first()
    scaled = [((c - stats[2 * i]) / stats[2 * i + 1] if stats[2 * i + 1] else F.lit(0.0)).alias(f"_{m}") for i, (c, m) in enumerate(zip(raw, MEASURES))]
    assemble = VectorAssembler(inputCols=[f"_{m}" for m in MEASURES], outputCol="_point").transform
    points = assemble(measures.groupBy(*MEASURES).agg(F.count(F.lit(1)).cast("double").alias("_weight")).select("*", *scaled)).persist()
    try:
        clusters = min(segments, points.count())
        if clusters < 2:
            return measures.withColumn("segment", F.lit(1))
        fits = [KMeans(k=clusters, maxIter=100, tol=1e-6, seed=seed + i, featuresCol="_point", weightCol="_weight").fit(points) for i in range(tries)]
        # A start that leaves a segment empty counts only if all do.
        best = min(fits, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
    finally:
        points.unpersist()
    best.setPredictionCol("_segment")
    return best.transform(assemble(measures.select("*", *scaled))).select("email", *MEASURES, (F.col("_segment") + 1).alias("segment"))
