"""Forecasting which customers come back soon, learned from the visits before a date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions import utc_date
from patronage.session import checkpoint_root

FEATURES = ["seen_days", "since_last", "since_first", "recent", "share_of_days"]


def _seen_before(visits: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Per email with a visit before ``day``: number of visit days and the features of the forecast."""
    ago = F.date_diff(F.lit(day), "day")
    last, first = F.min(ago), F.max(ago)
    return visits.where(F.col("day") < F.lit(day)).groupBy("email").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.log1p(F.count(F.lit(1))).alias("seen_days"),
        F.log1p(last).alias("since_last"),
        F.log1p(first).alias("since_first"),
        F.log1p(F.count_if(ago <= days)).alias("recent"),
        (F.count(F.lit(1)) / (first + 1)).alias("share_of_days"),
    )


def _with_return(seen: DataFrame, visits: DataFrame, day: dt.date, days: int) -> DataFrame:
    """``seen`` with ``returned``: whether the email has a visit from ``day`` on, before ``days`` have passed."""
    until = day + dt.timedelta(days=days)
    back = visits.where((F.col("day") >= F.lit(day)) & (F.col("day") < F.lit(until))).select("email").distinct()
    return seen.join(back.withColumn("_back", F.lit(True)), "email", "left").withColumn("returned", F.col("_back").isNotNull()).drop("_back")


def predict_returns(df: DataFrame, as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Chance that each customer seen before ``as_of`` has a visit in the ``days`` from then on, and whether one did.

    Returns ``email, visit_days, returned, return_probability``. The model, a logistic regression over number, age and
    frequency of visit days, learns from who came back in the ``days`` before ``as_of``, so no later row influences
    it. Where there was no customer before that time, every chance is 0.5. Rows without an email or a time are left out.

    Records are reduced to one row per email and day first, so a placeholder email costs as many rows as there are days.
    """
    day = dt.date.fromisoformat(str(as_of))
    checkpoint_root(df.sparkSession)
    known = df.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
    visits = known.select("email", utc_date("created_at").alias("day")).distinct().checkpoint()
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    earlier = day - dt.timedelta(days=days)
    lessons = _with_return(_seen_before(visits, earlier, days), visits, earlier, days)
    customers = _with_return(_seen_before(visits, day, days), visits, day, days)
    if lessons.isEmpty():
        scored = customers.withColumn("return_probability", F.lit(0.5))
    else:
        learner = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50)
        model = learner.fit(features.transform(lessons.withColumn("label", F.col("returned").cast("double"))))
        chance = F.round(F.get(vector_to_array("probability"), F.lit(1)), 6)
        scored = model.transform(features.transform(customers)).withColumn("return_probability", chance)
    return scored.select("email", "visit_days", "returned", "return_probability")

