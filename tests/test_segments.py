"""Customer segments: quality of the clusters and tables with few customers."""

from __future__ import annotations

import numpy as np
import pytest

from patronage.operators.segments import MEASURES, customer_segments


def _scaled(found):
    raw = np.column_stack([np.log(found["visit_days"]), found["days_since_last"], found["morning_share"]]).astype(float)
    deviation = raw.std(axis=0)
    return (raw - raw.mean(axis=0)) / np.where(deviation > 0, deviation, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_customers_lie_near_the_centre_of_their_segment(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/customer_rows.parquet")
    found = customer_segments(df).toPandas()
    assert len(found) == df.where("email is not null and created_at is not null").select("email").distinct().count()
    points, own = _scaled(found), found["segment"].to_numpy() - 1
    assert set(own) == set(range(5))
    centres = np.array([points[own == i].mean(axis=0) for i in range(5)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    chosen = distances[np.arange(len(own)), own]
    assert (chosen <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert chosen.sum() <= 0.5 * (points**2).sum()


def test_few_customers(spark):
    rows = [("a", "2025-01-01 09:00:00"), ("b", "2025-01-01 10:00:00"), ("b", None), (None, "2025-03-01 10:00:00"), ("c", None)]
    df = spark.createDataFrame(rows, "email string, created_at string").selectExpr("email", "to_timestamp(created_at) AS created_at")
    found = {tuple(r) for r in customer_segments(df).collect()}
    assert found == {("a", 1, 0, 1.0, 1), ("b", 1, 0, 1.0, 1)}
    later = df.union(spark.sql("SELECT 'd', timestamp'2025-02-01 20:00:00'"))
    assert {r.segment for r in customer_segments(later).collect()} == {1, 2}
    assert customer_segments(df.limit(0)).columns == ["email", *MEASURES, "segment"]
    assert customer_segments(df.limit(0)).count() == 0
