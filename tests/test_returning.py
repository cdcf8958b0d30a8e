"""Forecast of returning customers: better than guessing, and blind to what comes later."""

from __future__ import annotations

import numpy as np
import pytest

from patronage.operators.returning import predict_returns

AS_OF = "2025-02-20"


def _share_ordered(score, returned):
    """Share of pairs of one returned and one other customer in which the returned one scores higher; ties count half."""
    order, counts = np.unique(score, return_inverse=True)
    no, yes = (np.bincount(counts[returned == x], minlength=len(order)) for x in (False, True))
    return (yes * (np.cumsum(no) - no / 2)).sum() / (yes.sum() * no.sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_forecast_holds_on_the_following_days(spark, data_dir, folder):
    df = spark.read.parquet(f"{data_dir}/{folder}/customer_rows.parquet")
    found = predict_returns(df, AS_OF).toPandas()
    seen = df.where(f"email IS NOT NULL AND created_at < timestamp'{AS_OF}'").select("email").distinct().count()
    assert len(found) == seen == found["email"].nunique() and found["return_probability"].between(0, 1).all()
    returned = found["returned"].to_numpy()
    share = returned.mean()
    chance = found["return_probability"].to_numpy()
    assert _share_ordered(chance, returned) >= _share_ordered(found["visit_days"].to_numpy(), returned) - 0.02
    assert seen < 10_000 or ((chance - returned) ** 2).mean() < share * (1 - share)


def test_later_rows_change_no_chance_and_few_rows_are_enough(spark):
    rows = [(f"often{i}", f"2025-0{m}-{d:02} 09:00:00") for i in range(8) for m, d in [(1, 1 + i), (1, 10 + i), (2, 10)]]
    rows += [(f"once{i}", f"2025-01-{1 + i:02} 12:00:00") for i in range(8)] + [(None, "2025-01-01 00:00:00"), ("often1", None)]
    # Made-up visits: the second table adds some from the day of the forecast on.
    later = rows + [("once1", "2025-02-20 00:00:00"), ("once2", "2025-03-22 00:00:00"), ("new", "2025-02-21 10:00:00")]

    def forecast(visits):
        df = spark.createDataFrame(visits, "email string, at string").selectExpr("email", "to_timestamp(at) AS created_at")
        return {r["email"]: r for r in predict_returns(df, AS_OF).collect()}

    plain, more = forecast(rows), forecast(later)
    assert {e: r["return_probability"] for e, r in plain.items()} == {e: r["return_probability"] for e, r in more.items()}
    assert [e for e, r in more.items() if r["returned"]] == ["once1"] and plain["often1"]["visit_days"] == 3
    assert min(plain[f"often{i}"]["return_probability"] for i in range(8)) > max(plain[f"once{i}"]["return_probability"] for i in range(8))
    assert [r["return_probability"] for r in forecast([("a", "2025-02-19 10:00:00")]).values()] == [0.5]
    assert forecast(rows[:0]) == {}
    assert 0 <= forecast([("a", "2025-01-01 10:00:00")])["a"]["return_probability"] <= 1
