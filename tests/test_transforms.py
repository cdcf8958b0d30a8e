"""Column functions and row transforms on hand-built values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patronage.functions import day_part, flatten_lines, iso_timestamp, normalize_email
from patronage.operators import quality, transforms


def test_conform_schema_and_empty_strings(spark):
    raw = spark.createDataFrame(
        [("A", "", "34.0", "M", "", "", "0012", "", "", "2025-03-25T10:00:00.5")],
        ", ".join(f"`{c}` string" for c in ["first_name", "last_name", "age", "gender", "address", "email", "phone_number", "job", "manager", "created_at"]),
    )
    nulls = transforms.conform_schema(raw).first()
    assert (nulls["last_name"], nulls["age"], nulls["phone_number"]) == (None, 34, "0012")
    assert nulls["created_at"] == dt.datetime(2025, 3, 25, 10, 0, 0, 500000)
    kept = transforms.conform_schema(raw, empty_as_null=False).first()
    assert (kept["last_name"], kept["email"], kept["job"]) == ("", "", "")


def test_rename_filter_stamp_and_duplicate_count(spark):
    df = spark.createDataFrame([("a", None), ("a", "x"), (None, "y"), (None, "")], "c1 string, c2 string")
    renamed = transforms.rename_columns(df, ["email", "job"])
    assert renamed.columns == ["email", "job"]
    assert transforms.rename_columns(renamed, {"job": "profession"}).columns == ["email", "profession"]
    assert transforms.filter_not_null(renamed, ["job"]).count() == 3  # '' passes
    stamped = transforms.stamp_snapshot_date(renamed, "2025-03-31")
    assert stamped.columns[0] == "snapshot_date" and stamped.first()["snapshot_date"] == dt.date(2025, 3, 31)
    assert quality.duplicate_count(renamed).first()["duplicate_count"] == 2


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 25, 12, 59, 59), "a\nb\r\nc", "  Mixed@Example.COM "), (dt.datetime(2025, 3, 25, 20, 0, 0), None, None), (None, "", "x")],
        "ts timestamp, address string, email string",
    )
    rows = df.select(
        day_part("ts").alias("part"), flatten_lines("address").alias("flat"), iso_timestamp("ts").alias("iso"),
        normalize_email("email").alias("norm"),
    ).collect()
    assert [r["part"] for r in rows] == ["morning", "evening", None]
    assert rows[0]["flat"] == "a, b\r, c" and rows[1]["flat"] is None
    assert rows[0]["iso"] == "2025-03-25T12:59:59.000000"
    assert rows[0]["norm"] == "mixed@example.com" and rows[1]["norm"] is None
    assert df.select(F.lit(1)).count() == 3


def test_command_line_lists_and_runs_plans(spark, data_dir, capsys):
    from patronage.__main__ import available_plans, main

    plans = available_plans()
    assert "top_professions_after_dedup" in plans and "backfill_snapshots" in plans
    assert all(not name.startswith("_") for name in plans)
    assert main(["list"]) == 0
    assert "peak_hours" in capsys.readouterr().out
    assert main(["run", "no_such_plan", f"{data_dir}/sf0.001"]) == 2


def test_day_part_band_edges(spark):
    times = [(dt.datetime(2025, 3, 25, h, m, s),) for h, m, s in [(7, 59, 59), (8, 0, 0), (12, 59, 59), (13, 0, 0), (17, 59, 59), (18, 0, 0), (20, 59, 59), (21, 0, 0)]]
    got = [r[0] for r in spark.createDataFrame(times, "ts timestamp").select(day_part("ts")).collect()]
    assert got == ["other", "morning", "morning", "other", "other", "evening", "evening", "other"]
