"""Physical plans: limits before shuffles, top-k without a global sort, pruned scans, no Python."""

from __future__ import annotations

import re

import pytest

from patronage.operators import reports
from patronage.plans import customer_reports, snapshot_history


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_ten_uses_take_ordered(spark, data_dir):
    plan = plan_text(customer_reports.top_professions_after_dedup(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = customer_reports.profession_counts(spark, f"{data_dir}/sf0.001")
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(job)" in scan
    assert "ReadSchema: struct<job:string>" in scan


def test_aggregates_are_partial_before_the_shuffle(spark, data_dir):
    plan = plan_text(customer_reports.duplicate_emails(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan


@pytest.mark.parametrize(
    "fn",
    [
        customer_reports.duplicate_gate,
        customer_reports.rank_by_recency,
        customer_reports.dedupe_normalized_email,
        customer_reports.returning_customers_by_day,
        snapshot_history.customer_versions,
        snapshot_history.profession_rank_changes,
    ],
)
def test_batch_plans_stay_in_the_jvm(spark, data_dir, fn):
    plan = plan_text(fn(spark, f"{data_dir}/sf0.001"))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_publish_profile_reads_only_three_columns(spark, data_dir):
    from patronage.operators import reports

    df = spark.read.parquet(f"{data_dir}/sf0.001/customer_rows.parquet")
    plan = plan_text(reports.job_profile(df))
    assert "ReadSchema: struct<age:bigint,job:string,created_at:timestamp>" in plan
    assert "partial_count" in plan


def test_cube_counts_emails_without_a_copy_of_the_table_for_each_grouping(spark):
    rows = [("2025-03-01 09:00:00", "Chef", None, "a", 20), ("2025-03-02 09:00:00", None, "F", "a", 30), ("2025-04-02 21:00:00", "Chef", "F", None, None)]
    df = spark.createDataFrame(rows, "at string, job string, gender string, email string, age long").selectExpr("*", "timestamp(at) AS created_at")
    cube = reports.dashboard_cube(df)
    assert "Expand" not in plan_text(cube)
    found = {(r["grouped_by"], r["job"], r["gender"]): (r["rows"], r["emails"], r["avg_age"]) for r in cube.collect()}
    assert found["", None, None] == (3, 1, 25.0)
    assert found["job", "Chef", None] == (2, 1, 20.0) and found["job", None, None] == (1, 1, 30.0)
    assert found["job,gender", "Chef", None] == (1, 1, 20.0) and found["job,gender", "Chef", "F"] == (1, 0, None)
