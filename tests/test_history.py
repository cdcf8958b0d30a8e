"""Histories on hand-built rows: repeated and missing days, ties, NULL means, rows landed before the start."""

from __future__ import annotations

import datetime as dt

import pytest

from patronage.operators import history

D = dt.date


def test_day_over_day_skips_repeated_days(spark):
    aggs = spark.createDataFrame(
        [(D(2025, 3, 1), 10, 40.0), (D(2025, 3, 2), 12, None), (D(2025, 3, 3), 5, 41.0), (D(2025, 3, 3), 6, 42.0), (D(2025, 3, 5), 15, 43.0)],
        "snapshot_date date, total_customers bigint, avg_age double",
    )
    rows = {r["snapshot_date"]: r for r in history.snapshot_day_over_day(aggs).collect()}
    assert sorted(rows) == [D(2025, 3, 1), D(2025, 3, 2), D(2025, 3, 5)]
    assert rows[D(2025, 3, 1)]["prev_date"] is None and rows[D(2025, 3, 1)]["total_change"] is None
    assert (rows[D(2025, 3, 2)]["total_change"], rows[D(2025, 3, 2)]["avg_age_change"]) == (2, None)
    assert rows[D(2025, 3, 5)]["prev_date"] == D(2025, 3, 2)
    assert rows[D(2025, 3, 5)]["avg_age_change"] is None  # previous mean is NULL


def test_rank_changes_share_ranks_and_skip_repeats(spark):
    top = spark.createDataFrame(
        [(D(2025, 3, 1), "Chef", 5), (D(2025, 3, 1), "Doctor", 5), (D(2025, 3, 1), "", 2),
         (D(2025, 3, 2), "Chef", 1), (D(2025, 3, 2), "Chef", 1),
         (D(2025, 3, 3), "Doctor", 9), (D(2025, 3, 3), "Chef", 3), (D(2025, 3, 3), "Artist", 3)],
        "snapshot_date date, profession string, profession_count bigint",
    )
    rows = {(r["snapshot_date"], r["profession"]): r for r in history.profession_rank_changes(top).collect()}
    assert (D(2025, 3, 2), "Chef") not in rows
    assert rows[(D(2025, 3, 1), "Chef")]["day_rank"] == 1 and rows[(D(2025, 3, 1), "Doctor")]["day_rank"] == 1
    assert rows[(D(2025, 3, 1), "")]["day_rank"] == 3
    chef = rows[(D(2025, 3, 3), "Chef")]
    assert (chef["day_rank"], chef["prev_date"], chef["prev_day_rank"]) == (2, D(2025, 3, 1), 1)
    assert rows[(D(2025, 3, 3), "Artist")]["prev_day_rank"] is None


def test_history_check_finds_gaps_repeats_and_long_days(spark):
    aggs = spark.createDataFrame(
        [(D(2025, 3, 1), 1, 1.0), (D(2025, 3, 3), 1, 1.0), (D(2025, 3, 3), 1, 1.0), (D(2025, 3, 4), 1, 1.0)],
        "snapshot_date date, total_customers bigint, avg_age double",
    )
    top = spark.createDataFrame(
        [(D(2025, 3, 1), "Chef", 1), (D(2025, 3, 4), "Chef", 1), (D(2025, 3, 4), "Chef", 1)]
        + [(D(2025, 3, 5), f"J{i}", 1) for i in range(11)],
        "snapshot_date date, profession string, profession_count bigint",
    )
    got = {r["snapshot_date"]: (r["summary_rows"], r["profession_rows"], r["distinct_professions"]) for r in history.snapshot_history_check(aggs, top).collect()}
    assert got == {D(2025, 3, 2): (0, 0, 0), D(2025, 3, 3): (2, 0, 0), D(2025, 3, 4): (1, 2, 1), D(2025, 3, 5): (0, 11, 11)}


ROWS = [
    # job, age, created_at, ds  (made-up rows for the test)
    ("Chef", 30, dt.datetime(2024, 1, 5, 10), D(2024, 1, 5)),
    ("Chef", None, dt.datetime(2024, 3, 1, 10), D(2024, 3, 2)),
    ("Doctor", 50, None, D(2024, 3, 3)),
    (None, 70, dt.datetime(2024, 3, 3, 10), D(2024, 3, 3)),
]


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(ROWS, "job string, age bigint, created_at timestamp, ds date")


def test_backfill_summaries_count_rows_landed_by_each_day(landed):
    got = {r["snapshot_date"]: (r["total_customers"], r["avg_age"]) for r in history.backfill_summaries(landed, "2024-03-01", "2024-03-04").collect()}
    assert got == {
        D(2024, 3, 1): (1, 30.0),  # the January row counts from the start
        D(2024, 3, 2): (2, 30.0),
        D(2024, 3, 3): (3, 50.0),
        D(2024, 3, 4): (3, 50.0),
    }


def test_backfill_top_values_include_untimed_rows(landed):
    got = sorted((r["snapshot_date"].isoformat(), r["profession"], r["profession_count"]) for r in history.backfill_top_values(landed, "2024-03-02", "2024-03-03", 1).collect())
    assert got == [("2024-03-02", "Chef", 2), ("2024-03-03", "Chef", 2)]
    two = sorted((r["snapshot_date"].isoformat(), r["profession"]) for r in history.backfill_top_values(landed, "2024-03-03", "2024-03-03", 2).collect())
    assert two == [("2024-03-03", "Chef"), ("2024-03-03", "Doctor")]


def test_versions_collapse_repeats_and_share_ties(spark):
    t1, t2 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 11, 30)
    base = ("A", "Lee", 30, "F", "x", "1", "Chef", "m")
    rows = [
        ("a@example.com",) + base + (t1,),
        ("a@example.com",) + base + (t1,),  # repeated load
        ("a@example.com", "A", "Lee", 31, "F", "x", "1", "Chef", "m", t1),  # tied version
        ("a@example.com",) + base + (t2,),
        ("a@example.com",) + base + (None,),
        (None,) + base + (t1,),
    ]
    df = spark.createDataFrame(
        rows,
        "email string, first_name string, last_name string, age bigint, gender string, address string, phone_number string, job string, manager string, created_at timestamp",
    )
    got = sorted((r["age"], r["valid_from"], r["valid_to"], r["is_current"]) for r in history.customer_versions(df).collect())
    assert got == [(30, t1, t2, False), (30, t2, None, True), (31, t1, t2, False)]
