"""Table jobs on hand-built tables: appends, atomic replacement, snapshot slices, expiry, merge."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from patronage.operators import quality
from patronage.plans import jobs
from patronage.schema import TABLE_SCHEMA
from patronage.sinks import tables

from test_parsing import GEN_HEADER, rec

T0 = dt.datetime(2025, 3, 25, 10, 0, 0)


def customer_row(name, email, job="Chef", age=30, minutes=0, ds="2025-03-25"):
    return (name, "Lee", age, "F", "1 Main St", email, "0555", job, "M", T0 + dt.timedelta(minutes=minutes), dt.date.fromisoformat(ds), "data_x.csv")


@pytest.fixture()
def db(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name, scratch


def make_table(spark, db, rows, name="customers"):
    dbname, home = db
    table = f"{dbname}.{name}"
    tables.append_table(spark.createDataFrame(rows, TABLE_SCHEMA), table, f"{home}/{name}")
    return table


def landing(spark, records, bad=False):
    # Made-up landing zone for the test: one good batch file, optionally one with a broken line.
    objects = [(1, "raw/2025-03-25/data_20250325100000.csv", dt.date(2025, 3, 25), "data_20250325100000.csv", 10, dt.datetime(2025, 3, 26))]
    lines = [(1, 1, GEN_HEADER)] + [(1, i + 2, r) for i, r in enumerate(records)]
    if bad:
        objects.append((2, "raw/2025-03-25/data_20250325110000.csv", dt.date(2025, 3, 25), "data_20250325110000.csv", 10, dt.datetime(2025, 3, 26)))
        lines += [(2, 1, GEN_HEADER), (2, 2, ",".join(['"a"'] * 9))]
    return (
        spark.createDataFrame(objects, "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp"),
        spark.createDataFrame(lines, "file_id bigint, line_no int, line string"),
    )


NEW = [
    rec("N1", "Lee", "40", "F", "x", "n1@example.com", "1", "Chef", "m", "2025-03-25T11:00:00"),
    rec("N2", "Lee", "41.0", "M", "x", "a@example.com", "1", "Doctor", "m", "2025-03-25T12:00:00"),
]


def test_append_twice_doubles_and_creates_table(spark, db):
    table = f"{db[0]}.fresh"
    objects, lines = landing(spark, NEW)
    jobs.append_batches(objects, lines, ["2025-03-25"], table, f"{db[1]}/fresh")
    jobs.append_batches(objects, lines, ["2025-03-25"], table)
    assert spark.table(table).count() == 4


def test_failed_append_leaves_table_unchanged(spark, db):
    table = make_table(spark, db, [customer_row("A", "a@example.com")])
    objects, lines = landing(spark, NEW, bad=True)
    with pytest.raises(Exception):
        jobs.append_batches(objects, lines, ["2025-03-25"], table)
    assert [r["first_name"] for r in spark.table(table).collect()] == ["A"]


def test_load_and_validate_branches(spark, db):
    table = make_table(spark, db, [customer_row("A", "a@example.com")])
    objects, lines = landing(spark, NEW)
    assert jobs.load_and_validate(spark, objects, lines, ["2025-04-01"], table).status == "skipped"
    report = jobs.load_and_validate(spark, objects, lines, ["2025-03-25"], table)
    assert report.status == "deduplicated" and report.duplicate_count == 1
    names = sorted(r["first_name"] for r in spark.table(table).collect())
    assert names == ["N1", "N2"]  # N2 is newer than A for a@example.com
    objects2, lines2 = landing(spark, [rec("N3", "Lee", "1", "F", "x", "n3@example.com", "1", "Chef", "m", "2025-03-25T13:00:00")])
    assert jobs.load_and_validate(spark, objects2, lines2, ["2025-03-25"], table).status == "loaded"
    bad_objects, bad_lines = landing(spark, NEW, bad=True)
    report = jobs.load_and_validate(spark, bad_objects, bad_lines, ["2025-03-25"], table, raise_on_failure=False)
    assert report.status == "failed"
    assert spark.table(table).count() == 3


def test_repeated_emails_are_looked_up_once_for_check_and_rewrite(spark, db, monkeypatch):
    rows = [
        customer_row("A-old", "a@example.com"), customer_row("A", "a@example.com", minutes=5), customer_row("B", "b@example.com"),
        customer_row("Nobody-old", None), customer_row("Nobody", None, minutes=5), customer_row("Empty", ""),
    ]
    table, plans = make_table(spark, db, rows), []
    gate, search = quality.duplicate_gate, jobs.remove_duplicates

    def planned_gate(df):
        found = gate(df)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    def without_search(spark, table, **known):
        assert known["repeated_keys"].count() == 2
        search(spark, table, **known)

    monkeypatch.setattr(quality, "duplicate_gate", planned_gate)
    monkeypatch.setattr(jobs, "remove_duplicates", without_search)
    assert jobs.deduplicate_if_repeated(spark, table) == 2
    assert sorted(r["first_name"] for r in spark.table(table).collect()) == ["A", "B", "Empty", "Nobody"]
    assert jobs.deduplicate_if_repeated(spark, table) == 0
    assert all("InMemoryTableScan" in plan for plan in plans) and len(plans) == 2


def test_replace_table_reads_itself_and_keeps_old_version_on_failure(spark, db):
    rows = [customer_row("A", "a@example.com", minutes=0), customer_row("B", "a@example.com", minutes=5)]
    table = make_table(spark, db, rows)
    jobs.remove_duplicates(spark, table)
    assert [r["first_name"] for r in spark.table(table).collect()] == ["B"]
    before = tables.table_location(spark, table)
    failing = spark.table(table).withColumn("first_name", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception):
        tables.replace_table(failing, table)
    assert tables.table_location(spark, table) == before
    assert [r["first_name"] for r in spark.table(table).collect()] == ["B"]


def test_publish_snapshot_replaces_only_its_day(spark, db):
    dbname, home = db
    table = make_table(spark, db, [customer_row("A", "a@example.com", age=30), customer_row("B", "b@example.com", job=None, age=50)])
    summary, top = f"{dbname}.summary", f"{dbname}.top"
    jobs.publish_snapshot(spark, table, "2025-03-30", f"{home}/snap", summary, top)
    jobs.publish_snapshot(spark, table, "2025-03-31", f"{home}/snap", summary, top)
    jobs.publish_snapshot(spark, table, "2025-03-31", f"{home}/snap", summary, top)
    rows = sorted((r["snapshot_date"].isoformat(), r["total_customers"], r["avg_age"]) for r in spark.table(summary).collect())
    assert rows == [("2025-03-30", 2, 40.0), ("2025-03-31", 2, 40.0)]
    assert spark.table(top).where("snapshot_date = DATE'2025-03-31'").count() == 1
    nulls = make_table(spark, db, [customer_row("C", "c@example.com", job=None)], "only_null_jobs")
    jobs.publish_snapshot(spark, nulls, "2025-03-31", f"{home}/snap", summary, top)
    assert spark.table(top).where("snapshot_date = DATE'2025-03-31'").count() == 0
    assert spark.table(top).where("snapshot_date = DATE'2025-03-30'").count() == 1


def test_expiry_boundary(spark, db):
    dbname, home = db
    as_of = dt.date(2026, 3, 27)
    days = [as_of - dt.timedelta(days=d) for d in (364, 365, 366)]
    objects = spark.createDataFrame(
        [(i, f"raw/{d}/data_{i}.csv", f"data_{i}.csv", 1, dt.datetime(2025, 1, 1), d) for i, d in enumerate(days)],
        "file_id bigint, path string, file_name string, size_bytes bigint, landed_at timestamp, ds date",
    )
    name = f"{dbname}.landing_objects"
    objects.write.partitionBy("ds").format("parquet").saveAsTable(f"{name}_managed")
    with pytest.raises(ValueError, match="managed"):
        jobs.expire_landing_partitions(spark, [f"{name}_managed"], as_of, 365)
    objects.write.partitionBy("ds").format("parquet").option("path", f"{home}/objects").saveAsTable(name)
    dropped = jobs.expire_landing_partitions(spark, [name], as_of, 365)
    assert dropped == [str(days[2]), str(days[1])][::-1] or sorted(dropped) == sorted([str(days[1]), str(days[2])])
    assert [r["ds"] for r in spark.table(name).collect()] == [days[0]]
    assert jobs.expire_landing_partitions(spark, [name], as_of, 365) == []
    assert spark.read.parquet(f"{home}/objects").count() == 3  # the files are the storage owner's to delete


def test_end_to_end_from_landing_files(spark, db):
    import os

    from patronage.sources import landing as landing_source

    dbname, home = db
    root = (home[5:] if home.startswith("file:") else home) + "/raw"
    # Made-up batch files for the test: a returning customer, a walk-in without email, a header-only file.
    files = {
        "2025-03-25/data_20250325100000.csv": [
            rec("Ann", "Lee", "30.0", "F", "1 Main St, Springfield", "ann@example.com", "0555 1", "Chef", "Bo", "2025-03-25T10:00:00.5"),
            rec("Cy", "Ng", "", "M", "", "", "", "Doctor", "", "2025-03-25T11:00:00"),
        ],
        "2025-03-26/data_20250326100000.csv": [
            rec("Ann", "Lee", "31", "F", "2 Side St", "ann@example.com", "0555 2", "Artist", "Bo", "2025-03-26T19:00:00"),
        ],
        "2025-03-26/data_20250326110000.csv": [],
    }
    for rel, records in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join([GEN_HEADER] + records) + "\n")
    table = f"{dbname}.customers"
    summary, top = f"{dbname}.summary", f"{dbname}.top"
    dates = ["2025-03-25", "2025-03-26"]
    for _ in range(2):  # the second run appends the same files again and deduplicates back
        objects, lines = landing_source.scan_landing_zone(spark, root, dates=dates)
        report = jobs.load_and_validate(spark, objects, lines, dates, table, f"{home}/customers")
        assert report.status == "deduplicated"
        jobs.publish_snapshot(spark, table, "2025-03-27", f"{home}/snap", summary, top)
    rows = sorted((r["first_name"], r["age"], r["job"], r["ds"].isoformat()) for r in spark.table(table).collect())
    assert rows == [("Ann", 31, "Artist", "2025-03-26"), ("Cy", None, "Doctor", "2025-03-25")]
    s = spark.table(summary).collect()
    assert [(r["total_customers"], r["avg_age"]) for r in s] == [(2, 31.0)]
    assert sorted((r["profession"], r["profession_count"]) for r in spark.table(top).collect()) == [("Artist", 1), ("Doctor", 1)]


def test_scan_table_reads_the_current_version(spark, db):
    from patronage.sources.tables import scan_table

    table = make_table(spark, db, [customer_row("A", "a@example.com"), customer_row("B", "a@example.com", minutes=1)])
    jobs.remove_duplicates(spark, table)
    assert [r["first_name"] for r in scan_table(spark, table).collect()] == ["B"]
