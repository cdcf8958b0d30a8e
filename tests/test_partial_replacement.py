"""Customers tables replaced in parts, erased for good, and carried through whole days."""

from __future__ import annotations

import datetime as dt
import glob
import uuid

import pytest
from pyspark.sql import functions as F

from patronage.operators import retention
from patronage.plans import daily_cycle, jobs
from patronage.schema import TABLE_SCHEMA
from patronage.sinks import tables

from test_jobs import NEW, customer_row, db, landing, make_table  # noqa: F401 - db is a fixture
from test_parsing import GEN_HEADER, rec


def _files(spark, table):
    return set(spark.table(table).inputFiles())


def _names(spark, table):
    return sorted(r["first_name"] for r in spark.table(table).collect())


def _people(n):
    return [customer_row(f"P{i}", f"p{i}@example.com") for i in range(n)]


def test_merging_one_row_leaves_all_other_files_untouched(spark, db):
    table = f"{db[0]}.latest"
    rows = spark.createDataFrame(_people(200), TABLE_SCHEMA)
    tables.create_email_table(spark, table, TABLE_SCHEMA, f"{db[1]}/latest", parts=8)
    jobs.merge_into_latest(spark, table, rows)
    before = _files(spark, table)
    assert len(before) >= 8 and spark.table(table).count() == 200
    newer = spark.createDataFrame([customer_row("New", "p7@example.com", minutes=5)], TABLE_SCHEMA)
    jobs.merge_into_latest(spark, table, newer)
    after = _files(spark, table)
    changed = spark.table(table).where("first_name = 'New'").select(tables.EMAIL_PART).first()[0]
    assert {f for f in before - after} == {f for f in before if f"/{tables.EMAIL_PART}={changed}/" in f}
    assert len(before & after) == len(before) - len(before - after) > 0
    assert spark.table(table).count() == 200 and "P7" not in _names(spark, table)
    jobs.merge_into_latest(spark, table, newer.limit(0))
    assert _files(spark, table) == after


def test_a_replacement_stopped_halfway_hides_no_customer(spark, db, monkeypatch):
    table = make_table(spark, db, [customer_row("A-old", "a@example.com"), customer_row("B", "b@example.com", minutes=9)])
    tables.append_table(spark.createDataFrame([customer_row("A", "a@example.com", minutes=5), customer_row("B-old", "b@example.com")], TABLE_SCHEMA), table)
    repoint, calls = tables._repoint, []

    def stop_after_one(*args):
        if calls:
            raise RuntimeError("stopped")
        calls.append(repoint(*args))

    failing = spark.table(table).withColumn("first_name", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(Exception, match="boom"):
        tables.replace_table(failing, table)
    assert _names(spark, table) == ["A", "A-old", "B", "B-old"]
    monkeypatch.setattr(tables, "_repoint", stop_after_one)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.remove_duplicates(spark, table)
    monkeypatch.undo()
    spark.catalog.refreshTable(table)
    assert {"A", "B"} < set(_names(spark, table)) and spark.table(table).count() == 3
    jobs.remove_duplicates(spark, table)
    assert _names(spark, table) == ["A", "B"]


def test_batch_loads_and_streams_share_a_table(spark, scratch, db):
    from patronage.streaming import ingest
    from test_files_and_streams import LINE_A, LINE_B, _local, _write_landing

    table = f"{db[0]}.customers"
    objects, lines = landing(spark, NEW)
    jobs.load_and_validate(spark, objects, lines, ["2025-03-25"], table, f"{db[1]}/customers")
    root = _local(scratch) + "/landing"
    _write_landing(root, {"2025-03-26/data_20250326100000.csv": f"{GEN_HEADER}\n{LINE_A}\n{LINE_B}\n"})
    ingest.ingest_new_files(spark, root, table, f"{db[0]}.quarantine", scratch, f"{scratch}/ck")
    assert _names(spark, table) == ["A", "B", "N1", "N2"]
    jobs.remove_duplicates(spark, table)
    assert spark.table(table).count() == spark.table(table).select("email").distinct().count()
    plain = f"{db[0]}.plain"
    spark.createDataFrame([], TABLE_SCHEMA).write.saveAsTable(plain)
    with pytest.raises(ValueError, match="load_id"):
        ingest.ingest_new_files(spark, root, plain, f"{db[0]}.quarantine", scratch, f"{scratch}/other")


@pytest.mark.parametrize("layout", ["managed", "by load", "by email"])
def test_forgotten_customers_are_only_in_the_listed_versions(spark, db, layout):
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")  # so that the test can search the files
    name = f"{db[0]}.customers"
    rows = [
        customer_row("Gone", "gone@example.com", ds="2024-09-30"), customer_row("Kept", "kept@example.com", ds="2024-10-01"),
        customer_row("Back", " BACK@example.com", ds="2020-01-01"), customer_row("Back", "back@example.com", ds="2025-01-01"),
        customer_row("Nobody", None, ds="2024-01-01"), customer_row("Somebody", None, ds="2025-01-01"),
    ]
    df = spark.createDataFrame(rows, TABLE_SCHEMA)
    try:
        if layout == "managed":
            df.write.saveAsTable(name)
        elif layout == "by load":
            tables.append_table(df, name, f"{db[1]}/home")
        else:
            tables.create_email_table(spark, name, TABLE_SCHEMA, f"{db[1]}/home", parts=4)
            tables.in_columns_of(df, name).write.insertInto(name)
        tables.replace_table(spark.table(name), name)  # a second version
        listed = jobs.forget_inactive_customers(spark, name, "2025-09-30")
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    found = spark.table(name).collect()
    assert sorted(str(r["first_name"]) for r in found) == ["Back", "Back", "Kept", "None", "None", "Somebody"]
    assert all(r["age"] == 30 and r["job"] == "Chef" for r in found)
    listed = [path.removeprefix("file:") for path in listed]
    stored = {f: open(f, "rb").read() for f in glob.glob(db[1].removeprefix("file:") + "/**/*.parquet", recursive=True)}
    earlier = [text for file, text in stored.items() if file.startswith(tuple(listed))]
    current = b"".join(text for file, text in stored.items() if not file.startswith(tuple(listed)))
    assert len(earlier) >= 2 and any(b"gone@example.com" in text for text in earlier)
    assert b"kept@example.com" in current and b"gone@example.com" not in current and b"Nobody" not in current
    files = _files(spark, name)
    assert {f.removeprefix("file:") for f in jobs.forget_inactive_customers(spark, name, "2025-09-30")} == set(listed)
    assert _files(spark, name) == files


@pytest.mark.parametrize("email, most", [("gone@example.com", 1), ("gone@example.com", 0), ("", 1), (None, 1)])
def test_emails_are_searched_for_inactive_customers_once(spark, db, monkeypatch, email, most):
    monkeypatch.setattr(jobs, "MAX_LISTED_EMAILS", most)
    rows = [customer_row("Gone", email, ds="2024-09-30"), customer_row("Kept", "kept@example.com"), customer_row("Kept", None)]
    table, searches, find = make_table(spark, db, rows), [], retention.inactive_emails

    def counted_find(*args):
        searches.append(find(*args))
        return searches[-1]

    monkeypatch.setattr(retention, "inactive_emails", counted_find)
    replace, written = tables.replace_table, []

    def planned_replace(df, name, rebalance):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        assert rebalance == (most == 0)
        return replace(df, name, rebalance=rebalance)

    monkeypatch.setattr(tables, "replace_table", planned_replace)
    for _ in range(2):
        jobs.forget_inactive_customers(spark, table, "2025-09-30")
    assert sorted(str(r["first_name"]) for r in spark.table(table).collect()) == ["Kept", "Kept", "None"]
    assert len(searches) == 2 and len(written) == 1 and "InMemoryTableScan" in written[0]
    assert most == 0 or "BroadcastHashJoin" in written[0]


def test_daily_cycle_goes_on_after_a_stop(spark, db, monkeypatch):
    table = make_table(spark, db, [customer_row("A", "a@example.com", age=50)])
    objects, lines = landing(spark, NEW, bad=True)
    third = (3, "raw/2025-03-27/data_3.csv", dt.date(2025, 3, 27), "data_3.csv", 9, dt.datetime(2025, 3, 28))
    more = [(3, 1, GEN_HEADER), (3, 2, rec("N3", "Lee", "20", "F", "x", "n3@example.com", "1", "Chef", "m", "2025-03-27T13:00:00"))]
    objects, lines = objects.union(spark.createDataFrame([third], objects.schema)), lines.union(spark.createDataFrame(more, lines.schema))
    names = [f"{db[0]}.{n}" for n in ("runs", "quarantine", "summary", "top")]

    def replay():
        return daily_cycle.replay_daily_runs(spark, objects, lines, "2025-03-24", "2025-03-27", table, f"{db[1]}/{uuid.uuid4().hex}", *names)

    publish = jobs.publish_snapshot

    def stop_on_the_25th(spark, source, day, *rest):
        if str(day) == "2025-03-25":
            raise RuntimeError("stopped")
        publish(spark, source, day, *rest)

    monkeypatch.setattr(jobs, "publish_snapshot", stop_on_the_25th)
    with pytest.raises(RuntimeError, match="stopped"):
        replay()
    monkeypatch.undo()
    expected = [
        ("2025-03-24", "skipped", 0, 1, 1, 50.0), ("2025-03-25", "deduplicated", 2, 2, 2, 40.5),
        ("2025-03-26", "skipped", 0, 2, 2, 40.5), ("2025-03-27", "loaded", 1, 3, 3, 101 / 3),
    ]
    for _ in range(2):
        assert sorted((str(r[0]), *r[1:]) for r in replay().collect()) == expected
    assert spark.table(names[1]).count() == 1 and spark.table(names[2]).count() == 4


def test_daily_cycle_reads_the_landing_zone_once(spark, db):
    table = make_table(spark, db, [customer_row("A", "a@example.com", age=50)])
    objects, lines = landing(spark, NEW)
    again = objects.withColumns({"file_id": F.lit(5).cast("bigint"), "ds": F.lit(dt.date(2025, 3, 26))})
    both = lines.union(lines.withColumn("file_id", F.lit(5).cast("bigint")))
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    names = [f"{db[0]}.{n}" for n in ("runs", "quarantine", "summary", "top")]
    runs = daily_cycle.replay_daily_runs(
        spark, objects.union(again), both.withColumn("line", counted("line")), "2025-03-25", "2025-03-27", table, f"{db[1]}/replay", *names
    )
    assert [r["loaded_rows"] for r in runs.orderBy("snapshot_date").collect()] == [2, 2, 0]
    assert [r["table_rows"] for r in runs.orderBy("snapshot_date").collect()] == [2, 2, 2]
    assert read.value == both.count()
