"""File round trips, landing-zone scans, and streams that must equal their batch results across restarts."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from patronage.operators import quality, reports
from patronage.schema import RECORD_COLUMNS, TABLE_SCHEMA
from patronage.plans import jobs
from patronage.sinks import landing_files, tables
from patronage.sources import landing
from patronage.streaming import ingest, monitors

from test_parsing import GEN_HEADER, rec

# Made-up records for the test, with the awkward values a file round trip must keep.
ODD = [
    ("Jürgen", "Müller", 34, "M", 'Line one\nline "two", \\end', "  a@Example.com ", "0012 34", "chef ", "", dt.datetime(2025, 3, 25, 10, 0, 0, 123456), dt.date(2025, 3, 25), "f"),
    (None, "", None, "F", None, None, None, None, None, None, dt.date(2025, 3, 26), "f"),
    ("x" * 5000, "Ünal", 18, "F", "a,b,c", "b@example.com", "+49 (0) 1", "Chef", "M", dt.datetime(2025, 3, 26, 0, 0, 0), dt.date(2025, 3, 26), "f"),
]


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_csv_round_trip_and_landed_dates_stay(spark, scratch):
    df = spark.createDataFrame(ODD, TABLE_SCHEMA)
    out = f"{scratch}/csv"
    landing_files.write_quoted_csv(df.where("ds = '2025-03-25'"), out)
    landing_files.write_quoted_csv(df.where("ds = '2025-03-26'"), out)
    with pytest.raises(FileExistsError):
        landing_files.write_quoted_csv(df, out)
    back = landing_files.read_quoted_csv(spark, out)
    expected = df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c) for c in RECORD_COLUMNS], "ds")
    assert _rows(back, RECORD_COLUMNS + ["ds"]) == _rows(expected, RECORD_COLUMNS + ["ds"])
    text = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(out[5:] if out.startswith("file:") else out) for f in fs if f.endswith(".csv")), encoding="utf-8").read()
    assert text.startswith('"first_name","last_name"')


def test_json_round_trip_keeps_empty_strings(spark, scratch):
    df = spark.createDataFrame(ODD, TABLE_SCHEMA)
    out = f"{scratch}/json"
    landing_files.write_json_batches(df, out)
    with pytest.raises(FileExistsError):
        landing_files.write_json_batches(df, out)
    back = landing_files.read_json_batches_files(spark, out)
    assert _rows(back, RECORD_COLUMNS + ["ds"]) == _rows(df, RECORD_COLUMNS + ["ds"])


def _write_landing(root, files):
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def _database(spark, scratch):
    name = f"d_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name


def _local(path):
    return path[5:] if path.startswith("file:") else path


LINE_A = rec("A", "Lee", "30", "F", "x", "a@example.com", "1", "Chef", "m", "2025-03-25T10:00:00")
LINE_B = rec("B", "Lee", "31.0", "F", "x", "a@example.com", "1", "Chef", "m", "2025-03-25T11:00:00")
LINE_C = rec("C", "Lee", "", "F", "x", "c@example.com", "1", "Chef", "m", "2025-03-24T09:00:00")


def test_scan_landing_zone_reads_real_files(spark, scratch):
    root = _local(scratch) + "/landing"
    _write_landing(root, {
        "2025-03-25/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n",
        "2025-03-25/data_1.CSV": f"{GEN_HEADER}\n",
        "2025-03-26/data_20250326100000.csv": "",
    })
    objects, lines = landing.scan_landing_zone(spark, root)
    listed = {(r["ds"].isoformat(), r["file_name"], r["size_bytes"]) for r in landing.list_landing_files(objects, ["2025-03-25", "2025-03-26"]).select("ds", F.regexp_extract("path", "([^/]+)$", 1).alias("file_name"), "size_bytes").collect()}
    assert listed == {("2025-03-25", "data_20250325100000.csv", len(GEN_HEADER) + len(LINE_A.encode()) + 2), ("2025-03-26", "data_20250326100000.csv", 0)}
    assert lines.count() == 3
    from patronage.sources import batches

    verdicts = {r["path"]: (r["records"], r["status"]) for r in batches.validate_batch_files(objects, lines).collect()}
    assert verdicts == {"2025-03-25/data_20250325100000.csv": (1, "ok"), "2025-03-26/data_20250326100000.csv": (0, "empty")}


def test_ingest_takes_each_file_once_across_restarts(spark, scratch):
    root = _local(scratch) + "/landing"
    bad = ",".join(['"a"'] * 9)
    _write_landing(root, {"2025-03-25/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n{bad}\n"})
    db, ck = _database(spark, scratch), f"{scratch}/ck"
    table, quarantine = f"{db}.customers", f"{db}.quarantine"
    ingest.ingest_new_files(spark, root, table, quarantine, scratch, ck)
    ingest.ingest_new_files(spark, root, table, quarantine, scratch, ck)  # nothing new: no repeats
    _write_landing(root, {
        "2025-03-26/data_20250326100000.csv": f"{GEN_HEADER}\n{LINE_B}\n\n",
        "2025-03-27/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n",  # same name, another folder
        "2025-03-26/notes_1.txt": "not a batch\n",
    })
    ingest.ingest_new_files(spark, root, table, quarantine, scratch, ck, max_files_per_trigger=1)
    got = sorted((r["first_name"], r["ds"].isoformat()) for r in spark.table(table).collect())
    assert got == [("A", "2025-03-25"), ("A", "2025-03-27"), ("B", "2025-03-26")]
    assert [r["reason"] for r in spark.table(quarantine).collect()] == ["field_count"]
    jobs.remove_duplicates(spark, table)
    assert [r["first_name"] for r in spark.table(table).collect()] == ["B"]


def test_ingest_stopped_between_its_writes_stores_each_record_once(spark, scratch, monkeypatch):
    root = _local(scratch) + "/landing"
    bad = ",".join(['"a"'] * 9)
    _write_landing(root, {"2025-03-25/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n{bad}\n"})
    db, ck = _database(spark, scratch), f"{scratch}/ck"
    table, quarantine = f"{db}.customers", f"{db}.quarantine"
    write = tables.replace_load

    def stop_before_quarantine(df, name, load):
        if name == quarantine:
            raise RuntimeError("stopped")
        write(df, name, load)

    monkeypatch.setattr(tables, "replace_load", stop_before_quarantine)
    with pytest.raises(Exception, match="stopped"):
        ingest.ingest_new_files(spark, root, table, quarantine, scratch, ck)
    monkeypatch.undo()
    assert spark.table(table).count() == 1 and spark.table(quarantine).count() == 0
    ingest.ingest_new_files(spark, root, table, quarantine, scratch, ck)
    assert spark.table(table).count() == 1 and spark.table(quarantine).count() == 1


def test_compacted_day_without_records_ends_empty(spark, scratch):
    df = spark.createDataFrame(ODD, TABLE_SCHEMA)
    landing_files.write_compacted_day(df.limit(0), f"{scratch}/days", "2025-03-25")
    landing_files.write_compacted_day(df, f"{scratch}/days", "2025-03-26")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        landing_files.write_compacted_day(df.limit(0), f"{scratch}/days", "2025-03-26")
    days = spark.read.schema(TABLE_SCHEMA).parquet(f"{scratch}/days")
    assert {(r["ds"].isoformat(), r["count"]) for r in days.groupBy("ds").count().collect()} == {("2025-03-26", 3)}


def test_maintain_latest_equals_batch_dedupe(spark, scratch):
    root = _local(scratch) + "/landing"
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    table = f"{db}.latest"
    start = spark.createDataFrame([("Old", "Lee", 1, "F", "x", "a@example.com", "1", "Chef", "m", dt.datetime(2025, 3, 25, 10, 30), dt.date(2025, 3, 25), "s")], TABLE_SCHEMA)
    tables.append_table(start, table, f"{scratch}/latest")
    ck = f"{scratch}/ck"
    _write_landing(root, {"2025-03-25/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n{LINE_C}\n"})
    ingest.maintain_latest(spark, root, table, f"{db}.quarantine", f"{scratch}/quarantine", ck)
    _write_landing(root, {"2025-03-26/data_20250326100000.csv": f"{GEN_HEADER}\n{LINE_B}\n"})
    ingest.maintain_latest(spark, root, table, f"{db}.quarantine", f"{scratch}/quarantine", ck)
    spark.catalog.refreshTable(table)
    got = sorted((r["email"], r["first_name"]) for r in spark.table(table).collect())
    assert got == [("a@example.com", "B"), ("c@example.com", "C")]  # the late, older A never wins


def test_monitors_equal_batch_results_across_restarts(spark, data_dir, scratch):
    source = spark.read.parquet(f"{data_dir}/odd/customer_rows.parquet")
    src = f"{scratch}/src"
    source.repartition(6).write.parquet(src)
    records = spark.readStream.schema(source.schema).option("maxFilesPerTrigger", 2).parquet(src)
    db = f"m_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    for build, name in [
        (monitors.running_summary, "summary"),
        (monitors.rows_by_email, "dups"),
        (monitors.hourly_counts, "hourly"),
        (monitors.daily_distinct_emails, "daily"),
    ]:
        monitors.publish_complete(build(records), f"{db}.{name}", f"{scratch}/{name}", f"{scratch}/ck_{name}")
        # A second run on the same checkpoint finds nothing new and keeps the result.
        monitors.publish_complete(build(records), f"{db}.{name}", f"{scratch}/{name}", f"{scratch}/ck_{name}")
        spark.catalog.refreshTable(f"{db}.{name}")
    s = spark.table(f"{db}.summary").first()
    b = reports.customer_summary(source).first()
    assert s["total_customers"] == b["total_customers"] and abs(s["avg_age"] - b["avg_age"]) < 1e-9
    assert monitors.repeated_emails(spark.table(f"{db}.dups")).first()["duplicate_count"] == quality.duplicate_gate(source).first()["duplicate_count"]
    hourly = spark.table(f"{db}.hourly")
    assert hourly.agg(F.sum("rows")).first()[0] == source.where("created_at is not null").count()
    daily = {r["created_date"]: r["emails"] for r in spark.table(f"{db}.daily").collect()}
    batch = {r["created_date"]: r["distinct_emails"] for r in reports.daily_record_counts(source).collect()}
    assert daily == batch


def test_json_ingest_once_and_continuous_trigger(spark, scratch):
    root = _local(scratch) + "/landing"
    line = '{"first_name": "J", "age": 5, "phone": "01", "profession": "Chef", "created_at": "2025-03-25T10:00:00"}'
    _write_landing(root, {"2025-03-25/data_1.json": line + "\n\n", "2025-03-25/data_1.csv": f"{GEN_HEADER}\n"})
    db, ck = _database(spark, scratch), f"{scratch}/json_ck"
    out = f"{db}.customers"
    ingest.ingest_json_files(spark, root, out, f"{db}.quarantine", scratch, ck)
    _write_landing(root, {"2025-03-26/data_1.json": line + "\n"})
    query = ingest.ingest_json_files(spark, root, out, f"{db}.quarantine", scratch, ck, every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["first_name"], r["job"], r["phone_number"], r["ds"].isoformat()) for r in spark.table(out).collect())
    assert got == [("J", "Chef", "01", "2025-03-25"), ("J", "Chef", "01", "2025-03-26")]


def test_json_ingest_keeps_every_line(spark, scratch):
    root = _local(scratch) + "/landing"
    # Made-up lines for the test, two of them broken on purpose.
    lines = ['{"first_name": "A", "age": 5}', '{"first_name": "B", "age": "x"}', "", "not json"]
    _write_landing(root, {"2025-03-25/data_1.json": "\n".join(lines) + "\n"})
    db = _database(spark, scratch)
    ingest.ingest_json_files(spark, root, f"{db}.customers", f"{db}.quarantine", scratch, f"{scratch}/json_ck")
    got = {(r["first_name"], r["age"], r["source_file"]) for r in spark.table(f"{db}.customers").collect()}
    assert got == {("A", 5, "data_1.json"), ("B", None, "data_1.json"), (None, None, "data_1.json")}
    assert {r["reason"] for r in spark.table(f"{db}.quarantine").collect()} == {"bad_age", "bad_json"}


def test_land_by_date_files_under_run_date(spark, scratch):
    df = spark.createDataFrame(ODD, TABLE_SCHEMA)
    out = f"{scratch}/landed"
    landing_files.land_by_date(df, out, "2025-04-02")
    back = landing_files.read_quoted_csv(spark, out)
    assert {r["ds"].isoformat() for r in back.select("ds").collect()} == {"2025-04-02"}
    assert back.count() == 3


def test_scan_only_requested_dates(spark, scratch):
    root = _local(scratch) + "/landing"
    _write_landing(root, {
        "2025-03-25/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n",
        "2025-03-26/data_20250326100000.csv": f"{GEN_HEADER}\n{LINE_B}\n",
    })
    objects, lines = landing.scan_landing_zone(spark, root, dates=["2025-03-26", "2025-03-30"])
    assert [r["ds"].isoformat() for r in objects.collect()] == ["2025-03-26"]
    assert lines.count() == 2
    none_objects, none_lines = landing.scan_landing_zone(spark, root, dates=["2025-04-01"])
    assert none_objects.count() == 0 and none_lines.count() == 0


def test_read_back_fails_on_untyped_value_and_json_text_is_iso(spark, scratch):
    root = _local(scratch) + "/bad_csv"
    _write_landing(root, {"ds=2025-03-25/part-0.csv": f"{GEN_HEADER}\n" + rec("a", "b", "abc", "M", "x", "e", "p", "j", "m", "2025-03-25T10:00:00") + "\n"})
    with pytest.raises(Exception, match="malformed CSV batch record"):
        landing_files.read_quoted_csv(spark, root).count()
    out = f"{scratch}/json_text"
    landing_files.write_json_batches(spark.createDataFrame(ODD[:1], TABLE_SCHEMA), out)
    texts = [
        open(os.path.join(dp, f), encoding="utf-8").read()
        for dp, _, fs in os.walk(_local(out))
        for f in fs
        if f.endswith(".json")
    ]
    assert any('"created_at":"2025-03-25T10:00:00.123456"' in t for t in texts)


def test_read_csv_batch_files_from_dated_folders(spark, scratch):
    from patronage.sources.csv_files import read_csv_batch_files

    root = _local(scratch) + "/landing"
    multi = rec("M", "Lee", "33", "F", "line one\nline two", "m@example.com", "1", "Chef", "m", "2025-03-25T12:00:00")
    nine = ",".join(['"a"'] * 9)
    _write_landing(root, {
        "2025-03-25/data_20250325100000.csv": f"{GEN_HEADER}\n{LINE_A}\n{multi}\n",
        "2025-03-25/data_20250325110000.CSV": f"{GEN_HEADER}\n{LINE_B}\n",
        "2025-03-26/data_20250326100000.csv": f"{GEN_HEADER}\n{LINE_B}\n{nine}\n",
    })
    good = read_csv_batch_files(spark, root, ["2025-03-25"])
    rows = sorted((r["first_name"], r["address"], r["ds"].isoformat(), r["source_file"]) for r in good.collect())
    assert rows == [("A", "x", "2025-03-25", "data_20250325100000.csv"), ("M", "line one\nline two", "2025-03-25", "data_20250325100000.csv")]
    with pytest.raises(Exception, match="malformed CSV batch record"):
        read_csv_batch_files(spark, root).count()
    lenient = read_csv_batch_files(spark, root, strict=False)
    assert sorted(r["first_name"] for r in lenient.collect()) == ["A", "B", "M"]
    assert read_csv_batch_files(spark, root, ["2025-04-01"]).count() == 0


def test_list_landing_files_at(spark, scratch):
    root = _local(scratch) + "/landing"
    _write_landing(root, {"2025-03-25/data_1.csv": "", "2025-03-25/data_1.csv.tmp": "x", "2025-03-26/data_2.csv": "y"})
    got = sorted(r["path"] for r in landing.list_landing_files_at(spark, root, ["2025-03-25"]).collect())
    assert got == ["2025-03-25/data_1.csv"]


def test_replacing_a_partitioned_table_returns_only_new_rows(spark, scratch):
    old = spark.createDataFrame([(1, "a"), (2, "b/c=d")], "n int, part string")
    tables.create_table(spark, "partitioned_rows", old.schema, scratch, ("part",))
    old.write.insertInto("partitioned_rows")
    spark.sql("MSCK REPAIR TABLE partitioned_rows")
    tables.replace_table(spark.createDataFrame([(3, "a"), (4, "e")], old.schema), "partitioned_rows")
    assert sorted(map(tuple, spark.table("partitioned_rows").collect())) == [(3, "a"), (4, "e")]
    spark.sql("DROP TABLE partitioned_rows")
