"""Parsing of batch lines: quoting, field counts, ages, times and the reasons for rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from patronage.sources import batches, landing

GEN_HEADER = '"first_name","last_name","age","gender","address","email","phone","profession","manager","created_at"'
TABLE_HEADER = GEN_HEADER.replace('"phone"', '"phone_number"').replace('"profession"', '"job"')


def rec(*fields):
    return ",".join('"' + f.replace('"', '""') + '"' for f in fields)


# Made-up customer lines for the test, including deliberately broken ones.
GOOD = rec("Jürgen", "Müller", "34.0", "M", 'Hauptstraße 1, "Hof" 2', "a@example.com", "0555-1000", "Chef", "Ann Lee", "2025-03-25T10:00:00.123456")
GOOD_EMPTY = rec("", "Lee", "", "F", "", "", "", "", "", "2025-03-25T10:00:00")
BACKSLASH = rec("x", "y", "7", "F", "a\\b", " spaced@example.com ", "0012", "chef ", "m", "2025-03-25T23:59:59.5")
NINE = ",".join(['"a"'] * 9)
ELEVEN = ",".join(['"a"'] * 11)
BAD_AGE = rec("a", "b", "34.5", "M", "x", "e", "p", "j", "m", "2025-03-25T10:00:00")
ABC_AGE = rec("a", "b", "abc", "M", "x", "e", "p", "j", "m", "2025-03-25T10:00:00")
BAD_TIME = rec("a", "b", "34", "M", "x", "e", "p", "j", "m", "2025-13-25T10:00:00")
OPEN = '"a","b","34","M","x,"e","p","j","m","2025-03-25T10:00:00"'

OBJECTS = [
    (1, "raw/2025-03-25/data_20250325100000.csv", dt.date(2025, 3, 25), "data_20250325100000.csv", 100, dt.datetime(2025, 3, 26)),
    (2, "raw/2025-03-25/data_20250325110000.csv", dt.date(2025, 3, 25), "data_20250325110000.csv", 100, dt.datetime(2025, 3, 26)),
    (3, "raw/2025-03-25/data_1.CSV", dt.date(2025, 3, 25), "data_1.CSV", 10, dt.datetime(2025, 3, 26)),
    (4, "raw/2025-03-26/data_20250326000000.csv", dt.date(2025, 3, 26), "data_20250326000000.csv", 0, dt.datetime(2025, 3, 27)),
    (5, "raw/2025-03-26/data_20250326010000.csv", dt.date(2025, 3, 26), "data_20250326010000.csv", 50, dt.datetime(2025, 3, 27)),
    (6, "raw/2025-03-26/export_1.csv", dt.date(2025, 3, 26), "export_1.csv", 50, dt.datetime(2025, 3, 27)),
]
LINES = [
    (1, 1, GEN_HEADER), (1, 2, GOOD), (1, 3, GOOD_EMPTY), (1, 4, ""), (1, 5, BACKSLASH),
    (2, 1, TABLE_HEADER), (2, 2, NINE), (2, 3, ELEVEN), (2, 4, BAD_AGE), (2, 5, ABC_AGE), (2, 6, BAD_TIME), (2, 7, OPEN),
    (3, 1, GEN_HEADER), (3, 2, GOOD),
    (5, 1, "shift notes"),
    (6, 1, GEN_HEADER), (6, 2, NINE),
]


@pytest.fixture()
def zone(spark):
    objects = spark.createDataFrame(OBJECTS, "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp")
    lines = spark.createDataFrame(LINES, "file_id bigint, line_no int, line string")
    return objects, lines


def test_listing_is_case_sensitive_and_keeps_empty_files(zone):
    objects, _ = zone
    paths = sorted(r["path"] for r in landing.list_landing_files(objects, ["2025-03-25", "2025-03-26", "2025-04-01"]).collect())
    assert paths == [
        "raw/2025-03-25/data_20250325100000.csv",
        "raw/2025-03-25/data_20250325110000.csv",
        "raw/2025-03-26/data_20250326000000.csv",
        "raw/2025-03-26/data_20250326010000.csv",
    ]
    assert landing.list_landing_files(objects, ["2025-04-01"]).count() == 0


def test_good_lines_become_records_byte_for_byte(zone):
    objects, lines = zone
    parsed = batches.parse_record_lines(batches.batch_record_lines(objects, lines))
    good = {r["line_no"]: r for r in parsed.where("file_id = 1").collect()}
    assert set(good) == {2, 3, 5}  # header and empty line are not records
    r = good[2]
    assert (r["first_name"], r["last_name"], r["age"]) == ("Jürgen", "Müller", 34)
    assert r["address"] == 'Hauptstraße 1, "Hof" 2'
    assert r["phone_number"] == "0555-1000"
    assert r["created_at"] == dt.datetime(2025, 3, 25, 10, 0, 0, 123456)
    assert r["ds"] == dt.date(2025, 3, 25) and r["source_file"] == "data_20250325100000.csv"
    e = good[3]
    assert (e["first_name"], e["age"], e["email"], e["job"]) == (None, None, None, None)
    b = good[5]
    assert (b["address"], b["email"], b["phone_number"], b["job"]) == ("a\\b", " spaced@example.com ", "0012", "chef ")
    assert b["created_at"] == dt.datetime(2025, 3, 25, 23, 59, 59, 500000)


def test_reject_reasons(zone):
    objects, lines = zone
    bad = {r["line_no"]: r["reason"] for r in batches.bad_lines(batches.parse_record_lines(batches.batch_record_lines(objects, lines))).collect()}
    assert bad == {2: "field_count", 3: "field_count", 4: "bad_age", 5: "bad_age", 6: "bad_time", 7: "open_quote"}


def test_strict_read_fails_whole_read(zone):
    objects, lines = zone
    parsed = batches.parse_record_lines(batches.batch_record_lines(objects, lines))
    with pytest.raises(Exception, match="malformed batch line"):
        batches.strict_records(parsed).count()
    only_good = objects.where("file_id = 1")
    assert batches.strict_records(batches.parse_record_lines(batches.batch_record_lines(only_good, lines))).count() == 3


def test_validation_verdicts(zone):
    objects, lines = zone
    v = {r["file_id"]: (r["header"], r["records"], r["bad_lines"], r["status"]) for r in batches.validate_batch_files(objects, lines).collect()}
    assert v == {
        1: ("generator", 3, 0, "ok"),
        2: ("table", 6, 6, "bad"),
        4: (None, 0, 0, "empty"),
        5: ("other", 0, 0, "header_only"),
    }


def test_json_lines_bind_by_name(spark):
    objects = spark.createDataFrame(
        [(9, "raw/2025-03-25/data_1.json", dt.date(2025, 3, 25), "data_1.json", 10, dt.datetime(2025, 3, 26))],
        "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp",
    )
    lines = spark.createDataFrame(
        [
            (9, 1, '{"first_name": "A", "age": 40, "phone": "01", "profession": "Chef", "created_at": "2025-03-25T10:00:00", "extra": 1}'),
            (9, 2, ""),
            (9, 3, '{"first_name": "", "email": null, "created_at": "2025-03-25T10:00:00.5"}'),
        ],
        "file_id bigint, line_no int, line string",
    )
    rows = sorted(batches.read_json_batches(objects, lines).collect(), key=lambda r: r["first_name"])
    assert len(rows) == 2
    assert (rows[0]["first_name"], rows[0]["email"]) == ("", None)
    assert (rows[1]["age"], rows[1]["phone_number"], rows[1]["job"]) == (40, "01", "Chef")


def test_repeated_uploads_compare_copies_line_by_line(spark):
    day = dt.datetime(2025, 3, 26)
    objects = spark.createDataFrame(
        [
            (1, "raw/2025-03-25/data_a.csv", dt.date(2025, 3, 25), "data_a.csv", 5, day),
            (2, "raw/2025-03-26/data_a.csv", dt.date(2025, 3, 26), "data_a.csv", 5, day),
            (3, "raw/2025-03-25/data_b.csv", dt.date(2025, 3, 25), "data_b.csv", 5, day),
            (4, "raw/2025-03-27/data_b.csv", dt.date(2025, 3, 27), "data_b.csv", 5, day),
            (5, "raw/2025-03-28/data_b.csv", dt.date(2025, 3, 28), "data_b.csv", 5, day),
            (6, "raw/2025-03-25/data_c.json", dt.date(2025, 3, 25), "data_c.json", 0, day),
            (7, "raw/2025-03-26/data_c.json", dt.date(2025, 3, 26), "data_c.json", 0, day),
            (8, "raw/2025-03-25/data_d.csv", dt.date(2025, 3, 25), "data_d.csv", 5, day),
            (9, "raw/2025-03-26/data_d.csv", dt.date(2025, 3, 26), "data_d.csv", 0, day),
            (10, "raw/2025-03-26/export_e.csv", dt.date(2025, 3, 26), "export_e.csv", 5, day),
            (11, "raw/2025-03-27/export_e.csv", dt.date(2025, 3, 27), "export_e.csv", 5, day),
        ],
        "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp",
    )
    lines = spark.createDataFrame(
        [(1, 1, "h"), (1, 2, "x"), (2, 1, "h"), (2, 2, "x"),
         (3, 1, "h"), (3, 2, "x"), (4, 1, "h"), (4, 2, "x"), (5, 1, "h"), (5, 2, "y"),
         (8, 1, "h"), (10, 1, "h"), (11, 1, "h")],
        "file_id bigint, line_no int, line string",
    )
    got = {r["file_name"]: (r["copies"], r["first_ds"].isoformat(), r["last_ds"].isoformat(), r["same_content"])
           for r in landing.repeated_uploads(objects, lines).collect()}
    assert got == {
        "data_a.csv": (2, "2025-03-25", "2025-03-26", True),
        "data_b.csv": (3, "2025-03-25", "2025-03-28", False),
        "data_c.json": (2, "2025-03-25", "2025-03-26", True),
        "data_d.csv": (2, "2025-03-25", "2025-03-26", False),
    }


def test_anomalous_batches_are_flagged(spark):
    from patronage.operators import anomalies

    # Made-up batch files for the test: twelve ordinary ones, one mostly empty, one with evening jobs at 3 am.
    objects, lines = [], []
    jobs_at = {"03": "Engineer", "09": "Barista", "19": "Chef"}
    for f in range(14):
        objects.append((f, f"raw/2025-03-25/data_{f:02d}.csv", dt.date(2025, 3, 25), f"data_{f:02d}.csv", 4000, dt.datetime(2025, 3, 26)))
        lines.append((f, 1, GEN_HEADER))
        for i in range(30):
            hour = ["03", "09", "19"][i % 3]
            job = jobs_at[hour]
            fields = ["Ann", "Lee", "30", "F", "1 Main St", f"u{f}_{i}@example.com", "0555", job, "Bo", f"2025-03-25T{hour}:00:00"]
            if f == 12:
                fields = ["", "", "", "F", "", "", "", "", "", f"2025-03-25T{hour}:00:00"]
            if f == 13 and hour == "03":
                fields[7] = "Chef"
            lines.append((f, i + 2, rec(*fields)))
    o = spark.createDataFrame(objects, "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp")
    ln = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    flagged = {r["file_id"]: r["reasons"] for r in anomalies.flag_anomalous_batches(anomalies.batch_features(o, ln)).where("flagged").collect()}
    assert set(flagged) == {12, 13}
    assert "null_rate" in flagged[12] and "mismatch_rate" in flagged[13]


def test_a_batch_of_one_fitting_profession_is_flagged(spark):
    from patronage.operators import anomalies
    from patronage.schema import BAND_PROFESSIONS

    # Made-up batch files for the test: twelve with all afternoon professions, one with a single one of them.
    usual = BAND_PROFESSIONS["other"]
    objects, lines = [], []
    for f in range(13):
        objects.append((f, f"raw/2025-03-25/data_{f:02d}.csv", dt.date(2025, 3, 25), f"data_{f:02d}.csv", 4000, dt.datetime(2025, 3, 26)))
        lines.append((f, 1, GEN_HEADER))
        for i in range(30):
            job = usual[0] if f == 12 else usual[(i + f) % len(usual)]
            lines.append((f, i + 2, rec("Ann", "Lee", "30", "F", "1 Main St", f"u{f}_{i}@example.com", "0555", job, "Bo", "2025-03-25T15:00:00")))
    o = spark.createDataFrame(objects, "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp")
    ln = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    flagged = anomalies.flag_anomalous_batches(anomalies.batch_features(o, ln)).where("flagged").collect()
    assert {r["file_id"]: r["reasons"] for r in flagged} == {12: ["mix_distance"]}


def test_json_lines_with_reject_reasons(spark):
    objects = spark.createDataFrame(
        [(9, "raw/2025-03-25/data_1.json", dt.date(2025, 3, 25), "data_1.json", 10, dt.datetime(2025, 3, 26))],
        "file_id bigint, path string, ds date, file_name string, size_bytes bigint, landed_at timestamp",
    )
    # Made-up JSON lines for the test, three of them broken on purpose.
    lines = spark.createDataFrame(
        [
            (9, 1, '{"first_name": "A", "age": 40, "created_at": "2025-03-25T10:00:00"}'),
            (9, 2, '{"first_name": "B", "age": "x", "created_at": "2025-03-25T10:00:00"}'),
            (9, 3, '{"first_name": "C", "created_at": "25/03/2025"}'),
            (9, 4, 'not json at all'),
            (9, 5, '{"first_name": "D", "age": null}'),
            (9, 6, '{"first_name": "E", "age": 34.0}'),
        ],
        "file_id bigint, line_no int, line string",
    )
    read = {r["first_name"]: r["age"] for r in batches.read_json_batches(objects, lines).collect()}
    assert read == {"A": 40, "B": None, "C": None, None: None, "D": None, "E": 34}
    bad = {r["line_no"]: r["reason"] for r in batches.json_bad_lines(objects, lines).collect()}
    assert bad == {2: "bad_age", 3: "bad_time", 4: "bad_json"}
