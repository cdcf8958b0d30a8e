"""Parsing landed batches into typed customer records.

CSV batches: line 1 is a header (whatever names it uses); each later line
that is not empty is ten fields bound by position to the record columns. An
empty field is NULL; other values are kept byte for byte. A line that cannot
become a record gets a reason, the first that applies of ``open_quote``,
``field_count``, ``bad_age`` and ``bad_time``.

JSON batches: one object per line, keys bound by name (``phone`` and
``profession`` are the generator's names for ``phone_number`` and ``job``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.parsing import (
    csv_fields,
    line_is_well_formed,
    parse_age,
    parse_iso_timestamp,
)
from patronage.schema import GENERATOR_HEADER, RECORD_COLUMNS, TABLE_COLUMNS
from patronage.sources.landing import is_csv_batch, is_json_batch

N_FIELDS = len(RECORD_COLUMNS)
_AGE = RECORD_COLUMNS.index("age")
_CREATED = RECORD_COLUMNS.index("created_at")


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _text(i: int, empty_as_null: bool = True) -> Column:
    """Field ``i`` as text; the empty field is read as NULL unless ``empty_as_null`` is off."""
    return F.nullif(_field(i), F.lit("")) if empty_as_null else _field(i)


def batch_record_lines(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Record lines of CSV batch files: not the header, not empty; with the file's ds and name."""
    files = objects.where(is_csv_batch()).select("file_id", "ds", F.col("file_name").alias("source_file"))
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).join(files, "file_id")


def parse_record_lines(record_lines: DataFrame, empty_as_null: bool = True) -> DataFrame:
    """Parse record lines: the typed record columns, ``ds``, ``source_file``, provenance and ``reason``.

    ``reason`` is NULL for a good line. An empty field is NULL; with
    ``empty_as_null=False`` an empty text field stays an empty string (an
    empty age or time is NULL either way).
    """
    fielded = record_lines.withColumn(
        "_fields", F.when(line_is_well_formed(F.col("line")), csv_fields(F.col("line")))
    )
    age_text = _text(_AGE)
    time_text = _text(_CREATED)
    age = parse_age(age_text)
    created = parse_iso_timestamp(time_text)
    reason = (
        F.when(F.col("_fields").isNull(), F.lit("open_quote"))
        .when(F.size("_fields") != N_FIELDS, F.lit("field_count"))
        .when(age_text.isNotNull() & age.isNull(), F.lit("bad_age"))
        .when(time_text.isNotNull() & created.isNull(), F.lit("bad_time"))
    )
    values = []
    for i, name in enumerate(RECORD_COLUMNS):
        if name == "age":
            values.append(age.alias(name))
        elif name == "created_at":
            values.append(created.alias(name))
        else:
            values.append(_text(i, empty_as_null).alias(name))
    return fielded.select(
        *values, "ds", "source_file", "file_id", "line_no", "line", reason.alias("reason")
    )


def good_records(parsed: DataFrame) -> DataFrame:
    """Records of the lines that parsed, in table column order."""
    return parsed.where(F.col("reason").isNull()).select(*TABLE_COLUMNS)


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become records, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def strict_records(parsed: DataFrame) -> DataFrame:
    """Records of all lines, failing the whole job at the first malformed line.

    The check runs inside the tasks (``raise_error``), so no row count or
    listing is collected first and a failed read yields no rows at all.
    """
    message = F.concat(
        F.lit("malformed batch line ("),
        F.coalesce(F.col("reason"), F.lit("")),
        F.lit(") in "),
        F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(" line "),
        F.col("line_no").cast("string"),
    )
    # A filter, not a projected column: column pruning could drop a projection
    # that a count() never reads, but every filter runs.
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return parsed.where(guard).select(*TABLE_COLUMNS)


def header_kind(header_line: Column) -> Column:
    """'generator' or 'table' for the two known header forms, 'other' for any other first line."""
    names = csv_fields(header_line)
    table_names = F.array(*[F.lit(c) for c in RECORD_COLUMNS])
    generator_names = F.array(*[F.lit(c) for c in GENERATOR_HEADER])
    return (
        F.when(header_line.isNull(), F.lit(None).cast("string"))
        .when(line_is_well_formed(header_line) & (names == generator_names), F.lit("generator"))
        .when(line_is_well_formed(header_line) & (names == table_names), F.lit("table"))
        .otherwise(F.lit("other"))
    )


def good_record() -> Column:
    """True for lines of a parsed batch file that became records: after the header, not empty, no reject."""
    return (F.col("line_no") > 1) & (F.col("line") != "") & F.col("reason").isNull()


def validate_batch_files(
    objects: DataFrame, lines: DataFrame, extra_sums: dict[str, Column] | None = None, parts: dict[str, Column] | None = None
) -> DataFrame:
    """One verdict per CSV batch file: header form, record count, malformed lines and status.

    Every line of the batch files is read once: one aggregation per file
    yields the header line, the record and malformed-line counts and any
    ``extra_sums`` (named counts or sums over the parsed lines, for callers that
    profile files further; :func:`good_record` selects the lines that became
    records). With ``parts`` (named columns of the parsed lines) the column
    ``parts`` also lists the extra sums of every combination of their values.
    """
    files = objects.where(is_csv_batch()).select("file_id", "path", "ds", F.col("file_name").alias("source_file"))
    parsed = parse_record_lines(lines.join(files.select("file_id", "ds", "source_file"), "file_id"))
    is_record = (F.col("line_no") > 1) & (F.col("line") != "")
    extra_sums, parts = extra_sums or {}, parts or {}
    per_file = parsed.withColumns(parts).groupBy("file_id", *parts).agg(
        F.count_if(is_record).alias("_records"),
        F.count_if(is_record & F.col("reason").isNotNull()).alias("_bad"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        *[agg.alias(name) for name, agg in extra_sums.items()],
    )
    if parts:
        per_file = per_file.groupBy("file_id").agg(
            F.max("_header").alias("_header"),
            F.collect_list(F.struct(*parts, *extra_sums)).alias("parts"),
            *[F.sum(name).alias(name) for name in ("_records", "_bad", *extra_sums)],
        )
    records = F.coalesce(F.col("_records"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("_bad"), F.lit(0)).cast("long")
    has_lines = F.col("_records").isNotNull()
    status = (
        F.when(~has_lines, F.lit("empty"))
        .when(records == 0, F.lit("header_only"))
        .when(bad > 0, F.lit("bad"))
        .otherwise(F.lit("ok"))
    )
    return files.join(per_file, "file_id", "left").select(
        "file_id",
        "path",
        "ds",
        F.when(has_lines, header_kind(F.coalesce(F.col("_header"), F.lit("")))).alias("header"),
        records.alias("records"),
        bad.alias("bad_lines"),
        status.alias("status"),
        *extra_sums,
        *(["parts"] if parts else []),
    )


# Key names of a JSON batch object, and their value types.
JSON_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("profession", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)


def parse_json_lines(json_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed record columns from JSON-object lines plus ``reason``; keys bind by name, unknown keys are ignored.

    ``reason`` is NULL for a good line, else the first that applies of
    ``bad_json`` (not a JSON object), ``bad_age`` (age present but not an
    integer) and ``bad_time`` (created_at present but not ISO).
    """
    rename = {"phone": "phone_number", "profession": "job"}
    line = F.col(line_col)
    parsed = json_lines.withColumn("_obj", F.from_json(line, JSON_RECORD_SCHEMA)).withColumn(
        "_keys", F.json_object_keys(line)
    )
    raw_age = F.get_json_object(line, "$.age")
    age = parse_age(raw_age)  # also reads 34.0
    values = []
    for key in [f.name for f in JSON_RECORD_SCHEMA.fields]:
        v = F.col(f"_obj.{key}")
        if key == "created_at":
            v = parse_iso_timestamp(v)
        if key == "age":
            v = F.coalesce(v, age)
        values.append(v.alias(rename.get(key, key)))
    reason = (
        F.when(F.col("_keys").isNull(), F.lit("bad_json"))
        .when(raw_age.isNotNull() & F.col("_obj.age").isNull() & age.isNull(), F.lit("bad_age"))
        .when(F.col("_obj.created_at").isNotNull() & parse_iso_timestamp(F.col("_obj.created_at")).isNull(), F.lit("bad_time"))
    )
    return parsed.select(*values, *[c for c in json_lines.columns if c != line_col], line, reason.alias("reason"))


def read_json_batches(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of every JSON Lines batch object (``data_*.json``), one per non-empty line.

    A value that can't be read as its type is NULL; ``json_bad_lines`` lists such lines with the reason.
    """
    return parse_json_batches(objects, lines).select(*TABLE_COLUMNS)


def parse_json_batches(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Every non-empty line of the JSON Lines batch objects, parsed, with provenance and ``reason``."""
    files = objects.where(is_json_batch()).select("file_id", "ds", F.col("file_name").alias("source_file"))
    json_lines = lines.where(F.col("line") != "").join(files, "file_id").select("file_id", "line_no", "line", "ds", "source_file")
    return parse_json_lines(json_lines)


def json_bad_lines(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """JSON batch lines that cannot become records, with the reason."""
    return bad_lines(parse_json_batches(objects, lines))


def is_malformed_line_error(error: Exception) -> bool:
    """True for the failure that a malformed line causes while batches are read, and for no other."""
    return "USER_RAISED_EXCEPTION" in str(error)
