"""Table schemas and fixed vocabularies of the customer-record domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten load columns, in file order. CSV fields bind to them by position.
RECORD_COLUMNS = [
    "first_name",
    "last_name",
    "age",
    "gender",
    "address",
    "email",
    "phone_number",
    "job",
    "manager",
    "created_at",
]

# The customers table: the record columns plus where each row came from.
TABLE_COLUMNS = RECORD_COLUMNS + ["ds", "source_file"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("manager", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TABLE_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [T.StructField("ds", T.DateType()), T.StructField("source_file", T.StringType())]
)

# Landing zone: one row per stored object, and one row per line of an object.
OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("avg_age", T.DoubleType()),
    ]
)

TOP_PROFESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("profession", T.StringType()),
        T.StructField("profession_count", T.LongType()),
    ]
)

# Header names written by the record generator, in file order.
GENERATOR_HEADER = [
    "first_name",
    "last_name",
    "age",
    "gender",
    "address",
    "email",
    "phone",
    "profession",
    "manager",
    "created_at",
]

# Professions the record source draws, by hour band of the creation time:
# 8 to 12 inclusive is the morning band, 18 to 20 inclusive the evening band,
# every other hour the "other" band.
MORNING_PROFESSIONS = ["Barista", "Student", "Office Worker"]
EVENING_PROFESSIONS = ["Artist", "Musician", "Chef"]
OTHER_PROFESSIONS = ["Engineer", "Teacher", "Designer", "Doctor", "Developer"]
USUAL_PROFESSIONS = MORNING_PROFESSIONS + EVENING_PROFESSIONS + OTHER_PROFESSIONS

BAND_PROFESSIONS = {
    "morning": MORNING_PROFESSIONS,
    "evening": EVENING_PROFESSIONS,
    "other": OTHER_PROFESSIONS,
}

# Ages the record source draws from, both ends included.
MIN_AGE = 18
MAX_AGE = 70
