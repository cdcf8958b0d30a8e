"""Writing records into dated landing folders (CSV and JSON Lines) and compacting a landing day.

Each plan writes into a fresh folder under the session's checkpoint folder and
returns the written files read back, so a caller can check the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.common import customers, table
from patronage.plans.landing_checks import _PARSED_LINES_SQL, _RECORD_SELECT_SQL
from patronage.schema import TABLE_COLUMNS, TABLE_SCHEMA
from patronage.session import scratch_path
from patronage.sinks import landing_files
from patronage.sources import batches
from patronage.sources.tables import read_parquet_or_empty

DEFAULT_COMPACT_DAY = "2025-03-27"


def upload_to_landing(spark: SparkSession, root: str) -> DataFrame:
    """File every customer record under its landing date as quoted CSV, then read the batches back."""
    out = scratch_path(spark, "landing-csv")
    landing_files.write_quoted_csv(customers(spark, root), out)
    return landing_files.read_quoted_csv(spark, out)


UPLOAD_TO_LANDING_SQL = """
SELECT nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name, age,
       nullif(gender, '') AS gender, nullif(address, '') AS address, nullif(email, '') AS email,
       nullif(phone_number, '') AS phone_number, nullif(job, '') AS job, nullif(manager, '') AS manager,
       created_at, ds
FROM customer_rows
"""


def write_json_batches(spark: SparkSession, root: str) -> DataFrame:
    """Store every customer record as JSON Lines under its landing date, then read them back."""
    out = scratch_path(spark, "landing-json")
    landing_files.write_json_batches(customers(spark, root), out)
    return landing_files.read_json_batches_files(spark, out)


WRITE_JSON_BATCHES_SQL = """
SELECT first_name, last_name, age, gender, address, email, phone_number, job, manager, created_at, ds
FROM customer_rows
"""


def compact_landing_day(spark: SparkSession, root: str, ds: str = DEFAULT_COMPACT_DAY) -> DataFrame:
    """Rewrite one landing day's CSV batches as a few Parquet files, setting bad lines aside."""
    objects = table(spark, root, "batch_files")
    lines = table(spark, root, "batch_lines")
    day = objects.where(F.col("ds") == F.lit(ds).cast("date"))
    parsed = batches.parse_record_lines(batches.batch_record_lines(day, lines))
    home = scratch_path(spark, "compact")
    landing_files.write_compacted_day(batches.good_records(parsed), f"{home}/records", ds)
    landing_files.write_compacted_day(batches.bad_lines(parsed), f"{home}/quarantine", ds)
    return read_parquet_or_empty(spark, f"{home}/records", TABLE_SCHEMA).select(*TABLE_COLUMNS)


COMPACT_LANDING_DAY_SQL = (
    _PARSED_LINES_SQL
    + _RECORD_SELECT_SQL
    + f"FROM parsed WHERE ds = DATE '{DEFAULT_COMPACT_DAY}' AND reason IS NULL\n"
)
