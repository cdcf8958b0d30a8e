"""Reports and checks over the whole customers table.

Each function reads ``customer_rows`` under ``root`` and returns a lazy
DataFrame. Filters and the few columns a report needs reach the Parquet scan,
and every aggregate is computed partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import dedupe, quality, reports
from patronage.plans.common import customers
from patronage.schema import RECORD_COLUMNS

DEFAULT_AS_OF = "2025-03-31"


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email values held by more than one row (NULL is one value), with row counts."""
    return quality.duplicate_keys(customers(spark, root), ["email"])


DUPLICATE_EMAILS_SQL = """
SELECT email, COUNT(*) AS cnt FROM customer_rows GROUP BY email HAVING COUNT(*) > 1
"""


def duplicate_gate(spark: SparkSession, root: str) -> DataFrame:
    """How many email values repeat, and whether the deduplication rewrite must run."""
    return quality.duplicate_gate(customers(spark, root), ["email"])


DUPLICATE_GATE_SQL = """
SELECT COUNT(*) AS duplicate_count, COUNT(*) > 0 AS needs_dedup
FROM (SELECT email FROM customer_rows GROUP BY email HAVING COUNT(*) > 1)
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of each of the twelve table columns, in one pass."""
    return quality.null_profile(customers(spark, root))


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) AS row_count FROM customer_rows"
    for c in [
        "first_name", "last_name", "age", "gender", "address", "email",
        "phone_number", "job", "manager", "created_at", "ds", "source_file",
    ]
)


def hot_emails(spark: SparkSession, root: str) -> DataFrame:
    """Email values (NULL as one) holding at least 1% of all rows, with their share."""
    return quality.hot_keys(customers(spark, root), "email", 0.01)


HOT_EMAILS_SQL = """
SELECT email, COUNT(*) AS rows, COUNT(*) / (SELECT COUNT(*) FROM customer_rows)::DOUBLE AS share
FROM customer_rows GROUP BY email
HAVING COUNT(*) * 100 >= (SELECT COUNT(*) FROM customer_rows)
"""


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch files whose rows were appended more than once, from identical whole rows."""
    return quality.exact_duplicate_rows(customers(spark, root))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT source_file, ds, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS extra_rows
FROM (SELECT source_file, ds, COUNT(*) AS n FROM customer_rows
      GROUP BY first_name, last_name, age, gender, address, email, phone_number, job, manager,
               created_at, ds, source_file)
GROUP BY source_file, ds HAVING SUM(n) - COUNT(*) > 0
"""


def invalid_ages(spark: SparkSession, root: str) -> DataFrame:
    """Rows per age outside the 18 to 70 range the record source draws from."""
    return quality.invalid_ages(customers(spark, root))


INVALID_AGES_SQL = """
SELECT age, COUNT(*) AS rows FROM customer_rows WHERE age < 18 OR age > 70 GROUP BY age
"""

_BAND_SQL = """CASE WHEN hour(created_at AT TIME ZONE 'UTC') BETWEEN 8 AND 12 THEN 'morning'
                 WHEN hour(created_at AT TIME ZONE 'UTC') BETWEEN 18 AND 20 THEN 'evening'
                 WHEN created_at IS NOT NULL THEN 'other' END"""


def profession_band_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose job does not fit the hour band of their creation time."""
    return quality.profession_band_mismatch(customers(spark, root))


PROFESSION_BAND_MISMATCH_SQL = f"""
SELECT band, job, COUNT(*) AS rows FROM (
  SELECT {_BAND_SQL} AS band, job FROM customer_rows
  WHERE job IS NOT NULL AND created_at IS NOT NULL)
WHERE NOT ((band = 'morning' AND job IN ('Barista', 'Student', 'Office Worker'))
        OR (band = 'evening' AND job IN ('Artist', 'Musician', 'Chef'))
        OR (band = 'other' AND job IN ('Engineer', 'Teacher', 'Designer', 'Doctor', 'Developer')))
GROUP BY band, job
"""


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Raw emails that exact matching separates although they differ only in case or outer spaces."""
    return quality.email_case_collisions(customers(spark, root))


EMAIL_CASE_COLLISIONS_SQL = """
WITH per_raw AS (
  SELECT email, COUNT(*) AS rows, lower(trim(email)) AS normalized_email
  FROM customer_rows WHERE email IS NOT NULL GROUP BY email)
SELECT normalized_email, email, rows FROM per_raw
WHERE normalized_email IN (SELECT normalized_email FROM per_raw GROUP BY 1 HAVING COUNT(*) >= 2)
"""


def profession_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per non-NULL job, every job and not only the top ten."""
    return reports.profession_counts(customers(spark, root))


PROFESSION_COUNTS_SQL = """
SELECT job AS profession, COUNT(*) AS profession_count FROM customer_rows
WHERE job IS NOT NULL GROUP BY job
"""


def peak_hours(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The busiest UTC hours of the day by records created."""
    return reports.peak_hours(customers(spark, root), k)


PEAK_HOURS_SQL = """
SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, COUNT(*) AS record_count
FROM customer_rows WHERE created_at IS NOT NULL GROUP BY 1
ORDER BY record_count DESC, hour LIMIT 3
"""


def day_part_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per part of the day (morning, evening, other; NULL without a creation time)."""
    return reports.day_part_counts(customers(spark, root))


DAY_PART_COUNTS_SQL = f"""
SELECT {_BAND_SQL} AS day_part, COUNT(*) AS rows FROM customer_rows GROUP BY 1
"""


def hourly_profession_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (UTC hour, job), long form."""
    return reports.hourly_profession_mix(customers(spark, root))


HOURLY_PROFESSION_MIX_SQL = """
SELECT CAST(hour(created_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, job, COUNT(*) AS rows
FROM customer_rows WHERE created_at IS NOT NULL AND job IS NOT NULL GROUP BY 1, 2
"""


def avg_age_by_profession(spark: SparkSession, root: str) -> DataFrame:
    """Row count and mean age per job."""
    return reports.avg_age_by_profession(customers(spark, root))


AVG_AGE_BY_PROFESSION_SQL = """
SELECT job, COUNT(*) AS rows, AVG(age) AS avg_age FROM customer_rows
WHERE created_at IS NOT NULL AND job IS NOT NULL GROUP BY job
"""


def manager_workload(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The managers named on most records, with their distinct-email counts."""
    return reports.manager_workload(customers(spark, root), k)


MANAGER_WORKLOAD_SQL = """
SELECT manager, COUNT(*) AS rows, COUNT(DISTINCT email) AS distinct_emails
FROM customer_rows WHERE manager IS NOT NULL GROUP BY manager
ORDER BY rows DESC, manager LIMIT 20
"""


def daily_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC creation date: rows, distinct emails, rows without an email."""
    return reports.daily_record_counts(customers(spark, root))


DAILY_RECORD_COUNTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date, COUNT(*) AS rows,
       COUNT(DISTINCT email) AS distinct_emails, COUNT(*) FILTER (WHERE email IS NULL) AS null_email_rows
FROM customer_rows WHERE created_at IS NOT NULL GROUP BY 1
"""


def returning_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per creation date: emails seen, and how many had been seen on an earlier date."""
    return reports.returning_customers_by_day(customers(spark, root))


RETURNING_CUSTOMERS_BY_DAY_SQL = """
WITH pairs AS (
  SELECT DISTINCT email, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS created_date
  FROM customer_rows WHERE created_at IS NOT NULL AND email IS NOT NULL),
firsts AS (SELECT email, MIN(created_date) AS first_date FROM pairs GROUP BY email)
SELECT created_date, COUNT(*) AS emails, COUNT(*) FILTER (WHERE created_date > first_date) AS returning,
       COUNT(*) - COUNT(*) FILTER (WHERE created_date > first_date) AS new_emails
FROM pairs JOIN firsts USING (email) GROUP BY created_date
"""


def customer_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per email: rows, first and last creation time, and active days."""
    return reports.customer_first_last_seen(customers(spark, root))


CUSTOMER_FIRST_LAST_SEEN_SQL = """
SELECT email, COUNT(*) AS rows, MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       COUNT(DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS active_days
FROM customer_rows WHERE email IS NOT NULL GROUP BY email
"""


def landing_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landing date and lag in days between creation and landing."""
    return reports.landing_lag_profile(customers(spark, root))


LANDING_LAG_PROFILE_SQL = """
SELECT ds, CAST(ds - CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days, COUNT(*) AS rows
FROM customer_rows WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

# Newest-row-per-email order shared by the deduplication statements below:
# newest first, NULL times last, then every other column as a tie-break.
_RECENCY_ORDER = """created_at DESC NULLS LAST, first_name ASC NULLS LAST, last_name ASC NULLS LAST,
  age ASC NULLS LAST, gender ASC NULLS LAST, address ASC NULLS LAST, phone_number ASC NULLS LAST,
  job ASC NULLS LAST, manager ASC NULLS LAST, ds ASC NULLS LAST, source_file ASC NULLS LAST"""

_RECENCY_ORDER_WITH_EMAIL = _RECENCY_ORDER.replace(
    "address ASC NULLS LAST,", "address ASC NULLS LAST, email ASC NULLS LAST,"
)


def rank_by_recency(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its rank within its email, newest first."""
    return dedupe.rank_by_recency(customers(spark, root), ["email"], "created_at")


RANK_BY_RECENCY_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY email ORDER BY {_RECENCY_ORDER}) AS INTEGER) AS rn
FROM customer_rows
"""


def dedupe_latest_keep_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per email, leaving every row without an email as it is."""
    return dedupe.dedupe_latest(customers(spark, root), ["email"], "created_at", null_keys="keep")


DEDUPE_LATEST_KEEP_NULL_KEYS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY email ORDER BY {_RECENCY_ORDER}) AS rn
  FROM customer_rows WHERE email IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT * FROM customer_rows WHERE email IS NULL
"""


def dedupe_normalized_email(spark: SparkSession, root: str) -> DataFrame:
    """Newest row per customer when emails match ignoring case and outer spaces."""
    return dedupe.dedupe_normalized_email(customers(spark, root))


DEDUPE_NORMALIZED_EMAIL_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT lower(trim(email)) AS normalized_email, *,
         ROW_NUMBER() OVER (PARTITION BY lower(trim(email))
                            ORDER BY {_RECENCY_ORDER_WITH_EMAIL}) AS rn
  FROM customer_rows) WHERE rn = 1
"""


def summary_after_dedup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer count and mean age when each email counts only with its newest row.

    Only the columns the summary needs go through the deduplication, so the
    shuffle carries three narrow columns instead of whole rows; ties at the
    newest time are broken on age.
    """
    narrow = customers(spark, root).select("email", "created_at", "age")
    return reports.customer_summary(dedupe.dedupe_latest(narrow), as_of)


SUMMARY_AFTER_DEDUP_SQL = f"""
SELECT DATE '{DEFAULT_AS_OF}' AS snapshot_date, COUNT(*) AS total_customers, AVG(age) AS avg_age
FROM (SELECT * FROM (
        SELECT email, created_at, age, ROW_NUMBER() OVER (
          PARTITION BY email ORDER BY created_at DESC NULLS LAST, age ASC NULLS LAST) AS rn
        FROM customer_rows) WHERE rn = 1)
WHERE created_at IS NOT NULL
"""


def top_professions_after_dedup(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ten most common jobs when each email counts only with its newest row.

    Only email, time and job go through the deduplication; ties at the newest
    time are broken on the job.
    """
    narrow = customers(spark, root).select("email", "created_at", "job")
    return reports.top_professions(dedupe.dedupe_latest(narrow), as_of, 10)


TOP_PROFESSIONS_AFTER_DEDUP_SQL = f"""
SELECT DATE '{DEFAULT_AS_OF}' AS snapshot_date, job AS profession, COUNT(*) AS profession_count
FROM (SELECT * FROM (
        SELECT email, created_at, job, ROW_NUMBER() OVER (
          PARTITION BY email ORDER BY created_at DESC NULLS LAST, job ASC NULLS LAST) AS rn
        FROM customer_rows) WHERE rn = 1)
WHERE job IS NOT NULL GROUP BY job
ORDER BY profession_count DESC, profession LIMIT 10
"""


def flatten_address_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every row with each newline in its address replaced by ', '."""
    from patronage.functions import flatten_lines

    df = customers(spark, root)
    return df.withColumn("address", flatten_lines("address"))


FLATTEN_ADDRESS_LINES_SQL = """
SELECT * REPLACE (replace(address, chr(10), ', ') AS address) FROM customer_rows
"""


def complete_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per email, each column filled from the newest record that has it."""
    columns = [c for c in RECORD_COLUMNS if c not in ("email", "created_at")]
    return dedupe.complete_profiles(customers(spark, root), columns)


_NEWEST_PRESENT = ", ".join(
    f"first({c} ORDER BY created_at DESC NULLS LAST, {c}) FILTER (WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '') AS {c}"
    for c in RECORD_COLUMNS
    if c not in ("email", "created_at")
)

COMPLETE_CUSTOMER_PROFILES_SQL = f"""
SELECT email, {_NEWEST_PRESENT}, MAX(created_at) AS created_at
FROM customer_rows WHERE email IS NOT NULL GROUP BY email
"""


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Records, customers and mean age for all combinations of month, day part, profession and gender."""
    return reports.dashboard_cube(customers(spark, root))


DASHBOARD_CUBE_SQL = """
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(day_part) = 0 THEN 'day_part' END,
                 CASE WHEN GROUPING(job) = 0 THEN 'job' END, CASE WHEN GROUPING(gender) = 0 THEN 'gender' END) AS grouped_by,
       month, day_part, job, gender, COUNT(*) AS rows, COUNT(DISTINCT email) AS emails, AVG(age) AS avg_age
FROM (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, job, gender, email, age,
             CASE WHEN hour(created_at) BETWEEN 8 AND 12 THEN 'morning' WHEN hour(created_at) BETWEEN 18 AND 20 THEN 'evening'
                  ELSE 'other' END AS day_part
      FROM customer_rows WHERE created_at IS NOT NULL)
GROUP BY CUBE (month, day_part, job, gender)
"""


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month came again in each later month."""
    return reports.monthly_cohort_retention(customers(spark, root))


MONTHLY_COHORT_RETENTION_SQL = """
WITH visits AS (
  SELECT DISTINCT email, CAST(date_trunc('month', created_at) AS DATE) AS month
  FROM customer_rows WHERE email IS NOT NULL AND created_at IS NOT NULL),
firsts AS (SELECT email, MIN(month) AS cohort_month FROM visits GROUP BY email),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       COUNT(*) AS active, COUNT(*) / cohort_size AS retention
FROM visits JOIN firsts USING (email) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""
