"""Published snapshot histories: checks of what was published, and rebuilt histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import history
from patronage.plans.common import customers, scratch_database, table
from patronage.schema import SUMMARY_SCHEMA, TOP_PROFESSIONS_SCHEMA
from patronage.sinks import tables

DEFAULT_START = "2024-03-28"
DEFAULT_END = "2025-03-21"


def snapshot_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of the published count and mean age from each day to the previous one."""
    return history.snapshot_day_over_day(table(spark, root, "customer_aggregates"))


SNAPSHOT_DAY_OVER_DAY_SQL = """
WITH single AS (
  SELECT snapshot_date, MAX(total_customers) AS total_customers, MAX(avg_age) AS avg_age
  FROM customer_aggregates GROUP BY snapshot_date HAVING COUNT(*) = 1)
SELECT snapshot_date, total_customers, avg_age,
       LAG(snapshot_date) OVER w AS prev_date,
       total_customers - LAG(total_customers) OVER w AS total_change,
       avg_age - LAG(avg_age) OVER w AS avg_age_change
FROM single WINDOW w AS (ORDER BY snapshot_date)
"""


def profession_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each published profession per day and on the previous clean day."""
    return history.profession_rank_changes(table(spark, root, "top_professions"))


PROFESSION_RANK_CHANGES_SQL = """
WITH clean AS (
  SELECT * FROM top_professions WHERE snapshot_date NOT IN (
    SELECT snapshot_date FROM top_professions GROUP BY snapshot_date, profession HAVING COUNT(*) > 1)),
ranked AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY snapshot_date ORDER BY profession_count DESC) AS INTEGER) AS day_rank
  FROM clean),
days AS (SELECT snapshot_date, LAG(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
         FROM (SELECT DISTINCT snapshot_date FROM clean))
SELECT r.snapshot_date, r.profession, r.profession_count, r.day_rank, d.prev_date, p.day_rank AS prev_day_rank
FROM ranked r JOIN days d USING (snapshot_date)
LEFT JOIN ranked p ON p.snapshot_date = d.prev_date AND p.profession = r.profession
"""


def snapshot_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Published days whose summary or profession rows are missing or repeated."""
    return history.snapshot_history_check(
        table(spark, root, "customer_aggregates"), table(spark, root, "top_professions")
    )


SNAPSHOT_HISTORY_CHECK_SQL = """
WITH span AS (
  SELECT MIN(d) AS lo, MAX(d) AS hi FROM (
    SELECT snapshot_date AS d FROM customer_aggregates UNION ALL SELECT snapshot_date FROM top_professions)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM span),
s AS (SELECT snapshot_date, COUNT(*) AS n FROM customer_aggregates GROUP BY 1),
p AS (SELECT snapshot_date, COUNT(*) AS n, COUNT(DISTINCT profession) AS d FROM top_professions GROUP BY 1),
j AS (SELECT days.snapshot_date, COALESCE(s.n, 0) AS summary_rows, COALESCE(p.n, 0) AS profession_rows,
             COALESCE(p.d, 0) AS distinct_professions
      FROM days LEFT JOIN s USING (snapshot_date) LEFT JOIN p USING (snapshot_date))
SELECT * FROM j WHERE summary_rows <> 1 OR profession_rows <> distinct_professions OR profession_rows > 10
"""


def backfill_snapshots(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Rebuild the daily summary history from the rows landed by each day, replacing those dates' slices."""
    rebuilt = history.backfill_summaries(customers(spark, root), start, end)
    db, home = scratch_database(spark, "backfill")
    summary, top = f"{db}.customer_aggregates", f"{db}.top_professions"
    tables.ensure_snapshot_tables(spark, home, summary, top)
    tables.replace_snapshot_range(rebuilt, summary, start, end)
    return tables.read_snapshot(spark, summary, SUMMARY_SCHEMA)


BACKFILL_SNAPSHOTS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT d AS snapshot_date,
       (SELECT COUNT(*) FROM customer_rows WHERE created_at IS NOT NULL AND ds <= d) AS total_customers,
       (SELECT AVG(age) FROM customer_rows WHERE created_at IS NOT NULL AND ds <= d) AS avg_age
FROM days
"""


def backfill_top_professions(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Rebuild the daily top-ten profession history from the rows landed by each day."""
    rebuilt = history.backfill_top_values(customers(spark, root), start, end, 10)
    db, home = scratch_database(spark, "backfill")
    summary, top = f"{db}.customer_aggregates", f"{db}.top_professions"
    tables.ensure_snapshot_tables(spark, home, summary, top)
    tables.replace_snapshot_range(rebuilt, top, start, end)
    return tables.read_snapshot(spark, top, TOP_PROFESSIONS_SCHEMA)


BACKFILL_TOP_PROFESSIONS_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '{DEFAULT_START}', DATE '{DEFAULT_END}', INTERVAL 1 DAY)) AS DATE) AS d),
counts AS (
  SELECT d AS snapshot_date, job AS profession, COUNT(*) AS profession_count
  FROM days JOIN customer_rows ON customer_rows.ds <= days.d
  WHERE job IS NOT NULL GROUP BY d, job),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_date ORDER BY profession_count DESC, profession) AS r
  FROM counts)
SELECT snapshot_date, profession, profession_count FROM ranked WHERE r <= 10
"""


def customer_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct version of each customer with its span as the newest."""
    return history.customer_versions(customers(spark, root))


CUSTOMER_VERSIONS_SQL = """
WITH v AS (
  SELECT DISTINCT email, first_name, last_name, age, gender, address, phone_number, job, manager, created_at
  FROM customer_rows WHERE email IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT DISTINCT email, created_at FROM v),
n AS (SELECT email, created_at, LEAD(created_at) OVER (PARTITION BY email ORDER BY created_at) AS valid_to FROM t)
SELECT v.email, first_name, last_name, age, gender, address, phone_number, job, manager,
       v.created_at AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM v JOIN n ON v.email = n.email AND v.created_at = n.created_at
"""


def visit_gap_profile(spark: SparkSession, root: str) -> DataFrame:
    """Return intervals of customers: consecutive record pairs per email, counted by days apart."""
    return history.visit_gap_profile(customers(spark, root))


VISIT_GAP_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT email, created_at FROM customer_rows WHERE email IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT created_at, LEAD(created_at) OVER (PARTITION BY email ORDER BY created_at) AS next_at FROM t)
SELECT CAST(floor((epoch_us(next_at) - epoch_us(created_at)) / 86400000000) AS INTEGER) AS gap_days,
       COUNT(*) AS pairs
FROM n WHERE next_at IS NOT NULL GROUP BY 1
"""


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each published daily summary against the one rebuilt from the rows landed by that day."""
    return history.snapshot_reconciliation(customers(spark, root), table(spark, root, "summary_pieces"))


SNAPSHOT_RECONCILIATION_SQL = """
WITH published AS (
  SELECT snapshot_date, CAST(SUM(total_customers) AS BIGINT) AS total, CAST(SUM(aged_customers) AS BIGINT) AS aged,
         CAST(SUM(age_sum) AS BIGINT) AS ages FROM summary_pieces GROUP BY snapshot_date),
days AS (SELECT DISTINCT ds AS day FROM customer_rows UNION SELECT snapshot_date FROM published),
rebuilt AS (
  SELECT day, day IN (SELECT ds FROM customer_rows) AS landing, COUNT(created_at) AS total,
         COUNT(age) FILTER (WHERE created_at IS NOT NULL) AS aged,
         COALESCE(SUM(age) FILTER (WHERE created_at IS NOT NULL), 0) AS ages
  FROM days LEFT JOIN customer_rows ON ds <= day GROUP BY day)
SELECT snapshot_date, p.total AS published_total, r.total AS rebuilt_total,
       CASE WHEN p.aged > 0 THEN p.ages / p.aged END AS published_avg_age,
       CASE WHEN r.aged > 0 THEN r.ages / r.aged END AS rebuilt_avg_age,
       CASE WHEN (p.total, p.aged, p.ages) = (r.total, r.aged, r.ages) THEN 'right'
            WHEN EXISTS (SELECT 1 FROM rebuilt e WHERE e.landing AND e.day < snapshot_date
                         AND e.total = p.total AND e.aged = p.aged AND e.ages = p.ages) THEN 'stale'
            ELSE 'wrong' END AS status
FROM published p JOIN rebuilt r ON r.day = snapshot_date
"""
