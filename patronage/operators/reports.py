"""Reports over the customers table: the published snapshot queries and their breakdowns."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions import day_part, utc_date, utc_hour
from patronage.session import checkpoint_root


def snapshot_date(as_of: dt.date | str | None = None) -> Column:
    """The snapshot label: the given date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date") if isinstance(as_of, str) else F.lit(as_of)


def customer_summary(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One row: snapshot date, rows with a creation time, and the unrounded mean of their ages.

    Empty input gives one row with 0 and NULL.
    """
    return df.where(F.col("created_at").isNotNull()).agg(
        snapshot_date(as_of).alias("snapshot_date"),
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("age").alias("avg_age"),
    )


def value_counts(df: DataFrame, col: str, name: str | None = None, count_col: str = "count") -> DataFrame:
    """Rows per non-NULL value of ``col`` (compared exactly)."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias(name or col))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def top_values(counts: DataFrame, value_col: str, count_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest counts; ties at the cut go to the smaller value.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own top
    ``k`` and no global sort happens.
    """
    return counts.orderBy(F.col(count_col).desc(), F.col(value_col).asc_nulls_last()).limit(k)


def profession_counts(df: DataFrame) -> DataFrame:
    """Rows per non-NULL job, exact values; NULL creation times count too."""
    return value_counts(df, "job", "profession", "profession_count")


def top_professions(df: DataFrame, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent jobs, labelled with the snapshot date; no rank column."""
    top = top_values(profession_counts(df), "profession", "profession_count", k)
    return top.select(snapshot_date(as_of).alias("snapshot_date"), "profession", "profession_count")


def job_profile(df: DataFrame) -> DataFrame:
    """One pass over the table, one row per job value (NULL included): what both daily reports need.

    Per job: all its rows (the profession count) and, over rows with a
    creation time, their number and the sum and count of their ages (the
    summary). The result has one row per distinct job, so it is small.
    """
    timed = F.col("created_at").isNotNull()
    return df.groupBy("job").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(timed).alias("timed_rows"),
        F.sum(F.when(timed, F.col("age"))).alias("age_sum"),
        F.count(F.when(timed, F.col("age"))).alias("age_count"),
    )


def summary_from_profile(profile: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The daily summary row from :func:`job_profile`; 0 and NULL when nothing was counted."""
    return profile.agg(
        snapshot_date(as_of).alias("snapshot_date"),
        F.coalesce(F.sum("timed_rows"), F.lit(0)).cast("long").alias("total_customers"),
        F.when(F.sum("age_count") > 0, F.sum("age_sum").cast("double") / F.sum("age_count")).alias("avg_age"),
    )


def top_professions_from_profile(profile: DataFrame, as_of: dt.date | str | None = None, k: int = 10) -> DataFrame:
    """The top-``k`` profession rows from :func:`job_profile`."""
    counts = profile.where(F.col("job").isNotNull()).select(
        F.col("job").alias("profession"), F.col("rows").alias("profession_count")
    )
    return top_values(counts, "profession", "profession_count", k).select(
        snapshot_date(as_of).alias("snapshot_date"), "profession", "profession_count"
    )


def peak_hours(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest UTC hours of the day by records created."""
    counts = (
        df.where(F.col("created_at").isNotNull())
        .groupBy(utc_hour("created_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    return top_values(counts, "hour", "record_count", k)


def day_part_counts(df: DataFrame) -> DataFrame:
    """Rows per part of the day; rows without a creation time form the NULL part."""
    return df.groupBy(day_part("created_at").alias("day_part")).agg(F.count(F.lit(1)).alias("rows"))


def hourly_profession_mix(df: DataFrame) -> DataFrame:
    """Rows per (UTC hour, job), long form."""
    return (
        df.where(F.col("created_at").isNotNull() & F.col("job").isNotNull())
        .groupBy(utc_hour("created_at").alias("hour"), "job")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def avg_age_by_profession(df: DataFrame) -> DataFrame:
    """Row count and unrounded mean age per job, over rows with a job and a creation time."""
    return (
        df.where(F.col("created_at").isNotNull() & F.col("job").isNotNull())
        .groupBy("job")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("age").alias("avg_age"))
    )


def manager_workload(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` managers named on most records, with their distinct-email counts."""
    counts = (
        df.where(F.col("manager").isNotNull())
        .groupBy("manager")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("email").alias("distinct_emails"))
    )
    return top_values(counts, "manager", "rows", k)


def daily_record_counts(df: DataFrame) -> DataFrame:
    """Per UTC creation date: rows, distinct emails and rows without an email."""
    return (
        df.where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("email").alias("distinct_emails"),
            F.count_if(F.col("email").isNull()).alias("null_email_rows"),
        )
    )


def returning_customers_by_day(df: DataFrame) -> DataFrame:
    """Per creation date: emails seen, and how many of them were seen on an earlier date.

    Rows are first reduced to distinct (email, date) pairs, so the window over
    one email holds at most one row per calendar day, however hot the email.
    """
    pairs = (
        df.where(F.col("created_at").isNotNull() & F.col("email").isNotNull())
        .select("email", utc_date("created_at").alias("created_date"))
        .distinct()
    )
    first_date = F.min("created_date").over(Window.partitionBy("email"))
    return (
        pairs.withColumn("_first", first_date)
        .groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("emails"),
            F.count_if(F.col("created_date") > F.col("_first")).alias("returning"),
        )
        .withColumn("new_emails", F.col("emails") - F.col("returning"))
    )


def customer_first_last_seen(df: DataFrame) -> DataFrame:
    """Per email: rows, first and last creation time, and distinct active UTC days."""
    return (
        df.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.count_distinct(utc_date("created_at")).alias("active_days"),
        )
    )


def landing_lag_profile(df: DataFrame) -> DataFrame:
    """Rows per (landing date, days between creation date and landing date)."""
    return (
        df.where(F.col("created_at").isNotNull())
        .groupBy("ds", F.date_diff(F.col("ds"), utc_date("created_at")).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def dashboard_cube(df: DataFrame) -> DataFrame:
    """Rows, distinct emails and mean age for every combination of month, day part, job and gender, with all subtotals.

    ``grouped_by`` names the dimensions that a row is broken down by; the others
    are NULL there, while a NULL job or gender of a listed dimension is a value of its own. Subtotals of rows and
    ages are added up from the full combinations. For the distinct emails every output row has a number: an email
    gathers the numbers of the rows it belongs to, each once, so the table is shuffled once and not once per grouping.
    """
    checkpoint_root(df.sparkSession)
    dims = ["month", "day_part", "job", "gender"]
    timed = df.where(F.col("created_at").isNotNull()).select(
        F.trunc(utc_date("created_at"), "month").alias("month"), day_part("created_at").alias("day_part"), "job", "gender", "email", "age"
    )
    full = timed.groupBy(*dims).agg(F.count(F.lit(1)).alias("rows"), F.sum("age").alias("age_sum"), F.count("age").alias("aged"))
    groupings = [[d for i, d in enumerate(dims) if chosen >> i & 1] for chosen in range(1 << len(dims))]
    cells = (
        full.groupingSets([[F.col(d) for d in kept] for kept in groupings], *dims)
        .agg(
            F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in dims]).alias("grouped_by"),
            *[F.sum(c).alias(c) for c in ("rows", "age_sum", "aged")],
        )
        .withColumn("cell", F.monotonically_increasing_id())
        .checkpoint()  # the numbers must not change between their uses
    )

    def same(left: DataFrame, right: DataFrame, prefix: str) -> Column:
        return reduce(and_, [left[d].eqNullSafe(right[prefix + d]) for d in dims])

    def subtotal(kept: list[str]) -> Column:
        values = [(F.col(f"_{d}") if d in kept else F.lit(None).cast(full.schema[d].dataType)).alias(f"_in_{d}") for d in dims]
        return F.struct(F.lit(",".join(kept)).alias("_in"), *values)

    combinations = cells.where(F.col("grouped_by") == ",".join(dims)).select(*[F.col(d).alias(f"_{d}") for d in dims])
    inside = combinations.select("*", F.inline(F.array(*map(subtotal, groupings))))
    numbers = (
        inside.join(cells, same(cells, inside, "_in_") & (cells["grouped_by"] == inside["_in"]))
        .groupBy(*[f"_{d}" for d in dims])
        .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    )
    known = timed.where(F.col("email").isNotNull())
    emails = (
        known.join(numbers, same(known, numbers, "_"))
        .groupBy("email")
        .agg(F.array_distinct(F.flatten(F.collect_set("cells"))).alias("cells"))
        .select(F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.count(F.lit(1)).alias("emails"))
    )
    return cells.join(emails, "cell", "left").select(
        "grouped_by",
        *dims,
        "rows",
        F.coalesce("emails", F.lit(0)).cast("long").alias("emails"),
        F.when(F.col("aged") > 0, F.col("age_sum").cast("double") / F.col("aged")).alias("avg_age"),
    )


def monthly_cohort_retention(df: DataFrame) -> DataFrame:
    """Of the customers who first came in one month, how many came in each later month.

    A customer is an email. The windows run over one row per email and month, and over one row per cohort and month.
    """
    month = F.trunc(utc_date("created_at"), "month")
    visits = df.where(F.col("email").isNotNull() & F.col("created_at").isNotNull()).select("email", month.alias("month")).distinct()
    cohorts = visits.withColumn("cohort_month", F.min("month").over(Window.partitionBy("email")))
    active = cohorts.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )
