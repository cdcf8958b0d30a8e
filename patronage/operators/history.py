"""Histories: rebuilt daily snapshots, changes between published days, and customer versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def calendar(df: DataFrame, start: dt.date | str, end: dt.date | str, name: str = "snapshot_date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (built from a one-row aggregate of ``df``)."""
    return df.sparkSession.range(1).select(
        F.explode(F.sequence(_date(start), _date(end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def backfill_summaries(df: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily summary as it would have been published each day from the rows landed by then.

    For each date d: rows with ``ds <= d`` and a creation time, and the mean of
    their ages. Rows are first reduced to one partial sum per landing day (rows
    landed before ``start`` count from ``start`` on); the running totals then
    run over one row per calendar day.
    """
    first = _date(start)
    daily = (
        df.where(F.col("created_at").isNotNull() & (F.col("ds") <= _date(end)))
        .groupBy(F.greatest(F.col("ds"), first).alias("_day"))
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("age").alias("_age_sum"),
            F.count("age").alias("_age_n"),
        )
    )
    days = calendar(df, start, end)
    running = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(daily, days["snapshot_date"] == daily["_day"], "left")
    rows = F.coalesce(F.sum("_rows").over(running), F.lit(0))
    age_sum = F.sum("_age_sum").over(running)
    age_n = F.coalesce(F.sum("_age_n").over(running), F.lit(0))
    return joined.select(
        "snapshot_date",
        rows.cast("long").alias("total_customers"),
        F.when(age_n > 0, age_sum.cast("double") / age_n).alias("avg_age"),
    )


def backfill_top_values(
    df: DataFrame, start: dt.date | str, end: dt.date | str, k: int = 10
) -> DataFrame:
    """Daily top-``k`` professions as published each day from the rows landed by then.

    Counts are reduced to one row per (job, landing day); a running sum per
    job gives its count from each landing day until its next one, and that
    count is expanded over the calendar days it holds for. The per-date top
    ``k`` uses a rank-limited window, which Spark cuts down before the shuffle.
    """
    first = _date(start)
    per_day = (
        df.where(F.col("job").isNotNull() & (F.col("ds") <= _date(end)))
        .groupBy("job", F.greatest(F.col("ds"), first).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_job = Window.partitionBy("job").orderBy("_day")
    spans = per_day.select(
        "job",
        "_day",
        F.sum("_n").over(by_job.rowsBetween(Window.unboundedPreceding, 0)).alias("_count"),
        F.coalesce(F.date_sub(F.lead("_day").over(by_job), 1), _date(end)).alias("_until"),
    )
    daily = spans.select(
        F.explode(F.sequence("_day", "_until", F.expr("INTERVAL 1 DAY"))).alias("snapshot_date"),
        F.col("job").alias("profession"),
        F.col("_count").cast("long").alias("profession_count"),
    )
    top = Window.partitionBy("snapshot_date").orderBy(F.col("profession_count").desc(), F.col("profession"))
    return daily.withColumn("_rank", F.row_number().over(top)).where(F.col("_rank") <= k).drop("_rank")


def snapshot_day_over_day(aggregates: DataFrame) -> DataFrame:
    """Change of count and mean age from each published day to the previous one.

    Days with more than one row are ambiguous and left out, also as previous days.
    The window runs over one row per published day.
    """
    single = (
        aggregates.groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.max("total_customers").alias("total_customers"),
            F.max("avg_age").alias("avg_age"),
        )
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    w = Window.orderBy("snapshot_date")
    return single.select(
        "snapshot_date",
        "total_customers",
        "avg_age",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        (F.col("total_customers") - F.lag("total_customers").over(w)).alias("total_change"),
        (F.col("avg_age") - F.lag("avg_age").over(w)).alias("avg_age_change"),
    )


def profession_rank_changes(top: DataFrame) -> DataFrame:
    """Rank of each published profession per day, and its rank on the previous clean day.

    A day listing some profession twice is left out, also as a previous day.
    Equal counts share a rank.
    """
    repeated = (
        top.groupBy("snapshot_date", "profession")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("snapshot_date")
        .distinct()
    )
    clean = top.join(repeated, "snapshot_date", "left_anti")
    ranked = clean.withColumn(
        "day_rank",
        F.rank().over(Window.partitionBy("snapshot_date").orderBy(F.col("profession_count").desc())).cast("int"),
    )
    days = clean.select("snapshot_date").distinct()
    prev = days.select("snapshot_date", F.lag("snapshot_date").over(Window.orderBy("snapshot_date")).alias("prev_date"))
    before = ranked.select(
        F.col("snapshot_date").alias("prev_date"), "profession", F.col("day_rank").alias("prev_day_rank")
    )
    return (
        ranked.join(prev, "snapshot_date")
        .join(before, ["prev_date", "profession"], "left")
        .select("snapshot_date", "profession", "profession_count", "day_rank", "prev_date", "prev_day_rank")
    )


def snapshot_history_check(aggregates: DataFrame, top: DataFrame) -> DataFrame:
    """Published days whose rows are missing or repeated, over every day of the history's span."""
    summary = aggregates.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("summary_rows"))
    profs = top.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("profession_rows"),
        F.count_distinct("profession").alias("distinct_professions"),
    )
    span = (
        aggregates.select("snapshot_date")
        .unionByName(top.select("snapshot_date"))
        .agg(F.min("snapshot_date").alias("_lo"), F.max("snapshot_date").alias("_hi"))
    )
    days = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("snapshot_date")
    )
    joined = days.join(summary, "snapshot_date", "left").join(profs, "snapshot_date", "left")
    out = joined.select(
        "snapshot_date",
        F.coalesce("summary_rows", F.lit(0)).cast("long").alias("summary_rows"),
        F.coalesce("profession_rows", F.lit(0)).cast("long").alias("profession_rows"),
        F.coalesce("distinct_professions", F.lit(0)).cast("long").alias("distinct_professions"),
    )
    return out.where(
        (F.col("summary_rows") != 1)
        | (F.col("profession_rows") != F.col("distinct_professions"))
        | (F.col("profession_rows") > 10)
    )


VERSION_COLUMNS = [
    "first_name",
    "last_name",
    "age",
    "gender",
    "address",
    "phone_number",
    "job",
    "manager",
]


def next_time_per_key(times: DataFrame, key: str, ts: str, out: str = "next_ts") -> DataFrame:
    """For distinct (key, time) rows, the key's next later time (NULL for the latest).

    Computed per (key, clock hour) with a window, then bridged across hours
    through one row per (key, hour), so no task holds all times of a hot key.
    """
    hour = F.date_trunc("hour", F.col(ts))
    tb = times.withColumn("_hour", hour)
    local = tb.withColumn("_next_local", F.lead(ts).over(Window.partitionBy(key, "_hour").orderBy(ts)))
    firsts = tb.groupBy(key, "_hour").agg(F.min(ts).alias("_first"))
    bridge = firsts.select(
        F.col(key).alias("_bkey"),
        F.col("_hour").alias("_bhour"),
        F.lead("_first").over(Window.partitionBy(key).orderBy("_hour")).alias("_next_hour_first"),
    )
    joined = local.join(bridge, (local[key] == bridge["_bkey"]) & (local["_hour"] == bridge["_bhour"]), "left")
    return joined.select(key, ts, F.coalesce("_next_local", "_next_hour_first").alias(out))


def customer_versions(df: DataFrame) -> DataFrame:
    """Every distinct version of each customer with the span during which it was the newest.

    A version is a distinct combination of the record columns; repeated loads
    collapse. ``valid_to`` is the email's next later creation time.
    """
    timed = df.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
    versions = timed.select("email", *VERSION_COLUMNS, "created_at").distinct()
    # The distinct times come from a two-column scan, not from the wide distinct above.
    times = timed.select("email", "created_at").distinct()
    nexts = next_time_per_key(times, "email", "created_at", "valid_to")
    return versions.join(nexts, ["email", "created_at"]).select(
        "email",
        *VERSION_COLUMNS,
        F.col("created_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def visit_gap_profile(df: DataFrame) -> DataFrame:
    """How long customers take to come back: pairs of consecutive record times per email, by whole days apart.

    Per email, its distinct creation times are ordered and each is paired with
    the next later one (skew-safe, see :func:`next_time_per_key`); the output
    counts those pairs per ``gap_days`` (whole days between them, rounded down).
    """
    times = (
        df.where(F.col("email").isNotNull() & F.col("created_at").isNotNull())
        .select("email", "created_at")
        .distinct()
    )
    nexts = next_time_per_key(times, "email", "created_at", "next_at").where(F.col("next_at").isNotNull())
    gap = F.floor((F.unix_micros("next_at") - F.unix_micros("created_at")) / F.lit(86_400_000_000)).cast("int")
    return nexts.groupBy(gap.alias("gap_days")).agg(F.count(F.lit(1)).alias("pairs"))


def snapshot_reconciliation(customers: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compare each published daily summary with the one rebuilt from the rows landed by that day.

    ``pieces`` are the parts that add up to a day's published figures. A day is
    ``right`` when row count, rows with an age and age sum all equal the
    rebuilt ones, ``stale`` when they equal those of an earlier landing date, else ``wrong``. Running totals are kept
    per calendar day, so both comparisons are joins on equality.
    """
    figures = ["total", "aged", "age_sum"]
    timed = F.col("created_at").isNotNull()
    landed = customers.groupBy(F.col("ds").alias("day")).agg(
        F.count_if(timed).alias("total"),
        F.count(F.when(timed, F.col("age"))).alias("aged"),
        F.coalesce(F.sum(F.when(timed, F.col("age"))), F.lit(0)).alias("age_sum"),
        F.lit(True).alias("landing"),
    )
    published = pieces.groupBy("snapshot_date").agg(
        F.sum("total_customers").alias("total"), F.sum("aged_customers").alias("aged"), F.sum("age_sum").alias("age_sum")
    )
    days = published.select(F.col("snapshot_date").alias("day"), *[F.lit(0).alias(c) for c in figures], F.lit(False).alias("landing"))
    until = Window.orderBy("day")  # one row per calendar day
    rebuilt = (
        landed.unionByName(days).groupBy("day").agg(*[F.sum(c).alias(c) for c in figures], F.max("landing").alias("landing"))
        .select("day", "landing", *[F.sum(c).over(until).alias(f"rebuilt_{c}") for c in figures])
    )
    first_days = rebuilt.where("landing").groupBy(*[F.col(f"rebuilt_{c}").alias(c) for c in figures]).agg(F.min("day").alias("first_day"))
    compared = (
        published.join(rebuilt, published["snapshot_date"] == rebuilt["day"])
        .join(first_days, figures, "left")
    )
    right = F.lit(True)
    for c in figures:
        right = right & (F.col(c) == F.col(f"rebuilt_{c}"))

    def average(total: str, count: str) -> Column:
        return F.when(F.col(count) > 0, F.col(total).cast("double") / F.col(count))

    return compared.select(
        "snapshot_date",
        F.col("total").alias("published_total"),
        F.col("rebuilt_total").alias("rebuilt_total"),
        average("age_sum", "aged").alias("published_avg_age"),
        average("rebuilt_age_sum", "rebuilt_aged").alias("rebuilt_avg_age"),
        F.when(right, "right").when(F.col("first_day") < F.col("snapshot_date"), "stale").otherwise("wrong").alias("status"),
    )
