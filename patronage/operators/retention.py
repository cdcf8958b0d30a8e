"""Erasing personal data of customers who have not come for a long time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import normalize_email

#: Columns that tell who a customer is. The others only feed reports.
PERSONAL_COLUMNS = ["first_name", "last_name", "address", "email", "phone_number", "manager"]


def _old(ds: Column, as_of: dt.date | str, days: int) -> Column:
    return F.date_diff(F.lit(str(as_of)).cast("date"), ds) >= days


def inactive_emails(df: DataFrame, as_of: dt.date | str, days: int = 365) -> DataFrame:
    """Emails, in lower case and without outer white space, whose latest landing date lies ``days`` or more before ``as_of``."""
    return (
        df.where(F.col("email").isNotNull()).groupBy(normalize_email("email").alias("_gone"))
        .agg(F.max("ds").alias("_latest")).where(_old(F.col("_latest"), as_of, days)).select("_gone")
    )


def mark_inactive(df: DataFrame, as_of: dt.date | str, days: int = 365, gone: DataFrame | None = None) -> DataFrame:
    """Add ``inactive``: whether the customer's latest landing date lies ``days`` or more before ``as_of``.

    Emails that differ only in letter case or outer white space are one
    customer; each row without an email is a customer of its own. Emails are
    reduced to their latest date before they meet the rows again. A caller that
    has kept the :func:`inactive_emails` of ``df`` gives them as ``gone``.
    """
    gone = inactive_emails(df, as_of, days) if gone is None else gone
    keyed = df.withColumn("_customer", normalize_email("email"))
    inactive = F.when(F.col("_customer").isNull(), _old(F.col("ds"), as_of, days)).otherwise(F.col("_gone").isNotNull())
    return (
        keyed.join(gone, F.col("_customer") == F.col("_gone"), "left")
        .withColumn("inactive", F.coalesce(inactive, F.lit(False)))
        .drop("_customer", "_gone")
    )


def has_personal_data() -> Column:
    """Whether any personal column of a row holds a value."""
    return F.coalesce(*[F.col(c) for c in PERSONAL_COLUMNS]).isNotNull()


def erase_inactive(marked: DataFrame) -> DataFrame:
    """The rows of :func:`mark_inactive` with NULL in the personal columns of inactive customers."""
    return marked.withColumns({c: F.when(~F.col("inactive"), F.col(c)) for c in PERSONAL_COLUMNS}).drop("inactive")
