"""Finding the email of records that lack one, by the name and phone number of their customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions import normalize_email

#: What tills enter for customers who give no email.
PLACEHOLDER_EMAILS = ("walkin@shop.example",)
IDENTITY_COLUMNS = ["first_name", "last_name", "phone_number"]


def lacks_email(placeholders: Sequence[str] = PLACEHOLDER_EMAILS) -> Column:
    """Whether ``email`` is NULL, empty or a placeholder, letter case and outer white space aside."""
    return F.coalesce(normalize_email("email").isin("", *placeholders), F.lit(True))


def recover_emails(df: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_EMAILS) -> DataFrame:
    """Give rows without an email that of the only customer with exactly their names and phone number.

    Nothing changes where one of the three is NULL or empty, or where the customers found have several
    emails. Emails that differ only in letter case or outer white space are one; the most frequent
    spelling is taken, on a tie the first in code point order. Other columns, and rows with an email, stay as they are.

    Only the rows to be completed are shuffled, and they meet one row per name and phone number.
    """
    lacking = lacks_email(placeholders)
    known = F.lit(True)
    for c in IDENTITY_COLUMNS:
        known = known & F.coalesce(F.col(c) != "", F.lit(False))
    spelling = F.min(F.struct(-F.col("_rows"), "email")).getField("email")
    customer = normalize_email("email")
    owners = (
        df.where(known & ~lacking).groupBy(*IDENTITY_COLUMNS, "email").agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*IDENTITY_COLUMNS).agg(spelling.alias("_email"), F.min(customer).alias("_first"), F.max(customer).alias("_last"))
        .where(F.col("_first") == F.col("_last")).select(*IDENTITY_COLUMNS, "_email")
    )
    completed = df.where(known & lacking).join(owners, IDENTITY_COLUMNS, "left")
    completed = completed.withColumn("email", F.coalesce("_email", "email")).select(*df.columns)
    return df.where(~(known & lacking)).unionByName(completed)
