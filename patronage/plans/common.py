"""Shared helpers of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.session import configure, scratch_path
from patronage.sources.tables import read_table


def customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers table under ``root``, read in a session set to UTC."""
    configure(spark)
    return read_table(spark, root, "customer_rows")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any stored table under ``root``, read in a session set to UTC."""
    configure(spark)
    return read_table(spark, root, name)


def scratch_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A new catalog database stored under the session's checkpoint folder, and that folder."""
    import uuid

    configure(spark)
    home = scratch_path(spark, purpose)
    name = f"{purpose.replace('-', '_')}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{home}/db'")
    return name, home
