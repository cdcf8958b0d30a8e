"""Row-level transforms of the load and report steps: renaming, typing, filtering and stamping."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.parsing import parse_age, parse_iso_timestamp
from patronage.schema import RECORD_SCHEMA


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rename by position (a list of new names, as a headerless load binds fields) or by name (a mapping)."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def conform_schema(df: DataFrame, schema: T.StructType = RECORD_SCHEMA, empty_as_null: bool = True) -> DataFrame:
    """Type text columns by ``schema``: bigint ages accept '34' and '34.0', times are ISO read as UTC.

    With ``empty_as_null`` an empty field is NULL (the evident meaning of an
    all-quoted file's ``""``); otherwise an empty string stays a string. A value
    that cannot be typed becomes NULL here; callers that must reject it compare
    the typed value with its text.
    """
    out = []
    for field in schema.fields:
        text = F.col(field.name).cast("string")
        if empty_as_null:
            text = F.nullif(text, F.lit(""))
        if isinstance(field.dataType, T.LongType):
            value = parse_age(text)
        elif isinstance(field.dataType, T.TimestampType):
            value = parse_iso_timestamp(text)
        elif isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        out.append(value.alias(field.name))
    rest = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*out, *rest)


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL; empty strings pass."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def stamp_snapshot_date(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add the snapshot date as the first column: ``as_of``, or today's date when none is given."""
    from patronage.operators.reports import snapshot_date

    return df.select(snapshot_date(as_of).alias("snapshot_date"), *df.columns)
