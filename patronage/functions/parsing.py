"""Parsing of landed CSV and JSON text into typed values.

A batch line is comma-separated fields, each normally in double quotes with a
doubled quote standing for one quote character (RFC 4180). Parsing uses
regular expressions that Spark evaluates in the JVM; possessive quantifiers
keep the matcher from backtracking on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run with doubled inner quotes, or an unquoted run without quotes or commas.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A whole line made of such fields.
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Extracts each field (group 1) in order from a line with a comma put in front.
FIELD_PATTERN = rf",({_FIELD})"

# Age text: an integer, optionally followed by a fraction of zeros ("34", "34.0", "34.00").
AGE_PATTERN = r"^[+-]?[0-9]+(?:\.0+)?$"
# Creation time text: ISO-8601 without a zone, optional fraction of up to six digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def line_is_well_formed(line: Column) -> Column:
    """True when the line is a sequence of properly quoted or plain fields."""
    return line.rlike(LINE_PATTERN)


def unquote_field(raw: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def csv_fields(line: Column) -> Column:
    """Array of the line's field values, unquoted, in order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote_field)


def parse_age(text: Column) -> Column:
    """Age text to bigint: '34' and '34.0' give 34; anything else (or an overflow) gives NULL."""
    integral = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(AGE_PATTERN), integral.try_cast("long"))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO-8601 text without a zone, read as UTC whatever the session zone; NULL if unparsable."""
    return F.when(
        text.rlike(TIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_TIME_FORMAT)),
    )
