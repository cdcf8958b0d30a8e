"""Column-level functions: built-in Spark expressions only, so they stay in whole-stage codegen."""

from patronage.functions.columns import (
    day_part,
    flatten_lines,
    iso_timestamp,
    normalize_email,
    profession_fits_band,
    seeded_uniform,
    utc_date,
    utc_hour,
)
from patronage.functions.parsing import (
    csv_fields,
    parse_age,
    parse_iso_timestamp,
    unquote_field,
)

__all__ = [
    "csv_fields",
    "day_part",
    "flatten_lines",
    "iso_timestamp",
    "normalize_email",
    "parse_age",
    "parse_iso_timestamp",
    "profession_fits_band",
    "seeded_uniform",
    "unquote_field",
    "utc_date",
    "utc_hour",
]
