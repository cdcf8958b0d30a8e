"""Scalar column functions of the customer-record domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.schema import BAND_PROFESSIONS

ColumnOrName = Column | str

# 2**53: hash bits kept for a uniform draw, so the quotient is exact in a double.
_UNIFORM_BITS = 1 << 53


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: ColumnOrName) -> Column:
    """Hour of day (0-23) of a timestamp, in the session zone (UTC for these jobs)."""
    return F.hour(_col(ts))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp, in the session zone (UTC for these jobs)."""
    return F.to_date(_col(ts))


def day_part(ts: ColumnOrName) -> Column:
    """Band the creation hour: 8-12 'morning', 18-20 'evening', else 'other'; NULL stays NULL.

    Both ends are inclusive, so 12:59:59 is still morning.
    """
    h = utc_hour(ts)
    return (
        F.when(h.between(8, 12), F.lit("morning"))
        .when(h.between(18, 20), F.lit("evening"))
        .when(h.isNotNull(), F.lit("other"))
    )


def profession_fits_band(job: ColumnOrName, band: ColumnOrName) -> Column:
    """True when ``job`` is exactly one of the professions the source draws in ``band``."""
    j, b = _col(job), _col(band)
    cond = F.lit(False)
    for name, jobs in BAND_PROFESSIONS.items():
        cond = cond | ((b == F.lit(name)) & j.isin(jobs))
    return cond


def flatten_lines(c: ColumnOrName) -> Column:
    """Replace each newline (U+000A) with ', '; other characters are left alone."""
    return F.replace(_col(c), F.lit("\n"), F.lit(", "))


def iso_timestamp(ts: ColumnOrName) -> Column:
    """ISO-8601 text without a zone and with six fraction digits."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def normalize_email(c: ColumnOrName) -> Column:
    """Email with white space removed at both ends, then lower-cased (Unicode aware)."""
    stripped = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(stripped)


def seeded_uniform(seed: int, salt: str, *ids: ColumnOrName) -> Column:
    """A uniform draw in [0, 1) that depends only on the seed, a salt and the row's id columns.

    Unlike ``rand(seed)`` it does not change with the partition layout, so the
    same input and seed give the same draw on any cluster.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[_col(i) for i in ids])
    return F.pmod(h, F.lit(_UNIFORM_BITS)).cast("double") / F.lit(float(_UNIFORM_BITS))
