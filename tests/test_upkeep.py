"""Change feed, load audit and email recovery, against plain row-by-row versions of the same rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from patronage.operators.email_recovery import recover_emails
from patronage.schema import RECORD_COLUMNS, TABLE_SCHEMA
from patronage.sinks import tables

from test_jobs import customer_row, landing  # noqa: F401 - db is a fixture


def _made_up_rows(n, seed):
    """Random records of few customers, so that emails, times and whole rows repeat."""
    draw = random.Random(seed)
    rows = []
    for _ in range(n):
        row = list(customer_row(draw.choice(["A", "B", None]), draw.choice(["a@x.example", "b@x.example", "A@x.example", "", None]),
                                minutes=draw.randrange(6), ds=f"2025-03-{draw.randrange(20, 25)}"))
        if draw.random() < 0.2:
            row[9] = None
        rows.append(tuple(row))
    return rows


def _newest(rows):
    def order(row):
        rest = [(v is None, v if v is not None else 0) for v in row[:9]]
        return (row[9] is None, -(row[9].timestamp() if row[9] else 0), rest)

    return min(rows, key=order)


def _merge_day_by_day(table, rows):
    changes = []
    for day in sorted({r[10] for r in rows}):
        for email in {r[5] for r in rows if r[10] == day and r[5] is not None}:
            new, old = _newest([r for r in rows if r[10] == day and r[5] == email]), table.get(email)
            if old is None:
                changes.append((day, email, "insert", None, new[9], None))
            elif new[9] is not None and (old[9] is None or new[9] > old[9]):
                names = ",".join(c for c, a, b in zip(RECORD_COLUMNS, old, new) if a != b)
                changes.append((day, email, "update", old[9], new[9], names))
            else:
                continue
            table[email] = new
    return changes


@pytest.mark.parametrize(
    "others,expected",
    [
        (["Ann@x.example", "ann@x.example ", "ann@x.example "], "ann@x.example "),
        (["b@x.example", "B@x.example"], "B@x.example"),
        (["a@x.example", "b@x.example"], None),
        ([" WALKIN@shop.example", ""], None),
        ([], None),
    ],
)
def test_recovered_email(spark, others, expected):
    rows = [customer_row("Ann", e) for e in [None, *others]] + [customer_row("", None), customer_row("", "c@x.example")]
    df = spark.createDataFrame(rows, TABLE_SCHEMA)
    found = recover_emails(df)
    assert Counter(r["email"] for r in found.collect()) == Counter([expected, *others, None, "c@x.example"])
    assert found.columns == df.columns and recover_emails(found).exceptAll(found).isEmpty()
