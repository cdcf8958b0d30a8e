"""From batch loads to a stream: each landed file is loaded once, wherever the work stops."""

from __future__ import annotations

import pytest

from patronage.plans import jobs
from patronage.sinks import tables
from patronage.sources import landing
from patronage.streaming import changeover

from test_files_and_streams import _local, _write_landing
from test_jobs import customer_row, db, make_table  # noqa: F401 - db is a fixture
from test_parsing import GEN_HEADER, rec


def _file(name):
    # Made-up batch of one good record and a broken line.
    good = rec(name, "Lee", "40", "F", "x", f"{name}@x.example", "1", "Chef", "m", "2025-03-25T11:00:00")
    return f"{GEN_HEADER}\n{good}\n\"broken\n"


def test_every_file_is_loaded_once(spark, db, monkeypatch):
    table = make_table(spark, db, [customer_row("Old", "old@x.example")])
    names = [f"{db[0]}.{n}" for n in ("quarantine", "claims")]
    root = _local(db[1]) + "/landing"
    _write_landing(root, {"2025-03-25/data_1.csv": _file("A"), "2025-03-26/data_1.csv": _file("B"), "2025-03-27/data_3.csv": _file("C")})

    def load(last):
        objects, lines = landing.scan_landing_zone(spark, root)
        changeover.load_claimed(spark, objects, lines, last, table, names[0], db[1], names[1])

    def stream():
        changeover.ingest_unclaimed(spark, root, table, names[0], db[1], f"{db[1]}/checkpoint", names[1])

    def people():
        return sorted(r["first_name"] for r in spark.table(table).collect())

    replace, calls = tables.replace_load, []

    def stop_before_the_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        replace(*args)

    monkeypatch.setattr(tables, "replace_load", stop_before_the_third)
    with pytest.raises(RuntimeError, match="stopped"):  # claimed and half loaded
        load("2025-03-25")
    monkeypatch.undo()
    load("2025-03-25")
    assert people() == ["A", "Old"]
    load("2025-03-26")
    jobs.remove_duplicates(spark, table)
    load("2025-03-26")
    assert people() == ["A", "B", "Old"]
    _write_landing(root, {"2025-03-25/data_late.csv": _file("Late")})
    for _ in range(2):
        stream()
        assert people() == ["A", "B", "C", "Late", "Old"] and spark.table(names[0]).count() == 4
    _write_landing(root, {"2025-03-28/data_4.csv": _file("D")})
    stream()
    assert people() == ["A", "B", "C", "D", "Late", "Old"]
