"""Publishing a day's snapshot rows into a relational serving table over JDBC.

Spark's JDBC writer can append or overwrite whole tables but cannot delete by
a predicate. So the rows are first staged into a scratch table with Spark's
writer (from the executors, batched), and then one connection on the driver
deletes the day's rows and copies the staged rows in one transaction: readers
of the serving table see the old day or the new day, and a failed insert
leaves the old rows in place.

The transaction step uses the JVM's ``java.sql.DriverManager`` through the
classic PySpark gateway, so it needs a classic (not Spark Connect) session and
the database's JDBC driver on the classpath.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame

_SQL_TYPES = {"date": "DATE", "bigint": "BIGINT", "double": "DOUBLE PRECISION", "string": "TEXT"}


def _ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def export_snapshot_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    as_of: dt.date | str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Replace the ``as_of`` rows of ``table`` with ``df``'s rows in one transaction.

    The table is created when absent. Columns are matched by name; Spark
    quotes the names it creates, so every statement here quotes them too.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    staging = f"patronage_stage_{uuid.uuid4().hex[:12]}"
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("numPartitions", 8)
        .jdbc(url, staging, properties=props)
    )
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    cols = ", ".join(_ident(c) for c in df.columns)
    try:
        conn.setAutoCommit(False)
        meta = conn.getMetaData()
        exists = False
        for candidate in (table, table.upper(), table.lower()):
            rs = meta.getTables(None, None, candidate, None)
            exists = exists or rs.next()
            rs.close()
        stmt = conn.createStatement()
        if not exists:
            ddl = ", ".join(f"{_ident(f.name)} {_SQL_TYPES[f.dataType.simpleString()]}" for f in df.schema.fields)
            stmt.executeUpdate(f"CREATE TABLE {_ident(table)} ({ddl})")
        delete = conn.prepareStatement(f"DELETE FROM {_ident(table)} WHERE {_ident('snapshot_date')} = ?")
        delete.setDate(1, jvm.java.sql.Date.valueOf(str(as_of)))
        delete.executeUpdate()
        stmt.executeUpdate(f"INSERT INTO {_ident(table)} ({cols}) SELECT {cols} FROM {_ident(staging)}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        try:
            conn.setAutoCommit(True)
            conn.createStatement().executeUpdate(f"DROP TABLE {_ident(staging)}")
        finally:
            conn.close()
