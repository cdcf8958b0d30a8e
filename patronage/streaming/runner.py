"""Running a streaming query until it has taken in everything available."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has processed all input.

    Progress lives in the writer's checkpoint, so the next call resumes where
    this one stopped. Raises if the query failed.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Run until caught up (``every=None``), or start a continuous query triggered every interval.

    With an interval such as ``"1 minute"`` the query is returned running; the
    caller stops it or waits on it.
    """
    if every is None:
        return drain(writer)
    return writer.trigger(processingTime=every).start()
