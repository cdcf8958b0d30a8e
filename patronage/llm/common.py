"""Helpers shared by the training-data operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared scratch location and read it back.

    The result has no lineage: a lost executor costs a re-read, never the work
    that made the rows, and values such as generated ids cannot change.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Documents can be long, so Python gets them in batches of at most so many rows and bytes.
BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def bound_batches(spark: SparkSession) -> None:
    """Apply ``BATCH_LIMITS`` where the session names no size of its own."""
    for setting, limit in BATCH_LIMITS.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, limit)


def texts_of(docs: DataFrame) -> DataFrame:
    """Columns ``doc_id`` and ``text`` of ``docs``, with NULL text as empty, ready for work in Python."""
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Consecutive slices of a batch whose sizes add up to about ``limit``, to bound memory."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def return_free_memory() -> None:
    """Give memory that this process has freed back to the system.

    Spark keeps its Python workers for later stages. What they hold on to
    between tasks is missing there, since it counts towards the executor.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (default: the folder named by ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
