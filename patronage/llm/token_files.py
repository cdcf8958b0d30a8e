"""Token ids of documents in ORC files: written in document order, read in parallel, pruned by metadata.

Ids are stored as an integer list column, which ORC run-length encodes by
stripe. Row indexes and a Bloom filter on ``doc_id`` let a lookup of single
documents skip files, stripes and row groups; separate stripes can be read by
separate tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import slices, texts_of, tokenizer_file
from patronage.llm.word_tokens import WORD_VOCABULARY, word_encoder
from patronage.session import scratch_path
from patronage.sources.tables import read_table

TOKEN_FILE_SCHEMA = "doc_id long, offset long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes, stripe_mb: int = 64, max_words: int = 1_000_000) -> None:
    """Encode ``text`` of ``docs`` (``doc_id, text``) and write ORC files to the new folder ``path``.

    File and row order follow ``doc_id``; rows without one come first, rows
    with the same one are ordered by text. NULL text counts as empty, and
    every document ends with the end-of-document id. ``offset`` is the number
    of ids before the document in its file. Texts are sorted before they are
    encoded, since they are smaller than their ids. Each worker remembers the ids of
    ``max_words`` words. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset = word_encoder(shared.value, max_words), 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in slices(list(map(len, texts)), 2_000_000):
                ids, lengths = encoder.encode(texts[part])
                ends = np.cumsum(lengths)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[part].cast(pa.int64()),
                    "offset": offset + ends - lengths,
                    "ids": pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32)),
                })
                offset += int(ends[-1])

    (
        texts_of(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, TOKEN_FILE_SCHEMA)
        .write.option("orc.compress", "ZSTD")
        .option("orc.stripe.size", stripe_mb << 20)
        .option("orc.row.index.stride", 1000)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id, offset, ids, file``. Filters on ``doc_id`` reach the files."""
    return spark.read.schema(TOKEN_FILE_SCHEMA).orc(path).select("*", F.col("_metadata.file_name").alias("file"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        ids = lists.flatten().to_numpy().astype("<u4")
        yield pa.record_batch({
            **{name: batch.column(name) for name in ("doc_id", "offset", "file")},
            "n_tokens": np.diff(ends).astype(np.int64),
            "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], dtype=np.int64),
        })


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the sequence of all ids: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` adds the ids of all earlier files to the document's offset in
    its own file. Files are in document order by the task number in their names.
    """
    rows = read_token_files(spark, path)
    totals = rows.groupBy("file").agg(F.max(F.col("offset") + F.size("ids")).alias("total"))
    task = F.regexp_extract("file", "^part-([0-9]+)", 1).cast("long")  # 100000 comes after 99999, unlike the names
    earlier = Window.orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    sums = rows.mapInArrow(_checksums, "doc_id long, offset long, file string, n_tokens long, ids_crc32 long")
    return sums.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every document to ORC files and report each document's place from what the files hold."""
    path = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_file(WORD_VOCABULARY))
    return token_file_index(spark, path)
