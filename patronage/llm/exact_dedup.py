"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so a new batch meets it in
a sort-merge join that moves only the batch. Each new text is appended once,
with the id of the document that stays for it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import stored
from patronage.session import scratch_path
from patronage.sources.tables import path_exists, read_table


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space replaced by one space; NULL counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def open_digest_index(spark: SparkSession, table: str, path: str, buckets: int | None = None) -> None:
    """Create the index ``table`` in ``path``, or register the one stored there.

    A stored index keeps its number of buckets, whatever ``buckets`` or the session says: a
    text is only found in the bucket that it was written to.
    """
    layout = f"{path}/layout"
    if not path_exists(spark, f"{layout}/_SUCCESS"):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("append").parquet(layout)
    buckets = spark.read.schema("buckets int").parquet(layout).agg(F.min("buckets")).first()[0]  # a stopped try may have left one
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}/digests'"
    )


def _bucket_count(spark: SparkSession, table: str) -> int:
    return int(spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])


def deduplicate_batch(docs: DataFrame, index: str) -> DataFrame:
    """Decide which rows of ``docs`` (``doc_id, text``) stay, and add their new texts to the table ``index``.

    Returns per row ``doc_id, keep_id, group_size, kept, digest``. A text that
    the index holds stays with its document there; of equal new texts the row
    with the smallest id stays, and one with an id before any without. Of rows
    that repeat both id and text, one stays. ``group_size`` counts equal texts
    in the batch. Running a batch again gives the same decisions. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = stored(
        rows.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")), "digest-groups"
    )
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", F.col("first.doc_id").alias("keep_id")).repartition(
        _bucket_count(spark, index), "digest"
    ).write.insertInto(index)
    spark.catalog.refreshTable(index)
    # Stored, so that the next join shuffles both sides and can split a text that very many rows share.
    decided = stored(groups.join(spark.table(index).hint("merge"), "digest"), "digest-decisions")
    stays = (F.col("row") == F.col("first.row")) & F.col("keep_id").eqNullSafe(F.col("doc_id"))
    return rows.join(decided, "digest").select("doc_id", "keep_id", "group_size", stays.alias("kept"), "digest")


def keep_distinct_texts(docs: DataFrame, index: str) -> DataFrame:
    """The rows of ``docs`` that stay by ``deduplicate_batch``, with all their columns."""
    decided = deduplicate_batch(docs, index).groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    keys = stored(decided.agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")), "kept-texts")
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_digest") == text_digest(F.col("text")))
    staying = docs.join(keys.where(~F.col("_kept")), same, "left_anti")
    repeated = keys.where(F.col("_kept") & (F.col("_rows") > 1))
    if repeated.isEmpty():
        return staying
    once = staying.join(repeated, same, "left_semi").withColumn("_text", text_digest(F.col("text")))
    return staying.join(repeated, same, "left_anti").unionByName(once.dropDuplicates(["doc_id", "_text"]).drop("_text"))


def new_digest_index(spark: SparkSession) -> str:
    """Name of a new, empty index in the session's shared scratch folder."""
    index = f"text_digests_{uuid.uuid4().hex}"
    open_digest_index(spark, index, scratch_path(spark, "digest-index"))
    return index


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays for its text, judged against a new index."""
    found = deduplicate_batch(read_table(spark, root, "documents"), new_digest_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
