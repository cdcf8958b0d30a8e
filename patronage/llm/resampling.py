"""Drawing documents so that the sample resembles a target text collection.

Words and word pairs are hashed to buckets. A bucket's gain compares how often
the target and the whole corpus use it, and a document's weight is the mean gain
of its features. Adding Gumbel noise to the weights turns "the highest scores" into a
random draw without replacement whose chances follow the weights. The score
that just makes the draw is found by a distributed quickselect, so only the
drawn documents are ever sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import slices, stored, texts_of
from patronage.sources.tables import read_table

#: Bytes of words: digits, letters (in lower case) and everything beyond ASCII. All others separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


@dataclass(frozen=True)
class FeatureSpace:
    """Runs of 1 to ``longest`` words, hashed to ``buckets``."""

    buckets: int = 10_000
    longest: int = 2

    def read(self, text: str) -> tuple[np.ndarray, int]:
        """Bucket of every feature of a text, repeats included, and its number of words."""
        words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
        run = list(map(crc32, words))
        found, further = list(run), [b" " + w for w in words]
        for n in range(1, self.longest):
            run = list(map(crc32, further[n:], run))  # each run's checksum goes on with the next word
            found += run
        return np.fromiter(found, dtype=np.int64, count=len(found)) % self.buckets, len(words)


def bucket_counts(texts: DataFrame, space: FeatureSpace) -> np.ndarray:
    """How often all rows of ``texts`` (column ``text``) use each bucket. Only one number a bucket reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(space.buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(space.read(text)[0], minlength=space.buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "uses": total[used]})

    parts = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "bucket long, uses long")
    counts = np.zeros(space.buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():  # at most one row a bucket
        counts[row["bucket"]] = row["uses"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the corpus, smoothed by one."""
    size, corpus_total, target_total = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (corpus_total + size) / ((s + 1) * (target_total + size))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], dtype=np.int64)


def gumbel_noise(doc_id: str, seed: int) -> int:
    """Thousandths of a draw from the Gumbel distribution, always the same for one id and seed."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, space: FeatureSpace, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gains = shared.value
        for batch in batches:
            rows = []
            for name, text in zip(batch["name"], batch["text"]):
                found, words = space.read(text)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((words, len(found), weight, weight + gumbel_noise(name, seed)))
            scores = pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"], index=batch.index)
            yield pd.concat([batch[["doc_id"]], scores], axis=1)

    named = texts_of(docs).withColumn("name", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return named.mapInPandas(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _key(score: Column, doc_id: Column) -> Column:
    """Sorts the highest score first, equal ones by id, those without an id last."""
    return F.struct((-score).alias("order"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def _literal(key: Row) -> Column:
    return _key(F.lit(-key["order"]).cast("long"), F.lit(key["doc_id"]).cast("long"))


def select_kth_key(keys: DataFrame, k: int, pivots: int = 32) -> Row:
    """The ``k``-th smallest ``key`` (from 1) of ``keys``, without sorting them.

    Each round draws random keys of the range that still holds the answer and
    counts the keys before, at and between them; the range shrinks about ``pivots``-fold.
    """
    found, before, rounds = keys, 0, 0
    while True:
        rounds += 1
        drawn = found.orderBy(F.rand(rounds)).limit(pivots).collect()
        bounds = sorted({r["key"] for r in drawn}, key=lambda x: (x["order"], x["no_id"], x["doc_id"] or 0))
        listed = F.array(*map(_literal, bounds))
        # Even places lie between two drawn keys, odd ones at a drawn key.
        place = F.size(F.filter(listed, lambda b: b < F.col("key"))) + F.size(F.filter(listed, lambda b: b <= F.col("key")))
        sizes = {r["place"]: r["count"] for r in found.groupBy(place.alias("place")).count().collect()}
        ends = list(accumulate((sizes.get(i, 0) for i in range(2 * len(bounds) + 1)), initial=before))
        at = next(i for i in range(2 * len(bounds) + 1) if ends[i] < k <= ends[i + 1])
        if at % 2:
            return bounds[at // 2]
        before = ends[at]
        if at:
            found = found.where(F.col("key") > _literal(bounds[at // 2 - 1]))
        if at < 2 * len(bounds):
            found = found.where(F.col("key") < _literal(bounds[at // 2]))


def ranked(rows: DataFrame, order: str) -> DataFrame:
    """Add ``rank``, gapless from 1 in ascending ``order``: ranges are sorted on their own and moved by those before."""
    placed = rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "ranked")  # the ranges are drawn anew on each run
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))  # one row a task
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    number = F.col("place").bitwiseAND((1 << 33) - 1) + F.col("base") + 1
    return placed.withColumn("part", part).join(bases, "part").withColumn("rank", number).drop("part", "base", "place")


def resample_to_target(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, space: FeatureSpace = FeatureSpace()
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` or more so that they resemble ``target``.

    ``docs`` has ``doc_id, text``, ``target`` has ``text``. Returns ``doc_id,
    n_features, weight, score, rank`` for every row of ``docs``; ``rank`` counts the
    drawn ones from 1, the highest score first, and is NULL for the others. Ties go to the smaller
    id, then to rows with an id; rows that repeat an id and score are drawn in any order. NULL text has no
    words. Other columns are ignored; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(docs, space), bucket_counts(target, space))
    scored = stored(score_documents(docs, gains, space, seed), "scores").withColumn("key", _key(F.col("score"), F.col("doc_id")))
    entitled = F.col("n_words") >= min_words
    draw = percent * scored.where(entitled).count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not draw:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = _literal(select_kth_key(scored.where(entitled).select("key"), draw))
    wins = entitled & (F.col("key") <= last)
    # Repeated rows may tie at the last place, so the rank decides.
    rank = F.when(F.col("rank") <= draw, F.col("rank")).cast("long")
    drawn = ranked(scored.where(wins), "key").select(*columns, rank.alias("rank"))
    return drawn.unionByName(scored.where(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the stored documents, drawn to resemble the benchmark's texts."""
    return resample_to_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
