"""Quality scores from compression: text like known good text is cheap to write with a dictionary of good text.

One zstandard dictionary is built from labelled good text and one from bad
text. Every document is compressed with both. The difference of the two sizes,
relative to the larger, says which kind it resembles; a logistic regression on
labelled documents that the dictionaries haven't seen turns it into a
probability, taking into account the document's length and how far it
compresses at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import texts_of
from patronage.llm.language_id import held_out
from patronage.sources.tables import read_table

LEVEL = 3
_SIZES = "bad_size double, good_size double, bytes double"


@dataclass
class QualityModel:
    bad: bytes  # dictionary of text labelled 0
    good: bytes  # dictionary of text labelled 1
    weights: np.ndarray | None = None

    def sizes(self, texts: pd.Series) -> pd.DataFrame:
        """Compressed sizes of whole texts with either dictionary, and their plain sizes."""
        dictionaries = [zstandard.ZstdCompressionDict(x) for x in (self.bad, self.good)]
        bad, good = (zstandard.ZstdCompressor(level=LEVEL, dict_data=x) for x in dictionaries)
        rows = [(len(bad.compress(b)), len(good.compress(b)), len(b)) for b in (t.encode() for t in texts)]
        return pd.DataFrame(rows, columns=["bad_size", "good_size", "bytes"], dtype=float)

    def score(self, sizes: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_features(sizes) @ self.weights, -30, 30)))


def _features(sizes: pd.DataFrame) -> np.ndarray:
    bad, good, plain = (sizes[c].to_numpy() for c in ("bad_size", "good_size", "bytes"))
    difference = (bad - good) / np.maximum(bad, good)
    rate = np.log((good + 1) / (plain + 1))
    length = np.log(plain + 1) / 10
    return np.stack([
        np.ones(len(bad)), difference, rate, length,
        difference * length, rate * length, rate * rate, difference * rate, length * length,
    ], axis=1)


def _logistic_regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (y - p) - ridge * weights)
    return weights


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, dictionary_kb: int = 112, sample_mb: int = 8
) -> QualityModel:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, quality`` of 0 or 1) covers.

    Uses at most about ``max_documents`` labelled documents, drawn at random;
    half of them make the dictionaries, from ``sample_mb`` megabytes of each
    kind at most, the other half the calibration. Without texts of both kinds
    there is nothing to learn, and every text scores one half. Labels that are NULL are left out; of several for one document the lowest counts.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    total = known.count()
    if total > max_documents:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < max_documents)
    # At most max_documents rows of two numbers, so small enough to broadcast.
    labelled = texts_of(docs).join(F.broadcast(known), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    # Whole texts in pieces, so that one very long text can't outweigh the others or overfill the driver.
    pieces = labelled.where(half == 0).select(
        "quality", F.explode(F.expr("regexp_extract_all(text, '(?s).{1,2000}', 0)")).alias("piece")
    )
    counts = {row["quality"]: row["count"] for row in pieces.groupBy("quality").count().collect()}
    if not counts.get(0) or not counts.get(1):
        nothing = _dictionary([], 0)
        return QualityModel(nothing, nothing, np.zeros(9))
    fractions = {kind: min(1.0, sample_mb * 500 / n) for kind, n in counts.items()}
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in pieces.sampleBy("quality", fractions, seed=1).collect():
        samples[row["quality"]].append(row["piece"].encode())
    model = QualityModel(*(_dictionary(samples[kind], dictionary_kb << 10) for kind in (0, 1)))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model.sizes(batch["text"]).assign(quality=batch["quality"].to_numpy())

    measured = labelled.where(half == 1).select("text", "quality").mapInPandas(measure, f"{_SIZES}, quality int")
    seen = measured.toPandas()  # a few numbers for each of at most max_documents
    model.weights = _logistic_regression(_features(seen), seen["quality"].to_numpy(float))
    return model


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    plain = b"".join(samples)[-size:].rjust(8, b" ")
    try:
        return zstandard.train_dictionary(size, sorted(samples), level=LEVEL).as_bytes() if samples else plain
    except zstandard.ZstdError:
        return plain


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that a text is good: ``doc_id, score``, one row per input row.

    NULL counts as empty; an empty text gets the score of its length alone.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            model = shared.value
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(model.sizes(batch["text"]))})

    return texts_of(docs).mapInPandas(
        score, "doc_id long, score double"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, by a model learned from labels that aren't held out; good from 0.7."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out())
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
