"""From raw documents to packed training sequences, in stages that each store their result.

``STAGES`` lists ``(name, function)`` in order. Each function takes the session,
the documents that the stage before kept, and the folder of tables, and returns
the documents it keeps, in the same columns; the last returns where each piece
of text lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import stored, tokenizer_file
from patronage.llm.exact_dedup import keep_distinct_texts, new_digest_index
from patronage.llm.language_id import keep_identified, train_language_model
from patronage.llm.near_duplicates import keep_one_of_each_class
from patronage.llm.packing import pack_documents
from patronage.llm.personal_data import mask_personal_data
from patronage.llm.word_tokens import WORD_VOCABULARY
from patronage.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language and set ``lang`` of the others to the one found in their text."""
    return keep_identified(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return keep_distinct_texts(docs, new_digest_index(spark))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_class(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the text; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in as few training sequences as possible."""
    return pack_documents(docs, tokenizer_file(WORD_VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
