"""Byte-level BPE: texts to token ids and ids back to the exact bytes."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import texts_of, tokenizer_file
from patronage.sources.tables import read_table

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer runs without a safe boundary overflow the library's own splitting.
MAX_RUN = 50_000
# No match of the pattern goes on from one of these characters to a space or line break.
_BOUNDARY = regex.compile(r"(?<=[A-Za-z0-9.,;:!?])(?=[ \n])")


@functools.lru_cache(maxsize=1)
def byte_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file, kept by each Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def split_at_boundaries(text: str, size: int) -> Iterator[str]:
    """Parts of ``text`` of at least ``size`` characters that encode as they do within the text."""
    start = 0
    while len(text) - start > size and (m := _BOUNDARY.search(text, start + size)):
        yield text[start : m.start()]
        start = m.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str, size: int = MAX_RUN) -> list[int]:
    """Ids of a whole text, however long, as the library gives them for it."""
    if len(text) <= size:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for part in split_at_boundaries(text, size):
        if len(part) <= 2 * size:
            ids += encoding.encode_ordinary(part)
        else:  # a very long run: match the pattern here and encode match by match
            for m in regex.finditer(SPLIT_PATTERN, part):
                ids += encoding._encode_single_piece(m[0])
    return ids


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode ``text`` of ``docs`` and decode the ids again: ``doc_id, ids, decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``decoded`` the bytes
    they stand for, which equal the text in UTF-8. NULL text counts as empty
    and gives no ids. Each input row gives one row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                ids = [encode_text(encoding, text) for text in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "ids": [np.array(x, dtype="<u4").tobytes() for x in ids],
                    "decoded": [encoding.decode_bytes(x) for x in ids],
                })

    return texts_of(docs).mapInPandas(
        encode, "doc_id long, ids binary, decoded binary"
    )


def byte_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's byte-level ids, and the digest of the decoded bytes."""
    encoded = encode_documents(read_table(spark, root, "documents"), tokenizer_file(BYTE_RANKS))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
