"""Packing tokenised documents into as few fixed-length sequences as possible.

The choice of what shares a sequence depends on lengths alone, and there are at
most as many lengths as a sequence has places. So the histogram of lengths,
however large the corpus, is packed once as a configuration linear program: a
configuration is a set of lengths that fits one sequence, and the program
chooses how often to use each so that every piece has a place. Multiplicative
weights solve it approximately: lengths that lag behind get heavier, and a
knapsack dynamic program prices the configurations that are worth most. Whole
parts of the solution are used, the rest is packed again, and what no round
can use in whole parts goes to the fullest sequence with room for it.
Pieces then find their places by their rank among those of equal length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import return_free_memory, slices, stored, texts_of, tokenizer_file
from patronage.llm.word_tokens import WORD_VOCABULARY, word_encoder
from patronage.sources.tables import read_table

SEQUENCE_TOKENS = 4096
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def price_configurations(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the best value within every capacity, and the length to take first for it (0: none).

    ``values`` are those of ``lengths``, which ascend.
    """
    best = np.zeros(capacity + 1)
    take = np.zeros(capacity + 1, dtype=np.int64)
    value_of = np.full(capacity + 1, -1.0)
    value_of[lengths] = values
    for room in range(int(lengths[0]), capacity + 1):
        # Longest first, so that of equally good choices the one with fewer pieces wins.
        totals = value_of[room:0:-1] + best[:room]
        i = int(totals.argmax())
        best[room], take[room] = totals[i], room - i
    return best, take


def solve_configurations(
    demand: np.ndarray, capacity: int, rounds: int, rate: float
) -> dict[tuple[int, ...], float]:
    """Approximate solution of the configuration program: how often to use each configuration.

    ``demand[s]`` is the number of pieces of length ``s``. Each round prices
    configurations at the current weights and uses, for every length in turn
    from the one that lags most, half of what the best one around it can still
    take. The weight of a length falls with the share of it that has a place,
    so later rounds spare what earlier ones used up.
    """
    open_demand = demand.astype(float)
    used: dict[tuple[int, ...], float] = defaultdict(float)
    for _ in range(rounds):
        lengths = np.flatnonzero(open_demand >= 0.5)
        if not lengths.size:
            break
        placed = 1 - open_demand[lengths] / demand[lengths]
        weights = lengths / capacity * np.exp(-rate * placed)
        best, take = price_configurations(weights, lengths, capacity)
        for length in lengths[np.lexsort((-lengths, placed))].tolist():
            chosen, room = [length], capacity - length
            while take[room]:
                chosen.append(int(take[room]))
                room -= chosen[-1]
            times = Counter(chosen)
            amount = min(open_demand[x] / n for x, n in times.items()) / 2
            used[tuple(sorted(chosen, reverse=True))] += amount
            for x, n in times.items():
                open_demand[x] -= amount * n
    return used


def pack_best_fit(demand: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each to the fullest sequence with room; equal sequences are handled together."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by free places
    free = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(demand)[::-1].tolist():
        left = int(demand[length])
        while left:
            options = np.flatnonzero(free[length:])
            if options.size:
                room = length + int(options[0])
                items, count = rooms[room].pop()
                free[room] = bool(rooms[room])
            else:
                room, items, count = capacity, (), left
            each = min(room // length, left)
            filled = min(count, left // each)
            if filled < count and items:
                rooms[room].append((items, count - filled))
                free[room] = True
            left -= each * filled
            rooms[room - each * length].append((items + (length,) * each, filled))
            free[room - each * length] = True
    return [x for same in rooms.values() for x in same]


def pack_histogram(
    demand: np.ndarray, capacity: int = SEQUENCE_TOKENS, rounds: int = 12, rate: float = 0.1, repeats: int = 3
) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences use each; together they hold every piece of the histogram.

    The program's solution is rounded up, most used configurations first, as
    far as pieces are left for whole sequences; what remains is solved again.
    """
    left = np.array(demand, dtype=np.int64)
    plan: list[tuple[tuple[int, ...], int]] = []
    for _ in range(repeats):
        if not left.any():
            break
        for items, amount in sorted(solve_configurations(left, capacity, rounds, rate).items(), key=lambda x: -x[1]):
            if sum(items) < capacity:
                continue  # a sequence with free places is left to the last step, which may fill it
            times = Counter(items)
            whole = min(math.ceil(amount), *(int(left[x]) // n for x, n in times.items()))
            if whole:
                plan.append((items, whole))
                for x, n in times.items():
                    left[x] -= whole * n
    return plan + pack_best_fit(left, capacity)


def split_documents(
    docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, max_words: int = 200_000
) -> DataFrame:
    """Encode ``text`` of ``docs`` and cut documents longer than ``capacity``; one row per piece.

    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the
    checksum of the piece's ids as little-endian 32-bit integers. Each task
    remembers the ids of ``max_words`` words, fewer than for files of tokens, and
    drops them at its end, since packing often shares its workers with other stages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(shared.value, max_words)
        try:
            for batch in batches:
                for part in slices(batch["text"].str.len().tolist(), 500_000):
                    ids, totals = encoder.encode(batch["text"].iloc[part].tolist())
                    count = -(-totals // capacity)
                    row = np.repeat(np.arange(len(totals)), count)
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                    length = np.minimum(capacity, totals[row] - piece * capacity)
                    data, ends = ids.astype("<u4"), np.cumsum(length)
                    yield pd.DataFrame({
                        "doc_id": batch["doc_id"].iloc[part].to_numpy()[row],
                        "piece": piece.astype(np.int32),
                        "start": piece * capacity,
                        "length": length,
                        "ids_crc32": [zlib.crc32(data[e - n : e]) for e, n in zip(ends, length)],
                    })
        finally:
            encoder.forget_all()
            return_free_memory()

    return texts_of(docs).mapInPandas(pieces, PIECE_SCHEMA)


def number_within_length(pieces: DataFrame, rows_per_group: int = 100_000) -> DataFrame:
    """Add ``slot``, a gapless number from 0 among pieces of equal length.

    One length may hold most pieces, so each length is dealt to groups of about
    ``rows_per_group`` rows, numbered on their own and moved by the size of the groups before.
    """
    groups = 1 + pieces.count() // rows_per_group
    # Ties are spread too: rows that repeat a document get a random group, kept by storing it.
    dealt = stored(pieces.withColumn("_group", F.floor(F.rand(7) * groups)), "pieces")
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("_number", F.row_number().over(inside))
        .join(bases, ["length", "_group"])
        .withColumn("slot", F.col("_base") + F.col("_number") - 1)
        .drop("_group", "_base", "_number")
    )


def _places(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Runs of slots that share a configuration: slot ``first + i`` of ``length`` lies in sequence ``sequence + i``."""
    sequence, taken, runs = 0, Counter(), []
    for items, count in plan:
        offset = 0
        for length in items:
            runs.append((length, taken[length], sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack_documents(docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into sequences of at most ``capacity`` tokens.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. NULL text counts as empty and becomes a piece of one id, the end
    of the document. Rows that repeat an id are documents of their own. Other
    columns are ignored; an empty table gives no rows. Only the histogram of
    lengths and the plan made from it, both bounded by ``capacity``, pass through the driver.
    """
    spark = docs.sparkSession
    pieces = stored(split_documents(docs, vocabulary, capacity), "pieces")
    demand = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        demand[row["length"]] = row["count"]
    places = _places(pack_histogram(demand, capacity))
    # Slots of all lengths on one axis, for a binary search.
    scale = np.int64(1 << 44)
    keys = places["length"].to_numpy(np.int64) * scale + places["first"].to_numpy(np.int64)
    runs = spark.sparkContext.broadcast((keys, places["sequence"].to_numpy(), places["offset"].to_numpy()))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sequences, offsets = runs.value
        for batch in batches:
            at = batch["length"].to_numpy() * scale + batch.pop("slot").to_numpy()
            run = np.searchsorted(keys, at, side="right") - 1
            yield batch.assign(sequence_id=sequences[run] + at - keys[run], offset=offsets[run])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "slot"]
    return number_within_length(pieces).select(columns).mapInPandas(
        place, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie among as few 4,096-token sequences as possible."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file(WORD_VOCABULARY))
