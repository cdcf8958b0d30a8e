"""Near-duplicate documents: a Jaccard join over five-word shingles with Bayesian pruning.

1. Every text becomes a sketch of MinHash values, one byte each. Texts with the
   same words are one node from here on, however many copies there are.
2. Nodes that share a band of their sketch are candidates. Their values are
   compared a few at a time, and a pair is dropped once the probability that
   it still reaches the threshold falls below a tolerance.
3. What is left links nodes to groups. Within a group the exact Jaccard
   similarity of all pairs decides, counts links and forms the final classes.

Large buckets and groups are cut into blocks that meet pairwise, so that no
task holds more than two of them, and no step emits pairs: a block returns one
row for each of its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.common import slices, stored, texts_of
from patronage.operators.linkage import connected_components
from patronage.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
VALUES = 150
# Odd multipliers, one for each MinHash value; results must be the same on every machine.
_MULTIPLIERS = np.random.RandomState(1).randint(1 << 31, size=VALUES).astype(np.uint32) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), dtype=bool, count=0x110000)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (run of letters and digits, in lower case), and where each text starts among them."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    at = np.flatnonzero(_word_characters()[codes])
    text_starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    if not at.size:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(text_starts), dtype=np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    letters = _mixed((codes[at].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(21))) * _MIX)
    return _mixed(np.add.reduceat(letters, first)), np.searchsorted(at[first], text_starts)


def shingle_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of five words within a text, and where each text starts among them.

    A text of one to four words has one shingle of all of them, a text without words none.
    """
    counts = np.diff(starts)
    shingles = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    at = np.arange(first[-1]) + np.repeat(starts[:-1] - first[:-1], shingles)
    end = np.repeat(starts[1:], shingles)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        total = _mixed(total * _MIX + np.where(at + i < end, padded[at + i], np.uint64(i)))
    return total, first


def sketches(texts: list[str]) -> Iterator[tuple[bytes | None, bytes | None]]:
    """For each text a digest of its words and its MinHash values, or twice None for a text without words."""
    words, starts = word_hashes(texts)
    shingles, first = shingle_hashes(words, starts)
    filled = np.flatnonzero(np.diff(first))
    values = np.empty((len(filled), VALUES), dtype=np.uint8)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i, multiplier in enumerate(_MULTIPLIERS if filled.size else []):
        lowest = np.minimum.reduceat(short * multiplier + (multiplier >> np.uint32(3)), first[filled])
        values[:, i] = lowest ^ (lowest >> np.uint32(8)) ^ (lowest >> np.uint32(16))
    row = dict(zip(filled.tolist(), values))
    for i in range(len(texts)):
        if i in row:
            yield hashlib.blake2b(words[starts[i] : starts[i + 1]].tobytes(), digest_size=16).digest(), row[i].tobytes()
        else:
            yield None, None


@cache
def band_bytes(threshold: float, miss: float = 1e-5) -> int:
    """Values per band: as many as possible while a pair at ``threshold`` shares no band with a probability up to ``miss``."""
    fitting = [n for n in range(1, VALUES) if VALUES % n == 0 and (1 - threshold**n) ** (VALUES // n) <= miss]
    if not fitting:
        raise ValueError(f"{VALUES} MinHash values cannot find pairs at a similarity of {threshold}")
    return max(fitting)


@cache
def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For each number of compared values, the fewest matches at which a pair still has a chance.

    With every similarity equally likely beforehand, a pair with fewer matches
    reaches ``threshold`` with a probability below ``tolerance``.
    """
    similarity = (np.arange(2000) + 0.5) / 2000
    match = similarity + (1 - similarity) / 256  # different values share their byte now and then
    least = np.zeros(VALUES + 1, dtype=np.int64)
    for n in range(1, VALUES + 1):
        m = np.arange(n + 1)[:, None]
        likelihood = m * np.log(match) + (n - m) * np.log1p(-match)
        likelihood = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
        chance = likelihood[:, similarity >= threshold].sum(axis=1) / likelihood.sum(axis=1)
        least[n] = np.argmax(chance >= tolerance)
    return least


def possible_pairs(a: np.ndarray, b: np.ndarray, inside: bool, least: np.ndarray, step: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sketches that survive the comparison; with ``inside``, ``a`` is ``b`` and each pair counts once."""
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    rows = 1 + 50_000 // max(1, len(b))  # of a at a time, to bound memory; a part of a block may be empty
    for start in range(0, len(a), rows):
        i, j = (x.ravel() for x in np.indices((min(rows, len(a) - start), len(b))))
        i += start
        if inside:
            i, j = i[i < j], j[i < j]
        matches = np.zeros(len(i), dtype=np.int64)
        for done in range(0, VALUES, step):
            matches += (a[i, done : done + step] == b[j, done : done + step]).sum(axis=1)
            alive = matches >= least[done + step]
            i, j, matches = i[alive], j[alive], matches[alive]
        found.append((i, j))
    return tuple(np.concatenate(x) for x in zip(*found))


def linked_to(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row that each of ``count`` rows is connected with through the links from ``i`` to ``j``."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def in_blocks(rows: DataFrame, key: str, members: str, node: str, size: int) -> DataFrame:
    """Deal the rows of each ``key`` to blocks so that every two rows meet in exactly one block.

    A key with up to ``size`` rows (by the column ``members``) is one block.
    Others are cut into parts, and a block holds one part or two. Adds
    ``block`` and ``side``: 0 for a block of one part, else 1 or 2. The result is sorted by block.
    Its partitions are not merged by size, since comparing takes longer than moving.
    """
    parts = F.ceil(F.col(members) / size)
    part = F.pmod(F.xxhash64(node), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    return (
        rows.withColumn("_part", part)
        .withColumn("_other", other)
        .withColumn("block", F.xxhash64(key, F.least("_part", "_other"), F.greatest("_part", "_other")))
        .withColumn("side", F.when(F.col("_part") == F.col("_other"), 0).when(F.col("_part") < F.col("_other"), 1).otherwise(2))
        .drop("_part", "_other")
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")
        .sortWithinPartitions("block", "side")
    )


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks of a partition sorted by block, one at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        cuts = np.flatnonzero(np.diff(batch["block"].to_numpy())) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            part = batch.iloc[start:end]
            if held and held[0]["block"].iloc[0] != part["block"].iloc[0]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(part)
    if held:
        yield pd.concat(held)


def _sides(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    side = block["side"].to_numpy()
    inside = side[0] == 0
    return (np.arange(len(side)),) * 2 + (True,) if inside else (np.flatnonzero(side == 1), np.flatnonzero(side == 2), False)


def candidate_links(nodes: DataFrame, threshold: float, tolerance: float, block_rows: int) -> DataFrame:
    """Groups of ``nodes`` (``node, sketch``) that may be similar: ``node, key``, alike for linked nodes."""
    width = band_bytes(threshold)
    band = lambda i: F.concat(F.lit(bytes([i])), F.substring("sketch", i * width + 1, width))
    banded = nodes.select("node", F.explode(F.array(*map(band, range(VALUES // width)))).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    # Stored, so that the joins see both sides as they are and can split a band that very many nodes share.
    buckets = stored(banded.join(stored(shared, "bands"), "band"), "buckets").join(nodes, "node")
    least = least_matches(threshold, tolerance)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_blocks(batches):
            sketch = np.frombuffer(b"".join(block["sketch"]), dtype=np.uint8).reshape(-1, VALUES)
            a, b, inside = _sides(block)
            i, j = possible_pairs(sketch[a], sketch[b], inside, least)
            if i.size:
                label = linked_to(len(block), a[i], b[j])
                linked = np.unique(np.concatenate([a[i], b[j]]))
                node = block["node"].to_numpy()
                yield pd.DataFrame({"node": node[linked], "key": node[label[linked]]})

    blocks = in_blocks(buckets, "band", "members", "node", block_rows)
    return blocks.select("block", "side", "node", "sketch").mapInPandas(compare, "node binary, key binary")


def similar_pairs(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray, inside: bool, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets, one from ``a`` and one from ``b``, with a Jaccard similarity of at least ``threshold``."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    keep = times[item] > 1
    owner, item = owner[keep], shared[item[keep]]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    width = 4096  # columns of the incidence matrix at a time
    for start in range(0, int(item[-1]) + 1 if item.size else 0, width):
        low, high = np.searchsorted(item, [start, start + width])
        incidence = np.zeros((len(sets), min(width, int(item[-1]) + 1 - start)), dtype=np.float32)
        incidence[owner[low:high], item[low:high] - start] = 1
        common += incidence[a] @ incidence[b].T
    union = sizes[a][:, None] + sizes[b] - common.astype(np.float64)
    similar = common >= threshold * union - 1e-9
    return np.nonzero(np.triu(similar, 1) if inside else similar)


def verified_links(groups: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Exact links within groups (``group, members, node, copies, text``): ``node, key, links``.

    ``links`` counts the documents behind similar nodes, over all rows of a
    node; ``key`` is alike for linked nodes.
    """

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].str.len().tolist(), 500_000):
                rows = batch.iloc[part]
                words, starts = word_hashes(rows.pop("text").tolist())
                shingles, first = shingle_hashes(words, starts)
                digests = [hashlib.blake2b(words[s:e].tobytes(), digest_size=16).digest() for s, e in zip(starts, starts[1:])]
                sets = [np.unique(shingles[s:e]).tobytes() for s, e in zip(first, first[1:])]
                # Another text may have come with the same document id.
                yield rows.assign(shingles=sets)[[d == bytes(n) for d, n in zip(digests, rows["node"])]]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_blocks(batches):
            block = block.drop_duplicates("node")
            a, b, inside = _sides(block)
            i, j = similar_pairs([np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]], a, b, inside, threshold)
            if i.size:
                i, j = a[i], b[j]
                copies, node = block["copies"].to_numpy(), block["node"].to_numpy()
                links = np.bincount(i, copies[j], len(block)) + np.bincount(j, copies[i], len(block))
                linked = np.flatnonzero(links)
                label = linked_to(len(block), i, j)
                yield pd.DataFrame({"node": node[linked], "key": node[label[linked]], "links": links[linked].astype(np.int64)})

    columns = "group binary, members long, node binary, copies long"
    sets = groups.select("group", "members", "node", "copies", "text").mapInPandas(to_sets, f"{columns}, shingles binary")
    blocks = in_blocks(sets, "group", "members", "node", block_rows)
    return blocks.select("block", "side", "node", "copies", "shingles").mapInPandas(
        verify, "node binary, key binary, links long"
    )


def join_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = 1e-6, block_rows: int = 512
) -> DataFrame:
    """Class and number of links of every document of ``docs`` (``doc_id, text``).

    Two documents are linked if the sets of their five-word shingles have a
    Jaccard similarity of at least ``threshold``. Returns one row per input
    row: ``doc_id, class_id, links``. ``class_id`` is the smallest id of the
    documents that links connect, ``links`` the number of rows linked with this
    one. A text without words, NULL included, is linked with nothing and its
    own class. Other columns are ignored.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch["text"].str.len().tolist(), 500_000):
                found = pd.DataFrame(sketches(batch["text"].iloc[part].tolist()), columns=["node", "sketch"])
                yield found.assign(doc_id=batch["doc_id"].iloc[part].to_numpy())

    texts = texts_of(docs)
    rows = stored(texts.mapInPandas(sketch, "node binary, sketch binary, doc_id long"), "sketches")
    nodes = stored(
        rows.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch")),
        "nodes",
    )
    possible = candidate_links(nodes.select("node", "sketch"), threshold, tolerance, block_rows)
    groups = connected_components(possible).withColumnRenamed("component", "group")
    members = groups.groupBy("group").agg(F.count(F.lit(1)).alias("members"))
    grouped = stored(groups.join(members, "group").join(nodes.drop("sketch"), "node"), "groups")
    # Without the hint small inputs would be broadcast and large ones not.
    with_text = grouped.hint("merge").join(texts, grouped["first_id"].eqNullSafe(texts["doc_id"]))
    links = stored(verified_links(with_text, threshold, block_rows), "links")
    classes = connected_components(links.select("node", "key"))
    counted = links.groupBy("node").agg(F.sum("links").alias("others")).join(classes, "node")
    named = counted.join(nodes, "node").groupBy("component").agg(F.min("first_id").alias("class_id"))
    known = counted.join(named, "component").select("node", "class_id", "others")
    # One row per node, stored so that a node with very many copies can be split in the last join.
    results = stored(
        nodes.join(known, "node", "left").select(
            "node",
            F.coalesce("class_id", "first_id").alias("class_id"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        ),
        "classes",
    )
    return rows.join(results, "node", "left").select(
        "doc_id",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def keep_one_of_each_class(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose id names their near-duplicate class, with all their columns.

    A row goes only if every row with its id belongs to another document's
    class, so different texts that share an id are safe. Rows without an id stay.
    """
    classes = join_near_duplicates(docs, threshold).where(F.col("doc_id").isNotNull())
    stays = F.max((F.col("doc_id") == F.col("class_id")).cast("int")).alias("stays")
    gone = stored(classes.groupBy(F.col("doc_id").alias("_id")).agg(stays).where("stays = 0").select("_id"), "near-duplicates")
    return docs.join(gone.hint("merge"), F.col("doc_id") == F.col("_id"), "left_anti")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class and number of near duplicates of every document."""
    return join_near_duplicates(read_table(spark, root, "documents"))
