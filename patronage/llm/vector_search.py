"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Within a block of candidates every dimension has a list of the vectors in
order of that component. Going down all lists at once, the last values seen
bound the score of every vector not seen yet. A query stops as soon as that
bound can't beat its kth result. Blocks of queries meet blocks of candidates,
so no task holds more than one of each, and only the best of each block go on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.common import stored
from patronage.sources.tables import read_table

_FOUND = "query_row long, query_id long, vec_id long, score long"


def search_block(queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int, step: int = 32):
    """The ``k`` best candidates of each query: yields query number, candidate numbers and scores.

    All vectors hold integers. Of equal scores the earlier candidate wins. A
    query leaves out the candidate whose entry in ``rows`` is the query's in ``own``.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64  # products of doubles are exact up to there, and faster
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    lists = np.argsort(candidates, axis=0, kind="stable")
    count, dimensions = candidates.shape
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=kind)) for _ in range(len(queries))]
    seen = np.zeros(count, dtype=bool)
    active, depth = np.arange(len(queries)), 0
    while active.size and not seen.all():
        depth, before = min(count, depth + step), depth
        step *= 2
        reached = np.unique(np.concatenate([lists[before:depth].ravel(), lists[count - depth : count - before].ravel()]))
        new = reached[~seen[reached]]
        seen[new] = True
        columns = np.arange(dimensions)
        # What a vector further inside all lists can score at most.
        bound = up[active] @ candidates[lists[count - depth], columns] + down[active] @ candidates[lists[depth - 1], columns]
        scores = queries[active] @ candidates[new].T
        scores_of_own = rows[new] == own[active][:, None]
        going = []
        for row, query in enumerate(active.tolist()):
            old, old_scores = best[query]
            fresh = np.flatnonzero(~scores_of_own[row])
            if old.size == k:
                fresh = fresh[scores[row, fresh] >= old_scores[-1]]
            elif fresh.size > 4 * k:
                least = np.partition(scores[row, fresh], -k)[-k]
                fresh = fresh[scores[row, fresh] >= least]
            found = np.concatenate([old, new[fresh]])
            found_scores = np.concatenate([old_scores, scores[row, fresh]])
            order = np.lexsort((found, -found_scores))[:k]
            best[query] = found[order], found_scores[order]
            # An equal score might still come from an earlier candidate.
            if len(order) < k or found_scores[order[-1]] <= bound[row]:
                going.append(query)
        active = np.array(going, dtype=np.int64)
    for query, (found, found_scores) in enumerate(best):
        yield query, found, found_scores


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 20, query_rows: int = 1024, candidate_rows: int = 8192
) -> DataFrame:
    """For each query vector the ``k`` other vectors with the highest inner product.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of whole numbers);
    ``is_query``, over ``vec_id``, selects the queries. Returns ``query_id,
    rank, vec_id, score``; equal scores go to the smaller id. Rows with a NULL
    in id or vector take no part. Every other row counts, also where ids repeat: a
    query leaves out only its own row, and each row of an id has ``k`` results.
    Vectors of different lengths are never compared. Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    # Stored, so that a row has the same number as query and as candidate.
    rows = stored(vectors.where(usable).select("vec_id", "vector", F.monotonically_increasing_id().alias("row")), "vectors")
    total = rows.count()
    candidate_blocks = 1 + total // candidate_rows
    query_blocks = 1 + rows.where(is_query).count() // query_rows
    dealt = lambda blocks, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    size = F.size("vector").alias("size")
    queries = rows.where(is_query).select("*", size, dealt(query_blocks, 1).alias("q"), every(candidate_blocks).alias("c"))
    # Columns of their own names, or Spark takes those of both sides for the same and may drop them from one.
    renamed = [F.col(name).alias(f"other_{name}") for name in rows.columns]
    candidates = rows.select(*renamed, size, every(query_blocks).alias("q"), dealt(candidate_blocks, 2).alias("c"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty or queries["size"].iloc[0] == 0:
            return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        candidates = candidates.sort_values(["other_vec_id", "other_row"])
        rows, own = candidates["other_row"].to_numpy(), queries["row"].to_numpy()
        found = list(search_block(np.stack(queries["vector"]), np.stack(candidates["other_vector"]), rows, own, k))
        results = [len(x) for _, x, _ in found]
        return pd.DataFrame({
            "query_row": np.repeat(own, results),
            "query_id": np.repeat(queries["vec_id"].to_numpy(), results),
            "vec_id": candidates["other_vec_id"].to_numpy()[np.concatenate([x for _, x, _ in found])],
            "score": np.concatenate([s for _, _, s in found]).astype(np.int64),
        })

    found = queries.groupBy("size", "q", "c").cogroup(candidates.groupBy("size", "q", "c")).applyInPandas(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vector(embedding: Column, scale: int = 64) -> Column:
    """Components times ``scale``, rounded down to whole numbers; NULL if one is NULL or not finite."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return F.when(F.forall(embedding, finite), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner product to every twentieth one."""
    embeddings = read_table(spark, root, "embeddings")
    return top_inner_products(
        embeddings.select("vec_id", scaled_vector(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0
    )
