"""Exact top-k inner product search using the threshold algorithm.

Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", PODS 2001. Candidates are
hash-partitioned into shards and queries into blocks, both of bounded size. Each task sorts one
shard by every dimension and searches it for one block; per-shard results are then merged per query.

Early termination depends on the data. It is effective when a few dimensions dominate the score, but
rare for dense high-dimensional vectors, where the cost is close to a brute-force scan.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storepulse.functions.common import is_finite
from storepulse.llm.batches import list_array_to_matrix
from storepulse.operators.skew import repartition_by

QUERIES_PER_CHUNK = 256

MAX_SCORE = 2**63 - 1
NO_SCORE = -(2**63)


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Scale and floor each ``embedding``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest vector.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(components, is_finite)
    vector = F.transform(components, lambda component: F.floor(component * scale))
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min(vector).alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_numbers: int = 2**20,
    block_numbers: int = 2**21,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must match the output of :func:`quantize_embeddings`, and are read twice.
    Self-matches are excluded, and ties go to the smaller id. A query gets fewer than ``k`` rows if
    there are too few candidates. Shorter vectors are zero-padded, and scores are clamped to 64 bits.

    ``shard_numbers`` and ``block_numbers`` set how many candidate and query vector components,
    respectively, a task holds in memory at once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shape_aggs = F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    n_queries, query_width = queries.agg(*shape_aggs).first()
    n_candidates, candidate_width = candidates.agg(*shape_aggs).first()
    width = max(query_width, candidate_width, 1)
    n_shards = max(ceil(n_candidates * width / shard_numbers), 1)
    n_blocks = max(ceil(n_queries * width / block_numbers), 1)

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_buckets(df: DataFrame, shard: Column, block: Column):
        bucketed = df.select(
            shard.alias("shard"), block.alias("block"), "vec_id", "vector"
        )
        return repartition_by(bucketed, "shard", "block").groupBy("shard", "block")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, width, k)

    query_groups = group_by_buckets(
        queries, explode_buckets(n_shards), hash_bucket(n_blocks)
    )
    candidate_groups = group_by_buckets(
        candidates, hash_bucket(n_shards), explode_buckets(n_blocks)
    )
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """An index of an integer matrix's rows, sorted in descending order by each column."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = np.argsort(vectors, axis=0)[::-1]
        self.scores_computed = 0

    def search(
        self, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top ``k`` row indices and scores, padded with ``NO_SCORE``.

        ``excluded_rows`` holds one row to skip per query. Queries scan the sorted lists as a batch,
        from the top for positive components and from the bottom for negative ones, doubling the
        depth each round. A query stops once its k-th score exceeds the upper bound for unseen rows.
        The comparison must be strict: an unseen row with a lower index would win a tie.
        """
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), NO_SCORE)
        unseen = np.ones(len(self.vectors), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, len(self.vectors))
            heads = self.lists[depth:next_depth]
            tails = self.lists[::-1][depth:next_depth]
            visited = np.zeros_like(unseen)
            visited[heads[:, (active_queries >= 0).any(axis=0)]] = True
            visited[tails[:, (active_queries < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows] = False

            if len(new_rows):
                new_scores = _inner_products(active_queries, self.vectors[new_rows])
                new_scores[excluded_rows[active, None] == new_rows] = NO_SCORE
                self.scores_computed += new_scores.size
                top_k = _merge_top_k(rows[active], scores[active], new_rows, new_scores)
                rows[active], scores[active] = top_k

            frontier = self.vectors[
                np.stack([heads[-1], tails[-1]]), np.arange(active_queries.shape[1])
            ]
            by_sign = np.hstack(
                [np.maximum(active_queries, 0), np.minimum(active_queries, 0)]
            )
            upper_bound = _inner_products(by_sign, frontier.reshape(1, -1))[:, 0]
            active = active[scores[active, -1] <= upper_bound]
            depth = next_depth
        return rows, scores


def _search_shard(block: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    index = SortedLists(list_array_to_matrix(shard["vector"].combine_chunks(), width))
    queries = list_array_to_matrix(block["vector"].combine_chunks(), width)
    self_matches = np.where(
        np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )

    rows, scores = np.empty((2, len(queries), k), np.int64)
    for start in range(0, len(queries), QUERIES_PER_CHUNK):
        chunk = slice(start, start + QUERIES_PER_CHUNK)
        rows[chunk], scores[chunk] = index.search(
            queries[chunk], self_matches[chunk], k
        )
    is_match = scores != NO_SCORE
    match_query_ids = np.repeat(query_ids, is_match.sum(axis=1))
    return pa.table(
        {
            "query_id": match_query_ids,
            "vec_id": ids[rows[is_match]],
            "score": scores[is_match],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, in float64 if lossless and otherwise in Python ints."""
    doubles = left.astype(np.float64), right.astype(np.float64)
    if np.abs(doubles[0]).sum(axis=1).max() * np.abs(doubles[1]).max() < 2**53:
        return (doubles[0] @ doubles[1].T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return exact.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``new_rows`` (sorted ascending) into the current top k. Mutates ``new_scores``."""
    query_idx, k = np.arange(len(rows)), rows.shape[1]
    rows = np.tile(rows, 2)
    scores = np.tile(scores, 2)
    for slot in range(k, 2 * k):
        best_idx = new_scores.argmax(axis=1)
        rows[:, slot], scores[:, slot] = (
            new_rows[best_idx],
            new_scores[query_idx, best_idx],
        )
        new_scores[query_idx, best_idx] = NO_SCORE
    order = np.lexsort((rows, ~scores), axis=1)[:, :k]
    return np.take_along_axis(rows, order, 1), np.take_along_axis(scores, order, 1)
