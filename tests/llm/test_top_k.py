import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from storepulse.llm import top_k
from tests.building import assert_rows, table
from tests.llm.corpus import with_conflicting_columns


def search(spark, rows: list[tuple], k: int, **size_options: int):
    embeddings_df = with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", rows)
    )
    vectors_df = top_k.quantize_embeddings(embeddings_df)
    return top_k.top_k_search(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **size_options
    )


def reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        candidates = {
            vec_id: vector for vec_id, vector in vectors.items() if vec_id != query_id
        }
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], v))
            for vec_id, v in candidates.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 40), st.integers(1, 3), st.integers(1, 4))
def test_early_termination_preserves_results_and_tie_order(
    data, num_vectors, num_dims, k
):
    vectors = data.draw(
        arrays(np.int64, (num_vectors, num_dims), elements=st.integers(-3, 3))
    )
    queries = data.draw(arrays(np.int64, (2, num_dims), elements=st.integers(-3, 3)))
    rows, scores = top_k.SortedLists(vectors).search(queries, np.array([0, -1]), k)
    for query, excluded_row, neighbors, neighbor_scores in zip(
        queries, (0, -1), rows, scores, strict=True
    ):
        ranked = sorted(
            set(range(num_vectors)) - {excluded_row},
            key=lambda row: (-query @ vectors[row], row),
        )
        assert neighbors[neighbor_scores != top_k.NO_SCORE].tolist() == ranked[:k]


def test_low_dimensional_search_terminates_early():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    index = top_k.SortedLists(vectors)
    index.search(vectors[:1], np.array([0]), 5)
    assert index.scores_computed < len(vectors) / 3


def test_shard_and_block_results_merge_to_global_top_k(spark, as_if_large):
    rng = random.Random(0)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(6)]) for n in range(-20, 180)]
    rows += [(n, rows[0][1]) for n in range(180, 280)] + [(300, [0.0] * 6)]
    assert_rows(
        search(spark, rows, 5, shard_numbers=200, block_numbers=100),
        reference_top_k(rows, 5),
    )


def test_edge_case_vectors_are_padded_scored_exactly_or_dropped(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, []),
        (2, [0.5]),
        (3, [1e6, 0.004, 3.0]),
        (5, [1e7, 1.004]),
    ]
    invalid_rows = [
        (10, None),
        (15, [1.0, None]),
        (4, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    duplicate_rows = [valid_rows[0], (2, [0.7])]
    assert_rows(
        search(spark, valid_rows + invalid_rows + duplicate_rows, 9),
        reference_top_k(valid_rows, 9),
    )


def test_score_is_clamped_on_int64_overflow(spark):
    assert_rows(search(spark, [(0, [1e30]), (1, [-1e30])], 1), [(0, 1, 1, 1 - 2**63)])


def test_returns_no_results_without_candidates(spark):
    assert_rows(search(spark, [], 5), [])
    assert_rows(search(spark, [(0, [1.0])], 5), [])
