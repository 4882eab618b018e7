"""Tests that top-k search matches brute-force scoring and terminates early when possible."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from fleetscope.llm import queries
from fleetscope.llm.top_k import SortedLists, quantize, search
from tests.support import collect_row_counts


def small_matrices(row_count_strategy):
    return arrays(
        float, st.tuples(row_count_strategy, st.just(4)), elements=st.integers(-3, 3)
    )


def make_quantized_vectors(spark, rows):
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return quantize(
        embeddings_df.withColumns({"vector": lit(1), "score": lit("other")})
    )


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scores = {v: sum(x * y for x, y in zip(query, vectors[v])) for v in vectors}
        del scores[query_id]
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda v: (-scores[v], v))[:k], start=1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@given(
    small_matrices(st.integers(3, 40)),
    small_matrices(st.integers(1, 5)),
    st.integers(1, 3),
)
@settings(deadline=None, max_examples=300)
def test_sorted_lists_find_top_k_with_ties_and_mixed_signs(vectors, weights, k):
    top_indices, _ = SortedLists(vectors).best(weights, k)
    expected = np.argsort(-weights @ vectors.T, axis=1, kind="stable")[:, :k]
    assert top_indices.tolist() == np.sort(expected).tolist()


def test_scan_terminates_early_when_top_scores_dominate():
    vectors = np.random.default_rng(0).integers(-3, 4, (1000, 8)).astype(float)
    vectors[[17, 400]] += 50
    sorted_lists = SortedLists(vectors)
    top_indices, depths = sorted_lists.best(np.ones((1, 8)), 2)
    assert top_indices.tolist() == [[17, 400]] and depths[0] <= 500
    assert (sorted_lists.resolve(top_indices[0]) == vectors[[17, 400]]).all()


def test_search_handles_edge_case_vectors_across_shards_and_blocks(spark):
    rng = random.Random(0)
    rows = [(n, [rng.uniform(-0.02, 0.02) for _ in range(6)]) for n in range(-20, 80)]
    rows += [(n, [0.5, -0.5, 0.25, 0.0, 0.0, 0.0]) for n in range(100, 150)]
    rows += [(200, [0.0] * 6), (201, []), (202, [1.0]), (203, [0.0] * 5 + [3e12, 1.0])]
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = make_quantized_vectors(spark, rows + invalid_rows + rows[:5])
    result_df = search(vectors_df, vectors_df, 5, shard_rows=20, block_rows=50)
    assert collect_row_counts(result_df) == Counter(brute_force_top_k(rows, 5))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_with_fewer_than_k_candidates(spark, n_rows):
    rows = [(n, [n / 7, -1.0]) for n in range(n_rows)]
    vectors_df = make_quantized_vectors(spark, rows)
    assert collect_row_counts(search(vectors_df, vectors_df, 5)) == Counter(
        brute_force_top_k(rows, 5)
    )
