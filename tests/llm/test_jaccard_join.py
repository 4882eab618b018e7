"""Test the Jaccard join's match counts and clusters against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from fleetscope.llm import jaccard_join, queries
from fleetscope.llm.components import connected_components
from fleetscope.llm.jaccard_join import drop_near_duplicates, similarity_classes
from fleetscope.llm.lsh_forest import LSHForest
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import settings, collect_row_counts


def brute_force_jaccard_join(rows):
    word_lists = [split_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    match_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            match_counts.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    cluster_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (row[0], cluster_ids[i], match_counts[i]) for i, row in enumerate(rows)
    )


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_edge_case_rows_match_brute_force(spark):
    assert collect_row_counts(
        similarity_classes(make_documents_df(spark, EDGE_CASE_ROWS))
    ) == brute_force_jaccard_join(EDGE_CASE_ROWS)


def test_skewed_cluster_chain_and_borderline_pairs_across_tiles(spark):
    rng = random.Random(0)
    template = split_words(generate_text(10, 120))
    long_doc = split_words(generate_text(11, 600))
    texts = [apply_random_edits(template, rng, rng.randint(0, 3)) for _ in range(150)]
    texts += [" ".join(long_doc[start : start + 100]) for start in range(0, 500, 10)]
    for seed in range(100, 160):
        # Sharing 40 of 50 shingles is exactly at the threshold; 39 is just below it.
        words = split_words(generate_text(seed, 54))
        texts += [" ".join(words), " ".join(words[: 44 - seed % 2])]
    texts += [
        " ".join(long_doc[-60:]) + " " + generate_text(seed, 15)
        for seed in range(200, 260)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        clusters = collect_row_counts(
            similarity_classes(make_documents_df(spark, rows, 7), block_shingles=10_000)
        )
    assert clusters == brute_force_jaccard_join(rows)


@pytest.fixture
def seats(monkeypatch):
    """Spy on ``_verify`` and record the number of text-to-tile assignments in each call."""
    original_verify, counts = jaccard_join._verify, []

    def verify_spy(tile_assignments, *args):
        counts.append(tile_assignments.count())
        return original_verify(tile_assignments, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    return counts


def test_large_template_cluster_is_counted_without_pairwise_comparison(spark, seats):
    rng = random.Random(0)
    template = split_words(generate_text(30, 200))
    texts = [apply_random_edits(template, rng, 1) for _ in range(600)]
    texts += [
        apply_random_edits(template, rng, n_edits) for n_edits in (3, 4, 4, 5, 6)
    ] + texts[:20]
    rows = list(enumerate(texts))
    clusters = similarity_classes(make_documents_df(spark, rows), block_shingles=20_000)
    assert collect_row_counts(clusters) == brute_force_jaccard_join(rows)
    assert seats[0] < 2 * len(rows)


def test_pages_that_only_share_a_footer_are_not_compared(spark, seats):
    footer = generate_text(0, 120)
    texts = [generate_text(seed, 32) + footer for seed in range(1, 501)]
    rows = list(
        enumerate(
            [*texts, *(text + "again" for text in texts[:10]), footer, footer + "x"]
        )
    )
    clusters = similarity_classes(make_documents_df(spark, rows), block_shingles=2048)
    assert collect_row_counts(clusters) == brute_force_jaccard_join(rows)
    assert seats[0] < len(rows)


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents_df(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    text = generate_text(20, 200)
    other_text = generate_text(21, 50)
    rows = [
        (9, text),
        (4, text + "more"),
        (4, text + "more"),
        (None, text),
        (4, other_text),
    ]
    docs = make_documents_df(spark, [*rows, (7, None), (8, ""), (None, "unnamed")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [(4, text + "more"), (4, other_text), (7, None), (None, "unnamed")]
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(expected)


def test_signature_match_rate_approximates_jaccard_similarity():
    forest, matches = LSHForest(), []
    for start in range(0, 20_000, 100):
        keys = np.r_[start : start + 90, start + 10 : start + 100].astype(np.uint64)
        signatures = forest.signatures(keys, np.array([90, 90])).to_pylist()
        a, b = (np.frombuffer(signature, ">u2") for signature in signatures)
        matches.append((a == b).reshape(forest.trees, -1)[:, 1:])
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.all(matches, axis=2).mean() == pytest.approx(0.8**forest.depth, abs=0.02)


@pytest.mark.parametrize(
    "longest_matches, length",
    [({8: 1000}, 8), ({8: 1000, 7: 1}, 7), ({8: 1000, 6: 1}, 6), ({8: 20}, 7), ({}, 6)],
)
def test_prefixes_are_shortened_to_meet_target_recall(longest_matches, length):
    assert LSHForest().prefix_length(longest_matches, threshold=0.8) == length


def test_raises_when_forest_is_too_small_for_target_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).shortest_prefix(0.8)


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*pairwise(chain), *((leaf, 230) for leaf in range(200, 231))]
    roots = connected_components(spark.createDataFrame(edges, "item long, root long"))
    expected = [(item, 0) for item in range(1, 100)] + [
        (item, 200) for item in range(201, 231)
    ]
    assert collect_row_counts(roots) == Counter(expected)
