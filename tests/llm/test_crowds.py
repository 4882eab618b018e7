"""Test that splitting oversized nodes keeps similar pairs and prunes boilerplate-only matches."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from fleetscope.llm.crowds import split_oversized_nodes
from tests.llm.corpus import make_documents_df, generate_text, split_words


def get_candidate_pairs_after_split(spark, texts, **options):
    """Assign all ``texts`` to one node, split it, and return the pairs that still share a node."""
    items = make_documents_df(spark, enumerate(texts)).select(
        col("doc_id").alias("item"), "text"
    )
    oversized_node = items.select(lit(0).cast("long").alias("node"), "item")
    items_by_node = defaultdict(list)
    for node, item in split_oversized_nodes(
        oversized_node, items, 0.8, **options
    ).collect():
        items_by_node[node].append(item)
    return {
        pair
        for node_items in items_by_node.values()
        for pair in combinations(sorted(node_items), 2)
    }


def test_pages_with_shared_footer_pair_only_with_near_duplicates(spark):
    footer = generate_text(0, 120)
    pages = [
        generate_text(n, 60) + footer + suffix
        for n in range(1, 201)
        for suffix in ("", "again")
    ]
    assert get_candidate_pairs_after_split(spark, pages, shingle_words=5) == {
        (n, n + 1) for n in range(0, 400, 2)
    }


@pytest.mark.parametrize("most_holders", [1, 30, 1000])
def test_preserves_similar_pairs_for_any_rare_shingle_threshold(spark, most_holders):
    rng = random.Random(most_holders)
    common_words = list("abcdefghij")
    rare_words = [f"w{n}" for n in range(12)]
    word_lists = (
        rng.sample(common_words, rng.randint(7, 10)) + rng.sample(rare_words, n % 4)
        for n in range(200)
    )
    texts = [*map(" ".join, word_lists), "p q r s", "p q r s t"]
    word_sets = [set(split_words(text)) for text in texts]
    similar_pairs = {
        (i, j)
        for i, j in combinations(range(len(word_sets)), 2)
        if len(word_sets[i] & word_sets[j]) / len(word_sets[i] | word_sets[j]) >= 0.8
    }
    assert (200, 201) in similar_pairs
    assert similar_pairs <= get_candidate_pairs_after_split(
        spark, [*texts, "", None], shingle_words=1, most_holders=most_holders
    )


def test_empty_input_has_no_candidate_pairs(spark):
    assert get_candidate_pairs_after_split(spark, [], shingle_words=5) == set()
