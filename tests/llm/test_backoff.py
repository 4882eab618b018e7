"""Test n-gram backoff scores against a brute-force reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from fleetscope.llm import queries
from fleetscope.llm.backoff import backoff_scores
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words


def ngram_counts(words, order):
    ngrams_by_order = (
        zip(*(words[offset:] for offset in range(n))) for n in range(1, order + 1)
    )
    return Counter({(): len(words)}) + Counter(
        ngram for ngrams in ngrams_by_order for ngram in ngrams
    )


def brute_force_scores(rows, order):
    corpus_counts = Counter()
    for _, text in rows:
        corpus_counts.update(ngram_counts(split_words(text), order))
    for doc_id, text in rows:
        words = split_words(text)
        doc_counts = ngram_counts(words, order)
        score = 0.0
        matches = [0] * (order + 1)
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(end - order, 0) : end])
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, score = ngram[1:], score + math.log10(0.4)
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            score += math.log10(
                count / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            matches[len(ngram)] += 1
        yield str(doc_id), len(words), matches, score


def assert_matches_brute_force(result, rows, order):
    actual = sorted(
        (str(r.doc_id), r.n_words, r.matches, r.log10_score) for r in result.collect()
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3]))
        for row in sorted(brute_force_scores(rows, order))
    ]


def test_scores_match_hand_computed_example(spark):
    docs = make_documents_df(
        spark, [(1, "a b c z"), (2, "a b c"), (3, "a b d"), (4, None)]
    )
    scores = {row.doc_id: row for row in backoff_scores(docs).collect()}
    # The other documents total six words: P(a) = 2/6, P(b|a) = 2/2, P(c|a b) = 1/2; z is unseen.
    likelihood = 2 / 6 * 1 * 1 / 2 * 0.4**3 / 6
    assert scores[1].log10_score == pytest.approx(math.log10(likelihood))
    assert scores[1].perplexity == pytest.approx(likelihood ** (-1 / 4))
    assert scores[1].matches == [1, 1, 1, 1]
    assert tuple(scores[4]) == (4, 0, 0.0, [0, 0, 0, 0], None)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, [(1, "all on its own")], [(1, " ")], []],
    ids=["odd", "one", "blank", "none"],
)
def test_edge_case_corpora_match_brute_force(spark, rows):
    assert_matches_brute_force(backoff_scores(make_documents_df(spark, rows)), rows, 3)


@pytest.mark.parametrize("order, fan_out", [(1, 4), (4, 10)])
def test_non_default_orders_with_multi_stage_partitioning(spark, order, fan_out):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices("aaabbcdef", k=rng.randint(0, 30)))) for n in range(60)
    ]
    docs = make_documents_df(spark, rows, partitions=7)
    scores = backoff_scores(docs, order, ngrams_per_part=20, fan_out=fan_out)
    assert_matches_brute_force(scores, rows, order)
