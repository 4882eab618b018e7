"""Test document quality metrics, the empirical prior and host-level filtering."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.host_rules import fit_prior, evaluate_documents, filter_by_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_row_counts

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_pages(source, n_good, n_bad, junk="too short"):
    return [(generate_text(seed, 30), source) for seed in range(n_good)] + [
        (junk, source)
    ] * n_bad


def test_metrics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices("aab#  \n\r", k=n))) for n in range(200)
    ]
    rows += [(n, " ".join(rng.choices("aab", k=n % 40))) for n in range(200)]
    evaluated = evaluate_documents(make_documents_df(spark, rows))
    assert collect_row_counts(evaluated, *BASE_COLUMNS) == Counter(
        compute_expected_metrics(*row) for row in rows
    )
    assert evaluated.filter("kept = base_failed").count() == 0


def test_drops_large_low_quality_hosts_but_keeps_host_with_few_documents(spark):
    corpus = [page for n in range(40) for page in make_pages(f"site{n}", 18, 2)]
    corpus += make_pages("https://WWW.spam.example/a", 2, 20) + make_pages(
        "spam.example", 3, 25
    )
    corpus += make_pages(
        "menus", 3, 40, junk=" | ".join(split_words(generate_text(1, 30)))
    )
    corpus += make_pages("tiny", 1, 2) + make_pages(None, 1, 30)
    docs = make_documents_df(spark, [(i % 500, *page) for i, page in enumerate(corpus)])

    clean_docs = evaluate_documents(docs).filter("NOT base_failed AND n_symbols = 0")
    assert collect_row_counts(clean_docs.filter("NOT kept"), "host") == {
        ("spam.example",): 5,
        ("menus",): 3,
    }
    assert 0.1 < clean_docs.filter("host = 'tiny'").first().host_failure_rate < 0.5
    filtered = filter_by_rules(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_row_counts(filtered, "source") == {("tiny",): 1, (None,): 1} | {
        (f"site{n}",): 18 for n in range(40)
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    hosts = zip(
        rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts))).tolist(),
        doc_counts.tolist(),
    )
    prior = fit_prior(spark.createDataFrame(hosts, "failures long, documents long"))
    assert prior == pytest.approx((0.2, 15), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df(spark, [])).count() == 0
