"""Test the classifier's components against their definitions, and its held-out accuracy."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from fleetscope.llm import queries
from fleetscope.llm.classifier import (
    FourierFeatures,
    fit_model,
    is_held_out,
    fit_isotonic_curve,
    filter_by_quality,
    score_quality,
)
from fleetscope.llm.text_statistics import STATISTICS
from fleetscope.sources.inputs import read_input
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import data_dir, collect_row_counts


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(
        pa.array(points.tolist())
    )
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_distributed_fit_matches_ridge_solution(spark):
    points = np.random.default_rng(0).normal(size=(300, len(STATISTICS)))
    labels = (np.abs(points[:, 0]) < 1).astype(float)
    examples = spark.createDataFrame(
        pa.table({"statistics": points.tolist(), "label": labels})
    )
    model = fit_model(examples.repartition(7), n_features=32, ridge=0.25)
    design_matrix = np.vstack(
        [model.features(pa.array(points.tolist())), 0.5 * np.eye(32)]
    )
    targets = np.concatenate([labels - labels.mean(), np.zeros(32)])
    assert model.weights == pytest.approx(np.linalg.lstsq(design_matrix, targets)[0])


def test_calibration_pools_non_monotonic_bins():
    scores, probabilities = fit_isotonic_curve(
        [(0.6, 10, 2), (0.2, 10, 1), (0.4, 10, 6), (0.8, 10, 9)]
    )
    assert scores == pytest.approx([0, 0.2, 0.5, 0.8, 1])
    assert probabilities == pytest.approx([0, 0.1, 0.4, 0.9, 1])


def test_scores_ignore_held_out_labels_and_extra_columns(spark):
    input_dir = data_dir("sf0.001")
    docs, labels = (
        read_input(spark, input_dir, name) for name in ("documents", "labels")
    )
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    rescored = score_quality(
        docs.select("doc_id", "text"), labels.withColumn("quality", flipped)
    )
    assert collect_row_counts(rescored) == collect_row_counts(
        score_quality(docs, labels)
    )


def test_edge_case_rows_are_scored_and_filtered_by_prediction(spark):
    good_rows = [(n, generate_text(n, 30 + n)) for n in range(100, 160)]
    # Synthetic text, deliberately corrupted for this test.
    bad_rows = [(n, generate_text(n, n).replace(" ", "### ")) for n in range(160, 190)]
    label_rows = [
        *((n, 1) for n, _ in good_rows),
        *((n, 0) for n, _ in bad_rows),
        (5, None),
        (6, 1),
        (6, 1),
    ]
    docs = make_documents_df(spark, EDGE_CASE_ROWS + good_rows + bad_rows)
    labels = make_labels_df(spark, [*label_rows, (None, 0)])
    scored = score_quality(docs, labels)
    assert collect_row_counts(
        scored.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_row_counts(docs, "doc_id")
    filtered = filter_by_quality(docs, labels)
    assert filtered.dtypes == docs.dtypes
    assert collect_row_counts(filtered, "doc_id") == collect_row_counts(
        scored.filter("predicted = 1"), "doc_id"
    )
    assert collect_row_counts(
        filtered.filter("doc_id BETWEEN 100 AND 190"), "doc_id", "text"
    ) == Counter(good_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some words")]])
def test_scores_default_to_half_without_labels(spark, rows):
    scored = score_quality(make_documents_df(spark, rows), make_labels_df(spark, []))
    assert collect_row_counts(scored, "score", "predicted") == Counter(
        [(0.5, 1)] * len(rows)
    )


def test_filter_keeps_all_rows_with_only_positive_labels(spark):
    docs = make_documents_df(
        spark, [(n, generate_text(n, 40)) for n in range(20)] + [(20, None)]
    )
    assert (
        filter_by_quality(
            docs, make_labels_df(spark, [(n, 1) for n in range(10)])
        ).count()
        == 21
    )
