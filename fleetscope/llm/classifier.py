"""A quality classifier: kernel ridge regression on random Fourier features, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over text
statistics with an inner product. Fitting therefore needs only fixed-size sums, which each
partition computes locally, so the model trains on every labelled row without sampling.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, crc32, lit, stddev_pop

from fleetscope.llm.text_statistics import STATISTICS, text_statistics
from fleetscope.session import checkpoint

QUALITY_THRESHOLD = 0.3
FOLDS = 5

_CALIBRATION_BINS = 1000
# Without a floor, scaling a near-constant statistic would amplify its noise in the distance.
_MIN_STDDEV = 0.1


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set. Null ids are always held out."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return coalesce(fold == 0, lit(True))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. ``score`` estimates the
    probability of label 1 from the text alone, including null and empty texts, and ``predicted``
    is 1 if it is at least ``threshold``. Null labels are ignored, and multiple labels for one id
    are averaged. Without training examples, every score is 0.5.
    """
    features_df = checkpoint(_extract_features(docs))
    model = fit_model(_build_training_examples(features_df, labels))
    score = model.score(col("statistics")).alias("score")
    scored = features_df.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows, with all their columns, for which ``score_quality`` predicts 1.

    The filter recomputes the statistics to avoid shuffling the texts.
    """
    model = fit_model(
        _build_training_examples(_extract_features(docs.filter(~is_held_out())), labels)
    )
    return docs.filter(model.score(text_statistics()) >= threshold)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel over the statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map, given the kernel's standard deviation along each statistic."""
        normal = np.random.default_rng(seed).standard_normal(
            (len(length_scales), n_features // 2)
        )
        return cls(normal / length_scales[:, None])

    def __call__(self, statistics: pa.ListArray) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        phases = points @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge regression centred on ``base_rate``, with an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: Column) -> Column:
        """Return the estimated probability of label 1."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            ridge_scores = self.features(batch) @ self.weights + self.base_rate
            return pa.array(np.interp(ridge_scores, *self.curve).round(6))

        return arrow_udf(predict_proba, "double")(statistics)


def fit_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to all ``(statistics, label)`` rows; ``bandwidth`` is in standard deviations."""
    examples = checkpoint(examples)
    stddev_exprs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
    base_rate, *stddevs = (
        x or 0.0 for x in examples.agg(avg("label"), *stddev_exprs).first()
    )
    length_scales = bandwidth * np.maximum(stddevs, _MIN_STDDEV)
    feature_map = FourierFeatures.draw(length_scales, n_features, seed)

    gram, moments = _normal_equations(examples, feature_map, base_rate)
    # Avoid ``inv``: this process has forked, so OpenBLAS's parallel LU can deadlock.
    inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    bins = _calibration_bins(examples, feature_map, inverse, weights, base_rate)
    return QualityModel(feature_map, weights, base_rate, fit_isotonic_curve(bins))


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ``(score, count, positives)`` by pooling adjacent violators.

    Return each pool's mean score and positive rate, as points to interpolate between. Pseudocounts
    of 0.5 negatives at score 0 and 0.5 positives at score 1 regularize the ends where data are
    sparse. Without bins the curve is a constant 0.5.
    """
    if not (bins := list(bins)):
        return np.zeros(1), np.full(1, 0.5)
    by_score = defaultdict(lambda: np.zeros(3))
    for score, count, positives in [(0.0, 0.5, 0.0), (1.0, 0.5, 0.5), *bins]:
        by_score[score] += (count, positives, score * count)
    pools = []
    for score in sorted(by_score):
        pool = by_score[score]
        while pools and pools[-1][1] / pools[-1][0] > pool[1] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    count, positives, score_sums = np.array(pools).T
    return score_sums / count, positives / count


def _extract_features(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(doc_id, text_statistics().alias("statistics"))


def _build_training_examples(features_df: DataFrame, labels: DataFrame) -> DataFrame:
    train_labels = labels.filter(col("quality").isin(0, 1) & ~is_held_out())
    mean_labels = train_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    return features_df.join(mean_labels, "doc_id").select("statistics", "label")


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z'Z and Z'y by computing partial sums per partition and merging them by equation."""
    size = 2 * feature_map.frequencies.shape[1]
    ddl = "equation long, terms array<double>"

    def to_batches(terms: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(nonzero_rows := np.flatnonzero(terms.any(axis=1))):
            yield pa.record_batch(
                {"equation": nonzero_rows, "terms": list(terms[nonzero_rows])}
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = np.zeros((size, size + 1))
        for batch in batches:
            features = feature_map(batch["statistics"])
            terms += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
        yield from to_batches(terms)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        terms = np.zeros((size, size + 1))
        for batch in batches:
            partial_terms = batch["terms"].flatten().to_numpy().reshape(-1, size + 1)
            np.add.at(terms, batch["equation"].to_numpy(), partial_terms)
        yield from to_batches(terms)

    partial_sums = examples.mapInArrow(compute_partial_sums, ddl).repartition(
        "equation"
    )
    system = np.zeros((size, size + 1))
    for equation, terms in partial_sums.mapInArrow(merge_partial_sums, ddl).collect():
        system[equation] += terms
    return system[:, :-1], system[:, -1]


def _calibration_bins(
    examples: DataFrame,
    feature_map: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    base_rate: float,
) -> list[tuple[float, int, float]]:
    """Count rows and positives, binned by leave-one-out score.

    Ridge regression gives that score in closed form, so no separate calibration set is needed.
    """

    def bin_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        fitted = features @ weights + base_rate
        scores = np.clip((fitted - leverage * labels.to_numpy()) / (1 - leverage), 0, 1)
        return pa.array(np.round(scores * _CALIBRATION_BINS) / _CALIBRATION_BINS)

    binned = examples.withColumn(
        "bin", arrow_udf(bin_loo_scores, "double")("statistics", "label")
    )
    return list(
        map(tuple, binned.groupBy("bin").agg(F.count("*"), F.sum("label")).collect())
    )
