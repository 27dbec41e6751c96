"""A quality classifier: kernel ridge regression on document statistics, with isotonic calibration."""

from __future__ import annotations

import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, greatest, lit, stddev_pop

from dialhouse.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    sum_over_batches,
)
from dialhouse.llm.documents import (
    aggregate_binary_labels,
    doc_id,
    join_on_unique_key,
    sanitized_text,
)
from dialhouse.sources.scratch import materialize, scratch_scope

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "capitalised_words",
    "short_words",
    "digits",
    "sentence_punctuation",
    "symbols",
    "repeated_lines",
    "finished_lines",
)

_DIGITS = string.digits.encode()
_SENTENCE_PUNCTUATION = b".,;:!?'\"()-"
_SYMBOLS = string.punctuation.encode().translate(None, _SENTENCE_PUNCTUATION)
_LINE_ENDINGS = tuple(".!?\"'…。")
_NUM_FOLDS = 3
_CALIBRATION_BINS = 1000
_FEATURE_BATCH_ROWS = 2048
# Z-scores are clipped to this magnitude, so that outliers resemble the extremes of the training data.
_MAX_Z_SCORE = 4.0
_STATISTICS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "statistics": pa.list_(pa.float64())}
)
_SCORE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ridge_score": pa.float64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose dot product approximates a Gaussian kernel on standardised statistics."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.means) / self.scales, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            self.frequencies.shape[1]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights with the base rate as intercept, and an isotonic curve from ridge score to probability."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` of each row's full text, in the order of `STATISTIC_NAMES`.

    Null, empty and blank texts get all zeros. Duplicate rows and null ids each produce a row, empty input
    produces empty output, and other columns are ignored. Persist the result to reuse it for both training
    and scoring.
    """

    def compute_statistics(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            yield {
                "doc_id": batch["doc_id"],
                "statistics": list(
                    map(_compute_text_statistics, batch["text"].to_pylist())
                ),
            }

    return map_batches(
        docs.select(doc_id(), sanitized_text()), compute_statistics, _STATISTICS_SCHEMA
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 192,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to `labels.quality` (1 is good) using all labelled documents in `doc_stats`.

    `bandwidth` is the kernel bandwidth in standard deviations. Each partition accumulates the normal
    equations per fold, and only these sums are collected and solved on the driver. Calibration uses
    out-of-fold scores, with duplicate texts assigned to the same fold. Labels other than 0 and 1 are
    ignored, and multiple labels for one id are averaged. With no labels, the model always predicts 0.5.
    """
    with scratch_scope():
        labelled = join_on_unique_key(
            doc_stats, aggregate_binary_labels(labels, "quality"), "doc_id"
        )
        examples = labelled.selectExpr(
            "statistics", "label", f"pmod(hash(statistics), {_NUM_FOLDS}) AS fold"
        )
        examples = materialize(examples.hint("rebalance"), "quality-examples")
        means, scales, base_rate = _compute_moments(examples)
        directions = np.random.default_rng(seed).normal(
            size=(len(STATISTIC_NAMES), num_frequencies)
        )
        feature_map = FourierFeatures(means, scales, directions / bandwidth)
        fold_equations = _build_normal_equations(examples, feature_map, base_rate)
        total_equations = fold_equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [_solve_ridge(total_equations - fold, penalty) for fold in fold_equations]
        )
        knots, probabilities = _calibrate(
            examples, feature_map, base_rate, out_of_fold_weights
        )
    return QualityModel(
        feature_map,
        base_rate,
        _solve_ridge(total_equations, penalty),
        knots,
        probabilities,
    )


def score_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id`, `ridge_score` and the calibrated `score` in [0, 1] for each row of `doc_stats`."""

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch, features in _featurize_batches(batches, model.features):
            ridge_scores = model.base_rate + features @ model.weights
            calibrated_scores = np.interp(
                ridge_scores, model.knots, model.probabilities
            ).clip(0, 1)
            yield {
                "doc_id": batch["doc_id"],
                "ridge_score": ridge_scores,
                "score": calibrated_scores,
            }

    return map_batches(
        doc_stats.select("doc_id", "statistics"), score_batches, _SCORE_SCHEMA
    )


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on (count, score sum, label sum) rows in ascending score order.

    Returns the mean score and the mean label of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts


def _compute_text_statistics(text: str) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_chars = int(word_lengths.sum())
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    encoded = text.encode()
    return [
        log1p(len(words)),
        log1p(num_chars / len(words)),
        log1p(len(words) / len(lines)),
        log1p(len(word_counts)) / log1p(len(words)),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        sum(map(str.isupper, words)) / len(words),
        np.count_nonzero(word_lengths <= 3) / len(words),
        *(
            (len(encoded) - len(encoded.translate(None, char_class))) / num_chars
            for char_class in (_DIGITS, _SENTENCE_PUNCTUATION, _SYMBOLS)
        ),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_LINE_ENDINGS) for line in lines) / len(lines),
    ]


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    stat_columns = [col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    means, scales, base_rate = examples.agg(
        array(*(coalesce(avg(column), lit(0.0)) for column in stat_columns)),
        array(*(greatest(stddev_pop(column), lit(0.01)) for column in stat_columns)),
        coalesce(avg("label"), lit(0.5)),
    ).first()
    return np.array(means), np.array(scales), base_rate


def _featurize_batches(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _FEATURE_BATCH_ROWS):
            rows = batch.slice(start, _FEATURE_BATCH_ROWS)
            yield rows, feature_map(
                rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            )


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> np.ndarray:
    """Return each fold's feature Gram matrix, augmented with the right-hand side as the last column."""

    def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        for batch, features in _featurize_batches(batches, feature_map):
            augmented = np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
            folds = (
                augmented[batch["fold"].to_numpy() == fold]
                for fold in range(_NUM_FOLDS)
            )
            yield np.array([rows[:, :-1].T @ rows for rows in folds])

    num_features = 2 * feature_map.frequencies.shape[1]
    return sum_over_batches(
        examples, compute_partial_sums, (_NUM_FOLDS, num_features, num_features + 1)
    )


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _calibrate(
    examples: DataFrame,
    feature_map: FourierFeatures,
    base_rate: float,
    weights_by_fold: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def compute_histograms(batches: Batches) -> Iterator[np.ndarray]:
        for batch, features in _featurize_batches(batches, feature_map):
            scores = base_rate + (
                features * weights_by_fold[batch["fold"].to_numpy()]
            ).sum(axis=1)
            bin_indices = np.rint(scores.clip(0, 1) * (_CALIBRATION_BINS - 1)).astype(
                int
            )
            bin_weights = (None, scores, batch["label"].to_numpy())
            yield np.transpose(
                [
                    np.bincount(bin_indices, weights, _CALIBRATION_BINS)
                    for weights in bin_weights
                ]
            )

    bins = sum_over_batches(examples, compute_histograms, (_CALIBRATION_BINS, 3))
    bins = bins[bins[:, 0] > 0]
    return (
        fit_isotonic_curve(bins)
        if len(bins)
        else (np.array([base_rate]), np.array([base_rate]))
    )
