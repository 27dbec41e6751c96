import numpy as np
import pyarrow as pa
import pytest

from dialhouse.llm.quality import (
    STATISTIC_NAMES,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    compute_document_statistics,
    score_quality,
)
from tests.llm.support import generate_text, with_conflicting_columns


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)) / 2
    )(points)
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / (2 * 2**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_weights_pooled_bins_by_count():
    scores, rates = fit_isotonic_curve(
        np.array([[2, 0.2, 0], [1, 0.4, 1], [3, 1.8, 0], [2, 1.8, 2]])
    )
    assert (list(scores), list(rates)) == (
        pytest.approx([0.1, 0.55, 0.9]),
        [0, 0.25, 1],
    )


def test_distributed_fit_matches_direct_solve_and_is_calibrated_on_circular_boundary(
    spark, make_table
):
    rng = np.random.default_rng(2)
    points = np.pad(rng.normal(size=(6000, 2)), ((0, 0), (0, len(STATISTIC_NAMES) - 2)))
    probabilities = np.where(np.square(points).sum(axis=1) < 1.4, 0.9, 0.2)
    labels = (rng.random(6000) < probabilities).astype(int)
    stats_df = spark.createDataFrame(
        pa.table({"doc_id": range(6000), "statistics": points.tolist()})
    )
    model = fit_quality_model(
        stats_df.repartition(5), make_table("labels", enumerate(labels[:5000].tolist()))
    )
    features = model.features(points[:5000])
    gram = features.T @ features + 0.1 * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(
        gram, features.T @ (labels[:5000] - labels[:5000].mean())
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scores = (
        score_quality(stats_df, model).orderBy("doc_id").toArrow()["score"].to_numpy()
    )
    assert np.abs(scores - probabilities)[5000:].mean() < 0.05


def test_document_statistics_match_hand_computed_values(make_table):
    (row,) = compute_document_statistics(
        make_table("documents", [(1, "BUY now now.\n\n#1 #1\n#1 #1")])
    ).collect()
    expected_ratios = dict(
        zip(
            STATISTIC_NAMES[4:],
            [4 / 7, 3 / 7, 1 / 7, 6 / 7, 4 / 18, 1 / 18, 4 / 18, 1 / 3, 1 / 3],
        )
    )
    assert dict(zip(STATISTIC_NAMES[4:], row.statistics[4:])) == pytest.approx(
        expected_ratios
    )


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(1, None), (None, 1), (2, 7)], 0.5),
        ([(3, 1), (4, 1)], 1.0),
        ([(3, 0), (3, 1)], 0.5),
    ],
)
def test_scores_edge_case_rows_with_degenerate_labels(make_table, labels, expected):
    rows = [
        (1, None),
        (2, ""),
        (None, " \n"),
        (3, "same"),
        (3, "same"),
        (4, generate_text(2000, 1) * 200),
    ]
    stats_df = compute_document_statistics(
        with_conflicting_columns(make_table("documents", rows))
    )
    model = fit_quality_model(
        stats_df, with_conflicting_columns(make_table("labels", labels))
    )
    assert [row.score for row in score_quality(stats_df, model).collect()] == [
        expected
    ] * 6
