"""Tests for classifier metric edge cases not covered by the jobs' input tables."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rillet.operators import classifier_comparison
from rillet.operators.classifier_comparison import (
    ClassifierHistory,
    cross_validate_smoothing,
    compute_prediction_churn,
    compute_snapshot_agreement,
)
from rillet.operators.classifier_metrics import binned_auc, class_auc, threshold_sweep
from rillet.operators.naive_bayes import fit_classifier
from tests.brute_force import auc
from tests.helpers import assert_same_rows, to_sorted_rows


@pytest.fixture
def points(spark):
    counts = np.random.default_rng(2).poisson(2, (30, 2)).astype(float).tolist()
    rows = [(n // 6, float(n % 3), features) for n, features in enumerate(counts)]
    return spark.createDataFrame(
        rows, "batch_id bigint, label double, features array<double>"
    )


@pytest.mark.parametrize("spacing", [1e-3, 1e-9, 2**-53])
def test_auc_distinguishes_closely_spaced_probabilities(spark, spacing):
    rng = np.random.default_rng(4)
    positives = [*(0.5 + spacing * rng.integers(5, 60, 80)).tolist(), 0.0, 1.0]
    negatives = [*(0.5 + spacing * rng.integers(0, 40, 120)).tolist(), 0.0, 1.0, 5e-324]
    rows = [(1.0, p, True) for p in positives] + [(1.0, p, False) for p in negatives]
    outcomes_df = spark.createDataFrame(rows, ["label", "probability", "is_positive"])
    (result,) = binned_auc(outcomes_df, tolerance=0.001).collect()
    assert (result.n_pos, result.n_neg) == (82, 123)
    assert result.auc == pytest.approx(auc(positives, negatives), abs=0.001)


def test_reports_every_class_for_empty_test_set(points):
    classifier = fit_classifier(points, 2)
    empty_df = points.filter("label < 0")
    assert to_sorted_rows(class_auc(empty_df, classifier)) == [
        (c, 0, 0, None) for c in range(3)
    ]
    sweep_df = threshold_sweep(empty_df, classifier, [50])
    assert to_sorted_rows(sweep_df) == [(c, 50, 0, 0, 0) for c in range(3)]


def test_probability_equal_to_threshold_is_predicted_positive(spark):
    tied_df = spark.createDataFrame([(0.0, [1.0]), (1.0, [1.0])], ["label", "features"])
    sweep_df = threshold_sweep(tied_df, fit_classifier(tied_df, 1), [55, 50]).filter(
        "label = 0"
    )
    assert to_sorted_rows(sweep_df) == [(0, 50, 1, 1, 0), (0, 55, 0, 0, 1)]


def test_cross_validation_with_one_populated_fold_has_no_correct_predictions(points):
    report_df = cross_validate_smoothing(points, lit(1), 3, [2, 1], num_features=2)
    assert to_sorted_rows(report_df) == [(1, 1, 30, 0, True), (2, 1, 30, 0, False)]


def test_multi_pass_prediction_churn_matches_single_pass(points):
    history = ClassifierHistory(points, 2)
    single_pass_df = compute_prediction_churn(points, history)
    with mock.patch.object(classifier_comparison, "PAIRS_PER_PASS", 3):
        assert_same_rows(compute_prediction_churn(points, history), single_pass_df)


def test_snapshot_agreement_detects_stale_snapshot(points):
    stale_model = fit_classifier(points.filter("batch_id = 0"), 2)
    with mock.patch.object(classifier_comparison, "PAIRS_PER_PASS", 3):
        report = sorted(
            compute_snapshot_agreement(
                points, ClassifierHistory(points, 2), lambda _: stale_model
            ).collect()
        )
    assert [row.max_gap > 1e-9 for row in report] == [False, True, True, True, True]
    assert report[0].n_disagree == 0 < sum(row.n_disagree for row in report)
