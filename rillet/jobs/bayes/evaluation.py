"""Classifier evaluation jobs: holdout metrics and per-batch metrics during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.jobs.bayes.inputs import (
    N_FOLDS,
    assign_fold,
    is_held_out,
    probe_counts,
    training_points,
)
from rillet.jobs.workspace import Workspace
from rillet.operators.classifier_comparison import (
    ClassifierHistory,
    cross_validate_smoothing,
    compute_prediction_churn,
    compute_snapshot_agreement,
)
from rillet.operators.classifier_metrics import (
    class_auc,
    confusion_matrix,
    threshold_sweep,
)
from rillet.operators.naive_bayes import Classifier, fit_classifier
from rillet.sources.tables import TERM_COUNT_FEATURES
from rillet.streaming.bayes import NaiveBayesTrainer
from rillet.streaming.monitors import DriftMonitoringTrainer, PrequentialMonitor

SMOOTHING_CANDIDATES = (0.01, 0.1, 1.0, 10.0, 100.0)
CUTOFFS_PCT = range(5, 100, 5)


def nb_holdout_confusion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, with recall and precision, on a 20% holdout set.

    Returns one row per observed (true label, predicted label) pair, with its count as a fraction
    of both the true label's total and the predicted label's total.
    """
    return confusion_matrix(*_fit_with_holdout(Workspace(spark, data_dir, work_dir)))


def nb_threshold_sweep(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sweep probability cutoffs on the holdout set to tune each class's decision threshold.

    Returns true positive, false positive and false negative counts per label and cutoff from 5% to
    95%. A point is predicted positive if the label's probability is at or above the cutoff.
    """
    return threshold_sweep(
        *_fit_with_holdout(Workspace(spark, data_dir, work_dir)), CUTOFFS_PCT
    )


def nb_class_auc(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of each class on the holdout set.

    Returns one row per label, accurate to 0.002. The AUC is null if the class has no positive
    or no negative examples.
    """
    return class_auc(*_fit_with_holdout(Workspace(spark, data_dir, work_dir)))


def nb_smoothing_cross_validation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Select the smoothing value by five-fold cross-validation.

    Returns one row per candidate value and fold. ``is_best`` marks the value with the most correct
    predictions.
    """
    points = training_points(Workspace(spark, data_dir, work_dir))
    fold = assign_fold("point_id")
    return cross_validate_smoothing(
        points, fold, N_FOLDS, SMOOTHING_CANDIDATES, TERM_COUNT_FEATURES
    )


def nb_prediction_churn(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute prediction churn on all probes between the models of consecutive batches.

    For each model after the first, returns one row per (old label, new label) pair, including
    unchanged predictions.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    history = ClassifierHistory(training_points(workspace), TERM_COUNT_FEATURES)
    return compute_prediction_churn(probe_counts(workspace), history)


def nb_prequential_accuracy(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track streaming accuracy and log loss by evaluating on each batch before training on it.

    Returns one row per batch with valid points, except the first. Points with a label the model
    has not seen yet count as misclassified.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = NaiveBayesTrainer(
        spark, workspace.path("classifier"), TERM_COUNT_FEATURES, quarantine=False
    )
    monitor = PrequentialMonitor(trainer, workspace.path("metrics"))
    with workspace.replay("labeled_points", "label", "features") as points:
        trainer.run(points, observers=[monitor])
    return monitor.table.read()


def nb_batch_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure per-class feature drift between each batch and all earlier batches.

    Returns one row per batch and label with the Kullback-Leibler divergence (null for a new label).
    """
    workspace = Workspace(spark, data_dir, work_dir)
    path = workspace.path("classifier")
    trainer = DriftMonitoringTrainer(spark, path, TERM_COUNT_FEATURES, quarantine=False)
    with workspace.replay("labeled_points", "label", "features") as points:
        trainer.run(points)
    report = trainer.drift.read_by_batch()
    return report.select("batch_id", "label", "n_rows", "n_before", "divergence")


def nb_stream_batch_agreement(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare each streaming snapshot with a batch fit on the table's rows up to that batch.

    Returns one row per batch with valid points. Both models score the last batch. Their predictions
    should be identical, and their parameters should differ only by floating-point error.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = NaiveBayesTrainer(
        spark, workspace.path("classifier"), TERM_COUNT_FEATURES, quarantine=False
    )
    with workspace.replay("labeled_points", "label", "features") as stream:
        trainer.run(stream)
    points = training_points(workspace)
    history = ClassifierHistory(points, TERM_COUNT_FEATURES)
    return compute_snapshot_agreement(
        points, history, lambda batch_id: trainer.model(batch_id).classifier
    )


def _fit_with_holdout(workspace: Workspace) -> tuple[DataFrame, Classifier]:
    """Return the holdout set and a classifier fitted on the remaining points."""
    points = training_points(workspace)
    is_holdout = is_held_out("point_id")
    return points.filter(is_holdout), fit_classifier(
        points.filter(~is_holdout), TERM_COUNT_FEATURES
    )
