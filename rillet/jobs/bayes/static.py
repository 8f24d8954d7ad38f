"""Batch jobs that compute class statistics and fit naive Bayes models from static tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rillet.errors import UntrainedModelError
from rillet.functions.validity import rejected
from rillet.jobs.bayes.inputs import (
    merged_deltas,
    fit_global_classifier,
    probe_counts,
    explode_feature_sums,
    explode_theta,
    training_points,
)
from rillet.jobs.workspace import Workspace
from rillet.ml.naive_bayes import NaiveBayes
from rillet.operators.class_stats import (
    compute_class_stats,
    delta_error_reason,
    diff_stats,
)
from rillet.operators.naive_bayes import MODEL_SCHEMA, load_classifier, self_train
from rillet.plans.small import create_empty_df
from rillet.sources.tables import TERM_COUNT_FEATURES
from rillet.streaming.bayes import NaiveBayesTrainer

SMOOTHINGS_TO_COMPARE = (0.0, 0.5, 1.0, 10.0)
SELF_TRAINING_ITERATIONS = 5


def nb_class_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate each batch of labeled points into row counts and feature sums per class.

    Returns one row per batch, label and feature. No model is updated. Summing across batches gives
    the statistics of the full table.
    """
    points = training_points(Workspace(spark, data_dir, work_dir))
    stats = compute_class_stats(points, TERM_COUNT_FEATURES, by=["batch_id"])
    return explode_feature_sums(
        stats, "batch_id", "label", "pos", "n_rows", "feature_sum"
    )


def nb_merge_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the class statistics deltas from other trainers and merge them into one state.

    Returns one row per label and feature with the number of deltas merged. Invalid deltas are
    quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    merged_df = merged_deltas(workspace)
    invalid_df = _invalid_deltas(workspace)
    state = workspace.publish("state", merged_df, quarantine=invalid_df)
    return explode_feature_sums(
        state, "label", "pos", "n_deltas", "n_rows", "feature_sum"
    )


def nb_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the stored state with the labeled points as a single chunk and report the changes.

    The state is initialized from the merged deltas. Returns one row per label and feature, marked
    as inserted, updated or unchanged. Reruns in the same work directory are idempotent.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = NaiveBayesTrainer(
        spark, workspace.path("classifier"), TERM_COUNT_FEATURES
    )
    workspace.publish("quarantine", _invalid_deltas(workspace))
    trainer.merge(merged_deltas(workspace), chunk_id="class_deltas")
    version = trainer.update(
        workspace.table("labeled_points"), chunk_id="labeled_points"
    )
    previous_state = trainer.state.read(trainer.state.version_before(version))
    changes = diff_stats(previous_state, trainer.state.read())
    return explode_feature_sums(
        changes, "label", "pos", "n_rows", "feature_sum", "change_type"
    )


def nb_resmooth_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build models with several smoothing values from the same saved statistics.

    Returns one row per smoothing value, label and feature. Without smoothing, ``theta`` can be
    negative infinity.
    """
    classifier = load_classifier(
        merged_deltas(Workspace(spark, data_dir, work_dir)), TERM_COUNT_FEATURES
    )
    models = (
        classifier.with_smoothing(value)
        .to_frame(spark)
        .withColumn("smoothing", lit(value))
        for value in SMOOTHINGS_TO_COMPARE
    )
    columns = ("smoothing", "label", "pos", "class_index", "pi", "theta")
    return explode_theta(reduce(DataFrame.unionByName, models), *columns)


def nb_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a new model on the stored dense and sparse vectors using the estimator API.

    Returns one row per label and feature, or an empty DataFrame if there are no valid vectors.
    """
    vectors = Workspace(spark, data_dir, work_dir).table("stored_vectors")
    estimator = NaiveBayes(numFeatures=TERM_COUNT_FEATURES, handleInvalid="skip")
    try:
        model = estimator.fit(vectors).to_frame(spark)
    except UntrainedModelError:
        model = create_empty_df(spark, MODEL_SCHEMA)
    return explode_theta(model, "label", "pos", "class_index", "pi", "theta")


def nb_log_priors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each class's row count and smoothed log prior to assess class imbalance.

    Returns one row per label in the valid labeled points.
    """
    model = fit_global_classifier(Workspace(spark, data_dir, work_dir)).to_frame(spark)
    return model.select("label", "class_index", "n_rows", "pi")


def nb_log_likelihoods(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each class's feature distribution as smoothed log probabilities.

    Returns one row per label and feature, based on the valid labeled points.
    """
    model = fit_global_classifier(Workspace(spark, data_dir, work_dir)).to_frame(spark)
    return explode_theta(model, "label", "pos", "class_index", "theta")


def nb_self_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Self-train the classifier on the unlabeled probes, using class probabilities as soft labels.

    Returns the model after five iterations, one row per label and feature. ``class_weight`` is the
    class's labeled row count plus the sum of its probabilities over the probes.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    base_classifier = fit_global_classifier(workspace)
    refined_classifier = self_train(
        base_classifier, probe_counts(workspace), SELF_TRAINING_ITERATIONS
    )
    model = workspace.publish("model", refined_classifier.to_frame(spark))
    weighted_df = model.withColumn("class_weight", col("n_rows").cast("double"))
    return explode_theta(weighted_df, "label", "pos", "class_weight", "pi", "theta")


def _invalid_deltas(workspace: Workspace) -> DataFrame:
    return rejected(
        workspace.table("class_deltas"), delta_error_reason(TERM_COUNT_FEATURES)
    )
