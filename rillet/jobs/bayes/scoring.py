"""Jobs that score probe vectors with a classifier fitted on the labeled points.

Scoring with an untrained model raises an error.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from rillet.functions.validity import rejected, vector_error
from rillet.jobs.bayes.inputs import (
    merged_deltas,
    fit_global_classifier,
    probe_counts,
    training_points,
)
from rillet.jobs.workspace import Workspace
from rillet.ml.naive_bayes import NaiveBayes, NaiveBayesModel
from rillet.operators.class_stats import compute_class_stats
from rillet.operators.grouped_bayes import classify_by_group
from rillet.operators.naive_bayes import load_classifier
from rillet.operators.thresholds import ISSUES_SCHEMA, RuleSets, classify_by_rule_sets
from rillet.plans.reuse import checkpointed
from rillet.plans.small import create_arrow_table
from rillet.sources.tables import (
    TERM_COUNT_FEATURES,
    read_table_all_columns,
    stream_table,
)
from rillet.streaming.batches import run_to_end
from rillet.streaming.sinks import TableSink


def nb_raw_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the joint log-likelihood of every class for each probe.

    Returns one row per valid probe and label. Scores are comparable within a probe, but are not
    normalized.
    """
    return _scores_by_class(
        Workspace(spark, data_dir, work_dir), raw_score="raw_scores"
    )


def nb_probabilities(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the joint log-likelihood and probability of every class for each probe.

    Returns one row per valid probe and label. Each probe's probabilities sum to 1, even for very
    large counts.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return _scores_by_class(
        workspace, raw_score="raw_scores", probability="probabilities"
    )


def nb_predict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload a model, then write the probes with their scores and predictions.

    Returns one row per valid probe with the predicted label, its class index as ``prediction``, and
    its probability.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    estimator = NaiveBayes(numFeatures=TERM_COUNT_FEATURES, handleInvalid="skip")
    model_path = workspace.new_path("saved_models")
    estimator.fit(workspace.table("labeled_points")).save(model_path)

    probes = read_table_all_columns(spark, data_dir, "probe_points")
    invalid_df = rejected(
        probes, vector_error(probes, "features", TERM_COUNT_FEATURES, non_negative=True)
    )
    scored_df = NaiveBayesModel.load(model_path).transform(probes)
    return workspace.publish("predictions", scored_df, quarantine=invalid_df).select(
        "probe_id",
        "prediction",
        col("predictedLabel").alias("predicted_label"),
        _of_winner("probability").alias("probability"),
    )


def nb_imported_model_score(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the stream of stored vectors with a model built from log parameters only.

    Parameters derived from other trainers' deltas simulate an externally fitted model. Returns one
    row per valid vector with the predicted label and its class index, raw score and probability.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    model_df = load_classifier(merged_deltas(workspace), TERM_COUNT_FEATURES).to_frame(
        spark
    )
    parameters = workspace.publish(
        "parameters", model_df.select("label", "pi", "theta")
    )
    model = NaiveBayesModel.from_parameters(parameters).setHandleInvalid("skip")

    scored_stream = stream_table(spark, data_dir, "stored_vectors").map(model.transform)
    sink = TableSink(spark, workspace.path("scores"), scored_stream.rows.schema)
    run_to_end(sink.start(scored_stream))
    return sink.table.read().select(
        "vector_id",
        "prediction",
        col("predictedLabel").alias("predicted_label"),
        _of_winner("rawPrediction").alias("raw_score"),
        _of_winner("probability").alias("probability"),
    )


def nb_predict_thresholds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify the probes under each set of decision thresholds and report invalid thresholds.

    Returns one row per valid probe and rule set. A lower threshold favors a class, trading
    precision for recall.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    classifier = fit_global_classifier(workspace)
    rules = RuleSets.for_labels(workspace.table("class_thresholds"), classifier.labels)
    workspace.publish(
        "threshold_issues", create_arrow_table(rules.issues, ISSUES_SCHEMA)
    )
    return classify_by_rule_sets(probe_counts(workspace), classifier, rules).selectExpr(
        "probe_id", "rule_set", "double(class_index) AS prediction", "predicted_label"
    )


def nb_predict_unsmoothed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify without smoothing, so a feature unseen in a class gives that class zero probability.

    Returns one row per valid probe with the number of classes that remain possible. If there are
    none, the lowest label is predicted with a null probability.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    classifier = fit_global_classifier(workspace).with_smoothing(0)
    output_cols = ["n_possible", "predicted_label", "probability"]
    return classifier.score(probe_counts(workspace), output_cols).select(
        "probe_id", *output_cols
    )


def nb_per_feed_predict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify each probe with its feed's model, falling back to the global model for new feeds.

    Returns one row per valid probe. ``own_model`` is true if the feed's model was used.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stats = checkpointed(
        compute_class_stats(
            training_points(workspace), TERM_COUNT_FEATURES, by=["feed_id"]
        )
    )
    scored_df = classify_by_group(
        probe_counts(workspace), stats, "feed_id", TERM_COUNT_FEATURES
    )
    return scored_df.select("probe_id", "own_model", "predicted_label", "probability")


def _scores_by_class(workspace: Workspace, **array_cols: str) -> DataFrame:
    classifier = fit_global_classifier(workspace)
    scored_df = classifier.score_by_class(probe_counts(workspace), **array_cols)
    label = classifier.label_of(col("class_index")).alias("label")
    return scored_df.select("probe_id", label, "class_index", *array_cols)


def _of_winner(vector_col: str) -> Column:
    return get(vector_to_array(col(vector_col)), col("prediction").cast("int"))
