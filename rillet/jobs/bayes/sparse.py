"""Naive Bayes jobs for high-dimensional sparse points. The model is a table, not a matrix."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, pmod, struct

from rillet.functions.validity import accepted, label_error
from rillet.functions.vectors import sparse_vector
from rillet.jobs.workspace import Workspace
from rillet.ml.naive_bayes import NaiveBayes
from rillet.ml.tuning import evaluate_smoothings
from rillet.operators.features import filter_valid_sparse_counts
from rillet.operators.sparse_bayes import SparseClassifier, compute_sparse_stats
from rillet.plans.reuse import cached, checkpointed
from rillet.plans.small import create_arrow_table
from rillet.sources.tables import SPARSE_FEATURES
from rillet.streaming.sparse_bayes import SparseBayesTrainer

FEATURES_PER_CLASS = 20
DETECTOR_FOLDS = 3
DETECTOR_SMOOTHINGS = (0.01, 0.1, 1.0, 10.0)


def nb_sparse_stream_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on the stream of sparse points, quarantine invalid rows, and publish the model.

    Returns one row per observed (label, feature) pair, plus one row per label with index -1 that
    covers all its unseen features.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = SparseBayesTrainer(spark, workspace.path("classifier"), SPARSE_FEATURES)
    with workspace.replay("sparse_points") as points:
        trainer.run(points)
    return workspace.publish("model", trainer.classifier().to_frame())


def nb_sparse_predict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a model on the labeled sparse points and classify the unlabeled ones.

    Returns one row per valid unlabeled point with the predicted label and its probability.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    points = filter_valid_sparse_counts(
        workspace.table("sparse_points"), SPARSE_FEATURES
    )
    unlabeled_df = points.filter(isnull("label"))
    vectors = unlabeled_df.select(
        "sample_id", struct("indices", "vals").alias("features")
    )
    return workspace.publish("predictions", _fit(points).score(vectors))


def nb_sparse_top_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the 20 most discriminative features of each class in the sparse model.

    Returns one row per label and rank. ``lift`` is the ratio of the feature's probability in that
    class to its probability in all other classes combined.
    """
    points = Workspace(spark, data_dir, work_dir).table("sparse_points")
    return _fit(filter_valid_sparse_counts(points, SPARSE_FEATURES)).top_features(
        FEATURES_PER_CLASS
    )


def nb_tuned_detector(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tune a binary classifier for the most frequent class by ROC AUC, refit, and score new points.

    Returns one row per valid unlabeled point with the selected smoothing, its cross-validated AUC,
    and the positive class probability. The ``ratings`` table holds the AUC of every candidate.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    features = sparse_vector("indices", "vals", SPARSE_FEATURES).alias("features")
    valid_df = filter_valid_sparse_counts(
        workspace.table("sparse_points"), SPARSE_FEATURES
    )
    points = valid_df.select("sample_id", "label", features)
    labeled_df = accepted(points, label_error())
    top_label_rows = (
        labeled_df.groupBy("label").count().orderBy(desc("count"), "label").take(1)
    )
    is_positive = col("label").isin([row.label for row in top_label_rows])

    estimator = NaiveBayes(numFeatures=SPARSE_FEATURES, classes=[0, 1])
    with cached(labeled_df.withColumn("label", is_positive.cast("double"))) as train_df:
        fold = pmod("sample_id", lit(DETECTOR_FOLDS))
        cv_aucs = evaluate_smoothings(estimator, train_df, fold, DETECTOR_SMOOTHINGS)
        best_smoothing = max(cv_aucs, key=cv_aucs.get)
        model = estimator.setSmoothing(best_smoothing).fit(train_df)
    workspace.publish(
        "ratings",
        create_arrow_table(cv_aucs.items(), "smoothing double, cv_auc double"),
    )
    return model.transform(points.filter(isnull("label"))).select(
        "sample_id",
        lit(best_smoothing).alias("smoothing"),
        lit(cv_aucs[best_smoothing]).alias("cv_auc"),
        vector_to_array(col("probability"))[1].alias("probability"),
    )


def _fit(points: DataFrame) -> SparseClassifier:
    stats = checkpointed(compute_sparse_stats(accepted(points, label_error())))
    return SparseClassifier.from_stats(stats, SPARSE_FEATURES)
