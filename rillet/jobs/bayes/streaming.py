"""Streaming naive Bayes training. A valid point has a finite label and non-negative counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from rillet.jobs.bayes.inputs import explode_theta
from rillet.jobs.workspace import Workspace
from rillet.operators.class_stats import fit_grouped_models
from rillet.sources.labeled_csv import parse_lines, replay_lines
from rillet.sources.tables import CSV_FEATURES, TERM_COUNT_FEATURES
from rillet.streaming.batches import run_to_end
from rillet.streaming.bayes import (
    DeduplicatingTrainer,
    GroupedBayesTrainer,
    NaiveBayesTrainer,
)
from rillet.streaming.fanout import ReconciledFanOut
from rillet.streaming.serving import LatestModelScorer
from rillet.streaming.shared import SharedModel

MODEL_COLUMNS = ("label", "pos", "n_rows", "pi", "theta")
RANKED_MODEL_COLUMNS = ("label", "pos", "class_index", "n_rows", "pi", "theta")
TEXT_FILES_PER_CORE_AND_BATCH = 4


def nb_stream_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the classifier on the labeled stream, quarantine invalid points, and publish the model.

    Returns one row per label and feature, with the log prior ``pi`` and the log probability
    ``theta``. The model matches a fit on the full table, regardless of micro-batch boundaries.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = NaiveBayesTrainer(
        spark, workspace.path("classifier"), TERM_COUNT_FEATURES
    )
    with workspace.replay("labeled_points") as points:
        trainer.run(points)
    return _publish_model(workspace, trainer, RANKED_MODEL_COLUMNS)


def nb_shared_model_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a shared, named model on the labeled points and then on the stored vectors.

    Returns the model trained on both streams, one row per label and feature. The model can be read
    between runs, and only one trainer can update it at a time.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    model = SharedModel(spark, workspace.path("models"), "shared", TERM_COUNT_FEATURES)
    for table_name in ("labeled_points", "stored_vectors"):
        with workspace.replay(table_name) as points:
            model.run(points)
    return _publish_model(workspace, model, MODEL_COLUMNS)


def nb_csv_stream_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Train the classifier on a directory of CSV files, quarantining invalid lines.

    The files are first generated from the ``point_lines`` table. Returns the model, one row per
    label and feature. Quarantined lines retain their raw text and source file name.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    path = workspace.path("classifier")
    trainer = NaiveBayesTrainer(spark, path, CSV_FEATURES, screen=col("reason"))
    if files_per_batch is None:
        files_per_batch = (
            TEXT_FILES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
        )
    with workspace.input_folder("point_lines") as folder:
        lines = replay_lines(
            workspace.table("point_lines"), folder, files_per_batch, "point_lines"
        )
        trainer.run(lines.map(lambda df: parse_lines(df, CSV_FEATURES)))
    return _publish_model(workspace, trainer, MODEL_COLUMNS)


def nb_stream_train_once(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on a stream deduplicated by ``point_id``, keeping the first valid record of each point.

    Returns the model, one row per label and feature. An invalid record does not cause a later valid
    one to be dropped as a duplicate.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    path = workspace.path("classifier")
    trainer = DeduplicatingTrainer(
        spark, path, TERM_COUNT_FEATURES, "point_id", quarantine=False
    )
    with workspace.replay("labeled_points", "point_id", "label", "features") as points:
        trainer.run(points)
    return _publish_model(workspace, trainer, MODEL_COLUMNS)


def nb_model_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train the classifier and return a snapshot of the model after each batch.

    Returns one row per batch, label seen so far and feature. A label that first appears in a later
    batch can shift ``class_index``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = NaiveBayesTrainer(
        spark, workspace.path("classifier"), TERM_COUNT_FEATURES, quarantine=False
    )
    with workspace.replay("labeled_points", "label", "features") as points:
        trainer.run(points)
    class_index = row_number().over(Window.partitionBy("batch_id").orderBy("label")) - 1
    snapshots = fit_grouped_models(trainer.state.read_by_batch(), ["batch_id"])
    ranked_df = snapshots.withColumn("class_index", class_index)
    return explode_theta(ranked_df, "batch_id", *RANKED_MODEL_COLUMNS)


def nb_per_feed_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train one classifier per feed from a single stream, and publish the models as a table.

    Returns one row per feed, label seen in that feed, and feature. Points with a null ``feed_id``
    are excluded.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    path = workspace.path("classifiers")
    trainer = GroupedBayesTrainer(
        spark, path, TERM_COUNT_FEATURES, "feed_id", quarantine=False
    )
    with workspace.replay("labeled_points", "feed_id", "label", "features") as points:
        trainer.run(points)
    models = workspace.publish("models", trainer.models())
    return explode_theta(models, "feed_id", *MODEL_COLUMNS)


def nb_score_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the probe stream with the latest model while training on the labeled stream.

    Returns one row per valid probe, scored by the model trained on all batches up to the probe's
    batch. Probes that are invalid or arrive before a model exists are quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = NaiveBayesTrainer(
        spark, workspace.path("classifier"), TERM_COUNT_FEATURES, quarantine=False
    )
    scorer = LatestModelScorer(trainer, workspace.path("scoring"), "probe_id")
    with (
        workspace.replay("labeled_points", "label", "features") as points,
        workspace.replay("probe_points") as probes,
    ):
        scorer.run_in_step(points, probes)
    return scorer.answers.read()


def stream_fanout_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fan out a stream to the classifier, token counts and a distinct count, and reconcile them.

    Returns one row per batch with metrics from all three tables. They are consistent if
    ``token_total`` is 16 times ``model_rows``, and ``model_rows`` increases by ``n_rows``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    fanout = ReconciledFanOut(spark, workspace.path("consumers"), TERM_COUNT_FEATURES)
    with workspace.replay("labeled_points", "label", "features") as points:
        run_to_end(fanout.start(points))
    return fanout.table.read()


def _publish_model(
    workspace: Workspace, trainer: NaiveBayesTrainer, columns: tuple[str, ...]
) -> DataFrame:
    model_df = workspace.publish(
        "model", trainer.classifier().to_frame(workspace.spark)
    )
    return explode_theta(model_df, *columns)
