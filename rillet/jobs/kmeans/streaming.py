"""Mini-batch k-means on the readings stream. Missing or invalid initial centers are rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.validity import rejected, vector_error
from rillet.jobs.kmeans.inputs import (
    CENTER_COLUMNS,
    explode_coords,
    load_initial_centers,
    random_initial_centers,
    train_on_readings,
)
from rillet.jobs.workspace import Workspace
from rillet.ml.kmeans import KMeansModel
from rillet.operators.centers import centers_to_table
from rillet.sources.tables import (
    MEASUREMENT_FEATURES,
    SCHEMAS,
    read_table_all_columns,
    table_glob,
)
from rillet.streaming.kmeans import (
    INIT_VERSION,
    AssignmentLog,
    GroupedKMeansTrainer,
    KMeansTrainer,
    train_on_timer,
)

RANDOM_START_SIZES = (1, 8)
UPDATE_INTERVAL = "250 milliseconds"


def kmeans_stream_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train k-means on the stream, quarantine invalid points, and publish the model.

    Uses the ``main`` initial centers. Returns one row per cluster and coordinate, with the
    cluster's weight.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = KMeansTrainer(
        spark, workspace.path("kmeans"), load_initial_centers(workspace)
    )
    with workspace.replay("unlabeled_points") as points:
        trainer.run(points)
    model_df = workspace.publish("model", centers_to_table(trainer.centers()))
    return explode_coords(model_df, *CENTER_COLUMNS)


def kmeans_random_stream_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train models with 1 and 8 clusters on one stream, from seeded random centers.

    Returns one row per model, cluster and coordinate, with the initial and final values.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = train_on_readings(
        workspace, {str(k): random_initial_centers(k) for k in RANDOM_START_SIZES}
    )
    final_df = workspace.publish("models", centers_to_table(trainer.all_centers()))
    initial_df = trainer.state.read(INIT_VERSION).selectExpr(
        "model", "cluster_id", "center AS start"
    )
    coords_df = explode_coords(final_df.join(initial_df, ["model", "cluster_id"]), "*")
    return coords_df.selectExpr(
        "int(model) AS k",
        "cluster_id",
        "pos",
        "start[pos - 1] AS start_coord",
        "coord",
        "weight",
    )


def kmeans_timed_stream_train(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str = UPDATE_INTERVAL,
) -> DataFrame:
    """Train k-means on new readings files at a fixed interval until all have been processed.

    Returns one row per cluster and coordinate. The table's files are monitored in place, and a
    rerun in the same work directory processes only new files. To train continuously, call
    ``train_on_timer``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    input_glob = table_glob(data_dir, "unlabeled_points")
    initial_centers = load_initial_centers(workspace)
    options = {"path": workspace.path("kmeans"), "schema": SCHEMAS["unlabeled_points"]}
    with train_on_timer(
        spark, input_glob, interval, initial_centers, **options
    ) as training:
        training.catch_up()
    model_df = workspace.publish("model", centers_to_table(training.trainer.centers()))
    return explode_coords(model_df, *CENTER_COLUMNS)


def kmeans_model_snapshots(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Snapshot the centers and weights after every batch to track cluster drift.

    Returns one row per batch, cluster and coordinate, with the number of points assigned to the
    cluster in that batch.
    """
    snapshots_df = train_on_readings(
        Workspace(spark, data_dir, work_dir)
    ).state.read_by_batch()
    return explode_coords(snapshots_df, "batch_id", *CENTER_COLUMNS, "n_points")


def kmeans_predict(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train on the stream, save and reload the model, and write each reading's predicted cluster.

    Returns one row per valid reading. Invalid readings are quarantined.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    model_path = workspace.new_path("saved_models")
    train_on_readings(workspace).model().setHandleInvalid("skip").save(model_path)

    points_df = read_table_all_columns(spark, data_dir, "unlabeled_points")
    invalid_df = rejected(
        points_df, vector_error(points_df, "features", MEASUREMENT_FEATURES)
    )
    assigned_df = KMeansModel.load(model_path).transform(points_df)
    predictions_df = workspace.publish(
        "predictions", assigned_df, quarantine=invalid_df
    )
    return predictions_df.select("reading_id", "prediction")


def kmeans_score_latest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each batch of readings with the current centers, then train on that batch.

    Returns one row per valid reading, with its cluster and squared distance. Later batches never
    change earlier assignments.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    initial_centers = load_initial_centers(workspace)
    trainer = KMeansTrainer(
        spark, workspace.path("kmeans"), initial_centers, quarantine=False
    )
    passthrough_schema = "reading_id bigint, batch_id bigint"
    assignment_log = AssignmentLog(
        trainer, workspace.path("assignments"), passthrough_schema
    )
    with workspace.replay("unlabeled_points", "reading_id", "features") as points:
        trainer.run(points, observers=[assignment_log])
    return assignment_log.table.read().withColumnRenamed("cluster_id", "prediction")


def kmeans_per_feed_train(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a separate k-means model for every feed, and publish them as one table.

    All models use the ``main`` initial centers. Returns one row per feed, cluster and coordinate.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    initial_centers = load_initial_centers(workspace)
    path = workspace.path("kmeans")
    trainer = GroupedKMeansTrainer(
        spark, path, initial_centers, "feed_id", quarantine=False
    )
    with workspace.replay("unlabeled_points", "feed_id", "features") as points:
        trainer.run(points)
    models_df = workspace.publish("models", trainer.models())
    return explode_coords(models_df, "feed_id", *CENTER_COLUMNS)
