"""Jobs that evaluate the streaming k-means model on its full set of training readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rillet.jobs.kmeans.inputs import (
    load_initial_centers,
    valid_readings,
    train_on_readings,
)
from rillet.jobs.workspace import Workspace
from rillet.operators.centers import (
    STATUS_OK,
    load_valid_initial_centers,
    with_init_status,
)
from rillet.operators.cluster_metrics import (
    compare_models,
    distance_quantiles,
    find_farthest_points,
    compute_model_costs,
    count_reassignments,
    silhouette,
)
from rillet.operators.kmeans import run_kmeans
from rillet.plans.reuse import run_concurrently
from rillet.sources.tables import MEASUREMENT_FEATURES

OUTLIERS_PER_CLUSTER = 20
DISTANCE_PERCENTILES = (50, 90, 99)
BATCH_MODEL_ITERATIONS = 10


def kmeans_outliers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """List the 20 readings farthest from their center in each cluster.

    Returns one row per cluster and rank, ranked by descending distance to the final center.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    centers = train_on_readings(workspace).centers()
    return find_farthest_points(
        valid_readings(workspace), centers, "reading_id", OUTLIERS_PER_CLUSTER
    )


def kmeans_distance_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate percentiles of the squared distance in each cluster, to set outlier thresholds.

    Returns one row per non-empty cluster and percentile (50th, 90th and 99th).
    """
    workspace = Workspace(spark, data_dir, work_dir)
    centers = train_on_readings(workspace).centers()
    return distance_quantiles(valid_readings(workspace), centers, DISTANCE_PERCENTILES)


def kmeans_silhouette(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the mean silhouette score of each cluster.

    Returns one row per non-empty cluster. A score near 1 indicates good separation; a score near 0
    indicates overlap with a neighboring cluster.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    return silhouette(valid_readings(workspace), train_on_readings(workspace).centers())


def kmeans_reassignment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count how many cluster assignments made on arrival change under the final centers.

    Returns one row per batch, arrival cluster and final cluster, including unchanged assignments.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    trainer = train_on_readings(workspace)
    return count_reassignments(
        valid_readings(workspace), trainer.centers_on_arrival(), trainer.centers()
    )


def kmeans_stream_vs_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compare streaming k-means with ten iterations of batch k-means from the same initial centers.

    Returns one row per cluster, with the distance between its streaming and batch centers and the
    number of readings assigned to it by each model and by both.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    init_centers = load_initial_centers(workspace)
    points = valid_readings(workspace)
    stream_centers, batch_centers = run_concurrently(
        spark,
        lambda: train_on_readings(workspace, init_centers).centers(),
        lambda: run_kmeans(
            points, [init_centers], BATCH_MODEL_ITERATIONS, tolerance=0.0
        )[0].centers,
    )
    comparison = compare_models(points, stream_centers, batch_centers)
    return comparison.withColumnsRenamed({"n_first": "n_stream", "n_second": "n_batch"})


def kmeans_compare_starts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a model per valid initialization on one stream, and compare final costs to choose k.

    Returns one row per valid initialization. Invalid ones are published to ``refused_starts`` with
    their validation status.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    init_df = workspace.table("kmeans_starts")
    invalid_df = with_init_status(init_df, MEASUREMENT_FEATURES).filter(
        col("status") != STATUS_OK
    )
    workspace.publish("refused_starts", invalid_df.select("start_name", "status"))
    init_centers = load_valid_initial_centers(init_df, MEASUREMENT_FEATURES)
    models = (
        train_on_readings(workspace, init_centers).all_centers() if init_centers else {}
    )
    return compute_model_costs(valid_readings(workspace), models).withColumnRenamed(
        "model", "start_name"
    )
