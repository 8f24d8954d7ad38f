"""Batch k-means jobs on the readings table: initialization, cluster assignment and training."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rillet.functions.vectors import by_position
from rillet.jobs.kmeans.inputs import (
    CENTER_COLUMNS,
    explode_coords,
    load_initial_centers,
    random_initial_centers,
    valid_readings,
)
from rillet.jobs.workspace import Workspace
from rillet.operators.centers import (
    Centers,
    centers_to_table,
    load_valid_initial_centers,
    explode_initial_centers,
)
from rillet.operators.kmeans import (
    cluster_stats,
    collect_cluster_totals,
    run_kmeans,
    with_nearest_center,
)
from rillet.sources.tables import MEASUREMENT_FEATURES
from rillet.streaming.kmeans import KMeansTrainer

RANDOM_CLUSTERS = 8
MAX_ITERATIONS = 20
CONVERGENCE_TOLERANCE = 0.0001


def kmeans_init_explicit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate user-supplied sets of initial centers and save each valid set as an initial model.

    Returns one row per cluster for a valid set, and one row with the first validation error for
    an invalid set.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    centers_df = workspace.table("kmeans_starts")
    for name, centers in load_valid_initial_centers(
        centers_df, MEASUREMENT_FEATURES
    ).items():
        KMeansTrainer(
            spark, workspace.path(f"models/from-{quote(name, safe='')}"), centers
        )
    return explode_initial_centers(centers_df, MEASUREMENT_FEATURES)


def kmeans_init_random(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Generate and save seeded random initial centers, and count the readings assigned to each.

    Returns one row per cluster and coordinate. The center of an empty cluster would never move.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    centers = KMeansTrainer(
        spark, workspace.path("kmeans"), random_initial_centers(RANDOM_CLUSTERS)
    ).centers()
    (totals,) = collect_cluster_totals(valid_readings(workspace), [centers])
    centers_table = centers_to_table(
        Centers(centers.coords, centers.weights, totals.n_points)
    )
    return explode_coords(
        spark.createDataFrame(centers_table), *CENTER_COLUMNS, "n_points"
    )


def kmeans_nearest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each reading to its nearest center in the large ``fine`` set of initial centers.

    Returns one row per valid reading, with the squared distance. Ties go to the lowest cluster ID.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    nearest_df = with_nearest_center(
        valid_readings(workspace), load_initial_centers(workspace, "fine")
    )
    return nearest_df.select("reading_id", "cluster_id", "sq_dist")


def kmeans_cluster_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count and sum the readings assigned to each initial center, without updating the centers.

    Returns one row per non-empty cluster and coordinate.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    stats_df = cluster_stats(valid_readings(workspace), load_initial_centers(workspace))
    sums_df = by_position(stats_df, "sums", "feature_sum")
    return sums_df.select("cluster_id", "pos", "n_points", "feature_sum")


def kmeans_update(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update a stored model with all readings as a single mini-batch, writing one new version.

    Returns one row per cluster and coordinate. Reruns in the same work directory are idempotent.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    initial_centers = load_initial_centers(workspace, "fine")
    trainer = KMeansTrainer(
        spark, workspace.path("kmeans"), initial_centers, quarantine=False
    )
    trainer.update(workspace.table("unlabeled_points"), chunk_id="unlabeled_points")
    return explode_coords(trainer.state.read(), *CENTER_COLUMNS, "n_points")


def kmeans_converge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run full-batch k-means on the readings until convergence, for at most 20 iterations.

    Returns one row per cluster and coordinate, with the iteration count and a convergence flag.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    initial_centers = load_initial_centers(workspace)
    (result,) = run_kmeans(
        valid_readings(workspace),
        [initial_centers],
        MAX_ITERATIONS,
        CONVERGENCE_TOLERANCE,
    )
    model_df = workspace.publish("model", centers_to_table(result.centers))
    return explode_coords(
        model_df, "cluster_id", "pos", "coord", "n_points"
    ).withColumns(
        {"n_rounds": lit(result.iterations), "converged": lit(result.converged)}
    )
