"""Shared input loading and output formatting helpers for the k-means jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rillet.functions.vectors import by_position
from rillet.jobs.workspace import Workspace
from rillet.operators.centers import Centers, load_start
from rillet.operators.features import filter_valid_vectors
from rillet.sources.tables import MEASUREMENT_FEATURES
from rillet.streaming.kmeans import KMeansTrainer

CENTER_COLUMNS = ("cluster_id", "pos", "coord", "weight")

RANDOM_START_WEIGHT = 0.01
RANDOM_START_SEED = 63


def valid_readings(workspace: Workspace) -> DataFrame:
    """Return the unlabeled points that have 5 finite measurements."""
    return filter_valid_vectors(
        workspace.table("unlabeled_points"), MEASUREMENT_FEATURES
    )


def load_initial_centers(workspace: Workspace, name: str = "main") -> Centers:
    return load_start(workspace.table("kmeans_starts"), name, MEASUREMENT_FEATURES)


def random_initial_centers(k: int) -> Centers:
    return Centers.random(
        k, MEASUREMENT_FEATURES, RANDOM_START_WEIGHT, RANDOM_START_SEED
    )


def train_on_readings(
    workspace: Workspace, init_centers: Centers | Mapping[str, Centers] | None = None
) -> KMeansTrainer:
    """Train streaming k-means on all readings, using the ``main`` initial centers by default."""
    init_centers = init_centers or load_initial_centers(workspace)
    trainer = KMeansTrainer(
        workspace.spark, workspace.path("kmeans"), init_centers, quarantine=False
    )
    with workspace.replay("unlabeled_points", "features") as points:
        trainer.run(points)
    return trainer


def explode_coords(centers_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each center into one row per coordinate (``coord``) and select ``columns``."""
    return by_position(centers_df, "center", "coord").select(*columns)
