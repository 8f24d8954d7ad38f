"""Applications of streaming k-means: topic clustering of term vectors and user segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from rillet.functions.vectors import sparse_vector
from rillet.jobs.workspace import Workspace
from rillet.operators.features import filter_valid_sparse_counts
from rillet.operators.sparse_kmeans import l2_normalize
from rillet.plans.small import create_empty_df
from rillet.sources.tables import SPARSE_FEATURES
from rillet.streaming.segments import UserSegmenter
from rillet.streaming.sparse_kmeans import SparseKMeansTrainer

N_TOPICS = 20
EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def kmeans_sparse_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster a stream of high-dimensional sparse vectors into topics, and publish the centers.

    Vectors are L2-normalized, and the first 20 are the initial centers. Returns one row per valid
    nonzero vector, with its final topic and its squared distance to that topic's center.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    vectors = _normalize_vectors(workspace.table("sparse_points"))
    if vectors.isEmpty():
        return create_empty_df(
            spark, "sample_id bigint, prediction int, sq_dist double"
        )
    path = workspace.path("topics")
    trainer = SparseKMeansTrainer(spark, path, SPARSE_FEATURES, quarantine=False)
    trainer.start_from_first(vectors, N_TOPICS, "sample_id")
    with workspace.replay("sparse_points", "sample_id", "indices", "vals") as points:
        trainer.run(points.map(_normalize_vectors))
    model = trainer.model()
    workspace.publish("centers", model.to_frame())
    return model.transform(vectors).drop("features")


def kmeans_live_user_segments(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Segment users by their event type distribution, processing events in daily batches.

    Returns one row per user, with their event count, latest segment and number of segment changes.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    segmenter = UserSegmenter(
        spark, workspace.path("segments"), EVENT_TYPES, quarantine=False
    )
    day = unix_date(col("ts").cast("date")).alias("batch_id")
    batched_df = (
        workspace.table("events")
        .dropna(subset="ts")
        .select(day, "user_id", "event_type")
    )
    with workspace.replay_rows(batched_df, "events") as events:
        segmenter.run(events)
    return segmenter.users.read().select("user_id", "n_events", "segment", "n_moves")


def _normalize_vectors(points: DataFrame) -> DataFrame:
    normalized_df = l2_normalize(filter_valid_sparse_counts(points, SPARSE_FEATURES))
    features = sparse_vector("indices", "vals", SPARSE_FEATURES)
    return normalized_df.select("sample_id", features.alias("features"))
