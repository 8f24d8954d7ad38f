"""Embedding clustering jobs. With no valid embeddings, no model is fit and the result is empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from rillet.jobs.kmeans.inputs import CENTER_COLUMNS, explode_coords
from rillet.jobs.workspace import Workspace
from rillet.ml.kmeans import KMeans, KMeansModel
from rillet.operators.centers import CENTERS_SCHEMA, Centers, centers_to_table
from rillet.operators.features import assemble_features, filter_valid_vectors
from rillet.operators.kmeans import fit_kmeans, with_nearest_center
from rillet.operators.tokens import TokenCounts, count_tokens
from rillet.plans.reuse import checkpointed
from rillet.plans.small import create_empty_df
from rillet.sources.tables import EMBEDDING_SIZE

FIT_CLUSTERS = 4
TOKEN_CLUSTERS = 16
LEARNED_CLUSTERS = 10


def kmeans_fit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit four clusters with the ``KMeans`` estimator in a single mini-batch step.

    The first vectors are the initial centers. Returns one row per cluster and coordinate, with the
    cluster's weight.
    """
    model = _fit_from_first_vectors(Workspace(spark, data_dir, work_dir), FIT_CLUSTERS)
    centers_df = (
        model.to_frame(spark) if model else create_empty_df(spark, CENTERS_SCHEMA)
    )
    return explode_coords(centers_df, *CENTER_COLUMNS)


def kmeans_label_tokens(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count vectors per label and cluster, using cluster IDs as tokens to bound the table size.

    Returns one row per label for each of the 16 clusters. Unlabeled vectors are used to fit the
    centers but are not counted.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    model = _fit_from_first_vectors(workspace, TOKEN_CLUSTERS)
    if not model:
        return create_empty_df(
            spark, "label int, cluster_id int, token_count long, label_total long"
        )
    predictions = model.transform(
        workspace.table("embeddings").filter(isnotnull("label"))
    )
    counts = TokenCounts(
        checkpointed(count_tokens(assemble_features(predictions, ["prediction"])))
    )
    all_clusters = assemble_features(spark.range(model.getK(), numPartitions=1), ["id"])
    return counts.lookup(all_clusters, ["id"]).selectExpr(
        "int(label) AS label",
        "int(id) AS cluster_id",
        "token_counts[0] AS token_count",
        "label_total",
    )


def embedding_clusters_learned(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Fit ten clusters without predefined centers, publish the model, and assign each vector.

    Returns one row per valid vector. Initialization is deterministic for a given ``seed``.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    vectors = _valid_embeddings(workspace)
    centers = fit_kmeans(vectors, LEARNED_CLUSTERS, "vec_id", seed)
    if not centers:
        return create_empty_df(spark, "vec_id bigint, prediction int")
    workspace.publish("model", centers_to_table(centers))
    return with_nearest_center(vectors, centers).selectExpr(
        "vec_id", "cluster_id AS prediction"
    )


def _valid_embeddings(workspace: Workspace) -> DataFrame:
    return filter_valid_vectors(
        workspace.table("embeddings"), EMBEDDING_SIZE, features="embedding"
    )


def _fit_from_first_vectors(workspace: Workspace, k: int) -> KMeansModel | None:
    init_centers = Centers.first_points(_valid_embeddings(workspace), k, "vec_id")
    if not init_centers:
        return None
    estimator = KMeans(k=init_centers.k, featuresCol="embedding", handleInvalid="skip")
    estimator.setInitialCenters(init_centers.coords, init_centers.weights)
    return estimator.fit(workspace.table("embeddings"))
