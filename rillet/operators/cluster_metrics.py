"""Evaluation metrics for k-means models, computed over valid points."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    percentile_approx,
    row_number,
)

from rillet.functions import kernels
from rillet.functions.vectors import typed_literal
from rillet.operators.centers import Centers
from rillet.operators.kmeans import (
    collect_cluster_totals,
    with_assignment,
    with_nearest_center,
    with_nearest_center_by_key,
)
from rillet.plans.small import create_small_df

# Maximum relative rank error of the approximate percentiles within a cluster.
RANK_ERROR = 0.001


def find_farthest_points(
    points: DataFrame, centers: Centers, key: str, top_n: int
) -> DataFrame:
    """Return each cluster's ``top_n`` points farthest from its center; the lowest key wins ties."""
    farthest_first = Window.partitionBy("cluster_id").orderBy(desc("sq_dist"), key)
    # Filtering on row_number lets each task keep only its top rows before the shuffle.
    return (
        with_nearest_center(points, centers)
        .select(
            "cluster_id",
            row_number().over(farthest_first).alias("place"),
            key,
            "sq_dist",
        )
        .filter(col("place") <= top_n)
    )


def distance_quantiles(
    points: DataFrame, centers: Centers, percents: Sequence[int]
) -> DataFrame:
    """Approximate per-cluster percentiles of squared center distance using mergeable sketches."""
    fractions = [percent / 100 for percent in percents]
    quantiles = (
        with_nearest_center(points, centers)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_points"),
            percentile_approx("sq_dist", fractions, int(1 / RANK_ERROR)).alias(
                "sq_dist"
            ),
        )
    )
    zipped = arrays_zip(
        typed_literal(list(percents), "array<int>").alias("pct"), "sq_dist"
    )
    exploded = quantiles.select("cluster_id", "n_points", inline(zipped))
    return exploded.select("cluster_id", "pct", "n_points", "sq_dist")


def silhouette(points: DataFrame, centers: Centers) -> DataFrame:
    """Compute the exact mean silhouette per non-empty cluster, using squared Euclidean distance.

    A point's mean squared distance to a cluster's points equals its squared distance to their mean
    plus their variance, so two passes are enough and no pairwise comparison is needed.
    """
    (totals,) = collect_cluster_totals(points, [centers])
    means = centers.weightless().moved(totals)
    sizes = totals.n_points
    coords = centers.coords
    mean_coords = means.coords
    dim = centers.dim
    mean_sq_dists = totals.costs / np.maximum(sizes, 1)
    variances = np.maximum(mean_sq_dists - np.square(means.gaps(centers)), 0.0)

    def score_batch(batch: pa.Array) -> pa.Array:
        matrix = kernels.to_matrix(batch, dim)
        cluster_ids = kernels.nearest_center(matrix, coords)
        scores = kernels.silhouette_scores(
            matrix, cluster_ids, sizes, mean_coords, variances
        )
        return kernels.to_struct_array(
            {"cluster_id": cluster_ids, "score": scores}, batch
        )

    result = arrow_udf(score_batch, "cluster_id int, score double")("features")
    scored = points.select(result.alias("result"))
    return scored.groupBy("result.cluster_id").agg(
        count("*").alias("n_points"), avg("result.score").alias("silhouette")
    )


def count_reassignments(
    points: DataFrame, snapshots: DataFrame, final: Centers
) -> DataFrame:
    """Count points by ``batch_id``, cluster assigned on arrival and nearest final cluster.

    ``snapshots`` holds, per ``batch_id``, the flattened ``centers`` from before that batch.
    """
    assigned = with_nearest_center(points.select("batch_id", "features"), final)
    shape = final.coords.shape
    n_batches = snapshots.count()
    pairs = with_nearest_center_by_key(
        assigned, "arrival_cluster", snapshots, shape, n_batches
    )
    grouped = pairs.groupBy(
        "batch_id", "arrival_cluster", col("cluster_id").alias("final_cluster")
    )
    return grouped.agg(count("*").alias("n_points"))


def compare_models(points: DataFrame, first: Centers, second: Centers) -> DataFrame:
    """Return each cluster's ``center_gap`` and its point counts under each model and under both."""
    with_first = with_assignment(
        points.select("features"), "first", col("features"), first
    )
    both = with_assignment(with_first, "second", col("features"), second)
    pairs = both.groupBy(
        expr("first.cluster_id AS a"), expr("second.cluster_id AS b")
    ).count()
    counts = pairs.selectExpr(
        "stack(2, a, 0D, count, 0L, if(a = b, count, 0L), b, 0D, 0L, count, 0L)"
    )
    all_clusters = create_small_df(
        points.sparkSession,
        [
            (cluster_id, gap, 0, 0, 0)
            for cluster_id, gap in enumerate(first.gaps(second))
        ],
        "cluster_id int, center_gap double, n_first bigint, n_second bigint, n_both bigint",
    )
    sum_exprs = [F.sum(name).alias(name) for name in all_clusters.columns[1:]]
    return all_clusters.union(counts).groupBy("cluster_id").agg(*sum_exprs)


def compute_model_costs(points: DataFrame, models: Mapping[str, Centers]) -> DataFrame:
    """Compute each model's ``k``, non-empty cluster count and sum of squared errors in one pass."""
    model_totals = collect_cluster_totals(points, list(models.values()))
    rows = [
        (
            name,
            len(totals.n_points),
            np.count_nonzero(totals.n_points),
            totals.costs.sum(),
        )
        for name, totals in zip(models, model_totals)
    ]
    return create_small_df(
        points.sparkSession, rows, "model string, k int, n_used int, cost double"
    )
