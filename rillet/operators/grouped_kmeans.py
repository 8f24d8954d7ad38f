"""One k-means model per group (e.g. per sender), for any number of groups of any size.

Without decay, a center is the weighted mean of its initial position and all points ever assigned
to it, so the only state is running totals per group and cluster: ``n_points`` and ``sums``. Points
are joined to their group's centers and aggregated map-side, so no task has to hold a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    flatten,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from rillet.functions.vectors import typed_literal
from rillet.operators.centers import Centers
from rillet.operators.kmeans import with_nearest_center_by_key
from rillet.plans.aggregates import sum_vectors


def merge_group_totals(totals: DataFrame, group: str, dim: int) -> DataFrame:
    """Aggregate point counts and feature sums per group and cluster."""
    extra_aggs = {"n_points": F.sum("n_points")}
    return sum_vectors(totals, [group, "cluster_id"], "sums", dim, also=extra_aggs)


def compute_group_centers(totals: DataFrame, group: str, initial: Centers) -> DataFrame:
    """Return each group's model as rows of ``cluster_id, center, weight``."""
    clusters = _collect_clusters_by_group(totals, group, initial).select(
        group, posexplode("clusters")
    )
    return clusters.selectExpr(group, "pos AS cluster_id", "col.center", "col.weight")


def assign_by_group(
    points: DataFrame,
    groups: DataFrame,
    n_groups: int,
    totals: DataFrame,
    initial: Centers,
) -> DataFrame:
    """Assign each valid point to its group's nearest center, returning one totals row per point.

    ``groups`` is a single column of the points' ``n_groups`` distinct group keys, and ``totals`` is
    their stored state. Groups without state use the initial centers.
    """
    (group,) = groups.columns
    default_centers = typed_literal(initial.coords.ravel().tolist(), "array<double>")
    centers = coalesce(flatten("clusters.center"), default_centers).alias("centers")
    group_clusters = _collect_clusters_by_group(totals, group, initial)
    models = groups.join(group_clusters, group, "left").select(group, centers)
    points = points.select(group, "features")
    assigned = with_nearest_center_by_key(
        points, "cluster_id", models, initial.coords.shape, n_groups
    )
    return assigned.selectExpr(
        group, "cluster_id", "1L AS n_points", "features AS sums"
    )


def _collect_clusters_by_group(
    totals: DataFrame, group: str, initial: Centers
) -> DataFrame:
    """Build each group's ``clusters`` array of ``k`` centers and weights, ordered by cluster ID."""
    initial_clusters = typed_literal(
        [
            {"center": c, "weight": w}
            for c, w in zip(initial.coords.tolist(), initial.weights.tolist())
        ],
        "array<struct<center: array<double>, weight: double>>",
    )
    totals_map = expr(
        "map_from_entries(collect_list(struct(cluster_id, struct(n_points, sums))))"
    )

    def update_cluster(prior, cluster_id):
        stats = col("received")[cluster_id]
        weight = prior.weight + stats.n_points
        center = zip_with(
            prior.center, stats.sums, lambda c, s: (prior.weight * c + s) / weight
        )
        updated = struct(center.alias("center"), weight.alias("weight"))
        return when(stats.isNull(), prior).otherwise(updated)

    per_group = totals.groupBy(group).agg(totals_map.alias("received"))
    return per_group.select(
        group, transform(initial_clusters, update_cluster).alias("clusters")
    )
