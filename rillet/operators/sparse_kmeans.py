"""k-means for high-dimensional sparse vectors, without densifying the vectors or the centers.

Without decay, each center is the mean of its initial value and all points ever assigned to it, so
the model is stored as sparse statistics (see ``sparse_bayes``) with cluster IDs as labels. The
squared distance ``|x|^2 - 2 * dot(x, c) + |c|^2`` then needs only a dot product with the non-zero
cells (see ``linear``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    sqrt,
    when,
)

from rillet.errors import UntrainedModelError
from rillet.functions.validity import require_columns_absent
from rillet.functions.vectors import as_indices_and_values
from rillet.operators.linear import ScoringSpec, load_cells
from rillet.operators.posterior import SUMMATION_TOLERANCE
from rillet.operators.sparse_bayes import ROW_MARKER, label_rows
from rillet.plans.bounds import MAX_CLASSES, collect_bounded
from rillet.plans.reuse import with_pushdown_barrier


def l2_normalize(df: DataFrame) -> DataFrame:
    """Scale each row's valid, non-negative ``vals`` to unit L2 norm and drop all-zero rows."""
    df = with_pushdown_barrier(df, "_peak", array_max("vals")).filter("_peak > 0")
    # Divide by the largest element first to avoid overflow when squaring.
    sum_of_squares = expr(
        "aggregate(vals, 0D, (total, x) -> total + pow(x / _peak, 2D))"
    )
    df = with_pushdown_barrier(df, "_length", sqrt(sum_of_squares))
    normalized_vals = expr("transform(vals, x -> x / _peak / _length)")
    return df.withColumn("vals", normalized_vals).drop("_peak", "_length")


class SparseCenters:
    """An immutable k-means model backed by stored statistics with consecutive labels from 0."""

    def __init__(self, stats: DataFrame) -> None:
        summary_df = stats.groupBy("label").agg(
            label_rows(), F.sum(F.pow("feature_sum", 2))
        )
        clusters = sorted(collect_bounded(summary_df, MAX_CLASSES, "clusters"))
        if not clusters:
            raise UntrainedModelError("there are no centers")
        cluster_ids, self.weights, sums_of_squares = map(np.array, zip(*clusters))
        self._stats = stats
        self._squared_norms = sums_of_squares / np.square(self.weights, dtype=float)
        self._cells = load_cells(
            stats.withColumnRenamed("feature_sum", "value"), cluster_ids.tolist()
        )

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``prediction``, which is never null, and ``sq_dist`` to rows with valid vectors.

        Centers within 1e-9 of the minimum squared distance are tied, and the lowest cluster ID is
        chosen. Squared distances below 1e-9 are rounded to 0.
        """
        require_columns_absent(df, "prediction", "sq_dist")
        weights = self.weights
        squared_norms = self._squared_norms
        tolerance = SUMMATION_TOLERANCE

        def find_nearest_center(dot_products: np.ndarray) -> dict[str, np.ndarray]:
            partial_dists = squared_norms - 2 * dot_products / weights
            cluster_ids = (
                partial_dists <= partial_dists.min(axis=1, keepdims=True) + tolerance
            ).argmax(axis=1)
            nearest_partial_dists = partial_dists[
                np.arange(len(cluster_ids)), cluster_ids
            ]
            return {
                "cluster": cluster_ids.astype(np.int32),
                "excess": nearest_partial_dists,
            }

        vectors = as_indices_and_values(df, features_col)
        scoring_spec = ScoringSpec(
            np.asarray, find_nearest_center, "cluster int, excess double"
        )
        scored_df = self._cells.with_result(df, "_nearest", vectors, scoring_spec)
        vector_sq_norm = aggregate(
            vectors["vals"], lit(0.0), lambda acc, x: acc + x * x
        )
        scored_df = with_pushdown_barrier(
            scored_df, "_distance", vector_sq_norm + col("_nearest.excess")
        )
        output_cols = {
            "prediction": coalesce("_nearest.cluster", lit(0)),
            "sq_dist": when(col("_distance") < tolerance, 0.0).otherwise(
                col("_distance")
            ),
        }
        return scored_df.withColumns(output_cols).drop("_nearest", "_distance")

    def to_frame(self) -> DataFrame:
        """Return the ``weight`` and center (``indices`` and ``vals``) for each ``cluster_id``."""
        cell = expr(
            f"if(feature_index = {ROW_MARKER}, NULL, struct(feature_index, feature_sum))"
        )
        cells = sort_array(collect_list(cell)).alias("cells")
        clusters_df = self._stats.groupBy("label").agg(label_rows(), cells)
        return clusters_df.selectExpr(
            "label AS cluster_id",
            "double(n_rows) AS weight",
            "cells.feature_index AS indices",
            "transform(cells, cell -> cell.feature_sum / n_rows) AS vals",
        )
