"""Nearest-center assignment and k-means steps over valid points with dense ``features``.

Centers are sent to the executors, so only per-cluster totals are shuffled, never the points. Small
models are compiled into the query. Larger ones would exceed JVM compilation limits and use a matrix
kernel instead. Both paths find the exact nearest center and break ties by lowest index.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, xxhash64

from rillet.functions import kernels
from rillet.functions.vectors import quoted
from rillet.operators.centers import Centers, ClusterTotals
from rillet.plans.aggregates import sum_vectors
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import cached, run_concurrently

MAX_COMPILED_CELLS = 64
NEAREST_INDEX_EXPR = "int(array_position(_distances, array_min(_distances))) - 1"


def with_nearest_center(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the nearest center's ``cluster_id`` and the squared distance to it, ``sq_dist``."""
    assigned = with_assignment(points, "_nearest", col("features"), centers)
    return assigned.select("*", "_nearest.*").drop("_nearest")


def with_assignment(
    rows: DataFrame, name: str, vectors: Column, centers: Centers
) -> DataFrame:
    """Add a struct of ``cluster_id, sq_dist`` for ``vectors``; it is null for a null vector."""
    coords = centers.coords
    if coords.size <= MAX_COMPILED_CELLS:
        return _with_compiled_assignment(rows, name, vectors, coords)

    def assign(batch: pa.Array) -> pa.Array:
        points = kernels.to_matrix(batch, coords.shape[1])
        cluster_ids = kernels.nearest_center(points, coords)
        sq_dist = kernels.squared_distances(points, coords[cluster_ids])
        return kernels.to_struct_array(
            {"cluster_id": cluster_ids, "sq_dist": sq_dist}, batch
        )

    return rows.withColumn(
        name, arrow_udf(assign, "cluster_id int, sq_dist double")(vectors)
    )


def with_nearest_center_by_key(
    points: DataFrame,
    name: str,
    models: DataFrame,
    shape: tuple[int, int],
    max_models: int,
) -> DataFrame:
    """Add each point's nearest cluster in the model for its key. Unmatched points are dropped.

    ``models`` holds the join key and ``centers``, a flattened matrix of the given ``shape``.
    This runs in the JVM regardless of model size, to avoid serializing a model to Python per point.
    """
    (k, dim), (join_key,) = shape, models.drop("centers").columns
    if k * dim <= MAX_COMPILED_CELLS:
        center_exprs = [
            f"coalesce(centers[{c * dim + j}], 0D) AS _c{c}_{j}"
            for c, j in np.ndindex(shape)
        ]
        elements = _element_exprs("features", dim)
        distances = _unrolled_distances_expr(k, dim)
    else:
        center = f"slice(_centers, c * {dim} + 1, {dim})"
        squared_diffs = f"zip_with(features, {center}, (x, y) -> pow(x - y, 2D))"
        distance = f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
        center_exprs = ["centers AS _centers"]
        elements = []
        distances = f"transform(sequence(0, {k - 1}), c -> {distance})"
    models = models.selectExpr(quoted(join_key), "true AS _has_model", *center_exprs)
    joined = lookup_join(
        points, models, [join_key], row_bytes=8 * k * dim, max_rows=max_models
    )
    input_cols = [quoted(column) for column in points.columns]
    return (
        joined.filter("_has_model")
        .selectExpr("*", *elements)
        .selectExpr(*input_cols, f"{distances} AS _distances")
        .selectExpr(*input_cols, f"{NEAREST_INDEX_EXPR} AS {quoted(name)}")
    )


def cluster_stats(points: DataFrame, centers: Centers) -> DataFrame:
    """Compute ``n_points``, the sum of squared distances and feature sums per non-empty cluster."""
    extra_aggs = {"n_points": count("*"), "cost": F.sum("sq_dist")}
    assigned = with_nearest_center(points.select("features"), centers)
    return sum_vectors(
        assigned, ["cluster_id"], "features", centers.dim, also=extra_aggs
    )


def collect_cluster_totals(
    points: DataFrame, models: Sequence[Centers]
) -> list[ClusterTotals]:
    """Compute cluster totals for all models in one pass, collecting only totals to the driver."""
    if not models:
        return []
    totals = np.zeros((sum(model.k for model in models), models[0].dim + 2))
    if len(models) == 1 and models[0].coords.size <= MAX_COMPILED_CELLS:
        for row in cluster_stats(points, models[0]).collect():
            totals[row.cluster_id] = [row.n_points, row.cost, *row.sums]
    else:
        cells = (
            _compute_partial_totals(points, models)
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    model_totals = np.split(totals, np.cumsum([model.k for model in models])[:-1])
    return [
        ClusterTotals(t[:, 0].astype(np.int64), t[:, 1], t[:, 2:]) for t in model_totals
    ]


def run_mini_batch_step(points: DataFrame, centers: Centers) -> Centers:
    """Run one mini-batch step: assign all points, then update the centers."""
    return centers.moved(collect_cluster_totals(points, [centers])[0])


@dataclass(frozen=True)
class KMeansResult:
    """Result of a k-means run. ``cost`` is the sum of squared distances in the last assignment."""

    centers: Centers
    iterations: int = 0
    converged: bool = False
    cost: float = float("inf")


def run_kmeans(
    points: DataFrame,
    initial_models: Sequence[Centers],
    max_iterations: int,
    tolerance: float,
) -> list[KMeansResult]:
    """Run full k-means from each initial model until no center moves farther than ``tolerance``.

    Weights are ignored: every iteration moves each center to the mean of its points. All runs that
    have not yet converged share one pass over the points.
    """
    runs = [KMeansResult(centers) for centers in initial_models]
    with cached(points.select("features")) as vectors:
        for iteration in range(1, max_iterations + 1):
            active = [index for index, run in enumerate(runs) if not run.converged]
            if not active:
                break
            models = [runs[index].centers.weightless() for index in active]
            for index, before, totals in zip(
                active, models, collect_cluster_totals(vectors, models)
            ):
                after = before.moved(totals)
                shifts = after.gaps(before)
                # Moving a center to the mean lowers the cost by n_points times the squared shift.
                cost = float(totals.costs.sum() - totals.n_points @ np.square(shifts))
                runs[index] = KMeansResult(
                    after, iteration, bool(shifts.max() <= tolerance), cost
                )
    return runs


def fit_kmeans(
    points: DataFrame,
    k: int,
    key: str,
    seed: int,
    n_starts: int = 4,
    max_iterations: int = 20,
) -> Centers | None:
    """Return the lowest-cost centers from several k-means runs, or ``None`` for empty input.

    One run is initialized from the points with the lowest ``key``, so no seed does worse than that
    baseline. The others are initialized from points sampled by a hash of the seed and the key,
    which is independent of how the input is partitioned.
    """
    hash_orders = [
        [xxhash64(lit(seed), lit(run), key), key] for run in range(1, n_starts)
    ]
    samplers = [
        partial(Centers.first_points, points, k, *order)
        for order in [*hash_orders, [key]]
    ]
    initial_models = run_concurrently(points.sparkSession, *samplers)
    if initial_models[0] is None:
        return None
    return min(
        run_kmeans(points, initial_models, max_iterations, 0.0),
        key=lambda run: run.cost,
    ).centers


def _with_compiled_assignment(
    rows: DataFrame, name: str, vectors: Column, coords: np.ndarray
) -> DataFrame:
    """Assign clusters using unrolled distance expressions over non-nullable operands.

    Coordinates are passed as columns rather than embedded as literals, so the generated code is
    identical across iterations and is compiled only once.
    """
    k, dim = coords.shape
    cells = (
        f"{float(value)!r}D AS _c{c}_{j}" for (c, j), value in np.ndenumerate(coords)
    )
    nearest_expr = f"""CASE WHEN _vector IS NOT NULL THEN
        struct({NEAREST_INDEX_EXPR} AS cluster_id, array_min(_distances) AS sq_dist) END"""
    input_cols = [quoted(column) for column in rows.columns]
    return (
        rows.select("*", vectors.alias("_vector"))
        .selectExpr(
            "*",
            *_element_exprs("_vector", dim),
            f"inline(array(struct({', '.join(cells)})))",
        )
        .selectExpr(
            *input_cols, "_vector", f"{_unrolled_distances_expr(k, dim)} AS _distances"
        )
        .selectExpr(*input_cols, f"{nearest_expr} AS {quoted(name)}")
    )


def _element_exprs(vector_col: str, dim: int) -> list[str]:
    return [f"coalesce(get({vector_col}, {j}), 0D) AS _x{j}" for j in range(dim)]


def _unrolled_distances_expr(k: int, dim: int) -> str:
    distances = (
        " + ".join(f"pow(_x{j} - _c{c}_{j}, 2D)" for j in range(dim)) for c in range(k)
    )
    return f"array({', '.join(distances)})"


def _compute_partial_totals(points: DataFrame, models: Sequence[Centers]) -> DataFrame:
    """Compute per-partition totals for all models as the non-zero cells of one stacked matrix."""
    all_coords = [model.coords for model in models]
    dim = models[0].dim

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(sum(map(len, all_coords)) * (dim + 2))
        for batch in batches:
            matrix = kernels.to_matrix(batch.column(0), dim)
            totals += np.vstack(
                [kernels.compute_cluster_stats(matrix, c) for c in all_coords]
            ).ravel()
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": totals[nonzero_indices]}
        )

    return points.select("features").mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
