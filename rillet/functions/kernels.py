"""Matrix arithmetic on Arrow batches, for products that Spark SQL cannot compute efficiently.

Array lambdas are interpreted, and an unrolled product quickly exceeds the JVM's method size limit
for JIT compilation. Both approaches run several times slower than these kernels.

This module is pickled by value, so executors need NumPy and PyArrow but not this package.
It must not import the rest of the package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of point-to-center distances computed per block, sized to fit in the CPU cache.
DISTANCES_PER_BLOCK = 1 << 16

# These limit a task's working memory, regardless of the number of classes and features.
SCORES_PER_SLICE = 1 << 20
TERMS_PER_BLOCK = 1 << 17

# COO format: the feature, column and value of each non-zero cell, in ascending feature order.
SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


class VectorEntries(NamedTuple):
    """The elements of ``n_vectors`` vectors in coordinate (COO) format, ordered by vector."""

    n_vectors: int
    vector: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a batch's non-null vectors to a matrix with one vector per row."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors) - vectors.null_count, width)


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert an array to Arrow, with one list per row if it is 2-D. Masked rows become nulls."""
    mask = np.ma.getmaskarray(values) if np.ma.is_masked(values) else None
    data = np.ma.getdata(values)
    if data.ndim == 1:
        return pa.array(data, mask=mask)
    offsets = np.arange(len(data) + 1, dtype=np.int32) * data.shape[1]
    null_rows = None if mask is None else pa.array(mask[:, 0])
    return pa.ListArray.from_arrays(offsets, data.ravel(), mask=null_rows)


def to_struct_array(fields: dict[str, np.ndarray], vectors: pa.Array) -> pa.Array:
    """Align results for non-null ``vectors`` with the batch as structs; null vectors yield null."""
    result = pa.StructArray.from_arrays(
        [to_arrow_array(v) for v in fields.values()], list(fields)
    )
    if not vectors.null_count:
        return result
    not_null = vectors.is_valid().to_numpy(zero_copy_only=False)
    return result.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))


def rows_per_slice(n_columns: int) -> int:
    return max(1, SCORES_PER_SLICE // n_columns)


def map_slices(
    vectors: pa.Array,
    n_columns: int,
    compute: Callable[[pa.Array], dict[str, np.ndarray]],
) -> pa.Array:
    """Apply ``compute`` to each slice of a batch and align the results with ``to_struct_array``."""
    step = rows_per_slice(n_columns)
    slices = (
        vectors.slice(start, step) for start in range(0, max(len(vectors), 1), step)
    )
    return pa.concat_arrays(
        [to_struct_array(compute(chunk), chunk) for chunk in slices]
    )


def extract_entries(vectors: pa.Array) -> VectorEntries:
    """Extract the entries of non-null vectors: lists, or structs of ``indices`` and ``vals``."""
    vectors = vectors.drop_null()
    has_indices = pa.types.is_struct(vectors.type)
    values = vectors.field("vals") if has_indices else vectors
    lengths = values.value_lengths().to_numpy()
    vector_ids = np.repeat(np.arange(len(vectors)), lengths)
    if has_indices:
        feature_ids = vectors.field("indices").flatten().to_numpy().astype(np.int64)
    else:
        feature_ids = (
            np.arange(len(vector_ids)) - (np.cumsum(lengths) - lengths)[vector_ids]
        )
    return VectorEntries(
        len(vectors), vector_ids, feature_ids, values.flatten().to_numpy()
    )


def extract_entries_and_matrix(vectors: pa.Array) -> tuple[VectorEntries, SparseMatrix]:
    """Unpack vectors whose elements each hold a ``value`` and that feature's matrix ``cells``."""
    vectors = vectors.drop_null()
    elements = vectors.flatten()
    element_ids = np.arange(len(elements))
    vector_ids = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    rows = np.repeat(
        element_ids, elements.field("cells").value_lengths().fill_null(0).to_numpy()
    )
    columns, values = (
        field.to_numpy() for field in elements.field("cells").flatten().flatten()
    )
    entries = VectorEntries(
        len(vectors), vector_ids, element_ids, elements.field("value").to_numpy()
    )
    return entries, (rows, columns, values)


def gather_dense_rows(
    matrix: SparseMatrix, feature_ids: np.ndarray, n_columns: int
) -> np.ndarray:
    """Return the matrix rows for ``feature_ids`` as a dense array."""
    features, columns, values = matrix
    starts = np.searchsorted(features, feature_ids)
    counts = np.searchsorted(features, feature_ids, side="right") - starts
    rows = np.repeat(np.arange(len(feature_ids)), counts)
    cell_indices = np.arange(len(rows)) + (starts - (np.cumsum(counts) - counts))[rows]
    dense = np.zeros((len(feature_ids), n_columns))
    dense[rows, columns[cell_indices]] = values[cell_indices]
    return dense


def sparse_matmul(
    entries: VectorEntries,
    matrix: SparseMatrix,
    n_columns: int,
    weigh: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply each vector by the weighted matrix. Zeros add nothing, even with a -inf weight.

    Terms are summed strictly in entry order, which BLAS does not guarantee. Equal vectors therefore
    get identical results in any representation or batch, and equal columns tie exactly.
    """
    totals = np.zeros((entries.n_vectors, n_columns))
    accumulate_matmul(totals, entries, matrix, weigh)
    return totals


def accumulate_matmul(
    totals: np.ndarray,
    entries: VectorEntries,
    matrix: SparseMatrix,
    weigh: Callable[[np.ndarray], np.ndarray],
) -> None:
    """Add the ``sparse_matmul`` terms to ``totals``, a contiguous matrix with a row per vector."""
    n_columns = totals.shape[1]
    flat_totals = totals.ravel()
    columns = np.arange(n_columns)
    non_zero = np.flatnonzero(entries.value)
    step = max(1, TERMS_PER_BLOCK // n_columns)
    for start in range(0, len(non_zero), step):
        block = non_zero[start : start + step]
        features = pa.array(entries.feature[block]).dictionary_encode()
        weights = weigh(
            gather_dense_rows(matrix, features.dictionary.to_numpy(), n_columns)
        )
        terms = (
            weights.take(features.indices.to_numpy(), axis=0)
            * entries.value[block, None]
        )
        np.add.at(
            flat_totals,
            (entries.vector[block, None] * n_columns + columns).ravel(),
            terms.ravel(),
        )


def dense_matmul(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply dense matrices. Bit-identical to ``sparse_matmul``, and faster for short rows."""
    sums = np.zeros((weights.shape[1], len(points)))
    for values, feature_weights in zip(np.ascontiguousarray(points.T), weights):
        with np.errstate(invalid="ignore"):
            terms = feature_weights[:, None] * values
        sums += (
            terms
            if np.isfinite(feature_weights).all()
            else np.where(values != 0, terms, 0.0)
        )
    return np.ascontiguousarray(sums.T)


def batch_matmul(
    vectors: pa.Array,
    matrix: SparseMatrix,
    n_columns: int,
    weigh: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Multiply non-null vectors by the weighted matrix. Plain lists must have equal lengths."""
    vectors = vectors.drop_null()
    is_dense = len(vectors) > 0 and not pa.types.is_struct(vectors.type)
    # With no more features than vectors, the weights take no more memory than the result.
    if is_dense and (width := len(vectors[0])) <= len(vectors):
        weights = weigh(gather_dense_rows(matrix, np.arange(width), n_columns))
        return dense_matmul(to_matrix(vectors, width), weights)
    return sparse_matmul(extract_entries(vectors), matrix, n_columns, weigh)


def log_likelihoods(
    sums: np.ndarray, smoothing: float, mass: np.ndarray, ignores_unseen: bool
) -> np.ndarray:
    """Compute smoothed log probabilities from feature sums with one column per class."""
    with np.errstate(divide="ignore"):
        theta = np.log((sums + smoothing) / np.where(mass > 0, mass, 1.0))
    return (
        np.where(sums.any(axis=1, keepdims=True), theta, 0.0)
        if ignores_unseen
        else theta
    )


class Posterior:
    """Predictions and posterior probabilities, computed lazily from a log joint score matrix."""

    def __init__(
        self, raw_scores: np.ndarray, labels: np.ndarray, tolerance: float
    ) -> None:
        self.raw_scores = raw_scores
        self._labels = labels
        self._tolerance = tolerance
        self._best = raw_scores.max(axis=1, keepdims=True)

    @cached_property
    def class_index(self) -> np.ndarray:
        """The index of the first class within the tolerance of the highest score."""
        within_tolerance = self.raw_scores >= self._best - self._tolerance
        return within_tolerance.argmax(axis=1).astype(np.int32)

    @property
    def predicted_label(self) -> np.ndarray:
        return self._labels[self.class_index]

    @property
    def n_possible(self) -> np.ndarray:
        return (self.raw_scores > -np.inf).sum(axis=1, dtype=np.int32)

    @cached_property
    def probabilities(self) -> np.ndarray:
        exp_scores = np.exp(self._margins)
        return self._unless_ruled_out(
            exp_scores / exp_scores.sum(axis=1, keepdims=True)
        )

    @property
    def log_probabilities(self) -> np.ndarray:
        log_normalizer = np.log(np.exp(self._margins).sum(axis=1, keepdims=True))
        return self._unless_ruled_out(self._margins - log_normalizer)

    @property
    def probability(self) -> np.ndarray:
        return self._of_winner(self.probabilities)

    def _of_winner(self, values: np.ndarray) -> np.ndarray:
        return values[np.arange(len(values)), self.class_index]

    @cached_property
    def _margins(self) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return self.raw_scores - self._best

    def _unless_ruled_out(self, values: np.ndarray) -> np.ndarray:
        """Mask the rows in which every class has zero probability."""
        return (
            np.ma.array(values, mask=np.isnan(values))
            if np.isinf(self._best).any()
            else values
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared Euclidean distances along the last axis, summing in element order."""
    with np.errstate(over="ignore"):
        return sum(
            np.square(left[..., j] - right[..., j]) for j in range(left.shape[-1])
        )


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's exact nearest center; ties go to the lowest index."""
    n_blocks = max(1, len(points) * len(centers) // DISTANCES_PER_BLOCK)
    with np.errstate(over="ignore", invalid="ignore"):
        nearest = [
            _nearest_in_block(block, centers)
            for block in np.array_split(points, n_blocks)
        ]
    return np.concatenate(nearest).astype(np.int32)


def _nearest_in_block(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Rank centers by a matrix product, using direct distances where rounding could matter."""
    center_norms = np.square(centers).sum(axis=1)
    scores = points @ (-2.0 * centers.T)
    scores += center_norms
    rows = np.arange(len(points))
    nearest = scores.argmin(axis=1)
    best_scores = scores[rows, nearest]
    scores[rows, nearest] = np.inf
    scale = np.einsum("nd,nd->n", points, points) + center_norms.max()
    error_bound = 16 * (points.shape[1] + 2) * np.finfo(float).eps * scale
    ambiguous = ~(scores.min(axis=1) - best_scores > error_bound)
    if ambiguous.any():
        nearest[ambiguous] = squared_distances(
            points[ambiguous, None, :], centers
        ).argmin(axis=1)
    return nearest


def compute_cluster_stats(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return one row per cluster: point count, sum of squared distances, then feature sums."""
    nearest = nearest_center(points, centers)
    columns = [None, squared_distances(points, centers[nearest]), *points.T]
    return np.column_stack(
        [np.bincount(nearest, values, len(centers)) for values in columns]
    )


def silhouette_scores(
    points: np.ndarray,
    cluster_ids: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Compute per-point silhouettes from assignments and each cluster's size, mean and variance."""
    min_inter_dist = np.full(len(points), np.inf)
    for cluster in np.flatnonzero(sizes):
        distance = squared_distances(points, means[cluster]) + variances[cluster]
        np.minimum(
            min_inter_dist, distance, out=min_inter_dist, where=cluster_ids != cluster
        )
    with np.errstate(divide="ignore", invalid="ignore"):
        intra_with_self = (
            squared_distances(points, means[cluster_ids]) + variances[cluster_ids]
        )
        intra_dist = intra_with_self * sizes[cluster_ids] / (sizes[cluster_ids] - 1)
        scores = (min_inter_dist - intra_dist) / np.maximum(min_inter_dist, intra_dist)
    return np.where(np.isfinite(scores), scores, 0.0)
