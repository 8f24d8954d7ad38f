"""K-means model state and its initialization from explicit, random or sampled centers."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    lit,
    posexplode_outer,
    when,
)

from rillet.errors import InvalidStartError, TooLargeError
from rillet.functions.validity import array_error, element_error
from rillet.plans.bounds import collect_bounded
from rillet.plans.small import create_arrow_table

# Centers are copied to every task. Their number is set by the user and never grows with the data.
MAX_CENTER_CELLS = 1 << 22

CENTERS_SCHEMA = (
    "model string, cluster_id int, center array<double>, weight double, n_points bigint"
)
DEFAULT_MODEL = "default"
STATUS_OK = "ok"


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per-cluster aggregates: point count, sum of squared distances and feature sums."""

    n_points: np.ndarray
    costs: np.ndarray
    sums: np.ndarray


@dataclass(frozen=True, eq=False)
class Centers:
    """An immutable k-means model. ``n_points`` is each cluster's point count in the latest step."""

    coords: np.ndarray
    weights: np.ndarray
    n_points: np.ndarray

    def __post_init__(self) -> None:
        for values in (self.coords, self.weights, self.n_points):
            values.flags.writeable = False

    @classmethod
    def explicit(cls, centers, weights, k: int | None = None) -> Centers:
        """Validate the given centers and weights and initialize from copies of them."""
        vectors = [c.toArray() if hasattr(c, "toArray") else c for c in centers]
        k = len(vectors) if k is None else k
        if len(weights) != len(vectors):
            raise InvalidStartError(
                f"{len(vectors)} centers came with {len(weights)} weights"
            )
        if len(vectors) != k:
            raise InvalidStartError(f"k is {k}, but there are {len(vectors)} centers")
        lengths = {len(vector) for vector in vectors}
        _check_shape(k, min(lengths, default=0))
        if len(lengths) > 1 or not np.isfinite(np.array(vectors, float)).all():
            raise InvalidStartError("centers must be finite and of one length")
        if not all(weight is not None and 0 <= weight < math.inf for weight in weights):
            raise InvalidStartError("weights must be finite and at least 0")
        return cls(
            np.array(vectors, float), np.array(weights, float), np.zeros(k, np.int64)
        )

    @classmethod
    def random(cls, k: int, dim: int, weight: float, seed: int) -> Centers:
        """Initialize with ``k`` standard-normal centers. Deterministic for a given seed."""
        _check_shape(k, dim)
        # Use RandomState because its output is stable across NumPy versions.
        rng = np.random.RandomState(divmod(seed % 2**64, 2**32))
        return cls.explicit(rng.standard_normal((k, dim)), [weight] * k)

    @classmethod
    def first_points(
        cls, points: DataFrame, k: int, *order_by: Column | str, weight: float = 1.0
    ) -> Centers | None:
        """Initialize from the first ``k`` valid points in sort order; return ``None`` if empty."""
        _check_shape(k, 1)
        vectors = [
            row.features for row in points.orderBy(*order_by).select("features").take(k)
        ]
        return cls.explicit(vectors, [weight] * len(vectors)) if vectors else None

    @property
    def k(self) -> int:
        return self.coords.shape[0]

    @property
    def dim(self) -> int:
        return self.coords.shape[1]

    def moved(self, totals: ClusterTotals) -> Centers:
        """Return the centers after one mini-batch update.

        Each new center is the weighted mean of the previous center and its assigned points. Empty
        clusters keep their center, and a zero-weight center becomes the mean of its points.
        """
        weights = self.weights + totals.n_points
        coords = np.divide(
            self.weights[:, None] * self.coords + totals.sums,
            weights[:, None],
            out=self.coords.copy(),
            where=totals.n_points[:, None] > 0,
        )
        return Centers(coords, weights, totals.n_points.copy())

    def weightless(self) -> Centers:
        """Return these centers with zero weights, so the next step averages only its own points."""
        return Centers(self.coords, np.zeros(self.k), self.n_points)

    def gaps(self, other: Centers) -> np.ndarray:
        """Return the Euclidean distance from each center to the corresponding one in ``other``."""
        return np.linalg.norm(self.coords - other.coords, axis=1)


def centers_to_table(models: Centers | Mapping[str, Centers]) -> pa.Table:
    """Convert a model or a mapping of named models to an Arrow table with ``CENTERS_SCHEMA``."""
    rows = (
        (name, cluster_id, center.tolist(), weight, n_points)
        for name, model in as_named_models(models).items()
        for cluster_id, (center, weight, n_points) in enumerate(
            zip(model.coords, model.weights, model.n_points)
        )
    )
    return create_arrow_table(rows, CENTERS_SCHEMA)


def centers_from_rows(rows: list[Mapping]) -> dict[str, Centers]:
    """Build models from ``CENTERS_SCHEMA`` rows, keyed by model name."""
    clusters: dict[str, list] = {}
    for row in sorted(rows, key=lambda row: row["cluster_id"]):
        cluster = (row["center"], row["weight"], row["n_points"])
        clusters.setdefault(row["model"], []).append(cluster)
    return {
        name: Centers(*map(np.array, zip(*values))) for name, values in clusters.items()
    }


def as_named_models(models: Centers | Mapping[str, Centers]) -> Mapping[str, Centers]:
    """Return the models keyed by name, using ``DEFAULT_MODEL`` for a single unnamed model."""
    return {DEFAULT_MODEL: models} if isinstance(models, Centers) else models


def with_init_status(init_df: DataFrame, dim: int) -> DataFrame:
    """Validate initializations given as rows of ``start_name, k, centers, weights``.

    Adds a ``status`` column with the first validation error, or ``STATUS_OK`` if there is none.
    """
    has_invalid_center = exists(
        "centers", lambda center: array_error(center, dim).isNotNull()
    )
    status = (
        when(coalesce("k", lit(0)) < 1, "bad_k")
        .when(~array_size("weights").eqNullSafe(array_size("centers")), "weight_count")
        .when(~array_size("centers").eqNullSafe(col("k")), "center_count")
        .when(
            element_error(col("weights"), non_negative=True).isNotNull(), "bad_weight"
        )
        .when(has_invalid_center, "bad_center")
        .otherwise(STATUS_OK)
    )
    return init_df.withColumn("status", status)


def explode_initial_centers(init_df: DataFrame, dim: int) -> DataFrame:
    """Explode each valid initialization into one row per cluster.

    An invalid initialization produces a single row with ``cluster_id`` -1.
    """
    clusters = when(col("status") == STATUS_OK, arrays_zip("centers", "weights"))
    exploded_df = with_init_status(init_df, dim).select("*", posexplode_outer(clusters))
    return exploded_df.selectExpr(
        "start_name",
        "coalesce(pos, -1) AS cluster_id",
        "status",
        "col.centers AS center",
        "col.weights AS weight",
    )


def load_start(init_df: DataFrame, name: str, dim: int) -> Centers:
    """Load the named initial centers, raising ``InvalidStartError`` if missing or invalid."""
    matching_df = with_init_status(init_df.filter(col("start_name") == name), dim)
    rows = collect_bounded(matching_df, 1, f"starts named {name!r}")
    if not rows:
        raise InvalidStartError(f"there is no start named {name!r}")
    if rows[0].status != STATUS_OK:
        raise InvalidStartError(f"the start {name!r} is unsound: {rows[0].status}")
    return Centers.explicit(rows[0].centers, rows[0].weights)


def load_valid_initial_centers(init_df: DataFrame, dim: int) -> dict[str, Centers]:
    """Load all valid initializations, keyed by name.

    Raises ``TooLargeError`` if their combined size exceeds the per-task limit.
    """
    valid_df = with_init_status(init_df, dim).filter(col("status") == STATUS_OK)
    if (valid_df.agg(F.sum("k")).first()[0] or 0) * dim > MAX_CENTER_CELLS:
        raise TooLargeError(
            f"the starts hold more than {MAX_CENTER_CELLS:,} coordinates"
        )
    return {
        row.start_name: Centers.explicit(row.centers, row.weights)
        for row in valid_df.collect()
    }


def _check_shape(k: int, dim: int) -> None:
    if k < 1:
        raise InvalidStartError(f"k must be at least 1, not {k}")
    if dim < 1:
        raise InvalidStartError(f"centers need at least one dimension, not {dim}")
    if k * dim > MAX_CENTER_CELLS:
        raise TooLargeError(
            f"{k:,} centers of {dim:,} numbers are too many to copy to every task"
        )
