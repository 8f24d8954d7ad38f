"""Mini-batch k-means as a ``pyspark.ml`` estimator and model."""

from __future__ import annotations

import secrets
from typing import Self

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from rillet.errors import InvalidStartError
from rillet.functions import kernels
from rillet.functions.validity import require_columns_absent, vector_error
from rillet.functions.vectors import as_array
from rillet.ml.base import StoredModel, VectorParams
from rillet.operators.centers import (
    DEFAULT_MODEL,
    MAX_CENTER_CELLS,
    Centers,
    centers_from_rows,
    centers_to_table,
)
from rillet.operators.kmeans import run_mini_batch_step, with_assignment
from rillet.plans.bounds import collect_bounded


def _to_cluster_count(value: int) -> int:
    if TypeConverters.toInt(value) < 1:
        raise ValueError(f"k must be at least 1, not {value}")
    return int(value)


class KMeansParams(VectorParams):
    """Params shared by ``KMeans`` and ``KMeansModel``."""

    k = Param(Params._dummy(), "k", "number of clusters; at least 1", _to_cluster_count)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(k=1)

    def getK(self) -> int:
        return self.getOrDefault(self.k)


class KMeansModel(StoredModel, KMeansParams):
    """Weighted cluster centers. ``transform`` appends the index of each row's nearest center."""

    def __init__(self, state: Centers) -> None:
        super().__init__()
        self.state = state
        self._set(k=state.k)

    @property
    def centers(self) -> np.ndarray:
        return self.state.coords

    @property
    def weights(self) -> np.ndarray:
        return self.state.weights

    def nearest(self, vector) -> tuple[int, float]:
        """Return the index of the center nearest to ``vector`` and the squared distance to it."""
        point = np.array(
            vector.toArray() if hasattr(vector, "toArray") else vector, float
        )
        if point.shape != (self.state.dim,) or not np.isfinite(point).all():
            raise ValueError(f"expected {self.state.dim} finite numbers")
        index = int(kernels.nearest_center(point[None, :], self.centers)[0])
        return index, float(kernels.squared_distances(point, self.centers[index]))

    def predict(self, vector) -> int:
        return self.nearest(vector)[0]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(centers_to_table(self.state))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        rows = collect_bounded(model_df, MAX_CENTER_CELLS, "centers")
        return cls(centers_from_rows(rows)[DEFAULT_MODEL])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns_absent(dataset, self.getPredictionCol())
        input_df, vectors = self._rows_to_score(
            dataset, self.state.dim, non_negative=False
        )
        assigned_df = with_assignment(input_df, "_nearest", vectors, self.state)
        prediction = col("_nearest.cluster_id")
        if self.getHandleInvalid() != "keep":
            # Every remaining row has a cluster; coalesce only marks the column as non-nullable.
            prediction = coalesce(prediction, lit(0))
        return assigned_df.withColumn(self.getPredictionCol(), prediction).drop(
            "_nearest"
        )


class KMeans(Estimator, KMeansParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a model with one mini-batch step from the initial centers, without modifying them.

    The estimator holds only params. To train on a stream, pass it to a ``KMeansTrainer``.
    """

    initialCenters = Param(
        Params._dummy(),
        "initialCenters",
        "the k starting centers",
        TypeConverters.toListListFloat,
    )
    initialWeights = Param(
        Params._dummy(), "initialWeights", "their k weights", TypeConverters.toListFloat
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def setK(self, value: int) -> Self:
        return self._set(k=value)

    def setInitialCenters(self, centers, weights) -> Self:
        """Set the ``k`` initial centers and their non-negative weights."""
        return self._set_start(Centers.explicit(centers, weights, self.getK()))

    def setRandomCenters(
        self, dim: int, weight: float, seed: int | None = None
    ) -> Self:
        """Draw ``k`` standard-normal initial centers. Deterministic for a given seed."""
        seed = secrets.randbits(64) if seed is None else seed
        return self._set_start(Centers.random(self.getK(), dim, weight, seed))

    @property
    def start(self) -> Centers | None:
        if not (
            self.isDefined(self.initialCenters) and self.isDefined(self.initialWeights)
        ):
            return None
        centers, weights = map(
            self.getOrDefault, (self.initialCenters, self.initialWeights)
        )
        return Centers.explicit(centers, weights, self.getK())

    def model_of(self, state: Centers) -> KMeansModel:
        """Wrap the given centers in a model with this estimator's params."""
        return self._copyValues(KMeansModel(state), {self.k: state.k})

    def _set_start(self, centers: Centers) -> Self:
        return self._set(
            initialCenters=centers.coords.tolist(), initialWeights=centers.weights
        )

    def _fit(self, dataset: DataFrame) -> KMeansModel:
        init_centers = self.start
        features_col = self.getFeaturesCol()
        if init_centers is None:
            raise InvalidStartError("set initial or random centers before fitting")
        require_columns_absent(dataset, self.getPredictionCol())
        valid_df = self._usable_rows(
            dataset, vector_error(dataset, features_col, init_centers.dim)
        )
        points = valid_df.select(
            as_array(valid_df, features_col, init_centers.dim).alias("features")
        )
        return self.model_of(run_mini_batch_step(points, init_centers))
