"""Multinomial naive Bayes classifier for dense or sparse count vectors.

For a class with ``n`` rows and feature sums ``S``, given ``N`` total rows, ``C`` classes, ``D``
features and smoothing ``a``::

    pi       = ln((n + a) / (N + C * a))
    theta[j] = ln((S[j] + a) / (sum(S) + D * a))
    score(x) = pi + sum(theta[j] * x[j])

Models of any size can score batch and streaming DataFrames with the same results; see ``linear``.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    forall,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    size,
)

from rillet.errors import UntrainedModelError
from rillet.functions import kernels
from rillet.functions.vectors import typed_literal
from rillet.operators.class_stats import (
    DEFAULT_SMOOTHING,
    STATS_SCHEMA,
    checked_smoothing,
    compute_class_stats,
    merge_stats,
    total,
    with_log_likelihoods,
)
from rillet.operators.linear import (
    Cells,
    LocalCells,
    ScoringSpec,
    load_cells,
    max_local_cells,
)
from rillet.operators.posterior import PREDICTION_OUTPUTS, make_posterior_fn, log_priors
from rillet.plans.aggregates import sum_vectors, collect_dense
from rillet.plans.bounds import MAX_CLASSES, collect_bounded, collect_if_small
from rillet.plans.reuse import cached, checkpointed
from rillet.plans.small import create_small_df

MODEL_SCHEMA = (
    "class_index int, label double, n_rows bigint, sums array<double>, pi double,"
    " theta array<double>"
)


@dataclass(frozen=True, eq=False, kw_only=True)
class Scorer(ABC):
    """Immutable base model. Classes are in ascending label order; an untrained model has none.

    Predicts the lowest label whose score is within ``tolerance`` of the maximum.
    """

    labels: list
    num_features: int
    cells: Cells
    tolerance: float = 0.0

    @property
    def is_trained(self) -> bool:
        return bool(self.labels)

    @property
    @abstractmethod
    def pi(self) -> np.ndarray:
        """The log prior of each class."""

    @property
    def theta(self) -> np.ndarray:
        """The feature log probabilities as a local in-memory matrix, one row per class."""
        return self._weigh(self.cells.to_matrix(self.num_features)).T

    def label_of(self, class_index: Column) -> Column:
        return get(typed_literal(self.labels, "array<double>"), class_index)

    def index_of(self, label: Column) -> Column:
        """Return the class index of a label, or null if the label is not in the model."""
        position = array_position(typed_literal(self.labels, "array<double>"), label)
        return (nullif(position, lit(0)) - 1).cast("int")

    def score(
        self, rows: DataFrame, outputs: Sequence[str] = PREDICTION_OUTPUTS
    ) -> DataFrame:
        """Score rows with valid ``features`` and add the requested outputs as columns."""
        scored_df = self.with_result(rows, "_result", col("features"), outputs)
        return scored_df.select("*", "_result.*").drop("_result")

    def score_by_class(self, rows: DataFrame, **outputs: str) -> DataFrame:
        """Score rows and explode the array outputs to one row per input row and ``class_index``.

        Keywords name the new columns, e.g. ``score_by_class(rows, probability="probabilities")``.
        """
        scored_df = self.with_result(
            rows, "_result", col("features"), list(outputs.values())
        )
        (first_name, first_output), *rest = outputs.items()
        # A plain explode would make Catalyst infer a filter and score every row twice.
        elements = posexplode_outer(f"_result.{first_output}").alias(
            "class_index", first_name
        )
        other_cols = {
            name: get(f"_result.{output}", "class_index") for name, output in rest
        }
        return scored_df.select("*", elements).withColumns(other_cols).drop("_result")

    def with_result(
        self, rows: DataFrame, output_col: str, vectors: Column, outputs: Sequence[str]
    ) -> DataFrame:
        """Add the outputs for ``vectors`` as one struct column, which is null for a null vector.

        Vectors can be arrays or structs of ``indices`` and ``vals``.
        """
        if not self.is_trained:
            raise UntrainedModelError(
                "the classifier has not seen a valid training row"
            )
        posterior_fn, schema = make_posterior_fn(
            self.labels, outputs, tolerance=self.tolerance, pi=self.pi
        )
        return self.cells.with_result(
            rows, output_col, vectors, ScoringSpec(self._weigh, posterior_fn, schema)
        )

    @abstractmethod
    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per class, with at least ``class_index, label, pi, theta``."""

    @property
    @abstractmethod
    def _weigh(self) -> Callable[[np.ndarray], np.ndarray]:
        """The function that converts cell values to ``theta``."""

    def _classes(self, **extra_cols: np.ndarray) -> pa.Table:
        indices = np.arange(len(self.labels), dtype=np.int32)
        labels = np.array(self.labels, float)
        columns = {"class_index": indices, "label": labels, **extra_cols}
        return pa.table(
            {name: kernels.to_arrow_array(values) for name, values in columns.items()}
        )

    def _with_dense_cells(self, classes: DataFrame, output_col: str) -> DataFrame:
        cells_df = self.cells.to_frame(classes.sparkSession).withColumnRenamed(
            "column", "class_index"
        )
        dense_vector = collect_dense("feature_index", "value", self.num_features).alias(
            output_col
        )
        return (
            classes.join(cells_df, "class_index", "left")
            .groupBy(classes.columns)
            .agg(dense_vector)
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class Classifier(Scorer):
    """A model backed by training counts: feature sums in ``cells``, class totals in ``totals``.

    If ``ignores_unseen`` is set, scoring skips features not seen in any class during training.
    """

    n_rows: np.ndarray
    totals: np.ndarray
    smoothing: float
    ignores_unseen: bool = False

    @classmethod
    def from_rows(
        cls, stats: Sequence[Row], num_features: int, smoothing: float
    ) -> Classifier:
        classes = sorted(stats, key=lambda row: row.label)
        sums = np.array([row.sums for row in classes], float).reshape(
            len(classes), num_features
        )
        return cls(
            labels=[row.label for row in classes],
            num_features=num_features,
            cells=LocalCells.of_matrix(sums.T),
            n_rows=np.array(
                [row.n_rows for row in classes], None if classes else np.int64
            ),
            # Sum left to right to match Spark's summation order for distributed models.
            totals=np.cumsum(sums, axis=1)[:, -1],
            smoothing=checked_smoothing(smoothing),
        )

    @property
    def pi(self) -> np.ndarray:
        return log_priors(self.n_rows, self.smoothing)

    def with_smoothing(self, smoothing: float) -> Classifier:
        """Return a copy of the model with a different smoothing value."""
        return replace(self, smoothing=checked_smoothing(smoothing))

    def is_small(self, spark: SparkSession) -> bool:
        """Return whether the model fits within the broadcast limit even in dense form."""
        return len(self.labels) * self.num_features <= max_local_cells(spark)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as one ``MODEL_SCHEMA`` row per class."""
        if self.is_small(spark):
            sums = self.cells.to_matrix(self.num_features).T
            table = self._classes(
                n_rows=self.n_rows, sums=sums, pi=self.pi, theta=self.theta
            )
            return spark.createDataFrame(table)
        classes_df = spark.createDataFrame(
            self._classes(n_rows=self.n_rows, pi=self.pi)
        )
        model_df = with_log_likelihoods(
            self._with_dense_cells(classes_df, "sums"), self.smoothing
        )
        return model_df.select("class_index", "label", "n_rows", "sums", "pi", "theta")

    @property
    def _weigh(self) -> Callable[[np.ndarray], np.ndarray]:
        return partial(
            kernels.log_likelihoods,
            smoothing=self.smoothing,
            mass=self.totals + self.num_features * self.smoothing,
            ignores_unseen=self.ignores_unseen,
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class ImportedClassifier(Scorer):
    """An externally trained model whose ``cells`` store ``theta`` directly."""

    given_pi: np.ndarray

    @property
    def pi(self) -> np.ndarray:
        return self.given_pi

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return self._with_dense_cells(
            spark.createDataFrame(self._classes(pi=self.pi)), "theta"
        )

    @property
    def _weigh(self) -> Callable[[np.ndarray], np.ndarray]:
        return np.asarray


def load_classifier(
    stats: DataFrame, num_features: int, smoothing: float = DEFAULT_SMOOTHING
) -> Classifier:
    """Build a classifier from class statistics with one row per label."""
    stats = stats.select("label", "n_rows", "sums")
    max_classes = max_local_cells(stats.sparkSession) // (num_features + 2)
    classes = collect_if_small(stats, min(MAX_CLASSES, max_classes))
    if classes is not None:
        return Classifier.from_rows(classes, num_features, smoothing)
    stats = checkpointed(stats)
    summary_df = stats.select("label", "n_rows", total("sums"))
    labels, n_rows, totals = zip(
        *sorted(collect_bounded(summary_df, MAX_CLASSES, "classes"))
    )
    return Classifier(
        labels=list(labels),
        num_features=num_features,
        cells=_load_cells_from_arrays(stats, "sums", labels),
        n_rows=np.array(n_rows),
        totals=np.array(totals),
        smoothing=checked_smoothing(smoothing),
    )


def import_classifier(params_df: DataFrame) -> ImportedClassifier:
    """Build a classifier from one ``label, pi, theta`` row per class, without training counts."""
    params_df = checkpointed(
        params_df.selectExpr(
            "double(label) + 0D AS label", "double(pi)", "CAST(theta AS array<double>)"
        )
    )
    has_valid_logs = forall(
        array_append("theta", col("pi")), lambda value: value < math.inf
    )
    is_valid = (F.abs("label") < math.inf) & (size("theta") > 0) & has_valid_logs
    summary_df = params_df.select(
        "label", "pi", size("theta"), is_valid.alias("is_sound")
    )
    classes = collect_bounded(summary_df, MAX_CLASSES, "classes")
    if not classes:
        raise UntrainedModelError("the table of parameters has no class")
    if not all(row.is_sound for row in classes):
        raise ValueError("labels must be finite, and pi and theta must hold logarithms")
    labels, pi, vector_sizes, _ = zip(*sorted(classes))
    if len(set(vector_sizes)) > 1 or len(set(labels)) < len(labels):
        raise ValueError(
            "every class needs one row, and all need the same number of features"
        )
    cells = _load_cells_from_arrays(params_df, "theta", labels)
    return ImportedClassifier(
        labels=list(labels),
        num_features=vector_sizes[0],
        cells=cells,
        given_pi=np.array(pi),
    )


def fit_classifier(
    points: DataFrame,
    num_features: int,
    smoothing: float = DEFAULT_SMOOTHING,
    classes: Sequence[float] = (),
) -> Classifier:
    """Fit a model on valid labeled points in one pass, including any ``classes`` with no rows."""
    stats = compute_class_stats(points, num_features)
    if classes:
        zero_stats = [(label, 0, [0.0] * num_features) for label in classes]
        stats = stats.unionByName(
            create_small_df(points.sparkSession, zero_stats, STATS_SCHEMA)
        )
        stats = merge_stats(stats, num_features)
    return load_classifier(stats, num_features, smoothing)


def self_train(
    base_model: Classifier, unlabeled_df: DataFrame, iterations: int
) -> Classifier:
    """Refine a supervised model on valid unlabeled vectors using expectation-maximization.

    Each iteration weights every vector by its class probabilities under the previous model, then
    builds the next model from those weighted statistics plus the supervised statistics.
    """
    if not base_model.is_trained:
        return base_model
    num_features = base_model.num_features
    model = base_model
    labeled_stats = base_model.to_frame(unlabeled_df.sparkSession).select(
        "label", "n_rows", "sums"
    )
    count_agg = {"n_rows": F.sum("share")}
    with cached(unlabeled_df.select("features")) as features_df:
        for _ in range(iterations):
            weighted_df = model.score_by_class(features_df, share="probabilities")
            weighted_stats = sum_vectors(
                weighted_df,
                ["class_index"],
                "features",
                num_features,
                weight="share",
                also=count_agg,
            )
            label = model.label_of(col("class_index")).alias("label")
            stats = weighted_stats.select(label, "n_rows", "sums").unionByName(
                labeled_stats
            )
            model = load_classifier(
                merge_stats(stats, num_features), num_features, base_model.smoothing
            )
    return model


def _load_cells_from_arrays(
    classes: DataFrame, vector_col: str, labels: Sequence[float]
) -> Cells:
    cells_df = classes.select(
        "label", posexplode(vector_col).alias("feature_index", "value")
    )
    return load_cells(cells_df, labels)
