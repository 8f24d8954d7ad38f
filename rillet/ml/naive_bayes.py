"""Multinomial naive Bayes as a ``pyspark.ml`` estimator and model."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol, HasRawPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size, when

from rillet.errors import UntrainedModelError
from rillet.functions.validity import point_error, require_columns_absent
from rillet.functions.vectors import (
    as_indices_and_values,
    typed_literal,
    as_stored_vector,
)
from rillet.ml.base import StoredModel, VectorParams
from rillet.operators.class_stats import DEFAULT_SMOOTHING, checked_smoothing
from rillet.operators.features import (
    as_labeled_points,
    as_sparse_points,
    is_wide,
    infer_num_features,
)
from rillet.operators.naive_bayes import (
    Classifier,
    Scorer,
    fit_classifier,
    import_classifier,
    load_classifier,
)
from rillet.operators.sparse_bayes import fit_sparse_classifier
from rillet.operators.thresholds import thresholded_class


def _as_ml_vector(values: str) -> Column:
    return when(isnotnull(values), array_to_vector(col(values)))


def _to_thresholds(values: Sequence[float]) -> list[float]:
    thresholds = TypeConverters.toListFloat(values)
    if not all(0 <= threshold < math.inf for threshold in thresholds):
        raise ValueError("thresholds must be finite and at least 0")
    return thresholds


class NaiveBayesParams(
    VectorParams, HasLabelCol, HasRawPredictionCol, HasProbabilityCol
):
    """Params shared by ``NaiveBayes`` and ``NaiveBayesModel``.

    Set an output column's name to the empty string to omit that column.
    """

    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "added to every count; at least 0",
        checked_smoothing,
    )
    thresholds = Param(
        Params._dummy(),
        "thresholds",
        "one per class: the class with the largest probability / threshold is predicted",
        _to_thresholds,
    )
    predictedLabelCol = Param(
        Params._dummy(),
        "predictedLabelCol",
        "column for the predicted label itself; the prediction column holds its rank",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            smoothing=DEFAULT_SMOOTHING, predictedLabelCol="predictedLabel"
        )

    def getSmoothing(self) -> float:
        return self.getOrDefault(self.smoothing)

    def getThresholds(self) -> list[float]:
        return self.getOrDefault(self.thresholds)

    def getPredictedLabelCol(self) -> str:
        return self.getOrDefault(self.predictedLabelCol)

    def setSmoothing(self, value: float) -> Self:
        return self._set(smoothing=value)

    def setThresholds(self, value: Sequence[float]) -> Self:
        return self._set(thresholds=value)

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)

    def setRawPredictionCol(self, value: str) -> Self:
        return self._set(rawPredictionCol=value)

    def setProbabilityCol(self, value: str) -> Self:
        return self._set(probabilityCol=value)

    def setPredictedLabelCol(self, value: str) -> Self:
        return self._set(predictedLabelCol=value)


class NaiveBayesModel(StoredModel, NaiveBayesParams):
    """A trained classifier. ``transform`` appends raw scores, probabilities and the prediction.

    Scores and probabilities are ML vectors in ascending label order, and the prediction is the
    predicted label's index in that order. A fitted model retains its counts, so smoothing can be
    changed without refitting. Sparse vectors are never densified.
    """

    def __init__(self, classifier: Scorer) -> None:
        if not classifier.is_trained:
            raise UntrainedModelError(
                "there is no model before the first valid training row"
            )
        super().__init__()
        self._classifier = classifier
        if isinstance(classifier, Classifier):
            self._setDefault(smoothing=classifier.smoothing)

    @classmethod
    def from_parameters(cls, parameters: DataFrame) -> Self:
        """Import a pretrained model from a DataFrame with one ``label, pi, theta`` row per class."""
        return cls(import_classifier(parameters))

    @property
    def classifier(self) -> Scorer:
        if isinstance(self._classifier, Classifier):
            return self._classifier.with_smoothing(self.getSmoothing())
        if self.isSet(self.smoothing):
            raise ValueError("a model without counts cannot be smoothed anew")
        return self._classifier

    @property
    def labels(self) -> list[float]:
        return list(self._classifier.labels)

    @property
    def numClasses(self) -> int:
        return len(self._classifier.labels)

    @property
    def numFeatures(self) -> int:
        return self._classifier.num_features

    @property
    def pi(self) -> np.ndarray:
        """The log prior of each class."""
        return self.classifier.pi

    @property
    def theta(self) -> np.ndarray:
        """The log probability of each feature, one row per class. See also ``to_frame``."""
        return self.classifier.theta

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return self.classifier.to_frame(spark)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        if "sums" not in model_df.columns:
            return cls.from_parameters(model_df)
        return cls(load_classifier(model_df, model_df.select(size("sums")).first()[0]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = {
            self.getRawPredictionCol(): _as_ml_vector("_result.raw_scores"),
            self.getProbabilityCol(): _as_ml_vector("_result.probabilities"),
            self.getPredictionCol(): col("_winner").cast("double"),
            self.getPredictedLabelCol(): self._classifier.label_of(col("_winner")),
        }
        output_cols.pop("", None)
        require_columns_absent(dataset, *output_cols)
        result_fields = ["class_index"]
        if self.getRawPredictionCol():
            result_fields.append("raw_scores")
        if self.getProbabilityCol() or self.isDefined(self.thresholds):
            result_fields.append("probabilities")
        input_df, vectors = self._rows_to_score(
            dataset, self.numFeatures, non_negative=True
        )
        scored_df = self.classifier.with_result(
            input_df, "_result", vectors, result_fields
        )
        predictions_df = scored_df.withColumn("_winner", self._winner(col("_result")))
        return predictions_df.withColumns(output_cols).drop("_result", "_winner")

    def _vectors(self, df: DataFrame, width: int) -> Column:
        if as_stored_vector(df, self.getFeaturesCol()) is None:
            return super()._vectors(df, width)
        return as_indices_and_values(df, self.getFeaturesCol())

    def _winner(self, result: Column) -> Column:
        if not self.isDefined(self.thresholds):
            return result["class_index"]
        thresholds = self.getThresholds()
        if len(thresholds) != self.numClasses:
            raise ValueError(
                f"{len(thresholds)} thresholds do not fit {self.numClasses} classes"
            )
        index = thresholded_class(
            result["probabilities"], typed_literal(thresholds, "array<double>")
        )
        return when(result.isNotNull(), index)


class NaiveBayes(
    Estimator, NaiveBayesParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits a model from scratch on a static DataFrame. Labels may be any finite numbers.

    The estimator holds only params. To train on a stream, pass it to a ``NaiveBayesTrainer``.
    """

    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "length of a valid vector; if unset, a first pass finds the most common length",
        TypeConverters.toInt,
    )
    classes = Param(
        Params._dummy(),
        "classes",
        "labels that a fitted model has even if no row carries them",
        TypeConverters.toListFloat,
    )

    def __init__(self, **params) -> None:
        super().__init__()
        self._setDefault(classes=[])
        self._set(**params)

    def setNumFeatures(self, value: int) -> Self:
        return self._set(numFeatures=value)

    def model_of(self, classifier: Classifier) -> NaiveBayesModel:
        """Wrap a trained classifier in a model with this estimator's params."""
        return self._copyValues(NaiveBayesModel(classifier))

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, NaiveBayesModel]]:
        """Fit one model per param map.

        A grid over only smoothing and thresholds takes one pass, since the models share counts.
        """
        if not all(
            set(params) <= {self.smoothing, self.thresholds} for params in paramMaps
        ):
            return super().fitMultiple(dataset, paramMaps)
        classifier = self.fit(dataset).classifier
        return enumerate(
            [self.copy(params).model_of(classifier) for params in paramMaps]
        )

    def _fit(self, dataset: DataFrame) -> NaiveBayesModel:
        columns = {"label": self.getLabelCol(), "features": self.getFeaturesCol()}
        if self.isDefined(self.numFeatures):
            width = self.getOrDefault(self.numFeatures)
        else:
            width = infer_num_features(dataset, columns["features"]) or 1
        error_reason = point_error(dataset, width, non_negative=True, **columns)
        valid_df = self._usable_rows(dataset, error_reason)
        if is_wide(dataset, columns["features"], width):
            fit_fn = fit_sparse_classifier
            points = as_sparse_points(valid_df, **columns)
        else:
            fit_fn = fit_classifier
            points = as_labeled_points(valid_df, width, **columns)
        return self.model_of(
            fit_fn(points, width, classes=self.getOrDefault(self.classes))
        )
