"""Shared params and persistence for the k-means and naive Bayes models."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from rillet.functions.validity import accepted, required_valid, vector_error
from rillet.functions.vectors import as_array

INVALID_ROW_POLICIES = ("error", "skip", "keep")


def _to_policy(value: str) -> str:
    if value not in INVALID_ROW_POLICIES:
        raise ValueError(
            f"handleInvalid must be one of {INVALID_ROW_POLICIES}, not {value!r}"
        )
    return value


class VectorParams(HasFeaturesCol, HasPredictionCol):
    """Params for stages whose features are numeric arrays, ML vectors or stored vectors."""

    handleInvalid = Param(
        Params._dummy(),
        "handleInvalid",
        "what to do with an invalid row: 'error', 'skip' it, or 'keep' it with null predictions",
        typeConverter=_to_policy,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(handleInvalid="error")

    def getHandleInvalid(self) -> str:
        return self.getOrDefault(self.handleInvalid)

    def setHandleInvalid(self, value: str) -> Self:
        return self._set(handleInvalid=value)

    def setFeaturesCol(self, value: str) -> Self:
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)

    def _usable_rows(self, df: DataFrame, error_reason: Column) -> DataFrame:
        """Return the valid rows. If ``handleInvalid`` is 'error', an invalid row fails the job."""
        validate = required_valid if self.getHandleInvalid() == "error" else accepted
        return validate(df, error_reason)

    def _vectors(self, df: DataFrame, width: int) -> Column:
        """Convert valid features to the representation the model uses for scoring."""
        return as_array(df, self.getFeaturesCol(), width)

    def _rows_to_score(
        self, df: DataFrame, width: int, *, non_negative: bool
    ) -> tuple[DataFrame, Column]:
        """Return the rows to score and their feature vector column.

        If ``handleInvalid`` is 'keep', invalid rows are retained with a null vector.
        """
        features_col = self.getFeaturesCol()
        error_reason = vector_error(df, features_col, width, non_negative=non_negative)
        vectors = self._vectors(df, width)
        if self.getHandleInvalid() == "keep":
            return df, when(error_reason.isNull(), vectors)
        return self._usable_rows(df, error_reason), vectors


class StoredModel(Model, MLReadable, MLWritable):
    """Base class for models saved as params and one Parquet table, standalone or in a pipeline."""

    @abstractmethod
    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model data as a DataFrame."""

    @classmethod
    @abstractmethod
    def from_frame(cls, model_df: DataFrame) -> Self:
        """Create a model with default params from a DataFrame of model data."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: StoredModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        self._model.to_frame(self.sparkSession).write.parquet(f"{path}/data")
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _ModelReader(MLReader):
    def __init__(self, model_class: type[StoredModel]) -> None:
        super().__init__()
        self._model_class = model_class

    def load(self, path: str) -> StoredModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self._model_class.from_frame(
            self.sparkSession.read.parquet(f"{path}/data")
        )
        DefaultParamsReader.getAndSetParams(model._resetUid(metadata["uid"]), metadata)
        return model
