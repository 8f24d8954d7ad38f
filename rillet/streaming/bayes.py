"""Streaming naive Bayes trainers: single-model, deduplicating and per-group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rillet.functions.validity import accepted, required_valid
from rillet.functions.vectors import quoted
from rillet.ml.naive_bayes import NaiveBayes, NaiveBayesModel
from rillet.operators.class_stats import (
    DEFAULT_SMOOTHING,
    STATS_SCHEMA,
    as_stats,
    delta_error_reason,
    fit_grouped_models,
    merge_stats,
)
from rillet.operators.features import as_sparse_points, is_wide
from rillet.operators.grouped_bayes import classify_by_group
from rillet.operators.naive_bayes import Classifier, load_classifier
from rillet.operators.sparse_bayes import as_class_stats, compute_sparse_stats
from rillet.plans.reuse import cached
from rillet.sources.stream import Stream
from rillet.storage.versioned import BatchKey, RunningTotals
from rillet.streaming.batches import MicroBatch, Sink
from rillet.streaming.live import LARGE_STATE_SETTINGS, write_stateful
from rillet.streaming.trainer import PointTrainer


class NaiveBayesTrainer(PointTrainer):
    """Trains multinomial naive Bayes. After any batch, the model equals a fit on all rows so far.

    Each state version is a full snapshot of the class statistics and their labels. An unseen label
    adds a new class.

    Args:
        estimator: Supplies the smoothing and column names, which the models inherit.
            Smoothing is applied at read time, so it can be changed at any point.
    """

    non_negative = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        num_features: int | None = None,
        estimator: NaiveBayes | None = None,
        **options,
    ) -> None:
        self.estimator = estimator or NaiveBayes()
        if num_features is None and self.estimator.isDefined("numFeatures"):
            num_features = self.estimator.getOrDefault("numFeatures")
        super().__init__(spark, path, num_features, **options)

        def merge(stats_df: DataFrame) -> DataFrame:
            return merge_stats(stats_df, self.num_features)

        self.state = RunningTotals(
            spark, f"{path}/state", STATS_SCHEMA, merge, max_folders=1
        )

    @property
    def columns(self) -> dict[str, str]:
        return {
            "label": self.estimator.getLabelCol(),
            "features": self.estimator.getFeaturesCol(),
        }

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        """Prepare valid rows, keeping a copy of wide vectors so training need not densify them."""
        features_col = self.columns["features"]
        if is_wide(valid_df, features_col, self.num_features):
            valid_df = valid_df.withColumn("_wide", col(quoted(features_col)))
        return super().prepare(valid_df)

    def learn(self, batch: MicroBatch) -> None:
        self.state.add(self._stats_of(batch.rows), batch.key)

    def merge(self, stats_df: DataFrame, chunk_id: str | None = None) -> None:
        """Merge external class statistics atomically. Any invalid row fails the whole merge."""
        if self._num_features.get() is None:
            self._settle_width(stats_df, "sums")
        validated_df = required_valid(stats_df, delta_error_reason(self.num_features))
        with self._one_batch_at_a_time:
            self.state.add(
                validated_df.to(StructType.fromDDL(STATS_SCHEMA)),
                self._chunk_key(chunk_id),
            )

    @property
    def has_model(self) -> bool:
        """Whether the model has been trained on at least one valid row."""
        return not self.state.read().isEmpty()

    def classifier(self, version: int | None = None) -> Classifier:
        """Load the classifier for a state version (the latest by default). It may be untrained."""
        stats_df = self.state.read(version)
        return load_classifier(
            stats_df, self.num_features, self.estimator.getSmoothing()
        )

    def model(self, batch_id: int | None = None) -> NaiveBayesModel:
        """Return a model snapshot after a batch (the latest by default). It is never untrained."""
        version = None if batch_id is None else self.state.version_of(batch_id)
        return self.estimator.model_of(self.classifier(version))

    def transform(self, df: DataFrame) -> DataFrame:
        """Score rows with the current model."""
        return self.model().transform(df)

    def _stats_of(self, points_df: DataFrame) -> DataFrame:
        if "_wide" not in points_df.columns:
            return as_stats(points_df)
        feature_stats_df = compute_sparse_stats(
            as_sparse_points(points_df, features="_wide")
        )
        return as_class_stats(feature_stats_df, self.num_features)


class DeduplicatingTrainer(NaiveBayesTrainer):
    """Trains on the first valid record for each id, however late its duplicates arrive.

    Seen ids are kept in the RocksDB state store without a watermark. Each batch looks up and writes
    only its own ids. This state belongs to a single stream, so static updates are rejected.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_features: int, id_col: str, **options
    ) -> None:
        super().__init__(spark, path, num_features, **options)
        self._id_col = id_col

    def problem(self, df: DataFrame) -> Column:
        return when(isnull(self._id_col), "no_id").otherwise(super().problem(df))

    def start(
        self, source: Stream | DataFrame, observers: Sequence[Sink] = ()
    ) -> StreamingQuery:
        stream = (
            Stream.of(source)
            .map(self.first_deliveries)
            .with_settings(LARGE_STATE_SETTINGS)
        )
        return super().start(stream, observers)

    def first_deliveries(self, df: DataFrame) -> DataFrame:
        """Deduplicate valid rows by id, passing invalid rows through if quarantine is enabled."""
        id_col = self._id_col

        # Spark has no map-side step for this, so deduplicate hot keys locally before the shuffle.
        def drop_local_duplicates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch[id_col].dictionary_encode().indices.to_numpy()
                yield batch.take(np.unique(ids, return_index=True)[1])

        error_reason = self._screened_problem(df)
        locally_deduped_df = accepted(df, error_reason).mapInArrow(
            drop_local_duplicates, df.schema
        )
        deduped_df = locally_deduped_df.dropDuplicates([id_col])
        return (
            deduped_df.union(df.filter(error_reason.isNotNull()))
            if self._keeps_invalid
            else deduped_df
        )

    def update(self, df: DataFrame, chunk_id: str | None = None) -> BatchKey:
        raise TypeError(
            "points are counted once per stream; deliver these rows through it"
        )

    def learn(self, batch: MicroBatch) -> None:
        write_stateful(
            batch.with_rows(self._stats_of(batch.rows)), self.state, self.state.add
        )

    def __call__(self, batch: MicroBatch, observers: Sequence[Sink] = ()) -> None:
        if not self._keeps_invalid and not observers:
            return super().__call__(batch)
        # Materialize the batch first so that its consumers do not update the state store concurrently.
        with cached(batch.rows) as cached_df:
            cached_df.count()
            return super().__call__(batch, observers)


class GroupedBayesTrainer(PointTrainer):
    """Trains a separate model for each value of the ``group`` column. Null groups are invalid."""

    non_negative = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        num_features: int,
        group: str,
        group_type: str = "bigint",
        **options,
    ) -> None:
        super().__init__(spark, path, num_features, **options)
        self.group = group
        merge = partial(merge_stats, width=num_features, by=[group])
        schema = f"{group} {group_type}, {STATS_SCHEMA}"
        self.state = RunningTotals(spark, f"{path}/state", schema, merge)

    def problem(self, df: DataFrame) -> Column:
        return when(isnull(self.group), "no_group").otherwise(super().problem(df))

    def learn(self, batch: MicroBatch) -> None:
        self.state.add(as_stats(batch.rows, [self.group]), batch.key)

    def models(self, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
        """Return all models as one DataFrame with ``n_rows, pi, theta`` per group and label."""
        return fit_grouped_models(self.state.read(), [self.group], smoothing)

    def classify(
        self, df: DataFrame, smoothing: float = DEFAULT_SMOOTHING
    ) -> DataFrame:
        """Score valid vectors with their group's model, falling back to the global model."""
        return classify_by_group(
            df, self.state.read(), self.group, self.num_features, smoothing
        )
