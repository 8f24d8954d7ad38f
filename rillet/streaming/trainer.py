"""Trainer base classes: validation, quarantine and exactly-once training on micro-batches."""

from __future__ import annotations

import hashlib
import itertools
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import StreamingQuery

from rillet.errors import TrainerBusyError
from rillet.functions.validity import accepted, point_error, rejected
from rillet.operators.features import as_labeled_points, infer_num_features
from rillet.plans.reuse import run_concurrently
from rillet.sources.stream import DEFAULT_NAME, Stream
from rillet.storage.settings import ImmutableSetting
from rillet.storage.versioned import BatchKey, VersionedTable
from rillet.streaming.batches import MicroBatch, Sink, run_to_end, start_sink

CHUNK_WRITER_ID = "chunks"


class Trainer(ABC):
    """Trains on a stream or on static chunks, persisting its state under ``path``::

        <path>/state/                 one version per batch
        <path>/quarantine/<stream>/   invalid rows with all their columns and a reason
        <path>/checkpoints/<stream>/  read progress of each stream

    A trainer keeps no essential state in memory. A new trainer on the same path resumes where
    the previous one stopped, without losing or double-counting a batch.

    Args:
        quarantine: Whether to store invalid rows. Doing so costs a second read of each batch.
        screen: An error column checked before the trainer's own validation rules, for errors
            detected in upstream steps such as parsing.
    """

    state: VersionedTable

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        quarantine: bool = True,
        screen: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._one_batch_at_a_time = threading.RLock()
        self._unnamed_chunks = map(
            partial(BatchKey, f"chunks:{uuid.uuid4()}"), itertools.count()
        )
        self._keeps_invalid = quarantine
        self._screens = [] if screen is None else [screen]
        self._problems: dict[str, Column] = {}

    @abstractmethod
    def problem(self, df: DataFrame) -> Column:
        """Return a column with each row's validation error, or null if the row is valid."""

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        """Transform valid rows into the format that ``learn`` expects."""
        return valid_df

    @abstractmethod
    def learn(self, batch: MicroBatch) -> None:
        """Update the model from the prepared rows and commit it under the batch key."""

    def __call__(self, batch: MicroBatch, observers: Sequence[Sink] = ()) -> None:
        """Process one batch as a sink. ``observers`` also receive the prepared rows."""
        error = self._screened_problem(batch.rows)
        prepared_batch = batch.with_rows(self.prepare(accepted(batch.rows, error)))
        actions = [partial(sink, prepared_batch) for sink in (self.learn, *observers)]
        if self._keeps_invalid:
            quarantine = self.quarantine(batch.source)
            actions.append(
                lambda: quarantine.append(rejected(batch.rows, error), batch.key)
            )
        with self._one_batch_at_a_time:
            run_concurrently(self.spark, *actions)

    def quarantine(self, source: str = DEFAULT_NAME) -> VersionedTable:
        """Return the named stream's quarantine table. Use ``CHUNK_WRITER_ID`` for static updates."""
        return VersionedTable(self.spark, f"{self.path}/quarantine/{source}")

    def update(self, df: DataFrame, chunk_id: str | None = None) -> BatchKey:
        """Train on a static DataFrame as one batch. Idempotent for a given ``chunk_id``."""
        with self._one_batch_at_a_time:
            batch = MicroBatch(df, self._chunk_key(chunk_id), CHUNK_WRITER_ID)
            self(batch)
        return batch.key

    def start(
        self, source: Stream | DataFrame, observers: Sequence[Sink] = ()
    ) -> StreamingQuery:
        """Start training on a stream and return the streaming query."""
        stream = Stream.of(source)
        self._refuse_if_running()
        checkpoint_path = f"{self.path}/checkpoints/{stream.name}"
        sink = partial(self, observers=observers)
        return start_sink(stream, sink, checkpoint_path, query_name=self._query_name)

    def run(self, stream: Stream, observers: Sequence[Sink] = ()) -> None:
        """Train on a bounded stream to completion. Raise an error if it is stopped early."""
        run_to_end(self.start(stream, observers))

    def _chunk_key(self, chunk_id: str | None) -> BatchKey:
        """Return a static update's batch key. Unnamed chunks share a writer to bound log entry size."""
        return (
            next(self._unnamed_chunks)
            if chunk_id is None
            else BatchKey(f"chunk:{chunk_id}")
        )

    def _screened_problem(self, df: DataFrame) -> Column:
        """Return the error column that combines ``screen`` with the trainer's own rules.

        It is cached per schema because, for a small batch, building it is slower than running it.
        """
        schema_json = df.schema.json()
        if schema_json not in self._problems:
            self._problems[schema_json] = coalesce(*self._screens, self.problem(df))
        return self._problems[schema_json]

    @property
    def _query_name(self) -> str:
        return f"train_{hashlib.sha256(self.state.path.encode()).hexdigest()[:16]}"

    def _refuse_if_running(self) -> None:
        if any(query.name == self._query_name for query in self.spark.streams.active):
            raise TrainerBusyError(f"another stream is training {self.path}")


class PointTrainer(Trainer):
    """A trainer for labeled points with feature vectors in any supported format.

    Args:
        num_features: The expected vector length, which is stored with the model. Defaults to the
            stored value, or else the most common length in the first batch that has vectors.
            If omitted, a batch whose most common length differs raises an error.
    """

    non_negative = False

    def __init__(
        self, spark: SparkSession, path: str, num_features: int | None = None, **options
    ) -> None:
        super().__init__(spark, path, **options)
        self._num_features = ImmutableSetting(spark, path, "num_features")
        self._num_features.fix(num_features)
        self._width_is_declared = num_features is not None

    @property
    def num_features(self) -> int:
        """The expected vector length. Defaults to 1 until it is known."""
        return self._num_features.get() or 1

    @property
    def columns(self) -> dict[str, str]:
        """The input column names for the label and the features."""
        return {"label": "label", "features": "features"}

    def problem(self, df: DataFrame) -> Column:
        num_features = self.num_features
        return point_error(
            df, num_features, non_negative=self.non_negative, **self.columns
        )

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        return as_labeled_points(valid_df, self.num_features, **self.columns)

    def __call__(self, batch: MicroBatch, observers: Sequence[Sink] = ()) -> None:
        self._settle_width(batch.rows, self.columns["features"])
        super().__call__(batch, observers)

    def _settle_width(self, df: DataFrame, features_col: str) -> None:
        if (
            self._width_is_declared
            or (inferred_size := infer_num_features(df, features_col)) is None
        ):
            return
        if self._num_features.get() is None:
            self._num_features.fix(inferred_size)
            self._problems.clear()
        if inferred_size != self.num_features:
            raise ValueError(
                f"most vectors of this batch have {inferred_size} elements, but {self.path} has learned"
                f" from {self.num_features}; pass num_features={self.num_features} to set such"
                " rows aside, or train a new model"
            )
