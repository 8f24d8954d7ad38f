"""Online serving of probes (inference requests) from a model that another stream is training."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from rillet.errors import UntrainedModelError
from rillet.functions.validity import accepted, rejected, vector_error
from rillet.functions.vectors import as_array
from rillet.plans.reuse import run_concurrently
from rillet.plans.small import create_arrow_table
from rillet.sources.stream import Stream
from rillet.storage.versioned import BatchKey, VersionedTable
from rillet.streaming.batches import MicroBatch, run_to_end, start_sink
from rillet.streaming.bayes import NaiveBayesTrainer
from rillet.streaming.trainer import PointTrainer

POLL_SECONDS = 0.05

# Maps a probe batch id to the version of the trainer's state used to serve that batch.
VersionSelector = Callable[[int], int]


class ProbeServer(ABC):
    """Serves each batch of probes from a single committed version of a trainer's state.

    Every probe is written exactly once, to either ``answers`` or ``quarantine``. The version is
    recorded before either write, so a replayed batch is served from the same version.
    """

    answer_schema: str

    def __init__(
        self, trainer: PointTrainer, path: str, key: str, key_type: str = "bigint"
    ) -> None:
        self.trainer = trainer
        self.key = key
        self._path = path
        self._schema = f"{key} {key_type}, {self.answer_schema}"
        self.answers = VersionedTable(trainer.spark, f"{path}/answers", self._schema)
        self.quarantine = VersionedTable(trainer.spark, f"{path}/quarantine")
        self._versions_used = VersionedTable(trainer.spark, f"{path}/versions_used")

    @abstractmethod
    def answer(self, probes: DataFrame, version: int) -> DataFrame:
        """Return results for valid probes. Raise ``UntrainedModelError`` for an empty version."""

    def start(
        self, probes: Stream | DataFrame, select_version: VersionSelector | None = None
    ) -> StreamingQuery:
        """Start serving, by default from the latest version at the time of each batch."""
        stream = Stream.of(probes)
        select_version = select_version or (lambda batch_id: self.trainer.state.version)
        checkpoint_path = f"{self._path}/checkpoints/{stream.name}"
        return start_sink(
            stream, lambda batch: self._process(batch, select_version), checkpoint_path
        )

    def run_in_step(self, training: Stream, probes: Stream) -> None:
        """Train and serve concurrently on two replayed streams that share batch ids.

        A probe batch sees exactly the training batches whose id is at most its own.
        """
        training_query = self.trainer.start(training)
        try:
            run_to_end(
                training_query,
                self.start(probes, self._in_step(training, training_query)),
            )
        finally:
            training_query.stop()

    def _in_step(self, training: Stream, query: StreamingQuery) -> VersionSelector:
        state = self.trainer.state

        def wait_for_version(batch_id: int) -> int:
            n_required = sum(
                training_id <= batch_id for training_id in training.batch_ids
            )
            while True:
                is_training = query.isActive
                if not n_required or state.has(BatchKey(query.id, n_required - 1)):
                    return state.version_before(BatchKey(query.id, n_required))
                if not is_training:
                    raise RuntimeError(
                        f"training stopped before it reached batch {batch_id}"
                    )
                time.sleep(POLL_SECONDS)

        return wait_for_version

    def _process(self, batch: MicroBatch, select_version: VersionSelector) -> None:
        if not self._versions_used.has(batch.key):
            version_record = create_arrow_table(
                [(select_version(batch.batch_id),)], "version bigint"
            )
            self._versions_used.append(version_record, batch.key)
        log_version = self._versions_used.version_before(batch.key) + 1
        model_version = self._versions_used.read_small(log_version)[0]["version"]

        num_features = self.trainer.num_features
        features_col = self.trainer.columns["features"]
        non_negative = self.trainer.non_negative
        error = vector_error(
            batch.rows, features_col, num_features, non_negative=non_negative
        )
        valid_df = accepted(batch.rows, error)
        try:
            probes = valid_df.select(
                self.key,
                as_array(valid_df, features_col, num_features).alias("features"),
            )
            results = self.answer(probes, model_version)
        except UntrainedModelError:
            results, error = create_arrow_table([], self._schema), coalesce(
                error, lit("no_model")
            )
        run_concurrently(
            self.trainer.spark,
            lambda: self.answers.append(results, batch.key),
            lambda: self.quarantine.append(rejected(batch.rows, error), batch.key),
        )


class LatestModelScorer(ProbeServer):
    """Scores probes with a ``NaiveBayesTrainer``'s model and reports its last training batch id."""

    answer_schema = "model_batch_id bigint, prediction double, predicted_label double, probability double"

    def __init__(
        self, trainer: NaiveBayesTrainer, path: str, key: str, key_type: str = "bigint"
    ) -> None:
        super().__init__(trainer, path, key, key_type)
        self._classifier = lru_cache(maxsize=2)(trainer.classifier)

    def answer(self, probes: DataFrame, version: int) -> DataFrame:
        model_batch_id = self._last_batch_with_rows(version)
        output_cols = ["class_index", "predicted_label", "probability"]
        scored_df = self._classifier(version).score(probes, output_cols)
        return scored_df.select(
            self.key,
            lit(model_batch_id).cast("long").alias("model_batch_id"),
            col("class_index").cast("double").alias("prediction"),
            "predicted_label",
            "probability",
        )

    def _last_batch_with_rows(self, version: int) -> int | None:
        def count_training_rows(version: int) -> int:
            return self._classifier(version).n_rows.sum()

        while version > 1 and count_training_rows(version - 1) == count_training_rows(
            version
        ):
            version -= 1
        return self.trainer.state.commit(version).batch_id


class LiveTokenLookup(ProbeServer):
    """Looks up probes in a ``TokenCountTrainer``'s token counts."""

    answer_schema = "label double, token_counts array<bigint>, label_total bigint"

    def answer(self, probes: DataFrame, version: int) -> DataFrame:
        counts = self.trainer.live.snapshot(version)
        counts.require_trained()
        return counts.lookup(probes, [self.key])
