"""Classifier training monitors that evaluate each batch against the model from before that batch."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from rillet.operators.class_stats import compute_class_stats, drift
from rillet.operators.classifier_metrics import ACCURACY_SCHEMA, accuracy_and_loss
from rillet.plans.reuse import checkpointed, run_concurrently
from rillet.plans.small import create_arrow_table
from rillet.storage.versioned import VersionedTable
from rillet.streaming.batches import MicroBatch
from rillet.streaming.bayes import NaiveBayesTrainer
from rillet.streaming.sinks import TableSink

DRIFT_SCHEMA = "label double, n_rows bigint, n_before bigint, divergence double"


class PrequentialMonitor(TableSink):
    """A trainer observer that evaluates the model on each batch before training on it.

    Once a trained model exists, it writes one metrics row for each batch that has valid rows.
    """

    schema = f"batch_id bigint, {ACCURACY_SCHEMA}"

    def __init__(self, trainer: NaiveBayesTrainer, path: str) -> None:
        super().__init__(trainer.spark, path)
        self._trainer = trainer

    def output(self, batch: MicroBatch) -> pa.Table:
        classifier = self._trainer.classifier(
            self._trainer.state.version_before(batch.key)
        )
        if not classifier.is_trained:
            return create_arrow_table([], self.schema)
        metrics = accuracy_and_loss(batch.rows, classifier).first()
        return create_arrow_table(
            [(batch.batch_id, *metrics)] if metrics.n_rows else [], self.schema
        )


class DriftMonitoringTrainer(NaiveBayesTrainer):
    """A trainer that also logs each batch's per-class divergence from the model to ``drift``.

    Class statistics are computed in one pass and used for both training and drift monitoring.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_features: int, **options
    ) -> None:
        super().__init__(spark, path, num_features, **options)
        self.drift = VersionedTable(spark, f"{path}/drift", DRIFT_SCHEMA)

    def learn(self, batch: MicroBatch) -> None:
        batch_stats_df = checkpointed(
            compute_class_stats(batch.rows, self.num_features)
        )
        previous_stats_df = self.state.read(self.state.version_before(batch.key))
        drift_df = drift(
            batch_stats_df, previous_stats_df, self.estimator.getSmoothing()
        )
        run_concurrently(
            self.spark,
            lambda: self.drift.append(drift_df, batch.key),
            lambda: self.state.add(batch_stats_df, batch.key),
        )
