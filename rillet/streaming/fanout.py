"""Fan-out of a labeled point stream to three consumers, with reconciliation metrics."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from rillet.operators.class_stats import total
from rillet.operators.features import filter_valid_points
from rillet.operators.tokens import TOKEN_KEY
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import cached, run_concurrently
from rillet.plans.small import create_arrow_table
from rillet.streaming.batches import MicroBatch, fan_out
from rillet.streaming.bayes import NaiveBayesTrainer
from rillet.streaming.sinks import DistinctCountSink, TableSink
from rillet.streaming.tokens import TokenCountTrainer


class ReconciledFanOut(TableSink):
    """Sends each batch's valid points to a classifier, a token counter and a distinct counter.

    Each consumer commits to its own table under the batch key. After a failure, consumers that
    already committed the batch skip it and the others process it. Only then is a row of metrics
    from all three tables appended to this sink's ``table``.
    """

    schema = (
        "batch_id bigint, n_rows bigint, n_distinct bigint, n_classes int, model_rows bigint,"
        " feature_total double, token_entries bigint, token_total bigint"
    )

    def __init__(self, spark: SparkSession, path: str, num_features: int) -> None:
        super().__init__(spark, f"{path}/reconciliation")
        self._num_features = num_features
        self.classifier = NaiveBayesTrainer(spark, f"{path}/classifier", num_features)
        self.tokens = TokenCountTrainer(spark, f"{path}/tokens", num_features)
        self.distinct = DistinctCountSink(spark, f"{path}/distinct", report=None)

    def output(self, batch: MicroBatch) -> pa.Table:
        valid_df = filter_valid_points(
            batch.rows, self._num_features, non_negative=True
        )
        train = fan_out(self.classifier.learn, self.tokens.learn)
        with cached(valid_df.select("label", "features")) as points_df:
            # Run one consumer first to populate the cache. If started concurrently, each would
            # read the same input on a different executor.
            self.distinct(batch.with_rows(points_df))
            train(batch.with_rows(points_df))
        (batch_metrics,) = self.distinct.table.read_small()
        class_metrics_df = self.classifier.state.read().agg(
            count("*"), F.sum("n_rows"), F.sum(total("sums"))
        )
        class_metrics, token_metrics = run_concurrently(
            self.table.spark, class_metrics_df.first, self._token_figures
        )
        cumulative_metrics = [
            metric or 0 for metric in (*class_metrics, *token_metrics)
        ]
        return create_arrow_table(
            [(*batch_metrics.values(), *cumulative_metrics)], self.schema
        )

    def _token_figures(self) -> tuple[int, int]:
        """Return the token table's entry count and total, combining this batch with prior state.

        Only this batch's tokens are merged by key. The rest are summed map-side as a single group.
        """
        state = self.tokens.state
        key_cols = ["label", *TOKEN_KEY]
        token_total = coalesce(F.sum("token_count"), lit(0))
        latest_commit = state.commit()
        batch_df = state.read_added(latest_commit.version)
        n_batch_keys, batch_total = batch_df.agg(count("*"), token_total).first()
        if latest_commit.n_folders == 1:
            # The first batch and any batch that compacts the table both write a full snapshot.
            return n_batch_keys, batch_total

        previous_df = state.read_parts(latest_commit.version - 1)
        batch_keys_df = batch_df.select(*key_cols, lit(True).alias("is_own"))
        joined_df = lookup_join(
            previous_df, batch_keys_df, key_cols, row_bytes=32, max_rows=n_batch_keys
        )
        matched_key = when(col("is_own"), struct(*key_cols))
        n_matched_keys, previous_total = joined_df.agg(
            count_distinct(matched_key), token_total
        ).first()
        n_previous_keys = self._previous().get("token_entries", 0)
        return (
            n_previous_keys + n_batch_keys - n_matched_keys,
            previous_total + batch_total,
        )
