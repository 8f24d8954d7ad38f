"""Mini-batch k-means on a stream of high-dimensional sparse vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from rillet.functions.validity import vector_error
from rillet.functions.vectors import as_indices_and_values
from rillet.operators.sparse_bayes import (
    as_sparse_stats,
    merge_sparse_stats,
    explode_sparse_entries,
    sparse_stats_schema,
)
from rillet.operators.sparse_kmeans import SparseCenters
from rillet.storage.settings import ImmutableSetting
from rillet.storage.versioned import BatchKey, RunningTotals
from rillet.streaming.batches import MicroBatch
from rillet.streaming.kmeans import INIT_BATCH_KEY
from rillet.streaming.trainer import Trainer


class SparseKMeansTrainer(Trainer):
    """Clusters the vectors in ``features``. Each version of the state holds all centers."""

    def __init__(
        self, spark: SparkSession, path: str, num_features: int, **options
    ) -> None:
        super().__init__(spark, path, **options)
        self.num_features: int = ImmutableSetting(spark, path, "num_features").fix(
            num_features
        )
        schema = sparse_stats_schema("int")
        self.state = RunningTotals(
            spark, f"{path}/state", schema, merge_sparse_stats, 1
        )

    def start_from_first(self, points_df: DataFrame, k: int, order_col: str) -> None:
        """Seed centers of weight 1 from the first ``k`` valid points, unless already initialized."""
        seeds_df = points_df.select(order_col, "features").orderBy(order_col).limit(k)
        cluster_id = row_number().over(Window.orderBy(order_col)) - 1
        self._add(seeds_df.withColumn("prediction", cluster_id), INIT_BATCH_KEY)

    def problem(self, df: DataFrame) -> Column:
        return vector_error(df, "features", self.num_features)

    def learn(self, batch: MicroBatch) -> None:
        if not self.state.has(batch.key):
            self._add(self.model().transform(batch.rows.select("features")), batch.key)

    def model(self) -> SparseCenters:
        """Return an immutable snapshot of the current centers."""
        return SparseCenters(self.state.read())

    def _add(self, assigned_df: DataFrame, batch_key: BatchKey) -> None:
        sparse_df = assigned_df.withColumn(
            "listed", as_indices_and_values(assigned_df, "features")
        )
        entries_df = explode_sparse_entries(
            sparse_df.selectExpr("prediction AS label", "listed.*"), ["label"]
        )
        self.state.add(as_sparse_stats(entries_df), batch_key)
