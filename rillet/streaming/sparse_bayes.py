"""Table-backed naive Bayes trainers for high-dimensional sparse vectors and raw text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from rillet.functions.validity import label_error, sparse_vector_error
from rillet.operators.class_stats import DEFAULT_SMOOTHING
from rillet.operators.sparse_bayes import (
    SparseClassifier,
    as_sparse_stats,
    merge_sparse_stats,
    explode_sparse_entries,
    sparse_stats_schema,
    explode_word_entries,
    vectorize_text,
)
from rillet.plans.reuse import spread
from rillet.storage.settings import ImmutableSetting
from rillet.storage.versioned import RunningTotals
from rillet.streaming.batches import MicroBatch
from rillet.streaming.trainer import Trainer


class SparseBayesTrainer(Trainer):
    """Trains on sparse ``label, indices, vals`` rows. A batch writes only the entries it updates."""

    def __init__(
        self, spark: SparkSession, path: str, num_features: int, **options
    ) -> None:
        super().__init__(spark, path, **options)
        self.num_features: int = ImmutableSetting(spark, path, "num_features").fix(
            num_features
        )
        schema = sparse_stats_schema("double")
        self.state = RunningTotals(spark, f"{path}/state", schema, merge_sparse_stats)

    def problem(self, df: DataFrame) -> Column:
        indices, values = col("indices"), col("vals")
        features_error = sparse_vector_error(
            indices, values, self.num_features, non_negative=True
        )
        return coalesce(label_error(), features_error)

    def prepare(self, valid_df: DataFrame) -> DataFrame:
        return valid_df.withColumn("label", col("label").cast("double"))

    def learn(self, batch: MicroBatch) -> None:
        self.state.add(
            as_sparse_stats(explode_sparse_entries(batch.rows, ["label"])), batch.key
        )

    def classifier(self, smoothing: float = DEFAULT_SMOOTHING) -> SparseClassifier:
        return SparseClassifier.from_stats(
            self.state.read(), self.num_features, smoothing
        )


class TextBayesTrainer(Trainer):
    """Trains on rows with a string ``label`` and a ``text`` column, using an open vocabulary.

    Words are hashed into ``num_buckets`` features, which bounds the model size for any vocabulary.
    The bucket count is stored with the model, so inference and training hash text the same way.
    """

    DEFAULT_BUCKETS = 1 << 20

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int | None = None, **options
    ) -> None:
        super().__init__(spark, path, **options)
        setting = ImmutableSetting(spark, path, "buckets")
        self.buckets: int = setting.fix(num_buckets) or setting.fix(
            self.DEFAULT_BUCKETS
        )
        schema = sparse_stats_schema("string")
        self.state = RunningTotals(spark, f"{path}/state", schema, merge_sparse_stats)

    def problem(self, df: DataFrame) -> Column:
        return when(isnull("label"), "bad_label").when(isnull("text"), "no_text")

    def learn(self, batch: MicroBatch) -> None:
        entries_df = explode_word_entries(
            spread(batch.rows), ["label"], "text", self.buckets
        )
        self.state.add(as_sparse_stats(entries_df), batch.key)

    def classify(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        smoothing: float = DEFAULT_SMOOTHING,
    ) -> DataFrame:
        """Return ``key_cols``, ``predicted_label`` and ``probability`` for each non-null text."""
        classifier = SparseClassifier.from_stats(self.state.read(), None, smoothing)
        features = vectorize_text("text", self.buckets).alias("features")
        return classifier.score(
            spread(df.dropna(subset="text")).select(*key_cols, features)
        )
