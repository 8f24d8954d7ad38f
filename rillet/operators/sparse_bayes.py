"""Naive Bayes for high-dimensional sparse vectors, with statistics kept in a distributed table.

Vectors are aggregated as *entries*: one ``feature_index, value`` row per non-zero element.
Statistics have one ``label, feature_index, n_rows, feature_sum`` row per observed label and
feature pair. The row with ``feature_index`` -1 holds the label's row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from rillet.functions.text import hash_bucket, extract_words
from rillet.functions.vectors import log_or_minus_infinity
from rillet.operators.class_stats import DEFAULT_SMOOTHING, checked_smoothing
from rillet.operators.linear import load_cells
from rillet.operators.naive_bayes import Classifier
from rillet.operators.posterior import (
    PREDICTION_OUTPUTS,
    SUMMATION_TOLERANCE,
    log_priors,
)
from rillet.plans.aggregates import collect_dense
from rillet.plans.bounds import MAX_CLASSES, collect_bounded
from rillet.plans.reuse import checkpointed
from rillet.plans.small import create_small_df

ROW_MARKER = -1


def sparse_stats_schema(label_type: str) -> str:
    return f"label {label_type}, feature_index int, n_rows bigint, feature_sum double"


def explode_sparse_entries(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode valid ``indices, vals`` rows into non-zero entries, plus one marker entry per row."""
    entries_with_marker = arrays_zip(
        concat(array(lit(ROW_MARKER)), "indices").alias("feature_index"),
        concat(array(lit(0.0)), "vals").alias("value"),
    )
    entries_df = df.select(*keep_cols, inline(entries_with_marker))
    return entries_df.filter((col("value") != 0) | (col("feature_index") == ROW_MARKER))


def explode_word_entries(
    df: DataFrame, keep_cols: Sequence[str], text_col: str, num_buckets: int
) -> DataFrame:
    """Explode text into one entry per word, hashed into ``num_buckets``, plus the row marker."""
    words_df = df.select(
        *keep_cols, explode(array_append(extract_words(text_col), None)).alias("_word")
    )
    index = coalesce(hash_bucket(col("_word"), num_buckets), lit(ROW_MARKER))
    value = isnotnull("_word").cast("double")
    return words_df.select(
        *keep_cols, index.alias("feature_index"), value.alias("value")
    )


def vectorize_text(text_col: str, num_buckets: int) -> Column:
    """Hash text into ``indices, vals`` sorted by index, matching ``explode_word_entries``."""

    def with_counts(indices: Column) -> Column:
        ones = array_repeat(lit(1.0), size(indices))
        return struct(indices.alias("indices"), ones.alias("vals"))

    hashed_words = transform(
        extract_words(text_col), lambda word: hash_bucket(word, num_buckets)
    )
    return transform(array(sort_array(hashed_words)), with_counts)[0]


def as_sparse_stats(entries_df: DataFrame) -> DataFrame:
    """Convert each labeled entry to a statistics row for merging."""
    return entries_df.selectExpr(
        "label", "feature_index", "1L AS n_rows", "value AS feature_sum"
    )


def merge_sparse_stats(stats: DataFrame) -> DataFrame:
    """Sum statistics by label and feature."""
    return stats.groupBy("label", "feature_index").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("feature_sum").alias("feature_sum")
    )


def compute_sparse_stats(df: DataFrame) -> DataFrame:
    """Compute sparse statistics from valid ``label, indices, vals`` rows."""
    return merge_sparse_stats(as_sparse_stats(explode_sparse_entries(df, ["label"])))


def fit_sparse_classifier(
    points: DataFrame, num_features: int, classes: Sequence[float] = ()
) -> Classifier:
    """Fit a model on valid ``label, indices, vals`` rows, including ``classes`` with no rows."""
    zero_stats = [(label, ROW_MARKER, 0, 0.0) for label in classes]
    zero_stats_df = create_small_df(
        points.sparkSession, zero_stats, sparse_stats_schema("double")
    )
    stats = checkpointed(compute_sparse_stats(points).unionByName(zero_stats_df))
    return SparseClassifier.from_stats(stats, num_features).to_classifier()


def as_class_stats(stats: DataFrame, width: int) -> DataFrame:
    """Convert merged sparse statistics to one dense ``label, n_rows, sums`` row per class."""
    sums = collect_dense("feature_index", "feature_sum", width).alias("sums")
    return stats.groupBy("label").agg(label_rows(), sums)


def label_rows() -> Column:
    """Aggregate a label's statistics into its row count."""
    return F.sum(when(col("feature_index") == ROW_MARKER, col("n_rows"))).alias(
        "n_rows"
    )


@dataclass(frozen=True, eq=False)
class SparseClassifier:
    """A model backed by a sparse statistics table. Only per-class totals are kept on the driver."""

    stats: DataFrame
    labels: list
    n_rows: np.ndarray
    totals: np.ndarray
    num_features: int
    smoothing: float
    ignores_unseen: bool

    @classmethod
    def from_stats(
        cls,
        stats: DataFrame,
        num_features: int | None,
        smoothing: float = DEFAULT_SMOOTHING,
    ) -> SparseClassifier:
        """Build a model from ``stats``, which is read repeatedly, so store or checkpoint it first.

        If ``num_features`` is None, the vocabulary consists of the features seen in training,
        and scoring ignores out-of-vocabulary features.
        """
        summary_df = stats.groupBy("label").agg(
            label_rows(), F.sum("feature_sum").alias("total")
        )
        classes = sorted(collect_bounded(summary_df, MAX_CLASSES, "classes"))
        vocab_df = (
            stats.filter(col("feature_index") != ROW_MARKER)
            .select("feature_index")
            .distinct()
        )
        return cls(
            stats=stats,
            labels=[row.label for row in classes],
            n_rows=np.array([row.n_rows for row in classes]),
            totals=np.array([row.total for row in classes]),
            num_features=vocab_df.count() if num_features is None else num_features,
            smoothing=checked_smoothing(smoothing),
            ignores_unseen=num_features is None,
        )

    @property
    def pi(self) -> np.ndarray:
        return log_priors(self.n_rows, self.smoothing)

    def classes(self) -> DataFrame:
        """Return ``class_index, n_rows, pi, total, log_mass`` for each label.

        The class count is bounded, so the result is marked for broadcast.
        """
        columns = {
            "label": pa.array(self.labels, None if self.labels else pa.float64()),
            "class_index": np.arange(len(self.labels), dtype=np.int32),
            "n_rows": self.n_rows if self.labels else np.zeros(0, np.int64),
            "pi": self.pi,
            "total": self.totals,
            "log_mass": self._log_mass,
        }
        return broadcast(self.stats.sparkSession.createDataFrame(pa.table(columns)))

    def to_frame(self) -> DataFrame:
        """Return the model table. Each label's index -1 row applies to all its unseen features."""
        theta = log_or_minus_infinity(col("feature_sum") + self.smoothing) - col(
            "log_mass"
        )
        joined_df = self.stats.drop("n_rows").join(self.classes(), "label")
        return joined_df.select(
            "label",
            "feature_index",
            "n_rows",
            "feature_sum",
            "pi",
            theta.alias("theta"),
        )

    def to_classifier(self, tolerance: float = 0.0) -> Classifier:
        """Build a ``Classifier`` for scoring that stores only the non-zero sums of each class."""
        cells_df = self.stats.withColumnRenamed("feature_sum", "value")
        return Classifier(
            labels=self.labels,
            num_features=self.num_features,
            cells=load_cells(cells_df, self.labels),
            tolerance=tolerance,
            n_rows=self.n_rows,
            totals=self.totals,
            smoothing=self.smoothing,
            ignores_unseen=self.ignores_unseen,
        )

    def score(
        self, df: DataFrame, outputs: Sequence[str] = PREDICTION_OUTPUTS
    ) -> DataFrame:
        """Replace ``features``, a struct of ``indices, vals``, with the requested outputs."""
        return (
            self.to_classifier(SUMMATION_TOLERANCE).score(df, outputs).drop("features")
        )

    def top_features(self, top_k: int) -> DataFrame:
        """Return the ``top_k`` features of each label, ranked by one-vs-rest ``lift``."""
        label_sum = col("feature_sum")
        rest_sum = (
            F.sum(label_sum).over(Window.partitionBy("feature_index")) - label_sum
        )
        ratio = try_divide(label_sum + self.smoothing, rest_sum + self.smoothing)
        rank_window = Window.partitionBy("label").orderBy(
            desc("ratio"), "feature_index"
        )
        # The filter on row_number makes each task keep only its top rows before the shuffle.
        top_df = (
            self.stats.filter(label_sum > 0)
            .withColumn("ratio", coalesce(ratio, lit(math.inf)))
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= top_k)
        )
        prior_mass = self.num_features * self.smoothing
        rest_total = float(self.totals.sum()) - col("total")
        lift = col("ratio") * (rest_total + prior_mass) / (col("total") + prior_mass)
        return top_df.join(self.classes(), "label").select(
            "label", "place", "feature_index", "feature_sum", lift.alias("lift")
        )

    @property
    def _log_mass(self) -> np.ndarray:
        smoothed_totals = self.totals + self.num_features * self.smoothing
        return np.log(np.where(smoothed_totals > 0, smoothed_totals, 1.0))
