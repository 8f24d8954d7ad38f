"""Compare related classifiers across cross-validation folds and training batches.

Class statistics are additive, so one pass over the training data yields the models for all folds
or all points in time. A second pass then scores the same rows with multiple models at once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from rillet.operators.class_stats import (
    DEFAULT_SMOOTHING,
    compute_class_stats,
    merge_stats,
)
from rillet.operators.linear import max_local_cells
from rillet.operators.naive_bayes import Classifier, load_classifier
from rillet.plans.bounds import MAX_BATCHES, collect_bounded, collect_if_small
from rillet.plans.reuse import checkpointed, run_concurrently
from rillet.plans.small import create_empty_df, create_small_df

FOLDS_SCHEMA = (
    "smoothing double, fold int, n_tested bigint, n_correct bigint, is_best boolean"
)
CHURN_SCHEMA = "batch_id bigint, old_label double, new_label double, n_probes bigint"
AGREEMENT_SCHEMA = (
    "batch_id bigint, n_trained bigint, n_checked bigint, n_correct bigint, n_disagree bigint,"
    " max_gap double"
)

# Limits the query plan size and the models held by each task. Extra pairs need additional passes.
PAIRS_PER_PASS = 16


class ClassifierHistory:
    """Reconstructs the classifier as of each batch in a DataFrame of valid points."""

    def __init__(
        self, points: DataFrame, num_features: int, smoothing: float = DEFAULT_SMOOTHING
    ) -> None:
        self._stats = checkpointed(
            compute_class_stats(points, num_features, by=["batch_id"])
        )
        self._num_features = num_features
        self._smoothing = smoothing
        batches = collect_bounded(
            self._stats.select("batch_id").distinct(), MAX_BATCHES, "batches"
        )
        self.batch_ids: list[int] = sorted(row.batch_id for row in batches)

    def models(self, batch_ids: Sequence[int]) -> list[Classifier]:
        """Fit one model per batch ID on all rows up to and including that batch."""
        predicates = [col("batch_id") <= batch_id for batch_id in batch_ids]
        return _fit_subsets(
            self._stats, predicates, self._num_features, self._smoothing
        )


def cross_validate_smoothing(
    points: DataFrame,
    fold: Column,
    n_folds: int,
    smoothings: Sequence[float],
    num_features: int,
) -> DataFrame:
    """Evaluate every smoothing value on each fold, using a model trained on the other folds.

    ``fold`` is the zero-based fold index. ``is_best`` marks the smoothing value with the most
    correct predictions overall; ties go to the smallest value.
    """
    spark = points.sparkSession
    smoothings = sorted(set(map(float, smoothings)))
    folds_df = points.select(fold.cast("int").alias("fold"), "label", "features")
    stats = checkpointed(compute_class_stats(folds_df, num_features, by=["fold"]))
    train_filters = [col("fold") != fold_id for fold_id in range(n_folds)]
    predictions = [[lit(None).cast("double")] for _ in smoothings]
    for fold_id, model in enumerate(
        _fit_subsets(stats, train_filters, num_features, DEFAULT_SMOOTHING)
    ):
        test_features = when(col("fold") == fold_id, col("features"))
        for i, smoothing in enumerate(smoothings if model.is_trained else []):
            result_col = f"_fold{fold_id}_{i}"
            smoothed = model.with_smoothing(smoothing)
            folds_df = smoothed.with_result(
                folds_df, result_col, test_features, ["predicted_label"]
            )
            predictions[i].append(col(f"{result_col}.predicted_label"))

    n_correct = [
        count_if(coalesce(*fold_cols) == col("label")) for fold_cols in predictions
    ]
    counts_df = folds_df.groupBy("fold").agg(
        count("*").alias("n"), array(*n_correct).alias("hits")
    )
    fold_counts = collect_bounded(counts_df, n_folds, "folds")
    best_index = int(np.argmax(np.sum([row.hits for row in fold_counts], axis=0)))
    report = [
        (smoothing, row.fold, row.n, row.hits[i], i == best_index)
        for i, smoothing in enumerate(smoothings)
        for row in fold_counts
    ]
    return create_small_df(spark, report, FOLDS_SCHEMA)


def compute_prediction_churn(
    probes: DataFrame, history: ClassifierHistory
) -> DataFrame:
    """Count predicted label transitions on valid ``probes`` between consecutive batches' models."""
    churn_dfs = []
    for offset in range(1, len(history.batch_ids), PAIRS_PER_PASS):
        batch_ids = history.batch_ids[offset - 1 : offset + PAIRS_PER_PASS]
        models = history.models(batch_ids)
        pairs = dict(zip(batch_ids[1:], zip(models, models[1:])))
        scored_df = _predict_with_model_pairs(
            probes.select("features"), pairs, "old_label", "new_label"
        )
        counts_df = scored_df.groupBy("batch_id", "old_label", "new_label").count()
        churn_dfs.append(counts_df.withColumnRenamed("count", "n_probes"))
    return reduce(
        DataFrame.unionByName,
        churn_dfs,
        create_empty_df(probes.sparkSession, CHURN_SCHEMA),
    )


def compute_snapshot_agreement(
    points: DataFrame,
    history: ClassifierHistory,
    load_snapshot: Callable[[int], Classifier],
) -> DataFrame:
    """Compare each batch's snapshot with the model refit from ``history``.

    Both are evaluated on the last batch's points. For each batch, reports the training and
    evaluation row counts, the snapshot's correct prediction count, the number of rows on which the
    models disagree, and the maximum absolute difference between their parameters.
    """
    spark, report = points.sparkSession, []
    for offset in range(0, len(history.batch_ids), PAIRS_PER_PASS):
        batch_ids = history.batch_ids[offset : offset + PAIRS_PER_PASS]
        snapshots = run_concurrently(
            spark, *[partial(load_snapshot, batch_id) for batch_id in batch_ids]
        )
        pairs = dict(zip(batch_ids, zip(snapshots, history.models(batch_ids))))
        eval_df = points.filter(col("batch_id") == history.batch_ids[-1])
        scored_df = _predict_with_model_pairs(
            eval_df.select("label", "features"), pairs, "own", "fresh"
        )
        counts_df = scored_df.groupBy("batch_id").agg(
            count("*"), count_if(expr("own = label")), count_if(expr("own != fresh"))
        )
        for batch_id, *metrics in collect_bounded(counts_df, len(pairs), "batches"):
            snapshot_model, refit_model = pairs[batch_id]
            max_diff = max_parameter_diff(spark, snapshot_model, refit_model)
            report.append(
                (batch_id, int(snapshot_model.n_rows.sum()), *metrics, max_diff)
            )
    return create_small_df(spark, report, AGREEMENT_SCHEMA)


def max_parameter_diff(
    spark: SparkSession, one: Classifier, other: Classifier
) -> float:
    """Return the maximum absolute difference between two models' log priors or log likelihoods."""
    if one.labels != other.labels:
        return float("inf")
    if one.is_small(spark) and other.is_small(spark):
        left, right = (
            np.column_stack([model.pi, model.theta]) for model in (one, other)
        )
        diff_mask = left != right
        return float(np.abs(left[diff_mask] - right[diff_mask]).max(initial=0.0))
    left, right = (
        model.to_frame(spark).select(
            "label", array_append("theta", col("pi")).alias(name)
        )
        for model, name in ((one, "ours"), (other, "theirs"))
    )
    abs_diffs = expr("zip_with(ours, theirs, (a, b) -> if(a = b, 0D, abs(a - b)))")
    return left.join(right, "label").agg(F.max(array_max(abs_diffs))).first()[0]


def _fit_subsets(
    stats: DataFrame, predicates: Sequence[Column], num_features: int, smoothing: float
) -> list[Classifier]:
    """Fit one model per predicate on the matching statistics, aggregated in a single pass."""
    spark = stats.sparkSession
    model_ids = range(len(predicates))
    membership_flags = array(*predicates).cast("array<boolean>")
    exploded_df = stats.select(
        "*", posexplode(membership_flags).alias("model", "is_member")
    )
    merged_df = merge_stats(exploded_df.filter("is_member"), num_features, by=["model"])
    rows = collect_if_small(merged_df, max_local_cells(spark) // (num_features + 2))
    if rows is not None:
        subsets = (
            [row for row in rows if row.model == model_id] for model_id in model_ids
        )
        return [
            Classifier.from_rows(subset, num_features, smoothing) for subset in subsets
        ]
    merged_df = checkpointed(merged_df)
    subsets = (merged_df.filter(col("model") == model_id) for model_id in model_ids)
    return [load_classifier(subset, num_features, smoothing) for subset in subsets]


def _predict_with_model_pairs(
    rows: DataFrame,
    pairs: Mapping[int, tuple[Classifier, Classifier]],
    left_col: str,
    right_col: str,
) -> DataFrame:
    """Return one row per input row and ``batch_id``, with both models' predicted labels."""
    predictions: dict[Classifier, Column] = {}
    for model in dict.fromkeys(model for pair in pairs.values() for model in pair):
        result_col = f"_model{len(predictions)}"
        rows = model.with_result(rows, result_col, col("features"), ["predicted_label"])
        predictions[model] = col(f"{result_col}.predicted_label")
    prediction_structs = [
        struct(
            lit(batch_id).cast("long").alias("batch_id"),
            predictions[left_model].alias(left_col),
            predictions[right_model].alias(right_col),
        )
        for batch_id, (left_model, right_model) in pairs.items()
    ]
    return rows.select("*", inline(array(*prediction_structs)))
