"""Tune a binary classifier's smoothing parameter by ROC AUC."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.ml.naive_bayes import NaiveBayes
from rillet.plans.bounds import collect_bounded
from rillet.plans.reuse import run_concurrently

MAX_FOLDS = 1000


def evaluate_smoothings(
    estimator: NaiveBayes, points: DataFrame, fold: Column, smoothings: Sequence[float]
) -> dict[float, float]:
    """Return the exact ROC AUC for each smoothing value, averaged over held-out folds.

    Labels must be 0 or 1. Results match ``CrossValidator``, except that single-class folds are
    excluded from the mean because their ROC curve is undefined. Raises ``ValueError`` if no fold
    contains both classes.
    """
    spark = points.sparkSession
    label_col = estimator.getLabelCol()
    has_both_classes = (F.min(label_col) < F.max(label_col)).alias("is_mixed")
    valid_folds_df = (
        points.groupBy(fold.alias("fold")).agg(has_both_classes).filter("is_mixed")
    )
    fold_ids = sorted(
        row.fold for row in collect_bounded(valid_folds_df, MAX_FOLDS, "folds")
    )
    if not fold_ids:
        raise ValueError("no fold holds both classes")
    param_grid = (
        ParamGridBuilder().addGrid(estimator.smoothing, list(smoothings)).build()
    )

    def compute_auc(scored_df: DataFrame) -> float:
        columns = {
            "labelCol": label_col,
            "rawPredictionCol": estimator.getProbabilityCol(),
        }
        return BinaryClassificationEvaluator(numBins=0, **columns).evaluate(scored_df)

    def evaluate_fold(test_fold: int) -> list[float]:
        models = estimator.fit(points.filter(fold != test_fold), param_grid)
        scored_dfs = (
            model.transform(points.filter(fold == test_fold)) for model in models
        )
        return run_concurrently(spark, *[partial(compute_auc, df) for df in scored_dfs])

    fold_aucs = run_concurrently(
        spark, *[partial(evaluate_fold, fold_id) for fold_id in fold_ids]
    )
    return dict(zip(map(float, smoothings), np.mean(fold_aucs, axis=0).tolist()))
