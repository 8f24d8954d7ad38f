"""Classifier evaluation metrics. Each metric takes one pass over the valid labeled points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    try_divide,
    when,
)

from rillet.functions.vectors import typed_literal
from rillet.operators.naive_bayes import Classifier
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed
from rillet.plans.small import create_empty_df

CONFUSION_SCHEMA = (
    "label double, predicted_label double, n_rows bigint, label_share double,"
    " predicted_share double"
)
ACCURACY_SCHEMA = "n_rows bigint, n_correct bigint, n_unknown bigint, log_loss double"
SWEEP_SCHEMA = (
    "label double, cutoff_pct int, true_pos bigint, false_pos bigint, false_neg bigint"
)
AUC_SCHEMA = "label double, n_pos bigint, n_neg bigint, auc double"

# Bins per unit of log odds for each refinement pass. None means one bin per distinct value.
AUC_RESOLUTIONS = (2.0**5, 2.0**16, 2.0**27, 2.0**38, 2.0**49, None)


def confusion_matrix(points: DataFrame, classifier: Classifier) -> DataFrame:
    """Count rows for each pair of true and predicted labels.

    On the diagonal, ``label_share`` is the recall and ``predicted_share`` is the precision.
    """
    if not classifier.is_trained:
        return create_empty_df(points.sparkSession, CONFUSION_SCHEMA)
    scored = classifier.score(points, ["predicted_label"])
    counts = scored.groupBy("label", "predicted_label").agg(count("*").alias("n_rows"))

    def share_within(partition_col: str) -> Column:
        return col("n_rows") / F.sum("n_rows").over(Window.partitionBy(partition_col))

    return counts.withColumns(
        {
            "label_share": share_within("label"),
            "predicted_share": share_within("predicted_label"),
        }
    )


def accuracy_and_loss(points: DataFrame, classifier: Classifier) -> DataFrame:
    """Return a single row with prediction counts and the mean log loss.

    Rows with a label unseen in training are counted in ``n_unknown``, treated as incorrect and
    excluded from the loss. The loss uses log probabilities, so it stays finite without clipping.
    """
    scored = classifier.score(points, ["predicted_label", "log_probabilities"])
    true_class = classifier.index_of(col("label"))
    return scored.agg(
        count("*").alias("n_rows"),
        count_if(col("predicted_label") == col("label")).alias("n_correct"),
        count_if(true_class.isNull()).alias("n_unknown"),
        avg(-get("log_probabilities", true_class)).alias("log_loss"),
    )


def threshold_sweep(
    points: DataFrame, classifier: Classifier, cutoffs_pct: Sequence[int]
) -> DataFrame:
    """Count true positives, false positives and false negatives per class and cutoff.

    A row is predicted positive if its probability is at least the cutoff. Rows are aggregated once
    into a histogram by the highest cutoff they meet, and the sweep runs on that histogram.
    """
    if not classifier.is_trained:
        return create_empty_df(points.sparkSession, SWEEP_SCHEMA)
    cutoffs = sorted(set(cutoffs_pct))
    cases = (
        f"WHEN probability < {pct / 100!r}D THEN {n}" for n, pct in enumerate(cutoffs)
    )
    n_reached = expr(f"CASE {' '.join(cases)} ELSE {len(cutoffs)} END").alias(
        "n_reached"
    )
    histogram = (
        _one_vs_rest(points, classifier)
        .groupBy("label", n_reached)
        .agg(*_pos_neg_counts())
    )
    zero_counts = _class_labels(points, classifier).selectExpr(
        "label", "0 AS n_reached", "0L AS n_pos", "0L AS n_neg"
    )
    exploded = histogram.unionByName(zero_counts).select(
        "*",
        posexplode(typed_literal(cutoffs, "array<int>")).alias("rank", "cutoff_pct"),
    )
    return exploded.groupBy("label", "cutoff_pct").agg(
        expr("sum(if(rank < n_reached, n_pos, 0))").alias("true_pos"),
        expr("sum(if(rank < n_reached, n_neg, 0))").alias("false_pos"),
        expr("sum(if(rank < n_reached, 0, n_pos))").alias("false_neg"),
    )


def class_auc(
    points: DataFrame, classifier: Classifier, tolerance: float = 0.002
) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class, accurate to within ``tolerance``."""
    if not classifier.is_trained:
        return create_empty_df(points.sparkSession, AUC_SCHEMA)
    auc_by_label = binned_auc(_one_vs_rest(points, classifier), tolerance)
    all_labels = _class_labels(points, classifier)
    return all_labels.join(auc_by_label, "label", "left").fillna(0, ["n_pos", "n_neg"])


def binned_auc(predictions: DataFrame, tolerance: float) -> DataFrame:
    """Approximate the ROC AUC per ``label`` from rows of ``probability, is_positive``.

    A full sort would send all rows of a label through one task, so rows are counted in log-odds
    bins instead. Only pairs within the same bin have an unknown order, which bounds the error. If
    that bound exceeds the tolerance, oversized bins are split and the rows are aggregated again.
    """
    binned = predictions.withColumn("bin", array(_log_odds_bin(AUC_RESOLUTIONS[0])))
    bins = _compute_bin_areas(binned)
    for resolution in AUC_RESOLUTIONS[1:]:
        # The error stays within tolerance if each bin's share of negatives is under 2 * tolerance.
        oversized_bins = bins.filter(
            f"label_doubt > {tolerance} AND doubt > 0 AND n_neg > {2 * tolerance} * all_neg"
        )
        if oversized_bins.isEmpty():
            break
        bins_to_split = oversized_bins.select("label", "bin", lit(True).alias("split"))
        refined_bin = when(col("split"), array_append("bin", _log_odds_bin(resolution)))
        flagged = lookup_join(binned, bins_to_split, ["label", "bin"], row_bytes=128)
        binned = flagged.withColumn("bin", coalesce(refined_bin, "bin")).drop("split")
        bins = _compute_bin_areas(binned)
    return bins.groupBy("label").agg(
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
        F.sum("area").alias("auc"),
    )


def _log_odds_bin(resolution: float | None) -> Column:
    p = col("probability")
    if resolution is None:
        return p
    scaled = rint((log(p) - log1p(-p)) * resolution)
    return when(p <= 0, float("-inf")).when(p >= 1, float("inf")).otherwise(scaled)


def _compute_bin_areas(binned: DataFrame) -> DataFrame:
    """Compute each bin's AUC contribution (``area``) and its error bound (``doubt``)."""
    is_mixed = (F.min("probability") < F.max("probability")).alias("is_mixed")
    by_label = Window.partitionBy("label")
    cumulative = by_label.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bins = (
        binned.groupBy("label", "bin")
        .agg(*_pos_neg_counts(), is_mixed)
        .withColumns(
            {
                "pos_share": try_divide("n_pos", F.sum("n_pos").over(by_label)),
                "all_neg": F.sum("n_neg").over(by_label),
                "neg_up_to_here": F.sum("n_neg").over(cumulative),
            }
        )
        .selectExpr(
            "*",
            "pos_share * try_divide(neg_up_to_here - n_neg / 2, all_neg) AS area",
            "pos_share * try_divide(if(is_mixed, n_neg / 2, 0), all_neg) AS doubt",
        )
    )
    return checkpointed(bins.withColumn("label_doubt", F.sum("doubt").over(by_label)))


def _one_vs_rest(points: DataFrame, classifier: Classifier) -> DataFrame:
    """Return ``probability`` and ``is_positive`` for each point and trained ``label``."""
    scored = classifier.score_by_class(points, probability="probabilities")
    class_label = classifier.label_of(col("class_index"))
    return scored.select(
        (class_label == col("label")).alias("is_positive"),
        class_label.alias("label"),
        coalesce("probability", lit(0.0)).alias("probability"),
    )


def _pos_neg_counts() -> list[Column]:
    is_positive = col("is_positive")
    return [count_if(is_positive).alias("n_pos"), count_if(~is_positive).alias("n_neg")]


def _class_labels(points: DataFrame, classifier: Classifier) -> DataFrame:
    return classifier.to_frame(points.sparkSession).select("label")
