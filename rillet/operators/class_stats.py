"""Class statistics: each label's row count ``n_rows`` and feature sums ``sums``.

These are the sufficient statistics for multinomial naive Bayes, and they are additive. Results
from batches, streams and other trainers can therefore be merged in any order, and smoothing can
be chosen after training.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    size,
    transform,
    when,
    zip_with,
)

from rillet.functions.validity import array_error, label_error
from rillet.functions.vectors import log_or_minus_infinity
from rillet.plans.aggregates import sum_vectors

STATS_SCHEMA = "label double, n_rows bigint, sums array<double>"
DEFAULT_SMOOTHING = 1.0


def checked_smoothing(smoothing: float) -> float:
    if not 0 <= smoothing < math.inf:
        raise ValueError(f"smoothing must be finite and at least 0, not {smoothing}")
    return float(smoothing)


def as_stats(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each labeled point to a mergeable statistics row with a count of 1."""
    row_count = lit(1).cast("long").alias("n_rows")
    return points.select(*by, "label", row_count, col("features").alias("sums"))


def merge_stats(
    stats: DataFrame,
    width: int,
    by: Sequence[str] = (),
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum statistics grouped by ``by`` and label. ``also`` maps column names to extra aggregates."""
    aggregates = {"n_rows": F.sum("n_rows"), **(also or {})}
    return sum_vectors(stats, [*by, "label"], "sums", width, also=aggregates)


def compute_class_stats(
    points: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute class statistics from valid labeled points, grouped by the ``by`` columns."""
    return merge_stats(as_stats(points, by), width, by)


def delta_error_reason(width: int) -> Column:
    """Return the validation error for a statistics delta from another trainer, or null if valid."""
    count_error = when(coalesce("n_rows", lit(0)) < 1, "bad_count")
    sums_error = array_error(col("sums"), width, non_negative=True)
    return coalesce(label_error(), count_error, sums_error)


def merge_deltas(deltas: DataFrame, width: int) -> DataFrame:
    """Deduplicate valid deltas by ``delta_id`` and merge them."""
    deduped_df = deltas.select("delta_id", "label", "n_rows", "sums").dropDuplicates(
        ["delta_id"]
    )
    return merge_stats(deduped_df, width, also={"n_deltas": count("*")})


def diff_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``after`` statistics with a ``change_type``: inserted, updated or unchanged."""
    previous_df = before.select("label", col("n_rows").alias("n_before"))
    change_type = (
        when(isnull("n_before"), "inserted")
        .when(col("n_rows") > col("n_before"), "updated")
        .otherwise("unchanged")
    )
    joined_df = after.join(previous_df, "label", "left")
    return joined_df.select("label", "n_rows", "sums", change_type.alias("change_type"))


def total(values: str | Column) -> Column:
    """Sum the elements of an array column."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def with_log_likelihoods(
    stats: DataFrame,
    smoothing: float,
    sums_col: str = "sums",
    output_col: str = "theta",
) -> DataFrame:
    """Add each feature's smoothed log probability, using ``-inf`` for zero probabilities."""
    mass = total(sums_col) + size(sums_col) * smoothing
    log_mass = when(mass > 0, log(mass)).otherwise(0.0)
    theta = transform(
        sums_col, lambda s: log_or_minus_infinity(s + smoothing) - col("_log_mass")
    )
    return (
        stats.withColumn("_log_mass", log_mass)
        .withColumn(output_col, theta)
        .drop("_log_mass")
    )


def fit_grouped_models(
    stats: DataFrame, by: Sequence[str], smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Fit one model per group, returned as rows of ``label, n_rows, pi, theta``.

    Scales to any number of groups.
    """
    smoothing = checked_smoothing(smoothing)
    smoothed_count = col("n_rows") + smoothing
    pi = log(smoothed_count) - log(F.sum(smoothed_count).over(Window.partitionBy(*by)))
    return with_log_likelihoods(stats, smoothing).select(
        *by, "label", "n_rows", pi.alias("pi"), "theta"
    )


def drift(
    batch: DataFrame, baseline: DataFrame, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Compute the per-label Kullback-Leibler divergence of a batch's features from the baseline.

    Both inputs are class statistics. A label that is new in the batch has a null divergence.
    """
    renamed_df = baseline.selectExpr(
        "label", "n_rows AS n_before", "sums AS sums_before"
    )
    joined_df = with_log_likelihoods(
        batch.join(renamed_df, "label", "left"), smoothing, "sums", "now"
    )
    joined_df = with_log_likelihoods(joined_df, smoothing, "sums_before", "then")
    kl_terms = zip_with(
        "now", "then", lambda p, q: when(p > -math.inf, exp(p) * (p - q)).otherwise(0.0)
    )
    return joined_df.select(
        "label",
        "n_rows",
        coalesce("n_before", lit(0)).alias("n_before"),
        when(isnotnull("n_before"), total(kl_terms)).alias("divergence"),
    )
