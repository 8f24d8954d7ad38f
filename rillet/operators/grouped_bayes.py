"""Scoring with one naive Bayes model per group, such as per sender, for any number of groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rillet.errors import UntrainedModelError
from rillet.functions.vectors import MAX_UNROLLED_LENGTH, typed_literal
from rillet.operators.class_stats import (
    DEFAULT_SMOOTHING,
    fit_grouped_models,
    merge_stats,
)
from rillet.operators.naive_bayes import Classifier
from rillet.operators.posterior import SUMMATION_TOLERANCE
from rillet.plans.bounds import collect_bounded
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import with_pushdown_barrier, spread

# A model is packed into one row; this bounds that row to about 32 MB.
MAX_PACKED_CELLS = 1 << 22


def classify_by_group(
    rows: DataFrame,
    stats: DataFrame,
    group: str,
    num_features: int,
    smoothing: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Add ``own_model``, ``predicted_label`` and ``probability`` to rows with valid features.

    ``stats`` holds stored or checkpointed class statistics per ``group``. A row is scored by its
    own group's model. If its group is null or untrained, the model of all statistics stands in.
    """
    max_classes = MAX_PACKED_CELLS // (num_features + 2)
    all_classes = collect_bounded(
        merge_stats(stats, num_features), max_classes, "classes"
    )
    if not all_classes:
        raise UntrainedModelError("the classifier has not seen a valid training row")
    overall = Classifier.from_rows(all_classes, num_features, smoothing)
    parameters = zip(overall.labels, overall.pi.tolist(), overall.theta.tolist())
    stand_in = typed_literal(
        [{"label": label, "pi": pi, "theta": theta} for label, pi, theta in parameters],
        "array<struct<label: double, pi: double, theta: array<double>>>",
    )
    packed = (
        fit_grouped_models(stats.filter(isnotnull(group)), [group], smoothing)
        .groupBy(group)
        .agg(sort_array(collect_list(struct("label", "pi", "theta"))).alias("_model"))
    )
    row_bytes = (8 * num_features + 64) * size("_model")
    joined = lookup_join(spread(rows), packed, [group], row_bytes=row_bytes)
    models = {"own_model": isnotnull("_model"), "_model": coalesce("_model", stand_in)}
    return _with_prediction(joined.withColumns(models), num_features).drop("_model")


def _with_prediction(rows: DataFrame, num_features: int) -> DataFrame:
    """Score ``features`` with the row's own ``_model``, which thus never leaves the JVM."""
    term = "if({x} = 0, 0D, {x} * {theta})".format
    if num_features <= MAX_UNROLLED_LENGTH:
        terms = (
            term(x=f"features[{j}]", theta=f"one.theta[{j}]")
            for j in range(num_features)
        )
        product = " + ".join(terms)
    else:
        terms = (
            f"zip_with(features, one.theta, (x, theta) -> {term(x='x', theta='theta')})"
        )
        product = f"aggregate({terms}, 0D, (total, term) -> total + term)"
    scored = with_pushdown_barrier(
        rows, "_scores", expr(f"transform(_model, one -> {product} + one.pi)")
    )
    scored = with_pushdown_barrier(scored, "_best", array_max("_scores"))
    best = col("_best")
    contenders = transform("_scores", lambda score: score >= best - SUMMATION_TOLERANCE)
    winner = array_position(contenders, True).cast("int") - 1
    evidence = aggregate(
        "_scores", lit(0.0), lambda total, score: total + exp(score - best)
    )
    probability = when(best > -math.inf, exp(get("_scores", winner) - best) / evidence)
    prediction = {
        "predicted_label": get("_model", winner)["label"],
        "probability": probability,
    }
    return scored.withColumns(prediction).drop("_scores", "_best")
