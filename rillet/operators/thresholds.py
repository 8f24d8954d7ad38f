"""Decision thresholds: predict the class with the highest probability-to-threshold ratio."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    inline,
    lit,
    when,
    zip_with,
)

from rillet.errors import TooLargeError
from rillet.functions.vectors import typed_literal
from rillet.operators.naive_bayes import Classifier
from rillet.plans.bounds import collect_bounded

logger = logging.getLogger(__name__)

NEUTRAL_THRESHOLD = 1.0
MAX_THRESHOLDS = 1_000_000
ISSUES_SCHEMA = "rule_set string, label double, threshold double, issue string"


@dataclass(frozen=True)
class RuleSets:
    """Thresholds for each rule set in class order, with a list of missing or invalid entries."""

    thresholds: dict[str, list[float]]
    issues: list[tuple]

    @classmethod
    def for_labels(cls, thresholds_df: DataFrame, labels: Sequence[float]) -> RuleSets:
        """Align a config table of ``rule_set, label, threshold`` with a model's labels.

        Missing, negative or non-finite thresholds default to 1. Unknown labels are ignored.
        """
        rows = collect_bounded(thresholds_df, MAX_THRESHOLDS, "thresholds")
        configured_thresholds = {
            (row.rule_set, row.label): row.threshold for row in rows
        }
        names = sorted({row.rule_set for row in rows})
        if len(names) * len(labels) > MAX_THRESHOLDS:
            raise TooLargeError(
                f"the rule sets need more than {MAX_THRESHOLDS:,} thresholds"
            )
        thresholds = {name: [] for name in names}
        issues = []
        for name in names:
            for label in labels:
                value = configured_thresholds.get((name, label))
                is_valid = value is not None and 0 <= value < math.inf
                thresholds[name].append(value if is_valid else NEUTRAL_THRESHOLD)
                if not is_valid:
                    issue = "missing" if value is None else "invalid"
                    issues.append((name, label, value, issue))
        if issues:
            logger.warning(
                "%d thresholds are missing or invalid, and count as 1", len(issues)
            )
        return cls(thresholds, issues)


def thresholded_class(probabilities: Column, thresholds: Column) -> Column:
    """Return the index of the class with the highest probability-to-threshold ratio.

    A zero threshold gives an infinite ratio. Ties resolve to the lowest index.
    """
    ratios = zip_with(
        probabilities, thresholds, lambda p, t: when(t == 0, math.inf).otherwise(p / t)
    )
    return coalesce(array_position(ratios, array_max(ratios)) - 1, lit(0)).cast("int")


def classify_by_rule_sets(
    df: DataFrame, classifier: Classifier, rules: RuleSets
) -> DataFrame:
    """Return one row per input row and ``rule_set``, with ``class_index, predicted_label``."""
    rule_sets = typed_literal(
        [
            {"rule_set": name, "thresholds": values}
            for name, values in rules.thresholds.items()
        ],
        "array<struct<rule_set: string, thresholds: array<double>>>",
    )
    predicted_index = thresholded_class(col("probabilities"), col("thresholds"))
    return (
        classifier.score(df, ["probabilities"])
        .select("*", inline(rule_sets))
        .withColumn("class_index", predicted_index)
        .withColumn("predicted_label", classifier.label_of(col("class_index")))
        .drop("probabilities", "thresholds")
    )
