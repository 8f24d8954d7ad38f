"""From one log score per class to predictions and probabilities. Shared by all classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rillet.functions import kernels

# Scores that are added up across tasks vary in their last bits, so closer ones count as a tie.
SUMMATION_TOLERANCE = 1e-9

# What a classifier can tell about a row. Arrays have one element per class, in label order.
# If every class is ruled out, the lowest label is predicted and the probabilities are null.
OUTPUT_TYPES = {
    "raw_scores": "array<double>",
    "probabilities": "array<double>",
    "log_probabilities": "array<double>",
    "class_index": "int",
    "probability": "double",
    "n_possible": "int",
}

PREDICTION_OUTPUTS = ("predicted_label", "probability")


def posterior(
    scores: Column,
    labels: Sequence,
    outputs: Sequence[str],
    *,
    tolerance: float,
    pi: np.ndarray,
) -> Column:
    """A struct of the named ``outputs`` of an array of scores; see ``conclusions``."""
    n_classes = len(labels)
    conclude, schema = make_posterior_fn(labels, outputs, tolerance=tolerance, pi=pi)

    def conclude_slice(batch: pa.Array) -> dict[str, np.ndarray]:
        return conclude(kernels.to_matrix(batch, n_classes))

    def classify(batch: pa.Array) -> pa.Array:
        return kernels.map_slices(batch, n_classes, conclude_slice)

    return arrow_udf(classify, schema)(scores)


def make_posterior_fn(
    labels: Sequence, outputs: Sequence[str], *, tolerance: float, pi: np.ndarray
) -> tuple[Callable[[np.ndarray], dict[str, np.ndarray]], str]:
    """A function from a matrix of scores to the named ``outputs``, and their schema.

    ``pi`` is added to the scores. The lowest label within ``tolerance`` of the highest one wins.
    """
    are_names = isinstance(labels[0], str)
    label_values = np.array(labels, object if are_names else float)
    types = {**OUTPUT_TYPES, "predicted_label": "string" if are_names else "double"}

    def conclude(scores: np.ndarray) -> dict[str, np.ndarray]:
        result = kernels.Posterior(scores + pi, label_values, tolerance)
        return {name: getattr(result, name) for name in outputs}

    return conclude, ", ".join(f"{name} {types[name]}" for name in outputs)


def log_priors(n_rows: np.ndarray, smoothing: float) -> np.ndarray:
    """The logarithm of each class's smoothed share of the rows."""
    smoothed = n_rows + smoothing
    with np.errstate(divide="ignore"):
        return np.log(smoothed / smoothed.sum())
