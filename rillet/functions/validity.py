"""Row validation rules.

An error column (``problem``) holds the name of the first rule a row fails, or null for a valid row.
The same expression selects the valid rows and provides the quarantine reason for invalid ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    size,
    sort_array,
    transform,
    when,
)

from rillet.functions.vectors import DENSE_KIND, SPARSE_KIND, quoted, as_stored_vector

INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < INFINITY)


def label_error(label: str = "label") -> Column:
    return when(~is_finite(col(quoted(label))), "bad_label")


def element_error(values: Column, *, non_negative: bool = False) -> Column:
    """Return ``not_finite``, ``negative`` or null. Avoids lambdas so that codegen applies."""
    min_value = array_min(values)
    # array_contains is null when the value is absent and some element is null.
    has_null_or_nan = coalesce(array_contains(values, float("nan")), lit(True))
    has_infinity = (array_max(values) == INFINITY) | (min_value == -INFINITY)
    error = when(has_null_or_nan | has_infinity, "not_finite")
    return error.when(min_value < 0, "negative") if non_negative else error


def array_error(values: Column, width: int, *, non_negative: bool = False) -> Column:
    """Return the validation error for a dense array, which must hold ``width`` finite numbers."""
    return (
        when(values.isNull(), "no_features")
        .when(size(values) != width, "wrong_length")
        .otherwise(element_error(values, non_negative=non_negative))
    )


def sparse_vector_error(
    indices: Column, values: Column, width: int, *, non_negative: bool = False
) -> Column:
    """Return the error for a sparse vector. Indices must strictly increase in ``[0, width)``."""
    has_null = array_contains(indices, -1).isNull()
    out_of_range = (array_min(indices) < 0) | (array_max(indices) >= width)
    unordered = indices != sort_array(array_distinct(indices))
    return (
        when(indices.isNull() | values.isNull(), "no_features")
        .when(size(indices) != size(values), "unequal_lists")
        .when(has_null | out_of_range | unordered, "bad_indices")
        .otherwise(element_error(values, non_negative=non_negative))
    )


def vector_error(
    frame: DataFrame, name: str, width: int, *, non_negative: bool = False
) -> Column:
    """Return the validation error for a vector in any format, without densifying sparse vectors."""
    stored = as_stored_vector(frame, name)
    if stored is None:
        values = col(quoted(name)).cast("array<double>")
        return array_error(values, width, non_negative=non_negative)
    kind, values = stored["kind"], stored["vals"]
    return (
        when(stored.isNull(), "no_features")
        .when(kind == DENSE_KIND, array_error(values, width, non_negative=non_negative))
        .when(~kind.eqNullSafe(SPARSE_KIND), "unknown_kind")
        .when(~stored["dim"].eqNullSafe(width), "wrong_length")
        .otherwise(
            sparse_vector_error(
                stored["indices"], values, width, non_negative=non_negative
            )
        )
    )


def point_error(
    frame: DataFrame,
    width: int,
    *,
    non_negative: bool = False,
    label: str = "label",
    features: str = "features",
) -> Column:
    """Return the validation error for a labeled point, checking the label before the vector."""
    features_error = vector_error(frame, features, width, non_negative=non_negative)
    return coalesce(label_error(label), features_error)


def accepted(frame: DataFrame, problem: Column) -> DataFrame:
    """Return the rows that pass validation."""
    return frame.filter(problem.isNull())


def required_valid(frame: DataFrame, problem: Column) -> DataFrame:
    """Return all rows, raising an error at execution time on the first invalid one."""
    # The lambda keeps this second copy of the rules out of the generated code. Both copies together
    # can exceed the JVM's method size limit for JIT compilation, making it many times slower.
    messages = transform(
        array(problem), lambda error: concat(lit("invalid row: "), error)
    )
    return frame.filter(
        when(problem.isNull(), True).otherwise(raise_error(messages[0]))
    )


def rejected(frame: DataFrame, problem: Column) -> DataFrame:
    """Return the invalid rows, with all their columns and the validation error as ``reason``."""
    return frame.filter(problem.isNotNull()).withColumn("reason", problem)


def require_columns_absent(frame: DataFrame, *names: str) -> None:
    """Raise if adding the named columns would overwrite an existing column."""
    existing_columns = {name.lower() for name in frame.columns}
    for name in names:
        if name.lower() in existing_columns:
            raise ValueError(f"the input already has a column {name!r}")
