"""Feature preparation for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    mode,
    octet_length,
    when,
)
from pyspark.sql.types import NumericType

from rillet.functions.validity import (
    accepted,
    is_finite,
    point_error,
    sparse_vector_error,
    vector_error,
)
from rillet.functions.vectors import (
    as_array,
    as_indices_and_values,
    quoted,
    as_stored_vector,
    vector_length,
)
from rillet.plans.aggregates import SUMS_PER_AGGREGATE
from rillet.plans.joins import lookup_join


def repeat_twice(text_col: str) -> Column:
    """Concatenate the text with itself, separated by a space. Null input returns null."""
    return concat(quoted(text_col), lit(" "), quoted(text_col))


def index_strings(
    rows: DataFrame,
    vocabulary: DataFrame,
    input_col: str = "word",
    output_col: str = "word_index",
) -> DataFrame:
    """Add each string's index from ``vocabulary(word, word_index)`` as a double.

    Matching is exact. Null and unknown strings get a null index; see ``index_error_reason``.
    """
    lookup = vocabulary.select(
        col("word").alias("_word"), col("word_index").cast("double").alias(output_col)
    )
    keyed = rows.withColumn("_word", col(quoted(input_col)))
    row_bytes = 2 * octet_length("_word") + 8
    return lookup_join(keyed, lookup, ["_word"], row_bytes=row_bytes).drop("_word")


def index_error_reason(
    input_col: str = "word", output_col: str = "word_index"
) -> Column:
    """Return the reason ``index_strings`` produced a null index for a row."""
    return when(isnull(quoted(input_col)), "null_word").when(
        isnull(quoted(output_col)), "unknown_word"
    )


def assemble_features(
    rows: DataFrame, input_cols: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble numeric columns into one vector without scaling; see ``assembly_error_reason``."""
    if not input_cols:
        raise ValueError("there are no columns to assemble")
    for name in input_cols:
        if not isinstance(rows.schema[name].dataType, NumericType):
            raise TypeError(f"column {name!r} is not numeric")
    elements = [col(quoted(name)).cast("double") for name in input_cols]
    return rows.withColumn(output_col, array(*elements))


def assembly_error_reason(input_cols: Sequence[str]) -> Column:
    """Return an error reason naming the first column that is null, NaN or infinite."""
    return coalesce(
        *[
            when(~is_finite(col(quoted(name))), f"not_finite: {name}")
            for name in input_cols
        ]
    )


def as_labeled_points(
    rows: DataFrame, width: int, label: str = "label", features: str = "features"
) -> DataFrame:
    """Convert valid rows to a double ``label`` and dense ``features``, keeping other columns."""
    return rows.withColumns(
        {
            "label": col(quoted(label)).cast("double"),
            "features": as_array(rows, features, width),
        }
    )


def is_wide(rows: DataFrame, features: str, width: int) -> bool:
    """Return whether vectors may be sparse and are wide enough to aggregate faster in that form."""
    return width > SUMS_PER_AGGREGATE and as_stored_vector(rows, features) is not None


def as_sparse_points(
    rows: DataFrame, label: str = "label", features: str = "features"
) -> DataFrame:
    """Convert valid rows to a double ``label`` with sparse ``indices`` and ``vals``."""
    labels = col(quoted(label)).cast("double")
    sparse = as_indices_and_values(rows, features)
    return rows.select(labels.alias("label"), sparse.alias("vector")).select(
        "label", "vector.*"
    )


def filter_valid_points(
    rows: DataFrame,
    width: int,
    *,
    non_negative: bool = False,
    label: str = "label",
    features: str = "features",
) -> DataFrame:
    """Return rows with a finite label and ``width`` finite features as labeled points."""
    error = point_error(
        rows, width, non_negative=non_negative, label=label, features=features
    )
    return as_labeled_points(accepted(rows, error), width, label, features)


def filter_valid_vectors(
    rows: DataFrame,
    width: int,
    *,
    non_negative: bool = False,
    features: str = "features",
) -> DataFrame:
    """Return rows with ``width`` finite features, converted to a dense ``features`` column."""
    valid_rows = accepted(
        rows, vector_error(rows, features, width, non_negative=non_negative)
    )
    return valid_rows.withColumn("features", as_array(valid_rows, features, width))


def filter_valid_sparse_counts(rows: DataFrame, width: int) -> DataFrame:
    """Return rows whose ``indices, vals`` form a valid sparse vector of non-negative counts."""
    error = sparse_vector_error(col("indices"), col("vals"), width, non_negative=True)
    return accepted(rows, error)


def infer_num_features(rows: DataFrame, features: str = "features") -> int | None:
    """Return the most common non-zero vector length, which is robust to malformed vectors."""
    lengths = rows.select(vector_length(rows, features).alias("length")).filter(
        "length > 0"
    )
    return lengths.agg(mode("length", deterministic=True)).first()[0]
