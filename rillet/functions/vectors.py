"""Expressions over feature vectors.

Operators work on ``array<double>``. Inputs may also be ``pyspark.ml`` vectors or *stored vectors*:
``struct<kind, dim, indices, vals>``, where kind 1 is dense and kind 0 is sparse.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    log,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, NumericType, StructType

SPARSE_KIND = 0
DENSE_KIND = 1
STORED_FIELDS = ["kind", "dim", "indices", "vals"]
STORED_VECTOR = (
    "struct<kind: tinyint, dim: int, indices: array<int>, vals: array<double>>"
)

MAX_UNROLLED_LENGTH = 32


def quoted(name: str) -> str:
    """Quote a column name, so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: Any, data_type: str) -> Column:
    """Build an array or struct literal of any size in one JVM call. Catalyst constant-folds it."""
    return from_json(lit(json.dumps(value)), data_type)


def build_array(length: int, element_sql: Callable[[str], str]) -> Column:
    """Build an array from the SQL expression ``element_sql(index)`` for each index.

    Short arrays are unrolled so that codegen applies. Long arrays use an interpreted lambda.
    """
    if length <= MAX_UNROLLED_LENGTH:
        return expr(
            f"array({', '.join(element_sql(str(index)) for index in range(length))})"
        )
    return expr(
        f"transform(sequence(0, {length - 1}), _index -> {element_sql('_index')})"
    )


def log_or_minus_infinity(value: Column) -> Column:
    """Return the natural logarithm, with -inf for 0 where Spark would return null."""
    return when(value > 0, log(value)).otherwise(float("-inf"))


def as_stored_vector(frame: DataFrame, name: str) -> Column | None:
    """Return the column as a stored vector, or ``None`` if it is a plain numeric array."""
    data_type = frame.schema[name].dataType
    column = col(quoted(name))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return None
    if isinstance(data_type, VectorUDT):
        # A cast would copy both arrays, element by element, on every field access.
        name_pairs = zip(data_type.sqlType().names, STORED_FIELDS)
        renamed = struct(
            *[unwrap_udt(column)[old].alias(new) for old, new in name_pairs]
        )
        return when(column.isNotNull(), renamed)
    if isinstance(data_type, StructType) and data_type.names == STORED_FIELDS:
        return column
    raise TypeError(
        f"column {name!r} holds {data_type.simpleString()}, which is not a vector"
    )


def sparse_vector(indices_col: str, values_col: str, width: int) -> Column:
    """Build a stored sparse vector from array columns of indices and values."""
    return struct(lit(SPARSE_KIND), lit(width), indices_col, values_col).cast(
        STORED_VECTOR
    )


def vector_length(frame: DataFrame, name: str) -> Column:
    """Return the dimension of a vector in any format, or null for a null vector."""
    stored = as_stored_vector(frame, name)
    if stored is None:
        return array_size(quoted(name))
    is_dense = stored["kind"] == DENSE_KIND
    return when(is_dense, array_size(stored["vals"])).otherwise(stored["dim"])


def as_array(frame: DataFrame, name: str, width: int) -> Column:
    """Convert a valid vector of ``width`` elements, in any format, to ``array<double>``."""
    column = col(quoted(name))
    if isinstance(frame.schema[name].dataType, VectorUDT):
        return when(column.isNotNull(), vector_to_array(column))
    if as_stored_vector(frame, name) is None:
        return column.cast("array<double>")

    def get_element(index: Column) -> Column:
        position = array_position(column["indices"], index).cast("int") - 1
        return coalesce(get(column["vals"], position), lit(0.0))

    densified = transform(expr(f"sequence(0, {width - 1})"), get_element)
    return when(column["kind"] == DENSE_KIND, column["vals"]).otherwise(densified)


def array_indices(values: Column) -> Column:
    """Return the 0-based indices of a non-empty array."""
    return sequence(lit(0), size(values) - 1)


def as_indices_and_values(frame: DataFrame, name: str) -> Column:
    """Convert a valid vector in any format to an ``indices, vals`` struct, preserving sparsity."""
    stored = as_stored_vector(frame, name)
    if stored is None:
        values = col(quoted(name)).cast("array<double>")
        return struct(array_indices(values).alias("indices"), values.alias("vals"))
    is_dense = stored["kind"] == DENSE_KIND
    values = stored["vals"].cast("array<double>")
    indices = when(is_dense, array_indices(values)).otherwise(stored["indices"])
    return struct(indices.alias("indices"), values.alias("vals"))


def by_position(frame: DataFrame, vector: str, value: str) -> DataFrame:
    """Explode an array column into one row per element, with a 1-based ``pos`` and ``value``."""
    other_columns = [quoted(name) for name in frame.columns if name != vector]
    exploded_df = frame.select(
        *other_columns, posexplode(quoted(vector)).alias("pos", value)
    )
    return exploded_df.withColumn("pos", col("pos") + 1)
