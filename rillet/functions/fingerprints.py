"""Row equality for distinct counts: null equals null, NaN equals NaN and -0.0 equals 0.0."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    map_entries,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StructType,
    VariantType,
)

from rillet.functions.vectors import quoted


def normalize_for_comparison(df: DataFrame) -> DataFrame:
    """Recursively convert types that Spark cannot compare by value.

    ML vectors become arrays, so that equal dense and sparse vectors match. Maps become sorted
    entries and variants become JSON strings. Columns are renamed by position.
    """
    renamed_df = df.toDF(*[f"c{index}" for index in range(len(df.columns))])
    return renamed_df.select(
        *[
            _normalize_value(col(f.name), f.dataType).alias(f.name)
            for f in renamed_df.schema
        ]
    )


def row_fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, which must have comparable types."""
    return xxhash64(*[_fingerprint(col(quoted(f.name)), f.dataType) for f in df.schema])


def _is_comparable_type(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_comparable_type(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_comparable_type(field.dataType) for field in data_type)
    return not isinstance(data_type, (VectorUDT, MapType, VariantType))


def _normalize_value(value: Column, data_type: DataType) -> Column:
    if _is_comparable_type(data_type):
        return value
    if isinstance(data_type, VectorUDT):
        return when(value.isNotNull(), vector_to_array(value))
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(_normalize_value(map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _normalize_value(item, data_type.elementType)
        )
    fields = [
        _normalize_value(value[f.name], f.dataType).alias(f.name) for f in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def _fingerprint(value: Column, data_type: DataType) -> Column:
    """Hash a value with explicit null markers.

    Spark's hash skips nulls, so ``[null, 1]``, ``[1, null]`` and ``[1]`` would otherwise collide.
    """
    if isinstance(data_type, StructType):
        field_hashes = [
            _fingerprint(value[field.name], field.dataType) for field in data_type
        ]
        return xxhash64(value.isNull(), *field_hashes)
    direct_hash = xxhash64(value.isNull(), value)
    if not isinstance(data_type, ArrayType):
        return direct_hash
    element_type = data_type.elementType
    null_safe_hash = xxhash64(
        value.isNull(), transform(value, lambda x: _fingerprint(x, element_type))
    )
    if not isinstance(element_type, DoubleType):
        return null_safe_hash
    # Skip the lambda for valid vectors: array_contains is false only if there is no NaN or null.
    return when(~array_contains(value, float("nan")), direct_hash).otherwise(
        null_safe_hash
    )
