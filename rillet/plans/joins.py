"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from rillet.plans.bounds import get_broadcast_limit
from rillet.plans.reuse import checkpointed

# Per-row memory overhead in a broadcast hash table.
ROW_OVERHEAD_BYTES = 64

SALT_SETTING = "spark.rillet.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 100_000

# A salt bucket never needs to be smaller than 1/10,000 of the input. Capping both the hot key count
# and the salts per key at this value bounds the hot key broadcast and lookup row replication.
MAX_SALT_SPLITS = 10_000

STREAM_SALT_SETTING = "spark.rillet.streamSalts"
MIN_DEFAULT_STREAM_SALTS = 16


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    row_bytes: int | Column,
    max_rows: int | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    The lookup table is broadcast if it is known to fit within the broadcast limit. Otherwise, a
    salted shuffle join distributes hot keys across tasks.

    Args:
        row_bytes: The size of a lookup row in bytes: a constant, or a column if it varies.
        max_rows: An upper bound on the lookup row count, for fixed-size rows only. If the bound
            fits within the broadcast limit, the table size is not measured.
    """
    if max_rows is None or not fits_broadcast(rows.sparkSession, max_rows, row_bytes):
        lookup_df = checkpointed(lookup_df)
        lookup_bytes = (
            lookup_df.agg(F.sum(lit(row_bytes + ROW_OVERHEAD_BYTES))).first()[0] or 0
        )
        if lookup_bytes > get_broadcast_limit(rows.sparkSession):
            return salted_join(rows, lookup_df, on)
    return rows.join(broadcast(lookup_df), list(on), "left")


def fits_broadcast(spark: SparkSession, max_rows: int, row_bytes: int) -> bool:
    return max_rows * (row_bytes + ROW_OVERHEAD_BYTES) <= get_broadcast_limit(spark)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, which must be distinct with at most ``max_keys`` rows."""
    lookup_df = keys_df.withColumn("_wanted", lit(True))
    if all(isinstance(field.dataType, NumericType) for field in keys_df.schema):
        size_kwargs = {"row_bytes": 16 * len(keys_df.columns), "max_rows": max_keys}
    else:
        size_kwargs = {
            "row_bytes": 2 * octet_length(struct(*keys_df.columns).cast("string"))
        }
    return (
        lookup_join(rows, lookup_df, keys_df.columns, **size_kwargs)
        .filter("_wanted")
        .select(rows.columns)
    )


def salted_join(rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join with a shuffle, replicating each hot key's lookup row once per salt.

    The salt is derived from the input partition ID. This distributes even identical rows and,
    unlike a random salt, is deterministic across task retries.
    """
    if rows.isStreaming:
        n_salts = lit(get_stream_salt_count(rows.sparkSession))
        rows, lookup_df = (df.withColumn("_salts", n_salts) for df in (rows, lookup_df))
    else:
        key_hash = xxhash64(
            *[col(name).cast(rows.schema[name].dataType) for name in on]
        )
        hot_keys_df = broadcast(checkpointed(_compute_hot_key_salts(rows, key_hash)))
        rows, lookup_df = (
            df.withColumn("_key", key_hash)
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
            for df in (rows, lookup_df)
        )
    salted_df = rows.withColumn("_salt", expr("spark_partition_id() % _salts"))
    replicated_df = lookup_df.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    )
    joined_df = salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], "left")
    return joined_df.drop("_key", "_salts", "_salt")


def get_stream_salt_count(spark: SparkSession) -> int:
    """Return the salt count for all keys of a stream, whose key frequencies are unknown up front.

    Each salt reduces skew but adds a copy of the lookup table. The default scales with the square
    root of the shuffle partition count, so both per-task costs decrease as the cluster grows.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default = max(MIN_DEFAULT_STREAM_SALTS, math.isqrt(n_partitions))
    n_salts = int(spark.conf.get(STREAM_SALT_SETTING, str(default)))
    if n_salts < 1:
        raise ValueError(f"{STREAM_SALT_SETTING} must be positive, not {n_salts}")
    return n_salts


def _compute_hot_key_salts(rows: DataFrame, key_hash: Column) -> DataFrame:
    rows_per_salt = int(
        rows.sparkSession.conf.get(SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    n_salts = least(ceil(count("*") / rows_per_salt), lit(MAX_SALT_SPLITS))
    return (
        rows.groupBy(key_hash.alias("_key"))
        .agg(n_salts.cast("int").alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(MAX_SALT_SPLITS)
    )
