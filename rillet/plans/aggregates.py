"""Vector-valued aggregates. All of them use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    flatten,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from rillet.functions.vectors import quoted

# Whole-stage code generation is disabled for operators with more than 100 columns.
SUMS_PER_AGGREGATE = 80


def sum_vectors(
    df: DataFrame,
    keys: Sequence[str],
    vector_col: str,
    width: int,
    *,
    weight: str | None = None,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute the element-wise sum of ``vector_col`` as ``sums``.

    Each vector is first multiplied by the ``weight`` column, if given. Null vectors are ignored.
    ``also`` maps output column names to additional aggregates over the same groups.
    """
    also = also or {}
    extra_aggs = [expr.alias(name) for name, expr in also.items()]
    if width <= SUMS_PER_AGGREGATE:
        return df.groupBy(*keys).agg(
            *extra_aggs, _element_sums(vector_col, width, weight)
        )

    block_size = SUMS_PER_AGGREGATE // 2
    block_sums_df = (
        df.withColumn("_start", F.expr(f"explode(sequence(1, {width}, {block_size}))"))
        .withColumn("_block", F.slice(quoted(vector_col), "_start", block_size))
        .groupBy(*keys, "_start")
        .agg(*extra_aggs, _element_sums("_block", block_size, weight))
    )
    concatenated_sums = F.slice(flatten(collect_ordered("_start", "sums")), 1, width)
    return block_sums_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in also], concatenated_sums.alias("sums")
    )


def collect_ordered(position_col: str, value_col: str) -> Column:
    """Collect one value per position into an array sorted by ``position_col``."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


def collect_dense(index_col: str, value_col: str, width: int) -> Column:
    """Collect one value per zero-based index into a zero-filled array of length ``width``."""
    entry = f"if({index_col} >= 0, struct({index_col} AS at, {value_col} AS x), NULL)"
    gap_length = "cell.at - coalesce(get(cells, i - 1).at, -1) - 1"
    tail_length = f"{width} - coalesce(try_element_at(cells, -1).at, -1) - 1"
    return F.expr(f"""
        transform(array(sort_array(collect_list({entry}))), cells -> concat(
            flatten(transform(cells, (cell, i) -> array_append(array_repeat(0D, {gap_length}), cell.x))),
            array_repeat(0D, {tail_length})))[0]""")


def collect_by_label(value: Column, labels: Column, default: Column) -> Column:
    """Collect one value per ``label`` in ``labels`` order, using ``default`` for missing labels."""
    values_by_label = map_from_entries(collect_list(struct("label", value)))
    # Wrap the map in a one-element array so it is built once rather than once per label.
    aligned_values = transform(
        array(values_by_label),
        lambda lookup: transform(
            labels, lambda label: coalesce(lookup[label], default)
        ),
    )
    return aligned_values[0]


def _element_sums(vector_col: str, width: int, weight: str | None) -> Column:
    factor = f" * {quoted(weight)}" if weight else ""
    sums = (
        f"coalesce(sum(get({quoted(vector_col)}, {j}){factor}), 0D)"
        for j in range(width)
    )
    return F.expr(f"array({', '.join(sums)})").alias("sums")
