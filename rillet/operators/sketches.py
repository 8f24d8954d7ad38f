"""Exact distinct counts, and bounded-size sketches for cardinality and frequent words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from rillet.functions.fingerprints import normalize_for_comparison, row_fingerprint
from rillet.operators.tokens import tokens

# HyperLogLog with 2^15 registers: at most 32 KB, with a standard error of 0.6%.
HLL_PRECISION = 15

SUMMARY_SCHEMA = "label double, word string, est_count bigint"


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and the exact ``n_distinct``. Accepts any schema."""
    normalized_df = normalize_for_comparison(df)
    counts_df = normalized_df.groupBy(*normalized_df.columns).count()
    return counts_df.selectExpr(
        "coalesce(sum(count), 0) AS n_rows", "count(*) AS n_distinct"
    )


def sketch_distinct_rows(
    df: DataFrame, previous_sketch: bytes | None = None
) -> DataFrame:
    """Estimate the distinct row count of a batch, both alone and merged with ``previous_sketch``.

    Accepts any schema. Returns one row with ``n_rows, batch_distinct, total_distinct`` and the
    merged ``sketch``.
    """
    normalized_df = normalize_for_comparison(df)
    sketch_df = normalized_df.agg(
        count("*").alias("n_rows"), _sketch(row_fingerprint(normalized_df)).alias("own")
    )
    merged = (
        col("own")
        if previous_sketch is None
        else hll_union("own", lit(previous_sketch))
    )
    return sketch_df.select(
        "n_rows",
        hll_sketch_estimate("own").alias("batch_distinct"),
        hll_sketch_estimate(merged).alias("total_distinct"),
        merged.alias("sketch"),
    )


def estimate_cardinalities(features_df: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the approximate distinct count for each position of valid vectors."""
    n_values = hll_sketch_estimate(_sketch(xxhash64("token_value")))
    return (
        tokens(features_df, [])
        .groupBy("pos")
        .agg(count("*").alias("n_rows"), n_values.alias("n_values"))
    )


def update_frequent_words(
    summary_df: DataFrame, words_df: DataFrame, capacity: int
) -> DataFrame:
    """Merge valid ``label, word`` rows into a Misra-Gries summary of ``capacity`` words per label.

    The row with a null word holds the label's exact total. Word counts are summed, then reduced
    by the count of the most frequent evicted word. Estimates never overcount, and undercount by
    at most ``total / (capacity + 1)`` (Agarwal et al., Mergeable Summaries, 2012).
    """
    increments_df = words_df.selectExpr(
        "label", "explode(array(word, NULL)) AS word", "1L AS est_count"
    )
    merged_df = (
        increments_df.unionByName(summary_df)
        .groupBy("label", "word")
        .agg(F.sum("est_count").alias("n"))
    )
    label_window = Window.partitionBy("label")
    rank = row_number().over(label_window.orderBy(desc("n"), asc_nulls_first("word")))
    # The total row ranks first. The filter makes each task keep only its top rows before shuffling.
    cutoff_rank = capacity + 2
    top_df = merged_df.withColumn("place", rank).filter(col("place") <= cutoff_rank)
    cutoff_count = F.max(expr(f"if(place = {cutoff_rank}, n, 0)")).over(label_window)
    est_count = col("n") - when(isnull("word"), 0).otherwise(cutoff_count)
    return top_df.select("label", "word", est_count.alias("est_count")).filter(
        "est_count > 0"
    )


def get_frequent_words(
    summary_df: DataFrame, capacity: int, min_support: float
) -> DataFrame:
    """Return all words that may reach ``min_support`` for their label, with ``label_total``.

    ``min_support`` is a fraction of the label's rows.
    """
    max_error = 1 / (capacity + 1)
    if min_support <= max_error:
        raise ValueError(
            f"a summary of {capacity} words can only tell shares above {max_error:.4g}"
        )
    total = F.max("est_count").over(Window.partitionBy("label"))
    is_candidate = col("est_count") >= col("label_total") * (min_support - max_error)
    return summary_df.withColumn("label_total", total).filter(
        isnotnull("word") & is_candidate
    )


def _sketch(hashes: Column) -> Column:
    return hll_sketch_agg(hashes, HLL_PRECISION)
