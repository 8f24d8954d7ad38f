"""Column expressions for documents, and helpers for filtering and sampling a corpus."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
)

from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed

ROW_KEY_BYTES = 32

# Sample about this multiple of the requested row count before applying the exact limit.
OVERSAMPLING = 2


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Build a document join key that works even when ids are null or shared by different texts."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*fields).alias("row_key")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column) -> Column:
    """Lowercase the text and extract all sequences of letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_shingles(tokens: Column, width: int) -> Column:
    """Return all space-joined ``width``-word shingles. Shorter inputs produce a single shingle."""
    starts = sequence(lit(1), greatest(size(tokens) - width + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice(tokens, start, width), " ")
    )


def filter_documents(
    docs: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Filter ``docs`` by an operator's results, preserving all columns.

    ``results`` must have a ``row_key``, and ``condition`` selects which of its rows to keep.
    Documents without a result are kept. Rows with the same id and text share a key; if that key
    both passes and fails the condition, as happens in deduplication, exactly one row is kept.
    """
    rejected = checkpointed(
        results.groupBy("row_key")
        .agg(
            bool_and(condition).alias("all_stay"), bool_or(condition).alias("one_stays")
        )
        .filter("NOT all_stay")
        .drop("all_stay")
    )
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    joined = lookup_join(
        keyed_docs,
        rejected,
        ["row_key"],
        row_bytes=ROW_KEY_BYTES,
        max_rows=rejected.count(),
    )
    filtered = joined.filter("one_stays IS NULL").select("row")
    if not rejected.filter("one_stays").isEmpty():
        duplicates = joined.filter("one_stays").groupBy("row_key")
        deduplicated = duplicates.agg(
            min_by("row", xxhash64(to_json("row"))).alias("row")
        )
        filtered = filtered.union(deduplicated.select("row"))
    return filtered.select("row.*")


def sample_per_class(
    df: DataFrame, label_col: str, sample_key: Column, limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per class by hashing ``sample_key``, and add ``class_size``.

    Rows are downsampled before the shuffle, so no task receives much more than ``limit`` rows of a
    class. Rows within a class are deduplicated by ``sample_key``.
    """
    class_sizes = df.groupBy(label_col).agg(count("*").alias("class_size"))
    unit_hash = shiftrightunsigned(xxhash64(sample_key), 11) / float(1 << 53)
    joined = lookup_join(df, class_sizes, [label_col], row_bytes=64).withColumn(
        "draw", unit_hash
    )
    sampled = joined.filter(col("draw") * col("class_size") < OVERSAMPLING * limit + 32)
    rank = row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    ranked = sampled.dropDuplicates([label_col, "draw"]).withColumn("rank", rank)
    return ranked.filter(col("rank") <= limit).drop("draw", "rank")
