"""Exact deduplication using an extendible hash index on shared storage, implemented in Spark SQL.

The leading bits of a text's hash key select a directory slot, which points to a bucket (a key
range). While any bucket exceeds capacity, the directory doubles and those buckets split. Each
bucket is then processed by a single task, which builds a collision chain per key by comparing text
bytes. Hash collisions therefore cost time but never merge distinct texts, and each text is
shuffled once.

Splitting cannot fix skew caused by one very common text. Such hot keys are salted across overflow
pages, each processed by a single task, and only one text per page and chain entry is compared again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    length,
    lit,
    pmod,
    rank,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rillet.llm.documents import ascii_lower, row_key, text_or_empty
from rillet.llm.shared_tables import new_checkpoint_path, materialize
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed, with_pushdown_barrier

# The directory has at most 2 ** MAX_DEPTH slots. A corpus that would need more gets larger buckets.
MAX_DEPTH = 20

# Per-row overhead counted toward bucket size, in addition to the text.
ROW_BYTES = 64

# For small corpora, shrink buckets down to this size so that every task gets several.
MIN_BUCKET_BYTES = 64 << 10
BUCKETS_PER_TASK = 4

# A key whose rows exceed 1 / PAGES_PER_BUCKET of a bucket moves to overflow pages of that size.
PAGES_PER_BUCKET = 4

CHAIN_KEY_COLUMNS = ["bucket", "page", "key"]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    index_dir: str | None = None,
    bucket_bytes: int = 64 << 20,
    key_bits: int = 63,
) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept``, ``text_sha256`` (of the lowercased text) and ``row_key``.

    Null texts are treated as empty, and null ids sort lowest. Exactly one row per group is kept,
    even if several rows share the largest id. Texts are never truncated, other columns are
    ignored, and empty input yields no rows.

    Args:
        index_dir: A new folder for the index's ``directory`` and ``buckets`` tables. Defaults to
            a path under ``spark.checkpoint.dir``.
        bucket_bytes: Bucket capacity, in bytes of text.
        key_bits: Hash key length in bits. Only affects the length of the collision chains.
    """
    if bucket_bytes < 1 or not 1 <= key_bits <= 63:
        raise ValueError("bucket_bytes must be positive, and key_bits between 1 and 63")
    index_dir = index_dir or new_checkpoint_path(docs.sparkSession, "hash-index")
    df = with_pushdown_barrier(
        docs.select(row_key(), "text"),
        "bytes",
        ascii_lower(text_or_empty()).cast("binary"),
    )
    df = df.select(
        "row_key",
        "bytes",
        shiftrightunsigned(xxhash64("bytes"), 64 - key_bits).alias("key"),
    )
    bucketed = _assign_buckets(df, f"{index_dir}/directory", bucket_bytes, key_bits)
    entries = materialize(_build_collision_chains(bucketed), f"{index_dir}/buckets")
    return _merge_overflow_pages(entries).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"
    )


def _assign_buckets(
    df: DataFrame, directory_path: str, bucket_bytes: int, key_bits: int
) -> DataFrame:
    """Build the directory and assign each row a ``bucket`` and ``page`` (0 is the primary page)."""
    spark = df.sparkSession
    size_bytes = F.sum(length("bytes").cast("long") + ROW_BYTES).alias("weight")
    key_sizes = checkpointed(df.groupBy("key").agg(size_bytes))
    total_bytes = key_sizes.agg(F.sum("weight")).first()[0] or 0
    target_bytes = total_bytes // (
        BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    capacity = max(
        min(bucket_bytes, max(target_bytes, MIN_BUCKET_BYTES)),
        2 * total_bytes >> MAX_DEPTH,
    )
    page_bytes = max(1, capacity // PAGES_PER_BUCKET)

    is_hot_key = col("weight") > page_bytes
    directory, depth = _grow_directory(
        key_sizes.filter(~is_hot_key), total_bytes, capacity, key_bits
    )
    directory = materialize(directory, directory_path).select("slot", "bucket")
    page_counts = key_sizes.filter(is_hot_key).select(
        "key", ceil(col("weight") / page_bytes).alias("pages")
    )

    df = df.withColumn("slot", _directory_slot(depth, key_bits))
    df = lookup_join(df, directory, ["slot"], row_bytes=16, max_rows=1 << depth)
    df = lookup_join(
        df, page_counts, ["key"], row_bytes=16, max_rows=total_bytes // page_bytes
    )
    page = 1 + pmod(xxhash64("row_key", spark_partition_id()), "pages")
    return df.withColumn("page", coalesce(page, lit(0))).drop("slot", "pages")


def _directory_slot(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth)


def _grow_directory(
    key_sizes: DataFrame, total_bytes: int, capacity: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Double the directory until no bucket exceeds capacity. A bucket's id is its first slot."""
    max_depth = min(MAX_DEPTH, key_bits)
    # At any smaller depth, even the average bucket would exceed capacity.
    depth = min(max_depth, max(0, (total_bytes // capacity).bit_length() - 1))
    directory = key_sizes.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while depth < max_depth:
        oversized = checkpointed(
            key_sizes.groupBy(_directory_slot(depth, key_bits).alias("slot"))
            .agg((F.sum("weight") > capacity).alias("splits"))
            .filter("splits")
        )
        if not (n_splits := oversized.count()):
            break
        flagged = lookup_join(
            directory, oversized, ["slot"], row_bytes=16, max_rows=n_splits
        )
        directory = flagged.selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + if(splits, 1, 0) AS local_depth",
        )
        depth += 1
    first_slot = expr(f"slot - slot % shiftleft(1L, {depth} - local_depth)")
    return directory.withColumn("bucket", first_slot), depth


def _build_collision_chains(bucketed: DataFrame) -> DataFrame:
    """Number the distinct texts per bucket, page and key, and aggregate each duplicate group."""
    chain_window = Window.partitionBy(*CHAIN_KEY_COLUMNS).orderBy("bytes")
    is_first_in_group = rank().over(chain_window) == row_number().over(chain_window)
    chained = bucketed.repartition("bucket", "page").select(
        *CHAIN_KEY_COLUMNS,
        dense_rank().over(chain_window).alias("link"),
        "row_key",
        sha2("bytes", 256).alias("text_sha256"),
        when((col("page") > 0) & is_first_in_group, col("bytes")).alias("bytes"),
    )
    group_window = Window.partitionBy(*CHAIN_KEY_COLUMNS, "link").orderBy(
        desc("row_key")
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return chained.withColumns(
        {
            "keep_id": F.max("row_key.doc_id").over(full_window),
            "group_size": count("*").over(full_window),
            "kept": row_number().over(group_window) == 1,
        }
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Merge duplicate groups with identical bytes across overflow pages."""
    representatives = entries.filter("bytes IS NOT NULL")
    groups = representatives.groupBy("key", "bytes").agg(
        F.max(struct("keep_id", "page")).alias("winner"),
        F.sum("group_size").alias("total"),
    )
    merged = lookup_join(
        representatives, groups, ["key", "bytes"], row_bytes=length("bytes") + 64
    )
    join_keys = ["key", "page", "link"]
    entries = lookup_join(
        entries, merged.select(*join_keys, "winner", "total"), join_keys, row_bytes=64
    )
    return entries.withColumns(
        {
            "keep_id": coalesce("winner.keep_id", "keep_id"),
            "group_size": coalesce("total", "group_size"),
            "kept": col("kept") & (coalesce("winner.page", "page") == col("page")),
        }
    )
