"""Benchmark contamination detection for training documents, implemented in Spark SQL.

Each benchmark item is compared with a document's sliding windows of the same word count.

1. Compute SimHash fingerprints from the word shingles of each window and item.
2. Split fingerprints into enough blocks that any two within the Hamming radius differ by at most
   one bit in some block. Items are indexed by each block's value and its one-bit variants, so an
   equi-join finds every item within the radius (multi-index hashing: Norouzi, Punjani and Fleet,
   2012).
3. Verify candidates by exact weighted Jaccard similarity, weighting each shingle by its
   occurrence count.

A corpus has one window per word position and item length, and nearly all of them share too few
shingles with the entire benchmark to pass step 3. These are pruned before fingerprinting, which
does not affect the results.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    bit_count,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rillet.llm.documents import (
    ROW_KEY_BYTES,
    row_key,
    text_or_empty,
    word_shingles,
    words,
)
from rillet.plans.bounds import get_broadcast_limit
from rillet.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from rillet.plans.reuse import checkpointed, with_pushdown_barrier, spread

BITS = 64

# Number of bits each benchmark shingle sets within a single Bloom filter cell.
BLOOM_BITS = 3

BLOCK_KEY_COLUMNS = ["item_words", "block", "value"]


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Flag contaminated rows of ``docs``. Options are forwarded to ``find_benchmark_matches``.

    Returns ``doc_id``, ``contaminated``, ``n_items``, the most similar ``item_id`` (smallest on
    ties; null if clean), its ``similarity`` (0 if clean) and ``row_key`` for every input row,
    including duplicates. Null texts and texts without words are clean.
    """
    matches = find_benchmark_matches(docs, benchmark, **options)
    summary = matches.groupBy("row_key").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    joined = lookup_join(
        docs.select(row_key()), summary, ["row_key"], row_bytes=2 * ROW_KEY_BYTES
    )
    return joined.fillna({"n_items": 0, "similarity": 0.0}).select(
        "row_key.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
        "row_key",
    )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 17,
) -> DataFrame:
    """Return the best window for each matching document and benchmark item ``(item_id, text)``.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``start`` (the window's zero-based word offset;
    earliest on ties), ``distance`` (Hamming distance between the fingerprints) and ``row_key``.

    Words are lowercased alphanumeric sequences. A document shorter than an item is a single window.
    An item shorter than a shingle is a single shingle, so its words must match exactly. Null texts
    and texts without words never match. Rows are deduplicated by id and text, null ids are treated
    like any other id, and the result is empty if either input is empty. Texts are never truncated,
    and other columns are ignored.

    Args:
        max_distance: Maximum Hamming distance. At a similarity of exactly 0.8, about 10 bits
            differ, and the default gives about 99% recall. Identical words always have distance 0.
    """
    if shingle_words < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words must be positive, and min_similarity above 0 and at most 1"
        )
    if not 0 <= max_distance <= BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS}")
    hashed = checkpointed(
        _tokenize(benchmark, "item_id")
        .filter("size(words) > 0")
        .withColumn("item", sha2(array_join("words", " "), 256))
    )
    items = hashed.dropDuplicates(["item"]).selectExpr(
        "item", "words", "size(words) AS item_words"
    )
    items = checkpointed(_add_fingerprints(items, shingle_words))

    texts = spread(docs.select("doc_id", "text")).select(row_key(), "text")
    windows = _add_fingerprints(
        _find_candidate_windows(texts, items, shingle_words, min_similarity),
        shingle_words,
    )
    candidates = _find_items_within_radius(windows.drop("words"), items, max_distance)
    verified = _add_similarity(candidates, items).filter(
        col("similarity") >= min_similarity
    )

    sort_key = struct((-col("similarity")).alias("negated"), "start", "distance")
    return (
        verified.join(hashed.select("item", "item_id").distinct(), "item")
        .groupBy("row_key", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .selectExpr(
            "row_key.doc_id",
            "item_id",
            "-best.negated AS similarity",
            "best.start",
            "best.distance",
            "row_key",
        )
    )


def _tokenize(df: DataFrame, *keep_cols: str) -> DataFrame:
    return with_pushdown_barrier(
        df.select(*keep_cols, "text"), "words", words(text_or_empty())
    ).drop("text")


def _add_fingerprints(df: DataFrame, shingle_words: int) -> DataFrame:
    """Add the sorted ``shingles`` of ``words`` and their count-weighted SimHash ``fingerprint``."""
    shingles = sort_array(word_shingles(col("words"), shingle_words))
    df = with_pushdown_barrier(df, "shingles", shingles)
    df = with_pushdown_barrier(
        df, "hashes", transform("shingles", lambda x: xxhash64(x))
    )
    set_bit_count = "size(filter(hashes, hash -> getbit(hash, bit) = 1))"
    fingerprint = f"""
        aggregate(sequence(0, {BITS - 1}), 0L,
                  (bits, bit) -> bits | shiftleft(if(2 * {set_bit_count} > size(hashes), 1L, 0L), bit))"""
    return with_pushdown_barrier(df, "fingerprint", expr(fingerprint)).drop("hashes")


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return the ``words`` of each window that shares enough shingles with items of its length.

    A window of ``w`` shingles that shares ``s`` with an item of ``m`` shingles has similarity
    ``s / (m + w - s)``, so reaching threshold ``t`` requires ``s >= t * (m + w) / (1 + t)``.
    """
    hits = _find_shared_shingles(texts, items, shingle_words).groupBy(
        "row_key", "item_words"
    )
    hits = hits.agg(
        F.max("n_shingles").alias("n"), sort_array(collect_set("at")).alias("hits")
    )
    overlap_ratio = min_similarity / (1 + min_similarity)
    with_min_overlap = (
        hits.withColumn("m", expr(f"greatest(item_words - {shingle_words} + 1, 1)"))
        .withColumn("w", least("m", "n"))
        .withColumn(
            "needed", expr(f"greatest(int(ceil({overlap_ratio}D * (m + w) - 1e-9)), 1)")
        )
    )
    # Emit each window only once, for the first hit it contains.
    starts_sql = """
        flatten(transform(
            transform(hits, (hit, i) -> named_struct(
                'low', greatest(get(hits, i + needed - 1) - w + 1, get(hits, i - 1) + 1, 0),
                'high', if(i + needed <= size(hits), least(hit, n - w), -1))),
            range -> if(range.low <= range.high, sequence(range.low, range.high), array())))"""
    candidates = (
        with_pushdown_barrier(with_min_overlap, "starts", expr(starts_sql))
        .filter("size(starts) > 0")
        .groupBy("row_key")
        .agg(collect_list(struct("item_words", "starts")).alias("windows"))
    )
    row_bytes = ROW_KEY_BYTES + expr(
        "64 * size(windows) + 4 * size(flatten(windows.starts))"
    )
    joined = lookup_join(texts, candidates, ["row_key"], row_bytes=row_bytes)
    return (
        _tokenize(joined.filter("windows IS NOT NULL"), "row_key", "windows")
        .select("row_key", "words", inline("windows"))
        .select("row_key", "words", "item_words", explode("starts").alias("start"))
        .withColumn("words", expr("slice(words, start + 1, item_words)"))
    )


def _find_shared_shingles(
    texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each position ``at`` which a text shares a shingle with an ``item_words``-word item."""
    width = least("item_words", lit(shingle_words))
    widths, n_words = items.agg(collect_set(width), F.sum("item_words")).first()
    by_shingle = _hash_shingles(
        items.withColumn("width", width), shingle_words
    ).groupBy("shingle")
    item_shingles = checkpointed(
        by_shingle.agg(collect_set("item_words").alias("sizes"))
    )

    tokens = _tokenize(texts, "row_key")
    tokens = tokens.withColumn("width", explode(lit(widths).cast("array<int>")))
    text_shingles = _hash_shingles(tokens, shingle_words).drop("words", "width")
    filtered = checkpointed(
        _apply_bloom_filter(text_shingles, item_shingles, n_words or 0)
    )
    joined = lookup_join(
        filtered, item_shingles, ["shingle"], row_bytes=32 + 4 * size("sizes")
    )
    return joined.withColumn("item_words", explode("sizes"))


def _hash_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Emit one row per ``width``-word shingle, hashed in generated code without copying words."""
    df = df.withColumn("n_shingles", expr("size(words) - width + 1")).filter(
        "n_shingles > 0"
    )
    word_cols = [
        expr(f"if({i} < width, words[at + {i}], NULL)") for i in range(shingle_words)
    ]
    positions = df.withColumn("at", expr("explode(sequence(0, n_shingles - 1))"))
    return positions.withColumn("shingle", xxhash64(*word_cols))


def _apply_bloom_filter(
    df: DataFrame, members: DataFrame, max_members: int
) -> DataFrame:
    """Keep all rows whose ``shingle`` is in ``members``, plus a few false positives.

    The filter always fits within the broadcast limit, which avoids shuffling the corpus's shingles
    even when the benchmark is too large to broadcast.
    """
    max_cells = get_broadcast_limit(df.sparkSession) // (16 + ROW_OVERHEAD_BYTES)
    cell = pmod("shingle", lit(max(1, min(max_members, max_cells)))).alias("cell")
    shifts = (BITS - 6 * (1 + probe) for probe in range(BLOOM_BITS))
    bits = (
        expr(f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))")
        for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = members.groupBy(cell).agg(bit_or(mask).alias("marks"))
    joined = df.select("*", cell).join(broadcast(bloom_filter), "cell")
    return joined.filter(col("marks").bitwiseAND(mask) == mask).select(df.columns)


def _find_items_within_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Pair each window once with each ``item`` of its length within ``radius``; add ``distance``."""
    n_blocks = max(2, radius // 2 + 1)
    block_ranges = list(
        pairwise(BITS * block // n_blocks for block in range(n_blocks + 1))
    )

    def split_into_blocks(fingerprint: Column) -> Column:
        return array(
            *[
                shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1)
                for low, high in block_ranges
            ]
        )

    masks = lit(
        [[0, *(1 << bit for bit in range(high - low))] for low, high in block_ranges]
    )
    exploded_blocks = posexplode(split_into_blocks(col("fingerprint"))).alias(
        "block", "value"
    )
    index = (
        items.select("item", "item_words", "fingerprint", exploded_blocks)
        .withColumn("flip", explode(masks[col("block")]))
        .withColumn("value", expr("value ^ flip"))
        .groupBy(BLOCK_KEY_COLUMNS)
        .agg(
            collect_list(expr("struct(item, fingerprint AS item_print)")).alias("filed")
        )
    )
    probes = windows.select("*", exploded_blocks)
    joined = lookup_join(
        probes, index, BLOCK_KEY_COLUMNS, row_bytes=128 * size("filed")
    )
    neighbors = expr(
        f"filter(filed, one -> bit_count(one.item_print ^ fingerprint) <= {radius})"
    )
    diff_bits = expr("item_print ^ fingerprint")
    block_matches = transform(
        split_into_blocks(diff_bits), lambda value: bit_count(value) <= 1
    )
    return (
        joined.select(*windows.columns, "block", inline(neighbors))
        .filter(array_position(block_matches, True) == col("block") + 1)
        .select(
            "row_key",
            "start",
            "shingles",
            "item",
            bit_count(diff_bits).alias("distance"),
        )
    )


def _add_similarity(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Add weighted Jaccard ``similarity``, numbering repeated shingles to treat multisets as sets."""
    numbered = expr(
        "transform(shingles, (one, i) -> concat(i + 1 - array_position(shingles, one), ':', one))"
    )
    item_shingles = items.select("item", numbered.alias("item_shingles"))
    row_bytes = expr(
        "octet_length(array_join(item_shingles, '')) + 16 * size(item_shingles)"
    )
    pairs = lookup_join(candidates, item_shingles, ["item"], row_bytes=row_bytes + 96)
    pairs = with_pushdown_barrier(
        pairs, "shared", size(array_intersect(numbered, "item_shingles"))
    )
    union_size = size("shingles") + size("item_shingles") - col("shared")
    return pairs.select(
        "row_key",
        "item",
        "start",
        "distance",
        (col("shared") / union_size).alias("similarity"),
    )
