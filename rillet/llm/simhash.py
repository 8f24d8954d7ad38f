"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Each distinct fingerprint is indexed in several hash tables, keyed by the bits that each table's
mask selects. For any two fingerprints within the Hamming radius, at least one mask clears all their
differing bits (Pagh, 2016), so there are no false negatives. Fingerprints are compared only within
a bucket, and each task emits only a spanning forest of the resulting edges. Oversized buckets are
split into tiles, and each tile pair is compared independently.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from rillet.llm.components import (
    LINKS_PER_TASK,
    connected_components,
    contract_to_stars,
)
from rillet.llm.documents import row_key, text_or_empty
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed, spread

BITS = 64
HASH_SEED = 42

# The number of hash tables doubles with each additional bit of radius.
MAX_HAMMING_RADIUS = 10

# Approximate chunk size, in bytes, for tokenizing long texts.
PIECE_BYTES = 1 << 20
WHITESPACE = re.compile(rb"[\x20\x09-\x0D]")

BUCKET_KEY_COLUMNS = ["table", "bits"]


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Group documents connected by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id), ``kept`` and ``row_key``.

    Null texts and texts with no words have fingerprint zero and are matched like any other. Null
    ids sort last. Exactly one row per group is marked ``kept``: the one with the smallest id, even
    if several rows share that id. Texts are never truncated, other columns are ignored, and empty
    input produces no rows.

    Args:
        tile_size: Approximate number of fingerprints per tile in an oversized bucket.
        links_per_task: Maximum number of edges per task when computing connected components.
    """
    if tile_size < 1:
        raise ValueError("tile_size must be positive")
    masks = covering_masks(max_distance)
    # The last field is only a tiebreaker for duplicate rows. Checkpointing keeps its values stable.
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "row_key",
        monotonically_increasing_id().alias("serial"),
    )
    fingerprints = compute_fingerprints(docs, shingle_words).select(
        "fingerprint", sort_key.alias("precedence")
    )
    fingerprints = checkpointed(fingerprints)
    grouped = fingerprints.groupBy("fingerprint")
    nodes = checkpointed(
        grouped.agg(F.min("precedence").alias("first"), count("*").alias("n"))
    )
    edges = _build_tile_pairs(nodes, masks, tile_size).mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "one long, other long"
    )
    # A retried task may emit a different spanning forest, so checkpoint before any shuffle.
    edges = checkpointed(edges)
    components = connected_components(edges, links_per_task).toDF(
        "fingerprint", "component"
    )

    # Most documents have no duplicates, so exclude singleton groups from the lookup.
    members = checkpointed(
        nodes.join(components, "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    canonical_keys = members.groupBy("component").agg(F.min("first").alias("leader"))
    members = lookup_join(members, canonical_keys, ["component"], row_bytes=80).drop(
        "component", "first"
    )
    joined = lookup_join(fingerprints, members, ["fingerprint"], row_bytes=80)
    canonical_key = coalesce("leader", "precedence")
    return joined.select(
        "precedence.row_key.doc_id",
        "fingerprint",
        canonical_key["row_key"]["doc_id"].alias("component_id"),
        (canonical_key["serial"] == col("precedence.serial")).alias("kept"),
        "precedence.row_key",
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and the 64-bit ``fingerprint`` of each document's full text.

    Text is split on ASCII whitespace, with A to Z lowercased. Every shingle, including duplicates,
    is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash(text_or_empty().cast("binary")).alias("fingerprint")
    return spread(docs.select("doc_id", "text")).select(
        "doc_id", row_key(), fingerprint
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits are all zero in at least one mask.

    Each bit position is assigned a binary vector of length ``radius + 1``. Every non-zero vector
    defines a mask that selects the bits whose vectors have an odd dot product with it. For any
    ``radius`` vectors, some non-zero vector is orthogonal to them all, so its mask clears their
    bits.
    """
    if not 0 <= radius <= MAX_HAMMING_RADIUS:
        raise ValueError(f"the bit distance must be between 0 and {MAX_HAMMING_RADIUS}")
    vectors = np.arange(1, 2 << radius)
    bit_vectors = np.resize(np.random.RandomState(radius).permutation(vectors), BITS)
    mask_bits = np.bitwise_count(vectors[:, None] & bit_vectors) & 1
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def _fingerprint(text: bytes, width: int) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text, width):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    overlap, start, is_short = [], 0, True
    while start < len(text):
        boundary = WHITESPACE.search(text, start + PIECE_BYTES)
        end = boundary.end() if boundary else len(text)
        words = overlap + text[start:end].lower().split()
        if len(words) >= width:
            is_short = False
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        overlap = words[max(0, len(words) - width + 1) :]
        start = end
    if is_short and overlap:
        yield [b" ".join(overlap)]


def _build_tile_pairs(nodes: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Return fingerprint arrays ``one`` and ``other`` to compare. A small bucket is one tile."""
    masked = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    entries = spread(nodes.select("fingerprint")).select(
        "fingerprint", posexplode(masked).alias(*BUCKET_KEY_COLUMNS)
    )
    tile_count = ceil(count("*") / tile_size).alias("tiles")
    oversized_buckets = (
        entries.groupBy(BUCKET_KEY_COLUMNS).agg(tile_count).filter("tiles > 1")
    )
    tiles = (
        lookup_join(entries, oversized_buckets, BUCKET_KEY_COLUMNS, row_bytes=24)
        .fillna({"tiles": 1})
        .withColumn("tile", pmod(xxhash64("fingerprint"), "tiles"))
        # Nearly all buckets hold one fingerprint, so map-side aggregation would not help.
        .repartition(*BUCKET_KEY_COLUMNS, "tile")
        .groupBy(*BUCKET_KEY_COLUMNS, "tile", "tiles")
        .agg(collect_list("fingerprint").alias("members"))
        .filter("tiles > 1 OR size(members) > 1")
    )
    replicated_tiles = tiles.withColumn(
        "partner", expr("explode(sequence(0, tiles - 1))")
    )
    return (
        replicated_tiles.groupBy(
            *BUCKET_KEY_COLUMNS, least("tile", "partner"), greatest("tile", "partner")
        )
        .agg(collect_list("members").alias("sides"))
        .selectExpr("element_at(sides, 1) AS one", "element_at(sides, -1) AS other")
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges, n_edges = [], 0
        for row_number, tile_pair in enumerate(
            zip(batch["one"], batch["other"]), start=1
        ):
            left, right = (tile.values.to_numpy() for tile in tile_pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(distances <= max_distance)
            edges.append(np.stack([left[left_idx], right[right_idx]]))
            n_edges += len(left_idx)
            if n_edges > LINKS_PER_TASK or row_number == len(batch):
                yield pa.record_batch(
                    list(contract_to_stars(*np.hstack(edges))), ["one", "other"]
                )
                edges, n_edges = [], 0
