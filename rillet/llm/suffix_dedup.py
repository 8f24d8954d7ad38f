"""Exact substring deduplication using sparse suffix arrays.

Two windows are equal if and only if their texts match far enough to the right and left of their
anchors (see ``anchors``). It is therefore sufficient to sort the suffixes that start at anchors and
the reversed prefixes that end there, then read the longest common extensions from both arrays:

1. Count the anchor hashes. An anchor whose hash occurs once cannot be part of a duplicate, so most
   of a corpus is filtered out before sorting.
2. Bucket the remaining segments by that hash and sort each bucket (see ``suffix_sort``).
3. Salt skewed buckets and sort each sub-bucket separately. First occurrences from each sub-bucket
   are compared in further rounds, with finer keys, until no bucket is skewed.

Hash collisions do not affect the result. A window's *lead* is its byte count before the anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from rillet.llm.anchors import find_segments, gram_bytes, rebatch_segments
from rillet.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    rebatch_by_key,
)
from rillet.llm.documents import text_or_empty
from rillet.llm.shared_tables import scratch_folder, materialize
from rillet.llm.suffix_sort import build_suffix_array
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed, spread

MAX_WINDOW_BYTES = 1 << 12
MAX_DOC_ID = (1 << 63) - 1

# Batch size for pre-aggregating anchor counts before the shuffle. This limits skew: however
# frequent an anchor is, its task receives at most one row per batch for it.
ANCHORS_PER_COUNT_BATCH = 1 << 20

# Approximate number of suffix bytes that a task sorts at a time.
BYTES_PER_SORT_BATCH = 1 << 20

# Number of ranges that a skewed bucket's leads are split into for the next round.
REFINEMENT_FACTOR = 8

DOCUMENT_KEY_COLUMNS = ["doc", "text_hash"]
ANCHOR_SCHEMA = "doc long, text_hash long, anchor int"


def deduplicate_substrings(
    docs: DataFrame, *, min_bytes: int = 100, bucket_rows: int = 2048
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same one.
    Substrings never span documents, may overlap, and are matched against the original input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges,
    each with ``start`` and exclusive ``end``) and ``kept``. ``kept`` holds the remaining UTF-8
    bytes as binary, because a span boundary may fall inside a character.

    Null text is treated as empty, and a null id as the largest id. Rows with the same id and text
    are one document and get the same result. Different texts with the same id are ordered by hash.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    Args:
        bucket_rows: The number of suffixes above which a bucket is split into sub-buckets.
    """
    if not 2 <= min_bytes <= MAX_WINDOW_BYTES or bucket_rows < 2:
        raise ValueError(
            f"min_bytes must be 2 to {MAX_WINDOW_BYTES}, and bucket_rows at least 2"
        )
    texts = spread(docs.select("doc_id", "text")).select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64("text").alias("text_hash"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    with scratch_folder(docs.sparkSession) as folder:
        candidates = materialize(
            _find_duplicate_anchors(texts, min_bytes, bucket_rows), f"{folder}/anchors"
        )
        segments = _fetch_candidate_segments(texts, candidates, min_bytes)
        skewed_keys = candidates.filter("parts > 1").select("key", "parts").distinct()
        duplicates = _find_duplicate_spans(
            segments, skewed_keys, min_bytes, bucket_rows, folder
        )
        spans = checkpointed(_merge_spans(duplicates, DOCUMENT_KEY_COLUMNS))

    with_spans = lookup_join(
        texts, spans, DOCUMENT_KEY_COLUMNS, row_bytes=32 * (size("spans") + 1)
    )
    with_spans = with_spans.withColumn("spans", coalesce("spans", array()))
    n_bytes = length("bytes").cast("long").alias("n_bytes")
    return with_spans.select("doc_id", n_bytes, "spans", _remove_spans().alias("kept"))


def _find_duplicate_anchors(
    texts: DataFrame, window: int, bucket_rows: int
) -> DataFrame:
    """Return segments with a non-unique anchor hash, and their sub-bucket count in ``parts``."""
    # Row order determines which row carries a count, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions(DOCUMENT_KEY_COLUMNS).select(
        "doc", "bytes"
    )
    anchors = sorted_texts.mapInArrow(
        partial(_count_anchors, window=window),
        "key long, doc long, start int, size int, n int",
    )
    with_totals = anchors.withColumn(
        "total", F.sum("n").over(Window.partitionBy("key"))
    )
    return with_totals.filter("n = 0 OR total > 1").selectExpr(
        "doc",
        "start",
        "start + size AS end",
        f"if(total > {bucket_rows}, key, NULL) AS key",
        f"ceil(total / {bucket_rows}) AS parts",
    )


def _count_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment. ``n`` is a key's count on its first row in a batch, otherwise 0.

    Rows with ``n = 0`` have a known duplicate anchor, so they get synthetic keys to avoid skew.
    """
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["bytes"])
        for segments in rebatch_segments(
            find_segments(data, offsets, window), ANCHORS_PER_COUNT_BATCH
        ):
            _, first_indices, counts = np.unique(
                segments.key, return_index=True, return_counts=True
            )
            n = np.zeros(len(segments.key), np.int32)
            n[first_indices] = counts
            doc_ids = batch["doc"].to_numpy()[segments.text]
            yield pa.record_batch(
                {
                    "key": np.where(
                        n > 0, segments.key, (doc_ids << 24) + segments.first // 4096
                    ),
                    "doc": doc_ids,
                    "start": (segments.first - offsets[segments.text]).astype(np.int32),
                    "size": (segments.last - segments.first + window).astype(np.int32),
                    "n": n,
                }
            )


def _fetch_candidate_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract the candidate spans of each text and split them into segments with their bytes."""
    candidate_spans = _merge_spans(candidates, ["doc"])
    with_spans = lookup_join(
        texts, candidate_spans, ["doc"], row_bytes=32 * (size("spans") + 1)
    )
    excerpts = with_spans.select(
        *DOCUMENT_KEY_COLUMNS, "bytes", inline("spans")
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        "substring(bytes, start + 1, end - start) AS bytes",
    )
    return excerpts.mapInArrow(
        partial(_extract_segments, window=window),
        f"{ANCHOR_SCHEMA}, key long, lead int, bytes binary",
    )


def _extract_segments(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment with its first window's ``lead`` and the ``bytes`` of all its windows."""
    for batch in batches:
        data, offsets = to_bytes_and_offsets(batch["bytes"])
        shift = batch["start"].to_numpy() - offsets[:-1]
        for segments in find_segments(data, offsets, window):
            sizes = segments.last - segments.first + window
            bounds = lengths_to_offsets(sizes)
            source_indices = np.repeat(segments.first - bounds[:-1], sizes) + np.arange(
                bounds[-1]
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(segments.text)
                        for name in DOCUMENT_KEY_COLUMNS
                    },
                    "anchor": (segments.anchor + shift[segments.text]).astype(np.int32),
                    "key": segments.key,
                    "lead": (segments.anchor - segments.first).astype(np.int32),
                    "bytes": to_binary_array(data[source_indices], bounds),
                }
            )


def _find_duplicate_spans(
    segments: DataFrame,
    skewed_keys: DataFrame,
    window: int,
    bucket_rows: int,
    folder: str,
) -> DataFrame:
    """Return the ``start`` and ``end`` of the duplicate windows in each segment that has any."""
    leads_per_key = window - gram_bytes(window) + 1
    duplicates = []
    for round_index in count():
        with_parts = lookup_join(segments, skewed_keys, ["key"], row_bytes=16)
        marked = materialize(
            _sort_buckets(with_parts, window), f"{folder}/meeting-{round_index}"
        )
        duplicates.append(
            marked.filter("repeated_high IS NOT NULL").selectExpr(
                *DOCUMENT_KEY_COLUMNS,
                "anchor - repeated_high AS start",
                f"anchor - repeated_low + {window} AS end",
            )
        )
        unresolved = marked.filter("bytes IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, duplicates)
        leads_per_key = max(1, leads_per_key // REFINEMENT_FACTOR)
        segments = _split_segments(
            unresolved.distinct(), window, leads_per_key, seed=round_index
        )
        num_parts = ceil(F.count("*") / bucket_rows).alias("parts")
        skewed_keys = segments.groupBy("key").agg(num_parts).filter("parts > 1")


def _sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    salt = pmod(
        xxhash64(*DOCUMENT_KEY_COLUMNS, "anchor", spark_partition_id()), "parts"
    )
    bucketed = segments.select(
        xxhash64("key", salt).alias("bucket"),
        col("parts").isNotNull().alias("is_part"),
        *DOCUMENT_KEY_COLUMNS,
        "anchor",
        "lead",
        "bytes",
    )
    ordered = bucketed.repartition("bucket").sortWithinPartitions(
        "bucket", *DOCUMENT_KEY_COLUMNS, "anchor"
    )
    range_schema = "repeated_low int, repeated_high int, first_low int, first_high int"
    return ordered.mapInArrow(
        partial(_mark_duplicate_windows, window=window),
        f"{ANCHOR_SCHEMA}, lead int, bytes binary, {range_schema}",
    )


def _mark_duplicate_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's lead ranges for duplicate windows and for first occurrences.

    A segment keeps its ``bytes`` only if it still has to be compared with other sub-buckets.
    """
    for batch in rebatch_by_key(batches, "bucket", BYTES_PER_SORT_BATCH // window):
        is_duplicate, is_first = _compare_windows(batch, window)
        is_first &= batch["is_part"].to_numpy(zero_copy_only=False)
        is_unresolved = is_first.any(axis=0)
        marked = pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in (*DOCUMENT_KEY_COLUMNS, "anchor", "lead")
                },
                "bytes": pc.if_else(is_unresolved, batch["bytes"], None),
                **_lead_range("repeated", is_duplicate),
                **_lead_range("first", is_first),
            }
        )
        yield marked.filter(is_unresolved | is_duplicate.any(axis=0))


def _compare_windows(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of duplicate windows and of first occurrences, indexed by lead and segment.

    The segments of each bucket must be in corpus order.
    """
    max_lead = window - gram_bytes(window)
    data, offsets = to_bytes_and_offsets(batch["bytes"])
    high = batch["lead"].to_numpy()
    low = high - (np.diff(offsets) - window)
    context = sliding_window_view(np.pad(data, window), 2 * window)[offsets[:-1] + high]
    suffixes = context[:, window:] * (np.arange(window) < (window - low)[:, None])
    reversed_prefixes = context[:, window - 1 :: -1] * (
        np.arange(window) < high[:, None]
    )
    buckets = batch["bucket"].to_numpy()
    suffix_array = build_suffix_array(suffixes, buckets)
    prefix_array = build_suffix_array(reversed_prefixes[:, :max_lead], buckets)

    locations = np.stack(
        [batch[name].to_numpy() for name in (*DOCUMENT_KEY_COLUMNS, "anchor")]
    )
    position = np.cumsum(
        np.r_[True, (locations[:, 1:] != locations[:, :-1]).any(axis=0)]
    )
    is_duplicate, is_first = np.zeros((2, max_lead + 1, len(batch)), bool)
    for lead in range(max_lead + 1):
        rows = np.flatnonzero((low <= lead) & (lead <= high))
        content_ids = suffix_array.classes(
            window - lead, rows
        ) << 32 | prefix_array.classes(lead, rows)
        _, first_indices, group_ids = np.unique(
            content_ids, return_index=True, return_inverse=True
        )
        is_duplicate[lead, rows] = (
            position[rows] > position[rows[first_indices]][group_ids]
        )
        is_first[lead, rows[first_indices]] = True
    return is_duplicate, is_first


def _lead_range(name: str, mask: np.ndarray) -> dict[str, pa.Array]:
    is_empty = ~mask.any(axis=0)
    low = mask.argmax(axis=0)
    high = len(mask) - 1 - mask[::-1].argmax(axis=0)
    return {
        f"{name}_low": pa.array(low, pa.int32(), mask=is_empty),
        f"{name}_high": pa.array(high, pa.int32(), mask=is_empty),
    }


def _split_segments(
    unresolved: DataFrame, window: int, leads_per_key: int, seed: int
) -> DataFrame:
    """Split segments by lead range, keyed by a hash of the bytes common to the range's windows."""
    step = leads_per_key
    range_starts = expr(
        f"explode(sequence(first_low - first_low % {step}, first_high, {step}))"
    )
    subsegments = unresolved.withColumn("base", range_starts).withColumns(
        {
            "low": greatest("base", "first_low"),
            "high": least(col("base") + step - 1, "first_high"),
        }
    )
    return subsegments.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "anchor",
        f"xxhash64({seed}, base, substring(bytes, lead - base + 1, {window - step + 1})) AS key",
        "high AS lead",
        f"substring(bytes, lead - high + 1, high - low + {window}) AS bytes",
    )


def _merge_spans(ranges: DataFrame, by: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per document."""
    window_spec = Window.partitionBy(by).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = ranges.withColumn("opens", is_new_span).withColumn(
        "span", F.sum("opens").over(running_frame)
    )
    spans = numbered.groupBy(*by, "span").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("range")
    )
    return spans.groupBy(by).agg(sort_array(collect_list("range")).alias("spans"))


def _remove_spans() -> Column:
    """Concatenate the bytes outside ``spans``.

    String concatenation copies each byte once, and the casts preserve partial UTF-8 characters.
    """
    gaps = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("bytes")),
        lambda start, end: col("bytes").substr(start + 1, end - start).cast("string"),
    )
    return concat_ws("", gaps).cast("binary")
