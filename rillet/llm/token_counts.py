"""Per-document token counts for flat, unindexed token files.

Each file is a sequence of fixed-width token ids, with a separator ending each document. Tasks scan
blocks for separators independently. A prefix scan over one summary row per block then gives each
block the number of preceding documents and the start offset of its first document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    lead,
    lit,
    octet_length,
    posexplode,
)

from rillet.llm.file_blocks import list_file_blocks, open_file
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed

BLOCK_KEY = ["file", "offset"]


def count_document_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    *,
    dtype: str = "<u2",
    pattern: str = "*.bin",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count the tokens of each document in the token files under ``folder``.

    Returns one row per document: ``file``, ``ordinal`` (zero-based document index), ``start``
    (zero-based token offset), ``n_tokens`` (excluding the separator) and ``terminated``.

    Consecutive separators produce an empty document. Tokens after a file's last separator form a
    document that is not ``terminated``, and trailing bytes after the last complete id are ignored.
    Documents may span any number of blocks but never files. Empty files and folders yield no rows.

    Args:
        dtype: The NumPy integer dtype of the token ids, including byte order.
        block_tokens: The number of token ids per block. Does not affect the result.
    """
    id_type = np.dtype(dtype)
    if (
        block_tokens < 1
        or not np.iinfo(id_type).min <= separator <= np.iinfo(id_type).max
    ):
        raise ValueError(
            f"block_tokens must be positive, and the separator must fit {dtype}"
        )
    scan_blocks = partial(
        _find_separators, separator=separator, id_type=id_type, count=block_tokens
    )
    blocks = checkpointed(
        list_file_blocks(
            spark, folder, pattern, block_tokens * id_type.itemsize
        ).mapInArrow(
            scan_blocks,
            "file string, offset long, file_tokens long, separators array<long>",
        )
    )
    summaries = checkpointed(_prefix_scan(blocks))

    doc_offsets = summaries.select(*BLOCK_KEY, "documents_before", "first_start")
    joined = lookup_join(
        blocks, doc_offsets, BLOCK_KEY, row_bytes=octet_length("file") + 40
    )
    terminated = (
        joined.select("*", posexplode("separators").alias("index", "end"))
        .withColumn(
            "start", expr("coalesce(get(separators, index - 1) + 1, first_start)")
        )
        .selectExpr("file", "documents_before + index", "start", "end - start", "true")
    )
    unterminated = summaries.filter("is_last AND next_start < file_tokens").selectExpr(
        "file",
        "documents_before + found",
        "next_start",
        "file_tokens - next_start",
        "false",
    )
    return terminated.union(unterminated).toDF(
        "file", "ordinal", "start", "n_tokens", "terminated"
    )


def _find_separators(
    batches: Iterable[pa.RecordBatch], separator: int, id_type: np.dtype, count: int
) -> Iterator[pa.RecordBatch]:
    width = id_type.itemsize
    for batch in batches:
        for block in batch.to_pylist():
            with open_file(block["uri"]) as file:
                data = file.read_at(count * width, block["offset"])
            ids = np.frombuffer(data, id_type, len(data) // width)
            yield pa.record_batch(
                {
                    "file": [block["file"]],
                    "offset": [block["offset"]],
                    "file_tokens": [block["file_bytes"] // width],
                    "separators": [
                        np.flatnonzero(ids == separator) + block["offset"] // width
                    ],
                }
            )


def _prefix_scan(blocks: DataFrame) -> DataFrame:
    """Compute each block's preceding document count and the starts of its boundary documents."""
    summaries = blocks.selectExpr(
        *BLOCK_KEY,
        "file_tokens",
        "size(separators) AS found",
        "coalesce(try_element_at(separators, -1) + 1, 0) AS restart",
    )
    window_spec = Window.partitionBy("file").orderBy("offset")
    preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    scanned = summaries.withColumns(
        {
            "documents_before": coalesce(F.sum("found").over(preceding_frame), lit(0)),
            "first_start": coalesce(F.max("restart").over(preceding_frame), lit(0)),
            "is_last": lead("offset").over(window_spec).isNull(),
        }
    )
    return scanned.withColumn("next_start", greatest("first_start", "restart"))
