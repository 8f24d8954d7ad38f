"""Block-based reads of large binary files, so that many tasks can process one file in parallel.

Spark lists the files but has no data source for byte ranges, so tasks read the blocks with PyArrow,
which supports mounted file systems, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rillet.plans.reuse import checkpointed
from rillet.storage.files import FileStore

BYTES_PER_TASK = 128 << 20


def list_file_blocks(
    spark: SparkSession, input_dir: str, pattern: str, block_bytes: int
) -> DataFrame:
    """Return one row per block of each file under ``input_dir`` matching the glob ``pattern``.

    The columns are ``file`` (relative to ``input_dir``), its ``uri`` and ``file_bytes``, and the
    block's ``offset``. Rows are evenly repartitioned. Empty and hidden files are skipped.
    """
    root = FileStore(spark, input_dir).root.rstrip("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = checkpointed(
        reader.load(input_dir, pathGlobFilter=pattern).selectExpr(
            f"substring(path, {len(root) + 2}) AS file",
            "_metadata.file_path AS uri",
            "length AS file_bytes",
        )
    )
    total_bytes = files.agg(F.sum("file_bytes")).first()[0] or 0
    offsets = expr(f"explode(sequence(0L, file_bytes - 1, {block_bytes}L))")
    blocks = files.filter("file_bytes > 0").withColumn("offset", offsets)
    return blocks.repartition(
        max(spark.sparkContext.defaultParallelism, total_bytes // BYTES_PER_TASK)
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)
