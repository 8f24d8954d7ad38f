"""Replay a table as an ordered, deterministic sequence of micro-batches.

Spark's file source reads a fixed number of files per batch, oldest first. The table is written
once, in parallel and without a shuffle, into one partition directory per batch. Smaller batches are
padded with empty files to match the largest file count, and modification times are set in batch
order. A batch can therefore be any size and is read by as many tasks as it needs. The result is a
standard file stream that works with any sink.

Object stores do not support setting modification times, so there the batches are written
sequentially, each from a filtered scan. In both cases every row is written once, with the same
parallelism as the scan.
"""

from __future__ import annotations

import time
import uuid
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from rillet.functions.vectors import quoted
from rillet.plans.bounds import MAX_BATCHES, collect_bounded
from rillet.plans.reuse import estimate_bytes_per_core, run_concurrently
from rillet.sources.stream import (
    AVAILABLE_NOW,
    DEFAULT_NAME,
    Stream,
    create_file_stream_reader,
)
from rillet.storage.files import FileStore
from rillet.storage.settings import ImmutableSetting

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_TIME_RESOLUTION_SECONDS = 1

# Input splits are sized in bytes. Dictionary encoding would compress duplicate rows so well that a
# single task would read them all. Modest row groups bound the memory used by open files.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "maxRecordsPerFile": 0,
}

# Use smaller row groups for small tables so each batch is still split across all cores.
SMALL_TABLE_BYTES_PER_CORE = 256 << 20
SMALL_ROW_GROUP = 16_384


def replay(
    table: DataFrame,
    folder: str,
    *,
    batch_col: str = "batch_id",
    name: str = DEFAULT_NAME,
) -> Stream:
    """Stream ``table`` as one batch per ascending value of the integer column ``batch_col``.

    The batches are written under ``folder`` on first use and reused by later calls, so a restarted
    job resumes with the same batches. The stream stops after the last batch.
    """
    spark = table.sparkSession
    files = FileStore(spark, folder)
    layout_setting = ImmutableSetting(spark, folder, "layout")
    layout = layout_setting.get() or layout_setting.fix(
        _write_replay_files(table, files, batch_col)
    )
    if layout["schema"] != table.schema.simpleString():
        raise ValueError(
            f"{folder} already holds batches of another table: {layout['schema']}"
        )
    base_path = files.path(layout["folder"])
    # The file source returns the partition column last and matches columns by position.
    schema = table.drop(batch_col).schema.add(table.schema[batch_col])
    options = {
        "basePath": base_path,
        "maxFilesPerTrigger": layout["files_per_batch"],
        # A cached listing could end in the middle of a batch and split it.
        "maxCachedFiles": 0,
    }

    def read_stream(pattern: str) -> DataFrame:
        reader = create_file_stream_reader(spark, schema).options(**options)
        return reader.parquet(pattern).select(*map(quoted, table.columns))

    read_recovery_stream = partial(read_stream, f"{base_path}/none*")
    batch_ids = tuple(layout["batch_ids"])
    return Stream(
        read_stream(base_path),
        name,
        AVAILABLE_NOW,
        batch_ids,
        unfinished=read_recovery_stream,
    )


def with_hashed_batches(table: DataFrame, key_col: str, n_batches: int) -> DataFrame:
    """Add a ``batch_id`` column by hashing ``key_col`` into ``n_batches`` buckets."""
    return table.withColumn("batch_id", pmod(xxhash64(quoted(key_col)), lit(n_batches)))


def _write_replay_files(table: DataFrame, files: FileStore, batch_col: str) -> dict:
    folder = f"batches-{uuid.uuid4().hex[:12]}"
    write_batches = (
        _write_and_set_mtimes if files.keeps_given_times() else _write_sequentially
    )
    batch_ids, n_files = write_batches(table, files, folder, batch_col)
    return {
        "folder": folder,
        "schema": table.schema.simpleString(),
        "batch_ids": batch_ids,
        "files_per_batch": n_files,
    }


def _write_and_set_mtimes(
    table: DataFrame, files: FileStore, folder: str, batch_col: str
) -> tuple[list[int], int]:
    # Backdate the modification times so they cannot be confused with actual write times.
    cutoff_seconds = int(time.time()) - 60
    _create_writer(table).partitionBy(batch_col).parquet(files.path(folder))

    partitions = {name.rpartition("=")[2]: name for name in files.names(folder)}
    if NULL_PARTITION in partitions:
        raise ValueError(f"every row needs a {batch_col}")
    batch_ids = sorted(map(int, partitions))
    batch_dirs = [f"{folder}/{partitions[str(batch_id)]}" for batch_id in batch_ids]
    n_files = max((len(files.names(batch_dir)) for batch_dir in batch_dirs), default=1)

    def pad_and_set_mtime(mtime_seconds: int, batch_dir: str) -> None:
        for name in _pad_with_empty_files(files, batch_dir, n_files):
            files.set_modified(name, mtime_seconds * 1000)

    batch_mtimes = enumerate(batch_dirs, cutoff_seconds - len(batch_dirs))
    run_concurrently(
        table.sparkSession,
        *[partial(pad_and_set_mtime, *args) for args in batch_mtimes],
    )
    return batch_ids, n_files


def _write_sequentially(
    table: DataFrame, files: FileStore, folder: str, batch_col: str
) -> tuple[list[int], int]:
    batch_key = col(quoted(batch_col))
    by_batch = table.select(batch_key, spark_partition_id().alias("_task")).groupBy(
        batch_key
    )
    max_partition_ids = dict(
        collect_bounded(by_batch.max("_task"), MAX_BATCHES, "batches")
    )
    if None in max_partition_ids:
        raise ValueError(f"every row needs a {batch_col}")
    batch_ids = sorted(max_partition_ids)
    n_files = max(max_partition_ids.values(), default=0) + 1
    files.make_folder(folder)
    for batch_id in batch_ids:
        batch_dir = f"{folder}/{batch_col}={batch_id}"
        batch_df = table.filter(batch_key == batch_id).drop(batch_col)
        _create_writer(batch_df.coalesce(n_files)).parquet(files.path(batch_dir))
        _pad_with_empty_files(files, batch_dir, n_files)
        time.sleep(FILE_TIME_RESOLUTION_SECONDS)
    return batch_ids, n_files


def _create_writer(df: DataFrame) -> DataFrameWriter:
    writer = df.write.options(**PARQUET_OPTIONS)
    if estimate_bytes_per_core(df) < SMALL_TABLE_BYTES_PER_CORE:
        return writer.option("parquet.block.row.count.limit", SMALL_ROW_GROUP)
    return writer


def _pad_with_empty_files(files: FileStore, batch_dir: str, n_files: int) -> list[str]:
    """Pad ``batch_dir`` to ``n_files`` with empty files and return all relative file paths."""
    data_files = [f"{batch_dir}/{name}" for name in files.names(batch_dir)]
    padding_files = [
        f"{batch_dir}/filler-{i}.parquet" for i in range(n_files - len(data_files))
    ]
    for padding_file in padding_files:
        files.create(padding_file)
    return data_files + padding_files
