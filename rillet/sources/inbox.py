"""A landing directory for Parquet files, streamed with a processing-time trigger."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rillet.sources.stream import Stream, create_file_stream_reader
from rillet.storage.files import FileStore


def watch_folder(
    spark: SparkSession, folder: str, schema: str | StructType, interval: str
) -> Stream:
    """Stream all new Parquet files as one batch per trigger interval, such as ``"1 minute"``."""
    stream_df = create_file_stream_reader(spark, schema).parquet(
        folder, recursiveFileLookup=True
    )
    return Stream(stream_df, "inbox", {"processingTime": interval})


class Inbox:
    """A landing directory for Parquet files with an explicit schema, created if missing."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | StructType
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._files = FileStore(spark, folder)
        self._files.make_folder()

    def watch(self, interval: str) -> Stream:
        """Stream the directory at the given trigger interval; see ``watch_folder``."""
        return watch_folder(self._spark, self._files.root, self._schema, interval)

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write ``df`` to subdirectory ``name`` unless it exists, via a hidden staging path."""
        if not self._files.exists(name):
            staging_name = f"_{name}-{uuid.uuid4().hex}"
            df.write.parquet(self._files.path(staging_name))
            self._files.put_in_place(staging_name, name)
