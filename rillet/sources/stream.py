"""A streaming DataFrame together with the way in which it is to be cut into batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

DEFAULT_NAME = "input"
AVAILABLE_NOW = {"availableNow": True}

# By default, Spark silently skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "100000d"


def create_file_stream_reader(
    spark: SparkSession, schema: str | StructType
) -> DataStreamReader:
    """Create a file stream reader that includes all files regardless of age."""
    return spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)


@dataclass(frozen=True)
class Stream:
    """The input of a streaming job.

    Attributes:
        rows: A streaming DataFrame from any source, such as files or Kafka.
        name: Identifies the stream's checkpoint and quarantine, so multiple streams can feed one
            model sequentially.
        trigger: Arguments for ``DataStreamWriter.trigger``. By default, batches run back to back.
        batch_ids: Source batch IDs, in order. If omitted, Spark's epoch IDs are used.
        files: The URIs of all input files, for a bounded source. These, or otherwise the batch
            IDs, determine whether the stream has been fully consumed.
        settings: Spark settings for this stream, applied unless already set on the session.
        unfinished: Builds the same DataFrame from a source that discovers no new data. It runs
            first on restart, so an incomplete batch is not merged with the next one.
    """

    rows: DataFrame
    name: str = DEFAULT_NAME
    trigger: Mapping[str, Any] = field(default_factory=dict)
    batch_ids: tuple[int, ...] | None = None
    files: tuple[str, ...] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    unfinished: Callable[[], DataFrame] | None = None

    def __post_init__(self) -> None:
        if not self.rows.isStreaming:
            raise ValueError("a stream needs a streaming DataFrame")

    @classmethod
    def of(cls, source: Stream | DataFrame) -> Stream:
        return source if isinstance(source, Stream) else cls(source)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Stream:
        """Return a stream with ``transform`` applied to its rows, preserving batch boundaries."""
        unfinished = (lambda: transform(self.unfinished())) if self.unfinished else None
        return replace(self, rows=transform(self.rows), unfinished=unfinished)

    def with_settings(self, settings: Mapping[str, str]) -> Stream:
        return replace(self, settings={**self.settings, **settings})

    def batch_id(self, epoch: int) -> int:
        return epoch if self.batch_ids is None else self.batch_ids[epoch]
