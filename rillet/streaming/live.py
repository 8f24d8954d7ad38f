"""Tables that can be queried by name while a stream updates them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.sources.stream import Stream
from rillet.storage.versioned import BatchKey, VersionedTable
from rillet.streaming.batches import MicroBatch, start_sink

# Keep streaming state in RocksDB on executor disks, and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable:
    """A uniquely named temporary view over a table's latest version.

    The data stays in Parquet, so the table can be any size. Each query on the view sees a
    consistent snapshot of one version.
    """

    def __init__(self, table: VersionedTable, prefix: str = "live") -> None:
        self.table = table
        self.name = f"{prefix}_{uuid.uuid4().hex}"
        self.refresh()

    def refresh(self) -> None:
        self.table.read().createOrReplaceTempView(self.name)

    def read(self) -> DataFrame:
        return self.table.spark.table(self.name)


def publish_aggregate(
    aggregate: Stream | DataFrame, path: str, prefix: str = "live"
) -> tuple[LiveTable, StreamingQuery]:
    """Publish any streaming aggregate as a live table that is replaced after each batch."""
    stream = Stream.of(aggregate)
    live_table = LiveTable(
        VersionedTable(stream.rows.sparkSession, path, stream.rows.schema), prefix
    )

    def publish_batch(batch: MicroBatch) -> None:
        write_stateful(batch, live_table.table, live_table.table.replace)
        live_table.refresh()

    checkpoint = f"{path}/checkpoints/{stream.name}"
    return live_table, start_sink(
        stream, publish_batch, checkpoint, output_mode="complete"
    )


def write_stateful(
    batch: MicroBatch,
    table: VersionedTable,
    write: Callable[[DataFrame, BatchKey], None],
) -> None:
    """Idempotently write the output of a stateful operator, such as a streaming aggregation.

    A replayed batch is still evaluated, because that is what updates Spark's state store.
    """
    if table.has(batch.key):
        batch.rows.write.format("noop").mode("append").save()
    else:
        write(batch.rows, batch.key)
