"""Micro-batch delivery from streams to sinks.

A *sink* is any callable that takes a ``MicroBatch``. It is called for each batch in order. An
exception in a sink stops the query and propagates to the caller awaiting it. After a restart, the
last batch may be replayed with the same key; ``VersionedTable`` writes with that key are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rillet.errors import StreamStoppedError
from rillet.plans.reuse import run_concurrently
from rillet.session import is_local_mode, unless_configured
from rillet.sources.stream import DEFAULT_NAME, Stream
from rillet.storage.files import FileStore
from rillet.storage.versioned import BatchKey
from rillet.streaming.progress import has_finished, has_uncommitted_batch

# The Spark local property holding the running query's id. The id is stored in the checkpoint, so it
# is stable across restarts and changes exactly when batch numbering resets to 0.
QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch from the stream named ``source``, as a static DataFrame."""

    rows: DataFrame
    key: BatchKey
    source: str = DEFAULT_NAME

    @property
    def batch_id(self) -> int | None:
        return self.key.batch_id

    def with_rows(self, df: DataFrame) -> MicroBatch:
        return replace(self, rows=df)


Sink = Callable[[MicroBatch], None]

# Maps each query started by ``start_sink`` to a check for whether it has processed all its input.
_FINISH_CHECKS: WeakKeyDictionary[StreamingQuery, Callable[[], bool]] = (
    WeakKeyDictionary()
)


def start_sink(
    source: Stream | DataFrame,
    sink: Sink,
    checkpoint: str,
    *,
    output_mode: str = "append",
    query_name: str | None = None,
) -> StreamingQuery:
    """Start and return a streaming query that passes each micro-batch to ``sink``."""
    stream = Stream.of(source)
    spark = stream.rows.sparkSession
    if is_local_mode(spark):
        # Limit partitions: every state store partition commits files in each batch, even if empty.
        cores = spark.sparkContext.defaultParallelism
        stream = stream.with_settings({"spark.sql.shuffle.partitions": str(cores)})

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        query_id = spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY) or checkpoint
        sink(
            MicroBatch(
                batch_df, BatchKey(query_id, epoch, stream.batch_id(epoch)), stream.name
            )
        )

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        if stream.trigger:
            writer = writer.trigger(**stream.trigger)
        # A streaming query copies the session config when it starts.
        with unless_configured(spark, stream.settings):
            return writer.start(queryName=query_name, checkpointLocation=checkpoint)

    if (
        stream.unfinished
        and (checkpoint_store := FileStore(spark, checkpoint)).exists()
    ):
        recovery_query = start_query(stream.unfinished())
        _FINISH_CHECKS[recovery_query] = lambda: not has_uncommitted_batch(
            checkpoint_store
        )
        run_to_end(recovery_query)
    query = start_query(stream.rows)
    _FINISH_CHECKS[query] = partial(has_finished, stream, checkpoint)
    return query


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for bounded streaming queries to finish. If one fails, the others are stopped.

    Raises ``StreamStoppedError`` if a query from ``start_sink`` is stopped externally, so that a
    partial run is never mistaken for a complete one.
    """
    try:
        for query in queries:
            query.awaitTermination()
            if query in _FINISH_CHECKS and not _FINISH_CHECKS[query]():
                raise StreamStoppedError(
                    f"stream {query.id} was stopped before its last batch"
                )
    finally:
        for query in queries:
            query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Wait for an unbounded query to process all available input, and raise if it has stopped."""
    query.processAllAvailable()
    if not query.isActive:
        raise StreamStoppedError(
            f"stream {query.id} was stopped before it had caught up"
        )


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that passes each batch to all of ``sinks`` concurrently."""

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            batch.rows.sparkSession, *[partial(sink, batch) for sink in sinks]
        )

    return process_batch
