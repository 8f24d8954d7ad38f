"""Built-in sinks. Each writes its output to a table exactly once per batch."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampNTZType

from rillet.functions.validity import accepted, rejected
from rillet.functions.vectors import quoted
from rillet.operators.sketches import count_distinct_rows, sketch_distinct_rows
from rillet.plans.small import create_arrow_table
from rillet.sources.stream import Stream
from rillet.storage.versioned import VersionedTable
from rillet.streaming.batches import MicroBatch, Sink, fan_out, start_sink


class TableSink:
    """Appends each batch to ``table``. Subclasses override ``output`` to append derived data."""

    schema: str | StructType | None = None

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ) -> None:
        self.table = VersionedTable(spark, path, schema or self.schema)

    def __call__(self, batch: MicroBatch) -> None:
        if not self.table.has(batch.key):
            self.table.append(self.output(batch), batch.key)

    def output(self, batch: MicroBatch) -> DataFrame | pa.Table:
        return batch.rows

    def start(self, source: Stream | DataFrame) -> StreamingQuery:
        """Start a query that writes only to this sink, checkpointing under the table's path."""
        stream = Stream.of(source)
        return start_sink(stream, self, f"{self.table.path}/checkpoints/{stream.name}")

    def _previous(self) -> dict:
        """Return the row written by the previous batch, or an empty dict if there is none."""
        return next(iter(self.table.read_small()), {})


def split_by_validity(error: Column, valid_sink: Sink, quarantine_sink: Sink) -> Sink:
    """Return a sink that routes valid rows to one sink and invalid rows, with a reason, to another."""
    return fan_out(
        lambda batch: valid_sink(batch.with_rows(accepted(batch.rows, error))),
        lambda batch: quarantine_sink(batch.with_rows(rejected(batch.rows, error))),
    )


class ConsoleSink(TableSink):
    """Prints the first rows of each batch and stores them with their ``line_no``.

    Printed cells are truncated only if ``longest_cell`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row_schema: StructType,
        n_rows: int = 20,
        longest_cell: int | None = None,
    ) -> None:
        super().__init__(
            spark, path, StructType(list(row_schema)).add("line_no", "integer")
        )
        self._n_rows = n_rows
        self._longest_cell = longest_cell

    def output(self, batch: MicroBatch) -> pa.Table:
        preview = batch.rows.limit(self._n_rows).toArrow()
        lines = [
            " | ".join(map(self._cell, row.values())) for row in preview.to_pylist()
        ]
        print(
            f"Batch {batch.batch_id}",
            " | ".join(preview.column_names),
            *lines,
            sep="\n",
        )
        return preview.append_column(
            "line_no", pa.array(range(1, len(preview) + 1), pa.int32())
        )

    def _cell(self, value: object) -> str:
        text = repr(value)
        truncated = text[: self._longest_cell]
        return text if truncated == text else f"{truncated}..."


class DistinctCountSink(TableSink):
    """Reports the exact distinct row count per batch. Supports any schema."""

    schema = "batch_id bigint, n_rows bigint, n_distinct bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        report: Callable[[str], None] | None = print,
    ) -> None:
        super().__init__(spark, path)
        self._report = report

    def output(self, batch: MicroBatch) -> pa.Table:
        n_rows, n_distinct = count_distinct_rows(batch.rows).first()
        if self._report:
            self._report(
                f"Batch {batch.batch_id}: {n_distinct} distinct of {n_rows} rows"
            )
        return create_arrow_table([(batch.batch_id, n_rows, n_distinct)], self.schema)


class ApproxDistinctSink(TableSink):
    """Estimates per-batch and cumulative distinct row counts. Its state is one 32 KB sketch."""

    schema = (
        "batch_id bigint, n_rows bigint, batch_distinct bigint, total_distinct bigint,"
        " sketch binary"
    )

    def output(self, batch: MicroBatch) -> pa.Table:
        stats = sketch_distinct_rows(batch.rows, self._previous().get("sketch")).first()
        return create_arrow_table([(batch.batch_id, *stats)], self.schema)


class DeliveryLog(TableSink):
    """Logs each batch's sequence number, row count and late row count.

    A row is late if its event time is earlier than the maximum seen in previous batches.
    """

    schema = (
        "batch_id bigint, batch_seq int, n_rows bigint, rows_so_far bigint, n_late bigint,"
        " latest_micros bigint"
    )

    def __init__(self, spark: SparkSession, path: str, time_col: str) -> None:
        super().__init__(spark, path)
        self._time_col = time_col

    def output(self, batch: MicroBatch) -> pa.Table:
        previous = self._previous()
        event_time = _to_micros(batch.rows, self._time_col)
        watermark = lit(previous.get("latest_micros")).cast("long")
        n_rows, n_late, latest_micros = batch.rows.agg(
            count("*"),
            count_if(event_time < watermark),
            greatest(F.max(event_time), watermark),
        ).first()
        batch_seq = previous.get("batch_seq", -1) + 1
        total_rows = previous.get("rows_so_far", 0) + n_rows
        return create_arrow_table(
            [(batch.batch_id, batch_seq, n_rows, total_rows, n_late, latest_micros)],
            self.schema,
        )


def _to_micros(df: DataFrame, time_col: str) -> Column:
    """Convert a timestamp column to epoch microseconds, independent of the session time zone."""
    if isinstance(df.schema[time_col].dataType, TimestampNTZType):
        seconds = expr(f"{quoted(time_col)} - TIMESTAMP_NTZ'1970-01-01'").cast(
            "decimal(20, 6)"
        )
        return (seconds * 1_000_000).cast("long")
    return unix_micros(quoted(time_col))
