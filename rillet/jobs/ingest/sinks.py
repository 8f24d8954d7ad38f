"""Stream monitoring jobs: batch callbacks, previews, distinct counts and live aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rillet.jobs.workspace import Workspace
from rillet.operators.features import repeat_twice, filter_valid_vectors
from rillet.sources.replay import with_hashed_batches
from rillet.sources.tables import TERM_COUNT_FEATURES
from rillet.storage.versioned import VersionedTable
from rillet.streaming.batches import MicroBatch, run_to_end, start_sink
from rillet.streaming.live import publish_aggregate
from rillet.streaming.sinks import ApproxDistinctSink, ConsoleSink, DistinctCountSink

EVENT_BATCHES = 3


def sink_foreach_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repeat each word in the stream, and append each micro-batch to a table using a callback.

    Returns the output table: one row per input row, even after a restart.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    schema = "batch_id bigint, message_id bigint, doubled string"
    output_table = VersionedTable(spark, workspace.path("doubled"), schema)

    def repeat_words(rows: DataFrame) -> DataFrame:
        return rows.select(
            "batch_id", "message_id", repeat_twice("word").alias("doubled")
        )

    def write_batch(batch: MicroBatch) -> None:
        output_table.append(batch.rows, batch.key)

    with workspace.replay("labeled_words", "message_id", "word") as words:
        run_to_end(
            start_sink(
                words.map(repeat_words), write_batch, workspace.path("checkpoint")
            )
        )
    return output_table.read()


def sink_console(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview the word stream by printing up to 20 rows per batch, and return the printed rows.

    Spark selects the rows arbitrarily, so the preview does not need to scan the whole batch.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.replay("labeled_words") as words:
        sink = ConsoleSink(spark, workspace.path("shown"), words.rows.schema)
        run_to_end(sink.start(words))
    return sink.table.read().select(
        "batch_id", "line_no", "message_id", "label", "word"
    )


def sink_batch_distinct_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the exact number of distinct labeled points per batch, including invalid points.

    Returns one row per batch. No state is kept across batches, so a point seen in an earlier batch
    is counted again.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    sink = DistinctCountSink(spark, workspace.path("metrics"))
    with workspace.replay("labeled_points", "label", "features") as points:
        run_to_end(sink.start(points.map(_select_label_and_features)))
    return sink.table.read()


def sink_batch_distinct_vectors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count distinct labeled vectors per batch, regardless of dense or sparse representation.

    Returns one row per batch, counting only valid vectors. Null is treated as a separate label.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    sink = DistinctCountSink(spark, workspace.path("metrics"), report=None)
    with workspace.replay("stored_vectors", "label", "features") as vectors:
        dense_vectors = vectors.map(
            lambda rows: filter_valid_vectors(rows, TERM_COUNT_FEATURES)
        )
        run_to_end(sink.start(dense_vectors.map(_select_label_and_features)))
    return sink.table.read()


def sink_distinct_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts of labeled points using fixed-size state.

    Returns one row per batch. The row count is exact; the estimates are typically within 1%.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    sink = ApproxDistinctSink(spark, workspace.path("metrics"))
    with workspace.replay("labeled_points", "label", "features") as points:
        run_to_end(sink.start(points.map(_select_label_and_features)))
    return sink.table.read().drop("sketch")


def sink_live_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the running event count per type as a live table, and return that table.

    The events arrive in three batches, and the table is overwritten after each. Null event types
    form their own group.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    batched_df = with_hashed_batches(
        workspace.table("events"), "event_id", EVENT_BATCHES
    )

    def count_by_type(rows: DataFrame) -> DataFrame:
        return rows.groupBy("event_type").agg(count("*").alias("n_events"))

    with workspace.replay_rows(batched_df.drop("event_id"), "events") as events:
        live_table, query = publish_aggregate(
            events.map(count_by_type), workspace.path("counts")
        )
        run_to_end(query)
    return live_table.read()


def _select_label_and_features(rows: DataFrame) -> DataFrame:
    return rows.select("label", "features")
