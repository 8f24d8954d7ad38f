"""Feature preparation jobs. Invalid rows are quarantined with a rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.validity import accepted, point_error, rejected
from rillet.jobs.workspace import Workspace
from rillet.operators.features import (
    assemble_features,
    assembly_error_reason,
    repeat_twice,
    index_error_reason,
    index_strings,
    filter_valid_points,
)
from rillet.sources.tables import TERM_COUNT_FEATURES, stream_table
from rillet.streaming.batches import run_to_end, start_sink
from rillet.streaming.sinks import TableSink, split_by_validity

LINE_ITEM_FEATURES = ("l_quantity", "l_discount", "l_tax", "l_linenumber")


def feature_string_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each word in the stream to its index in a fixed vocabulary.

    Returns one row per input row with a known word. Matching is exact, and out-of-vocabulary words
    are never added, so indices are stable for the lifetime of a model.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.replay("labeled_words") as words:
        stream = words.map(lambda df: index_strings(df, workspace.table("vocabulary")))
        indexed_sink = TableSink(spark, workspace.path("indexed"), stream.rows.schema)
        quarantine_sink = TableSink(spark, workspace.path("quarantine"))
        sink = split_by_validity(index_error_reason(), indexed_sink, quarantine_sink)
        run_to_end(start_sink(stream, sink, workspace.path("checkpoint")))
    return indexed_sink.table.read().select("message_id", "word", "word_index")


def feature_assemble(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assemble four numeric columns of each line item into a feature vector.

    Returns one row per line item whose four values are finite. The values are not transformed.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    items = workspace.table("lineitem")
    error_reason = assembly_error_reason(LINE_ITEM_FEATURES)
    workspace.publish("quarantine", rejected(items, error_reason))
    assembled_df = assemble_features(accepted(items, error_reason), LINE_ITEM_FEATURES)
    return assembled_df.select("l_orderkey", "l_linenumber", "l_returnflag", "features")


def feature_labeled_point(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the stored dense and sparse vectors into labeled points with dense features.

    Returns one row per valid labeled vector. Dense and sparse representations of the same vector
    produce identical features.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    vectors = workspace.table("stored_vectors")
    workspace.publish(
        "quarantine", rejected(vectors, point_error(vectors, TERM_COUNT_FEATURES))
    )
    return filter_valid_points(vectors, TERM_COUNT_FEATURES).select(
        "vector_id", "label", "features"
    )


def stream_map_concat(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repeat each word using a stateless projection, streaming directly from the table's files.

    Returns one row per input row, with two copies of the word separated by a space.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    words = stream_table(spark, data_dir, "labeled_words")
    stream = words.map(
        lambda df: df.select("message_id", repeat_twice("word").alias("doubled"))
    )
    sink = TableSink(spark, workspace.path("doubled"), stream.rows.schema)
    run_to_end(sink.start(stream))
    return sink.table.read()
