"""Source jobs that replay tables, parse text lines and quarantine invalid points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from rillet.functions.validity import point_error, rejected
from rillet.jobs.workspace import Workspace
from rillet.plans.reuse import run_concurrently
from rillet.sources.labeled_csv import parse_lines
from rillet.sources.tables import CSV_FEATURES, TERM_COUNT_FEATURES
from rillet.streaming.batches import run_to_end, start_sink
from rillet.streaming.sinks import DeliveryLog, TableSink, split_by_validity

LOADED_POINTS_SCHEMA = "line_id bigint, label double, features array<double>"


def source_micro_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the labeled points as micro-batches, and log total and late row counts per batch.

    Returns one row per batch, in delivery order. A row is late if its event time is before the
    maximum event time of all previous batches. Late rows are still delivered.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    delivery_log = DeliveryLog(spark, workspace.path("deliveries"), "event_ts")
    with workspace.replay("labeled_points", "event_ts") as points:
        run_to_end(delivery_log.start(points))
    return delivery_log.table.read().drop("latest_micros")


def source_labeled_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load CSV lines as labeled points, quarantine malformed lines, and report each line's status.

    Returns one row per line. A line is accepted if it consists of four numbers and a label.
    Malformed lines have a null label and null features, and never fail the job.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    lines = parse_lines(workspace.table("point_lines"), CSV_FEATURES)
    valid_df = lines.filter("reason IS NULL").to(
        StructType.fromDDL(LOADED_POINTS_SCHEMA)
    )
    invalid_df = lines.filter("reason IS NOT NULL").select(
        "line_id", "file_name", "raw_line", "reason"
    )
    points, quarantine_df = run_concurrently(
        spark,
        lambda: workspace.publish("points", valid_df),
        lambda: workspace.publish("quarantine", invalid_df),
    )
    return points.select(
        "line_id", lit(True).alias("accepted"), "label", "features"
    ).unionByName(
        quarantine_df.select("line_id", lit(False).alias("accepted")),
        allowMissingColumns=True,
    )


def source_quarantine_points(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the labeled stream into clean and quarantine tables, and summarize the rejected points.

    Returns one row per rejected point and batch, with the first failed validation rule and the
    number of occurrences.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    with workspace.replay("labeled_points") as points:
        error_reason = point_error(points.rows, TERM_COUNT_FEATURES, non_negative=True)
        quarantine_schema = rejected(points.rows, error_reason).schema
        clean_sink = TableSink(spark, workspace.path("clean"), points.rows.schema)
        quarantine_sink = TableSink(
            spark, workspace.path("quarantine"), quarantine_schema
        )
        sink = split_by_validity(error_reason, clean_sink, quarantine_sink)
        run_to_end(start_sink(points, sink, workspace.path("checkpoint")))
    grouped_rejects = quarantine_sink.table.read().groupBy(
        "point_id", "batch_id", "reason"
    )
    return grouped_rejects.agg(count("*").alias("n_copies"))
