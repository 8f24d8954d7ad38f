"""Tests for streaming sinks: batch callbacks, distinct counts and live tables."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.linalg import Vectors

from rillet import MicroBatch, replay, run_to_end, start_sink
from rillet.operators.features import repeat_twice
from rillet.operators.sketches import count_distinct_rows, sketch_distinct_rows
from rillet.sources.inbox import Inbox
from rillet.storage.versioned import BatchKey
from rillet.streaming.live import publish_aggregate
from rillet.streaming.sinks import ConsoleSink, DeliveryLog, DistinctCountSink
from tests.helpers import NAN, collect_stream, to_sorted_rows


def test_callback_receives_transformed_rows(spark, folder):
    words_df = spark.createDataFrame(
        [(0, "ebb"), (0, ""), (1, None)], "batch_id int, word string"
    )
    stream = replay(words_df, f"{folder}/input").map(
        lambda df: df.select(repeat_twice("word"))
    )
    assert collect_stream(stream, f"{folder}/checkpoint") == [
        (" ",),
        ("ebb ebb",),
        (None,),
    ]


def test_callback_error_stops_stream_and_propagates(spark, folder):
    batch_ids = []

    def fail_on_second_batch(batch):
        batch_ids.append(batch.batch_id)
        if len(batch_ids) == 2:
            raise KeyError("callback gave up")

    stream = replay(
        spark.range(3).selectExpr("id AS batch_id", "id"), f"{folder}/input"
    )
    with pytest.raises(StreamingQueryException, match="callback gave up"):
        run_to_end(start_sink(stream, fail_on_second_batch, f"{folder}/checkpoint"))
    assert batch_ids == [0, 1]
    run_to_end(start_sink(stream, fail_on_second_batch, f"{folder}/checkpoint"))
    assert batch_ids == [0, 1, 1, 2]


def test_distinct_counts_are_reported_per_batch(spark, folder):
    df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (0, None), (4, "a")], ["batch_id", "x"]
    )
    reports = []
    sink = DistinctCountSink(spark, f"{folder}/metrics", reports.append)
    run_to_end(sink.start(replay(df, f"{folder}/input")))
    assert to_sorted_rows(sink.table.read()) == [(0, 3, 2), (4, 1, 1)]
    assert reports == ["Batch 0: 2 distinct of 3 rows", "Batch 4: 1 distinct of 1 rows"]


@pytest.mark.parametrize(
    ("schema", "values", "n_distinct"),
    [
        ("x double", [0.0, -0.0, NAN, NAN, None, None], 3),
        (
            "x array<double>",
            [None, [], [None], [None, 1.0], [1.0, None], [1.0], [NAN], [NAN]],
            7,
        ),
        ("x array<double>", [[0.0], [-0.0], [None, 0.0], [None, -0.0]], 2),
        (
            "x array<array<int>>",
            [[[1], [2]], [[1, 2]], [[1, 2], []], [[1, 2], None]],
            4,
        ),
        (
            "x struct<a: int, b: int>",
            [(1, None), (None, 1), (None, None), None, (1, None)],
            4,
        ),
        ("x map<int, string>", [{1: "a", 2: None}, {2: None, 1: "a"}, {}, None], 3),
        ("`count` string", ["", None, " ", ""], 3),
        (
            ["x.y"],
            [Vectors.dense(0, 2), Vectors.sparse(2, {1: 2}), Vectors.dense(2, 0), None],
            3,
        ),
    ],
)
def test_distinct_count_compares_all_types_by_value(spark, schema, values, n_distinct):
    df = spark.createDataFrame([(value,) for value in values], schema)
    assert tuple(count_distinct_rows(df).first()) == (len(values), n_distinct)
    assert sketch_distinct_rows(df).first().batch_distinct == n_distinct


def test_sketch_merges_across_batches_with_bounded_size(spark):
    first = sketch_distinct_rows(spark.range(600_000)).first()
    second = sketch_distinct_rows(spark.range(300_000, 1_000_000), first.sketch).first()
    assert second.batch_distinct == pytest.approx(700_000, rel=0.03)
    assert second.total_distinct == pytest.approx(1_000_000, rel=0.03)
    assert len(second.sketch) < 33_000
    assert sketch_distinct_rows(spark.range(0), second.sketch).first()[:2] == (0, 0)


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
def test_late_row_count_is_exact_across_dst_transition(spark, folder, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    log = DeliveryLog(session, folder, "time")
    batches = [["02:30:00.000001"], ["02:30:00", "02:30:00.000001", "03:10:00"]]
    for epoch, event_times in enumerate(batches):
        raw_df = session.createDataFrame(
            [(f"2025-03-30 {event_time}Z",) for event_time in event_times], ["time"]
        )
        log(
            MicroBatch(
                raw_df.select(raw_df.time.cast(kind)), BatchKey("clock", epoch, epoch)
            )
        )
    assert to_sorted_rows(log.table.read().select("rows_so_far", "n_late")) == [
        (1, 0),
        (4, 1),
    ]


def test_live_table_can_be_queried_while_stream_runs(spark, folder):
    inbox = Inbox(spark, f"{folder}/inbox", "id bigint")
    sums_stream = inbox.watch("0 seconds").map(
        lambda df: df.groupBy(df.id % 2).sum("id")
    )
    live_table, query = publish_aggregate(sums_stream, f"{folder}/sums")
    snapshots = [to_sorted_rows(spark.sql(f"SELECT * FROM {live_table.name}"))]
    for size in (1, 4):
        inbox.deliver(spark.range(size), f"delivery-{size}")
        query.processAllAvailable()
        snapshots.append(to_sorted_rows(spark.sql(f"SELECT * FROM {live_table.name}")))
    query.stop()
    assert snapshots == [[], [(0, 0)], [(0, 2), (1, 4)]]

    republished_table, query = publish_aggregate(sums_stream, f"{folder}/sums")
    query.stop()
    assert (
        republished_table.name != live_table.name
        and to_sorted_rows(republished_table.read()) == snapshots[-1]
    )


@pytest.mark.parametrize(
    ("longest_cell", "printed"), [(None, f"'{'é' * 99}'"), (4, "'ééé...")]
)
def test_console_sink_truncates_cells_only_when_configured(
    spark, folder, capsys, longest_cell, printed
):
    df = spark.sql("SELECT repeat('é', 99) AS word")
    console = ConsoleSink(spark, folder, df.schema, longest_cell=longest_cell)
    console(MicroBatch(df, BatchKey("test", 0, 0)))
    assert capsys.readouterr().out.splitlines() == ["Batch 0", "word", printed]
