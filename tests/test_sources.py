"""Tests for streaming sources: table replay, watched directories and labeled CSV lines."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rillet import Inbox, Stream, replay, run_to_end, start_sink
from rillet.session import unless_configured
from rillet.sources.labeled_csv import parse_lines, read_lines, stream_lines
from rillet.sources.tables import read_table, stream_table
from rillet.storage.files import FileStore
from tests.helpers import assert_same_rows, collect_stream, to_sorted_rows


def collect_micro_batches(stream, checkpoint):
    batches = []
    run_to_end(
        start_sink(
            stream,
            lambda b: batches.append((b.batch_id, to_sorted_rows(b.rows))),
            checkpoint,
        )
    )
    return batches


@pytest.mark.parametrize("sets_file_times", [True, False])
def test_replay_preserves_batch_boundaries_and_order(
    spark, folder, monkeypatch, sets_file_times
):
    if not sets_file_times:
        monkeypatch.setattr(FileStore, "set_modified", lambda *_: None)
    batch_id_expr = (
        "CASE WHEN id = 5 THEN -3 WHEN id < 20 THEN 10 ELSE 9 END AS batch_id"
    )
    source_df = spark.range(0, 200, 1, 40).selectExpr(batch_id_expr, "id")
    expected = [
        (b, to_sorted_rows(source_df.filter(f"batch_id = {b}"))) for b in (-3, 9, 10)
    ]
    assert (
        collect_micro_batches(replay(source_df, f"{folder}/input"), f"{folder}/first")
        == expected
    )
    assert (
        collect_micro_batches(replay(source_df, f"{folder}/input"), f"{folder}/second")
        == expected
    )
    assert (
        collect_micro_batches(replay(source_df, f"{folder}/input"), f"{folder}/second")
        == []
    )


@pytest.mark.parametrize("stopped_at", [0, 1])
def test_stop_between_file_listing_and_offset_write_does_not_merge_batches(
    spark, tmp_path, stopped_at
):
    def fail_at_stop_epoch(batch):
        assert batch.key.epoch < stopped_at

    source_df = spark.range(4).selectExpr("id * 10 AS batch_id", "id")
    stream = replay(source_df, f"{tmp_path}/input").map(
        lambda df: df.select("batch_id")
    )
    with pytest.raises(StreamingQueryException):
        run_to_end(start_sink(stream, fail_at_stop_epoch, f"{tmp_path}/checkpoint"))
    # Simulate a stop after the file source logs the batch's files but before the offset is written.
    for filename in (f"{stopped_at}", f".{stopped_at}.crc"):
        (tmp_path / "checkpoint" / "offsets" / filename).unlink(missing_ok=True)
    expected = [
        (batch_id, [(batch_id,)]) for batch_id in range(10 * stopped_at, 40, 10)
    ]
    assert collect_micro_batches(stream, f"{tmp_path}/checkpoint") == expected


def test_large_batch_is_read_in_parallel(spark, folder):
    stream = replay(
        spark.range(0, 100, 1, 4).selectExpr("0 AS batch_id", "id"), f"{folder}/input"
    )
    partition_counts = []

    def record_partition_count(batch):
        partition_counts.append(batch.rows.rdd.getNumPartitions())

    run_to_end(start_sink(stream, record_partition_count, f"{folder}/checkpoint"))
    assert partition_counts[0] >= min(4, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("sets_file_times", [True, False])
def test_replay_writes_rows_once_and_preserves_input_parallelism(
    spark, tmp_path, monkeypatch, sets_file_times
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    if not sets_file_times:
        monkeypatch.setattr(FileStore, "set_modified", lambda *_: None)
    replay(
        spark.range(0, 120, 1, 30).selectExpr("id % 2 AS batch_id", "id"), str(tmp_path)
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*.parquet")
    ]
    assert (len(rows_per_file), sum(rows_per_file)) == (2 * 30, 120)


@pytest.mark.parametrize("source", ["inbox", "table", "lines"])
def test_late_file_with_old_mtime_is_read_exactly_once(spark, tmp_path, source):
    source_dir = tmp_path / "vocabulary.parquet"
    received_rows = []
    stream_factories = {
        "inbox": lambda: Inbox(spark, str(source_dir), "word string")
        .watch("0 seconds")
        .rows,
        "table": lambda: stream_table(spark, str(tmp_path), "vocabulary").rows.select(
            "word"
        ),
        "lines": lambda: stream_lines(spark, str(source_dir)).select("raw_line"),
    }
    for word, mtime in (
        ("new", 2e9),
        ("a month older", 2e9 - 30 * 86_400),
        ("undated", 0),
    ):
        existing_files = set(source_dir.glob("part-*"))
        writer = spark.sql(f"SELECT '{word}' AS word").write.mode("append")
        writer.save(str(source_dir), "text" if source == "lines" else "parquet")
        (new_file,) = set(source_dir.glob("part-*")) - existing_files
        os.utime(new_file, (mtime, mtime))
        stream = stream_factories[source]()
        query = start_sink(
            stream,
            lambda b: received_rows.extend(to_sorted_rows(b.rows)),
            f"{tmp_path}/c",
        )
        query.processAllAvailable()
        query.stop()
    assert received_rows == [("new",), ("a month older",), ("undated",)]


def test_temporary_config_stays_set_until_last_context_exits(spark):
    first, second = (
        unless_configured(spark, {"spark.test.tuning": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.test.tuning") == "on"
    assert spark.conf.get("spark.test.tuning", None) is None


def test_replay_rejects_null_batch_ids_and_directory_used_by_another_table(
    spark, folder
):
    with pytest.raises(ValueError, match="every row needs a batch_id"):
        replay(spark.range(2).selectExpr("nullif(id, 0) AS batch_id", "id"), folder)
    replay(spark.range(2).selectExpr("id AS batch_id", "id"), folder)
    with pytest.raises(ValueError, match="another table"):
        replay(spark.range(2).selectExpr("id AS batch_id", "id AS other"), folder)


def test_stream_rejects_static_dataframe(spark):
    with pytest.raises(ValueError, match="streaming DataFrame"):
        Stream(spark.range(1))


def test_stream_table_reads_directory_in_place(spark, awkward_tables, folder):
    events_df = read_table(spark, awkward_tables, "events")
    events_df.repartition(3).write.parquet(f"{folder}/events.parquet")
    assert_same_rows(
        collect_stream(stream_table(spark, folder, "events"), f"{folder}/c"), events_df
    )


def test_parse_lines_returns_points_or_rejection_reasons(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected = [
        (" +01 ,\t-2.5e1,0.0\r", None, 0.0, [1.0, -25.0]),
        (None, "blank", None, None),
        (" \t", "blank", None, None),
        ("1,2", "field_count", None, None),
        ("1,2,3,", "field_count", None, None),
        ("a,b,label", "not_a_number", None, None),
        ("NaN,2,3", "not_a_number", None, None),
        ("1,2,3\n", "not_a_number", None, None),
        ("1e999,2,3", "not_finite", None, None),
    ]
    lines_df = spark.createDataFrame([row[:1] for row in expected], "raw_line string")
    assert_same_rows(parse_lines(lines_df, 2), expected)


def test_text_files_are_parsed_as_they_arrive(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "first.txt").write_bytes(b"1,2,0\r\n3,4,1\n")
    labels = []
    points = parse_lines(stream_lines(spark, str(inbox)), 2).select("label")
    query = start_sink(
        points,
        lambda b: labels.append(to_sorted_rows(b.rows)),
        f"{tmp_path}/checkpoint",
    )
    query.processAllAvailable()
    (inbox / "_draft").write_bytes(b"5,6,2\r7,8,3")
    (inbox / "_draft").rename(inbox / "second.txt")
    query.processAllAvailable()
    query.stop()
    assert labels == [[(0.0,), (1.0,)], [(None,)]]
    invalid_rows = (
        parse_lines(read_lines(spark, str(inbox)), 2)
        .filter("reason IS NOT NULL")
        .collect()
    )
    assert [row.file.rpartition("/")[2] for row in invalid_rows] == ["second.txt"]
