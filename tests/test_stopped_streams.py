"""Test that a job raises if its stream is stopped externally and gives the full result on rerun."""

from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter

from rillet import Inbox, StreamStoppedError, run_to_end, start_sink
from rillet.jobs.catalog import JOBS
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.batches import catch_up
from tests.expected_results import EXPECTED
from tests.helpers import (
    assert_same_rows,
    collect_stream,
    run_cases_concurrently,
    run_sql,
)

pytestmark = pytest.mark.whole_jobs

# Maps each job to a checkpoint path substring that identifies the stream to stop.
CHECKPOINT_DIR_BY_JOB = {
    "source_micro_batches": "checkpoint",
    "source_quarantine_points": "checkpoint",
    "feature_string_index": "checkpoint",
    "stream_map_concat": "checkpoint",
    "sink_foreach_batch": "checkpoint",
    "sink_console": "checkpoint",
    "sink_batch_distinct_count": "checkpoint",
    "sink_batch_distinct_vectors": "checkpoint",
    "sink_distinct_approx": "checkpoint",
    "sink_live_table": "checkpoint",
    "stream_fanout_train": "checkpoint",
    "token_stream_counts": "checkpoint",
    "token_counts_upsert": "checkpoint",
    "nb_score_latest": "probe_points",
    "token_live_lookup": "probe_points",
    "nb_csv_stream_train": "checkpoint",
    "document_language_learned": "checkpoint",
}

# These jobs read their small input in a single batch, so stop them before it rather than after.
SINGLE_BATCH_JOBS = (
    "stream_map_concat",
    "nb_csv_stream_train",
    "document_language_learned",
)


@pytest.fixture(scope="module")
def resumed_runs(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("stops")
    original_start = DataStreamWriter.start
    jobs_to_stop = set(CHECKPOINT_DIR_BY_JOB)

    def start_and_stop(writer, **options):
        query = original_start(writer, **options)
        job_name, _, checkpoint = (
            options["checkpointLocation"].split(f"{root}/")[1].partition("/")
        )
        if job_name in jobs_to_stop and CHECKPOINT_DIR_BY_JOB[job_name] in checkpoint:
            jobs_to_stop.remove(job_name)
            while job_name not in SINGLE_BATCH_JOBS and not query.recentProgress:
                assert not query.awaitTermination(0.01)
            query.stop()
        return query

    def stop_and_resume(job_name):
        session = spark.newSession()
        with pytest.raises(StreamStoppedError):
            JOBS[job_name](session, awkward_tables, f"{root}/{job_name}")
        assert not session.streams.active
        return JOBS[job_name](session, awkward_tables, f"{root}/{job_name}").toArrow()

    with mock.patch.object(DataStreamWriter, "start", start_and_stop):
        return run_cases_concurrently(
            request, "test_a_stopped_job_raises_and_then_resumes", stop_and_resume
        )


@pytest.mark.parametrize("case", CHECKPOINT_DIR_BY_JOB)
def test_a_stopped_job_raises_and_then_resumes(
    spark, awkward_tables, resumed_runs, case
):
    if case in EXPECTED:
        expected = run_sql(EXPECTED[case], awkward_tables)
    else:
        expected = JOBS[case](spark, awkward_tables)
    assert_same_rows(resumed_runs[case].result(), expected)


def test_detects_completion_of_multi_batch_file_stream(
    spark, awkward_tables, folder, monkeypatch
):
    monkeypatch.setattr("rillet.sources.tables.BYTES_PER_CORE_AND_BATCH", 1)
    events_df = read_table(spark, awkward_tables, "events")
    events_df.repartition(12).write.parquet(f"{folder}/a b%/events.parquet")
    stream = stream_table(spark, f"{folder}/a b%", "events")
    assert_same_rows(collect_stream(stream, f"{folder}/checkpoint"), events_df)
    assert collect_stream(stream, f"{folder}/checkpoint") == []


@pytest.mark.parametrize("wait", [run_to_end, catch_up])
def test_waiting_on_stopped_unbounded_stream_raises(spark, folder, wait):
    stream = Inbox(spark, f"{folder}/inbox", "id int").watch("1 second")
    query = start_sink(stream, print, f"{folder}/checkpoint")
    query.stop()
    with pytest.raises(StreamStoppedError):
        wait(query)
