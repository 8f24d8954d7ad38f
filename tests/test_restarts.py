"""Test that jobs restarted after a crash before or after a commit match an uninterrupted run."""

from functools import partial

import pytest

from rillet import VersionedTable
from rillet.jobs.catalog import JOBS
from rillet.sources.tables import read_table
from tests.expected_results import EXPECTED
from tests.helpers import (
    CommitFailureInjector,
    assert_same_rows,
    run_cases_concurrently,
    run_sql,
)

pytestmark = pytest.mark.whole_jobs

# (job name, table whose commit triggers the crash, version, whether to crash after the commit)
CRASH_SCENARIOS = [
    ("source_micro_batches", "deliveries", 3, True),
    ("source_quarantine_points", "clean", 3, False),
    ("sink_foreach_batch", "doubled", 2, True),
    ("sink_batch_distinct_count", "metrics", 2, True),
    ("sink_live_table", "counts", 2, True),
    ("nb_stream_train", "classifier/state", 3, True),
    ("nb_shared_model_train", "models/shared/state", 7, True),
    ("nb_csv_stream_train", "classifier/quarantine/point_lines", 1, False),
    ("nb_stream_train_once", "classifier/state", 3, False),
    ("nb_stream_train_once", "classifier/state", 2, True),
    ("nb_per_feed_train", "classifiers/state", 2, True),
    ("nb_score_latest", "scoring/answers", 4, True),
    ("nb_score_latest", "classifier/state", 3, False),
    ("nb_prequential_accuracy", "metrics", 3, False),
    ("nb_batch_drift", "classifier/drift", 3, False),
    ("nb_update", "classifier/state", 2, True),
    ("nb_sparse_stream_train", "classifier/state", 2, True),
    ("stream_fanout_train", "consumers/tokens/state", 3, False),
    ("token_stream_counts", "tokens/state", 3, True),
    ("token_live_lookup", "lookups/quarantine", 4, False),
    ("token_counts_upsert", "tokens", 3, True),
    ("token_counts_upsert", "tokens", 2, False),
    ("kmeans_model_snapshots", "kmeans/state", 3, True),
    ("kmeans_score_latest", "assignments", 2, False),
    ("kmeans_per_feed_train", "kmeans/state", 2, True),
    ("kmeans_update", "kmeans/state", 2, True),
    ("word_token_stream_train", "tokens/state", 2, True),
    ("sink_distinct_approx", "metrics", 3, True),
    ("token_frequent_approx", "frequent/state", 3, True),
    ("kmeans_random_stream_train", "kmeans/state", 3, True),
    ("kmeans_sparse_topics", "topics/state", 3, True),
    ("kmeans_live_user_segments", "segments/users", 2, True),
]


@pytest.fixture(scope="module")
def crashes():
    with CommitFailureInjector() as injector:
        yield injector


@pytest.fixture(scope="module")
def resumed_runs(request, spark, awkward_tables, tmp_path_factory, crashes):
    root = tmp_path_factory.mktemp("crashes")

    def crash_and_resume(case):
        job_name, table, version, after_commit = case
        session = spark.newSession()
        folder = f"{root}/{CRASH_SCENARIOS.index(case)}"
        with crashes.at_commit(f"{folder}/{table}", version, after=after_commit):
            JOBS[job_name](session, awkward_tables, folder)
        assert not session.streams.active
        return JOBS[job_name](session, awkward_tables, folder).toArrow()

    return run_cases_concurrently(
        request, "test_job_resumes_after_a_crash", crash_and_resume
    )


@pytest.mark.parametrize("case", CRASH_SCENARIOS, ids=str)
def test_job_resumes_after_a_crash(spark, awkward_tables, resumed_runs, case):
    job_name = case[0]
    if job_name in EXPECTED:
        expected = run_sql(EXPECTED[job_name], awkward_tables)
    else:
        expected = JOBS[job_name](spark, awkward_tables)
    assert_same_rows(resumed_runs[case].result(), expected)


def test_each_point_is_trained_on_or_quarantined_exactly_once(
    spark, awkward_tables, folder, crashes
):
    with crashes.at_commit(f"{folder}/classifier/state", 3, after=False):
        JOBS["nb_stream_train"](spark, awkward_tables, folder)
    model_df = JOBS["nb_stream_train"](spark, awkward_tables, folder)
    n_trained = sum(row.n_rows for row in model_df.filter("pos = 1").collect())
    points = read_table(spark, awkward_tables, "labeled_points")
    quarantined_df = VersionedTable(
        spark, f"{folder}/classifier/quarantine/labeled_points"
    ).read()
    assert quarantined_df.columns == [*points.columns, "reason"]
    assert n_trained + quarantined_df.count() == points.count()


def test_each_probe_is_scored_or_quarantined_exactly_once(
    spark, awkward_tables, folder, crashes
):
    with crashes.at_commit(f"{folder}/scoring/quarantine", 2, after=True):
        JOBS["nb_score_latest"](spark, awkward_tables, folder)
    scored_df = JOBS["nb_score_latest"](spark, awkward_tables, folder).select(
        "probe_id"
    )
    quarantined_df = VersionedTable(spark, f"{folder}/scoring/quarantine").read()
    assert {
        row.batch_id for row in quarantined_df.filter("reason = 'no_model'").collect()
    } == {-9, -7}
    probes_df = read_table(spark, awkward_tables, "probe_points").select("probe_id")
    assert_same_rows(scored_df.union(quarantined_df.select("probe_id")), probes_df)


def test_text_files_are_processed_exactly_once_after_mid_stream_crash(
    spark, awkward_tables, folder, crashes
):
    job = partial(
        JOBS["nb_csv_stream_train"], spark, awkward_tables, folder, files_per_batch=2
    )
    with crashes.at_commit(f"{folder}/classifier/state", 2, after=True):
        job()
    assert_same_rows(job(), run_sql(EXPECTED["nb_csv_stream_train"], awkward_tables))
    assert VersionedTable(spark, f"{folder}/classifier/state").version >= 3
