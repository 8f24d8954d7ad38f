"""Check that every deterministic job matches its reference SQL query."""

from contextlib import suppress
from itertools import product

import pytest

from rillet.errors import InvalidStartError, UntrainedModelError
from rillet.jobs.catalog import JOBS
from tests.awkward_tables import write_edge_case_tables
from tests.expected_results import EXPECTED
from tests.helpers import (
    NO_BROADCASTS,
    assert_same_rows,
    run_cases_concurrently,
    run_sql,
)

pytestmark = pytest.mark.whole_jobs

# Jobs that fall back to a shuffle plan when models or lookup tables are too large to broadcast.
SHUFFLE_PLAN_JOBS = (
    "feature_string_index",
    "nb_predict",
    "nb_predict_unsmoothed",
    "nb_resmooth_model",
    "nb_imported_model_score",
    "nb_holdout_confusion",
    "nb_per_feed_predict",
    "nb_sparse_predict",
    "token_classify",
    "token_lookup",
    "kmeans_per_feed_train",
)

# Jobs that switch plans when there are too many classes for a single wide aggregation.
MANY_CLASS_JOBS = (
    "nb_sparse_predict",
    "token_classify",
    "token_lookup",
    "nb_probabilities",
)

EMPTY_INPUT_JOBS = (
    "source_quarantine_points",
    "sink_live_table",
    "nb_stream_train",
    "nb_csv_stream_train",
    "nb_model_snapshots",
    "nb_score_latest",
    "nb_fit",
    "nb_smoothing_cross_validation",
    "nb_sparse_stream_train",
    "document_language_confusion",
    "token_lookup",
    "kmeans_stream_train",
    "kmeans_converge",
    "kmeans_compare_starts",
    "kmeans_fit",
)

MODEL_DEPENDENT_JOBS = (
    "nb_probabilities",
    "nb_predict",
    "nb_predict_thresholds",
    "nb_imported_model_score",
    "nb_predict_unsmoothed",
    "nb_per_feed_predict",
    "nb_sparse_predict",
    "token_classify",
)


def assert_job_matches_reference(spark, name, data_dir):
    result = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(EXPECTED[name], data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    return result


@pytest.fixture(scope="module")
def tables_without_rows(spark, tmp_path_factory):
    def keep_config_rows(name, rows):
        return (
            rows if name in ("kmeans_starts", "vocabulary", "class_thresholds") else []
        )

    return write_edge_case_tables(
        tmp_path_factory.mktemp("empty"), edit=keep_config_rows
    )


@pytest.fixture(scope="module")
def many_classes(spark, tmp_path_factory):
    def relabel_by_id(name, rows):
        label_index = {"labeled_points": 4, "sparse_points": 2}.get(name)
        if label_index is None:
            return rows
        return [
            (
                *row[:label_index],
                row[0] / 2 if row[0] % 9 else None,
                *row[label_index + 1 :],
            )
            for row in rows
        ]

    return write_edge_case_tables(
        tmp_path_factory.mktemp("many_classes"), edit=relabel_by_id
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables, tables_without_rows, many_classes):
    data_dirs = {
        "awkward": awkward_tables,
        "empty": tables_without_rows,
        "many classes": many_classes,
    }
    with suppress(pytest.skip.Exception):
        data_dirs["sample"] = request.getfixturevalue("sample_tables")
    no_broadcast_session = spark.newSession()
    for key, value in NO_BROADCASTS.items():
        no_broadcast_session.conf.set(key, value)

    def run_comparison(case):
        name, scenario = case
        if scenario == "no broadcasts":
            return assert_job_matches_reference(
                no_broadcast_session, name, awkward_tables
            )
        return assert_job_matches_reference(
            spark.newSession(), name, data_dirs[scenario]
        )

    return run_cases_concurrently(request, "test_job_matches_its_sql", run_comparison)


@pytest.mark.parametrize(
    "case",
    [
        *product(EXPECTED, ["sample", "awkward"]),
        *product(SHUFFLE_PLAN_JOBS, ["no broadcasts"]),
        *product(MANY_CLASS_JOBS, ["many classes"]),
        *product(EMPTY_INPUT_JOBS, ["empty"]),
    ],
    ids=", ".join,
)
def test_job_matches_its_sql(request, comparisons, case):
    if "sample" in case:
        request.getfixturevalue("sample_tables")
    result = comparisons[case].result()
    assert len(result) > 0 or "empty" in case


@pytest.mark.parametrize("name", MODEL_DEPENDENT_JOBS)
def test_scoring_without_training_rows_raises(spark, name, tables_without_rows):
    with pytest.raises(UntrainedModelError):
        JOBS[name](spark, tables_without_rows)


@pytest.mark.parametrize(
    "name", ["kmeans_stream_train", "kmeans_nearest", "kmeans_outliers"]
)
def test_rejects_missing_or_invalid_kmeans_initialization(spark, name, tmp_path):
    def inject_invalid_initialization(table, rows):
        return [("main", 1, [[1.0]], [1.0])] if table == "kmeans_starts" else rows

    with pytest.raises(
        InvalidStartError, match="no start named 'fine'|unsound: bad_center"
    ):
        JOBS[name](
            spark, write_edge_case_tables(tmp_path, edit=inject_invalid_initialization)
        )
