"""Tests for side outputs in a job's work directory: models, reports and quarantine tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from rillet import KMeansTrainer, SharedModel, VersionedTable
from rillet.jobs.catalog import JOBS
from rillet.sources.tables import read_table
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import to_sorted_rows

pytestmark = pytest.mark.whole_jobs


def output(spark, base_dir, name):
    return VersionedTable(spark, f"{base_dir}/{name}").read()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("feature_assemble", "lineitem"),
        ("feature_labeled_point", "stored_vectors"),
        ("feature_string_index", "labeled_words"),
        ("nb_predict", "probe_points"),
        ("kmeans_predict", "unlabeled_points"),
    ],
)
def test_result_and_quarantine_counts_sum_to_input_count(
    spark, awkward_tables, folder, name, table
):
    result_df = JOBS[name](spark, awkward_tables, folder)
    input_df = read_table(spark, awkward_tables, table)
    quarantine_df = output(spark, folder, "quarantine")
    assert {*input_df.columns, "reason"} <= set(quarantine_df.columns)
    assert (
        0
        < quarantine_df.dropna(subset="reason").count()
        == input_df.count() - result_df.count()
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("nb_predict", "probe_points"), ("kmeans_predict", "unlabeled_points")],
)
def test_predictions_preserve_input_columns_and_reject_name_conflicts(
    spark, tmp_path, name, table
):
    data_dir = write_edge_case_tables(tmp_path)
    path = tmp_path / f"{table}.parquet"
    input_table = pq.read_table(path)
    pq.write_table(input_table.append_column("note", input_table[0]), path)
    JOBS[name](spark, data_dir, f"{data_dir}/work")
    assert {*input_table.column_names, "note"} < set(
        output(spark, data_dir, "work/predictions").columns
    )
    pq.write_table(input_table.append_column("prediction", input_table[0]), path)
    with pytest.raises(ValueError, match="already has a column 'prediction'"):
        JOBS[name](spark, data_dir, f"{data_dir}/work")


def test_invalid_lines_are_quarantined_with_raw_text_and_source_file(
    spark, awkward_tables, folder
):
    model_df = JOBS["nb_csv_stream_train"](spark, awkward_tables, folder)
    quarantined_rows = output(
        spark, folder, "classifier/quarantine/point_lines"
    ).collect()
    trained_count = sum(row.n_rows for row in model_df.filter("pos = 1").collect())
    lines = read_table(spark, awkward_tables, "point_lines").collect()
    assert trained_count + len(quarantined_rows) == len(lines)
    reasons = {row.raw_line: row.reason for row in quarantined_rows}
    assert (reasons["-1,2,3,4,0"], reasons["1,2,3,4,0\n"]) == (
        "negative",
        "not_a_number",
    )
    assert (reasons[None], reasons["%null"]) == ("blank", "field_count")
    expected = [
        (line.file_name, line.raw_line) for line in lines if line.raw_line in reasons
    ]
    assert Counter((row.file, row.raw_line) for row in quarantined_rows) == Counter(
        expected
    )


def test_shared_model_has_separate_quarantine_per_stream(spark, awkward_tables, folder):
    JOBS["nb_shared_model_train"](spark, awkward_tables, folder)
    model = SharedModel(spark, f"{folder}/models", "shared", 16)
    tables = ("labeled_points", "stored_vectors")
    quarantined_count = sum(
        len(model.quarantine(table).read().collect()) for table in tables
    )
    input_count = sum(
        read_table(spark, awkward_tables, table).count() for table in tables
    )
    assert model.classifier().n_rows.sum() + quarantined_count == input_count


def test_reports_missing_and_invalid_thresholds(spark, awkward_tables, folder, caplog):
    JOBS["nb_predict_thresholds"](spark, awkward_tables, folder)
    issues_df = output(spark, folder, "threshold_issues").filter(
        "rule_set = 'odd' AND label < 100"
    )
    expected = [(-1.0, "missing"), (2.5, "invalid"), (3.0, "invalid"), (7.0, "invalid")]
    assert to_sorted_rows(issues_df.select("label", "issue")) == expected
    assert "missing or invalid" in caplog.text


def test_reports_rejected_kmeans_initializations(spark, awkward_tables, folder):
    trained_df = JOBS["kmeans_compare_starts"](spark, awkward_tables, folder)
    rejection_reasons = dict(to_sorted_rows(output(spark, folder, "refused_starts")))
    initializations_df = read_table(spark, awkward_tables, "kmeans_starts")
    assert trained_df.count() + len(rejection_reasons) == initializations_df.count()
    assert rejection_reasons["few weights"] == "weight_count"


def test_kmeans_trains_from_saved_initialization(spark, awkward_tables, folder):
    JOBS["kmeans_init_explicit"](spark, awkward_tables, folder)
    trainer = KMeansTrainer(spark, f"{folder}/models/from-main")
    trainer.update(spark.createDataFrame([([499.0] * 5,)], ["features"]))
    assert trainer.model().weights.tolist() == [1.0, 0.0, 2.5, 1.0, 1.0]
    assert trainer.centers(version=1).weights.tolist() == [1.0, 0.0, 2.5, 0.0, 1.0]
