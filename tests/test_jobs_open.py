"""Check error bounds and invariants of approximate, randomized and timing-dependent jobs."""

import shutil
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rillet import Centers, KMeansTrainer, VersionedTable
from rillet.jobs.bayes.sql import EXACT_CLASS_AUC, LANGUAGES_BY_EXACT_WORDS
from rillet.jobs.catalog import JOBS
from rillet.jobs.ingest.sql import EXACT_RUNNING_DISTINCT_POINTS
from rillet.jobs.kmeans.sql import (
    CLUSTERS_FROM_FIRST_EMBEDDINGS,
    DISTANCE_PERCENTILE_BOUNDS,
)
from rillet.jobs.tokens.sql import EXACT_CARDINALITIES, EXACT_WORD_COUNTS
from rillet.sources.tables import read_table
from rillet.streaming.sparse_bayes import TextBayesTrainer
from tests.brute_force import kmeans_step, nearest, filter_valid_vector_rows
from tests.helpers import to_sorted_rows, run_sql

pytestmark = pytest.mark.whole_jobs


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def read(tables_dir, table_name):
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def load_feature_batches(tables_dir):
    rows = filter_valid_vector_rows(read(tables_dir, "unlabeled_points"), "features", 5)
    batch_ids = sorted({row["batch_id"] for row in rows})
    return [
        [row["features"] for row in rows if row["batch_id"] == batch_id]
        for batch_id in batch_ids
    ]


def zip_job_and_sql_rows(spark, job_name, query, tables_dir):
    return zip(
        to_sorted_rows(JOBS[job_name](spark, tables_dir)),
        to_sorted_rows(run_sql(query, tables_dir)),
        strict=True,
    )


def test_approx_distinct_counts_within_tolerance(spark, tables):
    for actual, expected in zip_job_and_sql_rows(
        spark, "sink_distinct_approx", EXACT_RUNNING_DISTINCT_POINTS, tables
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.02)


def test_approx_cardinality_within_tolerance(spark, tables):
    for actual, expected in zip_job_and_sql_rows(
        spark, "token_cardinality_approx", EXACT_CARDINALITIES, tables
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.02)


def test_class_auc_within_tolerance(spark, tables):
    for actual, expected in zip_job_and_sql_rows(
        spark, "nb_class_auc", EXACT_CLASS_AUC, tables
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], abs=0.002)


def test_distance_quantiles_within_bounds(spark, tables):
    row_pairs = zip_job_and_sql_rows(
        spark, "kmeans_distance_quantiles", DISTANCE_PERCENTILE_BOUNDS, tables
    )
    for actual, bounds in row_pairs:
        assert actual[:3] == bounds[:3]
        assert bounds[3] - 1e-9 <= actual[3] <= bounds[4] + 1e-9


def test_frequent_word_counts_within_tolerance(spark, tables):
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_rows(JOBS["token_frequent_approx"](spark, tables))
    }
    for label, word, count, total in to_sorted_rows(run_sql(EXACT_WORD_COUNTS, tables)):
        if (label, word) in estimates:
            estimate, label_total = estimates.pop((label, word))
            assert label_total == total and count >= 0.005 * total >= abs(
                count - estimate
            )
        else:
            assert count < 0.01 * total
    assert not estimates


def test_console_sink_shows_rows_of_each_batch(spark, tables, capsys):
    displayed_rows = to_sorted_rows(JOBS["sink_console"](spark, tables))
    input_rows = read(tables, "labeled_words")
    stdout = capsys.readouterr().out
    for batch_id, batch_size in Counter(row["batch_id"] for row in input_rows).items():
        assert [row[1] for row in displayed_rows if row[0] == batch_id] == [
            *range(1, min(batch_size, 20) + 1)
        ]
        assert f"Batch {batch_id}\n" in stdout
    columns = ("batch_id", "message_id", "label", "word")
    input_counts = Counter(
        repr(tuple(row[name] for name in columns)) for row in input_rows
    )
    assert Counter(repr((row[0], *row[2:])) for row in displayed_rows) <= input_counts


def test_training_from_random_init_matches_brute_force(spark, tables):
    result = np.array(to_sorted_rows(JOBS["kmeans_random_stream_train"](spark, tables)))
    for k in (1, 8):
        initial_coords, coords, weights = (
            result[result[:, 0] == k, i].reshape(k, 5) for i in (3, 4, 5)
        )
        assert (
            initial_coords.tolist()
            == Centers.random(k, 5, 0.01, seed=63).coords.tolist()
        )
        expected = initial_coords.tolist(), [0.01] * k
        for batch in load_feature_batches(tables):
            expected = kmeans_step(*expected, batch)
        np.testing.assert_allclose(coords, expected[0], atol=1e-12)
        np.testing.assert_allclose(weights[:, 0], expected[1])


def test_random_init_counts_points_per_cluster(spark, tables):
    result = np.array(to_sorted_rows(JOBS["kmeans_init_random"](spark, tables)))
    centers = result[:, 2].reshape(-1, 5).tolist()
    counts = Counter(
        nearest(p, centers)[0] for batch in load_feature_batches(tables) for p in batch
    )
    assert result[::5, 4].tolist() == [
        counts[cluster] for cluster in range(len(centers))
    ]


def test_timed_training_counts_each_point_exactly_once(spark, tables, folder):
    shutil.copyfile(
        f"{tables}/kmeans_starts.parquet", f"{folder}/kmeans_starts.parquet"
    )
    readings_df = read_table(spark, tables, "unlabeled_points")
    for parity in (0, 1):
        incoming_df = readings_df.filter(f"pmod(reading_id, 2) = {parity}")
        incoming_df.write.mode("append").parquet(f"{folder}/unlabeled_points.parquet")
        result = np.array(
            to_sorted_rows(JOBS["kmeans_timed_stream_train"](spark, folder, folder))
        )
    initial_state = next(
        row for row in read(tables, "kmeans_starts") if row["start_name"] == "main"
    )
    points = np.concatenate(load_feature_batches(tables))
    weights = result[::5, 3]
    coords = result[:, 2].reshape(-1, 5)
    assert weights.sum() == sum(initial_state["weights"]) + len(points)
    weighted_sum = np.array(initial_state["weights"]) @ np.array(
        initial_state["centers"]
    ) + points.sum(axis=0)
    np.testing.assert_allclose(weights @ coords, weighted_sum)
    assert KMeansTrainer(spark, f"{folder}/kmeans").state.version >= 3


def test_language_classifier_accuracy_meets_baseline(spark, tables, folder):
    actual = to_sorted_rows(JOBS["document_language_learned"](spark, tables, folder))
    baseline = to_sorted_rows(run_sql(LANGUAGES_BY_EXACT_WORDS, tables))
    assert [row[:2] for row in actual] == [row[:2] for row in baseline]
    n_correct, n_baseline_correct = (
        sum(row[1] == row[2] for row in rows) for rows in (actual, baseline)
    )
    assert n_correct >= n_baseline_correct - 0.02 * len(baseline)

    restored_trainer = TextBayesTrainer(spark, f"{folder}/classifier")
    text_df = spark.createDataFrame(
        [(1, "DER und die, das und der")], "id int, text string"
    )
    assert restored_trainer.classify(text_df, ["id"]).first().predicted_label == "de"


def test_embedding_clustering_cost_meets_baseline(spark, tables, folder):
    embeddings = {row["vec_id"]: row["embedding"] for row in read(tables, "embeddings")}

    def compute_cost(assignments):
        ids, clusters = map(np.array, zip(*assignments))
        matrix = np.array([embeddings[vec_id] for vec_id in ids])
        groups = [matrix[clusters == cluster] for cluster in set(clusters)]
        return sum(len(group) * group.var(axis=0).sum() for group in groups)

    actual = to_sorted_rows(JOBS["embedding_clusters_learned"](spark, tables, folder))
    baseline = to_sorted_rows(run_sql(CLUSTERS_FROM_FIRST_EMBEDDINGS, tables))
    assert [vec_id for vec_id, _ in actual] == [vec_id for vec_id, _ in baseline]
    assert compute_cost(actual) <= 1.001 * compute_cost(baseline)
    model_rows = VersionedTable(spark, f"{folder}/model").read().collect()
    assert len(model_rows) == 10 and sum(row.weight for row in model_rows) == len(
        actual
    )
