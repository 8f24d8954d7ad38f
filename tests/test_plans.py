"""Tests for query plan properties that matter at scale: shuffles, broadcasts, scans and reuse."""

import re

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from rillet import Centers, NaiveBayes, TooLargeError
from rillet.jobs.catalog import JOBS
from rillet.operators.grouped_kmeans import assign_by_group
from rillet.operators.sketches import SUMMARY_SCHEMA, update_frequent_words
from rillet.plans.aggregates import sum_vectors
from rillet.plans.bounds import (
    MAX_DEFAULT_BROADCAST_BYTES,
    get_broadcast_limit,
    collect_bounded,
)
from rillet.plans.joins import STREAM_SALT_SETTING, lookup_join, get_stream_salt_count
from rillet.plans.reuse import run_concurrently, spread
from rillet.plans.small import create_empty_df
from rillet.session import unless_configured
from rillet.streaming.bayes import DeduplicatingTrainer
from tests.helpers import assert_same_rows, get_executed_plan

# The JVM does not JIT-compile methods above this bytecode size, so they run about 10x slower.
JIT_METHOD_SIZE_LIMIT = 8000


def get_max_method_code_size(result, capsys):
    result.collect()
    result.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


@pytest.fixture
def lookup(spark):
    return spark.range(50).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.fixture
def skewed(spark):
    return spark.range(0, 6000, 1, 16).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 60, 1)) AS key"
    )


def test_lookup_table_is_broadcast_only_within_size_limit(skewed, lookup):
    small_df = lookup_join(skewed, lookup, ["key"], row_bytes=16)
    overestimated_df = lookup_join(
        skewed, lookup, ["key"], row_bytes=16, max_rows=10**12
    )
    large_df = lookup_join(skewed, lookup, ["key"], row_bytes=col("value") * 10**6)
    assert "SortMergeJoin" not in get_executed_plan(small_df) + get_executed_plan(
        overestimated_df
    )
    assert "SortMergeJoin" in get_executed_plan(large_df)
    assert 0 < get_broadcast_limit(skewed.sparkSession) <= MAX_DEFAULT_BROADCAST_BYTES


def test_skewed_join_key_is_split_across_partitions(
    spark, skewed, lookup, nothing_fits_a_broadcast
):
    joined_df = lookup_join(skewed, lookup, ["key"], row_bytes=16)
    assert_same_rows(joined_df, skewed.join(lookup, "key", "left"))
    with unless_configured(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("value"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 2000


def test_stream_salt_count_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    for n_partitions, expected_salts in [(8, 16), (40_000, 200)]:
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        assert get_stream_salt_count(session) == expected_salts
    session.conf.set(STREAM_SALT_SETTING, 3)
    assert get_stream_salt_count(session) == 3
    session.conf.set(STREAM_SALT_SETTING, 0)
    with pytest.raises(ValueError, match="must be positive"):
        get_stream_salt_count(session)


def test_ids_are_deduplicated_before_shuffle(spark, folder):
    points = spark.range(9).selectExpr(
        "id % 2 AS id", "1D AS label", "array(1D) AS features"
    )
    deduped_df = DeduplicatingTrainer(
        spark, folder, 1, "id", quarantine=False
    ).first_deliveries(points)
    assert get_executed_plan(deduped_df).index("Exchange") < get_executed_plan(
        deduped_df
    ).index("drop_nearby_copies")
    assert deduped_df.count() == 2


@pytest.mark.parametrize("name", ["nb_per_feed_predict", "kmeans_reassignment"])
def test_model_is_not_serialized_to_python_per_row(spark, awkward_tables, name):
    assert not re.search(
        "Python|InArrow", get_executed_plan(JOBS[name](spark, awkward_tables))
    )


@pytest.mark.parametrize("k", [3, 40])
def test_per_group_cluster_assignment_runs_in_jvm(spark, k):
    initial_centers = Centers.explicit([[float(c), 0.0] for c in range(k)], [0.0] * k)
    schema = "site int, cluster_id int, n_points bigint, sums array<double>"
    totals_df = spark.createDataFrame([(1, 0, 2, [4.0, 0.0])], schema)
    rows = [(site, [x, 0.0]) for site in (1, 2) for x in (0.4, 2.1)]
    points = spark.createDataFrame(rows, "site int, features array<double>")
    assigned_df = assign_by_group(
        points, points.select("site").distinct(), 2, totals_df, initial_centers
    )
    assert not re.search("Python|InArrow", get_executed_plan(assigned_df))
    assert [
        row.cluster_id for row in assigned_df.orderBy("site", "sums").collect()
    ] == [1, 0, 0, 2]


@pytest.mark.parametrize("width", [3, 81, 200])
def test_vectors_of_any_width_are_summed_exactly(spark, width):
    matrix = np.random.default_rng(0).integers(0, 2**40, (9, width)).astype(float)
    rows = [(i % 2, vector.tolist(), 2.0) for i, vector in enumerate(matrix)] + [
        (2, None, 1.0)
    ]
    df = spark.createDataFrame(rows, "key int, x array<double>, w double")
    sums_df = sum_vectors(df, ["key"], "x", width, weight="w", also={"n": count("*")})
    expected = [
        (key, 5 - key, (2 * matrix[key::2].sum(axis=0)).tolist()) for key in (0, 1)
    ]
    assert sorted(sums_df.collect()) == [*expected, (2, 1, [0.0] * width)]


def test_spread_repartitions_only_inputs_with_few_small_files(spark, folder):
    for n_files in (1, 2 * spark.sparkContext.defaultParallelism):
        spark.range(0, 1000, 1, n_files).write.parquet(f"{folder}/{n_files}")
        plan = get_executed_plan(spread(spark.read.parquet(f"{folder}/{n_files}")))
        assert ("Exchange" in plan) == (n_files < spark.sparkContext.defaultParallelism)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooLargeError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize(
    ("name", "shuffles", "kernels"),
    [
        ("feature_assemble", 0, 0),
        ("feature_labeled_point", 0, 0),
        ("token_explode", 0, 0),
        ("token_label_totals", 2, 0),
        ("token_cardinality_approx", 2, 0),
        ("nb_class_stats", 1, 0),
        ("nb_probabilities", 0, 1),
        ("nb_predict_thresholds", 0, 1),
        ("nb_predict_unsmoothed", 0, 1),
        ("nb_threshold_sweep", 2, 1),
        ("kmeans_nearest", 0, 1),
        ("kmeans_cluster_stats", 1, 0),
    ],
)
def test_job_plan(spark, sample_tables, name, shuffles, kernels):
    plan = get_executed_plan(JOBS[name](spark, sample_tables))
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert plan.count("ArrowEvalPython") == kernels
    assert not re.search("SinglePartition|NestedLoop|Cartesian|BatchEvalPython", plan)


def test_scans_prune_unused_columns(spark, sample_tables):
    plan = get_executed_plan(JOBS["token_label_totals"](spark, sample_tables))
    assert "ReadSchema: struct<label:double,features:array<double>>" in plan


@pytest.mark.parametrize("name", ["kmeans_outliers", "nb_sparse_top_features"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_tables, name):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(JOBS[name](spark, awkward_tables)),
    )


def test_frequent_words_limit_is_applied_before_shuffle(spark):
    words_df = spark.range(9).selectExpr("1D AS label", "string(id) AS word")
    summary_df = update_frequent_words(
        create_empty_df(spark, SUMMARY_SCHEMA), words_df, capacity=800
    )
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(summary_df))


@pytest.mark.parametrize(
    "name",
    ["kmeans_stream_vs_batch", "kmeans_reassignment", "token_lookup", "nb_class_stats"],
)
def test_job_codegen_stays_below_jit_limit(spark, sample_tables, name, capsys):
    assert (
        get_max_method_code_size(JOBS[name](spark, sample_tables), capsys)
        < JIT_METHOD_SIZE_LIMIT
    )


def test_strict_ml_vector_validation_codegen_stays_below_jit_limit(spark, capsys):
    rows = [(float(label), Vectors.sparse(1000, {label: 1.0})) for label in range(2)]
    points = spark.createDataFrame(rows, ["label", "features"])
    scored_df = NaiveBayes(handleInvalid="error").fit(points).transform(points)
    assert get_max_method_code_size(scored_df, capsys) < JIT_METHOD_SIZE_LIMIT
