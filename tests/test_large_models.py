"""Check shuffle size and result equivalence when scoring with models too large to broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, spark_partition_id, transform

from rillet import NaiveBayes
from rillet.functions.vectors import sparse_vector
from rillet.operators.linear import TableCells
from rillet.operators.sparse_bayes import SparseClassifier, compute_sparse_stats
from rillet.operators.sparse_kmeans import SparseCenters
from rillet.plans.reuse import checkpointed
from rillet.session import unless_configured
from rillet.streaming.sparse_bayes import TextBayesTrainer
from tests.helpers import NO_BROADCASTS, to_sorted_rows, measure_shuffle_bytes

WIDTH, N_ROWS, N_ELEMENTS = 1000, 3000, 25
TOTAL_VECTOR_BYTES = N_ROWS * N_ELEMENTS * 12

SMALL_TILE_CONF = {
    **NO_BROADCASTS,
    "spark.rillet.tileBytes": "100000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
}


def generate_sparse_points(spark, n_labels):
    """Generate synthetic sparse vectors over a small set of features shared by all labels."""
    positions_expr = f"sequence(1, {N_ELEMENTS})"
    return spark.range(0, N_ROWS, 1, 3).selectExpr(
        "id",
        f"int(id % {n_labels}) AS label",
        f"transform({positions_expr}, i -> 20 * i + 2 * pmod(hash(id, i), 4)) AS indices",
        f"transform({positions_expr}, i -> pmod(hash(i, id), 9) / 7D) AS vals",
    )


def to_sparse_vectors(points_df):
    return points_df.select(
        "id", sparse_vector("indices", "vals", WIDTH).alias("features")
    )


@pytest.fixture(scope="module")
def cluster_stats(spark):
    return checkpointed(compute_sparse_stats(generate_sparse_points(spark, 20)))


def test_centers_are_not_shuffled_per_vector_element(spark, cluster_stats):
    vectors_df = to_sparse_vectors(generate_sparse_points(spark, 20))
    expected = to_sorted_rows(SparseCenters(cluster_stats).transform(vectors_df))
    with unless_configured(spark, NO_BROADCASTS):
        large_model = SparseCenters(cluster_stats)
        assert (
            0
            < measure_shuffle_bytes(large_model.transform, vectors_df)
            < TOTAL_VECTOR_BYTES
        )
        assert to_sorted_rows(large_model.transform(vectors_df)) == expected


def test_duplicate_vectors_do_not_cause_partition_skew(spark, cluster_stats):
    array_exprs = (
        f"sequence(1, {N_ELEMENTS}) AS indices",
        f"array_repeat(1D, {N_ELEMENTS}) AS vals",
    )
    duplicates_df = to_sparse_vectors(
        spark.range(0, N_ROWS, 1, 1).selectExpr("0 AS id", *array_exprs)
    )
    with unless_configured(spark, SMALL_TILE_CONF):
        assigned_df = SparseCenters(cluster_stats).transform(duplicates_df)
        partition_sizes = [
            count
            for _, count in assigned_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) < N_ROWS / 20


def test_large_model_preserves_passthrough_columns(spark):
    input_df = spark.range(0, 6, 1, 8).selectExpr(
        "id % 2D AS label",
        "if(id = 3, NULL, array(double(id), 1D)) AS features",
        "map('at', timestamp_micros(id)) AS `odd.name`",
        "named_struct('price', 1.25BD, 'raw', X'00FF', 'day', DATE'0001-01-01') AS nested",
        "NULL AS nothing",
        "id AS twice",
        "INTERVAL 1 DAY AS twice",
    )
    estimator = NaiveBayes(handleInvalid="keep")
    train_df = input_df.select("label", "features").dropna()
    expected_df = estimator.fit(train_df).transform(input_df)
    with unless_configured(spark, NO_BROADCASTS):
        large_model = estimator.fit(train_df)
    assert isinstance(large_model.classifier.cells, TableCells)
    scored_df = large_model.transform(input_df)
    assert scored_df.schema == expected_df.schema
    assert sorted(map(repr, scored_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    assert scored_df.filter(input_df.label == 1).count() == 3
    assert large_model.transform(input_df.limit(0)).collect() == []


def test_wide_classifier_is_not_shuffled_per_vector_element(spark):
    train_df = generate_sparse_points(spark, 60)
    model = SparseClassifier.from_stats(
        checkpointed(compute_sparse_stats(train_df)), WIDTH
    )
    unseen_rows = [
        (-1, [0, 20, 21, WIDTH - 1], [2.0, 1.0, 0.5, 3.0]),
        (-2, [], []),
        (-3, [20], [0.0]),
    ]
    test_df = spark.createDataFrame(
        unseen_rows, "id bigint, indices array<int>, vals array<double>"
    )
    test_df = test_df.union(train_df.drop("label")).selectExpr(
        "id", "(indices, vals) AS features"
    )
    expected = to_sorted_rows(model.score(test_df))
    with unless_configured(spark, NO_BROADCASTS):
        assert 0 < measure_shuffle_bytes(model.score, test_df) < 2 * TOTAL_VECTOR_BYTES
    with unless_configured(spark, SMALL_TILE_CONF):
        assert to_sorted_rows(model.score(test_df)) == expected


def test_text_model_is_not_shuffled_per_word(spark, folder):
    # Generate synthetic documents with repeated words in pseudorandom order.
    word_expr = "translate(string(pmod(hash(id, i), 300 + 50 * (id % 4))), '0123456789', 'abcdefghij')"
    text_expr = f"array_join(transform(sequence(1, 400), i -> {word_expr}), ' ')"
    texts_df = spark.range(0, 200, 1, 2).selectExpr(
        "id", "string(id % 4) AS label", f"if(id = 7, '', {text_expr}) AS text"
    )
    trainer = TextBayesTrainer(spark, folder, quarantine=False)
    trainer.update(texts_df)
    expected = to_sorted_rows(trainer.classify(texts_df, ["id"]))
    total_text_bytes = texts_df.agg(F.sum(length("text"))).first()[0]
    with unless_configured(spark, NO_BROADCASTS):
        assert (
            0
            < measure_shuffle_bytes(trainer.classify, texts_df, ["id"])
            < 5 * total_text_bytes
        )
    with unless_configured(spark, SMALL_TILE_CONF):
        assert to_sorted_rows(trainer.classify(texts_df, ["id"])) == expected


def test_shuffle_size_is_smaller_than_raw_model_values(spark):
    indices_expr = f"transform(sequence(0, {N_ELEMENTS - 1}), i -> 400 * i + pmod(hash(id, i), 400))"
    train_df = generate_sparse_points(spark, 60).withColumn(
        "indices", expr(indices_expr)
    )
    train_df = train_df.withColumn(
        "vals", transform("vals", lambda value: F.round(7 * value))
    )
    stats_df = checkpointed(compute_sparse_stats(train_df))
    model = SparseClassifier.from_stats(stats_df, 400 * N_ELEMENTS)
    test_df = train_df.filter("id % 5 = 0").selectExpr(
        "id", "(indices, vals) AS features"
    )
    expected = to_sorted_rows(model.score(test_df))
    with unless_configured(spark, NO_BROADCASTS):
        assert (
            0
            < measure_shuffle_bytes(model.score, test_df)
            < 8 * stats_df.filter("feature_sum > 0").count()
        )
        assert to_sorted_rows(model.score(test_df)) == expected


def test_tiled_scoring_handles_widely_spaced_feature_indices(spark):
    max_index = 2**31 - 2
    indices_expr = "transform(indices, index -> 1000003 * index)"
    train_df = (
        generate_sparse_points(spark, 7)
        .filter("id % 15 = 0")
        .withColumn("indices", expr(indices_expr))
    )
    model = SparseClassifier.from_stats(
        checkpointed(compute_sparse_stats(train_df).repartition(3)), max_index + 1
    )
    unseen_rows = [
        (-1, [0, 20000060, 20000061, 21000063, max_index], [2.0, 1.0, 0.5, 0.1, 3.0])
    ]
    test_df = spark.createDataFrame(
        unseen_rows, "id bigint, indices array<int>, vals array<double>"
    )
    test_df = test_df.union(train_df.drop("label")).selectExpr(
        "id", "(indices, vals) AS features"
    )
    expected = to_sorted_rows(model.score(test_df, ["raw_scores"]))
    with unless_configured(
        spark, {**SMALL_TILE_CONF, "spark.rillet.tileBytes": "20000"}
    ):
        assert to_sorted_rows(model.score(test_df, ["raw_scores"])) == expected
