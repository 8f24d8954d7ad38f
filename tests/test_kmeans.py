"""Tests for mini-batch k-means: initialization, cluster assignment, estimator and trainer."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors

from rillet import (
    Centers,
    InvalidStartError,
    KMeans,
    KMeansModel,
    KMeansTrainer,
    TooLargeError,
    replay,
)
from rillet.functions import kernels
from rillet.operators.cluster_metrics import silhouette
from rillet.operators.kmeans import fit_kmeans, run_mini_batch_step, with_nearest_center
from tests.brute_force import kmeans_step, nearest
from tests.helpers import INF, NAN, assert_same_rows, collect_stream


def create_points_df(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "id bigint, features array<double>"
    )


def test_batch_updates_match_hand_computed_values(spark, folder):
    initial_centers = np.array([[0.0], [10.0], [100.0]])
    estimator = KMeans().setK(3).setInitialCenters(initial_centers, [1, 0, 2])
    rows = [(0, [1.0]), (0, [5.0]), (0, [12.0]), (1, [NAN]), (2, [6.0])]
    input_df = spark.createDataFrame(rows, "batch_id bigint, features array<double>")
    trainer = KMeansTrainer(spark, f"{folder}/model", estimator=estimator)
    trainer.run(replay(input_df, f"{folder}/input"))
    snapshots = [trainer.model(batch_id) for batch_id in range(3)]
    assert [m.centers.ravel().tolist() for m in snapshots] == [[2, 12, 100]] * 2 + [
        [3, 12, 100]
    ]
    assert [m.weights.tolist() for m in snapshots] == [[3, 1, 2]] * 2 + [[4, 1, 2]]
    assert (
        initial_centers.ravel().tolist()
        == estimator.start.coords.ravel().tolist()
        == [0, 10, 100]
    )
    assert [row.reason for row in trainer.quarantine().read().collect()] == [
        "not_finite"
    ]


@pytest.mark.parametrize("k", [1, 3])
def test_streaming_training_converges_to_true_centers(spark, folder, k):
    rng = np.random.default_rng(63)
    true_centers = 5 * rng.standard_normal((k, 5))
    noisy_points = true_centers[np.arange(8000) % k] + 0.1 * rng.standard_normal(
        (8000, 5)
    )
    input_df = create_points_df(spark, noisy_points.tolist()).selectExpr(
        "id div 2000 AS batch_id", "features"
    )
    initial_centers = (
        Centers.random(1, 5, 0.01, 1)
        if k == 1
        else Centers.explicit(true_centers + 1, [0.01] * k)
    )
    trainer = KMeansTrainer(spark, f"{folder}/model", initial_centers)
    trainer.run(replay(input_df, f"{folder}/input"))
    assert np.abs(trainer.model().centers - true_centers).max() < 0.01
    assert trainer.model().weights.sum() == pytest.approx(8000 + 0.01 * k)


def test_trainer_requires_initial_centers_and_keeps_them_on_restart(spark, folder):
    with pytest.raises(InvalidStartError):
        KMeansTrainer(spark, folder)
    original = KMeansTrainer(
        spark, folder, estimator=KMeans(k=2).setRandomCenters(3, 1.0)
    ).centers()
    restored = KMeansTrainer(
        spark, folder, estimator=KMeans(k=2).setRandomCenters(3, 1.0)
    ).centers()
    np.testing.assert_array_equal(original.coords, restored.coords)
    assert KMeansTrainer(spark, folder).model().getK() == 2


@pytest.mark.parametrize(
    ("centers", "weights"),
    [
        ([[0.0]], [1.0]),
        ([[0.0], [1.0]], [1.0]),
        ([[0.0], [1.0]], [1.0, -1.0]),
        ([[0.0], [1.0]], [1.0, NAN]),
        ([[0.0], [1.0, 2.0]], [1.0, 1.0]),
        ([[0.0], [INF]], [1.0, 1.0]),
        ([[0.0], [None]], [1.0, 1.0]),
        ([[], []], [1.0, 1.0]),
    ],
)
def test_rejects_invalid_initial_centers(centers, weights):
    with pytest.raises(InvalidStartError):
        KMeans(k=2).setInitialCenters(centers, weights)


def test_random_centers_are_validated_seeded_and_standard_normal():
    for k, dim, weight in ((0, 5, 1.0), (1, 0, 1.0), (1, 5, -0.1)):
        with pytest.raises(InvalidStartError):
            Centers.random(k, dim, weight, seed=1)
    with pytest.raises(TooLargeError):
        Centers.random(10**6, 10**3, 1.0, seed=1)
    coords, same_seed_coords, other_seed_coords = (
        Centers.random(200, 50, 0.0, seed).coords for seed in (-5, -5, 5)
    )
    assert (coords == same_seed_coords).all() and (coords != other_seed_coords).all()
    assert abs(coords.mean()) < 0.05 and abs(coords.std() - 1) < 0.05


def test_estimator_runs_after_feature_stages_in_saved_pipeline(spark, folder):
    input_df = spark.createDataFrame([(0, 0), (0, 2), (9, 9)], ["a", "b"])
    estimator = KMeans(k=2, featuresCol="x", predictionCol="cluster")
    estimator.setInitialCenters([Vectors.sparse(2, {}), Vectors.dense(8, 8)], [0, 1])
    stages = [VectorAssembler(inputCols=["a", "b"], outputCol="x"), estimator]
    Pipeline(stages=stages).save(f"{folder}/pipeline")
    Pipeline.load(f"{folder}/pipeline").fit(input_df).save(f"{folder}/model")
    loaded_model = PipelineModel.load(f"{folder}/model")
    assert loaded_model.stages[1].centers.tolist() == [[0, 1], [8.5, 8.5]]
    assert loaded_model.stages[1].nearest(Vectors.dense(0, 3)) == (0, 4.0)
    assert loaded_model.transform(input_df).dtypes[-1] == ("cluster", "int")
    assert [row.cluster for row in loaded_model.transform(input_df).collect()] == [
        0,
        0,
        1,
    ]


def test_estimator_rejects_invalid_params_and_existing_output_column(spark):
    points_df = create_points_df(spark, [[1.0]])
    assert KMeans().getK() == 1
    with pytest.raises(ValueError, match="at least 1"):
        KMeans(k=0)
    with pytest.raises(InvalidStartError):
        KMeans().fit(points_df)
    estimator = KMeans().setRandomCenters(1, 0.0)
    for method in (estimator.fit, estimator.fit(points_df).transform):
        with pytest.raises(ValueError, match="already has a column 'prediction'"):
            method(points_df.selectExpr("*", "1 AS prediction"))


@pytest.mark.parametrize("k", [2, 70])
def test_model_scores_stream_and_can_keep_invalid_rows(spark, folder, k):
    model = KMeansModel(Centers.explicit([[float(c)] for c in range(k)], [1] * k))
    points_df = create_points_df(spark, [[0.9], None, [NAN], [-4.0]]).coalesce(1)
    input_df = points_df.selectExpr("*", "0 AS batch_id")
    stream = replay(input_df, f"{folder}/input").map(
        model.setHandleInvalid("keep").transform
    )
    assert [row[-1] for row in collect_stream(stream, f"{folder}/c")] == [
        1,
        None,
        None,
        0,
    ]
    assert model.predict([0.9]) == 1


@pytest.mark.parametrize(("k", "dim"), [(4, 3), (64, 1), (40, 3), (2, 100)])
def test_both_assignment_strategies_match_brute_force(spark, k, dim):
    rng = np.random.default_rng(k)
    centers, vectors = ((1e8 + rng.integers(0, 4, (n, dim))).tolist() for n in (k, 300))
    initial_centers = Centers.explicit(centers, [1.0] * k)
    points_df = create_points_df(spark, vectors)
    assigned_df = with_nearest_center(points_df, initial_centers).drop("features")
    assert_same_rows(
        assigned_df, [(i, *nearest(v, centers)) for i, v in enumerate(vectors)]
    )
    expected_centers, expected_weights = kmeans_step(centers, [1.0] * k, vectors)
    updated = run_mini_batch_step(points_df, initial_centers)
    assert (updated.coords.tolist(), updated.weights.tolist()) == (
        expected_centers,
        expected_weights,
    )


COORDINATES = st.integers(-3, 3).map(float) | st.floats(
    allow_nan=False, allow_infinity=False
)
VECTORS = st.lists(
    st.lists(COORDINATES, min_size=3, max_size=3), min_size=1, max_size=8
)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(points=VECTORS, centers=VECTORS)
def test_nearest_center_kernel_is_exact_at_any_magnitude(points, centers):
    actual = kernels.nearest_center(np.array(points), np.array(centers))
    assert actual.tolist() == [nearest(point, centers)[0] for point in points]


@pytest.mark.parametrize("n_used", [1, 4])
def test_silhouette_matches_pairwise_computation(spark, n_used):
    centers = [[0.0, 0.0], [2.0, 1.0], [50.0, 50.0], [-60.0, 0.0]][:n_used] + [
        [900.0, 0.0]
    ]
    vectors = np.random.default_rng(3).normal(1, 2, (60, 2)).tolist()
    vectors += [[49.0, 49.0]] + [[-61.0, 0.5]] * 3
    assignments = np.array([nearest(vector, centers)[0] for vector in vectors])
    distances = np.square(np.array(vectors)[:, None] - np.array(vectors)).sum(axis=2)

    def compute_silhouette(i):
        inter_cluster_distances = [
            distances[i, assignments == c].mean()
            for c in set(assignments) - {assignments[i]}
        ]
        n_other_members = (assignments == assignments[i]).sum() - 1
        if not inter_cluster_distances or not n_other_members:
            return 0.0
        a = distances[i, assignments == assignments[i]].sum() / n_other_members
        b = min(inter_cluster_distances)
        return (b - a) / max(a, b)

    members = {int(c): np.flatnonzero(assignments == c) for c in set(assignments)}
    expected = [
        (c, len(indices), float(np.mean([*map(compute_silhouette, indices)])))
        for c, indices in members.items()
    ]
    cluster_centers = Centers.explicit(centers, [1.0] * len(centers))
    assert_same_rows(
        silhouette(create_points_df(spark, vectors), cluster_centers), expected
    )


def test_fitted_centers_do_not_depend_on_partitioning(spark):
    grid_points = np.random.default_rng(0).integers(0, 9, (40, 2))
    points_df = create_points_df(spark, grid_points.astype(float).tolist())
    single_partition, multi_partition = (
        fit_kmeans(points_df.repartition(n), 3, "id", seed=7) for n in (1, 5)
    )
    assert single_partition.coords.tolist() == multi_partition.coords.tolist()
    assert fit_kmeans(points_df.limit(2), 3, "id", seed=7).k == 2
