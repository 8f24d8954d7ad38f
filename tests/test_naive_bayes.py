"""Tests for the multinomial Naive Bayes estimator and trainer, including parity with Spark ML."""

import time
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes as SparkNaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array

from rillet import (
    NaiveBayes,
    NaiveBayesTrainer,
    SharedModel,
    TrainerBusyError,
    UntrainedModelError,
    replay,
    run_to_end,
)
from rillet.operators.class_stats import STATS_SCHEMA
from rillet.operators.classifier_comparison import max_parameter_diff
from rillet.operators.linear import TableCells
from rillet.sources.inbox import Inbox
from rillet.streaming.bayes import GroupedBayesTrainer
from rillet.streaming.serving import LatestModelScorer
from rillet.streaming.shared import LEASE_SECONDS, Lease
from rillet.streaming.trainer import CHUNK_WRITER_ID
from tests.helpers import NAN, assert_same_rows, collect_stream, to_sorted_rows

POINTS_SCHEMA = "label double, features array<double>"


@pytest.fixture
def points(spark):
    rows = [(3.0, [3.0, 0.0, 1.0]), (3.0, [2.0, 1.0, 0.0]), (7.0, [0.0, 4.0, 1.0])]
    return spark.createDataFrame(rows, POINTS_SCHEMA)


def create_vectors_df(spark, *vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "id bigint, features array<double>"
    )


def test_model_matches_hand_computed_values(spark, points):
    model = NaiveBayes().fit(points)
    assert (model.labels, model.numClasses, model.numFeatures) == ([3.0, 7.0], 2, 3)
    np.testing.assert_allclose(np.exp(model.pi), [0.6, 0.4])
    np.testing.assert_allclose(
        np.exp(model.theta), [[0.6, 0.2, 0.2], [0.125, 0.625, 0.25]]
    )
    first, second, zeros = model.transform(
        create_vectors_df(spark, [1.0, 1.0, 0.0], [0.0, 1e9, 0.0], [0.0] * 3)
    ).collect()
    assert first.rawPrediction.toArray() == pytest.approx([-2.6311, -3.4657], abs=1e-4)
    assert first.probability.toArray() == pytest.approx([0.6973, 0.3027], abs=1e-4)
    assert (first.prediction, first.predictedLabel) == (0.0, 3.0)
    assert (second.prediction, second.predictedLabel, *second.probability) == (
        1.0,
        7.0,
        0.0,
        1.0,
    )
    assert zeros.probability.toArray() == pytest.approx([0.6, 0.4])


def test_ties_resolve_to_lowest_label(spark):
    tied_df = spark.createDataFrame(
        [(label, [1.0, 2.0]) for label in (5.0, -1.0, 2.0)], POINTS_SCHEMA
    )
    scored_df = NaiveBayes().fit(tied_df).transform(tied_df)
    assert {row.predictedLabel for row in scored_df.collect()} == {-1}


def test_many_classes_are_scored_in_slices(spark):
    ids_df = spark.range(3000, numPartitions=1)
    points = ids_df.selectExpr("id AS label", "array(id, 3000 - id) AS features")
    model = NaiveBayes(smoothing=0, rawPredictionCol="", probabilityCol="").fit(points)
    assert model.transform(points).filter("predictedLabel = label").count() == 3000


def test_unseen_feature_excludes_class_without_smoothing(spark):
    points = spark.createDataFrame(
        [(0.0, [0.0] * 3), (1.0, [1.0, 1.0, 0.0])], POINTS_SCHEMA
    )
    model = NaiveBayes(smoothing=0).fit(points)
    test_df = create_vectors_df(spark, [2.0, 0.0, 0.0], [0.0, 0.0, 1.0])
    one_excluded, all_excluded = model.transform(test_df).collect()
    assert (one_excluded.prediction, *one_excluded.probability) == (1.0, 0.0, 1.0)
    assert (all_excluded.prediction, all_excluded.probability) == (0.0, None)
    assert list(all_excluded.rawPrediction) == [-np.inf] * 2


@pytest.mark.parametrize(
    ("thresholds", "prediction"),
    [([0.5, 0.5], 0), ([0.9, 0.1], 1), ([1e-9, 0], 1), ([0, 0], 0)],
)
def test_thresholds(spark, points, thresholds, prediction):
    model = NaiveBayes(thresholds=thresholds, probabilityCol="").fit(points)
    assert (
        model.transform(create_vectors_df(spark, [1.0, 1.0, 0.0])).first().prediction
        == prediction
    )


def test_rejects_invalid_params_and_inputs(spark, points):
    invalid_params = [
        {"smoothing": -1},
        {"smoothing": NAN},
        {"thresholds": [-1]},
        {"handleInvalid": ""},
    ]
    for params in invalid_params:
        with pytest.raises(ValueError):
            NaiveBayes(**params)
    model = NaiveBayes().fit(points)
    with pytest.raises(ValueError, match="already has a column 'prediction'"):
        model.transform(points.selectExpr("*", "1 AS Prediction"))
    with pytest.raises(ValueError, match="do not fit 2 classes"):
        model.transform(points, {model.thresholds: [1.0]})
    with pytest.raises(UntrainedModelError):
        NaiveBayes().fit(points.limit(0))


@pytest.mark.parametrize("params", [{}, {"thresholds": [1, 1]}])
def test_handle_invalid_error_skip_and_keep(spark, points, params):
    model = NaiveBayes(**params).fit(points)
    mixed_df = create_vectors_df(
        spark, None, [0.0, 9.0, 0.0], [-1.0, 0.0, 0.0], [9.0, 0.0, 0.0], []
    ).coalesce(1)
    with pytest.raises(PySparkException, match="invalid row: no_features"):
        model.transform(mixed_df).collect()
    for policy, expected in (("skip", [1, 0]), ("keep", [None, 1, None, 0, None])):
        scored_df = model.setHandleInvalid(policy).transform(mixed_df)
        assert [row.prediction for row in scored_df.collect()] == expected


def test_params_propagate_to_model_and_copies_are_independent(spark, points):
    estimator = NaiveBayes(
        labelCol="y", featuresCol="x", predictionCol="rank", smoothing=2
    )
    estimator_copy = estimator.copy({estimator.smoothing: 0.5})
    assert (estimator.getSmoothing(), estimator_copy.getSmoothing()) == (2, 0.5)
    model = estimator.fit(points.toDF("y", "x"))
    assert "rank" in model.transform(points.toDF("y", "x")).columns
    model_copy = model.copy({model.smoothing: 0.5})
    np.testing.assert_allclose(np.exp(model.pi), [4 / 7, 3 / 7])
    np.testing.assert_array_equal(
        model_copy.theta, estimator_copy.fit(points.toDF("y", "x")).theta
    )


def test_setters_chain(spark, points):
    estimator = NaiveBayes().setLabelCol("y").setFeaturesCol("x").setNumFeatures(3)
    model = estimator.setThresholds([1, 0]).fit(points.toDF("y", "x"))
    model.setRawPredictionCol("").setProbabilityCol("").setPredictionCol("rank")
    scored_df = model.setPredictedLabelCol("guess").transform(points.toDF("y", "x"))
    assert scored_df.drop("x").first().asDict() == {"y": 3.0, "rank": 1.0, "guess": 7.0}


def test_pipeline_with_feature_stages_saves_and_loads(spark, folder):
    df = spark.createDataFrame([(0, 5, 0), (1, 0, 4), (1, 1, 3)], ["label", "a", "b"])
    stages = [
        VectorAssembler(inputCols=["a", "b"], outputCol="x"),
        NaiveBayes(featuresCol="x"),
    ]
    Pipeline(stages=stages).save(f"{folder}/pipeline")
    fitted_model = Pipeline.load(f"{folder}/pipeline").fit(df)
    fitted_model.stages[1].setSmoothing(0.25)
    fitted_model.save(f"{folder}/model")
    loaded_model = PipelineModel.load(f"{folder}/model")
    assert loaded_model.transform(df).collect() == fitted_model.transform(df).collect()


def test_model_scores_stream(spark, points, folder):
    model = NaiveBayes().fit(points)
    batched_df = points.selectExpr("*", "bigint(label) AS batch_id")
    stream = replay(batched_df, f"{folder}/input").map(model.transform)
    assert_same_rows(
        collect_stream(stream, f"{folder}/checkpoint"), model.transform(batched_df)
    )


def test_each_snapshot_matches_spark_ml_batch_fit(spark, folder):
    rng = np.random.default_rng(42)
    feature_probs = rng.dirichlet(np.ones(4), size=3)
    inbox = Inbox(spark, f"{folder}/inbox", POINTS_SCHEMA)
    trainer = NaiveBayesTrainer(spark, f"{folder}/model", 4)
    query = trainer.start(inbox.watch("0 seconds").rows)
    assert query.isActive and not trainer.has_model
    cumulative_rows, snapshots = [], []
    for batch_index, classes in enumerate([(1, 2), (1, 2), (0, 1, 2), (0, 2)]):
        samples = [
            (label, rng.multinomial(10, feature_probs[label])) for label in classes * 4
        ]
        batch = [
            (float(label), counts.astype(float).tolist()) for label, counts in samples
        ]
        cumulative_rows += batch
        inbox.deliver(
            spark.createDataFrame(batch, POINTS_SCHEMA), f"delivery-{batch_index}"
        )
        query.processAllAvailable()
        snapshots.append(
            (trainer.model(), spark.createDataFrame(cumulative_rows, POINTS_SCHEMA))
        )
    query.stop()
    assert trainer.has_model and query.exception() is None

    for batch_id, (streaming_model, train_df) in enumerate(snapshots):
        vectors_df = train_df.withColumn("features", array_to_vector("features"))
        batch_model = SparkNaiveBayes().fit(vectors_df)
        np.testing.assert_allclose(
            streaming_model.pi, batch_model.pi.toArray(), atol=1e-12
        )
        np.testing.assert_allclose(
            streaming_model.theta, batch_model.theta.toArray(), atol=1e-12
        )
        np.testing.assert_array_equal(
            trainer.model(batch_id).theta, streaming_model.theta
        )
        array_cols = [vector_to_array("rawPrediction"), vector_to_array("probability")]
        assert_same_rows(
            streaming_model.transform(vectors_df).select(*array_cols, "prediction"),
            batch_model.transform(vectors_df).select(*array_cols, "prediction"),
        )


def test_updates_with_chunk_id_are_idempotent_and_unaffected_by_fit(
    spark, points, folder
):
    estimator = NaiveBayes()
    trainer = NaiveBayesTrainer(spark, folder, 3, estimator)
    trainer.update(spark.createDataFrame([(None, [1.0] * 3)], POINTS_SCHEMA))
    with pytest.raises(UntrainedModelError):
        trainer.transform(points)
    for _ in range(2):
        trainer.update(points, chunk_id="monday")
        trainer.merge(
            spark.createDataFrame([(-1.0, 5, [1.0] * 3)], STATS_SCHEMA), "partner"
        )
    assert estimator.fit(points.limit(1)).labels == [3.0]
    assert trainer.classifier().n_rows.tolist() == [5, 2, 1]
    assert to_sorted_rows(
        trainer.quarantine(CHUNK_WRITER_ID).read().select("reason")
    ) == [("bad_label",)]
    estimator.setSmoothing(0)
    np.testing.assert_allclose(np.exp(trainer.model().pi), [5 / 8, 2 / 8, 1 / 8])


def test_replay_stopped_early_raises_and_can_resume(spark, points, folder):
    def stop_early(query):
        query.stop()
        run_to_end(query)

    batched_df = points.selectExpr("*", "explode(sequence(0, 3)) AS batch_id")
    stream = replay(batched_df, f"{folder}/input")
    trainer = NaiveBayesTrainer(spark, f"{folder}/model")
    with mock.patch("rillet.streaming.trainer.run_to_end", stop_early):
        with pytest.raises(RuntimeError, match="stopped before its last batch"):
            trainer.run(stream)
    trainer.run(stream)
    assert trainer.classifier().n_rows.tolist() == [8, 4]


def test_num_features_is_inferred_once_then_enforced(spark, points, folder):
    trainer = NaiveBayesTrainer(spark, folder)
    trainer.update(spark.createDataFrame([(3.0, None), (3.0, [])], POINTS_SCHEMA))
    trainer.update(spark.createDataFrame([(3.0, [1.0])], POINTS_SCHEMA).union(points))
    assert trainer.classifier().n_rows.tolist() == [2, 1]
    assert NaiveBayesTrainer(spark, folder).model().numFeatures == 3
    with pytest.raises(ValueError, match="has num_features 3, not 2"):
        NaiveBayesTrainer(spark, folder, 2)
    with pytest.raises(PySparkException, match="invalid row: wrong_length"):
        trainer.merge(
            spark.createDataFrame([(1.0, 5, [1.0] * 3), (2.0, 5, [1.0])], STATS_SCHEMA)
        )
    assert trainer.model().labels == [3.0, 7.0]


def test_batch_with_wrong_vector_length_raises_unless_num_features_is_explicit(
    spark, points, folder
):
    trainer = NaiveBayesTrainer(spark, folder)
    trainer.update(spark.createDataFrame([(3.0, [1.0, 1.0])], POINTS_SCHEMA))
    with pytest.raises(ValueError, match="have 3 elements, but .* has learned from 2"):
        trainer.update(points)
    explicit_trainer = NaiveBayesTrainer(spark, folder, 2)
    explicit_trainer.update(points)
    assert (
        explicit_trainer.quarantine(CHUNK_WRITER_ID)
        .read()
        .filter("reason = 'wrong_length'")
        .count()
        == 3
    )


def test_updates_without_chunk_id_accumulate_without_growing_log_entries(
    spark, points, folder
):
    trainer = NaiveBayesTrainer(spark, folder, 3, quarantine=False)
    for _ in range(3):
        trainer.update(points)
    assert trainer.classifier().n_rows.tolist() == [6, 3]
    assert len(trainer.state.commit().epochs) == 1


def test_join_based_scoring_matches_in_memory_for_wide_model(spark, request):
    rng = np.random.default_rng(1)
    rows = [
        (float(i % 3), rng.poisson(0.3, 130).astype(float).tolist()) for i in range(12)
    ]
    points = spark.createDataFrame(
        [*rows, *rows[:2], (0.0, [0.0] * 130)], POINTS_SCHEMA
    )
    in_memory_model = NaiveBayes(smoothing=0.5).fit(points)
    request.getfixturevalue("nothing_fits_a_broadcast")
    table_model = NaiveBayes(smoothing=0.5).fit(points)
    assert isinstance(table_model.classifier.cells, TableCells)
    assert (
        max_parameter_diff(spark, table_model.classifier, in_memory_model.classifier)
        < 1e-12
    )
    test_df = points.union(spark.createDataFrame([(9.0, None)], POINTS_SCHEMA))
    assert_same_rows(
        *(
            m.setHandleInvalid("keep").transform(test_df)
            for m in (table_model, in_memory_model)
        )
    )


def test_grouped_trainer_scores_with_per_group_models(spark, folder):
    rows = [
        ("a", 0.0, [5.0, 0.0]),
        ("a", 1.0, [0.0, 5.0]),
        *[("b", 1.0, [9.0, 0.0])] * 3,
    ]
    trainer = GroupedBayesTrainer(spark, folder, 2, "site", "string")
    trainer.update(spark.createDataFrame(rows, f"site string, {POINTS_SCHEMA}"))
    test_df = spark.createDataFrame(
        [(site, [1.0, 0.0]) for site in "abc"], ["site", "features"]
    )
    scored_df = trainer.classify(test_df).select("site", "own_model", "predicted_label")
    assert to_sorted_rows(scored_df) == [
        ("a", True, 0.0),
        ("b", True, 1.0),
        ("c", False, 1.0),
    ]


def test_independent_scoring_stream_uses_latest_model(spark, points, folder):
    trainer = NaiveBayesTrainer(spark, f"{folder}/model", 3)
    scorer = LatestModelScorer(trainer, f"{folder}/scoring", "id")
    inbox = Inbox(spark, f"{folder}/probes", "id bigint, features array<double>")
    query = scorer.start(inbox.watch("0 seconds"))
    for batch_index, label in enumerate((3, 7, 7)):
        test_df = create_vectors_df(spark, [0.0, 9.0, 0.0]).selectExpr(
            f"{batch_index}L AS id", "features"
        )
        inbox.deliver(test_df, f"delivery-{batch_index}")
        query.processAllAvailable()
        trainer.update(points.filter(f"label = {label}"))
    query.stop()
    assert to_sorted_rows(scorer.quarantine.read().select("id", "reason")) == [
        (0, "no_model")
    ]
    assert to_sorted_rows(scorer.answers.read().select("id", "predicted_label")) == [
        (1, 3.0),
        (2, 7.0),
    ]


def test_shared_model_rejects_concurrent_trainers(spark, points, folder):
    def create_shared_model(name="spam", session=spark):
        return SharedModel(session, f"{folder}/models", name, 3)

    stream = replay(points.selectExpr("*", "0 AS batch_id"), f"{folder}/input")
    active_query = create_shared_model().start(
        Inbox(spark, f"{folder}/inbox", POINTS_SCHEMA).watch("1 second")
    )
    for session in (spark, spark.newSession()):
        with pytest.raises(TrainerBusyError):
            create_shared_model(session=session).start(stream)
    create_shared_model("other").run(stream)
    active_query.stop()
    create_shared_model().run(stream)
    assert create_shared_model().model().labels == [3.0, 7.0]
    with pytest.raises(ValueError):
        create_shared_model("../elsewhere")


def test_lease_expires_when_not_renewed(spark, folder):
    Lease(spark, folder, "dead")
    with pytest.raises(TrainerBusyError):
        Lease(spark, folder, "next")
    with mock.patch("rillet.streaming.shared.time") as mock_time:
        mock_time.time.return_value = time.time() + LEASE_SECONDS + 1
        Lease(spark, folder, "next").release()
        Lease(spark, folder, "last")


def test_lease_renewal_extends_expiry_without_accumulating_files(spark, tmp_path):
    lease = Lease(spark, str(tmp_path), "alive")
    file_counts = set()
    with mock.patch("rillet.streaming.shared.time") as mock_time:
        for renewal in range(1, 6):
            mock_time.time.return_value = time.time() + renewal * LEASE_SECONDS / 2
            assert lease.renew()
            file_counts.add(len(list(tmp_path.rglob("*"))))
        assert len(file_counts) == 1
        with pytest.raises(TrainerBusyError):
            Lease(spark, str(tmp_path), "next")
        mock_time.time.return_value += 2 * LEASE_SECONDS
        Lease(spark, str(tmp_path), "next")
        assert not lease.renew()
