"""Tests for fitted and imported models of different sizes on dense and sparse vectors."""

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes as SparkNaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col, isnotnull, when

from rillet import (
    KMeans,
    NaiveBayes,
    NaiveBayesModel,
    NaiveBayesTrainer,
    UntrainedModelError,
    replay,
)
from rillet.ml.tuning import evaluate_smoothings
from rillet.operators.linear import LocalCells, TableCells
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    collect_stream,
    get_executed_plan,
    to_sorted_rows,
)

POINTS_SCHEMA = "label double, features array<double>"
PARAMETERS_SCHEMA = "label double, pi double, theta array<double>"
OUTPUT_COLUMNS = ("rawPrediction", "probability", "prediction")


@pytest.fixture(scope="module")
def hashed(spark):
    """Return synthetic documents with their words hashed into 262,144 features."""
    words_expr = "transform(sequence(1, 60), i -> string(pmod(hash(id, i), 40000 + 20000 * (id % 2))))"
    texts_df = spark.range(0, 400, 1, 2).selectExpr(
        "id", "id % 2D AS label", f"{words_expr} AS words"
    )
    return (
        HashingTF(inputCol="words", outputCol="features")
        .transform(texts_df)
        .drop("words")
    )


def exact_outputs(scored):
    """Cast all columns to strings so that numeric results are compared exactly."""
    return scored.select([col(name).cast("string") for name in scored.columns])


@pytest.mark.parametrize("as_ml_vectors", [False, True])
def test_results_are_bitwise_identical_across_model_sizes(
    spark, request, folder, as_ml_vectors
):
    near_duplicates_df = spark.createDataFrame(
        [(0.0, [1.0, 1.0, 0.1]), (1.0, [1 + 1e-9, 1.0, 0.1])], POINTS_SCHEMA
    )
    vectors = [
        [1.0, 0.0, 0.0],
        [1.0, 0.0, 0.0],
        [0.0] * 3,
        [0.0, 0.3, 7.7],
        None,
        [1.0],
    ]
    rows = [(i % 2, vector) for i, vector in enumerate(vectors)] * 2
    test_df = spark.createDataFrame(rows, "batch_id int, features array<double>")
    if as_ml_vectors:
        vector_col = when(isnotnull("features"), array_to_vector("features"))
        test_df = test_df.withColumn("features", vector_col)
    small_model = NaiveBayes(handleInvalid="keep").fit(near_duplicates_df)
    expected_df = exact_outputs(small_model.transform(test_df))
    assert small_model.transform(test_df).first().prediction == 1

    request.getfixturevalue("nothing_fits_a_broadcast")
    large_model = NaiveBayes(handleInvalid="keep").fit(near_duplicates_df)
    assert (type(small_model.classifier.cells), type(large_model.classifier.cells)) == (
        LocalCells,
        TableCells,
    )
    np.testing.assert_array_equal(large_model.theta, small_model.theta)
    assert_same_rows(exact_outputs(large_model.transform(test_df)), expected_df)
    stream = (
        replay(test_df, f"{folder}/input").map(large_model.transform).map(exact_outputs)
    )
    assert_same_rows(collect_stream(stream, f"{folder}/checkpoint"), expected_df)


def test_hashed_text_model_stays_sparse_and_matches_spark_ml(spark, hashed, folder):
    rillet_model = NaiveBayes().fit(hashed)
    spark_model = SparkNaiveBayes().fit(hashed)
    np.testing.assert_allclose(
        rillet_model.theta, spark_model.theta.toArray(), atol=1e-12
    )
    assert_same_rows(
        *(
            model.transform(hashed).select("id", *OUTPUT_COLUMNS)
            for model in (rillet_model, spark_model)
        )
    )
    assert rillet_model.classifier.cells.to_frame(spark).count() <= 400 * 60
    plan = get_executed_plan(rillet_model.transform(hashed))
    assert "Exchange" not in plan
    assert "cast(unwrap_udt" not in plan

    trainer = NaiveBayesTrainer(spark, folder, quarantine=False)
    trainer.update(hashed)
    np.testing.assert_array_equal(trainer.model().theta, rillet_model.theta)


def test_outputs_are_compatible_with_spark_cross_validator(hashed):
    estimator = NaiveBayes(numFeatures=1 << 18)
    fold_col = (col("id") % 3).cast("int")
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(estimator.smoothing, [0.1, 9])
        .build(),
        evaluator=BinaryClassificationEvaluator(rawPredictionCol="probability"),
        foldCol="fold",
    )
    aucs = validator.fit(hashed.withColumn("fold", fold_col)).avgMetrics
    assert [
        *evaluate_smoothings(estimator, hashed, fold_col, [0.1, 9]).values()
    ] == pytest.approx(aucs)
    with pytest.raises(ValueError, match="no fold holds both classes"):
        evaluate_smoothings(estimator, hashed, col("label"), [1])


def test_declared_class_does_not_require_training_rows(spark):
    model = NaiveBayes(classes=[0, 1]).fit(
        spark.createDataFrame([(1.0, [2.0, 0.0])], POINTS_SCHEMA)
    )
    np.testing.assert_allclose(np.exp(model.pi), [1 / 3, 2 / 3])
    np.testing.assert_allclose(np.exp(model.theta), [[0.5, 0.5], [0.75, 0.25]])


def test_imported_model_matches_source_and_can_be_saved(spark, folder):
    points_df = spark.createDataFrame(
        [(7.0, [0.0, 4.0, 0.0]), (3.0, [3.0, 0.5, 1.0])], POINTS_SCHEMA
    )
    fitted_model = NaiveBayes(smoothing=0).fit(points_df)
    parameters_df = fitted_model.to_frame(spark).select("label", "pi", "theta")
    imported_model = NaiveBayesModel.from_parameters(parameters_df)
    imported_model.save(f"{folder}/model")
    for model in (imported_model, NaiveBayesModel.load(f"{folder}/model")):
        assert (model.labels, model.numClasses, model.numFeatures) == ([3.0, 7.0], 2, 3)
        np.testing.assert_array_equal(model.theta, fitted_model.theta)
        assert to_sorted_rows(model.transform(points_df)) == to_sorted_rows(
            fitted_model.transform(points_df)
        )
    with pytest.raises(ValueError, match="without counts"):
        imported_model.setSmoothing(2).transform(points_df)


@pytest.mark.parametrize(
    "second",
    [
        (1.0, 0.0, [-1.0]),
        (0.0, 0.0, [-1.0] * 2),
        (1.0, NAN, [-1.0] * 2),
        (1.0, 0.0, [INF, None]),
    ],
)
def test_rejects_invalid_model_parameters(spark, second):
    parameters_df = spark.createDataFrame(
        [(0.0, -1.0, [-1.0, -1.0]), second], PARAMETERS_SCHEMA
    )
    with pytest.raises(ValueError):
        NaiveBayesModel.from_parameters(parameters_df)
    with pytest.raises(UntrainedModelError):
        NaiveBayesModel.from_parameters(parameters_df.limit(0))


@pytest.mark.parametrize("policy", ["error", "skip", "keep"])
def test_cluster_prediction_is_nullable_only_when_keeping_invalid_rows(spark, policy):
    points_df = spark.createDataFrame([(0.0, [1.0, 2.0])], POINTS_SCHEMA)
    model = (
        KMeans(k=1, handleInvalid=policy)
        .setInitialCenters([[0.0, 0.0]], [1.0])
        .fit(points_df)
    )
    assert model.transform(points_df).schema["prediction"].nullable == (
        policy == "keep"
    )
