"""Tests for validation rules and feature preparation."""

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import size

from rillet import replay
from rillet.functions.text import extract_vocabulary_words, word_counts
from rillet.functions.validity import point_error, vector_error
from rillet.functions.vectors import STORED_VECTOR
from rillet.operators.features import (
    assemble_features,
    assembly_error_reason,
    index_error_reason,
    index_strings,
    infer_num_features,
    filter_valid_points,
    filter_valid_vectors,
)
from rillet.sources.tables import read_table
from tests.helpers import INF, NAN, assert_same_rows, collect_stream


def collect_validation_errors(df, error_col):
    return [row[0] for row in df.select(error_col).collect()]


def test_reports_first_failed_validation_rule(spark):
    cases = [
        (-1.0, [0.0, -0.0], None),
        (None, None, "bad_label"),
        (NAN, [1.0, 1.0], "bad_label"),
        (-INF, [1.0, 1.0], "bad_label"),
        (1.0, None, "no_features"),
        (1.0, [], "wrong_length"),
        (1.0, [NAN], "wrong_length"),
        (1.0, [-1.0, None], "not_finite"),
        (1.0, [None, None], "not_finite"),
        (1.0, [NAN, -1.0], "not_finite"),
        (1.0, [1.0, -INF], "not_finite"),
        (1.0, [1.0, -1e-300], "negative"),
    ]
    points_df = spark.createDataFrame(
        cases, "label double, features array<double>, reason string"
    )
    assert collect_validation_errors(
        points_df, point_error(points_df, 2, non_negative=True)
    ) == [c[2] for c in cases]


def test_validates_vectors_in_stored_format(spark):
    cases = [
        ((1, None, [9, 1], [1.0, 2.0, 3.0]), None),
        ((0, 3, [], []), None),
        (None, "no_features"),
        ((None, 3, [], []), "unknown_kind"),
        ((0, 2_000_000_000, [], []), "wrong_length"),
        ((0, 3, [0], []), "unequal_lists"),
        ((0, 3, [1, 1], [1.0, 1.0]), "bad_indices"),
        ((0, 3, [None], [1.0]), "bad_indices"),
        ((0, 3, [3], [1.0]), "bad_indices"),
        ((0, 3, [2], [None]), "not_finite"),
    ]
    vectors_df = spark.createDataFrame(
        cases, f"features {STORED_VECTOR}, reason string"
    )
    assert collect_validation_errors(
        vectors_df, vector_error(vectors_df, "features", 3)
    ) == [case[1] for case in cases]


@pytest.mark.parametrize(
    ("schema", "vectors"),
    [
        ("`a.b` array<int>", [[0, 2, 0], [0, 2, 0], None, [1]]),
        (
            ["a.b"],
            [
                Vectors.dense(0, 2, 0),
                Vectors.sparse(3, {1: 2}),
                None,
                Vectors.sparse(2**30, {}),
            ],
        ),
        (
            f"`a.b` {STORED_VECTOR}",
            [(1, 0, None, [0.0, 2.0, 0.0]), (0, 3, [0, 1], [0.0, 2.0])],
        ),
    ],
)
def test_all_vector_formats_produce_same_features(spark, schema, vectors):
    df = spark.createDataFrame([(vector,) for vector in vectors], schema)
    assert infer_num_features(df, "a.b") == 3
    dense_df = filter_valid_vectors(df, 3, features="a.b")
    assert [row.features for row in dense_df.collect()] == [[0.0, 2.0, 0.0]] * 2


def test_rejects_invalid_column_types(spark):
    df = spark.createDataFrame(
        [(1, "2", ["3"])], "number int, text string, texts array<string>"
    )
    with pytest.raises(TypeError, match="'text' is not numeric"):
        assemble_features(df, ["number", "text"])
    with pytest.raises(TypeError, match="not a vector"):
        filter_valid_vectors(df, 1, features="texts")


def test_assembly_and_indexing_report_error_reasons(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "ebb"), (None, NAN, "Ebb"), (1, INF, None)],
        "a int, b double, word string",
    )
    assert collect_validation_errors(df, assembly_error_reason(["a", "b"])) == [
        None,
        "not_finite: a",
        "not_finite: b",
    ]
    indexed_df = index_strings(
        df, spark.createDataFrame([("ebb", 4)], ["word", "word_index"])
    )
    assert collect_validation_errors(indexed_df, index_error_reason()) == [
        None,
        "unknown_word",
        "null_word",
    ]
    assert collect_validation_errors(indexed_df, "word_index") == [4.0, None, None]


@pytest.mark.parametrize(
    "prepare",
    [
        lambda df: filter_valid_points(df, 16),
        lambda df: assemble_features(df, ["vector_id", "label"]),
    ],
)
def test_batch_and_streaming_results_match(spark, awkward_tables, folder, prepare):
    vectors_df = read_table(spark, awkward_tables, "stored_vectors")
    stream = replay(vectors_df, f"{folder}/input").map(prepare)
    assert_same_rows(
        collect_stream(stream, f"{folder}/checkpoint"), prepare(vectors_df)
    )


def test_vocabulary_matches_only_whole_ascii_letter_tokens(spark):
    text = "The the_theme,THE9athe thé y y\nyy " + "x " * 50_000 + "the"
    words_df = spark.createDataFrame([(text,)], ["text"]).select(
        extract_vocabulary_words("text", ["the", "y"])
    )
    counts_df = words_df.toDF("found").select(
        word_counts("found", ["the", "y"]), size("found")
    )
    assert tuple(counts_df.first()) == ([4.0, 2.0], 6)
