"""Language identification tests using synthetic languages, each built from a few syllables."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm import language_id
from rillet.llm.language_id import fit_language_model, identify_languages
from rillet.plans.small import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose, with_conflicting_columns

# The last language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "th er an ing ed ou st wh".split()),
    ("bb", "sch ein ung keit ver ch ü er".split()),
    ("cc", "ova nje ski pri dž ić ra an".split()),
    ("cc", "ова ње ски при џ ић ра ан".split()),
]


def generate_labeled_rows(seeds):
    row_specs = ((seed, *LANGUAGE_SYLLABLES[seed % 4]) for seed in seeds)
    return [
        (seed, prose(seed, 20 + seed % 80, syllables), lang)
        for seed, lang, syllables in row_specs
    ]


def create_labeled_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    mislabeled = [
        (seed, text, "aa")
        for seed, text, _ in generate_labeled_rows(range(1001, 1081, 4))
    ]
    edge_cases = [
        (2000, None, "aa"),
        (2001, "123", "zz"),
        (2002, "unlabeled", None),
        (None, "ther", "aa"),
    ]
    rows = [
        *generate_labeled_rows(range(400)),
        *mislabeled,
        *edge_cases,
        *generate_labeled_rows([0]) * 50,
    ]
    return fit_language_model(create_labeled_df(spark, rows), max_examples=150)


def test_identifies_held_out_texts_despite_label_noise(spark, model):
    rows = generate_labeled_rows(range(5000, 5200))
    result_df = identify_languages(
        create_documents_df(spark, [row[:2] for row in rows]), model
    )
    assert_same_rows(
        result_df.select("doc_id", "language"), [(seed, lang) for seed, _, lang in rows]
    )
    assert set(model.languages) == {"aa", "bb", "cc"}
    assert model.languages.count("cc") > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark, model):
    mostly_bb_text = f"{prose(0, 2000, LANGUAGE_SYLLABLES[0][1])} {prose(1, 300_000, LANGUAGE_SYLLABLES[1][1])}"
    non_alphabetic_rows = [(1, None), (2, ""), (2, ""), (None, "12 ?! \u0301")]
    docs_df = create_documents_df(
        spark, [*non_alphabetic_rows, (4, "καλημέρα κόσμε"), (5, mostly_bb_text)]
    )
    *non_alphabetic_results, unknown_result, long_result = (
        identify_languages(docs_df, model).sort("doc_id").collect()
    )
    assert [row[1:] for row in non_alphabetic_results] == [
        ("und", 0.0, True, "und")
    ] * 4
    assert (
        unknown_result.nearest in model.languages
        and unknown_result.rejected
        and unknown_result.language == "und"
    )
    assert long_result.language == "bb" and 0 < long_result.score <= 1


def test_empty_tables(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).count() == 0
    result_df = identify_languages(
        create_documents_df(spark, [(1, "words")]),
        fit_language_model(create_labeled_df(spark, [])),
    )
    assert_same_rows(result_df, [(1, "und", 0.0, True, "und")])


@settings(deadline=None)
@given(text=st.text("aBé 1.", max_size=30))
def test_ngram_counts_do_not_depend_on_chunk_size(model, text):
    expected = model.count_grams(text)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "PIECE_CHARACTERS", 4)
        assert all(map(np.array_equal, model.count_grams(text), expected))
