"""Toxicity scoring tests. The "toxic" words are harmless placeholders."""

import random
from collections import Counter

import numpy as np
import pytest

from rillet.llm.kneser_ney import KneserNey, shared_backoff
from rillet.llm.toxicity import fit_toxicity, score_toxicity
from rillet.plans.small import create_small_df
from tests.llm.corpora import SYLLABLES, create_documents_df, prose, replace_word


def rude(seed, n_words):
    rng = random.Random(seed)
    text = prose(seed, n_words)
    for index in rng.sample(range(n_words), 2 + n_words // 60):
        text = replace_word(
            text, index, rng.choice(["Yuck", "grox" + rng.choice(SYLLABLES)])
        )
    return text


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


def collect_scores(spark, model, rows):
    scored_df = score_toxicity(create_documents_df(spark, rows), model)
    return [row.score for row in scored_df.sort("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, (prose if seed % 6 else rude)(seed, 40 + seed % 200))
        for seed in range(360)
    ]
    duplicated_text = rude(999, 200) + " harmless"
    rows += [
        (1000 + index, replace_word(duplicated_text, index)) for index in range(40)
    ]
    rows += [(2000, None), (2001, ""), (None, "nameless"), rows[0]]
    label_rows = [
        (doc_id, int(doc_id % 6 == 0 or doc_id >= 1000)) for doc_id, _ in rows[:-2]
    ]
    label_rows += [(0, 0), (1, None), (2, 7), (None, 1), (5000, 1)]
    return fit_toxicity(
        create_documents_df(spark, rows), labels(spark, label_rows), max_examples=200
    )


def test_classifies_held_out_texts(spark, model):
    rows = [(i, (rude if i < 50 else prose)(5000 + i, 230 + i)) for i in range(200)]
    assert [score >= 0.7 for score in collect_scores(spark, model, rows)] == [
        True
    ] * 50 + [False] * 150


def test_generalizes_to_unseen_inflections_without_overfitting_near_duplicates(
    spark, model
):
    texts = [f"{word} {prose(1, 60)} {word}" for word in ("groxissimo", "harmless")]
    inflection_score, duplicated_word_score = collect_scores(
        spark, model, enumerate(texts)
    )
    assert inflection_score > 0.7 > 0.1 > duplicated_word_score


def test_scores_edge_cases_and_long_text_with_toxic_suffix(spark, model):
    toxic_suffix = " ".join(f"yuck {prose(seed, 5)}" for seed in range(8000))
    rows = [(None, "yuck"), (1, None), (2, "?!"), (3, "ka"), (3, "ka")]
    rows.append((4, f"{prose(0, 150_000)} {toxic_suffix}"))
    null_id, null_text, no_words, original, duplicate, long_text = collect_scores(
        spark, model, rows
    )
    assert (
        null_text
        == no_words
        == 0
        <= original
        == duplicate
        < 0.7
        < min(null_id, long_text)
        <= 1
    )
    assert collect_scores(spark, model, []) == []


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, marks):
    rows = [(1, rude(1, 50)), (2, prose(2, 50))]
    untrained_model = fit_toxicity(
        create_documents_df(spark, rows), labels(spark, marks)
    )
    assert collect_scores(spark, untrained_model, rows) == [0.5, 0.5]


def test_kneser_ney_probabilities_match_recursive_definition_and_sum_to_one():
    symbols = random.Random(0).choices(range(4), [9, 4, 2, 1], k=80)
    trigrams = Counter(zip(symbols, symbols[1:], symbols[2:]))
    codes = np.array([25 * a + 5 * b + c for a, b, c in trigrams])
    backoff = shared_backoff(codes, 5)
    bigrams = Counter(ngram[1:] for ngram in trigrams)
    counts = trigrams + bigrams + Counter(ngram[1:] for ngram in bigrams)

    def compute_probability(ngram):
        lower_order_prob = (
            compute_probability(ngram[1:]) if len(ngram) > 1 else backoff[ngram[0]]
        )
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        discounted_count = max(counts[ngram] - 0.75, 0)
        return (
            (discounted_count + 0.75 * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    ngram_model = KneserNey(codes, np.array([*trigrams.values()]), backoff, 0.75)
    actual = ngram_model.probabilities(np.arange(125))
    assert actual == pytest.approx(
        [compute_probability(ngram) for ngram in np.ndindex(5, 5, 5)]
    )
    assert actual.reshape(25, 5).sum(axis=1) == pytest.approx(1)
