import re
from collections import Counter

import pytest
import xxhash

from rillet.llm.decontamination import find_benchmark_matches, detect_contamination
from rillet.plans.small import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose, replace_word

ITEM, LONG_ITEM = prose(1, 30), prose(2, 90)
REPEATED_PHRASE = "row row row your boat " * 5
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, LONG_ITEM),
    (3, ITEM.upper().replace("SS", "ß")),
    (4, "Just three words?"),
    (5, REPEATED_PHRASE),
    (6, None),
    (7, "?!"),
    (None, prose(3, 20)),
]


def surround_with_filler(text):
    return f"{prose(8, 40)} {text} {prose(9, 40)}"


ROWS = [
    (1, surround_with_filler(ITEM)),
    (1, surround_with_filler(ITEM)),
    (1, "another text under a used id"),
    (2, ITEM.replace(" ", ",\n").replace("k", "K")),
    (3, surround_with_filler(replace_word(LONG_ITEM, 45))),
    (4, surround_with_filler(replace_word(ITEM, 15))),
    (5, " ".join(LONG_ITEM.split()[:80])),
    (6, surround_with_filler(" ".join(LONG_ITEM.split()[:50]))),
    (7, f"{LONG_ITEM} and just THREE words, then {ITEM} {ITEM}"),
    (8, surround_with_filler("row row row your boat " * 2)),
    (9, surround_with_filler(REPEATED_PHRASE * 2)),
    (10, None),
    (11, ""),
    (12, prose(12, 200)),
    (None, surround_with_filler(prose(3, 20))),
    *[
        (20 + index, replace_word(LONG_ITEM, index) + " more")
        for index in range(0, 90, 9)
    ],
]


def tokenize(text):
    return re.findall(r"\w+", (text or "").lower())


def count_shingles(words):
    return Counter(" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def compute_simhash(shingles):
    hashes = [
        xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles.elements()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_matches_brute_force(rows, threshold, radius):
    matches = []
    for doc_id, text in set(rows):
        for item_id, item_text in set(BENCHMARK_ITEMS):
            words = tokenize(text)
            item_words = tokenize(item_text)
            item, candidates = count_shingles(item_words), []
            for start in range(
                max(1, len(words) - len(item_words) + 1) if item_words else 0
            ):
                window = count_shingles(words[start : start + len(item_words)])
                if (
                    similarity := (window & item).total() / (window | item).total()
                ) >= threshold:
                    distance = (
                        compute_simhash(window) ^ compute_simhash(item)
                    ).bit_count()
                    candidates += [(similarity, start, distance)] * (distance <= radius)
            if candidates:
                matches.append(
                    (doc_id, item_id, *max(candidates, key=lambda x: (x[0], -x[1])))
                )
    return matches


@pytest.fixture(scope="module")
def items(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(("threshold", "radius"), [(0.8, 17), (0.8, 5), (0.3, 64)])
def test_matches_agree_with_brute_force(spark, items, threshold, radius):
    docs = create_documents_df(spark, ROWS)
    actual = find_benchmark_matches(
        docs, items, min_similarity=threshold, max_distance=radius
    )
    assert_same_rows(
        actual.drop("row_key"), find_matches_brute_force(ROWS, threshold, radius)
    )


def test_matches_agree_with_brute_force_without_broadcast(
    spark, items, nothing_fits_a_broadcast
):
    actual = find_benchmark_matches(create_documents_df(spark, ROWS), items)
    assert_same_rows(actual.drop("row_key"), find_matches_brute_force(ROWS, 0.8, 17))


def test_checks_full_text_of_every_row_for_contamination(spark, items):
    rows = [*ROWS[:3], (2, f"{prose(4, 200_000)} {LONG_ITEM}"), (3, None), (None, "")]
    assert_same_rows(
        detect_contamination(create_documents_df(spark, rows), items).drop("row_key"),
        [
            (1, True, 2, 1, 1.0),
            (1, True, 2, 1, 1.0),
            (1, False, 0, None, 0.0),
            (2, True, 1, 2, 1.0),
            (3, False, 0, None, 0.0),
            (None, False, 0, None, 0.0),
        ],
    )


def test_empty_corpus_or_benchmark_returns_no_matches(spark, items):
    assert find_benchmark_matches(create_documents_df(spark, []), items).count() == 0
    assert (
        find_benchmark_matches(create_documents_df(spark, ROWS), items.limit(0)).count()
        == 0
    )
