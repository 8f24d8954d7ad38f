import os
import random
import re
from unittest import mock

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm.anchors import find_segments, rebatch_segments
from rillet.llm.batches import lengths_to_offsets
from rillet.llm.suffix_dedup import deduplicate_substrings
from rillet.llm.suffix_sort import BASES, build_suffix_array
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose, replace_word

SHARED_PASSAGE = prose(1, 60)
SHARED_LINE = "a line of some sixty bytes that very many documents do share"
ROWS = [
    *[
        (index, f"{prose(index, 30)} {SHARED_PASSAGE} {prose(-index - 99, 25)}")
        for index in range(10, 40)
    ],
    *[
        (index, f"{prose(index, 25)} {SHARED_LINE} {prose(index + 999, 25)}")
        for index in range(40, 80)
    ],
    (100, "x" * 100),
    (101, "y" * 101),
    (102, "ab" * 300),
    (103, "1" + "0123456789" * 9 + "abcdefghi" + "2"),
    (104, "3" + "0123456789" * 9 + "abcdefghi" + "4"),
    (105, "é" + prose(3, 20) + "é"),
    (106, "ũ" + prose(3, 20) + "è"),
    (107, prose(4, 20_000)),
    (108, replace_word(prose(4, 20_000), 9000)),
    (109, None),
    (110, ""),
    (111, prose(5, 40)),
    (111, prose(5, 40)),
    (112, prose(6, 40) + " one"),
    (112, prose(6, 40) + " other"),
    (None, prose(7, 40)),
    (-5, prose(7, 40)),
]


def remove_duplicate_substrings(rows, window):
    def sort_key(row):
        text_hash = xxhash.xxh64((row[1] or "").encode(), seed=42).intdigest()
        return row[0] is None, row[0], text_hash ^ 1 << 63

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduplicated)
    return [results[row] for row in rows]


def assert_matches_reference(spark, rows, window, **options):
    actual = deduplicate_substrings(
        create_documents_df(spark, rows), min_bytes=window, **options
    ).collect()
    assert_same_rows(actual, remove_duplicate_substrings(rows, window))


def test_deduplication_matches_brute_force(spark):
    assert_matches_reference(spark, ROWS, 100)


def test_splitting_oversized_buckets_preserves_results(spark):
    assert_matches_reference(spark, ROWS, 100, bucket_rows=8)


def test_two_letter_alphabet_without_broadcast_joins(spark, nothing_fits_a_broadcast):
    rng = random.Random(0)
    rows = [
        (index, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for index in range(60)
    ]
    assert_matches_reference(spark, rows, 14, bucket_rows=30)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 100)


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("abc", min_size=6, max_size=6)), min_size=1
    )
)
def test_sorts_suffixes_despite_hash_collision_on_first_base(rows):
    rows.sort(key=lambda row: row[0])
    matrix = np.array([list(text.encode()) for _, text in rows], np.uint8)
    # Base 1 forces collisions: all permutations of a prefix have the same hash.
    suffix_array = build_suffix_array(
        matrix, np.array([bucket for bucket, _ in rows]), bases=(1, *BASES)
    )
    expected_order = sorted(range(len(rows)), key=rows.__getitem__)
    assert np.argsort(suffix_array.rank).tolist() == expected_order
    sorted_rows = sorted(rows)
    assert suffix_array.common[1:].tolist() == [
        len(os.path.commonprefix([prev[1], curr[1]])) if prev[0] == curr[0] else -1
        for prev, curr in zip(sorted_rows, sorted_rows[1:])
    ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(RuntimeError, match="collided"):
        build_suffix_array(
            np.array([[2, 1], [1, 2]], np.uint8), np.zeros(2), bases=(1,)
        )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=40), min_size=1), st.integers(2, 12))
def test_identical_windows_have_identical_anchors(texts, window):
    corpus = "".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    anchors, covered_starts = {}, []
    with mock.patch("rillet.llm.anchors.BLOCK_WINDOWS", 7):
        blocks = list(
            find_segments(np.frombuffer(corpus.encode(), np.uint8), offsets, window)
        )
    for batch in rebatch_segments(blocks, 9):
        for _, key, anchor, first, last in zip(*batch):
            for start in range(first, last + 1):
                covered_starts.append(start)
                relative_anchor = key, anchor - start
                assert (
                    anchors.setdefault(corpus[start : start + window], relative_anchor)
                    == relative_anchor
                )
    bounds = zip(offsets, offsets[1:])
    assert covered_starts == [
        pos for low, high in bounds for pos in range(low, high - window + 1)
    ]
