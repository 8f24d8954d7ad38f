import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from rillet.llm import simhash
from rillet.llm.components import connected_components
from rillet.llm.simhash import covering_masks, find_near_duplicates
from rillet.plans.small import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose, replace_word

BASE_TEXT = prose(1, 400)
ROWS = [
    *[
        (index, replace_word(BASE_TEXT, 2 * index, f"w{index}"))
        for index in range(10, 160)
    ],
    *[(index, prose(index, 30)) for index in range(200, 260)],
    (300, None),
    (301, ""),
    (302, " \t\n\x0b\x0c\r"),
    (303, "Two  Words"),
    (304, "two\twords"),
    (305, "two\xa0words"),
    (306, "ÉCOLE a b c d"),
    (307, "école a b c d"),
    (308, "a b c d a b c d a b c d e"),
    (309, prose(2, 250_000)),
    (200, prose(200, 30)),
    (None, prose(201, 30)),
    (None, "nameless and alone"),
]


def compute_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {frozenset(members) for members in components.values()}


@pytest.fixture(scope="module")
def expected():
    fingerprints = [compute_simhash(text) for _, text in ROWS]
    pairs = combinations(range(len(ROWS)), 2)
    edges = [
        (i, j) for i, j in pairs if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    ]
    rows = []
    for members in find_connected_components(range(len(ROWS)), edges):
        canonical_index = min(
            members, key=lambda index: (ROWS[index][0] is None, ROWS[index][0])
        )
        for index in members:
            signed_fingerprint = fingerprints[index] - (fingerprints[index] >> 63 << 64)
            rows.append(
                (
                    ROWS[index][0],
                    signed_fingerprint,
                    ROWS[canonical_index][0],
                    index == canonical_index,
                )
            )
    return rows


def test_clusters_match_brute_force(spark, expected):
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, ROWS)).drop("row_key"), expected
    )


def test_tiling_and_graph_contraction_preserve_clusters(spark, expected):
    result_df = find_near_duplicates(
        create_documents_df(spark, ROWS), tile_size=3, links_per_task=20
    )
    assert_same_rows(result_df.drop("row_key"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_masks_cover_every_four_bit_difference():
    differences = (1 << np.array(list(combinations(range(64), 4)), np.uint64)).sum(
        axis=1
    )
    masks = np.array(covering_masks(4)).view(np.uint64)
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


@given(st.sets(st.integers(0, 63), max_size=8))
def test_masks_cover_other_hamming_distances(bits):
    difference = sum(1 << bit for bit in bits)
    assert any(difference & mask == 0 for mask in covering_masks(len(bits)))


@given(st.text("aB é\n", max_size=60))
def test_fingerprint_does_not_depend_on_chunk_size(text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "PIECE_BYTES", 3)
        assert simhash._fingerprint(text.encode(), 4) % 2**64 == compute_simhash(text)


def test_connected_components_contracts_long_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 400)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *[(nodes[200], node) for node in nodes[200:]],
    ]
    actual = connected_components(
        create_small_df(spark, edges, "one long, other long"), 30
    ).collect()
    assert len(actual) == len(nodes)
    assert len({component for _, component in actual}) == 2
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, edges
    )
