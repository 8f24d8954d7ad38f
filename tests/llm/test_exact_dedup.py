import hashlib
from collections import defaultdict

import pytest

from rillet.llm.exact_dedup import ROW_BYTES, find_exact_duplicates
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose

LONG_TEXT = prose(0, 200_000)
ROWS = [
    *[(index, prose(index, 12)) for index in range(300)],
    *[(1000 + index, "A very common text") for index in range(150)],
    (2000, "a VERY common text"),
    (2000, "a very common text"),
    (2001, "École"),
    (2002, "école"),
    (2003, "ÉCOLE"),
    (2004, None),
    (2005, ""),
    (2006, " "),
    (2007, LONG_TEXT),
    (2008, LONG_TEXT),
    (2009, LONG_TEXT + "."),
    (7, prose(7, 12)),
    (8, "another text under a used id"),
    (None, prose(9, 12)),
    (None, "nameless"),
    (None, "nameless"),
]


def compute_expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text).hexdigest()
        expected += [
            (id_, ids[0], len(ids), rank == 0, digest) for rank, id_ in enumerate(ids)
        ]
    return expected


@pytest.mark.parametrize("settings", [{}, {"bucket_bytes": 2000, "key_bits": 3}])
def test_groups_match_brute_force_despite_hash_collisions(spark, settings):
    actual = find_exact_duplicates(create_documents_df(spark, ROWS), **settings)
    assert_same_rows(actual.drop("row_key"), compute_expected_groups(ROWS))


def test_buckets_split_and_hot_key_uses_overflow_pages(
    spark, folder, nothing_fits_a_broadcast
):
    rows = [row for row in ROWS if len(row[1] or "") < 1000]
    actual = find_exact_duplicates(
        create_documents_df(spark, rows), index_dir=folder, bucket_bytes=2000
    )
    assert_same_rows(actual.drop("row_key"), compute_expected_groups(rows))

    directory = spark.read.parquet(f"{folder}/directory").collect()
    global_depth = max(slot.local_depth for slot in directory)
    assert sorted(slot.slot for slot in directory) == list(range(2**global_depth))
    assert len({slot.local_depth for slot in directory}) > 1
    for slot in directory:
        bucket_slots = [other for other in directory if other.bucket == slot.bucket]
        assert len(bucket_slots) == 2 ** (global_depth - slot.local_depth)

    pages = (
        spark.read.parquet(f"{folder}/buckets")
        .groupBy("bucket", "page")
        .count()
        .collect()
    )
    assert max(page["count"] for page in pages) * ROW_BYTES <= 2000
    assert sum(page.page > 0 for page in pages) > 10


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0
