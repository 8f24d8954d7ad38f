"""Fixity tests using synthetic WARC archives and simulated corruption."""

import gzip
import random

import pyarrow as pa
import pytest

from rillet.llm.fixity import (
    ROOT_LEVEL,
    MerkleTrees,
    audit_replicas,
    build_trees,
    diff_replicas,
)
from rillet.llm.warc import FileSplit
from tests.helpers import assert_same_rows

HASH_TREE_OPTIONS = {"range_bytes": 64, "fanout": 4}


def build_warc_record(record_id, size):
    # Embed the magic bytes of both plain and gzipped records in the content block.
    block = b"WARC/1.1\r\n\r\n\x1f\x8b\x08" * bool(size) + random.Random(
        record_id
    ).randbytes(size)
    target = f"WARC-Target-URI: http://example.com/{record_id}\r\n" * bool(record_id)
    header = f"WARC/1.1\r\nWARC-Record-ID: <{record_id}>\r\n{target}Content-Length: {len(block)}"
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


UNCOMPRESSED_RECORDS = [
    build_warc_record(i, size) for i, size in enumerate([0, 300, 100_000, 20, 20, 900])
]
GZIPPED_RECORDS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


def get_record_offset(records, index):
    return sum(map(len, records[:index]))


def corrupt_record(records, index, offset):
    data = bytearray(b"".join(records))
    data[get_record_offset(records, index) + offset] ^= 1
    return bytes(data)


def write(output_dir, files):
    output_dir.mkdir()
    for name, data in files.items():
        (output_dir / name).write_bytes(data)
    return str(output_dir)


@pytest.mark.parametrize(
    "records", [UNCOMPRESSED_RECORDS, GZIPPED_RECORDS], ids=["plain", "gzipped"]
)
@pytest.mark.parametrize("length", [5, 333, 1 << 20])
def test_reads_each_record_once_for_any_split_size(records, length):
    data = b"".join(records)
    splits = (
        FileSplit(
            pa.BufferReader(data), start, length, gzipped=records is GZIPPED_RECORDS
        )
        for start in range(0, len(data), length)
    )
    actual = [(rec.offset, rec.length) for split in splits for rec in split.records()]
    assert actual == [
        (get_record_offset(records, i), len(rec)) for i, rec in enumerate(records)
    ]


def test_audit_locates_corrupted_records_and_byte_ranges(spark, tmp_path):
    plain = b"".join(UNCOMPRESSED_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    baseline = {
        "intact.warc.gz": gzipped,
        "flipped.warc": plain,
        "unreadable.warc.gz": gzipped,
        "cut.warc.gz": gzipped,
        "grown.warc": UNCOMPRESSED_RECORDS[1],
        "missing.warc": UNCOMPRESSED_RECORDS[0],
        "junk.warc": b"no record at all",
    }
    corrupted = {
        "intact.warc.gz": gzipped,
        "flipped.warc": corrupt_record(UNCOMPRESSED_RECORDS, 2, 70_000),
        "unreadable.warc.gz": corrupt_record(GZIPPED_RECORDS, 1, 200),
        "cut.warc.gz": gzipped[:-10],
        "grown.warc": UNCOMPRESSED_RECORDS[1] * 2,
        "missing.warc": b"",
        "junk.warc": b"no record at ALL",
    }
    replicas = {"mirror": write(tmp_path / "damaged", corrupted)}
    audit_df = audit_replicas(
        spark, write(tmp_path / "sound", baseline), replicas, **HASH_TREE_OPTIONS
    ).cache()

    assert_same_rows(
        audit_df.filter("kind = 'record'").drop("replica", "kind", "length"),
        [
            (
                "flipped.warc",
                get_record_offset(UNCOMPRESSED_RECORDS, 2),
                "<2>",
                "http://example.com/2",
                "changed",
            ),
            (
                "unreadable.warc.gz",
                get_record_offset(GZIPPED_RECORDS, 1),
                "<1>",
                "http://example.com/1",
                "lost",
            ),
            (
                "cut.warc.gz",
                get_record_offset(GZIPPED_RECORDS, 5),
                "<5>",
                "http://example.com/5",
                "lost",
            ),
            (
                "grown.warc",
                len(UNCOMPRESSED_RECORDS[1]),
                "<1>",
                "http://example.com/1",
                "added",
            ),
            ("missing.warc", 0, "<0>", None, "lost"),
        ],
    )
    expected_ranges = [
        ("mirror", name, offset)
        for name in baseline
        for offset in range(0, len(plain) + 640, 64)
        if baseline[name][offset : offset + 64] != corrupted[name][offset : offset + 64]
    ]
    ranges_df = audit_df.filter("kind = 'range'")
    assert_same_rows(ranges_df.select("replica", "file", "offset"), expected_ranges)


def test_equal_roots_skip_traversal_and_roots_depend_on_record_order(spark, tmp_path):
    def make_trees(name, records):
        archive_dir = write(tmp_path / name, {"a.warc": b"".join(records)})
        return build_trees(spark, archive_dir, str(tmp_path / f"{name}-trees"))

    baseline = make_trees("one", UNCOMPRESSED_RECORDS[3:5])
    swapped = make_trees("swapped", UNCOMPRESSED_RECORDS[4:2:-1])
    assert baseline.roots().first().root != swapped.roots().first().root

    visited_levels = set()

    class SpyMerkleTrees(MerkleTrees):
        def level(self, level):
            visited_levels.add(level)
            return super().level(level)

    assert diff_replicas(baseline, SpyMerkleTrees(spark, baseline.folder)).count() == 0
    assert not visited_levels & set(range(1, ROOT_LEVEL))


def test_empty_replicas_are_equal(spark, tmp_path):
    baseline_dir, replica_dir = (
        write(tmp_path / name, {}) for name in ("one", "other")
    )
    assert audit_replicas(spark, baseline_dir, {"mirror": replica_dir}).count() == 0
