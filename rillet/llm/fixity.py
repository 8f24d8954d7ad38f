"""Fixity checks for web archive replicas using Merkle trees.

One tree is built per WARC file. Its leaves are the digests of the file's records and of fixed-size
byte ranges, so bytes outside any readable record are also covered. A level-1 node hashes one range
and the records that start in it, and each higher node hashes its children in offset order. Replicas
are compared top-down from the roots, descending only into nodes whose digests differ.

Trees are stored as Parquet tables. They can be built where a replica is stored and compared
elsewhere, or retained as a baseline for later checks of the same replica.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rillet.llm.file_blocks import list_file_blocks, open_file
from rillet.llm.shared_tables import new_checkpoint_path, materialize
from rillet.llm.warc import FileSplit
from rillet.plans.reuse import checkpointed, run_concurrently

ROOT_LEVEL = 4
WARC_FILES = "*.{warc,warc.gz}"

# Number of byte ranges a task reads per block.
RANGES_PER_BLOCK = 256

LEAF_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "kind": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)
DETAIL_COLUMNS = ["kind", "offset", "length", "record_id", "target_uri"]


@dataclass(frozen=True)
class MerkleTrees:
    """Persisted Merkle trees for the files of one replica."""

    spark: SparkSession
    folder: str

    def level(self, level: int) -> DataFrame:
        """Read one level's nodes, with ``file``, ``position``, ``parent`` and ``digest``."""
        return self.spark.read.parquet(f"{self.folder}/level-{level}")

    def roots(self) -> DataFrame:
        """Return each ``file`` with its hex-encoded ``root`` digest."""
        return self.level(ROOT_LEVEL).select(
            "file", lower(F.hex("digest")).alias("root")
        )


def build_trees(
    spark: SparkSession,
    replica_dir: str,
    tree_dir: str | None = None,
    *,
    range_bytes: int = 1 << 16,
    fanout: int = 64,
) -> MerkleTrees:
    """Build Merkle trees for the ``.warc`` and ``.warc.gz`` files under ``replica_dir``.

    Trees are written to the new directory ``tree_dir``, and every byte is read once. Trees are
    comparable only if built with the same ``range_bytes`` and ``fanout``. An empty file has no
    tree, so it is indistinguishable from a missing file.
    """
    if range_bytes < 1 or fanout < 2:
        raise ValueError("range_bytes must be positive, and fanout at least 2")
    tree_dir = tree_dir or new_checkpoint_path(spark, "merkle-trees")
    blocks = list_file_blocks(
        spark, replica_dir, WARC_FILES, range_bytes * RANGES_PER_BLOCK
    )
    leaves = blocks.mapInArrow(
        partial(_hash_leaves, range_bytes=range_bytes), from_arrow_schema(LEAF_SCHEMA)
    ).selectExpr(
        "*",
        "2 * offset + int(kind = 'record') AS position",
        f"offset DIV {range_bytes} AS parent",
    )
    nodes = materialize(leaves, f"{tree_dir}/level-0")
    for level in range(1, ROOT_LEVEL + 1):
        parent_expr = f"position DIV {fanout}" if level + 1 < ROOT_LEVEL else "0L"
        nodes = _hash_parent_nodes(nodes, level).withColumn("parent", expr(parent_expr))
        nodes = materialize(nodes, f"{tree_dir}/level-{level}")
    return MerkleTrees(spark, tree_dir)


def diff_replicas(trusted: MerkleTrees, audited: MerkleTrees) -> DataFrame:
    """Return one row per record or byte range that differs between two replicas.

    The columns are ``file``, ``kind`` (record or range), ``offset``, ``length``, ``record_id``,
    ``target_uri`` and ``status``: ``changed``, ``lost`` (missing or unreadable at its offset in the
    audited replica) or ``added`` (only in the audited replica). Missing header fields are null.

    Records are keyed by offset, so duplicate records count separately, and inserting or deleting
    bytes shifts all subsequent records. Identical replicas, including empty ones, produce no rows.
    """
    mismatches = _find_digest_mismatches(
        trusted.level(ROOT_LEVEL), audited.level(ROOT_LEVEL)
    )
    for level in reversed(range(ROOT_LEVEL)):
        parent_keys = checkpointed(
            mismatches.select("file", col("position").alias("parent"))
        )
        if parent_keys.isEmpty():
            mismatches = _find_digest_mismatches(
                trusted.level(0).limit(0), audited.level(0).limit(0)
            )
            break
        children = (
            trees.level(level).join(parent_keys, ["file", "parent"], "left_semi")
            for trees in (trusted, audited)
        )
        mismatches = _find_digest_mismatches(*children)
    status_expr = "if(audited IS NULL, 'lost', if(trusted IS NULL, 'added', 'changed'))"
    detail_cols = [
        coalesce("trusted", "audited")[name].alias(name) for name in DETAIL_COLUMNS
    ]
    return mismatches.select("file", *detail_cols, expr(status_expr).alias("status"))


def audit_replicas(
    spark: SparkSession,
    trusted_dir: str,
    replicas: Mapping[str, str],
    **tree_options: int,
) -> DataFrame:
    """Compare each of ``replicas``, a mapping of name to directory, against ``trusted_dir``.

    Returns a ``replica`` column followed by the columns of ``diff_replicas``. ``tree_options`` is
    passed to ``build_trees``.
    """
    if not replicas:
        raise ValueError("there is no replica to audit")
    replica_dirs = (trusted_dir, *replicas.values())
    build_jobs = [
        partial(build_trees, spark, path, **tree_options) for path in replica_dirs
    ]
    trusted, *audited = run_concurrently(spark, *build_jobs)
    diffs = (
        diff_replicas(trusted, trees).select(lit(name).alias("replica"), "*")
        for name, trees in zip(replicas, audited)
    )
    return reduce(DataFrame.union, diffs)


def _hash_leaves(
    batches: Iterable[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            name, start = block["file"], block["offset"]
            end = min(start + range_bytes * RANGES_PER_BLOCK, block["file_bytes"])
            leaves = []
            with open_file(block["uri"]) as file:
                split = FileSplit(
                    file, start, end - start, gzipped=name.endswith(".gz")
                )
                for offset in range(start, end, range_bytes):
                    extent = offset, min(range_bytes, end - offset)
                    leaves.append(
                        (name, "range", *extent, split.sha256(*extent), None, None)
                    )
                for *extent, headers in split.records():
                    identifiers = headers.get("warc-record-id"), headers.get(
                        "warc-target-uri"
                    )
                    leaves.append(
                        (name, "record", *extent, split.sha256(*extent), *identifiers)
                    )
            yield pa.record_batch(list(map(list, zip(*leaves))), schema=LEAF_SCHEMA)


def _hash_parent_nodes(nodes: DataFrame, level: int) -> DataFrame:
    children = sort_array(collect_list(struct("position", "digest")))
    serialized = transform(
        children, lambda x: concat_ws(":", x.position, F.hex(x.digest))
    )
    digest = unhex(sha2(concat_ws(",", lit(level), serialized), 256))
    return nodes.groupBy("file", col("parent").alias("position")).agg(
        digest.alias("digest")
    )


def _find_digest_mismatches(trusted: DataFrame, audited: DataFrame) -> DataFrame:
    trusted = trusted.select("file", "position", struct("*").alias("trusted"))
    audited = audited.select("file", "position", struct("*").alias("audited"))
    joined = trusted.join(audited, ["file", "position"], "full")
    return joined.where("NOT trusted.digest <=> audited.digest")
