"""Versioned Parquet tables with atomic, idempotent batch commits.

``foreachBatch`` may replay a batch or fail partway through a write. Each write therefore goes to
a new Parquet folder and becomes visible only once a numbered commit log entry references it::

    <table>/log/0000000003.json      commit metadata for version 3: its batch and data folders
    <table>/data/0000000003-<id>/    the Parquet files added by version 3

Files are never overwritten or deleted, so every version stays readable. A table supports one
writer at a time; a concurrent writer fails if its version has already been committed.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rillet.errors import ConcurrentWriteError
from rillet.plans.joins import filter_by_keys
from rillet.plans.small import create_empty_df
from rillet.storage.files import FileStore


@dataclass(frozen=True)
class BatchKey:
    """Idempotency key used to skip duplicate writes.

    ``writer`` is a streaming query id or a caller-supplied name for a static chunk. ``epoch``
    increases with each batch from that writer. ``batch_id`` is the id readers use to look it up.
    """

    writer: str
    epoch: int = 0
    batch_id: int | None = None


@dataclass(frozen=True)
class Commit:
    """A commit log entry. Its snapshot spans the folders added from ``base`` to ``version``."""

    version: int = 0
    base: int = 1
    folder: str = ""
    schema: str = ""
    batch_id: int | None = None
    epochs: dict[str, int] = field(default_factory=dict)

    def includes(self, key: BatchKey | None) -> bool:
        return key is not None and self.epochs.get(key.writer, -1) >= key.epoch

    @property
    def n_folders(self) -> int:
        return self.version - self.base + 1


class VersionedTable:
    """A table with numbered versions. Version 0 is empty and is read with ``schema``.

    Writes accept a DataFrame, or an Arrow table for small data that needs no Spark job.
    """

    _SMALL_FILE = "rows.parquet"

    # Above this threshold, uncached log entries are read in one Spark job rather than one by one.
    _MOST_SINGLE_FETCHES = 64

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ) -> None:
        self.spark = spark
        self._files = FileStore(spark, path)
        self.path = self._files.root
        self._schema = schema
        self._commits = {0: Commit()}
        self._newest_seen = 0

    def append(self, rows: DataFrame | pa.Table, key: BatchKey | None = None) -> None:
        """Append rows as a new version, unless ``key`` is already committed."""
        self._write(rows, key, self.commit(), replaces=False)

    def replace(
        self,
        rows: DataFrame | pa.Table,
        key: BatchKey | None = None,
        *,
        parent: int | None = None,
    ) -> None:
        """Replace the table's contents in a new version, unless ``key`` is already committed.

        If the rows were derived from an earlier version, pass it as ``parent``. The write then
        fails instead of overwriting an intervening commit.
        """
        if not self.has(key):
            self._write(rows, key, self.commit(parent), replaces=True)

    def has(self, key: BatchKey | None) -> bool:
        return self.commit().includes(key)

    @property
    def version(self) -> int:
        """The latest committed version, including commits from other processes."""
        # Versions are contiguous, so exponential search finds the end of the log in a few probes.
        latest, stride = self._newest_seen, 1
        while stride:
            if self._files.exists(_log_entry_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        self._newest_seen = latest
        return latest

    def commit(self, version: int | None = None) -> Commit:
        """Return the log entry for a version (the latest by default)."""
        version = self.version if version is None else version
        if version not in self._commits:
            if not self._files.exists(_log_entry_path(version)):
                raise LookupError(f"{self.path} has no version {version}")
            self._commits[version] = Commit(
                **json.loads(self._files.read(_log_entry_path(version)))
            )
        return self._commits[version]

    def version_before(self, key: BatchKey) -> int:
        """Return a batch's parent version, whether or not the batch has been committed."""
        versions = range(self.version + 1)
        if not self.commit(versions[-1]).includes(key):
            return versions[-1]
        return (
            bisect_left(versions, True, key=lambda v: self.commit(v).includes(key)) - 1
        )

    def version_of(self, batch_id: int) -> int:
        """Return the version written by a batch, or the latest if several streams used its id."""
        for commit in reversed(self._history()):
            if commit.batch_id == batch_id:
                return commit.version
        raise LookupError(f"{self.path} has no version for batch {batch_id}")

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version (the latest by default), unaffected by later commits."""
        commit = self.commit(version)
        return self._scan(self._entries(commit.base, commit.version))

    def read_added(self, version: int) -> DataFrame:
        """Read only the rows written by the given version."""
        return self._scan([self.commit(version)] if version else [])

    def read_small(self, version: int | None = None) -> list[dict]:
        """Read the rows a version wrote from an Arrow table, without running a Spark job."""
        commit = self.commit(version)
        if not commit.version:
            return []
        content = self._files.read(f"data/{commit.folder}/{self._SMALL_FILE}")
        return (
            pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False).to_pylist()
        )

    def read_by_batch(self) -> DataFrame:
        """Read every micro-batch's rows in one scan, adding a ``batch_id`` column."""
        commits = [commit for commit in self._history() if commit.batch_id is not None]
        return self._scan(commits, batch_id=r"-batch(-?\d+)/[^/]*$")

    def read_by_version(self) -> DataFrame:
        """Read every commit's rows in one scan, adding a ``version`` column."""
        return self._scan(self._history(), version=r"/(\d+)-[^/]*/[^/]*$")

    def _history(self) -> list[Commit]:
        return self._entries(1, self.version)

    def _entries(self, first: int, last: int) -> list[Commit]:
        versions = range(first, last + 1)
        uncached_paths = [
            self._files.path(_log_entry_path(v))
            for v in versions
            if v not in self._commits
        ]
        if len(uncached_paths) > self._MOST_SINGLE_FETCHES:
            for (line,) in self.spark.read.text(uncached_paths).collect():
                commit = Commit(**json.loads(line))
                self._commits[commit.version] = commit
        return [self.commit(version) for version in versions]

    def _scan(self, commits: list[Commit], **path_patterns: str) -> DataFrame:
        """Read the commits' folders, adding numeric columns extracted from file paths by regex.

        If the schema changed between commits, missing columns are filled with nulls.
        """
        paths_by_schema: dict[str, list[str]] = {}
        for commit in commits:
            paths_by_schema.setdefault(commit.schema, []).append(
                self._files.path(f"data/{commit.folder}")
            )
        path_cols = {
            name: regexp_extract("_metadata.file_path", pattern, 1).cast("long")
            for name, pattern in path_patterns.items()
        }
        scans = [
            self.spark.read.schema(StructType.fromJson(json.loads(schema)))
            .parquet(*paths)
            .withColumns(path_cols)
            for schema, paths in paths_by_schema.items()
        ]
        if scans:
            return reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), scans
            )
        if self._schema is None:
            raise LookupError(f"nothing has been written to {self.path}")
        null_cols = dict.fromkeys(path_patterns, lit(None).cast("long"))
        return create_empty_df(self.spark, self._schema).withColumns(null_cols)

    def _write(
        self,
        rows: DataFrame | pa.Table,
        key: BatchKey | None,
        parent: Commit,
        *,
        replaces: bool,
    ) -> None:
        if parent.includes(key):
            return
        version = parent.version + 1
        batch_id = key.batch_id if key else None
        suffix = "" if batch_id is None else f"-batch{batch_id}"
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}{suffix}"
        commit = Commit(
            version=version,
            base=version if replaces else parent.base,
            folder=folder,
            schema=self._write_folder(rows, f"data/{folder}").json(),
            batch_id=batch_id,
            epochs={**parent.epochs, key.writer: key.epoch} if key else parent.epochs,
        )
        if not self._files.publish(
            _log_entry_path(version), json.dumps(asdict(commit)).encode()
        ):
            raise ConcurrentWriteError(
                f"another writer made version {version} of {self.path}"
            )
        self._commits[version] = commit

    def _write_folder(self, rows: DataFrame | pa.Table, folder: str) -> StructType:
        if isinstance(rows, DataFrame):
            rows.write.parquet(self._files.path(folder))
            return rows.schema
        buffer = pa.BufferOutputStream()
        pq.write_table(rows, buffer)
        self._files.create(
            f"{folder}/{self._SMALL_FILE}", buffer.getvalue().to_pybytes()
        )
        return from_arrow_schema(rows.schema, prefer_timestamp_ntz=True)


class RunningTotals(VersionedTable):
    """Per-key totals that are updated incrementally, without rewriting the table for each batch.

    ``merge`` sums rows by key. Each batch writes only its own totals, which are merged on read.
    Once there are ``max_folders`` folders, the next batch compacts them into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None,
        merge: Callable[[DataFrame], DataFrame],
        max_folders: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge
        self._max_folders = max_folders

    def add(self, increments_df: DataFrame, key: BatchKey | None = None) -> None:
        """Add rows, which may have duplicate keys, to the totals unless ``key`` is committed."""
        parent = self.commit()
        should_compact = parent.n_folders >= self._max_folders
        if should_compact:
            increments_df = increments_df.unionByName(super().read(parent.version))
        self._write(self._merge(increments_df), key, parent, replaces=should_compact)

    def add_merged(self, totals_df: DataFrame, key: BatchKey | None = None) -> None:
        """Like ``add``, for rows with unique keys. Only compaction merges them again on write."""
        write = (
            self.add if self.commit().n_folders >= self._max_folders else self.append
        )
        write(totals_df, key)

    def read(self, version: int | None = None) -> DataFrame:
        commit = self.commit(version)
        stored_df = super().read(commit.version)
        return self._merge(stored_df) if commit.n_folders > 1 else stored_df

    def read_parts(self, version: int | None = None) -> DataFrame:
        """Read the partial totals, so that they can be filtered before merging."""
        return super().read(version)

    def read_keys(
        self, keys_df: DataFrame, max_keys: int, version: int | None = None
    ) -> DataFrame:
        """Read and merge only the totals for ``keys_df`` (at most ``max_keys`` distinct keys)."""
        return self._merge(filter_by_keys(self.read_parts(version), keys_df, max_keys))


def _log_entry_path(version: int) -> str:
    return f"log/{version:010d}.json"
