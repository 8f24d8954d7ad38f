"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but a local file system would overwrite it.
_RENAME_LOCK = threading.Lock()

# An arbitrary past timestamp, aligned to a whole second.
PROBE_MTIME_MILLIS = 1_000_000_000_000


class FileStore:
    """A Hadoop file system wrapper that resolves names relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(root))
        self._system = root_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._system.makeQualified(root_path).toString()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._locate(name))

    def names(self, folder: str) -> list[str]:
        """List the sorted entries of ``folder`` visible to Spark, or ``[]`` if it is missing."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._locate(folder))
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes = b"") -> None:
        """Write a new file, raising an error if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Write a file atomically. Return False if it already exists."""
        parent_dir, _, basename = name.rpartition("/")
        staging_name = f"{parent_dir}/_{basename}.{uuid.uuid4().hex}"
        self.create(staging_name, content)
        return self.put_in_place(staging_name, name)

    def put_in_place(self, staging_name: str, name: str) -> bool:
        """Rename a staged file or directory to ``name``. Return False if the target exists."""
        with _RENAME_LOCK:
            if self.exists(name):
                return False
            return self._system.rename(self._locate(staging_name), self._locate(name))

    def make_folder(self, name: str = "") -> None:
        self._system.mkdirs(self._locate(name))

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it when the context exits."""
        name = f"scratch-{uuid.uuid4().hex}"
        self.make_folder(name)
        try:
            yield self.path(name)
        finally:
            self._system.delete(self._locate(name), True)

    @contextmanager
    def marker(self, name: str) -> Iterator[None]:
        """Create an empty marker file and delete it when the context exits."""
        self.create(name)
        try:
            yield
        finally:
            self._system.delete(self._locate(name), False)

    def keeps_given_times(self) -> bool:
        """Return whether modification times can be set. Object stores do not support this."""
        with self.marker(name := f"_probe-{uuid.uuid4().hex}"):
            self.set_modified(name, PROBE_MTIME_MILLIS)
            return self.modified(name) == PROBE_MTIME_MILLIS

    def modified(self, name: str) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._locate(name)).getModificationTime()

    def set_modified(self, name: str, mtime_millis: int) -> None:
        self._system.setTimes(self._locate(name), mtime_millis, -1)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
