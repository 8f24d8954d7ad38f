"""Input tables and output locations for a single job run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillet.plans.reuse import run_concurrently
from rillet.session import (
    FINE_SPLIT_SETTINGS,
    LOCAL_CHECKPOINT_SETTINGS,
    get_shared_folder,
    unless_configured,
)
from rillet.sources.replay import replay
from rillet.sources.stream import Stream
from rillet.sources.tables import read_table
from rillet.storage.files import FileStore
from rillet.storage.versioned import VersionedTable

logger = logging.getLogger(__name__)


class Workspace:
    """Reads a job's input tables from ``data_dir`` and writes its output to ``work_dir``.

    If ``work_dir`` is not set, a new directory on shared storage is used.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._is_resumable = work_dir is not None
        self.root = work_dir or f"{get_shared_folder(spark)}/rillet/{uuid.uuid4().hex}"
        logger.info("The work folder is %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique path for output that cannot be overwritten, such as a saved model."""
        return self.path(f"{name}/{uuid.uuid4().hex}")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def publish(
        self,
        name: str,
        data: DataFrame | pa.Table,
        *,
        quarantine: DataFrame | None = None,
    ) -> DataFrame:
        """Write ``data`` as the latest version of the output table ``name``, and read it back.

        Rejected rows, if provided, are written concurrently to the ``quarantine`` table.
        """
        table = VersionedTable(self.spark, self.path(name))
        writes = [lambda: table.replace(data)]
        if quarantine is not None:
            writes.append(lambda: self.publish("quarantine", quarantine))
        run_concurrently(self.spark, *writes)
        return table.read()

    def input_folder(self, name: str) -> AbstractContextManager[str]:
        """Provide a staging directory for input files, retained only if the run is resumable."""
        if self._is_resumable:
            return nullcontext(self.path(f"inputs/{name}"))
        return FileStore(self.spark, self.root).scratch_folder()

    def replay(self, name: str, *columns: str) -> AbstractContextManager[Stream]:
        """Stream a table, or selected columns, as one batch per ``batch_id`` in ascending order."""
        df = self.table(name)
        return self.replay_rows(
            df.select("batch_id", *columns) if columns else df, name
        )

    @contextmanager
    def replay_rows(self, df: DataFrame, name: str) -> Iterator[Stream]:
        """Stream a DataFrame by ``batch_id``. The stream is readable until the context exits."""
        is_local = FileStore(self.spark, self.root).root.startswith("file:")
        settings = (
            FINE_SPLIT_SETTINGS | LOCAL_CHECKPOINT_SETTINGS
            if is_local
            else FINE_SPLIT_SETTINGS
        )
        with self.input_folder(name) as staging_dir, unless_configured(
            self.spark, settings
        ):
            yield replay(df, staging_dir, name=name)
