"""Intermediate tables stored in the directory shared by all executors."""

from __future__ import annotations

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from rillet.session import get_shared_folder
from rillet.storage.files import FileStore


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{get_shared_folder(spark)}/rillet/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """A new folder under ``spark.checkpoint.dir``, which is removed when the block ends."""
    return FileStore(spark, f"{get_shared_folder(spark)}/rillet").scratch_folder()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back, so it survives executor loss."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
