"""Spark session configuration and the shared checkpoint directory for job state."""

from __future__ import annotations

import tempfile
import threading
import warnings
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The minimum Parquet split size. Vectors compress so well that the default 4 MB would leave most
# cores idle on a modest input. Splits for large inputs are unaffected.
FINE_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": str(256 << 10)}

# On a local disk, the default checkpoint file manager spawns a dozen extra processes per batch.
# Use Spark's own fallback manager, which is safe because local renames are atomic.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

SESSION_DEFAULTS = {
    **FINE_SPLIT_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Let replay write tasks keep one file open per batch to avoid sorting their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites costs several JVM calls per column in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active ``unless_configured`` contexts using each temporary (session, config key) pair.
_SETTING_REF_COUNTS: Counter[tuple[int, str]] = Counter()
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. Any other session works as well."""
    builder = SparkSession.builder.appName("rillet")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply tuning settings that the user has not already configured.

    Settings are reference-counted and unset when the last context using them exits. The changes
    are visible to other threads sharing the session, so results must not depend on them.
    """
    acquired_keys = []
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            if is_missing := spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
            if is_missing or (id(spark), key) in _SETTING_REF_COUNTS:
                _SETTING_REF_COUNTS[id(spark), key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in acquired_keys:
                _SETTING_REF_COUNTS[id(spark), key] -= 1
                if not _SETTING_REF_COUNTS[id(spark), key]:
                    del _SETTING_REF_COUNTS[id(spark), key]
                    spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach: ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder when the setting is missing. On a cluster
    that would lose data together with an executor, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not is_local_mode(spark):
            warnings.warn(
                f"{checkpoint_dir} must be mounted on every executor", stacklevel=2
            )
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-"))
    return sc.getCheckpointDir()
