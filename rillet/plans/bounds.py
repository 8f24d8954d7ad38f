"""Size limits for data collected to the driver or broadcast to executors."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Row, SparkSession

from rillet.errors import TooLargeError

BROADCAST_SETTING = "spark.rillet.broadcastBytes"
MAX_DEFAULT_BROADCAST_BYTES = 256 << 20
HEAP_PER_BROADCAST_BYTE = 24

# Every scored row gets one score per class, so the list of classes has to fit in a row.
MAX_CLASSES = 1 << 20

# A table's batch IDs are held in driver memory.
MAX_BATCHES = 1_000_000

# Spark memory size suffixes, in ascending powers of 1024. The default unit is m.
MEMORY_UNITS = "bkmgtp"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, defaulting to a fraction of the smallest heap."""
    configured_limit = spark.conf.get(BROADCAST_SETTING, None)
    if configured_limit is not None:
        return int(configured_limit)
    has_executors = not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    memory_keys = ["spark.driver.memory", *["spark.executor.memory"] * has_executors]
    min_heap_bytes = min(
        _parse_memory_bytes(spark.conf.get(key, "1g")) for key in memory_keys
    )
    return min(MAX_DEFAULT_BROADCAST_BYTES, min_heap_bytes // HEAP_PER_BROADCAST_BYTE)


def _parse_memory_bytes(memory: str) -> int:
    amount, unit = re.match(r"\s*(\d+)([a-z]?)", memory.lower()).groups()
    return int(amount) << 10 * MEMORY_UNITS.index(unit or "m")


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows. Raise ``TooLargeError`` instead of truncating beyond ``max_rows``."""
    rows = collect_if_small(df, max_rows)
    if rows is None:
        raise TooLargeError(f"there are more than {max_rows:,} {description}")
    return rows
