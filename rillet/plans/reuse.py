"""Helpers for avoiding recomputation and controlling parallelism in query plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from rillet.session import get_shared_folder

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8
MIN_SCAN_SPLIT_BYTES = 4 << 20


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lineage is kept, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def with_pushdown_barrier(frame: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    Catalyst inlines a column's expression into each filter that references it. It does not push
    filters through a generator, so a one-element explode evaluates the expression once per row.
    """
    return frame.withColumn(col_name, explode(array(expr)))


def estimate_bytes_per_core(frame: DataFrame) -> float:
    """Return the optimizer's size estimate per core. Suitable for tuning, but not as a bound."""
    estimated_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) / frame.sparkSession.sparkContext.defaultParallelism
    )


def spread(frame: DataFrame, by: Sequence[str] = (), min_tasks: int = 0) -> DataFrame:
    """Repartition by the given keys for expensive work, using all cores even for small inputs.

    Use ``min_tasks`` when the work needs far more memory than the input size suggests, since Spark
    sizes tasks by input bytes alone. Without ``min_tasks`` or keys, an input whose scan is already
    split by size or by file is returned unchanged.
    """
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    if min_tasks:
        return frame.repartition(max(min_tasks, n_cores), *by)
    is_small = (
        not frame.isStreaming and estimate_bytes_per_core(frame) < MIN_SCAN_SPLIT_BYTES
    )
    if is_small and (by or len(frame.inputFiles()) < n_cores):
        return frame.repartition(n_cores, *by)
    return frame.repartition(*by) if by else frame


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so stopping a stream cancels them. The first error
    is raised after all actions have finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
