"""Test helpers for comparing results and injecting failures into streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.classic import dataframe as classic

from rillet import Stream, run_to_end, start_sink
from rillet.functions.vectors import as_stored_vector
from rillet.plans.bounds import BROADCAST_SETTING
from rillet.plans.joins import SALT_SETTING
from rillet.storage.files import FileStore

NAN = float("nan")
INF = float("inf")

CONCURRENT_SCENARIOS = 6

# Settings that force the query plans used for large models and skewed keys.
NO_BROADCASTS = {BROADCAST_SETTING: "0", SALT_SETTING: "5"}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted with a key that tolerates floating-point error."""
    table = _to_arrow(result) if isinstance(result, DataFrame) else result
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        (
            sorted(map(tuple, rows), key=_sort_key)
            if isinstance(rows, list)
            else to_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (a, e) for a, e in zip(actual_rows, expected_rows) if not _is_close(a, e)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ: {mismatches[:3]}"


def collect_stream(stream: Stream, checkpoint: str) -> list[tuple]:
    """Run a bounded stream to completion and return its rows in batch order."""
    rows = []
    run_to_end(
        start_sink(
            stream, lambda batch: rows.extend(to_sorted_rows(batch.rows)), checkpoint
        )
    )
    return rows


def run_cases_concurrently(
    request, test_name: str, scenario: Callable
) -> dict[object, Future]:
    """Run ``scenario(case)`` concurrently for all selected cases of a parametrized test.

    Small streams spend most of their time waiting, so this is several times faster than running
    them sequentially. Each test then calls ``result()`` on the future for its own case.
    """
    items = (item for item in request.session.items if item.originalname == test_name)
    cases = [item.callspec.params["case"] for item in items]
    with ThreadPoolExecutor(CONCURRENT_SCENARIOS) as pool:
        return {case: pool.submit(scenario, case) for case in cases}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(compute: Callable[..., DataFrame], *args) -> int:
    """Return a computation's uncompressed shuffle size in bytes, including checkpointed plans."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        children = node.children()
        size = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return size + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    df_class = classic.DataFrame
    spy_options = {"autospec": True, "side_effect": df_class.checkpoint}
    with mock.patch.object(df_class, "checkpoint", **spy_options) as checkpoint_spy:
        result = compute(*args)
    result.collect()
    dfs = [result, *(call.args[0] for call in checkpoint_spy.call_args_list)]
    return sum(sum_shuffle_bytes(df._jdf.queryExecution().executedPlan()) for df in dfs)


class CommitFailureInjector:
    """Context manager that injects failures into selected commits."""

    def __init__(self) -> None:
        self._planned: dict[str, bool] = {}

    def __enter__(self) -> CommitFailureInjector:
        original_publish = FileStore.publish

        def publish_or_fail(store: FileStore, name: str, content: bytes) -> bool:
            after = self._planned.get(store.path(name))
            if after is None:
                return original_publish(store, name, content)
            if after:
                original_publish(store, name, content)
            raise OSError("simulated crash")

        self._patch = mock.patch.object(FileStore, "publish", publish_or_fail)
        self._patch.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._patch.stop()

    @contextmanager
    def at_commit(self, table_path: str, version: int, *, after: bool):
        """Fail just before or after the table commits ``version`` and assert the block raises."""
        log_entry_path = f"file:{table_path}/log/{version:010d}.json"
        self._planned[log_entry_path] = after
        with pytest.raises((StreamingQueryException, OSError), match="simulated crash"):
            yield
        del self._planned[log_entry_path]


def _to_arrow(df: DataFrame) -> pa.Table:
    """Convert to Arrow, unwrapping ML vectors first because PySpark cannot convert null ones."""
    vector_cols = [
        field.name for field in df.schema if isinstance(field.dataType, VectorUDT)
    ]
    return df.withColumns(
        {name: as_stored_vector(df, name) for name in vector_cols}
    ).toArrow()


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (tuple, list)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(one, other) -> bool:
    if isinstance(one, dict) and isinstance(other, dict):
        return _is_close(list(one.items()), list(other.items()))
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
