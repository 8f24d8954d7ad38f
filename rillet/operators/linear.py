"""Multiply vectors by a model matrix with one row per feature and one column per class.

Only non-zero matrix cells are stored, and only non-zero vector elements are processed. A matrix
within the broadcast limit is sent to the executors. A larger one stays distributed: input rows are
partitioned into *tiles* of bounded size, and each tile fetches the compressed cells for its
features once, however many of its vectors use them. Streaming input cannot be sized up front, so
it falls back to a per-vector lookup.

Every plan uses the same kernel to sum terms in ascending index order, so model size determines the
plan but the results are bitwise identical.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_first,
    col,
    collect_list,
    expr,
    floor,
    get,
    lit,
    pmod,
    posexplode_outer,
    size,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from rillet.functions import kernels, packs
from rillet.functions.vectors import typed_literal, array_indices
from rillet.plans.bounds import get_broadcast_limit
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed

# Each Python worker on an executor holds its own copy of an in-memory model.
BYTES_PER_MODEL_CELL = 64

# Models with fewer cells than this are serialized in the task closure instead of being broadcast.
CELLS_PER_CLOSURE = 1 << 14

TILE_SETTING = "spark.rillet.tileBytes"
DEFAULT_TILE_BYTES = 256 << 20

# Each tile may fetch every cell. Tiles are only split for extra parallelism while they retain this
# many bytes per cell, which keeps the fetched data proportional to the input size.
TILE_BYTES_PER_CELL = 48

# Number of hash buckets per streaming partition, used to reassemble exploded rows.
STREAM_GROUPS = 256


class ScoringSpec(NamedTuple):
    """Model scoring callbacks. Both run on executors, where this package may not be installed.

    Attributes:
        weigh: Converts matrix rows, including zeros, to feature weights.
        finish: Converts the products, one row per vector, to the fields of ``schema``.
    """

    weigh: Callable[[np.ndarray], np.ndarray]
    finish: Callable[[np.ndarray], dict[str, np.ndarray]]
    schema: str


class Cells(ABC):
    """The non-zero cells of an immutable matrix with ``n_columns`` columns."""

    n_columns: int

    @abstractmethod
    def with_result(
        self, rows: DataFrame, name: str, vectors: Column, spec: ScoringSpec
    ) -> DataFrame:
        """Add a result struct to a batch or streaming DataFrame; it is null for a null vector.

        ``vectors`` holds ``array<double>``, or structs of ascending ``indices`` and their ``vals``.
        """

    @abstractmethod
    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``feature_index, column, value`` per cell."""

    @abstractmethod
    def to_matrix(self, num_features: int) -> np.ndarray:
        """Return the full matrix as a dense array in local memory."""


class LocalCells(Cells):
    """In-memory cells that are sent to the executors once and reused."""

    def __init__(self, cells: Sequence[np.ndarray], n_columns: int) -> None:
        features, columns, values = cells
        order = np.argsort(features, kind="stable")
        self._cells = features[order].astype(np.int64), columns[order], values[order]
        self.n_columns = n_columns

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> LocalCells:
        nonzero_indices = np.nonzero(matrix)
        return cls([*nonzero_indices, matrix[nonzero_indices]], matrix.shape[1])

    def with_result(
        self, rows: DataFrame, name: str, vectors: Column, spec: ScoringSpec
    ) -> DataFrame:
        get_cells, n_columns, (weigh, finish, schema) = (
            self._fetcher,
            self.n_columns,
            spec,
        )

        def score_slice(batch: pa.Array) -> dict[str, np.ndarray]:
            return finish(kernels.batch_matmul(batch, get_cells(), n_columns, weigh))

        def score_batch(batch: pa.Array) -> pa.Array:
            return kernels.map_slices(batch, n_columns, score_slice)

        return rows.withColumn(name, arrow_udf(score_batch, schema)(vectors))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        table = pa.table(list(self._cells), ["feature_index", "column", "value"])
        return spark.createDataFrame(
            table, "feature_index int, column int, value double"
        )

    def to_matrix(self, num_features: int) -> np.ndarray:
        return kernels.gather_dense_rows(
            self._cells, np.arange(num_features), self.n_columns
        )

    @cached_property
    def _fetcher(self) -> Callable[[], tuple]:
        cells = self._cells
        if len(cells[0]) < CELLS_PER_CLOSURE:
            return lambda: cells
        broadcast = SparkSession.active().sparkContext.broadcast(cells)
        return lambda: broadcast.value


class TableCells(Cells):
    """``n_cells`` cells in a stored or checkpointed table of ``feature_index, column, value``."""

    def __init__(self, table: DataFrame, n_columns: int, n_cells: int) -> None:
        self._table = table
        self._n_cells = n_cells
        self.n_columns = n_columns

    def with_result(
        self, rows: DataFrame, name: str, vectors: Column, spec: ScoringSpec
    ) -> DataFrame:
        strategy = self._by_vector if rows.isStreaming else self._by_tile
        return strategy(rows, name, vectors, spec)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return self._table

    def to_matrix(self, num_features: int) -> np.ndarray:
        cells = [column.to_numpy() for column in self._table.toArrow().columns]
        return LocalCells(cells, self.n_columns).to_matrix(num_features)

    def _by_feature(self) -> DataFrame:
        cells = collect_list(struct("column", "value")).alias("cells")
        return self._table.groupBy("feature_index").agg(cells)

    def _by_tile(
        self, rows: DataFrame, name: str, vectors: Column, spec: ScoringSpec
    ) -> DataFrame:
        """Shuffle the rows once and score one tile per task, reading its cells in feature order."""
        n_columns, (weigh, finish, schema) = self.n_columns, spec
        positional_cols = [f"_{i}" for i in range(len(rows.columns))]
        renamed = rows.select("*", vectors).toDF(*positional_cols, "vector")
        packed = renamed.mapInArrow(
            partial(packs.pack, n_columns=n_columns), packs.SCHEMA
        )
        tiles, n_tiles = self._in_tiles(packed)

        cells = self._fetch_for_tiles(tiles.select("tile", "pack"))
        combined = tiles.select("tile", "pack").unionByName(
            cells, allowMissingColumns=True
        )
        ordered = combined.repartitionById(n_tiles, "tile").sortWithinPartitions(
            asc_nulls_first("band")
        )

        result_type = StructType.fromDDL(schema)
        null_result = lit(None).cast(result_type)
        result = pa.field("result", to_arrow_type(result_type))
        scored = ordered.mapInArrow(
            partial(
                packs.multiply,
                n_columns=n_columns,
                weigh=weigh,
                finish=finish,
                result=result,
            ),
            renamed.select(*positional_cols, null_result.alias("result")).schema,
        )
        # A union keeps the columns of its left side, so references such as ``rows.id`` stay valid.
        return rows.select("*", null_result.alias(name)).limit(0).union(scored)

    def _in_tiles(self, packed: DataFrame) -> tuple[DataFrame, int]:
        """Assign packs to similarly sized tiles. Return packs with ``tile`` and the tile count."""
        spark = packed.sparkSession
        max_tile_bytes = int(spark.conf.get(TILE_SETTING, str(DEFAULT_TILE_BYTES)))
        if max_tile_bytes < 1:
            raise ValueError(f"{TILE_SETTING} must be positive, not {max_tile_bytes}")
        # Checkpoint: a retried task could pack rows differently, separating them from their cells.
        packed = checkpointed(packed.withColumn("origin", spark_partition_id()))
        sizes = dict(packed.groupBy("origin").sum("size").collect())
        ordered_sizes = [
            sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)
        ]
        *offsets, total_bytes = np.cumsum([0, *ordered_sizes]).tolist()

        max_parallelism = total_bytes // max(1, TILE_BYTES_PER_CELL * self._n_cells)
        n_cores = spark.sparkContext.defaultParallelism
        n_tiles = max(
            1, math.ceil(total_bytes / max_tile_bytes), min(n_cores, max_parallelism)
        )
        global_offset = get(typed_literal(offsets, "array<bigint>"), "origin") + col(
            "start"
        )
        tile = floor(global_offset / (total_bytes // n_tiles + 1)).cast("int")
        return packed.withColumn("tile", tile), n_tiles

    def _fetch_for_tiles(self, tiles: DataFrame) -> DataFrame:
        """Return a ``pack`` of the cells each ``tile`` needs from each feature ``band``."""

        def pack_by_band(df: DataFrame, pack_fn: Callable) -> DataFrame:
            return df.mapInArrow(
                partial(pack_fn, n_columns=self.n_columns), packs.BAND_SCHEMA
            )

        cells = pack_by_band(
            self._table.select("feature_index", "column", "value"), packs.pack_cells
        )
        combined = cells.union(pack_by_band(tiles, packs.pack_wanted)).repartition(
            "band"
        )
        ordered = combined.sortWithinPartitions("band", asc_nulls_first("tile"))
        return ordered.mapInArrow(packs.deal, packs.BAND_SCHEMA)

    def _by_vector(
        self, rows: DataFrame, name: str, vectors: Column, spec: ScoringSpec
    ) -> DataFrame:
        n_columns, (weigh, finish, schema) = self.n_columns, spec

        def score_slice(batch: pa.Array) -> dict[str, np.ndarray]:
            return finish(
                kernels.sparse_matmul(
                    *kernels.extract_entries_and_matrix(batch), n_columns, weigh
                )
            )

        def score_batch(batch: pa.Array) -> pa.Array:
            return kernels.map_slices(batch, n_columns, score_slice)

        result = arrow_udf(score_batch, schema)("entries").alias(name)
        if isinstance(rows.select(vectors).schema[0].dataType, ArrayType):
            sparse = struct(
                array_indices(vectors).alias("indices"), vectors.alias("vals")
            )
            vectors = when(vectors.isNotNull(), sparse)
        return self._fetch_for_stream(rows, vectors).select("row.*", result)

    def _fetch(self, rows: DataFrame) -> DataFrame:
        """Join the first and each non-zero element to its feature's cells, as an ``entry``."""
        elements = posexplode_outer("vector.vals").alias("place", "value")
        entries = (
            rows.select("*", elements)
            .fillna({"place": 0, "value": 0.0})
            .where("place = 0 OR value != 0")
            .withColumn("feature_index", get("vector.indices", "place"))
            .withColumn("row", when(col("place") == 0, col("row")))
            .drop("vector")
        )
        by_feature = self._by_feature()
        joined = lookup_join(
            entries, by_feature, ["feature_index"], row_bytes=32 * size("cells")
        )
        return joined.withColumn("entry", struct("place", "value", "cells"))

    def _fetch_for_stream(self, rows: DataFrame, vectors: Column) -> DataFrame:
        """Return each ``row`` with its ``entries``, avoiding an aggregation's unbounded state."""

        def collect_entries(group: pa.Table) -> pa.Table:
            ordered = group.sort_by([("id", "ascending"), ("place", "ascending")])
            row_offsets = np.flatnonzero(ordered["place"].to_numpy() == 0)
            entries = pa.ListArray.from_arrays(
                pa.array(np.r_[row_offsets, len(ordered)], pa.int32()),
                ordered["entry"].combine_chunks(),
                mask=ordered["is_null"].take(row_offsets).combine_chunks(),
            )
            return pa.table(
                {"row": ordered["row"].take(row_offsets), "entries": entries}
            )

        keyed = rows.select(
            expr("uuid()").alias("id"),
            spark_partition_id().alias("origin"),
            struct("*").alias("row"),
            vectors.isNull().alias("is_null"),
            vectors.alias("vector"),
        )
        fetched = self._fetch(keyed).select(
            "id", "origin", "row", "is_null", "place", "entry"
        )
        entries_type = ArrayType(fetched.schema["entry"].dataType)
        schema = StructType([fetched.schema["row"]]).add("entries", entries_type)
        fetched = fetched.withColumn("group", pmod(F.hash("id"), lit(STREAM_GROUPS)))
        return fetched.groupBy("origin", "group").applyInArrow(collect_entries, schema)


def max_local_cells(spark: SparkSession) -> int:
    return get_broadcast_limit(spark) // BYTES_PER_MODEL_CELL


def load_cells(table: DataFrame, labels: Sequence) -> Cells:
    """Load a matrix with one column per label.

    ``table`` holds stored or checkpointed rows of ``label, feature_index, value``.
    """
    spark = table.sparkSession
    table = table.where("value != 0")
    if not labels:
        return LocalCells.of_matrix(np.zeros((0, 0)))
    label_indices = pa.table(
        {"label": labels, "column": np.arange(len(labels), dtype=np.int32)}
    )
    indexed = table.join(F.broadcast(spark.createDataFrame(label_indices)), "label")
    indexed = indexed.select("feature_index", "column", "value")
    if (n_cells := table.count()) > max_local_cells(spark):
        return TableCells(indexed, len(labels), n_cells)
    return LocalCells(
        [column.to_numpy() for column in indexed.toArrow().columns], len(labels)
    )
