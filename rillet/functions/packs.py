"""Compressed row batches (*packs*), buffered in a task while a large matrix is streamed in chunks.

The last column of each row holds its vector. The matrix is also sent compressed, in *bands* of
consecutive features: as Spark rows, its cells would be larger than the vectors being scored.

Like ``kernels``, this module is pickled by value. It must import nothing else from the package.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from rillet.functions import kernels

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``size`` is a pack's buffered size in bytes; ``start`` totals the earlier packs in its partition.
SCHEMA = "pack binary, start bigint, size bigint"

# Each row holds either some of a band's cells or the features that a tile requests from the band.
BAND_SCHEMA = "band bigint, tile int, pack binary"
_BAND_ARROW_SCHEMA = pa.schema(
    {"band": pa.int64(), "tile": pa.int32(), "pack": pa.binary()}
)
_CELL_DTYPE = np.dtype([("feature", "<i8"), ("column", "<i4"), ("value", "<f8")])
_FEATURE_DTYPE = np.dtype([("feature", "<i8")])

# A band has at most this many cells, unless a single feature has more.
CELLS_PER_BAND = 1 << 17

# Approximate number of cells that a task buffers before splitting them into bands.
CELLS_PER_SPLIT = 1 << 20

BYTES_PER_ENTRY = 24
BYTES_PER_SUM = 8

# Small chunks keep vectors near their source column, so the duplicated data compresses well.
ROWS_PER_CHUNK = 256

# Header of the compressed data: item size and item count.
_SHAPE_HEADER_FORMAT = "<BQ"


def pack(batches: Iterator[pa.RecordBatch], n_columns: int) -> Iterator[pa.RecordBatch]:
    """Compress a partition into a few rows of ``SCHEMA``."""
    start, step = 0, kernels.rows_per_slice(n_columns)
    for batch in batches:
        for row_offset in range(0, len(batch), step):
            rows = batch.slice(row_offset, step)
            packed = _serialize_batch(rows)
            entries = kernels.extract_entries(rows.columns[-1])
            size = len(packed) + BYTES_PER_ENTRY * len(entries.value)
            size += BYTES_PER_SUM * n_columns * entries.n_vectors
            yield pa.record_batch({"pack": [packed], "start": [start], "size": [size]})
            start += size


def pack_cells(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition of ``feature_index, column, value`` as bands with a null ``tile``."""
    cell_arrays = (
        np.rec.fromarrays([field.to_numpy() for field in batch.columns], _CELL_DTYPE)
        for batch in batches
    )
    for cells in _coalesce_arrays(cell_arrays, CELLS_PER_SPLIT):
        yield from _split_into_bands(_sort_by_feature(cells), None, n_columns)


def pack_wanted(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Convert a partition of ``tile, pack`` into feature requests per tile and band."""
    for tile, rows in groupby(_iter_rows(batches), itemgetter("tile")):
        features = [_nonzero_features(row["pack"]) for row in rows]
        yield from _split_into_bands(
            np.unique(np.concatenate(features)).astype(_FEATURE_DTYPE), tile, n_columns
        )


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distribute each band's cells to the tiles that request them.

    Rows must be grouped by band: ``pack_cells`` output first, then ``pack_wanted`` output by tile.
    """
    for band, band_rows in groupby(_iter_rows(batches), itemgetter("band")):
        cells = np.zeros(0, _CELL_DTYPE)
        for tile, rows in groupby(band_rows, itemgetter("tile")):
            dtype = _CELL_DTYPE if tile is None else _FEATURE_DTYPE
            records = np.concatenate(
                [_decode_records(row["pack"], dtype) for row in rows]
            )
            if tile is None:
                cells = _sort_by_feature(records)
            elif len(
                requested_cells := cells[np.isin(cells["feature"], records["feature"])]
            ):
                yield _encode_band(band, tile, requested_cells)


def multiply(
    batches: Iterator[pa.RecordBatch],
    n_columns: int,
    weigh: Callable[[np.ndarray], np.ndarray],
    finish: Callable[[np.ndarray], dict[str, np.ndarray]],
    result: pa.Field,
) -> Iterator[pa.RecordBatch]:
    """Multiply packed vectors by the matrix, yielding rows with ``result`` in place of the vector.

    Row packs, which have a null ``band``, must come first, followed by bands in ascending order.
    """
    pending_packs: list[_PendingPack] = []
    for is_row_pack, rows in groupby(
        _iter_rows(batches), lambda row: row["band"] is None
    ):
        if is_row_pack:
            pending_packs += [
                _PendingPack(row["pack"], n_columns, weigh) for row in rows
            ]
            continue
        for cells in _coalesce_arrays(
            (_decode_records(row["pack"], _CELL_DTYPE) for row in rows), CELLS_PER_BAND
        ):
            submatrix = tuple(
                np.ascontiguousarray(cells[name]) for name in _CELL_DTYPE.names
            )
            for pending_pack in pending_packs:
                pending_pack.add(submatrix, cells["feature"][-1])
    while pending_packs:
        rows, sums = pending_packs.pop().finished()
        result_array = kernels.to_struct_array(finish(sums), rows.columns[-1]).cast(
            result.type
        )
        yield rows.set_column(rows.num_columns - 1, result, result_array)


class _PendingPack:
    """A buffered pack with its partial sums and unprocessed vector entries, sorted by feature."""

    def __init__(
        self, packed: bytes, n_columns: int, weigh: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        n_vectors, vector_ids, feature_ids, values = kernels.extract_entries(
            _deserialize_batch(packed).columns[-1]
        )
        order = np.argsort(feature_ids, kind="stable")
        self._remaining = kernels.VectorEntries(
            n_vectors, vector_ids[order], feature_ids[order], values[order]
        )
        self._sums = np.zeros((n_vectors, n_columns))
        self._packed = packed
        self._weigh = weigh

    def add(self, submatrix: kernels.SparseMatrix, last_feature: int) -> None:
        """Add remaining terms through ``last_feature``; ``submatrix`` must hold all their cells."""
        n_vectors, *fields = self._remaining
        end = np.searchsorted(self._remaining.feature, last_feature, side="right")
        entries = kernels.VectorEntries(n_vectors, *(field[:end] for field in fields))
        kernels.accumulate_matmul(self._sums, entries, submatrix, self._weigh)
        self._remaining = kernels.VectorEntries(
            n_vectors, *(field[end:] for field in fields)
        )

    def finished(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the rows and final sums. Features past the last cell may still have a weight."""
        empty_matrix = (np.zeros(0, np.int64),) * 3
        kernels.accumulate_matmul(
            self._sums, self._remaining, empty_matrix, self._weigh
        )
        return _deserialize_batch(self._packed), self._sums


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _nonzero_features(packed: bytes) -> np.ndarray:
    entries = kernels.extract_entries(_deserialize_batch(packed).columns[-1])
    return pa.array(entries.feature[entries.value != 0]).unique().to_numpy()


def _coalesce_arrays(
    arrays: Iterable[np.ndarray], min_length: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays until they reach ``min_length``. The last may be short, but not empty."""
    buffer, buffered_length = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_length += len(array)
        if buffered_length >= min_length:
            yield np.concatenate(buffer)
            buffer, buffered_length = [], 0
    if buffered_length:
        yield np.concatenate(buffer)


def _sort_by_feature(cells: np.ndarray) -> np.ndarray:
    return cells.take(np.lexsort((cells["column"], cells["feature"])))


def _split_into_bands(
    records: np.ndarray, tile: int | None, n_columns: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``BAND_SCHEMA`` row per band. ``records`` must be sorted by feature."""
    features_per_band = max(1, CELLS_PER_BAND // n_columns)
    bands, starts = np.unique(
        records["feature"] // features_per_band, return_index=True
    )
    for band, band_records in zip(bands.tolist(), np.split(records, starts[1:])):
        yield _encode_band(band, tile, band_records)


def _encode_band(band: int, tile: int | None, records: np.ndarray) -> pa.RecordBatch:
    """Compress a band, delta-encoding its sorted feature indices to keep the values small."""
    delta_encoded = records.copy()
    delta_encoded["feature"][1:] -= records["feature"][:-1]
    return pa.record_batch(
        [[band], [tile], [_compress_array(delta_encoded)]], schema=_BAND_ARROW_SCHEMA
    )


def _decode_records(packed: bytes, dtype: np.dtype) -> np.ndarray:
    records = _decompress_array(packed).view(dtype)
    records["feature"] = np.cumsum(records["feature"])
    return records


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to Arrow IPC, compressed with whichever item size gives fewer bytes.

    Text compresses best as single bytes, and numbers as the 8-byte words that Arrow pads to.
    """
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_stream(buffer, batch.schema) as writer:
        writer.write_table(pa.Table.from_batches([batch]), ROWS_PER_CHUNK)
    stream = buffer.getvalue()
    return min(
        (
            _compress_array(np.frombuffer(stream, dtype))
            for dtype in (np.uint8, np.uint64)
        ),
        key=len,
    )


def _deserialize_batch(packed: bytes) -> pa.RecordBatch:
    return pa.concat_batches(
        list(pa.ipc.open_stream(pa.py_buffer(_decompress_array(packed))))
    )


def _compress_array(items: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Bytes at the same offset in each item are similar."""
    planes = items.view(np.uint8).reshape(-1, items.itemsize).T
    return struct.pack(_SHAPE_HEADER_FORMAT, *planes.shape) + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _decompress_array(packed: bytes) -> np.ndarray:
    """Decompress and undo the byte shuffle, returning the items as a flat byte array."""
    item_size, count = struct.unpack_from(_SHAPE_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_SHAPE_HEADER_FORMAT) :], item_size * count, "zstd"
    )
    return np.frombuffer(planes, np.uint8).reshape(item_size, count).T.flatten()
