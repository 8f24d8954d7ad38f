"""Helpers for tasks that process Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of non-null strings' concatenated bytes, and the offsets into it."""
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def slice_by_size(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Split a column into row slices whose ``value_lengths`` sum to about ``target_size`` each."""
    slice_ids = lengths_to_offsets(value_lengths(values))[:-1] // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key_col`` to about ``batch_size`` rows, never splitting a group."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), batch_size):
            chunk = batch.slice(offset, batch_size)
            keys = chunk[key_col].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield pa.concat_batches([*buffer, chunk[:last_group_start]])
                buffer = []
            buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
