"""Content-defined sampling of text suffixes, to reduce the number that must be sorted.

A *window* is a fixed-length substring of a text. Its *anchor* is the start offset of its n-gram
with the smallest hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows select
the same n-gram at the same relative offset, regardless of which text contains them. Adjacent
windows usually share an anchor, and a run of windows with the same anchor is a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Number of windows processed per block, sized to keep the working set in the CPU cache.
BLOCK_WINDOWS = 1 << 15

# Odd multiplier for the polynomial hash modulo 2 ** 64.
GRAM_BASE = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Per-segment arrays of text index, n-gram hash, anchor, and first and last window offsets."""

    text: np.ndarray
    key: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def gram_bytes(window: int) -> int:
    return max(1, window // 3)


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield segments covering every window of every text exactly once.

    Positions are relative to the start of ``data``.

    Args:
        data: The concatenated bytes of all texts.
        offsets: The start offset of each text, followed by the end offset of the last.
    """
    gram_size = gram_bytes(window)
    block_bytes = BLOCK_WINDOWS + window - 1
    powers = np.cumprod(np.full(block_bytes, GRAM_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(block_bytes, pow(GRAM_BASE, -1, 1 << 64), np.uint64)
    )
    inverse_powers *= np.uint64(GRAM_BASE)
    for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        block = data[block_start : block_start + block_bytes]
        prefix_sums = np.cumulative_sum(
            block * powers[: len(block)], include_initial=True
        )
        hashes = (prefix_sums[gram_size:] - prefix_sums[:-gram_size]) * inverse_powers[
            : len(block) - gram_size + 1
        ]
        anchors = _leftmost_minima(hashes, window - gram_size + 1)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        last = np.r_[first[1:], len(anchors)] - 1
        keys, anchors = (
            hashes[anchors[first]].view(np.int64),
            anchors[first] + block_start,
        )

        # Drop windows that cross a text boundary. The rest are unaffected by adjacent texts.
        text_idx = np.searchsorted(offsets, anchors, side="right") - 1
        first = np.maximum(first + block_start, offsets[text_idx])
        last = np.minimum(last + block_start, offsets[text_idx + 1] - window)
        is_nonempty = first <= last
        yield Segments(
            *(column[is_nonempty] for column in (text_idx, keys, anchors, first, last))
        )


def rebatch_segments(blocks: Iterable[Segments], batch_size: int) -> Iterator[Segments]:
    """Combine blocks into batches of about ``batch_size`` segments, regardless of their density."""
    buffer, n_buffered = [], 0
    for block in blocks:
        buffer.append(block)
        n_buffered += len(block.key)
        if n_buffered >= batch_size:
            yield Segments(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if buffer:
        yield Segments(*map(np.concatenate, zip(*buffer)))


def _leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``span`` hashes.

    Only the upper 32 bits of each hash are compared.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        minima = np.minimum(minima[:-step], minima[step:])
        current_span += step
    return (minima & index_mask).view(np.int64)
