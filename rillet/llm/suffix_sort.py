"""Suffix sorting using a merge sort with prefix-hash comparisons.

Two suffixes are ordered by their first differing byte. Given the polynomial hashes of all their
prefixes, a binary search finds that byte in logarithmic time. A hash collision can make the search
wrong, so the final order is verified against the raw bytes and the sort is retried with another
base on failure. Every step is vectorized across suffixes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Prime modulus and bases for the polynomial hash. Sums of terms fit in int64 and are not reduced.
MODULUS = (1 << 40) - 87
BASES = (1_000_003, 87_178_291_199, 2_147_483_647, 433_494_437, 99_194_853_094)


class SuffixArray(NamedTuple):
    """The ``rank`` of each suffix and the longest common prefix (LCP) array, ``common``.

    ``common`` holds each rank's LCP length with the previous rank, or -1 at the start of a bucket.
    """

    rank: np.ndarray
    common: np.ndarray

    def classes(self, depth: int, suffixes: np.ndarray) -> np.ndarray:
        """Return equivalence class ids, grouping suffixes by bucket and first ``depth`` bytes."""
        return np.cumsum(self.common < depth)[self.rank[suffixes]]


def build_suffix_array(
    suffixes: np.ndarray, buckets: np.ndarray, bases: Sequence[int] = BASES
) -> SuffixArray:
    """Stably sort the rows of a byte matrix within each run of equal ``buckets``."""
    count, depth = suffixes.shape
    is_bucket_start = np.r_[True, buckets[1:] != buckets[:-1]]
    indices = np.arange(count)
    index_in_bucket = indices - np.maximum.accumulate(
        np.where(is_bucket_start, indices, 0)
    )
    for base in bases:
        order = _merge_sort(index_in_bucket, _PrefixHashes(suffixes, base).precedes)
        ranked = suffixes[order]
        first_mismatch = (ranked[:-1] != ranked[1:]).argmax(axis=1)
        lower = ranked[indices[:-1], first_mismatch]
        upper = ranked[indices[1:], first_mismatch]
        if np.all((lower <= upper) | is_bucket_start[1:]):
            lcp = np.r_[0, np.where(lower == upper, depth, first_mismatch)]
            rank = np.empty_like(order)
            rank[order] = indices
            return SuffixArray(rank, np.where(is_bucket_start, -1, lcp))
    raise RuntimeError("prefix hashes collided under every base")


class _PrefixHashes:
    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        self._suffixes = suffixes
        self._depth = suffixes.shape[1]
        powers = np.array(
            [pow(base, exponent, MODULUS) for exponent in range(self._depth)]
        )
        terms = suffixes * powers
        self._hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each suffix in ``left`` sorts strictly before its pair in ``right``."""
        is_smaller = np.zeros(len(left), bool)
        unequal = np.flatnonzero(~self._agree(left, right, self._depth))
        left, right = left[unequal], right[unequal]
        lcp = np.zeros(len(unequal), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            probe_length = np.minimum(lcp + (1 << bit), self._depth)
            lcp = np.where(self._agree(left, right, probe_length), probe_length, lcp)
        is_smaller[unequal] = self._suffixes[left, lcp] < self._suffixes[right, lcp]
        return is_smaller

    def _agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        last = length - 1
        return (
            self._hashes[left * self._depth + last]
            == self._hashes[right * self._depth + last]
        )


def _merge_sort(
    index_in_bucket: np.ndarray,
    precedes: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the indices that sort each bucket, using a bottom-up merge sort.

    Runs are merged by binary-searching the left run for each right-run item's insertion point.
    The last item is probed first, so equal and already sorted items need only one comparison.
    """
    order = np.arange(len(index_in_bucket))
    for level in range(int(index_in_bucket.max()).bit_length()):
        width = 1 << level
        is_right = (index_in_bucket & width) != 0
        items = order[is_right]
        index_in_run = index_in_bucket[is_right] % width
        high = np.flatnonzero(is_right) - index_in_run
        low = high - width
        active, probe = np.arange(len(items)), high - 1
        while len(active):
            is_smaller = precedes(items[active], order[probe])
            high[active[is_smaller]] = probe[is_smaller]
            low[active[~is_smaller]] = probe[~is_smaller] + 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active]) // 2
        merged = np.full_like(order, -1)
        # The running maximum keeps target indices unique even after a hash collision.
        merged[np.maximum.accumulate(low) + index_in_run] = items
        merged[merged < 0] = order[~is_right]
        order = merged
    return order
