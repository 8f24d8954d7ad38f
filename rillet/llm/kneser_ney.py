"""Interpolated Kneser-Ney trigram models over a small alphabet (Chen and Goodman, 1998).

Each n-gram is encoded as an integer with one digit per symbol, using the alphabet size as the base.
"""

from __future__ import annotations

import numpy as np

ORDER = 3


class KneserNey:
    """Trigram model for a single class. Unigrams back off to the supplied distribution."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        backoff: np.ndarray,
        discount: float,
    ) -> None:
        self._backoff = backoff
        self._discount = discount
        self._symbols = len(backoff)
        self._levels = {}
        for order in range(ORDER, 0, -1):
            contexts, context_idx = np.unique(
                ngrams // self._symbols, return_inverse=True
            )
            self._levels[order] = (
                _LookupTable(ngrams, counts),
                _LookupTable(contexts, np.bincount(context_idx, counts)),
                _LookupTable(contexts, np.bincount(context_idx)),
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(
                ngrams % self._symbols ** (order - 1), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each trigram's last symbol given its first two."""
        probs = self._backoff[ngrams % self._symbols]
        for order in range(1, ORDER + 1):
            counts, context_totals, distinct_successors = self._levels[order]
            suffixes = ngrams % self._symbols**order
            total = context_totals[suffixes // self._symbols]
            discounted = np.maximum(counts[suffixes] - self._discount, 0)
            backoff_mass = (
                self._discount * distinct_successors[suffixes // self._symbols] * probs
            )
            probs = np.where(
                total > 0, (discounted + backoff_mass) / np.maximum(total, 1), probs
            )
        return probs


def shared_backoff(ngrams: np.ndarray, n_symbols: int) -> np.ndarray:
    """Return add-one smoothed symbol continuation probabilities over all classes' trigrams."""
    counts = (
        np.bincount(np.unique(ngrams % n_symbols**2) % n_symbols, minlength=n_symbols)
        + 1
    )
    return counts / counts.sum()


class _LookupTable:
    """Vectorized map from non-negative keys to numeric values. Missing keys return zero."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.r_[-1, keys[order]]
        self._values = np.r_[0, values[order]]

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys, side="right") - 1
        return np.where(self._keys[indices] == keys, self._values[indices], 0)
