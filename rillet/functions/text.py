"""Word-level feature extraction from text columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    when,
    xxhash64,
)

from rillet.functions.vectors import quoted


def extract_vocabulary_words(text_col: str, vocabulary: Sequence[str]) -> Column:
    """Extract the a-z tokens of the lowercased text that are in ``vocabulary``, in text order."""
    if not all(re.fullmatch("[a-z]+", word) for word in vocabulary):
        raise ValueError("words must consist of the letters a to z")
    # For speed, match only at token starts and skip tokens longer than any vocabulary word.
    length_cutoff = max(map(len, vocabulary)) + 1
    pattern = f"[^a-z](?![a-z]{{{length_cutoff}}})({'|'.join(vocabulary)})(?![a-z])"
    return regexp_extract_all(
        concat(lit(" "), lower(quoted(text_col))), lit(pattern), 1
    )


def word_counts(words_col: str, vocabulary: Sequence[str]) -> Column:
    """Count each ``vocabulary`` word in the array column ``words_col``, as a feature vector."""
    column = col(quoted(words_col))
    counts = [size(column) - size(array_remove(column, word)) for word in vocabulary]
    return array(*counts).cast("array<double>")


def extract_words(text_col: str) -> Column:
    """Tokenize the lowercased text into runs of Unicode letters."""
    return regexp_extract_all(lower(quoted(text_col)), lit(r"\p{L}+"), 0)


def hash_bucket(word: Column, n_buckets: int) -> Column:
    """Map a word to a feature index using the hashing trick; null for a null word."""
    return when(word.isNotNull(), pmod(xxhash64(word), lit(n_buckets)).cast("int"))
