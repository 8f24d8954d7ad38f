"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rillet.plans.small import create_small_df

SYLLABLES = "ka lo mi nu pe ra si tu vo we ba de fi go hu zé ßa ño".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key row key bytes words start end spans score kept fingerprint toxic weight ids host"
    " item_id one_stays _salt _key a.b"
).split()


def prose(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_word(text: str, index: int, word: str = "changed") -> str:
    words = text.split(" ")
    words[index] = word
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )
