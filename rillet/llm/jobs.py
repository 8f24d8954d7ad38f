"""Predefined jobs over a directory of corpus tables, each called as ``job(spark, data_dir)``.

===========  ==================================================================
documents    ``doc_id``, ``text`` and ``lang``: the corpus
labels       ``doc_id`` and ``toxic`` (0 or 1), for a subset of the documents
benchmark    ``item_id`` and ``text``: test items that must not be trained on
pages        ``page_id`` and ``url``: crawled pages
===========  ==================================================================
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from rillet.llm.bpe import Vocabulary, round_trip
from rillet.llm.decontamination import detect_contamination
from rillet.llm.exact_dedup import find_exact_duplicates
from rillet.llm.language_id import fit_language_model, identify_languages
from rillet.llm.simhash import find_near_duplicates
from rillet.llm.suffix_dedup import deduplicate_substrings
from rillet.llm.toxicity import fit_toxicity, score_toxicity
from rillet.llm.url_filter import RULE_SCHEMA, apply_url_rules
from rillet.plans.small import create_small_df
from rillet.sources.tables import read_table_all_columns

TOXICITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Crawl filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return Vocabulary.from_rank_file(os.path.join(vocab_dir, RANK_FILE))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items and report the closest match."""
    docs, items = (
        read_table_all_columns(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, items).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest crawl rule that matches its URL."""
    rules = create_small_df(spark, URL_RULES, RULE_SCHEMA)
    return apply_url_rules(read_table_all_columns(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels held out for evaluation."""
    docs, labels = (
        read_table_all_columns(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    held_out = _in_fold(1, of=3)
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded bytes."""
    docs = read_table_all_columns(spark, data_dir, "documents")
    return round_trip(
        docs, multilingual_vocabulary(tokenizer_dir), packed=True
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "n_split_tokens",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out for evaluation."""
    docs = read_table_all_columns(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    classified = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    predicted = col("nearest").alias("lang_pred")
    return classified.select(
        "doc_id", held_out.alias("held_out"), predicted, "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicates(read_table_all_columns(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the retained document."""
    return find_exact_duplicates(
        read_table_all_columns(spark, data_dir, "documents")
    ).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text and checksum the remainder."""
    return deduplicate_substrings(
        read_table_all_columns(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _in_fold(fold: int, *, of: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
