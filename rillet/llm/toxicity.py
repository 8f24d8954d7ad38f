"""Toxicity scoring with two Kneser-Ney language models, one per class.

A text's *margin* is its per-word log-likelihood ratio between the toxic model and the non-toxic
(``ordinary``) model. A logistic function maps the margin to a score.

Toxic texts consist mostly of neutral words, and sampling noise in their counts would outweigh the
few discriminative words. Counts for rare and neutral terms are therefore pooled in three steps:

- Each word is mapped to its longest *stem*: a prefix, or the whole word, that is far more frequent
  in one class. This pools the counts of rare inflections and spellings.
- Words without a stem share one symbol, so which of them occurs does not favor either class.
- Each class's trigrams back off to its bigrams and unigrams, and then to the combined continuation
  counts of both classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    asinh,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nullif,
    transform,
    when,
    xxhash64,
)

from rillet.errors import TooLargeError
from rillet.llm.batches import slice_by_size, value_lengths, lengths_to_offsets
from rillet.llm.documents import (
    row_key,
    sample_per_class,
    text_or_empty,
    word_shingles,
    words,
)
from rillet.llm.kneser_ney import ORDER, KneserNey, shared_backoff
from rillet.llm.shared_tables import scratch_folder, materialize
from rillet.plans.joins import lookup_join
from rillet.plans.reuse import with_pushdown_barrier, spread

WORD_END = " "
SHORTEST_STEM, LONGEST_STEM = 3, 16

# Minimum frequency ratio between the classes, and minimum G statistic, to select a stem.
MIN_RATE_RATIO = 8.0
MIN_EVIDENCE = 20.0

MAX_TRIGRAMS = 1 << 21

# Number of MinHash values per example. Examples that share any of them are near-duplicates.
DEDUP_NUM_HASHES = 4
DEDUP_NUM_SHINGLE_WORDS = 5

BYTES_PER_SLICE = 1 << 20


class TrigramEncoder:
    """Encodes texts as symbol trigrams: 0 is start padding, 1 a word with no stem, 2+ a stem."""

    def __init__(self, stems: Sequence[str]) -> None:
        self.stems = list(stems)
        self.size = len(self.stems) + 2

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each word of ``_join_tokens`` output, and its text index."""
        texts = pc.split_pattern(texts, WORD_END)
        encoded = texts.flatten().dictionary_encode()
        symbols = self._symbols_of(encoded.dictionary)[encoded.indices.to_numpy()]
        lengths = value_lengths(texts)
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        word_positions = np.arange(len(symbols)) - lengths_to_offsets(lengths)[text_idx]
        grams = symbols.copy()
        for lag in range(1, ORDER):
            grams[lag:] += (
                symbols[:-lag] * (word_positions[lag:] >= lag) * self.size**lag
            )
        return grams, text_idx

    def _symbols_of(self, vocabulary: pa.Array) -> np.ndarray:
        terminated = pc.binary_join_element_wise(
            vocabulary.cast(pa.string()), WORD_END, ""
        )
        stems = pa.array(self.stems, pa.string())
        symbols = np.ones(len(vocabulary), np.int64)
        for length in sorted(set(map(len, self.stems))):
            prefixes = pc.utf8_slice_codeunits(terminated, 0, length)
            stem_idx = pc.index_in(prefixes, stems).fill_null(-1).to_numpy()
            symbols = np.where(stem_idx >= 0, stem_idx + 2, symbols)
        return symbols


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models, with ``score = sigmoid(slope * asinh(margin / scale) + intercept)``.

    ``scale`` is the typical absolute margin of a non-toxic text. ``asinh`` compresses much larger
    margins so that outliers from a few short texts do not flatten the calibration curve.
    """

    alphabet: TrigramEncoder
    ordinary: KneserNey
    toxic: KneserNey
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the margin of each text from ``_join_tokens``, or zero if it has no words."""
        margins = np.zeros(len(texts))
        for rows in slice_by_size(texts, BYTES_PER_SLICE):
            grams, text_idx = self.alphabet.trigrams(texts[rows])
            encoded = pa.array(grams).dictionary_encode()
            unique = encoded.dictionary.to_numpy()
            log_ratios = np.log(
                self.toxic.probabilities(unique) / self.ordinary.probabilities(unique)
            )
            contributions = (
                log_ratios[encoded.indices.to_numpy()] / np.bincount(text_idx)[text_idx]
            )
            margins[rows] = np.bincount(
                text_idx, contributions, minlength=rows.stop - rows.start
            )
        return margins


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_stems: int = 20_000,
    discount: float = 0.75,
) -> ToxicityModel:
    """Fit a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 0 or 1.

    Null and other label values are ignored, and conflicting labels resolve to toxic. Exact and
    near-duplicates count as one example, since they add no evidence. If no word discriminates
    between the classes, e.g. when one has no examples, every text with words scores 0.5.

    Args:
        max_examples: The maximum number of training documents per class, sampled by hash.
        max_stems: The maximum number of stems to keep, ranked by G statistic.
        discount: The Kneser-Ney discount subtracted from each count, between 0 and 1.
    """
    if max_examples < 1 or not 0 <= max_stems <= 1 << 20 or not 0 < discount <= 1:
        raise ValueError(
            "need max_examples >= 1, 0 <= max_stems <= 2 ** 20 and 0 < discount <= 1"
        )
    with scratch_folder(docs.sparkSession) as folder:
        examples = _sample_examples(docs, labels, max_examples, f"{folder}/examples")
        stems = _select_discriminative_stems(
            examples, max_stems, f"{folder}/vocabulary"
        )
        return _fit(examples, TrigramEncoder(stems), discount)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score texts without a shuffle, returning ``doc_id``, ``margin``, ``score`` and ``row_key``.

    The score is between 0 and 1 and depends only on the text, so duplicate rows get the same score.
    Null texts and texts without words have margin 0 and score 0. Long texts are not truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = spread(docs.select("doc_id", "text"))
    texts = with_pushdown_barrier(
        texts.select("*", row_key()), "text", _join_tokens(words(text_or_empty()))
    )
    margins = texts.withColumn("margin", _compute_margin(model, col("text")))
    logit = model.slope * asinh(col("margin") / model.scale) + model.intercept
    score = when(isnotnull("text"), 1 / (1 + exp(-logit))).otherwise(0.0)
    return margins.select("doc_id", "margin", score.alias("score"), "row_key")


def _fit(
    examples: DataFrame, encoder: TrigramEncoder, discount: float
) -> ToxicityModel:
    is_toxic, grams, counts = _count_trigrams(examples, encoder)
    backoff = shared_backoff(grams, encoder.size)
    ordinary_lm, toxic_lm = (
        KneserNey(grams[rows], counts[rows], backoff, discount)
        for rows in (~is_toxic, is_toxic)
    )
    model = ToxicityModel(encoder, ordinary_lm, toxic_lm)
    if not encoder.stems:
        return model
    scored = examples.select(
        _compute_margin(model, _join_tokens("words")), "toxic", "weight"
    ).toArrow()
    margins, is_toxic, weights = (column.to_numpy() for column in scored.columns)
    abs_margins = np.abs(margins[~is_toxic & (margins != 0)])
    scale = float(np.median(abs_margins)) if len(abs_margins) else 1.0
    slope, intercept = _fit_platt_scaling(
        np.arcsinh(margins / scale), is_toxic, weights
    )
    return replace(model, scale=scale, slope=slope, intercept=intercept)


def _join_tokens(tokens: Column | str) -> Column:
    """Join tokens with spaces, or return null if empty. Uses far less memory than an array."""
    return nullif(array_join(tokens, WORD_END), lit(""))


def _compute_margin(model: ToxicityModel, joined_tokens: Column) -> Column:
    @arrow_udf("double")
    def margin(texts: pa.Array) -> pa.Array:
        return pa.array(model.margins(texts))

    return margin(joined_tokens)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, folder: str
) -> DataFrame:
    """Sample, tokenize and deduplicate examples. ``weight`` restores the class proportions."""
    doc_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").try_cast("double")
    )
    doc_labels = doc_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    doc_labels = doc_labels.agg((F.max("toxic") == 1).alias("toxic"))
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    matched = doc_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled = sample_per_class(matched, "toxic", col("doc_id"), limit).selectExpr(
        "doc_id", "toxic", f"greatest(class_size / {limit}, 1) AS weight"
    )
    labeled = lookup_join(texts, sampled, ["doc_id"], row_bytes=24, max_rows=2 * limit)
    labeled = labeled.filter("toxic IS NOT NULL").groupBy("doc_id", "toxic", "weight")
    labeled = spread(materialize(labeled.agg(F.max("text").alias("text")), folder))
    examples = with_pushdown_barrier(labeled, "words", words(col("text"))).filter(
        "size(words) > 0"
    )
    doc_labels = lookup_join(
        examples, _find_near_duplicates(examples), ["doc_id"], row_bytes=16
    )
    return doc_labels.filter("is_copy IS NULL").select(
        "doc_id", "toxic", "weight", "words"
    )


def _find_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return examples that share a MinHash value with a lower-id example of the same class."""
    shingles = word_shingles(col("words"), DEDUP_NUM_SHINGLE_WORDS)
    hashed = with_pushdown_barrier(
        examples, "hashes", transform(shingles, lambda x: xxhash64(x))
    )
    minhashes = [
        expr(f"array_min(transform(hashes, hash -> xxhash64(hash, {seed})))")
        for seed in range(DEDUP_NUM_HASHES)
    ]
    exploded = hashed.select(
        "doc_id", "toxic", explode(array(*minhashes)).alias("sketch")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "sketch"))
    marked = exploded.select("doc_id", (col("doc_id") > min_doc_id).alias("is_copy"))
    return marked.filter("is_copy").distinct()


def _select_discriminative_stems(
    examples: DataFrame, limit: int, folder: str
) -> list[str]:
    """Select word prefixes whose frequency differs significantly between classes, by G-test.

    A word counts once per document, and a stem must occur in more than one document.
    """
    doc_words = examples.select(
        "doc_id", "toxic", explode(array_distinct("words")).alias("word")
    )
    vocabulary = doc_words.groupBy(concat("word", lit(WORD_END)).alias("word")).agg(
        count_if(~col("toxic")).alias("ordinary"),
        count_if("toxic").alias("toxic"),
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
    )
    vocabulary = materialize(vocabulary, folder)
    classes = ("ordinary", "toxic")
    totals = dict(zip(classes, vocabulary.agg(*map(F.sum, classes)).first()))
    if not all(totals.values()):
        return []

    lengths = f"sequence(least({SHORTEST_STEM}, length(word)), least({LONGEST_STEM}, length(word)))"
    in_multiple_docs = (F.min("first") < F.max("last")).alias("recurs")
    stems = (
        spread(vocabulary)
        .withColumn("length", explode(expr(lengths)))
        .groupBy(expr("left(word, length)").alias("stem"))
        .agg(*[F.sum(name).alias(name) for name in classes], in_multiple_docs)
    )
    rates = {name: col(name) / totals[name] for name in classes}
    pooled_rate = (col("ordinary") + col("toxic")) / sum(totals.values())
    terms = (col(name) * log(rates[name] / pooled_rate) for name in classes)
    g_statistic = 2 * sum(coalesce(term, lit(0)) for term in terms)
    meets_rate_ratio = greatest(*rates.values()) >= MIN_RATE_RATIO * least(
        *rates.values()
    )
    selected = stems.filter(
        col("recurs") & meets_rate_ratio & (g_statistic >= MIN_EVIDENCE)
    )
    return sorted(
        row.stem for row in selected.orderBy(g_statistic.desc(), "stem").take(limit)
    )


def _count_trigrams(examples: DataFrame, encoder: TrigramEncoder) -> list[np.ndarray]:
    """Return each trigram's class, code and count. Tasks pre-aggregate before the shuffle."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["text"], BYTES_PER_SLICE):
                grams, text_idx = encoder.trigrams(batch["text"][rows])
                is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[text_idx]
                codes, counts = np.unique(2 * grams + is_toxic, return_counts=True)
                yield pa.record_batch(
                    {"toxic": codes % 2 == 1, "gram": codes // 2, "n": counts}
                )

    texts = examples.select("toxic", _join_tokens("words").alias("text"))
    partial_counts = texts.mapInArrow(count_batches, "toxic boolean, gram long, n long")
    counts = (
        partial_counts.groupBy("toxic", "gram")
        .sum("n")
        .limit(MAX_TRIGRAMS + 1)
        .toArrow()
    )
    if len(counts) > MAX_TRIGRAMS:
        raise TooLargeError(
            f"there are more than {MAX_TRIGRAMS:,} trigrams; lower max_stems"
        )
    return [column.to_numpy() for column in counts.columns]


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept with Newton's method. Soft targets keep them finite (Platt, 1999)."""
    n_toxic = weights[is_toxic].sum()
    n_ordinary = weights[~is_toxic].sum()
    prior = float(np.log((n_toxic + 1) / (n_ordinary + 1)))
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    inputs = np.stack([margins, np.ones_like(margins)], axis=1)

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    params = np.array([0.0, prior])
    for _ in range(100):
        scores = np.exp(-np.logaddexp(0, -(inputs @ params)))
        hessian = (
            inputs.T * (weights * scores * (1 - scores))
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (scores - targets)))
        next_params = min(
            (params - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(params) - loss(next_params) < 1e-10:
            break
        params = next_params
    return float(params[0]), float(params[1])
