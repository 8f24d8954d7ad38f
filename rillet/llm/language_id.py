"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training
examples are clustered per language with spherical k-means, so different scripts or styles get their
own centroids. A text is assigned to the centroid with the highest cosine similarity, and rejected
if it is much farther from that centroid than the centroid's training examples are.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    explode,
    get,
    lit,
    make_valid_utf8,
    nvl,
    percentile,
    when,
    xxhash64,
)

from rillet.llm.batches import value_lengths, lengths_to_offsets
from rillet.llm.documents import row_key, sample_per_class, text_or_empty
from rillet.plans.bounds import collect_bounded
from rillet.plans.reuse import checkpointed, spread

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Together with FEATURES, this caps the model size at 256 MB.
MAX_CENTROIDS = 2048
CLUSTERING_STEPS = 10

# Minimum fraction of the examples assigned to a centroid that must match its language.
MIN_PRECISION = 0.8

# Chunk size, in characters, for counting n-grams in long texts.
PIECE_CHARACTERS = 1 << 20

SEPARATOR, MARK, LETTER = range(3)


class NgramCounter:
    """Counts character n-grams after lowercasing and collapsing non-letter runs to one space."""

    def __init__(self) -> None:
        categories = (
            unicodedata.category(chr(code)) for code in range(sys.maxunicode + 1)
        )
        kinds = {"L": LETTER, "M": MARK}
        self._kinds = np.fromiter(
            (kinds.get(name[0], SEPARATOR) for name in categories), np.uint8
        )

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted feature indices and their sublinear term frequencies.

        Both arrays are empty if the text contains no letters.
        """
        counts = 0
        has_letter = False
        overlap = np.zeros(1, np.uint32)
        text = text.lower() + " "
        for start in range(0, len(text), PIECE_CHARACTERS):
            codes = np.frombuffer(
                text[start : start + PIECE_CHARACTERS].encode("utf-32-le"), "<u4"
            )
            kinds = self._kinds.take(codes)
            has_letter |= kinds.max() == LETTER
            codes = np.concatenate([overlap, codes * (kinds != SEPARATOR)])
            keep_mask = np.ones(len(codes), bool)
            keep_mask[1:] = codes[1:] | codes[:-1]
            codes = codes[keep_mask]
            hashes = np.zeros(len(codes) + 1, np.uint32)
            ngrams = []
            for n in range(1, MAX_NGRAM_LENGTH + 1):
                hashes = (
                    hashes[:-1] + codes[n - 1 :] + np.uint32(1)
                ) * NGRAM_HASH_MULTIPLIER
                ngrams.append(hashes[max(0, len(overlap) - n + 1) :])
            counts += np.bincount(
                np.concatenate(ngrams) >> 32 - FEATURE_BITS, minlength=FEATURES
            )
            overlap = codes[1 - MAX_NGRAM_LENGTH :]
        features = np.flatnonzero((counts > 0) & has_letter)
        return features, 1 + np.log(counts[features], dtype=np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. ``centroids`` has one column per entry of ``languages`` and ``radii``."""

    count_grams: NgramCounter
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def nearest(self, text: str) -> tuple[int | None, float]:
        """Return the nearest centroid's index and cosine similarity. Ties use the lowest index."""
        features, frequencies = self.count_grams(text)
        if not len(features) or not self.languages:
            return None, 0.0
        weights = frequencies * self.idf[features]
        similarities = (
            weights @ self.centroids.take(features, axis=0) / np.sqrt(weights @ weights)
        )
        return int(similarities.argmax()), min(1.0, float(similarities.max()))


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 1000,
    centroids_per_language: int = 4,
    rejection_quantile: float = 0.99,
) -> LanguageModel:
    """Fit a model on the ``(doc_id, text, lang)`` rows with a language and at least one letter.

    Texts are deduplicated within each language. A low-precision centroid, such as one formed from
    mislabeled texts, is dropped unless it is the most precise for its language. With no training
    examples, the model has no languages.

    Args:
        max_examples: Maximum number of training documents per language, sampled by hash.
        rejection_quantile: Quantile of the distances from a centroid to its examples. A text is
            rejected if it is beyond the midpoint between that distance and 1 (orthogonality).
    """
    if (
        min(max_examples, centroids_per_language) < 1
        or not 0 <= rejection_quantile <= 1
    ):
        raise ValueError(
            "the counts must be positive, and rejection_quantile between 0 and 1"
        )
    ngram_counter = NgramCounter()
    labeled = docs.filter("lang IS NOT NULL").select(
        "doc_id", "text", col("lang").cast("string")
    )
    sample = sample_per_class(labeled, "lang", row_key(), max_examples)
    texts = sample.select(
        "lang", make_valid_utf8(text_or_empty()).alias("text")
    ).distinct()
    texts = checkpointed(
        texts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    vectors = checkpointed(_vectorize_ngrams(texts, ngram_counter))
    idf = _inverse_document_frequencies(vectors)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        centroids = _spherical_kmeans(
            examples.sort_by("text_hash"), idf, centroids_per_language
        )
        labels = [examples["lang"][0]] * len(centroids)
        return pa.table(
            {"lang": labels, "bytes": [centroid.tobytes() for centroid in centroids]}
        )

    clustered = vectors.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, bytes binary"
    )
    rows = sorted(
        collect_bounded(checkpointed(clustered), MAX_CENTROIDS, "language centroids")
    )
    centroids = np.frombuffer(b"".join(row.bytes for row in rows), np.float32).reshape(
        -1, FEATURES
    )
    languages = [row.lang for row in rows]
    model = LanguageModel(
        ngram_counter, idf, centroids.T.copy(), languages, [1.0] * len(rows)
    )
    return _prune_and_calibrate(model, texts, rejection_quantile)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    Returns ``doc_id``, ``nearest`` (the nearest centroid's language), ``score`` (cosine similarity,
    0 to 1), ``rejected`` (outside the centroid's radius) and ``language`` (``nearest``, or ``und``
    if rejected). Ties go to the language that sorts first.

    Null texts and texts with no letters are rejected with ``nearest`` set to ``und`` and score 0,
    as are all texts if the model has no languages. Each input row produces one output row,
    including duplicates. Texts are never truncated, and other columns are ignored.
    """
    texts = spread(
        docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    )
    nearest = get(lit(model.languages).cast("array<string>"), "centroid")
    radius = get(lit(model.radii).cast("array<double>"), "centroid")
    classified = _with_nearest_centroid(texts, model).select(
        "doc_id",
        coalesce(nearest, lit(UNDETERMINED)).alias("nearest"),
        "score",
        coalesce(1 - col("score") > radius, lit(True)).alias("rejected"),
    )
    language = when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    return classified.withColumn("language", language)


def _with_nearest_centroid(texts: DataFrame, model: LanguageModel) -> DataFrame:
    @arrow_udf("centroid int, score double")
    def nearest_centroid(column: pa.Array) -> pa.Array:
        result_type = pa.struct({"centroid": pa.int32(), "score": pa.float64()})
        return pa.array([model.nearest(text.as_py()) for text in column], result_type)

    return (
        texts.withColumn("found", nearest_centroid("text"))
        .select("*", "found.*")
        .drop("found")
    )


def _vectorize_ngrams(texts: DataFrame, ngram_counter: NgramCounter) -> DataFrame:
    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features, frequencies = zip(
                *(ngram_counter(text.as_py()) for text in batch["text"])
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "text_hash": batch["text_hash"],
                    "features": pa.array(features, pa.list_(pa.int64())),
                    "frequencies": pa.array(frequencies, pa.list_(pa.float32())),
                }
            )

    schema = (
        "lang string, text_hash long, features array<long>, frequencies array<float>"
    )
    hashed = texts.select("lang", xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(vectorize, schema).filter("size(features) > 0")


def _inverse_document_frequencies(vectors: DataFrame) -> np.ndarray:
    counts_df = (
        vectors.select(explode("features").alias("feature")).groupBy("feature").count()
    )
    features, counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    doc_frequencies = np.bincount(features, counts, FEATURES)
    return (1 + np.log((1 + vectors.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _spherical_kmeans(examples: pa.Table, idf: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` unit centroids for one language, seeded with its first ``k`` examples."""
    rows = examples["features"].combine_chunks()
    features = rows.flatten().to_numpy()
    lengths = value_lengths(rows)
    offsets = lengths_to_offsets(lengths)[:-1]
    row_idx = np.repeat(np.arange(len(rows)), lengths)
    weights = (
        examples["frequencies"].combine_chunks().flatten().to_numpy() * idf[features]
    )
    weights /= np.sqrt(np.add.reduceat(weights**2, offsets))[row_idx]
    assignments = np.minimum(np.arange(len(rows)), k)
    for _ in range(CLUSTERING_STEPS):
        sums = np.bincount(
            assignments[row_idx] * FEATURES + features, weights, (k + 1) * FEATURES
        )
        sums = sums.reshape(-1, FEATURES)[:k]
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        scores = [
            np.add.reduceat(centroid[features] * weights, offsets)
            for centroid in centroids
        ]
        assignments = np.argmax(scores, axis=0)
    return centroids


def _prune_and_calibrate(
    model: LanguageModel, texts: DataFrame, quantile: float
) -> LanguageModel:
    """Drop low-precision centroids and calibrate rejection radii on the training examples."""
    is_correct = get(lit(model.languages).cast("array<string>"), "centroid") == col(
        "lang"
    )
    distance = percentile(when(is_correct, 1 - col("score")), quantile)
    centroid_metrics = (
        _with_nearest_centroid(texts, model)
        .filter("centroid IS NOT NULL")
        .groupBy("centroid")
        .agg(
            avg(is_correct.cast("double")).alias("precision"),
            ((1 + nvl(distance, lit(1.0))) / 2).alias("radius"),
        )
        .collect()
    )
    radii: dict[int, float] = {}
    for row in sorted(centroid_metrics, key=lambda row: (-row.precision, row.centroid)):
        is_best = model.languages[row.centroid] not in {
            model.languages[idx] for idx in radii
        }
        if is_best or row.precision >= MIN_PRECISION:
            radii[row.centroid] = row.radius
    retained_indices = sorted(radii)
    return replace(
        model,
        centroids=np.ascontiguousarray(model.centroids[:, retained_indices]),
        languages=[model.languages[idx] for idx in retained_indices],
        radii=[radii[idx] for idx in retained_indices],
    )
