"""Byte-level BPE encoding and decoding of Arrow batches, using the ``tokenizers`` library.

The library represents tokens as strings, with one printable character per byte. Encoding applies
this byte-to-Unicode mapping and decoding inverts it. A token may contain a partial UTF-8 character,
so a document's bytes are always concatenated before being decoded as text.

Most words repeat, so texts are split into chunks at guaranteed pre-tokenization boundaries. Each
task encodes only the chunks missing from its cache and assembles each text's ids from its chunks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from math import inf
from pathlib import Path
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, make_valid_utf8, when
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from rillet.llm.batches import (
    to_binary_array,
    to_list_array,
    slice_by_size,
    to_bytes_and_offsets,
    value_lengths,
    lengths_to_offsets,
)
from rillet.llm.documents import text_or_empty
from rillet.plans.reuse import spread

# Pre-tokenization regex: matches contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Printable Latin-1 bytes, which map to themselves in the byte-to-Unicode mapping.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Possible leading bytes of a UTF-8 whitespace character.
SPACE_LEAD_BYTES = (*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3)

BYTES_PER_SLICE = 1 << 20
CHUNK_BYTES_PER_CALL = 1 << 12

# Each task caches the token ids of encoded chunks until the cache reaches this size.
MAX_CACHE_BYTES = 8 << 20


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to a character. Unprintable bytes get consecutive code points from 256."""
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    byte_to_char = {byte: chr(byte) for byte in PRINTABLE_BYTES}
    return byte_to_char | {
        byte: chr(256 + index) for index, byte in enumerate(unprintable)
    }


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps or repeats")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        byte_map = bytes_to_unicode()
        tokens = sorted(ranks, key=ranks.get)
        self.size = len(tokens)
        # One string is far smaller than a list. No byte maps to a space, so it is a safe delimiter.
        self._spelled = " ".join(
            token.decode("latin-1").translate(byte_map) for token in tokens
        )
        self._seams = np.array(
            [_find_last_merge_boundary(token, ranks) for token in tokens], np.int32
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a local file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def tokenizer(self) -> Tokenizer:
        """Build a new tokenizer directly, which uses much less memory than loading it from JSON."""
        tokens = self._spelled.split(" ")
        boundaries = zip(tokens, self._seams.tolist())
        merges = [
            (intern(token[:pos]), intern(token[pos:]))
            for token, pos in boundaries
            if pos
        ]
        token_to_id = {token: rank for rank, token in enumerate(tokens)}
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes for each token id by inverting the byte-to-Unicode mapping."""
        char_to_byte = {ord(char): byte for byte, char in bytes_to_unicode().items()}
        tokens = self._spelled.split(" ")
        return pa.array(
            [token.translate(char_to_byte).encode("latin-1") for token in tokens]
        )


def _find_last_merge_boundary(token: bytes, ranks: Mapping[bytes, int]) -> int:
    """Return the split offset of the final BPE merge that forms ``token``, or 0 if there is none.

    Surrounding bytes cannot change the merge order within a token. Of all pairs that concatenate
    to the token, only this one can produce it, so the others need no merge rule.
    """
    bounds = list(range(len(token) + 1))
    while len(bounds) > 3:
        pair_ranks = [
            ranks.get(token[start:end], inf) for start, end in zip(bounds, bounds[2:])
        ]
        if (min_rank := min(pair_ranks)) == inf:
            return 0
        del bounds[pair_ranks.index(min_rank) + 1]
    return bounds[1] if len(bounds) == 3 else 0


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, offsets: bool = False
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``ids``. No special tokens are added or recognized.

    Null or empty texts produce no ids, and long texts are never truncated. Returns one row per
    input row, even for null or duplicate ids; empty input yields no rows. Other columns are ignored.

    Args:
        offsets: Also return each token's zero-based character offsets: ``starts`` (inclusive) and
            ``ends`` (exclusive). Tokens that share a character each span the whole character.
    """
    return _tokenize(
        docs, vocabulary, ["ids", "starts", "ends"] if offsets else ["ids"]
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Tokenize documents as in ``encode`` and decode the ids in the same pass.

    Returns ``doc_id``, ``ids``, the ``decoded`` bytes, and ``n_split_tokens``: the number of tokens
    that start mid-character and whose offsets therefore overlap the previous token's.

    Args:
        packed: Return ``packed_ids`` (little-endian 32-bit integers as binary) instead of ``ids``.
    """
    ids_column = "packed_ids" if packed else "ids"
    return _tokenize(docs, vocabulary, [ids_column, "decoded", "n_split_tokens"])


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``doc_id``, the ``decoded`` bytes and their ``text``.

    If the ids start or end mid-character, the bytes are exact and the text contains U+FFFD.
    Both are null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    codec = Codec(vocabulary)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["ids"], BYTES_PER_SLICE // 4):
                ids = batch["ids"][row_slice]
                decoded = codec.decode(
                    ids.flatten().to_numpy(), lengths_to_offsets(value_lengths(ids))
                )
                decoded = pc.if_else(ids.is_valid(), decoded, None)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    all_ids_valid = forall(
        "ids", lambda token_id: token_id.between(0, vocabulary.size - 1)
    )
    valid_ids = when(all_ids_valid, F.col("ids")).alias("ids")
    validated = tokens.select(F.col("doc_id").cast("long"), valid_ids)
    decoded = validated.mapInArrow(decode_batches, "doc_id long, decoded binary")
    return decoded.withColumn("text", make_valid_utf8(F.col("decoded").cast("string")))


def _tokenize(docs: DataFrame, vocabulary: Vocabulary, columns: list[str]) -> DataFrame:
    codec = Codec(vocabulary)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], BYTES_PER_SLICE):
                encoded = _EncodedTexts(codec, batch["text"][row_slice])
                arrays = [
                    batch["doc_id"][row_slice],
                    *(getattr(encoded, col)() for col in columns),
                ]
                yield pa.record_batch(arrays, ["doc_id", *columns])
            pa.default_memory_pool().release_unused()

    texts = spread(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    fields = ["doc_id long", *(f"{col} {_EncodedTexts.TYPES[col]}" for col in columns)]
    return texts.mapInArrow(encode_batches, ", ".join(fields))


class Codec:
    """Encodes and decodes Arrow arrays within a task. The tokenizer is loaded lazily."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known_chunks = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so extra threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._vocabulary.tokenizer()

    @cached_property
    def token_bytes(self) -> pa.Array:
        return self._vocabulary.token_bytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets (see ``lengths_to_offsets``)."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        chunks = to_binary_array(data, split_points).dictionary_encode()
        ids_by_chunk = self._ids_of(chunks.dictionary).take(chunks.indices)
        first_chunk_indices = np.searchsorted(split_points, text_offsets)
        return (
            ids_by_chunk.values.to_numpy(),
            ids_by_chunk.offsets.to_numpy()[first_chunk_indices],
        )

    def decode(self, ids: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        """Decode the output of ``encode`` into the bytes of each text."""
        data, token_offsets = to_bytes_and_offsets(self.token_bytes.take(ids))
        return to_binary_array(data, token_offsets[text_offsets])

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``chunks``, encoding only cache misses."""
        indices = pc.index_in(self._known_chunks, chunks)
        cached = self._known_ids.filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(chunks)), hits)
        encoded = self._encode_chunks(chunks.take(misses).view(pa.string()))
        if self._known_chunks.nbytes + self._known_ids.nbytes < MAX_CACHE_BYTES:
            self._known_chunks = pa.concat_arrays(
                [self._known_chunks, chunks.take(misses)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, encoded])
        return pa.concat_arrays([cached, encoded]).take(np.argsort(np.r_[hits, misses]))

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for row_slice in slice_by_size(chunks, CHUNK_BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                chunks[row_slice].to_pylist(),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(np.bincount(encoding.word_ids))
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines followed by non-whitespace.

    ``SPLIT_PATTERN`` always starts a new match at these offsets, regardless of the preceding text,
    and ends the previous match just as it would at the end of the input.
    """
    is_non_whitespace = np.ones(256, bool)
    is_non_whitespace[list(SPACE_LEAD_BYTES)] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & is_non_whitespace[data[1:]]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


class _EncodedTexts:
    """A batch of tokenized texts. Each output column is computed by the method of the same name."""

    TYPES = {
        "ids": "array<int>",
        "packed_ids": "binary",
        "starts": "array<int>",
        "ends": "array<int>",
        "n_split_tokens": "long",
        "decoded": "binary",
    }

    def __init__(self, codec: Codec, texts: pa.Array) -> None:
        self._codec = codec
        self._ids, self._bounds = codec.encode(texts)
        token_bytes, token_offsets = to_bytes_and_offsets(codec.token_bytes)
        is_continuation = (token_bytes & 0xC0) == 0x80
        self._begins_inside = is_continuation[token_offsets[:-1]]
        self._characters_begun = np.add.reduceat(
            ~is_continuation, token_offsets[:-1], dtype=np.int32
        )

    def ids(self) -> pa.Array:
        return to_list_array(self._ids, self._bounds)

    def packed_ids(self) -> pa.Array:
        return to_binary_array(
            self._ids.astype("<u4"), self._bounds.astype(np.int64) * 4
        )

    def starts(self) -> pa.Array:
        span_lengths = self._characters_begun + self._begins_inside
        return to_list_array(
            self._character_ends - span_lengths[self._ids], self._bounds
        )

    def ends(self) -> pa.Array:
        return to_list_array(self._character_ends, self._bounds)

    def n_split_tokens(self) -> pa.Array:
        split_token_indices = np.flatnonzero(self._begins_inside[self._ids])
        return pa.array(np.diff(np.searchsorted(split_token_indices, self._bounds)))

    def decoded(self) -> pa.Array:
        return self._codec.decode(self._ids, self._bounds)

    @cached_property
    def _character_ends(self) -> np.ndarray:
        char_offsets = lengths_to_offsets(self._characters_begun[self._ids])
        text_starts = np.repeat(char_offsets[self._bounds[:-1]], np.diff(self._bounds))
        return (char_offsets[1:] - text_starts).astype(np.int32)
