import base64
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from rillet.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    bytes_to_unicode,
    decode,
    encode,
    round_trip,
)
from rillet.llm.jobs import RANK_FILE, multilingual_vocabulary
from rillet.plans.small import create_small_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_documents_df, prose

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
TEXT_FRAGMENTS = [*WHITESPACE_CHARS, *"\x00aé1.'漢😀—я", "'s", "  ", "the"]
TEXTS = [
    None,
    "",
    " ",
    "It's <|endoftext|> here:  naïve   café\n\n\n12345 🙂🙂 \n x ",
    "a" * 5000,
    prose(0, 150_000),
    " ".join(map(chr, range(0x20, 0x3000))),
    *[
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 40))
        for seed in range(2000)
    ],
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "nameless")]


@pytest.fixture(scope="module")
def vocabulary():
    return multilingual_vocabulary()


@pytest.fixture(scope="module")
def ids_of():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoder.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, ids_of):
    actual = round_trip(create_documents_df(spark, ROWS), vocabulary, packed=True).drop(
        "n_split_tokens"
    )
    expected = [
        (doc_id, np.array(ids_of(text), "<u4").tobytes(), (text or "").encode())
        for doc_id, text in ROWS
    ]
    assert_same_rows(actual, expected)


def test_offsets_match_full_text_encoding(spark, vocabulary):
    rows = [row for row in ROWS[:300] if len(row[1] or "") < 1000]
    tokenizer = vocabulary.tokenizer()
    for row in encode(
        create_documents_df(spark, rows), vocabulary, offsets=True
    ).collect():
        expected = tokenizer.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected.ids,
            expected.offsets,
        )


@pytest.mark.parametrize("seed", range(20))
def test_one_merge_rule_per_token_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = (
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(120)
    )
    tokens = dict.fromkeys([*(bytes([byte]) for byte in range(256)), *multibyte_tokens])
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    text = "\n".join(
        "".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(500)
    )
    assert Vocabulary(ranks).tokenizer().encode(text).ids == encoder.encode_ordinary(
        text
    )


def test_handles_characters_split_across_tokens(spark, vocabulary, ids_of):
    ids = ids_of("a𓀀")
    assert len(ids) > 2
    encoded = round_trip(create_documents_df(spark, [(1, "a𓀀")]), vocabulary).first()
    assert encoded.n_split_tokens == len(ids) - 2
    id_lists = [ids, ids[:-1], [], None, [ids[0], None], [vocabulary.size], [-1]]
    tokens_df = create_small_df(
        spark, enumerate(id_lists), "doc_id long, ids array<int>"
    )
    complete, truncated, *others = (
        decode(tokens_df, vocabulary).orderBy("doc_id").collect()
    )
    assert (complete.text, truncated.text) == ("a𓀀", "a\ufffd")
    assert "a𓀀".encode().startswith(truncated.decoded)
    assert [row.text for row in others] == ["", None, None, None, None]


def test_handles_empty_input_and_all_null_text(spark, vocabulary):
    assert (
        decode(encode(create_documents_df(spark, []), vocabulary), vocabulary).count()
        == 0
    )
    assert_same_rows(
        round_trip(create_documents_df(spark, [(1, None)]), vocabulary),
        [(1, [], b"", 0)],
    )


def test_byte_mapping_is_reversible_and_vocabulary_requires_all_bytes():
    assert len(set(bytes_to_unicode().values())) == 256
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
