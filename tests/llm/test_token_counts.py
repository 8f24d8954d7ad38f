import numpy as np
import pytest

from rillet.llm.token_counts import count_document_tokens
from tests.helpers import assert_same_rows

SEPARATOR_TOKEN_ID = 0x0102

# File name -> (lengths of terminated documents, token count after the last separator).
FILE_LAYOUTS = {
    "plain.bin": ([3, 6, 0, 0, 7, 1, 40, 6], 0),
    "a folder/odd %41 name.bin": ([0, 5], 23),
    "no separator.bin": ([], 9),
    "empty.bin": ([], 0),
}


def write_token_files(output_dir, layouts, dtype):
    expected = []
    for name, (lengths, tail_length) in layouts.items():
        # A read misaligned by one byte would decode this filler token as a separator.
        filler_id, token_ids = 0x0201, []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(token_ids), length, True))
            token_ids += [filler_id] * length + [SEPARATOR_TOKEN_ID]
        expected += [(name, len(lengths), len(token_ids), tail_length, False)] * bool(
            tail_length
        )
        path = output_dir / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            np.array(token_ids + [filler_id] * tail_length, dtype).tobytes()
            + b"\2" * bool(tail_length)
        )
    return expected


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_do_not_depend_on_block_boundaries(spark, tmp_path, dtype, block_tokens):
    expected = write_token_files(tmp_path, FILE_LAYOUTS, dtype)
    (tmp_path / "notes.txt").write_text("not tokens")
    options = {"dtype": dtype, "block_tokens": block_tokens}
    assert_same_rows(
        count_document_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID, **options),
        expected,
    )


def test_counts_document_spanning_many_blocks(
    spark, tmp_path, nothing_fits_a_broadcast
):
    expected = write_token_files(tmp_path, {"long.bin": ([2, 3_000_000, 2], 0)}, "<u2")
    result_df = count_document_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, block_tokens=50_000
    )
    assert_same_rows(result_df, expected)


def test_empty_directory_returns_no_rows(spark, folder):
    assert count_document_tokens(spark, folder, SEPARATOR_TOKEN_ID).count() == 0


def test_rejects_separator_outside_dtype_range(spark, folder):
    with pytest.raises(ValueError, match="must fit"):
        count_document_tokens(spark, folder, 70_000)
