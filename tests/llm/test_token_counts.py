"""Test token counts against the documents used to generate the token files."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import make_df, with_conflicting_columns
from tests.support import collect_sorted_rows
from weekboard.llm import token_counts
from weekboard.llm.token_counts import count_tokens, list_token_files

FILE_SCHEMA = "path STRING, byte_count LONG"

# Adjacent 16-bit filler IDs contain the separator's bytes across their boundary, so a byte search would falsely match.
SEPARATOR, FILLER = 0x0102, 0x0201


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_documents_spanning_multiple_blocks(
    spark, tmp_path, monkeypatch, id_type, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_STRETCH", 5)
    rng = random.Random(block_tokens)
    file_specs = {
        "mixed 100%.bin": (
            [0, 0, 6, 7, 900, 0, *(rng.randrange(20) for _ in range(50))],
            0,
            b"",
        ),
        "cut.bin": ([6], 150, b"\x01"),
        "no-separator.bin": ([], 3, b""),
        "only-separator.bin": ([0], 0, b""),
        "empty.bin": ([], 0, b""),
    }
    expected = []
    for name, (doc_lengths, unterminated_length, trailing_bytes) in file_specs.items():
        token_ids = []
        for ordinal, doc_length in enumerate(doc_lengths):
            expected.append((name, ordinal, len(token_ids), doc_length, True))
            token_ids += [FILLER] * doc_length + [SEPARATOR]
        if unterminated_length:
            expected.append(
                (name, len(doc_lengths), len(token_ids), unterminated_length, False)
            )
        (tmp_path / name).write_bytes(
            np.array(token_ids + [FILLER] * unterminated_length, id_type).tobytes()
            + trailing_bytes
        )
    files_df = list_token_files(spark, str(tmp_path))
    counts = collect_sorted_rows(
        count_tokens(files_df, SEPARATOR, id_type=id_type, block_tokens=block_tokens)
    )
    assert [(path.rpartition("/")[2], *rest) for path, *rest in counts] == sorted(
        expected
    )


def test_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    path = str(tmp_path / "one.bin")
    np.array([FILLER, SEPARATOR], "<u2").tofile(path)
    rows = [(path, 4), (path, 4), (None, 4), ("unsized.bin", None), ("empty.bin", 0)]
    files_df = with_conflicting_columns(
        make_df(spark, rows, FILE_SCHEMA), "block first size"
    )
    assert collect_sorted_rows(count_tokens(files_df, SEPARATOR)) == [
        (path, 0, 0, 1, True)
    ]
    assert count_tokens(make_df(spark, [], FILE_SCHEMA), SEPARATOR).count() == 0
