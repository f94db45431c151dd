"""Test sequence packing against direct tokenizer output and a brute-force search for the lowest-cost sequence."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.support import (
    write_corpus,
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weekboard.llm import packing, tokenizing
from weekboard.llm.packing import (
    SequenceCost,
    assign_pieces,
    assemble_sequences,
    pack_documents,
)
from weekboard.llm.queries import cost_balanced_packing
from weekboard.llm.tokenizing import TextEncoder


def load(name: str = "word_bpe_49k") -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    )


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 5_000)
    tokenizer, rng = load(name), random.Random(1)
    encoder = TextEncoder(tokenizer.to_str(), plain_specials=False)
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0\u2000\u0301\u0338'sStΣİ1.<😀\u1100\u1161",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts), 1)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(sizes):
    cost = SequenceCost(32, 1, 1 / 8)
    num_sequences = -(-sum(sizes) // 32)
    used_tokens = [0] * num_sequences
    sequence_costs = [0.0] * num_sequences
    remaining = list(sizes)
    for doc_idx, start, length, sequence_id, offset in assign_pieces(sizes, cost):
        assert (
            remaining[doc_idx] == max(remaining) == sizes[doc_idx] - start
            and offset == used_tokens[sequence_id]
        )
        if candidates := [
            i for i in range(num_sequences) if used_tokens[i] + remaining[doc_idx] <= 32
        ]:
            assert (sequence_id, length) == (
                min(candidates, key=sequence_costs.__getitem__),
                remaining[doc_idx],
            )
        else:
            assert length == 32 - min(used_tokens) == 32 - offset
        remaining[doc_idx] -= length
        used_tokens[sequence_id] += length
        sequence_costs[sequence_id] += cost.of(length)
    assert not any(remaining)


def test_every_token_is_in_exactly_one_piece(spark, tmp_path):
    texts = dict([*load_shared_texts(), *make_edge_case_texts()])
    pieces = cost_balanced_packing(
        spark, write_corpus(tmp_path, documents=list(texts.items()))
    ).collect()
    encode = load().encode
    token_ids = {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_tokens.tobytes())
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) == 2048 and len(sequence_lengths) == -(
        -doc_lengths.total() // 2048
    )


def test_packing_is_independent_of_partitioning_and_keeps_duplicate_rows(spark):
    rows = (
        [(n, generate_text(n % 40, n)) for n in range(150)]
        + [(7, "the same hot row")] * 300
        + [(None, None)] * 2
    )
    df = with_conflicting_columns(
        make_df(spark, rows), "start length offset sequence_id"
    )
    options = {"cost": SequenceCost(64), "pool_bytes": 4_000}
    pieces_df = pack_documents(df, 1, **options)
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        pack_documents(df.repartition(7), 1, **options)
    )
    assert Counter(
        collect_sorted_rows(pieces_df.filter("start = 0"), "doc_id")
    ) == Counter(row[:1] for row in rows)
    expected = defaultdict(bytes)
    for sequence_id, offset, token_bytes in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "token_ids"
    ):
        assert 4 * offset == len(expected[sequence_id])
        expected[sequence_id] += token_bytes
    padding = (9).to_bytes(4, "little") * 64
    assembled = collect_sorted_rows(
        assemble_sequences(pieces_df, 9, 64), "sequence_id", "token_ids"
    )
    assert assembled == [
        (sequence_id, (token_bytes + padding)[:256])
        for sequence_id, token_bytes in expected.items()
    ]


@pytest.mark.parametrize("flood", [(7, generate_text(30, 7)), (None, None)])
def test_heavily_duplicated_row_is_spread_across_partitions(spark, flood):
    rows = [(n, generate_text(30, n)) for n in range(600)] + [flood] * 1_001
    distributed = packing.distribute_documents(make_df(spark, rows), 20_000).withColumn(
        "task", spark_partition_id()
    )
    distributed = collect_sorted_rows(distributed)
    assert Counter(row[:2] for row in distributed) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert (
        max(
            Counter(
                task for doc_id, _, task in distributed if doc_id == flood[0]
            ).values()
        )
        < 400
    )


def test_pools_per_task_increase_once_parallelism_is_sufficient():
    assert packing.plan_task_layout(100) == (100, 1)
    assert packing.plan_task_layout(100_000) == (8_334, 12)
    assert packing.plan_task_layout(12_000_000) == (187_500, 64)


def test_sequence_ids_are_unique_across_pools_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "_AMPLE_TASKS", 2)
    rows = [(n, generate_text(n % 40, n)) for n in range(300)]
    pieces_df = pack_documents(
        make_df(spark, rows), 1, cost=SequenceCost(64), pool_bytes=2_000
    )
    doc_lengths = Counter()
    sequence_lengths = Counter()
    encode = load().encode
    for sequence_id, offset, length, doc_id in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length", "doc_id"
    ):
        assert offset == sequence_lengths[sequence_id] <= 64 - length
        sequence_lengths[sequence_id] += length
        doc_lengths[doc_id] += length
    assert doc_lengths == {
        doc_id: len(encode(text, add_special_tokens=False)) + 1 for doc_id, text in rows
    }


def test_empty_table(spark):
    assert pack_documents(make_df(spark, []), 1).count() == 0
