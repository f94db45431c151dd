"""Test the sharded trie language model against a dictionary-based Kneser-Ney reference."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    write_corpus,
    sort_rows,
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_texts,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows
from weekboard.llm.elias_fano import EliasFano, encode
from weekboard.llm.language_model import LanguageModel
from weekboard.llm.queries import trigram_scores
from weekboard.llm.trigrams import Lexicon, pack, tokenize_texts, unpack

TEXT_FRAGMENTS = [*" \t\r\x08\x0e\x00aAé", "x" * 7, "x" * 31]

deterministic_settings = settings(
    max_examples=300, database=None, derandomize=True, deadline=None
)


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *(text or "").encode().lower().split(), None]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNeyOrder:
    """Reference implementation of interpolated modified Kneser-Ney smoothing for one n-gram order."""

    def __init__(self, counts: Counter) -> None:
        n = Counter(counts.values())
        self.counts, self.cuts = counts, [0.0]
        for k in (1, 2, 3):
            discount = n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            self.cuts.append(discount if 0 < discount < k else k / 2)
        self.totals = Counter()
        self.freed = defaultdict(float)
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.freed[ngram[:-1]] += self.cuts[min(count, 3)]

    def probability(self, ngram: tuple, lower_order_prob: float) -> float:
        count = self.counts[ngram]
        total = self.totals[ngram[:-1]]
        return (
            (
                count
                - self.cuts[min(count, 3)]
                + self.freed[ngram[:-1]] * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )


def reference_scores(training_rows: list[tuple], texts: list[tuple]) -> list[tuple]:
    trigram_counts = Counter(
        ngram for _, text in training_rows for ngram in extract_trigrams(text)
    )
    word_counts = Counter(ngram[2] for ngram in trigram_counts.elements())
    bigram_model = ReferenceKneserNeyOrder(
        Counter(ngram[1:] for ngram in trigram_counts)
    )
    trigram_model = ReferenceKneserNeyOrder(trigram_counts)
    total_tokens, rows = word_counts.total(), []
    for doc_id, text in texts:
        ngrams, baseline, score = extract_trigrams(text), 0.0, 0.0
        for ngram in ngrams:
            unigram_prob = (word_counts[ngram[2]] + 1) / (
                total_tokens + len(word_counts) + 1
            )
            baseline += math.log10(unigram_prob)
            score += math.log10(
                trigram_model.probability(
                    ngram, bigram_model.probability(ngram[1:], unigram_prob)
                )
            )
        rows.append(
            (
                doc_id,
                len(ngrams),
                sum(ngram[2] in word_counts for ngram in ngrams),
                total_tokens,
                baseline,
                score,
            )
        )
    return sort_rows(rows)


def assert_scores_close(actual: list[tuple], expected: list[tuple], bits: int) -> None:
    """Allow one quantization bin of error per token (weights span ten orders of magnitude), but require errors to average out."""
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (_, num_tokens, _, _, baseline, score), (
        *_,
        expected_baseline,
        expected_score,
    ) in zip(actual, expected):
        assert baseline == pytest.approx(expected_baseline, rel=1e-9, abs=1e-9)
        assert score == pytest.approx(expected_score, abs=num_tokens * 10 / 2**bits)
    assert sum(row[-1] for row in actual) == pytest.approx(
        sum(row[-1] for row in expected), rel=1e-3
    )


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_documents(spark):
    texts = load_shared_texts("sf0.01")
    held_out_ids = {
        doc_id for doc_id, _ in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    report = collect_sorted_rows(trigram_scores(spark, data_dir("sf0.01")))
    assert {row[0] for row in report if row[1]} == held_out_ids
    training_rows = [row for row in texts if row[0] not in held_out_ids]
    assert_scores_close(
        [(row[0], *row[2:]) for row in report],
        reference_scores(training_rows, texts),
        bits=8,
    )
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score in report
            if is_held_out
        )
        > 0
    )


def test_scores_unaffected_by_hot_word_splitting_and_short_code_limit(spark, tmp_path):
    training_rows = [
        (n, generate_text(150, n).replace(",", " of the")) for n in range(40)
    ] + make_edge_case_texts()[4:]
    training_rows += [
        (n, " the ".join(generate_text(90, n).split())) for n in range(40, 70)
    ] + [training_rows[0]] * 20
    training_rows += [(99, "always followed " * 2_000)]
    texts = (
        training_rows
        + make_edge_case_texts()[:4]
        + [(n, f"Of THE always {generate_text(50, n)}") for n in range(70, 80)]
    )
    model = LanguageModel(str(tmp_path))
    model.train(
        make_df(spark, training_rows), bits=16, shard_tokens=1_000, short_codes=30
    )
    df = with_conflicting_columns(make_df(spark, texts), "score shard text_hash word")
    assert_scores_close(
        collect_sorted_rows(model.score(df)),
        reference_scores(training_rows, texts),
        bits=16,
    )
    assert len(list(tmp_path.rglob("shard-*"))) > 10


def test_empty_corpus_and_untrained_model(spark, tmp_path):
    assert (
        trigram_scores(spark, write_corpus(tmp_path / "none"), str(tmp_path)).count()
        == 0
    )
    scores_df = LanguageModel(str(tmp_path)).score(
        make_df(spark, [(1, "a b"), (2, None)])
    )
    assert collect_sorted_rows(scores_df) == [
        (1, 3, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]
    with pytest.raises(FileNotFoundError):
        LanguageModel(str(tmp_path / "untrained")).location()


def test_hot_word_is_distributed_evenly_across_shards():
    texts = pa.array(
        [" the ".join(f"w{n}-{k}" for k in range(100)) for n in range(100)]
    )
    lexicon = Lexicon(
        tokenize_texts(pa.array(["the"]))[0],
        np.array([100, 0, 9_900]),
        20_000,
        10_002,
        10,
    )
    shard_sizes = [len(columns[0]) for _, columns in lexicon.route(texts)]
    assert sum(shard_sizes) == 20_000 and max(shard_sizes) < 2_300


@deterministic_settings
@given(
    st.sampled_from([3, 300, 2**55]).flatmap(
        lambda max_value: st.tuples(*[st.lists(st.integers(0, max_value))] * 2)
    )
)
def test_elias_fano_random_access_and_successor_queries(lists):
    values = np.array(sorted(lists[0]), np.int64)
    targets = np.array(lists[0] + lists[1], np.int64)
    sequence = EliasFano(encode(values))
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    indices, is_equal = sequence.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes, offsets = tokenize_texts(pa.array(["skipped", *texts])[1:])
    token_lists = [text.encode().lower().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, token_lists))
    words = [word for tokens in token_lists for word in tokens]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(encode(values)) / len(values) < 12.1


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(2**24 - 3, 2**24)),
        min_size=1,
    )
)
def test_pack_unpack_round_trip(columns):
    payload = pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in unpack(payload)] == columns
