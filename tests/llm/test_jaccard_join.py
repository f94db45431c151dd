"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode

from tests.llm.support import (
    sort_rows,
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_texts,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows
from weekboard.llm import jaccard_join as join_steps
from weekboard.llm import minhash
from weekboard.llm.jaccard_join import jaccard_join, deduplicate_by_cluster
from weekboard.llm.minhash import SimilarityConfig
from weekboard.llm.queries import minhash_jaccard_join
from weekboard.settings import SettingsError


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def is_near_duplicate(left: set, right: set) -> bool:
    intersection_size = len(left & right)
    return 5 * intersection_size >= 4 * (len(left) + len(right) - intersection_size)


def reference_jaccard_join(texts: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in texts]
    link_counts = [0] * len(texts)
    clusters = [{row_idx} for row_idx in range(len(texts))]
    for i, j in combinations(range(len(texts)), 2):
        if is_near_duplicate(shingle_sets[i], shingle_sets[j]):
            link_counts[i] += 1
            link_counts[j] += 1
            merged = clusters[i] | clusters[j]
            for row_idx in merged:
                clusters[row_idx] = merged
    cluster_ids = [
        min({texts[row_idx][0] for row_idx in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(zip((doc_id for doc_id, _ in texts), cluster_ids, link_counts))


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def make_skewed_texts() -> list[tuple]:
    """Build a skewed corpus with many near and exact duplicates, a transitive chain, a shared passage and borderline pairs."""
    rng = random.Random(3)
    base_words = generate_text(120, 3).split()
    texts = []
    for n in range(70):
        words = list(base_words)
        for position in rng.sample(range(120), rng.randint(1, 3)):
            words[position] = f"edit{n}"
        texts.append(" ".join(words))
    texts += [texts[0]] * 60 + [texts[1].replace(" ", "\n").replace("k", "K")]
    texts += [make_numbered_words("chain", 8 * n, 8 * n + 100) for n in range(12)]
    texts += [
        f"{generate_text(80, 4)} {generate_text(8 + n, 100 + n)}" for n in range(20)
    ]
    texts += [
        make_numbered_words("at", 0, 104),
        make_numbered_words("at", 0, 84),
        make_numbered_words("no", 0, 104),
        make_numbered_words("no", 0, 83),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_texts(), (None, texts[0])]


def test_join_matches_reference_on_shared_documents(spark):
    expected = reference_jaccard_join(load_shared_texts("sf0.01"))
    assert (
        collect_sorted_rows(minhash_jaccard_join(spark, data_dir("sf0.01"))) == expected
    )
    assert sum(link_count for _, _, link_count in expected) > 100


def test_tiling_does_not_drop_or_duplicate_links(spark):
    texts = make_skewed_texts()
    df = with_conflicting_columns(
        make_df(spark, texts), "address node class_id n_links"
    )
    assert collect_sorted_rows(
        jaccard_join(df, block_bytes=8_000, block_texts=6)
    ) == reference_jaccard_join(texts)


@pytest.fixture
def seats(monkeypatch):
    """Record how many text replicas each join sends to tiles for verification."""
    replica_counts = []
    original_verify = join_steps._verified

    def count_and_verify(routed_df, similarity):
        replica_counts.append(routed_df.select(explode("mate_blocks")).count())
        return original_verify(routed_df, similarity)

    monkeypatch.setattr(join_steps, "_verified", count_and_verify)
    return replica_counts


def test_large_near_duplicate_cluster_skips_tile_verification(spark, seats):
    texts = [
        (n, f"{make_numbered_words('form', 0, 90)} visitor{n % 400}")
        for n in range(500)
    ]
    assert collect_sorted_rows(jaccard_join(make_df(spark, texts), block_texts=8)) == [
        (n, 0, 499) for n in range(500)
    ]
    assert seats == [0]


def test_dense_groups_connected_by_chain_get_separate_pivots(spark, seats):
    chain = [
        make_numbered_words("form", start, start + 90) for start in range(0, 361, 9)
    ]
    near_duplicates = [
        f"{base_text} visitor{n}" for base_text in chain[::20] for n in range(250)
    ]
    texts = list(enumerate(chain + near_duplicates))
    assert collect_sorted_rows(
        jaccard_join(make_df(spark, texts), block_texts=16)
    ) == reference_jaccard_join(texts)
    assert seats[0] <= 4 * len(texts)


@pytest.mark.parametrize("seed", range(5))
def test_near_pivot_matches_reference_and_mutual_matches_form_clique(seed):
    rng = random.Random(seed)
    texts = [make_numbered_words("w", 0, 150)]
    for n in range(120):
        words = make_numbered_words(
            "w", rng.randint(0, 12), rng.randint(138, 165)
        ).split()
        for position in rng.sample(range(len(words)), rng.randint(0, 3)):
            words[position] = f"edit{n}"
        texts.append(" ".join(words))
    pivot, *shingle_sets = map(shingles, texts)
    near_mask, mutual_mask = (
        SimilarityConfig().near_pivot(pa.array(texts), mutually)
        for mutually in (False, True)
    )
    assert near_mask.tolist() == [
        is_near_duplicate(pivot, shingle_set) for shingle_set in shingle_sets
    ]
    assert 5 < mutual_mask.sum() < near_mask.sum() < len(shingle_sets)
    assert all(
        is_near_duplicate(shingle_sets[i], shingle_sets[j])
        for i, j in combinations(np.flatnonzero(mutual_mask), 2)
    )


def test_near_pivot_handles_block_with_only_pivot():
    assert SimilarityConfig().near_pivot(pa.array([""]), mutually=True).tolist() == []


@pytest.mark.parametrize("block_texts", [6, 512])
def test_deduplication_keeps_one_row_per_cluster(spark, block_texts):
    texts = make_skewed_texts()
    df = with_conflicting_columns(make_df(spark, texts), "address row leader")
    deduplicated_rows = deduplicate_by_cluster(df, block_texts=block_texts).collect()
    cluster_ids = {
        (cluster_id,)
        for doc_id, cluster_id, _ in reference_jaccard_join(texts)
        if doc_id != 906
    }
    assert sort_rows((row.doc_id,) for row in deduplicated_rows) == sort_rows(
        [*cluster_ids, (906,), (906,)]
    )
    assert all(
        row[:2] in texts and row[2:] == ("mine",) * 3 for row in deduplicated_rows
    )


def test_empty_table(spark):
    assert jaccard_join(make_df(spark, [])).count() == 0


def test_tile_finds_exactly_the_pairs_meeting_threshold(monkeypatch):
    monkeypatch.setattr(minhash, "_COLUMNS_PER_PRODUCT", 7)
    texts = sorted({text for _, text in make_skewed_texts() if text})
    shingle_sets = list(map(shingles, texts))
    links = SimilarityConfig().links(pa.array(texts), slice(0, 60), slice(60, None))
    assert links.tolist() == [
        [is_near_duplicate(left, right) for right in shingle_sets[60:]]
        for left in shingle_sets[:60]
    ]


@pytest.mark.parametrize(("recall", "banding"), [(0.9, (26, 11)), (0.9999, (40, 7))])
def test_lsh_banding_achieves_target_recall_at_threshold(recall, banding):
    similarity = SimilarityConfig(recall=recall)
    band_keys = [
        similarity.band_keys(
            pa.array(
                [
                    make_numbered_words(f"w{pair}-", 0, num_words)
                    for pair in range(3_000)
                ]
            )
        )
        for num_words in (54, 44)
    ]
    assert similarity.banding == banding
    observed_recall = np.mean((band_keys[0] == band_keys[1]).any(axis=1))
    assert observed_recall == pytest.approx(recall, abs=0.02 if recall < 0.99 else 1e-3)


def test_unachievable_recall_raises_settings_error():
    with pytest.raises(SettingsError):
        SimilarityConfig(threshold=0.01, max_hashes=100)
