"""Test the quality classifier's held-out accuracy, FTRL update rule and protection against data leakage."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    SCHEMAS,
    write_corpus,
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_rows,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_sorted_rows
from weekboard.llm.quality import FeatureHasher, FtrlParams, train_quality_model
from weekboard.llm.queries import ftrl_quality


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, scale):
    rows_by_id = {
        row.doc_id: row for row in ftrl_quality(spark, data_dir(scale)).collect()
    }
    assert len(rows_by_id) == len(load_shared_rows("documents", scale))
    for row in rows_by_id.values():
        assert (row.held_out, row.predicted) == (
            is_held_out(row.doc_id),
            row.score >= 0.5,
        )
        assert 0 <= row.score <= 1
    labels = [
        (doc_id, quality)
        for doc_id, quality, _ in load_shared_rows("labels", scale)
        if is_held_out(doc_id)
    ]
    for target, min_recall in ((1, 0.99), (0, 0.9)):
        assert (
            np.mean(
                [
                    rows_by_id[doc_id].predicted == target
                    for doc_id, label in labels
                    if label == target
                ]
            )
            >= min_recall
        )


def test_scores_ignore_held_out_labels_and_metadata(spark, tmp_path):
    labels = [
        (doc_id, label ^ is_held_out(doc_id))
        for doc_id, label, _ in load_shared_rows("labels")
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[row[:2] for row in load_shared_rows("documents")],
        labels=labels,
    )
    assert collect_sorted_rows(ftrl_quality(spark, corpus_dir)) == collect_sorted_rows(
        ftrl_quality(spark, data_dir("sf0.001"))
    )


def test_ftrl_update_matches_published_algorithm():
    ftrl = FtrlParams(0.5, 1, 0.1, 0.2)
    state = np.zeros((2, 3))
    z = [0.0] * 3
    n = [0.0] * 3
    for example, label in [({0: 1, 1: 0.5}, 1), ({1: 1, 2: 0.1}, 0), ({0: 2, 1: 1}, 1)]:
        ftrl.update(
            state, np.array(list(example)), np.array(list(example.values())), label
        )
        weights = {
            i: (
                0
                if abs(z[i]) <= 0.1
                else (math.copysign(0.1, z[i]) - z[i]) / ((1 + n[i] ** 0.5) / 0.5 + 0.2)
            )
            for i in example
        }
        error = (
            1 / (1 + math.exp(-sum(weights[i] * x for i, x in example.items()))) - label
        )
        for i, x in example.items():
            z[i] += (
                error * x
                - ((n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5) / 0.5 * weights[i]
            )
            n[i] += (error * x) ** 2
    assert state == pytest.approx(np.array([z, n]))
    assert (
        (ftrl.weights(*state) == 0).tolist()
        == [abs(z_i) <= 0.1 for z_i in z]
        != [False] * 3
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "b b", "", "b", "a b a b", generate_text(300)]
    offsets, features, values = FeatureHasher().of(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        _, expected_features, expected_values = FeatureHasher().of(pa.array([text]))
        assert (features[start:end] == expected_features).all() and (
            values[start:end] == expected_values
        ).all()


def test_training_handles_edge_case_rows_across_tasks(spark):
    # The low-quality texts are synthetic test data.
    texts = [
        (
            n,
            (
                generate_text(60, n)
                if n % 2
                else generate_text(60, n).replace(" ", " ## ")
            ),
        )
        for n in range(80)
    ]
    labels = [(n, n % 2) for n in range(60)] * 2
    labels += [(None, 1), (901, None), (900, 0), (906, 0), (906, 1), (77777, 1)]
    docs_df = with_conflicting_columns(
        make_df(spark, texts + make_edge_case_texts()), "label quality features"
    )
    model = train_quality_model(
        docs_df,
        make_df(spark, labels, SCHEMAS["labels"]),
        max_examples=50,
        examples_per_task=20,
    )
    scored_rows = docs_df.select("doc_id", model.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert [round(scores[n]) for n in range(60, 80)] == [0, 1] * 10
    assert scores[900] == scores[901] == scores[902]


@pytest.mark.parametrize("texts", [[], [(1, "no labels"), (2, None)]])
def test_scores_default_to_half_without_training_examples(spark, tmp_path, texts):
    scored_df = ftrl_quality(spark, write_corpus(tmp_path, documents=texts))
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)] * len(
        texts
    )
