"""Test that each pipeline stage removes only the injected documents it targets."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import (
    write_corpus,
    make_edge_case_texts,
    load_shared_rows,
    with_conflicting_columns,
)
from weekboard.llm.corpus import read_corpus
from weekboard.scratch import staged

JUNK, COPY, NEAR_COPY, LEAK, SECRET = range(7001, 7006)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    table_names = "documents", "labels", "benchmark"
    documents, labels, benchmark = (
        load_shared_rows(name, "sf0.01") for name in table_names
    )
    high_quality_docs = [
        documents[doc_id][1].split() for doc_id, quality, _ in labels if quality
    ]
    unique_texts = [
        " ".join(reversed(words)) for words in high_quality_docs if len(words) > 300
    ][:4]
    # The low-quality text and the password are synthetic test data.
    injected_texts = {
        7000: unique_texts[0],
        JUNK: unique_texts[1].replace(" ", " | "),
        COPY: unique_texts[0],
        NEAR_COPY: unique_texts[0] + " and the end",
        LEAK: f"{unique_texts[2]} {benchmark[3][1]}",
        SECRET: f"password=not-a-real-one {unique_texts[3]}",
    }
    documents += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    documents += [
        (doc_id and doc_id + 10_000, text) for doc_id, text in make_edge_case_texts()
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, labels=labels, benchmark=benchmark
    )
    docs_df = with_conflicting_columns(
        read_corpus(spark, corpus_dir), "score address overlap findings row"
    )

    remaining_ids = set(injected_texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{JUNK}, {COPY, NEAR_COPY}, {LEAK}, set()]
    ):
        output_df = staged(stage(spark, docs_df, corpus_dir))
        remaining_ids -= removed_ids
        assert output_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id for row in output_df.filter("source = 'planted'").collect()
        } == remaining_ids
        docs_df = output_df
    redacted_row = docs_df.filter(docs_df.doc_id == SECRET).first()
    assert redacted_row.text.startswith(
        "password=[SECRET] "
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert docs_df.filter("findings != 'mine'").isEmpty() and docs_df.count() > 650

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert chunks_df.filter("start = 0").count() == docs_df.count()


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
