"""Test automaton-based decontamination against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.llm.support import (
    SCHEMAS,
    write_corpus,
    sort_rows,
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_rows,
    load_shared_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weekboard.llm.decontamination import drop_contaminated, find_benchmark_passages
from weekboard.llm.queries import benchmark_overlap

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LONG_BENCHMARK_ITEM = generate_text(2_500, 77)
BENCHMARK_ITEMS = [
    (9, "What is the tallest tower of Émerald City, and who built it?"),
    (10, "what is the tallest tower of Émerald City and who"),
    (10, "what is the tallest tower of Émerald City and who"),
    (111, "Forty two"),
    (112, LONG_BENCHMARK_ITEM),
    (113, "?!"),
    (114, None),
    (None, "nameless answer"),
]
CONTAMINATED_DOCS = [
    (
        5001,
        "😀 So: WHAT is_the tallest\ntower of Émerald CITY -- and who built it? Forty-two, forty twofold.",
    ),
    (5002, "what is the tallest tower of émerald City and who"),
    (
        5003,
        f"{generate_text(30_000, 5)} {LONG_BENCHMARK_ITEM[5_000:15_000]} a NAMELESS answer",
    ),
    (5004, "forty two"),
]


def words(text: str | None) -> list[re.Match]:
    return list(
        WORD_PATTERN.finditer(
            re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        )
    )


def reference_overlap_reports(texts: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tuple(word[0] for word in words(text))
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tokens[start : start + 10]].add(item_id)
    reports = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in texts:
        word_matches, hit_positions, matched_ids = words(text), set(), set()
        tokens = tuple(word[0] for word in word_matches)
        for size in ngram_sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(map(str, item_ids - {None}))
        starts = [
            word_matches[n].start()
            for n in sorted(hit_positions)
            if n - 1 not in hit_positions
        ]
        ends = [
            word_matches[n].end()
            for n in sorted(hit_positions)
            if n + 1 not in hit_positions
        ]
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        spans = ",".join(f"{start}:{end}" for start, end in zip(starts, ends))
        reports.append(
            (
                doc_id,
                len(word_matches),
                len(hit_positions),
                len(matched_ids),
                digest,
                bool(hit_positions),
                spans,
            )
        )
    return sort_rows(reports)


def test_overlap_report_matches_reference(spark, tmp_path):
    texts = [*load_shared_texts("sf0.01"), *make_edge_case_texts(), *CONTAMINATED_DOCS]
    items = load_shared_rows("benchmark", "sf0.01") + BENCHMARK_ITEMS
    report = collect_sorted_rows(
        benchmark_overlap(
            spark, write_corpus(tmp_path, documents=texts, benchmark=items)
        )
    )
    assert report == reference_overlap_reports(texts, items)
    hand_computed = [
        (18, 14, 3, f"6:{CONTAMINATED_DOCS[0][1].index(', forty')}"),
        (10, 0, 0, ""),
    ]
    assert [
        row[1:4] + row[6:] for row in report if row[0] in (5001, 5002)
    ] == hand_computed


def test_sharded_automaton_matches_single_automaton(spark):
    documents_df = make_df(spark, CONTAMINATED_DOCS)
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])
    sharded_df = find_benchmark_passages(
        documents_df, benchmark_df, automaton_bytes=100
    )
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        find_benchmark_passages(documents_df, benchmark_df)
    )


def test_matches_fields_separately_and_preserves_clean_rows(spark):
    schema = "item_id STRING, question STRING, answer STRING"
    benchmark_df = make_df(spark, [("q1", "one two", "three four")], schema)
    texts = [
        (1, "One, two!"),
        (2, "two three"),
        (2, "two three"),
        (3, "three four"),
        (None, None),
    ]
    documents_df = with_conflicting_columns(make_df(spark, texts), "overlap row")
    clean_df = drop_contaminated(
        documents_df, benchmark_df, fields=["question", "answer"], window=2
    )
    assert collect_sorted_rows(clean_df) == [
        (*row, "mine", "mine") for row in texts if row[0] in (2, None)
    ]


def test_empty_tables(spark, tmp_path):
    assert (
        benchmark_overlap(
            spark, write_corpus(tmp_path / "a", benchmark=BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    report_df = benchmark_overlap(
        spark, write_corpus(tmp_path / "b", documents=CONTAMINATED_DOCS)
    )
    assert collect_sorted_rows(report_df) == reference_overlap_reports(
        CONTAMINATED_DOCS, []
    )
