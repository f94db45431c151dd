"""Test Merkle trees against a pure-Python reference, and edit detection against known edit locations."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.support import (
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weekboard.llm.fingerprints import dice_similarity, locate_edits, build_merkle_tree

TEXT_PAIR_SCHEMA = "old STRING, new STRING"


def reference_node_hashes(text: str | None) -> list[str]:
    """Return all node hashes in the text's Merkle tree, with the root last."""
    hashes = []

    def add_node(level: str, content: str) -> str:
        hashes.append(hashlib.sha256(f"{level}:{content}".encode()).hexdigest())
        return hashes[-1]

    section_hashes, current_section = "", ""
    for line in re.findall(r"[^\n]*\n|[^\n]+", text or ""):
        sentences = filter(None, re.findall(r"[^.!?]*[.!?]*\s*", line, re.ASCII))
        paragraph_hash = add_node(
            "paragraph",
            "".join(add_node("sentence", sentence) for sentence in sentences),
        )
        current_section += paragraph_hash
        if paragraph_hash[0] in "01" or not line.strip(" \t\n\v\f\r"):
            section_hashes = section_hashes + add_node("section", current_section)
            current_section = ""
    add_node(
        "document",
        section_hashes + (current_section and add_node("section", current_section)),
    )
    return hashes


def test_root_hashes_and_lengths_match_reference(spark):
    texts = [
        *load_shared_texts(),
        *make_edge_case_texts(),
        (1, "\n\n"),
        (2, "a\n\nb...c? !"),
        (3, "a\n"),
        (4, "a"),
    ]
    tree = build_merkle_tree("text")
    result = (
        make_df(spark, texts).select("text", tree["hash"], tree["length"]).collect()
    )
    assert len(result) == len(texts)
    for text, root, length in result:
        assert (root, length) == (reference_node_hashes(text)[-1], len(text or ""))
    assert len({root for _, root, _ in result}) == len(
        {text or "" for _, text in texts}
    )


def test_dice_similarity_measures_node_overlap(spark):
    text = generate_text(2_000)
    pairs = [(text, text), (None, ""), (text, text[:-900]), ("a.\nb.\n", "b.\na.\n")]
    pairs += [("One.", "Two."), ("a", None)]
    result_df = make_df(spark, pairs, TEXT_PAIR_SCHEMA).select(
        "*", dice_similarity(build_merkle_tree("old"), build_merkle_tree("new"))
    )
    for old, new, similarity in result_df.collect():
        old_hashes = set(reference_node_hashes(old))
        new_hashes = set(reference_node_hashes(new))
        assert similarity == pytest.approx(
            2 * len(old_hashes & new_hashes) / (len(old_hashes) + len(new_hashes))
        )
        assert (similarity == 1) == ((old or "") == (new or ""))


def collect_edits(spark, pairs: list[tuple]) -> list[tuple]:
    df = with_conflicting_columns(
        make_df(spark, pairs, TEXT_PAIR_SCHEMA), "start change node section old_root"
    )
    return collect_sorted_rows(
        locate_edits(df, build_merkle_tree("old"), build_merkle_tree("new")),
        "change",
        "start",
        "end",
    )


def test_locate_edits_finds_added_and_removed_sentences(spark):
    prefix = generate_text(1_500, 1) + "\n"
    suffix = generate_text(1_500, 2)
    old = f"{prefix}Kept 😀. Old words here. Kept too.\n{suffix}"
    new = f"A new first line.\n{prefix}Kept 😀. New words! Kept too.\n{suffix}"
    texts = {"removed": old, "added": new}
    assert [
        (change, texts[change][start:end])
        for change, start, end in collect_edits(spark, [(old, new)] * 2)
    ] == [
        ("added", "A new first line.\n"),
        ("added", "New words! "),
        ("removed", "Old words here. "),
    ]


def test_locate_edits_handles_null_identical_reordered_and_empty_input(spark):
    pairs = [(None, "New."), (None, ""), ("Same.", "Same."), ("a.\nb.\n", "b.\na.\n")]
    assert collect_edits(spark, pairs) == [("added", 0, 4)]
    assert collect_edits(spark, []) == []


def test_plan_has_no_python_udfs(spark, capsys):
    locate_edits(
        make_df(spark, [("a", "b")], TEXT_PAIR_SCHEMA),
        build_merkle_tree("old"),
        build_merkle_tree("new"),
    ).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
