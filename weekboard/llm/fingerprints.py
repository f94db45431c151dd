"""Merkle tree document fingerprints, computed with built-in Spark functions only.

The tree levels are document, section, paragraph and sentence, so even a text with one long paragraph
has subtrees to compare. Every node has a SHA-256 ``hash`` and a ``length`` in code points, and non-leaf
nodes also have ``children``. Separators stay with the preceding segment, so two root hashes are equal
if and only if the texts are.

A paragraph ends at a line break. A section ends at a blank line, or at about one paragraph in eight,
selected by hash. With this content-defined chunking, an insertion leaves later sections unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    when,
)

from weekboard.llm.corpus import whole_text

_LEVELS = ("section", "paragraph", "sentence")
_PARAGRAPH_PATTERN = r"[^\n]++\n?|\n"
_SENTENCE_PATTERN = r"[^.!?]++[.!?]*+\s*+|[.!?]++\s*+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), body)[0]


def _build_leaf_node(sentence: Column) -> Column:
    digest = sha2(concat(lit("sentence:"), sentence), 256)
    return struct(digest.alias("hash"), F.length(sentence).alias("length"))


def _build_branch_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        digest = sha2(concat(lit(f"{level}:"), array_join(nodes["hash"], "")), 256)
        length = aggregate(nodes["length"], lit(0), lambda acc, x: acc + x)
        return struct(
            digest.alias("hash"), length.alias("length"), nodes.alias("children")
        )

    return _let(children, build_node)


def _build_paragraph_node(line: Column) -> Column:
    return _build_branch_node(
        "paragraph",
        transform(
            regexp_extract_all(line, lit(_SENTENCE_PATTERN), 0), _build_leaf_node
        ),
    )


def _build_section_nodes(lines: Column, paragraphs: Column) -> Column:
    def get_section_end(node: Column, index: Column) -> Column:
        is_last = index == size(lines) - 1
        return when(
            (node["hash"] < "2") | lines[index].rlike(r"\A\s*+\z") | is_last, index + 1
        )

    def split_sections(ends: Column) -> Column:
        def build_section(end: Column, section_index: Column) -> Column:
            start = coalesce(get(ends, section_index - 1), lit(0))
            return _build_branch_node(
                "section", F.slice(paragraphs, start + 1, end - start)
            )

        return transform(ends, build_section)

    return _let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        split_sections,
    )


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree in linear time. The root ``hash`` is the text's fingerprint.

    A null text is treated as empty and yields a root without children. This is a row-level expression,
    so it is unaffected by duplicate rows, other columns and empty tables.
    """

    def build_sections(lines: Column) -> Column:
        return _let(
            transform(lines, _build_paragraph_node),
            lambda paragraphs: _build_section_nodes(lines, paragraphs),
        )

    return _build_branch_node(
        "document",
        _let(
            regexp_extract_all(whole_text(text), lit(_PARAGRAPH_PATTERN), 0),
            build_sections,
        ),
    )


def _collect_node_hashes(tree: Column) -> Column:
    levels = [array(tree)]
    for _ in _LEVELS:
        levels.append(flatten(levels[-1]["children"]))
    return array_distinct(concat(*(nodes["hash"] for nodes in levels)))


def dice_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Return the Dice coefficient of two trees' node hashes: 1 only for equal texts, 0 if no sentence is shared."""

    def compute_dice(pair: Column) -> Column:
        return (
            2
            * size(array_intersect(pair[0], pair[1]))
            / (size(pair[0]) + size(pair[1]))
        )

    similarity = _let(
        array(_collect_node_hashes(left_tree), _collect_node_hashes(right_tree)),
        compute_dice,
    )
    return when(left_tree["hash"] == right_tree["hash"], 1.0).otherwise(similarity)


def locate_edits(pairs_df: DataFrame, old_tree: Column, new_tree: Column) -> DataFrame:
    """Diff ``old_tree`` against ``new_tree``, descending through differing subtrees to the sentence level.

    Returns one row per sentence that appears in the differing subtrees of only one side. Each row has the
    fingerprints ``old_root`` and ``new_root``, the ``change`` (removed or added), the path as ``section``,
    ``paragraph`` and ``sentence`` (zero-based indices within the parent), and ``start`` and ``end`` offsets
    in code points of that side's text. Equal texts and subtrees that were only moved or duplicated produce
    no rows. Duplicate text pairs are reported once. Other columns are ignored.
    """
    root_cols = ["old_root", "new_root"]
    sides = [
        struct(lit(change).alias("change"), tree.alias("node"))
        for change, tree in (("removed", col("old")), ("added", col("new")))
    ]
    nodes_df = (
        pairs_df.select(old_tree.alias("old"), new_tree.alias("new"))
        .withColumns({"old_root": col("old.hash"), "new_root": col("new.hash")})
        .dropDuplicates(root_cols)
        .filter(col("old.hash") != col("new.hash"))
        .select(*root_cols, inline(array(*sides)), lit(0).alias("start"))
        .repartition(*root_cols)
    )
    hash_window = Window.partitionBy(*root_cols, "node.hash")
    for depth, level in enumerate(_LEVELS):
        parent_cols = [*root_cols, "change", *_LEVELS[:depth]]
        cumulative_length = F.sum("node.length").over(
            Window.partitionBy(*parent_cols).orderBy(level)
        )
        nodes_df = (
            nodes_df.select(
                *parent_cols, "start", posexplode("node.children").alias(level, "node")
            )
            .withColumn("start", col("start") + cumulative_length - col("node.length"))
            .withColumn(
                "differs",
                F.min("change").over(hash_window) == F.max("change").over(hash_window),
            )
            .filter("differs")
        )
    end = col("start") + col("node.length")
    return nodes_df.select(*root_cols, "change", *_LEVELS, "start", end.alias("end"))
