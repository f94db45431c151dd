"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated into one node with a copy count.
2. Nodes are shuffled on their band hashes. Each gets an edge to the first node of its bucket rather than
   to every other member, and the connected components of these edges are the *candidate groups*.
3. A group too large for one task is split into *pivot groups*, each around a central text, its *pivot*.
   A large pivot group is first compared with its pivot, and the texts close to it form a *core*. Links
   within a core are inferred from that comparison, so large sets of near-duplicates take linear work.
4. Each core and the rest of the group are partitioned into blocks of bounded size; most groups fit in one.
   A *tile* is a pair of blocks, not both from the same core, and a text is sent only to tiles in which it
   has a bucket collision. Each remaining pair is compared in exactly one tile, however many bands it shares.
5. Each tile compares the full n-gram sets of its texts. Instead of the matching pairs, it returns a link
   count and one edge per node. The connected components of these edges are the final clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weekboard.llm.corpus import content_hash, shuffles_freed, whole_text
from weekboard.llm.minhash import SimilarityConfig
from weekboard.llm.words import rebatch_by_bytes
from weekboard.operators.graphs import connected_components, find_component_roots
from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.settings import require_positive
from weekboard.shipping import ship_package

BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 512

# Computing signatures takes hundreds of passes over a batch's n-grams, so they should fit in the CPU cache.
_MINHASH_BATCH_BYTES = 1 << 19
# Pivots are replicated to their group's blocks in two steps so that no single task writes every copy.
_COPIES_PER_STEP = 1_024
# Outside cores, nodes with the same pivot are colocated in chunks small enough to fill blocks evenly.
_PAYLOADS_PER_BLOCK = 8
_NO_CORE = -1


def _compute_lsh_buckets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _MINHASH_BATCH_BYTES):
        band_keys = similarity.band_keys(batch["text"])
        buckets = pa.ListArray.from_arrays(
            np.arange(0, band_keys.size + 1, band_keys.shape[1]), band_keys.ravel()
        )
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, materialized so that the generated node ids stay stable."""
    sized_texts = texts.select(
        "doc_id", "address", octet_length("text").alias("bytes"), "text"
    )
    schema = sized_texts.drop("text").schema.toDDL() + ", buckets ARRAY<LONG>"
    first_value_aggs = (first(name).alias(name) for name in ("bytes", "buckets"))
    return staged(
        sized_texts.mapInArrow(partial(_compute_lsh_buckets, similarity), schema)
        .groupBy("address")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *first_value_aggs,
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every shared ``bucket``, with the bucket's ``first`` node and size (``crowd``)."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("first"), count("*").alias("crowd")
    )
    return staged(join_skewed(members, bucket_stats.filter("crowd > 1"), ["bucket"]))


def _select_candidates(
    texts: DataFrame, nodes: DataFrame, collisions: DataFrame, load: Column
) -> DataFrame:
    """Return the colliding nodes with their ``component``, ``text`` and ``load`` (fraction of a block)."""
    components = connected_components(
        collisions.select("node", "first").filter("node != first").distinct()
    )
    members = components.join(
        nodes.select("node", "address", "copies", load.alias("load")), "node"
    )
    return staged(
        texts.select("address", "text")
        .dropDuplicates(["address"])
        .join(members, "address")
    )


def _block_count() -> Column:
    return ceil(F.sum("load")).alias("blocks")


def _block_id() -> Column:
    return pmod(xxhash64("address"), "blocks")


def _assign_pivots(crowded: DataFrame, collisions: DataFrame) -> DataFrame:
    """Add each node's ``pivot`` and the pivot's ``draw``, a hash that is independent of the node ids.

    Each bucket nominates its node with the most collisions and casts one vote for it per member. A node
    takes the winner among its own buckets, so a text bridging two near-duplicate sets can't merge them.
    """
    collision_counts = collisions.groupBy("node").agg(F.sum("crowd").alias("mates"))
    rank = struct(
        "mates", xxhash64("address").alias("draw"), col("node").alias("pivot")
    )
    ranked = collisions.join(
        crowded.join(collision_counts, "node").select("node", rank.alias("rank")),
        "node",
    )
    nominees = ranked.groupBy("bucket").agg(F.max("rank").alias("nominee"))
    winners = (
        join_skewed(collisions, nominees, ["bucket"])
        .repartition("node")
        .groupBy("node", "nominee")
        .agg(F.sum("crowd").alias("votes"))
        .groupBy("node")
        .agg(F.max(struct("votes", "nominee"))["nominee"].alias("winner"))
    )
    return staged(
        crowded.join(winners.select("node", "winner.pivot", "winner.draw"), "node")
    )


def _replicate_pivots(candidates: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Replicate the pivot of each large pivot group to every ``block`` of that group."""
    start = col("start")
    num_blocks = col("blocks")
    return (
        candidates.join(large_groups, col("node") == col("pivot"))
        .withColumn(
            "start", explode(sequence(lit(0), num_blocks - 1, lit(_COPIES_PER_STEP)))
        )
        .repartition(
            large_groups.sparkSession.sparkContext.defaultParallelism, "pivot", "start"
        )
        .withColumn(
            "block",
            explode(sequence(start, least(start + _COPIES_PER_STEP, num_blocks) - 1)),
        )
    )


def _find_cores(
    candidates: DataFrame,
    pivot_groups: DataFrame,
    similarity: SimilarityConfig,
    mutually: bool,
) -> DataFrame:
    """Return each ``node`` in a core with its ``copies`` and its pivot (``tied_to``)."""

    def filter_near_pivot(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_pivot", "descending")])
        is_near = similarity.near_pivot(block["text"].combine_chunks(), mutually)
        core_nodes = block[1:].select(["node", "copies"]).filter(is_near)
        return core_nodes.append_column(
            "tied_to", pa.repeat(block["node"][0], len(core_nodes))
        )

    large_groups = staged(
        pivot_groups.groupBy("pivot").agg(_block_count()).filter("blocks > 1")
    )
    assignments = join_skewed(pivot_groups, large_groups, ["pivot"]).select(
        "node", "pivot", _block_id().alias("block")
    )
    sides = {
        False: candidates.join(staged(assignments), "node"),
        True: _replicate_pivots(candidates, large_groups),
    }
    members, pivots = (
        side.select(
            "pivot", "block", "node", "copies", "text", lit(is_pivot).alias("is_pivot")
        )
        for is_pivot, side in sides.items()
    )
    blocks = members.union(pivots).groupBy("pivot", "block")
    return staged(
        blocks.applyInArrow(filter_near_pivot, "node LONG, copies LONG, tied_to LONG")
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    """Count each node's ``links``: the documents in its core, excluding its own copies."""
    totals = cores.groupBy("tied_to").agg(F.sum("copies").alias("total"))
    links = (col("total") - col("copies")).alias("links")
    return join_skewed(cores, totals, ["tied_to"]).select("node", "tied_to", links)


def _assign_blocks(pivot_groups: DataFrame, cores: DataFrame) -> DataFrame:
    """Return the ``core`` and ``block`` of each ``node``. Core blocks use a negative hash as their id."""
    core = coalesce("tied_to", lit(_NO_CORE))
    with_core = pivot_groups.join(
        cores.select("node", "tied_to"), "node", "left"
    ).withColumn("core", core)
    component_keys = ["component", "core"]
    pivot_keys = ["pivot", "core"]
    num_chunks = ceil(F.sum("load") * _PAYLOADS_PER_BLOCK).alias("parcels")
    with_sizes = join_skewed(
        with_core,
        with_core.groupBy(*component_keys).agg(_block_count()),
        component_keys,
    )
    with_sizes = join_skewed(
        with_sizes, with_core.groupBy(*pivot_keys).agg(num_chunks), pivot_keys
    )
    non_core_block = pmod(
        pmod("draw", "blocks") + pmod(xxhash64("address"), "parcels"), "blocks"
    )
    core_block = xxhash64("core", _block_id()).bitwiseOR(-1 << 63)
    block = when(col("core") == _NO_CORE, non_core_block).otherwise(core_block)
    return staged(with_sizes.select("node", "core", block.alias("block")))


def _build_block_routes(assignments: DataFrame, collisions: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``block`` and the ``mate_blocks`` to compare with, excluding its own core."""

    def needs_comparison(other: Column) -> Column:
        return (other["core"] != col("core")) | (other["core"] == _NO_CORE)

    members = collisions.select("bucket", "node").join(assignments, "node")
    bucket_blocks = (
        members.groupBy("bucket")
        .agg(collect_set(struct("core", "block")).alias("parts"))
        .withColumn("core", explode(array_distinct("parts.core")))
        .select(
            "bucket",
            "core",
            F.filter("parts", needs_comparison)["block"].alias("present"),
        )
    )
    target_blocks = (
        join_skewed(members, bucket_blocks, ["bucket", "core"])
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("present"))).alias("mate_blocks"))
    )
    routes = assignments.join(target_blocks, "node", "left")
    return routes.select(
        "node", "block", coalesce("mate_blocks", array()).alias("mate_blocks")
    )


def _verified(routed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return, per tile and linked ``node``, its matching document count (``links``) and root (``tied_to``)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        node_ids, block_ids, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        right_start = np.searchsorted(block_ids, block_ids[-1])
        left = slice(0, right_start or None)
        right = slice(right_start, None)
        src, dst = np.nonzero(
            similarity.links(tile["text"].combine_chunks(), left, right)
        )
        dst += right_start
        src, dst = src[src < dst], dst[src < dst]
        links = np.bincount(src, copies[dst], len(node_ids)) + np.bincount(
            dst, copies[src], len(node_ids)
        )
        roots = node_ids[find_component_roots(len(node_ids), src, dst)]
        return pa.table(
            {"node": node_ids, "tied_to": roots, "links": links.astype(np.int64)}
        ).filter(links > 0)

    tiles = (
        routed.withColumn("other", explode("mate_blocks"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("component", "low", "high", "node", "block", "copies", "text")
        .groupBy("component", "low", "high")
    )
    return tiles.applyInArrow(verify_tile, "node LONG, tied_to LONG, links LONG")


def _compute_links(
    candidates: DataFrame,
    collisions: DataFrame,
    similarity: SimilarityConfig,
    counted: bool,
) -> DataFrame:
    """Return the edges and link counts of all cores and tiles. Cores can be wider if ``counted`` is false."""
    default_route = {"block": lit(0), "mate_blocks": array(lit(0))}
    large_components = staged(
        candidates.groupBy("component").agg(_block_count()).filter("blocks > 1")
    )
    if large_components.isEmpty():
        return staged(_verified(candidates.withColumns(default_route), similarity))
    large_component_nodes = join_skewed(
        candidates.drop("text", "copies"), large_components, ["component"], "left_semi"
    )
    pivot_groups = _assign_pivots(large_component_nodes, collisions)
    cores = _find_cores(candidates, pivot_groups, similarity, mutually=counted)
    routed = candidates.join(
        _build_block_routes(_assign_blocks(pivot_groups, cores), collisions),
        "node",
        "left",
    )
    routed = routed.withColumns(
        {name: coalesce(name, default) for name, default in default_route.items()}
    )
    return staged(_verified(routed, similarity).union(_count_core_links(cores)))


def _min_id_sort_key(*extra_cols: str) -> Column:
    return struct(col("doc_id").isNull(), "doc_id", *extra_cols)


def _resolve_linked_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its total ``links`` and its cluster's representative (``leader``)."""
    members = staged(
        connected_components(
            edges.select("node", "tied_to").filter("node != tied_to").distinct()
        )
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node")
        .join(nodes.select("node", _min_id_sort_key("address").alias("own")), "node")
    )
    leaders = members.groupBy("component").agg(F.min("own").alias("leader"))
    return join_skewed(members, leaders, ["component"]).select(
        "node", "links", "leader"
    )


def _cluster_texts(
    documents: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    block_texts: int,
    *,
    counted: bool,
) -> DataFrame:
    """Return each distinct text's hash (``address``), cluster ``leader`` and, if ``counted``, ``n_links``."""
    require_positive(block_bytes=block_bytes, block_texts=block_texts)
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", _text_hash(), whole_text().alias("text"))
    load = greatest(col("bytes") / block_bytes, lit(1 / block_texts))
    with shuffles_freed(documents.sparkSession):
        nodes = _build_nodes(texts, similarity)
        collisions = _find_bucket_collisions(nodes)
        candidates = _select_candidates(texts, nodes, collisions, load)
        linked_nodes = _resolve_linked_nodes(
            _compute_links(candidates, collisions, similarity, counted), nodes
        )
    leader = coalesce("leader", _min_id_sort_key("address")).alias("leader")
    n_links = (
        [(col("copies") - 1 + zeroifnull("links")).alias("n_links")] if counted else []
    )
    return nodes.join(linked_nodes, "node", "left").select("address", leader, *n_links)


def _text_hash() -> Column:
    return content_hash(whole_text()).alias("address")


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster near-duplicates and return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose ``text`` is similar enough, including exact duplicates. A
    cluster is a connected component of these links, and ``class_id`` is its minimum ``doc_id``. Texts are
    compared in full. Null text is treated as empty, and texts without words are duplicates of each other.
    Repeated rows count as duplicates, and ``class_id`` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input returns no rows. The block sizes limit memory per task,
    not the number of candidates.
    """
    clusters = _cluster_texts(
        documents, similarity, block_bytes, block_texts, counted=True
    )
    joined = join_skewed(
        documents.select("doc_id", _text_hash()), clusters, ["address"]
    )
    return joined.select("doc_id", col("leader.doc_id").alias("class_id"), "n_links")


def deduplicate_by_cluster(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep exactly one row with the minimum id per ``jaccard_join`` cluster, preserving all columns."""
    clusters = _cluster_texts(
        documents, similarity, block_bytes, block_texts, counted=False
    )
    leaders = clusters.filter("address = leader.address")
    return (
        documents.select(struct("*").alias("row"), "doc_id", _text_hash())
        .groupBy("address")
        .agg(min_by("row", _min_id_sort_key()).alias("row"))
        .join(leaders, "address", "left_semi")
        .select("row.*")
    )
