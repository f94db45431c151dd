"""Connected components and chain resolution, each in a logarithmic number of iterations.

Every iteration is materialised, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64, zeroifnull

from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.shipping import ship_package

# Once the graph has contracted to at most this many edges, a single task finishes it.
LAST_EDGES = 100_000

_BATCHES_PER_CHUNK = 100
_JUMPS_PER_PASS = 3


def find_component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes 0 to ``size`` - 1 and undirected edges."""
    roots = np.arange(size)
    while ((src_roots := roots[src]) != (dst_roots := roots[dst])).any():
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _contract_to_stars(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a bounded set of edges with an edge from each node to the lowest-ranked node in its component."""
    edges = pd.concat(batches)
    endpoints = pd.concat([edges["a"], edges["b"]]).to_numpy()
    ranks = pd.concat([edges["a_rank"], edges["b_rank"]]).to_numpy()
    nodes = pd.Index(pd.unique(endpoints[np.argsort(ranks)]))
    roots = find_component_roots(len(nodes), *np.split(nodes.get_indexer(endpoints), 2))
    yield pd.DataFrame({"a": nodes, "b": nodes[roots]})


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield from _contract_to_stars(chunk)


def _relabel_endpoint(edges: DataFrame, parents: DataFrame, end: str) -> DataFrame:
    joined = join_skewed(edges, parents.toDF(end, "parent"), [end])
    return joined.drop(end).withColumnRenamed("parent", end)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` label, given edges as two columns of the same type.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration assigns new hash ranks and merges every node into the
    lowest-ranked node in its neighbourhood, which is expected to remove a constant fraction of the
    nodes. The neighbourhood includes everything reachable through one task's edges, which greatly
    speeds up convergence. Once at most ``LAST_EDGES`` edges remain, a single task contracts them,
    avoiding many small final iterations.
    """
    ship_package(edges.sparkSession)
    edges = edges.toDF("a", "b")
    label_mappings = []
    for seed in count():
        ranks = {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        ranked = edges.hint("rebalance", "b").withColumns(ranks)
        star_edges = staged(ranked.mapInPandas(_contract_partition, edges.schema))
        parents = star_edges.groupBy("a").agg(F.min(struct(ranks["b_rank"], "b"))["b"])
        label_mappings.append(parents.toDF("node", "component"))
        edges = _relabel_endpoint(
            _relabel_endpoint(star_edges, parents, "a"), parents, "b"
        )
        edges = staged(edges.where(col("a") != col("b")).distinct())
        if (edge_count := edges.count()) <= LAST_EDGES:
            break
    if edge_count:
        final_mapping = (
            edges.coalesce(1)
            .withColumns(ranks)
            .mapInPandas(_contract_to_stars, edges.schema)
        )
        label_mappings.append(staged(final_mapping).toDF("node", "component"))
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = join_skewed(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Return each ``node``, its chain's ``end`` and the ``hops`` to it, given one (node, next node) edge per node.

    ``end`` and ``hops`` are null for a chain that leads into a cycle. Uses pointer jumping: each iteration
    multiplies the distance a pointer covers. If an iteration resolves no chain, only cycles remain.
    """
    initial_state = {"hops": lit(1).cast("long"), "done": lit(False)}
    pointers = edges.toDF("node", "end").withColumns(initial_state)
    unresolved_count = None
    while True:
        next_pointers = pointers.toDF("end", "next_end", "next_hops", "next_done")
        active = pointers.where(~col("done"))
        for _ in range(_JUMPS_PER_PASS):
            active = join_skewed(active, next_pointers, ["end"], "left").select(
                "node",
                coalesce("next_end", "end").alias("end"),
                (col("hops") + zeroifnull("next_hops")).alias("hops"),
                coalesce("next_done", lit(True)).alias("done"),
            )
        pointers = staged(pointers.where("done").union(active))
        unresolved_count, previous_count = (
            pointers.where(~col("done")).count(),
            unresolved_count,
        )
        if unresolved_count in (0, previous_count):
            result_columns = (
                when(col("done"), col(name)).alias(name) for name in ("end", "hops")
            )
            return pointers.select("node", *result_columns)
