"""Test connected components and chain resolution against brute-force implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.support import (
    write_input_tables,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
)
from weekboard.operators import graphs
from weekboard.operators.graphs import connected_components, resolve_chains
from weekboard.plans.rooms import organiser_groups


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("last_edges", [0, 40, graphs.LAST_EDGES])
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, last_edges
):
    monkeypatch.setattr(graphs, "LAST_EDGES", last_edges)
    rng = random.Random(3)
    edges = [
        *((f"path {n}", f"path {n + 1}") for n in range(600)),
        *((f"leaf {n}", "hub") for n in range(500)),
        *((str(rng.randrange(600)), str(rng.randrange(600))) for _ in range(300)),
        ("loop", "loop"),
    ]
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(spark.createDataFrame(edges))
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_chains_resolve_to_terminal_node_and_cycles_to_null(spark):
    rng = random.Random(4)
    successors = {f"path {n}": f"path {n + 1}" for n in range(300)}
    successors |= {str(n): str(rng.randrange(220)) for n in range(200)}
    successors |= {"tail": "a", "a": "b", "b": "c", "c": "a"}

    def follow_chain(node: str) -> tuple:
        end, hops = node, 0
        while end in successors and hops <= len(successors):
            end, hops = successors[end], hops + 1
        return (node, None, None) if end in successors else (node, end, hops)

    assert collect_sorted_rows(
        resolve_chains(spark.createDataFrame(list(successors.items())))
    ) == sorted(map(follow_chain, successors))


def test_organiser_groups(spark, tmp_path):
    rng, rows, edges = random.Random(5), [], []
    for sheet_id in ("b", "a", "é", "Z"):
        listings = []
        for row_idx in range(3, 63):
            room, host = (rng.choice([None, rng.randrange(90)]) for _ in range(2))
            room = 0 if row_idx % 3 == 0 else room
            meeting_id = (
                "12345678"
                if room is None
                else rng.choice("- ").join(["000000", f"{room:03d}"])
            )
            contact = (
                None
                if host is None
                else f"H{host}{rng.choice(['@', ' at '])}example.org"
            )
            listings.append(make_listing(meeting_id=meeting_id, contact=contact))
            neighbours = [
                f"{kind} {n}"
                for kind, n in (("room", room), ("host", host))
                if n is not None
            ]
            edges += [
                ((sheet_id, row_idx), node)
                for node in [(sheet_id, row_idx), *neighbours]
            ]
        invalid_listing = make_listing(
            time="Noon", meeting_id="000000001", contact="h2@example.org"
        )
        rows += make_sheet_rows(sheet_id, *listings, invalid_listing, None)

    expected = []
    for component in reference_connected_components(edges):
        members = [node for node in component if isinstance(node, tuple)]
        sheet_count = len({sheet_id for sheet_id, _ in members})
        expected += [
            (*member, *min(members), len(members), sheet_count) for member in members
        ]
    input_dir = write_input_tables(tmp_path, sheet_rows=rows + rows[::7])
    assert collect_sorted_rows(organiser_groups(spark, input_dir)) == sorted(expected)
