"""Test Hilbert curve indexing, shard assignment and data skipping."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    SCHEMAS,
    sort_rows,
    make_edge_case_texts,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weekboard.llm import sharding
from weekboard.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    read_shards,
    find_overlapping_shards,
    write_shards,
)
from weekboard.scratch import staged
from weekboard.settings import SettingsError

DIMENSIONS = ["lang", "source", "n_chars"]


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes))).T
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_shards_are_balanced_and_contiguous_with_skew_nulls_and_duplicates(spark):
    rng = random.Random(1)
    rows = [
        (n, "t", rng.choice(["de", "en", None]), f"s{n % 7}", rng.randrange(99))
        for n in range(200)
    ]
    rows += [(7, "hot", "en", "s0", 5)] * 100 + [
        (*row, None, None, None) for row in make_edge_case_texts()
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["documents"]), "shard slice row key count a.b"
    )
    sharded_df = assign_hilbert_shards(df, DIMENSIONS, 24)
    assert collect_sorted_rows(sharded_df, "doc_id", "text", *DIMENSIONS) == sort_rows(
        rows
    )
    assert collect_sorted_rows(
        sharded_df.select("slice", "row", "`a.b`").distinct()
    ) == [("mine",) * 3]
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    sizes = Counter(shard for shard, _, _ in assignments)
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    ]
    assert [row[2] for row in assignments] == sorted(row[2] for row in assignments)


def test_longest_texts_are_spread_across_sort_tasks(spark, monkeypatch):
    staged_dfs = []

    def staged_spy(df):
        staged_dfs.append(staged(df))
        return staged_dfs[-1]

    monkeypatch.setattr(sharding, "staged", staged_spy)
    lengths = [10] * 960 + [20_000] * 40
    rows = [(n, "x" * length, "en", "web", length) for n, length in enumerate(lengths)]
    df = make_df(spark, rows, SCHEMAS["documents"])
    sharded_df = assign_hilbert_shards(df, ["n_chars"], 4, range_bytes=90_000)
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == [
        (n, *divmod(n, 250)) for n in range(1_000)
    ]
    slice_sizes = collect_sorted_rows(
        staged_dfs[0].select("slice", "row.n_chars").groupBy("slice").sum("n_chars")
    )
    assert (
        len(slice_sizes) == 10
        and max(size for _, size in slice_sizes) <= sum(lengths) / 3
    )


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    rows = [
        (32 * x + y, f"https://same.example/{x:02d}", 2**y)
        for x, y in product(range(32), repeat=2)
    ]
    df = make_df(spark, rows, "doc_id LONG, url STRING, size LONG")
    sharded_df = assign_hilbert_shards(df, ["url", "size"], 16)
    write_shards(sharded_df, ["url", "size"], str(tmp_path))
    url_range = ("https://same.example/09", "https://same.example/14")
    size_range = (2**17, 2**22)
    assert len(find_overlapping_shards(spark, str(tmp_path), {"url": url_range})) == 4
    assert len(find_overlapping_shards(spark, str(tmp_path), {"size": size_range})) == 4
    filtered_df = read_shards(
        spark, str(tmp_path), {"url": url_range, "size": size_range}
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (32 * x + y,) for x in range(9, 15) for y in range(17, 23)
    ]
    assert filtered_df.select("shard").distinct().count() == 1


@pytest.mark.parametrize("rows", [[], [(None,), (1, "a")]])
def test_fewer_rows_than_shards_and_all_null_dimensions(spark, tmp_path, rows):
    sharded_df = assign_hilbert_shards(
        make_df(spark, rows, SCHEMAS["documents"]), ["lang"], 24
    )
    write_shards(sharded_df, ["lang"], str(tmp_path))
    assert (
        collect_sorted_rows(read_shards(spark, str(tmp_path), {}), "shard", "slot")
        == [(0, 0), (12, 0)][: len(rows)]
    )


def test_rejects_dimensions_that_overflow_index(spark):
    with pytest.raises(SettingsError):
        assign_hilbert_shards(spark.range(1), ["id"] * 8, 2)
