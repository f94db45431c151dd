"""Test the reports against their reference SQL, through the CLI and under task retries."""

from __future__ import annotations

import runpy
import sys

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.llm.support import SCHEMAS, write_corpus, sort_rows, load_shared_rows
from tests.support import collect_sorted_rows
from weekboard.llm import queries, statements


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    rows = {name: load_shared_rows(name) for name in SCHEMAS}
    contaminated_text = f"Leaked: {rows['benchmark'][0][1].upper()} {rows['benchmark'][1][1]} é, short item."
    rows["documents"] += [
        (9001, None),
        (9002, " "),
        (9003, contaminated_text),
        (9004, f"{rows['documents'][1][1]} again"),
    ]
    rows["benchmark"] += [(100, "Short item"), (101, None)]
    rows["pages"] += [
        (9001, None, None),
        (9002, "u", ""),
        (9003, "u", rows["pages"][0][2]),
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), **rows)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.seekable_warc, statements.ARCHIVED_PAGES_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.minhash_jaccard_join, statements.JACCARD_CLASSES_SQL),
    ],
    ids=["archive", "overlap", "classes"],
)
def test_report_matches_reference_sql(spark, tables, report, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
        expected = connection.sql(statement)
        result_df = report(spark, tables)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


@pytest.mark.parametrize(
    "name",
    ["seekable_warc", "secret_ledger_scan", "trigram_scores", "cost_balanced_packing"],
)
def test_task_retries_are_idempotent(spark, tables, monkeypatch, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def flaky_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: fail_first_attempt(func(batches)), schema
        )

    report = getattr(queries, name)
    expected = collect_sorted_rows(report(spark, tables))
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    assert collect_sorted_rows(report(spark, tables)) == expected


def test_cli_writes_report(tables, tmp_path, monkeypatch):
    result_path = str(tmp_path / "shards")
    argv = [
        "weekboard.llm",
        "hilbert_sharding",
        "--input",
        tables,
        "--shards",
        "3",
        "--result",
        result_path,
    ]
    monkeypatch.setattr(sys, "argv", argv)
    runpy.run_module("weekboard.llm", run_name="__main__")
    assert set(pq.read_table(result_path)["shard"].to_pylist()) == {0, 1, 2}
