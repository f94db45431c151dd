"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tests.support import data_dir

SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT, toxic INT",
    "benchmark": "item_id LONG, text STRING",
    "pages": "page_id LONG, url STRING, html STRING",
}
TEXT_SCHEMA = "doc_id LONG, text STRING"

_SYLLABLES = "ka lo mi ne su ra ti vo é ßu ña 日".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate sentences and lines of random pseudo-words, where shorter words repeat more often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def make_edge_case_texts() -> list[tuple]:
    """Return (id, text) rows covering nulls, empty, blank, very long and non-ASCII texts, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, generate_text(60_000, 903)),
        (904, "x" * 30_000),
        (905, "Twice the same row."),
        (905, "Twice the same row."),
        (906, "One id"),
        (906, "with two texts"),
        (None, "A text without an id"),
        (-907, "İ ß 😀 e\u0301\xa0nul\x00 <|endoftext|> K\u212a\x1c\x85end"),
    ]


def make_table(schema: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with null."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows: Sequence[tuple], schema: str = TEXT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_table(schema, rows))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_shared_rows(table_name: str, scale: str = "sf0.001") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()
    ]


def load_shared_texts(scale: str = "sf0.001") -> list[tuple]:
    return [row[:2] for row in load_shared_rows("documents", scale)]


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_sorted_rows``, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
