"""Helpers for building small input datasets and comparing results."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from weekboard.definitions import build_sql_query
from weekboard.sources.tables import SCHEMAS

HTML_TEMPLATE = "<html><script>/* INJECT_SCHEDULE_JSON */</script></html>"


def data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text + "+00:00")


def make_listing(
    day="Monday",
    time="7:00 PM",
    title="Discussion",
    meeting_id="123 456 7890",
    password=None,
    join_url=None,
    contact=None,
    notes=None,
) -> list:
    """Return the cell values of one listing. All IDs, passwords and addresses in these tests are fake."""
    return [day, time, title, meeting_id, password, join_url, contact, notes]


def make_grid(*listings: list) -> list:
    """Return a sheet grid with three header rows, the listings and two footer rows."""
    return [["Meetings"], ["Day", "Time"], [], *listings, [], ["Last checked"]]


def make_sheet_rows(sheet_id: str, *listings: list) -> list[tuple]:
    """Build the ``sheet_rows`` records for one sheet. The first listing has ``row_idx`` 3."""
    rows = make_grid(*listings)
    return [(sheet_id, row_idx, len(rows), cells) for row_idx, cells in enumerate(rows)]


def make_input_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(DataType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, table_name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(make_input_table(table_name, rows))


def write_input_tables(folder: Path, **tables: list[tuple] | pa.Table) -> str:
    """Append one Parquet file to each named input table in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(os.listdir(table_dir)):03d}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [(value is None, _to_sortable(value)) for value in row]
    )


def _to_sortable(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, query_name: str, folder: str) -> int:
    """Assert that the result has exactly the columns and rows of the named SQL query, and return the row count."""
    actual = result_df.toArrow()
    with connect_duckdb(folder) as connection:
        connection.register("actual", actual)
        connection.sql(f"CREATE TABLE expected AS {build_sql_query(query_name)}")
        assert result_df.columns == connection.sql("FROM expected").columns
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL"
        ).fetchall()
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL"
        ).fetchall()
    assert not (
        missing or unexpected
    ), f"{len(missing)} missing, such as {missing[:3]}; {len(unexpected)} surplus, such as {unexpected[:3]}"
    return actual.num_rows
