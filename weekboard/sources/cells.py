"""Builds sheet rows from cell-level exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from weekboard.functions.cells import CELL_NAMES


def assemble_rows(cells: DataFrame) -> DataFrame:
    """Pivot cells into rows of exactly eight cells. Missing or empty cells become null and the row is kept.

    Each column position is a separate aggregate, which allows partial aggregation before the shuffle
    and keeps a row's aggregation buffer at a fixed size however many duplicate cells it has.
    """
    value = col("cell_value")
    is_non_empty = value != ""
    cell_aggs = (
        F.max(when((col("col_idx") == i) & is_non_empty, value))
        for i in range(len(CELL_NAMES))
    )
    return cells.groupBy("sheet_id", "row_idx").agg(
        F.max("row_count").alias("row_count"), array(*cell_aggs).alias("cells")
    )
