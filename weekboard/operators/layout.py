"""Decide which sheets can be rendered in a single task and which must be distributed across many."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull

from weekboard.operators.sites import (
    is_long_sheet,
    estimate_task_count,
    filter_sites_with_sheet,
)
from weekboard.operators.snapshots import exclude_sheets
from weekboard.scratch import staged

# A task that processes whole sheets sorts listings, sites and meetings at once, so each row costs more.
_WHOLE_SHEET_WEIGHT = 4

_MOST_LITERAL_IDS = 1_000


@dataclass(frozen=True)
class PartitionLayout:
    """How a set of sheets is partitioned across tasks.

    Attributes:
        last_rows: ``sheet_id`` and highest ``row_idx`` of each sheet that may be long.
        tasks: Number of tasks that process the sheets.
        by_sheet: Whether each sheet, with all of its sites, is processed by a single task.
    """

    last_rows: DataFrame
    tasks: int
    by_sheet: bool


def _compute_sheet_stats(sites: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each sheet's highest ``row_idx``, an upper bound on its meetings (``load``), and ``is_spread``."""
    registration_count = count("*").over(Window.partitionBy("site_id")).alias("entries")
    row_keys = rows.select("sheet_id", "row_idx")
    load = greatest(count("row_idx"), lit(1)) * greatest(count("entries"), lit(1))
    # A site ID registered more than once gets a single file built from all of its sheets.
    is_spread = is_long_sheet(greatest(F.max("row_idx"), load)) | (
        zeroifnull(F.max("entries")) > 1
    )
    return (
        row_keys.unionByName(
            sites.select("sheet_id", registration_count), allowMissingColumns=True
        )
        .groupBy("sheet_id")
        .agg(
            F.max("row_idx").alias("row_idx"),
            load.alias("load"),
            is_spread.alias("is_spread"),
        )
    )


def _filter_rows_by_sheet(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the rows of the given sheets. Unlike a join, a literal filter is pushed down below cell parsing."""
    sheet_ids = [sheet["sheet_id"] for sheet in sheets.head(_MOST_LITERAL_IDS + 1)]
    if len(sheet_ids) > _MOST_LITERAL_IDS:
        return filter_sites_with_sheet(rows, sheets)
    return rows.filter(col("sheet_id").isin(sheet_ids))


def split_by_load(
    sites: DataFrame, rows: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame, PartitionLayout]]:
    """Yield (sites, rows, layout) for any sheets that must be distributed, then for all remaining sheets.

    A sheet is distributed if its row count, including duplicates, times its site count reaches the
    long-sheet threshold. ``sites`` is read several times, so it should already be materialised.
    """
    sheet_stats = staged(_compute_sheet_stats(sites, rows))
    load = col("load")
    distributed_sheets = sheet_stats.filter("is_spread")
    single_task_sheets = sheet_stats.filter("NOT is_spread")
    if not distributed_sheets.isEmpty():
        # Materialise these few sheets separately so Spark knows their size and can choose to broadcast them.
        distributed_sheets = staged(distributed_sheets)
        distributed_sites = staged(filter_sites_with_sheet(sites, distributed_sheets))
        if not distributed_sites.isEmpty():
            layout = PartitionLayout(
                distributed_sheets,
                estimate_task_count(distributed_sheets, load),
                by_sheet=False,
            )
            yield distributed_sites, _filter_rows_by_sheet(
                rows, distributed_sheets
            ), layout
        sites = exclude_sheets(sites, distributed_sheets)
        rows = exclude_sheets(rows, distributed_sheets)
    yield sites, rows, PartitionLayout(
        single_task_sheets.limit(0),
        estimate_task_count(single_task_sheets, load * _WHOLE_SHEET_WEIGHT),
        by_sheet=True,
    )
