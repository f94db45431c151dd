"""Detect schedule changes between two runs by comparing compact per-site fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    lead,
    lit,
    md5,
    row_number,
    when,
    zeroifnull,
)

from weekboard.functions.cells import CELL_NAMES
from weekboard.functions.grids import hash_cells, format_fingerprint, positional_hashes
from weekboard.functions.instants import floor_div
from weekboard.functions.records import DEFAULT_TITLE
from weekboard.operators import schedule
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import get_accepted_listings
from weekboard.operators.ordering import with_row_number
from weekboard.operators.sites import get_sheet_ids
from weekboard.operators.snapshots import exclude_sheets
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules

STATS_SCHEMA = "site_id STRING, meeting_count BIGINT, fingerprint STRING"

_HASH_HALF_COLUMNS = ("first_half", "second_half")


def _xor_hash_aggregates(*values: Column | str) -> list[Column]:
    return [
        bit_xor(hash_half).alias(name)
        for hash_half, name in zip(positional_hashes(*values), _HASH_HALF_COLUMNS)
    ]


def compute_schedule_stats(
    sites: DataFrame, rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each site's ``meeting_count`` and a 128-bit ``fingerprint`` of its ordered meetings.

    A meeting's JSON is determined by its start time and cells, so no serialisation is needed. The cells
    are reduced to one hash during the scan, and no single task processes an entire long schedule.
    """
    record_cells = [
        coalesce("title", lit(DEFAULT_TITLE)),
        *map(col, schedule.RECORD_CELLS[1:]),
    ]
    meetings = schedule.build_site_meetings(
        sites, rows, hash_cells(record_cells).alias("shown"), rules=rules
    )
    if "is_long" in meetings.columns:
        # Numbering long schedules reads them twice, so materialise to avoid parsing and joining all rows again.
        meetings = staged(
            meetings.select("site_id", "is_long", "next_occurrence", "row_idx", "shown")
        )
    stats = (
        schedule.order_schedule(meetings)
        .groupBy("site_id")
        .agg(
            count("*").alias("meeting_count"),
            *_xor_hash_aggregates("position", "shown", "next_occurrence"),
        )
    )
    all_sites = (
        sites.select("site_id")
        .join(stats, "site_id", "left")
        .fillna(0, ["meeting_count"])
    )
    return all_sites.select(
        "site_id",
        "meeting_count",
        format_fingerprint(_HASH_HALF_COLUMNS).alias("fingerprint"),
    )


def _with_block_running_totals(listings: DataFrame) -> DataFrame:
    """Add each listing's row ``block``, the block's running count (``size``) and XOR hashes, and ``is_last``."""
    block_window = Window.partitionBy("sheet_id", "block").orderBy("row_idx")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_hashes = (
        bit_xor(hash_half).over(running_window)
        for hash_half in positional_hashes("size", "shown")
    )
    running_count = row_number().over(block_window).cast("long")
    is_last = lead("row_idx").over(block_window).isNull()
    return (
        listings.withColumn("block", floor_div(col("row_idx"), schedule.SLICE_ROWS))
        .withColumns({"size": running_count, "is_last": is_last})
        .withColumns(dict(zip(_HASH_HALF_COLUMNS, running_hashes)))
    )


def compute_content_fingerprints(
    rows: DataFrame, replaced_sheets: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``content`` fingerprint of each sheet not in ``replaced_sheets``.

    The result matches ``content_fingerprint`` on the sheet's grid. The first block of rows, which covers
    most sheets entirely, is materialised as one aggregate row. Only listings in later blocks are
    materialised individually, because their positions depend on the preceding blocks.
    """
    listings = get_accepted_listings(
        rows, hash_cells(map(col, CELL_NAMES)).alias("shown"), rules=rules
    )
    running_totals = staged(
        _with_block_running_totals(exclude_sheets(listings, replaced_sheets)).filter(
            "is_last OR block > 0"
        )
    )
    first_block = running_totals.filter("block = 0")
    later_blocks = running_totals.filter("block > 0").select(
        "sheet_id", "block", "row_idx", "shown"
    )
    numbered = with_row_number(
        later_blocks, "position", ["sheet_id"], ["row_idx"], [col("block")]
    )
    later_hashes = positional_hashes(zeroifnull("size") + col("position"), "shown")
    sheet_hashes = (
        join_skewed(
            numbered, first_block.select("sheet_id", "size"), ["sheet_id"], "left"
        )
        .withColumns(dict(zip(_HASH_HALF_COLUMNS, later_hashes)))
        .unionByName(first_block, allowMissingColumns=True)
        .groupBy("sheet_id")
        .agg(*(bit_xor(name).alias(name) for name in _HASH_HALF_COLUMNS))
    )
    all_sheets = exclude_sheets(get_sheet_ids(rows), replaced_sheets).join(
        sheet_hashes, "sheet_id", "left"
    )
    return all_sheets.select(
        "sheet_id", format_fingerprint(_HASH_HALF_COLUMNS).alias("content")
    )


def template_fingerprint(rules: ScheduleRules) -> Column:
    """Hash the inputs other than the sheet that determine a site's files: ``template_html`` and the rules."""
    return md5(concat(lit(repr(rules)), "template_html"))


def label_changes(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Full outer join two runs' stats by site, returning the ``new_stats`` columns, ``old_count`` and ``change``.

    ``change`` is ``added``, ``removed``, ``unchanged`` or ``changed``.
    """
    previous = old_stats.withColumnsRenamed(
        {"meeting_count": "old_count", "fingerprint": "old_fingerprint"}
    )
    change = (
        when(col("old_count").isNull(), "added")
        .when(col("meeting_count").isNull(), "removed")
        .when(col("old_fingerprint") == col("fingerprint"), "unchanged")
        .otherwise("changed")
    )
    return (
        previous.join(new_stats, "site_id", "full")
        .withColumn("change", change)
        .drop("old_fingerprint")
    )
