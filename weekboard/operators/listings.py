"""From positioned sheet rows to listings: named, checked and with their weekly recurrence.

Rows may have been delivered more than once. The functions that take ``fields`` keep only those
before they remove the repeats, so the shuffle carries no more than the caller needs. A field is
the name of a cell or a named expression over cells.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, when

from weekboard.functions import recurrence
from weekboard.functions.cells import (
    CELL_NAMES,
    make_cell_lookup,
    is_accepted,
    is_listing_row,
    reject_reason,
)
from weekboard.settings import DEFAULT_RULES, ScheduleRules

LISTING_KEY = ("sheet_id", "row_idx")
RECURRENCE_COLUMNS = ("weekday", "start_hour", "start_minute")

# The cells that identify a listing to its editor. They never hold a password.
DISPLAY_CELLS = ("day_text", "time_text", "title")


# Building a column costs several calls into the JVM, so the fixed ones are built once.
@cache
def _cell_columns() -> dict[str, Column]:
    cell = make_cell_lookup(col("cells"))
    return {name: cell(name) for name in CELL_NAMES}


@cache
def _validation_columns(rules: ScheduleRules) -> dict[str, Column]:
    time_text = col("time_text")
    return {
        "weekday": recurrence.weekday(col("day_text"), rules),
        "clock": when(recurrence.is_12_hour_time(time_text), time_text),
        "accepted": is_accepted(rules),
        "reject_reason": reject_reason(rules),
    }


@cache
def _start_time_columns() -> dict[str, Column]:
    hour = recurrence.parse_hour(col("clock"))
    minute = recurrence.parse_minute(col("clock"))
    week_minute = recurrence.minute_of_week(*map(col, RECURRENCE_COLUMNS))
    return {"start_hour": hour, "start_minute": minute, "week_minute": week_minute}


def drop_header_footer_rows(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Drop each sheet's heading and footer rows."""
    return rows.filter(is_listing_row(col("row_idx"), col("row_count"), rules))


def with_cell_columns(rows: DataFrame) -> DataFrame:
    """Add the first eight cells as named columns; empty and absent cells are null."""
    return rows.withColumns(_cell_columns())


def parse_cells(rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Add the named cells and all that is read from them. Unused columns cost nothing.

    That is ``RECURRENCE``, ``week_minute`` (null if out of range), ``accepted`` and
    ``reject_reason``.
    """
    return (
        with_cell_columns(rows)
        .withColumns(_validation_columns(rules))
        .withColumns(_start_time_columns())
    )


def parse_listing_rows(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """The rows between the margins with their cells read. Repeated rows are still repeated."""
    return parse_cells(drop_header_footer_rows(rows, rules), rules)


def _deduplicate_listings(
    listings: DataFrame, *fields: Column | str, sheet_tasks: int | None = None
) -> DataFrame:
    """Remove repeats. The parsed numbers ride along as aggregates instead of being compared.

    That keeps later filters on them from being pushed down with a second copy of the parsing.
    """
    narrow = listings.select(*LISTING_KEY, *fields)
    compared = [name for name in narrow.columns if name not in _start_time_columns()]
    if sheet_tasks is None:
        return narrow.dropDuplicates(compared)
    # A window shares its sort with a later join by sheet, where an aggregate would add two hash tables.
    copy = row_number().over(Window.partitionBy(*compared).orderBy("row_idx"))
    return (
        narrow.repartition(sheet_tasks, "sheet_id")
        .withColumn("copy", copy)
        .filter("copy = 1")
        .drop("copy")
    )


def get_all_listings(
    rows: DataFrame, *fields: Column | str, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """One row per listing, accepted or not: its key and ``fields``."""
    return _deduplicate_listings(parse_listing_rows(rows, rules), *fields)


def get_accepted_listings(
    rows: DataFrame,
    *fields: Column | str,
    rules: ScheduleRules = DEFAULT_RULES,
    sheet_tasks: int | None = None,
) -> DataFrame:
    """One row per listing with a start time, a way to connect and a weekday: key and ``fields``.

    With ``sheet_tasks``, they come partitioned by sheet over that many tasks, so no sheet should be large.
    """
    return _deduplicate_listings(
        parse_listing_rows(rows, rules).filter("accepted"),
        *fields,
        sheet_tasks=sheet_tasks,
    )


def rejected_listings(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """One row per listing that can't be published, with the reason and without its password."""
    rejected = parse_listing_rows(rows, rules).filter(~col("accepted"))
    return _deduplicate_listings(rejected, "reject_reason", *DISPLAY_CELLS)
