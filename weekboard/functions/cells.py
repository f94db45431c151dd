"""Sheet layout and listing validation: listing rows, cell positions and reject reasons.

The checks read cells through a lookup function, so they work on both named columns and grid rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, when

from weekboard.functions.recurrence import is_12_hour_time, weekday
from weekboard.functions.text import matches_pattern, null_if_empty
from weekboard.settings import ScheduleRules

# Names of a row's cells, by position. Extra cells are ignored.
CELL_NAMES = (
    "day_text",
    "time_text",
    "title",
    "meeting_id",
    "password",
    "join_url",
    "contact",
    "notes",
)

# Reasons a listing can't be published, in evaluation order.
REJECT_REASONS = (
    "missing_time",
    "time_without_digit",
    "no_connection",
    "bad_weekday",
    "bad_time",
)

CellLookup = Callable[[str], Column]


def make_cell_lookup(row: Column) -> CellLookup:
    """Return a function that looks up cells by name in a row array. Missing or empty cells are null."""
    return lambda name: null_if_empty(get(row, CELL_NAMES.index(name)))


def is_listing_row(row_idx: Column, row_count: Column, rules: ScheduleRules) -> Column:
    """Return whether the row lies between the header and the footer."""
    return (row_idx >= rules.header_rows) & (row_idx < row_count - rules.footer_rows)


def has_connection_details(get_cell: CellLookup = col) -> Column:
    """Return whether the listing has a meeting ID, password or join URL. A contact alone isn't enough."""
    return coalesce(
        get_cell("meeting_id"), get_cell("password"), get_cell("join_url")
    ).isNotNull()


def reject_reason(rules: ScheduleRules, get_cell: CellLookup = col) -> Column:
    """Return the first of ``REJECT_REASONS`` that applies, or null for an accepted listing."""
    time_text = get_cell("time_text")
    return (
        when(time_text.isNull(), "missing_time")
        .when(~matches_pattern(time_text, "[0-9]"), "time_without_digit")
        .when(~has_connection_details(get_cell), "no_connection")
        .when(weekday(get_cell("day_text"), rules).isNull(), "bad_weekday")
        .when(~is_12_hour_time(time_text), "bad_time")
    )


def is_accepted(rules: ScheduleRules, get_cell: CellLookup = col) -> Column:
    """Return whether the listing passes validation. Cheaper than computing ``reject_reason``."""
    has_weekday = weekday(get_cell("day_text"), rules).isNotNull()
    return (
        has_connection_details(get_cell)
        & is_12_hour_time(get_cell("time_text"))
        & has_weekday
    )
