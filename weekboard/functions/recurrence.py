"""Parse a weekly recurrence from manually entered day and time cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    substring,
    substring_index,
    try_element_at,
    when,
)

from weekboard.functions.text import map_literal, matches_pattern, trim_whitespace
from weekboard.settings import ScheduleRules

# English day names, Monday (1) to Sunday (7).
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# Matches hour:minute, then any text, ending in AM or PM with no trailing characters.
_TIME_12H_PATTERN = r"(?is)^\s*+\d{1,2}:\s*+\d.*[AP]M\z"
_MINUTE_PATTERN = r":\s*+(\d{1,9})"


def weekday(day_text: Column, rules: ScheduleRules) -> Column:
    """Parse a day name to 1 (Monday) through 7 (Sunday) or null, ignoring case and surrounding whitespace."""
    day_numbers = {name: n for n, name in enumerate(WEEKDAYS, 1)} | dict(
        rules.weekday_aliases
    )
    return try_element_at(
        map_literal(day_numbers, "int"), lower(trim_whitespace(day_text))
    )


def is_12_hour_time(time_text: Column) -> Column:
    """Return whether the text is a 12-hour time such as ``7:00 PM`` or ``7:00-8:00pm``."""
    return matches_pattern(time_text, _TIME_12H_PATTERN)


def parse_hour(time_text: Column) -> Column:
    """Parse the hour in 24-hour format from text that passes ``is_12_hour_time``. ``13:00 PM`` gives 25."""
    hour = substring_index(time_text, ":", 1).cast("int")
    is_pm = substring(time_text, -2, 1).isin("P", "p")
    return when(hour == 12, 0).otherwise(hour) + when(is_pm, 12).otherwise(0)


def parse_minute(time_text: Column) -> Column:
    """Parse the minute from text that passes ``is_12_hour_time``. The range isn't validated."""
    return regexp_extract(time_text, _MINUTE_PATTERN, 1).cast("int")


def minute_of_week(day: Column, hour: Column, minute: Column) -> Column:
    """Return the minutes since Monday 00:00, or null if the hour or minute is out of range."""
    in_range = (hour <= 23) & (minute <= 59)
    return when(in_range, (day - 1) * MINUTES_PER_DAY + hour * 60 + minute)
