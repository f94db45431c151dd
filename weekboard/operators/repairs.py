"""Propose corrections for listings that were rejected because of a malformed day or time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    element_at,
    explode,
    format_string,
    lit,
    lower,
    regexp_replace,
    when,
)

from weekboard.functions.cells import has_connection_details
from weekboard.functions.free_text import (
    ZONE_WORDS,
    infer_days,
    infer_time,
    has_unparsed_time_tokens,
    parse_day_tokens,
    tokenize_time,
)
from weekboard.functions.recurrence import WEEKDAYS, is_12_hour_time
from weekboard.functions.text import WHITESPACE_PATTERN, map_literal
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import LISTING_KEY, DISPLAY_CELLS, parse_listing_rows
from weekboard.settings import DEFAULT_RULES, ScheduleRules

# Confidence score per parsing rule. A proposal's base confidence is the product of its day and time scores.
RULE_CONFIDENCE = {
    "day_names": 1.0,
    "day_group": 0.95,
    "day_range": 0.95,
    "day_exception": 0.9,
    "day_typo": 0.85,
    "not_weekly": 0.3,
    "12_hour": 1.0,
    "24_hour": 0.95,
    "time_word": 0.95,
    "day_fraction": 0.9,
    "day_part": 0.9,
    "no_meridiem": 0.6,
}

# Penalty factor for a time with an explicit timezone, which may differ from the site's.
_ZONE_CONFIDENCE = 0.8

# Penalty factor for a cell with unparsed tokens, which could change its meaning entirely.
_UNPARSED_CONFIDENCE = 0.5


def _normalise_text(text: Column) -> Column:
    return lower(regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def _parse_day_time_texts(day_time_texts: DataFrame) -> DataFrame:
    """Parse each ``day_text`` and ``time_text`` pair, returning one row per inferred weekday."""
    day_text = col("day_text")
    time_text = col("time_text")
    day = col("day")
    is_swapped = is_12_hour_time(day_text) & ~is_12_hour_time(time_text)
    normalized_columns = {
        "cells_swapped": is_swapped,
        "day": _normalise_text(when(is_swapped, time_text).otherwise(day_text)),
        "time": _normalise_text(when(is_swapped, day_text).otherwise(time_text)),
    }
    inferred_columns = {
        "days": infer_days(day, col("day_words")),
        "start": infer_time(col("time"), day),
    }
    weekdays = when(col("start").isNotNull(), col("days.days"))
    parsed = (
        day_time_texts.withColumns(normalized_columns)
        .withColumn("day_words", parse_day_tokens(day))
        .withColumns(inferred_columns)
    )
    return parsed.withColumn("weekday", explode(weekdays))


def propose_repairs(rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per rejected listing and proposed weekday, with valid replacement cell values.

    Listings without connection details are excluded, since they would be rejected for any day or time.
    Each distinct day and time pair is parsed once, however many listings use it.
    """
    join_key = ["day_text", "time_text"]
    malformed_rows = parse_listing_rows(rows, rules).filter(
        ~col("accepted") & has_connection_details()
    )
    listings = malformed_rows.select(
        *LISTING_KEY, "reject_reason", *DISPLAY_CELLS
    ).distinct()
    parsed_texts = _parse_day_time_texts(listings.select(*join_key).distinct())
    hour = col("start.hour")
    minute = col("start.minute")
    meridiem = when(hour < 12, "AM").otherwise("PM")
    rule_confidence = map_literal(RULE_CONFIDENCE, "double")
    penalties = [
        (
            arrays_overlap(tokenize_time(col("time")), lit(list(ZONE_WORDS))),
            _ZONE_CONFIDENCE,
        ),
        (has_unparsed_time_tokens(col("time")), _UNPARSED_CONFIDENCE),
        (col("days.has_unread"), _UNPARSED_CONFIDENCE),
    ]
    factors = (
        when(condition, factor).otherwise(1.0) for condition, factor in penalties
    )
    confidence = math.prod(
        factors,
        start=rule_confidence[col("days.rule")] * rule_confidence[col("start.rule")],
    )
    day_names = lit([day.title() for day in WEEKDAYS])
    proposals = parsed_texts.select(
        *join_key,
        "weekday",
        hour.alias("start_hour"),
        minute.alias("start_minute"),
        element_at(day_names, col("weekday")).alias("proposed_day"),
        format_string("%d:%02d %s", (hour + 11) % 12 + 1, minute, meridiem).alias(
            "proposed_time"
        ),
        col("days.rule").alias("day_rule"),
        col("start.rule").alias("time_rule"),
        "cells_swapped",
        F.round(confidence, 2).alias("confidence"),
    )
    return join_skewed(listings, proposals, join_key).select(
        *listings.columns, *proposals.columns[2:]
    )
