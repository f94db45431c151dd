"""Data quality checks that help editors find invalid, duplicate or misplaced data in their sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    lower,
    max_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from weekboard.functions import classify
from weekboard.functions.cells import CELL_NAMES, is_listing_row
from weekboard.functions.free_text import fuzzy_match_weekday
from weekboard.functions.recurrence import WEEKDAYS, is_12_hour_time, weekday
from weekboard.functions.text import (
    ascii_lower,
    extract_digits,
    or_empty,
    trim_whitespace,
)
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import (
    LISTING_KEY,
    RECURRENCE_COLUMNS,
    DISPLAY_CELLS,
    get_accepted_listings,
    get_all_listings,
    parse_listing_rows,
    parse_cells,
    drop_header_footer_rows,
)
from weekboard.operators.sites import attach_site
from weekboard.settings import DEFAULT_RULES, ScheduleRules


def count_quality_checks(
    sites: DataFrame, rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count each site's listings and how many pass each id, password, title and link check."""
    meeting_id = col("meeting_id")
    join_url = col("join_url")
    checks = {
        "id_without_letters": ~meeting_id.rlike("[A-Za-z]"),
        "id_with_digits": meeting_id.rlike("[0-9]{3}"),
        "password_alphanumeric": col("password").rlike("[A-Za-z0-9]"),
        "title_aa": classify.has_token(col("title"), "aa"),
        "zoom_links": classify.matches_link_pattern(
            join_url, classify.ZOOM_LINK_PATTERN
        ),
        "tel_links": classify.matches_link_pattern(join_url, "tel:"),
        "mailto_links": classify.matches_link_pattern(join_url, "mailto:"),
    }
    check_results = get_all_listings(
        rows, *(check.alias(name) for name, check in checks.items()), rules=rules
    )
    sheet_counts = check_results.groupBy("sheet_id").agg(
        count("*").alias("listing_count"),
        *(count_if(name).alias(name) for name in checks),
    )
    return attach_site(sheet_counts, sites).select("site_id", "listing_count", *checks)


def group_weekly_series(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Group a sheet's listings that differ only by weekday into one row that lists those weekdays."""
    series_key = ("title", "meeting_id", "join_url", "start_hour", "start_minute")
    listings = get_accepted_listings(rows, "weekday", *series_key, rules=rules)
    days = (when(bool_or(col("weekday") == day), str(day)) for day in range(1, 8))
    series = listings.groupBy("sheet_id", *series_key).agg(
        F.min("row_idx").alias("first_row_idx"),
        concat_ws(",", *days).alias("weekdays"),
        count("*").alias("listing_count"),
    )
    return series.select(
        "sheet_id",
        "first_row_idx",
        "title",
        "start_hour",
        "start_minute",
        "weekdays",
        "listing_count",
    )


def find_duplicates(rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return listings with the same time, title, id and link as an earlier listing in their sheet."""
    normalized_columns = {
        "title": ascii_lower(trim_whitespace(col("title"))),
        "meeting_id": extract_digits(col("meeting_id")),
        "join_url": trim_whitespace(col("join_url")),
    }
    listings = get_accepted_listings(
        rows, *RECURRENCE_COLUMNS, *normalized_columns, rules=rules
    ).withColumns({name: or_empty(text) for name, text in normalized_columns.items()})
    dedup_key = ["sheet_id", *RECURRENCE_COLUMNS, *normalized_columns]
    groups = listings.groupBy(*dedup_key).agg(
        F.min("row_idx").alias("first_row_idx"), count("*").alias("copy_count")
    )
    group_members = join_skewed(
        listings, groups.filter(col("copy_count") > 1), dedup_key
    )
    duplicates = group_members.filter(col("row_idx") > col("first_row_idx"))
    return duplicates.select(*LISTING_KEY, "first_row_idx", "copy_count")


def find_unparseable_day_times(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct day and time values that fail to parse, with a suggested weekday for typos."""
    unparsed = parse_listing_rows(rows, rules).select(
        *LISTING_KEY,
        when(col("weekday").isNull(), col("day_text")).alias("day"),
        when(~is_12_hour_time(col("time_text")), col("time_text")).alias("time"),
    )
    cells = (
        unparsed.unpivot(list(LISTING_KEY), ["day", "time"], "field", "raw_text")
        .dropna()
        .distinct()
    )
    value_counts = cells.groupBy("field", "raw_text").agg(
        count("*").alias("listing_count"),
        count_distinct("sheet_id").alias("sheet_count"),
    )
    suggested_day = get(
        lit(list(WEEKDAYS)),
        fuzzy_match_weekday(lower(trim_whitespace(col("raw_text")))) - 1,
    )
    return value_counts.withColumn(
        "suggestion", when(col("field") == "day", suggested_day)
    )


def find_header_footer_meetings(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return header and footer rows that would be accepted as listings in the body of the sheet."""
    row_idx = col("row_idx")
    header_footer_rows = parse_cells(
        rows.filter(~is_listing_row(row_idx, col("row_count"), rules)), rules
    )
    section = when(row_idx < rules.header_rows, "header").otherwise("footer")
    return (
        header_footer_rows.filter("accepted")
        .select(*LISTING_KEY, section.alias("margin"), *DISPLAY_CELLS)
        .distinct()
    )


def find_shifted_columns(
    rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return sheets where the column with the most day or time values is not the expected one."""

    def classify_cell(cell: Column) -> Column:
        return when(is_12_hour_time(cell), "time").when(
            weekday(cell, rules).isNotNull(), "day"
        )

    def build_best_column_aggs(kind: str) -> list[Column]:
        match_count = col(kind)
        position = col("position")
        best_position = max_by(
            position, when(match_count > 0, struct(match_count, -position))
        )
        return [
            best_position.alias(f"{kind}_col"),
            F.max(match_count).alias(f"{kind}_hits"),
        ]

    listings = (
        drop_header_footer_rows(rows, rules).select(*LISTING_KEY, "cells").distinct()
    )
    cells = listings.select(
        "sheet_id", posexplode_outer("cells").alias("position", "cell")
    )
    column_stats = (
        cells.withColumn("kind", classify_cell(col("cell")))
        .groupBy("sheet_id", zeroifnull("position").alias("position"))
        .agg(
            count_if(col("kind") == "day").alias("day"),
            count_if(col("kind") == "time").alias("time"),
            count("*").alias("cell_count"),
        )
    )
    # Every listing, even one without cells, is counted at position 0.
    sheet_stats = column_stats.groupBy("sheet_id").agg(
        *build_best_column_aggs("day"),
        *build_best_column_aggs("time"),
        F.max("cell_count").alias("listing_count"),
    )
    return sheet_stats.filter(
        (col("day_col") != CELL_NAMES.index("day_text"))
        | (col("time_col") != CELL_NAMES.index("time_text"))
    )
