"""Reports on when meetings take place."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weekboard.operators import calendar, timetable
from weekboard.operators.listings import get_accepted_listings, parse_listing_rows
from weekboard.operators.schedule import (
    dated_meetings,
    build_site_meetings,
    with_record_fields,
)
from weekboard.operators.sites import (
    flag_long_sheets,
    with_default_zone,
    filter_valid_zones,
)
from weekboard.plans.inputs import read_sites_and_rows
from weekboard.settings import DEFAULT_AS_OF, DEFAULT_RULES, ScheduleRules
from weekboard.sources.tables import read_table, read_tables


def upcoming_meetings(
    spark: SparkSession,
    input_dir: str,
    *,
    count: int = 5,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the next ``count`` meetings per site and audience, including those that have just started."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    meetings = dated_meetings(sites, rows, "title", "join_url", rules=rules)
    next_meetings = timetable.get_next_meetings(
        with_record_fields(meetings, "name", "gender", rules=rules), count
    )
    return next_meetings.select(
        "site_id",
        "gender",
        "place",
        "row_idx",
        "name",
        "next_occurrence",
        "minutes_until",
        "join_url",
    )


def hourly_coverage(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build a grid of each site's meeting starts by UTC hour and weekday, including empty hours."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    return timetable.build_coverage_grid(dated_meetings(sites, rows, rules=rules))


def longest_gaps(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Find the longest gap between meetings in each sheet's week."""
    listings = parse_listing_rows(read_table(spark, input_dir, "sheet_rows"), rules)
    return timetable.compute_weekly_gaps(listings.filter("accepted"))


def peak_concurrency(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the peak number of concurrent meetings per site and platform, to size shared host accounts."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    meetings = dated_meetings(sites, rows, "join_url", rules=rules)
    return timetable.compute_peak_concurrency(
        with_record_fields(meetings, "platform", rules=rules)
    )


def approx_wait_quantiles(
    spark: SparkSession,
    input_dir: str,
    *,
    percents: Sequence[int] = (50, 90, 99),
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate percentiles of the wait time between a site's consecutive meetings, by audience."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    meetings = dated_meetings(sites, rows, "title", rules=rules)
    return timetable.compute_wait_quantiles(
        with_record_fields(meetings, "gender", rules=rules), percents
    )


def platform_audience_totals(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate all meetings by time zone, platform and audience; ``*`` marks a subtotal."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    sites = with_default_zone(sites, rules)
    meetings = build_site_meetings(
        sites, rows, "title", "join_url", "contact", rules=rules
    )
    fields = ("platform", "gender", "open_meeting", "must_contact", "feedback_email")
    return timetable.build_audience_cube(
        with_record_fields(meetings, *fields, rules=rules)
    )


def calendar_occurrences(
    spark: SparkSession,
    input_dir: str,
    *,
    first_date: date = date(2024, 3, 4),
    last_date: date = date(2024, 4, 14),
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Expand weekly meetings into dated occurrences, preserving local time across DST transitions."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    listings = get_accepted_listings(rows, "week_minute", rules=rules)
    return calendar.expand_occurrences(
        flag_long_sheets(filter_valid_zones(sites, rules), rows),
        listings,
        first_date,
        last_date,
    )


def dst_drift(
    spark: SparkSession,
    input_dir: str,
    *,
    first_run: datetime = datetime(2024, 1, 5, 15, tzinfo=timezone.utc),
    weeks: int = 52,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the sites and weekly runs where adding a fixed 168 hours publishes the wrong local time due to DST."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    listings = get_accepted_listings(rows, "week_minute", rules=rules)
    return calendar.measure_dst_drift(
        filter_valid_zones(sites, rules), listings, first_run, weeks, rules
    )
