"""Expand weekly meetings into dated occurrences and measure drift across DST transitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    size,
    timestamp_micros,
    transform,
    unix_micros,
    unix_seconds,
)

from weekboard.functions import instants
from weekboard.functions.instants import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    SECONDS_PER_WEEK,
    floor_div,
    add_seconds,
)
from weekboard.operators.joins import join_skewed
from weekboard.operators.schedule import anchor_in_week, has_passed
from weekboard.operators.sites import attach_site
from weekboard.settings import (
    MEETING_MINUTES,
    ScheduleRules,
    SettingsError,
    require_positive,
)


def expand_occurrences(
    sites: DataFrame, listings: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one row per meeting occurrence between the local dates ``first_date`` and ``last_date``, inclusive."""
    if last_date < first_date:
        raise SettingsError("last_date must not be before first_date")
    first_monday_seconds = (
        (first_date - date(1970, 1, 1)).days - first_date.weekday()
    ) * SECONDS_PER_DAY
    last_date_seconds = (last_date - date(1970, 1, 1)).days * SECONDS_PER_DAY
    week_starts = sequence(
        *(
            lit(seconds).cast("long")
            for seconds in (first_monday_seconds, last_date_seconds, SECONDS_PER_WEEK)
        )
    )
    local_seconds = col("week_start") + col("week_minute") * SECONDS_PER_MINUTE
    return (
        attach_site(listings, sites)
        .withColumn("week_start", explode(week_starts))
        .withColumn(
            "local_date",
            date_from_unix_date(floor_div(local_seconds, SECONDS_PER_DAY).cast("int")),
        )
        .filter(col("local_date").between(first_date, last_date))
        .withColumn("starts_at", anchor_in_week())
        .withColumn(
            "ends_at",
            add_seconds(col("starts_at"), MEETING_MINUTES * SECONDS_PER_MINUTE),
        )
        .select("site_id", "row_idx", "local_date", "starts_at", "ends_at")
    )


def _find_runs_near_dst_changes(
    sites: DataFrame, first_run: datetime, weeks: int
) -> DataFrame:
    """Return the (time zone, weekly run) pairs whose UTC offset changes in the run's week or the next."""
    zone = col("zone")
    week_index = explode(sequence(lit(0).cast("long"), lit(weeks - 1)))
    as_of_micros = unix_micros(instants.timestamp_literal(first_run)) + col("week") * (
        SECONDS_PER_WEEK * MICROS_PER_SECOND
    )
    day_starts = sequence(
        col("week_start") - SECONDS_PER_DAY,
        col("week_start") + 2 * SECONDS_PER_WEEK + SECONDS_PER_DAY,
        lit(SECONDS_PER_DAY),
    )
    utc_offsets = transform(
        day_starts,
        lambda day_start: day_start
        - unix_seconds(instants.from_local_seconds(day_start, zone)),
    )
    return (
        sites.select(zone)
        .distinct()
        .withColumn("week", week_index)
        .select(zone, timestamp_micros(as_of_micros).alias("as_of"))
        .withColumn("week_start", instants.local_week_start(col("as_of"), zone))
        .filter(size(array_distinct(utc_offsets)) > 1)
    )


def measure_dst_drift(
    sites: DataFrame,
    listings: DataFrame,
    first_run: datetime,
    weeks: int,
    rules: ScheduleRules,
) -> DataFrame:
    """Count, per site and weekly run, the meetings whose local time shifts when 168 hours are added.

    Only a few runs a year are near a DST transition, so meetings are joined to those runs only.
    """
    require_positive(weeks=weeks)
    slot_counts = listings.groupBy("sheet_id", "week_minute").agg(
        count("*").alias("meeting_count"), F.min("row_idx").alias("row_idx")
    )
    site_runs = join_skewed(
        sites, _find_runs_near_dst_changes(sites, first_run, weeks), ["zone"]
    )
    anchor = anchor_in_week()
    drift_seconds = (
        unix_seconds(anchor)
        + SECONDS_PER_WEEK
        - unix_seconds(anchor_in_week(weeks_later=1))
    )
    return (
        attach_site(slot_counts, site_runs)
        .filter(has_passed(anchor, rules) & (drift_seconds != 0))
        .groupBy(
            "site_id",
            "as_of",
            (drift_seconds / SECONDS_PER_MINUTE).cast("int").alias("drift_minutes"),
        )
        .agg(
            F.sum("meeting_count").alias("meeting_count"),
            F.min("row_idx").alias("first_row_idx"),
        )
    )
