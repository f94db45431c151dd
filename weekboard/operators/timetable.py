"""Time-based meeting analytics: upcoming meetings, weekly coverage and concurrency.

Start times fall on whole minutes within one week. These operators first reduce meetings to one row
per start time, so a window partition holds at most about 10,000 rows regardless of site size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    lag,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    percentile_approx,
    row_number,
    sequence,
    stack,
    struct,
    try_element_at,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from weekboard.functions.instants import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    second_of_week,
)
from weekboard.functions.recurrence import MINUTES_PER_WEEK, WEEKDAYS
from weekboard.settings import MEETING_MINUTES

# Placeholder for a dimension that is rolled up in a subtotal row.
ALL_VALUES = "*"

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def get_next_meetings(meetings: DataFrame, limit: int) -> DataFrame:
    """Return the next ``limit`` meetings per site and gender, with their rank (``place``) and ``minutes_until``.

    Spark applies the limit in every task before the shuffle, so a large site shuffles only a few rows.
    """
    rank_window = Window.partitionBy("site_id", "gender").orderBy(
        "next_occurrence", "row_idx"
    )
    wait_micros = unix_micros("next_occurrence") - unix_micros("as_of")
    ranked = meetings.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= limit
    )
    return ranked.withColumn(
        "minutes_until",
        (wait_micros / (SECONDS_PER_MINUTE * MICROS_PER_SECOND)).cast("int"),
    )


def build_coverage_grid(meetings: DataFrame) -> DataFrame:
    """Count meeting starts per site, with 24 rows (one per UTC hour) and one column per UTC weekday."""
    week_hour = floor_div(
        second_of_week(unix_seconds("next_occurrence")), SECONDS_PER_HOUR
    ).cast("int")
    hourly_counts = meetings.groupBy("site_id", week_hour.alias("week_hour")).count()
    counts_by_site = hourly_counts.groupBy("site_id").agg(
        map_from_entries(collect_list(struct("week_hour", "count"))).alias("starts")
    )
    site_hours = counts_by_site.withColumn(
        "utc_hour", explode(sequence(lit(0), lit(23)))
    )
    weekday_cols = (
        zeroifnull(try_element_at("starts", col("utc_hour") + 24 * index)).alias(day)
        for index, day in enumerate(WEEKDAYS)
    )
    return site_hours.select("site_id", "utc_hour", *weekday_cols)


def compute_weekly_gaps(listings: DataFrame) -> DataFrame:
    """Compute the minutes of the week covered by each sheet's listings, and the longest gap in coverage."""
    start = col("week_minute")
    starts = listings.select("sheet_id", start).distinct()
    sheet_window = Window.partitionBy("sheet_id").orderBy(start.asc_nulls_last())
    next_start = coalesce(
        lead(start).over(sheet_window),
        first(start).over(sheet_window) + MINUTES_PER_WEEK,
    )
    gaps = starts.select(
        "sheet_id",
        greatest(next_start - start - MEETING_MINUTES, lit(0)).alias("length"),
        ((start + MEETING_MINUTES) % MINUTES_PER_WEEK).alias("begin"),
    )
    gap_length = col("length")
    gap_start = col("begin")
    return (
        gaps.filter(gap_start.isNotNull())
        .groupBy("sheet_id")
        .agg(
            (MINUTES_PER_WEEK - F.sum(gap_length)).cast("int").alias("covered_minutes"),
            count_if(gap_length > 0).cast("int").alias("gap_count"),
            F.max(gap_length).alias("gap_minutes"),
            max_by(
                gap_start, when(gap_length > 0, struct(gap_length, -gap_start))
            ).alias("gap_start"),
        )
    )


def compute_peak_concurrency(meetings: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent meetings per site and platform, and when it first occurs."""
    group_cols = ("site_id", "platform")
    start_seconds = unix_seconds("next_occurrence")
    overlap_window = (
        Window.partitionBy(*group_cols)
        .orderBy(start_seconds)
        .rangeBetween(1 - MEETING_MINUTES * SECONDS_PER_MINUTE, 0)
    )
    start_counts = meetings.groupBy(*group_cols, "next_occurrence").count()
    concurrency = start_counts.withColumn(
        "running", F.sum("count").over(overlap_window)
    )
    return concurrency.groupBy(*group_cols).agg(
        F.sum("count").alias("meeting_count"),
        F.max("running").alias("peak_count"),
        max_by("next_occurrence", struct("running", -start_seconds)).alias("peak_at"),
    )


def compute_wait_quantiles(meetings: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles, per gender, of the minutes between a site's consecutive distinct starts."""
    start_seconds = unix_seconds("next_occurrence")
    start_window = Window.partitionBy("site_id", "gender").orderBy("next_occurrence")
    wait_minutes = (
        (start_seconds - lag(start_seconds).over(start_window)) / SECONDS_PER_MINUTE
    ).cast("long")
    starts = meetings.select("site_id", "gender", "next_occurrence").distinct()
    probabilities = [percent / 100 for percent in percents]
    wait_stats = (
        starts.withColumn("wait", wait_minutes)
        .groupBy("gender")
        .agg(
            count("wait").alias("wait_count"),
            percentile_approx("wait", probabilities, _QUANTILE_ACCURACY).alias("waits"),
        )
    )
    by_percent = explode(map_from_arrays(lit(list(percents)), "waits"))
    quantiles = wait_stats.select("*", by_percent.alias("percent", "wait_minutes"))
    return quantiles.select("gender", "percent", "wait_count", "wait_minutes")


def build_audience_cube(meetings: DataFrame) -> DataFrame:
    """Compute exact counts for every grouping set of ``timezone``, ``platform`` and ``gender``.

    A cube with two distinct counts would expand each meeting to 24 rows. Meetings are instead
    pre-aggregated to one row per site and one per email address within each combination of all
    three dimensions, and only those rows are cubed.
    """
    dimensions = ("timezone", "platform", "gender")
    stacked_members = stack(
        lit(2), lit(True), col("site_id"), lit(False), col("feedback_email")
    )
    count_exprs = {
        "meeting_count": count("*"),
        "open_count": count_if("open_meeting"),
        "must_contact_count": count_if("must_contact"),
    }
    pre_aggregated = (
        meetings.select("*", stacked_members.alias("is_site", "member"))
        .filter(col("member").isNotNull())
        .groupBy(*dimensions, "is_site", "member")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    grouping_sets = [
        subset for size in range(4) for subset in combinations(dimensions, size)
    ]
    member_cols = ("is_site", "member")
    is_site = col("is_site")
    totals = (
        pre_aggregated.groupingSets(
            [[*subset, *member_cols] for subset in grouping_sets],
            *dimensions,
            *member_cols,
        )
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .groupBy(*dimensions)
        .agg(
            *(F.sum(when(is_site, col(name))).alias(name) for name in count_exprs),
            count_if(is_site).alias("site_count"),
            count_if(~is_site).alias("contact_count"),
        )
    )
    return totals.fillna(ALL_VALUES, list(dimensions)).select(
        *dimensions,
        "meeting_count",
        "site_count",
        "open_count",
        "must_contact_count",
        "contact_count",
    )
