"""Convert one-off sessions to meeting records, merge them into schedules and run data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    octet_length,
    sequence,
    unix_micros,
    unix_seconds,
    when,
)

from weekboard.functions import instants
from weekboard.functions.instants import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    add_seconds,
)
from weekboard.functions.records import LANGUAGE, listing_fields
from weekboard.functions.text import or_empty
from weekboard.operators import schedule
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import get_accepted_listings
from weekboard.operators.sites import flag_long_sheets
from weekboard.settings import DEFAULT_RULES, MEETING_MINUTES, ScheduleRules
from weekboard.sources.programmes import SESSION_KEY

# Placeholder for a missing title or speaker in a session's name.
MISSING_TEXT = "undefined"

_MEETING_DURATION = MEETING_MINUTES * SECONDS_PER_MINUTE
_SLICE_BYTES = 16 << 20
_PROGRAMMES_PER_SLICE = 1_000


def build_session_records(sessions: DataFrame) -> DataFrame:
    """Build one flat meeting record per session. Start times are used as is, never rolled forward."""
    title, speaker = (
        coalesce(name, lit(MISSING_TEXT)) for name in ("title", "speaker")
    )
    return sessions.select(
        *SESSION_KEY,
        "site_id",
        concat("name_prefix", lit(": "), title, lit(", with "), speaker).alias("name"),
        col("starts_at").alias("next_occurrence"),
        lit("zoom").alias("platform"),
        lit(False).alias("must_contact"),
        "meeting_id",
        "password",
        "join_url",
        col("contact").alias("contact_info"),
        lit("").alias("notes"),
        lit(MEETING_MINUTES).alias("duration_minutes"),
        lit(LANGUAGE).alias("language"),
        "fellowship",
        lit(False).alias("open_meeting"),
        lit("ALL").alias("gender"),
    )


def merged_tiebreakers() -> list[Column | str]:
    """Return the sort keys for merged meetings with the same start time: sheet rows first, then sessions."""
    return [asc_nulls_last("row_idx"), *SESSION_KEY]


def build_merged_records(
    sites: DataFrame,
    rows: DataFrame,
    sessions: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Union the flat records of the sites' weekly meetings and sessions, tagged with their ``source``.

    Sites in ``crowded`` are flagged as long regardless of their sheet's size.
    """
    sites = flag_long_sheets(sites, rows, crowded)
    site_columns = [name for name in ("site_id", "is_long") if name in sites.columns]
    meetings = schedule.join_listings_to_sites(
        sites, rows, *schedule.RECORD_CELLS, rules=rules
    )
    weekly_records = schedule.to_meeting_records(meetings, rules).select(
        *site_columns, lit("sheet").alias("source"), "row_idx", *listing_fields(rules)
    )
    session_records = join_skewed(
        build_session_records(sessions), sites.select(*site_columns), ["site_id"]
    )
    session_records = session_records.withColumn("source", lit("programme"))
    return weekly_records.unionByName(session_records, allowMissingColumns=True)


def find_oversized_sites(sites: DataFrame, programmes: DataFrame) -> DataFrame:
    """Return the sites whose programmes are too large to sort in one task, using raw size to avoid parsing."""
    site_sizes = programmes.groupBy("site_id").agg(
        F.sum(octet_length("body")).alias("size")
    )
    return sites.join(
        site_sizes.filter(col("size") > _SLICE_BYTES), "site_id", "left_semi"
    )


def order_merged_records(records: DataFrame) -> DataFrame:
    """Add a per-site ``position`` across both sources to the output of ``build_merged_records``."""
    is_session = col("source") == "programme"
    block = coalesce(
        floor_div(col("row_idx"), schedule.SLICE_ROWS),
        floor_div(col("programme_id"), _PROGRAMMES_PER_SLICE),
    )
    return schedule.order_schedule(
        records, ties=merged_tiebreakers(), tie_cut=[is_session, block]
    ).drop("is_long")


def audit_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row per session and failed data quality check."""
    start = col("starts_at")
    start_micros = unix_micros(start)
    # A channel belongs to a single document, so its sessions fit in one task. When sorted by start
    # time, a session overlaps another if and only if it overlaps an adjacent one.
    channel_window = Window.partitionBy("programme_id", "channel_idx").orderBy(start)
    min_gap_micros = least(
        start_micros - lag(start_micros).over(channel_window),
        lead(start_micros).over(channel_window) - start_micros,
    )
    checks = {
        "bad_start": start.isNull(),
        "outside_event": (start < col("event_start")) | (start >= col("event_end")),
        "no_link": or_empty(col("join_url")) == "",
        "incomplete": (or_empty(col("title")) == "") | (or_empty(col("speaker")) == ""),
    }
    flagged = sessions.withColumns(checks).withColumn(
        "overlap", min_gap_micros < _MEETING_DURATION * MICROS_PER_SECOND
    )
    check_results = flagged.unpivot(
        [*SESSION_KEY, "starts_at"], [*checks, "overlap"], "problem", "applies"
    )
    return check_results.filter("applies").select(*SESSION_KEY, "problem", "starts_at")


def _candidate_local_hours(timestamp: Column, zone: Column) -> Column:
    """Return the wall-clock hours in which a meeting overlapping a session at ``timestamp`` could be listed.

    Near a DST transition, a local time may resolve with the UTC offset from either before or after it.
    """
    utc_offsets = [
        instants.to_local_seconds(sample_ts, zone) - unix_seconds(sample_ts)
        for sample_ts in (
            add_seconds(timestamp, -SECONDS_PER_DAY - _MEETING_DURATION),
            add_seconds(timestamp, _MEETING_DURATION),
        )
    ]
    earliest = unix_seconds(timestamp) - _MEETING_DURATION + least(*utc_offsets)
    latest = unix_seconds(timestamp) + _MEETING_DURATION + greatest(*utc_offsets)
    return sequence(
        floor_div(earliest, SECONDS_PER_HOUR), floor_div(latest, SECONDS_PER_HOUR)
    )


def count_session_overlaps(
    sites: DataFrame,
    rows: DataFrame,
    sessions: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """For each session with a start time, count its site's weekly meetings that overlap it.

    Meetings are pre-aggregated by minute of the week. Each session is then joined on the few hour
    buckets around it, so it matches at most 60 rows per bucket regardless of sheet size.
    """
    slot_counts = (
        get_accepted_listings(rows, "week_minute", rules=rules)
        .groupBy("sheet_id", "week_minute")
        .agg(count("*").alias("meeting_count"), F.min("row_idx").alias("row_idx"))
        .withColumn("week_hour", floor_div(col("week_minute"), 60))
    )
    start, zone = col("starts_at"), col("zone")
    sessions_with_start = sessions.select(*SESSION_KEY, "site_id", start).filter(
        start.isNotNull()
    )
    session_hours = (
        join_skewed(
            sessions_with_start, sites.select("site_id", "sheet_id", zone), ["site_id"]
        )
        .withColumn("wall_hour", explode(_candidate_local_hours(start, zone)))
        .withColumn(
            "week_hour",
            floor_div(
                instants.second_of_week(col("wall_hour") * SECONDS_PER_HOUR),
                SECONDS_PER_HOUR,
            ),
        )
    )
    local_seconds = (
        col("wall_hour") * SECONDS_PER_HOUR
        + col("week_minute") % 60 * SECONDS_PER_MINUTE
    )
    gap_micros = F.abs(
        unix_micros(instants.from_local_seconds(local_seconds, zone))
        - unix_micros(start)
    )
    return (
        join_skewed(session_hours, slot_counts, ["sheet_id", "week_hour"], "left")
        .withColumn("clashes", gap_micros < _MEETING_DURATION * MICROS_PER_SECOND)
        .groupBy(*SESSION_KEY, "site_id", "starts_at")
        .agg(
            F.sum(when(col("clashes"), col("meeting_count")).otherwise(0)).alias(
                "clash_count"
            ),
            F.min(when(col("clashes"), col("row_idx"))).alias("first_row_idx"),
        )
    )
