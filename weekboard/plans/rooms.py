"""Reports on online meeting rooms and their organisers, across all sheets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekboard.functions.classify import feedback_email, extract_room_id, room
from weekboard.functions.instants import utc_date
from weekboard.functions.text import null_if_empty, trim_whitespace
from weekboard.operators import rooms
from weekboard.operators.graphs import resolve_chains
from weekboard.operators.history import find_room_moves
from weekboard.operators.listings import (
    LISTING_KEY,
    get_accepted_listings,
    parse_listing_rows,
)
from weekboard.operators.schedule import dated_meetings, with_record_fields
from weekboard.operators.snapshots import explode_grid
from weekboard.plans.inputs import read_sites_and_rows
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_AS_OF, DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.tables import read_table


def _load_meetings_with_rooms(
    spark: SparkSession, input_dir: str, as_of: datetime, rules: ScheduleRules
) -> DataFrame:
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    meetings = dated_meetings(sites, rows, "title", "meeting_id", rules=rules)
    return with_record_fields(meetings, "name", rules=rules).withColumn(
        "room", room(col("meeting_id"))
    )


def combined_directory(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge all schedules into the ordered ``directory`` table, deduplicating shared meetings."""
    entries = rooms.build_room_directory(
        _load_meetings_with_rooms(spark, input_dir, as_of, rules)
    )
    return OverwriteTable(
        spark, resolve_output_folder(spark, output_dir), "directory"
    ).replace(entries)


def room_conflicts(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Find double bookings across all sites: differently named meetings that overlap in the same room."""
    return rooms.find_double_bookings(
        _load_meetings_with_rooms(spark, input_dir, as_of, rules)
    )


def connection_mismatches(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Find listings that may prevent visitors from joining: mismatched room links or conflicting passwords."""
    rows = read_table(spark, input_dir, "sheet_rows")
    listings = get_accepted_listings(
        rows, "meeting_id", "join_url", "password", rules=rules
    ).select(
        *LISTING_KEY,
        room(col("meeting_id")).alias("room"),
        extract_room_id(col("join_url")).alias("link_room"),
        null_if_empty(trim_whitespace(col("password"))).alias("password"),
    )
    return rooms.find_connection_mismatches(listings)


def organiser_groups(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Group listings by organiser, linking those that share a room or contact address."""
    rows = read_table(spark, input_dir, "sheet_rows")
    listings = get_accepted_listings(rows, "meeting_id", "contact", rules=rules).select(
        *LISTING_KEY,
        room(col("meeting_id")).alias("room"),
        feedback_email(col("contact")).alias("address"),
    )
    return rooms.group_by_organiser(listings)


def room_successors(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve chains of room changes to map each outdated room id to the current one."""
    room_moves = staged(
        find_room_moves(read_table(spark, input_dir, "sheet_snapshots"), rules)
    )
    return room_moves.join(
        resolve_chains(room_moves).toDF("room", "final_room", "hops"), "room"
    )


def approx_distinct_rooms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the number of distinct rooms in sheet snapshots per day and over the trailing week.

    The ``room_sketches`` table stores one HyperLogLog sketch per day; merge them with
    ``hll_union_agg`` to cover any date range.
    """
    snapshots = (
        read_table(spark, input_dir, "sheet_snapshots").drop("received_at").distinct()
    )
    snapshot_rooms = parse_listing_rows(explode_grid(snapshots), rules).select(
        utc_date(col("snapshot_ts")).alias("save_date"),
        room(col("meeting_id")).alias("room"),
    )
    sketches = rooms.build_daily_room_sketches(snapshot_rooms).filter(
        col("listing_count") > 0
    )
    stored_sketches = OverwriteTable(
        spark, resolve_output_folder(spark, output_dir), "room_sketches"
    ).replace(sketches)
    return rooms.estimate_trailing_room_counts(stored_sketches, days=7)
