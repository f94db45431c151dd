"""Analyze online rooms across sheets and sites: directory entries, double bookings, passwords and organisers.

Room keys can be heavily skewed, so listings are never self-joined on room. Instead, they are
aggregated per room and the counts are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from weekboard.functions.instants import SECONDS_PER_MINUTE
from weekboard.operators.graphs import connected_components
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import LISTING_KEY
from weekboard.operators.ordering import with_row_number, with_range_slices
from weekboard.scratch import staged
from weekboard.settings import MEETING_MINUTES

# 2^14 registers give a standard error of 0.8% in about 8 kB.
_SKETCH_BITS = 14


def build_room_directory(meetings: DataFrame) -> DataFrame:
    """Return one numbered entry per room and start time across all sites.

    Each meeting without a room gets its own entry.
    """
    fallback_key = when(col("room").isNull(), struct("site_id", "row_idx"))
    entries = meetings.groupBy(
        "next_occurrence", "room", fallback_key.alias("own_key")
    ).agg(
        F.min(struct("site_id", "row_idx", "name")).alias("first"),
        count("*").alias("listing_count"),
        count_distinct("site_id").alias("site_count"),
    )
    entries = entries.select(
        "next_occurrence", "room", "first.*", "listing_count", "site_count"
    )
    sort_columns = ("next_occurrence", "site_id", "row_idx")
    numbered = with_row_number(
        with_range_slices(entries, *sort_columns),
        "position",
        [],
        sort_columns,
        [col("slice")],
    )
    return numbered.select("position", *entries.columns)


def _with_overlap_count(
    meetings: DataFrame,
    candidates: DataFrame,
    output_column: str,
    *partition_columns: str,
) -> DataFrame:
    """Add the number of ``candidates`` that overlap each meeting and match it on ``partition_columns``."""
    join_key = [*partition_columns, "next_occurrence"]
    max_offset_seconds = MEETING_MINUTES * SECONDS_PER_MINUTE - 1
    window = Window.partitionBy(*partition_columns).orderBy(
        unix_seconds("next_occurrence")
    )
    overlap_count = F.sum("count").over(
        window.rangeBetween(-max_offset_seconds, max_offset_seconds)
    )
    return join_skewed(
        meetings,
        candidates.groupBy(*join_key)
        .count()
        .select(*join_key, overlap_count.alias(output_column)),
        join_key,
    )


def find_double_bookings(meetings: DataFrame) -> DataFrame:
    """Return meetings that overlap a meeting with a different name in the same room.

    The conflict count is all overlapping meetings minus those with the same name. Subtracting the
    conflicts within the meeting's own site gives the count on other sites.
    """
    key_columns = ("site_id", "row_idx", "room", "next_occurrence")
    bookings = staged(
        meetings.select(*key_columns, "name").filter(col("room").isNotNull())
    )
    room_flags = bookings.groupBy("room").agg(
        (F.min("name") != F.max("name")).alias("is_shared")
    )
    shared_bookings = staged(
        join_skewed(bookings, room_flags.filter("is_shared").select("room"), ["room"])
    )
    overlap_counts = shared_bookings
    for output_column, partition_columns in {
        "all": ("room",),
        "same_name": ("room", "name"),
        "same_site": ("room", "site_id"),
        "same_site_and_name": ("room", "site_id", "name"),
    }.items():
        overlap_counts = _with_overlap_count(
            overlap_counts, shared_bookings, output_column, *partition_columns
        )
    conflicts = col("all") - col("same_name")
    same_site_conflicts = col("same_site") - col("same_site_and_name")
    return overlap_counts.filter(conflicts > 0).select(
        *key_columns,
        conflicts.alias("conflict_count"),
        (conflicts - same_site_conflicts).alias("other_site_count"),
    )


def find_connection_mismatches(listings: DataFrame) -> DataFrame:
    """Return listings whose ``link_room`` differs from their ``room``, or whose room has multiple passwords."""
    room_listings = listings.filter(col("room").isNotNull())
    password_counts = room_listings.groupBy("room").agg(
        count_distinct("password").alias("password_count")
    )
    link_differs = coalesce(col("link_room") != col("room"), lit(False))
    check_results = join_skewed(room_listings, password_counts, ["room"]).select(
        *LISTING_KEY,
        "room",
        "link_room",
        link_differs.alias("link_differs"),
        "password_count",
    )
    return check_results.filter(col("link_differs") | (col("password_count") > 1))


def group_by_organiser(listings: DataFrame) -> DataFrame:
    """Group listings into connected components linked by a shared ``room`` or ``address``.

    Rooms and addresses are the graph's nodes and each listing adds at most one edge, so a heavily
    used room doesn't generate pairs of listings.
    """
    listings = staged(listings)
    components = connected_components(
        listings.select("room", "address").dropna().distinct()
    )
    # Rooms are digits, addresses contain an "@" and neither contains a colon, so node ids can't collide.
    node_id = coalesce("room", "address", concat_ws(":", "row_idx", "sheet_id"))
    members = join_skewed(
        listings.withColumn("node", node_id), components, ["node"], "left"
    )
    members = staged(
        members.select(*LISTING_KEY, coalesce("component", "node").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min(struct(*LISTING_KEY)).alias("first"),
        count("*").alias("group_size"),
        count_distinct("sheet_id").alias("sheet_count"),
    )
    return join_skewed(members, groups, ["component"]).select(
        *LISTING_KEY,
        col("first.sheet_id").alias("group_sheet_id"),
        col("first.row_idx").alias("group_row_idx"),
        "group_size",
        "sheet_count",
    )


def build_daily_room_sketches(saved_listings: DataFrame) -> DataFrame:
    """Count listings with a ``room`` and build a HyperLogLog sketch of the rooms for each ``save_date``."""
    return saved_listings.groupBy("save_date").agg(
        count("room").alias("listing_count"),
        hll_sketch_agg("room", _SKETCH_BITS).alias("rooms"),
    )


def estimate_trailing_room_counts(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct rooms for each date with a sketch and for the ``days``-day window ending on it."""
    is_window_end = col("age") == 0
    day_offsets = explode(sequence(lit(0), lit(days - 1)))
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("save_date", "age").alias("save_date"))
        .agg(
            F.max(when(is_window_end, col("listing_count"))).alias("listing_count"),
            F.max(when(is_window_end, hll_sketch_estimate("rooms"))).alias("day_rooms"),
            hll_sketch_estimate(hll_union_agg("rooms")).alias("week_rooms"),
        )
        .filter(col("listing_count").isNotNull())
    )
