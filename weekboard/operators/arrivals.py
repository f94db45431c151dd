"""Batch transformations for the snapshot streams: sessionization and publish decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from weekboard.functions.instants import (
    SECONDS_PER_MINUTE,
    time_bucket_index,
    add_seconds,
)
from weekboard.operators.ordering import with_preceding_extreme, with_range_slices
from weekboard.operators.snapshots import snapshot_sort_key

ARRIVAL_ORDER = ("received_at", "snapshot_id")


def to_single_save_sessions(snapshots: DataFrame) -> DataFrame:
    """Convert each snapshot to an editing session containing a single save."""
    return snapshots.select(
        "sheet_id",
        col("snapshot_ts").alias("first_save"),
        col("snapshot_ts").alias("last_save"),
        lit(1).cast("long").alias("save_count"),
        col("snapshot_id").alias("last_snapshot_id"),
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    grouped = sessions.withColumn("together", group_key).groupBy("sheet_id", "together")
    return grouped.agg(
        F.min("first_save").alias("first_save"),
        F.max("last_save").alias("last_save"),
        F.sum("save_count").alias("save_count"),
        max_by("last_snapshot_id", struct("last_save", "last_snapshot_id")).alias(
            "last_snapshot_id"
        ),
    ).drop("together")


def merge_sessions(sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each sheet's sessions that are at most ``gap_minutes`` apart.

    Sessions that start in the same time bucket of that length always merge. Pre-aggregating them
    limits the window to one row per bucket, regardless of how often a sheet is saved.
    """
    gap_seconds = gap_minutes * SECONDS_PER_MINUTE
    bucketed = _aggregate_sessions(
        sessions, time_bucket_index(col("first_save"), gap_seconds)
    )
    sheet_window = Window.partitionBy("sheet_id").orderBy("first_save")
    previous_last_save = F.max("last_save").over(
        sheet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "is_new", col("first_save") > add_seconds(previous_last_save, gap_seconds)
    )
    return _aggregate_sessions(flagged, count_if("is_new").over(sheet_window))


def classify_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add the ``current_snapshot_id`` at arrival time and a publish ``decision`` to deduplicated arrivals.

    ``content`` is a digest of an arrival's listings, or null if it is unreadable.
    """
    content = col("content")
    current = col("current")
    with_current = with_preceding_extreme(
        with_range_slices(arrivals, "sheet_id", *ARRIVAL_ORDER),
        "current",
        best=F.max,
        value=when(content.isNotNull(), snapshot_sort_key(content)),
        group=["sheet_id"],
        order=ARRIVAL_ORDER,
        cut=col("slice"),
    )
    decision = (
        when(content.isNull(), "unreadable")
        .when(current > snapshot_sort_key(content), "stale")
        .when(current["content"] == content, "unchanged")
        .otherwise("publish")
    )
    return with_current.select(
        *arrivals.columns,
        current["snapshot_id"].alias("current_snapshot_id"),
        decision.alias("decision"),
    )
