"""Track changes across the saved versions of each sheet.

Snapshots can be heavily skewed towards one sheet, so nothing here groups by sheet alone: adjacent
versions are matched by version number, and longer ranges are processed in blocks of versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from weekboard.functions.cells import CELL_NAMES
from weekboard.functions.classify import room
from weekboard.functions.grids import count_accepted_listings, digest
from weekboard.functions.instants import floor_div
from weekboard.operators.listings import DISPLAY_CELLS
from weekboard.operators.ordering import with_preceding_extreme
from weekboard.operators.snapshots import (
    number_versions,
    filter_readable,
    snapshot_sort_key,
    get_version_listings,
)
from weekboard.settings import DEFAULT_RULES, ScheduleRules, require_positive

BLOCK_VERSIONS = 4096

_VERSION_KEY = ["sheet_id", "version"]


def _listing_digest() -> Column:
    return digest(array(*CELL_NAMES)).alias("listing")


def _compare_with_previous_version(
    df: DataFrame,
    key: Sequence[str],
    value: Column,
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``value`` per version and ``key``, for that version (``now``) and the previous one (``before``)."""
    version_lag = col("age")
    exploded = df.withColumn("age", explode(lit([0, 1])))
    return exploded.groupBy(
        "sheet_id", (col("version") + version_lag).alias("version"), *key
    ).agg(
        agg_func(when(version_lag == 0, value)).alias("now"),
        agg_func(when(version_lag == 1, value)).alias("before"),
    )


def count_changes(
    snapshots: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count the listings added, removed and kept in each version with a predecessor, compared as multisets."""
    versions = number_versions(snapshots)
    listings = get_version_listings(snapshots, versions, rules).select(
        *_VERSION_KEY, _listing_digest()
    )
    kept_count = least("now", "before")
    count_columns = {
        "added_count": col("now") - kept_count,
        "removed_count": col("before") - kept_count,
        "kept_count": kept_count,
    }
    changes = (
        _compare_with_previous_version(listings, ["listing"], lit(1), F.count)
        .groupBy(*_VERSION_KEY)
        .agg(*(F.sum(count).alias(name) for name, count in count_columns.items()))
    )
    predecessors = versions.select(
        "sheet_id",
        (col("version") + 1).alias("version"),
        col("snapshot_id").alias("previous_snapshot_id"),
    )
    return (
        versions.join(predecessors, _VERSION_KEY)
        .join(changes, _VERSION_KEY, "left")
        .select(
            "snapshot_id",
            "sheet_id",
            "snapshot_ts",
            "previous_snapshot_id",
            *count_columns,
        )
        .fillna(0, list(count_columns))
    )


def _merge_consecutive_runs(runs: DataFrame, bucket: Column) -> DataFrame:
    """Merge a listing's consecutive runs of versions that share the same ``bucket``.

    Uses gaps and islands: the last version minus the running version count is constant within an island.
    """
    group_columns = ("sheet_id", "listing", "within")
    running_window = Window.partitionBy(*group_columns).orderBy("first_version")
    island_id = col("last_version") - F.sum("version_count").over(running_window)
    return (
        runs.withColumn("within", bucket)
        .withColumn("stretch", island_id)
        .groupBy(*group_columns, "stretch")
        .agg(
            F.min("first_version").alias("first_version"),
            F.max("last_version").alias("last_version"),
            F.sum("version_count").alias("version_count"),
            F.min("origin").alias("origin"),
        )
    )


def build_listing_history(
    snapshots: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history: one row per listing and run of consecutive versions, with its validity period."""
    versions = number_versions(snapshots)
    version = col("version")
    first_version = col("first_version")
    last_version = col("last_version")
    single_version_runs = (
        get_version_listings(snapshots, versions, rules)
        .groupBy(*_VERSION_KEY, _listing_digest())
        .agg(F.min(snapshot_sort_key("row_idx", *DISPLAY_CELLS)).alias("origin"))
        .withColumns(
            {"first_version": version, "last_version": version, "version_count": lit(1)}
        )
    )
    block_runs = _merge_consecutive_runs(
        single_version_runs, floor_div(first_version, BLOCK_VERSIONS)
    )
    # Only runs at a block boundary can continue in another block; the rest each get their own bucket.
    at_boundary = (first_version % BLOCK_VERSIONS == 0) | (
        (last_version + 1) % BLOCK_VERSIONS == 0
    )
    runs = _merge_consecutive_runs(
        block_runs, when(at_boundary, 0).otherwise(first_version)
    )
    successors = versions.select(
        "sheet_id",
        (version - 1).alias("last_version"),
        col("snapshot_ts").alias("valid_to"),
    )
    return runs.join(successors, ["sheet_id", "last_version"], "left").select(
        col("origin.snapshot_id").alias("first_snapshot_id"),
        col("origin.row_idx").alias("first_row_idx"),
        "sheet_id",
        *(f"origin.{cell}" for cell in DISPLAY_CELLS),
        col("origin.snapshot_ts").alias("valid_from"),
        "valid_to",
        "version_count",
    )


def find_listing_count_drops(
    snapshots: DataFrame, lookback: int, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the versions whose listing count is below half the maximum of the previous ``lookback`` versions.

    A sheet recovers when its count next rises to at least half that baseline. Each increase is
    exploded into one event per count level it crosses (at most one per listing), so finding the
    recovery is a lookup of the next event at one level instead of a scan over all later versions.
    """
    require_positive(lookback=lookback)
    versions = number_versions(
        filter_readable(snapshots),
        count_accepted_listings(rules).alias("accepted_count"),
    )
    version_lag = col("age")
    count = col("accepted_count")
    baseline = col("baseline_count")
    baselines = (
        versions.withColumn("age", explode(sequence(lit(1), lit(lookback))))
        .groupBy("sheet_id", (col("version") + version_lag).alias("version"))
        .agg(
            F.max(count).alias("baseline_count"),
            min_by(count, version_lag).alias("previous_count"),
        )
    )
    with_baseline = versions.join(baselines, _VERSION_KEY)
    increases = with_baseline.filter(count > col("previous_count")).withColumns(
        {
            "level": explode(sequence(col("previous_count") + 1, count)),
            "rose_at": col("snapshot_ts"),
        }
    )
    drops = with_baseline.filter(count * 2 < baseline).withColumn(
        "level", floor_div(baseline + 1, 2)
    )
    events = increases.unionByName(drops, allowMissingColumns=True)
    version_desc = -col("version")
    with_recovery = with_preceding_extreme(
        events,
        "recovered_at",
        best=F.min,
        value=col("rose_at"),
        group=["sheet_id", "level"],
        order=[version_desc],
        cut=floor_div(version_desc, BLOCK_VERSIONS),
    )
    return with_recovery.filter(col("rose_at").isNull()).select(
        "snapshot_id",
        "sheet_id",
        "snapshot_ts",
        "accepted_count",
        "baseline_count",
        "recovered_at",
    )


def find_room_moves(
    snapshots: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each ``room`` that a meeting has moved from, with the ``next_room`` of the latest such move.

    A meeting has moved if two consecutive versions have the same title in the same row but different rooms.
    """
    versions = number_versions(snapshots)
    listings = get_version_listings(snapshots, versions, rules).select(
        *_VERSION_KEY, "row_idx", "title", room(col("meeting_id")).alias("room")
    )
    room_pairs = _compare_with_previous_version(
        listings.dropna(), ["row_idx", "title"], col("room"), F.max
    )
    moves = room_pairs.filter(col("now") != col("before")).join(versions, _VERSION_KEY)
    return moves.groupBy(col("before").alias("room")).agg(
        max_by("now", snapshot_sort_key("row_idx")).alias("next_room")
    )
