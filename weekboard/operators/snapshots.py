"""Full-sheet snapshots: exploding grids into rows, ordering versions and selecting the latest per sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from weekboard.functions.grids import grid_row_count
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import parse_listing_rows
from weekboard.operators.ordering import with_row_number, with_range_slices
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules

VERSION_COLUMNS = ("sheet_id", "snapshot_ts", "snapshot_id")
VERSION_SCHEMA = "sheet_id STRING, snapshot_ts TIMESTAMP, snapshot_id BIGINT"
ROW_COLUMNS = ("sheet_id", "row_idx", "row_count", "cells")


def snapshot_sort_key(*payload: Column | str) -> Column:
    """Return a struct that sorts snapshots from oldest to newest, with optional ``payload`` columns."""
    return struct("snapshot_ts", "snapshot_id", *payload)


def filter_readable(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that have a grid. A null grid indicates a deleted or locked sheet."""
    return snapshots.filter(col("grid").isNotNull())


def get_latest_snapshots(
    snapshots: DataFrame, tiebreaker: str = "snapshot_id"
) -> DataFrame:
    """Return the latest snapshot of each sheet.

    With partial aggregation, each task shuffles one row per sheet, so frequently saved sheets stay cheap.
    """
    latest = max_by(struct(*snapshots.columns), struct("snapshot_ts", tiebreaker))
    return snapshots.groupBy("sheet_id").agg(latest.alias("winner")).select("winner.*")


def filter_newer_snapshots(
    snapshots: DataFrame, applied_versions: DataFrame
) -> DataFrame:
    """Return snapshots newer than their sheet's entry in ``applied_versions``, or whose sheet has no entry."""
    joined = snapshots.join(
        applied_versions.select("sheet_id", snapshot_sort_key().alias("known")),
        "sheet_id",
        "left",
    )
    return joined.filter(
        col("known").isNull() | (snapshot_sort_key() > col("known"))
    ).drop("known")


def explode_grid(snapshots: DataFrame) -> DataFrame:
    """Explode each ``grid`` into rows with ``row_idx``, ``row_count`` and ``cells``."""
    snapshots_with_count = snapshots.withColumn("row_count", grid_row_count())
    rows = snapshots_with_count.select(
        "*", posexplode("grid").alias("row_idx", "cells")
    ).drop("grid")
    return rows.withColumn("row_idx", col("row_idx").cast("long"))


def replace_sheets(rows: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Replace all rows of the sheets in ``latest_snapshots`` (one snapshot per sheet) with their grid rows."""
    return exclude_sheets(rows, latest_snapshots).unionByName(
        explode_grid(latest_snapshots).select(*rows.columns)
    )


def exclude_sheets(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the rows whose sheet is not in ``sheets``, which must have one row per sheet."""
    return join_skewed(rows, sheets.select("sheet_id"), ["sheet_id"], "left_anti")


def versioned_sheet_id() -> Column:
    """Return a composite id for one version of a sheet, so that all versions can be scheduled together."""
    parts = (
        coalesce(col(name).cast("string"), lit("null"))
        for name in ("snapshot_id", "sheet_id")
    )
    return concat_ws(":", *parts)


def get_versioned_rows(
    rows: DataFrame, snapshots: DataFrame, requested_versions: DataFrame
) -> DataFrame:
    """Return the rows of the requested (sheet, snapshot) pairs, with ``versioned_sheet_id`` as the sheet id.

    A null snapshot id refers to the sheet as downloaded. Snapshots are deduplicated before grids are exploded.
    """
    # Materialize the ids so Spark knows their size and can broadcast them, avoiding a shuffle of unused grids.
    selected = snapshots.join(
        staged(requested_versions.select("snapshot_id").distinct()),
        "snapshot_id",
        "left_semi",
    )
    selected = staged(
        explode_grid(selected.dropDuplicates(["snapshot_id"])).select(
            *ROW_COLUMNS, "snapshot_id"
        )
    )
    versioned_rows = rows.unionByName(selected, allowMissingColumns=True)
    return versioned_rows.withColumn("sheet_id", versioned_sheet_id()).select(
        *ROW_COLUMNS
    )


def label_retention(snapshots: DataFrame, cutoff: Column) -> DataFrame:
    """Return each distinct snapshot's ``sheet_id``, ``snapshot_id`` and ``kept_as`` (null if it can be deleted).

    Snapshots received after the cutoff are ``recent``. Of a sheet's other snapshots, the latest readable one
    is its ``base``, and the latest overall is kept as a ``gone`` tombstone if it is unreadable.
    """
    flags = {
        "is_old": col("received_at") <= cutoff,
        "is_readable": col("grid").isNotNull(),
    }
    versions = snapshots.withColumns(flags).select(*VERSION_COLUMNS, *flags).distinct()
    latest_at_cutoff = (
        versions.filter("is_old")
        .groupBy("sheet_id")
        .agg(
            F.max(when(col("is_readable"), snapshot_sort_key())).alias("base"),
            F.max(snapshot_sort_key()).alias("last"),
        )
    )
    retention_label = (
        when(~col("is_old"), "recent")
        .when(snapshot_sort_key() == col("base"), "base")
        .when(snapshot_sort_key() == col("last"), "gone")
    )
    joined = join_skewed(versions, latest_at_cutoff, ["sheet_id"], "left")
    return joined.select("sheet_id", "snapshot_id", retention_label.alias("kept_as"))


def number_versions(snapshots: DataFrame, *summary_columns: Column) -> DataFrame:
    """Materialize one row per distinct snapshot, with a ``version`` numbered from 1 within its sheet.

    Consecutive versions can then be matched with an equi-join, so no downstream step needs a window
    over all the snapshots of a frequently saved sheet.
    """
    distinct_snapshots = snapshots.select(*VERSION_COLUMNS, *summary_columns).distinct()
    sliced = with_range_slices(distinct_snapshots, *VERSION_COLUMNS)
    numbered = with_row_number(
        sliced, "version", ["sheet_id"], VERSION_COLUMNS[1:], [col("slice")]
    )
    return staged(numbered.drop("slice"))


def get_version_listings(
    snapshots: DataFrame, versions: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the accepted listings of every numbered version, with their cells parsed."""
    grids = snapshots.select("snapshot_id", "row_count", "grid").distinct()
    return parse_listing_rows(
        explode_grid(grids.join(versions, "snapshot_id")), rules
    ).filter("accepted")
