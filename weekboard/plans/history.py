"""Jobs that process sheet snapshot history and the runs that publish it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from weekboard.operators import history, schedule, timer
from weekboard.operators.sites import (
    attach_site,
    flag_long_sheets,
    get_sheet_ids,
    filter_valid_zones,
)
from weekboard.operators.snapshots import versioned_sheet_id, get_versioned_rows
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import DatePartitionedTable, OverwriteTable
from weekboard.sources.tables import read_table, read_tables


def listing_changes(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count the meetings added, removed and kept in each snapshot of a sheet."""
    return history.count_changes(read_table(spark, input_dir, "sheet_snapshots"), rules)


def listing_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``listing_history``: when each listing was added to its sheet, and when it changed or was removed."""
    listing_versions = history.build_listing_history(
        read_table(spark, input_dir, "sheet_snapshots"), rules
    )
    return OverwriteTable(
        spark, resolve_output_folder(spark, output_dir), "listing_history"
    ).replace(listing_versions)


def shrink_guard(
    spark: SparkSession,
    input_dir: str,
    *,
    lookback: int = 5,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Flag snapshots that would remove most of a schedule, and report when the sheet recovered."""
    return history.find_listing_count_drops(
        read_table(spark, input_dir, "sheet_snapshots"), lookback, rules
    )


def publish_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the lag from each snapshot to the next run, and flag snapshots superseded before that run."""
    return timer.measure_lag(
        *read_tables(spark, input_dir, "sheet_snapshots", "run_triggers")
    )


def refresh_plan(
    spark: SparkSession,
    input_dir: str,
    *,
    max_age_hours: int = 12,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Determine which runs must republish each sheet, either after an edit or to roll its dates forward."""
    snapshots, triggers = read_tables(
        spark, input_dir, "sheet_snapshots", "run_triggers"
    )
    return timer.plan_refreshes(snapshots, triggers, max_age_hours, rules)


def daily_schedule_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill each site's schedule as of each day's first run, using only the data available at that time.

    Writes the full schedules to ``schedule_archive``, for all dates or only ``run_date``; other date
    partitions are left unchanged. Returns one summary row per site and run.
    """
    sites, rows, snapshots, triggers = read_tables(
        spark, input_dir, "sites", "sheet_rows", "sheet_snapshots", "run_triggers"
    )
    runs = timer.get_daily_runs(triggers)
    runs = staged(
        runs if run_date is None else runs.filter(col("run_date") == run_date)
    )
    run_snapshots = timer.get_snapshots_as_of_runs(snapshots, get_sheet_ids(rows), runs)
    site_runs = attach_site(
        run_snapshots,
        filter_valid_zones(sites, rules).select("site_id", "sheet_id", "zone"),
    )
    site_runs = staged(site_runs.withColumn("sheet_id", versioned_sheet_id()))
    versioned_rows = get_versioned_rows(rows, snapshots, site_runs)
    meetings = schedule.build_multi_run_schedules(
        flag_long_sheets(site_runs, versioned_rows), versioned_rows, rules
    )
    archived = DatePartitionedTable(
        spark, resolve_output_folder(spark, output_dir), "schedule_archive"
    ).replace_dates(
        meetings.select(
            "run_date",
            "site_id",
            "as_of",
            "position",
            "row_idx",
            *schedule.SCHEDULE_FIELDS,
        ),
        [run["run_date"] for run in runs.collect()],
    )

    summaries = archived.groupBy("site_id", "as_of").agg(
        count("*").alias("meeting_count"),
        F.min("next_occurrence").alias("first_start"),
        F.max("next_occurrence").alias("last_start"),
    )
    all_site_runs = site_runs.select("site_id", "as_of", "snapshot_id")
    return all_site_runs.join(summaries, ["site_id", "as_of"], "left").fillna(
        0, ["meeting_count"]
    )
