"""Jobs that build the sites' schedules as tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weekboard.concurrency import run_concurrently
from weekboard.functions.records import flat_record_columns, nested_record
from weekboard.operators import schedule
from weekboard.operators.listings import rejected_listings
from weekboard.operators.schedule import RECORD_CELLS
from weekboard.operators.sites import (
    get_sheet_ids,
    get_sites_as_of,
    filter_sites_with_sheet,
)
from weekboard.plans.ingest import cells_to_rows, sheet_scan_csv
from weekboard.plans.inputs import read_sites_and_rows
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_AS_OF, DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.tables import read_table


def generate_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each site's ordered schedule for the coming week from its sheet.

    Writes and returns the ``schedule`` table. Invalid rows and sites with an invalid time zone are excluded.
    """
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    table = OverwriteTable(spark, resolve_output_folder(spark, output_dir), "schedule")
    return table.replace(schedule.build_weekly_schedule(sites, rows, rules))


def schedule_from_csv_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build ordered site schedules from CSV sheet exports.

    Only sheets with a valid file are upserted; all others keep their existing rows in ``schedule``
    and ``rejected_listings``. Malformed files are recorded in ``quarantined_files``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sites = get_sites_as_of(read_table(spark, input_dir, "sites"), as_of, rules)
    rows = sheet_scan_csv(spark, input_dir, output_path, csv_dir=csv_dir)
    sheet_ids = get_sheet_ids(rows)
    meetings = schedule.build_weekly_schedule(sites, rows, rules)
    rejected_rows = rejected_listings(rows, rules)
    rebuilt_sites = filter_sites_with_sheet(sites, sheet_ids)
    stored_schedule, _ = run_concurrently(
        spark,
        lambda: OverwriteTable(spark, output_path, "schedule").upsert(
            meetings, ["site_id"], rebuilt_sites
        ),
        lambda: OverwriteTable(spark, output_path, "rejected_listings").upsert(
            rejected_rows, ["sheet_id"], sheet_ids
        ),
    )
    return stored_schedule


def schedule_from_cells(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build ordered site schedules from a cell-level export in which cells may be missing.

    Writes ``schedule`` and ``rejected_listings``, and returns ``schedule``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sites = get_sites_as_of(read_table(spark, input_dir, "sites"), as_of, rules)
    rows = staged(cells_to_rows(spark, input_dir))
    meetings = schedule.build_weekly_schedule(sites, rows, rules)
    rejected_rows = rejected_listings(rows, rules)
    stored_schedule, _ = run_concurrently(
        spark,
        lambda: OverwriteTable(spark, output_path, "schedule").replace(meetings),
        lambda: OverwriteTable(spark, output_path, "rejected_listings").replace(
            rejected_rows
        ),
    )
    return stored_schedule


def next_occurrence(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute each weekly meeting's start time in the current local week, and its next occurrence."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    meetings = schedule.build_site_meetings(sites, rows, rules=rules)
    return meetings.select("site_id", "row_idx", "anchor", "next_occurrence")


def meeting_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the full record for every meeting of every site.

    Writes the records to the ``meetings`` table in their published, nested schema and returns them flattened.
    """
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    flat_records = schedule.to_meeting_records(
        schedule.build_site_meetings(sites, rows, *RECORD_CELLS, rules=rules), rules
    )
    nested_records = flat_records.withColumn("meeting", nested_record()).select(
        "site_id", "row_idx", "meeting.*"
    )
    stored_records = OverwriteTable(
        spark, resolve_output_folder(spark, output_dir), "meetings"
    ).replace(nested_records)
    return stored_records.select("site_id", "row_idx", *flat_record_columns())


def meeting_json(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Serialise every meeting to the exact JSON format that the sites' pages consume."""
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    meetings = schedule.build_ordered_meetings(sites, rows, *RECORD_CELLS, rules=rules)
    json_records = schedule.with_json(schedule.to_meeting_records(meetings, rules))
    return json_records.select("site_id", "position", "json_text")
