"""Jobs that process event programmes and their one-off sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weekboard.operators import programmes
from weekboard.operators.sites import (
    get_sheet_ids,
    filter_sites_with_sheet,
    filter_valid_zones,
)
from weekboard.plans.inputs import read_sessions, read_sites_and_rows
from weekboard.scratch import resolve_output_folder
from weekboard.settings import DEFAULT_AS_OF, DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.programmes import SESSION_KEY
from weekboard.sources.tables import read_table, read_tables


def programme_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each session of an event programme into a meeting record."""
    return programmes.build_session_records(read_sessions(spark, input_dir))


def merge_programme(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge programme sessions and weekly meetings into a single ordered schedule per site.

    The full records are written to the ``merged_schedule`` table.
    """
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    oversized_sites = programmes.find_oversized_sites(
        sites, read_table(spark, input_dir, "programmes")
    )
    sites = filter_sites_with_sheet(sites, get_sheet_ids(rows))
    sessions = read_sessions(spark, input_dir)
    merged = programmes.order_merged_records(
        programmes.build_merged_records(
            sites, rows, sessions, rules, crowded=oversized_sites
        )
    )
    stored = OverwriteTable(
        spark, resolve_output_folder(spark, output_dir), "merged_schedule"
    ).replace(merged)
    return stored.select(
        "site_id",
        "position",
        "source",
        "row_idx",
        *SESSION_KEY,
        "name",
        "next_occurrence",
        "platform",
    )


def programme_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit programmes for outlier start times, overlaps and missing details before they are merged."""
    return programmes.audit_sessions(read_sessions(spark, input_dir))


def programme_clashes(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count the recurring meetings at the same site that overlap each one-off session."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    sessions = read_sessions(spark, input_dir)
    return programmes.count_session_overlaps(
        filter_valid_zones(sites, rules), rows, sessions, rules
    )
