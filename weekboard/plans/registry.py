"""Jobs that validate the site registry against the sheets and templates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weekboard.functions.instants import timestamp_literal
from weekboard.operators.registry import (
    count_site_rows,
    find_unused_inputs,
    suggest_fixes,
    summarise_run,
)
from weekboard.operators.sites import get_sheet_ids, with_status
from weekboard.operators.stored_files import pivot_site_files
from weekboard.plans.publishing import rebuild_all
from weekboard.scratch import resolve_output_folder
from weekboard.settings import DEFAULT_AS_OF, DEFAULT_RULES, ScheduleRules
from weekboard.sinks.failures import write_failures
from weekboard.sinks.store import SiteStore
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.tables import read_table, read_tables
from weekboard.sources.templates import read_templates

_STATUS_SCHEMA = "site_id STRING, sheet_id STRING, status STRING, as_of TIMESTAMP"


def site_status(
    spark: SparkSession,
    input_dir: str,
    *,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each registered site can be published and, if not, why."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    templates = read_templates(spark, input_dir, templates_dir)
    sites_with_status = with_status(sites, get_sheet_ids(rows), templates, rules)
    return sites_with_status.select("site_id", "site_name", "status")


def site_counts(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count raw, rejected and published rows per site."""
    return count_site_rows(*read_tables(spark, input_dir, "sites", "sheet_rows"), rules)


def unused_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sheets and template files that no site references, to surface registry errors."""
    return find_unused_inputs(
        *read_tables(spark, input_dir, "sites", "sheet_rows", "templates")
    )


def run_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_start: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Summarise the outcome of a rebuild, with one row per status, for notifications or alerts.

    Reads the output of the ``run_start`` run from ``output_dir`` without modifying it. ``run_state``
    is ``finished``, ``stopped`` or ``not_started``. If ``output_dir`` is omitted, performs a dry run
    in scratch space to preview the outcome of a real rebuild.
    """
    output_path = resolve_output_folder(spark, output_dir)
    run_start_ts = timestamp_literal(run_start)
    if output_dir is None:
        rebuild_all(spark, input_dir, output_path, as_of=run_start)
    store = SiteStore(spark, output_path)
    stored_status = (
        OverwriteTable(spark, output_path, "site_status", _STATUS_SCHEMA)
        .read()
        .filter(col("as_of") == run_start_ts)
    )
    summary = summarise_run(
        read_table(spark, input_dir, "sites"),
        stored_status,
        pivot_site_files(
            store.manifest.read().filter(col("modified_at") >= run_start_ts),
            "meeting_count",
        ),
        write_failures(spark, output_path)
        .read()
        .filter(col("modified_at") == run_start_ts),
        OverwriteTable(
            spark, output_path, "rejected_listings", "sheet_id STRING"
        ).read(),
    )
    run_state = (
        "finished"
        if store.has_finished(run_start)
        else "not_started" if stored_status.isEmpty() else "stopped"
    )
    return summary.select(lit(run_state).alias("run_state"), "*")


def registry_fixes(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Suggest corrections for mistyped time zones and sheet ids that prevent sites from being published."""
    return suggest_fixes(*read_tables(spark, input_dir, "sites", "sheet_rows"), rules)
