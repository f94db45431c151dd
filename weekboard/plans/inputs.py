"""Input readers shared by multiple jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from weekboard.functions.instants import timestamp_literal
from weekboard.operators.sites import get_sheet_ids, get_sites_as_of, with_status
from weekboard.settings import ScheduleRules
from weekboard.sources.programmes import flatten_sessions, parse_programmes
from weekboard.sources.tables import read_repartitioned_table, read_tables
from weekboard.sources.templates import read_templates


def read_sites_and_rows(
    spark: SparkSession, input_dir: str, as_of: datetime, rules: ScheduleRules
) -> tuple[DataFrame, DataFrame]:
    """Read the schedule inputs: sites with a valid time zone at ``as_of``, and the sheet rows."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    return get_sites_as_of(sites, as_of, rules), rows


def read_site_inputs(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime,
    templates_dir: str | None,
    rules: ScheduleRules,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the publishing inputs: all sites with their status at ``as_of``, the sheet rows and the templates."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    templates = read_templates(spark, input_dir, templates_dir)
    sites_with_status = with_status(
        sites.withColumn("as_of", timestamp_literal(as_of)),
        get_sheet_ids(rows),
        templates,
        rules,
    )
    return sites_with_status, rows, templates


def read_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the sessions of all programmes that parse successfully."""
    return flatten_sessions(
        parse_programmes(read_repartitioned_table(spark, input_dir, "programmes"))
    )
