"""Jobs that validate and classify individual listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekboard.concurrency import run_concurrently
from weekboard.functions import classify
from weekboard.functions.cells import CELL_NAMES
from weekboard.operators.listings import (
    LISTING_KEY,
    RECURRENCE_COLUMNS,
    get_accepted_listings,
    get_all_listings,
    rejected_listings,
)
from weekboard.operators.sites import attach_site, flag_long_sheets, with_default_zone
from weekboard.scratch import resolve_output_folder
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.tables import read_table, read_tables


def site_listings(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Drop header and footer rows, map cells to named columns, and join each listing to its site and time zone."""
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    sites = flag_long_sheets(with_default_zone(sites, rules), rows)
    listings = attach_site(get_all_listings(rows, *CELL_NAMES, rules=rules), sites)
    return listings.select("site_id", "row_idx", "sheet_id", "timezone", *CELL_NAMES)


def quarantine_listings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine listings that can't be published, each with its rejection reason.

    Writes the ``accepted_listings`` and ``rejected_listings`` tables, and returns the latter.
    """
    output = resolve_output_folder(spark, output_dir)
    rows = read_table(spark, input_dir, "sheet_rows")
    accepted = get_accepted_listings(rows, *CELL_NAMES, rules=rules)
    rejected = rejected_listings(rows, rules)
    quarantined, _ = run_concurrently(
        spark,
        lambda: OverwriteTable(spark, output, "rejected_listings").replace(rejected),
        lambda: OverwriteTable(spark, output, "accepted_listings").replace(accepted),
    )
    return quarantined


def classify_platform(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each listing's platform from its join URL, and flag listings without a link."""
    listings = get_all_listings(
        read_table(spark, input_dir, "sheet_rows"), "join_url", rules=rules
    )
    join_url = col("join_url")
    return listings.select(
        *LISTING_KEY,
        classify.platform(join_url).alias("platform"),
        classify.requires_contact(join_url).alias("must_contact"),
    )


def classify_audience(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Derive each meeting's audience gender, and whether it is open to guests, from its title."""
    listings = get_all_listings(
        read_table(spark, input_dir, "sheet_rows"), "title", rules=rules
    )
    title = col("title")
    return listings.select(
        *LISTING_KEY,
        classify.gender(title).alias("gender"),
        classify.gender(title, whole_words=True).alias("gender_whole_words"),
        classify.open_meeting(title).alias("open_meeting"),
    )


def extract_contact_email(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the first email address from each listing's contact field, including spelled-out addresses."""
    listings = get_all_listings(
        read_table(spark, input_dir, "sheet_rows"), "contact", rules=rules
    )
    email = classify.feedback_email(col("contact"))
    return listings.select(*LISTING_KEY, email.alias("feedback_email"))


def normalize_recurrence(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Parse free-text day names and 12-hour times into weekday, hour and minute."""
    return get_all_listings(
        read_table(spark, input_dir, "sheet_rows"), *RECURRENCE_COLUMNS, rules=rules
    )
