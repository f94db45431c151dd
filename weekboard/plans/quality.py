"""Data quality reports that help editors fix their sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekboard.operators import contacts, quality
from weekboard.operators.repairs import propose_repairs
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sources.tables import read_table, read_tables


def audit_listings(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count the listings per site that pass each quality check on ids, passwords, titles and links."""
    return quality.count_quality_checks(
        *read_tables(spark, input_dir, "sites", "sheet_rows"), rules
    )


def meeting_series(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Group listings that repeat on several weekdays into one series with its days."""
    return quality.group_weekly_series(
        read_table(spark, input_dir, "sheet_rows"), rules
    )


def duplicate_listings(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate rows that would publish the same meeting twice on one site."""
    return quality.find_duplicates(read_table(spark, input_dir, "sheet_rows"), rules)


def unreadable_values(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """List the day and time values that can't be parsed, to help decide which aliases to add."""
    return quality.find_unparseable_day_times(
        read_table(spark, input_dir, "sheet_rows"), rules
    )


def margin_losses(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Find valid meetings that are silently dropped because they are in header or footer rows."""
    return quality.find_header_footer_meetings(
        read_table(spark, input_dir, "sheet_rows"), rules
    )


def shifted_columns(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Detect sheets with inserted or swapped columns, which break positional parsing."""
    return quality.find_shifted_columns(
        read_table(spark, input_dir, "sheet_rows"), rules
    )


def repair_free_text_schedules(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Propose days and times for free text such as 'Mon-Fri', 'Noon' or '7ish', for editors to confirm."""
    return propose_repairs(read_table(spark, input_dir, "sheet_rows"), rules)


def contact_fix_digest(
    spark: SparkSession, input_dir: str, *, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Report the number of rejected listings and the main rejection reason per contact address."""
    return contacts.summarise_rejections(
        read_table(spark, input_dir, "sheet_rows"), rules
    )


def frequent_contacts(
    spark: SparkSession,
    input_dir: str,
    *,
    one_in: int = 500,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the contact addresses that appear in at least ``1 / one_in`` of all listings."""
    return contacts.find_frequent_addresses(
        read_table(spark, input_dir, "sheet_rows"), one_in, rules
    )
