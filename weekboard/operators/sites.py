"""Validate sites for publishing, resolve their timezones, and join them to sheets and templates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from weekboard.functions.instants import floor_div, timestamp_literal
from weekboard.functions.zones import usable_zone
from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.session import compute_task_count
from weekboard.settings import DEFAULT_RULES, ScheduleRules

# A sheet is joined and sorted in a single partition only if it is known to have fewer rows than this.
LONG_SHEET_ROWS = 20_000

# Target number of rows that one task joins and sorts when the input has long sheets.
TASK_ROWS = 200_000

_MAX_SALTS = 8192
_SALTED_JOIN_KEY = ["sheet_id", "salt"]


def _row_block() -> Column:
    return floor_div(col("row_idx"), LONG_SHEET_ROWS)


def is_long_sheet(row_count: Column) -> Column:
    """Return whether a sheet with this many rows is too long to join and sort in a single partition."""
    return row_count >= LONG_SHEET_ROWS


def is_valid_file_name(site_id: Column) -> Column:
    """Return whether the id is non-empty and has no slash or backslash. The store may still reject the name."""
    return site_id.rlike(r"^[^/\\]+\z")


def with_default_zone(
    sites: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Fill null ``timezone`` values with the default zone. No validation is performed."""
    return sites.fillna(rules.default_zone, ["timezone"])


def filter_valid_zones(
    sites: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sites with a valid timezone, adding the resolved ``zone``."""
    zone = usable_zone("timezone", rules.default_zone)
    return sites.withColumn("zone", zone).filter(col("zone").isNotNull())


def get_sites_as_of(
    sites: DataFrame, as_of: datetime, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the sites with a valid timezone, adding ``zone`` and the schedule's ``as_of`` timestamp."""
    return filter_valid_zones(sites, rules).withColumn(
        "as_of", timestamp_literal(as_of)
    )


def flag_long_sheets(
    sites: DataFrame, rows: DataFrame, crowded: DataFrame | None = None
) -> DataFrame:
    """Add ``is_long`` and ``last_block`` if any sheet reaches ``LONG_SHEET_ROWS`` or is in ``crowded``.

    The check is a filter on ``row_idx``, so Parquet statistics prune nearly all of the scan.
    """
    blocks = rows.filter(col("row_idx") >= LONG_SHEET_ROWS).select(
        "sheet_id", _row_block().alias("block")
    )
    if crowded is not None:
        blocks = blocks.union(crowded.select("sheet_id", lit(0)))
    if blocks.isEmpty():
        return sites
    long_sheets = blocks.groupBy("sheet_id").agg(F.max("block").alias("last_block"))
    # Materialize the few long sites so Spark knows their size and can choose to broadcast them.
    long_sites = staged(join_skewed(sites, long_sheets, ["sheet_id"]))
    short_sites = join_skewed(
        sites, long_sites.select("sheet_id"), ["sheet_id"], "left_anti"
    )
    short_sites = short_sites.withColumns({"last_block": lit(0), "is_long": lit(False)})
    return short_sites.unionByName(long_sites.withColumn("is_long", lit(True)))


def attach_site(
    listings: DataFrame, sites: DataFrame, sheet_tasks: int | None = None
) -> DataFrame:
    """Join listings, or per-sheet aggregates, to every site that uses their sheet.

    If ``flag_long_sheets`` found long sheets, the join is salted by row block. Only their sites are
    replicated, once per block, since a short sheet fits entirely in the first block. Listings that are
    already partitioned by sheet into ``sheet_tasks`` partitions are not reshuffled.
    """
    if sheet_tasks is not None:
        return listings.join(sites.repartition(sheet_tasks, "sheet_id"), "sheet_id")
    if "last_block" not in sites.columns:
        return join_skewed(listings, sites, ["sheet_id"])
    return join_skewed(*_salt_join_inputs(listings, sites), _SALTED_JOIN_KEY).drop(
        "salt"
    )


def estimate_task_count(rows: DataFrame, weight: Column | None = None) -> int:
    """Estimate the task count for these sheet rows, so that a larger input gives more tasks, not larger ones.

    For aggregated input, ``weight`` is the number of sheet rows that each row represents.
    """
    total_rows = rows.count() if weight is None else rows.agg(F.sum(weight)).first()[0]
    return compute_task_count(rows.sparkSession, total_rows or 0, TASK_ROWS)


def attach_site_once(listings: DataFrame, sites: DataFrame, tasks: int) -> DataFrame:
    """Like ``attach_site``, but also deduplicate listings. Use when some sites have long sheets.

    Duplicates are co-located by the join's partitioning, so dropping them needs no extra shuffle. They are
    dropped before the join, which can then reuse the same sort.
    """

    def repartition_and_deduplicate(df: DataFrame, key: str) -> DataFrame:
        return df.repartition(tasks, *_SALTED_JOIN_KEY).dropDuplicates(
            [*_SALTED_JOIN_KEY, key]
        )

    salted_listings, salted_sites = _salt_join_inputs(listings, sites)
    return (
        repartition_and_deduplicate(salted_listings, "row_idx")
        .join(repartition_and_deduplicate(salted_sites, "site_id"), _SALTED_JOIN_KEY)
        .drop("salt")
    )


def _salt_join_inputs(
    listings: DataFrame, sites: DataFrame
) -> tuple[DataFrame, DataFrame]:
    salts = sequence(lit(0), least("last_block", lit(_MAX_SALTS - 1)))
    salted_sites = sites.withColumn("salt", explode(salts)).drop("last_block")
    return listings.withColumn("salt", _row_block() % _MAX_SALTS), salted_sites


def get_sheet_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct sheet ids in ``rows``."""
    return rows.select("sheet_id").distinct()


def filter_sites_with_sheet(sites: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the sites whose sheet is in ``sheets``, which must have one row per sheet."""
    return join_skewed(sites, sheets.select("sheet_id"), ["sheet_id"], "left_semi")


def join_templates(
    sites: DataFrame, templates: DataFrame, narrow_first: bool = False
) -> DataFrame:
    """Add each site's ``template_html``, or null if it has none.

    A left join shuffles every template, even for a few sites. With ``narrow_first``, a semi join drops
    unused templates first, and Spark can choose to broadcast the sites if they are materialized and small.
    """
    if narrow_first:
        templates = templates.join(sites.select("site_id"), "site_id", "left_semi")
    return sites.join(templates.select("site_id", "template_html"), "site_id", "left")


def with_status(
    sites: DataFrame,
    sheets: DataFrame,
    templates: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Add each site's ``zone`` and ``status``, which is ``ok`` or the reason it can't be published.

    ``sheets`` has one row per existing sheet; its other columns are added too.
    """
    existing_sheets = sheets.withColumn("has_sheet", lit(True))
    status = (
        when(~is_valid_file_name(col("site_id")), "bad_site_id")
        .when(col("zone").isNull(), "bad_timezone")
        .when(col("has_sheet").isNull(), "missing_sheet")
        .when(col("has_template").isNull(), "missing_template")
        .otherwise("ok")
    )
    sites_with_zone = sites.withColumn(
        "zone", usable_zone("timezone", rules.default_zone)
    )
    return (
        join_skewed(sites_with_zone, existing_sheets, ["sheet_id"], "left")
        .join(
            templates.select("site_id", lit(True).alias("has_template")),
            "site_id",
            "left",
        )
        .withColumn("status", status)
        .drop("has_sheet", "has_template")
    )


def filter_publishable(checked_sites: DataFrame) -> DataFrame:
    """Return the sites whose status is ``ok``."""
    return checked_sites.filter(col("status") == "ok")


def filter_rows_for_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the rows of the sheets referenced by ``sites``."""
    return join_skewed(rows, get_sheet_ids(sites), ["sheet_id"], "left_semi")
