"""Site registry reports: row counts per site, unused inputs, run summaries and likely typos."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    left,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    substr,
    when,
    zeroifnull,
)

from weekboard.functions.cells import is_listing_row
from weekboard.functions.text import trim_whitespace
from weekboard.functions.zones import normalize_zone_name, usable_zone
from weekboard.operators.joins import join_skewed
from weekboard.operators.listings import LISTING_KEY, parse_cells
from weekboard.operators.sites import attach_site, get_sheet_ids
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sources.templates import TEMPLATE_SUFFIX


def count_site_rows(
    sites: DataFrame, rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Count non-footer rows and total, rejected and published listings for each site with a sheet."""
    is_listing = is_listing_row(col("row_idx"), col("row_count"), rules)
    is_accepted = when(is_listing, col("accepted")).alias("accepted")
    parsed_rows = (
        parse_cells(rows, rules)
        .select(*LISTING_KEY, "row_count", is_accepted)
        .distinct()
    )
    sheet_counts = parsed_rows.groupBy("sheet_id").agg(
        (F.max("row_count") - rules.footer_rows).alias("raw_count"),
        count("accepted").alias("listing_count"),
        count_if(~col("accepted")).alias("rejected_count"),
        count_if("accepted").alias("published_count"),
    )
    return attach_site(sheet_counts, sites).select("site_id", *sheet_counts.columns[1:])


def find_unused_inputs(
    sites: DataFrame, rows: DataFrame, template_files: DataFrame
) -> DataFrame:
    """Return the sheets (size in rows) and template files (size in bytes) that no site references."""
    sheet_sizes = rows.groupBy("sheet_id").agg(count_distinct("row_idx").alias("size"))
    unused_sheets = sheet_sizes.join(get_sheet_ids(sites), "sheet_id", "left_anti")
    file_sizes = template_files.select(
        "file_name", octet_length("template_html").alias("size")
    )
    referenced_files = sites.select(
        concat("site_id", lit(TEMPLATE_SUFFIX)).alias("file_name")
    )
    unused_files = file_sizes.join(referenced_files, "file_name", "left_anti")
    unused_inputs = unused_sheets.select(lit("sheet"), "*").union(
        unused_files.select(lit("template"), "*")
    )
    return unused_inputs.toDF("kind", "name", "size")


def summarise_run(
    sites: DataFrame,
    checked_sites: DataFrame,
    site_files: DataFrame,
    failed_writes: DataFrame,
    rejected_listings: DataFrame,
) -> DataFrame:
    """Count sites, sites published empty, and published and rejected listings for each status.

    ``checked_sites``, ``site_files`` (the output of ``pivot_site_files``), ``failed_writes`` and
    ``rejected_listings`` all come from one run. A site that passed validation but wasn't published
    is ``write_failed`` or ``unfinished``, and one that was never checked is ``not_reached``.
    """
    published_sites = site_files.dropna().select(
        "site_id", "json.meeting_count", lit(True).alias("is_published")
    )
    status = (
        when(col("status").isNull(), "not_reached")
        .when((col("status") != "ok") | col("is_published"), col("status"))
        .when(col("is_refused"), "write_failed")
        .otherwise("unfinished")
    )
    outcomes = (
        sites.select("site_id")
        .join(checked_sites.select("site_id", "sheet_id", "status"), "site_id", "full")
        .join(published_sites, "site_id", "left")
        .join(
            failed_writes.select("site_id", lit(True).alias("is_refused")).distinct(),
            "site_id",
            "left",
        )
    )
    outcomes_with_counts = join_skewed(
        outcomes, rejected_listings.groupBy("sheet_id").count(), ["sheet_id"], "left"
    )
    return outcomes_with_counts.groupBy(status.alias("status")).agg(
        count("*").alias("site_count"),
        count_if(col("meeting_count") == 0).alias("empty_site_count"),
        zeroifnull(F.sum("meeting_count")).alias("meeting_count"),
        zeroifnull(F.sum("count")).alias("rejected_count"),
        F.min("site_id").alias("example_site_id"),
    )


def _with_deletion_variants(sheets: DataFrame) -> DataFrame:
    """Explode each id into its normalized form and all single-character deletions of that form.

    Ids that are one edit apart share a ``variant``.
    """
    normalized_id = col("tidy")
    deletion_idx = col("gap")
    return (
        sheets.withColumn("tidy", lower(trim_whitespace(col("sheet_id"))))
        .withColumn("gap", explode(sequence(lit(0), length(normalized_id))))
        .select(
            "sheet_id",
            concat(
                left(normalized_id, deletion_idx),
                substr(normalized_id, deletion_idx + 2),
            ).alias("variant"),
        )
    )


def suggest_fixes(
    sites: DataFrame, rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per unknown ``timezone`` or ``sheet_id``, with a ``suggestion`` if the match is unique.

    A sheet id is matched only against unused sheets. Each variant keeps just its min and max sheet
    id, which is enough to detect ambiguous matches without materializing all pairs.
    """
    referenced_ids = get_sheet_ids(sites).dropna()
    downloaded_ids = get_sheet_ids(rows)
    unused_by_variant = _with_deletion_variants(
        downloaded_ids.join(referenced_ids, "sheet_id", "left_anti")
    ).groupBy("variant")
    candidates = unused_by_variant.agg(
        F.min("sheet_id").alias("least"), F.max("sheet_id").alias("greatest")
    )
    unique_match = when(F.min("least") == F.max("greatest"), F.min("least"))
    unknown_variants = _with_deletion_variants(
        referenced_ids.join(downloaded_ids, "sheet_id", "left_anti")
    )
    matches = join_skewed(unknown_variants, candidates, ["variant"], "left").groupBy(
        "sheet_id"
    )

    def build_report(
        invalid_sites: DataFrame, field: str, suggestion: Column
    ) -> DataFrame:
        columns = (
            lit(field).alias("field"),
            col(field).alias("value"),
            suggestion.alias("suggestion"),
        )
        return invalid_sites.select("site_id", *columns)

    missing_sheet_sites = join_skewed(
        sites, matches.agg(unique_match.alias("match")), ["sheet_id"]
    )
    invalid_zone_sites = sites.filter(
        usable_zone("timezone", rules.default_zone).isNull()
    )
    zone_fixes = build_report(
        invalid_zone_sites, "timezone", normalize_zone_name(col("timezone"))
    )
    return build_report(missing_sheet_sites, "sheet_id", col("match")).union(zone_fixes)
