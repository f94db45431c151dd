"""Per-site operations on the files in a public store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    least,
    lit,
    octet_length,
    overlay,
    replace,
    struct,
    when,
    zeroifnull,
)

from weekboard.functions.instants import SECONDS_PER_HOUR, add_seconds
from weekboard.functions.records import (
    JSON_DOCUMENT_SUFFIX,
    ESCAPED_LESS_THAN,
    JS_ASSIGNMENT_PREFIX,
)
from weekboard.functions.text import strip_suffix
from weekboard.operators.sites import is_valid_file_name, join_templates
from weekboard.sources.strict_json import parse_documents


def pivot_site_files(files: DataFrame, *columns: str) -> DataFrame:
    """Pivot files to one row per site, with ``html`` and ``json`` structs of ``columns`` (null if missing)."""

    def select_by_extension(extension: str) -> DataFrame:
        file_name = col("file_name")
        site_id = strip_suffix(file_name, f".{extension}").alias("site_id")
        return files.filter(file_name.endswith(f".{extension}")).select(
            site_id, struct(*columns).alias(extension)
        )

    return select_by_extension("html").join(
        select_by_extension("json"), "site_id", "full"
    )


def get_published_pairs(receipts: DataFrame) -> DataFrame:
    """Return ``meeting_count`` and both file hashes for each site with an HTML and a JSON write receipt."""

    def get_sha256(extension: str) -> Column:
        has_extension = col("file_name").endswith(f".{extension}")
        return F.max(when(has_extension, col("sha256"))).alias(f"{extension}_sha256")

    meeting_count = F.max("meeting_count").alias("meeting_count")
    return (
        receipts.groupBy("site_id")
        .agg(meeting_count, get_sha256("html"), get_sha256("json"))
        .dropna()
    )


def render_pages_from_documents(
    sites: DataFrame, templates: DataFrame, documents: DataFrame, marker: str
) -> DataFrame:
    """Render each site's page ``body`` by injecting its stored JSON into its template, or report a ``problem``."""
    parsed = parse_documents(documents, "body", "meetings ARRAY<VARIANT>")
    schedules = parsed.filter(col("document.meetings").isNotNull()).select(
        "site_id", "body"
    )
    template = col("template_html")
    problem = (
        when(~is_valid_file_name(col("site_id")), "bad_site_id")
        .when(template.isNull(), "missing_template")
        .when(col("body").isNull(), "no_schedule")
    )
    marker_pos = instr(template, marker)
    script = concat(
        lit(JS_ASSIGNMENT_PREFIX), replace("body", lit("<"), lit(ESCAPED_LESS_THAN))
    )
    page = when(
        marker_pos > 0, overlay(template, script, marker_pos, len(marker))
    ).otherwise(template)
    joined = join_templates(sites, templates).join(schedules, "site_id", "left")
    return joined.select("site_id", problem.alias("problem"), page.alias("body"))


def audit_store(sites: DataFrame, files: DataFrame, max_age_hours: int) -> DataFrame:
    """Return the ``state`` of every site that is registered or has a file, set by the first failing check."""
    page = col("html.body")
    document = col("json.body")

    def page_embeds(json_text: Column) -> Column:
        return page.contains(concat(lit(JS_ASSIGNMENT_PREFIX), json_text))

    escaped = replace(document, lit("<"), lit(ESCAPED_LESS_THAN))
    is_consistent = document.endswith(JSON_DOCUMENT_SUFFIX) & (
        page_embeds(document) | page_embeds(escaped)
    )
    oldest_write = least("html.modified_at", "json.modified_at")
    latest_write = files.select(F.max("modified_at")).scalar()
    state = (
        when(col("registered").isNull(), "orphan")
        .when(page.isNull() & document.isNull(), "unpublished")
        .when(document.isNull(), "page_only")
        .when(page.isNull(), "json_only")
        .when(~page.contains(JS_ASSIGNMENT_PREFIX), "not_injected")
        .when(~is_consistent, "mismatch")
        .when(
            add_seconds(oldest_write, max_age_hours * SECONDS_PER_HOUR) < latest_write,
            "outdated",
        )
        .otherwise("ok")
    )
    sizes = [zeroifnull(octet_length(body).cast("long")) for body in (page, document)]
    registered = sites.select("site_id", lit(True).alias("registered"))
    return registered.join(
        pivot_site_files(files, "body", "modified_at"), "site_id", "full"
    ).select(
        "site_id",
        state.alias("state"),
        oldest_write.alias("oldest_write"),
        (sizes[0] + sizes[1]).alias("total_bytes"),
    )
