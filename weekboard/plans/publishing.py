"""Jobs that write the sites' pages and JSON schedules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, sha2, url_encode, when

from weekboard import storage
from weekboard.concurrency import run_concurrently
from weekboard.functions.instants import timestamp_literal
from weekboard.operators.listings import rejected_listings
from weekboard.operators.sites import (
    is_valid_file_name,
    filter_publishable,
    get_sheet_ids,
    filter_sites_with_sheet,
    with_status,
)
from weekboard.operators.snapshots import explode_grid, get_latest_snapshots
from weekboard.plans.ingest import load_json_exports
from weekboard.plans.inputs import read_sessions, read_site_inputs, read_sites_and_rows
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import (
    DEFAULT_AS_OF,
    DEFAULT_EXPORTS_AS_OF,
    DEFAULT_RULES,
    ScheduleRules,
    SettingsError,
    require_settings,
)
from weekboard.sinks.assembly import DOCUMENT, GZIPPED_DOCUMENT, PAGE
from weekboard.sinks.failures import set_failures_aside
from weekboard.sinks.store import SiteStore, write_schedules
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.folders import with_file_text
from weekboard.sources.tables import read_table, read_tables
from weekboard.sources.templates import read_templates

_FILE_STAT_COLUMNS = ("meeting_count", "byte_count", "sha256")


def _filter_to_site(
    sites: DataFrame, rows: DataFrame, site_id: str
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to one site, using literal predicates that are pushed down to the scans."""
    site_df = sites.filter(col("site_id") == site_id)
    site_row = site_df.first()
    if site_row is None:
        raise SettingsError(f"no such site in the registry: {site_id}")
    return site_df, rows.filter(col("sheet_id") == lit(site_row["sheet_id"]))


def rebuild_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    site_id: str | None = None,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the page and JSON schedule of every site, or only of ``site_id``. This is the hourly job.

    A site that can't be published is skipped without affecting the others. Reasons are recorded in
    ``site_status`` for sites, ``rejected_listings`` for rows, and ``write_failures`` for failed file
    writes. The cache invalidation is logged last, so it serves as the run's completion marker.
    Returns one row per file written.
    """
    require_settings(input_dir=input_dir, as_of=as_of)
    as_of_ts = timestamp_literal(as_of)
    output_path = resolve_output_folder(spark, output_dir)
    sites, rows = read_tables(spark, input_dir, "sites", "sheet_rows")
    templates = read_templates(spark, input_dir, templates_dir)
    if site_id is not None:
        sites, rows = _filter_to_site(sites, rows, site_id)
    sites_with_status = with_status(
        sites, get_sheet_ids(rows), templates, rules
    ).withColumn("as_of", as_of_ts)
    rejected_rows = rejected_listings(rows, rules)
    store = SiteStore(spark, output_path)

    def write_report(table_name: str, report: DataFrame, key_column: str) -> DataFrame:
        table = OverwriteTable(spark, output_path, table_name)
        if site_id is None:
            return table.replace(report)
        return table.upsert(report, [key_column], sites).join(
            sites, key_column, "left_semi"
        )

    def publish_sites() -> DataFrame:
        stored_status = write_report("site_status", sites_with_status, "site_id")
        return store.publish(filter_publishable(stored_status), rows, templates, rules)

    write_results, _ = run_concurrently(
        spark,
        publish_sites,
        lambda: write_report("rejected_listings", rejected_rows, "sheet_id"),
    )
    store.finish_run(as_of)
    return write_results.select(
        "file_name", "site_id", "content_type", *_FILE_STAT_COLUMNS
    )


def rebuild_from_json_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_EXPORTS_AS_OF,
    exports_dir: str | None = None,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish sites from raw JSON sheet exports, using the latest valid export of each sheet.

    Also writes ``quarantined_deliveries`` and ``site_status``. Returns the files with their contents.
    """
    require_settings(input_dir=input_dir, as_of=as_of)
    output_path = resolve_output_folder(spark, output_dir)
    sites = read_table(spark, input_dir, "sites").withColumn(
        "as_of", timestamp_literal(as_of)
    )
    templates = read_templates(spark, input_dir, templates_dir)
    valid_exports = load_json_exports(spark, input_dir, output_path, exports_dir)
    latest_exports = get_latest_snapshots(
        valid_exports.select("sheet_id", "snapshot_ts", "delivery_id"), "delivery_id"
    )
    stored_status = OverwriteTable(spark, output_path, "site_status").replace(
        with_status(sites, latest_exports, templates, rules)
    )
    publishable_sites = filter_publishable(stored_status)
    store = SiteStore(spark, output_path)
    rows = explode_grid(
        valid_exports.join(publishable_sites, "delivery_id", "left_semi")
    )
    write_results = store.publish(publishable_sites, rows, templates, rules)
    store.finish_run(as_of)
    files = write_results.join(
        publishable_sites.select("site_id", "delivery_id"), "site_id"
    )
    files = files.select(
        "file_name", "site_id", "content_type", "delivery_id", "meeting_count"
    )
    return with_file_text(files, store.folder, "body")


def publish_with_programmes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every site, merging its programmes' one-off sessions with its weekly meetings.

    For a site without sessions, the output is byte-identical to that of ``rebuild_all``.
    """
    sites_with_status, rows, templates = read_site_inputs(
        spark, input_dir, as_of, templates_dir, rules
    )
    store = SiteStore(spark, resolve_output_folder(spark, output_dir))
    publishable_sites = staged(filter_publishable(sites_with_status))
    write_results = store.publish(
        publishable_sites, rows, templates, rules, read_sessions(spark, input_dir)
    )
    store.finish_run(as_of)
    return write_results.select(
        "file_name", "site_id", "content_type", *_FILE_STAT_COLUMNS
    )


def schedule_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Write one JSON schedule document per site to ``documents/<site_id>.json``.

    No template is needed, and every site gets a document. Ids are percent-encoded in file names, or
    hashed if the encoded name is too long. The ``document_names`` table maps each site to its file.
    """
    output_path = resolve_output_folder(spark, output_dir)
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    encoded_id = url_encode("site_id")
    # url_encode escapes the tilde, so an encoded id can't collide with a hashed one.
    hashed_id = concat(lit("~"), sha2("site_id", 256))
    file_stem = when(
        length(encoded_id) + len(DOCUMENT.suffix) <= storage.MAX_NAME_BYTES, encoded_id
    ).otherwise(hashed_id)
    document_names = filter_sites_with_sheet(sites, get_sheet_ids(rows)).withColumn(
        "file_name", concat(file_stem, lit(DOCUMENT.suffix))
    )
    document_names = OverwriteTable(spark, output_path, "document_names").replace(
        document_names
    )
    folder = storage.join(output_path, "documents")
    write_results = write_schedules(
        document_names.withColumn("site_id", file_stem),
        rows,
        folder,
        [DOCUMENT],
        rules=rules,
    )
    written_files = set_failures_aside(write_results, output_path).drop("site_id")
    return written_files.join(document_names, "file_name").select(
        "site_id", *_FILE_STAT_COLUMNS
    )


def render_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Inject each site's schedule into its template at the marker and write ``pages/<site_id>.html``."""
    sites_with_status, rows, templates = read_site_inputs(
        spark, input_dir, as_of, templates_dir, rules
    )
    output_path = resolve_output_folder(spark, output_dir)
    folder = storage.join(output_path, "pages")
    publishable_sites = staged(filter_publishable(sites_with_status))
    write_results = write_schedules(
        publishable_sites, rows, folder, [PAGE], templates=templates, rules=rules
    )
    has_marker = col("template_html").contains(rules.marker).alias("injected")
    pages = set_failures_aside(write_results, output_path).join(
        templates.select("site_id", has_marker), "site_id"
    )
    return pages.select("site_id", "injected", "byte_count", "sha256")


def publish_gzip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str = "schedules",
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each site's schedule as ``<folder>/<site_id>.json.gz``, overwriting any existing file."""
    require_settings(folder=folder)
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    sites = filter_sites_with_sheet(
        sites.filter(is_valid_file_name(col("site_id"))), get_sheet_ids(rows)
    )
    output_path = resolve_output_folder(spark, output_dir)
    publishable_sites = staged(sites.select("site_id", "sheet_id", "zone", "as_of"))
    write_results = write_schedules(
        publishable_sites,
        rows,
        storage.join(output_path, folder),
        [GZIPPED_DOCUMENT],
        rules=rules,
    )
    write_results = set_failures_aside(write_results, output_path)
    relative_path = concat(lit(storage.join(folder, "")), "file_name").alias("path")
    return write_results.select(
        relative_path,
        "site_id",
        *_FILE_STAT_COLUMNS,
        col("stored_bytes").alias("compressed_bytes"),
    )
