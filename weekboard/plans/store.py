"""Jobs that update, resume publishing to, read and audit an existing public store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit, sha2, when

from weekboard.concurrency import run_concurrently
from weekboard.functions.instants import (
    SECONDS_PER_MINUTE,
    timestamp_literal,
    add_seconds,
)
from weekboard.operators.sites import filter_publishable, filter_rows_for_sites
from weekboard.operators.stored_files import (
    audit_store,
    pivot_site_files,
    render_pages_from_documents,
)
from weekboard.plans.inputs import read_site_inputs
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import (
    DEFAULT_AS_OF,
    DEFAULT_LOCKED_BEFORE,
    DEFAULT_RULES,
    DEFAULT_RUN_START,
    ScheduleRules,
)
from weekboard.sinks.assembly import DOCUMENT, PAGE
from weekboard.sinks.store import SiteStore
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.published import parse_schedules, explode_stored_meetings
from weekboard.sources.tables import (
    has_table,
    read_repartitioned_table,
    read_table,
    read_tables,
)
from weekboard.sources.templates import read_templates


def _initialise_store(store: SiteStore, input_dir: str) -> None:
    """Seed a new store from the input ``site_files`` table, or recover the state of an existing one."""
    if store.is_new() and has_table(store.spark, input_dir, "site_files"):
        store.copy_in(read_repartitioned_table(store.spark, input_dir, "site_files"))
    else:
        store.recover()


def publish_artifacts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert newly built pages and schedules into the store, and return one row per stored file.

    Files of failed or unregistered sites, and unrelated files, are left unchanged.
    """
    sites_with_status, rows, templates = read_site_inputs(
        spark, input_dir, as_of, templates_dir, rules
    )
    store = SiteStore(spark, resolve_output_folder(spark, output_dir))
    publishable_sites, _ = run_concurrently(
        spark,
        lambda: staged(filter_publishable(sites_with_status)),
        lambda: _initialise_store(store, input_dir),
    )
    existing_files = store.manifest.read().select(
        "file_name", lit(True).alias("existed")
    )
    write_results = store.publish(publishable_sites, rows, templates, rules)
    written_files = write_results.select("file_name", lit(True).alias("written"))
    action = (
        when(col("written").isNull(), "kept")
        .when(col("existed"), "replaced")
        .otherwise("inserted")
    )
    return (
        store.manifest.read()
        .join(existing_files, "file_name", "left")
        .join(written_files, "file_name", "left")
        .select(
            "file_name",
            action.alias("action"),
            "content_type",
            "modified_at",
            "byte_count",
        )
    )


def isolate_write_failures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    locked_before: datetime = DEFAULT_LOCKED_BEFORE,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish to a store that rejects some writes, isolating each failure to its own site.

    Files with an unknown content type or modified before ``locked_before`` are locked. If the page
    write fails, the JSON is skipped; if the JSON write fails, the new page is not rolled back.
    Returns each site's ``outcome``, ``failed_file`` and resulting file hashes. Errors are recorded
    in ``write_failures``.
    """
    sites_with_status, rows, templates = read_site_inputs(
        spark, input_dir, as_of, templates_dir, rules
    )
    store = SiteStore(spark, resolve_output_folder(spark, output_dir))
    _initialise_store(store, input_dir)
    is_locked = col("content_type").isNull() | (
        col("modified_at") < timestamp_literal(locked_before)
    )
    locked_files = pivot_site_files(
        store.manifest.read().filter(is_locked), "file_name"
    )
    locked_files = locked_files.select(
        "site_id", array("html.file_name", "json.file_name").alias("locked")
    )
    sites_with_status = staged(sites_with_status.join(locked_files, "site_id", "left"))
    written_files = pivot_site_files(
        store.publish(filter_publishable(sites_with_status), rows, templates, rules),
        "file_name",
    )
    store.finish_run(as_of)

    is_ok = col("status") == "ok"
    failed_suffix = when(col("html").isNull(), PAGE.suffix).when(
        col("json").isNull(), DOCUMENT.suffix
    )
    outcome = (
        when(~is_ok, col("status"))
        .when(failed_suffix.isNull(), "published")
        .otherwise("write_failed")
    )
    outcomes = sites_with_status.join(written_files, "site_id", "left").select(
        "site_id",
        outcome.alias("outcome"),
        when(is_ok, concat("site_id", failed_suffix)).alias("failed_file"),
    )
    hash_columns = (
        col(f"{file_type}.sha256").alias(f"{file_type}_sha256")
        for file_type in ("html", "json")
    )
    stored_files = pivot_site_files(store.manifest.read(), "sha256")
    return outcomes.join(stored_files, "site_id", "left").select(
        *outcomes.columns, *hash_columns
    )


def resume_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_start: datetime = DEFAULT_RUN_START,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Resume the run that began at ``run_start``, republishing only sites with a missing or stale file.

    The run's cache invalidation is logged even if it was the only remaining step. Returns one row
    per site with its action (``skipped``, ``republished`` or ``failed``) and file sizes.
    """
    run_start_ts = timestamp_literal(run_start)
    sites_with_status, rows, templates = read_site_inputs(
        spark, input_dir, run_start, templates_dir, rules
    )
    store = SiteStore(spark, resolve_output_folder(spark, output_dir))
    _initialise_store(store, input_dir)
    is_up_to_date = (col("html.modified_at") >= run_start_ts) & (
        col("json.modified_at") >= run_start_ts
    )
    resume_plan = sites_with_status.join(
        pivot_site_files(store.manifest.read(), "modified_at"), "site_id", "left"
    )
    resume_plan = staged(
        resume_plan.select(
            *sites_with_status.columns,
            is_up_to_date.eqNullSafe(True).alias("is_skipped"),
        )
    )
    pending_sites = filter_publishable(resume_plan).filter("NOT is_skipped")
    has_written = False
    if not pending_sites.isEmpty():
        write_results = store.publish(
            pending_sites, filter_rows_for_sites(rows, pending_sites), templates, rules
        )
        has_written = not write_results.isEmpty()
    if has_written or not store.has_finished(run_start):
        store.finish_run(run_start)
    action = (
        when(col("is_skipped"), "skipped")
        .when(is_up_to_date, "republished")
        .otherwise("failed")
    )
    stored_files = pivot_site_files(store.manifest.read(), "modified_at", "byte_count")
    return resume_plan.join(stored_files, "site_id", "left").select(
        "site_id",
        action.alias("action"),
        col("html.byte_count").alias("html_bytes"),
        col("json.byte_count").alias("json_bytes"),
    )


def roll_out_templates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply template edits to published pages without reading any sheets, rewriting only changed pages.

    Each page is rendered from its site's stored JSON schedule, even if that is stale. Returns each
    site's ``action`` and the resulting size and hash of its page.
    """
    sites = read_table(spark, input_dir, "sites").select("site_id")
    templates = read_templates(spark, input_dir, templates_dir)
    store = SiteStore(spark, resolve_output_folder(spark, output_dir))
    _initialise_store(store, input_dir)

    def get_manifest_entries(suffix: str) -> DataFrame:
        file_names = sites.withColumn("file_name", concat("site_id", lit(suffix)))
        return file_names.join(
            store.manifest.read().select("file_name", "byte_count", "sha256"),
            "file_name",
        )

    # Manifest entries are tiny but each triggers a full file read, so repartition across all cores.
    documents = store.with_body(
        get_manifest_entries(DOCUMENT.suffix).repartition(
            spark.sparkContext.defaultParallelism
        )
    )
    # A page left unrecorded by an interrupted run has no hash, so it is rewritten and invalidated again.
    change_action = when(col("sha256") == sha2("body", 256), "unchanged").otherwise(
        "written"
    )
    rollout_plan = staged(
        render_pages_from_documents(sites, templates, documents, rules.marker)
        .join(get_manifest_entries(PAGE.suffix), "site_id", "left")
        .withColumn("action", coalesce("problem", change_action))
        .select(
            "site_id",
            "action",
            when(col("action") == "written", col("body")).alias("body"),
        )
    )
    changed_pages = rollout_plan.filter("action = 'written'").withColumns(
        {
            "file_name": concat("site_id", lit(PAGE.suffix)),
            "content_type": lit(PAGE.content_type),
            "modified_at": timestamp_literal(as_of),
        }
    )
    if not changed_pages.isEmpty():
        store.put(changed_pages, invalidating=True)
    return rollout_plan.join(get_manifest_entries(PAGE.suffix), "site_id", "left").drop(
        "body", "file_name"
    )


def published_meetings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_start: datetime = DEFAULT_RUN_START,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the published JSON schedules into a DataFrame to inspect what visitors currently see.

    A meeting is ``expired`` if its grace period ended before ``run_start``. Unparseable files are
    recorded in ``quarantined_schedules``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    cutoff = add_seconds(
        timestamp_literal(run_start), -rules.grace_minutes * SECONDS_PER_MINUTE
    )
    parsed_schedules = staged(
        parse_schedules(read_repartitioned_table(spark, input_dir, "site_files"))
    )
    malformed_files = parsed_schedules.filter(col("document").isNull()).select(
        "file_name"
    )
    OverwriteTable(spark, output_path, "quarantined_schedules").replace(malformed_files)
    is_expired = coalesce(col("next_occurrence") < cutoff, lit(False))
    return explode_stored_meetings(parsed_schedules).withColumn("expired", is_expired)


def store_audit(
    spark: SparkSession, input_dir: str, *, max_age_hours: int = 12
) -> DataFrame:
    """Check the public store against the registry for missing, orphaned, mismatched and stale files."""
    return audit_store(
        *read_tables(spark, input_dir, "sites", "site_files"), max_age_hours
    )
