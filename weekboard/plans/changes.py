"""Jobs that detect which sites' meetings have changed and republish them incrementally."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from weekboard.concurrency import run_concurrently
from weekboard.functions.instants import timestamp_literal
from weekboard.operators.changes import (
    STATS_SCHEMA,
    label_changes,
    compute_schedule_stats,
    template_fingerprint,
)
from weekboard.operators.sites import (
    filter_publishable,
    filter_rows_for_sites,
    get_sheet_ids,
    filter_sites_with_sheet,
    with_status,
)
from weekboard.operators.snapshots import (
    explode_grid,
    get_latest_snapshots,
    filter_readable,
    replace_sheets,
    exclude_sheets,
)
from weekboard.operators.stored_files import get_published_pairs
from weekboard.plans.inputs import read_sites_and_rows
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_AS_OF, DEFAULT_RULES, ScheduleRules
from weekboard.sinks.store import SiteStore, cache_path
from weekboard.sinks.tables import BucketedTable
from weekboard.sources.tables import read_table, read_tables
from weekboard.sources.templates import read_templates


def changed_sites(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Label sites as added, changed, unchanged or removed based on their sheets' latest snapshots.

    Both sides of the comparison use the same ``as_of``, so only edits count as changes. Schedules for
    sheets without a snapshot are computed once and reused.
    """
    sites, rows = read_sites_and_rows(spark, input_dir, as_of, rules)
    snapshots = read_table(spark, input_dir, "sheet_snapshots")

    def compute_baseline_stats() -> DataFrame:
        return staged(
            compute_schedule_stats(
                filter_sites_with_sheet(sites, get_sheet_ids(rows)), rows, rules
            )
        )

    def compute_snapshot_stats() -> DataFrame:
        latest = staged(filter_readable(get_latest_snapshots(snapshots)))
        return staged(
            compute_schedule_stats(
                filter_sites_with_sheet(sites, latest), explode_grid(latest), rules
            )
        )

    baseline_stats, snapshot_stats = run_concurrently(
        spark, compute_baseline_stats, compute_snapshot_stats
    )
    unedited_stats = baseline_stats.join(
        filter_sites_with_sheet(sites, get_sheet_ids(snapshots)), "site_id", "left_anti"
    )
    changes = label_changes(baseline_stats, snapshot_stats.unionByName(unedited_stats))
    return changes.select(
        "site_id", "change", "old_count", col("meeting_count").alias("new_count")
    )


def publish_changed_only(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Republish only the sites whose meetings or template differ from those last published.

    The ``site_stats`` table stores a fingerprint per published site. A new output directory gets an
    initial publish from ``sheet_rows``; then the latest snapshots are applied and compared. A fingerprint
    is committed only after both of the site's files are written, so the next run retries interrupted
    work. Returns the cache paths to invalidate.
    """
    sites, rows, snapshots = read_tables(
        spark, input_dir, "sites", "sheet_rows", "sheet_snapshots"
    )
    sites = sites.withColumn("as_of", timestamp_literal(as_of))
    templates = read_templates(spark, input_dir, templates_dir)
    output = resolve_output_folder(spark, output_dir)
    store = SiteStore(spark, output)
    stats_table = BucketedTable(spark, output, "site_stats", STATS_SCHEMA, by="site_id")
    is_first_run = not stats_table.exists()

    def get_publishable_sites(sheet_ids: DataFrame) -> DataFrame:
        template_fingerprints = templates.select(
            "site_id", template_fingerprint(rules).alias("template")
        )
        return staged(
            filter_publishable(with_status(sites, sheet_ids, templates, rules)).join(
                template_fingerprints, "site_id"
            )
        )

    def with_stats(publishable_sites: DataFrame, sheet_rows: DataFrame) -> DataFrame:
        site_stats = publishable_sites.join(
            compute_schedule_stats(publishable_sites, sheet_rows, rules), "site_id"
        )
        return staged(
            site_stats.withColumn("fingerprint", concat("fingerprint", "template"))
        )

    def commit_stats(site_stats: DataFrame, receipts: DataFrame) -> None:
        fully_published = site_stats.join(
            get_published_pairs(receipts), "site_id", "left_semi"
        )
        stats_table.upsert(
            fully_published.select("site_id", "meeting_count", "fingerprint"),
            ["site_id"],
        )

    latest, baseline_sites = run_concurrently(
        spark,
        lambda: staged(get_latest_snapshots(snapshots)),
        lambda: get_publishable_sites(get_sheet_ids(rows)),
    )
    sites_to_compare = (
        baseline_sites if is_first_run else exclude_sheets(baseline_sites, latest)
    )
    baseline_stats, snapshot_stats, initial_receipts = run_concurrently(
        spark,
        lambda: with_stats(sites_to_compare, rows),
        lambda: with_stats(
            get_publishable_sites(filter_readable(latest).select("sheet_id")),
            explode_grid(latest),
        ),
        lambda: (
            store.publish(baseline_sites, rows, templates, rules)
            if is_first_run
            else None
        ),
    )
    if is_first_run:
        commit_stats(baseline_stats, initial_receipts)

    current_stats = exclude_sheets(baseline_stats, latest).unionByName(snapshot_stats)
    changed = staged(
        label_changes(stats_table.read(), current_stats).filter(
            col("change").isin("added", "changed")
        )
    )
    if changed.isEmpty():
        receipts = store.manifest.read().limit(0)
    else:
        # Filter both sources first to avoid shuffling the rows of unchanged sheets.
        sheets_without_snapshot = staged(exclude_sheets(get_sheet_ids(changed), latest))
        changed_rows = staged(
            replace_sheets(
                filter_rows_for_sites(rows, sheets_without_snapshot),
                filter_rows_for_sites(latest, changed),
            )
        )
        receipts = store.publish(changed, changed_rows, templates, rules)
        store.invalidate(receipts)
        commit_stats(changed, receipts)
    labelled = receipts.join(changed.select("site_id", "change"), "site_id")
    return labelled.select(
        cache_path().alias("path"), "site_id", "change", "meeting_count", "byte_count"
    )
