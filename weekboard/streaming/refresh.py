"""Streaming jobs that keep published schedules up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from weekboard.functions.instants import micros_to_datetime, timestamp_literal
from weekboard.operators import snapshots
from weekboard.operators.schedule import build_weekly_schedule
from weekboard.operators.sites import (
    attach_site,
    filter_publishable,
    get_sites_as_of,
    filter_sites_with_sheet,
    with_status,
)
from weekboard.operators.snapshots import VERSION_COLUMNS, VERSION_SCHEMA
from weekboard.operators.stored_files import get_published_pairs
from weekboard.plans.ingest import get_unapplied_snapshots
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sinks.store import SiteStore
from weekboard.sinks.tables import BucketedTable, AppendOnlyTable, OverwriteTable
from weekboard.sources.tables import read_table, read_tables
from weekboard.sources.templates import read_templates
from weekboard.streaming.runner import DEFAULT_TRIGGER_CONFIG, TriggerConfig

_REFRESHED_SCHEDULE_SCHEMA = (
    "site_id STRING, position BIGINT, as_of TIMESTAMP, row_idx BIGINT, name STRING, "
    "next_occurrence TIMESTAMP"
)


def stream_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    templates_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Republish a site when a newer snapshot of its sheet arrives, ignoring stale and duplicate snapshots.

    ``published_snapshots`` tracks each sheet's published snapshot and is updated after the files are
    written. A schedule's ``as_of`` is its snapshot timestamp, so a replayed batch writes identical bytes.
    """
    output = resolve_output_folder(spark, output_dir)
    keep_versions = pace.keep_versions
    store = SiteStore(spark, output, keep_versions)
    published_table = BucketedTable(
        spark,
        output,
        "published_snapshots",
        VERSION_SCHEMA,
        by="sheet_id",
        keep_versions=keep_versions,
    )

    def republish_batch(batch: DataFrame, label: str) -> None:
        batch_spark = batch.sparkSession
        new_snapshots = get_unapplied_snapshots(batch, published_table)
        if new_snapshots.isEmpty():
            return
        versions = new_snapshots.select(*VERSION_COLUMNS)
        sites = filter_sites_with_sheet(
            read_table(batch_spark, input_dir, "sites"), versions
        )
        templates = read_templates(batch_spark, input_dir, templates_dir)
        publishable_sites = filter_publishable(
            with_status(sites, versions, templates, rules)
        )
        publishable_sites = staged(
            publishable_sites.select(
                "site_id", "sheet_id", "zone", col("snapshot_ts").alias("as_of")
            )
        )
        store.invalidate(
            store.publish(
                publishable_sites,
                snapshots.explode_grid(new_snapshots),
                templates,
                rules,
            ),
            label,
        )
        published_table.upsert(versions, ["sheet_id"], label=label)

    snapshot_stream = snapshots.filter_readable(
        pace.read(spark, input_dir, "sheet_snapshots")
    )
    pace.run(snapshot_stream, republish_batch, output, "refresh")
    site_snapshots = attach_site(
        published_table.read(), read_table(spark, input_dir, "sites")
    )
    published_files = get_published_pairs(store.manifest.read())
    return site_snapshots.select("site_id", "snapshot_id", "snapshot_ts").join(
        published_files, "site_id"
    )


def stream_hourly_rebuild(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild every schedule as of each timer trigger, even if no sheet has changed.

    Triggers in the same batch result in one rebuild for the latest, and triggers at or before the
    last applied one are ignored. Overwrites ``schedule`` and logs each rebuild in ``rebuilds``.
    """
    output = resolve_output_folder(spark, output_dir)
    schedule_table = OverwriteTable(
        spark, output, "schedule", _REFRESHED_SCHEDULE_SCHEMA
    )
    rebuild_log = AppendOnlyTable(spark, output, "rebuilds")

    def rebuild_schedule(batch: DataFrame, _label: str) -> None:
        latest_micros = batch.select(unix_micros(F.max("fired_at"))).first()[0]
        if (
            latest_micros is None
            or rebuild_log.exists()
            and latest_micros <= int(rebuild_log.last()["label"])
        ):
            return
        as_of = micros_to_datetime(latest_micros)
        sites, sheet_rows = read_tables(spark, input_dir, "sites", "sheet_rows")
        schedule = build_weekly_schedule(
            get_sites_as_of(sites, as_of, rules), sheet_rows, rules
        )
        schedule_table.replace(schedule.withColumn("as_of", timestamp_literal(as_of)))
        log_entry = spark.range(1, numPartitions=1).select(
            timestamp_literal(as_of).alias("as_of")
        )
        rebuild_log.append(log_entry, label=str(latest_micros))

    pace.run(
        pace.read(spark, input_dir, "run_triggers"),
        rebuild_schedule,
        output,
        "hourly-rebuild",
    )
    return schedule_table.read().select(
        "site_id", "position", "as_of", "row_idx", "name", "next_occurrence"
    )
