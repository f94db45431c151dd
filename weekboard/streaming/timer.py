"""Streaming job that republishes changed or expired public files on each timer trigger."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lead,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from weekboard.functions.grids import content_fingerprint
from weekboard.operators import timer
from weekboard.operators.changes import (
    compute_content_fingerprints,
    template_fingerprint,
)
from weekboard.operators.joins import join_skewed
from weekboard.operators.sites import filter_publishable, get_sheet_ids, with_status
from weekboard.operators.snapshots import (
    VERSION_COLUMNS,
    versioned_sheet_id,
    get_versioned_rows,
    filter_readable,
)
from weekboard.operators.stored_files import get_published_pairs
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules, require_positive
from weekboard.sinks.assembly import DOCUMENT, PAGE
from weekboard.sinks.store import SiteStore
from weekboard.sinks.tables import BucketedTable, AppendOnlyTable
from weekboard.sources.tables import read_table, read_tables
from weekboard.sources.templates import read_templates
from weekboard.streaming.runner import DEFAULT_TRIGGER_CONFIG, TriggerConfig

_PUBLISH_STATS_SCHEMA = (
    "site_id STRING, publish_count BIGINT, as_of TIMESTAMP, reason STRING, snapshot_id BIGINT, "
    "meeting_count BIGINT, html_sha256 STRING, json_sha256 STRING, content STRING"
)


@dataclass(frozen=True)
class _Publisher:
    input_dir: str
    templates_dir: str | None
    max_age_hours: int
    rules: ScheduleRules
    store: SiteStore
    stats: BucketedTable
    log: AppendOnlyTable

    def take(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write the files, log and stats in order. A retried batch resumes from its log entry, if one exists."""
        if not self.log.has(batch_label):
            trigger_times = self._new_firings(batch_df)
            if not len(trigger_times):
                return
            self.log.append(
                self._publish(trigger_times),
                batch_label,
                last_firing=int(trigger_times[-1]),
            )
        written_df = staged(
            self.log.entry(batch_label).filter("json_sha256 IS NOT NULL")
        )
        paths_df = written_df.select(explode("paths").alias("path"), "as_of")
        self.store.invalidations.append(paths_df, batch_label)
        self.stats.upsert(written_df.drop("paths"), ["site_id"], label=batch_label)

    def _new_firings(self, batch_df: DataFrame) -> np.ndarray:
        """Return all unprocessed trigger times up to the batch's latest, even from files queued for a later batch."""
        fired_at_us = unix_micros("fired_at")
        triggers_df = read_table(self.store.spark, self.input_dir, "run_triggers")
        if self.log.exists():
            triggers_df = triggers_df.filter(
                fired_at_us > self.log.last()["last_firing"]
            )
        return timer.collect_trigger_times(
            triggers_df.filter(
                fired_at_us <= lit(batch_df.select(F.max(fired_at_us)).first()[0])
            )
        )

    def _sheet_states(
        self, rows_df: DataFrame, snapshots_df: DataFrame, trigger_times: np.ndarray
    ) -> DataFrame:
        """Return each sheet's content fingerprint at the first trigger and at each later one with a new snapshot."""
        fingerprint = content_fingerprint(self.rules).alias("content")
        versions_df = staged(
            filter_readable(snapshots_df).select(
                *VERSION_COLUMNS, "received_at", fingerprint
            )
        )
        snapshot_states_df = staged(
            timer.get_snapshots_at_triggers(versions_df, trigger_times)
        )
        first_trigger = timestamp_micros(lit(int(trigger_times[0])))
        overrides_df = snapshot_states_df.filter(col("fired_at") == first_trigger)
        baseline_df = compute_content_fingerprints(rows_df, overrides_df, self.rules)
        return snapshot_states_df.unionByName(
            baseline_df.withColumn("fired_at", first_trigger), allowMissingColumns=True
        )

    def _plan(
        self, sites_df: DataFrame, sheet_states_df: DataFrame, trigger_times: np.ndarray
    ) -> DataFrame:
        """Return the publications due at these triggers, numbered per site, with each site's last one flagged."""
        stats_df = self.stats.read()
        published_df = stats_df.select(
            "site_id", col("as_of").alias("fired_at"), "content"
        )
        site_states_df = (
            join_skewed(
                sheet_states_df,
                sites_df.select("sheet_id", "site_id", "template"),
                ["sheet_id"],
            )
            .select(
                "site_id",
                "fired_at",
                "snapshot_id",
                concat("content", "template").alias("content"),
            )
            .unionByName(published_df, allowMissingColumns=True)
        )
        site_window = Window.partitionBy("site_id").orderBy("as_of")
        return (
            timer.plan_publications(
                site_states_df, "site_id", trigger_times, self.max_age_hours
            )
            .withColumnRenamed("fired_at", "as_of")
            .join(stats_df.select("site_id", "publish_count"), "site_id", "left")
            .withColumn(
                "publish_count",
                zeroifnull("publish_count") + row_number().over(site_window),
            )
            .withColumn("is_last", lead("as_of").over(site_window).isNull())
        )

    def _publish(self, trigger_times: np.ndarray) -> DataFrame:
        """Write each due site once, as of its last publication, and return the publication log rows."""
        spark, rules = self.store.spark, self.rules
        sites_df, rows_df, snapshots_df = read_tables(
            spark, self.input_dir, "sites", "sheet_rows", "sheet_snapshots"
        )
        templates_df = read_templates(spark, self.input_dir, self.templates_dir)
        publishable_df = staged(
            filter_publishable(
                with_status(sites_df, get_sheet_ids(sites_df), templates_df, rules)
            )
            .select("site_id", "sheet_id", "zone")
            .join(
                templates_df.select(
                    "site_id", template_fingerprint(rules).alias("template")
                ),
                "site_id",
            )
        )
        plan_df = staged(
            self._plan(
                publishable_df,
                self._sheet_states(rows_df, snapshots_df, trigger_times),
                trigger_times,
            )
        )
        due_df = staged(plan_df.filter("is_last").join(publishable_df, "site_id"))
        site_versions_df = due_df.select(
            "site_id", versioned_sheet_id().alias("sheet_id"), "zone", "as_of"
        )
        results_df = self.store.publish(
            site_versions_df,
            get_versioned_rows(rows_df, snapshots_df, due_df),
            templates_df,
            rules,
        )
        files_df = get_published_pairs(results_df)
        path_cols = (
            concat(lit("/"), "site_id", lit(file_type.suffix))
            for file_type in (PAGE, DOCUMENT)
        )
        return plan_df.join(files_df, "site_id").select(
            *("site_id", "publish_count", "as_of", "reason", "snapshot_id"),
            *(
                when(col("is_last"), col(name)).alias(name)
                for name in files_df.columns[1:]
            ),
            "content",
            array(*path_cols).alias("paths"),
        )


def stream_timer_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_age_hours: int = 12,
    templates_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """On each timer trigger, republish sites whose listings or template changed or whose files have expired.

    Sheets and templates are reloaded for every micro-batch. Triggers processed together are coalesced into
    one write per site, but each publication is logged in ``publications`` with its reason and paths. A site
    whose write is rejected is not logged and remains due. Returns ``timer_stats``, which holds the latest
    publication for each site.
    """
    require_positive(max_age_hours=max_age_hours)
    output_folder = resolve_output_folder(spark, output_dir)
    keep_versions = pace.keep_versions
    stats = BucketedTable(
        spark,
        output_folder,
        "timer_stats",
        _PUBLISH_STATS_SCHEMA,
        by="site_id",
        keep_versions=keep_versions,
    )
    sinks = (
        SiteStore(spark, output_folder, keep_versions),
        stats,
        AppendOnlyTable(spark, output_folder, "publications"),
    )
    publisher = _Publisher(input_dir, templates_dir, max_age_hours, rules, *sinks)
    pace.run(
        pace.read(spark, input_dir, "run_triggers"),
        publisher.take,
        output_folder,
        "timer-publish",
    )
    return stats.read().drop("content")
