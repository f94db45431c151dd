"""Streaming jobs that monitor sheet edits.

Late snapshots must always be counted, so these jobs set no watermark. Each grid is reduced to
a few values before the first shuffle, and the deduplication state stores only ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    size,
    window,
)

from weekboard.functions.grids import listing_outcomes
from weekboard.functions.instants import SECONDS_PER_WEEK, time_bucket_index
from weekboard.operators.arrivals import merge_sessions, to_single_save_sessions
from weekboard.operators.snapshots import VERSION_COLUMNS
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules, require_positive
from weekboard.sinks.tables import BucketedTable
from weekboard.streaming.runner import DEFAULT_TRIGGER_CONFIG, TriggerConfig

_OUTCOME_RATES_SCHEMA = "window_start TIMESTAMP, outcome STRING, listing_count BIGINT, snapshot_count BIGINT"
_EDIT_SESSIONS_SCHEMA = (
    "sheet_id STRING, first_save TIMESTAMP, last_save TIMESTAMP, save_count BIGINT, "
    "last_snapshot_id BIGINT"
)


def stream_reject_rates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain ``reject_rates``: accepted and rejected listing counts by reason and ``snapshot_ts`` hour."""
    output = resolve_output_folder(spark, output_dir)
    listing_count = size("outcomes") - size(array_remove("outcomes", col("outcome")))
    outcomes = listing_outcomes(rules).alias("outcomes")
    hourly_counts = (
        pace.read_snapshots_once(
            spark, input_dir, "snapshot_id", "snapshot_ts", outcomes
        )
        .withColumn("outcome", explode(array_distinct("outcomes")))
        .groupBy(window("snapshot_ts", "1 hour"), "outcome")
        .agg(
            F.sum(listing_count).alias("listing_count"),
            count("*").alias("snapshot_count"),
        )
        .select(
            col("window.start").alias("window_start"),
            "outcome",
            "listing_count",
            "snapshot_count",
        )
    )
    week_bucket = time_bucket_index(col("window_start"), SECONDS_PER_WEEK)
    table = BucketedTable(
        spark,
        output,
        "reject_rates",
        _OUTCOME_RATES_SCHEMA,
        by=week_bucket,
        keep_versions=pace.keep_versions,
    )

    def upsert_batch(batch: DataFrame, label: str) -> None:
        table.upsert(staged(batch, spark), ["window_start", "outcome"], label=label)

    pace.run(hourly_counts, upsert_batch, output, "reject-rates", mode="update")
    return table.read()


def stream_edit_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain ``edit_sessions`` by sessionizing each sheet's saves on gaps longer than ``gap_minutes``.

    Each batch is merged into the stored sessions of its sheets, so a late save can merge two sessions.
    """
    require_positive(gap_minutes=gap_minutes)
    output = resolve_output_folder(spark, output_dir)
    keep_versions = pace.keep_versions
    table = BucketedTable(
        spark,
        output,
        "edit_sessions",
        _EDIT_SESSIONS_SCHEMA,
        by="sheet_id",
        keep_versions=keep_versions,
    )

    def merge_batch(batch: DataFrame, label: str) -> None:
        new_sessions = staged(to_single_save_sessions(batch), spark)
        if not table.has(label):
            stored_sessions = table.read(new_sessions).join(
                new_sessions.select("sheet_id").distinct(), "sheet_id", "left_semi"
            )
            table.upsert(
                merge_sessions(new_sessions.unionByName(stored_sessions), gap_minutes),
                ["sheet_id"],
                new_sessions,
                label,
            )

    saves = pace.read_snapshots_once(spark, input_dir, *VERSION_COLUMNS)
    pace.run(saves, merge_batch, output, "edit-sessions")
    return table.read()
