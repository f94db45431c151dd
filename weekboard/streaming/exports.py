"""Streaming job that ingests raw sheet exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, lit

from weekboard.concurrency import run_concurrently
from weekboard.scratch import resolve_output_folder, staged
from weekboard.sinks.tables import AppendOnlyTable
from weekboard.sources.json_exports import (
    filter_invalid_deliveries,
    parse_deliveries,
    filter_valid_deliveries,
)
from weekboard.streaming.runner import DEFAULT_TRIGGER_CONFIG, TriggerConfig

_DELIVERY_SCHEMA = "delivery_id BIGINT, received_at TIMESTAMP"
_SNAPSHOT_SCHEMA = "sheet_id STRING, snapshot_ts TIMESTAMP, row_count BIGINT, grid ARRAY<ARRAY<STRING>>"


def stream_export_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Ingest each raw sheet export exactly once into ``export_snapshots`` or ``export_quarantine``.

    Deliveries are deduplicated by id in a single state store with no watermark, so duplicates are dropped
    however late they arrive and a batch never has to read the output tables.
    """
    output = resolve_output_folder(spark, output_dir)
    snapshot_table = AppendOnlyTable(
        spark, output, "export_snapshots", f"{_DELIVERY_SCHEMA}, {_SNAPSHOT_SCHEMA}"
    )
    quarantine_table = AppendOnlyTable(
        spark,
        output,
        "export_quarantine",
        f"{_DELIVERY_SCHEMA}, problem STRING, payload STRING",
    )

    def ingest_batch(batch: DataFrame, label: str) -> None:
        parsed = staged(parse_deliveries(batch))
        run_concurrently(
            batch.sparkSession,
            lambda: snapshot_table.append(filter_valid_deliveries(parsed), label),
            lambda: quarantine_table.append(filter_invalid_deliveries(parsed), label),
        )

    deduplicated = pace.read(spark, input_dir, "json_exports").dropDuplicates(
        ["delivery_id"]
    )
    pace.run(deduplicated, ingest_batch, output, "export-ingest")
    deliveries = (
        snapshot_table.read()
        .withColumn("outcome", lit("stored"))
        .unionByName(
            quarantine_table.read().withColumn("outcome", lit("quarantined")),
            allowMissingColumns=True,
        )
    )
    grid_row_count = array_size("grid").cast("long").alias("grid_rows")
    return deliveries.select(
        "delivery_id",
        "received_at",
        "outcome",
        "sheet_id",
        "snapshot_ts",
        "row_count",
        grid_row_count,
    )
