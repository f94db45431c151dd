"""Jobs that ingest raw inputs into typed rows and quarantine malformed data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, transform

from weekboard.functions.instants import timestamp_literal
from weekboard.functions.text import null_if_empty
from weekboard.operators import snapshots
from weekboard.operators.snapshots import (
    ROW_COLUMNS,
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    explode_grid,
)
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_EXPIRY, DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import BucketedTable, OverwriteTable
from weekboard.sources import csv_exports, json_exports
from weekboard.sources.cells import assemble_rows
from weekboard.sources.programmes import SESSION_KEY, flatten_sessions, parse_programmes
from weekboard.sources.tables import read_table
from weekboard.sources.templates import locate_markers, read_templates


def load_json_exports(
    spark: SparkSession, input_dir: str, output: str, exports_dir: str | None
) -> DataFrame:
    """Deduplicate deliveries, parse them once, write ``quarantined_deliveries`` and return the valid ones."""
    deliveries = json_exports.read_deliveries(spark, input_dir, exports_dir)
    parsed = staged(json_exports.parse_deliveries(deliveries.distinct()))
    OverwriteTable(spark, output, "quarantined_deliveries").replace(
        json_exports.filter_invalid_deliveries(parsed)
    )
    return json_exports.filter_valid_deliveries(parsed)


def sheet_scan_json(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Read raw JSON sheet exports into indexed rows of cell display text.

    Every valid delivery is kept. Invalid ones are written to ``quarantined_deliveries`` with their raw text.
    """
    valid = load_json_exports(
        spark, input_dir, resolve_output_folder(spark, output_dir), exports_dir
    )
    cells = coalesce(transform("cells", null_if_empty), array()).alias("cells")
    return explode_grid(valid).select(
        "delivery_id", "row_idx", "sheet_id", "snapshot_ts", "row_count", cells
    )


def sheet_scan_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Read CSV sheet exports into indexed rows.

    Files with unreliable row positions produce no rows and are listed in ``quarantined_files``.
    """
    output = resolve_output_folder(spark, output_dir)
    parsed = staged(
        csv_exports.parse_csv_files(
            csv_exports.read_csv_files(spark, input_dir, csv_dir)
        )
    )
    invalid_files = parsed.filter(col("problem").isNotNull()).select(
        "file_name", "problem"
    )
    OverwriteTable(spark, output, "quarantined_files").replace(invalid_files)
    return explode_grid(parsed).select(*ROW_COLUMNS)


def cells_to_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assemble individual cells into sheet rows of eight values."""
    return assemble_rows(read_table(spark, input_dir, "sheet_cells"))


def template_scan(
    spark: SparkSession,
    input_dir: str,
    *,
    templates_dir: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Read each site's full HTML template and locate the marker where the schedule is injected."""
    return locate_markers(read_templates(spark, input_dir, templates_dir), rules.marker)


def programme_flatten(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten event programmes into one row per session, with its channel's connection details.

    Malformed documents are listed in ``quarantined_programmes``.
    """
    output = resolve_output_folder(spark, output_dir)
    parsed = staged(parse_programmes(read_table(spark, input_dir, "programmes")))
    malformed = parsed.filter(col("document").isNull()).select(
        "programme_id", "site_id"
    )
    OverwriteTable(spark, output, "quarantined_programmes").replace(malformed)
    channel_cols = ("channel_title", "meeting_id", "password", "join_url")
    session_cols = ("start_text", "title", "speaker", "session_type", "language")
    return flatten_sessions(parsed).select(
        *SESSION_KEY, "site_id", *channel_cols, *session_cols
    )


def get_unapplied_snapshots(
    incoming_snapshots: DataFrame, applied_table: BucketedTable
) -> DataFrame:
    """Stage and return each sheet's latest snapshot, unless ``applied_table`` already has it or a newer one."""
    latest = staged(snapshots.get_latest_snapshots(incoming_snapshots))
    return (
        staged(snapshots.filter_newer_snapshots(latest, applied_table.read(latest)))
        if applied_table.exists()
        else latest
    )


def merge_snapshots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer snapshots into the sheet rows table, replacing whole sheets.

    The output ``sheet_rows`` table is initialised from the input; after that, only the buckets of
    replaced sheets are rewritten. ``merged_snapshots`` tracks the last snapshot applied to each sheet,
    so duplicate and out-of-order snapshots have no effect.
    """
    output = resolve_output_folder(spark, output_dir)
    rows_table = BucketedTable(spark, output, "sheet_rows", by="sheet_id")
    applied_table = BucketedTable(
        spark, output, "merged_snapshots", VERSION_SCHEMA, by="sheet_id"
    )
    unapplied = get_unapplied_snapshots(
        read_table(spark, input_dir, "sheet_snapshots"), applied_table
    )
    if not rows_table.exists():
        baseline_rows = read_table(spark, input_dir, "sheet_rows").distinct()
        rows = snapshots.replace_sheets(
            baseline_rows.withColumn("snapshot_id", lit(None).cast("long")), unapplied
        )
    elif unapplied.isEmpty():
        return rows_table.read()
    else:
        rows = explode_grid(unapplied)
    rows_table.upsert(rows.select(*ROW_COLUMNS, "snapshot_id"), ["sheet_id"], unapplied)
    applied_table.upsert(unapplied.select(*VERSION_COLUMNS), ["sheet_id"])
    return rows_table.read()


def expire_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    received_until: datetime = DEFAULT_EXPIRY,
) -> DataFrame:
    """Delete old, superseded snapshots, retaining those needed to rebuild every sheet from the cutoff onwards.

    The output ``sheet_snapshots`` table is initialised from the input. Snapshots received up to
    ``received_until`` are eligible for expiry. Only buckets with deletions are rewritten. Their previous
    files are removed if this run wrote them; files from earlier runs remain in the table's ``superseded``
    directories. Returns the retained snapshots, with the retention reason in ``kept_as``.
    """
    key_cols = ["sheet_id", "snapshot_id"]
    output = resolve_output_folder(spark, output_dir)
    table = BucketedTable(
        spark, output, "sheet_snapshots", by="sheet_id", keep_versions=1
    )
    if not table.exists():
        table.upsert(
            read_table(spark, input_dir, "sheet_snapshots").dropDuplicates(
                ["snapshot_id"]
            ),
            key_cols,
        )
    retention_labels = staged(
        snapshots.label_retention(table.read(), timestamp_literal(received_until))
    )
    expired = retention_labels.filter("kept_as IS NULL")
    if not expired.isEmpty():
        table.upsert(table.read().limit(0), key_cols, expired)
    return table.read().join(retention_labels.drop("sheet_id"), "snapshot_id")
