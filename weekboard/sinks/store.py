"""The public store: the directory that sites are served from, and its metadata tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    exists,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import DataType

from weekboard import storage
from weekboard.concurrency import run_concurrently
from weekboard.functions.instants import timestamp_literal
from weekboard.operators import schedule
from weekboard.operators.layout import PartitionLayout, split_by_load
from weekboard.operators.programmes import build_merged_records, merged_tiebreakers
from weekboard.operators.sites import join_templates, estimate_task_count
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.shipping import ship_package
from weekboard.sinks.assembly import DOCUMENT, PAGE, FileKind
from weekboard.sinks.documents import write_site_files
from weekboard.sinks.failures import set_failures_aside, try_write
from weekboard.sinks.tables import BucketedTable, AppendOnlyTable
from weekboard.sources.folders import scan_files, with_file_text

_MANIFEST_SCHEMA = (
    "file_name STRING, content_type STRING, modified_at TIMESTAMP, byte_count BIGINT, "
    "site_id STRING, meeting_count BIGINT, sha256 STRING"
)


def write_schedules(
    sites: DataFrame,
    sheet_rows: DataFrame,
    folder: str,
    kinds: Sequence[FileKind],
    *,
    templates: DataFrame | None = None,
    sessions: DataFrame | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Build schedules from sheet rows and any one-off sessions, and write them with ``write_site_files``.

    ``sites`` is read several times, so it should already be materialized.
    """
    order_by = [
        asc_nulls_last("next_occurrence"),
        *(["row_idx"] if sessions is None else merged_tiebreakers()),
    ]

    def serialize(sorted_df: DataFrame) -> DataFrame:
        return schedule.with_json(
            schedule.to_meeting_records(sorted_df, rules)
            if sessions is None
            else sorted_df
        )

    def write(
        sites_df: DataFrame,
        meetings: DataFrame,
        tasks: int | None,
        by: str | None = None,
    ) -> DataFrame:
        is_ranged_weekly = sessions is None and by is None
        templated = (
            sites_df
            if templates is None
            else join_templates(sites_df, templates, narrow_first=is_ranged_weekly)
        )
        return write_site_files(
            templated,
            meetings,
            order_by,
            serialize,
            folder,
            kinds,
            rules.marker,
            tasks,
            by,
        )

    def write_weekly(
        sites_df: DataFrame, rows_df: DataFrame, layout: PartitionLayout
    ) -> DataFrame:
        cell_cols = schedule.RECORD_CELLS
        meetings = schedule.build_site_meetings(
            sites_df, rows_df, *cell_cols, rules=rules, layout=layout
        )
        columns = ["site_id", "next_occurrence", "row_idx", *cell_cols]
        if layout.by_sheet:
            return write(
                sites_df,
                meetings.select("sheet_id", *columns),
                layout.tasks,
                by="sheet_id",
            )
        return write(sites_df, meetings.select(*columns), layout.tasks)

    if sessions is None:
        return reduce(
            DataFrame.unionByName,
            [write_weekly(*split) for split in split_by_load(sites, sheet_rows)],
        )
    merged = build_merged_records(sites, sheet_rows, sessions, rules)
    # Partition large inputs by row count. Sizing by bytes gives a few long tasks that leave cores idle.
    return write(
        sites,
        merged,
        estimate_task_count(sheet_rows) if "is_long" in merged.columns else None,
    )


def cache_path() -> Column:
    """Return the URL path under which ``file_name`` is served and cached."""
    return concat(lit("/"), "file_name")


def _stored_path() -> Column:
    """Return a file's path in the store, hashing names that are invalid or would allow path traversal."""
    name = col("file_name")

    def is_unsafe(segment: Column) -> Column:
        return (
            segment.isin("", ".", "..")
            | segment.contains("\0")
            | (octet_length(segment) > storage.MAX_NAME_BYTES)
        )

    hashed_path = concat(lit("_unsafe_names/"), sha2(name, 256))
    return when(exists(F.split(name, "/"), is_unsafe), hashed_path).otherwise(name)


def _put_files(
    folder: str, staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def put_file(file: dict) -> dict:
        location = storage.join(folder, file["path"])
        if "/" in file["path"]:
            storage.make_folder(storage.parent(location))
        storage.write_file_atomically(
            location, [file["content"]], staging, file["content_type"]
        )
        return {"error": None}

    for batch in batches:
        files = batch.select(["path", "content", "content_type"]).to_pylist()
        errors = storage.for_each_file(
            folder, lambda file: try_write(partial(put_file, file))["error"], files
        )
        yield batch.drop_columns("content").append_column(
            "error", pa.array(errors, pa.string())
        )


def _run_label(as_of: datetime) -> str:
    return f"run-{as_of.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}"


class SiteStore:
    """Manages the files under ``<output_dir>/public``, their manifest and the cache invalidation log.

    Permanent write failures are logged to ``write_failures`` and don't affect other sites.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, keep_versions: int | None = None
    ) -> None:
        self.spark = spark
        self.output_dir = storage.to_absolute_location(output_dir)
        self.folder = storage.join(self.output_dir, "public")
        self._copy_marker = storage.join(self.output_dir, "_copied_in")
        self.manifest = BucketedTable(
            spark,
            output_dir,
            "manifest",
            _MANIFEST_SCHEMA,
            by="file_name",
            keep_versions=keep_versions,
        )
        self.invalidations = AppendOnlyTable(
            spark, output_dir, "invalidations", "path STRING, as_of TIMESTAMP"
        )

    def _enter(self, files: DataFrame) -> None:
        self.manifest.upsert(
            files.to(DataType.fromDDL(_MANIFEST_SCHEMA)), ["file_name"]
        )

    def _record(self, receipts: DataFrame) -> DataFrame:
        """Record materialized receipts in the manifest or the failure log, and return the successful ones."""
        log_failures = partial(set_failures_aside, receipts, self.output_dir)
        return run_concurrently(
            self.spark,
            log_failures,
            lambda: self._enter(receipts.filter("error IS NULL")),
        )[0]

    def publish(
        self,
        sites: DataFrame,
        sheet_rows: DataFrame,
        templates: DataFrame,
        rules: ScheduleRules = DEFAULT_RULES,
        sessions: DataFrame | None = None,
    ) -> DataFrame:
        """Write each site's page, then its JSON, and return the receipts. Other files are left unchanged.

        ``sites`` must contain only publishable sites and include ``zone`` and ``as_of``.
        """
        options = {"templates": templates, "sessions": sessions, "rules": rules}
        return self._record(
            write_schedules(sites, sheet_rows, self.folder, (PAGE, DOCUMENT), **options)
        )

    def put(self, files: DataFrame, invalidating: bool = False) -> DataFrame:
        """Write a file per row of ``file_name``, ``content_type``, ``body`` and ``modified_at``; return receipts.

        Invalidations are logged before the manifest is updated, so an interrupted run can't lose them.
        """
        ship_package(self.spark)
        derived_cols = {
            "byte_count": octet_length("body").cast("long"),
            "sha256": sha2("body", 256),
            "path": _stored_path(),
            "content": col("body").cast("binary"),
        }
        files = files.withColumns(derived_cols).drop("body")
        receipt_schema = (
            files.drop("content").withColumn("error", lit(None).cast("string")).schema
        )
        storage.make_folder(self.folder)
        with storage.TempFolder(self.output_dir, "_staging") as staging:
            receipts = staged(
                files.mapInArrow(
                    partial(_put_files, self.folder, staging), receipt_schema
                )
            )
        if invalidating:
            self.invalidate(receipts.filter("error IS NULL"))
        return self._record(receipts)

    def with_body(self, files: DataFrame) -> DataFrame:
        """Add a ``body`` column with each file's current content to the given manifest entries."""
        return with_file_text(
            files.withColumn("path", _stored_path()), self.folder, "body", "path"
        ).drop("path")

    def is_new(self) -> bool:
        """Return whether the store is empty or holds only files from an incomplete ``copy_in``."""
        if self.manifest.exists():
            return False
        return not storage.exists(self.folder) or storage.exists(self._copy_marker)

    def copy_in(self, files: DataFrame) -> None:
        """Seed a new store from a table of files, preserving content types and timestamps in the manifest."""
        storage.make_folder(self.output_dir)
        storage.write_chunks(self._copy_marker, [])
        self.put(files)

    def recover(self) -> None:
        """Backfill the manifest with files that an interrupted run wrote but never recorded."""
        if not storage.exists(self.folder):
            return
        files = scan_files(self.spark, self.folder).drop("content")
        if last_commit_time := self.manifest.written_at():
            files = files.filter(
                col("modified_at") > timestamp_literal(last_commit_time)
            )
        if not files.isEmpty():
            name = col("file_name")
            content_type = when(name.endswith(PAGE.suffix), PAGE.content_type).when(
                name.endswith(DOCUMENT.suffix), DOCUMENT.content_type
            )
            self._enter(staged(files.withColumn("content_type", content_type)))

    def invalidate(self, receipts: DataFrame, label: str | None = None) -> None:
        """Log cache invalidations for newly written files. Idempotent for a given label."""
        paths = receipts.select(
            cache_path().alias("path"), col("modified_at").alias("as_of")
        )
        self.invalidations.append(paths, label or storage.unique_name())

    def finish_run(self, as_of: datetime) -> None:
        """Log a wildcard cache invalidation, which also marks the run as finished."""
        wildcard_df = self.spark.sql("SELECT '*' AS file_name").withColumn(
            "modified_at", timestamp_literal(as_of)
        )
        self.invalidate(
            wildcard_df, None if self.has_finished(as_of) else _run_label(as_of)
        )

    def has_finished(self, as_of: datetime) -> bool:
        """Return whether a run with this ``as_of`` completed ``finish_run``."""
        return self.invalidations.has(_run_label(as_of))
