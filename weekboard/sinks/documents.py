"""Writes each site's schedule to files with fixed names, without buffering a whole schedule in memory.

Meetings from all sites are globally sorted, with opening and closing sentinel rows around each site,
and range-partitioned. This keeps tasks balanced however skewed the site sizes are.

1. Each task publishes the sites that fit entirely within one of its Arrow batches. For a site that
   spans a batch boundary, it writes that batch's slice to a part file.
2. The part metadata, not the content, is shuffled by site, and each split site's parts are
   streamed into its output files. A single file and its SHA-256 must be produced in order, so
   this copy is sequential; sorting, serialization and compression are all done in step 1.

Sites known to be small skip range partitioning. They are sorted and written by the task that
already holds their meetings, which runs both steps without a shuffle.

Output is deterministic and files are renamed into place, so tasks are safe to retry. A permanent
write failure only stops the affected site.
"""

from __future__ import annotations

import errno
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    instr,
    left,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekboard import storage
from weekboard.functions.records import JS_ASSIGNMENT_PREFIX, document_start
from weekboard.scratch import staged
from weekboard.shipping import ship_package
from weekboard.sinks import assembly
from weekboard.sinks.assembly import (
    GZIPPED_DOCUMENT,
    PAGE,
    Block,
    FileKind,
    FileEnvelope,
)
from weekboard.sinks.failures import try_write

_OPENING, _MEETING, _CLOSING = range(3)
_SITE_COLUMNS = ("site_id", "sequence", "modified_at", "frame", "locked")
_RESULTS_PER_BATCH = 10_000

_RECEIPT_FIELDS = [
    ("file_name", pa.string()),
    ("site_id", pa.string()),
    ("content_type", pa.string()),
    ("modified_at", pa.timestamp("us", "UTC")),
    ("meeting_count", pa.int64()),
    ("byte_count", pa.int64()),
    ("sha256", pa.string()),
    ("stored_bytes", pa.int64()),
    ("error", pa.string()),
]
_PART_FIELDS = [
    ("sequence", pa.int64()),
    ("part", pa.string()),
    ("frame", pa.struct([(name, pa.string()) for name in FileEnvelope._fields])),
    ("locked", pa.list_(pa.string())),
]

# A write result is either the receipt for an output file or the metadata for a part file.
_WRITE_RESULT_SCHEMA = pa.schema(_RECEIPT_FIELDS + _PART_FIELDS)


@dataclass(frozen=True)
class _SiteFileWriter:
    folder: str
    staging: str
    kinds: tuple[FileKind, ...]

    @cached_property
    def _drafts(self) -> str:
        """Per-task directory for in-progress files, which avoids lock contention on a shared directory."""
        return storage.TempFolder(self.staging, "drafts").location

    def write_whole_sites(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(self._batch_notes(batch)), _WRITE_RESULT_SCHEMA
            )

    def join_split_sites(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        receipts = self._receipts(
            result for batch in batches for result in batch.to_pylist()
        )
        while receipt_batch := list(islice(receipts, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(receipt_batch, pa.schema(_RECEIPT_FIELDS))

    def write_and_join(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return self.join_split_sites(self.write_whole_sites(batches))

    def _batch_notes(self, batch: pa.RecordBatch) -> Iterator[dict]:
        sections = batch["section"].to_numpy()
        json_texts = (
            batch["json_text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        site_offsets = [0, *pc.run_end_encode(batch["site_id"]).run_ends.to_pylist()]
        first_rows = batch.select(_SITE_COLUMNS).take(site_offsets[:-1]).to_pylist()

        def write_site_slice(index: int) -> list[dict]:
            start = site_offsets[index]
            end = site_offsets[index + 1]
            meetings = json_texts[start:end][sections[start:end] == _MEETING]
            site = {**first_rows[index], "meeting_count": len(meetings)}
            body = b",".join(meetings)
            if sections[start] == _OPENING and sections[end - 1] == _CLOSING:
                return list(self._publish(site, lambda: [Block(body)]))
            return [{**site, "part": self._save_part(body) if body else None}]

        return chain(
            *storage.for_each_file(
                self.folder, write_site_slice, range(len(first_rows))
            )
        )

    def _receipts(self, results: Iterable[dict]) -> Iterator[dict]:
        for _, site_results in groupby(results, itemgetter("site_id")):
            first, *rest = site_results
            if first["file_name"] is not None:
                yield from (first, *rest)
                continue
            first["meeting_count"] += sum(result["meeting_count"] for result in rest)
            parts = [result["part"] for result in (first, *rest) if result["part"]]
            yield from self._publish(first, partial(map, self._load_part, parts))

    def _publish(
        self, site: dict, load_meetings: Callable[[], Iterable[Block]]
    ) -> Iterator[dict]:
        def write(name: str, kind: FileKind) -> dict:
            if name in (site["locked"] or ()):
                raise PermissionError(
                    errno.EPERM, "the store has locked this file", name
                )
            location = storage.join(self.folder, name)
            return assembly.write_file(
                location,
                kind,
                FileEnvelope(**site["frame"]),
                load_meetings,
                self._drafts,
            )

        for kind in self.kinds:
            name = site["site_id"] + kind.suffix
            outcome = try_write(partial(write, name, kind))
            yield {
                "file_name": name,
                "site_id": site["site_id"],
                "content_type": kind.content_type,
                "modified_at": site["modified_at"],
                "meeting_count": site["meeting_count"],
                **outcome,
            }
            if "error" in outcome:
                return

    def _save_part(self, body: bytes) -> str:
        name = storage.unique_name()
        storage.write_chunks(storage.join(self.staging, name), [body])
        if GZIPPED_DOCUMENT in self.kinds:
            storage.write_chunks(
                storage.join(self.staging, f"{name}.z"), [assembly.deflate_block(body)]
            )
        return name

    def _load_part(self, name: str) -> Block:
        file_names = [name, f"{name}.z"] if GZIPPED_DOCUMENT in self.kinds else [name]
        return Block(
            *(
                storage.read_bytes(storage.join(self.staging, file_name))
                for file_name in file_names
            )
        )


def _build_envelope(template: Column, marker: str) -> Column:
    """Build a site's ``FileEnvelope`` struct by splitting the template at the first marker only."""
    marker_pos = instr(template, marker)
    page_start = concat(left(template, marker_pos - 1), lit(JS_ASSIGNMENT_PREFIX))
    return struct(
        document_start(col("as_of")).alias("document_start"),
        when(marker_pos > 0, page_start).otherwise(template).alias("page_start"),
        when(marker_pos > 0, substr(template, marker_pos + len(marker))).alias(
            "page_end"
        ),
    )


def write_site_files(
    sites: DataFrame,
    meetings: DataFrame,
    order_by: Sequence[Column | str],
    serialize: Callable[[DataFrame], DataFrame],
    folder: str,
    kinds: Sequence[FileKind],
    marker: str,
    tasks: int | None = None,
    partition_col: str | None = None,
) -> DataFrame:
    """Write ``<site_id><suffix>`` for each site and file kind, in the order of ``kinds``.

    Args:
        sites: Has ``site_id`` and ``as_of``, plus ``template_html`` when writing pages. IDs must not
            contain a slash. An optional ``locked`` array lists files that the store won't overwrite.
        meetings: Meetings to write. Every row must belong to a site in ``sites``.
        order_by: Sort expressions that define a total order of meetings within a site.
        serialize: Row-wise transform that adds ``json_text`` to meetings. It runs after the shuffle,
            so only the smaller raw cells are shuffled and the range sampling pass stays cheap.
        folder: Output directory. Staging files are written next to it, not inside it.
        kinds: File formats to write for each site.
        marker: The template placeholder to replace with the schedule.
        tasks: Number of write tasks. By default, adaptive query execution derives it from the shuffle size.
        partition_col: Column in both DataFrames with one value per site and few meetings per value. Each
            value is written by one of the ``tasks``; meetings already partitioned this way aren't shuffled.

    Returns:
        One materialized receipt per attempted file, with ``modified_at`` set to the site's ``as_of``.
        A permanent write failure sets ``error``, and the site's remaining files are skipped.
    """
    ship_package(sites.sparkSession)
    template = col("template_html") if PAGE in kinds else lit(None).cast("string")
    locked = (
        col("locked") if "locked" in sites.columns else lit(None).cast("array<string>")
    )
    key_cols = ["site_id"]
    if partition_col is not None:
        sites = sites.repartition(tasks, partition_col)
        key_cols = [partition_col, "site_id"]
    sentinel_rows = sites.withColumn(
        "section", explode(lit([_OPENING, _CLOSING]))
    ).select(
        *key_cols,
        "section",
        col("as_of").alias("modified_at"),
        when(col("section") == _OPENING, _build_envelope(template, marker)).alias(
            "frame"
        ),
        locked.alias("locked"),
    )
    sort_cols = ["site_id", "section", *order_by]
    range_args = sort_cols if tasks is None else [tasks, *sort_cols]
    rows = meetings.withColumn("section", lit(_MEETING)).unionByName(
        sentinel_rows, allowMissingColumns=True
    )
    # Spark skips the hash shuffle when both sides of the union already have this partitioning.
    rows = (
        rows.repartitionByRange(*range_args)
        if partition_col is None
        else rows.repartition(tasks, partition_col)
    )
    serialized = (
        rows.sortWithinPartitions(*sort_cols)
        .withColumn("sequence", monotonically_increasing_id())
        .transform(serialize)
        # Arrow conversion is quadratic in the number of consecutive null arrays; empty arrays avoid this.
        .withColumn("locked", coalesce("locked", array()))
        .select(*_SITE_COLUMNS, "section", "json_text")
    )
    folder = storage.to_absolute_location(folder)
    storage.make_folder(folder)
    # Part metadata is tiny but triggers heavy I/O, so its partitions must not be coalesced by size.
    num_merge_partitions = sites.sparkSession.sparkContext.defaultParallelism
    receipt_schema = from_arrow_schema(pa.schema(_RECEIPT_FIELDS))
    with storage.TempFolder(storage.parent(folder), "_staging") as staging_dir:
        writer = _SiteFileWriter(folder, staging_dir, tuple(kinds))
        if partition_col is not None:
            return staged(serialized.mapInArrow(writer.write_and_join, receipt_schema))
        return staged(
            serialized.mapInArrow(
                writer.write_whole_sites, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            )
            .repartition(num_merge_partitions, "site_id")
            .sortWithinPartitions("site_id", "sequence")
            .mapInArrow(writer.join_split_sites, receipt_schema)
        )
