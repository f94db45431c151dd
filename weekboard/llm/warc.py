"""Store web pages as WARC records in seekable Zstandard bundles.

Records are grouped into small independent frames, and each bundle ends with a seek table. An index
maps every record id to its bundle, its frame and its offset in that frame. A point lookup therefore
reads a single frame, and a full scan can split a bundle across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekboard import storage
from weekboard.llm.corpus import content_hash, whole_text
from weekboard.llm.seekable import SeekableZstdReader, encode_seekable_chunks
from weekboard.llm.warc_records import format_record, parse_record
from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_AS_OF, require_positive
from weekboard.shipping import ship_package
from weekboard.sinks.tables import OverwriteTable

_INDEX_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("bundle", pa.string())]
    + [(name, pa.int64()) for name in ("frame", "offset", "length")]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
    ]
)
_FRAMES_PER_TASK = 128


def _record_id(page: Column, payload_hash: Column) -> Column:
    """Build a name-based UUID, so that a page gets the same id across task retries and runs."""
    digest = sha2(concat(to_json(page), F.hex(payload_hash)), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _with_revisit_fields(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Compute each page's record fields. Duplicates are found by shuffling payload hashes, not payloads."""
    html = whole_text("html")
    page = struct(col("page_id").cast("long").alias("page_id"), "url")
    pages = pages.select(page.alias("page"), html.cast("binary").alias("payload"))
    pages = pages.withColumn("address", content_hash(col("payload")))
    duplicates_df = staged(
        pages.where(length("payload") >= revisit_bytes)
        .groupBy("address")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    original = col("original")
    payload_hash = col("address")
    return join_skewed(pages, duplicates_df, ["address"], "left").select(
        "page.*",
        "payload",
        _record_id(col("page"), payload_hash).alias("record_id"),
        when(original != col("page"), _record_id(original, payload_hash)).alias(
            "refers_to"
        ),
    )


@dataclass(frozen=True)
class _BundleWriter:
    folder: str
    date: str
    frame_bytes: int
    bundle_bytes: int
    level: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for first_page in pages:
            bundle_name = f"{storage.unique_name()}.warc.zst"
            index_entries = []
            frames = self._frames(
                chain([first_page], pages), bundle_name, index_entries
            )
            storage.write_chunks(
                storage.join(self.folder, bundle_name),
                encode_seekable_chunks(frames, self.level),
            )
            yield pa.RecordBatch.from_arrays(
                list(zip(*index_entries)), schema=_INDEX_SCHEMA
            )

    def _frames(
        self, pages: Iterable[dict], bundle_name: str, index_entries: list[tuple]
    ) -> Iterator[bytes]:
        """Yield frames until the bundle is full, appending each record's location to ``index_entries``."""
        frame = bytearray()
        frame_number = 0
        total_bytes = 0
        for page in pages:
            record = format_record(page, self.date)
            if frame and len(frame) + len(record) > self.frame_bytes:
                yield frame
                frame = bytearray()
                frame_number = frame_number + 1
            index_entries.append(
                (page["record_id"], bundle_name, frame_number, len(frame), len(record))
            )
            frame += record
            total_bytes += len(record)
            if total_bytes >= self.bundle_bytes:
                break
        yield frame


def _parse_frame_records(content: bytes, offsets: list[int] | None) -> list[dict]:
    if offsets is not None:
        return [parse_record(content, offset)[0] for offset in offsets]
    records, offset = [], 0
    while offset < len(content):
        record, offset = parse_record(content, offset)
        records.append(record)
    return records


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requested_frames = (frame for batch in batches for frame in batch.to_pylist())
    for bundle_name, frames in groupby(requested_frames, itemgetter("bundle")):
        with storage.open_file(storage.join(folder, bundle_name)) as file:
            reader = SeekableZstdReader(file)
            for frame in frames:
                records = _parse_frame_records(
                    reader.frame(frame["frame"]), frame.get("offsets")
                )
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


class WarcArchive:
    """A folder containing ``bundles`` and the ``index`` of their records.

    Only bundles referenced by the committed index belong to the archive, so orphan files from failed
    or retried tasks are never read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        ship_package(spark)
        self._spark = spark
        self.bundles = storage.join(storage.to_absolute_location(folder), "bundles")
        self.index = OverwriteTable(spark, folder, "index")

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime = DEFAULT_AS_OF,
        revisit_bytes: int = 0,
        frame_bytes: int = 256 << 10,
        bundle_bytes: int = 256 << 20,
        level: int = 3,
    ) -> DataFrame:
        """Overwrite the archive with one record per (``page_id``, ``url``, ``html``) row, and return its index.

        Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the greatest id,
        then URL, becomes a response, and the others become revisits of it. Null ids sort lowest. Exact
        duplicate rows produce identical records with the same id. Null HTML becomes an empty payload, a
        null URL becomes ``about:blank``, and other columns are ignored. A record longer than
        ``frame_bytes`` gets its own frame. Empty input produces an empty index. Sizes are measured
        before compression.
        """
        require_positive(frame_bytes=frame_bytes, bundle_bytes=bundle_bytes)
        date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        writer = _BundleWriter(self.bundles, date, frame_bytes, bundle_bytes, level)
        storage.make_folder(self.bundles)
        index_df = _with_revisit_fields(pages, revisit_bytes).mapInArrow(
            writer, from_arrow_schema(_INDEX_SCHEMA)
        )
        return self.index.replace(index_df)

    def read(self) -> DataFrame:
        """Read all records. A revisit has a null ``payload``, and its ``refers_to`` identifies the original."""
        return self._records(self.index.read().select("bundle", "frame").distinct())

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Return one record per distinct ``record_id`` requested, reading only the frames that contain them."""
        locations_df = (
            self.index.read()
            .join(record_ids_df.select("record_id"), "record_id", "left_semi")
            .groupBy("record_id")
            .agg(F.min(struct("bundle", "frame", "offset")).alias("place"))
            .select("place.*")
        )
        return self._records(
            locations_df.groupBy("bundle", "frame").agg(
                collect_list("offset").alias("offsets")
            )
        )

    def _records(self, frames_df: DataFrame) -> DataFrame:
        # These rows are tiny but each triggers a frame read, so derive the task count from the row count.
        frames_df = staged(frames_df)
        n_tasks = max(
            self._spark.sparkContext.defaultParallelism,
            frames_df.count() // _FRAMES_PER_TASK,
        )
        sorted_df = frames_df.repartitionByRange(
            n_tasks, "bundle", "frame"
        ).sortWithinPartitions("bundle", "frame")
        return sorted_df.mapInArrow(
            partial(_read_frames, self.bundles), from_arrow_schema(_RECORD_SCHEMA)
        )
