"""Read folders of text files, one row per file."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, substring_index

from weekboard import storage
from weekboard.shipping import ship_package

_FILES_PER_BATCH = 64


def scan_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Return ``file_name``, ``byte_count``, ``modified_at`` and ``content`` for each non-empty file.

    Spark treats names that start with ``.`` or ``_`` as hidden and skips them.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
    return reader.load(storage.to_absolute_location(folder)).select(
        substring_index("path", "/", -1).alias("file_name"),
        col("length").alias("byte_count"),
        col("modificationTime").alias("modified_at"),
        "content",
    )


def _read_file_batches(
    folder: str, path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
            chunk = batch.slice(offset, _FILES_PER_BATCH)
            locations = [storage.join(folder, name) for name in chunk[path].to_pylist()]
            contents = storage.for_each_file(folder, storage.read_bytes, locations)
            yield chunk.append_column("content", pa.array(contents, pa.binary()))


def _decode_content(files: DataFrame, text_column: str) -> DataFrame:
    return files.withColumn(
        text_column, make_valid_utf8(col("content").cast("string"))
    ).drop("content")


def with_file_text(
    files: DataFrame, folder: str, text_column: str, path: str = "file_name"
) -> DataFrame:
    """Add the text of the file named in the ``path`` column. Each file must fit in a single column value."""
    ship_package(files.sparkSession)
    schema = files.withColumn("content", lit(None).cast("binary")).schema
    return _decode_content(
        files.mapInArrow(
            partial(_read_file_batches, storage.to_absolute_location(folder), path),
            schema,
        ),
        text_column,
    )


def read_text_files(
    spark: SparkSession, folder: str, suffix: str, text_column: str
) -> DataFrame:
    """Return ``file_name`` and the exact UTF-8 text, in ``text_column``, of each file with the suffix."""
    files = _decode_content(
        scan_files(spark, folder, suffix).select("file_name", "content"), text_column
    )
    # Spark skips empty and hidden files, but empty templates and sheet ids starting with "_" must be read.
    skipped_files = [
        (entry.base_name,)
        for entry in storage.list_files(storage.to_absolute_location(folder))
        if entry.base_name.endswith(suffix)
        and (entry.size == 0 or entry.base_name[0] in "._")
    ]
    if not skipped_files:
        return files
    return files.union(
        with_file_text(
            spark.createDataFrame(skipped_files, "file_name STRING"),
            folder,
            text_column,
        )
    )
