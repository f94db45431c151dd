"""Count the tokens of each document in flat token files that have no index.

Each file contains only fixed-width token ids, with an end-of-document id after each document. Files are
split into blocks that are scanned for that id independently, so even a single huge file is processed in
parallel. A prefix scan over one summary row per block then gives each block the number of preceding
documents and the start offset of the document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from weekboard import storage
from weekboard.scratch import staged
from weekboard.settings import require_positive
from weekboard.shipping import ship_package

_BLOCKS_PER_TASK = 16
_BLOCKS_PER_STRETCH = 4_096


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """List the ``path`` and ``byte_count`` of the token files in a folder without reading their content."""
    files_df = spark.read.load(
        storage.to_absolute_location(folder), "binaryFile", pathGlobFilter=pattern
    )
    return files_df.select("path", col("length").alias("byte_count"))


def _find_separators(
    separator: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add an ``ends`` column with the offset just after each separator in the block."""
    id_bytes = id_type.itemsize
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            with storage.open_file(block["path"]) as file:
                ids = np.frombuffer(
                    file.read_at(block["size"] * id_bytes, block["first"] * id_bytes),
                    id_type,
                )
            ends = pa.array(
                [np.flatnonzero(ids == separator) + 1], pa.list_(pa.int32())
            )
            yield batch[i : i + 1].append_column("ends", ends)


def _carried(summary_df: DataFrame, group: list[str], order: str) -> DataFrame:
    """Return the sum of ``documents`` and the maximum ``last_end`` over the preceding rows of each group."""
    preceding = (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    doc_count = F.sum("documents").over(preceding)
    last_end = F.max("last_end").over(preceding)
    return summary_df.select(
        *group, order, coalesce(doc_count, lit(0)), coalesce(last_end, lit(0))
    )


def _prefix_scan(scanned_df: DataFrame) -> DataFrame:
    """Compute each block's ``documents_before`` and ``open_since``, in two levels because files may be huge."""
    blocks_df = scanned_df.select(
        "path",
        "block",
        expr(f"block div {_BLOCKS_PER_STRETCH}").alias("stretch"),
        F.size("ends").alias("documents"),
        (col("first") + try_element_at("ends", lit(-1))).alias("last_end"),
    )
    group_keys = ["path", "stretch"]
    aggregates = F.sum("documents").alias("documents"), F.max("last_end").alias(
        "last_end"
    )
    outer_df = _carried(
        blocks_df.groupBy(*group_keys).agg(*aggregates), ["path"], "stretch"
    )
    inner_df = _carried(blocks_df, group_keys, "block").toDF(
        *group_keys, "block", "documents", "last_end"
    )
    return inner_df.join(
        outer_df.toDF(*group_keys, "outer_documents", "outer_end"), group_keys
    ).select(
        "path",
        "block",
        (col("documents") + col("outer_documents")).alias("documents_before"),
        greatest("last_end", "outer_end").alias("open_since"),
    )


def count_tokens(
    files_df: DataFrame,
    separator: int,
    *,
    id_type: str = "<u2",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Count the tokens of each document in the files given by ``path`` and ``byte_count``.

    Returns one row per document with ``path``, its zero-based ``ordinal`` and ``start`` token offset in
    the file, and ``n_tokens`` excluding the separator. ``id_type`` is a NumPy dtype. Two consecutive
    separators delimit an empty document, and a long document may span any number of blocks. Tokens
    after a file's last separator form a document with ``terminated`` false; trailing bytes that do not
    make a complete id are ignored. Empty files and rows with a null produce no documents, duplicate
    paths are read once, and other columns are ignored.
    """
    require_positive(block_tokens=block_tokens)
    spark = files_df.sparkSession
    id_type = np.dtype(id_type)
    ship_package(spark)
    blocks_df = staged(
        files_df.groupBy("path")
        .agg(expr(f"max(byte_count) div {id_type.itemsize}").alias("file_tokens"))
        .filter("path IS NOT NULL AND file_tokens > 0")
        .withColumn(
            "block", explode(expr(f"sequence(0, (file_tokens - 1) div {block_tokens})"))
        )
        .withColumn("first", col("block") * block_tokens)
        .withColumn("size", least(col("file_tokens") - col("first"), lit(block_tokens)))
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, blocks_df.count() // _BLOCKS_PER_TASK
    )
    schema = StructType(
        [*blocks_df.schema, StructField("ends", ArrayType(IntegerType()))]
    )
    ends_df = staged(
        blocks_df.repartition(n_tasks).mapInArrow(
            partial(_find_separators, separator, id_type), schema
        )
    )
    return ends_df.join(_prefix_scan(ends_df), ["path", "block"]).select(
        "path", inline(_documents_in_block())
    )


def _documents_in_block() -> Column:
    """Build an array with one struct for each document that ends in the block."""
    first = col("first")
    size = col("size")
    ends = col("ends")
    is_unterminated = (first + size == col("file_tokens")) & ~try_element_at(
        ends, lit(-1)
    ).eqNullSafe(size)

    def build_document(end: Column, index: Column) -> Column:
        start = coalesce(first + get(ends, index - 1), "open_since")
        terminated = index < F.size(ends)
        return struct(
            (col("documents_before") + index).alias("ordinal"),
            start.alias("start"),
            (first + end - start - terminated.cast("long")).alias("n_tokens"),
            terminated.alias("terminated"),
        )

    document_ends = when(
        is_unterminated, array_append(ends, size.cast("int"))
    ).otherwise(ends)
    return transform(document_ends, build_document)
