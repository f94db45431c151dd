"""Shard data along a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in every column, so each shard covers a small bounding box
of the metadata, and a filter on any of the columns can prune most shards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    explode,
    expr,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from weekboard import storage
from weekboard.operators.ordering import with_range_slices
from weekboard.scratch import staged
from weekboard.session import get_state_partition_count
from weekboard.settings import SettingsError, require_positive
from weekboard.shipping import ship_package

_MAX_BITS = 12
# One row per range partition is broadcast, so past this limit the partitions get larger instead.
_MAX_RANGES = 200_000


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one row of ``bits``-bit coordinates per axis.

    This is a vectorised version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coords.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def count_bounds_below(value: Column, bounds: Column, size: int) -> Column:
    """Count how many of ``size`` ascending bounds are less than ``value``, by binary search; 0 for null."""

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds, count + step - 1) < value, count + step).otherwise(
            count
        )

    steps = [1 << power for power in range(size.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _with_slice_offsets(sliced_df: DataFrame, weight: Column) -> DataFrame:
    """Add ``before``, the summed weight of all preceding slices, and ``total``, that of all slices.

    The side that is globally sorted and broadcast has one row per partition, regardless of data size.
    """
    running_window = Window.orderBy("slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums_df = sliced_df.groupBy("slice").agg(F.sum(weight).alias("weight"))
    sums_df = sums_df.select(
        "slice",
        (F.sum("weight").over(running_window) - col("weight")).alias("before"),
        F.sum("weight").over(full_window).alias("total"),
    )
    return sliced_df.join(broadcast(sums_df), "slice")


def _quantise_dimension(df: DataFrame, dimension: str, n_bins: int) -> Column:
    """Quantise a column of any orderable type by its exact quantiles over all rows."""
    counts_df = (
        df.select(col(dimension).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    running_count = F.sum("count").over(Window.partitionBy("slice").orderBy("value"))
    bound_rows = (
        _with_slice_offsets(with_range_slices(counts_df, "value"), col("count"))
        .withColumn("reached", col("before") + running_count)
        .withColumn(
            "closed",
            expr(
                f"reached * {n_bins} div total - (reached - count) * {n_bins} div total"
            ),
        )
        .filter("closed > 0")
        .collect()
    )
    bounds = [
        row.value
        for row in sorted(bound_rows, key=lambda row: row.reached)
        for _ in range(row.closed)
    ]
    return count_bounds_below(col(dimension), lit(bounds), n_bins) if bounds else lit(0)


def _hilbert_index_column(point: Column, n_axes: int, bits: int) -> Column:
    @arrow_udf("long")
    def hilbert_index_udf(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(points.flatten().to_numpy().reshape(-1, n_axes).T, bits)
        )

    return hilbert_index_udf(point)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of the ``row`` struct: its string and binary lengths plus eight bytes per field."""
    fields = df.schema["row"].dataType
    names = (
        field.name
        for field in fields
        if field.dataType.typeName() in ("string", "binary")
    )
    lengths = (zeroifnull(octet_length(col("row")[name])) for name in names)
    return sum(lengths, lit(8 * len(fields)).cast("long"))


def _range_partition_by_bytes(
    df: DataFrame, order: Sequence[str], range_bytes: int
) -> DataFrame:
    """Range-partition by bytes and sort, adding the partition id as ``slice`` and position in it as ``place``.

    Spark balances range partitions by row count, but using length as a dimension clusters the longest
    texts and skews partition sizes. To compensate, each row adds one empty padding row (``companion``)
    to the shuffle per multiple of the mean row size that it holds. A partition then gets at most about
    twice its share of the bytes.
    """
    size = _estimate_row_bytes(df)
    total_bytes, mean_bytes = df.agg(F.sum(size), avg(size)).first()
    ranges = max(
        get_state_partition_count(df.sparkSession),
        (total_bytes or 0) // range_bytes + 1,
    )
    return (
        df.withColumn(
            "companion", explode(sequence(lit(0), floor(size / (mean_bytes or 1))))
        )
        .select(when(col("companion") == 0, col("row")).alias("row"), *order)
        .repartitionByRange(min(ranges, _MAX_RANGES), *order)
        # spark_partition_id() blocks predicate pushdown, so the padding rows are only dropped after the shuffle.
        .withColumn("slice", spark_partition_id())
        .filter("row IS NOT NULL")
        .sortWithinPartitions(*order)
        .withColumn("place", monotonically_increasing_id() % (1 << 33))
    )


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    key: str = "doc_id",
    bits: int = 8,
    range_bytes: int = 128 << 20,
) -> DataFrame:
    """Assign rows to shards along a Hilbert curve, adding ``curve_index``, ``shard`` and ``slot``.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. Each dimension is
    quantised to ``2 ** bits`` equal-frequency bins, with nulls in the first. Rows are range-sorted by
    curve index and then ``key``, so a hot cell is spread over tasks and shards like any other.

    ``slot`` is the zero-based position within a shard. Ties, null keys and duplicate rows each get a
    distinct slot. With fewer rows than shards, some shards stay empty; empty input gives no rows. Texts
    and other columns pass through unchanged, except that the three new columns replace any of the same
    name. Each task sorts about ``range_bytes``, regardless of the text lengths in its part of the curve.
    """
    require_positive(
        shards=shards, bits=bits, dimensions=len(dimensions), range_bytes=range_bytes
    )
    if bits > _MAX_BITS or bits * len(dimensions) > 63:
        raise SettingsError(
            f"a dimension takes at most {_MAX_BITS} bits, and all together at most 63"
        )
    ship_package(df.sparkSession)
    point = array(
        *(_quantise_dimension(df, dimension, 1 << bits) for dimension in dimensions)
    )
    curve_index = _hilbert_index_column(point, len(dimensions), bits)
    # The source partition id is a tiebreaker that spreads even exact duplicates across partitions.
    order = ["curve_index", "key", "origin"]
    keyed_df = df.select(struct("*"), curve_index, key, spark_partition_id()).toDF(
        "row", *order
    )
    sorted_df = staged(_range_partition_by_bytes(keyed_df, order, range_bytes))
    sharded_df = (
        _with_slice_offsets(sorted_df, lit(1))
        .withColumn("shard", expr(f"int((before + place) * {shards} div total)"))
        .withColumn(
            "slot",
            expr(f"before + place - (shard * total + {shards - 1}) div {shards}"),
        )
    )
    new_cols = ["curve_index", "shard", "slot"]
    return sharded_df.select(
        *(col("row")[name].alias(name) for name in df.drop(*new_cols).columns),
        *new_cols,
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], folder: str) -> None:
    """Write the output of ``assign_hilbert_shards`` to a new folder, with each shard's bounding box."""
    rows_path, boxes_path = (
        storage.join(storage.to_absolute_location(folder), name)
        for name in ("rows", "boxes")
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        rows_path
    )
    if sharded_df.isEmpty():
        sharded_df.write.mode("append").parquet(rows_path)
    bounds = (
        struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    sharded_df.groupBy("shard").agg(*bounds).write.parquet(boxes_path)


def find_overlapping_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the shards whose bounding boxes overlap the inclusive (low, high) range of each given dimension."""
    boxes_df = spark.read.parquet(
        storage.join(storage.to_absolute_location(folder), "boxes")
    )
    for name, (low, high) in ranges.items():
        boxes_df = boxes_df.filter(
            (col(name)["high"] >= low) & (col(name)["low"] <= high)
        )
    return sorted(row.shard for row in boxes_df.select("shard").collect())


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within ``ranges``, pruning shards that cannot contain a match."""
    df = spark.read.parquet(storage.join(storage.to_absolute_location(folder), "rows"))
    df = df.filter(col("shard").isin(find_overlapping_shards(spark, folder, ranges)))
    for name, (low, high) in ranges.items():
        df = df.filter(col(name).between(low, high))
    return df
