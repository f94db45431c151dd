"""Ordered window functions over groups that are too large for one task.

Each group is split into contiguous slices of its sort order. The window runs on each slice separately,
and the contribution of the preceding slices is computed from one summary row per slice and joined back.
A *cut* is the slicing expression: it must be non-null and non-decreasing in sort order within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from weekboard.scratch import staged


def with_range_slices(df: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``slice``, a cut that is balanced for clustered values.

    Range boundaries are sampled, so the result is materialised to keep them stable for downstream reads.
    """
    return staged(
        df.repartitionByRange(*order).withColumn("slice", spark_partition_id())
    )


def _with_row_offsets(
    slice_sizes: DataFrame, group: list[str], cut_names: list[str]
) -> DataFrame:
    """Given one row per slice, add ``_before``: the sum of ``_size`` over the group's preceding slices."""
    *parent_cuts, finest_cut = cut_names
    parent_window = Window.partitionBy(*group, *parent_cuts).orderBy(finest_cut)
    local_offsets = slice_sizes.withColumn(
        "_before", F.sum("_size").over(parent_window) - col("_size")
    )
    if not parent_cuts:
        return local_offsets
    parent_sizes = slice_sizes.groupBy(*group, *parent_cuts).agg(
        F.sum("_size").alias("_size")
    )
    parent_offsets = _with_row_offsets(parent_sizes, group, parent_cuts)
    parent_offsets = parent_offsets.select(
        *group, *parent_cuts, col("_before").alias("_outer")
    )
    joined = local_offsets.join(parent_offsets, [*group, *parent_cuts])
    return joined.withColumn("_before", col("_before") + col("_outer"))


def with_row_number(
    df: DataFrame,
    output_col: str,
    group: Sequence[str],
    order: Sequence[Column | str],
    cuts: Sequence[Column],
    is_cut: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``.

    ``cuts`` are ordered from coarse to fine, each subdividing the slices of the previous one. ``is_cut``
    flags the groups that may have more than one slice; slice sizes are computed only for those.
    """
    cut_names = [f"_cut{level}" for level in range(len(cuts))]
    slice_key = [*group, *cut_names]
    sliced = df.withColumns(dict(zip(cut_names, cuts)))
    rows_to_count = sliced if is_cut is None else sliced.filter(is_cut)
    slice_sizes = rows_to_count.groupBy(*slice_key).agg(count("*").alias("_size"))
    offsets = _with_row_offsets(slice_sizes, list(group), cut_names).select(
        *slice_key, "_before"
    )
    slice_row_number = row_number().over(Window.partitionBy(*slice_key).orderBy(*order))
    numbered = sliced.withColumn(output_col, slice_row_number).join(
        offsets, slice_key, "left"
    )
    group_row_number = coalesce("_before", lit(0)) + col(output_col)
    return numbered.select(*df.columns, group_row_number.alias(output_col))


def with_preceding_extreme(
    df: DataFrame,
    output_col: str,
    best: Callable[[Column], Column],
    value: Column,
    group: Sequence[str],
    order: Sequence[Column | str],
    cut: Column,
) -> DataFrame:
    """Add a column that aggregates ``value`` over the group's preceding rows using ``best`` (``F.max`` or ``F.min``)."""
    slice_key = [*group, "_cut"]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy(*group).orderBy("_cut").rowsBetween(*preceding_frame)
    )
    preceding_rows = (
        Window.partitionBy(*slice_key).orderBy(*order).rowsBetween(*preceding_frame)
    )
    sliced = df.withColumn("_cut", cut)
    preceding_extremes = (
        sliced.groupBy(*slice_key)
        .agg(best(value).alias("_best"))
        .select(*slice_key, best(col("_best")).over(preceding_slices).alias("_carried"))
    )
    joined = sliced.withColumn(output_col, best(value).over(preceding_rows)).join(
        preceding_extremes, slice_key
    )
    combine = {F.max: greatest, F.min: least}[best]
    return joined.select(*df.columns, combine(output_col, "_carried").alias(output_col))
