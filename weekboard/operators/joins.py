"""Join helper for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_skewed(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from the join's own shuffles and
    nothing downstream relies on its partitioning. That fails in the most common case, where one side
    was just aggregated by the join key. Adding a hash of the key to the join condition forces
    dedicated shuffles. Whether to broadcast a side is left to Spark, based on its runtime size.
    """
    key_hash = xxhash64(*join_keys)
    hashed_inputs = left.withColumn("_route", key_hash), right.withColumn(
        "_route", key_hash
    )
    return (
        hashed_inputs[0]
        .join(hashed_inputs[1], [*join_keys, "_route"], how)
        .drop("_route")
    )
