"""SparkSession setup tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the partition count for stored state, which adaptive query execution can't coalesce later.

    Uses the number of shuffle partitions, or the number of cores if that is unset in local mode.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count for ``rows_per_task``, rounded up to a multiple of the core count so no core idles."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * rows_per_task)))


def build_session(
    app_name: str = "weekboard", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``extra_conf``."""
    conf = {**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    if is_local(spark):
        key = SHUFFLE_PARTITIONS_KEY
        value = str(get_state_partition_count(spark))
    else:
        # Streaming state retains every snapshot id, so keep it on disk in RocksDB rather than on the heap.
        key = "spark.sql.streaming.stateStore.providerClass"
        value = _ROCKSDB_PROVIDER
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    return spark
