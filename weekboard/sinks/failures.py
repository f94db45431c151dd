"""Retries transient write errors and logs permanent write failures."""

from __future__ import annotations

import errno
import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from weekboard import storage
from weekboard.sinks.tables import AppendOnlyTable

_FAILURES_SCHEMA = (
    "site_id STRING, file_name STRING, error STRING, modified_at TIMESTAMP"
)
_PERMANENT_ERRNOS = (
    errno.ENAMETOOLONG,
    errno.EILSEQ,
    errno.EINVAL,
    errno.EACCES,
    errno.EPERM,
    errno.EISDIR,
)
_RETRY_PAUSES = (0.1, 0.5, 2.0)


def _is_permanent_error(error: Exception) -> bool:
    """Return whether the error is non-retryable.

    Arrow raises ``ArrowInvalid`` for invalid file names and sets no errno when an object store denies access.
    """
    if isinstance(error, pa.ArrowInvalid):
        return True
    return error.errno in _PERMANENT_ERRNOS or "ACCESS_DENIED" in str(error)


def try_write(write_fn: Callable[[], dict]) -> dict:
    """Return the result of ``write_fn``, or a dict with an ``error`` message if it fails permanently.

    Other storage errors are retried with backoff. Once retries are exhausted, the task fails and Spark reruns it.
    """
    retry_delays = list(_RETRY_PAUSES)
    while True:
        try:
            return write_fn()
        except (OSError, pa.ArrowInvalid) as error:
            if _is_permanent_error(error):
                return {"error": str(error)}
            if not retry_delays:
                raise
            time.sleep(retry_delays.pop(0))


def write_failures(spark: SparkSession, output_dir: str) -> AppendOnlyTable:
    """Return the table of failed writes, each with the ``modified_at`` that its file would have had."""
    return AppendOnlyTable(spark, output_dir, "write_failures", _FAILURES_SCHEMA)


def set_failures_aside(receipts: DataFrame, output_dir: str) -> DataFrame:
    """Log the receipts that have an ``error`` and return the rest. ``receipts`` must be materialized."""
    failed = receipts.filter("error IS NOT NULL").to(DataType.fromDDL(_FAILURES_SCHEMA))
    if not failed.isEmpty():
        write_failures(receipts.sparkSession, output_dir).append(
            failed, storage.unique_name()
        )
    return receipts.filter("error IS NULL").drop("error")
