"""Scratch space in the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from weekboard.session import is_local
from weekboard.settings import SettingsError, require_settings
from weekboard.storage import TempFolder, to_absolute_location, join, unique_name

_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return "file://" + tempfile.gettempdir()
    raise SettingsError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@cache
def _get_process_folder(shared_folder: str) -> str:
    folder = TempFolder(shared_folder, "weekboard")
    atexit.register(folder.remove)
    return folder.location


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is deleted when this process exits."""
    return join(_get_process_folder(_shared_folder(spark)), f"{label}-{unique_name()}")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` as an absolute path, or a new scratch path if it is ``None``."""
    if output_dir is None:
        return new_scratch_location(spark, "output")
    require_settings(output_dir=output_dir)
    return to_absolute_location(output_dir)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete DataFrames staged inside the block on exit, so long-running streams don't leak storage."""
    with TempFolder(_get_process_folder(_shared_folder(spark)), "stages") as folder:
        token = _stage_folder.set(folder)
        try:
            yield
        finally:
            _stage_folder.reset(token)


def staged(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialise a DataFrame to Parquet and read it back, so the result survives executor loss.

    Unlike a checkpoint, the copy supports column pruning and gives the planner accurate size
    statistics. Pass ``session`` to read it in another session, which is useful because the session
    of a stateful stream's micro-batch has adaptive query execution disabled.
    """
    spark = session or df.sparkSession
    folder = _stage_folder.get()
    location = (
        join(folder, unique_name()) if folder else new_scratch_location(spark, "stage")
    )
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
