"""Input table schemas and readers. Each table is a file or folder at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from weekboard.settings import SettingsError, require_settings
from weekboard.storage import to_absolute_location, join

SCHEMAS = {
    "sites": "site_id STRING, site_name STRING, sheet_id STRING, timezone STRING",
    "sheet_rows": "sheet_id STRING, row_idx BIGINT, row_count BIGINT, cells ARRAY<STRING>",
    "sheet_cells": (
        "sheet_id STRING, row_idx BIGINT, row_count BIGINT, col_idx BIGINT, cell_value STRING"
    ),
    "sheet_snapshots": (
        "snapshot_id BIGINT, sheet_id STRING, snapshot_ts TIMESTAMP, received_at TIMESTAMP, "
        "row_count BIGINT, grid ARRAY<ARRAY<STRING>>"
    ),
    "json_exports": "delivery_id BIGINT, received_at TIMESTAMP, payload STRING",
    "csv_exports": "file_name STRING, body STRING",
    "templates": "file_name STRING, template_html STRING",
    "programmes": (
        "programme_id BIGINT, site_id STRING, name_prefix STRING, contact STRING, "
        "fellowship STRING, body STRING"
    ),
    "site_files": "file_name STRING, content_type STRING, body STRING, modified_at TIMESTAMP",
    "title_reviews": "review_id BIGINT, title STRING, audience STRING, reviewed_at TIMESTAMP",
    "run_triggers": "trigger_id BIGINT, fired_at TIMESTAMP",
}


def _input_path(input_dir: str, file_name: str) -> str:
    require_settings(input_dir=input_dir)
    return join(to_absolute_location(input_dir), file_name)


def has_table(spark: SparkSession, input_dir: str, name: str) -> bool:
    """Return whether the input table exists. Checks through Spark, as other clients may lack access."""
    try:
        read_table(spark, input_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _input_path(input_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, input_dir, name) for name in names]


def read_repartitioned_table(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read a table with expensive rows, repartitioning it if its file layout would leave cores idle."""
    df = read_table(spark, input_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < parallelism and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism, df.columns[0]) if needs_repartition else df


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    if not has_table(spark, input_dir, name):
        raise SettingsError(f"{input_dir} has no table {name}.parquet")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(_input_path(input_dir, f"{{{name}.parquet}}"))
