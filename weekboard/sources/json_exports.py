"""Read and validate sheets from the export tool, which sends one raw JSON line per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size, when, xxhash64

from weekboard import storage
from weekboard.functions.instants import parse_instant
from weekboard.sources.strict_json import parse_documents
from weekboard.sources.tables import read_table

EXPORT_SCHEMA = (
    "sheet_id STRING, snapshot_ts STRING, row_count BIGINT, values ARRAY<ARRAY<STRING>>"
)


def read_deliveries(
    spark: SparkSession, input_dir: str, folder: str | None = None
) -> DataFrame:
    """Read raw deliveries from a folder of JSON Lines files if given, otherwise from the input table.

    Lines read from files have no id, so ``delivery_id`` is a hash of the file name and the line's text.
    """
    if not folder:
        return read_table(spark, input_dir, "json_exports")
    return spark.read.text(storage.to_absolute_location(folder)).select(
        xxhash64("_metadata.file_name", "value").alias("delivery_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("payload"),
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse and validate deliveries. Valid rows get snapshot columns; invalid rows keep their ``payload``."""
    grid = col("document.values")
    validation_error = (
        when(col("payload").isNull(), "no_payload")
        .when(col("document").isNull(), "malformed_json")
        .when(col("document.sheet_id").isNull(), "missing_sheet_id")
        .when(col("snapshot_ts").isNull(), "bad_snapshot_ts")
        .when(grid.isNull(), "missing_values")
    )
    is_valid = col("problem").isNull()
    return (
        parse_documents(deliveries, "payload", EXPORT_SCHEMA)
        .withColumn("snapshot_ts", parse_instant(col("document.snapshot_ts")))
        .withColumn("problem", validation_error)
        .select(
            "delivery_id",
            "received_at",
            when(is_valid, col("document.sheet_id")).alias("sheet_id"),
            when(is_valid, col("snapshot_ts")).alias("snapshot_ts"),
            when(is_valid, coalesce("document.row_count", size(grid))).alias(
                "row_count"
            ),
            when(is_valid, grid).alias("grid"),
            "problem",
            when(~is_valid, col("payload")).alias("payload"),
        )
    )


def filter_valid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the parsed deliveries that contain a valid snapshot."""
    return parsed.filter(col("problem").isNull()).drop("problem", "payload")


def filter_invalid_deliveries(parsed: DataFrame) -> DataFrame:
    """Return the deliveries that failed validation, with the failure reason and raw payload."""
    invalid = parsed.filter(col("problem").isNotNull())
    return invalid.select("delivery_id", "received_at", "problem", "payload")
