"""Reads and parses sheets exported as RFC 4180 CSV files.

Header and footer rows are trimmed by position, so record indexes must be exact. Spark's CSV reader
silently skips blank lines and repairs malformed quoting, so files are parsed with regular expressions
instead, and any file whose record positions are unreliable is rejected entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from weekboard.functions.text import strip_suffix
from weekboard.sources.folders import read_text_files
from weekboard.sources.tables import read_repartitioned_table

CSV_SUFFIX = ".csv"

# Possessive quantifiers keep matching linear and prevent stack overflows on very long fields.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_FILE_PATTERN = rf"\A(?:{_RECORD_PATTERN}\r?\n)*+{_RECORD_PATTERN}\z"
_NEXT_RECORD_PATTERN = rf"\G(?!\z)({_RECORD_PATTERN})(?:\r?\n|\z)"
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"


def read_csv_files(
    spark: SparkSession, input_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Read ``file_name`` and ``body`` from the files in ``csv_dir`` if given, otherwise from the input table."""
    if csv_dir:
        return read_text_files(spark, csv_dir, CSV_SUFFIX, "body")
    return read_repartitioned_table(spark, input_dir, "csv_exports")


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.startswith('"'), unquoted).otherwise(field)
    )


def _parse_record(record: Column) -> Column:
    fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD_PATTERN))
    return transform(fields, _parse_field)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Parse each ``.csv`` file into a row with ``file_name``, ``sheet_id`` and either ``grid`` or ``problem``."""
    file_name, text, records, grid = map(col, ("file_name", "text", "records", "grid"))
    rejection_reason = (
        when(text == "", "empty_file")
        .when(records.isNull(), "bad_quoting")
        .when(array_contains(records, ""), "blank_line")
        .when(size(array_distinct(transform(grid, size))) > 1, "ragged_records")
    )
    raw_records = when(
        text.rlike(_FILE_PATTERN), regexp_extract_all(text, lit(_NEXT_RECORD_PATTERN))
    )
    return (
        files.filter(file_name.endswith(CSV_SUFFIX))
        .withColumn("text", regexp_replace("body", r"\A\x{FEFF}", ""))
        .withColumn("records", raw_records)
        .withColumn("grid", transform(records, _parse_record))
        .withColumn("problem", rejection_reason)
        .select(
            file_name,
            strip_suffix(file_name, CSV_SUFFIX).alias("sheet_id"),
            array_size(grid).cast("long").alias("row_count"),
            when(col("problem").isNull(), grid).alias("grid"),
            "problem",
        )
    )
