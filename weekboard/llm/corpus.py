"""Corpus table reader and column expressions shared by all operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)

from weekboard.settings import require_settings
from weekboard.storage import to_absolute_location, join

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` with all of its columns."""
    require_settings(input_dir=input_dir)
    return spark.read.parquet(
        join(to_absolute_location(input_dir), f"{table_name}.parquet")
    )


def whole_text(text: Column | str = "text") -> Column:
    """Sanitize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def content_hash(text: Column) -> Column:
    """Return the text's SHA-256 digest as 32 bytes."""
    return unhex(sha2(text, 256))


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold_index``.

    Returns false for a null ID.
    """
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action finishes, instead of waiting for garbage collection.

    Use this around steps that each materialize their result, whose shuffle files would otherwise
    accumulate on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
