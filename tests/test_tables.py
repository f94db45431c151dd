"""Tests that writes to output tables are atomic and idempotent."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import collect_sorted_rows
from weekboard import storage
from weekboard.sinks.tables import (
    DatePartitionedTable,
    BucketedTable,
    AppendOnlyTable,
    OverwriteTable,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), "numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="interrupted"):
        table.replace(
            spark.range(9).withColumn("id", raise_error("interrupted").cast("long"))
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.superseded() == []


def test_upsert_inserts_replaces_and_deletes_by_key(spark, tmp_path):
    table = OverwriteTable(spark, str(tmp_path), "pairs")
    table.upsert(
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", 1)], ["key", "n"]),
        ["key"],
    )
    replaced_keys_df = spark.createDataFrame([("a",), ("b",)], ["key"])
    merged_df = table.upsert(
        spark.createDataFrame([("a", 3), ("d", 1)], ["key", "n"]),
        ["key"],
        replaced_keys_df,
    )
    assert collect_sorted_rows(merged_df) == [("a", 3), ("c", 1), ("d", 1)]
    assert len(table.superseded()) == 1


def test_bucketed_upsert_reads_and_writes_only_affected_buckets(
    spark, tmp_path, spark_settings
):
    table = BucketedTable(spark, str(tmp_path), "pairs", by="id")
    table.upsert(spark.range(40).withColumn("n", lit(0)), ["id"])
    files_before = set(table.read().inputFiles())
    spark_settings({"spark.sql.shuffle.partitions": "7"})
    assert (
        len(files_before) == 4
        and len(table.read(near=spark.range(1)).inputFiles()) == 1
    )
    table.upsert(spark.range(1).withColumn("n", lit(1)), ["id"])
    assert (
        len(files_before & set(table.read().inputFiles())) == 3
        and len(table.superseded()) == 1
    )
    table.upsert(table.read().limit(0), ["id"], replacing=spark.range(2, 40))
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 0)]


def test_writer_deletes_only_its_own_expired_bucket_versions(spark, tmp_path):
    BucketedTable(spark, str(tmp_path), "one", by="id").upsert(spark.range(1), ["id"])
    table = BucketedTable(spark, str(tmp_path), "one", by="id", keep_versions=2)
    for _ in range(4):
        table.upsert(spark.range(1), ["id"])
    assert sorted(
        int(bucket.parent.name[:9]) for bucket in tmp_path.glob("one/*/bucket=*")
    ) == [1, 4, 5]


def test_append_cost_does_not_grow_with_commit_history(spark, tmp_path, monkeypatch):
    def read_bytes_spy(location: str) -> bytes:
        marker_read_counts[-1] += 1
        return original_read_bytes(location)

    table = AppendOnlyTable(spark, str(tmp_path), "log")
    marker_read_counts = []
    original_read_bytes = storage.read_bytes
    monkeypatch.setattr(storage, "read_bytes", read_bytes_spy)
    monkeypatch.setattr(
        storage, "_entries", lambda directory: pytest.fail(f"{directory} was listed")
    )
    for batch_id in range(6):
        marker_read_counts.append(0)
        table.append(spark.range(1), f"batch_{batch_id}")
    assert marker_read_counts[1] == marker_read_counts[-1] and table.has("batch_0")


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "log", "id BIGINT")
    assert table.read().isEmpty()
    for batch_label in ("batch_1", "batch_1", "batch_2"):
        table.append(spark.range(1), batch_label)
    assert collect_sorted_rows(table.read()) == [(0,), (0,)]


def test_overwrite_with_no_rows_clears_date_partition(spark, tmp_path):
    run_dates = [date(2024, 1, 1), date(2024, 1, 2)]
    df = spark.createDataFrame(
        [(1, run_date) for run_date in run_dates], ["n", "run_date"]
    )
    table = DatePartitionedTable(spark, str(tmp_path), "archive")
    table.replace_dates(df, run_dates)
    table.replace_dates(df.limit(0), run_dates[:1])
    assert collect_sorted_rows(table.read()) == [(1, run_dates[1])]
