"""Shared Spark session for all tests, configured to expose bugs that small datasets would otherwise hide."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from weekboard.operators import history, schedule, sites
from weekboard.session import build_session


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # These only reduce per-query overhead, since the tests run many short queries.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # Results must not depend on the session time zone, so use an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        # Use multiple partitions and small Arrow batches so that even small groups cross their boundaries.
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    session = build_session("weekboard tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the size thresholds so that small sheets exercise the skew-handling code paths."""
    monkeypatch.setattr(sites, "LONG_SHEET_ROWS", 20)
    monkeypatch.setattr(schedule, "SLICE_ROWS", 7)
    monkeypatch.setattr(history, "BLOCK_VERSIONS", 3)
