"""Streaming job that decides whether each incoming snapshot requires republishing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from weekboard.functions.grids import content_digest
from weekboard.functions.instants import SECONDS_PER_DAY, time_bucket_index
from weekboard.operators.arrivals import ARRIVAL_ORDER, classify_arrivals
from weekboard.operators.joins import join_skewed
from weekboard.operators.snapshots import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    snapshot_sort_key,
)
from weekboard.scratch import resolve_output_folder, staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sinks.tables import BucketedTable
from weekboard.streaming.runner import DEFAULT_TRIGGER_CONFIG, TriggerConfig

_ARRIVAL_COLUMNS = (*VERSION_COLUMNS, "received_at", "content")
_DECISION_COLUMNS = ("current_snapshot_id", "decision")
_LOG_SCHEMA = (
    f"{VERSION_SCHEMA}, received_at TIMESTAMP, content BINARY, current_snapshot_id BIGINT, "
    "decision STRING"
)


class _DecisionTables:
    """Maintain the ``snapshot_decisions`` log (bucketed by arrival day) and per-sheet state in ``current_snapshots``."""

    def __init__(self, spark: SparkSession, output: str, keep_versions: int) -> None:
        table = partial(BucketedTable, spark, output, keep_versions=keep_versions)
        self._spark = spark
        self.log = table(
            "snapshot_decisions",
            _LOG_SCHEMA,
            by=time_bucket_index(col("received_at"), SECONDS_PER_DAY),
        )
        self._sheets = table("current_snapshots", by="sheet_id")

    def take(self, batch_df: DataFrame, label: str) -> None:
        """Log the decisions for a micro-batch of new, deduplicated arrivals. Every step is idempotent."""
        arrivals_df = staged(batch_df, self._spark)
        state_df = None
        if self._sheets.exists():
            first_arrivals_df = arrivals_df.groupBy("sheet_id").agg(
                F.min(struct(*ARRIVAL_ORDER)).alias("first_arrival")
            )
            state_df = staged(
                self._sheets.read(arrivals_df).join(first_arrivals_df, "sheet_id")
            )
        if not self.log.has(label):
            decisions_df = (
                classify_arrivals(arrivals_df)
                if state_df is None
                else staged(self._decide_after(state_df, arrivals_df))
            )
            self.log.upsert(
                decisions_df.select(*_ARRIVAL_COLUMNS, *_DECISION_COLUMNS),
                ARRIVAL_ORDER,
                label=label,
            )
        self._advance(state_df, arrivals_df)

    def _decide_after(self, state_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        """Return decisions for the new arrivals, plus any logged decisions revised by out-of-order arrivals."""
        is_in_order = col("first_arrival") > col("last_arrival")
        history_df = state_df.filter(is_in_order & col("current").isNotNull()).select(
            "sheet_id", "current.*"
        )
        out_of_order_sheets_df = state_df.filter(~is_in_order).select("sheet_id")
        should_upsert = col("is_new")
        if not out_of_order_sheets_df.isEmpty():
            logged_df = join_skewed(
                self.log.read(), out_of_order_sheets_df, ["sheet_id"]
            )
            logged_df = logged_df.select(
                *_ARRIVAL_COLUMNS, struct(*_DECISION_COLUMNS).alias("logged")
            )
            history_df = history_df.unionByName(logged_df, allowMissingColumns=True)
            should_upsert |= col("logged") != struct(*_DECISION_COLUMNS)
        new_df = arrivals_df.withColumn("is_new", lit(True))
        return classify_arrivals(
            new_df.unionByName(history_df, allowMissingColumns=True)
        ).filter(should_upsert)

    def _advance(self, state_df: DataFrame | None, arrivals_df: DataFrame) -> None:
        sort_key = when(
            col("content").isNotNull(), snapshot_sort_key("received_at", "content")
        )
        sheets_df = arrivals_df.select(
            "sheet_id",
            struct(*ARRIVAL_ORDER).alias("last_arrival"),
            sort_key.alias("current"),
        )
        if state_df is not None:
            sheets_df = sheets_df.unionByName(state_df.drop("first_arrival"))
        max_exprs = (F.max(name).alias(name) for name in ("last_arrival", "current"))
        self._sheets.upsert(
            sheets_df.groupBy("sheet_id").agg(*max_exprs), ["sheet_id"], arrivals_df
        )


def stream_snapshot_decisions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Classify each snapshot as ``publish``, stale, unchanged or unreadable, and log the decision.

    ``snapshot_decisions`` holds one row per snapshot, with its latest decision. A micro-batch is normally
    compared only with each sheet's current snapshot and touches only its own day's bucket of that table.
    If files arrive out of ``received_at`` order, decisions for the affected sheets are recomputed from
    the table, and any that change are upserted in the same write.
    """
    output_path = resolve_output_folder(spark, output_dir)
    digest_col = content_digest(rules).alias("content")
    arrivals_df = pace.read_snapshots_once(
        spark, input_dir, *VERSION_COLUMNS, "received_at", digest_col
    )
    tables = _DecisionTables(spark, output_path, pace.keep_versions)
    pace.run(arrivals_df, tables.take, output_path, "snapshot-decisions")
    return tables.log.read().select("snapshot_id", "sheet_id", *_DECISION_COLUMNS)
