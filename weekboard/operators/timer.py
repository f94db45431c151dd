"""Operators that match snapshots to timer-triggered runs.

Snapshots are first reduced to one per sheet and run, so a sheet's window partition is no larger than
the trigger log. That log grows only with time, by about 9,000 triggers a year, and is the only
dataset that is ever sorted in a single task or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from weekboard.functions.grids import content_digest
from weekboard.functions.instants import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    utc_date,
)
from weekboard.operators.joins import join_skewed
from weekboard.operators.snapshots import (
    VERSION_COLUMNS,
    filter_readable,
    snapshot_sort_key,
)
from weekboard.scratch import staged
from weekboard.settings import DEFAULT_RULES, ScheduleRules, require_positive
from weekboard.shipping import ship_package

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def with_next_run(arrivals: DataFrame, triggers: DataFrame) -> DataFrame:
    """Add ``run_at``: the first trigger time at or after ``received_at``, or null if there is none.

    Arrivals are joined by date to a lookup of that date's trigger times and the first one on a later date.
    """
    dated_arrivals = arrivals.withColumn("date", utc_date(col("received_at")))
    firings = triggers.select(utc_date(col("fired_at")).alias("date"), "fired_at")
    later_dates_window = Window.orderBy(desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    triggers_by_date = (
        firings.unionByName(dated_arrivals.select("date"), allowMissingColumns=True)
        .groupBy("date")
        .agg(collect_set("fired_at").alias("firings"))
        .withColumn(
            "later_firing", F.min(array_min("firings")).over(later_dates_window)
        )
    )
    same_day_run = array_min(
        F.filter("firings", lambda fired_at: fired_at >= col("received_at"))
    )
    run_at = coalesce(same_day_run, "later_firing").alias("run_at")
    return join_skewed(dated_arrivals, triggers_by_date, ["date"]).select(
        *arrivals.columns, run_at
    )


def _get_latest_snapshot_per_step(
    arrivals: DataFrame, step_col: str, *payload_cols: str
) -> DataFrame:
    """Return the latest snapshot so far, as ``current``, for each sheet and ``step_col`` value with an arrival."""
    per_step = arrivals.groupBy("sheet_id", step_col).agg(
        F.max(snapshot_sort_key(*payload_cols)).alias("arrived")
    )
    cumulative_window = Window.partitionBy("sheet_id").orderBy(step_col)
    return per_step.select(
        "sheet_id", step_col, F.max("arrived").over(cumulative_window).alias("current")
    )


def measure_lag(snapshots: DataFrame, triggers: DataFrame) -> DataFrame:
    """Return each readable snapshot's first eligible run, the lag until it, and whether that run picked it up."""
    arrivals = (
        filter_readable(snapshots).select(*VERSION_COLUMNS, "received_at").distinct()
    )
    arrivals_with_run = with_next_run(arrivals, triggers)
    picked = (
        _get_latest_snapshot_per_step(
            arrivals_with_run.filter(col("run_at").isNotNull()), "run_at"
        )
        .select("current.snapshot_id", "run_at")
        .withColumn("is_picked", lit(True))
    )
    outcome = (
        when(col("run_at").isNull(), "pending")
        .when(col("is_picked"), "picked")
        .otherwise("superseded")
    )
    lag = floor_div(
        unix_micros("run_at") - unix_micros("snapshot_ts"), MICROS_PER_SECOND
    )
    return arrivals_with_run.join(picked, ["snapshot_id", "run_at"], "left").select(
        "snapshot_id",
        "sheet_id",
        "run_at",
        outcome.alias("outcome"),
        lag.alias("lag_seconds"),
    )


def collect_trigger_times(triggers: DataFrame) -> np.ndarray:
    """Collect the distinct trigger times to the driver as a sorted array of epoch microseconds."""
    times = triggers.select(unix_micros("fired_at")).distinct().toArrow()
    return np.sort(times.column(0).to_numpy())


def get_snapshots_at_triggers(snapshots: DataFrame, firings: np.ndarray) -> DataFrame:
    """Return each sheet's current ``snapshot_id`` and ``content`` at every ``fired_at`` with a new arrival."""
    triggers = snapshots.sparkSession.createDataFrame(
        pa.table({"fired_at": _to_timestamp_array(firings)})
    )
    matched = with_next_run(snapshots, triggers).filter(col("run_at").isNotNull())
    current = _get_latest_snapshot_per_step(
        matched.withColumnRenamed("run_at", "fired_at"), "fired_at", "content"
    )
    return current.select(
        "sheet_id", "fired_at", "current.snapshot_id", "current.content"
    )


def _to_timestamp_array(micros: np.ndarray) -> pa.Array:
    return pa.array(micros, pa.timestamp("us", "UTC"))


def _find_max_age_refreshes(
    firings: np.ndarray, hours: int, edits: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the refreshes between edits, each at the first trigger at least ``hours`` after the last publication."""
    max_age_micros = hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    next_due_idx = np.searchsorted(firings, firings + max_age_micros)
    for batch in edits:
        row_idx = np.arange(len(batch))
        due_idx = np.searchsorted(firings, batch["since"].to_numpy() + max_age_micros)
        next_edit_idx = np.searchsorted(firings, batch["until"].to_numpy())
        while (is_before_next_edit := due_idx < next_edit_idx[row_idx]).any():
            row_idx = row_idx[is_before_next_edit]
            due_idx = due_idx[is_before_next_edit]
            yield batch.select([0]).take(row_idx).append_column(
                "fired_at", _to_timestamp_array(firings[due_idx])
            )
            due_idx = next_due_idx[due_idx]


def plan_publications(
    states: DataFrame, key_col: str, firings: np.ndarray, max_age_hours: int
) -> DataFrame:
    """Return the triggers at which each key must be published, with reason ``first``, ``changed`` or ``aged``.

    ``states`` holds the ``snapshot_id`` and ``content`` effective from each ``fired_at``. A state that
    predates all triggers represents the last publication. Every change is published immediately and
    resets the age, so the cost is proportional to the number of states and publications.
    """
    require_positive(max_age_hours=max_age_hours)
    ship_package(states.sparkSession)
    key_window = Window.partitionBy(key_col).orderBy("fired_at")
    fired_micros = unix_micros("fired_at")
    prev_content = F.lag("content").over(key_window)
    reason = when(prev_content.isNull(), "first").when(
        prev_content != col("content"), "changed"
    )
    labelled = staged(states.withColumn("reason", reason))
    until = lead(fired_micros, default=_MAX_TIMESTAMP_MICROS).over(key_window)
    max_age_refreshes = (
        labelled.filter("reason IS NOT NULL")
        .select(key_col, fired_micros.alias("since"), until.alias("until"))
        .mapInArrow(
            partial(_find_max_age_refreshes, firings, max_age_hours),
            f"{key_col} STRING, fired_at TIMESTAMP",
        )
        .withColumn("reason", lit("aged"))
    )
    forward_filled = {
        name: last(name, ignorenulls=True).over(key_window)
        for name in ("snapshot_id", "content")
    }
    return (
        labelled.unionByName(max_age_refreshes, allowMissingColumns=True)
        .withColumns(forward_filled)
        .filter(
            col("reason").isNotNull()
            & (fired_micros >= int(firings.min(initial=_MAX_TIMESTAMP_MICROS)))
        )
    )


def plan_refreshes(
    snapshots: DataFrame,
    triggers: DataFrame,
    max_age_hours: int,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply ``plan_publications`` to every sheet that has a readable snapshot."""
    firings = collect_trigger_times(triggers)
    content = content_digest(rules).alias("content")
    states = get_snapshots_at_triggers(
        filter_readable(snapshots).select(*VERSION_COLUMNS, "received_at", content),
        firings,
    )
    return plan_publications(states, "sheet_id", firings, max_age_hours).drop("content")


def get_daily_runs(triggers: DataFrame) -> DataFrame:
    """Return each UTC ``run_date`` on which the timer fired, with its first trigger time as ``as_of``."""
    run_date = utc_date(col("fired_at")).alias("run_date")
    return triggers.groupBy(run_date).agg(F.min("fired_at").alias("as_of"))


def get_snapshots_as_of_runs(
    snapshots: DataFrame, downloaded_sheets: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the latest ``snapshot_id`` received as of each daily run, for every sheet that existed by then.

    The ID is null while a sheet appears only in ``downloaded_sheets``, the sheets of the full download.
    """
    first_date, last_date = (
        runs.select(agg_func("run_date")).scalar() for agg_func in (F.min, F.max)
    )
    dated_snapshots = filter_readable(snapshots).withColumn(
        "run_date", utc_date(col("received_at"))
    )
    day_offset = when(col("received_at") > col("as_of"), 1).otherwise(0)
    arrivals = (
        join_skewed(dated_snapshots, runs, ["run_date"], "left")
        .select(*VERSION_COLUMNS, date_add("run_date", day_offset).alias("known_on"))
        .unionByName(downloaded_sheets, allowMissingColumns=True)
        .withColumn("known_on", greatest("known_on", first_date))
    )
    replaced_on = lead("known_on").over(
        Window.partitionBy("sheet_id").orderBy("known_on")
    )
    daily_snapshots = (
        _get_latest_snapshot_per_step(arrivals, "known_on")
        .withColumn("replaced_on", replaced_on)
        .withColumn("known_until", least(date_sub("replaced_on", 1), last_date))
        .filter(col("known_on") <= col("known_until"))
        .withColumn("run_date", explode(sequence("known_on", "known_until")))
    )
    return join_skewed(
        daily_snapshots.select("sheet_id", "run_date", "current.snapshot_id"),
        runs,
        ["run_date"],
    )
