"""Boundary-condition tests for the reports, using inputs small enough to verify by hand."""

from __future__ import annotations

import time
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import (
    write_input_tables,
    frame,
    make_grid,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard.operators import history, timer
from weekboard.operators.arrivals import merge_sessions, to_single_save_sessions
from weekboard.plans.ingest import expire_snapshots
from weekboard.plans.rooms import room_conflicts
from weekboard.plans.timetable import longest_gaps, peak_concurrency


def at(hours: float):
    return parse_utc("2024-01-18T00:00") + timedelta(hours=hours)


def make_snapshots(spark, *versions: tuple):
    """Build snapshots of one sheet from (saved hour, received hour, titles) tuples.

    Each character of ``titles`` is the title of one listing. Every snapshot row appears twice.
    """
    rows = [
        (
            snapshot_id,
            "s",
            at(saved_hour),
            at(received_hour),
            None,
            make_grid(*(make_listing(title=title) for title in titles)),
        )
        for snapshot_id, (saved_hour, received_hour, titles) in enumerate(versions, 1)
    ]
    return frame(spark, "sheet_snapshots", rows * 2)


def test_change_counts_include_duplicate_listings_and_ignore_order(spark):
    snapshots_df = make_snapshots(
        spark, (0, 0, "AB"), (1, 1, "BA"), (2, 2, "AAC"), (3, 3, "AB")
    )
    changes_df = history.count_changes(snapshots_df)
    counts = collect_sorted_rows(
        changes_df, "snapshot_id", "added_count", "removed_count", "kept_count"
    )
    assert counts == [(2, 0, 0, 2), (3, 2, 1, 1), (4, 1, 2, 1)]
    assert collect_sorted_rows(
        history.build_listing_history(snapshots_df),
        "title",
        "valid_from",
        "valid_to",
        "version_count",
    ) == [
        ("A", at(0), None, 4),
        ("B", at(0), at(2), 2),
        ("B", at(3), None, 1),
        ("C", at(2), at(3), 1),
    ]


def test_listing_count_drop_recovers_at_half_of_baseline(spark):
    snapshots_df = make_snapshots(
        spark,
        *((hour, hour, "A" * count) for hour, count in enumerate([5, 0, 2, 3, 1])),
    )
    drops_df = history.find_listing_count_drops(snapshots_df, lookback=5)
    expected = [(2, 5, at(3)), (3, 5, at(3)), (5, 5, None)]
    assert (
        collect_sorted_rows(drops_df, "snapshot_id", "baseline_count", "recovered_at")
        == expected
    )


def test_unchanged_snapshot_does_not_reset_refresh_interval(spark):
    snapshots_df = make_snapshots(
        spark, (0, 1, "A"), (5, 5, "A"), (4, 7, "B"), (14, 14, "C"), (40, 41, "D")
    )
    triggers_df = frame(
        spark,
        "run_triggers",
        list(enumerate(map(at, [0, 1, 6, 12.9, 13, 13, 15, 26, 40]))),
    )
    assert collect_sorted_rows(
        timer.plan_refreshes(snapshots_df, triggers_df, 12),
        "fired_at",
        "snapshot_id",
        "reason",
    ) == [
        (at(1), 1, "first"),
        (at(13), 2, "aged"),
        (at(15), 4, "changed"),
        (at(40), 4, "aged"),
    ]
    assert collect_sorted_rows(
        timer.measure_lag(snapshots_df, triggers_df),
        "snapshot_id",
        "outcome",
        "lag_seconds",
    ) == [
        (1, "picked", 3600),
        (2, "picked", 3600),
        (3, "superseded", 32040),
        (4, "picked", 3600),
        (5, "pending", None),
    ]


def test_plans_two_years_of_hourly_triggers_within_time_limit(spark):
    hours = 2 * 365 * 24
    triggers_df = frame(
        spark, "run_triggers", [(hour, at(hour)) for hour in range(hours)]
    )
    snapshots_df = make_snapshots(
        spark, *((hour, hour, "AB"[hour >= 9_005]) for hour in range(0, hours, 5))
    )
    start_time = time.perf_counter()
    refreshes = collect_sorted_rows(
        timer.plan_refreshes(snapshots_df, triggers_df, 12), "fired_at", "snapshot_id"
    )
    assert time.perf_counter() - start_time < 30
    assert refreshes == [
        (at(hour), hour // 5 + 1)
        for hour in [*range(0, 9_005, 12), *range(9_005, hours, 12)]
    ]


def test_expiry_retains_snapshots_needed_for_rebuild_and_deletes_the_rest(
    spark, tmp_path
):
    versions = [
        ("a", 0, 0, []),
        ("a", 1, 1, []),
        ("a", 1, 5, []),
        ("a", 2, 2, None),
        ("a", 0, 6, None),
    ]
    versions += [("b", 0, 0, None), ("b", 1, 1, make_grid())]
    rows = [
        (snapshot_id, sheet_id, at(saved_hour), at(received_hour), None, grid)
        for snapshot_id, (sheet_id, saved_hour, received_hour, grid) in enumerate(
            versions
        )
    ]
    tables = write_input_tables(tmp_path, sheet_snapshots=rows * 2)
    output = tmp_path / "out"

    def run_expiry(cutoff_hour: int) -> list[tuple]:
        retained_df = expire_snapshots(
            spark, tables, str(output), received_until=at(cutoff_hour)
        )
        return collect_sorted_rows(retained_df, "snapshot_id", "kept_as")

    assert run_expiry(5) == [(2, "base"), (3, "gone"), (4, "recent"), (6, "base")]
    files = sorted(output.rglob("*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) == 4
    assert len(run_expiry(5)) == 4 and sorted(output.rglob("*.parquet")) == files
    assert run_expiry(6) == [(2, "base"), (3, "gone"), (6, "base")]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    snapshots_df = make_snapshots(
        spark, *((hour, hour, "") for hour in (0.25, 0.75, 0.75, 1.2501))
    )
    assert collect_sorted_rows(
        merge_sessions(to_single_save_sessions(snapshots_df.distinct()), 30)
    ) == [
        ("s", at(0.25), at(0.75), 3, 3),
        ("s", at(1.2501), at(1.2501), 1, 4),
    ]


def test_back_to_back_meetings_do_not_overlap(spark, tmp_path):
    rows = [
        *make_sheet_rows(
            "a", make_listing(title="X"), make_listing(time="8:00 PM", title="Y")
        ),
        *make_sheet_rows(
            "b",
            make_listing(time="7:59 PM", title="X"),
            make_listing(time="8:30 PM", title="X", meeting_id="1"),
        ),
    ]
    tables = write_input_tables(
        tmp_path,
        sites=[(site_id, None, site_id, "UTC") for site_id in "ab"],
        sheet_rows=rows,
    )
    conflicts_df = room_conflicts(spark, tables).drop("room", "next_occurrence")
    assert collect_sorted_rows(conflicts_df) == [("a", 4, 1, 1), ("b", 3, 1, 1)]
    assert collect_sorted_rows(
        peak_concurrency(spark, tables), "site_id", "peak_count", "peak_at"
    ) == [
        ("a", 1, parse_utc("2024-01-22T19:00")),
        ("b", 2, parse_utc("2024-01-22T20:30")),
    ]


def test_coverage_wraps_from_sunday_into_monday(spark, tmp_path):
    rows = make_sheet_rows(
        "s",
        make_listing("Sunday", "11:30 PM"),
        make_listing("Monday", "12:00 AM"),
        make_listing(time="13:00 PM"),
    )
    assert collect_sorted_rows(
        longest_gaps(spark, write_input_tables(tmp_path, sheet_rows=rows))
    ) == [("s", 90, 1, 9990, 60)]
