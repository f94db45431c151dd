"""Tests for next occurrences and schedule ordering, using hand-calculated timestamps."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.support import (
    write_input_tables,
    frame,
    make_grid,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard.operators.schedule import build_site_meetings
from weekboard.plans.history import daily_schedule_backfill
from weekboard.plans.schedules import generate_schedule
from weekboard.plans.timetable import calendar_occurrences, dst_drift
from weekboard.settings import ScheduleRules, SettingsError
from weekboard.sinks.tables import DatePartitionedTable

NEW_YORK = "America/New_York"

# Case name -> (as_of, time zone, day, time, expected next occurrence).
NEXT_OCCURRENCE_CASES = {
    "later today": (
        "2024-01-17T15:00",
        NEW_YORK,
        "Wednesday",
        "7:00 PM",
        "2024-01-18T00:00",
    ),
    "in UTC": ("2024-01-17T15:00", "UTC", "Wednesday", "7:00 PM", "2024-01-17T19:00"),
    "90 minutes ago": (
        "2024-01-17T15:00",
        NEW_YORK,
        "Wednesday",
        "8:30 AM",
        "2024-01-17T13:30",
    ),
    "just over": (
        "2024-01-17T15:00:00.001",
        NEW_YORK,
        "Wednesday",
        "8:30 AM",
        "2024-01-24T13:30",
    ),
    "earlier this week": (
        "2024-01-17T15:00",
        NEW_YORK,
        "Monday",
        "12:00 AM",
        "2024-01-22T05:00",
    ),
    "still Sunday locally": (
        "2024-01-22T03:00",
        NEW_YORK,
        "Sunday",
        "11:00 PM",
        "2024-01-22T04:00",
    ),
    "no grace across weeks": (
        "2024-01-22T05:30",
        NEW_YORK,
        "Sunday",
        "11:30 PM",
        "2024-01-29T04:30",
    ),
    "new year": ("2024-12-31T12:00", "UTC", "Friday", "9:00 AM", "2025-01-03T09:00"),
    "skipped time": (
        "2024-03-08T15:00",
        NEW_YORK,
        "Sunday",
        "2:30 AM",
        "2024-03-10T07:30",
    ),
    "repeated time": (
        "2024-11-01T15:00",
        NEW_YORK,
        "Sunday",
        "1:30 AM",
        "2024-11-03T05:30",
    ),
    "spring": ("2024-03-08T15:00", NEW_YORK, "Monday", "7:00 PM", "2024-03-12T00:00"),
    "autumn": ("2024-11-01T15:00", NEW_YORK, "Monday", "7:00 PM", "2024-11-04T23:00"),
}


@pytest.mark.parametrize(
    ("rules", "differences"),
    [
        (ScheduleRules(), {}),
        (
            ScheduleRules(keep_wall_clock=True),
            {"spring": "2024-03-11T23:00", "autumn": "2024-11-05T00:00"},
        ),
        (ScheduleRules(grace_minutes=0), {"90 minutes ago": "2024-01-24T13:30"}),
    ],
)
def test_computes_next_occurrence(spark, rules, differences):
    sites_df = spark.createDataFrame(
        [
            (case, case, zone, parse_utc(as_of))
            for case, (as_of, zone, *_) in NEXT_OCCURRENCE_CASES.items()
        ],
        "site_id STRING, sheet_id STRING, zone STRING, as_of TIMESTAMP",
    )
    rows = [
        row
        for case, values in NEXT_OCCURRENCE_CASES.items()
        for row in make_sheet_rows(case, make_listing(*values[2:4]))
    ]
    meetings_df = build_site_meetings(
        sites_df, frame(spark, "sheet_rows", rows), rules=rules
    )
    expected = {
        case: parse_utc(differences.get(case, values[-1]))
        for case, values in NEXT_OCCURRENCE_CASES.items()
    }
    assert (
        dict(collect_sorted_rows(meetings_df, "site_id", "next_occurrence")) == expected
    )


def test_schedule_breaks_ties_by_row_index_and_sorts_nulls_last(spark, tmp_path):
    rows = make_sheet_rows(
        "s",
        make_listing(time="13:00 PM"),
        make_listing(),
        make_listing("Thursday", title=""),
        make_listing(),
    )
    tables_dir = write_input_tables(
        tmp_path,
        sites=[("a", None, "s", None), ("b", None, "s", "")],
        sheet_rows=rows * 2,
    )
    assert collect_sorted_rows(
        generate_schedule(spark, tables_dir), "site_id", "position", "row_idx", "name"
    ) == [
        ("a", 1, 5, "<Untitled Meeting>"),
        ("a", 2, 4, "Discussion"),
        ("a", 3, 6, "Discussion"),
        ("a", 4, 3, "Discussion"),
    ]
    with pytest.raises(SettingsError, match="time zone"):
        generate_schedule(spark, tables_dir, as_of=datetime(2024, 1, 17))


def test_calendar_preserves_local_time_across_dst_and_drift_is_reported(
    spark, tmp_path
):
    sites = [("local", None, "s", None), ("utc", None, "s", "UTC")]
    tables_dir = write_input_tables(
        tmp_path, sites=sites, sheet_rows=make_sheet_rows("s", make_listing())
    )
    occurrences_df = calendar_occurrences(
        spark, tables_dir, first_date=date(2024, 2, 27), last_date=date(2024, 3, 11)
    )
    assert collect_sorted_rows(
        occurrences_df.filter("site_id = 'local'"), "local_date", "starts_at"
    ) == [
        (date(2024, 3, 4), parse_utc("2024-03-05T00:00")),
        (date(2024, 3, 11), parse_utc("2024-03-11T23:00")),
    ]
    assert collect_sorted_rows(dst_drift(spark, tables_dir)) == [
        ("local", parse_utc("2024-03-08T15:00"), 60, 1, 3),
        ("local", parse_utc("2024-11-01T15:00"), -60, 1, 3),
    ]


def test_backfill_rerun_overwrites_only_the_requested_date_partition(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    tables_dir = write_input_tables(
        tmp_path,
        sites=[("a", None, "s", None)],
        sheet_rows=make_sheet_rows("s", make_listing(title="Old")),
        sheet_snapshots=[],
        run_triggers=[(day, parse_utc(f"2024-01-{day}T00:00")) for day in (18, 19, 20)],
    )
    daily_schedule_backfill(spark, tables_dir, output_dir)
    snapshot_ts = parse_utc("2024-01-18T12:00")
    write_input_tables(
        tmp_path,
        sheet_snapshots=[
            (
                1,
                "s",
                snapshot_ts,
                snapshot_ts,
                None,
                make_grid(make_listing(title="New")),
            )
        ],
    )
    daily_schedule_backfill(spark, tables_dir, output_dir, run_date=date(2024, 1, 19))
    archived_rows = collect_sorted_rows(
        DatePartitionedTable(spark, output_dir, "schedule_archive").read(),
        "run_date",
        "name",
    )
    assert [(run_date.day, name) for run_date, name in archived_rows] == [
        (18, "Old"),
        (19, "New"),
        (20, "Old"),
    ]
