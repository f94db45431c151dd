"""Tests that suggested repairs match the values the sheet editor intended."""

from __future__ import annotations

from tests.support import (
    write_input_tables,
    frame,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
)
from weekboard.operators.listings import RECURRENCE_COLUMNS, get_accepted_listings
from weekboard.plans.quality import repair_free_text_schedules
from weekboard.plans.registry import registry_fixes

# Each case is (day text, time text, expected weekdays, expected hour, expected minute).
REPAIRABLE_CASES = [
    ("Mon-Fri", "Noon", [1, 2, 3, 4, 5], 12, 0),
    ("Fri to Mon", "12 midnight", [1, 5, 6, 7], 0, 0),
    ("Daily", "7ish", [1, 2, 3, 4, 5, 6, 7], 19, 0),
    ("daily except Sunday", "06:30", [1, 2, 3, 4, 5, 6], 6, 30),
    ("Weekends", "19:15", [6, 7], 19, 15),
    ("Tue & Thu", "4.30 PM", [2, 4], 16, 30),
    ("Tuesdays", "12:10 a.m.", [2], 0, 10),
    ("Wensday", "7:00 PM", [3], 19, 0),
    ("Teusday", "8:00 AM ", [2], 8, 0),
    ("Miércoles", "7 PM", [3], 19, 0),
    ("日曜日", "0.7916666667", [7], 19, 0),
    ("1st Tuesday", "7:00 PM EST", [2], 19, 0),
    ("7:45\u202fAM", "Friday", [5], 7, 45),
    ("Mon-Fri except Wed", "7:00 PM", [1, 2, 4, 5], 19, 0),
    ("Mon-Wed, Fri", "7:00 PM", [1, 2, 3, 5], 19, 0),
    ("Mon-Fri & Sun", "7:00 PM", [1, 2, 3, 4, 5, 7], 19, 0),
    ("Mon-Wed-Fri", "7:00-8:00 PM", [1, 3, 5], 19, 0),
    ("Every day but not Fri-Sun", "10-noon", [1, 2, 3, 4], 10, 0),
    ("Monday", "11-1pm", [1], 11, 0),
    ("Monday", "12-1pm", [1], 12, 0),
    ("Monday", "11.30 to 1 am", [1], 23, 30),
    ("Monday", "11am-1pm", [1], 11, 0),
    ("Monday", "Noon - 1", [1], 12, 0),
    ("Monday", "7 in the morning", [1], 7, 0),
    ("Friday mornings", "7", [5], 7, 0),
    ("Monday", "12 at night", [1], 0, 0),
    ("Mondays in term", "7 PM", [1], 19, 0),
    ("Sat", "7 PM or later", [6], 19, 0),
]
UNREPAIRABLE_LISTINGS = [
    make_listing("Monday", "TBD"),
    make_listing("Monday", "3/9/2023"),
    make_listing("Monday", "25:00"),
    make_listing("Monday", None),
    make_listing("Monday", "quarter to 7"),
    make_listing("Not Sunday", "7:00 PM"),
    make_listing("Holiday", "7:00 PM"),
    make_listing("7", "Monday"),
    make_listing("Daily", "Noon", meeting_id=None),
    None,
]


def test_free_text_repairs_match_intended_values_and_pass_validation(spark, tmp_path):
    rows = make_sheet_rows(
        "s",
        *(make_listing(day, time) for day, time, *_ in REPAIRABLE_CASES),
        *UNREPAIRABLE_LISTINGS,
        make_listing(),
    )
    proposals_df = repair_free_text_schedules(
        spark, write_input_tables(tmp_path, sheet_rows=rows * 2)
    )
    actual = collect_sorted_rows(
        proposals_df,
        "row_idx",
        *RECURRENCE_COLUMNS,
        "proposed_day",
        "proposed_time",
        "confidence",
    )
    assert [row[:4] for row in actual] == [
        (row_idx, weekday, hour, minute)
        for row_idx, (_, _, weekdays, hour, minute) in enumerate(REPAIRABLE_CASES, 3)
        for weekday in weekdays
    ]
    low_confidence_days = {
        REPAIRABLE_CASES[row[0] - 3][0] for row in actual if row[-1] < 0.7
    }
    assert low_confidence_days == {"Daily", "1st Tuesday", "Mondays in term", "Sat"}

    repaired_df = frame(
        spark,
        "sheet_rows",
        make_sheet_rows("s", *(make_listing(*row[4:6]) for row in actual)),
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            get_accepted_listings(repaired_df, *RECURRENCE_COLUMNS)
        )
    ] == [row[1:4] for row in actual]


def test_registry_fixes_are_suggested_only_when_unambiguous(spark, tmp_path):
    sites = [
        ("ambiguous", None, "twin-", "Eastern Time"),
        ("cut", None, "harbou", "america/new york"),
        ("fine", None, "taken", None),
        ("near-a-used-sheet", None, "taker", "Mars/Olympus"),
        ("no-sheet", None, None, "UTC"),
        ("slip", None, " LAXTERN", None),
    ]
    rows = [
        (sheet_id, 0, 1, [])
        for sheet_id in ("harbour", "Lantern", "twin-1", "twin-2", "taken")
    ]
    assert collect_sorted_rows(
        registry_fixes(
            spark, write_input_tables(tmp_path, sites=sites, sheet_rows=rows * 2)
        )
    ) == [
        ("ambiguous", "sheet_id", "twin-", None),
        ("ambiguous", "timezone", "Eastern Time", "America/New_York"),
        ("cut", "sheet_id", "harbou", "harbour"),
        ("cut", "timezone", "america/new york", "America/New_York"),
        ("near-a-used-sheet", "sheet_id", "taker", None),
        ("near-a-used-sheet", "timezone", "Mars/Olympus", None),
        ("slip", "sheet_id", " LAXTERN", "Lantern"),
    ]
