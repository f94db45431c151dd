"""Tests jobs against hand-calculated results to catch bugs that a job shares with its reference SQL.

All IDs, passwords, addresses and corrupt files here are synthetic.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    write_input_tables,
    make_grid,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard.catalog import JOBS

SITE_ROWS = [("a", None, "s", "UTC")]
MONDAY_EVENING = parse_utc("2024-01-22T19:00")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, duplicating every row of the ``sheet_*`` tables."""

    def run_job(job_name: str, **tables: list[tuple]) -> DataFrame:
        tables_with_duplicates = {
            table: rows * (1 + table.startswith("sheet_"))
            for table, rows in tables.items()
        }
        return JOBS[job_name](
            spark, write_input_tables(tmp_path, **tables_with_duplicates)
        )

    return run_job


def make_programme_rows(*channels: dict, **event_timestamps: str) -> list[tuple]:
    return [
        (
            1,
            "a",
            "Fair",
            None,
            None,
            json.dumps({"eventTimestamps": event_timestamps, "channels": channels}),
        )
    ]


def make_channel(
    *start_times: str, link: str = "https://a.zoom.us/j/1", speaker: str = "Sam"
) -> dict:
    sessions = [
        {"startTimestamp": start_time, "title": "Talk", "speaker": speaker}
        for start_time in start_times
    ]
    return {"connectionDetails": {"joinUrl": link}, "sessions": sessions}


def test_site_listings(run):
    rows = [
        ("s", 2, 10, ["head"]),
        ("s", 3, 10, [" Mon", "", *"abcdefg"]),
        ("s", 7, 10, None),
    ]
    rows += [
        ("s", 8, 10, ["foot"]),
        ("short", 3, 5, ["none"]),
        ("S", 3, 10, ["unregistered"]),
    ]
    sites = [
        ("a", None, "s", None),
        ("b", None, "s", "nowhere"),
        ("c", None, "short", None),
    ]
    assert collect_sorted_rows(run("site_listings", sites=sites, sheet_rows=rows)) == [
        (site_id, row_idx, "s", zone, *cells)
        for site_id, zone in (("a", "America/New_York"), ("b", "nowhere"))
        for row_idx, cells in ((3, [" Mon", None, *"abcdef"]), (7, [None] * 8))
    ]


def test_site_status_rejects_ids_only_if_empty_or_containing_slashes(run):
    expected = {
        "": "bad_site_id",
        "a/b": "bad_site_id",
        "a\\b": "bad_site_id",
        "a\0": "ok",
        "é" * 300: "ok",
    }
    sites = [(site_id, None, "s", None) for site_id in expected]
    templates = [(f"{site_id}.template.html", "") for site_id in expected]
    sites += [
        ("zone", None, None, "utc"),
        ("sheet", None, "S", "UTC"),
        ("template", None, "s", "UTC"),
    ]
    expected |= {
        "zone": "bad_timezone",
        "sheet": "missing_sheet",
        "template": "missing_template",
    }
    status_df = run(
        "site_status", sites=sites, sheet_rows=make_sheet_rows("s"), templates=templates
    )
    assert dict(collect_sorted_rows(status_df, "site_id", "status")) == expected


def test_audit_listings(run):
    rows = make_sheet_rows(
        "s",
        make_listing(
            title="AA talk",
            meeting_id="12 34",
            password="é!",
            join_url="HTTPS://a.zoom.us/?tel:1",
        ),
        make_listing(
            title="Big aa",
            meeting_id="Room 123",
            password="7",
            join_url="http://a.zoom.us",
        ),
        make_listing(
            None, None, "An\xa0aa\tgroup", None, join_url="MAILTO:a@b.example"
        ),
        [],
    )
    assert collect_sorted_rows(
        run("audit_listings", sites=SITE_ROWS, sheet_rows=rows)
    ) == [("a", 4, 1, 1, 1, 2, 1, 1, 1)]


def test_cells_to_rows(run):
    cells = [
        ("s", 0, 9, 7, " x"),
        ("s", 0, 12, 0, ""),
        ("s", 0, 9, 1, None),
        ("s", 5, 9, 8, "beyond"),
    ]
    expected = [("s", 0, 12, [None] * 7 + [" x"]), ("s", 5, 9, [None] * 8)]
    assert collect_sorted_rows(run("cells_to_rows", sheet_cells=cells)) == expected


def test_schedule_from_cells(run):
    rows = make_sheet_rows(
        "s",
        make_listing(time="13:00 PM"),
        make_listing(title=None),
        make_listing(time=None),
        make_listing("Thursday"),
    )
    cells = [
        (*row[:3], col_idx, value)
        for row in rows
        for col_idx, value in enumerate(row[3])
        if value
    ]
    schedule_df = run(
        "schedule_from_cells",
        sites=[*SITE_ROWS, ("b", None, "s", "utc")],
        sheet_cells=cells[::-1],
    )
    assert collect_sorted_rows(
        schedule_df, "site_id", "position", "row_idx", "name", "next_occurrence"
    ) == [
        ("a", 1, 6, "Discussion", parse_utc("2024-01-18T19:00")),
        ("a", 2, 4, "<Untitled Meeting>", MONDAY_EVENING),
        ("a", 3, 3, "Discussion", None),
    ]


def test_changed_sites(run):
    first_listing = make_listing(title=None, password="x")
    second_listing = make_listing(title="B")
    grids = {
        "emptied": [],
        "gone": None,
        "moved-cell": make_grid(make_listing(title=None, join_url="x"), second_listing),
        "new": make_grid(first_listing),
        "respelt": make_grid(
            [],
            make_listing("MONDAY", "7:00pm", "<Untitled Meeting>", password="x"),
            second_listing,
        ),
        "swapped": make_grid(second_listing, first_listing),
    }
    names = [*grids, "untouched"]
    snapshot_ts = MONDAY_EVENING
    changes_df = run(
        "changed_sites",
        sites=[(name, None, name, None) for name in names],
        sheet_rows=[
            row
            for name in names
            if name != "new"
            for row in make_sheet_rows(name, first_listing, second_listing)
        ],
        sheet_snapshots=[
            (i, name, snapshot_ts, snapshot_ts, None, grids[name])
            for i, name in enumerate(grids)
        ],
    )
    assert collect_sorted_rows(changes_df) == [
        ("emptied", "changed", 2, 0),
        ("gone", "removed", 2, None),
        ("moved-cell", "changed", 2, 2),
        ("new", "added", None, 1),
        ("respelt", "unchanged", 2, 2),
        ("swapped", "changed", 2, 2),
        ("untouched", "unchanged", 2, 2),
    ]


def test_combined_directory(run):
    rows = make_sheet_rows(
        "s",
        make_listing(title="First"),
        make_listing(meeting_id="12345678"),
        make_listing(time="13:00 PM"),
    )
    same_id_listing = make_listing(meeting_id="123-456-7890")
    rows += make_sheet_rows(
        "t",
        same_id_listing,
        same_id_listing,
        make_listing("Friday", meeting_id="012345678"),
    )
    assert collect_sorted_rows(
        run(
            "combined_directory",
            sites=[*SITE_ROWS, ("b", None, "t", "UTC")],
            sheet_rows=rows,
        )
    ) == [
        (1, parse_utc("2024-01-19T19:00"), "012345678", "b", 5, "Discussion", 1, 1),
        (2, MONDAY_EVENING, "1234567890", "a", 3, "First", 3, 2),
        (3, MONDAY_EVENING, None, "a", 4, "Discussion", 1, 1),
    ]


def test_connection_mismatches(run):
    rows = make_sheet_rows(
        "s",
        make_listing(password="one", join_url="https://x.example/j/a/j/1234567890"),
        make_listing(
            meeting_id="999999999",
            password=" same",
            join_url="https://x.example/j/0999999999",
        ),
        make_listing(
            meeting_id="999999999", password="same\t", join_url="https://x.example/J/1"
        ),
        make_listing(meeting_id="999999999", password="rejected", time=None),
    )
    rows += make_sheet_rows(
        "t", make_listing(password="ONE"), make_listing(password=" ")
    )
    assert collect_sorted_rows(run("connection_mismatches", sheet_rows=rows)) == [
        ("s", 3, "1234567890", "1234567890", False, 2),
        ("s", 4, "999999999", "0999999999", True, 1),
        ("t", 3, "1234567890", None, False, 2),
        ("t", 4, "1234567890", None, False, 2),
    ]


def test_contact_fix_digest(run):
    email = "host@a.example"
    rows = make_sheet_rows(
        "s",
        make_listing(time=None, contact=email),
        make_listing(contact="fine@a.example"),
        make_listing("Moonday"),
    )
    rows += make_sheet_rows(
        "t", make_listing("Moonday", contact="Host at a dot example")
    )
    rows += make_sheet_rows("u", make_listing(contact=email))
    assert collect_sorted_rows(run("contact_fix_digest", sheet_rows=rows)) == [
        (email, 3, 2, 2, "bad_weekday", "t", 3)
    ]


def test_duplicate_listings(run):
    duplicate = make_listing(
        "monday", "07:00pm", " BOOK é\t", "1234-567890", "other", " ", "other", "other"
    )
    original = make_listing(title="Book é")
    other_day = make_listing("Friday", title="Book é")
    rows = make_sheet_rows(
        "s", original, make_listing(title="Book É"), duplicate, other_day, duplicate
    ) + make_sheet_rows("t", duplicate)
    assert collect_sorted_rows(run("duplicate_listings", sheet_rows=rows)) == [
        ("s", 5, 3, 3),
        ("s", 7, 3, 3),
    ]


def test_frequent_contacts(run):
    contacts = ["Busy@a.example", "busy at a dot example"] * 2 + [
        f"host{i}@a.example" for i in range(1_996)
    ]
    rows = make_sheet_rows(
        "s",
        *(
            make_listing(time=None, contact=contact)
            for contact in [*contacts, "no address"]
        ),
    )
    [(email, estimated_count, total_count)] = collect_sorted_rows(
        run("frequent_contacts", sheet_rows=rows)
    )
    assert (email, total_count) == ("busy@a.example", 2_000) and abs(
        estimated_count - 4
    ) <= 2


def test_hourly_coverage(run):
    rows = make_sheet_rows(
        "s", make_listing(), make_listing(), make_listing("Sunday", "6:59 PM")
    )
    rows += make_sheet_rows("t", make_listing(time="13:00 PM"))
    sites = [("a", None, "s", None), ("b", None, "t", None)]
    counts_by_hour = {0: (0, 2, 0, 0, 0, 0, 0), 23: (0, 0, 0, 0, 0, 0, 1)}
    expected = [("a", hour, *counts_by_hour.get(hour, [0] * 7)) for hour in range(24)]
    assert (
        collect_sorted_rows(run("hourly_coverage", sites=sites, sheet_rows=rows))
        == expected
    )


def test_margin_losses(run):
    rows = [
        ("s", row_idx, 10, make_listing(title=" A" * (row_idx == 2)))
        for row_idx in (2, 3, 7, 8)
    ]
    rows += [("s", 0, 10, ["Day", "Time"]), ("s", 9, 10, make_listing(meeting_id=None))]
    rows += [("tall", 5, 1_000, make_listing())]
    assert collect_sorted_rows(run("margin_losses", sheet_rows=rows)) == [
        ("s", 2, "header", "Monday", "7:00 PM", " A"),
        ("s", 8, "footer", "Monday", "7:00 PM", None),
    ]


def test_meeting_series(run):
    untitled = [
        make_listing("Friday", title=None),
        make_listing("Monday", "07:00pm", ""),
        make_listing(title=None),
    ]
    titled = [make_listing(title="A"), make_listing(title="a")]
    rows = make_sheet_rows(
        "s", *untitled, *titled, make_listing(time="13:00 PM"), make_listing("?")
    )
    assert collect_sorted_rows(run("meeting_series", sheet_rows=rows)) == [
        ("s", 3, None, 19, 0, "1,5", 3),
        ("s", 6, "A", 19, 0, "1", 1),
        ("s", 7, "a", 19, 0, "1", 1),
        ("s", 8, "Discussion", 25, 0, "1", 1),
    ]


def test_merge_programme(run):
    programmes = make_programme_rows(
        make_channel("soon", "2024-01-22T19:00:00Z"),
        make_channel(*["2021-01-01T00:00:00Z"] * 2),
    )
    rows = make_sheet_rows("s", make_listing(time="13:00 PM"), make_listing())
    sites = [*SITE_ROWS, ("b", None, "s", "UTC")]
    merged_df = run(
        "merge_programme", sites=sites, sheet_rows=rows, programmes=programmes
    )
    assert collect_sorted_rows(
        merged_df,
        "site_id",
        "position",
        "row_idx",
        "channel_idx",
        "session_idx",
        "name",
    ) == [
        ("a", 1, None, 1, 0, "Fair: Talk, with Sam"),
        ("a", 2, None, 1, 1, "Fair: Talk, with Sam"),
        ("a", 3, 4, None, None, "Discussion"),
        ("a", 4, None, 0, 1, "Fair: Talk, with Sam"),
        ("a", 5, 3, None, None, "Discussion"),
        ("a", 6, None, 0, 0, "Fair: Talk, with Sam"),
        ("b", 1, 4, None, None, "Discussion"),
        ("b", 2, 3, None, None, "Discussion"),
    ]


def test_platform_audience_totals(run):
    contact = "host@a.example"
    rows = make_sheet_rows(
        "s", make_listing(title="Open women", join_url="tel:1", contact=contact)
    )
    rows += make_sheet_rows("t", make_listing(time="13:00 PM", contact=contact))
    sites = [(name, None, name, None) for name in "st"]
    totals_df = run("platform_audience_totals", sites=sites, sheet_rows=rows)
    site_s_counts = (1, 1, 1, 0, 1)
    site_t_counts = (1, 1, 0, 1, 1)
    counts_by_group = {
        ("*", "*"): (2, 2, 1, 1, 1),
        ("*", "ALL"): site_t_counts,
        ("*", "WOMEN_ONLY"): site_s_counts,
    }
    counts_by_group |= {
        ("phone-number", "*"): site_s_counts,
        ("phone-number", "WOMEN_ONLY"): site_s_counts,
    }
    counts_by_group |= {
        ("unknown", "*"): site_t_counts,
        ("unknown", "ALL"): site_t_counts,
    }
    zones = "*", "America/New_York"
    assert collect_sorted_rows(totals_df) == [
        (zone, *group, *counts)
        for zone in zones
        for group, counts in counts_by_group.items()
    ]


def test_programme_audit(run):
    start_times = [
        f"2024-01-22T{time}:00Z"
        for time in ("08:59", "10:00", "11:00", "11:59", "14:00")
    ]
    channels = (
        make_channel(*start_times),
        make_channel("TBA", link="", speaker=""),
        make_channel(start_times[1]),
    )
    audit_df = run(
        "programme_audit",
        programmes=make_programme_rows(
            *channels, start=start_times[1], end=start_times[4]
        ),
    )
    assert collect_sorted_rows(audit_df, "channel_idx", "session_idx", "problem") == [
        (0, 0, "outside_event"),
        (0, 2, "overlap"),
        (0, 3, "overlap"),
        (0, 4, "outside_event"),
        (1, 0, "bad_start"),
        (1, 0, "incomplete"),
        (1, 0, "no_link"),
    ]


def test_programme_clashes(run):
    # Monday at 7 PM in New York is 23:00 UTC in summer and midnight in winter.
    channel = make_channel(
        "2021-07-05T22:01:00Z", "2021-07-05T22:00:00Z", "2024-01-23T00:59:00Z", "TBA"
    )
    rows = make_sheet_rows("s", make_listing("Friday"), make_listing(), make_listing())
    tables = {
        "sites": [("a", None, "s", None)],
        "sheet_rows": rows,
        "programmes": make_programme_rows(channel),
    }
    clashes = collect_sorted_rows(
        run("programme_clashes", **tables),
        "session_idx",
        "clash_count",
        "first_row_idx",
    )
    assert clashes == [(0, 2, 4), (1, 0, None), (2, 2, 4)]


def test_shifted_columns(run):
    rows = make_sheet_rows(
        "inserted", ["x", *make_listing()], ["x", *make_listing()], make_listing()
    ) + make_sheet_rows("blank", [])
    rows += make_sheet_rows(
        "tied", make_listing(), ["x", *make_listing()]
    ) + make_sheet_rows("far", [None] * 9 + ["Friday"], [])
    expected = [("far", 9, 1, None, 0, 2), ("inserted", 1, 2, 2, 2, 3)]
    assert collect_sorted_rows(run("shifted_columns", sheet_rows=rows)) == expected


def test_store_audit(run):
    page_html = 'const JSON_SCHEDULE={"a":["\\u003c"]}'
    schedule_json = '{"a":["<"]}'
    now = parse_utc("2024-01-10T15:00")
    cases = {
        "json_only": (None, schedule_json, now),
        "mismatch": (page_html, schedule_json[:-2], now),
        "not_injected": ("é", schedule_json, now),
        "ok": (page_html, schedule_json, parse_utc("2024-01-10T03:00:00")),
        "orphan": (page_html, schedule_json, now),
        "outdated": (page_html, schedule_json, parse_utc("2024-01-10T02:59:59")),
        "page_only": (page_html, None, now),
        "unpublished": (None, None, None),
    }
    files = [
        (f"{name}.html", None, html, now)
        for name, (html, _, _) in cases.items()
        if html
    ]
    files += [
        (f"{name}.json", None, body, modified_at)
        for name, (_, body, modified_at) in cases.items()
        if body
    ]
    sites = [(name, None, None, None) for name in cases if name != "orphan"]
    assert collect_sorted_rows(
        run(
            "store_audit",
            sites=sites,
            site_files=[*files, ("other.HTML", None, "", now)],
        )
    ) == [
        (name, name, modified_at, len(f"{html or ''}{body or ''}".encode()))
        for name, (html, body, modified_at) in cases.items()
    ]


def test_unreadable_values(run):
    rows = make_sheet_rows(
        "s",
        make_listing(" TUSDAY", "19:00"),
        make_listing("Mnday", "13:00 PM"),
        make_listing("Daily", ""),
    )
    rows += make_sheet_rows(
        "t", *[make_listing("Munday", "19:00")] * 2, make_listing("Satrday")
    )
    assert collect_sorted_rows(run("unreadable_values", sheet_rows=rows)) == [
        ("day", " TUSDAY", 1, 1, "tuesday"),
        ("day", "Daily", 1, 1, None),
        ("day", "Mnday", 1, 1, "monday"),
        ("day", "Munday", 2, 1, "monday"),
        ("time", "19:00", 3, 2, None),
    ]


def test_unused_inputs(run):
    sites = [("a", None, "s", "nowhere"), ("b", None, None, None)]
    templates = [
        (name, "é")
        for name in ("a.template.html", "A.template.html", "b.template.html.bak")
    ]
    unused_df = run(
        "unused_inputs",
        sites=sites,
        sheet_rows=make_sheet_rows("s") + make_sheet_rows("S"),
        templates=templates,
    )
    assert collect_sorted_rows(unused_df) == [
        ("sheet", "S", 5),
        *(("template", name, 2) for name, _ in templates[1:]),
    ]


def test_upcoming_meetings(run):
    started_listings = [
        make_listing("Wednesday", "1:29 PM"),
        make_listing("Wednesday", "1:30 PM"),
    ]
    gendered_listings = [
        make_listing(title="Women"),
        make_listing(time="13:00 PM", title="Men"),
    ]
    rows = make_sheet_rows(
        "s", *started_listings, *[make_listing("Wednesday")] * 5, *gendered_listings
    )
    upcoming_df = run("upcoming_meetings", sites=SITE_ROWS, sheet_rows=rows)
    assert collect_sorted_rows(
        upcoming_df, "gender", "place", "row_idx", "minutes_until"
    ) == [
        ("ALL", 1, 4, -90),
        *(("ALL", rank, rank + 3, 240) for rank in range(2, 6)),
        ("WOMEN_ONLY", 1, 10, 5 * 24 * 60 + 240),
    ]
