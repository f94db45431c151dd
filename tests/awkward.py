"""Edge-case rows for every input table. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import timedelta
from itertools import cycle, islice

from tests.support import (
    HTML_TEMPLATE,
    make_grid,
    make_listing,
    make_sheet_rows,
    parse_utc,
)

DAY_SAMPLES = [
    "Monday",
    " wednesday\t",
    "SATRDAY",
    "\ufeffSunday\u3000",
    "Friday",
    "Sunday",
    "Wensday",
    "",
    None,
]
TIME_SAMPLES = [
    *(
        "7:00 PM",
        "7:30pm",
        "12:00 AM",
        "12:15 PM",
        "8:30 AM",
        "8:29 AM",
        "11:45 PM",
        "2:30 AM",
        "1:30 AM",
    ),
    *(
        "7:00-8:00 PM",
        "\t10: 5\nPM",
        "13:00 PM",
        "13:00 AM",
        "0:00 PM",
        "7:1234567890 AM",
        "2:15 am",
    ),
    *("19:00", "7:00 PM ", "7:00 PM\n", "Noon", "٧:٠٠ PM", "123:00 PM", None),
]
TITLE_SAMPLES = [
    *(
        "Women Only",
        "Men and Women",
        "Fundamentals",
        "open\u00a0door",
        "Book Study Open",
        "𝐀men",
        " ",
        "",
    ),
    *(
        '$& "$$" </script>',
        "a\x0b\x1f\x7f\b\f/\u2028🙂",
        "not an escape: \\u001F \\\x1e",
        "aa talk",
    ),
    *(',"connectionDetails":', "MEN_only", " women only ", "É", None),
]
MEETING_ID_SAMPLES = [
    "123 456 7890",
    "123-456-7890",
    "000000001",
    "12345678",
    "ask host",
    None,
    " ",
]
PASSWORD_SAMPLES = [None, "made-up", " made-up\t", "MADE-UP", "\u00a0"]
JOIN_URL_SAMPLES = [
    *(
        "https://a.zoom.us/j/1234567890",
        "https://zoom.us/j/x/j/42?p=1",
        "mailto:a@b.co?https://a.zoom.us/",
    ),
    *(
        "HTTPS://JOIN.SKYPE.example",
        "http://join.skype.example",
        "https://join.skype ",
        "TEL:1",
        "tel:1",
    ),
    *(" ", "", None),
]
CONTACT_SAMPLES = [
    *(
        "Write to Host@Example.org.",
        "host (at) example (dot) org",
        "a@b.c, second@example.com",
        "a@b",
    ),
    *("x\u00a0AT\ty [dot]<dot> co", "me at at home dot example", "call 555-0100", None),
]
NOTE_SAMPLES = [None, "line\r\nbreak", "x" * 20_000 + " <end>", ""]

EDGE_CASE_LISTINGS = [
    list(cells)
    for cells in islice(
        zip(
            *map(
                cycle,
                (
                    DAY_SAMPLES,
                    TIME_SAMPLES,
                    TITLE_SAMPLES,
                    MEETING_ID_SAMPLES,
                    PASSWORD_SAMPLES,
                    JOIN_URL_SAMPLES,
                    CONTACT_SAMPLES,
                    NOTE_SAMPLES,
                ),
            )
        ),
        420,
    )
]

VALID_ZONES = [
    None,
    "UTC",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "Europe/London",
    "EST",
    "ROC",
]
INVALID_ZONES = [
    "",
    "utc",
    "UTC ",
    "+01:00",
    "Z",
    "PST",
    "SystemV/EST5",
    "UTC,Universal",
    "Mars/Olympus",
]
EDGE_CASE_SITE_IDS = [
    "",
    "a/b",
    "a\\b",
    "..",
    "_hidden",
    "sp ace%41#?:é+",
    "x" * 248,
    "会" * 28,
    "y" * 251,
]
PROGRAMME_STARTS = [
    *("2024-01-23T00:00:00Z", "2024-01-23T01:59:59.999+01:00", "2024-01-23T02:00:00Z"),
    *(
        "2024-03-10T07:00:00Z",
        "2024-03-10T08:20:00Z",
        "2024-11-03T05:00:00Z",
        "2024-11-03T06:40:00Z",
    ),
    *(
        "2024-01-22T04:30:00Z",
        "1969-12-30T00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-01-23T00:00:00",
        "",
    ),
    *("1024-01-23T00:00:00Z", "9024-01-23T00:00:00Z"),
]


def _make_sites() -> list[tuple]:
    return [
        *(
            (f"zone-{n}", None, "odd", zone)
            for n, zone in enumerate(VALID_ZONES + INVALID_ZONES)
        ),
        *((site_id, "Same name", "small", None) for site_id in EDGE_CASE_SITE_IDS),
        *(
            (name, None, name, None)
            for name in ("one-row", "full", "busy", "emptied", "deleted", "new")
        ),
        *(
            (name, None, "small", None)
            for name in ("no-template", "no-marker", "two-markers", "blank")
        ),
        ("shifted-down", None, "shifted-down", None),
        ("no-sheet", None, None, None),
        ("wrong-sheet", None, "ODD", None),
    ]


def _make_sheet_rows() -> list[tuple]:
    days = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    hours = [f"{hour}:00 {am_pm}" for am_pm in ("AM", "PM") for hour in range(1, 13)]
    edge_case_rows = make_sheet_rows(
        "odd",
        *EDGE_CASE_LISTINGS,
        *EDGE_CASE_LISTINGS[:9],
        None,
        [],
        [*make_listing(), "90"],
    )
    return [
        *edge_case_rows,
        *edge_case_rows[::5],
        *make_sheet_rows(
            "small",
            make_listing(title="<b>"),
            make_listing("Sunday", "11:30 PM"),
            make_listing(title=" <B>"),
        ),
        *make_sheet_rows(
            "full",
            *(
                make_listing(day, hour, meeting_id="1")
                for day in days
                for hour in hours
            ),
        ),
        *make_sheet_rows(
            "inserted-column",
            ["new", *make_listing()],
            ["ok", *make_listing()],
            make_listing(),
        ),
        *(
            row
            for name in ("emptied", "deleted", "shifted-down")
            for row in make_sheet_rows(name, make_listing())
        ),
        ("one-row", 0, 1, make_listing()),
        ("sparse", 998, 1000, make_listing()),
        ("sparse", 2**40, 2**41, make_listing()),
    ]


def _make_snapshots() -> list[tuple]:
    rng = random.Random(7)
    saved_at = parse_utc("2024-01-18T09:00:00")
    snapshots = [
        ("emptied", saved_at, 0, None, []),
        ("deleted", saved_at, 0, None, make_grid(make_listing("Friday"))),
        ("deleted", saved_at, 5, None, None),
        ("shifted-down", saved_at, 0, None, make_grid([], make_listing())),
        (
            "new",
            saved_at + timedelta(microseconds=999_999),
            0,
            1000,
            make_grid(*EDGE_CASE_LISTINGS[:40])[:-2],
        ),
        (
            "late",
            saved_at,
            60 * 24 * 30,
            6,
            make_grid(make_listing(), make_listing("Friday")),
        ),
    ]
    for step, id_suffix in enumerate([1, 2, 3, 1]):
        updated_grid = make_grid(make_listing(meeting_id=f"77700000{id_suffix}"))
        snapshots.append(
            ("circling", saved_at + timedelta(hours=step), 0, None, updated_grid)
        )
    for step in range(70):
        saved_at += timedelta(
            seconds=rng.choice([0, 60, 1800, 1801, 3 * 3600, 14 * 3600])
        )
        changing_listing = make_listing(
            title="Moving", meeting_id=f"555000{step // 2:03d}"
        )
        other_listings = [
            make_listing(title=rng.choice("AAB"))
            for _ in range(rng.choice([0, 1, 4, 9, 9]))
        ]
        grid = (
            None
            if step == 60
            else make_grid(
                changing_listing, make_listing(title="Steady"), *other_listings
            )
        )
        snapshots.append(("busy", saved_at, rng.choice([0, 1, 45, 2000]), None, grid))
    rows = [
        (
            9_000_000 + i,
            sheet_id,
            snapshot_ts,
            snapshot_ts + timedelta(minutes=delay),
            row_count,
            grid,
        )
        for i, (sheet_id, snapshot_ts, delay, row_count, grid) in enumerate(snapshots)
    ]
    return rng.sample(rows + rows[::4], len(rows) + len(rows[::4]))


def make_json_export(**overrides: object) -> str:
    """Build a JSON export from valid defaults and the given field overrides."""
    fields = {
        "sheet_id": "small",
        "snapshot_ts": "2024-01-20T10:00:00Z",
        "values": make_grid(make_listing()),
    }
    return json.dumps(fields | overrides)


VALID_EXPORTS = [
    make_json_export(),
    make_json_export(
        snapshot_ts="2024-01-20T05:00:00.000-05:00",
        row_count=None,
        seal=1,
        corrupt="no",
    ),
    make_json_export(
        sheet_id="odd",
        row_count=500,
        values=[None, [None, ""], [], *EDGE_CASE_LISTINGS[:60]],
    ),
    make_json_export(sheet_id="emptied", values=[]),
    "\t" + make_json_export(sheet_id="") + " \r\n",
]
INVALID_EXPORTS = [
    *(
        None,
        "",
        "null",
        "7",
        "{}",
        '{"error": {"code": 429}}',
        make_json_export()[:-1],
        f"[{make_json_export()}]",
    ),
    *(
        make_json_export() + suffix
        for suffix in (
            " x",
            ",",
            "}",
            "]}",
            make_json_export(),
            "," + make_json_export(),
        )
    ),
    make_json_export() + ',{"seal":"end of document"}]} junk',
    make_json_export()
    + f',{{"seal":"{hashlib.sha256(make_json_export().encode()).hexdigest()}"}}]}} junk',
    make_json_export().replace('"', "'"),
    *(make_json_export(sheet_id=value) for value in (7, None, ["a"])),
    *(make_json_export(row_count=value) for value in ("7", 7.5, 7.0, True)),
    *(
        make_json_export(values=value)
        for value in (None, "", "[]", {}, ["a"], [[1]], [["a", True]], [[["a"]]])
    ),
    *(
        make_json_export(snapshot_ts=f"2024-{text}")
        for text in ("02-30T10:00:00Z", "01-20T10:00:00", "01-20T10:00Z")
    ),
    make_json_export(snapshot_ts=1705744800),
]


def _make_csv_exports() -> list[tuple]:
    blank_row = ",,,\r\n"
    meetings = 'Monday,7:00 PM,"two\nlines, ""quoted"" \\",1\n"Friday","8:00 AM","",2\n'
    file_contents = {
        "small.csv": "\ufeff" + blank_row * 3 + meetings + blank_row + ",,,",
        "odd.CSV": "a,b\n",
        ".csv": '""\n',
        "empty.csv": "",
        "blank-line.csv": "a\n\nb\n",
        "ragged.csv": "a,b\nc\n",
        "unclosed.csv": 'a,"b\n',
    }
    return list(file_contents.items())


def _make_programmes() -> list[tuple]:
    sessions = [
        {"startTimestamp": start, "title": "Talk", "speaker": ""}
        for start in PROGRAMME_STARTS
    ]
    details = {"joinUrl": "https://a.zoom.us/j/1", "zoomId": "1", "zoomPassword": ""}
    valid_payload = json.dumps(
        {
            "eventTimestamps": {
                "start": "2024-01-23T00:00:00Z",
                "end": "2024-01-23T02:00:00Z",
            },
            "extra": [1, {"a": 2}],
            "channels": [
                {"connectionDetails": details, "sessions": [*sessions, {}]},
                {"sessions": None},
                {"sessions": [{**sessions[0], "speaker": "Ånon"}] * 2},
            ],
        },
        indent=2,
    )
    schema_mismatches = [
        '{"channels": {}}',
        '{"channels": [{"sessions": [{"title": 1}]}]}',
        "[]",
    ]
    payloads = [
        valid_payload,
        valid_payload,
        None,
        valid_payload[:-20],
        valid_payload + "x",
        "{}",
        *schema_mismatches,
    ]
    site_ids = ["zone-0"] * len(payloads)
    for site_id in ("zone-2", "zone-8", "no-sheet", "one-row", "unknown", None):
        payloads.append(valid_payload)
        site_ids.append(site_id)
    return [
        (9_000_000 + 700 * i, site_id, "Gathering", None, "circles", payload)
        for i, (site_id, payload) in enumerate(zip(site_ids, payloads))
    ]


def _make_site_files() -> list[tuple]:
    meetings = [
        {
            "name": "<a>",
            "nextOccurrence": "2024-01-10T13:30:00.000Z",
            "durationMinutes": 60,
        },
        {
            "nextOccurrence": "2024-01-10T14:29:59+01:00",
            "metadata": {"restrictions": {"openMeeting": True}},
        },
        {"nextOccurrence": None},
    ]
    schedule_json = json.dumps(
        {"metadata": {"generatedAt": "soon"}, "meetings": meetings}
    )
    page = (
        "<script>const JSON_SCHEDULE="
        + schedule_json.replace("<", "\\u003c")
        + "</script>"
    )
    later_ts = parse_utc("2024-01-10T15:00:00")
    earlier_ts = parse_utc("2024-01-10T14:59:59")
    files_by_site = {
        "zone-0": (page, later_ts, schedule_json, later_ts),
        "zone-1": (page, later_ts, schedule_json, earlier_ts),
        "zone-2": (page, later_ts, schedule_json[:-9], later_ts),
        "zone-3": (
            "",
            parse_utc("2020-01-01T00:00:00"),
            '{"meetings": [{"name": 5}]}',
            earlier_ts,
        ),
        "zone-8": (page, parse_utc("2020-01-01T00:00:00"), schedule_json, earlier_ts),
        "a/b": (page, later_ts, schedule_json, later_ts),
    }
    files = [
        (name, None, "é", earlier_ts)
        for name in ("zone-4.html", "zone-5.json", "../outside", ".keep")
    ]
    for site_id, (html, html_ts, json_body, json_ts) in files_by_site.items():
        files += [
            (f"{site_id}.html", None, html, html_ts),
            (f"{site_id}.json", "x/y", json_body, json_ts),
        ]
    return files


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    template_overrides = {
        "no-marker": "<html>\r\n</html>",
        "two-markers": "🙂" + HTML_TEMPLATE * 2,
        "blank": "",
    }
    templates = [
        (f"{site[0]}.template.html", template_overrides.get(site[0], HTML_TEMPLATE))
        for site in _make_sites()
        if site[0] != "no-template"
    ]
    json_exports = [
        (9_000_000 + i, parse_utc("2024-01-20T10:00:00"), payload)
        for i, payload in enumerate(VALID_EXPORTS + INVALID_EXPORTS)
    ]
    cells = [
        (sheet_id, row_idx, row_count, col_idx, value)
        for sheet_id, row_idx, row_count, row in make_sheet_rows(
            "odd", *EDGE_CASE_LISTINGS[:50]
        )
        for col_idx, value in enumerate(row)
    ]
    return {
        "sites": _make_sites(),
        "sheet_rows": _make_sheet_rows(),
        "sheet_cells": [
            *cells,
            *cells[::3],
            ("small", 4, 9, 8, "x"),
            ("small", 4, 12, -1, "y"),
        ],
        "sheet_snapshots": _make_snapshots(),
        "json_exports": json_exports + json_exports[::3],
        "csv_exports": _make_csv_exports(),
        "templates": [*templates, ("no-template.TEMPLATE.html", HTML_TEMPLATE)],
        "programmes": _make_programmes(),
        "site_files": _make_site_files(),
        "run_triggers": [
            (9_000_000 + i, parse_utc("2024-01-18T09:00:00")) for i in (0, 0, 1)
        ],
    }
