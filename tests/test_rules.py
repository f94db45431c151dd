"""Tests for cell-level parsing, validation and classification rules against hand-computed values."""

from __future__ import annotations

import random
import sys
import unicodedata

import pytest
from pyspark.sql.functions import col

from tests.support import (
    write_input_tables,
    assert_matches_sql,
    frame,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard.catalog import JOBS
from weekboard.functions import classify
from weekboard.functions.instants import parse_instant
from weekboard.functions.text import WHITESPACE_CHARS
from weekboard.functions.zones import usable_zone
from weekboard.operators.listings import get_all_listings, drop_header_footer_rows
from weekboard.settings import DEFAULT_RULES, ScheduleRules, SettingsError


def evaluate_rule(spark, rule, texts) -> dict:
    """Apply a column rule to each text and return a mapping from input to result."""
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return dict(collect_sorted_rows(df.select("text", rule(col("text")))))


def read(spark, listings, *fields, rules=DEFAULT_RULES) -> list[tuple]:
    rows_df = frame(spark, "sheet_rows", make_sheet_rows("s", *listings))
    return [
        row[2:]
        for row in collect_sorted_rows(get_all_listings(rows_df, *fields, rules=rules))
    ]


def test_whitespace_chars_are_controls_separators_and_bom():
    separators = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point))[0] == "Z"
    }
    assert set(WHITESPACE_CHARS) == separators | set("\t\n\v\f\r\ufeff")


@pytest.mark.parametrize(
    ("height", "rules", "kept"),
    [
        (10, ScheduleRules(), [3, 4, 5, 6, 7]),
        (6, ScheduleRules(), [3]),
        (5, ScheduleRules(), []),
        (3, ScheduleRules(header_rows=1, footer_rows=0), [1, 2]),
    ],
)
def test_drops_header_and_footer_rows(spark, height, rules, kept):
    rows_df = frame(
        spark, "sheet_rows", [("s", index, height, []) for index in range(height)]
    )
    assert [
        index
        for (index,) in collect_sorted_rows(
            drop_header_footer_rows(rows_df, rules), "row_idx"
        )
    ] == kept


def test_parses_start_times(spark):
    expected = {
        **dict.fromkeys(
            ["7:00 PM", "7:00pm", "7:00:00 PM", "7:00-8:00 PM", "\v07: 0 pM"], (19, 0)
        ),
        **dict.fromkeys(
            ["19:00", "7 PM", "7:00 PM ", "7:00 PM\n", "7:00 PM EST", None],
            (None, None),
        ),
        "12:00 AM": (0, 0),
        "12:15 PM": (12, 15),
        "13:00 AM": (13, 0),
        "13:00 PM": (25, 0),
        "11:00 AM - 12:00 PM": (23, 0),
        "7:1234567890 AM": (7, 123456789),
    }
    listings = [make_listing(time=text) for text in expected]
    assert read(spark, listings, "start_hour", "start_minute") == list(
        expected.values()
    )


def test_reports_first_matching_reject_reason(spark):
    cases = [
        (make_listing(None, None, meeting_id=None), "missing_time"),
        (make_listing("Daily", "Noon", meeting_id=None), "time_without_digit"),
        (
            make_listing("Daily", "19:00", meeting_id="", contact="a@example.org"),
            "no_connection",
        ),
        (make_listing("Mon", "19:00"), "bad_weekday"),
        (make_listing("Monday", "19:00"), "bad_time"),
        (
            make_listing(" SATRDAY\u00a0", "13:00 PM", meeting_id=None, password=" "),
            None,
        ),
    ]
    validation_results = read(
        spark, [cells for cells, _ in cases], "reject_reason", "accepted"
    )
    assert validation_results == [(reason, reason is None) for _, reason in cases]


def test_weekday_aliases_are_configurable(spark):
    rules = ScheduleRules(weekday_aliases={"wensday": 3})
    listings = [make_listing(day) for day in ("Wensday", "Satrday", "sunday")]
    assert read(spark, listings, "weekday", rules=rules) == [(3,), (None,), (7,)]


def test_classifies_platform(spark):
    unknown_urls = [
        "https://zoom.us/j/3",
        "http://join.skype.example",
        "https://join.skype ",
        "TEL:1",
        " ",
        None,
    ]
    expected = {
        " https://a.zoom.us/j/2 ": "zoom",
        "mailto:host@example.org?body=https://a.zoom.us/j/1": "email",
        "HTTPS://join.skype.example/x": "skype",
        "tel:+15555550100": "phone-number",
        **dict.fromkeys(unknown_urls, "unknown"),
    }
    assert evaluate_rule(spark, classify.platform, expected) == expected


@pytest.mark.parametrize(
    ("whole_words", "inside_a_word"), [(False, "MEN_ONLY"), (True, "ALL")]
)
def test_classifies_gender_restriction(spark, whole_words, inside_a_word):
    expected = {
        **dict.fromkeys(["Men and Women", "FEMALE group", "Women's"], "WOMEN_ONLY"),
        **dict.fromkeys(["Men Step Study", "men_only"], "MEN_ONLY"),
        **dict.fromkeys(
            ["Fundamentals", "German Speakers", "émen", "𝐀men"], inside_a_word
        ),
        **dict.fromkeys(["Discussion", None], "ALL"),
    }
    assert (
        evaluate_rule(
            spark, lambda title: classify.gender(title, whole_words), expected
        )
        == expected
    )


def test_detects_open_meeting(spark):
    expected = {
        **dict.fromkeys(["Open Discussion", "Friday OPEN\u00a0talk"], True),
        **dict.fromkeys(["Book Study Open", "(Open) talk", "Reopen day", None], False),
    }
    assert evaluate_rule(spark, classify.open_meeting, expected) == expected


def test_extracts_feedback_email(spark):
    email_variants = [
        "Write to Host@Example.org.",
        "host@example.org, second@example.org",
        "host AT example dot org",
        "host (at) example[dot]org",
        "host<at>example \t<dot>\u00a0org",
    ]
    expected = {
        **dict.fromkeys(email_variants, "host@example.org"),
        **dict.fromkeys(["chat at 7", "a@b.c", None]),
    }
    assert evaluate_rule(spark, classify.feedback_email, expected) == expected


def test_extracts_email_at_end_of_very_long_cell(spark):
    text = "at" + " " * 500_000 + "x" * 500_000 + " host at example dot org"
    assert evaluate_rule(spark, classify.feedback_email, [text]) == {
        text: "host@example.org"
    }


@pytest.mark.parametrize(
    "name",
    [
        "audit_listings",
        "classify_audience",
        "classify_platform",
        "extract_contact_email",
    ],
)
def test_optimized_patterns_match_reference_sql_on_random_text(spark, tmp_path, name):
    def make_random_text(tokens: str) -> str:
        return "".join(
            rng.choices([*tokens.split(), " ", " ", "\n", "\xa0"], k=rng.randint(1, 12))
        )

    rng = random.Random(9)
    listings = [
        make_listing(
            title=make_random_text("wo MEN man fe male open OPEN aa é _"),
            join_url=make_random_text(
                "https:// HTTP:// join.skype .zoom.us / tel: mailto: x"
            ),
            contact=make_random_text("ab Cd ab@cd .ef . @ at dot [at] (dot) <AT> -"),
        )
        for _ in range(20_000)
    ]
    tables = write_input_tables(
        tmp_path,
        sites=[("a", None, "s", None)],
        sheet_rows=make_sheet_rows("s", *listings),
    )
    assert_matches_sql(JOBS[name](spark, tables), name, tables)


def test_normalizes_room_id(spark):
    expected = {
        "012-345 678": "012345678",
        "id 12345678": None,
        "١٢٣٤٥٦٧٨٩": None,
        None: None,
    }
    assert evaluate_rule(spark, classify.room, expected) == expected


def test_parse_instant_requires_valid_timestamp_with_offset(spark):
    invalid_timestamps = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T25:00:00Z",
        "2024-01-01T10:00:00",
        "2024-01-01",
        None,
    ]
    expected = {
        "2024-02-29T23:30:00.25-01:00": parse_utc("2024-03-01T00:30:00.250000"),
        "2024-01-01T10:00:00.123456789Z": parse_utc("2024-01-01T10:00:00.123456"),
        **dict.fromkeys(invalid_timestamps),
    }
    assert evaluate_rule(spark, parse_instant, expected) == expected


def test_accepts_only_exact_iana_time_zone_names(spark):
    expected = {
        None: "Europe/Berlin",
        "UTC": "UTC",
        "Etc/GMT+5": "Etc/GMT+5",
        "ROC": "Asia/Taipei",
        **dict.fromkeys(
            [
                "",
                "utc",
                " UTC",
                "Z",
                "+01:00",
                "GMT+5",
                "PST",
                "localtime",
                "UTC,Universal",
            ]
        ),
    }
    assert (
        evaluate_rule(spark, lambda _: usable_zone("text", "Europe/Berlin"), expected)
        == expected
    )


def test_invalid_rules_raise_settings_error():
    with pytest.raises(SettingsError, match="marker"):
        ScheduleRules(marker="")
    with pytest.raises(SettingsError, match="negative"):
        ScheduleRules(header_rows=-1)
    with pytest.raises(SettingsError, match="default_zone"):
        usable_zone("timezone", "Mars/Olympus")
