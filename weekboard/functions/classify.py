"""Derive meeting attributes from a listing's title, join URL, meeting ID and contact."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, regexp_substr, when

from weekboard.functions.text import (
    NON_LINE_BREAK_PATTERN,
    WHITESPACE_PATTERN,
    extract_digits,
    matches_pattern,
    or_empty,
    trim_whitespace,
)

AUDIENCES = ("ALL", "WOMEN_ONLY", "MEN_ONLY")

# Title keywords that restrict a meeting's audience.
WOMEN_WORDS = ("women", "woman", "female")
MEN_WORDS = ("men", "man", "male")

# Join URL patterns. Each dot matches any character except a line break.
SKYPE_LINK_PATTERN = "http.://join.skype."
ZOOM_LINK_PATTERN = "http.://.*.zoom.us"

ROOM_ID_DIGITS = 9

# The lookbehind and the possessive quantifier keep the search linear in the length of the text.
_EMAIL_PATTERN = r"(?<![a-z0-9._%+-])[a-z0-9._%+-]++@[a-z0-9.-]+\.[a-z]{2,}"


def matches_link_pattern(join_url: Column, pattern: str) -> Column:
    """Return whether the URL contains a match for the pattern, ignoring ASCII case."""
    return matches_pattern(
        join_url, "(?i)" + pattern.replace(".", NON_LINE_BREAK_PATTERN)
    )


def has_token(title: Column, token: str) -> Column:
    """Return whether the token starts the title or follows whitespace, and is followed by whitespace."""
    candidate = when(lower(title).contains(token), title)
    return matches_pattern(
        candidate, f"(?i)(?:^|{WHITESPACE_PATTERN}){token}{WHITESPACE_PATTERN}"
    )


def platform(join_url: Column) -> Column:
    """``email``, ``zoom``, ``skype``, ``phone-number`` or ``unknown``; the first rule wins."""
    return (
        when(join_url.contains("mailto:"), "email")
        .when(join_url.contains(".zoom.us/"), "zoom")
        .when(
            matches_link_pattern(trim_whitespace(join_url), SKYPE_LINK_PATTERN), "skype"
        )
        .when(join_url.contains("tel:"), "phone-number")
        .otherwise("unknown")
    )


def requires_contact(join_url: Column) -> Column:
    """Return whether visitors must request the join URL. A whitespace-only URL counts as present."""
    return or_empty(join_url) == ""


def gender(title: Column, whole_words: bool = False) -> Column:
    """Classify the title as ``WOMEN_ONLY``, ``MEN_ONLY`` or ``ALL``. Matches substrings by default."""

    def contains_any(keywords: tuple[str, ...]) -> Column:
        if whole_words:
            return title.rlike(rf"(?:^|\P{{L}})(?i:{'|'.join(keywords)})(?!\p{{L}})")
        return reduce(operator.or_, map(lower(title).contains, keywords))

    return (
        when(contains_any(WOMEN_WORDS), "WOMEN_ONLY")
        .when(contains_any(MEN_WORDS), "MEN_ONLY")
        .otherwise("ALL")
    )


def open_meeting(title: Column) -> Column:
    """Return whether the title marks the meeting as open to guests."""
    return has_token(title, "open")


def _obfuscated_symbol_pattern(word: str) -> str:
    """Build a regex for the word in brackets or between whitespace, including surrounding whitespace."""
    bracketed = rf"{WHITESPACE_PATTERN}*+(?:\[{word}\]|\({word}\)|<{word}>){WHITESPACE_PATTERN}*+"
    whitespace_start = rf"(?:(?<!{WHITESPACE_PATTERN})|\G)"
    return rf"{whitespace_start}(?:{bracketed}|{WHITESPACE_PATTERN}++{word}{WHITESPACE_PATTERN}++)"


def feedback_email(contact: Column) -> Column:
    """The first address in free text, also one written like ``host (at) example (dot) org``."""
    text = lower(contact)
    deobfuscated = regexp_replace(
        regexp_replace(text, _obfuscated_symbol_pattern("at"), "@"),
        _obfuscated_symbol_pattern("dot"),
        ".",
    )
    may_be_obfuscated = text.contains("at") | text.contains("dot")
    return regexp_substr(
        when(may_be_obfuscated, deobfuscated).otherwise(text), lit(_EMAIL_PATTERN)
    )


def room(meeting_id: Column) -> Column:
    """Return the meeting ID's digits as the room ID, or null if there are fewer than ``ROOM_ID_DIGITS``."""
    return regexp_substr(extract_digits(meeting_id), lit(f".{{{ROOM_ID_DIGITS},}}"))


def extract_room_id(join_url: Column) -> Column:
    """Extract the room ID from a join URL, or null if it has none."""
    return regexp_substr(join_url, lit("(?<=/j/)[0-9]+"))
