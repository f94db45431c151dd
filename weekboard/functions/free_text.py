"""Heuristics for inferring weekdays and start times from cells that fail strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_min,
    array_size,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    length,
    levenshtein,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from weekboard.functions.recurrence import MINUTES_PER_DAY, WEEKDAYS
from weekboard.functions.text import map_literal

# Weekday aliases, Monday first: English abbreviations, Spanish, German, French, Japanese.
_DAY_ALIASES = (
    "mon lunes montag lundi 月曜日",
    "tue tues martes dienstag mardi 火曜日",
    "wed weds miércoles miercoles mittwoch mercredi 水曜日",
    "thu thur thurs jueves donnerstag jeudi 木曜日",
    "fri viernes freitag vendredi 金曜日",
    "sat sábado sabado samstag samedi 土曜日",
    "sun domingo sonntag dimanche 日曜日",
)

# Multi-day keywords, mapped to an inclusive (first, last) weekday range.
_DAY_GROUPS = {
    "daily nightly everyday everynight": (1, 7),
    "weekday weekdays weeknight weeknights": (1, 5),
    "weekend weekends": (6, 7),
}

# Valid words that resemble a weekday name and must not be treated as typos.
_FUZZY_MATCH_EXCLUSIONS = (
    "today",
    "midday",
    "payday",
    "someday",
    "holiday",
    "month",
    "monthly",
)

_RANGE_SEPARATORS = ("-", "–", "—", "to", "through", "thru", "until", "till")
_DAY_PARTS = ("morning", "afternoon", "evening", "night")
ZONE_WORDS = (
    *(zone + variant + "t" for zone in "ecmp" for variant in ("", "s", "d")),
    *"utc gmt bst cet cest eastern central mountain pacific".split(),
)

# Tokens that either don't affect the inferred days or time, or are handled by a parsing rule.
_DAY_STOP_WORDS = (
    *_RANGE_SEPARATORS,
    *(day_part + suffix for day_part in _DAY_PARTS for suffix in ("", "s")),
    *"and every each on from for only also plus weekly".split(),
)
_KNOWN_TIME_WORDS = (
    *_RANGE_SEPARATORS,
    *_DAY_PARTS,
    *ZONE_WORDS,
    *"am pm a p m h noon midday midnight o clock ish about around sharp at in the from starts time".split(),
)

_EXCLUSION_PATTERN = r"\b(?:except|excluding|but not|not|never|no)\b|\bbut\b(?! also)"
_NON_WEEKLY_PATTERN = (
    r"\b(?:\d(?:st|nd|rd|th)|first|second|third|fourth|last|other|alternate|monthly)\b"
)
_TIME_PATTERN = r"(\d{1,2}+)(?:\s?[:.h]\s?(\d\d))?+(?![\d/]|[:.]\d(?!\d))"
_MERIDIEM_PATTERN = r"(?<![a-z])([ap])\.?\s?m(?![a-z])"
_RANGE_SEPARATOR_PATTERN = r"(?:[-–—]|\b(?:to|until|till)\b)\s*+"
_RELATIVE_TIME_PATTERN = r"\b(?:half|quarter|past|before|after)\b"

_MAX_EDIT_DISTANCE = 2
_MIN_FUZZY_MATCH_LENGTH = 5


def fuzzy_match_weekday(token: Column) -> Column:
    """Return the number of the closest weekday within two edits of a lowercase token, or null.

    Ties resolve to the earlier weekday.
    """
    distances = (
        struct(
            levenshtein(token, lit(name), _MAX_EDIT_DISTANCE).alias("edits"),
            lit(n).alias("day"),
        )
        for n, name in enumerate(WEEKDAYS, 1)
    )
    return array_min(F.filter(array(*distances), lambda match: match["edits"] >= 0))[
        "day"
    ]


def _build_day_lookup() -> Column:
    days_by_name = {
        name: [day_number]
        for day_number, (day, aliases) in enumerate(zip(WEEKDAYS, _DAY_ALIASES), 1)
        for name in (day, day + "s", *aliases.split())
    }
    for names, (first, last) in _DAY_GROUPS.items():
        days_by_name |= dict.fromkeys(names.split(), list(range(first, last + 1)))
    return map_literal(days_by_name, "array<int>")


def parse_day_tokens(text: Column) -> Column:
    """Tokenize lowercase text into arrays of tokens before and after an exclusion such as "except".

    Each token is a struct of its ``days`` and the flags ``is_typo`` (fuzzy match), ``is_mark`` (range
    separator) and ``is_unread`` (unrecognized).
    """

    def parse_token(token: Column) -> Column:
        exact_match = try_element_at(_build_day_lookup(), token)
        is_stop_word = token.isin(*_DAY_STOP_WORDS)
        may_be_typo = (
            (length(token) >= _MIN_FUZZY_MATCH_LENGTH)
            & ~is_stop_word
            & ~token.isin(*_FUZZY_MATCH_EXCLUSIONS)
        )
        fuzzy_match = when(
            exact_match.isNull() & may_be_typo, fuzzy_match_weekday(token)
        )
        return struct(
            coalesce(exact_match, array_compact(array(fuzzy_match))).alias("days"),
            fuzzy_match.isNotNull().alias("is_typo"),
            token.isin(*_RANGE_SEPARATORS).alias("is_mark"),
            (exact_match.isNull() & fuzzy_match.isNull() & ~is_stop_word).alias(
                "is_unread"
            ),
        )

    def parse_segment(segment: Column) -> Column:
        return transform(
            regexp_extract_all(segment, lit(r"\p{L}++|\d++|[-–—]"), 0), parse_token
        )

    normalized = regexp_replace(text, r"\b(every|week) (?=(?:day|night|end)s?\b)", "$1")
    return transform(
        array_append(split(normalized, _EXCLUSION_PATTERN, 2), ""), parse_segment
    )


def _expand_day_ranges(tokens: Column) -> Column:
    """Expand day ranges into weekday numbers. Three or more days joined by dashes are a list, not a range."""

    def is_day_separator(index: Column) -> Column:
        neighbor_is_day = [
            array_size(get(tokens, index + offset)["days"]) == 1 for offset in (-1, 1)
        ]
        return (
            get(tokens, index)["is_mark"] & neighbor_is_day[0] & neighbor_is_day[1]
        ).eqNullSafe(True)

    def expand_range(_: Column, index: Column) -> Column:
        first, last = (get(tokens, index + offset)["days"][0] for offset in (-1, 1))
        range_days = transform(
            sequence(first, first + pmod(last - first, 7)), lambda n: (n - 1) % 7 + 1
        )
        is_range = (
            is_day_separator(index)
            & ~is_day_separator(index - 2)
            & ~is_day_separator(index + 2)
        )
        return when(is_range, range_days).otherwise(array())

    return flatten(transform(tokens, expand_range))


def infer_days(text: Column, day_tokens: Column) -> Column:
    """Infer a struct of ``days``, ``rule`` and ``has_unread`` from lowercase text and its day tokens.

    ``day_tokens`` is the output of ``parse_day_tokens``. All listed days and ranges are included, minus
    those after an exclusion such as "except". Text with only exclusions yields no days.
    """

    def collect_days(tokens: Column) -> Column:
        return concat(flatten(tokens["days"]), _expand_day_ranges(tokens))

    included = day_tokens[0]
    excluded = day_tokens[1]
    all_tokens = flatten(day_tokens)
    rule = (
        when(text.rlike(_NON_WEEKLY_PATTERN), "not_weekly")
        .when(array_contains(all_tokens["is_typo"], True), "day_typo")
        .when(size(excluded) > 0, "day_exception")
        .when(exists(included["days"], lambda days: size(days) > 1), "day_group")
        .when(size(_expand_day_ranges(included)) > 0, "day_range")
        .otherwise("day_names")
    )
    return struct(
        array_except(collect_days(included), collect_days(excluded)).alias("days"),
        rule.alias("rule"),
        array_contains(all_tokens["is_unread"], True).alias("has_unread"),
    )


def _extract_minute_of_half_day(text: Column, pattern: str) -> Column:
    hour, minute = (
        regexp_extract(text, pattern, group).try_cast("int") for group in (1, 2)
    )
    return hour % 12 * 60 + zeroifnull(minute)


def _is_pm(text: Column) -> Column:
    """Return whether the first time in the text is PM, or null if there is no AM/PM marker.

    If only the end of a range has a marker, the start takes the opposite one when it is later on the
    12-hour clock, as in "11-1pm".
    """
    text = regexp_replace(
        text, rf"{_RANGE_SEPARATOR_PATTERN}(?:12 ?)?(?:noon|midday)", "-12pm"
    )
    text = regexp_replace(
        text, rf"{_RANGE_SEPARATOR_PATTERN}(?:12 ?)?midnight", "-12am"
    )
    meridiem = nullif(regexp_extract(text, _MERIDIEM_PATTERN, 1), lit(""))
    start = _extract_minute_of_half_day(text, _TIME_PATTERN)
    end = _extract_minute_of_half_day(
        text, rf"^\D*+[\d:.h\s]++(?:ish\s*+)?{_RANGE_SEPARATOR_PATTERN}{_TIME_PATTERN}"
    )
    return (meridiem == "p") != (start > end).eqNullSafe(True)


def infer_time(text: Column, day_text: Column) -> Column:
    """Infer a struct of ``hour``, ``minute`` and ``rule`` from lowercase text, or null if unparseable.

    Without an AM/PM marker, a keyword such as "morning" in either cell is used. Failing that, a bare
    hour defaults to PM, when most meetings start.
    """

    def build_time(hour: Column, minute: Column, rule: str) -> Column:
        return struct(
            hour.alias("hour"), minute.alias("minute"), lit(rule).alias("rule")
        )

    def to_24_hour(is_pm: Column, rule: str) -> Column:
        return build_time(hour % 12 + when(is_pm, 12).otherwise(0), minute, rule)

    text = regexp_replace(text, r"^\D*?\b(noon|midday|midnight)\b", "12 $1")
    hour, explicit_minute = (
        regexp_extract(text, rf"^\D*+{_TIME_PATTERN}", n).try_cast("int")
        for n in (1, 2)
    )
    minute = zeroifnull(explicit_minute)
    time_word = regexp_extract(
        text, r"^\D*+12(?::\d\d)?\s*+(?:[ap]m\W*+)?(noon|midday|midnight)\b", 1
    )
    day_part = regexp_extract(
        concat_ws(" ", text, day_text), f"({'|'.join(_DAY_PARTS)})", 1
    )
    is_after_midnight = (day_part == "night") & (hour % 12 < 5)
    # A spreadsheet time cell that has lost its number format appears as a fraction of a day.
    fraction = regexp_extract(text, r"^\s*+(0\.\d{3,}+)\s*+\z", 1).try_cast("double")
    minute_of_day = F.round(fraction * MINUTES_PER_DAY).cast("int") % MINUTES_PER_DAY
    time_from_fraction = build_time(
        (minute_of_day / 60).cast("int"), minute_of_day % 60, "day_fraction"
    )
    return (
        when(fraction.isNotNull(), time_from_fraction)
        .when(
            hour.isNull()
            | (hour > 23)
            | (minute > 59)
            | text.rlike(_RELATIVE_TIME_PATTERN),
            None,
        )
        .when(time_word != "", to_24_hour(time_word != "midnight", "time_word"))
        .when((hour > 12) | (hour == 0), build_time(hour, minute, "24_hour"))
        .when(_is_pm(text).isNotNull(), to_24_hour(_is_pm(text), "12_hour"))
        .when(
            day_part != "",
            to_24_hour((day_part != "morning") & ~is_after_midnight, "day_part"),
        )
        .when(text.rlike(r"^\D*+0"), build_time(hour, minute, "24_hour"))
        .when(
            explicit_minute.isNotNull() & (hour >= 10),
            build_time(hour, minute, "no_meridiem"),
        )
        .otherwise(to_24_hour(lit(True), "no_meridiem"))
    )


def tokenize_time(text: Column) -> Column:
    """Extract the alphabetic tokens of a lowercase time cell."""
    return regexp_extract_all(text, lit(r"\p{L}++"), 0)


def has_unparsed_time_tokens(text: Column) -> Column:
    """Return whether a lowercase time cell contains words that ``infer_time`` doesn't recognize."""
    return size(array_except(tokenize_time(text), lit(list(_KNOWN_TIME_WORDS)))) > 0
