"""Meeting record fields and their JSON serialization for the site pages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from weekboard.functions import classify
from weekboard.functions.text import or_empty
from weekboard.settings import MEETING_MINUTES, ScheduleRules

# String constants of the published format.
DEFAULT_TITLE = "<Untitled Meeting>"
LANGUAGE = "en"
SCHEDULE_TYPE = "fullWeek"
JS_ASSIGNMENT_PREFIX = "const JSON_SCHEDULE="
JSON_DOCUMENT_SUFFIX = "]}"

# Replaces every "<" in JSON embedded in a page, so that no cell value can close the script tag.
ESCAPED_LESS_THAN = "\\u003c"

_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "ignoreNullFields": "true",
}

Fields = Mapping[str, Column]


@cache
def listing_fields(rules: ScheduleRules) -> Fields:
    """Build the flat record's fields from a listing's cell columns and ``next_occurrence``."""
    title = col("title")
    join_url = col("join_url")
    contact = col("contact")
    return {
        "name": coalesce(title, lit(DEFAULT_TITLE)),
        "next_occurrence": col("next_occurrence"),
        "platform": classify.platform(join_url),
        "must_contact": classify.requires_contact(join_url),
        "meeting_id": col("meeting_id"),
        "password": col("password"),
        "join_url": join_url,
        "contact_info": contact,
        "feedback_email": classify.feedback_email(contact),
        "notes": or_empty(col("notes")),
        "duration_minutes": lit(MEETING_MINUTES),
        "language": lit(LANGUAGE),
        "open_meeting": classify.open_meeting(title),
        "gender": classify.gender(title, rules.whole_words),
    }


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


@cache
def nested_record(with_fellowship: bool = False) -> Column:
    """Nest the flat record's columns into a struct with the published field names and order."""
    fellowship = {"fellowship": col("fellowship")} if with_fellowship else {}
    return _build_struct(
        name=col("name"),
        nextOccurrence=col("next_occurrence"),
        connectionDetails=_build_struct(
            platform=col("platform"),
            mustContactForConnectionInfo=col("must_contact"),
            meetingId=col("meeting_id"),
            password=col("password"),
            joinUrl=col("join_url"),
        ),
        contactInfo=col("contact_info"),
        feedbackEmail=col("feedback_email"),
        notes=col("notes"),
        participantCount=lit(""),
        durationMinutes=col("duration_minutes"),
        metadata=_build_struct(
            hostLocation=lit(""),
            language=col("language"),
            **fellowship,
            restrictions=_build_struct(
                openMeeting=col("open_meeting"), gender=col("gender")
            ),
        ),
    )


def flat_record_columns() -> list[Column]:
    """Return the columns that flatten a nested record's fields into a flat record."""
    paths = {
        "name": "name",
        "next_occurrence": "nextOccurrence",
        "platform": "connectionDetails.platform",
        "must_contact": "connectionDetails.mustContactForConnectionInfo",
        "meeting_id": "connectionDetails.meetingId",
        "password": "connectionDetails.password",
        "join_url": "connectionDetails.joinUrl",
        "contact_info": "contactInfo",
        "feedback_email": "feedbackEmail",
        "notes": "notes",
        "duration_minutes": "durationMinutes",
        "language": "metadata.language",
        "open_meeting": "metadata.restrictions.openMeeting",
        "gender": "metadata.restrictions.gender",
    }
    return [col(path).alias(name) for name, path in paths.items()]


def to_compact_json(value: Column) -> Column:
    """Serialize to compact JSON, omitting null fields and writing UTC timestamps with milliseconds."""
    return to_json(value, _JSON_OPTIONS)


def restore_null_next_occurrence(json_text: Column, next_occurrence: Column) -> Column:
    """Restore ``"nextOccurrence":null`` in a meeting's JSON, since pages expect the key.

    Quotes inside values are escaped, so searching for the next key can't match inside a value.
    """
    next_key = ',"connectionDetails":'
    replacement = lit(',"nextOccurrence":null' + next_key)
    return when(
        next_occurrence.isNull(), replace(json_text, lit(next_key), replacement)
    ).otherwise(json_text)


def lowercase_unicode_escapes(json_text: Column) -> Column:
    """Lowercase the hex digits in control character escapes, which Spark writes in uppercase."""
    lowercased = json_text
    for hex_digit in "ABCDEF":
        escape_pattern = rf"(?<!\\)((?:\\\\)*+\\u00[01]){hex_digit}"
        lowercased = regexp_replace(
            lowercased, escape_pattern, "$1" + hex_digit.lower()
        )
    return when(json_text.contains("\\u00"), lowercased).otherwise(json_text)


def document_start(as_of: Column) -> Column:
    """Build a schedule document's JSON up to its first meeting. ``JSON_DOCUMENT_SUFFIX`` closes it."""
    metadata = to_compact_json(
        _build_struct(scheduleType=lit(SCHEDULE_TYPE), generatedAt=as_of)
    )
    return concat(lit('{"metadata":'), metadata, lit(',"meetings":['))
