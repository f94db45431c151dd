"""Parse previously published schedules from their JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from weekboard.functions.instants import parse_instant
from weekboard.functions.text import strip_suffix
from weekboard.sources.strict_json import parse_documents

SCHEDULE_SCHEMA = """
    metadata STRUCT<scheduleType: STRING, generatedAt: STRING>,
    meetings ARRAY<STRUCT<
        name: STRING,
        nextOccurrence: STRING,
        connectionDetails: STRUCT<
            platform: STRING,
            mustContactForConnectionInfo: BOOLEAN,
            meetingId: STRING,
            password: STRING,
            joinUrl: STRING
        >,
        contactInfo: STRING,
        feedbackEmail: STRING,
        notes: STRING,
        participantCount: STRING,
        durationMinutes: DOUBLE,
        metadata: STRUCT<
            hostLocation: STRING,
            language: STRING,
            restrictions: STRUCT<openMeeting: BOOLEAN, gender: STRING>
        >
    >>
"""


def parse_schedules(files: DataFrame) -> DataFrame:
    """Return ``file_name`` and the parsed ``document`` (null if parsing fails) for each ``.json`` file."""
    json_files = files.filter(col("file_name").endswith(".json"))
    return parse_documents(json_files, "body", SCHEDULE_SCHEMA).select(
        "file_name", "document"
    )


def explode_stored_meetings(parsed: DataFrame) -> DataFrame:
    """Return one row per meeting in each successfully parsed document, with the values as stored."""
    meetings = parsed.select(
        "file_name",
        "document.metadata.generatedAt",
        posexplode("document.meetings").alias("index", "meeting"),
    )
    return meetings.select(
        strip_suffix(col("file_name"), ".json").alias("site_id"),
        (col("index").cast("long") + 1).alias("position"),
        parse_instant(col("generatedAt")).alias("generated_at"),
        "meeting.name",
        parse_instant(col("meeting.nextOccurrence")).alias("next_occurrence"),
        "meeting.connectionDetails.platform",
        col("meeting.connectionDetails.meetingId").alias("meeting_id"),
        col("meeting.feedbackEmail").alias("feedback_email"),
        col("meeting.metadata.restrictions.openMeeting").alias("open_meeting"),
        "meeting.metadata.restrictions.gender",
    )
