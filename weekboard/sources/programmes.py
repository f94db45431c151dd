"""Parse event programmes: JSON documents that list channels and their one-off sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from weekboard.functions.instants import parse_instant
from weekboard.sources.strict_json import parse_documents

SESSION_KEY = ("programme_id", "channel_idx", "session_idx")

PROGRAMME_SCHEMA = """
    title STRING,
    eventTimestamps STRUCT<start: STRING, end: STRING>,
    donateDetails STRUCT<title: STRING, url: STRING>,
    channels ARRAY<STRUCT<
        channelTitle: STRING,
        scheduleModalTitle: STRING,
        channelSubject: STRING,
        youTubeUrl: STRING,
        connectionDetails: STRUCT<joinUrl: STRING, zoomId: STRING, zoomPassword: STRING>,
        notes: STRING,
        sessions: ARRAY<STRUCT<
            startTimestamp: STRING,
            title: STRING,
            speaker: STRING,
            sessionType: STRING,
            language: STRING,
            notes: STRING
        >>
    >>
"""


def parse_programmes(programmes: DataFrame) -> DataFrame:
    """Replace each programme's ``body`` with the parsed ``document``, which is null if parsing fails."""
    return parse_documents(programmes, "body", PROGRAMME_SCHEMA).drop("body")


def flatten_sessions(parsed: DataFrame) -> DataFrame:
    """Return one row per session, with its channel's connection details and its programme's settings."""
    settings_columns = ("site_id", "name_prefix", "contact", "fellowship")
    channels = parsed.select(
        "programme_id",
        *settings_columns,
        col("document.eventTimestamps").alias("event"),
        posexplode("document.channels").alias("channel_idx", "channel"),
    )
    sessions = channels.select(
        "*", posexplode("channel.sessions").alias("session_idx", "session")
    )
    return sessions.select(
        *SESSION_KEY,
        *settings_columns,
        parse_instant(col("event.start")).alias("event_start"),
        parse_instant(col("event.end")).alias("event_end"),
        col("channel.channelTitle").alias("channel_title"),
        col("channel.connectionDetails.zoomId").alias("meeting_id"),
        col("channel.connectionDetails.zoomPassword").alias("password"),
        col("channel.connectionDetails.joinUrl").alias("join_url"),
        col("session.startTimestamp").alias("start_text"),
        parse_instant(col("session.startTimestamp")).alias("starts_at"),
        "session.title",
        "session.speaker",
        col("session.sessionType").alias("session_type"),
        "session.language",
    )
