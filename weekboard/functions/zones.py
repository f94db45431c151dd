"""Time zone name validation. A single unknown name would make Spark fail the whole query."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    lit,
    lower,
    translate,
    try_element_at,
    when,
)

from weekboard.functions.text import map_literal, trim_whitespace
from weekboard.settings import SettingsError

# IANA names missing from Java's zone IDs, mapped to equivalent zones.
_JVM_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}

# Common names of North American time zones.
_COMMON_ZONE_NAMES = {
    "Eastern Time": "America/New_York",
    "Central Time": "America/Chicago",
    "Mountain Time": "America/Denver",
    "Pacific Time": "America/Los_Angeles",
}


@cache
def _get_jvm_zone_ids() -> list[str]:
    """Return the IANA zone IDs supported by the JVM running Spark."""
    query = "SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')"
    zone_ids = SparkSession.active().sql(query).collect()[0][0].strip("[]").split(", ")
    return sorted(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/"))


@cache
def usable_zone(column: str, default_zone: str) -> Column:
    """Resolve a column to a JVM zone ID: ``default_zone`` if null, and null if not an exact IANA name."""
    if default_zone not in _get_jvm_zone_ids():
        raise SettingsError(f"default_zone is not an IANA time zone: {default_zone}")
    name = coalesce(column, lit(default_zone))
    # One comma-separated literal keeps the query plan far smaller than about 600 separate literals.
    is_known = find_in_set(name, lit(",".join(_get_jvm_zone_ids()))) > 0
    return when(is_known, name).otherwise(
        try_element_at(map_literal(_JVM_ZONE_ALIASES, "string"), name)
    )


def normalize_zone_name(name: Column) -> Column:
    """Map a common name, or one with wrong case or spaces, to its IANA name. Returns null if unknown."""
    zones_by_name = {zone: zone for zone in _get_jvm_zone_ids()} | _COMMON_ZONE_NAMES
    normalized_lookup = {
        alias.lower().replace("_", " "): zone for alias, zone in zones_by_name.items()
    }
    return try_element_at(
        map_literal(normalized_lookup, "string"),
        translate(lower(trim_whitespace(name)), "_", " "),
    )
