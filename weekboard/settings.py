"""Sheet parsing rules, settings validation and default job timestamps."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

MEETING_MINUTES = 60

# Jobs never read the system clock, which keeps their output deterministic. These defaults are for
# library calls; the CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2024, 1, 17, 15, tzinfo=timezone.utc)
DEFAULT_EXPORTS_AS_OF = datetime(2024, 1, 31, 15, tzinfo=timezone.utc)
DEFAULT_RUN_START = datetime(2024, 1, 10, 15, tzinfo=timezone.utc)
DEFAULT_CUTOFF = datetime(2024, 1, 28, 15, tzinfo=timezone.utc)
DEFAULT_EXPIRY = datetime(2024, 1, 24, 15, tzinfo=timezone.utc)
DEFAULT_LOCKED_BEFORE = datetime(2024, 1, 1, tzinfo=timezone.utc)


class SettingsError(ValueError):
    """Raised when a job setting is missing or invalid."""


@dataclass(frozen=True)
class ScheduleRules:
    """Configuration for parsing a sheet into a schedule and rendering its page.

    Attributes:
        header_rows: Number of rows to skip at the top of every grid.
        footer_rows: Number of rows to skip at the bottom, relative to the grid's row count.
        grace_minutes: How long a meeting stays at the top of its schedule after it starts.
        default_zone: Time zone for sites that don't specify one.
        weekday_aliases: Additional lowercase weekday spellings, each with its day number (Monday is 1).
        whole_words: Match audience keywords as whole words only, so "Fundamentals" is open to all.
        keep_wall_clock: Roll a past meeting forward to the same local time next week, not by 168 hours.
        marker: The template placeholder to replace with the schedule.
    """

    header_rows: int = 3
    footer_rows: int = 2
    grace_minutes: int = 90
    default_zone: str = "America/New_York"
    weekday_aliases: tuple[tuple[str, int], ...] = (("satrday", 6),)
    whole_words: bool = False
    keep_wall_clock: bool = False
    marker: str = "/* INJECT_SCHEDULE_JSON */"

    def __post_init__(self) -> None:
        # Rules are cache keys for column expressions, so convert list or dict aliases to a hashable tuple.
        object.__setattr__(
            self, "weekday_aliases", tuple(dict(self.weekday_aliases).items())
        )
        require_settings(default_zone=self.default_zone, marker=self.marker)
        if min(self.header_rows, self.footer_rows, self.grace_minutes) < 0:
            raise SettingsError(
                "header_rows, footer_rows and grace_minutes must not be negative"
            )


def require_settings(**settings: object) -> None:
    """Raise ``SettingsError`` listing any settings that are missing or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise SettingsError(f"missing required settings: {', '.join(missing)}")


def require_positive(**settings: int) -> None:
    """Raise ``SettingsError`` listing any settings that are less than 1."""
    too_small = [name for name, value in settings.items() if value < 1]
    if too_small:
        raise SettingsError(f"must be at least 1: {', '.join(too_small)}")


DEFAULT_RULES = ScheduleRules()
