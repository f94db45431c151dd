"""Build meetings from listings: next occurrences, full records, per-site ordering and JSON output.

In this module, ``sites`` must have a valid ``zone`` and an ``as_of``, which may vary by site.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from weekboard.functions import records
from weekboard.functions.cells import CELL_NAMES
from weekboard.functions.instants import (
    SECONDS_PER_MINUTE,
    SECONDS_PER_WEEK,
    floor_div,
    from_local_seconds,
    add_seconds,
    local_week_start,
)
from weekboard.operators.joins import join_skewed
from weekboard.operators.layout import PartitionLayout
from weekboard.operators.listings import (
    LISTING_KEY,
    get_accepted_listings,
    parse_listing_rows,
)
from weekboard.operators.ordering import with_row_number
from weekboard.operators.sites import (
    attach_site,
    attach_site_once,
    flag_long_sheets,
    estimate_task_count,
    filter_sites_with_sheet,
)
from weekboard.scratch import staged
from weekboard.session import compute_task_count
from weekboard.settings import DEFAULT_RULES, ScheduleRules

# Source cells of a meeting record, excluding day and time.
RECORD_CELLS = CELL_NAMES[2:]

# Record fields shown in a schedule table.
SCHEDULE_FIELDS = (
    "name",
    "next_occurrence",
    "platform",
    "must_contact",
    "join_url",
    "feedback_email",
    "open_meeting",
    "gender",
)

# Long schedules are sorted in slices, split by start time and then into blocks of this many row indexes.
SLICE_ROWS = 50_000

# Target number of meetings that one task generates and sorts for multi-run schedules.
TASK_MEETINGS = 500_000

_SCHEDULE_CELLS = ("title", "join_url", "contact")
_NULL_START_SORT_KEY = 2**63 - 1


def anchor_in_week(weeks_later: int = 0) -> Column:
    """Return the timestamp of ``week_minute`` in ``zone``, in the week ``weeks_later`` weeks after ``week_start``."""
    local_seconds = (
        col("week_start")
        + weeks_later * SECONDS_PER_WEEK
        + col("week_minute") * SECONDS_PER_MINUTE
    )
    return from_local_seconds(local_seconds, col("zone"))


def has_passed(anchor: Column, rules: ScheduleRules) -> Column:
    """Return whether this week's meeting started more than the grace period before ``as_of``."""
    return anchor < add_seconds(col("as_of"), -rules.grace_minutes * SECONDS_PER_MINUTE)


@cache
def _start_columns(rules: ScheduleRules) -> tuple[Column, Column, Column]:
    anchor = col("anchor")
    next_week = (
        anchor_in_week(1)
        if rules.keep_wall_clock
        else add_seconds(anchor, SECONDS_PER_WEEK)
    )
    next_occurrence = when(has_passed(anchor, rules), next_week).otherwise(anchor)
    return (
        local_week_start(col("as_of"), col("zone")),
        anchor_in_week(),
        next_occurrence,
    )


def _join_with_occurrences(
    sites: DataFrame,
    join_listings: Callable[[DataFrame], DataFrame],
    rules: ScheduleRules,
) -> DataFrame:
    """Join listings to sites using ``join_listings``, then add ``anchor`` and ``next_occurrence``."""
    week_start, anchor, next_occurrence = _start_columns(rules)
    joined = join_listings(sites.withColumn("week_start", week_start))
    return joined.withColumn("anchor", anchor).withColumn(
        "next_occurrence", next_occurrence
    )


def join_listings_to_sites(
    flagged_sites: DataFrame,
    rows: DataFrame,
    *fields: Column | str,
    rules: ScheduleRules = DEFAULT_RULES,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Like ``build_site_meetings``, but for sites already processed by ``flag_long_sheets``."""
    if "is_long" in flagged_sites.columns:
        listings = (
            parse_listing_rows(rows, rules)
            .filter("accepted")
            .select(*LISTING_KEY, "week_minute", *fields)
        )
        tasks = layout.tasks if layout else estimate_task_count(rows)
        return _join_with_occurrences(
            flagged_sites, partial(attach_site_once, listings, tasks=tasks), rules
        )
    sheet_tasks = layout.tasks if layout and layout.by_sheet else None
    listings = get_accepted_listings(
        rows, "week_minute", *fields, rules=rules, sheet_tasks=sheet_tasks
    )
    return _join_with_occurrences(
        flagged_sites, partial(attach_site, listings, sheet_tasks=sheet_tasks), rules
    )


def build_site_meetings(
    sites: DataFrame,
    rows: DataFrame,
    *fields: Column | str,
    rules: ScheduleRules = DEFAULT_RULES,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Return one row per site and accepted listing, with ``fields``. Out-of-range times get a null start.

    If ``layout`` is given, the join uses its partitioning and the rows aren't rescanned for sizing.
    """
    flagged_sites = flag_long_sheets(sites, layout.last_rows if layout else rows)
    return join_listings_to_sites(
        flagged_sites, rows, *fields, rules=rules, layout=layout
    )


def dated_meetings(
    sites: DataFrame,
    rows: DataFrame,
    *fields: Column | str,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the meetings from ``build_site_meetings`` that have a start time."""
    return build_site_meetings(sites, rows, *fields, rules=rules).filter(
        col("week_minute").isNotNull()
    )


def with_record_fields(
    meetings: DataFrame, *field_names: str, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Add the named columns of the flat meeting record. Their source cells must be present."""
    return meetings.withColumns(
        {name: records.listing_fields(rules)[name] for name in field_names}
    )


def to_meeting_records(
    meetings: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Add all columns of the flat meeting record to meetings that have ``RECORD_CELLS``."""
    return with_record_fields(meetings, *records.listing_fields(rules), rules=rules)


@cache
def _json_expressions(with_fellowship: bool) -> tuple[Column, ...]:
    json_text = col("json_text")
    return (
        records.to_compact_json(records.nested_record(with_fellowship)),
        records.restore_null_next_occurrence(json_text, col("next_occurrence")),
        records.lowercase_unicode_escapes(json_text),
    )


def with_json(meetings: DataFrame) -> DataFrame:
    """Add ``json_text`` to flat meeting records, serializing each meeting exactly as it is published."""
    for expression in _json_expressions("fellowship" in meetings.columns):
        meetings = meetings.withColumn("json_text", expression)
    return meetings


def order_schedule(
    meetings: DataFrame,
    schedule: Sequence[str] = ("site_id",),
    ties: Sequence[Column | str] = ("row_idx",),
    tie_cut: Sequence[Column] = (),
) -> DataFrame:
    """Add ``position`` within each schedule, ordered by next occurrence (nulls last), then by ``ties``.

    The meetings' sites must have been processed by ``flag_long_sheets``. A schedule flagged ``is_long``
    is partitioned by start time and then by ``tie_cut`` (row blocks by default), so it is distributed
    across tasks even if all of its meetings have the same start time.
    """
    sort_columns = [asc_nulls_last("next_occurrence"), *ties]
    if "is_long" not in meetings.columns:
        schedule_window = Window.partitionBy(*schedule).orderBy(*sort_columns)
        return meetings.withColumn(
            "position", row_number().over(schedule_window).cast("long")
        )
    is_long = col("is_long")
    tie_cut = tie_cut or [floor_div(col("row_idx"), SLICE_ROWS)]
    slice_keys = [
        coalesce(
            when(is_long, unix_micros("next_occurrence")), lit(_NULL_START_SORT_KEY)
        ),
        struct(*(when(is_long, column) for column in tie_cut)),
    ]
    return with_row_number(
        meetings, "position", schedule, sort_columns, slice_keys, is_cut=is_long
    )


def build_ordered_meetings(
    sites: DataFrame,
    rows: DataFrame,
    *fields: Column | str,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the output of ``build_site_meetings`` with each meeting's ``position`` in its site's schedule."""
    return order_schedule(build_site_meetings(sites, rows, *fields, rules=rules))


def build_weekly_schedule(
    sites: DataFrame, rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each site's meetings for the coming week, with their position and connection details."""
    meetings = build_ordered_meetings(sites, rows, *_SCHEDULE_CELLS, rules=rules)
    enriched = with_record_fields(meetings, *SCHEDULE_FIELDS, rules=rules)
    return enriched.select("site_id", "position", "row_idx", *SCHEDULE_FIELDS)


def _estimate_sheet_loads(flagged_sites: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each referenced sheet's maximum meeting count (``load``) and whether it ``is_heavy`` for one task."""
    is_long = col("is_long") if "is_long" in flagged_sites.columns else lit(False)
    sheet_usage = flagged_sites.groupBy("sheet_id").agg(
        count("*").alias("times"), F.max(is_long).alias("is_long")
    )
    load = col("count") * col("times")
    is_heavy = col("is_long") | (load > TASK_MEETINGS)
    sheet_stats = rows.groupBy("sheet_id").count().join(sheet_usage, "sheet_id")
    return sheet_stats.select(
        "sheet_id", load.alias("load"), is_heavy.alias("is_heavy")
    )


def build_multi_run_schedules(
    flagged_sites: DataFrame, rows: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Build weekly schedules from ``flag_long_sheets`` output with one row per site and ``as_of``.

    Listings are deduplicated and classified before the join fans them out across runs. The task that
    joins a sheet also sorts its schedules, so a listing is shuffled per sheet rather than per run.
    Meetings are shuffled after the join only for sheets that are too large for one task.
    """
    sheet_loads = staged(_estimate_sheet_loads(flagged_sites, rows))
    heavy_sheets = staged(sheet_loads.filter("is_heavy").select("sheet_id"))
    # Adaptive query execution would size the tasks by their input, ignoring the join's fan-out.
    light_load = sheet_loads.filter("NOT is_heavy").agg(F.sum("load")).first()[0] or 0
    tasks = compute_task_count(rows.sparkSession, light_load, TASK_MEETINGS)

    def partition_light_sheets(df: DataFrame) -> DataFrame:
        return join_skewed(df, heavy_sheets, ["sheet_id"], "left_anti").repartition(
            tasks, "sheet_id"
        )

    def classify_listings(sheet_rows: DataFrame) -> DataFrame:
        listings = get_accepted_listings(
            sheet_rows, "week_minute", *_SCHEDULE_CELLS, rules=rules
        )
        static_fields = (name for name in SCHEDULE_FIELDS if name != "next_occurrence")
        return with_record_fields(listings, *static_fields, rules=rules)

    light_sites = partition_light_sheets(flagged_sites.drop("is_long", "last_block"))
    meetings = _join_with_occurrences(
        light_sites,
        partial(classify_listings(partition_light_sheets(rows)).join, on="sheet_id"),
        rules,
    )
    light_schedules = order_schedule(
        meetings, schedule=("site_id", "as_of", "sheet_id")
    )
    if heavy_sheets.isEmpty():
        return light_schedules
    join_listings = partial(
        attach_site, classify_listings(filter_sites_with_sheet(rows, heavy_sheets))
    )
    meetings = _join_with_occurrences(
        filter_sites_with_sheet(flagged_sites, heavy_sheets), join_listings, rules
    )
    heavy_schedules = order_schedule(meetings, schedule=("site_id", "as_of"))
    return light_schedules.unionByName(heavy_schedules.select(*light_schedules.columns))
