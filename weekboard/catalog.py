"""Registry of all jobs, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from weekboard.learning import activity, audience, column_roles, formats
from weekboard.plans import (
    changes,
    history,
    ingest,
    listings,
    programmes,
    publishing,
    quality,
    registry,
    rooms,
    schedules,
    store,
    timetable,
)
from weekboard.streaming import decisions, exports, monitoring, refresh, timer

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Publishing": (
        publishing.rebuild_all,
        publishing.rebuild_from_json_exports,
        publishing.publish_with_programmes,
        publishing.schedule_documents,
        publishing.render_pages,
        publishing.publish_gzip,
        store.publish_artifacts,
        store.isolate_write_failures,
        store.resume_publish,
        store.roll_out_templates,
        store.published_meetings,
        store.store_audit,
        changes.changed_sites,
        changes.publish_changed_only,
    ),
    "Schedules": (
        schedules.generate_schedule,
        schedules.schedule_from_csv_exports,
        schedules.schedule_from_cells,
        schedules.next_occurrence,
        schedules.meeting_records,
        schedules.meeting_json,
        programmes.programme_records,
        programmes.merge_programme,
    ),
    "Reading inputs": (
        ingest.sheet_scan_json,
        ingest.sheet_scan_csv,
        ingest.cells_to_rows,
        ingest.template_scan,
        ingest.programme_flatten,
        ingest.merge_snapshots,
        ingest.expire_snapshots,
    ),
    "Listings and the registry": (
        listings.site_listings,
        listings.quarantine_listings,
        listings.classify_platform,
        listings.classify_audience,
        listings.extract_contact_email,
        listings.normalize_recurrence,
        registry.site_status,
        registry.site_counts,
        registry.run_summary,
        registry.unused_inputs,
        registry.registry_fixes,
    ),
    "Help for editors": (
        quality.audit_listings,
        quality.meeting_series,
        quality.duplicate_listings,
        quality.unreadable_values,
        quality.margin_losses,
        quality.shifted_columns,
        quality.repair_free_text_schedules,
        quality.contact_fix_digest,
        quality.frequent_contacts,
        programmes.programme_audit,
        programmes.programme_clashes,
    ),
    "Timetables": (
        timetable.upcoming_meetings,
        timetable.calendar_occurrences,
        timetable.dst_drift,
        timetable.hourly_coverage,
        timetable.longest_gaps,
        timetable.peak_concurrency,
        timetable.approx_wait_quantiles,
        timetable.platform_audience_totals,
    ),
    "Rooms": (
        rooms.combined_directory,
        rooms.room_conflicts,
        rooms.connection_mismatches,
        rooms.organiser_groups,
        rooms.room_successors,
        rooms.approx_distinct_rooms,
    ),
    "History": (
        history.listing_changes,
        history.listing_history,
        history.shrink_guard,
        history.publish_lag,
        history.refresh_plan,
        history.daily_schedule_backfill,
    ),
    "Streams": (
        refresh.stream_refresh,
        refresh.stream_hourly_rebuild,
        timer.stream_timer_publish,
        exports.stream_export_ingest,
        monitoring.stream_reject_rates,
        monitoring.stream_edit_sessions,
        decisions.stream_snapshot_decisions,
    ),
    "Learning": (
        audience.learn_audience,
        column_roles.learn_column_roles,
        activity.forecast_sheet_activity,
        formats.meeting_format_clusters,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
