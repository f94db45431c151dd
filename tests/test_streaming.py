"""Tests that streaming jobs match batch results regardless of arrival order, micro-batching and restarts."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.support import (
    HTML_TEMPLATE,
    write_input_tables,
    assert_matches_sql,
    make_grid,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard.catalog import JOBS
from weekboard.settings import SettingsError
from weekboard.sinks.tables import (
    BucketedTable,
    CommitLog,
    AppendOnlyTable,
    OverwriteTable,
)
from weekboard.streaming.refresh import stream_hourly_rebuild, stream_refresh
from weekboard.streaming.runner import TriggerConfig

STREAMED_TABLES = {
    "stream_edit_sessions": "sheet_snapshots",
    "stream_export_ingest": "json_exports",
    "stream_refresh": "sheet_snapshots",
    "stream_reject_rates": "sheet_snapshots",
    "stream_snapshot_decisions": "sheet_snapshots",
}


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_stream_tolerates_out_of_order_data_duplicates_and_mid_batch_failure(
    spark, tmp_path, monkeypatch, name, table
):
    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped")

    original_commit = CommitLog.commit
    edge_cases = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    rows = edge_cases[table]
    tables_dir = write_input_tables(
        tmp_path, sites=edge_cases["sites"], templates=edge_cases["templates"]
    )
    write_input_tables(tmp_path, **{table: rows[0::3]})
    JOBS[name](spark, tables_dir, output_dir)

    write_input_tables(tmp_path, **{table: rows[1::3] + rows[:5]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(CommitLog, "commit", commit_then_fail)
        JOBS[name](spark, tables_dir, output_dir)

    write_input_tables(tmp_path, **{table: rows[2::3] + rows[:5]})
    assert (
        assert_matches_sql(JOBS[name](spark, tables_dir, output_dir), name, tables_dir)
        > 0
    )


@pytest.mark.parametrize("is_reversed", [False, True])
def test_stored_decisions_match_final_result_regardless_of_file_order(
    spark, tmp_path, is_reversed
):
    rows = sorted(
        make_edge_case_tables()["sheet_snapshots"],
        key=lambda row: (row[3], row[0]),
        reverse=is_reversed,
    )
    for start in range(0, len(rows), 40):
        tables_dir = write_input_tables(
            tmp_path, sheet_snapshots=rows[start : start + 40] + rows[:2]
        )
        decisions_df = JOBS["stream_snapshot_decisions"](spark, tables_dir, tables_dir)
    assert_matches_sql(decisions_df, "stream_snapshot_decisions", tables_dir)
    stored_df = OverwriteTable(spark, tables_dir, "snapshot_decisions").read()
    assert collect_sorted_rows(stored_df, *decisions_df.columns) == collect_sorted_rows(
        decisions_df
    )


@pytest.mark.parametrize(
    ("name", "rewritten"),
    [
        ("merge_snapshots", {"sheet_rows": 1, "merged_snapshots": 1}),
        ("stream_refresh", {"published_snapshots": 1, "manifest": 2}),
        ("stream_edit_sessions", {"edit_sessions": 1}),
        (
            "stream_snapshot_decisions",
            {"current_snapshots": 1, "snapshot_decisions": 0},
        ),
    ],
)
def test_single_sheet_batch_rewrites_only_affected_buckets(
    spark, tmp_path, name, rewritten
):
    def make_snapshot(snapshot_id: int, sheet_id: str) -> tuple:
        snapshot_ts = parse_utc(f"2024-01-{snapshot_id:02d}T00:00")
        return (
            snapshot_id,
            sheet_id,
            snapshot_ts,
            snapshot_ts,
            None,
            make_grid(make_listing(title=str(snapshot_id))),
        )

    def get_data_files(table: str) -> set[str]:
        return set(OverwriteTable(spark, tables_dir, table).read().inputFiles())

    sheet_ids = [f"s{i}" for i in range(20)]
    tables_dir = write_input_tables(
        tmp_path,
        sites=[(sheet_id, None, sheet_id, None) for sheet_id in sheet_ids],
        templates=[
            (f"{sheet_id}.template.html", HTML_TEMPLATE) for sheet_id in sheet_ids
        ],
        sheet_rows=[],
        sheet_snapshots=[
            make_snapshot(snapshot_id, sheet_id)
            for snapshot_id, sheet_id in enumerate(sheet_ids, 1)
        ],
    )
    JOBS[name](spark, tables_dir, tables_dir)
    files_before = {table: get_data_files(table) for table in rewritten}
    JOBS[name](
        spark,
        write_input_tables(tmp_path, sheet_snapshots=[make_snapshot(30, "s0")]),
        tables_dir,
    )
    for table, max_rewritten in rewritten.items():
        assert (
            len(files_before[table]) >= 4
            and get_data_files(table) != files_before[table]
        )
        assert len(files_before[table] - get_data_files(table)) <= max_rewritten
    assert len(list(tmp_path.glob("_progress/*/state/*"))) <= 1


def test_timer_republishes_on_sheet_edit_template_change_or_expiry_across_restarts(
    spark, tmp_path, monkeypatch
):
    def at_hour(hour: int):
        return parse_utc("2024-01-18T00:00") + timedelta(hours=hour)

    def run_triggers(*hours: int, **options) -> list[tuple]:
        for hour in hours:
            write_input_tables(tmp_path, run_triggers=[(hour, at_hour(hour))])
        stats_df = JOBS["stream_timer_publish"](
            spark, tables_dir, tables_dir, templates_dir=str(templates_dir), **options
        )
        return collect_sorted_rows(
            stats_df, "site_id", "publish_count", "as_of", "reason", "snapshot_id"
        )

    def fail_on_stats_upsert(table: BucketedTable, *args, **kwargs) -> None:
        if table.location.endswith("timer_stats"):
            raise OSError("stopped")
        original_upsert(table, *args, **kwargs)

    equivalent_grid = make_grid([], make_listing(notes=""))
    edited_grid = make_grid(make_listing(title="Edited"))
    tables_dir = write_input_tables(
        tmp_path,
        sites=[(name, None, name, None) for name in "abc"],
        sheet_rows=[
            row for name in "abc" for row in make_sheet_rows(name, make_listing())
        ],
        sheet_snapshots=[
            (1, "a", at_hour(1), at_hour(1), None, equivalent_grid),
            (2, "b", at_hour(1), at_hour(1), None, edited_grid),
        ],
    )
    (templates_dir := tmp_path / "templates").mkdir()
    for name in "abc":
        (templates_dir / f"{name}.template.html").write_text(HTML_TEMPLATE)
    first_run_stats = run_triggers(2, 0, pace=TriggerConfig(files_per_batch=1))
    unchanged_stats = (1, at_hour(0), "first", None)
    assert first_run_stats == [
        ("a", *unchanged_stats),
        ("b", 2, at_hour(2), "changed", 2),
        ("c", *unchanged_stats),
    ]

    original_mtime = (tmp_path / "public" / "b.html").stat().st_mtime_ns
    original_upsert = BucketedTable.upsert
    (templates_dir / "c.template.html").write_text("New look")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(BucketedTable, "upsert", fail_on_stats_upsert)
        run_triggers(11, 12)
    assert run_triggers(13) == [
        ("a", 2, at_hour(12), "aged", 1),
        first_run_stats[1],
        ("c", 2, at_hour(11), "changed", None),
    ]
    assert (tmp_path / "public" / "b.html").stat().st_mtime_ns == original_mtime
    assert (tmp_path / "public" / "c.html").read_text() == "New look"
    publications = collect_sorted_rows(
        AppendOnlyTable(spark, tables_dir, "publications").read(),
        "site_id",
        "publish_count",
        "paths",
    )
    assert publications == [
        (name, n, [f"/{name}.html", f"/{name}.json"]) for name in "abc" for n in (1, 2)
    ]


def test_refresh_rewrites_only_sites_with_a_newer_snapshot(spark, tmp_path):
    def make_snapshot(snapshot_id: int, sheet_id: str, hour: int) -> tuple:
        snapshot_ts = parse_utc(f"2024-01-18T{hour}:00")
        return (
            snapshot_id,
            sheet_id,
            snapshot_ts,
            snapshot_ts,
            None,
            make_grid(make_listing(title=f"Saved at {hour}")),
        )

    tables_dir = write_input_tables(
        tmp_path,
        sites=[(name, None, name, None) for name in "ab"],
        templates=[(f"{name}.template.html", HTML_TEMPLATE) for name in "ab"],
        sheet_snapshots=[make_snapshot(1, "a", 12), make_snapshot(2, "b", 12)],
    )
    stream_refresh(spark, tables_dir, tables_dir)
    original_mtime = Path(tables_dir, "public", "a.json").stat().st_mtime_ns
    write_input_tables(
        tmp_path,
        sheet_snapshots=[
            make_snapshot(1, "a", 12),
            make_snapshot(3, "a", 11),
            make_snapshot(4, "b", 13),
        ],
    )
    assert collect_sorted_rows(
        stream_refresh(spark, tables_dir, tables_dir), "site_id", "snapshot_id"
    ) == [("a", 1), ("b", 4)]
    assert Path(tables_dir, "public", "a.json").stat().st_mtime_ns == original_mtime
    assert "Saved at 13" in Path(tables_dir, "public", "b.json").read_text()
    invalidated_paths = collect_sorted_rows(
        AppendOnlyTable(spark, tables_dir, "invalidations")
        .read()
        .filter("path LIKE '%.json'"),
        "path",
    )
    assert invalidated_paths == [("/a.json",), ("/b.json",), ("/b.json",)]


def test_hourly_rebuild_runs_only_for_newer_triggers(spark, tmp_path):
    sites = [("a", None, "s", "UTC")]
    rows = make_sheet_rows("s", make_listing())
    tables_dir = write_input_tables(
        tmp_path, sites=sites, sheet_rows=rows, run_triggers=[]
    )
    assert stream_hourly_rebuild(spark, tables_dir, tables_dir).isEmpty()

    in_grace = parse_utc("2024-01-22T20:30:00")
    after_grace = parse_utc("2024-01-22T20:30:01")
    write_input_tables(
        tmp_path, run_triggers=[(1, parse_utc("2024-01-22T10:00")), (2, in_grace)]
    )
    schedule_rows = collect_sorted_rows(
        stream_hourly_rebuild(spark, tables_dir, tables_dir), "as_of", "next_occurrence"
    )
    assert schedule_rows == [(in_grace, parse_utc("2024-01-22T19:00"))]

    for trigger in [
        (2, in_grace),
        (3, after_grace),
        (4, parse_utc("2024-01-22T11:00")),
    ]:
        write_input_tables(tmp_path, run_triggers=[trigger])
    rebuilt_df = stream_hourly_rebuild(
        spark, tables_dir, tables_dir, pace=TriggerConfig(files_per_batch=1)
    )
    assert collect_sorted_rows(rebuilt_df, "as_of", "next_occurrence") == [
        (after_grace, parse_utc("2024-01-29T19:00"))
    ]
    assert collect_sorted_rows(
        AppendOnlyTable(spark, tables_dir, "rebuilds").read()
    ) == [(in_grace,), (after_grace,)]


def test_missing_input_table_raises_settings_error(spark, tmp_path):
    with pytest.raises(SettingsError, match="sheet_snapshots"):
        JOBS["stream_reject_rates"](spark, str(tmp_path))
