"""Test HyperLogLog sketches and approximate quantiles against exact results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from tests.support import (
    write_input_tables,
    connect_duckdb,
    data_dir,
    make_grid,
    make_listing,
    collect_sorted_rows,
    parse_utc,
)
from weekboard.definitions import build_sql_query
from weekboard.plans.rooms import approx_distinct_rooms
from weekboard.plans.timetable import approx_wait_quantiles
from weekboard.sinks.tables import OverwriteTable


def test_estimates_daily_weekly_and_overall_distinct_rooms(spark, tmp_path):
    rooms_by_day = {
        day: range(day * 700, day * 700 + 5000) for day in (0, 1, 6, 7, 20)
    } | {21: range(1)}
    start = parse_utc("2024-01-01T23:59:59")
    snapshots = [
        (
            98,
            "s",
            start + timedelta(3),
            start,
            None,
            make_grid(make_listing(meeting_id="1")),
        )
    ]
    snapshots.append((99, "s", start, start, None, None))
    for day, room_ids in rooms_by_day.items():
        grid = make_grid(
            *(
                make_listing(time=None, meeting_id=f"{room_id:09d}")
                for room_id in room_ids
            )
        )
        snapshots += [(day, "s", start + timedelta(day), start, None, grid)] * 2
    input_dir = write_input_tables(tmp_path, sheet_snapshots=snapshots)
    estimates = collect_sorted_rows(approx_distinct_rooms(spark, input_dir, input_dir))
    for (day, room_ids), estimate in zip(rooms_by_day.items(), estimates, strict=True):
        weekly_rooms = set().union(
            *(
                rooms_by_day.get(window_day, ())
                for window_day in range(day - 6, day + 1)
            )
        )
        assert estimate[:2] == ((start + timedelta(day)).date(), len(room_ids))
        assert estimate[2:] == pytest.approx(
            (len(room_ids), len(weekly_rooms)), rel=0.03
        )
    sketches_df = OverwriteTable(spark, input_dir, "room_sketches").read()
    overall_estimate = sketches_df.selectExpr(
        "hll_sketch_estimate(hll_union_agg(rooms))"
    ).first()[0]
    assert overall_estimate == pytest.approx(
        len(set().union(*rooms_by_day.values())), rel=0.03
    )


def test_wait_quantiles_are_observed_values_within_rank_tolerance(spark):
    with connect_duckdb(data_dir("sf0.01")) as connection:
        exact_waits = connection.sql(f"""
            SELECT gender, date_diff('minute', lag(next_occurrence) OVER site, next_occurrence) AS wait
            FROM (SELECT DISTINCT site_id, gender, next_occurrence FROM ({build_sql_query("dated_meetings")}))
            WINDOW site AS (PARTITION BY site_id, gender ORDER BY next_occurrence)
            QUALIFY wait IS NOT NULL
        """).fetchall()
    quantiles = collect_sorted_rows(approx_wait_quantiles(spark, data_dir("sf0.01")))
    assert len(quantiles) == 9
    for gender, percentile, count, minutes in quantiles:
        waits = [wait for audience, wait in exact_waits if audience == gender]
        assert count == len(waits) and minutes in waits
        assert 100 * sum(wait <= minutes for wait in waits) / count >= percentile - 0.5
        assert 100 * sum(wait < minutes for wait in waits) / count <= percentile + 0.5
