"""Compare each job with its reference SQL, on the smallest dataset with edge-case rows added."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.awkward import make_edge_case_tables
from tests.support import write_input_tables, assert_matches_sql, data_dir
from weekboard.catalog import JOBS
from weekboard.sources.tables import SCHEMAS

# These jobs are tested separately, using brute-force results, round trips or held-out labels.
JOBS_WITHOUT_SQL = {
    "approx_distinct_rooms",
    "approx_wait_quantiles",
    "forecast_sheet_activity",
    "learn_audience",
    "learn_column_roles",
    "meeting_format_clusters",
    "organiser_groups",
    "publish_gzip",
    "publish_with_programmes",
    "registry_fixes",
    "repair_free_text_schedules",
}
JOBS_WITH_SLICED_PLAN = [
    "changed_sites",
    "daily_schedule_backfill",
    "generate_schedule",
    "listing_history",
    "merge_programme",
    "shrink_guard",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("tables")
    write_input_tables(
        input_dir,
        **{
            name: pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
            for name in SCHEMAS
        },
    )
    return write_input_tables(input_dir, **make_edge_case_tables())


@pytest.fixture(scope="module")
def comparisons(request, spark, tables) -> dict[str, Future]:
    """Run the selected jobs' SQL comparisons concurrently, since query planning dominates on tables this small."""

    def compare_with_sql(name: str) -> int:
        return assert_matches_sql(JOBS[name](spark, tables), name, tables)

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_statement
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, name)
            for name in (t.callspec.params["name"] for t in selected_tests)
        }


@pytest.mark.parametrize("name", sorted(set(JOBS) - JOBS_WITHOUT_SQL))
def test_job_matches_its_statement(comparisons, name):
    assert comparisons[name].result() > 0


@pytest.mark.parametrize("name", JOBS_WITH_SLICED_PLAN)
def test_sliced_plan_matches_reference_sql(spark, tables, tiny_slices, name):
    assert_matches_sql(JOBS[name](spark, tables), name, tables)
