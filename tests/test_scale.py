"""Tests for query plan properties that matter only on large or skewed data."""

from __future__ import annotations

import json
import random
import re
import tempfile
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    HTML_TEMPLATE,
    write_input_tables,
    data_dir,
    frame,
    make_grid,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard.catalog import JOBS
from weekboard.functions.grids import content_fingerprint
from weekboard.operators import schedule, sites
from weekboard.operators.changes import (
    compute_content_fingerprints,
    compute_schedule_stats,
)
from weekboard.operators.joins import join_skewed
from weekboard.operators.layout import split_by_load
from weekboard.operators.ordering import (
    with_preceding_extreme,
    with_row_number,
    with_range_slices,
)
from weekboard.scratch import staged, temporary_stages
from weekboard.settings import DEFAULT_RULES
from weekboard.sinks.assembly import DOCUMENT, PAGE
from weekboard.sinks.store import write_schedules


def get_query_plan(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_hot_key_is_split_when_joined_to_its_own_aggregate(
    spark, spark_settings, capsys
):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        }
    )
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    joined_df = join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("max(count)", "max(id)")
    assert tuple(joined_df.collect()[0]) == (100_040, 299_999)
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_row_number_and_running_max_use_balanced_slices_for_hot_key(spark):
    values = random.Random(2).sample(range(10_000), 900)
    rows = [("hot", step, value) for step, value in enumerate(values)] + [
        ("cold", 0, None),
        ("cold", 1, 5),
    ]
    sliced_df = with_range_slices(
        spark.createDataFrame(rows, "key STRING, step INT, value INT"), "key", "step"
    )
    assert (
        max(size for _, size in collect_sorted_rows(sliced_df.groupBy("slice").count()))
        < 300
    )

    numbered_df = with_row_number(
        sliced_df, "number", ["key"], ["step"], [col("slice")]
    )
    running_max_df = with_preceding_extreme(
        numbered_df, "best", F.max, col("value"), ["key"], ["step"], col("slice")
    )
    expected_hot_rows = [
        ("hot", row_number, running_max)
        for row_number, running_max in enumerate(
            [None, *accumulate(values[:-1], max)], 1
        )
    ]
    assert collect_sorted_rows(running_max_df, "key", "number", "best") == [
        ("cold", 1, None),
        ("cold", 2, None),
        *expected_hot_rows,
    ]


def test_long_schedules_stay_in_jvm_with_salted_join_and_sliced_window(
    spark, tiny_slices, capsys
):
    plan = get_query_plan(JOBS["meeting_json"](spark, data_dir("sf0.001")), capsys)
    assert not re.search(
        "Python|MapInArrow|SinglePartition|CartesianProduct|NestedLoop", plan
    )
    assert re.search(
        r"row_number\(\) windowspecdefinition\(site_id#\d+, _cut0#\w+, _cut1", plan
    )
    assert re.search(r"Left keys \[2\]: \[sheet_id#\d+, salt#", plan)
    assert "GreaterThanOrEqual(row_idx,3)" in plan


def test_cells_are_shuffled_only_for_join_and_sort(
    spark, tiny_slices, spark_settings, capsys
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(JOBS["meeting_json"](spark, data_dir("sf0.001")), capsys)
    assert len(re.findall(r"Exchange\nInput .*row_idx.*notes", plan)) == 2


def test_top_n_limit_is_applied_before_shuffle_and_codegen_fits_jit_limit(
    spark, spark_settings, capsys
):
    spark_settings({"spark.sql.adaptive.enabled": "false"})
    upcoming_df = JOBS["upcoming_meetings"](spark, data_dir("sf0.001"))
    assert "row_number(), 5, Partial" in get_query_plan(upcoming_df, capsys)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(upcoming_df, capsys, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


def make_site_runs_df(spark, sheet_by_site: dict[str, str], days: list[str]):
    runs = [
        (*pair, "America/New_York", parse_utc(f"{day}T15:00"))
        for pair in sheet_by_site.items()
        for day in days
    ]
    return spark.createDataFrame(
        runs, "site_id STRING, sheet_id STRING, zone STRING, as_of TIMESTAMP"
    )


def test_listings_are_not_shuffled_once_per_run(spark, spark_settings, capsys):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_df = frame(
        spark,
        "sheet_rows",
        make_sheet_rows("s", make_listing(), make_listing("Friday")),
    )
    meetings_df = schedule.build_multi_run_schedules(
        make_site_runs_df(spark, {"a": "s"}, ["2024-01-17", "2024-01-20"]), rows_df
    )
    assert not re.search(
        r"Exchange\nInput .*next_occurrence", get_query_plan(meetings_df, capsys)
    )
    assert [
        row[2]
        for row in collect_sorted_rows(meetings_df, "as_of", "position", "row_idx")
    ] == [4, 3, 3, 4]


@pytest.mark.parametrize("long_from", [12, 1000])
def test_skewed_and_small_sheets_sort_identically_across_dst_transition(
    spark, monkeypatch, long_from
):
    monkeypatch.setattr(schedule, "TASK_MEETINGS", 30)
    monkeypatch.setattr(sites, "LONG_SHEET_ROWS", long_from)
    listings = [
        make_listing("Sunday", time)
        for time in ("13:00 PM", "3:30 AM", "2:30 AM", "3:00 AM")
    ]
    rows = (
        make_sheet_rows("light", *listings)
        + make_sheet_rows("shared", *listings) * 2
        + make_sheet_rows("long", *listings, *[[]] * 5)
    )
    rows_df = frame(spark, "sheet_rows", rows)
    sheet_by_site = {"a": "light", "b": "shared", "c": "shared", "d": "long"}
    flagged_df = sites.flag_long_sheets(
        make_site_runs_df(spark, sheet_by_site, ["2024-03-01", "2024-03-08"]), rows_df
    )
    actual = collect_sorted_rows(
        schedule.build_multi_run_schedules(flagged_df, rows_df),
        "site_id",
        "as_of",
        "position",
        "row_idx",
    )
    assert [row[2:] for row in actual] == [
        *enumerate([5, 6, 4, 3], 1),
        *enumerate([6, 4, 5, 3], 1),
    ] * 4


def test_join_partition_size_stays_bounded_as_row_count_grows(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(sites, "TASK_ROWS", 100)
    sites_df = make_site_runs_df(spark, {"a": "s"}, ["2024-01-17"] * 2)
    for listing_count in (400, 2000):
        rows_df = frame(
            spark,
            "sheet_rows",
            make_sheet_rows("s", *[make_listing()] * listing_count) * 2,
        )
        meetings_df = schedule.dated_meetings(sites_df, rows_df, "title")
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                meetings_df.groupBy(spark_partition_id()).count()
            )
        ]
        assert sum(partition_sizes) == listing_count
        assert max(partition_sizes) <= 200


def test_long_schedule_fingerprints_scan_cells_once(spark, tiny_slices, capsys):
    rows_df = frame(spark, "sheet_rows", make_sheet_rows("s", *[make_listing()] * 50))
    stats_df = compute_schedule_stats(
        make_site_runs_df(spark, {"a": "s"}, ["2024-01-17"]), staged(rows_df)
    )
    assert len(re.findall("ReadSchema: .*cells", get_query_plan(stats_df, capsys))) <= 1
    assert collect_sorted_rows(stats_df, "site_id", "meeting_count") == [("a", 50)]


def test_writer_input_is_evenly_partitioned_and_has_no_null_arrays(
    spark, tiny_slices, monkeypatch, tmp_path
):
    rows_df = frame(spark, "sheet_rows", make_sheet_rows("s", *[make_listing()] * 195))
    writer_input_dfs = []
    original_map_in_arrow = type(rows_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        writer_input_dfs.append(df)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(sites, "TASK_ROWS", 20)
    sites_df = make_site_runs_df(spark, {"a": "s"}, ["2024-01-17"])
    write_results_df = write_schedules(
        sites_df, rows_df, str(tmp_path / "public"), [DOCUMENT]
    )
    assert collect_sorted_rows(write_results_df, "file_name", "meeting_count") == [
        ("a.json", 195)
    ]
    assert writer_input_dfs[0].filter("locked IS NULL").isEmpty()
    assert writer_input_dfs[0].rdd.getNumPartitions() == 10
    assert [path.name for path in tmp_path.rglob("*")] == ["public", "a.json"]


@pytest.fixture
def writing_steps(spark, monkeypatch) -> list:
    """Capture the DataFrames returned by ``mapInArrow`` during the test, in call order."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dfs.append(original_map_in_arrow(df, *args))
        return captured_dfs[-1]

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return captured_dfs


def read_titles_by_site(folder: Path) -> dict[str, list[str]]:
    documents = {path.stem: json.loads(path.read_text()) for path in folder.iterdir()}
    return {
        site: [meeting["name"] for meeting in document["meetings"]]
        for site, document in documents.items()
    }


@pytest.mark.parametrize("longest", [5, 50])
def test_short_sheets_are_shuffled_once_before_writing(
    spark, tiny_slices, spark_settings, writing_steps, tmp_path, capsys, longest
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_df = staged(
        frame(
            spark,
            "sheet_rows",
            make_sheet_rows("s", make_listing()) * 2
            + make_sheet_rows("t", *[make_listing()] * longest),
        )
    )
    sites_df = make_site_runs_df(spark, {"a": "s", "b": "s", "c": "t"}, ["2024-01-17"])
    write_results_df = write_schedules(
        sites_df, rows_df, str(tmp_path / "public"), [DOCUMENT]
    )
    assert collect_sorted_rows(write_results_df, "site_id", "meeting_count") == [
        ("a", 1),
        ("b", 1),
        ("c", longest),
    ]
    plan = get_query_plan(writing_steps[-1], capsys)
    assert len(re.findall(r"Exchange\nInput .*row_idx.*notes", plan)) == 1
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize("literal_ids", [2, 1000])
def test_long_duplicated_and_widely_shared_sheets_are_treated_as_skewed(
    spark, tiny_slices, monkeypatch, literal_ids
):
    monkeypatch.setattr("weekboard.operators.layout._MOST_LITERAL_IDS", literal_ids)
    monkeypatch.setattr(sites, "TASK_ROWS", 4)
    short_sheet_rows = [
        row
        for sheet_id in ("small", "shared", *["repeated"] * 4)
        for row in make_sheet_rows(sheet_id, make_listing())
    ]
    long_sheet_rows = [
        row
        for sheet_id in ("long", "unused")
        for row in make_sheet_rows(sheet_id, *[make_listing()] * 20)
    ]
    sheet_by_site = {"a": "small", "b": "long", "c": "repeated"} | dict.fromkeys(
        "defg", "shared"
    )
    rows_df = frame(spark, "sheet_rows", short_sheet_rows + long_sheet_rows)
    skewed_group, (unskewed_sites_df, unskewed_rows_df, layout) = split_by_load(
        make_site_runs_df(spark, sheet_by_site, ["2024-01-17"]), rows_df
    )
    assert collect_sorted_rows(skewed_group[0], "site_id") == [
        (site,) for site in "bcdefg"
    ]
    assert collect_sorted_rows(skewed_group[1]) == collect_sorted_rows(
        rows_df.filter("sheet_id != 'small'")
    )
    assert collect_sorted_rows(unskewed_sites_df, "site_id") == [("a",)]
    assert collect_sorted_rows(unskewed_rows_df, "sheet_id") == [("small",)] * 6
    assert layout.tasks == 6


@pytest.mark.parametrize("union_keeps_partitions", ["true", "false"])
def test_duplicate_and_malformed_inputs_produce_one_sorted_file_per_site(
    spark, spark_settings, tmp_path, union_keeps_partitions
):
    spark_settings({"spark.sql.unionOutputPartitioning": union_keeps_partitions})
    numeric_titles = [str(number) for number in range(120)]
    rows = [
        *make_sheet_rows(
            "early",
            make_listing("Thursday", title=None),
            make_listing("Saturday", title="Third"),
        )
        * 2,
        *make_sheet_rows(
            "late",
            make_listing("Friday", "13:00 PM", "Undated"),
            None,
            [],
            make_listing("Friday", title="Second"),
        ),
        *make_sheet_rows("torn", make_listing("Friday", title="One")),
        *make_sheet_rows("torn", make_listing("Sunday", title="Other")),
        *make_sheet_rows(
            "batches", *(make_listing(title=title) for title in numeric_titles)
        ),
        *make_sheet_rows(None, make_listing()),
        ("early", None, None, make_listing()),
    ]
    sheet_by_site = {
        "twice": "early",
        "once": "late",
        "torn": "torn",
        "many": "batches",
        "bare": "-",
        "none": None,
    }
    sites_df = make_site_runs_df(spark, sheet_by_site, ["2024-01-17"])
    sites_df = sites_df.union(
        make_site_runs_df(spark, {"twice": "late"}, ["2024-01-17"])
    )
    write_results_df = write_schedules(
        sites_df, frame(spark, "sheet_rows", rows), str(tmp_path / "out"), [DOCUMENT]
    )
    assert collect_sorted_rows(write_results_df, "site_id") == [
        (site,) for site in sorted(sheet_by_site)
    ]
    assert read_titles_by_site(tmp_path / "out") == {
        "twice": ["<Untitled Meeting>", "Second", "Third", "Undated"],
        "once": ["Second", "Undated"],
        "torn": ["One", "Other"],
        "many": numeric_titles,
        "bare": [],
        "none": [],
    }


def test_templates_are_semi_joined_to_skewed_sites_before_shuffle(
    spark, tiny_slices, spark_settings, writing_steps, tmp_path, capsys
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    rows_df = frame(
        spark,
        "sheet_rows",
        make_sheet_rows("s", make_listing())
        + make_sheet_rows("long", *[make_listing()] * 30),
    )
    sites_df = make_site_runs_df(
        spark, {"short": "s", "long": "long", "blank": "long"}, ["2024-01-17"]
    )
    template_rows = [
        ("short", "Plain"),
        ("long", HTML_TEMPLATE),
        ("blank", ""),
        ("unused", None),
        (None, HTML_TEMPLATE),
    ]
    template_rows += [("unused", HTML_TEMPLATE)] * 1000
    templates_df = spark.createDataFrame(
        template_rows, "site_id STRING, template_html STRING"
    )
    write_schedules(
        sites_df, rows_df, str(tmp_path / "pages"), [PAGE], templates=templates_df
    )
    pages = {path.stem: path.read_text() for path in (tmp_path / "pages").iterdir()}
    assert pages.pop("long").count('"name":"Discussion"') == 30
    assert pages == {"short": "Plain", "blank": ""}
    plan = get_query_plan(writing_steps[0], capsys, "simple")
    assert re.search(
        r"Exchange hashpartitioning\(site_id.*\n.*BroadcastHashJoin \[site_id.*LeftSemi",
        plan,
    )


def test_grid_fingerprint_validates_once_and_matches_row_based_fingerprint(
    spark, capsys
):
    sheets = {
        "some": [
            make_listing(),
            make_listing("Someday"),
            make_listing("Friday"),
            make_listing(),
        ],
        "none": [],
    }
    saved_at = parse_utc("2024-01-18T00:00")
    snapshot_rows = [
        (1, sheet_id, saved_at, saved_at, None, make_grid(*listings))
        for sheet_id, listings in sheets.items()
    ]
    snapshots_df = staged(frame(spark, "sheet_snapshots", snapshot_rows))
    fingerprints_df = snapshots_df.select(
        "sheet_id", content_fingerprint(DEFAULT_RULES).alias("content")
    )
    assert get_query_plan(fingerprints_df, capsys).count("RLIKE") == 1
    rows_df = frame(
        spark,
        "sheet_rows",
        [
            row
            for sheet_id in sheets
            for row in make_sheet_rows(sheet_id, *sheets[sheet_id])
        ],
    )
    assert collect_sorted_rows(fingerprints_df) == collect_sorted_rows(
        compute_content_fingerprints(rows_df, snapshots_df.limit(0))
    )


@pytest.fixture
def stored_frames(monkeypatch) -> dict:
    """Capture the DataFrames written as Parquet during the test, keyed by output path."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return dfs_by_path


def test_fingerprints_stage_first_block_as_one_row_and_ignore_invalid_rows(
    spark, tiny_slices, stored_frames
):
    numbered_listings = [make_listing(title=str(number)) for number in range(20)]
    sheets = {
        "short": [make_listing(title=None), None, *numbered_listings[:2]],
        "long": numbered_listings,
        "late": [*[[]] * 11, *numbered_listings[:9]],
        "rejected": [make_listing("Someday")],
    }
    rows = [
        row
        for sheet_id in sheets
        for row in make_sheet_rows(sheet_id, *sheets[sheet_id])
    ] * 2
    rows += [
        *make_sheet_rows(None, make_listing()),
        *make_sheet_rows("replaced", *numbered_listings),
        ("short", None, None, make_listing()),
    ]
    replaced_df = frame(spark, "sheet_rows", make_sheet_rows("replaced")[:1])
    actual = collect_sorted_rows(
        compute_content_fingerprints(frame(spark, "sheet_rows", rows), replaced_df)
    )

    snapshot_rows = [
        (1, sheet_id, None, None, None, make_grid(*listings))
        for sheet_id, listings in sheets.items()
    ]
    expected_df = frame(spark, "sheet_snapshots", snapshot_rows).select(
        "sheet_id", content_fingerprint(DEFAULT_RULES)
    )
    assert actual == [*collect_sorted_rows(expected_df), (None, "0-0")]
    staged_counts_df = spark.read.parquet(*stored_frames).groupBy("sheet_id").count()
    assert collect_sorted_rows(staged_counts_df) == [
        ("late", 9),
        ("long", 17),
        ("short", 1),
        (None, 1),
    ]


def test_timer_publish_scans_grids_twice_and_publication_log_once(
    spark, stored_frames, tmp_path, capsys
):
    saved_at = parse_utc("2024-01-18T00:00")
    tables = write_input_tables(
        tmp_path,
        sites=[("a", None, "s", None)],
        templates=[("a.template.html", HTML_TEMPLATE)],
        sheet_rows=make_sheet_rows("s", make_listing()),
        sheet_snapshots=[
            (1, "s", saved_at, saved_at, None, make_grid()),
            (2, "s", saved_at, saved_at, None, None),
        ]
        * 2,
        run_triggers=[(1, saved_at)] * 2,
    )
    stats_df = JOBS["stream_timer_publish"](spark, tables)
    assert collect_sorted_rows(
        stats_df, "site_id", "publish_count", "snapshot_id", "meeting_count"
    ) == [("a", 1, 1, 0)]
    plans = "".join(get_query_plan(df, capsys) for df in stored_frames.values())
    assert len(re.findall("ReadSchema: .*grid", plans)) == 2
    assert (
        sum("/publications/" in str(df.inputFiles()) for df in stored_frames.values())
        == 1
    )


def test_staged_dataframes_use_checkpoint_dir_and_are_cleaned_up(spark):
    with temporary_stages(spark):
        staged_file = Path(
            staged(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )
        assert staged_file.exists()
    assert not staged_file.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    )
    assert staged_file.is_relative_to(checkpoint_dir.removeprefix("file:"))
