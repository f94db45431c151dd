"""Tests for the export and directory readers. All malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random

from tests.awkward import (
    INVALID_EXPORTS,
    VALID_EXPORTS,
    make_edge_case_tables,
    make_json_export,
)
from tests.support import (
    HTML_TEMPLATE,
    write_input_tables,
    frame,
    make_listing,
    collect_sorted_rows,
    parse_utc,
)
from weekboard.plans.ingest import (
    merge_snapshots,
    programme_flatten,
    sheet_scan_csv,
    sheet_scan_json,
    template_scan,
)
from weekboard.plans.publishing import rebuild_from_json_exports
from weekboard.plans.schedules import schedule_from_csv_exports
from weekboard.plans.store import published_meetings
from weekboard.sinks.tables import OverwriteTable
from weekboard.sources.csv_exports import parse_csv_files


def to_csv_text(records: list[list], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def test_csv_round_trip_preserves_cells(spark):
    rng = random.Random(1)
    fragments = ["", "a", " ", ",", '"', '""', "\n", "\r\n", "\\", "é🙂"]
    grids = {"long": [['"x",\n' * 50_000, "y"], *[["a", ""]] * 20_000]}
    for i in range(200):
        num_cols, num_rows = rng.randint(1, 4), rng.randint(1, 5)
        cells = [
            "".join(rng.choices(fragments, k=rng.randint(0, 3)))
            for _ in range(num_cols * num_rows)
        ]
        grids[str(i)] = [
            cells[start : start + num_cols] for start in range(0, len(cells), num_cols)
        ]
    files = []
    for name, records in grids.items():
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        body = to_csv_text(records, lineterminator=line_ending, quoting=quoting)
        body = rng.choice(["", "\ufeff"]) + body.removesuffix(
            rng.choice(["", line_ending])
        )
        files.append((f"{name}.csv", body))
    parsed_df = parse_csv_files(frame(spark, "csv_exports", files))
    expected = {
        name: [[cell or None for cell in row] for row in rows]
        for name, rows in grids.items()
    }
    assert dict(collect_sorted_rows(parsed_df, "sheet_id", "grid")) == expected


def test_malformed_csv_files_are_quarantined_with_a_reason(spark, tmp_path):
    reason_by_body = {
        "": "empty_file",
        "\ufeff": "empty_file",
        'a,"b\n': "bad_quoting",
        'a,b"c\n': "bad_quoting",
        '"a"b,c\n': "bad_quoting",
        "\n": "blank_line",
        "a,b\r\n\r\nc,d": "blank_line",
        "a,b\n\n": "blank_line",
        "a,b\nc\n": "ragged_records",
    }
    csv_dir = tmp_path / "csv"
    output_dir = str(tmp_path / "out")
    csv_dir.mkdir()
    files = {f"{i}.csv": body for i, body in enumerate(reason_by_body)} | {
        "_ok.csv": ",\n",
        "x.csv.tmp": "a",
    }
    for name, body in files.items():
        (csv_dir / name).write_bytes(body.encode())
    sheet_rows_df = sheet_scan_csv(
        spark, str(tmp_path), output_dir, csv_dir=str(csv_dir)
    )
    assert collect_sorted_rows(sheet_rows_df) == [("_ok", 0, 1, [None, None])]
    quarantined_rows = collect_sorted_rows(
        OverwriteTable(spark, output_dir, "quarantined_files").read()
    )
    assert quarantined_rows == [
        (f"{i}.csv", reason) for i, reason in enumerate(reason_by_body.values())
    ]


def test_csv_run_overwrites_only_rebuilt_sites(spark, tmp_path):
    def run_job(subdir: str, **sheets: list) -> list[tuple]:
        files = [
            (f"{name}.csv", to_csv_text([cells] * 6)) for name, cells in sheets.items()
        ]
        sites = [(name, None, name, None) for name in "abc"]
        tables_dir = write_input_tables(
            tmp_path / subdir, sites=sites, csv_exports=files
        )
        return collect_sorted_rows(
            schedule_from_csv_exports(spark, tables_dir, output_dir), "site_id", "name"
        )

    output_dir = str(tmp_path / "out")
    old_listing = make_listing(title="Old")
    assert run_job("first", a=old_listing, b=old_listing, c=old_listing) == [
        ("a", "Old"),
        ("b", "Old"),
        ("c", "Old"),
    ]
    assert run_job(
        "second", a=make_listing(title="New"), b=make_listing(time="Noon")
    ) == [("a", "New"), ("c", "Old")]
    rejected_df = OverwriteTable(spark, output_dir, "rejected_listings").read()
    assert collect_sorted_rows(rejected_df, "sheet_id", "reject_reason") == [
        ("b", "time_without_digit")
    ]


def test_template_scan_reads_whole_files_from_a_directory(spark, tmp_path):
    templates = {
        "a b%20#é": "\ufeff🙂\r\n" + HTML_TEMPLATE * 2,
        "empty": "",
        ".dotted": "<p>",
    }
    for site_id, text in templates.items():
        (tmp_path / f"{site_id}.template.html").write_bytes(text.encode())
    (tmp_path / "a.template.html.bak").write_text(HTML_TEMPLATE)
    assert collect_sorted_rows(
        template_scan(spark, str(tmp_path), templates_dir=str(tmp_path))
    ) == [
        (".dotted", "<p>", 0, None),
        ("a b%20#é", templates["a b%20#é"], 2, 19),
        ("empty", "", 0, None),
    ]


def test_invalid_deliveries_are_quarantined_with_raw_payload(spark, tmp_path):
    payloads = list(enumerate(INVALID_EXPORTS + VALID_EXPORTS))
    deliveries = [
        (delivery_id, parse_utc("2024-01-20T10:00"), payload)
        for delivery_id, payload in payloads
    ]
    sheet_scan_json(
        spark, write_input_tables(tmp_path, json_exports=deliveries * 2), str(tmp_path)
    )
    quarantined_df = OverwriteTable(
        spark, str(tmp_path), "quarantined_deliveries"
    ).read()
    assert (
        collect_sorted_rows(quarantined_df, "delivery_id", "payload")
        == payloads[: len(INVALID_EXPORTS)]
    )


def test_sites_are_published_from_a_jsonl_directory(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    older_export = make_json_export(snapshot_ts="2024-01-20T11:00:00+02:00", values=[])
    (exports_dir / "batch.jsonl").write_text(
        "\n".join([make_json_export(), older_export, make_json_export()[:-5]])
    )
    sites = [("a", None, "small", None)]
    templates = [("a.template.html", HTML_TEMPLATE)]
    tables_dir = write_input_tables(tmp_path, sites=sites, templates=templates)
    files_df = rebuild_from_json_exports(
        spark, tables_dir, str(tmp_path / "out"), exports_dir=str(exports_dir)
    )
    assert collect_sorted_rows(files_df, "file_name", "meeting_count", "body") == [
        (name, 1, (tmp_path / "out" / "public" / name).read_text())
        for name in ("a.html", "a.json")
    ]


def test_unparseable_documents_are_quarantined(spark, tmp_path):
    edge_cases = make_edge_case_tables()
    tables_dir = write_input_tables(
        tmp_path,
        programmes=edge_cases["programmes"],
        site_files=edge_cases["site_files"],
    )
    programme_flatten(spark, tables_dir, tables_dir)
    published_meetings(spark, tables_dir, tables_dir)
    invalid_programmes = [
        edge_cases["programmes"][index][:2] for index in (2, 3, 4, 6, 7, 8)
    ]
    assert (
        collect_sorted_rows(
            OverwriteTable(spark, tables_dir, "quarantined_programmes").read()
        )
        == invalid_programmes
    )
    quarantined_files = collect_sorted_rows(
        OverwriteTable(spark, tables_dir, "quarantined_schedules").read()
    )
    assert quarantined_files == [("zone-2.json",), ("zone-3.json",), ("zone-5.json",)]


def test_merge_is_idempotent_and_ignores_stale_snapshots(spark, tmp_path):
    def run_merge(subdir: str, snapshot_id: int, hour: int, cells: list) -> list[tuple]:
        snapshot_ts = parse_utc(f"2024-01-18T{hour}:00")
        tables_dir = write_input_tables(
            tmp_path / subdir,
            sheet_rows=[
                ("kept", 0, 1, ["x"]),
                ("s", 0, 2, ["old"]),
                ("s", 1, 2, ["old"]),
            ],
            sheet_snapshots=[
                (snapshot_id, "s", snapshot_ts, snapshot_ts, None, [cells])
            ],
        )
        return collect_sorted_rows(
            merge_snapshots(spark, tables_dir, str(tmp_path / "out"))
        )

    expected = [("kept", 0, 1, ["x"], None), ("s", 0, 1, ["new"], 1)]
    assert run_merge("first", 1, 12, ["new"]) == expected
    assert run_merge("again", 1, 12, ["new"]) == expected
    assert run_merge("late", 2, 11, ["older"]) == expected
    assert run_merge("next", 3, 13, [""]) == [expected[0], ("s", 0, 1, [""], 3)]
