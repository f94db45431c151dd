"""Test the command-line interface."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HTML_TEMPLATE,
    write_input_tables,
    make_listing,
    make_sheet_rows,
)
from weekboard.catalog import JOBS
from weekboard.cli import build_parser, build_job_kwargs, main
from weekboard.settings import DEFAULT_RULES


def test_runs_rebuild_and_report_jobs(tmp_path, capsys):
    input_dir = write_input_tables(
        tmp_path,
        sites=[("a", None, "s", None)],
        sheet_rows=make_sheet_rows("s", make_listing("Wensday", password="made-up")),
        templates=[("a.template.html", HTML_TEMPLATE)],
    )
    rule_args = ["--default-zone", "UTC", "--weekday-aliases", "wensday=Wednesday"]
    main(
        [
            "rebuild_all",
            "--input",
            input_dir,
            "--output",
            input_dir,
            "--as-of",
            "2025-06-02T00:00:00Z",
            *rule_args,
        ]
    )
    (meeting,) = json.loads((tmp_path / "public" / "a.json").read_text())["meetings"]
    assert meeting["nextOccurrence"] == "2025-06-04T19:00:00.000Z"
    assert "made-up" not in "".join(capsys.readouterr())

    main(["site_counts", "--input", input_dir, "--result", str(tmp_path / "counts")])
    assert pq.read_table(tmp_path / "counts")["rejected_count"].to_pylist() == [1]


def test_defaults_to_current_time_and_default_rules():
    job_kwargs = build_job_kwargs(
        build_parser().parse_args(["rebuild_all", "--input", "a", "--output", "b"])
    )
    assert datetime.now(timezone.utc) - job_kwargs["as_of"] < timedelta(minutes=1)
    assert job_kwargs["rules"] == DEFAULT_RULES


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("rebuild_all --input a", "--output"),
        (
            "rebuild_all --input a --output b --as-of 2024-01-17T15:00:00",
            "expected an instant",
        ),
        ("resume_publish --input a --output b", "--run-start"),
        ("site_counts --input a", "--result or --show"),
        ("site_counts --input a --show 1 --header-rows -1", "negative"),
        ("site_counts --input nowhere --show 1", "no such input"),
    ],
)
def test_rejects_missing_or_invalid_arguments(capsys, command, complaint):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--input" in capsys.readouterr().out
        assert name in parser.format_help()
