"""Tests for published files and their accompanying output tables."""

from __future__ import annotations

import hashlib
import json
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import (
    HTML_TEMPLATE,
    write_input_tables,
    make_grid,
    make_listing,
    collect_sorted_rows,
    make_sheet_rows,
    parse_utc,
)
from weekboard import storage
from weekboard.plans import publishing
from weekboard.plans.changes import publish_changed_only
from weekboard.plans.registry import run_summary
from weekboard.plans.store import (
    isolate_write_failures,
    publish_artifacts,
    resume_publish,
    roll_out_templates,
)
from weekboard.settings import DEFAULT_AS_OF, ScheduleRules, SettingsError
from weekboard.sinks.failures import write_failures
from weekboard.sinks.store import SiteStore
from weekboard.sinks.tables import OverwriteTable

GOLDEN_JSON = (
    '{"metadata":{"scheduleType":"fullWeek","generatedAt":"2024-01-17T15:00:00.000Z"},"meetings":['
    '{"name":"Open Discussion","nextOccurrence":"2024-01-18T00:00:00.000Z","connectionDetails":'
    '{"platform":"zoom","mustContactForConnectionInfo":false,"meetingId":"123 456 7890",'
    '"joinUrl":"https://a.zoom.us/j/1"},"contactInfo":"host@example.org",'
    '"feedbackEmail":"host@example.org","notes":"","participantCount":"","durationMinutes":60,'
    '"metadata":{"hostLocation":"","language":"en","restrictions":{"openMeeting":true,"gender":"ALL"}}}]}'
)
SPECIAL_CHAR_TITLES = [
    f'{number} $& "$$" </script> \\u001F \x1f 🙂' for number in range(400)
]
PUBLISHED_FILES = [
    f"{site}.{extension}"
    for site in ("empty", "golden", "long")
    for extension in ("html", "json")
]


@pytest.fixture
def tables(tmp_path) -> str:
    """Write input tables for three publishable sites (``long`` spans many batches) and one with no sheet."""
    details = {"join_url": "https://a.zoom.us/j/1", "contact": "host@example.org"}
    site_ids = ("golden", "long", "empty", "failed")
    return write_input_tables(
        tmp_path / "in",
        sites=[(site_id, None, site_id, None) for site_id in site_ids],
        templates=[(f"{site_id}.template.html", HTML_TEMPLATE) for site_id in site_ids],
        sheet_rows=[
            *make_sheet_rows(
                "golden", make_listing("Wednesday", title="Open Discussion", **details)
            ),
            *make_sheet_rows(
                "long", *(make_listing(title=title) for title in SPECIAL_CHAR_TITLES)
            ),
            *make_sheet_rows("empty", make_listing(time="Noon", password="made-up")),
        ],
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def templates(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("templates")


def read_output_files(output: str, folder: str = "public") -> dict[str, bytes]:
    return {
        file.name: file.read_bytes()
        for file in sorted(Path(output, folder).iterdir())
        if file.is_file()
    }


def get_modification_times(output: str) -> dict[str, int]:
    return {
        file.name: file.stat().st_mtime_ns for file in Path(output, "public").iterdir()
    }


def list_rewritten_files(output: str, previous_mtimes: dict[str, int]) -> list[str]:
    return sorted(
        name
        for name, mtime in get_modification_times(output).items()
        if mtime != previous_mtimes.get(name)
    )


def test_rebuild_writes_files_reports_and_one_invalidation(spark, tables, output):
    invalid_id_statuses = {"a\0b": "ok", "é" * 200: "ok"}
    templates = [
        (f"{site_id}.template.html", HTML_TEMPLATE) for site_id in invalid_id_statuses
    ]
    write_input_tables(
        Path(tables),
        sites=[(site_id, None, "golden", None) for site_id in invalid_id_statuses],
        templates=templates,
    )
    write_results = collect_sorted_rows(
        publishing.rebuild_all(spark, tables, output),
        "file_name",
        "byte_count",
        "sha256",
    )
    files = read_output_files(output)
    assert write_results == [
        (name, len(files[name]), hashlib.sha256(files[name]).hexdigest())
        for name in PUBLISHED_FILES
    ]
    assert list(files) == PUBLISHED_FILES
    assert files["golden.json"].decode() == GOLDEN_JSON
    assert (
        files["golden.html"].decode()
        == f"<html><script>const JSON_SCHEDULE={GOLDEN_JSON}</script></html>"
    )
    assert json.loads(files["empty.json"])["meetings"] == []

    document = json.loads(files["long.json"])
    assert [meeting["name"] for meeting in document["meetings"]] == SPECIAL_CHAR_TITLES
    assert (
        json.dumps(document, separators=(",", ":"), ensure_ascii=False).encode()
        == files["long.json"]
    )
    assert (
        json.loads(
            files["long.html"].split(b"JSON_SCHEDULE=")[1].split(b"</script>")[0]
        )
        == document
    )

    statuses = dict(
        collect_sorted_rows(
            OverwriteTable(spark, output, "site_status").read(), "site_id", "status"
        )
    )
    assert statuses == {
        "golden": "ok",
        "long": "ok",
        "empty": "ok",
        "failed": "missing_sheet",
        **invalid_id_statuses,
    }
    rejected = collect_sorted_rows(
        OverwriteTable(spark, output, "rejected_listings").read()
    )
    assert rejected == [
        ("empty", 3, "time_without_digit", "Monday", "Noon", "Discussion")
    ]
    assert collect_sorted_rows(SiteStore(spark, output).invalidations.read()) == [
        ("/*", DEFAULT_AS_OF)
    ]
    assert not list(Path(output).glob("_staging*"))
    failed_writes = collect_sorted_rows(
        write_failures(spark, output).read().filter("error != ''"),
        "site_id",
        "file_name",
    )
    assert failed_writes == [
        (site_id, f"{site_id}.html") for site_id in invalid_id_statuses
    ]
    assert collect_sorted_rows(run_summary(spark, tables, output)) == [
        ("finished", "missing_sheet", 1, 0, 0, 0, "failed"),
        ("finished", "ok", 3, 1, 401, 1, "empty"),
        ("finished", "write_failed", 2, 0, 0, 0, "a\0b"),
    ]


def test_long_ids_publish_within_file_name_limit_and_always_get_a_document(
    spark, tables, output
):
    valid_ids = ["x" * 250, "会" * 28]
    too_long_ids = ["y" * 251]
    templates = [
        (f"{site_id}.template.html", HTML_TEMPLATE)
        for site_id in valid_ids + too_long_ids
    ]
    sites = [(site_id, None, "golden", None) for site_id in valid_ids + too_long_ids]
    publishing.rebuild_all(
        spark,
        write_input_tables(Path(tables), sites=sites, templates=templates),
        output,
    )
    added_files = set(read_output_files(output)) - set(PUBLISHED_FILES)
    assert added_files == {
        site_id + suffix for site_id in valid_ids for suffix in (".html", ".json")
    }
    assert publishing.schedule_documents(spark, tables, output).count() == 6
    file_names = dict(
        collect_sorted_rows(
            OverwriteTable(spark, output, "document_names").read(),
            "site_id",
            "file_name",
        )
    )
    assert {
        read_output_files(output, "documents")[file_names[site_id]].decode()
        for site_id in valid_ids + too_long_ids
    } == {GOLDEN_JSON}


def test_write_failure_skips_only_remaining_files_of_same_site(spark, tables, output):
    new_year = parse_utc("2024-01-01T00:00")
    locked_hash = hashlib.sha256(b"old").hexdigest()
    existing_files = [("empty.html", None, new_year), ("golden.html", "x/y", new_year)]
    existing_files += [("long.json", "x/y", parse_utc("2023-12-31T23:59:59"))]
    write_input_tables(
        Path(tables),
        site_files=[
            (name, content_type, "old", timestamp)
            for name, content_type, timestamp in existing_files
        ],
    )
    outcomes = collect_sorted_rows(isolate_write_failures(spark, tables, output))
    file_hashes = {
        name: hashlib.sha256(content).hexdigest()
        for name, content in read_output_files(output).items()
    }
    assert outcomes == [
        ("empty", "write_failed", "empty.html", locked_hash, None),
        ("failed", "missing_sheet", None, None, None),
        (
            "golden",
            "published",
            None,
            file_hashes["golden.html"],
            hashlib.sha256(GOLDEN_JSON.encode()).hexdigest(),
        ),
        ("long", "write_failed", "long.json", file_hashes["long.html"], locked_hash),
    ]
    assert [name for name in file_hashes if file_hashes[name] == locked_hash] == [
        "empty.html",
        "long.json",
    ]
    assert collect_sorted_rows(write_failures(spark, output).read(), "file_name") == [
        ("empty.html",),
        ("long.json",),
    ]
    assert collect_sorted_rows(
        SiteStore(spark, output).invalidations.read(), "path"
    ) == [("/*",)]


def test_interrupted_run_is_reported_and_invalidates_once_on_resume(
    spark, tables, output, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    def collect_summary() -> list[tuple]:
        return collect_sorted_rows(
            run_summary(spark, tables, output), "run_state", "status", "site_count"
        )

    assert collect_summary() == [("not_started", "not_reached", 4)]
    for method_name, status in (("publish", "unfinished"), ("finish_run", "ok")):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(SiteStore, method_name, raise_os_error)
            publishing.rebuild_all(spark, tables, output)
        assert collect_summary() == [
            ("stopped", "missing_sheet", 1),
            ("stopped", status, 3),
        ]
    mtimes = get_modification_times(output)
    for _ in range(2):
        resume_publish(spark, tables, output, run_start=DEFAULT_AS_OF)
    assert not list_rewritten_files(output, mtimes)
    assert collect_sorted_rows(SiteStore(spark, output).invalidations.read()) == [
        ("/*", DEFAULT_AS_OF)
    ]
    assert collect_summary()[1] == ("finished", "ok", 3)


def test_template_edit_rewrites_only_affected_page(spark, tables, output, templates):
    def run_rollout() -> list[str]:
        result_df = roll_out_templates(
            spark, tables, output, templates_dir=str(templates)
        )
        return [
            action for _, action in collect_sorted_rows(result_df, "site_id", "action")
        ]

    # The second document is intentionally truncated.
    existing_files = {
        "golden.json": '{"meetings": ["<", 1]} ',
        "long.json": GOLDEN_JSON[:-1],
        "empty.json": GOLDEN_JSON,
    }
    write_input_tables(
        Path(tables),
        site_files=[
            (name, None, body, DEFAULT_AS_OF) for name, body in existing_files.items()
        ],
    )
    for site_id in ("empty", "golden", "long"):
        (templates / f"{site_id}.template.html").write_text(HTML_TEMPLATE)
    assert run_rollout() == ["written", "missing_template", "written", "no_schedule"]
    mtimes = get_modification_times(output)
    (templates / "golden.template.html").write_text("New /* INJECT_SCHEDULE_JSON */!")
    assert run_rollout() == ["unchanged", "missing_template", "written", "no_schedule"]
    assert list_rewritten_files(output, mtimes) == ["golden.html"]
    assert (
        read_output_files(output)["golden.html"]
        == b'New const JSON_SCHEDULE={"meetings": ["\\u003c", 1]} !'
    )
    invalidated_paths = collect_sorted_rows(
        SiteStore(spark, output).invalidations.read(), "path"
    )
    assert invalidated_paths == [("/empty.html",), ("/golden.html",), ("/golden.html",)]


def test_template_edit_is_detected_as_change(spark, tables, output, templates):
    write_input_tables(Path(tables), sheet_snapshots=[])
    for site_id in ("empty", "golden"):
        (templates / f"{site_id}.template.html").write_text(HTML_TEMPLATE)
    assert publish_changed_only(
        spark, tables, output, templates_dir=str(templates)
    ).isEmpty()
    (templates / "golden.template.html").write_text("New look")
    written_df = publish_changed_only(
        spark, tables, output, templates_dir=str(templates)
    )
    assert collect_sorted_rows(written_df, "path", "change") == [
        ("/golden.html", "changed"),
        ("/golden.json", "changed"),
    ]


def test_single_site_rebuild_does_not_modify_other_sites(spark, tables, output):
    publishing.rebuild_all(spark, tables, output)
    files = read_output_files(output)
    mtimes = get_modification_times(output)
    assert publishing.rebuild_all(spark, tables, output, site_id="long").count() == 2
    assert read_output_files(output) == files
    assert list_rewritten_files(output, mtimes) == ["long.html", "long.json"]
    report_tables = ("site_status", "rejected_listings", "manifest")
    assert [
        OverwriteTable(spark, output, name).read().count() for name in report_tables
    ] == [4, 1, 6]


@pytest.mark.parametrize(
    "faulty", [{"as_of": None}, {"input_dir": ""}, {"output_dir": ""}, {"site_id": "x"}]
)
def test_invalid_setting_raises_before_writing(spark, tables, output, faulty):
    with pytest.raises(SettingsError):
        publishing.rebuild_all(
            spark, **{"input_dir": tables, "output_dir": output, **faulty}
        )
    assert not Path(output).exists()


def test_failed_atomic_write_preserves_existing_file(tmp_path):
    def yield_chunk_then_fail():
        yield b"half"
        raise OSError("interrupted")

    (tmp_path / "staging").mkdir()
    (tmp_path / "a.json").write_bytes(b"old")
    with pytest.raises(OSError, match="interrupted"):
        storage.write_file_atomically(
            str(tmp_path / "a.json"),
            yield_chunk_then_fail(),
            str(tmp_path / "staging"),
            None,
        )
    assert read_output_files(str(tmp_path), "") == {"a.json": b"old"}


def test_task_retry_after_write_is_idempotent(spark, tables, output, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def flaky_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: fail_first_attempt(func(batches)), schema
        )

    expected_results = collect_sorted_rows(
        publishing.rebuild_all(spark, tables, output + "-calm")
    )
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    assert (
        collect_sorted_rows(publishing.rebuild_all(spark, tables, output))
        == expected_results
    )
    assert read_output_files(output) == read_output_files(output + "-calm")


def test_gzip_files_contain_document_as_single_member(spark, tables, output):
    write_input_tables(Path(tables), sites=[("a/b", None, "golden", None)])
    publishing.schedule_documents(spark, tables, output)
    documents = read_output_files(output, "documents")
    assert documents.pop("a%2Fb.json").decode() == GOLDEN_JSON

    Path(output, "packed").mkdir()
    Path(output, "packed", "long.json.gz").write_bytes(b"older")
    write_results = collect_sorted_rows(
        publishing.publish_gzip(spark, tables, output, folder="packed")
    )
    assert [result[0] for result in write_results] == [
        f"packed/{name}.gz" for name in documents
    ]
    for (path, _, _, size, sha256, compressed_size), document in zip(
        write_results, documents.values()
    ):
        gzip_bytes = Path(output, path).read_bytes()
        decompressor = zlib.decompressobj(wbits=31)
        assert (
            decompressor.decompress(gzip_bytes) == document
            and decompressor.eof
            and not decompressor.unused_data
        )
        assert (size, sha256) == (len(document), hashlib.sha256(document).hexdigest())
        assert compressed_size == len(gzip_bytes)


def test_template_marker_is_configurable(spark, tables, output):
    publishing.render_pages(spark, tables, output, rules=ScheduleRules(marker="html"))
    expected = HTML_TEMPLATE.replace("html", f"const JSON_SCHEDULE={GOLDEN_JSON}", 1)
    assert read_output_files(output, "pages")["golden.html"].decode() == expected


def test_programme_sessions_are_merged_with_weekly_meetings(spark, tables, output):
    start_times = {
        "Tied": "2024-01-23T01:00:00+01:00",
        "Undated": "TBA",
        "Past": "2021-11-18T12:00:00Z",
    }
    sessions = [
        {"title": title, "speaker": "Sam", "startTimestamp": start_time}
        for title, start_time in start_times.items()
    ]
    body = json.dumps(
        {
            "channels": [
                {"connectionDetails": {"zoomPassword": ""}, "sessions": sessions}
            ]
        }
    )
    write_input_tables(
        Path(tables), programmes=[(1, "long", "Fair", None, "circles", body)]
    )
    publishing.publish_with_programmes(spark, tables, output)
    assert read_output_files(output)["golden.json"].decode() == GOLDEN_JSON
    first, *weekly, tied, undated = json.loads(read_output_files(output)["long.json"])[
        "meetings"
    ]
    assert [meeting["name"] for meeting in weekly] == SPECIAL_CHAR_TITLES
    assert (tied["nextOccurrence"], undated["nextOccurrence"]) == (
        weekly[0]["nextOccurrence"],
        None,
    )
    assert first == {
        "name": "Fair: Past, with Sam",
        "nextOccurrence": "2021-11-18T12:00:00.000Z",
        "connectionDetails": {
            "platform": "zoom",
            "mustContactForConnectionInfo": False,
            "password": "",
        },
        "notes": "",
        "participantCount": "",
        "durationMinutes": 60,
        "metadata": {**weekly[0]["metadata"], "fellowship": "circles"},
    }


def test_upsert_preserves_other_files_and_is_idempotent(spark, tables, output):
    file_names = ("failed.html", "golden.json", "robots.txt", "../escape")
    write_input_tables(
        Path(tables),
        site_files=[
            (name, None, "old", parse_utc("2024-01-01T00:00")) for name in file_names
        ],
    )
    first_run_df = publish_artifacts(spark, tables, output)
    actions = dict(collect_sorted_rows(first_run_df, "file_name", "action"))
    files = read_output_files(output)
    assert [actions[name] for name in ("golden.html", *file_names[:2])] == [
        "inserted",
        "kept",
        "replaced",
    ]
    assert (files["failed.html"], files["golden.json"].decode()) == (
        b"old",
        GOLDEN_JSON,
    )
    assert not Path(output, "escape").exists()
    second_run_df = publish_artifacts(spark, tables, output)
    assert collect_sorted_rows(second_run_df.drop("action")) == collect_sorted_rows(
        first_run_df.drop("action")
    )
    assert read_output_files(output) == files


def test_resume_completes_interrupted_run_and_is_idempotent(spark, tables, output):
    write_input_tables(
        Path(tables),
        site_files=[("empty.html", None, "older copy", parse_utc("2024-01-01T00:00"))],
    )
    Path(output, "public").mkdir(parents=True)
    for name in ("empty.html", "empty.json", "golden.html"):
        Path(output, "public", name).write_text("written before the stop")
    mtimes = get_modification_times(output)
    actions = collect_sorted_rows(
        resume_publish(spark, tables, output, run_start=DEFAULT_AS_OF),
        "site_id",
        "action",
    )
    assert [action for _, action in actions] == [
        "skipped",
        "failed",
        "republished",
        "republished",
    ]
    assert list_rewritten_files(output, mtimes) == PUBLISHED_FILES[2:]
    assert read_output_files(output)["golden.json"].decode() == GOLDEN_JSON

    mtimes = get_modification_times(output)
    paths = sorted(Path(output).rglob("*"))
    resume_publish(spark, tables, output, run_start=DEFAULT_AS_OF)
    assert not list_rewritten_files(output, mtimes)
    assert sorted(Path(output).rglob("*")) == paths


def test_incremental_publish_writes_only_changed_sites_and_retries_interrupted_run(
    spark, tables, output, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("stopped")

    write_input_tables(Path(tables), sheet_snapshots=[])
    assert publish_changed_only(spark, tables, output).isEmpty()
    mtimes = get_modification_times(output)
    saved_at = parse_utc("2024-01-18T00:00")
    write_input_tables(
        Path(tables),
        sheet_snapshots=[
            (1, "empty", saved_at, saved_at, None, make_grid(make_listing()))
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SiteStore, "invalidate", raise_os_error)
        publish_changed_only(spark, tables, output)

    expected_paths = [("/empty.html",), ("/empty.json",)]
    assert (
        collect_sorted_rows(publish_changed_only(spark, tables, output), "path")
        == expected_paths
    )
    assert list_rewritten_files(output, mtimes) == ["empty.html", "empty.json"]
    mtimes = get_modification_times(output)
    assert publish_changed_only(spark, tables, output).isEmpty()
    assert not list_rewritten_files(output, mtimes)
    assert (
        collect_sorted_rows(SiteStore(spark, output).invalidations.read(), "path")
        == expected_paths
    )
