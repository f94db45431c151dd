"""Test secret scanning against reference regexes, and the reuse of cached results across runs.

All passwords, keys and tokens in this module are fake.
"""

from __future__ import annotations

import hashlib
import re

from tests.llm.support import (
    write_corpus,
    sort_rows,
    make_edge_case_texts,
    generate_text,
    make_df,
    load_shared_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from weekboard.llm.queries import secret_ledger_scan
from weekboard.llm.secret_ledger import (
    BASE_RULES,
    SecretRule,
    SecretScanCache,
    redact_text,
)

HEX_DIGITS = "0123456789abcdef"
PRIVATE_KEY_HEADER = "-----BEGIN RSA PRIVATE KEY-----"
EDGE_CASE_TEXTS = [
    f"😀 Password = '{HEX_DIGITS}' and API_KEY:Zm9v+YmFy/YmF6==",
    "token=secret=short token=abcdefghijk \u017fecret=abcdefghijklmn to\u212aen=abcdefghijklmn",
    "secret=token =abcdefghijklmnop",
    f"AKIA{'A' * 13} AKIA{'B' * 14} xAKIAAKIA{'C' * 10} {HEX_DIGITS[:15]} {HEX_DIGITS.upper()} g{HEX_DIGITS * 3}g",
    generate_text(40_000) + f' passwd":"{HEX_DIGITS}',
]
FILE_VERSION_SCHEMA = "path STRING, revision INT, text STRING"


def reference_secret_report(doc_id: int | None, text: str) -> tuple:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ],
        "access": [
            m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
        ],
        "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16],
    }
    spans = sorted(
        ((kind, *span) for kind in spans_by_kind for span in spans_by_kind[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_report_matches_reference_regexes(spark, tmp_path):
    texts = [
        *load_shared_texts("sf0.01"),
        *make_edge_case_texts(),
        *enumerate(EDGE_CASE_TEXTS * 2, 5000),
    ]
    report_rows = collect_sorted_rows(
        secret_ledger_scan(spark, write_corpus(tmp_path, documents=texts))
    )
    assert report_rows == sort_rows(
        reference_secret_report(doc_id, text or "") for doc_id, text in texts
    )
    assert [row[-1] for row in report_rows if row[0] == 5000] == [
        "assign:2:30,hex:14:30,assign:36:60"
    ]


def test_assignment_spans_full_match_but_min_length_applies_to_value(spark, tmp_path):
    texts = [
        (1, f"é token='AKIA{'B' * 14}'"),
        (2, "password = 'elevenchars'"),
        (3, "Secret:twelve_chars"),
    ]
    report_df = secret_ledger_scan(spark, write_corpus(tmp_path, documents=texts))
    expected_spans = ["assign:2:27,access:9:27", "", "assign:0:19"]
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(expected_spans, 1)
    ]
    assert collect_sorted_rows(report_df, "doc_id", "spans", "base_sha256") == expected


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    def run_scan(
        rows: list[tuple], rules: tuple[SecretRule, ...]
    ) -> tuple[int, list[tuple]]:
        cache = SecretScanCache(spark, str(tmp_path), rules)
        scanned_df = cache.scan(make_df(spark, rows, FILE_VERSION_SCHEMA))
        pairs_df = cache.entries.read().selectExpr("blob", "explode(rules)")
        assert pairs_df.count() == pairs_df.distinct().count()
        return pairs_df.count(), collect_sorted_rows(
            scanned_df.selectExpr("path", "revision", "explode(findings.kind)")
        )

    history = [
        ("a.cfg", 1, f"id {HEX_DIGITS}"),
        ("a.cfg", 2, "id removed"),
        ("copy.cfg", 1, f"id {HEX_DIGITS}"),
    ]
    findings = [("a.cfg", 1, "hex"), ("copy.cfg", 1, "hex")]
    assert run_scan(history, BASE_RULES) == (6, findings)
    history += [("a.cfg", 3, f"id {HEX_DIGITS}"), ("b.cfg", 1, HEX_DIGITS * 2)]
    assert run_scan(history, BASE_RULES) == (
        9,
        sorted([*findings, ("a.cfg", 3, "hex"), ("b.cfg", 1, "hex")]),
    )
    assert run_scan(history, (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32,}"))) == (
        12,
        [("b.cfg", 1, "hex")],
    )
    assert run_scan(history[:3], BASE_RULES) == (12, findings)


def test_fully_cached_scan_writes_nothing(spark, tmp_path):
    cache = SecretScanCache(spark, str(tmp_path))
    df = make_df(spark, [(1, HEX_DIGITS), *make_edge_case_texts()])
    first_result = collect_sorted_rows(cache.scan(df))
    last_write = cache.entries.last()
    assert collect_sorted_rows(cache.scan(df)) == first_result
    assert cache.entries.last() == last_write


def test_extended_rules_and_redaction(spark, tmp_path):
    cases = {
        f"é token={HEX_DIGITS}-x, then {HEX_DIGITS}": "é token=[SECRET], then [SECRET]",
        f"{HEX_DIGITS} first": "[SECRET] first",
        "db://admin:hunter2@host.example:5432/x": "db://admin:[SECRET]@host.example:5432/x",
        f"Bearer eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 20};": "Bearer [SECRET];",
        f"{PRIVATE_KEY_HEADER}\n{'Zm9v' * 9}\n-----END": f"{PRIVATE_KEY_HEADER}[SECRET]-----END",
        "see https://host.example:8080/a@b": "see https://host.example:8080/a@b",
        "": "",
        None: None,
    }
    df = with_conflicting_columns(
        make_df(spark, list(enumerate(cases))), "blob findings row rules _route"
    )
    scanned_df = SecretScanCache(spark, str(tmp_path)).scan(df)
    assert dict(scanned_df.select("text", redact_text()).collect()) == cases
    assert collect_sorted_rows(
        scanned_df.select("blob", "row", "rules", "_route").distinct()
    ) == [("mine",) * 4]


def test_empty_table(spark, tmp_path):
    assert secret_ledger_scan(spark, write_corpus(tmp_path)).count() == 0
