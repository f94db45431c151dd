"""Incremental secret scanning that scans each distinct text only once per rule version.

Every version of every path is keyed by the SHA-256 of its content, the ``blob`` column. A cache table
records which rule versions have scanned each blob and what they found. A run scans only the (blob,
rule version) pairs missing from the cache, and joins the findings back to all rows. The cache stores
offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekboard import storage
from weekboard.llm.corpus import content_hash, whole_text
from weekboard.llm.words import release_memory
from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.settings import require_positive
from weekboard.shipping import ship_package
from weekboard.sinks.tables import AppendOnlyTable

_SPAN_TYPE = pa.struct(
    [("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_LEDGER_ENTRY_SCHEMA = pa.schema(
    [
        ("blob", pa.binary()),
        ("rules", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting secrets.

    Each leftmost, non-overlapping match is a finding if its capture ``group`` has at least ``min_length``
    characters. The reported span covers the group, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) code point offsets of each secret, with ``end`` exclusive."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})",
        group=1,
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
)
# Reports include the assigned name in an assignment's span, whereas redaction masks only the value.
FULL_MATCH_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


def _scan_batches(
    rules: dict[str, SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_spans(text: str, rule_versions: list[str]) -> list[tuple]:
        return [
            (version, *span)
            for version in rule_versions
            for span in rules[version].spans(text)
        ]

    for batch in batches:
        spans = [
            find_spans(text.as_py(), versions.as_py())
            for text, versions in zip(batch["text"], batch["rules"])
        ]
        yield pa.record_batch(
            [batch["blob"], batch["rules"], spans], schema=_LEDGER_ENTRY_SCHEMA
        )
    release_memory()


class SecretScanCache:
    """A cache of scan results stored in ``folder``. Entries for rule versions not in ``rules`` are ignored."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ) -> None:
        require_positive(rules=len(rules))
        ship_package(spark)
        self._rules = {rule.version: rule for rule in rules}
        self.entries = AppendOnlyTable(
            spark,
            folder,
            "secret_ledger",
            from_arrow_schema(_LEDGER_ENTRY_SCHEMA).toDDL(),
        )

    def scan(self, df: DataFrame) -> DataFrame:
        """Add a ``findings`` column to rows with a ``text``, such as all historical versions of all paths.

        Findings are (``kind``, ``start``, ``end``) in code points, sorted by start and then by rule
        order. Texts are scanned in full; null and empty texts have no findings. All rows are kept,
        including duplicates, regardless of their other columns. An existing ``findings`` column is
        replaced, and an empty input yields no rows. A run that is interrupted or has nothing new to
        scan leaves the cache unchanged.
        """
        blob_hash = content_hash(whole_text()).alias("blob")
        self._record(df.select(blob_hash, whole_text().alias("text")))
        keyed_rows = df.select(struct("*").alias("row"), blob_hash)
        joined = join_skewed(keyed_rows, staged(self._findings()), ["blob"], "left")
        input_columns = (
            col("row")[name].alias(name) for name in df.drop("findings").columns
        )
        return joined.select(
            *input_columns, coalesce("findings", array()).alias("findings")
        )

    def _record(self, blobs: DataFrame) -> None:
        if self.entries.exists():
            pending = self._due(blobs)
            if pending.isEmpty():
                return
            unscanned = join_skewed(blobs, pending, ["blob"]).dropDuplicates(["blob"])
        else:
            unscanned = blobs.dropDuplicates(["blob"]).withColumn(
                "rules", lit(list(self._rules))
            )
        scanned = unscanned.mapInArrow(
            partial(_scan_batches, self._rules), from_arrow_schema(_LEDGER_ENTRY_SCHEMA)
        )
        self.entries.append(scanned, storage.unique_name())

    def _due(self, blobs: DataFrame) -> DataFrame:
        """Return each ``blob`` that needs scanning with its pending ``rules``, using only content hashes.

        The result is materialised so that Spark knows its size. If little is new, previously scanned
        text is not shuffled.
        """
        cached = (
            self.entries.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        pending_rules = array_except(
            lit(list(self._rules)), coalesce("seen", array())
        ).alias("rules")
        blob_rules = (
            blobs.select("blob")
            .distinct()
            .join(cached, "blob", "left")
            .select("blob", pending_rules)
        )
        return staged(blob_rules.where(size("rules") > 0))

    def _findings(self) -> DataFrame:
        """Return one row per blob that has findings under the current rules."""
        kinds = lit([rule.kind for rule in self._rules.values()])

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["rank"])
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))
        return (
            self.entries.read()
            .select("blob", inline("spans"))
            .withColumn(
                "rank", array_position(lit(list(self._rules)), col("rule")).cast("int")
            )
            .where("rank > 0")
            .groupBy("blob")
            .agg(transform(sorted_spans, to_finding).alias("findings"))
        )


def _mask_findings(text: str, findings: list[dict], marker: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] > cursor or not parts:
            parts += [text[cursor : finding["start"]], marker]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])


def redact_text(marker: str = "[SECRET]") -> Column:
    """Return a scanned row's ``text`` with its ``findings`` replaced by ``marker``.

    Overlapping or adjacent findings share one marker. Text without findings is unchanged.
    """

    @arrow_udf("string")
    def mask(texts: pa.Array, findings: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [text and _mask_findings(text, spans, marker) for text, spans in rows],
            pa.string(),
        )

    return coalesce(mask(when(size("findings") > 0, whole_text()), "findings"), "text")
