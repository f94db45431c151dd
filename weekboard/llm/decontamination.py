"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalized the same way: A to Z are lowercased, and every
non-alphanumeric ASCII character is a word separator. The automaton holds every word n-gram of every
question and answer, so one pass over a document finds all matches. Documents are never shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, col, explode, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from weekboard.llm.corpus import whole_text
from weekboard.llm.words import release_memory
from weekboard.scratch import staged
from weekboard.settings import require_positive
from weekboard.shipping import ship_package

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_WINDOWS_PER_PASSAGE = 1_000

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]
)
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(_SPAN_TYPE)),
    ]
)

# (item ID, normalized passage) pairs taken from benchmark items.
_Passages = tuple[tuple[str | None, bytes], ...]


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _to_automaton_key(words: list[bytes]) -> str:
    """Join words into an automaton key, padded with spaces so that matches align with word boundaries."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _partition_benchmark(
    items: Iterable[Row], window: int, target_bytes: int
) -> Iterator[_Passages]:
    """Split the items' n-grams into chunks of about ``target_bytes``. A long item may span several chunks."""
    chunk, chunk_bytes = [], 0
    for item_id, text in items:
        words = _words(text.encode())
        for start in range(
            0, max(len(words) - window + 1, bool(words)), _WINDOWS_PER_PASSAGE
        ):
            if chunk_bytes >= target_bytes:
                yield tuple(chunk)
                chunk, chunk_bytes = [], 0
            passage = b" ".join(
                words[start : start + _WINDOWS_PER_PASSAGE + window - 1]
            )
            chunk.append((item_id, passage))
            chunk_bytes += len(passage)
    yield tuple(chunk)


class _OverlapScanner:
    def __init__(self, passages: _Passages, window: int) -> None:
        item_ids_by_ngram = defaultdict(set)
        for item_id, passage in passages:
            words = passage.split()
            for start in range(max(len(words) - window + 1, 1)):
                item_ids_by_ngram[_to_automaton_key(words[start : start + window])].add(
                    item_id
                )
        self._items = list(item_ids_by_ngram.values())
        self._sizes = np.array([key.count(" ") - 1 for key in item_ids_by_ngram])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, key in enumerate(item_ids_by_ngram):
            self._automaton.add_word(key, ngram_id)
        self._automaton.make_automaton()

    def overlap(self, text: bytes, previous_overlap: dict | None) -> dict:
        """Compute the text's overlap with these passages, merged with the result from earlier chunks."""
        words = _words(text)
        base_overlap = previous_overlap or {
            "n_words": len(words),
            "n_hit": 0,
            "item_ids": [],
            "spans": [],
        }
        matches = (
            list(self._automaton.iter(_to_automaton_key(words))) if self._items else []
        )
        if not matches:
            return base_overlap
        match_ends, ngram_ids = np.array(matches).T
        in_word = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != ord(
            " "
        )
        word_starts, word_ends = _find_true_runs(in_word)
        end_words = (
            np.searchsorted(np.cumsum(word_ends - word_starts + 1), match_ends) + 1
        )
        start_counts = np.bincount(
            end_words - self._sizes[ngram_ids], minlength=len(words) + 1
        )
        is_hit = (
            np.cumsum(start_counts - np.bincount(end_words, minlength=len(words) + 1))
            > 0
        )
        for span in base_overlap["spans"]:
            is_hit[span["first_word"] : span["end_word"]] = True
        span_starts, span_ends = _find_true_runs(is_hit)
        char_offsets = _byte_to_char_offsets(
            text, np.stack([word_starts[span_starts], word_ends[span_ends - 1]])
        )
        item_ids = set(base_overlap["item_ids"]).union(
            *(self._items[ngram_id] for ngram_id in np.unique(ngram_ids))
        )
        return {
            "n_words": len(words),
            "n_hit": int(is_hit.sum()),
            "item_ids": sorted(item_ids - {None}),
            "spans": [
                dict(zip(_SPAN_TYPE.names, span))
                for span in zip(span_starts, span_ends, *char_offsets)
            ],
        }


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _byte_to_char_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


@lru_cache(maxsize=1)
def _get_cached_scanner(passages: _Passages, window: int) -> _OverlapScanner:
    """Return a scanner cached per worker process, so that tasks reuse its automaton."""
    return _OverlapScanner(passages, window)


def _compute_overlap(
    broadcast_chunk: Broadcast, window: int, text: Column, previous_overlap: Column
) -> Column:
    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def scan(texts: pa.Array, overlaps: pa.Array) -> pa.Array:
        scanner = _get_cached_scanner(broadcast_chunk.value, window)
        release_memory()
        rows = zip(texts, overlaps.to_pylist())
        return pa.array(
            [scanner.overlap(doc_text.as_py(), overlap) for doc_text, overlap in rows],
            _OVERLAP_TYPE,
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a filter on its result.
    return scan.asNondeterministic()(text.cast("binary"), previous_overlap)


def find_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``overlap``: each ``text``'s n-gram matches with the benchmark ``fields``, such as question and answer.

    An n-gram is ``window`` consecutive words of a field, or the whole field if it is shorter. ``overlap``
    contains the document's word count (``n_words``), the number of words covered by a match (``n_hit``),
    the matching ``item_ids`` as sorted strings, and the ``spans`` of matched words. Each span has word
    indices as well as ``start`` and ``end`` offsets in code points of the original text.

    An automaton needs about 400 bytes of memory per byte of benchmark text. A benchmark larger than
    ``automaton_bytes`` is broadcast and scanned in chunks of that size, with the same result.

    Null and empty texts have no words, on either side, and long texts are not truncated. An item with a
    null ID still matches but is omitted from ``item_ids``; duplicate items count once. Every document row
    is kept, including duplicates, and an existing ``overlap`` column is replaced. An empty benchmark
    matches nothing.
    """
    scanned_df = _scan_documents(
        documents_df, benchmark_df, fields, window, automaton_bytes
    )
    input_cols = (
        col("row")[name].alias(name) for name in documents_df.drop("overlap").columns
    )
    return scanned_df.select(*input_cols, "overlap")


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Return the rows for which ``find_benchmark_passages`` finds no match, with all columns unchanged."""
    scanned_df = _scan_documents(
        documents_df, benchmark_df, fields, window, automaton_bytes
    )
    return scanned_df.where("overlap.n_hit = 0").select("row.*")


def _scan_documents(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    fields: Sequence[str],
    window: int,
    automaton_bytes: int,
) -> DataFrame:
    require_positive(window=window, automaton_bytes=automaton_bytes, fields=len(fields))
    spark = documents_df.sparkSession
    ship_package(spark)
    items_df = benchmark_df.select(
        col("item_id").cast("string"), explode(array(*map(whole_text, fields)))
    )
    chunks = _partition_benchmark(items_df.toLocalIterator(), window, automaton_bytes)
    null_overlap = lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
    scanned_df = documents_df.select(
        struct("*").alias("row"), null_overlap.alias("overlap")
    )
    for chunk_index, broadcast_chunk in enumerate(
        [spark.sparkContext.broadcast(chunk) for chunk in chunks]
    ):
        overlap = _compute_overlap(
            broadcast_chunk, window, whole_text("row.text"), col("overlap")
        )
        scanned_df = (staged(scanned_df) if chunk_index else scanned_df).withColumn(
            "overlap", overlap
        )
    return scanned_df
