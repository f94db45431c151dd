"""Vectorised word and word n-gram helpers that operate on flat arrays, for use inside tasks."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
ROW_BYTES = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32
_TRIM_HEAP = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None
)


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers outlive their tasks, and their allocators would otherwise hold memory the executor needs.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM_HEAP:
        _TRIM_HEAP(0)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, each ending with the row that brings ``column`` to at least ``limit`` bytes."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch[start:stop])
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], limit
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to their start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the offsets of consecutive runs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal rows in sorted columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash of each word, and the per-text offsets.

    Words are hashed directly from the buffer, eight bytes at a time, so only the longest are handled one by one.
    """
    padded = pc.binary_join_element_wise("", texts.cast(pa.string()), "", " " * 8)
    _, text_offsets, data = padded.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int32, len(padded) + 1)
    data = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    hashes = sizes.view(np.uint64) * _GOLDEN_RATIO
    rows = slice(None)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        mixed = hashes[rows] ^ uint64_view[starts[rows] + offset] & _MASKS.take(
            sizes[rows] - offset, mode="clip"
        )
        for _ in range(2):
            mixed *= _GOLDEN_RATIO
            mixed ^= mixed >> 32
        hashes[rows] = mixed
        rows = np.flatnonzero(sizes > offset + 8)
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + sizes[row]]
        )
    return hashes, np.searchsorted(starts, text_offsets)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Text ``i`` consists of the words ``distinct[index[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        encoded = words.dictionary_encode()
        index = np.delete(encoded.indices.to_numpy(), empty_indices)
        return cls(
            encoded.dictionary, index, offsets - np.searchsorted(empty_indices, offsets)
        )


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine the word hashes of one or more texts into n-gram hashes, and return them with per-text offsets.

    A text with fewer than ``n`` words, including an empty one, is padded to a single n-gram.
    """
    sizes = np.diff(offsets)
    pad_sizes = np.maximum(n - sizes, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], pad_sizes), 0)
    ngrams = np.full(len(padded) - n + 1, n, np.uint64)
    for i in range(n):
        ngrams += padded[i : i + len(ngrams)]
        ngrams *= _GOLDEN_RATIO
    cross_text_indices = sizes_to_offsets(sizes + pad_sizes)[1:-1, None] - np.arange(
        1, n
    )
    return np.delete(ngrams, cross_text_indices.ravel()), sizes_to_offsets(
        sizes + pad_sizes - n + 1
    )
