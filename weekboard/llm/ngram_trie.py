"""A single-file trie of word ids, with a quantised weight at every node.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(2017). Each level stores its nodes, sorted by parent and then word, as two Elias-Fano sequences. The
*pointers* give the offset of each parent's children. The *words* are made monotone by adding the previous
parent's last value to each id, so a child is found by a successor search relative to its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from weekboard import storage
from weekboard.llm import elias_fano
from weekboard.llm.elias_fano import EliasFano
from weekboard.llm.words import find_run_offsets, sizes_to_offsets

NOT_FOUND = -1

_SECTIONS_PER_LEVEL = 4


def quantise(weights: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantise weights into equal-width bins, returning their codes and a codebook of bin means."""
    num_bins = 1 << bits
    low, high = (weights.min(), weights.max()) if len(weights) else (0, 0)
    codes = np.minimum(
        (weights - low) * (num_bins / (high - low or 1)), num_bins - 1
    ).astype(_code_dtype(num_bins))
    bin_counts = np.bincount(codes, minlength=num_bins)
    return codes, (
        np.bincount(codes, weights, num_bins) / np.maximum(bin_counts, 1)
    ).astype("<f4")


def _code_dtype(num_bins: int) -> np.dtype:
    return np.min_scalar_type(num_bins - 1).newbyteorder("<")


def encode_level(
    pointers: np.ndarray, word_ids: np.ndarray, weights: np.ndarray, bits: int
) -> list[bytes]:
    """Encode a level's sections, given each parent's child offset and word ids ascending within each parent."""
    deltas = word_ids + 1
    has_previous_sibling = np.ones(len(word_ids) + 1, bool)
    has_previous_sibling[pointers] = False
    deltas[1:] -= deltas[:-1] * has_previous_sibling[1:-1]
    sequences = [
        elias_fano.encode(pointers),
        elias_fano.encode(sizes_to_offsets(deltas)),
    ]
    return [*sequences, *(array.tobytes() for array in quantise(weights, bits))]


def serialize_sections(sections: Sequence[bytes]) -> Iterator[bytes]:
    """Yield a header with the section count and sizes, then each section padded to a multiple of eight bytes."""
    yield np.array([len(sections), *map(len, sections)], "<i8").tobytes()
    for section in sections:
        yield section + bytes(-len(section) % 8)


class TrieLevel:
    """One level of a memory-mapped trie. Nodes are identified by their index in the level."""

    def __init__(self, sections: Sequence[np.ndarray]) -> None:
        pointers, words, codes, codebook = sections
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self._codebook = codebook.view("<f4")
        self._codes = codes.view(_code_dtype(len(self._codebook)))

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Look up the child node for each (parent, word id) pair.

        The result is ``NOT_FOUND`` where either input is ``NOT_FOUND`` or no such child exists.
        Consecutive duplicates are looked up only once, so sorted queries are fastest.
        """
        query_offsets = find_run_offsets(parents, word_ids)
        valid_runs = np.flatnonzero(
            np.minimum(parents, word_ids)[query_offsets[:-1]] != NOT_FOUND
        )
        parents, word_ids = (
            parents[query_offsets[valid_runs]],
            word_ids[query_offsets[valid_runs]],
        )
        parent_offsets = find_run_offsets(parents)
        start, stop = (
            self._pointers[parents[parent_offsets[:-1]] + step] for step in (0, 1)
        )
        base, stop = (
            np.repeat(array, np.diff(parent_offsets))
            for array in (self._words[start], stop)
        )
        position, is_equal = self._words.successor(base + word_ids + 1)
        child_nodes = np.full(len(query_offsets) - 1, NOT_FOUND)
        child_nodes[valid_runs] = np.where(
            is_equal & (position <= stop), position - 1, NOT_FOUND
        )
        return np.repeat(child_nodes, np.diff(query_offsets))

    def weights(self, nodes: np.ndarray) -> np.ndarray:
        """Return the weight of each node, or 0 for ``NOT_FOUND``."""
        weights = np.zeros(len(nodes))
        is_present = nodes != NOT_FOUND
        weights[is_present] = self._codebook[self._codes[nodes[is_present]]]
        return weights


def mmap_trie(path: str, depth: int) -> tuple[list[TrieLevel], list[np.ndarray]]:
    """Memory-map a trie file, returning its first ``depth`` levels and any remaining sections as bytes."""
    buffer = np.frombuffer(storage.memory_map_file(path), np.uint8)
    num_sections = int(buffer[:8].view("<i8")[0])
    sizes = buffer[8 : 8 + 8 * num_sections].view("<i8")
    starts = 8 + 8 * num_sections + sizes_to_offsets(sizes + -sizes % 8)
    sections = [buffer[start : start + size] for start, size in zip(starts, sizes)]
    level_starts = range(0, depth * _SECTIONS_PER_LEVEL, _SECTIONS_PER_LEVEL)
    return [
        TrieLevel(sections[i : i + _SECTIONS_PER_LEVEL]) for i in level_starts
    ], sections[level_starts.stop :]
