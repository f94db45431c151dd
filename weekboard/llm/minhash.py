"""Task-side computations for the Jaccard join: MinHash LSH band keys and exact similarities for a tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekboard.llm.words import (
    DictionaryEncodedWords,
    hash_strings,
    hash_ngrams,
    offsets_to_run_ids,
    find_run_offsets,
)
from weekboard.settings import SettingsError, require_positive

_COLUMNS_PER_PRODUCT = 4_096


def _random_odd_integers(count: int) -> np.ndarray:
    """Return random odd 64-bit integers, seeded so that every process gets the same values."""
    return np.random.PCG64(0).random_raw(count) | 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH recall settings for near-duplicate detection.

    Attributes:
        words: N-gram length in words. Words are lowercased and split on ASCII whitespace. A
            shorter text, even an empty one, counts as a single n-gram.
        threshold: Minimum Jaccard similarity between n-gram sets for two texts to match.
        recall: Minimum probability that a pair exactly at the threshold shares a band. The
            probability rises steeply for more similar pairs.
        max_hashes: Maximum number of MinHash values per text.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 320

    def __post_init__(self) -> None:
        require_positive(words=self.words)
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise SettingsError("threshold must be in (0, 1] and recall in (0, 1)")
        if self._bands_for(1) > self.max_hashes:
            raise SettingsError(
                f"this recall needs max_hashes of {self._bands_for(1)} or more"
            )

    def _bands_for(self, rows_per_band: int) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(self.threshold**rows_per_band))
        )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The (bands, rows per band) with the longest bands that meet the recall, to minimise false positives."""
        rows_per_band = 1
        while (rows_per_band + 1) * self._bands_for(
            rows_per_band + 1
        ) <= self.max_hashes:
            rows_per_band += 1
        return self._bands_for(rows_per_band), rows_per_band

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all n-grams, and each text's offset into that array."""
        words = DictionaryEncodedWords.of(texts)
        word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.index]
        return hash_ngrams(word_hashes, words.offsets, self.words)

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text, containing a hash of each band of its MinHash signature."""
        num_bands, rows_per_band = self.banding
        ngram_hashes, offsets = self.ngrams(texts)
        values = (ngram_hashes >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        keys = np.zeros((num_bands, len(texts)), np.uint64)
        for i, multiplier in enumerate(_random_odd_integers(num_bands * rows_per_band)):
            np.multiply(values, multiplier.astype(np.uint32), out=permuted)
            keys[i // rows_per_band] += (
                np.minimum.reduceat(permuted, offsets[:-1]) * multiplier
            )
        return keys.T.view(np.int64)

    def links(self, texts: pa.Array, left: slice, right: slice) -> np.ndarray:
        """Return a boolean matrix of the ``left`` by ``right`` text pairs that meet the Jaccard threshold."""
        intersections, sizes = self._overlaps(texts, left, right)
        return (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= self.threshold
        )

    def near_pivot(self, texts: pa.Array, mutually: bool) -> np.ndarray:
        """Return a mask over ``texts[1:]`` of the texts that match the pivot, ``texts[0]``.

        With ``mutually``, the selected texts are also guaranteed to match one another. Two texts that
        lack ``a`` and ``b`` of the pivot's ``p`` n-grams, and add ``c`` and ``d``, have a similarity of
        at least ``(p - a - b) / (p + c + d)``. Texts that still meet the threshold with their
        differences doubled therefore all match, with no pairwise comparison needed.
        """
        intersections, sizes = self._overlaps(texts, slice(0, 1), slice(1, None))
        missing = sizes[0] - intersections[0]
        extra = sizes[1:] - intersections[0]
        factor = 2 if mutually else 1
        return (sizes[0] - factor * missing) / (
            sizes[0] + factor * extra
        ) >= self.threshold

    def _overlaps(
        self, texts: pa.Array, left: slice, right: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``left`` by ``right`` intersection sizes, and each text's distinct n-gram count."""
        ngram_hashes, offsets = self.ngrams(texts)
        order = np.argsort(ngram_hashes, kind="stable")
        ngram_hashes = ngram_hashes[order]
        text_ids = offsets_to_run_ids(offsets)[order]
        unique_indices = find_run_offsets(ngram_hashes, text_ids)[:-1]
        ngram_hashes = ngram_hashes[unique_indices]
        text_ids = text_ids[unique_indices]
        sizes = np.bincount(text_ids)
        return (
            _compute_intersection_sizes(
                find_run_offsets(ngram_hashes), text_ids, sizes, left, right
            ),
            sizes,
        )


def _compute_intersection_sizes(
    offsets: np.ndarray,
    text_ids: np.ndarray,
    sizes: np.ndarray,
    left: slice,
    right: slice,
) -> np.ndarray:
    """Count the n-grams shared by each pair of texts, given an inverted index from n-gram to text ids.

    N-grams with identical posting lists, such as those of a common passage, collapse into one weighted
    column of a binary matrix, and n-grams found in only one text are dropped. This keeps the product
    of the matrix with its transpose cheap.
    """
    is_shared = np.diff(offsets) > 1
    posting_hashes = np.add.reduceat(
        _random_odd_integers(len(sizes))[text_ids], offsets[:-1]
    )[is_shared]
    _, first_indices, counts = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )
    exact_dtype = np.float32 if sizes.max() < 1 << 24 else np.float64
    weights = np.zeros(len(is_shared), exact_dtype)
    weights[np.flatnonzero(is_shared)[first_indices]] = counts
    is_column = weights > 0
    ngram_ids = offsets_to_run_ids(offsets)
    rows = text_ids[is_column[ngram_ids]]
    columns = (np.cumsum(is_column) - 1)[ngram_ids[is_column[ngram_ids]]]
    weights = weights[is_column]
    intersections = np.zeros((len(sizes[left]), len(sizes[right])), exact_dtype)
    for start in range(0, len(weights), _COLUMNS_PER_PRODUCT):
        block_weights = weights[start : start + _COLUMNS_PER_PRODUCT]
        entries = slice(*np.searchsorted(columns, [start, start + len(block_weights)]))
        matrix = np.zeros((len(sizes), len(block_weights)), exact_dtype)
        matrix[rows[entries], columns[entries] - start] = 1
        intersections += (matrix[left] * block_weights) @ matrix[right].T
    return intersections.astype(np.int64)
