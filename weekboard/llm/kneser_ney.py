"""Counting, smoothing and trie lookups for one shard of a trigram model.

Smoothing is interpolated modified Kneser-Ney (Chen and Goodman, 1998) down to an add-one unigram. The
trie maps a middle token to its contexts, which store log backoff weights, and each context to its words,
which store log probabilities. These are relative to the word's unigram probability, so a shard needs no
data about words it hasn't seen. The trigrams of a token that is split across shards are relative to their
bigrams, which other shards store. A text's score is therefore a sum of independent per-shard terms.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from weekboard.llm import elias_fano
from weekboard.llm.ngram_trie import (
    NOT_FOUND,
    encode_level,
    serialize_sections,
    mmap_trie,
)
from weekboard.llm.trigrams import ANY_WORD, BOUNDARY, Lexicon
from weekboard.llm.words import find_run_offsets, sizes_to_offsets

# Discounts are estimated from the number of n-grams that occur once, twice, and so on up to this count.
NUM_COUNTS_OF_COUNTS = 4

_EMPTY_LOOKUP_RESULTS = np.empty((3, 0), np.int64)


class _WordIdIndex:
    """Maps word codes to shard-local ids in code order: the shard's rare-word hashes, then all short codes."""

    def __init__(self, rare_hashes: np.ndarray, lexicon: Lexicon) -> None:
        self.rare = rare_hashes
        self.size = len(rare_hashes) + len(lexicon.counts)

    @classmethod
    def of(cls, columns: Sequence[np.ndarray], lexicon: Lexicon) -> _WordIdIndex:
        hashes = np.sort(np.concatenate([codes[codes < 0] for codes in columns]))
        return cls(hashes[find_run_offsets(hashes)[:-1]], lexicon)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        ids = codes.astype(np.int32) + len(self.rare)
        rare_rows = np.flatnonzero(codes < 0)
        rare_rows = rare_rows[np.argsort(codes[rare_rows])]
        positions = np.searchsorted(self.rare, codes[rare_rows])
        is_found = (
            self.rare.take(positions, mode="clip") == codes[rare_rows]
            if len(self.rare)
            else False
        )
        ids[rare_rows] = np.where(is_found, positions, NOT_FOUND)
        return ids

    def pair(self, first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
        """Return a composite key that sorts like ``(first, second)``. ``second`` must be a word id."""
        key = first * np.int64(self.size)
        key += second
        return key


def merge_counts(
    tables: list[Sequence[np.ndarray]], lexicon: Lexicon
) -> list[np.ndarray]:
    """Merge (middle, before, word, count) tables into one sorted table, summing counts. Clears ``tables``."""
    *trigram, counts = map(np.concatenate, zip(*tables))
    tables.clear()
    ids = _WordIdIndex.of(trigram, lexicon)
    key = ids.pair(ids(trigram[0]), ids(trigram[1]))
    if ids.size**3 >= 1 << 63:
        key = np.unique(key, return_inverse=True)[1]
    key = ids.pair(key, ids(trigram[2]))
    order = np.argsort(key)
    run_starts = find_run_offsets(key[order])[:-1]
    key = None
    counts, order = np.add.reduceat(counts[order], run_starts), order[run_starts]
    return [*(codes[order] for codes in trigram), counts]


def compute_counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many counts equal 1, 2, and so on up to ``NUM_COUNTS_OF_COUNTS``."""
    return np.array(
        [np.count_nonzero(counts == i + 1) for i in range(NUM_COUNTS_OF_COUNTS)]
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to half the count if data is too sparse."""
    counts = np.arange(1, NUM_COUNTS_OF_COUNTS)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        estimate = (
            counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
        )
    return np.where((estimate > 0) & (estimate < counts), estimate, counts / 2)


@dataclass(frozen=True, eq=False)
class SmoothingParams:
    """Bigram and trigram discounts, plus the total bigram count and discount of each split token."""

    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    split_totals: Mapping[int, tuple[int, float]]


class ShardCounts:
    """A shard's merged trigram counts and bigram continuation counts (distinct preceding tokens)."""

    def __init__(
        self,
        shard: int,
        merged: Sequence[np.ndarray],
        lexicon: Lexicon,
        lookup_results: np.ndarray = _EMPTY_LOOKUP_RESULTS,
    ) -> None:
        """``lookup_results`` holds the middle, word and global count of all ``questions`` for this shard."""
        *trigram, counts = merged
        self._shard, self._lexicon = shard, lexicon
        self._count = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        self._ids = ids = _WordIdIndex.of([*trigram, lookup_results[1]], lexicon)
        self._middle, self._before, self._word = map(ids, trigram)
        unigrams = lookup_results[:, lookup_results[0] == ANY_WORD]
        bigrams = lookup_results[:, lookup_results[0] != ANY_WORD]
        resolved = ids.pair(ids(bigrams[0]), ids(bigrams[1]))
        # Add one bigram per split token, observed or not, so that this shard stores the token's backoff weight.
        placeholders = ids.pair(
            ids(lexicon.split_over(shard)), len(ids.rare) + BOUNDARY
        )
        keys, inverse = _unique_with_inverse(
            np.concatenate([ids.pair(self._middle, self._word), resolved, placeholders])
        )
        self._bigrams = [
            column.astype(np.int32) for column in np.divmod(keys, ids.size)
        ]
        self._bigram_of, resolved, _ = np.split(
            inverse, np.cumsum([len(self._word), len(resolved)])
        )
        self._contexts = np.bincount(self._bigram_of, minlength=len(keys))
        self._contexts[resolved] = bigrams[2]
        self._word_counts = np.append(np.zeros_like(ids.rare), lexicon.counts)
        self._word_counts[ids(unigrams[1])] = unigrams[2]
        self._is_split = lexicon.is_split(self._bigrams[0] - len(ids.rare))

    def frequencies(self) -> np.ndarray:
        """Return the counts of counts for this shard's unsplit bigrams, followed by those for its trigrams."""
        return np.append(
            compute_counts_of_counts(self._contexts[~self._is_split]),
            compute_counts_of_counts(self._count),
        )

    def questions(self) -> np.ndarray:
        """Return lookup requests for the n-grams whose global counts depend on other shards.

        Each request is (requesting shard, home shard, middle, word, local count). Bigrams of split tokens
        carry the home shard that serves them during scoring. Words without a short code use ``ANY_WORD``
        as the middle, and are also requested for the home shards that need them.
        """
        codes = np.append(self._ids.rare, np.arange(len(self._lexicon.counts)))
        middle, word = (codes[word_ids] for word_ids in self._bigrams)
        rare_words = _WordIdIndex.of([word], self._lexicon).rare
        is_partial = self._is_split & (self._contexts > 0)
        middle = middle[is_partial]
        word = word[is_partial]
        counts = self._contexts[is_partial]
        home_shards = self._lexicon.bigram_shards(middle, word).astype(np.int64)
        requests = [
            (self._shard, home_shards, middle, word, counts),
            (self._shard, 0, ANY_WORD, rare_words, 0),
            (home_shards[word < 0], 0, ANY_WORD, word[word < 0], 0),
        ]
        return np.hstack([np.broadcast_arrays(*columns) for columns in requests])

    def trie(self, smoothing: SmoothingParams, bits: int) -> Iterator[bytes]:
        """Serialize the shard's trie, with weights quantized to ``bits`` bits."""
        offsets = find_run_offsets(self._bigrams[0]), find_run_offsets(
            self._middle, self._before
        )
        backoffs, log_ratios = self._weights(*offsets, smoothing)
        pointers, before, slots = self._context_nodes(
            *(run_offsets[:-1] for run_offsets in offsets)
        )
        sections = encode_level(
            pointers, before, _insert_at_slots(*backoffs, slots), bits
        )
        pointers = sizes_to_offsets(_insert_at_slots(*map(np.diff, offsets), slots))
        slots = np.repeat(offsets[1][slots], np.diff(offsets[0]))
        words = _insert_at_slots(self._bigrams[1], self._word, slots)
        sections += encode_level(
            pointers, words, _insert_at_slots(*log_ratios, slots), bits
        )
        return serialize_sections(
            [*sections, self._ids.rare.astype("<i8").tobytes(), self._rare_counts()]
        )

    def _context_nodes(
        self, bigram_starts: np.ndarray, trigram_starts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the trie's context level and the bigram contexts' slots among the sorted trigram contexts."""
        ids = self._ids
        bigram_contexts = ids.pair(
            self._bigrams[0][bigram_starts], len(ids.rare) + ANY_WORD
        )
        trigram_contexts = ids.pair(
            self._middle[trigram_starts], self._before[trigram_starts]
        )
        slots = np.searchsorted(trigram_contexts, bigram_contexts)
        middle, before = np.divmod(
            _insert_at_slots(bigram_contexts, trigram_contexts, slots), ids.size
        )
        return [
            sizes_to_offsets(np.bincount(middle, minlength=ids.size)),
            before.astype(np.int32),
            slots,
        ]

    def _rare_counts(self) -> bytes:
        """Encode rare-token counts. Each occurrence is the middle of one trigram, and all are in one shard."""
        rare_rows = slice(np.searchsorted(self._middle, len(self._ids.rare)))
        counts = np.bincount(
            self._middle[rare_rows], self._count[rare_rows], len(self._ids.rare)
        )
        return elias_fano.encode(sizes_to_offsets(counts.astype(np.int64)))

    def _weights(
        self,
        bigram_offsets: np.ndarray,
        trigram_offsets: np.ndarray,
        smoothing: SmoothingParams,
    ) -> list[list]:
        """Return the log backoff weights and the log probability ratios, each for bigrams and trigrams."""
        middle, word = self._bigrams
        unigram_probs = self._lexicon.unigram(self._word_counts).astype(np.float32)[
            word
        ]
        discounted, sums = _apply_discounts(
            self._contexts, bigram_offsets, smoothing.bigram_discounts
        )
        for context in np.flatnonzero(self._is_split[bigram_offsets[:-1]]):
            sums[:, context] = smoothing.split_totals[
                middle[bigram_offsets[context]] - len(self._ids.rare)
            ]
        bigram_probs, bigram_backoff = _interpolate_probabilities(
            discounted, sums, bigram_offsets, unigram_probs
        )

        discounted, sums = _apply_discounts(
            self._count, trigram_offsets, smoothing.trigram_discounts
        )
        trigram_probs, trigram_backoff = _interpolate_probabilities(
            discounted, sums, trigram_offsets, bigram_probs[self._bigram_of]
        )
        trigram_probs /= np.where(self._is_split, bigram_probs, unigram_probs)[
            self._bigram_of
        ]
        weights = (bigram_backoff, trigram_backoff), (
            bigram_probs / unigram_probs,
            trigram_probs,
        )
        return [list(map(np.log10, by_order)) for by_order in weights]


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index among them. Sorts ``keys`` in place."""
    order = np.argsort(keys)
    inverse = np.empty(len(keys), np.int32)
    keys.sort()
    offsets = find_run_offsets(keys)
    inverse[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return keys[offsets[:-1]], inverse


def _insert_at_slots(
    values: np.ndarray, target: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    return np.insert(target, slots, values)


def _apply_discounts(
    counts: np.ndarray, offsets: np.ndarray, discounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted counts, and the per-context sums of the original counts and of their discounts."""
    ngram_discounts = np.append(0, discounts).astype(np.float32)[
        np.minimum(counts, len(discounts))
    ]
    counts = counts.astype(np.float32)
    return counts - ngram_discounts, np.array(
        [np.add.reduceat(values, offsets[:-1]) for values in (counts, ngram_discounts)]
    )


def _interpolate_probabilities(
    discounted: np.ndarray,
    sums: np.ndarray,
    offsets: np.ndarray,
    lower_order_probs: np.ndarray,
) -> list[np.ndarray]:
    """Return each n-gram's interpolated probability and each context's backoff weight."""
    total, discount_mass = np.repeat(sums, np.diff(offsets), axis=1)
    return [(discounted + discount_mass * lower_order_probs) / total, sums[1] / sums[0]]


class ShardModel:
    """A shard's memory-mapped trie."""

    def __init__(self, location: str, lexicon: Lexicon) -> None:
        (self._contexts, self._words), (rare_hashes, rare_counts) = mmap_trie(
            location, 2
        )
        self._lexicon = lexicon
        self._ids = _WordIdIndex(rare_hashes.view("<i8"), lexicon)
        self._rare_counts = elias_fano.EliasFano(rare_counts)

    def look_up(self, *trigram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per n-gram, the middle token's count if rare and the term added to the word's log10 unigram."""
        middle, before, word = map(self._ids, trigram)
        log_ratios, is_seen = self._step(middle, before, word)
        backoff_rows = np.flatnonzero(~is_seen & ~self._lexicon.is_split(trigram[0]))
        any_word = self._ids(np.full(len(backoff_rows), ANY_WORD))
        log_ratios[backoff_rows] += self._step(
            middle[backoff_rows], any_word, word[backoff_rows]
        )[0]
        counts = np.zeros(len(middle), np.int64)
        rare_rows = np.flatnonzero((trigram[0] < 0) & (middle != NOT_FOUND))
        counts[rare_rows] = (
            self._rare_counts[middle[rare_rows] + 1]
            - self._rare_counts[middle[rare_rows]]
        )
        return counts, log_ratios

    def _step(
        self, middle: np.ndarray, before: np.ndarray, word: np.ndarray
    ) -> list[np.ndarray]:
        """Return each word's weight in its context (the backoff weight if unseen) and whether it was seen."""
        context = self._contexts.children(middle, before)
        node = self._words.children(context, word)
        is_seen = node != NOT_FOUND
        backoff = self._contexts.weights(np.where(is_seen, NOT_FOUND, context))
        return [self._words.weights(node) + backoff, is_seen]
