"""Extract trigrams from texts inside a task, and serialise them into one payload per model shard.

A trigram is (``middle``, ``before``, ``word``), where ``word`` is a token, ``middle`` precedes it, and
``before`` precedes ``middle``. The shard key is the middle token, which co-locates a trigram, its
context and their back-offs. A middle token frequent enough to skew its shard is *split*: its trigrams
are salted by ``before``, and its bigrams, stored with ``ANY_WORD`` as ``before``, by ``word``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from weekboard.llm.words import (
    hash_words,
    offsets_to_run_ids,
    find_run_offsets,
    sizes_to_offsets,
)

# Sentinel codes: the start or end of a text, and a wildcard for the token dropped from a back-off context.
BOUNDARY, ANY_WORD = 0, 1

_FIRST_WORD_CODE = 2
_BYTE_PLANES = 3
_ESCAPE_CODE = (1 << 8 * _BYTE_PLANES) - 1
_END_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a negative 64-bit hash of each ASCII-lowercased word, and the per-text offsets."""
    hashes, offsets = hash_words(pc.ascii_lower(texts))
    hashes |= 1 << 63
    return hashes.view(np.int64), offsets


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Training token statistics shared by all tasks. Its size is bounded regardless of corpus size.

    The most frequent words use their rank as a short code, which keeps payloads small. Any other word
    uses its hash as its code. This only affects encoding: the model treats both kinds alike.

    Attributes:
        hashes: The hashes of the words that have short codes, most frequent first.
        counts: The number of occurrences of each short code.
        tokens: The number of training tokens.
        types: The number of distinct training tokens.
        shards: The number of model shards.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    shards: int

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities for these counts; unknown tokens share one extra type."""
        return (counts + 1) / (self.tokens + self.types + 1)

    def short_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the counts of tokens with short codes, and 0 for others, whose counts only their shards hold."""
        return self.counts[np.where(codes < 0, ANY_WORD, codes)]

    def is_split(self, middle_codes: np.ndarray) -> np.ndarray:
        """Return whether each token is a hot key whose contexts are salted across several shards."""
        return 2 * self.short_counts(middle_codes) > self._share

    def split_over(self, shard: int) -> np.ndarray:
        """Return the split tokens whose ranges overlap a shard."""
        first, last = (
            np.searchsorted(
                self._starts, np.array([shard, shard + 1]) * self._share, "right"
            )
            - 1
        )
        codes = np.arange(first, min(last + 1, len(self.counts)))
        return codes[self.is_split(codes)]

    def bigram_shards(self, middle: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the shard in which each bigram is looked up."""
        return self._shards(
            np.append(middle, word), *np.arange(2 * len(middle)).reshape(2, -1)
        )

    def route(
        self, texts: pa.Array, with_bigrams: bool = False
    ) -> Iterator[tuple[int, list[np.ndarray]]]:
        """Yield each shard with its sorted trigrams, as middle, before, word and text index columns.

        ``with_bigrams`` adds the bigrams of split tokens, which are not co-located with their trigrams.
        """
        hashes, offsets = tokenize_texts(texts)
        index, hashes = pd.factorize(hashes, size_hint=len(hashes) // 8)
        ranks = self._ranks.get_indexer(hashes)
        codes = np.append(
            np.where(ranks < 0, hashes, ranks + _FIRST_WORD_CODE), [BOUNDARY, ANY_WORD]
        )
        codes, local_ids = np.unique(codes, return_inverse=True)
        boundary, any_word = local_ids[-2:].tolist()
        word = np.insert(local_ids.astype(np.int32)[index], offsets[1:], boundary)
        middle = np.roll(word, 1)
        before = np.where(middle == boundary, boundary, np.roll(word, 2))
        text_ids = offsets_to_run_ids(offsets + np.arange(len(offsets))).astype(
            np.int32
        )
        if with_bigrams:
            split_rows = np.flatnonzero(self.is_split(codes)[middle])
            middle, word, text_ids = (
                np.append(col, col[split_rows]) for col in (middle, word, text_ids)
            )
            before = np.append(before, np.full(len(split_rows), any_word, before.dtype))
        shard = self._shards(codes, middle, np.where(before == any_word, word, before))
        order = np.argsort(
            (middle.astype(np.int64) * len(codes) + before) * len(codes) + word
        )
        order = order[np.argsort(shard[order], kind="stable")]
        for rows in np.split(order, find_run_offsets(shard[order])[1:-1]):
            yield int(shard[rows[0]]), [
                *(codes[col[rows]] for col in (middle, before, word)),
                text_ids[rows],
            ]

    def _shards(
        self, codes: np.ndarray, middle: np.ndarray, salt_indices: np.ndarray
    ) -> np.ndarray:
        """Assign shards by dividing the cumulative counts of the frequent tokens into equal ranges.

        A split token is salted across its own interval of the cumulative counts. Rare tokens are hashed
        across the full range.
        """
        short_codes = np.maximum(codes, 0)
        salt = (pd.util.hash_array(codes) >> 1).view(np.int64)
        start = np.where(
            codes < 0, salt % (self._share * self.shards), self._starts[short_codes]
        )
        shard = (start // self._share).astype(np.min_scalar_type(self.shards))[middle]
        salted_rows = np.flatnonzero(self.is_split(codes)[middle])
        middle = middle[salted_rows]
        salt = salt[salt_indices[salted_rows]]
        shard[salted_rows] = (
            start[middle] + salt % self.counts[short_codes[middle]]
        ) // self._share
        return shard

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.hashes)

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    @cached_property
    def _share(self) -> int:
        return int(self._starts[-1]) // self.shards + 1


def pack(sorted_column: np.ndarray, *other_columns: np.ndarray) -> bytes:
    """Compress columns of mostly small integers by byte plane, delta-encoding the sorted first column."""
    columns = [np.diff(sorted_column, prepend=0), *other_columns]
    values = np.concatenate(columns, dtype="<i8")
    is_wide = values.view("<u8") >= _ESCAPE_CODE
    narrow = values.astype(np.uint32)
    values = values[is_wide]
    narrow[is_wide] = _ESCAPE_CODE
    sizes = np.array([len(columns), *map(len, columns)], "<i8")
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [
        sizes,
        *((narrow >> 8 * plane).astype(np.uint8) for plane in range(_BYTE_PLANES)),
        values,
    ]
    compressed = [
        compressor.compress(block.tobytes()) + compressor.flush(_END_BLOCK)
        for block in blocks
    ]
    return b"".join(compressed) + compressor.flush()


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a payload produced by ``pack`` into its original columns."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(parcel)
    sizes = np.frombuffer(data, "<i8", np.frombuffer(data, "<i8", 1)[0], 8)
    planes = np.frombuffer(data, np.uint8, _BYTE_PLANES * sizes.sum(), 8 + sizes.nbytes)
    shifted = (
        plane.astype(np.uint32) << 8 * n
        for n, plane in enumerate(planes.reshape(_BYTE_PLANES, -1))
    )
    values = sum(shifted).astype(np.int64)
    values[values == _ESCAPE_CODE] = np.frombuffer(
        data, "<i8", offset=8 + sizes.nbytes + planes.nbytes
    )
    deltas, *other_columns = np.split(values, np.cumsum(sizes)[:-1])
    return [np.cumsum(deltas), *other_columns]
