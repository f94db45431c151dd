"""Batch-encode texts to token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weekboard import storage
from weekboard.llm.words import DictionaryEncodedWords, release_memory
from weekboard.settings import require_settings

ID_TYPE = np.dtype("<u4")

_DEFAULT_VOCABULARY = "word_bpe_49k.json"
_MEMO_BYTES = 40 << 20
_TEXTS_PER_CALL = 2_000
_PROBE_TEXT = " It's  a\tprobe,\r\nof 12 (odd) WORDS: caf\u00e9 \u0301x !\n"


def broadcast_vocabulary(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a vocabulary file to the executors; defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    if path is None:
        require_settings(TOKENIZER_DIR=os.environ.get("TOKENIZER_DIR"))
        path = storage.join(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast(storage.read_bytes(path).decode())


class TextEncoder:
    """Encodes texts without adding special tokens.

    If a tokenizer drops whitespace, the ids of a text are the concatenated ids of its words. For such
    a tokenizer each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, vocabulary: str, plain_specials: bool) -> None:
        """If ``plain_specials`` is set, special token strings in the input are encoded as ordinary text."""
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *word_ids = self._ids(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        self._by_word = text_ids == b"".join(word_ids)
        self._known_words = pa.array([], pa.string())
        self._known_ids = _pack_token_ids([])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        if self._by_word:
            words = DictionaryEncodedWords.of(texts)
            packed_ids = self._remembered(words.distinct)
            index = words.index
            offsets = words.offsets
        else:
            packed_ids = self._ids(texts)
            offsets = np.arange(len(texts) + 1)
            index = offsets[:-1]
        lookup = pa.concat_arrays([packed_ids, _pack_token_ids([[end_id]])])
        _, id_offsets, data = lookup.take(
            np.insert(index, offsets[1:], len(packed_ids))
        ).buffers()
        id_offsets = (
            np.frombuffer(id_offsets, np.int64)[offsets + np.arange(len(offsets))]
            // ID_TYPE.itemsize
        )
        return (
            np.frombuffer(data, np.uint32, id_offsets[-1]).astype(ID_TYPE, copy=False),
            id_offsets,
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        chunks = [_pack_token_ids([])]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(_pack_token_ids(encoding.ids for encoding in encodings))
        return pa.concat_arrays(chunks)

    def _make_room(self) -> None:
        """Shrink the cache to its size limit, evicting the newest words first since frequent ones appear early."""
        while (
            self._known_words.nbytes + self._known_ids[: len(self._known_words)].nbytes
            > _MEMO_BYTES
        ):
            self._known_words = self._known_words[: len(self._known_words) * 7 // 8]

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        self._make_room()
        release_memory()
        distinct_words = distinct_words.cast(pa.string())
        matches = pc.index_in(self._known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        new_ids = self._ids(new_words)
        release_memory()
        # Ids past the last cached word are ignored, so the cache stays consistent if a task fails midway.
        self._known_ids = pa.concat_arrays(
            [self._known_ids[: len(self._known_words)], new_ids]
        )
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        release_memory()
        return self._known_ids.take(cache_indices)


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.large_binary())


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str, plain_specials: bool = False) -> TextEncoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return TextEncoder(vocabulary, plain_specials)
