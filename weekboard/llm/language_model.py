"""A trigram language model trained on a full corpus and stored as Elias-Fano tries.

No words or n-grams are pruned, so the model grows with the corpus. It is partitioned into shards of
bounded size, and a task holds at most one at a time during training or scoring. The trigrams are shuffled
instead: each batch of texts sends one compressed payload to every shard and gets back per-text partial sums.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and one end-of-text token appended.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import asdict
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from weekboard import storage
from weekboard.llm import kneser_ney
from weekboard.llm.corpus import shuffles_freed, whole_text
from weekboard.llm.kneser_ney import (
    NUM_COUNTS_OF_COUNTS,
    ShardCounts,
    ShardModel,
    SmoothingParams,
    merge_counts,
)
from weekboard.llm.trigrams import (
    ANY_WORD,
    BOUNDARY,
    Lexicon,
    pack,
    tokenize_texts,
    unpack,
)
from weekboard.llm.words import find_run_offsets, rebatch_by_bytes
from weekboard.scratch import staged, temporary_stages
from weekboard.settings import require_positive
from weekboard.shipping import ship_package
from weekboard.sinks.tables import CommitLog

_HASHING_BATCH_BYTES = 512 << 10
_COUNTING_BATCH_BYTES = 48 << 20
_ROUTING_BATCH_BYTES = 8 << 20
_LOOKUP_BATCH_BYTES = 256 << 10

_PAYLOAD_SCHEMA = pa.schema([("shard", pa.int64()), ("parcel", pa.binary())])
_NGRAM_COLUMNS = ("middle", "word", "count")

# A message is routed from a batch of texts (its ``origin``) to a shard and back. The one with ``doc_ids``
# holds the sums computed locally at the origin. It has a negative shard id and skips the lookup.
_MESSAGE_SCHEMA = pa.schema(
    [*_PAYLOAD_SCHEMA, ("origin", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
)
_SCORE_SUMS_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, log_counts DOUBLE, lift DOUBLE"
)

# Partial sums are fixed-point integers in these units, so they pack well and addition is order-independent.
_LOG_COUNT_UNIT = 2.0**-30
_LIFT_UNIT = 2.0**-15

# Each stats row is either an n-gram lookup request or, once per shard, that shard's counts of counts.
_FREQUENCIES_FIELD = pa.field("frequencies", pa.list_(pa.int64()))
_SHARD_STATS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("shard", "home", *_NGRAM_COLUMNS)),
        _FREQUENCIES_FIELD,
    ]
)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _COUNTING_BATCH_BYTES):
        hashes = np.concatenate(
            [
                tokenize_texts(chunk["text"])[0]
                for chunk in rebatch_by_bytes([batch], _HASHING_BATCH_BYTES)
            ]
        )
        hashes.sort()
        offsets = find_run_offsets(hashes)
        words = np.append(hashes[offsets[:-1]], BOUNDARY)
        counts = np.append(np.diff(offsets), len(batch))
        yield pa.record_batch({"word": words, "count": counts})


def _lexicon(vocabulary: DataFrame, short_codes: int, shard_tokens: int) -> Lexicon:
    """Assign short codes to frequent words, using the lowest power-of-two count threshold that fits the limit."""
    is_end = col("word") == BOUNDARY
    bit_length = length(F.bin("count"))
    sums = (
        zeroifnull(F.sum(column))
        for column in (lit(1), col("count"), when(is_end, col("count")))
    )
    histogram = np.reshape(
        sorted(vocabulary.groupBy(bit_length).agg(*sums).collect(), reverse=True),
        (-1, 4),
    )
    num_types, num_tokens, num_texts = map(int, histogram[:, 1:].sum(axis=0))
    cutoff_bits = int(
        histogram[np.cumsum(histogram[:, 1]) > short_codes, 0].max(initial=0)
    )
    frequent_words = vocabulary.where(~is_end & (bit_length > cutoff_bits)).toArrow()
    hashes, counts = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).columns
    num_shards = num_tokens // shard_tokens + 1
    return Lexicon(
        hashes.to_numpy(),
        np.append([num_texts, 0], counts.to_numpy()),
        num_tokens,
        num_types,
        num_shards,
    )


def _build_count_payloads(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _ROUTING_BATCH_BYTES):
        payloads = {}
        for shard, (*trigram, _) in lexicon.value.route(batch["text"]):
            offsets = find_run_offsets(*trigram)
            payloads[shard] = pack(
                *(codes[offsets[:-1]] for codes in trigram), np.diff(offsets)
            )
        yield pa.record_batch(
            [list(payloads), list(payloads.values())], schema=_PAYLOAD_SCHEMA
        )


def _shard_path(folder: str, shard: int) -> str:
    return storage.join(folder, f"shard-{shard:08d}")


def _load_shard_counts(path: str) -> list[np.ndarray]:
    return (
        unpack(storage.read_bytes(path))
        if storage.exists(path)
        else [np.empty(0, np.int64)] * 4
    )


def _count_trigrams(
    texts: DataFrame, lexicon: Broadcast, shard_tokens: int, work_dir: str
) -> DataFrame:
    """Write each shard's merged counts to ``work_dir`` and return its lookup requests and counts of counts."""

    def count_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        tables = []
        pending_rows = 0
        for payload in (payload for batch in batches for payload in batch["parcel"]):
            if tables and pending_rows > max(shard_tokens, len(tables[0][0])):
                tables = [merge_counts(tables, lexicon.value)]
                pending_rows = 0
            tables.append(unpack(payload.as_py()))
            pending_rows += len(tables[-1][0])
        tables = [merge_counts(tables, lexicon.value)]
        storage.write_file_atomically(
            _shard_path(work_dir, shard), [pack(*tables[0])], work_dir, None
        )
        counts = ShardCounts(shard, tables.pop(), lexicon.value)
        requests = counts.questions()
        yield pa.record_batch(
            [*requests, pa.nulls(requests.shape[1], _FREQUENCIES_FIELD.type)],
            schema=_SHARD_STATS_SCHEMA,
        )
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "frequencies": counts.frequencies()}], _SHARD_STATS_SCHEMA
        )

    payloads = texts.mapInArrow(
        partial(_build_count_payloads, lexicon), from_arrow_schema(_PAYLOAD_SCHEMA)
    )
    return staged(
        payloads.groupBy("shard").applyInArrow(
            count_shard, from_arrow_schema(_SHARD_STATS_SCHEMA)
        )
    )


def _compute_smoothing_params(
    shard_stats: DataFrame, split_bigrams: DataFrame
) -> SmoothingParams:
    """Compute the global smoothing parameters, collecting only eight sums plus six per split token."""
    sums = (
        zeroifnull(F.sum(col("frequencies")[i]))
        for i in range(2 * NUM_COUNTS_OF_COUNTS)
    )
    unsplit_bigram_stats, trigram_stats = np.reshape(
        shard_stats.agg(*sums).first(), (2, -1)
    )
    low_count_aggs = (
        count_if(col("count") == i + 1) for i in range(NUM_COUNTS_OF_COUNTS)
    )
    split_stats = (
        split_bigrams.groupBy("middle")
        .agg(F.sum("count"), count("*"), *low_count_aggs)
        .toArrow()
    )
    middle, total, num_types, *counts_of_counts = (
        column.to_numpy() for column in split_stats.columns
    )
    bigram_discounts = kneser_ney.estimate_discounts(
        unsplit_bigram_stats + np.sum(counts_of_counts, axis=1)
    )
    n1, n2 = counts_of_counts[:2]
    totals = zip(
        total.tolist(), (bigram_discounts @ [n1, n2, num_types - n1 - n2]).tolist()
    )
    return SmoothingParams(
        bigram_discounts,
        kneser_ney.estimate_discounts(trigram_stats),
        dict(zip(middle.tolist(), totals)),
    )


def _write_tries(
    shard_stats: DataFrame,
    vocabulary: DataFrame,
    lexicon: Broadcast,
    bits: int,
    work_dir: str,
    folder: str,
) -> None:
    """Resolve lookup requests with a join, then build tries in ``folder`` from the counts in ``work_dir``."""
    requests = shard_stats.where("middle IS NOT NULL")
    bigram_requests = requests.where(col("middle") != ANY_WORD)
    split_bigrams = staged(
        bigram_requests.groupBy("middle", "word", "home").agg(
            F.sum("count").alias("count")
        )
    )
    smoothing = _compute_smoothing_params(shard_stats, split_bigrams)
    global_counts = split_bigrams.select(*_NGRAM_COLUMNS).union(
        vocabulary.select(lit(ANY_WORD), "word", "count")
    )
    responses = requests.select("shard", "middle", "word").join(
        global_counts, ["middle", "word"]
    )
    responses = responses.unionByName(split_bigrams.withColumnRenamed("home", "shard"))

    def write_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        counts_path = _shard_path(work_dir, shard)
        trie_path = _shard_path(folder, shard)
        lookup_results = np.array(
            [
                column.to_numpy()
                for column in rows.select(_NGRAM_COLUMNS).drop_null().columns
            ]
        )
        trie = ShardCounts(
            shard, _load_shard_counts(counts_path), lexicon.value, lookup_results
        ).trie(smoothing, bits)
        return pa.table(
            {"bytes": [storage.write_file_atomically(trie_path, trie, work_dir, None)]}
        )

    all_shards = shard_stats.sparkSession.range(lexicon.value.shards).toDF("shard")
    by_shard = responses.unionByName(all_shards, allowMissingColumns=True).groupBy(
        "shard"
    )
    by_shard.applyInArrow(write_shard, "bytes LONG").write.save(
        format="noop", mode="append"
    )


def _sum_scores_by_text(
    text_ids: np.ndarray, counts: np.ndarray, lift: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct text ids with their known-token counts, log count sums, and positive and negative lift."""
    distinct_ids = np.flatnonzero(np.bincount(text_ids))
    terms = counts > 0, np.log10(counts + 1) / _LOG_COUNT_UNIT, lift / _LIFT_UNIT
    n_known, log_counts, lift = (
        np.rint(np.bincount(text_ids, term)[distinct_ids]).astype(np.int64)
        for term in terms
    )
    return [
        distinct_ids,
        n_known,
        log_counts,
        np.maximum(lift, 0),
        np.maximum(-lift, 0),
    ]


def _build_lookup_requests(
    lexicon: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_origin = TaskContext.get().partitionId() << 32
    for origin, batch in enumerate(
        rebatch_by_bytes(batches, _ROUTING_BATCH_BYTES), first_origin
    ):
        messages, text_id_arrays, counts = [], [], []
        for shard, (middle, before, word, text_ids) in lexicon.value.route(
            batch["text"], with_bigrams=True
        ):
            messages.append(
                {
                    "shard": shard,
                    "origin": origin,
                    "parcel": pack(middle, before, word, text_ids),
                }
            )
            # A text's middle tokens are the same as its words, with the start token standing in for the end token.
            text_id_arrays.append(text_ids[before != ANY_WORD])
            counts.append(lexicon.value.short_counts(middle[before != ANY_WORD]))
        text_ids = np.concatenate(text_id_arrays)
        doc_ids = batch["doc_id"].to_pylist()
        local_sums = pack(
            *_sum_scores_by_text(
                text_ids, np.concatenate(counts), np.zeros(len(text_ids))
            ),
            np.bincount(text_ids),
        )
        messages.append(
            {
                "shard": ~origin,
                "origin": origin,
                "parcel": local_sums,
                "doc_ids": doc_ids,
            }
        )
        yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _score_payloads(model: ShardModel, payloads: list[bytes]) -> list[bytes]:
    *trigram, text_id_arrays = zip(*map(unpack, payloads))
    split_points = np.cumsum([len(text_ids) for text_ids in text_id_arrays])[:-1]
    results = (
        np.split(column, split_points)
        for column in model.look_up(*map(np.concatenate, trigram))
    )
    return [
        pack(*_sum_scores_by_text(*columns))
        for columns in zip(text_id_arrays, *results)
    ]


def _process_lookup_requests(
    lexicon: Broadcast, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1)
    def load_model(shard: int) -> ShardModel:
        return ShardModel(_shard_path(folder, shard), lexicon.value)

    for messages in rebatch_by_bytes(batches, _LOOKUP_BATCH_BYTES, "parcel"):
        shards = messages["shard"].to_numpy()
        payloads = messages["parcel"].to_pylist()
        for start, stop in pairwise(find_run_offsets(shards)):
            if shards[start] >= 0:
                payloads[start:stop] = _score_payloads(
                    load_model(shards[start]), payloads[start:stop]
                )
        yield pa.record_batch(
            [shards, payloads, messages["origin"], messages["doc_ids"]],
            schema=_MESSAGE_SCHEMA,
        )


def _aggregate_scores(letters: pa.Table) -> pa.Table:
    local_message, *responses = letters.sort_by("shard").to_pylist()
    _, *sums, n_tokens = unpack(local_message["parcel"])
    sums = np.array(sums)
    for response in responses:
        text_ids, *partial_sums = unpack(response["parcel"])
        sums[:, text_ids] += partial_sums
    n_known, log_counts, positive_lift, negative_lift = sums
    count_columns = {
        "doc_id": pa.array(local_message["doc_ids"], pa.int64()),
        "n_tokens": n_tokens,
        "n_known": n_known,
    }
    score_columns = {
        "log_counts": log_counts * _LOG_COUNT_UNIT,
        "lift": (positive_lift - negative_lift) * _LIFT_UNIT,
    }
    return pa.table(count_columns | score_columns)


class LanguageModel:
    """A versioned trigram model stored in a folder. Reads use the latest fully trained version."""

    def __init__(self, folder: str) -> None:
        self._versions = CommitLog(folder, "language_model")

    def train(
        self,
        documents: DataFrame,
        *,
        bits: int = 8,
        shard_tokens: int = 2 << 20,
        short_codes: int = 1 << 20,
    ) -> None:
        """Train on the full ``text`` of every document. Null and empty texts contribute only an end token.

        Duplicate rows are counted each time and other columns are ignored. With empty input, every token is
        unknown and has probability 1. Weights are quantized to ``bits`` bits. ``shard_tokens`` sets the shard
        size and ``short_codes`` limits the broadcast lexicon; neither affects the unquantized model.
        """
        require_positive(bits=bits, shard_tokens=shard_tokens, short_codes=short_codes)
        spark = documents.sparkSession
        texts = documents.select(whole_text().alias("text"))
        ship_package(spark)

        def write_model(folder: str) -> None:
            partial_counts = texts.mapInArrow(_count_words, "word LONG, count LONG")
            vocabulary = staged(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            lexicon = _lexicon(vocabulary, short_codes, shard_tokens)
            broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
            with storage.TempFolder(folder, "_counts") as work_dir:
                shard_stats = _count_trigrams(
                    texts, broadcast_lexicon, shard_tokens, work_dir
                )
                _write_tries(
                    shard_stats, vocabulary, broadcast_lexicon, bits, work_dir, folder
                )
            broadcast_lexicon.unpersist()
            np.savez(buffer := io.BytesIO(), **asdict(lexicon))
            storage.write_chunks(
                storage.join(folder, "lexicon.npz"), [buffer.getvalue()]
            )

        with shuffles_freed(spark), temporary_stages(spark):
            self._versions.commit(write_model, "trained")

    def score(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with the log10 probability of its full ``text``, including the end token.

        The columns are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
        (training corpus size), ``base_score`` (exact add-one unigram score) and ``score`` (trigram score).
        Null and empty texts have one token. Rows with a null or duplicate id are scored normally,
        other columns are ignored, and empty input returns no rows.
        """
        spark = documents.sparkSession
        ship_package(spark)
        folder = self.location()
        with np.load(
            io.BytesIO(storage.read_bytes(storage.join(folder, "lexicon.npz")))
        ) as archive:
            lexicon = Lexicon(
                **{
                    name: value if value.ndim else value.item()
                    for name, value in archive.items()
                }
            )
        broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
        # Sort so that a retried task builds the same batches regardless of input row order.
        sums = (
            documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
            .sortWithinPartitions("doc_id", "text")
            .mapInArrow(
                partial(_build_lookup_requests, broadcast_lexicon),
                from_arrow_schema(_MESSAGE_SCHEMA),
            )
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(
                partial(_process_lookup_requests, broadcast_lexicon, folder),
                from_arrow_schema(_MESSAGE_SCHEMA),
            )
            .groupBy("origin")
            .applyInArrow(_aggregate_scores, _SCORE_SUMS_SCHEMA)
        )
        base_score = col("log_counts") + col("n_tokens") * float(
            np.log10(lexicon.unigram(0))
        )
        return sums.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(lexicon.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (base_score + col("lift")).alias("score"),
        )

    def location(self) -> str:
        """Return the folder containing the latest model's lexicon and shards."""
        if not self._versions.exists():
            raise FileNotFoundError(
                f"no model has been trained in {self._versions.location}"
            )
        return storage.join(self._versions.location, self._versions.last()["name"])
