"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention masked at document boundaries, the cost of a piece of ``n`` tokens has a linear and a
quadratic term, so two full sequences can differ widely in compute time. Pieces are therefore assigned
longest first, each to the lowest-cost sequence that still has room for it.

Documents are hash-partitioned into pools of bounded size, which are packed independently. This mixes
sources, needs one shuffle, and makes the result independent of the input partitioning. A *hot row*, one
duplicated often enough to overflow a pool, is counted and spread across partitions in bundles of copies.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    rpad,
    sequence,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekboard.llm.corpus import whole_text
from weekboard.llm.tokenizing import ID_TYPE, broadcast_vocabulary, text_encoder
from weekboard.llm.words import ROW_BYTES, rebatch_by_bytes
from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.settings import require_positive
from weekboard.shipping import ship_package

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("token_ids", pa.binary())]
)
_SEQUENCE_BITS = 36
_AMPLE_TASKS = 8_192
_MAX_POOLS_PER_TASK = 64


@dataclass(frozen=True)
class SequenceCost:
    """A sequence's ``capacity`` in tokens, and the cost model for the pieces in it.

    In a transformer of width ``d``, attention adds about ``n / (6 * d)`` to each token's cost. The
    default assumes a width of 1,024.
    """

    capacity: int = 2048
    linear: float = 1.0
    quadratic: float = 1 / 6144

    def of(self, length: int) -> float:
        """Return the cost of a piece of ``length`` tokens."""
        return self.linear * length + self.quadratic * length * length


def assign_pieces(
    doc_sizes: Sequence[int], cost: SequenceCost
) -> list[tuple[int, int, int, int, int]]:
    """Pack documents into the fewest sequences, returning (document, start, length, sequence, offset) tuples.

    A piece that fits in no sequence is split: it fills the sequence with the most free space, and the
    remainder is requeued among the shorter pieces.
    """
    pending = [(-size, doc_index, 0) for doc_index, size in enumerate(doc_sizes)]
    heapq.heapify(pending)
    # Lengths never increase, so a sequence that fits one piece fits all later ones until it is assigned a piece.
    space_heap = [
        (-cost.capacity, 0.0, seq_index)
        for seq_index in range(-(-sum(doc_sizes) // cost.capacity))
    ]
    cost_heap, assignments = [], []
    while pending:
        neg_size, doc_index, start = heapq.heappop(pending)
        while space_heap and (space_heap[0][0] <= neg_size or not cost_heap):
            neg_free_space, seq_cost, seq_index = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_index, -neg_free_space))
        seq_cost, seq_index, free_space = heapq.heappop(cost_heap)
        length = min(-neg_size, free_space)
        assignments.append(
            (doc_index, start, length, seq_index, cost.capacity - free_space)
        )
        if length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, seq_cost + cost.of(length), seq_index)
            )
        if length < -neg_size:
            heapq.heappush(pending, (neg_size + length, doc_index, start + length))
    return assignments


def plan_task_layout(num_pools: int) -> tuple[int, int]:
    """Return the number of tasks and the number of pools each task packs sequentially.

    Once there are enough tasks, task size grows instead of task count, which keeps shuffle blocks large.
    """
    pools_per_task = min(max(num_pools // _AMPLE_TASKS, 1), _MAX_POOLS_PER_TASK)
    return -(-num_pools // pools_per_task), pools_per_task


def _estimate_row_bytes() -> Column:
    return zeroifnull(octet_length("text")).cast("long") + ROW_BYTES


def _as_single_row_bundles(df: DataFrame) -> DataFrame:
    return df.select(
        "doc_id", "text", lit(0).cast("long").alias("first"), lit(1).alias("copies")
    )


def _bundle_hot_rows(
    df: DataFrame, hot_keys: DataFrame, pool_bytes: int, tasks: int
) -> DataFrame:
    """Collapse hot rows into bundles, each representing ``copies`` duplicates starting at index ``first``."""
    count, first_copy = col("count"), col("first")
    bundle_size = greatest(
        floor(pool_bytes / 8 / _estimate_row_bytes()), ceil(count / tasks)
    )
    return (
        join_skewed(df, hot_keys, ["kin"], "left_semi")
        .groupBy("doc_id", "text")
        .count()
        .withColumn("first", explode(sequence(lit(0), count - 1, bundle_size)))
        .select(
            "doc_id",
            "text",
            first_copy,
            least(bundle_size, count - first_copy).alias("copies"),
        )
        .union(_as_single_row_bundles(join_skewed(df, hot_keys, ["kin"], "left_anti")))
    )


def distribute_documents(documents: DataFrame, pool_bytes: int) -> DataFrame:
    """Repartition ``doc_id`` and ``text`` evenly across tasks, in a deterministic order within each partition."""
    df = documents.select(col("doc_id").cast("long"), "text")
    df = df.withColumn("kin", xxhash64("doc_id", octet_length("text")))
    key_stats = df.groupBy("kin").agg(
        F.count("*").alias("rows"), F.sum(_estimate_row_bytes()).alias("bytes")
    )
    is_hot_key = (col("rows") > 1) & (col("bytes") > pool_bytes)
    total_bytes, has_hot_keys = key_stats.agg(
        zeroifnull(F.sum("bytes")), bool_or(is_hot_key)
    ).first()
    tasks, pools_per_task = plan_task_layout(total_bytes // pool_bytes + 1)
    if has_hot_keys:
        bundles = _bundle_hot_rows(
            df, staged(key_stats.where(is_hot_key).select("kin")), pool_bytes, tasks
        )
    else:
        bundles = _as_single_row_bundles(df)
    return (
        bundles.withColumn("text", whole_text())
        .repartition(tasks, "doc_id", "text", "first")
        .sortWithinPartitions(
            xxhash64("doc_id", "first") % pools_per_task, "doc_id", "text"
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "text")
    )


def _pack_pool(
    vocabulary: Broadcast,
    end_id: int,
    cost: SequenceCost,
    limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for pool in rebatch_by_bytes(batches, limit):
        token_ids, doc_offsets = text_encoder(vocabulary.value).encode(
            pool["text"], end_id
        )
        doc_sizes = np.diff(doc_offsets)
        doc_index, start, length, seq_index, seq_offset = np.array(
            assign_pieces(doc_sizes.tolist(), cost)
        ).T
        piece_bytes = [
            token_ids[i : i + size].tobytes()
            for i, size in zip(doc_offsets[doc_index] + start, length)
        ]
        int_columns = [
            start,
            length,
            doc_sizes[doc_index],
            base_sequence_id + seq_index,
            seq_offset,
        ]
        yield pa.record_batch(
            [pool["doc_id"].take(doc_index), *int_columns, piece_bytes],
            schema=_PIECE_SCHEMA,
        )
        base_sequence_id += seq_index.max() + 1


def pack_documents(
    documents: DataFrame,
    end_id: int,
    *,
    vocabulary: str | None = None,
    cost: SequenceCost = SequenceCost(),
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one piece.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence (pieces are contiguous),
    and ``token_ids`` as little-endian unsigned 32-bit integers. Sequence ids are unique but not
    consecutive. Each pool of about ``pool_bytes`` of text needs less than one sequence of padding.

    A null or empty text yields only ``end_id``, and a long text is split into several pieces. Every row
    is a separate document, even if it is a duplicate or its id is null. Ties are broken by id and then
    text. Other columns are ignored, and an empty input yields no pieces.
    """
    require_positive(capacity=cost.capacity, pool_bytes=pool_bytes)
    spark = documents.sparkSession
    ship_package(spark)
    pack_partition = partial(
        _pack_pool,
        broadcast_vocabulary(spark, vocabulary),
        end_id,
        cost,
        2 * pool_bytes,
    )
    return distribute_documents(documents, pool_bytes).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SequenceCost.capacity
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and the piece ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", F.hex("token_ids").alias("ids")))
    )
    token_bytes = unhex(array_join("pieces.ids", ""))
    padded = rpad(
        token_bytes,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            padded.alias("token_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
