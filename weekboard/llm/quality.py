"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of words and of word classes. A word's class combines its shape, such as ``Aa,``
or ``A!!``, with flags for whether it repeats earlier text. Classes let the model generalise to unseen
words. Scores depend only on the text.

The updates follow McMahan et al., "Ad click prediction: a view from the trenches" (2013). In each
epoch, every task runs FTRL on its own partition, and the resulting states are then averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, pmod, xxhash64

from weekboard.llm.corpus import whole_text
from weekboard.llm.words import (
    DictionaryEncodedWords,
    hash_strings,
    hash_ngrams,
    offsets_to_run_ids,
    find_run_offsets,
    rebatch_by_bytes,
)
from weekboard.settings import SettingsError, require_positive
from weekboard.shipping import ship_package

# A word shape collapses each run of uppercase letters, other letters or digits into one character.
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "9"),
)
_MAX_HASH_BITS = 24
# Feature extraction uses about 40x the memory of the input texts.
_FEATURE_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``order`` words into ``2 ** bits`` features."""

    order: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise texts in CSR format: row offsets, feature indices, and square roots of term frequencies."""
        words = DictionaryEncodedWords.of(texts)
        shapes = words.distinct
        for pattern, replacement in _WORD_SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.index]
        class_hashes = ~hash_strings(shapes)[words.index] + _repetition_flags(
            word_hashes, words.offsets
        )
        keys = []
        for hashes in (word_hashes, class_hashes):
            for n in range(1, self.order + 1):
                ngrams, offsets = hash_ngrams(hashes, words.offsets, n)
                keys.append(
                    offsets_to_run_ids(offsets) << self.bits
                    | (ngrams >> 64 - self.bits).view(np.int64)
                )
        keys = np.sort(np.concatenate(keys))
        run_offsets = find_run_offsets(keys)
        row_ids, feature_ids = np.divmod(keys[run_offsets[:-1]], 1 << self.bits)
        frequencies = (
            np.diff(run_offsets) / np.maximum(np.diff(words.offsets), 1)[row_ids]
        )
        offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
        return (
            offsets,
            feature_ids.astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )


def _repetition_flags(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-word flags: 1 if it repeats the previous word, plus 2 if the bigram occurs earlier in the text."""
    text_ids = offsets_to_run_ids(offsets)
    prev_hashes = np.where(np.diff(text_ids, prepend=-1) == 0, np.roll(hashes, 1), 0)
    bigrams = pd.Index(3 * prev_hashes + hashes + text_ids.view(np.uint64))
    return ((hashes == prev_hashes) + 2 * bigrams.duplicated()).astype(np.uint64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlParams:
    """Learning rate and regularisation parameters for follow-the-regularised-leader (FTRL)."""

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place from one example. Its two rows are ``z`` and ``n``."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient * gradient
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True)
class QualityModel:
    """A feature hasher and its trained weights, one per hashed feature."""

    features: FeatureHasher
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1, from the sparse dot product of the full text's features and weights.

        Null, empty and blank texts all get the score learnt for a text with no words. This is a
        row-level expression, so duplicate rows, other columns and empty inputs do not affect it.
        """

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            margins = [np.empty(0)]
            for batch in rebatch_by_bytes(
                [pa.record_batch({"text": texts})], _FEATURE_BATCH_BYTES
            ):
                offsets, features, values = self.features.of(batch["text"])
                margins.append(
                    np.add.reduceat(self.weights[features] * values, offsets[:-1])
                )
            return pa.array(_sigmoid(np.concatenate(margins)))

        return probability(whole_text(text))


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled texts by id hash. Only the sampled texts are shuffled."""
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .where("label IS NOT NULL")
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(whole_text()).alias("text"))
    )


def _vectorise(
    features: FeatureHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _FEATURE_BATCH_BYTES):
        offsets, *columns = features.of(batch["text"])
        list_arrays = (pa.ListArray.from_arrays(offsets, column) for column in columns)
        yield pa.record_batch(
            [*list_arrays, batch["label"]], ["features", "values", "label"]
        )


def _train_epoch(
    ftrl: FtrlParams, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    for batch in batches:
        for features, values, label in zip(*batch.columns):
            ftrl.update(
                state,
                features.values.to_numpy(),
                values.values.to_numpy(),
                label.as_py(),
            )
    updated_ids = np.flatnonzero((state != start.value).any(axis=0))
    yield pa.record_batch(
        [updated_ids, *(state - start.value)[:, updated_ids]], ["feature", "z", "n"]
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
    examples_per_task: int = 2_500,
    epochs: int = 4,
    features: FeatureHasher = FeatureHasher(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Fit the model on a sample of at most ``max_examples`` documents whose ``label`` is 0 or 1.

    Rows with a null id or label are skipped. Duplicate ids are merged into one example, using the
    maximum text and the mean label. Other columns are ignored. With no examples, every score is 0.5.
    """
    require_positive(
        max_examples=max_examples,
        examples_per_task=examples_per_task,
        order=features.order,
    )
    if not 1 <= features.bits <= _MAX_HASH_BITS:
        raise SettingsError(
            f"bits must be from 1 to {_MAX_HASH_BITS}, since the weights are broadcast"
        )
    spark = documents.sparkSession
    ship_package(spark)
    num_tasks = max(-(-min(labels.count(), max_examples) // examples_per_task), 1)
    examples = (
        _sample_training_examples(documents, labels, label, max_examples)
        .repartitionById(num_tasks, pmod(F.hash("doc_id"), num_tasks))
        .sortWithinPartitions(xxhash64("doc_id"))
        .mapInArrow(
            partial(_vectorise, features),
            "features ARRAY<INT>, values ARRAY<FLOAT>, label DOUBLE",
        )
        .persist()
    )
    state = np.zeros((2, 1 << features.bits))
    try:
        for _ in range(epochs):
            state_bc = spark.sparkContext.broadcast(state)
            deltas = examples.mapInArrow(
                partial(_train_epoch, ftrl, state_bc),
                "feature LONG, z DOUBLE, n DOUBLE",
            )
            updated_ids, *sums = (
                column.to_numpy()
                for column in deltas.groupBy("feature").sum("z", "n").toArrow()
            )
            state[:, updated_ids] += np.array(sums) / num_tasks
            state_bc.unpersist()
    finally:
        examples.unpersist()
    return QualityModel(features, ftrl.weights(*state))
