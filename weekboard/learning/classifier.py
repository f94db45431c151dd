"""Bernoulli naive Bayes over lists of tokens.

Training is one aggregation and the model is a table, so neither is limited by the size of the
vocabulary, and the weights can be inspected with SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_union,
    col,
    element_at,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    transform,
    when,
    zeroifnull,
)

from weekboard.operators.joins import join_skewed
from weekboard.scratch import staged
from weekboard.sinks.tables import OverwriteTable

# Added to every text, so its counts are the per-label totals and its weights are the intercepts.
_BIAS_TOKEN = ""

# Feature selection: keep a token if its chi-square statistic per degree of freedom exceeds this threshold.
_MIN_EVIDENCE = 5.0
_SMOOTHING = 0.5

# Weights are stored as fixed-point integers so that sums don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), lit(0))


def _explode_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "token", explode(array_union("tokens", lit([_BIAS_TOKEN])))
    ).drop("tokens")


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes model whose ``weights`` has one row per selected ``token`` and one log-odds column per label."""

    weights: DataFrame

    @property
    def labels(self) -> list[str]:
        """The class labels, in tie-breaking order."""
        return self.weights.columns[1:]

    @classmethod
    def train(cls, examples_df: DataFrame, labels: Sequence[str]) -> TokenClassifier:
        """Train on examples with ``tokens``, ``label`` and ``weight`` columns."""
        count_cols = (
            F.sum(when(col("label") == label, col("weight"))).alias(label)
            for label in labels
        )
        counts_df = staged(
            _explode_tokens(examples_df).groupBy("token").agg(*count_cols).fillna(0)
        )
        bias_row = counts_df.filter(col("token") == _BIAS_TOKEN).first()
        label_totals = {label: bias_row[label] if bias_row else 0 for label in labels}

        doc_freq = sum(map(col, labels)) / max(sum(label_totals.values()), 1)
        chi2_terms = (
            F.pow(col(label) - doc_freq * n, 2) / (doc_freq * n)
            for label, n in label_totals.items()
            if n
        )
        features_df = counts_df.filter(
            sum(chi2_terms, lit(0)) > _MIN_EVIDENCE * (len(labels) - 1)
        )

        weights, intercepts = [], []
        for label, total in label_totals.items():
            likelihood = (col(label) + _SMOOTHING) / (total + 2 * _SMOOTHING)
            intercept = zeroifnull(F.sum(log1p(-likelihood))) + math.log(
                total + _SMOOTHING
            )
            weights.append(
                (log(likelihood / (1 - likelihood)) * _FIXED_POINT_SCALE)
                .cast("long")
                .alias(label)
            )
            intercepts.append((intercept * _FIXED_POINT_SCALE).cast("long"))
        return cls(
            features_df.select("token", *weights).union(
                features_df.select(lit(_BIAS_TOKEN), *intercepts)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str, name: str) -> TokenClassifier:
        """Load the classifier most recently saved under ``name``."""
        return cls(OverwriteTable(spark, output_dir, name).read())

    def save(self, output_dir: str, name: str) -> TokenClassifier:
        """Write the weights to a table and return a classifier backed by that table."""
        return TokenClassifier(
            OverwriteTable(self.weights.sparkSession, output_dir, name).replace(
                self.weights
            )
        )

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``chances``, the class probabilities in label order. Rows must be distinct."""
        scores = array(*(F.sum(label) / _FIXED_POINT_SCALE for label in self.labels))
        grouped = join_skewed(_explode_tokens(df), self.weights, ["token"]).groupBy(
            *df.drop("tokens").columns
        )
        class_scores = col("chances")
        normalizer = aggregate(class_scores, lit(0.0), lambda acc, x: acc + x)
        return (
            grouped.agg(scores.alias("chances"))
            .withColumn(
                "chances",
                transform(
                    class_scores, lambda score: exp(score - array_max(class_scores))
                ),
            )
            .withColumn(
                "chances",
                transform(class_scores, lambda exp_score: exp_score / normalizer),
            )
        )

    def likeliest(self, probabilities: Column) -> Column:
        """Return the label with the highest probability."""
        position = array_position(probabilities, array_max(probabilities)).cast("int")
        return element_at(lit(self.labels), position)
