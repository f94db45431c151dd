"""Predict a title's target audience with a classifier trained on moderator reviews."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    count,
    get,
    transform,
    when,
)

from weekboard.functions.classify import AUDIENCES, gender
from weekboard.functions.instants import timestamp_literal
from weekboard.functions.text import or_empty
from weekboard.learning.classifier import TokenClassifier, words
from weekboard.scratch import resolve_output_folder
from weekboard.settings import DEFAULT_CUTOFF
from weekboard.sources.tables import read_table

MODEL_NAME = "audience_model"


def _with_tokens(titles_df: DataFrame) -> DataFrame:
    """Add each title's unigrams and bigrams as ``tokens``. Bigrams distinguish "Men and Women" from "Women"."""
    unigrams = col("tokens")
    bigrams = transform(
        unigrams, lambda word, i: concat_ws(" ", word, get(unigrams, i + 1))
    )
    tokenized_df = titles_df.withColumn("tokens", words(or_empty(col("title"))))
    return tokenized_df.withColumn("tokens", concat(unigrams, bigrams))


def train_audience(reviews_df: DataFrame) -> TokenClassifier:
    """Train a classifier on reviews that have a title and a valid audience label.

    Duplicate (title, label) pairs are aggregated into one weighted example.
    """
    labeled_df = reviews_df.filter(
        col("title").isNotNull() & col("audience").isin(*AUDIENCES)
    )
    examples_df = labeled_df.groupBy("title", col("audience").alias("label")).agg(
        count("*").alias("weight")
    )
    return TokenClassifier.train(_with_tokens(examples_df), AUDIENCES)


def predict_audience(classifier: TokenClassifier, titles_df: DataFrame) -> DataFrame:
    """Add the audience ``predicted`` from each ``title`` and its ``confidence``. Input rows must be distinct."""
    probabilities = col("chances")
    has_title = col("title").isNotNull()
    prediction_cols = {
        "predicted": when(has_title, classifier.likeliest(probabilities)).otherwise(
            AUDIENCES[0]
        ),
        "confidence": when(has_title, array_max(probabilities)).otherwise(
            probabilities[0]
        ),
    }
    return (
        classifier.with_chances(_with_tokens(titles_df))
        .withColumns(prediction_cols)
        .drop("chances")
    )


def learn_audience(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train an audience classifier to catch titles that the keyword rule misclassifies, such as 'Ladies'.

    Trains on the reviews before ``cutoff`` and saves ``audience_model``. Returns the held-out later
    reviews with the moderator's label, the rule-based label and the model's prediction.
    """
    output_path = resolve_output_folder(spark, output_dir)
    reviews_df = read_table(spark, input_dir, "title_reviews")
    is_before_cutoff = col("reviewed_at") < timestamp_literal(cutoff)
    classifier = train_audience(reviews_df.filter(is_before_cutoff)).save(
        output_path, MODEL_NAME
    )
    rule_gender = gender(col("title")).alias("rule_gender")
    predictions_df = predict_audience(classifier, reviews_df.filter(~is_before_cutoff))
    return predictions_df.select(
        "review_id", "audience", rule_gender, "predicted", "confidence"
    )
