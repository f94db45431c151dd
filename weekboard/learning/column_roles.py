"""Infer the column roles of rearranged sheets by classifying their cell values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat,
    count,
    count_distinct,
    floor,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from weekboard.functions.cells import CELL_NAMES, is_listing_row
from weekboard.learning.classifier import TokenClassifier, words
from weekboard.operators.listings import get_accepted_listings
from weekboard.scratch import resolve_output_folder
from weekboard.settings import DEFAULT_RULES, ScheduleRules
from weekboard.sources.tables import read_tables

MODEL_NAME = "column_role_model"


def _mask_digits(text: Column) -> Column:
    """Replace every digit with 9. Digit values carry no signal, and masking makes most cells duplicates."""
    return translate(text, "012345678", "999999999")


def _with_tokens(cells_df: DataFrame) -> DataFrame:
    """Add ``tokens`` for ``text``: words, digit runs, symbols, word shape (``Aa 9:9 A``) and length bucket."""
    text = col("text")
    word_shape = text
    for pattern, replacement in (
        (r"[\p{L}&&[^\p{Lu}]]+", "a"),
        (r"\p{Lu}+", "A"),
        ("9+", "9"),
    ):
        word_shape = regexp_replace(word_shape, pattern, replacement)
    shape_tokens = array(
        concat(lit("outline "), word_shape),
        concat(lit("length "), floor(2 * log2(length(text)))),
    )
    symbol_tokens = regexp_extract_all(text, lit(r"9+|[^\p{L}\p{M}9]"), lit(0))
    return cells_df.withColumn(
        "tokens", concat(words(text), symbol_tokens, shape_tokens)
    )


def train_roles(
    rows_df: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> TokenClassifier:
    """Train a classifier on the cells of accepted listings, labeled by column position."""
    cells_df = get_accepted_listings(rows_df, *CELL_NAMES, rules=rules).unpivot(
        [], list(CELL_NAMES), "label", "text"
    )
    grouped = cells_df.dropna().groupBy(
        "label", _mask_digits(col("text")).alias("text")
    )
    examples_df = _with_tokens(grouped.agg(count("*").alias("weight")))
    return TokenClassifier.train(examples_df, CELL_NAMES)


def predict_roles(
    classifier: TokenClassifier,
    cells_df: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each sheet column's ``role``: the label with the highest mean probability over its listing cells."""
    value = col("cell_value")
    non_empty_df = cells_df.filter(
        is_listing_row(col("row_idx"), col("row_count"), rules) & (value != "")
    )
    texts_df = non_empty_df.groupBy(
        "sheet_id", "col_idx", _mask_digits(value).alias("text")
    ).agg(count_distinct("row_idx").alias("weight"))
    weight = col("weight")
    mean_probs = (
        F.sum(col("chances")[i] * weight) / F.sum(weight)
        for i in range(len(classifier.labels))
    )
    column_probs_df = (
        classifier.with_chances(_with_tokens(texts_df))
        .groupBy("sheet_id", "col_idx")
        .agg(F.sum(weight).alias("value_count"), array(*mean_probs).alias("chances"))
    )
    return column_probs_df.select(
        "sheet_id",
        "col_idx",
        "value_count",
        classifier.likeliest(col("chances")).alias("role"),
        F.round(array_max("chances"), 6).alias("confidence"),
    )


def learn_column_roles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rules: ScheduleRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the role of every column in ``sheet_cells`` from its text alone, so sheets can be remapped.

    Trains on ``sheet_rows`` and saves ``column_role_model``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    rows_df, cells_df = read_tables(spark, input_dir, "sheet_rows", "sheet_cells")
    classifier = train_roles(rows_df, rules).save(output_path, MODEL_NAME)
    return predict_roles(classifier, cells_df, rules)
