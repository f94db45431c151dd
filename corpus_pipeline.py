"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the output of the previous stage and
``sf_dir`` is the input table directory. All stages except the last preserve the input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from weekboard.llm.corpus import read_corpus
from weekboard.llm.decontamination import drop_contaminated
from weekboard.llm.jaccard_join import deduplicate_by_cluster
from weekboard.llm.packing import pack_documents
from weekboard.llm.quality import train_quality_model
from weekboard.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_THRESHOLD,
    read_training_labels,
)
from weekboard.llm.secret_ledger import SecretScanCache, redact_text
from weekboard.scratch import new_scratch_location, staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels. Keep all rows if there are no labels."""
    model = train_quality_model(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard similarity >= 0.8 over five-word shingles)."""
    return deduplicate_by_cluster(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    scan_cache = SecretScanCache(spark, new_scratch_location(spark, "secrets"))
    scanned_df = scan_cache.scan(
        docs.select(struct("*").alias("row"), "text")
    ).withColumn("text", redact_text())
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(size("findings") > 0, row).otherwise(col("row"))
    return scanned_df.withColumn("row", row).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Return one row per document piece, with its token ids."""
    return pack_documents(docs, END_OF_DOCUMENT_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
