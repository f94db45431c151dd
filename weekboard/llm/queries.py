"""Queries that run each operator on its full table in an input folder and return a flat report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from weekboard.llm.corpus import in_fold, read_corpus
from weekboard.llm.decontamination import find_benchmark_passages
from weekboard.llm.jaccard_join import jaccard_join
from weekboard.llm.language_model import LanguageModel
from weekboard.llm.packing import pack_documents
from weekboard.llm.quality import train_quality_model
from weekboard.llm.secret_ledger import BASE_RULES, FULL_MATCH_RULES, SecretScanCache
from weekboard.llm.sharding import assign_hilbert_shards
from weekboard.llm.warc import WarcArchive
from weekboard.operators.joins import join_skewed
from weekboard.scratch import resolve_output_folder, staged

END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.5

_ID_BYTES = 8


def hilbert_sharding(
    spark: SparkSession, input_dir: str, *, shards: int = 24
) -> DataFrame:
    """Partition the documents into equal-sized shards that can be pruned by language, source and length."""
    sharded = assign_hilbert_shards(
        read_corpus(spark, input_dir), ["lang", "source", "n_chars"], shards
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def _is_quality_holdout() -> Column:
    return in_fold(3, 1)


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the classifier's training labels, excluding the third held out for evaluation."""
    return read_corpus(spark, input_dir, "labels").filter(~_is_quality_holdout())


def ftrl_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    documents = read_corpus(spark, input_dir)
    score = train_quality_model(
        documents, read_training_labels(spark, input_dir)
    ).score()
    scored = documents.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def seekable_warc(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read them back and report each record."""
    archive = WarcArchive(spark, resolve_output_folder(spark, output_dir))
    archive.write(read_corpus(spark, input_dir, "pages"))
    records = staged(
        archive.read().withColumn("own_bytes", length("payload")).drop("payload", "url")
    )
    responses, revisits = (
        records.filter(col("record_type") == kind) for kind in ("response", "revisit")
    )
    originals = responses.select("record_id", "page_id", "own_bytes").distinct()
    originals = originals.toDF("refers_to", "original_id", "original_bytes")
    resolved_revisits = join_skewed(revisits, originals, ["refers_to"], "left")
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        coalesce("own_bytes", "original_bytes").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original_id").alias("refers_to"),
    )


def _format_spans(findings: Column) -> Column:
    return array_join(
        transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_ledger_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and locate each document's secrets. Results are cached in ``output_dir`` to avoid rescanning."""
    scan_cache = SecretScanCache(
        spark, resolve_output_folder(spark, output_dir), FULL_MATCH_RULES
    )
    kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*selected_kinds))

    return scan_cache.scan(
        read_corpus(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        _format_spans(col("findings")).alias("spans"),
    )


def trigram_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the language model on six sevenths of the documents, and score all of them."""
    documents = read_corpus(spark, input_dir)
    is_holdout = in_fold(7, 2)
    model = LanguageModel(resolve_output_folder(spark, output_dir))
    model.train(documents.filter(~is_holdout))
    scores = model.score(documents)
    return scores.select("doc_id", is_holdout.alias("held_out"), *scores.columns[1:])


def cost_balanced_packing(
    spark: SparkSession, input_dir: str, *, vocabulary: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences, and report each piece with a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus(spark, input_dir), END_OF_DOCUMENT_ID, vocabulary=vocabulary
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report benchmark contamination per document: how many words overlap, and with which benchmark items."""
    documents = read_corpus(spark, input_dir)
    benchmark = read_corpus(spark, input_dir, "benchmark")
    spans = transform(
        "overlap.spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return find_benchmark_passages(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
        array_join(spans, ",").alias("spans"),
    )


def minhash_jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's duplicate group and match count, at Jaccard 0.8 over five-word shingles."""
    return jaccard_join(read_corpus(spark, input_dir))
