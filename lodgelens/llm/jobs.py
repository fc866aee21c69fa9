"""Corpus jobs. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.filesystem import child
from lodgelens.llm import (
    decontamination,
    fingerprints,
    licences,
    mixing,
    near_copies,
    quality,
    quotations,
    recipe,
    repeats,
    transactions,
    urls,
    warc,
)
from lodgelens.llm.expressions import words
from lodgelens.llm.storage import store
from lodgelens.llm.tables import read_table, select_texts
from lodgelens.workspace import scratch_path


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return one row per capture.

    Revisit records report the size and digest of the payload they refer to. If ``output_dir`` is
    given, the files are kept in a new ``archives`` subdirectory.
    """
    archive_dir = child(output_dir, "archives") if output_dir else scratch_path(spark)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.datetime.now()
    )
    records = warc.read_records(spark, archive_dir).select(
        *("record_id", "type", "target_uri", "concurrent_to", "refers_to", "http_head"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest("payload").alias("payload_digest"),
        F.when(F.col("type") == "metadata", F.col("payload").cast("string")).alias(
            "fields"
        ),
    )
    captures = transactions.resolve_revisits(
        store(transactions.assemble_captures(store(records)))
    )

    def extract_page_id(metadata_col: str) -> Column:
        return warc.named_field(f"{metadata_col}.fields", "page-id").cast("bigint")

    return captures.withColumn(
        "holder", F.coalesce("original.response", "response")
    ).select(
        extract_page_id("metadata").alias("page_id"),
        "holder.payload_bytes",
        "holder.payload_digest",
        F.col("response.type").alias("record_type"),
        extract_page_id("original.metadata").alias("refers_to"),
        *("request", "response", "metadata"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by looking up its canonical URL in ``blocklist``."""
    pages, blocklist = (
        read_table(spark, data_dir, name) for name in ("pages", "blocklist")
    )
    return urls.classify_urls(pages, blocklist)


def thread_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each conversation's reply order from quoted text, and strip the quotes."""
    return quotations.conversations(read_table(spark, data_dir, "conversations"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document for detecting changes in later versions."""
    digests = fingerprints.paragraph_digests("text")
    texts = select_texts(read_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id", fingerprints.fingerprint(digests).alias("fingerprint")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and report the most restrictive category."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.quality_scores(docs, recipe.quality_model(spark, data_dir))
    return scores.select(
        "doc_id", recipe.held_out().alias("held_out"), "score", "predicted"
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and count the documents similar to it."""
    docs = read_table(spark, data_dir, "documents")
    return near_copies.jaccard_components(docs, shingle_words, threshold)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = repeats.WINDOW
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = repeats.remove_repeats(docs, window).withColumn(
        "words", words("text")
    )
    return deduplicated.select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def mixture_plan(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute each document's sampling rate and copy count to meet the target domain weights."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.domain_model(spark, data_dir)
    return mixing.plan_mixture(docs, model, recipe.DOMAIN_WEIGHTS, seed=seed)
