"""Text analysis jobs for descriptions and reviews.

Text is tokenized by removing ASCII punctuation other than ``/`` and ``-``, lowercasing A-Z and
splitting on spaces.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.functions.text import normalize, split_words
from lodgelens.operators.tfidf import Vocabulary, term_counts
from lodgelens.plans.keywords import extraction
from lodgelens.plans.keywords.extraction import descriptions
from lodgelens.plans.neighbourhoods.assignment import read_assignments
from lodgelens.sources import deliveries
from lodgelens.sources.tables import create_single_row, read_table, write_table
from lodgelens.sources.tsv import export_ranked, rejected_path
from lodgelens.workspace import output_folder

DEFAULT_SEARCH = ("wi-fi", "garden", "école")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each description for matching and count its terms."""
    documents = descriptions(read_table(spark, data_dir, "listings"))
    normalized = documents.select(
        "id", normalize(F.col("description")).alias("normalized")
    )
    return normalized.withColumn("n_terms", F.size(split_words(F.col("normalized"))))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each term in each description."""
    documents = descriptions(read_table(spark, data_dir, "listings"))
    counts = term_counts(documents, ["id"], "description")
    return counts.selectExpr("id", "term", "occurrences", "occurrences / n_terms AS tf")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every term in the descriptions."""
    vocabulary = Vocabulary.of(read_table(spark, data_dir, "listings"), "description")
    return vocabulary.frequencies.withColumn("idf", vocabulary.idf())


def docs_with_term(
    spark: SparkSession, data_dir: str, terms: list[str] | None = None
) -> DataFrame:
    """Find the listings whose description contains a search term as a whole word."""
    listings = read_table(spark, data_dir, "listings")
    return extraction.listings_with_terms(listings, terms or DEFAULT_SEARCH)


def tfidf_document(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ids: list[int] | None = None,
    k: int = 100,
) -> DataFrame:
    """Return the top TF-IDF terms per listing and export them as ``listing_keywords``."""
    top_terms = extraction.listing_keywords(
        read_table(spark, data_dir, "listings"), ids, k
    )
    return export_ranked(top_terms, output_dir, "listing_keywords", "id", grouped=True)


def tfidf_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighbourhoods: list[str] | None = None,
    k: int = 100,
    mode: extraction.GroupText = "concat",
) -> DataFrame:
    """Return the top TF-IDF terms per neighbourhood name, across cities.

    Listings are assigned to neighbourhoods using the boundaries. The result is also exported as
    ``neighbourhood_keywords``.
    """
    members = read_assignments(spark, data_dir, keep=())
    if neighbourhoods is not None:
        members = members.filter(F.col("neighbourhood").isin(neighbourhoods))
    top_terms = extraction.group_keywords(
        read_table(spark, data_dir, "listings"), members, k, mode
    )
    return export_ranked(
        top_terms, output_dir, "neighbourhood_keywords", "neighbourhood"
    )


def requested_keywords(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    flag: str | None = None,
    target: str | None = None,
    k: int = 100,
) -> DataFrame:
    """Return the top TF-IDF terms for the requested listings and labelled neighbourhoods.

    Processes all ``keyword_requests`` by default. For a single request, pass flag ``-l`` with a
    listing id as ``target``, or ``-n`` with a neighbourhood. The result is also exported as
    ``keywords``. Requests with any other flag are written to the rejected ``keyword_requests``.
    """
    if flag is None and target is None:
        requests = read_table(spark, data_dir, "keyword_requests")
    else:
        requests = create_single_row(
            spark, "keyword_requests", (0, flag, target, target)
        )
    output_dir = output_folder(spark, output_dir)
    write_table(
        extraction.invalid_flag_requests(requests).withColumn(
            "reason", F.lit("wrong_flag")
        ),
        rejected_path(output_dir, "keyword_requests"),
    )
    listings = read_table(spark, data_dir, "listings")
    labels = read_table(spark, data_dir, "neighbourhood_labels")
    top_terms = extraction.requested_keywords(
        listings, labels, requests, k, few=flag is not None
    )
    return export_ranked(top_terms, output_dir, "keywords", "request_id")


def keywords_from_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    flag: str | None = None,
    target: str | None = None,
    k: int = 100,
) -> DataFrame:
    """Compute the top TF-IDF terms per neighbourhood directly from delivered files.

    Reads the ``listings_*`` files, keeping the first row per id, and the ``labels_*`` files, which
    have only an id and a neighbourhood on each line. Flag ``-n`` restricts the result to the
    neighbourhood ``target``, and ``-l`` to the listing with that id. The result is also
    exported as ``keywords``.
    """
    valid_flags = (extraction.LISTING_FLAG, extraction.NEIGHBOURHOOD_FLAG)
    if (flag, target) != (None, None) and (flag not in valid_flags or target is None):
        raise ValueError("A request needs the flag -l or -n, and a target.")
    output_dir = output_folder(spark, output_dir)
    read = partial(deliveries.read_delivery, spark, input_dir, output_dir=output_dir)
    listings, members = run_concurrently(
        spark,
        partial(read, deliveries.LISTING_FILES, screen=deliveries.reject_duplicate_ids),
        partial(read, deliveries.MEMBERSHIP_FILES),
    )
    if flag == extraction.LISTING_FLAG:
        top_terms = extraction.listing_keywords(listings, [int(target)], k)
        return export_ranked(top_terms, output_dir, "keywords", "id")
    if flag == extraction.NEIGHBOURHOOD_FLAG:
        members = members.filter(F.col("neighbourhood") == target)
    members = members.select("id", "neighbourhood").distinct()
    top_terms = extraction.group_keywords(listings, members, k, few=flag is not None)
    return export_ranked(top_terms, output_dir, "keywords", "neighbourhood")


def review_keywords(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top TF-IDF terms in each listing's reviews."""
    return extraction.review_keywords(read_table(spark, data_dir, "reviews"), k)


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate which terms are too frequent in review comments to be useful as keywords."""
    return extraction.frequent_terms(read_table(spark, data_dir, "reviews"), min_share)
