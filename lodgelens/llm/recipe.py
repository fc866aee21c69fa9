"""Model training helpers and the target domain mixture for the corpus jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.domains import DomainModel, fit_domains
from lodgelens.llm.quality import QualityModel, fit_quality
from lodgelens.llm.tables import read_table

DOMAIN_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
"""Target fraction of the mixture's tokens for each domain."""


def held_out() -> Column:
    """Return a predicate for the third of ``doc_id``s held out to evaluate the quality model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def domain_model(
    spark: SparkSession, data_dir: str, domain_col: str = "lang"
) -> DomainModel:
    """Fit the domain model on the documents labelled as good, with ``domain_col`` as the target."""
    docs = read_table(spark, data_dir, "documents")
    good_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    labels = docs.select("doc_id", F.col(domain_col).alias("domain")).join(
        good_labels, "doc_id", "semi"
    )
    return fit_domains(docs, labels)
