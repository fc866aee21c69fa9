"""Corpus table schemas, a table reader, and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.bloom import BlockedBloomFilter
from lodgelens.operators.joins import repartition_if_small
from lodgelens.schemas import Columns, to_ddl
from lodgelens.sources.tables import table_path

TABLES: Mapping[str, Columns] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "blocklist": {"url": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), repartitioning small inputs across all cores."""
    return repartition_if_small(
        docs.select(
            F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
        )
    )


def split_by_possible_match(
    docs: DataFrame, lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into possible matches and definite non-matches on ``doc_id``.

    Uses a Bloom filter built from the materialised ``lookup_df``, so only the possible matches need
    to be shuffled for a join. Both outputs have ``doc_id`` and the full row as a ``doc`` struct.
    """
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("doc"))
    return BlockedBloomFilter(lookup_df, "doc_id").split(keyed_docs, "doc_id")


def with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialised table, using a Bloom filter to minimise the shuffle."""
    candidate_texts, _ = BlockedBloomFilter(df, "doc_id").split(texts, "doc_id")
    return candidate_texts.join(df, "doc_id")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    Null labels and labels without a matching document are ignored. If a document has several
    labels, the minimum is used.
    """
    sampled_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    )
