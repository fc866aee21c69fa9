"""Build a training mixture from raw documents: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. It returns documents with the input columns preserved.
Every stage handles empty input, null columns, duplicate rows and extra columns of any name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import decontamination, mixing, near_copies, quality, recipe, repeats
from lodgelens.llm.storage import store
from lodgelens.llm.tables import read_table
from lodgelens.operators.joins import repartition_if_small
from lodgelens.session import build_session
from lodgelens.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by their nearest labelled neighbours.

    Null and blank texts have no neighbours and are kept if at least half of the examples are good.
    """
    return quality.keep_good(
        repartition_if_small(docs), recipe.quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity).

    Null and blank texts are kept. Rows are deduplicated, and rows without a ``doc_id`` are dropped.
    """
    return near_copies.drop_near_copies(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document; update ``n_chars``.

    Documents emptied by the removal are dropped. Rows with nothing to remove are unchanged.
    """
    deduped_df = repeats.remove_repeats(
        docs.select("doc_id", "text", F.struct("*").alias("doc"))
    )
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", F.length("text"))
    return (
        deduped_df.filter("n_removed = 0 OR text <> ''")
        .select(
            F.when(F.col("n_removed") > 0, updated_doc)
            .otherwise(F.col("doc"))
            .alias("doc")
        )
        .select("doc.*")
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a 13-gram of a benchmark item with at most two substitutions.

    Null and blank texts are kept. Nothing is dropped if the benchmark is empty.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target domain weights, numbering each ``copy``.

    The expected token count equals that of ``docs``. Null and blank texts are sampled using the
    average domain membership. Duplicate rows count once, and rows without a ``doc_id`` are dropped.
    """
    plan = mixing.plan_mixture(
        docs, recipe.domain_model(spark, sf_dir), recipe.DOMAIN_WEIGHTS
    )
    return mixing.apply_mixture(docs, plan)


STAGES = [
    ("quality", filter_by_quality),
    ("near_copies", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated_documents),
    ("mixing", mix_domains),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the mixture as a Parquet table."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument(
        "--local-cores", type=int, help="run here instead of on a cluster"
    )
    args = parser.parse_args()
    write_table(run(build_session(args.local_cores), args.data_dir), args.output)


if __name__ == "__main__":
    main()
