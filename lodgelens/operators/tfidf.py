"""Term statistics and TF-IDF keyword extraction.

A term's weight is ``tf * N / df``: its relative frequency in the target, times the corpus size
divided by its document frequency. No log scaling, smoothing, stemming or stop words are applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.functions.text import terms
from lodgelens.operators.broadcasts import (
    bytes_by_part,
    fits_broadcast,
    split_at_broadcast_limit,
)
from lodgelens.operators.joins import (
    count_tasks,
    assign_shards,
    null_safe_join,
    salted_join,
    repartition_if_small,
)
from lodgelens.operators.ranking import Order, top_k
from lodgelens.workspace import materialize

TEXT_BYTES_PER_TASK = 8 * 2**20
COUNTS_PER_TASK = 1_000_000
"""Target text bytes to count and rows to rank per task. The task count scales with the input."""
_SHARDS_PER_TASK = 8
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Vocabulary:
    """Corpus statistics: a materialized table of ``term`` and ``df``, and the corpus size ``N``."""

    frequencies: DataFrame
    n_documents: int

    @classmethod
    def of(
        cls, documents: DataFrame, text: str, targets: DataFrame | None = None
    ) -> Vocabulary:
        """Build a vocabulary from one document per ``id``. ``N`` includes documents with no terms.

        Pass ``targets`` when only a few of the documents will be scored. Terms absent from the
        targets may then be filtered out before the shuffle.
        """
        doc_terms = _explode_distinct_terms(
            repartition_if_small(documents.select("id", text), "id"), text
        )
        if targets is not None:
            target_terms = materialize(
                _explode_distinct_terms(targets, text).distinct()
            )
            if fits_broadcast(target_terms):
                doc_terms = doc_terms.join(F.broadcast(target_terms), "term", "semi")
        frequencies = doc_terms.groupBy("term").agg(F.count("*").alias("df"))
        spark = documents.sparkSession
        return cls(
            *run_concurrently(spark, lambda: materialize(frequencies), documents.count)
        )

    def attach(self, counts: DataFrame) -> DataFrame:
        """Join the document frequency ``df`` onto ``counts`` by ``term``.

        The most frequent terms are broadcast, up to the size limit. They account for most rows and
        all of the skew, so only rows with rare terms are shuffled. Splitting the join this way
        evaluates ``counts`` twice.
        """
        freq_bucket = F.floor(F.log2("df"))
        bucket_sizes = dict(
            sorted(bytes_by_part(self.frequencies, freq_bucket).items(), reverse=True)
        )
        common_buckets, rare_buckets = split_at_broadcast_limit(
            self.frequencies, bucket_sizes
        )
        if not rare_buckets:
            return counts.join(F.broadcast(self.frequencies), "term")
        common_terms = F.broadcast(
            self.frequencies.filter(freq_bucket.isin(common_buckets))
        )
        rare_terms = self.frequencies.filter(freq_bucket.isin(rare_buckets))
        rare_counts = counts.join(common_terms, "term", "anti")
        rare_counts = salted_join(
            rare_counts,
            rare_terms,
            ["term"],
            key_counts=rare_terms.withColumnRenamed("df", "count"),
        )
        return counts.join(common_terms, "term").unionByName(rare_counts)

    def idf(self) -> Column:
        """Return the inverse document frequency ``N / df``. Requires a ``df`` column."""
        return self.n_documents / F.col("df")


def document_frequency(documents: DataFrame, text: str) -> DataFrame:
    """Return each ``term`` with ``df``, the number of rows whose text contains it."""
    return (
        _explode_distinct_terms(documents, text)
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


def _explode_distinct_terms(documents: DataFrame, text: str) -> DataFrame:
    return documents.select(
        F.explode(F.array_distinct(terms(F.col(text)))).alias("term")
    )


def term_counts(
    documents: DataFrame,
    keys: Sequence[str],
    text: str,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Count ``occurrences`` per document and ``term``, with the document length as ``n_terms``.

    Each row's sorted terms are run-length encoded, which avoids a shuffle. If ``only`` is given,
    all other terms are ignored.
    """
    tokens = terms(F.col(text))
    if only is not None:
        tokens = F.filter(tokens, lambda term: term.isin(*only))
    run_ends = """filter(
        transform(_sorted, (term, i) -> if(term <=> get(_sorted, i + 1), -1, i)), i -> i >= 0)"""
    runs = """transform(_ends, (last, run) -> named_struct(
        'term', _sorted[last], 'occurrences', bigint(last - coalesce(get(_ends, run - 1), -1))))"""
    return (
        documents.select(*keys, F.sort_array(tokens).alias("_sorted"))
        .withColumns({"_ends": F.expr(run_ends), "n_terms": F.size("_sorted")})
        .select(*keys, F.inline(F.expr(runs)), "n_terms")
    )


def pooled_term_counts(
    texts: DataFrame, keys: Sequence[str], text: str, distinct: bool = False
) -> DataFrame:
    """Count and materialize the ``occurrences`` of each ``term`` across each group's texts.

    Texts are shuffled before tokenizing because exploded terms are much larger. Large groups are
    counted per shard and then summed. With ``distinct``, rows are deduplicated before counting.
    """
    n_bytes = F.zeroifnull(F.octet_length(text)) + _BYTES_PER_ROW
    group_sizes = texts.groupBy(*keys).agg(F.sum(n_bytes).alias("count"))
    sharding = _GroupSharding(group_sizes, keys, TEXT_BYTES_PER_TASK)
    partitioned = sharding.mark(texts).repartition(sharding.n_tasks, *keys, "_shard")
    counts = materialize(
        (partitioned.distinct() if distinct else partitioned)
        .select(*keys, "_shard", F.explode(terms(F.col(text))).alias("term"))
        .groupBy(*keys, "_shard", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    unsharded = counts.filter("_shard IS NULL").drop("_shard")
    if not sharding.has_shards:
        return unsharded
    sharded = counts.filter("_shard IS NOT NULL").repartition(
        sharding.n_tasks, *keys, "term"
    )
    merged = sharded.groupBy(*keys, "term").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return unsharded.unionByName(materialize(merged))


def keywords(
    counts: DataFrame, keys: Sequence[str], vocabulary: Vocabulary, k: int
) -> DataFrame:
    """Return each target's top ``k`` terms by TF-IDF, from per-document or pooled term counts.

    Terms are ordered by ``occurrences / df``, which sorts like the weight but keeps equal ratios
    exactly equal. Ties are broken by code point.
    """
    order = [F.expr("occurrences / df").desc(), "term"]
    if "n_terms" in counts.columns:
        top_terms = top_k(vocabulary.attach(counts), keys, order, k)
    else:
        top_terms = _top_pooled_terms(counts, keys, vocabulary, order, k)
    weight = F.expr("occurrences / n_terms") * vocabulary.idf()
    return top_terms.select(*keys, "rank", "term", weight.alias("tf_idf"))


def _top_pooled_terms(
    counts: DataFrame, keys: Sequence[str], vocabulary: Vocabulary, order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` terms per group, with ``df``, ``rank`` and the group's ``n_terms``."""
    group_sizes = counts.groupBy(*keys).agg(
        F.expr("count(*) count"), F.expr("sum(occurrences) n_terms")
    )
    sharding = _GroupSharding(group_sizes, keys, COUNTS_PER_TASK)
    with_shards = sharding.mark(vocabulary.attach(counts))
    window = Window.partitionBy(*keys).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = F.row_number().over(window)
    n_terms = F.sum("occurrences").over(full_window)
    unsharded = with_shards.filter("_shard IS NULL").repartition(
        sharding.n_tasks, *keys
    )
    top_terms = unsharded.withColumns({"rank": rank, "n_terms": n_terms}).filter(
        F.col("rank") <= k
    )
    if not sharding.has_shards:
        return top_terms
    sharded = with_shards.filter("_shard IS NOT NULL").repartition(
        sharding.n_tasks, *keys, "_shard"
    )
    term_totals = sharding.sizes.drop("count")
    return top_terms.unionByName(
        null_safe_join(top_k(sharded, keys, order, k), term_totals, keys, "left")
    )


class _GroupSharding:
    """Shards large groups to bound the load per task, using each group's ``count`` as its size."""

    def __init__(
        self, sizes: DataFrame, keys: Sequence[str], size_per_task: int
    ) -> None:
        self.sizes, self._keys = materialize(sizes), keys
        self._per_shard = size_per_task // _SHARDS_PER_TASK
        total_size, max_size = (
            self.sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
        )
        self.n_tasks = count_tasks(sizes, total_size / size_per_task)
        self.has_shards = max_size > self._per_shard

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add a ``_shard`` column: the shard ID for large groups, or null for unsharded groups."""
        if not self.has_shards:
            return rows.withColumn("_shard", F.lit(None).cast("bigint"))
        return assign_shards(rows, self._keys, "_shard", self.sizes, self._per_shard)
