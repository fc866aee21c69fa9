"""Exact top-k document similarity search, using the cosine similarity of TF-IDF vectors.

Almost all documents share a term, but common terms have low weights, so bounds prune most pairs.
Each document is shuffled as one row, and tasks apply the bounds to whole blocks of its group.

For a group with very many blocks, that would cause too much replication. Such a group is searched
with joins on its terms instead, following Fagin's threshold algorithm:

1. The top postings of a document's terms give a lower bound (``floor``) on its k-th similarity.
2. The bound is split into a per-term threshold (``allowance``). A document that exceeds it on no
   term can't reach the bound, so only larger contributions are looked up.
3. Exact cosine similarity is computed for candidates whose upper bound, which includes the maximum
   unseen contribution (``hidden``), reaches the lower bound.

If no term dominates, pruning is ineffective and a document would look up much of its group. These
expensive documents are identified up front from the posting list sizes. They use block
multiplication, which does arithmetic for every pair but emits rows only for the top matches.

Among documents with the same signature, such as duplicates, only the first k + 1 are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.concurrency import run_concurrently
from lodgelens.operators.joins import lookup_join, salted_join, join_results
from lodgelens.operators.products import top_k_dot_products
from lodgelens.operators.ranking import top_k
from lodgelens.workspace import materialize

JOINS_PAY_ABOVE = 24_000_000
"""Groups with more entries use the join-based search. Affects only the plan, not the result."""
BLOCK_MULTIPLY_THRESHOLD = 500
"""Documents with fewer lookups never fall back to blocks. Affects only the plan, not the result."""
_PRODUCTS_PER_LOOKUP = 50
"""Approximate number of in-block products that cost as much as one joined and shuffled row."""

_POSTING_LIST_KEY = ["term", "group"]
_TIER_KEY = ["list", "tier"]
_SIGNATURE_KEY = ["group", "signature"]
_PAIR_KEY = ["id", "other_id"]
_LEAD_TERMS = 6
"""Number of terms used for the lower bound. More tighten it slightly; the result is the same."""
_ALLOWED_SHARE = 0.9
_TOLERANCE = 1e-9


def top_k_similar(term_counts: DataFrame, k: int) -> DataFrame:
    """Return each document's top ``k`` matches in its group: id, rank, other_id, similarity.

    ``term_counts`` has ``id``, a non-null ``group``, ``term``, ``occurrences`` and ``df`` (document
    frequency). Matching documents share at least one term.
    """
    documents = materialize(
        _document_vectors(term_counts.withColumn("weight", F.expr("occurrences / df")))
    )
    first_ids = top_k(
        documents.select("id", *_SIGNATURE_KEY), _SIGNATURE_KEY, ["id"], k + 1
    )
    representatives = materialize(
        first_ids.filter(F.col("rank") > k).selectExpr(
            *_SIGNATURE_KEY, "id AS stand_in"
        )
    )
    with_representative = lookup_join(
        documents, representatives, _SIGNATURE_KEY, "left"
    )

    pairs = _top_k_candidates(
        with_representative.filter("stand_in IS NULL OR id <= stand_in"), k
    )
    ranked = top_k(pairs, ["id"], [F.desc("similarity"), "other_id"], k)
    matches = materialize(ranked.select("id", "rank", "other_id", "similarity"))
    # A skipped duplicate reuses its representative's matches: the same k duplicates precede both.
    duplicates = with_representative.filter("id > stand_in").select("id", "stand_in")
    reused_matches = join_results(
        duplicates, matches.withColumnRenamed("id", "stand_in"), ["stand_in"]
    )
    return matches.unionByName(reused_matches.drop("stand_in"))


def _document_vectors(term_weights: DataFrame) -> DataFrame:
    """Return each document's ``norm``, shared ``terms``, their ``weights`` and a ``signature``.

    The signature covers everything that affects similarity to other documents. Terms unique to the
    document contribute only the sum of their squared weights.
    """
    return (
        term_weights.groupBy("id", "group")
        .agg(
            F.expr("sqrt(sum(weight * weight)) AS norm"),
            F.expr(
                "sort_array(collect_list(struct(term, weight)) FILTER (WHERE df > 1)) entries"
            ),
            F.expr("count_if(df > 1) AS n_entries"),
            F.expr("""struct(
                bit_xor(xxhash64(0, term, weight)) FILTER (WHERE df > 1) AS low_bits,
                bit_xor(xxhash64(1, term, weight)) FILTER (WHERE df > 1) AS high_bits,
                sum(if(df = 1, weight * weight, 0)) AS own_mass) AS signature"""),
        )
        .filter("n_entries > 0")
        .withColumns(
            {"terms": F.col("entries.term"), "weights": F.col("entries.weight")}
        )
        .drop("entries")
    )


def _top_k_candidates(documents: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs with their ``similarity``, a superset of each document's top ``k``."""
    normalized = F.expr("transform(weights, weight -> weight / norm) AS weights")
    vectors = documents.select(
        "id", "group", F.lit(True).alias("asks"), "terms", normalized
    )
    group_sizes = documents.groupBy("group").agg(F.sum("n_entries").alias("n_entries"))
    large_groups = materialize(
        group_sizes.filter(F.col("n_entries") > JOINS_PAY_ABOVE).select("group")
    )
    if large_groups.isEmpty():
        return _block_similarities(vectors, k)
    large_group_vectors = materialize(
        lookup_join(vectors, large_groups, ["group"], "semi")
    )
    entries = large_group_vectors.selectExpr(
        "id", "group", "inline(arrays_zip(terms, weights)) (term, weight)"
    )
    pairs = _search_postings(
        *_posting_lists(entries), large_group_vectors.select("id", "group"), k
    )
    return pairs.union(
        _block_similarities(lookup_join(vectors, large_groups, ["group"], "anti"), k)
    )


def _block_similarities(vectors: DataFrame, k: int) -> DataFrame:
    return top_k_dot_products(vectors, k).selectExpr(
        *_PAIR_KEY, "least(product, 1D) AS similarity"
    )


def _posting_lists(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a posting list, with a numeric ``list`` id, for each term shared within a group.

    Returns the postings (``id``, ``list``, ``weight``) and the ``count`` of postings per list.
    """
    shared_terms = entries.groupBy(*_POSTING_LIST_KEY).count().filter("count > 1")
    # The generated ids are non-deterministic, so materialize them before use.
    lists = materialize(
        shared_terms.withColumn("list", F.monotonically_increasing_id())
    )
    postings = lookup_join(
        entries, lists.drop("count"), _POSTING_LIST_KEY, key_counts=lists
    )
    return materialize(postings.select("id", "list", "weight")), lists.select(
        "list", "count"
    )


def _search_postings(
    postings: DataFrame, list_sizes: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Search the postings for a superset of each document's top ``k`` pairs, with ``similarity``."""
    other_postings = _alias_as_other(postings).withColumn(
        "tier", _tier(F.col("other_weight"))
    )
    entries = F.sort_array(F.collect_list(F.struct("list", "weight"))).alias("entries")
    probes, tier_sizes, vectors = run_concurrently(
        postings.sparkSession,
        lambda: _probes(postings, list_sizes, k),
        lambda: materialize(other_postings.groupBy(*_TIER_KEY).count()),
        lambda: materialize(postings.groupBy("id").agg(entries)),
    )
    expensive_ids = materialize(_expensive_documents(probes, tier_sizes, groups))
    candidates = _candidate_pairs(
        probes.join(expensive_ids, "id", "anti"), other_postings, tier_sizes
    )
    pairs = _exact_cosines(materialize(candidates), vectors)
    if expensive_ids.isEmpty():
        return pairs
    all_vectors = (
        vectors.join(groups, "id")
        .join(expensive_ids.withColumn("asks", F.lit(True)), "id", "left")
        .fillna({"asks": False})
        .selectExpr(
            "id", "group", "asks", "entries.list AS terms", "entries.weight AS weights"
        )
    )
    return pairs.union(_block_similarities(materialize(all_vectors), k))


def _probes(postings: DataFrame, list_sizes: DataFrame, k: int) -> DataFrame:
    """Return one row per document and posting list ``tier`` that may exceed its ``allowance``."""
    top_postings = materialize(
        top_k(postings, ["list"], [F.desc("weight"), "id"], k + 1)
    )
    bounded = _with_pruning_bounds(
        _with_peak_weights(postings, top_postings, list_sizes, k), top_postings, k
    )
    probes = materialize(bounded.filter("weight * peak > allowance"))
    tiers = F.sequence(
        _tier(F.col("peak")), _tier(F.expr("least(allowance / weight, peak)"))
    )
    return probes.withColumn("tier", F.explode(tiers))


def _expensive_documents(
    probes: DataFrame, tier_sizes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the ``id`` of each document whose lookups would cost more than block multiplication."""
    above_threshold = (
        lookup_join(
            probes.select("id", "n_products", *_TIER_KEY), tier_sizes, _TIER_KEY
        )
        .groupBy("id")
        .agg(F.sum("count").alias("n_lookups"), F.max("n_products").alias("n_products"))
        .filter(F.col("n_lookups") > BLOCK_MULTIPLY_THRESHOLD)
    )
    group_sizes = groups.groupBy("group").count()
    return (
        lookup_join(
            above_threshold.join(groups, "id"),
            group_sizes,
            ["group"],
            key_counts=group_sizes,
        )
        .filter(
            F.col("n_lookups") * _PRODUCTS_PER_LOOKUP
            > F.col("n_products") + F.col("count")
        )
        .select("id")
    )


def _candidate_pairs(
    probes: DataFrame, other_postings: DataFrame, tier_sizes: DataFrame
) -> DataFrame:
    """Return the (``id``, ``other_id``) pairs that the similarity bounds can't prune."""
    exceeds_threshold = F.expr("id <> other_id AND weight * other_weight > allowance")
    return (
        salted_join(
            other_postings,
            probes,
            _TIER_KEY,
            condition=exceeds_threshold,
            key_counts=tier_sizes,
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("sum(weight * other_weight - allowance) + max(hidden) AS at_most"),
            F.max("floor").alias("floor"),
        )
        .filter(F.col("at_most") >= F.col("floor") * (1 - _TOLERANCE))
        .select(*_PAIR_KEY)
    )


def _with_peak_weights(
    postings: DataFrame, top_postings: DataFrame, list_sizes: DataFrame, k: int
) -> DataFrame:
    """Add posting list statistics to each posting.

    ``count`` is the list's size, ``peak`` is the maximum weight among its other postings, and
    ``is_long`` is whether it has at least ``k`` other postings.
    """
    list_stats = top_postings.groupBy("list").agg(
        F.max("weight").alias("best"),
        F.expr("max(weight) FILTER (WHERE rank = 2) AS second"),
        (F.count("*") > k).alias("is_long"),
    )
    return materialize(
        lookup_join(
            postings,
            list_stats.join(list_sizes, "list"),
            ["list"],
            key_counts=list_sizes,
        ).selectExpr(
            "id",
            "list",
            "weight",
            "count",
            "if(weight = best, second, best) AS peak",
            "is_long",
        )
    )


def _with_pruning_bounds(
    postings: DataFrame, top_postings: DataFrame, k: int
) -> DataFrame:
    """Add each document's pruning bounds.

    ``floor`` is the lower bound on its k-th similarity, ``allowance`` is the per-term threshold,
    and ``hidden`` is the maximum unseen contribution. ``n_products`` is the total size of its
    terms' posting lists.
    """
    # Rank long lists separately from short ones, since they are guaranteed to yield k matches.
    by_contribution = [F.expr("weight * peak").desc(), "list"]
    top_terms = materialize(
        top_k(postings, ["id", "is_long"], by_contribution, _LEAD_TERMS)
    )
    lower_bounds = (
        salted_join(
            top_terms.select("id", "list", "weight"),
            _alias_as_other(top_postings),
            ["list"],
        )
        .filter("id <> other_id")
        .repartition("id")
        .groupBy(*_PAIR_KEY)
        .agg(F.expr("sum(weight * other_weight) AS floor"))
        .transform(top_k, ["id"], [F.desc("floor")], k)
        .filter(F.col("rank") == k)
        .select("id", "floor")
    )
    doc_window = Window.partitionBy("id")
    return (
        postings.join(lower_bounds, "id", "left")
        .fillna({"floor": 0.0})
        .withColumn(
            "allowance", F.col("floor") * _ALLOWED_SHARE / F.count("*").over(doc_window)
        )
        .withColumn(
            "hidden", F.expr("sum(least(allowance, weight * peak))").over(doc_window)
        )
        .withColumn("n_products", F.sum("count").over(doc_window))
        .drop("count", "is_long")
    )


def _alias_as_other(postings: DataFrame) -> DataFrame:
    return postings.selectExpr("list", "id AS other_id", "weight AS other_weight")


def _tier(weight: Column) -> Column:
    """Bucket weights from 1 down to 0 into log-scale tiers, so searches skip low-weight postings."""
    return F.least(F.floor(-F.log(8.0, weight)), F.lit(12))


def _exact_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute cosine similarity by sorting each pair's entries so that shared terms are adjacent."""
    products = """transform(array(sort_array(concat(entries, other_entries))), merged ->
        transform(merged, (entry, i) ->
            if(entry.list = get(merged, i + 1).list, entry.weight * merged[i + 1].weight, 0)))[0]"""
    cosine = (
        f"least(aggregate({products}, 0D, (total, product) -> total + product), 1D)"
    )
    return (
        salted_join(pairs, vectors.toDF("other_id", "other_entries"), ["other_id"])
        .join(vectors, "id")
        .selectExpr(*_PAIR_KEY, f"{cosine} AS similarity")
    )
