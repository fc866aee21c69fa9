"""Soft domain classification of documents, using a naive Bayes model stored as a DataFrame."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.expressions import let, words
from lodgelens.llm.storage import store
from lodgelens.llm.tables import labelled_sample, select_texts

MAX_EXAMPLES = 10_000
SLOTS, MAX_DOMAINS = 2**16, 64
"""Words are feature-hashed into slots. One weight per slot and domain caps a model at 32 MB."""

_SMOOTHING = 0.1


class DomainModel(NamedTuple):
    """Domain names, their log priors, and a table of log-likelihood ``weights`` per hash slot."""

    domains: list[str]
    log_priors: list[float]
    slots: DataFrame


def fit_domains(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Train a naive Bayes classifier on the ``doc_id`` and ``domain`` pairs in ``labels``.

    Uses at most ``max_examples`` labelled documents, sampled by a hash of the id. Null domains
    are ignored. If a document has several domains, the first in sort order is used.
    """
    domain_labels = labels.select("doc_id", F.col("domain").cast("string"))
    examples = store(labelled_sample(docs, domain_labels, "domain", max_examples))
    counts = store(
        examples.select(
            "label", F.posexplode_outer(words("text")).alias("position", "word")
        )
        .groupBy("label", _feature_index("word"))
        .agg(
            F.count("word").alias("n_words"),
            F.count_if(_is_first_position("position")).alias("n_docs"),
        )
    )
    domain_totals = counts.groupBy("label").agg(F.sum("n_words"), F.sum("n_docs"))
    domain_totals = sorted(domain_totals.take(MAX_DOMAINS + 1))
    if len(domain_totals) > MAX_DOMAINS:
        raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")

    def log_likelihood(domain: str, n_words: int) -> Column:
        slot_count = F.zeroifnull(
            F.sum(F.when(F.col("label") == domain, F.col("n_words")))
        )
        return F.log((slot_count + _SMOOTHING) / (n_words + _SMOOTHING * SLOTS))

    weights = F.array(
        *(log_likelihood(domain, n_words) for domain, n_words, _ in domain_totals)
    )
    by_slot = counts.filter("n_words > 0").groupBy("slot")
    return DomainModel(
        [domain for domain, _, _ in domain_totals],
        [math.log(n_docs) for _, _, n_docs in domain_totals],
        store(by_slot.agg(weights.cast("array<double>").alias("weights"))),
    )


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``n_tokens`` and ``posteriors`` (in ``model.domains`` order) for each ``doc_id``.

    Tokens are whitespace-separated words. Naive Bayes assumes they are independent, which makes it
    overconfident on long texts. Dividing the log-likelihood by the square root of the token count
    keeps the posteriors of mixed-domain texts soft. Null or empty texts get the priors. Duplicate
    rows count once, and rows with a null ``doc_id`` are dropped.
    """
    # A document's words are contiguous, so each task partially aggregates them before the shuffle.
    n_rows = F.count_if(_is_first_position("position"))
    n_tokens = (F.count("word") / n_rows).cast("bigint")
    scores = [
        F.zeroifnull(F.sum(F.col("weights")[i])) / n_rows / F.sqrt(n_tokens + 1)
        + log_prior
        for i, log_prior in enumerate(model.log_priors)
    ]
    return (
        select_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode_outer(words("text")).alias("position", "word"))
        .withColumn("slot", _feature_index("word"))
        .join(F.broadcast(model.slots), "slot", "left")
        .groupBy("doc_id")
        .agg(
            n_tokens.alias("n_tokens"),
            F.array(*scores).cast("array<double>").alias("scores"),
        )
        .select("doc_id", "n_tokens", _softmax(F.col("scores")).alias("posteriors"))
    )


def _feature_index(word_col: str) -> Column:
    hashed = F.pmod(F.xxhash64(word_col), F.lit(SLOTS))
    return F.when(F.col(word_col).isNotNull(), hashed).alias("slot")


def _is_first_position(position_col: str) -> Column:
    """Return true for exactly one exploded row per text, even if the text has no words."""
    return F.zeroifnull(position_col) == 0


def _softmax(scores: Column) -> Column:
    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    exps = let(
        F.array_max(scores),
        lambda x_max: F.transform(scores, lambda x: F.exp(x - x_max)),
    )
    return let(exps, normalise)
