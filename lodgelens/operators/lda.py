"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

In each pass, tasks infer the topic mixtures of their documents and Spark aggregates the sufficient
statistics per term. Only the fixed-size model is collected to the driver.

For the same seed and partitioning, the mixtures match MLlib's ``LDA`` with a subsampling rate and
a learning offset of 1. MLlib runs inference one document at a time, which dominates its runtime;
here inference is vectorized over hundreds of documents at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.sampling import sample_gamma, generate_seeds

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS_PER_BLOCK = 2**18
"""Approximate size of an inference block (terms x topics). A single document may exceed it."""
_LENGTH_RATIO = 1.3
_CONVERGENCE_TOLERANCE = 1e-3
_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
_MIXTURE_SEED = 1_421_925_485
"""Seed for the final inference. MLlib's fitted models use it regardless of the training seed."""
_EPSILON = 1e-100
_BERNOULLI = np.array(
    [-3617 / 510, 7 / 6, -691 / 2730, 5 / 66, -1 / 30, 1 / 42, -1 / 30, 1 / 6]
)
_DIGAMMA_SERIES = _BERNOULLI / np.arange(16, 0, -2)


class _Model(NamedTuple):
    """The term-topic weight matrix and the Dirichlet prior on topic mixtures."""

    topics: np.ndarray
    prior: np.ndarray


class _PaddedBatch(NamedTuple):
    """A slice of a block's documents, with topic and term weights padded to a common length."""

    texts: slice
    topics: np.ndarray
    weights: np.ndarray


def topic_mixtures(
    df: DataFrame, vocab_size: int, n_topics: int, passes: int, seed: int
) -> DataFrame:
    """Fit an LDA model on ``df`` and add each row's topic mixture as the array column ``mix``.

    The ``features`` column must hold non-empty sparse term-weight vectors of size ``vocab_size``.
    """
    if n_topics < 2:
        raise ValueError(f"n_topics must be at least 2, not {n_topics}.")
    spark = df.sparkSession
    vector = F.unwrap_udt("features")
    term_ids = vector["indices"].alias("slots")
    weights = vector["values"].alias("weights")
    texts = df.select(F.monotonically_increasing_id().alias("row"), term_ids, weights)
    texts = texts.withColumn("part", F.spark_partition_id()).persist()
    try:
        model = spark.sparkContext.broadcast(
            tuple(_fit(texts, vocab_size, n_topics, passes, seed))
        )
    finally:
        texts.unpersist()
    initial_gamma = sample_gamma(spark, _MIXTURE_SEED, _INIT_GAMMA_SHAPE, n_topics)
    return df.withColumn(
        "mix", _topic_mixture_column(model, initial_gamma, term_ids, weights)
    )


def _fit(
    texts: DataFrame, vocab_size: int, n_topics: int, passes: int, seed: int
) -> _Model:
    """Fit the model, training each pass on a corpus-sized bootstrap sample."""
    spark = texts.sparkSession
    seeds = generate_seeds(texts.sparkSession, seed)
    partitions = range(texts.rdd.getNumPartitions())
    lambda_ = sample_gamma(spark, next(seeds), _INIT_GAMMA_SHAPE, n_topics * vocab_size)
    lambda_ = lambda_.reshape(n_topics, vocab_size).T.copy()
    model = _Model(
        np.exp(_dirichlet_expectation(lambda_)), np.full(n_topics, 1 / n_topics)
    )
    steps = 0
    for _ in range(passes):
        sample = texts.sample(withReplacement=True, fraction=1.0, seed=next(seeds))
        if sample.isEmpty():
            continue
        base_seed = next(seeds)
        starts = [
            sample_gamma(spark, base_seed + i, _INIT_GAMMA_SHAPE, n_topics)
            for i in partitions
        ]
        stats, mean_log_theta = _aggregate_sufficient_stats(
            sample, model, np.array(starts)
        )
        steps += 1
        rate = (1 + steps) ** -_LEARNING_DECAY
        lambda_ = (1 - rate) * lambda_ + rate * (stats + 1 / n_topics)
        model = _Model(
            np.exp(_dirichlet_expectation(lambda_)),
            _update_prior(model.prior, mean_log_theta, rate),
        )
    return model


def _aggregate_sufficient_stats(
    sample: DataFrame, model: _Model, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-topic counts and each topic's mean expected log proportion."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(tuple(model))
    topic_cols = [f"topic{topic}" for topic in range(len(model.prior))]
    schema = "slot bigint, n_texts bigint, " + ", ".join(
        f"{name} double" for name in topic_cols
    )
    try:
        totals = (
            sample.mapInArrow(
                partial(
                    _partition_sufficient_stats, broadcast_model, starts, topic_cols
                ),
                schema,
            )
            .groupBy("slot")
            .agg(*(F.sum(name).alias(name) for name in ("n_texts", *topic_cols)))
            .toArrow()
        )
    finally:
        broadcast_model.destroy()
    stats = np.zeros((len(model.topics) + 1, len(topic_cols)))
    stats[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in topic_cols]
    )
    return stats[:-1], stats[-1] / totals["n_texts"].to_numpy().sum()


def _partition_sufficient_stats(
    shared: Broadcast,
    starts: np.ndarray,
    sums: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's statistics per observed term, plus a row of summed log proportions."""
    model = _Model(*shared.value)
    topic_terms = model.topics.T.copy()
    vocab_size = len(model.topics)
    stats = np.zeros((len(sums), vocab_size + 1))
    n_texts = np.zeros(vocab_size + 1, np.int64)
    for batch in batches:
        _, unique_idx, counts = np.unique(
            batch["row"].to_numpy(), return_index=True, return_counts=True
        )
        batch = batch.take(unique_idx)
        lengths, term_ids, weights = _flatten_sparse_vectors(
            batch["slots"], batch["weights"]
        )
        initial_gamma = starts[batch["part"].to_numpy()].T
        log_theta = _dirichlet_expectation(
            _infer(model, initial_gamma, lengths, term_ids, weights)
        )
        pairs = list(zip(topic_terms, np.exp(log_theta)))
        phi_norm = sum(
            topic[term_ids] * theta.repeat(lengths) for topic, theta in pairs
        )
        ratios = weights * counts.repeat(lengths) / (phi_norm + _EPSILON)
        for total, (topic, theta) in zip(stats, pairs):
            total[:-1] += topic * np.bincount(
                term_ids, ratios * theta.repeat(lengths), vocab_size
            )
        stats[:, -1] += log_theta @ counts
        n_texts[-1] += counts.sum()
    nonzero = np.flatnonzero(stats.any(axis=0))
    yield pa.record_batch(
        [nonzero, n_texts[nonzero], *stats[:, nonzero]], ["slot", "n_texts", *sums]
    )


def _topic_mixture_column(
    shared: Broadcast, start: np.ndarray, term_ids: Column, weights: Column
) -> Column:
    @F.arrow_udf("array<double>")
    def infer_mixtures(term_ids: pa.Array, weights: pa.Array) -> pa.Array:
        initial_gamma = np.tile(start[:, None], len(term_ids))
        gamma = _infer(
            _Model(*shared.value),
            initial_gamma,
            *_flatten_sparse_vectors(term_ids, weights),
        )
        theta = (gamma / gamma.sum(axis=0)).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(term_ids) + 1) * len(start), theta
        )

    return infer_mixtures(term_ids, weights)


def _flatten_sparse_vectors(
    term_ids: pa.Array, weights: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = term_ids.value_lengths().to_numpy().astype(np.int64)
    return (
        lengths,
        term_ids.flatten().to_numpy().astype(np.int64),
        weights.flatten().to_numpy(),
    )


def _infer(
    model: _Model,
    start: np.ndarray,
    lengths: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Iterate the variational parameters (gamma) to convergence, with one column per document."""
    gamma = start.copy()
    offsets = np.cumsum(lengths) - lengths
    unconverged = np.argsort(lengths)
    while len(unconverged):
        is_active = np.empty(len(unconverged), bool)
        for run in _runs(
            np.cumsum(lengths[unconverged]) * len(gamma) // CELLS_PER_BLOCK
        ):
            block = unconverged[run]
            batches = list(
                _padded_batches(
                    model, offsets[block], lengths[block], term_ids, weights
                )
            )
            gamma[:, block], is_active[run] = _refine(
                gamma.take(block, axis=1), model.prior, batches
            )
        unconverged = unconverged[is_active]
    return gamma


def _runs(labels: np.ndarray) -> Iterator[slice]:
    boundaries = np.flatnonzero(np.diff(labels)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(labels)])


def _padded_batches(
    model: _Model,
    offsets: np.ndarray,
    lengths: np.ndarray,
    term_ids: np.ndarray,
    weights: np.ndarray,
) -> Iterator[_PaddedBatch]:
    """Bucket documents, already sorted by ascending length, into batches with little padding."""
    for texts in _runs(np.log(lengths + 8) // np.log(_LENGTH_RATIO)):
        positions = np.arange(lengths[texts][-1])
        is_term = positions < lengths[texts, None]
        indices = offsets[texts, None] + positions * is_term
        topics = model.topics.take(term_ids[indices], axis=0).swapaxes(1, 2).copy()
        yield _PaddedBatch(texts, topics, (weights[indices] * is_term)[:, None])


def _refine(
    gamma: np.ndarray, prior: np.ndarray, batches: list[_PaddedBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until at least half of a block converges. Return gamma and the unconverged mask."""
    is_active = np.ones(gamma.shape[1], bool)
    weighted_sums = np.empty(gamma.T.shape)
    while 2 * np.count_nonzero(is_active) > len(is_active):
        theta = np.exp(_digamma(gamma))
        theta_by_text = theta.T.copy()
        for texts, topics, weights in batches:
            phi_norm = theta_by_text[texts, None] @ topics
            phi_norm += _EPSILON
            ratios = np.divide(weights, phi_norm, out=phi_norm)
            np.matmul(topics, ratios.swapaxes(1, 2), out=weighted_sums[texts, :, None])
        new_gamma = theta * weighted_sums.T + prior[:, None]
        mean_change = np.abs(new_gamma - gamma).sum(axis=0) / len(gamma)
        gamma = np.where(is_active, new_gamma, gamma)
        is_active &= mean_change > _CONVERGENCE_TOLERANCE
    return gamma, is_active


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior, if it stays positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), for each column of ``alpha``."""
    values = _digamma(np.concatenate([alpha, alpha.sum(axis=0, keepdims=True)]))
    return values[:-1] - values[-1]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Evaluate the asymptotic series at ``x + 6``, minus six recurrence terms summed in pairs."""
    shifted, product = x + 6, x * (x + 5)
    correction = (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    series = np.zeros_like(x)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inverse_squared
    # Match MLlib's digamma, whose downward bias (up to 3e-9) affects the mixtures' sixth digit.
    bias = 1 / 60 / np.square(np.square(np.maximum(x, x - np.floor(x) + 49)))
    return np.log(shifted) - 0.5 * inverse - series - correction - bias


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    correction = sum((x + step) ** -2 for step in range(6))
    return (
        1 / shifted
        + 0.5 / shifted**2
        + np.polyval(_BERNOULLI, shifted**-2) / shifted**3
        + correction
    )
