"""Deterministic sampling."""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40
_MAX_FRACTION = 100


def sample_with_replacement(
    rows: DataFrame, key: str, fraction: float, seed: int
) -> DataFrame:
    """Sample each row ``fraction`` times on average, returning one row per draw.

    A row's Poisson-distributed draw count is derived from a hash of its ``key`` and the seed. Unlike
    ``DataFrame.sample``, the result doesn't depend on file layout, row order or task retries.
    """
    if not 0 <= fraction <= _MAX_FRACTION:
        raise ValueError(
            f"The fraction must lie between 0 and {_MAX_FRACTION}, not {fraction}."
        )
    uniform = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    thresholds = F.lit(_poisson_cdf(fraction)).cast("array<double>")
    draws = F.filter(thresholds, lambda threshold: uniform >= threshold)
    sampled = rows.filter(uniform >= math.exp(-fraction))
    return sampled.withColumn("_draw", F.explode(draws)).drop("_draw")


def _poisson_cdf(mean: float) -> list[float]:
    """Return the Poisson CDF at 0, 1, 2, ..., truncated below the largest normalized hash value."""
    cdf: list[float] = []
    pmf = cumulative = math.exp(-mean)
    while cumulative < 1 - 1 / _HASH_BUCKETS:
        cdf.append(cumulative)
        pmf *= mean / len(cdf)
        cumulative += pmf
    return cdf


def generate_seeds(spark: SparkSession, seed: int) -> Iterator[int]:
    """Return an infinite iterator of 64-bit seeds from ``java.util.Random``."""
    return iter(spark.sparkContext._jvm.java.util.Random(seed).nextLong, None)


def sample_gamma(spark: SparkSession, seed: int, shape: float, n: int) -> np.ndarray:
    """Draw ``n`` gamma variates with mean 1, using Breeze to match MLlib for the same seed."""
    gateway = spark.sparkContext._gateway
    # Pass two 32-bit words: Py4J sends a small scalar as an int, which seeds the RNG differently.
    seed_words = gateway.new_array(gateway.jvm.int, 2)
    seed_words[0], seed_words[1] = struct.unpack(">ii", struct.pack(">Q", seed % 2**64))
    rng = getattr(gateway.jvm, "org.apache.commons.math3.random.MersenneTwister")(
        seed_words
    )
    basis = getattr(gateway.jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(gateway.jvm, "breeze.stats.distributions.Gamma")(
        shape, 1 / shape, basis
    )
    return np.fromstring(gamma.sample(n).mkString(" "), sep=" ")
