"""Equi-joins that handle data skew in the join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.filesystem import count_input_splits
from lodgelens.operators.broadcasts import fits_broadcast

ROWS_PER_SHARD = 100_000
MAX_SALTED_KEYS = 100_000
"""Maximum number of hot keys to broadcast. Any omitted key has at most 1/100,000 of the rows."""


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    table_bytes: int | None = None,
    key_counts: DataFrame | None = None,
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``table``, broadcasting it if small and salting otherwise.

    Estimating the size of ``table`` evaluates it again, so materialize it if it is expensive.
    """
    if fits_broadcast(table, table_bytes):
        return _join(df, F.broadcast(table), keys, how, condition)
    salt_options = {"key_counts": key_counts, "rows_per_shard": rows_per_shard}
    return salted_join(df, table, keys, how, condition=condition, **salt_options)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    key_counts: DataFrame | None = None,
    rows_per_shard: int | None = None,
) -> DataFrame:
    """Run a shuffle join that splits each hot key of ``df`` into shards of about equal size.

    Rows of ``table`` with a hot key are replicated to each of its shards; other keys have one
    shard and add no overhead. The salt is a hash of the row, so it is stable across task retries.
    Aggregate exact duplicates into counts beforehand, as they would all get the same salt.

    Detecting hot keys takes an extra pass over the keys of ``df``, unless ``key_counts`` provides
    a ``count`` per key. ``how`` must be ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A salted join can't be a {how!r} join.")
    salted, replicated = shard(df, table, keys, "_shard", key_counts, rows_per_shard)
    return _join(
        salted, replicated.hint("merge"), [*keys, "_shard"], how, condition
    ).drop("_shard")


def shard(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    name: str,
    key_counts: DataFrame | None = None,
    rows_per_shard: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``name`` to both join sides, replicating ``table`` rows per salt."""
    rows_per_shard = rows_per_shard or ROWS_PER_SHARD
    if key_counts is None:
        key_counts = df.groupBy(*keys).count()
    hot_keys = _hot_keys(key_counts, keys, rows_per_shard)
    n_shards = F.coalesce("_shards", F.lit(1))
    key_types = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(key_types[key]) for key in keys))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
        return joined.select(*side.columns, salt.alias(name))

    salted = with_salt(df, F.pmod(F.xxhash64(*df.columns), n_shards))
    return salted, with_salt(table, F.explode(F.sequence(F.lit(0), n_shards - 1)))


def assign_shards(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    key_counts: DataFrame,
    rows_per_shard: int,
) -> DataFrame:
    """Add a salt column for keys whose ``count`` exceeds ``rows_per_shard``; others get null."""
    hot_keys = _hot_keys(key_counts, keys, rows_per_shard)
    joined = df.join(
        F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot_key"), "left"
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.col("_shards"))
    return joined.select(*df.columns, salt.alias(name))


def _hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    # Hashing gives every key, including nulls and long strings, a fixed size in the broadcast.
    return (
        key_counts.filter(F.col("count") > rows_per_shard)
        .groupBy(F.xxhash64(*keys).alias("_hot_key"))
        .agg(F.ceil(F.sum("count") / rows_per_shard).alias("_shards"))
        .orderBy(F.desc("_shards"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
    )


def join_results(df: DataFrame, results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``results``, computed once per distinct key, back to the matching rows of ``df``.

    Only the size of ``df`` is estimated, so the expensive ``results`` are evaluated once.
    """
    if fits_broadcast(df):
        return _join(F.broadcast(df), results, keys, "inner")
    return salted_join(df, results, keys)


def null_safe_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match each other."""
    return _join(df, table, keys, how, equal=lambda left, right: left.eqNullSafe(right))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Passing unique ``keys`` lets a later aggregation on them reuse the shuffle. A DataFrame that
    already has at least one file or full input split per core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, *keys) if count_input_splits(df) < n_cores else df


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_if_small``, but always shuffle. Use before an explode multiplies rows."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, count_input_splits(df)), *keys)


def count_tasks(df: DataFrame, min_tasks: float) -> int:
    """Round ``min_tasks`` up to a positive multiple of the core count to balance the load."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(min_tasks / n_cores), 1)


def _join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
    equal: Callable[[Column, Column], Column] = operator.eq,
) -> DataFrame:
    """Join on ``keys`` and an optional extra condition, dropping the duplicate key columns."""
    key_aliases = {key: f"_twin_{key}" for key in keys}
    predicates = [equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    joined = df.join(
        table.withColumnsRenamed(key_aliases), reduce(operator.and_, predicates), how
    )
    return joined.drop(*key_aliases.values())
