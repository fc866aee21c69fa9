"""Top-k dot products between sparse query vectors and the other vectors in their group.

The queries and the full group are each hash-partitioned into blocks of bounded size. A task
multiplies one block by another and keeps the top k per query, so only those pairs become rows.
A group that fits in one block is shuffled only once.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.operators.joins import count_tasks, lookup_join
from lodgelens.operators.ranking import top_k
from lodgelens.workspace import materialize

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_PER_BLOCK = 2_000_000
_COMMON_SHARE = 1 / 32
"""Terms in more than this fraction of a block's vectors are scored only after pruning."""
_MOST_COMMON_CELLS = 2**23
_TOLERANCE = 1e-9


def top_k_dot_products(vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest positive dot products per query vector: id, other_id, product.

    ``vectors`` has a unique bigint ``id``, a non-null ``group``, a non-null ``asks`` flag marking
    the queries, and arrays of distinct ``terms`` (numbers or strings) and their ``weights``.
    It is evaluated several times.
    """

    def count_entries(condition: Column) -> Column:
        return F.sum(F.when(condition, F.size("terms")))

    grids = materialize(
        vectors.groupBy("group")
        .agg(
            (count_entries(F.col("asks")) / ENTRIES_PER_BLOCK).alias("asking"),
            (count_entries(F.lit(True)) / ENTRIES_PER_BLOCK).alias("offered"),
            F.count("*").alias("count"),
        )
        .filter("asking > 0")
        .withColumns({"n_rows": F.ceil("asking"), "n_columns": F.ceil("offered")})
    )
    n_blocks = grids.agg(
        F.expr("sum(offered * n_rows + asking * (n_columns - 1))")
    ).first()[0]
    grid_shapes = grids.select("group", "n_rows", "n_columns")
    candidates = (
        _replicate_to_tiles(
            lookup_join(vectors, grid_shapes, ["group"], key_counts=grids)
        )
        .repartition(count_tasks(vectors, n_blocks or 0), "group", "tile")
        .groupBy("group", "tile")
        .applyInArrow(
            lambda tile: _top_k_in_tile(tile, k),
            "id bigint, other_id bigint, product double",
        )
    )
    return top_k(candidates, ["id"], [F.desc("product"), "other_id"], k).drop("rank")


def _replicate_to_tiles(vectors: DataFrame) -> DataFrame:
    """Replicate each vector along a column of tiles as a candidate, and each query along a row."""
    row, column = (
        F.pmod(F.xxhash64("id"), F.col(size_col))
        for size_col in ("n_rows", "n_columns")
    )
    column_tiles = F.expr("sequence(own_column, n_rows * n_columns - 1, n_columns)")
    row_tiles = F.expr("sequence(own_row * n_columns, (own_row + 1) * n_columns - 1)")
    tiles = F.when(F.col("asks"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return (
        vectors.withColumns({"own_row": row, "own_column": column})
        .withColumn("tile", F.explode(tiles))
        .withColumn("asks", F.expr("asks AND tile DIV n_columns = own_row"))
        .withColumn("is_offered", F.expr("tile % n_columns = own_column"))
        .select("group", "tile", "id", "asks", "is_offered", "terms", "weights")
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` matches per query within one tile, breaking ties by smallest id."""
    ids, is_query, is_candidate = (
        tile[name].to_numpy() for name in ("id", "asks", "is_offered")
    )
    lengths = pc.list_value_length(tile["terms"]).to_numpy()
    encoded = pc.list_flatten(tile["terms"]).combine_chunks().dictionary_encode()
    terms = encoded.indices.to_numpy()
    weights = pc.list_flatten(tile["weights"]).to_numpy()
    mask = is_candidate.repeat(lengths)
    index = _InvertedIndex(
        ids[is_candidate],
        lengths[is_candidate],
        terms[mask],
        weights[mask],
        len(encoded.dictionary),
    )
    ends = np.cumsum(lengths)
    other_ids = np.zeros((len(ids), k), np.int64)
    products = np.zeros((len(ids), k))
    for row in np.flatnonzero(is_query):
        query_slice = slice(ends[row] - lengths[row], ends[row])
        top_ids, scores = index.best(
            ids[row], terms[query_slice], weights[query_slice], k
        )
        other_ids[row, : len(top_ids)], products[row, : len(top_ids)] = top_ids, scores
    nonzero = np.nonzero(products)
    return pa.table(
        {
            "id": ids[nonzero[0]],
            "other_id": other_ids[nonzero],
            "product": products[nonzero],
        }
    )


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k > 0 else 0.0


class _InvertedIndex:
    """Postings for a block of vectors, sorted by term. Common terms are kept in a dense matrix."""

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n: int,
    ) -> None:
        vector_indices = np.arange(len(ids)).repeat(lengths)
        order = np.argsort(terms)
        self.ids = ids
        self.holders = vector_indices[order]
        self.weights = weights[order]
        self.places = {vector_id: i for i, vector_id in enumerate(ids.tolist())}
        self.lengths = np.bincount(terms, minlength=n)
        self.ends = np.cumsum(self.lengths)

        common = np.flatnonzero(self.lengths > len(ids) * _COMMON_SHARE)
        common = common[
            np.argsort(-self.lengths[common])[: _MOST_COMMON_CELLS // (len(ids) + 1)]
        ]
        self.rows = np.full(n, -1)
        self.rows[common], self.lengths[common] = np.arange(len(common)), 0
        is_common = self.rows[terms] >= 0
        self.matrix = np.zeros((len(common), len(ids)))
        self.matrix[self.rows[terms[is_common]], vector_indices[is_common]] = weights[
            is_common
        ]
        self.norms = np.sqrt(np.einsum("ij,ij->j", self.matrix, self.matrix))

    def best(
        self, query_id: int, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and values of the top ``k`` positive dot products with other vectors."""
        partial = self._rare_products(terms, weights)
        if query_id in self.places:
            partial[self.places[query_id]] = -np.inf
        rows = self.rows[terms]
        rows, weights = rows[rows >= 0], weights[rows >= 0]
        # Cauchy-Schwarz bound on how much the common terms can change each dot product.
        margin = self.norms * np.sqrt(weights @ weights)
        matched = np.flatnonzero(partial > 0)
        lower_bound = _kth_largest(partial[matched] - margin[matched], k)
        candidates = np.flatnonzero(
            partial + margin > max(lower_bound * (1 - _TOLERANCE), 0)
        )
        scores = partial[candidates] + (
            self.matrix[rows[:, None], candidates] * weights[:, None]
        ).sum(axis=0)
        is_top = (scores >= _kth_largest(scores, k)) & (scores > 0)
        other_ids = self.ids[candidates[is_top]]
        scores = scores[is_top]
        top_indices = np.lexsort((other_ids, -scores))[:k]
        return other_ids[top_indices], scores[top_indices]

    def _rare_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a query's dot product with each vector in the block, excluding common terms."""
        lengths = self.lengths[terms]
        offsets = np.arange(lengths.sum()) + (
            self.ends[terms] - lengths.cumsum()
        ).repeat(lengths)
        contributions = self.weights[offsets] * weights.repeat(lengths)
        scores = np.bincount(self.holders[offsets], contributions, len(self.ids))
        return scores.astype(float, copy=False)
