"""Score text quality with a k-nearest-neighbours classifier.

A text's feature vector (the ``profile`` column) is built from four kinds of hashed term counts:
words, word shapes, word lengths, and the distance to each word's previous occurrence. Latent
semantic analysis (LSA) of the labelled examples gives the axes onto which all texts are projected.
The labelled vectors are broadcast, so scoring is one pass over the corpus without a shuffle.

See Deerwester et al., "Indexing by latent semantic analysis", 1990.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.batches import as_lists, hash_strings, slice_batches, split_words
from lodgelens.llm.storage import store
from lodgelens.llm.tables import labelled_sample, select_texts

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 15

_WORD_SLOTS = 704
_SHAPE_SLOTS = 256
_LENGTH_SLOTS = 32
_GAP_SLOTS = 32
_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS + _LENGTH_SLOTS + _GAP_SLOTS
_SHAPES = {
    r"[\p{Ll}\p{Lo}\p{M}]+": "x",
    r"\p{Lu}{2,}": "XX",
    r"\p{Lu}": "X",
    r"\p{N}+": "9",
}
_BLOCK_PRODUCTS = 2**20
"""Number of cosine similarities that a task holds in memory at a time."""


class QualityModel(NamedTuple):
    """The LSA axes and the deduplicated training unit vectors with their label counts."""

    axes: np.ndarray
    vectors: np.ndarray
    n_good: np.ndarray
    n_labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    At most ``max_examples`` documents are sampled by a hash of the id. This bounds the input of the
    single task that computes the axes, and the number of vectors collected and broadcast. Null and
    other label values are ignored, and a document with both labels is treated as bad.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    if valid_labels.isEmpty() or docs.isEmpty():
        return QualityModel(
            np.zeros((_SLOTS, 0)), np.zeros((0, 0)), np.zeros(0), np.zeros(0)
        )
    features_df = store(
        labelled_sample(docs, valid_labels, "quality", max_examples)
        .select(F.col("label").cast("int"), "text")
        .mapInArrow(_featurize_examples, "label int, profile array<float>")
    )
    axes_df = features_df.coalesce(1).mapInArrow(
        partial(_latent_axes, dimensions), "weight double"
    )
    axes = axes_df.toArrow()["weight"].to_numpy().reshape(-1, dimensions)
    schema = "label int, vector array<double>"
    examples = features_df.mapInArrow(partial(_project, axes), schema).toArrow()
    vectors = pc.list_flatten(examples["vector"]).to_numpy().reshape(-1, dimensions)

    # Merge duplicate vectors into one neighbour with several labels, so they never tie in the top k.
    vectors, inverse = np.unique(vectors.round(12), axis=0, return_inverse=True)
    n_good = np.bincount(inverse, examples["label"].to_numpy(), len(vectors))
    return QualityModel(
        axes, vectors, n_good, np.bincount(inverse, minlength=len(vectors))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, replacing any existing column of that name.

    The score is the fraction of good labels among the nearest neighbours of the full ``text``,
    weighted by cosine similarity. It depends only on the text, so duplicate rows and null ids need
    no special handling. A text with no similar example, such as a null or blank one, falls back to
    the fraction over all examples, or to 0.5 if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = QualityModel(*broadcast_model.value)
        batches = slice_batches([pa.record_batch({"text": texts.fill_null("")})])
        scores = [
            _knn_scores(_feature_vectors(batch["text"]), fitted, neighbours)
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.withColumn("score", score("text"))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label (1 if ``score >= 0.5``)."""
    scored = score_quality(select_texts(docs), model)
    return scored.select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows whose text scores at least 0.5, leaving all columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.filter(F.col("score") >= 0.5).select("doc.*")


def _knn_scores(
    features: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    if not len(model.vectors):
        return np.full(len(features), 0.5)
    vectors = _l2_normalize(features @ model.axes)
    k = min(neighbours, len(model.vectors))
    scores = np.full(len(vectors), model.n_good.sum() / model.n_labels.sum())
    good_fraction = model.n_good / model.n_labels
    block_size = max(1, _BLOCK_PRODUCTS // len(model.vectors))
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ model.vectors.T
        nearest = np.argpartition(similarities, -k, axis=1)[:, -k:]
        weights = np.maximum(np.take_along_axis(similarities, nearest, axis=1), 0)
        good_weight = (weights * good_fraction[nearest]).sum(axis=1)
        total = weights.sum(axis=1)
        np.divide(
            good_weight, total, out=scores[start : start + block_size], where=total > 0
        )
    return scores.round(9)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features = as_lists(
            _feature_vectors(batch["text"]).ravel(), np.arange(len(batch)) * _SLOTS
        )
        yield batch.select(["label"]).append_column("profile", features)


def _iter_feature_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the labels and feature matrix of the examples in blocks of bounded size."""
    block_size = _BLOCK_PRODUCTS // _SLOTS
    for batch in batches:
        for block in (
            batch.slice(start, block_size) for start in range(0, len(batch), block_size)
        ):
            features = block["profile"].flatten().to_numpy().reshape(-1, _SLOTS)
            yield block["label"], features.astype(np.float64)


def _latent_axes(
    dimensions: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top right singular vectors of the IDF-weighted feature matrix, scaled by IDF."""
    gram = np.zeros((_SLOTS, _SLOTS))
    doc_freq = np.zeros(_SLOTS)
    n_examples = 0
    for _, features in _iter_feature_blocks(batches):
        gram += features.T @ features
        doc_freq += np.count_nonzero(features, axis=0)
        n_examples += len(features)
    idf = 1 + np.log((1 + n_examples) / (1 + doc_freq))
    _, eigenvectors = np.linalg.eigh(gram * np.outer(idf, idf))
    yield pa.record_batch(
        {"weight": (idf[:, None] * eigenvectors[:, -dimensions:]).ravel()}
    )


def _project(
    axes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for labels, features in _iter_feature_blocks(batches):
        vectors = as_lists(
            _l2_normalize(features @ axes).ravel(),
            np.arange(len(labels)) * axes.shape[1],
        )
        yield pa.record_batch({"label": labels, "vector": vectors})


def _feature_vectors(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: the square roots of its relative term frequencies."""
    words, counts = split_words(texts)
    row = np.repeat(np.arange(len(counts)), counts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    shapes = vocabulary
    for pattern, replacement in _SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    lengths = np.minimum(pc.utf8_length(vocabulary).to_numpy(), _LENGTH_SLOTS - 1)

    def count_terms(terms: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_indices = row * n_buckets + (terms % n_buckets).astype(np.int64)
        return np.bincount(flat_indices, minlength=len(counts) * n_buckets).reshape(
            -1, n_buckets
        )

    term_counts = [
        count_terms(hash_strings(pc.utf8_lower(vocabulary))[word_ids], _WORD_SLOTS),
        count_terms(hash_strings(shapes)[word_ids], _SHAPE_SLOTS),
        count_terms(lengths[word_ids], _LENGTH_SLOTS),
        count_terms(_gap_buckets(word_ids, row), _GAP_SLOTS),
    ]
    return np.sqrt(np.hstack(term_counts) / np.maximum(counts, 1)[:, None]).astype(
        np.float32
    )


def _gap_buckets(word_ids: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each word's previous occurrence in the same text.

    First occurrences get bucket 0.
    """
    order = (
        np.sort(word_ids.astype(np.int64) * 2**32 + np.arange(len(word_ids))) % 2**32
    )
    previous, current = order[:-1], order[1:]
    is_repeat = (word_ids[previous] == word_ids[current]) & (
        row[previous] == row[current]
    )
    buckets = np.zeros(len(word_ids), np.int64)
    buckets[current[is_repeat]] = np.frexp(current[is_repeat] - previous[is_repeat])[1]
    return buckets
