"""Score document quality with a k-nearest-neighbours classifier over latent semantic analysis (LSA) embeddings.

Terms are a text's words and their word shapes: case, punctuation, length, and whether the word is part of a repeated
phrase. The leading singular vectors of the labelled documents' TF-IDF matrix span the latent space. The labelled
vectors are broadcast, and neighbours are found by exact brute-force search, one block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from navlake.llm.arrays import list_array, mix_hash
from navlake.llm.frames import annotate, broadcast_model, sample_labelled_documents
from navlake.llm.texts import Words

# Words and word shapes are each hashed into 2 ** _BUCKET_BITS buckets.
_BUCKET_BITS = 9
TERMS = 2 << _BUCKET_BITS
# Number of query vectors and labelled vectors per matrix multiplication.
_QUERY_BLOCK, _LABELLED_BLOCK = 512, 2048
# A neighbour's weight is its similarity raised to this power.
_WEIGHT_POWER = 4

# ASCII character classes used in word-shape features.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"#$%&*+=@^_`~",
    b"/<>\\{|}",
)
_BYTE_CLASS_FLAGS = np.array(
    [
        sum((byte in chars) << bit for bit, chars in enumerate(_CHARACTER_CLASSES))
        for byte in range(256)
    ],
    np.uint8,
)


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row per text holding ``sqrt(term count / word count)`` for each term."""
    words = Words(texts)
    hashes = words.hashes()
    row_offsets = words.owners() * TERMS
    shapes = np.bitwise_or.reduceat(
        _BYTE_CLASS_FLAGS.take(words.data), words.starts
    ).astype(np.int64)
    shapes |= (
        np.minimum((words.ends - words.starts) // 4, 7) << 8
        | words.repeated(hashes, 3) << 11
    )
    word_terms, shape_terms = (
        (term >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        for term in (hashes, mix_hash(shapes))
    )
    flat_indices = np.concatenate(
        (row_offsets + word_terms, row_offsets + shape_terms + TERMS // 2)
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * TERMS).reshape(-1, TERMS)
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None]).astype(np.float32)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """The ``projection`` from terms to the latent space, and the training examples' unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return L2-normalized embeddings. A text without words maps to the zero vector."""
        return _l2_normalize_rows(term_frequencies(texts) @ self.projection)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the cosine similarities and labels of each query's ``k`` nearest neighbours, in arbitrary order."""
        top_scores = np.empty((len(queries), 0), np.float32)
        labels = np.empty((len(queries), 0), self.labels.dtype)
        for start in range(0, len(self.vectors), _LABELLED_BLOCK):
            similarities = queries @ self.vectors[start : start + _LABELLED_BLOCK].T
            top = _top_k_indices(similarities, k)
            top_scores = np.hstack(
                (top_scores, np.take_along_axis(similarities, top, axis=1))
            )
            labels = np.hstack((labels, self.labels[start + top]))
            top = _top_k_indices(top_scores, k)
            top_scores = np.take_along_axis(top_scores, top, axis=1)
            labels = np.take_along_axis(labels, top, axis=1)
        return top_scores, labels


def _top_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(matrix, -min(k, matrix.shape[1]), axis=1)[:, -k:]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    dimensions: int = 64,
) -> QualityModel:
    """Train on at most ``max_documents`` documents, labelled 1 (good) or 0 (bad) in ``labels``.

    The limit bounds the data collected to the driver (4 KB per document) and the broadcast size (4 bytes per document
    for each of the ``dimensions``).
    """

    def vectorize(texts: pa.Array) -> dict:
        return {
            "terms": list_array(
                term_frequencies(texts).ravel(), np.arange(len(texts) + 1) * TERMS
            )
        }

    sample = annotate(
        sample_labelled_documents(docs, labels, label_col, max_documents),
        lambda: vectorize,
        "terms array<float>",
    )
    table = (
        sample.select("label", "terms", xxhash64("text").alias("place"))
        .toArrow()
        .sort_by("place")
    )
    frequencies = pc.list_flatten(table["terms"]).to_numpy().reshape(-1, TERMS)
    idf = (
        1 + np.log((1 + len(table)) / (1 + np.count_nonzero(frequencies, axis=0)))
    ).astype(np.float32)
    tfidf = _l2_normalize_rows(frequencies * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(table))]
    return QualityModel(
        projection,
        _l2_normalize_rows(frequencies @ projection),
        table["label"].to_numpy().astype(np.int8),
    )


def _predict_knn(model: QualityModel, neighbours: int, texts: pa.Array) -> dict:
    scores, max_similarities = [], []
    for start in range(0, len(texts), _QUERY_BLOCK):
        similarities, labels = model.nearest(
            model.embed(texts[start : start + _QUERY_BLOCK]), neighbours
        )
        similarities = np.clip(similarities.astype(float), 0, 1)
        weights = similarities**_WEIGHT_POWER
        scores.append(
            (weights * labels).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-300)
        )
        max_similarities.append(similarities.max(axis=1, initial=0))
    return {
        "score": np.concatenate(scores),
        "nearest_similarity": np.concatenate(max_similarities),
    }


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add ``score``, the weighted fraction of good documents among the ``neighbours``, and ``nearest_similarity``.

    No shuffle is required. Ties at the cutoff are truncated, so at most ``neighbours`` examples vote. The score is 0
    for texts with no similar training example, null texts, texts without words, and all texts if there were no labels.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return annotate(
        docs,
        lambda: partial(_predict_knn, model_broadcast.value, neighbours),
        "score double, nearest_similarity double",
    )
