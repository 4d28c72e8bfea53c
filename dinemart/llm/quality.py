"""A k-nearest-neighbour document quality classifier over latent semantic analysis (LSA) vectors.

Each text is represented as a bag of terms covering words, word shapes, word lengths and repetition. The latent space
is a truncated SVD of the labelled examples' TF-IDF matrix (Deerwester et al., 1990). The example vectors are
broadcast and searched exhaustively for each text, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.llm.columns import document_key
from dinemart.llm.hash_arrays import hash_rows
from dinemart.llm.words import Words, split_words
from dinemart.llm.workers import as_bytes, map_texts

MAX_EXAMPLES = 8192
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 32
THRESHOLD = 0.3
NEUTRAL_SCORE = 0.5

_WORD_TERMS = 750
_SHAPE_TERMS = 254
_LENGTH_TERMS = 16
_REPEAT_TERMS = 4
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _REPEAT_TERMS
# Downweight word features: they mostly capture language and topic, and would dominate the fewer structural features.
_WORD_WEIGHT = 0.5

_TEXT_BATCH_SIZE = 1024
_MATMUL_BATCH_SIZE = 128
# Unit vectors quantised to this scale have exact dot products, so scores do not depend on how texts are batched.
_QUANTISATION_SCALE = 2.0**24


@dataclass(frozen=True)
class QualityModel:
    """A fitted term-to-latent ``projection``, with the training examples' unit ``vectors`` and binary ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = MAX_EXAMPLES,
        dimensions: int = DIMENSIONS,
        neighbours: int = NEIGHBOURS,
    ) -> QualityModel:
        """Fit on the full text of at most ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

        The limit bounds the data collected (4 KB per example) and broadcast (8 bytes per example per dimension).
        Labels other than 0 and 1, null ids and texts with no words are ignored. Rows are deduplicated, and an id
        with conflicting labels is treated as 0.
        """
        doc_labels = (
            labels.where(F.col(label_col).isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min(label_col).cast("int").alias("label"))
        )
        sampled = (
            doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_examples)
        )
        examples = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
        terms = map_texts(docs.sparkSession, "text", _serialize_term_weights, "binary")
        features = examples.select(
            document_key().alias("key"), "label", terms.alias("terms")
        ).distinct()
        table = features.orderBy(F.xxhash64("key")).limit(max_examples).toArrow()
        weights = np.frombuffer(
            b"".join(as_bytes(table["terms"].combine_chunks())), np.float32
        ).reshape(-1, NUM_TERMS)
        has_words = weights.any(axis=1)
        return cls._from_examples(
            weights[has_words],
            table["label"].to_numpy()[has_words],
            dimensions,
            neighbours,
        )

    @classmethod
    def _from_examples(
        cls, weights: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
    ) -> QualityModel:
        idf = 1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0)))
        tfidf = _l2_normalise(weights * idf.astype(np.float32))
        _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        projection = (
            idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(weights))]
        )
        return cls(
            projection,
            _project_to_latent(weights, projection),
            labels.astype(float),
            neighbours,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite a ``score`` column between 0 and 1, computed only from each row's full ``text``.

        The score is the weighted fraction of nearest neighbours with label 1, including any tied with the k-th.
        Each weight is the cosine similarity raised to ``SHARPNESS``, so a few close matches to a rare type of
        low-quality text outweigh many distant neighbours. Null, empty or blank text scores 0. If there are no
        examples, or none has a positive similarity, the score is ``NEUTRAL_SCORE``.
        """
        return docs.withColumn("score", self._score_column(docs))

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.where(self._score_column(docs) >= threshold)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Compute quality scores for a batch of texts."""
        scores = np.zeros(len(texts))
        for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
            weights = term_weights(texts[batch_start : batch_start + _TEXT_BATCH_SIZE])
            nonempty_rows = np.flatnonzero(weights.any(axis=1))
            for start in range(0, len(nonempty_rows), _MATMUL_BATCH_SIZE):
                indices = nonempty_rows[start : start + _MATMUL_BATCH_SIZE]
                scores[batch_start + indices] = self._vote(
                    _project_to_latent(weights[indices], self.projection)
                )
        return scores

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        scores = np.full(len(vectors), NEUTRAL_SCORE)
        if k := min(self.neighbours, len(self.labels)):
            similarities = vectors @ self.vectors.T
            rows, nearest = np.nonzero(
                similarities >= np.partition(similarities, -k, axis=1)[:, [-k]]
            )
            vote_weights = np.maximum(similarities[rows, nearest], 0) ** SHARPNESS
            total = np.bincount(rows, vote_weights)
            np.divide(
                np.bincount(rows, vote_weights * self.labels[nearest]),
                total,
                out=scores,
                where=total > 0,
            )
        return scores

    def _score_column(self, docs: DataFrame) -> Column:
        model = docs.sparkSession.sparkContext.broadcast(self)
        return map_texts(
            docs.sparkSession,
            "text",
            lambda texts: pa.array(model.value.scores(texts)),
            "double",
        )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of term counts per text, square-root scaled so that no single term dominates."""
    words = split_words(texts)
    lengths = np.minimum(pc.utf8_length(words.distinct).to_numpy(), _LENGTH_TERMS - 1)
    feature_groups = (
        (_hash_words(words.distinct, _WORD_TERMS)[words.codes], _WORD_TERMS),
        (_shape_features(words.distinct)[words.codes], _SHAPE_TERMS),
        (lengths[words.codes], _LENGTH_TERMS),
        (_repetition_features(words), _REPEAT_TERMS),
    )
    counts = [
        np.bincount(words.owners * size + terms, minlength=len(texts) * size).reshape(
            -1, size
        )
        for terms, size in feature_groups
    ]
    weights = np.sqrt(np.hstack(counts), dtype=np.float32)
    weights[:, :_WORD_TERMS] *= _WORD_WEIGHT
    return weights


def _hash_words(words: pa.Array, num_buckets: int) -> np.ndarray:
    return np.fromiter(map(crc32, as_bytes(words)), np.int64, len(words)) % num_buckets


def _shape_features(words: pa.Array) -> np.ndarray:
    """Hash each word's casing, numeric flag and trailing punctuation into a feature index."""
    flags = [
        predicate(words).to_numpy(False)
        for predicate in (pc.ascii_is_upper, pc.ascii_is_title, pc.ascii_is_decimal)
    ]
    last_bytes = pc.binary_slice(words.cast(pa.large_binary()), -1).dictionary_encode()
    punctuation = np.array(
        [
            b[0] * (b.isascii() and not b.isalnum())
            for b in as_bytes(last_bytes.dictionary)
        ],
        np.uint8,
    )
    return (
        hash_rows([*flags, punctuation[last_bytes.indices.to_numpy()]]) % _SHAPE_TERMS
    ).astype(np.int64)


def _repetition_features(words: Words) -> np.ndarray:
    """Classify each word within its text as new (0), repeated (1), ending a repeated bigram (2) or an immediate repeat (3)."""
    previous = np.where(
        np.diff(words.owners, prepend=-1) == 0,
        np.roll(words.codes, 1),
        len(words.distinct),
    )
    seen_word = pd.Index(hash_rows([words.owners, words.codes])).duplicated()
    seen_bigram = pd.Index(
        hash_rows([words.owners, previous, words.codes])
    ).duplicated()
    return np.select([previous == words.codes, seen_bigram, seen_word], [3, 2, 1])


def _serialize_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in term_weights(texts)], pa.binary())


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, norms, out=np.zeros_like(rows), where=norms > 0)


def _project_to_latent(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_l2_normalise(weights @ projection) * _QUANTISATION_SCALE)
        / _QUANTISATION_SCALE
    )
