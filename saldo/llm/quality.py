"""Document quality scoring using k-nearest neighbours in a latent semantic space.

Each text is represented by the frequencies of its *terms*: hashed words, word lengths, word shapes
and repetition features. The leading singular vectors of the labelled texts' term matrix span the
latent space (Deerwester et al., 1990). The labelled vectors are broadcast and multiplied with the
document vectors block by block. Each document's nearest neighbours then vote, with weights that
increase steeply with cosine similarity.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.arrays import (
    Words,
    matrix_to_list_array,
    run_starts,
    slices,
    window_hashes,
)

# Maximum number of training examples. Each term vector takes 4 KB during fitting.
MAX_EXAMPLES = 8192
DIMENSIONS = 32
NEIGHBOURS = 15
# A neighbour's weight is its cosine similarity raised to this power.
SIMILARITY_SHARPNESS = 32

NUM_TERMS = 1024
# A word's shape is the subset of these character classes that it contains.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_BITS = bytes(
    sum(1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars)
    for byte in range(256)
)
# Term vector layout: word shapes, word lengths, three repetition features, hashed words.
_FIRST_LENGTH = 1 << len(_CHAR_CLASSES)
_LONGEST = 20
_FIRST_REPEAT = _FIRST_LENGTH + _LONGEST + 1
_FIRST_WORD = _FIRST_REPEAT + 3
_TEXT_BITS = 16
_BLOCK_ROWS = 128


def _count_distinct_per_text(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> np.ndarray:
    sorted_keys = np.sort(hashes << _TEXT_BITS | text_idx.astype(np.uint64))
    return np.bincount(
        sorted_keys[run_starts(sorted_keys)].astype(np.uint16), minlength=num_texts
    )


def _term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return ``sqrt(term count / word count)`` for each term of each text in a slice."""
    words, num_texts = Words.of(texts), len(texts)
    hashes = words.hashes()
    class_bits = np.frombuffer(words.data.tobytes().translate(_CLASS_BITS), np.uint8)
    terms = [
        np.bitwise_or.reduceat(class_bits, words.starts),
        _FIRST_LENGTH + np.minimum(words.ends - words.starts, _LONGEST),
        _FIRST_WORD
        + ((hashes >> 32) * (NUM_TERMS - _FIRST_WORD) >> 32).astype(np.int64),
    ]
    flat_idx = np.concatenate([words.text * NUM_TERMS + term for term in terms])
    counts = np.bincount(flat_idx, minlength=num_texts * NUM_TERMS).reshape(
        num_texts, NUM_TERMS
    )

    starts = np.flatnonzero(words.begins_window(2))
    adjacent_repeats = starts[hashes[starts] == hashes[starts + 1]]
    counts[:, _FIRST_REPEAT] = np.bincount(
        words.text[adjacent_repeats], minlength=num_texts
    )
    starts = np.flatnonzero(words.begins_window(3))
    distinct_trigrams = _count_distinct_per_text(
        window_hashes(hashes, starts, range(3)), words.text[starts], num_texts
    )
    repeated_trigrams = np.maximum(words.counts - 2, 0) - distinct_trigrams
    counts[:, _FIRST_REPEAT + 1] = repeated_trigrams
    counts[:, _FIRST_REPEAT + 2] = words.counts - repeated_trigrams
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None], dtype=np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: the latent ``basis`` and the examples' unit ``vectors`` and ``labels``."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, labels: np.ndarray, dimensions: int
    ) -> NeighbourModel:
        """Fit a model by truncated SVD of the training examples' term matrix."""
        _, eigenvectors = np.linalg.eigh(terms.T @ terms)
        basis = np.ascontiguousarray(
            eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
        )
        return cls(basis, _l2_normalise(terms @ basis), labels)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit vector in the latent space, or zeros if it has no words."""
        return np.concatenate(
            [
                _l2_normalise(_term_frequencies(texts[part]) @ self.basis)
                for part in slices(texts)
            ]
        )

    def _vote(self, block: np.ndarray, num_neighbours: int) -> np.ndarray:
        cosines = block @ self.vectors.T
        kth = max(len(self.labels) - num_neighbours, 0)
        row, example = np.nonzero(cosines >= np.partition(cosines, kth)[:, [kth]])
        weights = (
            np.clip(cosines[row, example].astype(np.float64), 1e-3, 1)
            ** SIMILARITY_SHARPNESS
        )
        return np.bincount(row, weights * self.labels[example]) / np.bincount(
            row, weights
        )

    def scores(self, texts: pa.Array, num_neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Return the weighted mean label of each text's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = self.embed(texts)
        scores = np.zeros(len(texts))
        nonempty_idx = np.flatnonzero(vectors.any(axis=1))
        for start in range(0, len(nonempty_idx), _BLOCK_ROWS):
            block_idx = nonempty_idx[start : start + _BLOCK_ROWS]
            scores[block_idx] = self._vote(vectors[block_idx], num_neighbours)
        return scores


def fit_neighbours(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit a model on the documents whose ``doc_id`` has a ``label`` of 0 or 1.

    If there are more than ``max_examples``, those with the smallest id hashes are sampled. Null ids
    and labels are ignored. For duplicate ids, labels are averaged and the lexicographically
    smallest text is used. Texts without words are excluded.
    """

    @F.arrow_udf("array<float>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matrix_to_list_array(_term_frequencies(texts[part]))
                for part in slices(texts)
            ]
        )

    sampled_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", extract_terms("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = (
        examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_TERMS)
    )
    has_words = terms.any(axis=1)
    return NeighbourModel.of(
        terms[has_words], examples["label"].to_numpy()[has_words], dimensions
    )


def score_quality(
    documents: DataFrame, model: NeighbourModel, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add a ``score`` from 0 to 1, higher when label 1 is more likely. Requires no shuffle.

    The score depends on the full text and no other column. Null texts and texts without words
    score 0. A model with no training examples scores every row 0.5.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            NeighbourModel(**broadcast_model.value).scores(texts, num_neighbours)
        )

    return documents.withColumn("score", score("text"))
