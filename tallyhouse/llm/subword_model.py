"""A fastText-style bag-of-subwords classifier (Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks", 2017).

A word is represented by itself and its character n-grams, hashed into buckets that each have an embedding. A text
is the mean embedding of all its subwords, and a linear softmax layer maps that to class probabilities. An unseen
misspelling still shares most of its n-grams with the original word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import RaggedArray, bounded_slices, mix64, text_slices
from tallyhouse.llm.words import TokenizedWords

NUM_BUCKETS = 1 << 22
SHORTEST, LONGEST = 3, 6

_CHARACTER_HASH_BASE = 0x100000001B3
_SLICE_CHARACTERS = 1 << 16
# A text vector averages thousands of subwords, so embeddings must be about this large for a single one to matter.
_EMBEDDING_SCALE = 3000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Attributes:
        dimensions: embedding size.
        epochs: number of full-batch Adam steps.
        learning_rate: initial learning rate, which decays linearly to zero.
        prior_texts: pseudo-count of texts, in proportion to the classes, added to smooth each subword's counts.
        least_ratio: ratio of class 1 to class 0 frequency that a subword must exceed for its embedding to be trained.
        weight_decay: the L2 penalty, relative to the loss of one text.
    """

    dimensions: int = 8
    epochs: int = 120
    learning_rate: float = 0.2
    prior_texts: float = 10.0
    least_ratio: float = 1.7
    weight_decay: float = 0.05


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. ``embeddings`` has a row for each of the sorted ``buckets``; all others embed as zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text. A text without words embeds as the zero vector."""
        bucket_to_row = np.full(NUM_BUCKETS, -1, np.int32)
        bucket_to_row[self.buckets] = np.arange(len(self.buckets))
        batches = (
            _SubwordBags.of(texts[batch_slice]).over(bucket_to_row)
            for batch_slice in text_slices(texts)
        )
        vectors = np.vstack(
            [
                np.column_stack([batch.average(column) for column in self.embeddings.T])
                for batch in batches
            ]
        )
        return _softmax(vectors @ self.weights + self.bias)[:, 1]


def fit(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Train the embeddings and the softmax layer jointly, by gradient descent on the cross-entropy loss.

    A few words among thousands can determine a text's class, so a uniform learning rate would overfit first. Each
    embedding therefore starts at zero and its updates are scaled by how strongly its subword is associated with
    class 1; embeddings of other subwords stay zero. With no training data, the model predicts class 0.
    """
    scales = _log_count_ratios(texts, labels, config)
    buckets = np.flatnonzero(scales)
    bucket_to_row = np.full(NUM_BUCKETS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    features = _AveragingMatrix.stacked(
        [
            _SubwordBags.of(texts[rows]).over(bucket_to_row)
            for rows in text_slices(texts)
        ]
    )
    scales = _EMBEDDING_SCALE * scales[buckets, None]

    raw_embeddings = np.zeros((len(buckets), config.dimensions))
    weights = np.random.default_rng(0).normal(
        0, config.dimensions**-0.5, (config.dimensions, 2)
    )
    bias = np.log(np.bincount(labels, minlength=2) + [2.0, 1.0])
    optimizer = _Adam([raw_embeddings, weights, bias])
    targets = np.eye(2)[labels]
    for epoch in range(config.epochs):
        embeddings = scales * raw_embeddings
        # Averaging and the linear layer commute, which saves a pass over the texts for every dimension.
        logits = (
            np.column_stack(
                [features.average(column) for column in (embeddings @ weights).T]
            )
            + bias
        )
        errors = _softmax(logits) - targets
        subword_errors = np.column_stack(
            [features.spread(column, len(buckets)) for column in errors.T]
        )
        gradients = [
            scales * (subword_errors @ weights.T)
            + config.weight_decay * raw_embeddings,
            embeddings.T @ subword_errors + config.weight_decay * weights,
            errors.sum(axis=0),
        ]
        optimizer.step(gradients, config.learning_rate * (1 - epoch / config.epochs))
    return SubwordModel(
        buckets.astype(np.int32),
        (scales * raw_embeddings).astype(np.float32),
        weights,
        bias,
    )


def subword_buckets(words: pa.Array) -> RaggedArray:
    """Return the hash buckets of each word and its n-grams, after lowercasing and wrapping it in ``<`` and ``>``."""
    wrapped = pc.binary_join_element_wise(
        "<", pc.utf8_lower(words.cast(pa.string())), ">", ""
    )
    lengths = pc.utf8_length(wrapped).to_numpy()
    parts = [
        _hash_subwords(wrapped[rows], lengths[rows])
        for rows in bounded_slices(lengths, _SLICE_CHARACTERS)
    ]
    return RaggedArray.of(
        np.concatenate([part.values for part in parts]),
        np.concatenate([part.lengths for part in parts]),
    )


def _hash_subwords(wrapped: pa.Array, lengths: np.ndarray) -> RaggedArray:
    code_points = np.frombuffer(
        RaggedArray.of_bytes(wrapped).values.tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    words = RaggedArray.of(mix64(code_points), lengths)
    remaining = np.repeat(words.offsets[1:], lengths) - np.arange(len(code_points))

    # Column n holds the hash of the n-gram starting at each character; column 0 holds the whole-word hash, stored at
    # the word's first character.
    table = np.zeros((len(code_points), LONGEST + 1), np.int64)
    valid = np.zeros((len(code_points), LONGEST + 1), bool)
    table[words.offsets[:-1], 0], valid[words.offsets[:-1], 0] = (
        words.sums(mix64(words.values + remaining)),
        True,
    )
    ngram_hashes = words.values
    for n in range(2, LONGEST + 1):
        ngram_hashes = ngram_hashes[:-1] * _CHARACTER_HASH_BASE + words.values[n - 1 :]
        if n >= SHORTEST:
            table[: len(ngram_hashes), n], valid[:, n] = ngram_hashes, remaining >= n
    hashes = RaggedArray(table.ravel(), words.offsets * (LONGEST + 1)).filter(
        valid.ravel()
    )
    return RaggedArray(
        (hashes.values >> 32 & NUM_BUCKETS - 1).astype(np.int32), hashes.offsets
    )


@dataclass(frozen=True)
class _SubwordBags:
    """Texts as indices into their distinct words, with the subword buckets of each distinct word."""

    texts: RaggedArray
    subwords: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> _SubwordBags:
        words = TokenizedWords.of(texts)
        return cls(words.texts, subword_buckets(words.distinct))

    def over(self, bucket_to_row: np.ndarray) -> _AveragingMatrix:
        """Build the matrix that averages each text's subwords. ``bucket_to_row`` is -1 for zero embeddings."""
        totals = self.texts.sums(self.subwords.lengths[self.texts.values])
        embedding_rows = RaggedArray(
            bucket_to_row[self.subwords.values], self.subwords.offsets
        )
        embedding_rows = embedding_rows.filter(embedding_rows.values >= 0)
        words = self.texts.filter((embedding_rows.lengths > 0)[self.texts.values])
        occurrences = embedding_rows.take(words.values)
        entries, counts = np.unique(
            words.owners[occurrences.owners] << 32 | occurrences.values,
            return_counts=True,
        )
        return _AveragingMatrix(
            len(totals),
            entries >> 32,
            entries & 0xFFFFFFFF,
            counts / totals[entries >> 32],
        )


@dataclass(frozen=True)
class _AveragingMatrix:
    """A sparse (COO) matrix holding the weight of each embedding row in each text's average."""

    size: int
    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray

    @classmethod
    def stacked(cls, matrices: list[_AveragingMatrix]) -> _AveragingMatrix:
        offsets = np.cumsum([0, *(matrix.size for matrix in matrices)])
        columns = [
            (matrix.texts + offset, matrix.rows, matrix.shares)
            for matrix, offset in zip(matrices, offsets)
        ]
        return cls(offsets[-1], *map(np.concatenate, zip(*columns)))

    def average(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.shares * row_values[self.rows], self.size)

    def spread(self, text_values: np.ndarray, num_rows: int) -> np.ndarray:
        return np.bincount(self.rows, self.shares * text_values[self.texts], num_rows)


class _Adam:
    """Adam with a single second moment per parameter array, which preserves the relative scale of row updates."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self.parameters, self.steps = parameters, 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = np.zeros(len(parameters))

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        self.squares += 0.1 * (
            np.array([np.square(gradient).sum() for gradient in gradients])
            - self.squares
        )
        norms = np.sqrt(self.squares / (1 - 0.9**self.steps)) + 1e-9
        for param, mean, gradient, norm in zip(
            self.parameters, self.means, gradients, norms
        ):
            mean += 0.1 * (gradient - mean)
            param -= learning_rate / (1 - 0.9**self.steps) / norm * mean


def _log_count_ratios(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Return each bucket's smoothed class 1 to class 0 log-count ratio, relative to ``least_ratio``, clipped at 0."""
    counts = np.zeros((2, NUM_BUCKETS), np.float32)
    for rows in text_slices(texts):
        bags = _SubwordBags.of(texts[rows])
        word_sets = bags.texts.as_sets()
        for label, class_counts in enumerate(counts):
            doc_freqs = np.bincount(
                word_sets.values[labels[rows][word_sets.owners] == label],
                minlength=len(bags.subwords),
            )
            np.add.at(
                class_counts,
                bags.subwords.values,
                np.repeat(doc_freqs.astype(np.float32), bags.subwords.lengths),
            )
    totals = counts.sum(axis=1, keepdims=True, dtype=np.float64)
    if not totals.all():
        return np.zeros(NUM_BUCKETS, np.float32)
    counts *= totals.sum() / totals
    counts += config.prior_texts
    return np.log(np.maximum(counts[1] / counts[0] / config.least_ratio, 1))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
