"""A causal self-attention language model over subword ids, with backpropagation, in NumPy.

A single attention layer reads a window of tokens and predicts the next token's class; corpus counts
give the token's probability within that class. This class-factored softmax is an exact distribution
over the full vocabulary but only normalizes over a few dozen classes, so it is cheap enough to
train on every token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierseries.llm.ragged import Ragged, prefix_sums, expand_ranges

# Tokens are clustered by their preceding token ids, which are mapped into this many buckets.
N_PREDECESSOR_BUCKETS = 61

_TOKENS_PER_BATCH = 6144
_CLUSTERING_ROUNDS = 15
_SEEDS_PER_CLASS = 4

# Adding 2**23 to the integer representation of a float32 doubles its value.
_BITS_OF_ONE = np.float32(127 * 2**23)
_BITS_PER_NAT = np.float32(2**23 / np.log(2))
_REACH_IN_BITS = np.float32(60 * 2**23)


@dataclass(frozen=True)
class Architecture:
    """Model dimensions.

    Each window has ``overlap`` context-only tokens followed by ``stride`` tokens for which the next
    token is predicted. Windows advance by ``stride``, so each token is predicted exactly once.
    The ``n_embedded`` most frequent tokens have their own embedding; the rest share one per class.
    """

    width: int = 12
    stride: int = 12
    overlap: int = 4
    n_classes: int = 64
    n_embedded: int = 1024

    def __post_init__(self):
        if self.width % 2 or not 0 < self.overlap <= self.stride:
            raise ValueError(
                "the width must be even, and the overlap from 1 to the stride"
            )

    @cached_property
    def distances(self) -> np.ndarray:
        """Relative positions (query minus key) for every query-key pair in a window."""
        positions = np.arange(self.overlap + self.stride)
        return positions[self.overlap :, None] - positions

    def shapes(self) -> list[tuple[int, int]]:
        """Return the shapes of the :class:`Weights` fields, in field order."""
        readout = (self.n_classes, 2 * self.width)
        embedding = (self.n_embedded + self.n_classes, self.width)
        distance_bias = (1, self.overlap + self.stride)
        return [
            embedding,
            (self.width,) * 2,
            distance_bias,
            readout,
            (self.n_classes, 1),
        ]

    def initial_parameters(self, seed: int) -> np.ndarray:
        size = sum(n_rows * n_cols for n_rows, n_cols in self.shapes())
        return np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)


class Weights(NamedTuple):
    """Views into a flat parameter vector. With a single head, the query and key projections are
    fused into ``match``, and the value and output projections into ``readout``, whose input is the
    token embedding concatenated with its context vector."""

    embedding: np.ndarray
    match: np.ndarray
    distance_bias: np.ndarray
    readout: np.ndarray
    class_bias: np.ndarray

    @classmethod
    def view(cls, flat: np.ndarray, architecture: Architecture) -> "Weights":
        views = []
        for n_rows, n_cols in architecture.shapes():
            views.append(flat[: n_rows * n_cols].reshape(n_rows, n_cols))
            flat = flat[n_rows * n_cols :]
        return cls(*views)


class Lexicon(NamedTuple):
    """Per-token lookup tables: embedding row, class, and log probability within the class."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, architecture: Architecture) -> "Lexicon":
        """Build a lexicon from a matrix of counts by token and predecessor bucket."""
        totals = counts.sum(axis=1)
        ranks = np.argsort(np.argsort(-totals, kind="stable"))
        classes = ranks % architecture.n_classes
        seen = totals > 0
        if seen.any():
            classes[seen] = _cluster_tokens(counts[seen], architecture.n_classes)
        in_class_probs = (totals + 1) / np.bincount(classes, totals + 1)[classes]
        rows = np.where(
            ranks < architecture.n_embedded, ranks, architecture.n_embedded + classes
        )
        return cls(rows, classes, np.log(in_class_probs))


class Batch(NamedTuple):
    """Embedding rows of consecutive windows, with prediction positions and their target tokens."""

    rows: np.ndarray
    slots: np.ndarray
    tokens: np.ndarray


class _WeightTables(NamedTuple):
    """Tables precomputed for the forward pass, most of them prescaled for :func:`_exponential`.

    Each row of ``hidden`` is an embedding followed by space for the token's context vector.
    """

    weights: Weights
    hidden: np.ndarray
    queries: np.ndarray
    window_bias: np.ndarray
    readout: np.ndarray
    class_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations saved for the backward pass. ``odds`` holds exp(logits), one row per class."""

    windows: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Language model that scores each sequence independently, padding with the last token id."""

    architecture: Architecture
    lexicon: Lexicon
    parameters: np.ndarray

    @property
    def n_ids(self) -> int:
        return len(self.lexicon.rows)

    def batches(self, sequences: Ragged) -> Iterator[Batch]:
        """Pad each sequence to a whole number of windows and yield them in bounded batches."""
        stride = self.architecture.stride
        overlap = self.architecture.overlap
        lengths = sequences.lengths()
        tokens = sequences.values.astype(np.intp)
        starts = prefix_sums((lengths + overlap + stride) // stride * stride)
        positions = expand_ranges(starts[:-1], lengths)
        rows = np.full(overlap + starts[-1], self.lexicon.rows[-1])
        rows[overlap + 1 :][positions] = self.lexicon.rows.take(tokens)
        batch_size = max(1, _TOKENS_PER_BATCH // stride) * stride
        for start in range(0, starts[-1], batch_size):
            first, last = positions.searchsorted([start, start + batch_size])
            if first < last:
                batch_rows = rows[start : start + overlap + batch_size]
                yield Batch(
                    batch_rows, positions[first:last] - start, tokens[first:last]
                )

    def log_probabilities(self, sequences: Ragged) -> np.ndarray:
        """Return each token's natural log probability, conditioned on the preceding tokens."""
        log_probs, tables = [np.empty(0)], self._tables()
        for rows, positions, tokens in self.batches(sequences):
            odds = self._forward(rows, tables).odds
            target_odds = odds.take(
                self.lexicon.classes.take(tokens) * odds.shape[1] + positions
            )
            class_log_probs = np.log(target_odds / odds.sum(axis=0).take(positions))
            log_probs.append(class_log_probs + self.lexicon.log_shares.take(tokens))
        return np.concatenate(log_probs)

    def gradient(self, batch: Batch) -> np.ndarray:
        """Return the gradient of the batch's mean negative log-likelihood."""
        arch, (rows, positions, tokens) = self.architecture, batch
        flat_grads = np.zeros_like(self.parameters)
        tables = self._tables()
        weights = tables.weights
        grads = Weights.view(flat_grads, arch)
        windows, queries, attention, hidden, d_logits = self._forward(rows, tables)

        loss_mask = np.zeros(len(hidden), np.float32)
        loss_mask[positions] = 1
        d_logits *= loss_mask / d_logits.sum(axis=0)
        targets = self.lexicon.classes.take(tokens) * len(hidden) + positions
        np.subtract.at(d_logits.ravel(), targets, np.float32(1))
        grads.class_bias[:, 0] = d_logits @ loss_mask
        grads.readout[:] = d_logits @ hidden

        d_hidden = (d_logits.T @ weights.readout).reshape(len(windows), arch.stride, -1)
        d_direct = d_hidden[..., : arch.width]
        d_context = d_hidden[..., arch.width :]
        d_scores = d_context @ windows.mT
        d_scores -= _row_sums(d_scores * attention)
        d_scores *= attention
        distances = np.maximum(arch.distances, 0).ravel()
        grads.distance_bias[0] = np.bincount(distances, d_scores.sum(axis=0).ravel())
        d_queries = np.zeros_like(weights.embedding)
        _scatter_add_rows(
            d_queries,
            rows[arch.overlap :],
            (d_scores @ windows).reshape(-1, arch.width),
        )
        grads.match[:] = weights.embedding.T @ d_queries
        np.matmul(d_queries, weights.match.T, out=grads.embedding)

        grad_factors = np.empty((len(windows), 2 * arch.stride, arch.width), np.float32)
        grad_factors[:, : arch.stride] = d_context
        np.multiply(queries, 1 / _BITS_PER_NAT, out=grad_factors[:, arch.stride :])
        d_windows = np.hstack([attention, d_scores]).mT @ grad_factors
        d_inputs = d_direct + d_windows[:, arch.overlap :]
        d_inputs[:-1, -arch.overlap :] += d_windows[1:, : arch.overlap]
        _scatter_add_rows(
            grads.embedding, rows[arch.overlap :], d_inputs.reshape(-1, arch.width)
        )
        np.add.at(grads.embedding, rows[: arch.overlap], d_windows[0, : arch.overlap])
        return flat_grads * np.float32(1 / len(positions))

    def _tables(self) -> _WeightTables:
        weights = Weights.view(self.parameters, self.architecture)
        distances = self.architecture.distances
        window_bias = np.where(
            distances < 0, -np.inf, weights.distance_bias[0, distances]
        )
        return _WeightTables(
            weights,
            np.hstack([weights.embedding, weights.embedding]),
            weights.embedding @ (weights.match * _BITS_PER_NAT),
            window_bias * _BITS_PER_NAT + _BITS_OF_ONE,
            weights.readout * _BITS_PER_NAT,
            weights.class_bias * _BITS_PER_NAT + _BITS_OF_ONE,
        )

    def _forward(self, rows: np.ndarray, tables: _WeightTables) -> _ForwardCache:
        arch = self.architecture
        hidden = tables.hidden.take(rows, axis=0)
        embeddings = hidden[:, : arch.width]
        hidden = hidden[arch.overlap :]
        windows = sliding_window_view(embeddings, arch.overlap + arch.stride, 0)[
            :: arch.stride
        ].mT
        queries = tables.queries.take(
            rows[arch.overlap :].reshape(-1, arch.stride), axis=0
        )

        scores = queries @ windows.mT
        scores += tables.window_bias
        attention = _exponential(scores, least_bits=0)
        attention *= 1 / (_row_sums(attention) + np.finfo(np.float32).tiny)
        np.matmul(
            attention, windows, out=hidden[:, arch.width :].reshape(queries.shape)
        )

        logits = tables.readout @ hidden.T
        logits += tables.class_bias
        odds = _exponential(logits, least_bits=_BITS_OF_ONE - _REACH_IN_BITS)
        return _ForwardCache(windows, queries, attention, hidden, odds)


def _exponential(bits: np.ndarray, least_bits: float) -> np.ndarray:
    """Approximate ``exp(x)`` by reading ``x * _BITS_PER_NAT + _BITS_OF_ONE`` as float32 bits.

    The approximation is linear between powers of two (Schraudolph, 1999). It is several times
    faster than the exact function, and a softmax built on it still sums to one.
    """
    bits.clip(least_bits, _BITS_OF_ONE + _REACH_IN_BITS, out=bits)
    return bits.astype(np.int32).view(np.float32)


def _scatter_add_rows(
    out: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add rows, two columns at a time as complex64; ``np.add.at`` is only fast in 1-D."""
    for column, values in zip(out.view(np.complex64).T, updates.view(np.complex64).T):
        np.add.at(column, indices, values)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over a short last axis using a matrix product, which is much faster than ``sum``."""
    *leading_dims, length = values.shape
    return (values.reshape(-1, length) @ np.ones(length, values.dtype)).reshape(
        *leading_dims, 1
    )


def _cluster_tokens(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Iteratively assign each token to the class whose predecessor distribution fits it best."""
    profiles = _initial_class_profiles(counts, n_classes) + 0.1
    for _ in range(_CLUSTERING_ROUNDS):
        classes = np.argmax(
            counts @ np.log(profiles / profiles.sum(1, keepdims=True)).T, axis=1
        )
        profiles = np.eye(len(profiles))[classes].T @ counts + 0.1
    return classes


def _initial_class_profiles(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Agglomeratively cluster the most frequent tokens, minimizing each merge's likelihood loss."""
    by_frequency = np.argsort(-counts.sum(axis=1), kind="stable")
    profiles = counts[by_frequency[: _SEEDS_PER_CLASS * n_classes]]

    def compute_merge_losses(row: int) -> np.ndarray:
        unmerged_ll = _log_likelihood(profiles)
        losses = (
            unmerged_ll[row] + unmerged_ll - _log_likelihood(profiles[row] + profiles)
        )
        losses[row] = np.inf
        return losses

    losses = np.array([compute_merge_losses(row) for row in range(len(profiles))])
    while len(profiles) > n_classes:
        target, source = sorted(np.unravel_index(losses.argmin(), losses.shape))
        profiles[target] += profiles[source]
        keep_mask = np.arange(len(profiles)) != source
        profiles, losses = profiles[keep_mask], losses[np.ix_(keep_mask, keep_mask)]
        losses[target] = losses[:, target] = compute_merge_losses(target)
    return profiles


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each row of counts under its own empirical distribution."""
    return (
        counts * np.log(np.maximum(counts, 1) / counts.sum(axis=1, keepdims=True))
    ).sum(axis=1)
