"""Toxicity classifier using logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Per-coordinate learning rates let
rare toxic terms learn quickly while common words barely change, and L1 regularization keeps most
weights at exactly zero. Only nonzero weights are sent to executors, and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tierseries.llm.columns import apply_in_batches
from tierseries.llm.hashing import mix64
from tierseries.llm.labelled import SampleLimits, collect_labelled_sample
from tierseries.llm.learning import sigmoid
from tierseries.llm.ragged import Ragged, distinct, run_bounds
from tierseries.llm.words import hash_terms

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL-proximal hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    ``l1`` is scaled by the number of passes, so that extra passes do not reduce sparsity.
    Features found in fewer than ``min_docs`` training documents are dropped, and each feature's
    counts are smoothed with a prior of ``prior_docs`` average documents.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.0
    n_passes: int = 6
    min_docs: int = 2
    prior_docs: float = 10.0


@dataclass(frozen=True)
class SparseWeights:
    """A sparse linear model: feature hashes in ascending order, their weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return each text's toxicity probability. Features are binary, so repeats count once."""
        text_indices, features = _hash_ngrams(texts)
        feature_filter = np.zeros(_FILTER_SIZE, bool)
        feature_filter[self.features % _FILTER_SIZE] = True
        is_candidate = feature_filter[features % _FILTER_SIZE]
        rows = _build_feature_sets(
            text_indices[is_candidate], features[is_candidate], len(texts)
        )
        weights = np.append(self.weights, 0)[
            _lookup_indices(self.features, rows.values)
        ]
        return sigmoid(self.bias + Ragged(weights, rows.bounds).sums())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    limits: SampleLimits = SampleLimits(),
    settings: FtrlSettings = FtrlSettings(),
) -> SparseWeights:
    """Fit the classifier on a bounded sample of the documents labelled 1 (toxic) or 0 in ``labels``.

    The sample limits also bound the model size. With no labelled documents, every text scores 0.5.
    """

    def hash_features(texts: pa.Array) -> pa.Array:
        return _build_feature_sets(
            *_hash_ngrams(Ragged.from_texts(texts)), len(texts)
        ).to_lists()

    def extract_features(text: Column) -> Column:
        return apply_in_batches(hash_features, text, "array<int>")

    features, doc_labels = collect_labelled_sample(
        docs, labels, label, extract_features, limits
    )
    return train_ftrl(features, doc_labels, settings)


def score_toxicity(
    docs: DataFrame, model: SparseWeights, text: str = "text"
) -> DataFrame:
    """Add ``score``, the toxicity probability. Texts with no words are scored by the bias alone."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(Ragged.from_texts(texts)))

    return docs.withColumn("score", apply_in_batches(score_batch, text, "double"))


def train_ftrl(
    examples: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings
) -> SparseWeights:
    """Train with online FTRL updates, one example at a time. The last coordinate is the bias."""
    features = _frequent_features(examples, settings.min_docs)
    example_indices = (_lookup_indices(features, example) for example in examples)
    rows = [
        np.append(idx[idx >= 0], len(features)).astype(np.int32)
        for idx in example_indices
    ]
    values = _log_count_ratios(rows, labels, len(features) + 1, settings.prior_docs)
    linear, sq_grads = np.zeros((2, len(values)))

    def compute_weights(
        linear: np.ndarray, grad_norm: np.ndarray, l1: float
    ) -> np.ndarray:
        thresholded = linear.clip(-l1, l1) - linear
        thresholded[-1] = -linear[-1]
        return thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

    for epoch in range(1, settings.n_passes + 1):
        for row, label in zip(rows, labels.tolist()):
            row = row.astype(np.intp)
            row_values = values[row]
            row_linear = linear[row]
            row_sq_grads = sq_grads[row]
            grad_norm = np.sqrt(row_sq_grads)
            weights = compute_weights(row_linear, grad_norm, settings.l1 * epoch)
            gradient = (sigmoid((weights * row_values).sum()) - label) * row_values
            sq_grads[row] = row_sq_grads = row_sq_grads + gradient * gradient
            sigma = (np.sqrt(row_sq_grads) - grad_norm) / settings.alpha
            linear[row] = row_linear + gradient - sigma * weights

    weights = values * compute_weights(
        linear, np.sqrt(sq_grads), settings.l1 * settings.n_passes
    )
    nonzero = np.flatnonzero(weights[:-1])
    return SparseWeights(features[nonzero], weights[nonzero], weights[-1])


def _log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, n_coordinates: int, prior_docs: float
) -> np.ndarray:
    """Return each feature's naive Bayes log-count ratio, used as its value when present.

    This scaling (Wang and Manning, 2012) emphasizes the few discriminative words in a long text.
    """
    n_toxic, n_docs = np.zeros((2, n_coordinates))
    for row, label in zip(rows, labels.tolist()):
        n_toxic[row] += label
        n_docs[row] += 1
    rate = (labels.sum() + 1) / (len(labels) + 2)
    ratios = np.log(
        (n_toxic / rate + prior_docs) / ((n_docs - n_toxic) / (1 - rate) + prior_docs)
    )
    ratios[-1] = 1
    return ratios


def _hash_ngrams(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 31-bit hash of every n-gram occurrence."""
    terms = hash_terms(texts)
    term_text_indices = terms.owners()
    text_indices, features = [], []
    for offsets in NGRAM_OFFSETS:
        max_offset = offsets[-1]
        n_grams = max(len(terms.values) - max_offset, 0)
        hashes = terms.values[:n_grams]
        for offset in offsets[1:]:
            hashes = (
                mix64(hashes + np.uint64(offset))
                + terms.values[offset : offset + n_grams]
            )
        same_text = term_text_indices[:n_grams] == term_text_indices[max_offset:]
        text_indices.append(term_text_indices[:n_grams][same_text])
        features.append((hashes[same_text] >> np.uint64(33)).astype(np.int32))
    return np.concatenate(text_indices), np.concatenate(features)


def _build_feature_sets(
    text_indices: np.ndarray, features: np.ndarray, n_texts: int
) -> Ragged:
    pairs = distinct((text_indices << 32) + features)
    return Ragged(
        pairs.astype(np.int32), np.searchsorted(pairs, np.arange(n_texts + 1) << 32)
    )


def _frequent_features(examples: list[np.ndarray], min_docs: int) -> np.ndarray:
    features = np.concatenate([np.empty(0, np.int32), *examples])
    features.sort()
    shifted = features[min_docs - 1 :]
    frequent = shifted[shifted == features[: len(shifted)]]
    return frequent[run_bounds(frequent)[:-1]]


def _lookup_indices(vocabulary: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return each feature's index in the sorted ``vocabulary``, or -1 if it is missing."""
    if not len(vocabulary):
        return np.full(len(features), -1)
    indices = vocabulary.searchsorted(features)
    return np.where(vocabulary.take(indices, mode="clip") == features, indices, -1)
