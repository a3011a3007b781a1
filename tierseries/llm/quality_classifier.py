"""Score document quality with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad using features of the line and its two neighbours, plus a
learned transition weight for adjacent lines with the same label. The document score is the
length-weighted mean of the forward-backward marginals for "good". Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tierseries.llm.columns import apply_in_batches, with_struct_fields
from tierseries.llm.labelled import SampleLimits, collect_labelled_sample
from tierseries.llm.learning import Adam, sigmoid
from tierseries.llm.ragged import Ragged, distinct, prefix_sums
from tierseries.llm.words import STOP_WORDS, hash_terms

# Byte classes whose per-line frequencies are features. The rest are lowercase or non-ASCII.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\v\f\r",
    b".,;:'\"()-",
    b"!?",
    b"#*$%&<>=+~^@_/\\`[]{}",
    b"|",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        sum(i * (byte in members) for i, members in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ]
)
_STOP_WORD_HASHES = pa.array(hash_terms(Ragged.from_texts(pa.array(STOP_WORDS))).values)
_N_LINE_FEATURES = len(_BYTE_CLASSES) + 7

_DOCS_PER_TRAINING_CHAIN = 2
_RESULT_TYPE = "struct<score: double, n_lines: bigint, bad_lines: array<int>>"


@dataclass(frozen=True)
class LineCrf:
    """A fitted CRF. ``weights`` covers the features of the previous, current and next lines."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    agreement: float

    def marginals(self, line_features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each line is good. ``offsets`` delimits the chains."""
        features = _with_neighbour_features(
            (line_features - self.mean) / self.scale, offsets
        )
        logits = features @ self.weights + self.bias
        return ChainBatch(offsets).forward_backward(logits, self.agreement)[0]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    limits: SampleLimits = SampleLimits(n_docs=10_000, n_bytes=2**24),
    l2: float = 1.0,
    n_steps: int = 120,
) -> LineCrf:
    """Fit the CRF on a bounded sample of the documents labelled 1 (good) or 0 in ``labels``.

    Each line inherits its document's label. Documents are concatenated in pairs so that training
    includes transitions between good and bad text. With no labels, every line scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        lines, offsets = _split_lines(texts)
        return Ragged(
            _extract_line_features(lines).ravel(), offsets * _N_LINE_FEATURES
        ).to_lists()

    def featurize(text: Column) -> Column:
        return apply_in_batches(extract_features, text, "array<float>")

    doc_features, doc_labels = collect_labelled_sample(
        docs, labels, label, featurize, limits
    )
    line_features = np.concatenate([[], *doc_features]).reshape(-1, _N_LINE_FEATURES)
    offsets = prefix_sums([len(row) // _N_LINE_FEATURES for row in doc_features])
    chain_offsets = np.union1d(offsets[::_DOCS_PER_TRAINING_CHAIN], offsets[-1])
    return train_crf(
        line_features,
        chain_offsets,
        np.repeat(doc_labels, np.diff(offsets)),
        l2,
        n_steps,
    )


def score_quality(docs: DataFrame, model: LineCrf, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``n_lines`` and ``bad_lines``, the indices of lines predicted bad.

    Each line is weighted by its byte length plus one, so an empty or null text is scored as one
    blank line.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lines, offsets = _split_lines(texts)
        p_good = model.marginals(_extract_line_features(lines), offsets)
        weights = lines.lengths() + 1.0
        starts, n_lines = offsets[:-1], np.diff(offsets)
        score = np.add.reduceat(p_good * weights, starts) / np.add.reduceat(
            weights, starts
        )
        line_indices = (np.arange(len(lines)) - np.repeat(starts, n_lines)).astype(
            np.int32
        )
        bad_lines = Ragged(line_indices, offsets).keep(p_good < 0.5).to_lists()
        field_names = ["score", "n_lines", "bad_lines"]
        return pa.StructArray.from_arrays([score, n_lines, bad_lines], field_names)

    return with_struct_fields(docs, apply_in_batches(score_batch, text, _RESULT_TYPE))


def train_crf(
    line_features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2: float,
    n_steps: int,
) -> LineCrf:
    """Maximise the L2-regularised conditional log-likelihood of the line labels."""
    n_lines, n_features = line_features.shape
    if not n_lines:
        return LineCrf(
            np.zeros(n_features), np.ones(n_features), np.zeros(3 * n_features), 0, 0
        )
    mean = line_features.mean(axis=0, dtype=float)
    scale = line_features.std(axis=0, dtype=float) + 0.01
    features = _with_neighbour_features((line_features - mean) / scale, offsets)
    chains = ChainBatch(offsets)
    n_same_label = np.sum(1 - np.abs(labels[chains.inner] - labels[chains.inner - 1]))

    parameters = np.zeros(3 * n_features + 2)
    optimizer = Adam(parameters, rate=0.1)
    for _ in range(n_steps):
        *weights, bias, agreement = parameters
        p_good, p_same_label = chains.forward_backward(
            features @ weights + bias, agreement
        )
        errors = p_good - labels
        gradient = np.append(
            errors @ features, [errors.sum(), p_same_label.sum() - n_same_label]
        )
        optimizer.descend((gradient + l2 * parameters) / n_lines)
    return LineCrf(mean, scale, parameters[:-2], *parameters[-2:])


class ChainBatch:
    """A batch of line chains for vectorised message passing, one line of every chain per step."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        self._ends = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
        self._n_longer = len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
        self.inner = np.delete(np.arange(offsets[-1]), offsets[:-1])

    def forward_backward(
        self, logits: np.ndarray, agreement: float
    ) -> tuple[np.ndarray, ...]:
        """Given per-line logits, return the probability that each line is good and the
        probability that each ``inner`` line has the same label as the previous line."""
        messages = np.zeros((2, len(logits)))
        pass_index = np.array([[0], [1]])
        direction = np.array([[1], [-1]])
        positions = self._ends
        for n_chains in self._n_longer.tolist():
            positions = positions[:, :n_chains]
            belief = logits[positions] + messages[pass_index, positions]
            positions = positions + direction
            log_good = np.logaddexp(0, agreement + belief)
            log_bad = np.logaddexp(agreement, belief)
            messages[pass_index, positions] = log_good - log_bad
        forward, backward = messages
        left = (logits + forward)[self.inner - 1]
        right = (logits + backward)[self.inner]
        same_label_logits = (
            agreement + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        return sigmoid(logits + forward + backward), sigmoid(same_label_logits)


def _split_lines(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the lines of all texts and the offsets that delimit each text's lines."""
    line_lists = pc.split_pattern(texts.cast(pa.binary()).fill_null(b""), "\n")
    return Ragged.from_texts(
        line_lists.flatten()
    ), line_lists.offsets.to_numpy().astype(np.int64)


def _extract_line_features(lines: Ragged) -> np.ndarray:
    """Return one row per line with length, byte class, repetition and fluency features."""
    n_lines = len(lines)
    n_bytes = lines.lengths()
    n_classes = len(_BYTE_CLASSES) + 1
    bins = np.repeat(np.arange(n_lines) * n_classes, n_bytes) + _BYTE_CLASS_LOOKUP.take(
        lines.values
    )
    class_counts = np.bincount(bins, minlength=n_lines * n_classes).reshape(
        n_lines, n_classes
    )[:, 1:]

    terms = hash_terms(lines)
    line_ids = terms.owners()
    n_terms = terms.lengths()
    term_keys = (line_ids << 32) + (terms.values >> np.uint64(32)).astype(np.int64)
    is_stop_word = pc.is_in(terms.values, _STOP_WORD_HASHES).to_numpy(
        zero_copy_only=False
    )
    n_stop_words = np.bincount(line_ids[is_stop_word], minlength=n_lines)
    n_adjacent_repeats = np.bincount(
        line_ids[1:][term_keys[1:] == term_keys[:-1]], minlength=n_lines
    )
    n_repeats = n_terms - np.bincount(distinct(term_keys) >> 32, minlength=n_lines)

    last_bytes = np.append(0, lines.values)[lines.bounds[1:]]
    # Additive smoothing shrinks the ratios of very short lines towards those of ordinary prose.
    features = [
        np.sqrt(class_counts / (n_bytes[:, None] + 4)),
        np.log1p(n_bytes),
        np.log((n_bytes + 12) / (n_terms + 2)),
        np.log((n_stop_words + 0.6) / (n_terms + 2)),
        n_stop_words / (n_terms + 2),
        n_adjacent_repeats / (n_terms + 2),
        n_repeats / (n_terms + 2),
        (n_bytes > 0) & (last_bytes == ord(".")),
    ]
    return np.column_stack(features).astype(np.float32)


def _with_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    prev_features = np.roll(features, 1, axis=0)
    next_features = np.roll(features, -1, axis=0)
    prev_features[offsets[:-1]] = next_features[offsets[1:] - 1] = 0
    return np.hstack([prev_features, features, next_features])
