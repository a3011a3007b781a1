"""Tests for attention model numerics, and for word counts against a pure Python reference."""

import math
from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tierseries.llm import attention, lm_scoring
from tierseries.llm.attention import Architecture, AttentionModel, Lexicon, Weights
from tierseries.llm.learning import Adam
from tierseries.llm.ragged import Ragged
from tierseries.llm.word_counts import WordCounts

SMALL_ARCHITECTURE = Architecture(
    width=4, stride=3, overlap=2, n_classes=3, n_embedded=4
)


def sequences(*rows):
    return Ragged.from_lengths(np.concatenate(rows), [len(row) for row in rows])


@pytest.fixture
def model():
    counts = np.random.default_rng(0).integers(0, 9, (7, 5)).astype(float) ** 3
    lexicon = Lexicon.from_counts(counts, SMALL_ARCHITECTURE)
    return AttentionModel(
        SMALL_ARCHITECTURE, lexicon, SMALL_ARCHITECTURE.initial_parameters(0) * 7
    )


@pytest.mark.parametrize("length", range(8))
def test_next_token_distribution_is_normalized_and_causal(model, length):
    prefix = [3, 1, 4, 1, 5, 2, 0][:length]
    completions = sequences(*[[*prefix, x, 6 - x] for x in range(7)])
    log_probs = model.log_probabilities(completions).reshape(7, -1)
    assert np.exp(log_probs[:, length]).sum() == pytest.approx(1, abs=1e-5)
    assert log_probs[:, :length] == pytest.approx(
        np.tile(log_probs[0, :length], (7, 1)), abs=1e-5
    )


def test_scores_are_independent_of_adjacent_sequences_and_batch_boundaries(
    model, monkeypatch
):
    rng = np.random.default_rng(1)
    rows = [rng.integers(0, 6, length) for length in (1, 2, 3, 4, 5, 6, 40)]
    unbatched = np.concatenate(
        [model.log_probabilities(sequences(row)) for row in rows]
    )
    monkeypatch.setattr(attention, "_TOKENS_PER_BATCH", 7)
    assert model.log_probabilities(sequences(*rows)) == pytest.approx(
        unbatched, abs=1e-5
    )


def test_gradient_matches_finite_differences(model, monkeypatch):
    monkeypatch.setattr(
        attention, "_exponential", lambda values, least_bits: np.exp(values)
    )
    monkeypatch.setattr(attention, "_BITS_PER_NAT", 1)
    monkeypatch.setattr(attention, "_BITS_OF_ONE", 0)
    texts = sequences([0, 1, 2, 3, 4, 5, 0, 2], [5, 5, 1])

    def loss(delta):
        return (
            -replace(model, parameters=model.parameters + delta)
            .log_probabilities(texts)
            .mean()
        )

    steps = np.eye(len(model.parameters), dtype=np.float32) * 0.01
    (batch,) = model.batches(texts)
    expected = [(loss(step) - loss(-step)) / 0.02 for step in steps]
    assert model.gradient(batch) == pytest.approx(expected, abs=3e-4)


def reference_log_probabilities(model, tokens):
    """Compute masked attention token by token, using the model's approximate exponential."""
    architecture = model.architecture
    lexicon = model.lexicon
    weights = Weights.view(model.parameters.astype(float), architecture)
    padded = weights.embedding[lexicon.rows[[-1] * (architecture.overlap + 1) + tokens]]

    def softmax(logits):
        exponent, fraction = np.divmod(logits / np.log(2), 1)
        return 2**exponent * (1 + fraction) / (2**exponent * (1 + fraction)).sum()

    for pos, token in enumerate(tokens):
        window = padded[
            pos - pos % architecture.stride : pos + architecture.overlap + 1
        ]
        bias = weights.distance_bias[0, : len(window)][::-1]
        context = softmax(window[-1] @ weights.match @ window.T + bias) @ window
        class_probs = softmax(
            weights.readout @ np.append(window[-1], context) + weights.class_bias[:, 0]
        )
        yield np.log(class_probs[lexicon.classes[token]]) + lexicon.log_shares[token]


def test_batched_windows_match_reference_masked_attention(model):
    tokens = np.random.default_rng(3).integers(0, 7, 25).tolist()
    expected = list(reference_log_probabilities(model, tokens))
    assert model.log_probabilities(sequences(tokens)) == pytest.approx(
        expected, abs=1e-3
    )


def test_scores_are_independent_of_partitioning_and_arrow_batch_size(spark, tokenizer):
    def compute_scores(n_partitions, batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        docs = documents(session, [prose(i, 200) for i in range(100)]).repartition(
            n_partitions
        )
        settings = lm_scoring.TrainingSettings(lot_tokens=20_000)
        held_out = F.col("doc_id") % 7 == 0
        scored_df = lm_scoring.score_texts(docs, tokenizer, held_out, training=settings)
        return [row.score for row in sorted(scored_df.collect())]

    assert compute_scores(32, 2) == pytest.approx(compute_scores(1, 10_000), rel=1e-6)


def test_attention_learns_dependencies_beyond_previous_token():
    architecture = Architecture(n_classes=5, n_embedded=5)
    rng = np.random.default_rng(2)
    lexicon = Lexicon(np.arange(5), np.arange(5), np.zeros(5))
    learner = AttentionModel(architecture, lexicon, architecture.initial_parameters(0))
    optimizer = Adam(learner.parameters, 0.05)

    def make_periodic_sequences():
        return sequences(*np.tile(rng.integers(0, 4, (40, 3)), 10))

    for _ in range(150):
        optimizer.descend(
            learner.gradient(next(learner.batches(make_periodic_sequences())))
        )
    assert (
        learner.log_probabilities(make_periodic_sequences())
        .reshape(40, 30)[:, 3:]
        .mean()
        > -0.1
    )


@pytest.mark.parametrize("max_common", [0, 50])
def test_word_counts_are_exact_regardless_of_broadcast_limit(
    spark, tokenizer, monkeypatch, max_common
):
    monkeypatch.setattr(
        lm_scoring, "WordCounts", partial(WordCounts, max_common=max_common)
    )
    rows = [
        *[(i, prose(i) + " THE " + "x" * 40) for i in range(20)],
        *make_edge_case_rows(),
    ]
    tokenized = [
        (i, i is None or i % 3 == 0, [*(text or "").encode().lower().split(), b""])
        for i, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    n_tokens = counts.total()
    expected = [
        (
            (
                i,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                n_tokens,
            ),
            sum(
                math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
                for token in tokens
            ),
        )
        for i, held_out, tokens in tokenized
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored = lm_scoring.score_texts(docs, tokenizer, F.col("doc_id") % 3 == 0).collect()
    assert Counter((row[:5], round(row.base_score, 4)) for row in scored) == Counter(
        (exact_fields, round(score, 4)) for exact_fields, score in expected
    )
    assert all(
        -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens for row in scored
    )


def test_held_out_texts_are_excluded_from_training(spark, tokenizer):
    def score_first_doc(*extra_texts):
        docs = documents(spark, [prose(0), *extra_texts])
        return min(lm_scoring.score_texts(docs, tokenizer, F.lit(True)).collect())

    assert score_first_doc() == score_first_doc(prose(0), prose(1))
