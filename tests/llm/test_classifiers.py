"""Test numerical correctness and training of the line-level CRF and the toxicity model."""

import math
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tierseries.llm import quality_classifier
from tierseries.llm.labelled import SampleLimits, collect_labelled_sample
from tierseries.llm.quality_classifier import (
    ChainBatch,
    LineCrf,
    fit_quality,
    score_quality,
)
from tierseries.llm.ragged import Ragged
from tierseries.llm.toxicity import (
    FtrlSettings,
    SparseWeights,
    fit_toxicity,
    score_toxicity,
    train_ftrl,
)
from tierseries.llm.words import STOP_WORDS, hash_terms


def make_labels_df(spark, values):
    """Build a labels DataFrame, appending a duplicate row, a null label and a null ``doc_id``."""
    rows = [*enumerate(values), (0, values[0]), (1, None), (None, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, mark int")


def test_forward_backward_matches_brute_force_marginals():
    unary_scores = np.random.default_rng(0).normal(size=10) * 2
    bounds = np.array([0, 3, 4, 10])
    chains = ChainBatch(bounds)
    labels = np.array(list(product([0, 1], repeat=10)))
    same_as_previous = labels[:, chains.inner] == labels[:, chains.inner - 1]
    potentials = np.exp(labels @ unary_scores + 1.3 * same_as_previous.sum(axis=1))
    good_probs, agreement_probs = chains.forward_backward(unary_scores, 1.3)
    assert good_probs == pytest.approx(potentials @ labels / potentials.sum())
    assert agreement_probs == pytest.approx(
        potentials @ same_as_previous / potentials.sum()
    )


def test_crf_detects_bad_lines_and_weights_them_by_length(spark):
    def corrupt(text):
        # Synthetic low-quality text.
        return text.upper().replace(" ", "!! ")

    texts = [corrupt(prose(i)) if i % 4 == 0 else prose(i) for i in range(120)]
    labels_df = make_labels_df(spark, [int(i % 4 > 0) for i in range(120)])
    model = fit_quality(
        with_conflicting_columns(documents(spark, texts)), labels_df, "mark"
    )
    lines = [prose(i, 40).replace("\n", " ") for i in range(500, 505)]
    lines[2:4] = map(corrupt, lines[2:4])
    rows = [
        (0, prose(600)),
        (1, corrupt(prose(601))),
        (2, "\n".join(lines)),
        *make_edge_case_rows(),
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()

    assert model.agreement > 0 and scored[0].score > 0.95 and scored[1].score < 0.05
    good_fraction = sum(len(lines[i].encode()) + 1 for i in (0, 1, 4)) / (
        len(rows[2][1].encode()) + 1
    )
    assert scored[2].bad_lines == [2, 3] and scored[2].score == pytest.approx(
        good_fraction, abs=0.05
    )
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)


def test_toxicity_model_learns_unigrams_bigrams_and_skip_grams(spark):
    def make_text(seed):
        # Synthetic insults: a unigram, a bigram and a skip-gram. The words in the last two are
        # harmless on their own.
        filler = f"w{seed}"
        toxic_phrases = ["Zorblax!", "soggy turnip", f"go {filler} yourself"]
        benign_phrases = [filler, "turnip soggy", f"yourself {filler} go"]
        phrase = random.Random(seed).choice(
            toxic_phrases if seed % 2 else benign_phrases
        )
        return f"{prose(seed, 20)} {phrase} {prose(-seed, 20)}"

    rows = [*enumerate(map(make_text, range(500))), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    model = fit_toxicity(
        docs, make_labels_df(spark, [i % 2 for i in range(400)]), "mark"
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert [score >= 0.5 for score in scores[400:500]] == [
        i % 2 == 1 for i in range(400, 500)
    ]
    assert all(0 <= score <= 1 for score in scores) and len(scores) == len(rows)
    assert 3 <= len(model.weights) < 60


def plain_measures(line):
    terms = re.findall(rb"[a-z0-9\x80-\xff]+", line.lower())
    n_stop_words = sum(term.decode() in STOP_WORDS for term in terms)
    n = len(terms) + 2
    class_counts = [
        sum(byte in byte_class for byte in line)
        for byte_class in quality_classifier._BYTE_CLASSES
    ]
    return [
        *(math.sqrt(count / (len(line) + 4)) for count in class_counts),
        *map(math.log, [len(line) + 1, (len(line) + 12) / n, (n_stop_words + 0.6) / n]),
        n_stop_words / n,
        sum(left == right for left, right in pairwise(terms)) / n,
        (len(terms) - len(set(terms))) / n,
        line.endswith(b"."),
    ]


def test_quality_score_matches_brute_force_on_reference_features(spark):
    lines = [
        b"The end of the day.",
        b"BUY buy NOW!!! $9",
        b"",
        "für él | für".encode(),
        b"ok.",
    ]
    rng = np.random.default_rng(0)
    model = LineCrf(
        rng.normal(size=14), np.full(14, 2), rng.normal(size=42) / 3, 0.2, 0.7
    )
    scaled = (np.array(list(map(plain_measures, lines))) - model.mean) / model.scale
    padded = np.pad(scaled, [(1, 1), (0, 0)])
    unary_scores = [
        padded[n : n + 3].ravel() @ model.weights + model.bias for n in range(5)
    ]
    labels = np.array(list(product([0, 1], repeat=5)))
    potentials = np.exp(
        labels @ unary_scores + model.agreement * (np.diff(labels) == 0).sum(axis=1)
    )
    expected = np.average(
        potentials @ labels / potentials.sum(),
        weights=[len(line) + 1 for line in lines],
    )

    scored = score_quality(
        documents(spark, [b"\n".join(lines).decode()] * 3), model
    ).collect()
    assert [row.score for row in scored] == pytest.approx([expected] * 3, abs=1e-6)


def test_ftrl_matches_published_per_coordinate_update():
    rng = random.Random(0)
    settings = FtrlSettings(0.5, l1=0.05, l2=0.1, n_passes=2, min_docs=1)
    examples = [sorted(rng.sample(range(12), 4)) for _ in range(60)]
    labels = [float(3 in example or rng.random() < 0.1) for example in examples]
    positive_rate = (sum(labels) + 1) / 62
    values = {"bias": 1.0}
    for feature in range(12):
        feature_labels = [
            label for example, label in zip(examples, labels) if feature in example
        ]
        values[feature] = math.log(
            (sum(feature_labels) / positive_rate + 10)
            / (feature_labels.count(0) / (1 - positive_rate) + 10)
        )
    z = dict.fromkeys(values, 0.0)
    n = dict.fromkeys(values, 0.0)

    def compute_weight(feature, n_passes):
        thresholded_z = max(
            abs(z[feature]) - settings.l1 * n_passes * (feature != "bias"), 0
        )
        denominator = (settings.beta + n[feature] ** 0.5) / settings.alpha + settings.l2
        return -math.copysign(thresholded_z, z[feature]) / denominator

    for n_passes, (example, label) in product((1, 2), zip(examples, labels)):
        weights = {
            feature: compute_weight(feature, n_passes) for feature in [*example, "bias"]
        }
        error = (
            1 / (1 + math.exp(-sum(w * values[x] for x, w in weights.items()))) - label
        )
        for x, w in weights.items():
            gradient = error * values[x]
            z[x] += (
                gradient
                - ((n[x] + gradient**2) ** 0.5 - n[x] ** 0.5) / settings.alpha * w
            )
            n[x] += gradient**2

    model = train_ftrl(list(map(np.array, examples)), np.array(labels), settings)
    actual = dict(zip(model.features.tolist(), model.weights), bias=model.bias)
    assert actual == pytest.approx(
        {x: compute_weight(x, 2) * values[x] for x in values if compute_weight(x, 2)}
    )


def test_toxicity_score_counts_each_distinct_term_once(spark):
    hashes = hash_terms(
        Ragged.from_texts(pa.array(["zorblax", "kind"]))
    ).values >> np.uint64(33)
    order = hashes.argsort()
    model = SparseWeights(
        hashes[order].astype(np.int32), np.array([3.0, -1.0])[order], -2.0
    )
    texts = ["Zorblax, zorblax!", "a kind zorblax", "kindly", None]
    scores = [
        row.score for row in score_toxicity(documents(spark, texts), model).collect()
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (1, 0, -2, -2)]
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = documents(
        spark, ["same", "same", *[f"text{i:02d}" for i in range(30)], "x" * 500]
    )
    labels_df = make_labels_df(spark, [0, 1] + [1] * 31)

    def collect_sample(limits):
        sizes, labels = collect_labelled_sample(
            docs, labels_df, "mark", lambda x: F.array(F.length(x)), limits
        )
        return [(size, label) for (size,), label in zip(sizes, labels, strict=True)]

    assert len(collect_sample(SampleLimits(n_docs=7))) == 7
    assert 54 < sum(size for size, _ in collect_sample(SampleLimits(n_bytes=60))) <= 60
    assert sorted(collect_sample(SampleLimits())) == [
        (4, 0.5),
        *[(6, 1)] * 30,
        (500, 1),
    ]


@pytest.mark.parametrize(
    "fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scores_default_to_one_half_without_labels(spark, fit, score):
    docs = documents(spark, [prose(1), None])
    model = fit(docs, make_labels_df(spark, [1]).limit(0), "mark")
    assert [row.score for row in score(docs, model).collect()] == pytest.approx(
        [0.5, 0.5]
    )
