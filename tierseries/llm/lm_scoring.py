"""Score texts with a causal self-attention model trained on the corpus itself.

Texts are tokenized once and staged to Parquet. Training runs one epoch over all training tokens,
split into a few rounds of increasing size. Each round hash-partitions its texts, trains a model
replica on each partition in hash order, and averages the replicas. The model therefore depends on
the input rows but not on their partitioning. Only the model and the common words are collected to
the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.llm.attention import (
    N_PREDECESSOR_BUCKETS,
    Architecture,
    AttentionModel,
    Lexicon,
)
from tierseries.llm.bpe import BpeTokenizer, expand_values
from tierseries.llm.columns import (
    apply_in_batches,
    rebatch_by_bytes,
    with_struct_fields,
)
from tierseries.llm.learning import Adam
from tierseries.llm.ragged import Ragged
from tierseries.llm.word_counts import LOOKUP_FIELDS, CommonWords, WordCounts
from tierseries.llm.words import encode_lowercase_words
from tierseries.scratch import stage_to_parquet

# Batch sizes in bytes: text for tokenization, and token ids for training.
_TEXT_BYTES = 2**22
_ID_BYTES = 2**19

# Replica parameters are quantized to this step size, so their sum is exact in any order.
_GRAIN = 2.0**-36


@dataclass(frozen=True)
class TrainingSettings:
    """Training schedule, with one round per learning rate in ``rates``.

    Each round uses four times as many texts as all previous rounds combined. It has one partition
    per ``lot_tokens`` tokens, up to ``max_lots``; beyond that, the partitions grow instead.
    """

    rates: tuple[float, ...] = (0.03, 0.02, 0.01)
    lot_tokens: int = 2**21
    max_lots: int = 8192
    seed: int = 0


def score_texts(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    held_out: Column,
    architecture: Architecture = Architecture(),
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the rows (``doc_id``, ``text``) that are not ``held_out``, then score all rows.

    Each text is split into words with A-Z lowercased, followed by an end token; a null or empty
    text has only the end token. A null ``held_out`` is treated as true. If there are no training
    rows, the model stays untrained.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (unigram log10 probability), ``score``
    (model log10 probability) and ``n_subwords`` (the subword count that ``score`` is summed over).
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    counts = WordCounts(docs.filter("NOT held_out"))
    corpus = stage_to_parquet(
        _tokenize_docs(docs, tokenizer, counts.common), "subwords"
    )
    model = fit_model(
        corpus.filter("NOT held_out"), tokenizer.size + 1, architecture, training
    )

    n_subwords = F.length("ids") / _id_dtype(tokenizer.size + 1).itemsize
    scored = corpus.withColumns(
        {
            "train_tokens": F.lit(counts.n_tokens).cast("bigint"),
            "score": log10_probability("ids", model),
            "n_subwords": n_subwords.cast("bigint"),
        }
    )
    columns = "doc_id held_out n_tokens n_known train_tokens base_score score n_subwords".split()
    return counts.with_unigram_scores(scored.drop("ids", "rare_words"), corpus).select(
        *columns
    )


def fit_model(
    sequences: DataFrame,
    vocab_size: int,
    architecture: Architecture,
    training: TrainingSettings,
) -> AttentionModel:
    """Train a model on all token sequences in the binary ``ids`` column.

    Token ids are packed as the narrowest unsigned integer type that fits ``vocab_size``.
    ``doc_id`` is only used to spread duplicate texts across partitions.
    """

    def count_bigrams(chunks: Iterator[Ragged]) -> np.ndarray:
        counts = np.zeros(vocab_size * N_PREDECESSOR_BUCKETS)
        for chunk in chunks:
            prev_bucket = np.roll(chunk.values % N_PREDECESSOR_BUCKETS, 1)
            np.add.at(
                counts,
                chunk.values.astype(np.intp) * N_PREDECESSOR_BUCKETS + prev_bucket,
                1.0,
            )
        return counts

    counts = _sum_partition_vectors(
        sequences, vocab_size, count_bigrams, vocab_size * N_PREDECESSOR_BUCKETS
    )
    lexicon = Lexicon.from_counts(counts.reshape(vocab_size, -1), architecture)
    model = AttentionModel(
        architecture, lexicon, architecture.initial_parameters(training.seed)
    )

    bounds = [0, *(5**i for i in range(len(training.rates)))]
    hashed = sequences.select(
        "ids", F.xxhash64(F.lit(training.seed), "doc_id", "ids").alias("draw")
    )
    for rate, (start, stop) in zip(training.rates, pairwise(bounds)):
        round_df = hashed.filter(
            F.pmod("draw", F.lit(bounds[-1])).between(start, stop - 1)
        )
        n_tokens = max(1, counts.sum() * (stop - start) / bounds[-1])
        n_partitions = min(math.ceil(n_tokens / training.lot_tokens), training.max_lots)
        partitioned = round_df.repartitionById(
            n_partitions, F.pmod(F.hash("draw"), F.lit(n_partitions))
        )
        model = _train_round(
            partitioned.sortWithinPartitions("draw", "ids"), model, rate, n_tokens
        )
    return model


def log10_probability(ids: str, model: AttentionModel) -> Column:
    """Return the model's log10 probability of each sequence, packed as for ``fit_model``."""

    def score_batch(packed: pa.Array) -> pa.Array:
        sequences = _unpack_ids(packed, model.n_ids)
        log_probs = Ragged(model.log_probabilities(sequences), sequences.bounds)
        return pa.array(log_probs.sums() / np.log(10))

    return apply_in_batches(score_batch, ids, "double")


def _tokenize_docs(
    docs: DataFrame, tokenizer: BpeTokenizer, common: CommonWords
) -> DataFrame:
    def encode_words(words: pa.Array) -> Ragged:
        ids = tokenizer.encode(
            Ragged.from_texts(pc.binary_replace_slice(words, 0, 0, " "))
        )
        return Ragged(ids.values.astype(_id_dtype(tokenizer.size + 1)), ids.bounds)

    # Common words appear in nearly every batch, so BPE-encode them once up front.
    common_encodings = encode_words(common.words)

    def tokenize_batch(batch: pa.Array) -> pa.Array:
        texts, words = encode_lowercase_words(Ragged.from_texts(batch))
        common_indices = common.places_of(words)
        is_rare = common_indices < 0
        encodings = Ragged.stacked(
            [common_encodings, encode_words(words.filter(is_rare))]
        )
        indices = np.where(
            is_rare, len(common_encodings) + np.cumsum(is_rare) - 1, common_indices
        )
        ids = expand_values(texts, encodings.take(indices))
        ids_with_eos = np.insert(ids.values, ids.bounds[1:], tokenizer.size)
        fields = common.look_up(texts, words, common_indices)
        fields["ids"] = Ragged.from_lengths(ids_with_eos, ids.lengths() + 1).to_binary()
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    fields = apply_in_batches(
        tokenize_batch, "text", f"struct<{LOOKUP_FIELDS}, ids: binary>", _TEXT_BYTES
    )
    return (
        with_struct_fields(docs, fields)
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )


def _train_round(
    sequences: DataFrame, model: AttentionModel, rate: float, expected_tokens: float
) -> AttentionModel:
    """Train one model replica per partition and return their average, weighted by token count."""

    def train_replica(chunks: Iterator[Ragged]) -> np.ndarray:
        replica = replace(model, parameters=model.parameters.copy())
        n_tokens = 0
        optimizer = Adam(replica.parameters, rate)
        for chunk in chunks:
            n_tokens += len(chunk.values)
            for batch in replica.batches(chunk):
                optimizer.descend(replica.gradient(batch))
        weighted = np.append(replica.parameters, 1.0) * (n_tokens / expected_tokens)
        return np.rint(weighted / _GRAIN)

    total = _sum_partition_vectors(
        sequences, model.n_ids, train_replica, len(model.parameters) + 1
    )
    if not total[-1]:
        return model
    return replace(model, parameters=(total[:-1] / total[-1]).astype(np.float32))


def _sum_partition_vectors(
    sequences: DataFrame,
    vocab_size: int,
    compute: Callable[[Iterator[Ragged]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply ``compute`` to each partition and sum the resulting vectors, shuffling by index."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_bytes(batches, "ids", _ID_BYTES)
        vector = compute(_unpack_ids(chunk["ids"], vocab_size) for chunk in chunks)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "amount": vector[indices].astype(np.float64)}
        )

    entries = sequences.select("ids").mapInArrow(
        process_partition, "place bigint, amount double"
    )
    indices, sums = entries.groupBy("place").sum("amount").toArrow().columns
    return np.bincount(indices.to_numpy(), sums.to_numpy(), size).astype(np.float64)


def _unpack_ids(packed: pa.Array, vocab_size: int) -> Ragged:
    raw = Ragged.from_texts(packed)
    dtype = _id_dtype(vocab_size)
    return Ragged(raw.values.view(dtype), raw.bounds // dtype.itemsize)


def _id_dtype(vocab_size: int) -> np.dtype:
    return np.min_scalar_type(vocab_size - 1)
