"""Exact corpus word counts, and a baseline unigram model with add-one smoothing.

The vocabulary grows with the corpus, so it is kept in a DataFrame. Only a bounded set of common
words, which covers nearly all tokens, is sent to executors. Rare words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.llm.ragged import Ragged
from tierseries.llm.words import encode_lowercase_words
from tierseries.scratch import stage_to_parquet

LOOKUP_FIELDS = (
    "n_words: bigint, n_common: bigint, common_logs: double, rare_words: array<binary>"
)

_MAX_COMMON_WORD_LENGTH = 32


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words in the vocabulary, with log10(count + 1) for each."""

    words: pa.Array
    logs: np.ndarray

    def places_of(self, words: pa.Array) -> np.ndarray:
        """Return each word's index among the common words, or -1 if it is missing."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def look_up(
        self, texts: Ragged, words: pa.Array, common_indices: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute the ``LOOKUP_FIELDS`` for texts encoded as indices into ``words``."""
        log_counts = np.append(self.logs, 0)[common_indices].take(texts.values)
        rare_ids = texts.keep(log_counts == 0)
        rare_words = pa.ListArray.from_arrays(
            rare_ids.bounds.astype(np.int32), words.take(rare_ids.values)
        )
        return {
            "n_words": pa.array(texts.lengths()),
            "n_common": pa.array(texts.lengths() - rare_ids.lengths()),
            "common_logs": pa.array(Ragged(log_counts, texts.bounds).sums()),
            "rare_words": rare_words,
        }


class WordCounts:
    """Counts of all lowercased words in ``docs``, including one end token per text."""

    def __init__(self, docs: DataFrame, max_common: int = 2**19):
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word binary, count bigint"
        )
        # Counts are already pre-aggregated, so repartition first to skip map-side aggregation.
        by_word = partial_counts.repartition("word").groupBy("word")
        totals = stage_to_parquet(
            by_word.agg(F.sum("count").alias("count")), "word-counts"
        )
        is_short = F.length("word").between(1, _MAX_COMMON_WORD_LENGTH)
        log2_bucket = F.when(is_short, F.floor(F.log2("count"))).otherwise(-1)
        n_end_tokens = F.sum(F.when(F.length("word") == 0, F.col("count")).otherwise(0))
        histogram = totals.groupBy(log2_bucket).agg(
            F.count("*"), F.sum("count"), n_end_tokens
        )
        rows = sorted(
            histogram.toDF("octave", "n_words", "n_tokens", "n_ends").collect()
        )[::-1]

        self.n_distinct = sum(row.n_words for row in rows)
        self.n_tokens = sum(row.n_tokens for row in rows)
        self._n_ends = sum(row.n_ends for row in rows)
        running_totals = accumulate(row.n_words for row in rows)
        common_buckets = [
            row.octave
            for row, total in zip(rows, running_totals)
            if total <= max_common
        ]
        is_common = is_short & log2_bucket.isin(common_buckets)
        common_counts = totals.filter(is_common).toArrow()
        log_counts = np.log10(common_counts["count"].to_numpy() + 1)
        self.common = CommonWords(common_counts["word"].combine_chunks(), log_counts)
        self._rare = totals.filter(~is_common)

    def with_unigram_scores(self, texts: DataFrame, rare_words: DataFrame) -> DataFrame:
        """Add ``n_tokens``, ``n_known`` and ``base_score``, the log10 probability of each text.

        ``texts`` must have the join key ``row`` and the aggregates from :meth:`CommonWords.look_up`.
        ``rare_words`` must have the columns ``row`` and ``rare_words``.
        """
        occurrences = rare_words.select("row", F.explode("rare_words").alias("word"))
        rare_by_row = occurrences.join(self._rare, "word").groupBy("row")
        rare_stats = rare_by_row.agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)))
        n_tokens = F.col("n_words") + 1
        log_count_sum = (
            F.col("common_logs")
            + F.zeroifnull("rare_logs")
            + math.log10(self._n_ends + 1)
        )
        return texts.join(
            rare_stats.toDF("row", "n_rare", "rare_logs"), "row", "left"
        ).withColumns(
            {
                "n_tokens": n_tokens,
                "n_known": F.col("n_common")
                + F.zeroifnull("n_rare")
                + int(self._n_ends > 0),
                "base_score": log_count_sum
                - n_tokens * math.log10(self.n_tokens + self.n_distinct + 1),
            }
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word counts of each batch. The empty word represents the end token."""
    for batch in batches:
        texts, words = encode_lowercase_words(Ragged.from_texts(batch["text"]))
        yield pa.record_batch({"word": words, "count": np.bincount(texts.values)})
        yield pa.record_batch({"word": [b""], "count": [len(texts)]})
        pa.default_memory_pool().release_unused()
