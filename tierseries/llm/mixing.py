"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source's documents are ordered by hash and repeated once per epoch. That sequence is truncated
at the source's target and split into equal-sized blocks. A splitting tree allocates the exact block
quotas across shards. Each shard takes its own range of a permutation of the blocks and is shuffled
locally. Planning uses only document sizes; texts are shuffled only if the mixed rows are requested.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.llm.columns import unique_column_name
from tierseries.llm.splitting_tree import split_quotas
from tierseries.llm.words import split_words
from tierseries.scratch import checkpointed, stage_to_parquet
from tierseries.sizing import prepare_join_lookup, get_shuffle_task_count

# A prime larger than any quota, so multiplying by it modulo the quota permutes the blocks.
_PRIME = 2**61 - 1
_RANGES_PER_TASK = 8

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a source mix.

    ``budget`` is the mix size as a multiple of the corpus word count. ``max_epochs`` caps how many
    times a text can appear.
    """

    budget: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2**12
    shard_words: int = 2**22
    min_shards: int = 16
    seed: int = 0


class SourceMix:
    """Sampling plan for a weighted mix of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order. Null is a separate source and sorts last. If a
    source cannot meet its target, the shortfall is redistributed among the others by weight.

    Documents are never split, so a source deviates from its target by at most half a document.
    Texts with no words are never sampled. Rows with the same id, text and source are sampled as a
    single document. The result depends only on the rows and the settings.
    """

    def __init__(
        self, docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
    ):
        self._docs, self._settings = docs, settings
        size = F.size(split_words("text")).cast("bigint").alias("size")
        self._sizes = stage_to_parquet(
            docs.select("doc_id", self._key().alias("key"), size), "sizes"
        )
        totals = self._sizes.groupBy("key.source").agg(
            F.sum("size").alias("source_size")
        )
        sources = prepare_join_lookup(
            _with_source_index(totals).withColumn("weight", _source_weight(weights))
        )
        level, n_words = _compute_fill_level(sources, settings)
        target = F.least(_capacity(settings), F.col("weight") * level)
        quota = F.ceil(target / settings.block_words)
        self.sources = sources.withColumns({"target": target, "quota": quota})
        self.n_shards = max(
            settings.min_shards, math.ceil(n_words / settings.shard_words)
        )

    def usage(self) -> DataFrame:
        """Return each input row's word count (``size``), its source's ``source_size`` and
        ``target``, the ``shards`` it is assigned to, and the total words sampled (``taken``).
        """
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        shards_by_key = self._placements().groupBy("key").agg(shards)
        return (
            self._with_sources()
            .join(shards_by_key, "key", "left")
            .withColumn("shards", F.coalesce("shards", F.array()))
            .withColumn("taken", F.col("size") * F.size("shards"))
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "shards"
            )
        )

    def rows(self, shard_column: str | None = None) -> DataFrame:
        """Return one input row per sampled copy, with its shard id in ``shard_column`` if given.

        Each shard is contained in a single partition, in shuffled order.
        """
        key, epoch, shard = (
            unique_column_name(self._docs, name) for name in ("key", "epoch", "shard")
        )
        mixed = (
            self._docs.withColumn(key, self._key())
            .join(self._placements().toDF(key, epoch, shard), key)
            .repartitionById(
                min(self.n_shards, get_shuffle_task_count(self._docs.sparkSession)),
                shard,
            )
            .sortWithinPartitions(shard, F.xxhash64(key, epoch))
        )
        if shard_column is not None:
            mixed = mixed.withColumn(shard_column, F.col(shard))
        return mixed.drop(*{key, epoch, shard} - {shard_column})

    def _key(self) -> Column:
        doc_hash = F.xxhash64(F.lit(self._settings.seed), "doc_id", "text")
        return F.struct(doc_hash.alias("draw"), "source")

    def _with_sources(self) -> DataFrame:
        return self._sizes.join(self.sources, F.equal_null("key.source", "source"))

    def _placements(self) -> DataFrame:
        """Return ``key``, ``epoch`` and ``shard`` for copies with a midpoint below the target."""
        epochs = F.sequence(F.lit(0), F.lit(math.ceil(self._settings.max_epochs) - 1))
        midpoint = (
            F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("words") / 2
        )
        block = F.floor(midpoint / self._settings.block_words).cast("decimal(19)")
        shift = F.xxhash64(F.lit(self._settings.seed), "source_no")
        sampled = (
            _with_word_offsets(self._with_sources().filter("size > 0"))
            .join(self.sources, "source_no")
            .withColumn("epoch", F.explode(epochs))
            .filter(midpoint < F.col("target"))
            .withColumn("rank", F.pmod(block * _PRIME + shift, "quota").cast("bigint"))
        )
        ranks = F.explode(
            F.sequence("start", F.col("start") + F.col("count") - 1)
        ).alias("rank")
        ranges = split_quotas(self.sources, self.n_shards, self._settings.seed)
        block_shards = ranges.select("source_no", ranks, "shard").hint("merge")
        return sampled.join(block_shards, ["source_no", "rank"]).select(
            "key", "epoch", "shard"
        )


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add a 0-based ``source_no`` in code point order, numbering range partitions in parallel."""
    order = F.col("source").asc_nulls_last()
    partitioned = sources.repartitionByRange(order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = checkpointed(partitioned)
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    return partitioned.withColumn(
        "source_no", F.lit(offsets)[F.col("range")] + local_index
    ).drop("range")


def _capacity(settings: MixSettings) -> Column:
    return F.col("source_size") * float(settings.max_epochs)


def _compute_fill_level(
    sources: DataFrame, settings: MixSettings
) -> tuple[float, float]:
    """Return the words per unit weight for sources below capacity, and the total words sampled.

    Uses water-filling: the level is raised until no more sources reach capacity. Each iteration
    collects integer totals per distinct weight, so the result is independent of summation order.
    """
    level = 0.0
    while True:
        is_full = (_capacity(settings) <= F.col("weight") * level).alias("is_full")
        aggs = F.count("*").alias("n"), F.sum("source_size").alias("size")
        groups = sources.groupBy("weight", is_full).agg(*aggs).collect()
        budget = settings.budget * sum(group.size for group in groups)
        capped_words = settings.max_epochs * sum(
            group.size for group in groups if group.is_full
        )
        uncapped_weight = math.fsum(
            group.weight * group.n for group in groups if not group.is_full
        )
        if not uncapped_weight:
            return level, capped_words
        if (next_level := (budget - capped_words) / uncapped_weight) <= level:
            return level, budget
        level = next_level


def _source_weight(weights: Weights) -> Column:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if not is_mapping:
        return F.lit(values)[F.col("source_no") % len(values)]
    cases = [
        F.when(F.col("source").eqNullSafe(name), x) for name, x in zip(weights, values)
    ]
    return F.coalesce(*cases, F.lit(0.0))


def _with_word_offsets(sizes: DataFrame) -> DataFrame:
    """Return each distinct row's ``words`` and its cumulative word ``offset`` within its source.

    The running sum is computed within narrow hash ranges and then across the range totals, so even
    a very large source is distributed over all tasks.
    """
    n_bits = (
        get_shuffle_task_count(sizes.sparkSession) * _RANGES_PER_TASK
    ).bit_length()
    bucketed = sizes.withColumn("range", F.shiftright("key.draw", 64 - n_bits))
    words = F.sum("size").alias("words")

    def sum_preceding(order_by: str, *partition_by: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("words")

    totals = bucketed.groupBy("source_no", "range").agg(words)
    starts = totals.select(
        "source_no", "range", sum_preceding("range", "source_no").alias("start")
    )
    return (
        bucketed.groupBy("source_no", "range", "key")
        .agg(words)
        .withColumn("offset", sum_preceding("key.draw", "source_no", "range"))
        .join(starts, ["source_no", "range"])
        .select(
            "source_no",
            "key",
            "words",
            (F.col("start") + F.col("offset")).alias("offset"),
        )
    )
