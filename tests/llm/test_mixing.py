"""Tests for per-source targets, the splitting tree's distribution and the resulting mix."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tierseries.llm.mixing import MixSettings, SourceMix
from tierseries.llm.splitting_tree import multivariate_hypergeometric, split_quotas

SETTINGS = MixSettings(
    budget=1.5, max_epochs=2, block_words=20, shard_words=2000, min_shards=1
)


def corpus(spark):
    """Build ten-word documents in four sources of 1,000, 5,000, 1,500 and 2,500 words."""
    sources = ["B"] * 100 + ["a"] * 500 + ["é"] * 150 + [None] * 250
    return documents(
        spark, [(i, f"w{i} " * 10, source) for i, source in enumerate(sources)]
    )


def test_samples_follow_hypergeometric_distribution(spark):
    counts = F.lit([3, 0, 5, 2]).cast("array<bigint>")
    samples_df = spark.range(6000).select(
        multivariate_hypergeometric(counts, F.lit(4), F.col("id"))
    )
    observed = Counter(tuple(row[0]) for row in samples_df.collect())
    assert len(observed) == 11
    for sample, frequency in observed.items():
        prob = math.prod(map(math.comb, [3, 0, 5, 2], sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and abs(frequency - 6000 * prob) < 4 * math.sqrt(
            6000 * prob
        )


@pytest.mark.parametrize(
    "n_shards, quotas", [(1, [4, 2]), (70, [500, 0, 31, 7]), (3, [10**10, 9])]
)
def test_split_quotas_assigns_exact_disjoint_ranges(spark, n_shards, quotas):
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "source_no int, quota bigint"
    )
    ranges = split_quotas(quotas_df, n_shards, seed=1).toPandas().sort_values("start")
    totals = ranges.groupby("shard")["count"].sum()
    assert (
        list(totals.index) == list(range(n_shards)) and totals.max() - totals.min() <= 1
    )
    for source_no, quota in enumerate(quotas):
        source_ranges = ranges[ranges.source_no == source_no]
        assert [*source_ranges.start, quota] == [
            0,
            *(source_ranges.start + source_ranges["count"]),
        ]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    usage = (
        SourceMix(corpus(spark), (3, 1, 2), SETTINGS).usage().fillna("none").toPandas()
    )
    targets = {"B": 2000, "a": 5000, "é": 3000, "none": 5000}
    assert usage.groupby("source").target.first().to_dict() == pytest.approx(targets)
    assert usage.groupby("source").taken.sum().to_dict() == targets
    assert usage.taken.max() == 20


def reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = [n for n in range(len(sizes)) if n not in capped]
        remaining_words = budget * sum(sizes) - sum(capped.values())
        shares = {
            n: remaining_words * weights[n] / sum(weights[m] for m in uncapped)
            for n in uncapped
        }
        newly_capped = {
            n: max_epochs * sizes[n]
            for n in uncapped
            if shares[n] > max_epochs * sizes[n]
        }
        if not newly_capped:
            return [(capped | shares)[n] for n in range(len(sizes))]
        capped |= newly_capped


@pytest.mark.parametrize("budget", [0.4, 1.9])
def test_targets_for_many_sources_match_iterative_redistribution(scattered, budget):
    sizes = [int(random.Random(n).paretovariate(1)) - 1 for n in range(300)]
    docs = documents(
        scattered, [(n, "w " * size, f"{n:03}") for n, size in enumerate(sizes)]
    )
    usage = (
        SourceMix(docs, (3, 1, 2.5), MixSettings(budget, 2, block_words=3))
        .usage()
        .toPandas()
    )
    actual = usage.sort_values("doc_id")
    assert list(actual.target) == pytest.approx(
        reference_targets(sizes, [3, 1, 2.5] * 100, budget, 2)
    )
    assert ((actual.taken - actual.target).abs() <= actual["size"] / 2).all()


def test_split_quotas_distributes_many_sources_across_tasks(scattered):
    quotas_df = scattered.range(20_000).selectExpr("id AS source_no", "id % 3 AS quota")
    ranges = (
        split_quotas(quotas_df, 16, seed=0)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    by_source, by_shard = (
        ranges.groupby(name)["count"].sum() for name in ("source_no", "shard")
    )
    assert by_source.to_dict() == {n: n % 3 for n in range(20_000) if n % 3}
    assert by_shard.max() < 1.03 * by_shard.min() and ranges.task.nunique() == 5


def test_mixed_rows_match_usage_regardless_of_partitioning(spark, scattered):
    weights = {"a": 1.7, None: 4}
    settings = MixSettings(0.6, 2, 20, 1000, min_shards=1)
    usage = SourceMix(corpus(spark), weights, settings).usage().collect()
    docs = with_conflicting_columns(corpus(scattered)).repartition(7)
    mixed_df = SourceMix(docs, weights, settings).rows("shard")
    rows = mixed_df.withColumn("task", F.spark_partition_id()).collect()

    assert Counter((x.doc_id, x.shard) for x in rows) == Counter(
        (x.doc_id, shard) for x in usage for shard in x.shards
    )
    assert Counter(x.source for x in rows) == {"a": 179, None: 421}
    assert len({(x.shard, x.task) for x in rows}) == 6 and {x.epoch for x in rows} == {
        "mine"
    }
    for shard in range(6):
        shard_rows = [x for x in rows if x.shard == shard]
        assert (
            95 <= len(shard_rows) <= 105
            and 10 < sum(x.source == "a" for x in shard_rows) < 50
        )
        assert (
            sum(x.source != y.source for x, y in zip(shard_rows, shard_rows[1:])) > 15
        )


def test_usage_has_one_row_per_edge_case_document(spark):
    rows = make_edge_case_rows()
    usage = SourceMix(
        documents(spark, rows), [1], MixSettings(budget=3, max_epochs=2)
    ).usage()
    sizes = [(i, len((text or "").encode().split())) for i, text in rows]
    assert collect_sorted_rows(usage, "doc_id", "size", "taken") == sort_rows(
        (i, n, 2 * n) for i, n in sizes
    )
