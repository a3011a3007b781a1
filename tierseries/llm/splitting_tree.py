"""Allocate exact quotas to shards as a uniform random shuffle would, without running the shuffle.

Each tree node holds a range of shards and a range of ranks per source. It splits its shards in half
and samples the left child's count for each source from the multivariate hypergeometric
distribution. Sampling is hash-based, so a rerun or retried task builds the same tree.

There may be millions of sources, so they are grouped into bands of a few hundred. Each band has its
own tree that spreads it evenly over all shards, and nodes drop sources whose count is zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import struct_of
from tierseries.sizing import fan_out

_LEVELS_PER_STAGE = 6
_SOURCES_PER_BAND = 256

# Tail cutoff. By Hoeffding's bound, outcomes more than _REACH * sqrt(sample size) from the mean
# have a total probability below 1e-21, which is too small to sample in double precision anyway.
_REACH = 5


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split (0-based ``source_no``, ``quota``) into (``shard``, ``source_no``, ``start``, ``count``).

    Each source's ranges are disjoint and cover 0 to its quota. Within a band, shard totals differ
    by at most one, and the remainder is assigned at random.
    """
    full_range = struct_of(
        source_no=F.col("source_no"), start=F.col("quota") * 0, count=F.col("quota")
    )
    nodes = (
        quotas.filter("quota > 0")
        .groupBy(F.floor(F.col("source_no") / _SOURCES_PER_BAND).alias("band"))
        .agg(F.sort_array(F.collect_list(full_range)).alias("ranges"))
        .withColumns({"shard": F.lit(0), "n_shards": F.lit(n_shards)})
    )
    left_counts = _sample_left_counts(seed)
    children = _child_nodes()
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = fan_out(nodes, "band", "shard")
        nodes = nodes.withColumn("left", left_counts).select("band", F.inline(children))
    return nodes.select("shard", F.inline("ranges"))


def multivariate_hypergeometric(
    counts: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``n_draws`` without replacement, one category at a time."""

    def sample_category(urn: Column, count: Column) -> Column:
        category_seed = F.xxhash64(seed, F.size(urn["taken"]))
        sample = hypergeometric(urn["total"], count, urn["n_draws"], category_seed)
        return F.transform(
            F.array(sample), lambda n_drawn: _update_urn(urn, count, n_drawn)
        )[0]

    empty_array = F.array().cast("array<bigint>")
    urn = struct_of(
        total=_array_sum(counts), n_draws=n_draws.cast("bigint"), taken=empty_array
    )
    return F.aggregate(counts, urn, sample_category)["taken"]


def hypergeometric(
    total: Column, n_marked: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of marked items in ``n_draws`` draws without replacement.

    Uses the Gumbel-max trick: compute each outcome's log odds from the previous one, add Gumbel
    noise and take the argmax. This selects each outcome with exactly its probability.
    """
    mean = n_draws * (n_marked / F.greatest(total, F.lit(1)))
    max_deviation = _REACH * F.sqrt(F.least(n_marked, n_draws))
    lower_bound = F.greatest(
        F.lit(0), n_draws + n_marked - total, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(n_marked, n_draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = struct_of(
            key=acc["log_odds"] - F.log(-F.log(uniform)), outcome=outcome
        )
        numerator = (n_marked - outcome) / (outcome + 1) * (n_draws - outcome)
        log_odds = acc["log_odds"] + F.log(
            numerator / (total - n_marked - n_draws + outcome + 1)
        )
        return struct_of(log_odds=log_odds, best=F.greatest(acc["best"], candidate))

    initial = struct_of(
        log_odds=0.0, best=struct_of(key=float("-inf"), outcome=lower_bound)
    )
    return F.aggregate(F.sequence(lower_bound, upper_bound), initial, update_argmax)[
        "best"
    ]["outcome"]


def _sample_left_counts(seed: int) -> Column:
    counts = F.col("ranges.count")
    node_seed = F.xxhash64(F.lit(seed), "band", "shard", "n_shards")
    numerator = _array_sum(counts) * F.shiftright("n_shards", 1) + F.pmod(
        node_seed, "n_shards"
    )
    n_draws = F.call_function("div", numerator, F.col("n_shards"))
    return multivariate_hypergeometric(counts, n_draws, node_seed)


def _child_nodes() -> Column:
    """Return a node's non-empty children. A single-shard node has no left child and is unchanged."""

    def left_range(parent: Column, left_count: Column) -> Column:
        return parent.withField("count", left_count)

    def right_range(parent: Column, left_count: Column) -> Column:
        return left_range(parent, parent["count"] - left_count).withField(
            "start", parent["start"] + left_count
        )

    n_left = F.shiftright("n_shards", 1)
    shard = F.col("shard")
    left_ranges, right_ranges = (
        F.filter(
            F.zip_with("ranges", "left", split_fn),
            lambda subrange: subrange["count"] > 0,
        )
        for split_fn in (left_range, right_range)
    )
    left = struct_of(shard=shard, n_shards=n_left, ranges=left_ranges)
    right = struct_of(
        shard=shard + n_left, n_shards=F.col("n_shards") - n_left, ranges=right_ranges
    )
    return F.filter(F.array(left, right), lambda child: F.size(child["ranges"]) > 0)


def _update_urn(urn: Column, count: Column, n_drawn: Column) -> Column:
    drawn_counts = F.concat(urn["taken"], F.array(n_drawn))
    return struct_of(
        total=urn["total"] - count, n_draws=urn["n_draws"] - n_drawn, taken=drawn_counts
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )
