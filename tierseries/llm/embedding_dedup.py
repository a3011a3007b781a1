"""Near-duplicate embedding detection using a flat proximity graph with robust pruning.

1. Identical vectors are deduplicated into one node, and dense clusters of near-duplicates are
   resolved by counting. The remaining nodes are partitioned into overlapping shards by cluster.
2. Each shard builds a graph, and each node's adjacency lists are merged across its shards.
3. A range search runs for every node in each of its shards, starting at the medoids and following
   the merged edges, with no limit on matches. Each match is verified in double precision.
4. Tasks return link counts and star-shaped spanning edges instead of all matching pairs.
5. Recall is estimated by comparing a sample of nodes with all others by brute force. If it is too
   low, the search is retried with more overlap and a wider beam, then falls back to exact search.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.llm.components import with_components
from tierseries.llm.ragged import Ragged
from tierseries.llm.vector_crowds import DenseClusterSettings, link_dense_clusters
from tierseries.llm.vector_graph import (
    NO_NODE,
    GraphSettings,
    edges_to_adjacency,
    build_graph,
    find_medoids,
    range_search,
    pair_similarities,
)
from tierseries.llm.vector_shards import (
    ShardSettings,
    to_scaled_matrix,
    to_unit_vectors,
    sort_by_hash,
    overlapping_shards,
    group_indices_by_value,
)
from tierseries.llm.vector_tiles import (
    LINKS_SCHEMA,
    cosine_matrix,
    find_exact_links,
    summarize_links,
)
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import fan_out, salted_join

_AUDIT_PAIRS_AT_ONCE = 2**21
_AUDIT_GROWTH = 4


@dataclass(frozen=True)
class RecallAudit:
    """Recall check settings. Mean recall over sampled nodes with links must reach ``min_recall``.

    The sample starts at ``n_queries`` nodes and grows, up to ``max_queries``, until ``min_linked``
    of them have a link. After ``max_attempts`` searches miss the target, all pairs are compared.
    """

    n_queries: int = 1024
    max_queries: int = 16_384
    min_linked: int = 50
    min_recall: float = 0.95
    max_attempts: int = 3


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    shards: ShardSettings = ShardSettings(),
    graph_settings: GraphSettings = GraphSettings(),
    audit: RecallAudit = RecallAudit(),
    crowds: DenseClusterSettings = DenseClusterSettings(),
) -> DataFrame:
    """Link rows that share a ``within`` value and have cosine similarity of at least ``threshold``.

    ``df`` must have ``vec_id`` and ``embedding`` columns. Returns one row per input row, with
    ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the minimum id
    in the connected component), ``kept`` (whether the row has that id) and the run's
    ``audited_recall``, which is null if no sampled node has a true link.

    A row has no links if its ``within`` value is null, or its vector is null, empty, all zeros or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Duplicate
    rows are linked to each other. A row with a null id is linked as usual but is never ``kept``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    label = F.lit(0) if within is None else F.col(within)
    vector = F.col("embedding")
    blocking_key = F.to_json(F.struct(label.alias("in"), F.size(vector).alias("of")))
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), blocking_key, vector).alias(salt) for salt in "ab"]
    )
    key = F.when(label.isNotNull() & _is_finite_nonzero(vector), digest)
    keyed_df = df.select(
        "vec_id", key.alias("key"), blocking_key.alias("shard"), vector.alias("vector")
    )
    nodes = stage_to_parquet(
        _distinct_vectors(keyed_df.dropna(subset="key")), "vectors"
    )

    remaining_nodes, cluster_links = link_dense_clusters(nodes, threshold, crowds)
    for search_links in _iter_search_attempts(
        remaining_nodes, threshold, shards, graph_settings, audit.max_attempts
    ):
        links = stage_to_parquet(
            (
                search_links
                if cluster_links is None
                else search_links.union(cluster_links)
            ),
            "vector-links",
        )
        link_counts = links.groupBy("node").agg(F.sum("n_found").alias("n_found"))
        recall = _estimate_recall(nodes, link_counts, threshold, audit)
        if recall is None or recall >= audit.min_recall:
            break

    components = with_components(
        nodes.drop("shard", "vector"), links.select("node", "hub")
    )
    n_links = (F.zeroifnull("n_found") + F.col("copies") - 1).alias("n_links")
    node_results = components.join(link_counts, "node", "left").select(
        "key", n_links, "component_id"
    )
    valid_df = salted_join(
        keyed_df["vec_id", "key"].dropna(subset="key"), node_results, ["key"], "vec_id"
    )
    invalid_df = keyed_df.filter("key IS NULL").select("vec_id", F.lit(0), "vec_id")
    is_canonical = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    result = valid_df.drop("key").union(invalid_df)
    return result.withColumns(
        {"kept": is_canonical, "audited_recall": F.lit(recall).cast("double")}
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _distinct_vectors(keyed_df: DataFrame) -> DataFrame:
    """Deduplicate vectors, assigning node ids in key order so that task retries reproduce them."""
    return (
        keyed_df.groupBy("key")
        .agg(
            *[F.first(name).alias(name) for name in ("shard", "vector")],
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
        .sortWithinPartitions("key")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _iter_search_attempts(
    nodes: DataFrame,
    threshold: float,
    shards: ShardSettings,
    graph_settings: GraphSettings,
    n_attempts: int,
) -> Iterator[DataFrame]:
    """Yield progressively wider graph searches, then an uncapped exact search as a fallback."""
    for _ in range(n_attempts):
        yield _search(nodes, threshold, shards, graph_settings)
        shards = replace(shards, overlap=2 * shards.overlap)
        graph_settings = replace(graph_settings, beam=2 * graph_settings.beam)
    yield find_exact_links(nodes, threshold, block_size=shards.size // 2)


def _search(
    nodes: DataFrame,
    threshold: float,
    shards: ShardSettings,
    graph_settings: GraphSettings,
) -> DataFrame:
    """For each linked node in each shard, return its matched row count and a connected hub node."""

    def build_shard(members: pa.Table) -> pa.Table:
        members = sort_by_hash(members)
        vectors = to_unit_vectors(to_scaled_matrix(members["vector"]))
        edges = build_graph(vectors, find_medoids(vectors, threshold), graph_settings)
        is_edge = edges != NO_NODE
        adjacency = Ragged.from_lengths(
            members["node"].to_numpy()[edges[is_edge]], is_edge.sum(axis=1)
        )
        return pa.table(
            [members["node"], members["shard"], adjacency.to_lists()],
            ["id", "of", "to"],
        )

    def search_shard(members: pa.Table, adjacency: pa.Table) -> pa.Table:
        adjacency = adjacency.rename_columns({"id": "node"})
        return _search_shard(
            sort_by_hash(members),
            sort_by_hash(adjacency),
            threshold,
            graph_settings.beam,
        )

    members = overlapping_shards(
        nodes["shard", "node", "vector", "copies"], threshold, shards
    )
    by_shard = fan_out(members, "shard").groupBy("shard")
    merged_adjacency = (
        by_shard.applyInArrow(build_shard, "id bigint, of string, to array<bigint>")
        .groupBy("id")
        .agg(
            F.collect_list("of").alias("shards"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("to")))).alias(
                "neighbours"
            ),
        )
        .withColumn("of", F.explode("shards"))
    )
    cogrouped = by_shard.cogroup(fan_out(merged_adjacency, "of").groupBy("of"))
    return cogrouped.applyInArrow(search_shard, LINKS_SCHEMA)


def _search_shard(
    members: pa.Table, adjacency: pa.Table, threshold: float, beam: int
) -> pa.Table:
    matrix = to_scaled_matrix(members["vector"])
    ids = members["node"].combine_chunks()
    vectors = to_unit_vectors(matrix)
    neighbors = adjacency["neighbours"].combine_chunks()
    targets = pc.index_in(neighbors.flatten(), ids).fill_null(NO_NODE).to_numpy()
    sources = neighbors.value_parent_indices().to_numpy()
    in_shard = targets != NO_NODE
    edges = edges_to_adjacency(sources[in_shard], targets[in_shard], len(ids))
    candidates = range_search(
        vectors, edges, find_medoids(vectors, threshold), threshold, beam
    )

    # To avoid double counting, a pair that shares several shards counts only in the first one.
    node_shards = adjacency["shards"].combine_chunks()
    is_earlier_shard = pc.less(node_shards.flatten(), members["shard"][0])
    shared_nodes = (
        node_shards.value_parent_indices().filter(is_earlier_shard).to_numpy()
    )
    for _, indices in group_indices_by_value(
        node_shards.flatten().filter(is_earlier_shard)
    ):
        candidates[np.ix_(shared_nodes[indices], shared_nodes[indices])] = False

    left, right = np.nonzero(np.triu(candidates))
    norms = np.linalg.norm(matrix, axis=1)
    is_match = (
        pair_similarities(matrix, left, right) / (norms[left] * norms[right])
        >= threshold
    )
    return summarize_links(members, left[is_match], right[is_match])


def _estimate_recall(
    nodes: DataFrame, link_counts: DataFrame, threshold: float, audit: RecallAudit
) -> float | None:
    """Return the mean recall over sampled nodes that have at least one true link."""
    n_queries = audit.n_queries
    while True:
        sample = (
            nodes.orderBy("key")
            .limit(n_queries)
            .select("shard", "node", "vector")
            .toArrow()
        )
        comparison = _count_exact_neighbors(nodes, sample, threshold).join(
            link_counts, "node", "left"
        )
        node_recall = F.zeroifnull("n_found") / F.col("n_true")
        n_linked, recall = comparison.agg(F.count("*"), F.avg(node_recall)).first()
        is_exhausted = len(sample) < n_queries or n_queries >= audit.max_queries
        if n_linked >= audit.min_linked or is_exhausted:
            return recall
        n_queries = min(_AUDIT_GROWTH * n_queries, audit.max_queries)


def _count_exact_neighbors(
    nodes: DataFrame, sample: pa.Table, threshold: float
) -> DataFrame:
    """Count each sampled node's matching rows by brute force as ``n_true``, omitting zeros."""
    queries = {
        blocking_key: (
            sample["node"].to_numpy()[indices],
            to_scaled_matrix(sample["vector"].take(indices)),
        )
        for blocking_key, indices in group_indices_by_value(
            sample["shard"].combine_chunks()
        )
    }

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blocking_key, indices in group_indices_by_value(batch["shard"]):
                if blocking_key not in queries:
                    continue
                query_ids, query_vectors = queries[blocking_key]
                chunk_size = _AUDIT_PAIRS_AT_ONCE // len(query_ids) + 1
                for start in range(0, len(indices), chunk_size):
                    chunk = batch.take(indices[start : start + chunk_size])
                    is_match = (
                        cosine_matrix(query_vectors, to_scaled_matrix(chunk["vector"]))
                        >= threshold
                    )
                    is_match &= query_ids[:, None] != chunk["node"].to_numpy()
                    n_true = is_match @ chunk["copies"].to_numpy()
                    yield pa.record_batch({"node": query_ids, "n_true": n_true}).filter(
                        n_true > 0
                    )

    partial_counts = nodes["shard", "node", "vector", "copies"].mapInArrow(
        count_true_links, "node bigint, n_true bigint"
    )
    return partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))
