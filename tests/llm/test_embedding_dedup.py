"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import min_reachable_ids
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns
from tierseries.llm import embedding_dedup
from tierseries.llm.embedding_dedup import RecallAudit, find_near_duplicate_vectors
from tierseries.llm.queries import embedding_groups
from tierseries.llm.vector_crowds import DenseClusterSettings, link_dense_clusters
from tierseries.llm.vector_graph import NO_NODE, GraphSettings, robust_prune
from tierseries.llm.vector_shards import (
    ShardSettings,
    to_unit_vectors,
    overlapping_shards,
)

SCHEMA = "vec_id bigint, embedding array<double>, kind int"


def make_clustered_vectors(cluster_sizes, noise, seed=0):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return centroids + rng.normal(scale=noise, size=centroids.shape)


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        [(i, x, 0) for i, x in enumerate(vectors.tolist())], SCHEMA
    )


def brute_force_adjacency(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(vectors), dtype=bool)


def test_robust_prune_drops_candidates_dominated_by_closer_neighbour():
    angles = np.radians([0, 10, 12, -30, 14])
    vectors = to_unit_vectors(np.column_stack([np.cos(angles), np.sin(angles)]))
    candidates = np.array([[4, 3, 2, 1, 0, 1, NO_NODE]])
    neighbours = robust_prune(
        vectors, np.array([0]), candidates, GraphSettings(degree=3)
    )
    assert neighbours.tolist() == [[1, 3, NO_NODE]]


def test_handles_edge_case_vectors_and_transitive_links(spark):
    def make_vector(degrees, magnitude=1.0):
        return [magnitude * float(f(np.radians(degrees))) for f in (np.cos, np.sin)]

    threshold_angle = np.degrees(np.arccos(0.98))
    chain_rows = [
        (3, make_vector(0), 1),
        (2, make_vector(10, 1e200), 1),
        (1, make_vector(20, 1e-200), 1),
    ]
    boundary_rows = [
        (4, make_vector(0), 2),
        (5, make_vector(threshold_angle - 1e-7), 2),
        (6, make_vector(-threshold_angle - 1e-7), 2),
    ]
    duplicate_rows = [
        (7, make_vector(0), 3),
        (7, make_vector(0), 3),
        (None, make_vector(0), 3),
        (8, [1.0, 0.0, 0.0], 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    singleton_rows = [(20 + i, x, 1) for i, x in enumerate(invalid_vectors)]
    singleton_rows += [(i, make_vector(0), None) for i in (40, 41)]
    df = with_conflicting_columns(
        spark.createDataFrame(
            chain_rows + boundary_rows + duplicate_rows + singleton_rows, SCHEMA
        )
    )
    expected = [
        (3, 1, 1),
        (2, 2, 1),
        (1, 1, 1),
        (4, 1, 4),
        (5, 1, 4),
        (6, 0, 6),
        (8, 0, 8),
    ]
    expected += [
        (7, 2, 7),
        (7, 2, 7),
        (None, 2, 7),
        *[(i, 0, i) for i, _, _ in singleton_rows],
    ]
    result = find_near_duplicate_vectors(df, within="kind").drop("audited_recall")
    assert collect_sorted_rows(result) == sort_rows(
        (*row, row[0] == row[2]) for row in expected
    )


def test_small_shards_keep_high_recall_for_large_and_small_clusters(scattered):
    vectors = make_clustered_vectors(
        [260, 40] + [3] * 40 + [2] * 60 + [1] * 240, noise=0.09
    )
    settings = ShardSettings(size=100, max_parts=8, sample_size=300)
    adjacency = brute_force_adjacency(vectors)
    result = find_near_duplicate_vectors(
        make_embeddings_df(scattered, vectors), within=None, shards=settings
    )
    actual = result.toPandas().sort_values("vec_id")
    expected_components = min_reachable_ids(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    assert (actual.n_links <= adjacency.sum(axis=1)).all()
    assert (actual.n_links == adjacency.sum(axis=1)).mean() > 0.98
    assert (actual.component_id == expected_components).mean() > 0.99
    assert actual.audited_recall.min() > 0.98


def test_shards_do_not_greatly_exceed_target_size(spark):
    nodes = make_embeddings_df(
        spark, make_clustered_vectors([300] + [1] * 600, noise=0.05)
    )
    nodes = nodes.selectExpr("'all' AS shard", "vec_id AS node", "embedding AS vector")
    members = overlapping_shards(nodes, 0.98, ShardSettings(size=100)).toPandas()
    assert members.node.nunique() == 900 and members.groupby("shard").size().max() < 130


def assert_matches_brute_force(result, adjacency):
    actual = result.toPandas().sort_values("vec_id")
    assert actual.n_links.tolist() == adjacency.sum(axis=1).tolist()
    expected_components = min_reachable_ids(
        range(len(adjacency)), lambda a, b: adjacency[a, b]
    )
    assert actual.component_id.tolist() == expected_components and set(
        actual.audited_recall
    ) == {1}


def test_low_recall_widens_beam_then_falls_back_to_all_pairs(spark, monkeypatch):
    beam_widths = []
    original_search = embedding_dedup._search

    def lossy_search(nodes, threshold, shards, graph):
        beam_widths.append(graph.beam)
        return original_search(nodes, threshold, ShardSettings(), graph).where(
            "node % 2 = 0"
        )

    monkeypatch.setattr(embedding_dedup, "_search", lossy_search)
    vectors = make_clustered_vectors([2] * 30, noise=0.05)
    audit = RecallAudit(max_attempts=2)
    df = make_embeddings_df(spark, vectors)
    shard_settings = ShardSettings(size=40)
    result = find_near_duplicate_vectors(
        df, within="kind", shards=shard_settings, audit=audit
    )
    assert_matches_brute_force(result, brute_force_adjacency(vectors))
    assert beam_widths == [beam_widths[0], 2 * beam_widths[0]]


@pytest.mark.parametrize("n_pairs, recall", [(0, None), (1, 1)])
def test_audit_grows_sample_until_link_found_or_reports_null_recall(
    spark, n_pairs, recall
):
    df = make_embeddings_df(
        spark, make_clustered_vectors([2] * n_pairs + [1] * 60, noise=0.05)
    )
    result = find_near_duplicate_vectors(
        df, within="kind", audit=RecallAudit(n_queries=4)
    )
    assert set(collect_sorted_rows(result, "audited_recall")) == {(recall,)}


def test_dense_clusters_with_border_points_match_brute_force(scattered):
    vectors = make_clustered_vectors([200, 150] + [2] * 10, noise=0.09)
    vectors = np.vstack([vectors, vectors[:30]])
    cluster_settings = DenseClusterSettings(min_size=5, block_size=40)
    no_graph_audit = RecallAudit(max_attempts=0)
    df = make_embeddings_df(scattered, vectors)
    nodes = df.selectExpr("'all' shard", "vec_id node", "embedding vector", "1L copies")
    assert 50 < link_dense_clusters(nodes, 0.98, cluster_settings)[0].count() < 300
    result = find_near_duplicate_vectors(
        df, within="kind", audit=no_graph_audit, crowds=cluster_settings
    )
    assert_matches_brute_force(result, brute_force_adjacency(vectors))


def test_large_near_duplicate_cluster_bypasses_sharding(spark, monkeypatch):
    member_counts = []

    def overlapping_shards_spy(nodes, threshold, settings):
        members = overlapping_shards(nodes, threshold, settings)
        member_counts.append(members.count())
        return members

    monkeypatch.setattr(embedding_dedup, "overlapping_shards", overlapping_shards_spy)
    df = make_embeddings_df(
        spark, make_clustered_vectors([16_000] + [1] * 100, noise=0.02)
    )
    grouped = find_near_duplicate_vectors(df, within="kind").groupBy("n_links")
    assert collect_sorted_rows(grouped.agg(F.count_distinct("component_id"))) == [
        (0, 100),
        (15_999, 1),
    ]
    assert member_counts == [100]


def test_query_matches_brute_force_on_synthetic_near_duplicates(spark, tmp_path):
    vectors = make_clustered_vectors([30, 8] + [2] * 40 + [1] * 100, noise=0.12).astype(
        np.float32
    )
    labels = np.arange(len(vectors)) // 3 % 2
    table = {"vec_id": range(len(vectors)), "embedding": list(vectors), "label": labels}
    pq.write_table(pa.table(table), tmp_path / "embeddings.parquet")
    adjacency = brute_force_adjacency(vectors.astype(float)) & (
        labels[:, None] == labels
    )
    assert_matches_brute_force(embedding_groups(spark, str(tmp_path)), adjacency)
