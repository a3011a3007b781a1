"""Link dense clusters of near-duplicates by the triangle inequality, avoiding pairwise comparison.

All vectors within half the threshold angle of a pivot are linked to each other, so they only need
to be counted. Only vectors within 1.5 times that angle, the *fringe*, can link to a member, and
these are compared with the members exactly. Pivot choice affects performance, not the links.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.llm.vector_shards import to_scaled_matrix, group_indices_by_value
from tierseries.llm.vector_tiles import compare_tiles, cosine_matrix, explode_block_ids
from tierseries.scratch import stage_to_parquet

_CELL_BITS = 24
_SAMPLES_PER_CELL = 32
_MIN_SAMPLED_DUPLICATES = 4

# Rounding tolerance in radians. Borderline vectors are assigned to the fringe.
_MARGIN = 1e-6


@dataclass(frozen=True)
class DenseClusterSettings:
    """Pivots come from the ``max_crowds`` largest LSH cells with at least ``min_size`` vectors."""

    min_size: int = 512
    max_crowds: int = 512
    block_size: int = 1024


def link_dense_clusters(
    nodes: DataFrame, threshold: float, settings: DenseClusterSettings
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unclustered nodes and all links of cluster members (None if no clusters exist)."""
    max_angle = math.acos(threshold)
    if not (pivots := _find_pivots(nodes, threshold, settings)):
        return nodes, None

    def assign_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, rows in group_indices_by_value(batch["shard"]):
                if shard in pivots:
                    angles = _pairwise_angles(
                        to_scaled_matrix(batch["vector"].take(rows)), pivots[shard]
                    )
                    nearby, pivot = np.nonzero(angles <= 1.5 * max_angle + _MARGIN)
                    is_member = pa.array(
                        angles[nearby, pivot] <= max_angle / 2 - _MARGIN
                    )
                    assigned = batch.take(rows[nearby]).append_column(
                        "pivot", pa.array(pivot)
                    )
                    yield assigned.append_column("is_member", is_member)

    vectors = nodes.select("shard", "node", "vector", "copies")
    schema = f"{vectors.schema.toDDL()}, pivot bigint, is_member boolean"
    assigned = stage_to_parquet(vectors.mapInArrow(assign_pivots, schema), "crowds")
    is_member = F.col("is_member")
    cluster_stats = assigned.groupBy("shard", "pivot").agg(
        F.sum(F.when(is_member, F.col("copies"))).alias("n_rows"),
        F.min(F.when(is_member, F.col("node"))).alias("hub"),
        F.ceil(F.count_if(is_member) / settings.block_size).alias("member_blocks"),
        F.ceil(F.count_if(~is_member) / settings.block_size).alias("fringe_blocks"),
    )
    cluster_nodes = assigned.join(F.broadcast(cluster_stats), ["shard", "pivot"])
    member_links = cluster_nodes.filter(is_member).selectExpr(
        "node", "n_rows - copies AS n_found", "hub"
    )
    unclustered = nodes.join(assigned.filter(is_member), "node", "left_anti")
    return stage_to_parquet(unclustered, "uncrowded"), member_links.union(
        _boundary_links(cluster_nodes, threshold)
    )


def _boundary_links(cluster_nodes: DataFrame, threshold: float) -> DataFrame:
    is_member = F.col("is_member")
    other_block = F.col("other")

    def if_member(member_value: Column, fringe_value: Column) -> Column:
        return F.when(is_member, member_value).otherwise(fringe_value)

    block_counts = F.col("member_blocks"), F.col("fringe_blocks")
    block = F.pmod(F.xxhash64("node"), if_member(*block_counts))
    tile = F.concat_ws(
        "/",
        "shard",
        "pivot",
        if_member(block, other_block),
        if_member(other_block, block),
    )
    tiled = cluster_nodes.withColumn(
        "other", explode_block_ids(if_member(*reversed(block_counts)))
    )
    return compare_tiles(tiled, tile, is_member, ~is_member, threshold)


def _find_pivots(
    nodes: DataFrame, threshold: float, settings: DenseClusterSettings
) -> dict[str, np.ndarray]:
    """Return the centroids of each shard's dense clusters.

    Pivots are more than twice the threshold angle apart, so no two clusters are directly linked.
    A vector's cell is a locality-sensitive hash (LSH) built by comparing adjacent components,
    since near-duplicates mostly agree on which of the two is greater.
    """
    leading, following = (F.slice("vector", start, _CELL_BITS) for start in (1, 2))
    cell = F.xxhash64("shard", F.zip_with(leading, following, lambda x, y: x > y))
    hashed_nodes = nodes.withColumn("cell", cell)
    dense_cells = (
        hashed_nodes.groupBy("cell").count().filter(F.col("count") >= settings.min_size)
    )
    top_cells = dense_cells.orderBy(F.desc("count"), "cell").limit(settings.max_crowds)
    sample = (
        hashed_nodes.join(F.broadcast(top_cells), "cell")
        .filter(F.pmod(F.xxhash64("vector"), "count") < _SAMPLES_PER_CELL)
        .select("shard", "cell", "count", "vector")
        .toArrow()
        .sort_by([("count", "descending"), ("cell", "ascending")])
    )
    pivots = {}
    for _, rows in group_indices_by_value(sample["cell"].combine_chunks()):
        shard = sample["shard"][rows[0]].as_py()
        vectors = to_scaled_matrix(sample["vector"].take(rows))
        is_linked = cosine_matrix(vectors, vectors) >= threshold
        duplicates = vectors[is_linked[is_linked.sum(axis=1).argmax()]]
        if len(duplicates) >= _MIN_SAMPLED_DUPLICATES:
            centroid = (duplicates / np.linalg.norm(duplicates, axis=1)[:, None]).mean(
                axis=0, keepdims=True
            )
            shard_pivots = pivots.get(shard, centroid[:0])
            if (
                _pairwise_angles(shard_pivots, centroid)
                > 2 * math.acos(threshold) + _MARGIN
            ).all():
                pivots[shard] = np.vstack([shard_pivots, centroid])
    return pivots


def _pairwise_angles(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.arccos(cosine_matrix(left, right).clip(-1, 1))
