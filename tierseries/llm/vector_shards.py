"""Partition vectors into overlapping shards of bounded size using hierarchical k-means.

Each vector is assigned to its nearest centroid, and replicated to the next nearest clusters if a
link could cross the boundary. Replicas (flagged ``guest``) are not replicated again, so the number
of copies grows linearly with tree depth rather than exponentially.

Clustering cannot split a large, loose group of near-duplicates without losing links. Such a shard
is hashed into blocks, and each pair of blocks forms a shard, covering all pairs in many small tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.llm.hashing import mix64
from tierseries.llm.ragged import Ragged, run_bounds
from tierseries.llm.vector_graph import fit_centroids, two_hop_threshold
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import fan_out

_TARGET_FILL_RATIO = 0.7
_UNSPLITTABLE_FRACTION = 0.9


@dataclass(frozen=True)
class ShardSettings:
    """A shard holds at most about ``size`` vectors. Each split fits up to ``max_parts`` centroids on
    about ``sample_size`` rows, and assigns a vector to at most ``overlap`` clusters."""

    size: int = 2048
    overlap: int = 3
    max_parts: int = 256
    sample_size: int = 8192


def overlapping_shards(
    nodes: DataFrame, threshold: float, settings: ShardSettings
) -> DataFrame:
    """Split (``shard``, ``node``, ``vector``) rows until no shard is oversized.

    Each split appends ``/<child ID>`` to the shard name.
    """

    def fit_split(sample: pa.Table) -> pa.Table:
        return _fit_shard_centroids(sample, threshold, settings)

    def apply_split(rows: pa.Table, split: pa.Table) -> pa.Table:
        return _assign_shards(rows, split, threshold, settings)

    rows, finished = (
        nodes.withColumns({"guest": F.lit(False), "final": F.lit(False)}),
        [],
    )
    while True:
        sizes = (
            rows.filter("NOT final").groupBy("shard").agg(F.count("*").alias("size"))
        )
        oversized = stage_to_parquet(
            sizes.filter(F.col("size") > settings.size), "large-shards"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished, rows).select(*nodes.columns)
        finished.append(rows.join(oversized, "shard", "left_anti"))

        n_blocks = F.ceil(F.col("size") / settings.sample_size)
        block = F.pmod(F.xxhash64("shard", "node"), n_blocks)
        members = rows.join(oversized, "shard").withColumn("block", block)
        splits = (
            members.filter("block = 0")
            .groupBy("shard")
            .applyInArrow(fit_split, "shard string, centres array<float>")
        )
        block_splits = (
            stage_to_parquet(oversized.join(splits, "shard", "left"), "centres")
            .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .groupBy("shard", "block")
        )
        blocks = fan_out(members, "shard", "block").groupBy("shard", "block")
        rows = stage_to_parquet(
            blocks.cogroup(block_splits).applyInArrow(apply_split, rows.schema),
            "shards",
        )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each by a power of two to avoid
    overflow and underflow when squaring. Scaling does not affect cosine similarity."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row and cast to float32."""
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


def sort_by_hash(rows: pa.Table) -> pa.Table:
    """Sort rows into a deterministic pseudorandom order that is independent of shuffle order."""
    return rows.take(
        np.argsort(mix64(mix64(rows["node"].to_numpy()) + np.uint64(len(rows))))
    )


def group_indices_by_value(values: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    """Return each distinct value with its indices, in order of first appearance."""
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    return zip(encoded.dictionary.to_pylist(), Ragged(order, run_bounds(codes[order])))


def _fit_shard_centroids(
    sample: pa.Table, threshold: float, settings: ShardSettings
) -> pa.Table:
    """Return the centroids for one shard, or null if they would not split it effectively."""
    vectors = to_unit_vectors(to_scaled_matrix(sort_by_hash(sample)["vector"]))
    n_clusters = math.ceil(
        settings.overlap
        * sample["size"][0].as_py()
        / (_TARGET_FILL_RATIO * settings.size)
    )
    centroids = fit_centroids(
        vectors, min(n_clusters, settings.max_parts), two_hop_threshold(threshold)
    )
    _, child_ids, _ = _compute_memberships(
        vectors, centroids, sample["guest"], threshold, settings.overlap
    )
    is_splittable = np.bincount(child_ids).max() <= _UNSPLITTABLE_FRACTION * len(
        vectors
    )
    centroids = pa.array(
        [centroids.ravel() if is_splittable else None], pa.list_(pa.float32())
    )
    return pa.table({"shard": sample["shard"][:1], "centres": centroids})


def _assign_shards(
    rows: pa.Table, split: pa.Table, threshold: float, settings: ShardSettings
) -> pa.Table:
    rows = rows.drop_columns(["size", "block"])
    if not len(rows):
        return rows
    centroids = split["centres"][0]
    if centroids.is_valid:
        vectors = to_unit_vectors(to_scaled_matrix(rows["vector"]))
        centroid_matrix = centroids.values.to_numpy().reshape(-1, vectors.shape[1])
        row_indices, child_ids, is_replica = _compute_memberships(
            vectors, centroid_matrix, rows["guest"], threshold, settings.overlap
        )
    else:
        n_blocks = math.ceil(2 * split["size"][0].as_py() / settings.size)
        row_indices, child_ids = _block_pairs(rows["node"].to_numpy(), n_blocks)
        is_replica = np.ones(len(row_indices), bool)
    rows = rows.take(row_indices)
    shards = pc.binary_join_element_wise(
        rows["shard"], pa.array(child_ids).cast(pa.string()), "/"
    )
    updates = {
        "shard": shards,
        "guest": is_replica,
        "final": np.full(len(rows), not centroids.is_valid),
    }
    return pa.table({name: updates.get(name, rows[name]) for name in rows.column_names})


def _compute_memberships(
    vectors: np.ndarray,
    centroids: np.ndarray,
    replica_flags: pa.ChunkedArray,
    threshold: float,
    overlap: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, cluster ID and replica flag of each cluster assignment.

    If a link crosses a cluster boundary, one endpoint is within half the link's length of it.
    """
    is_replica = replica_flags.to_numpy()
    scores = vectors @ centroids.T
    nearest = np.argsort(-scores, axis=1, kind="stable")[:, :overlap]
    scores = np.take_along_axis(scores, nearest, axis=1)
    centroid_distances = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[
        nearest[:, :1], nearest
    ]
    is_assigned = (
        scores[:, :1] - scores <= centroid_distances * math.sqrt(2 - 2 * threshold) / 2
    )
    is_assigned[is_replica, 1:] = False
    rows, ranks = np.nonzero(is_assigned)
    return rows, nearest[rows, ranks], is_replica[rows] | (ranks > 0)


def _block_pairs(nodes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row's block with every other block, returning row indices and block pair IDs."""
    blocks = (mix64(nodes) >> np.uint64(32)).astype(np.int64) % n_blocks
    rows, other_blocks = np.nonzero(blocks[:, None] != np.arange(n_blocks))
    return rows, np.minimum(blocks[rows], other_blocks) * n_blocks + np.maximum(
        blocks[rows], other_blocks
    )
