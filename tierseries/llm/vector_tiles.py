"""Exact vector similarity join, where each tile compares one pair of bounded-size blocks.

Like the graph search, it outputs (``node``, ``n_found``, ``hub``): the number of rows linked to a
node in one tile, and a representative of its connected component. Pairs are aggregated within each
task and never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.llm.components import find_local_roots
from tierseries.llm.vector_shards import to_scaled_matrix
from tierseries.sizing import prepare_join_lookup, fan_out

LINKS_SCHEMA = "node bigint, n_found bigint, hub bigint"


def find_exact_links(nodes: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Find all links within each ``shard``. The cost is quadratic, so this is a last resort."""
    sizes = nodes.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("n_blocks")
    )
    n_blocks = F.col("n_blocks")
    other_block = F.col("other")
    block = F.pmod(F.xxhash64("node"), n_blocks)
    tiled = nodes.join(prepare_join_lookup(sizes), "shard").withColumn(
        "other", explode_block_ids(n_blocks)
    )
    tile = F.concat_ws(
        "/", "shard", F.least(block, other_block), F.greatest(block, other_block)
    )
    return compare_tiles(
        tiled, tile, block <= other_block, block >= other_block, threshold
    )


def explode_block_ids(n_blocks: Column) -> Column:
    """Generate one row per block ID, or no rows if there are no blocks."""
    return F.explode(F.when(n_blocks > 0, F.sequence(F.lit(0), n_blocks - 1)))


def compare_tiles(
    nodes: DataFrame, tile: Column, is_left: Column, is_right: Column, threshold: float
) -> DataFrame:
    """Find links between each tile's left and right nodes. Pairs on both sides are counted once."""

    def compare_tile(members: pa.Table) -> pa.Table:
        matrix = to_scaled_matrix(members["vector"])
        right_mask = members["is_right"].to_numpy()
        left = np.flatnonzero(members["is_left"].to_numpy())
        right = np.flatnonzero(right_mask)
        is_unique_pair = ~right_mask[left, None] | (left[:, None] < right)
        i, j = np.nonzero(
            (cosine_matrix(matrix[left], matrix[right]) >= threshold) & is_unique_pair
        )
        return summarize_links(members, left[i], right[j])

    tile_columns = {"tile": tile, "is_left": is_left, "is_right": is_right}
    tiles = nodes.withColumns(tile_columns).select(
        *tile_columns, "node", "vector", "copies"
    )
    return (
        fan_out(tiles, "tile").groupBy("tile").applyInArrow(compare_tile, LINKS_SCHEMA)
    )


def cosine_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between the rows of ``left`` and ``right``."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def summarize_links(members: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate pairs of ``members`` indices into a match count and component root per linked node."""
    ids = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    n_found = np.bincount(left, copies[right], len(ids))
    n_found += np.bincount(right, copies[left], len(ids))
    roots = ids[find_local_roots(left, right, len(ids))]
    summary = pa.table({"node": ids, "n_found": n_found.astype(np.int64), "hub": roots})
    return summary.filter(n_found > 0)
