"""Connected components by iterative graph contraction.

Each round needs one shuffle. A task merges the groups that share one of its nodes and labels the
result with a pseudo-random member; the merged groups become the next round's nodes. Even a path
graph shrinks by a constant factor per round. A node receives at most one row from each slice of the
previous round, so a high-degree node never pulls all its neighbors into one task, and nothing is
collected to the driver. There are many rounds and they quickly become small, so each is
checkpointed, which is cheaper than committing a table.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.llm.hashing import mix64
from tierseries.llm.ragged import run_bounds
from tierseries.scratch import checkpointed, stage_to_parquet

_SLICE_ROWS = 2**20
_MEMBERS_SCHEMA = "node bigint, group bigint, settled boolean"


def with_components(
    nodes: DataFrame, edges: DataFrame, slice_rows: int = _SLICE_ROWS
) -> DataFrame:
    """Label each row of ``nodes`` (``node``, ``least_id``) with its connected component.

    ``edges`` has two columns of node ids. Adds ``root``, the component's representative node, and
    ``component_id``, the minimum ``least_id`` in the component.
    """
    members = edges.mapInArrow(
        partial(_contract_edge_batches, slice_rows=slice_rows), _MEMBERS_SCHEMA
    )
    rounds = []
    while not rounds or not members.isEmpty():
        merge_func = partial(_merge_groups, slice_rows=slice_rows, seed=len(rounds) + 1)
        by_node = members.repartition("node").sortWithinPartitions("node")
        merged = checkpointed(by_node.mapInArrow(merge_func, _MEMBERS_SCHEMA))
        rounds.append(merged.filter("settled").drop("settled"))
        members = merged.filter("NOT settled")

    roots = rounds.pop()
    for previous_round in reversed(rounds):
        joined = previous_round.join(roots.toDF("group", "root"), "group", "left")
        roots = joined.select("node", F.coalesce("root", "group"))
    node_roots = stage_to_parquet(
        roots.toDF("node", "root").join(nodes["node", "least_id"], "node"), "roots"
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return nodes.join(
        node_roots.drop("least_id").join(component_ids, "root"), "node", "left"
    ).withColumns(
        {
            "root": F.coalesce("root", "node"),
            "component_id": F.coalesce("component_id", "least_id"),
        }
    )


def find_local_roots(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], slice_rows: int
) -> Iterator[pa.RecordBatch]:
    for left, right in _slices(batches, slice_rows):
        yield _make_membership_batch(
            *_contract_edges(left, right, seed=0), settled=False
        )


def _merge_groups(
    batches: Iterator[pa.RecordBatch], slice_rows: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign each node to one group, and emit groups that share a node for the next round.

    The last node's rows may continue in the next slice, so that node is carried over.
    """
    carryover = np.empty((2, 0), np.int64)
    for rows in _slices(batches, slice_rows):
        nodes, groups = np.hstack([carryover, rows])
        bounds = run_bounds(nodes)
        nodes = nodes[bounds[:-1]]
        first_groups = groups[bounds[:-1]]
        targets = np.repeat(first_groups, np.diff(bounds))
        needs_merge = groups != targets
        yield _make_membership_batch(
            *_contract_edges(groups[needs_merge], targets[needs_merge], seed),
            settled=False,
        )
        yield _make_membership_batch(nodes[:-1], first_groups[:-1], settled=True)
        carryover = np.stack([nodes[-1:], first_groups[-1:]])
    yield _make_membership_batch(*carryover, settled=True)


def _contract_edges(
    left: np.ndarray, right: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct edge endpoints and each one's component representative."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    order = np.argsort(mix64(mix64(nodes) + np.uint64(seed)))
    nodes = nodes[order]
    indices = np.argsort(order)[indices]
    return nodes, nodes[find_local_roots(*np.split(indices, 2), len(nodes))]


def _make_membership_batch(
    nodes: np.ndarray, groups: np.ndarray, settled: bool
) -> pa.RecordBatch:
    flags = np.full(len(nodes), settled)
    return pa.record_batch({"node": nodes, "group": groups, "settled": flags})


def _slices(batches: Iterator[pa.RecordBatch], slice_rows: int) -> Iterator[np.ndarray]:
    """Yield the first two columns in slices of at least ``slice_rows`` rows, then any remainder."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(np.stack([batch[0].to_numpy(), batch[1].to_numpy()]))
        n_buffered += batch.num_rows
        if n_buffered >= slice_rows:
            yield np.hstack(buffered)
            buffered, n_buffered = [], 0
    if buffered:
        yield np.hstack(buffered)
