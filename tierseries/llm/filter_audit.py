"""Count the documents each filter in a cascade removes, for every possible filter order.

Texts are scanned once to compute a bitmask of failed filters. Documents with the same mask behave
identically in every order, so each part of the corpus is aggregated to one weighted row per mask
before the shuffle. A mask is removed at the earliest position of any filter it fails, computed as
a min-plus product of the mask matrix and the inverse permutations of the orders. All counts are
derived by scatter-adding the weights to those steps.
"""

from collections.abc import Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column
from tierseries.llm.words import text_or_empty
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import fan_out

# Seven filters have 5,040 permutations. Each extra filter increases the work per part about 20x.
MAX_FILTERS = 7


def find_failures(
    docs: DataFrame,
    filters: Mapping[str, Column],
    copy_filter: bool = False,
    part_col: ColumnOrName = "source",
) -> DataFrame:
    """Return ``doc_id``, ``part`` and a ``mask`` with bit n set if the row fails filter n.

    ``filters`` are failure conditions; a null result counts as a pass. A null part becomes the
    empty string. With ``copy_filter``, an extra bit flags duplicates: texts with the same SHA-256
    as a row with a smaller id, in any part. Rows with equal or null ids are therefore not treated
    as duplicates of each other.
    """
    bits = [
        F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())
    ]
    columns = [
        "doc_id",
        text_or_empty(as_column(part_col).cast("string")).alias("part"),
        sum(bits, F.lit(0)).alias("mask"),
    ]
    if not copy_filter:
        return docs.select(*columns)
    digest = F.unhex(F.sha2(text_or_empty("text"), 256)).alias("digest")
    staged = stage_to_parquet(docs.select(*columns, digest), "filter-masks")
    # Include the id in the join key so that large duplicate groups do not skew the join.
    originals = staged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("first")
    )
    duplicate_bit = F.when(F.col("first") | F.isnull("doc_id"), 0).otherwise(
        1 << len(filters)
    )
    return staged.join(originals.hint("merge"), ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("mask") + duplicate_bit).alias("mask")
    )


def audit_filter_orders(
    failures: DataFrame,
    names: Sequence[str],
    separator: str = ">",
    **loss_conditions: Column,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``names`` lists the filters in bit order; ``filter_order`` joins them with ``separator``.
    For the step's ``filter``, ``kept`` and ``removed`` count the documents retained and dropped,
    ``redundant`` counts those that fail it but were removed by an earlier step, and
    ``unique_fails`` counts those that fail no other filter. ``shapley`` sums its removals over all
    orders; divide by the number of orders to get its Shapley value. Each of ``loss_conditions``
    adds a count of the removed rows that match it. Duplicate rows are counted individually, and
    empty input produces no rows.
    """
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {MAX_FILTERS} filters")
    orders = np.array(list(permutations(range(len(names)))))
    step_cols = {
        "filter_order": [
            separator.join(order) for order in permutations(names) for _ in order
        ],
        "step": np.tile(np.arange(1, len(names) + 1, dtype=np.int32), len(orders)),
        "filter": [names[i] for i in orders.flat],
    }
    weight_names = ["removed", *loss_conditions]

    def audit_part(masks: pa.Table) -> pa.Table:
        weights = {name: masks[name].to_numpy() for name in weight_names}
        counts = count_steps(masks["mask"].to_numpy(), weights, orders)
        part = pa.repeat(masks["part"][0], orders.size)
        return pa.table(
            {"part": part, **step_cols, **{k: v.ravel() for k, v in counts.items()}}
        )

    metrics = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    ]
    schema = "part string, filter_order string, step int, filter string"
    mask_counts = failures.groupBy("part", "mask").agg(
        F.count("*").alias("removed"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in loss_conditions.items()
        ],
    )
    return (
        fan_out(mask_counts, "part")
        .groupBy("part")
        .applyInArrow(
            audit_part, ", ".join([schema, *(f"`{name}` bigint" for name in metrics)])
        )
    )


def count_steps(
    masks: np.ndarray, weights: Mapping[str, np.ndarray], orders: np.ndarray
) -> dict[str, np.ndarray]:
    """Return an (orders, steps) matrix for each metric.

    ``weights`` holds per-mask counts; its ``removed`` entry is each mask's total document count.
    """
    n_orders, n_filters = orders.shape
    fails = masks[:, None] >> np.arange(n_filters) & 1 == 1
    positions = orders.argsort(axis=1)
    # A passed filter costs more than any position, so a mask with no failures is never removed.
    costs = np.where(fails, 0, n_filters)
    removal_step = (costs[:, None, :] + positions).min(axis=2)

    counts = {}
    for name, weight in weights.items():
        step_totals = np.zeros((n_orders, n_filters + 1), np.int64)
        np.add.at(step_totals, (np.arange(n_orders), removal_step), weight[:, None])
        counts[name] = step_totals[:, :n_filters]
    n_docs = weights["removed"]
    removed = counts["removed"]
    is_redundant = fails[:, orders] & (removal_step[:, :, None] < np.arange(n_filters))
    is_unique_failure = fails & (fails.sum(axis=1, keepdims=True) == 1)
    return counts | {
        "kept": n_docs.sum() - removed.cumsum(axis=1),
        "redundant": np.einsum("m,mos->os", n_docs, is_redundant),
        "unique_fails": (n_docs @ is_unique_failure)[orders],
        "shapley": np.take_along_axis(removed, positions, axis=1).sum(axis=0)[orders],
    }
