"""Find maximal runs of any length (gaps and islands) without sending a whole series to one task.

A *span* is a row with ``series_id`` and the integer positions ``first`` and ``last``. Spans within
a series do not overlap.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions import bits
from tierseries.functions.times import to_epoch_hour
from tierseries.operators.blocks import hour_to_block

PreviousValueFn = Callable[[str], Column]
ContinuationPredicate = Callable[[PreviousValueFn], Column]
Measures = Mapping[str, Callable[[str], Column]]

# Must divide the block length so that no span crosses a block boundary.
_HOURS_PER_BITMASK = 32


def adjoins(previous: PreviousValueFn) -> Column:
    """Return whether a span starts immediately after the previous one ends."""
    return previous("last") + 1 == F.col("first")


def collapse_hours_to_spans(df: DataFrame, *group_cols: str) -> DataFrame:
    """Collapse hourly rows into spans of consecutive hours with equal values in ``group_cols``.

    Hours are pre-aggregated into bitmasks, so only one row per 32 hours is shuffled. Spans are
    split at bitmask boundaries; use :func:`collapse_runs` to merge them.
    """
    bit_index = F.pmod("hour", F.lit(_HOURS_PER_BITMASK))
    first = F.col("base") + F.col("place")
    return (
        df.withColumn("hour", to_epoch_hour("ts"))
        .groupBy("series_id", (F.col("hour") - bit_index).alias("base"), *group_cols)
        .agg(F.bit_or(bits.bit_mask(bit_index)).alias("mask"))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_BITMASK - 1)))
        )
        .filter(bits.has_bit(bits.run_starts("mask"), "place"))
        .select(
            "series_id",
            first.alias("first"),
            (first + bits.run_length("mask", "place") - 1).alias("last"),
            *group_cols,
        )
    )


def collapse_within(
    pieces: DataFrame,
    group: str,
    continues_run: ContinuationPredicate,
    aggregations: Measures,
) -> DataFrame:
    """Merge the spans in ``pieces`` into runs within each series and ``group``.

    A span is merged into the previous one when ``continues_run`` is true. The predicate receives a
    function that returns any column of the previous span. ``aggregations`` maps the remaining
    columns to aggregate functions that can be applied to partial results, such as ``F.min``.
    """
    window = Window.partitionBy("series_id", group).orderBy("first")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_continuation = continues_run(lambda name: F.lag(name).over(window))
    return (
        pieces.withColumn("starts_run", ~is_continuation.eqNullSafe(True))
        .withColumn("run", F.count_if("starts_run").over(cumulative_window))
        .groupBy("series_id", group, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()],
        )
        .drop("run")
    )


def collapse_runs(
    pieces: DataFrame, continues_run: ContinuationPredicate, aggregations: Measures
) -> DataFrame:
    """Merge spans into runs like :func:`collapse_within`, but across each entire series.

    The first pass finds runs within each time block. Only the first and last run of a block can
    extend into another block, so only those two go to the series-wide partition in the second pass.
    """

    def continues_across_blocks(previous: PreviousValueFn) -> Column:
        return (
            hour_to_block(previous("first")) != hour_to_block("first")
        ) & continues_run(previous)

    window = Window.partitionBy("series_id", "block").orderBy("first")
    is_interior = (
        F.lag("first").over(window).isNotNull()
        & F.lead("first").over(window).isNotNull()
    )
    return (
        pieces.withColumn("block", hour_to_block("first"))
        .transform(collapse_within, "block", continues_run, aggregations)
        .withColumn("inner_block", F.when(is_interior, F.col("block")))
        .transform(
            collapse_within, "inner_block", continues_across_blocks, aggregations
        )
        .drop("inner_block")
    )
