"""Window functions over a fixed number of hours around each row, without one task per series.

Time is partitioned into blocks, and rows near a boundary are duplicated into the adjacent block. A
window over one block then sees the same rows as a window over the whole series, and a long series
is distributed over as many tasks as it has blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName
from tierseries.functions.times import to_epoch_hour

# About twelve weeks. A power of two, so that a bit shift gives the block, even before 1970.
BLOCK_HOURS = 2048


def hour_to_block(hour: ColumnOrName) -> Column:
    """Return the block that contains the given epoch hour."""
    return F.shiftright(hour, BLOCK_HOURS.bit_length() - 1)


def with_block_overlap(df: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
    """Add ``hour`` and ``block``, extending each block by ``before`` and ``after`` hours."""
    hour = F.col("hour")
    blocks = F.sequence(hour_to_block(hour - after), hour_to_block(hour + before))
    return df.withColumn("hour", to_epoch_hour("ts")).withColumn(
        "block", F.explode(blocks)
    )


def block_window() -> WindowSpec:
    """Return a window partitioned by series and block, including overlap rows, ordered by hour."""
    return Window.partitionBy("series_id", "block").orderBy("hour")


def without_margins(df: DataFrame) -> DataFrame:
    """Drop the duplicated overlap rows once the window columns have been computed."""
    return df.filter(F.col("block") == hour_to_block("hour"))


def value_at_offset(hours: int) -> Column:
    """Return the value ``hours`` later (earlier if negative), or null if a gap intervenes."""
    window = block_window()
    is_contiguous = F.lead("hour", hours).over(window) == F.col("hour") + hours
    return F.when(is_contiguous, F.lead("value_nt", hours).over(window))


def rolling_total(agg_expr: Column, hours: int) -> Column:
    """Return a rolling sum or count over the trailing ``hours`` clock hours, including the row.

    It is computed as the difference of two running totals, because Spark would recompute a sliding
    frame for every row. The result is exact for integer values.
    """
    window = block_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expired_window = window.rangeBetween(Window.unboundedPreceding, -hours)
    return agg_expr.over(cumulative_window) - F.zeroifnull(
        agg_expr.over(expired_window)
    )
