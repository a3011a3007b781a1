"""Skew-safe window operations over a key's ordered versions, such as all deliveries of one hour.

Most keys have only a few versions and are best handled by a regular window. The count is unbounded,
though: a collector stuck in a loop can redeliver the same hour indefinitely. For such hot keys,
:func:`apply_history_transform` runs the same transform with operations that split a single key
across partitions. Both paths produce the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column
from tierseries.scratch import checkpointed
from tierseries.sizing import prepare_join_lookup


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class HistoryWindow:
    """Window operations that each add one column, computed over a key's ordered rows."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the key and order columns. Rows that tie must be exact duplicates."""
        sort_key = F.struct(*self.order)
        is_duplicate = F.lag(sort_key).over(self._window).eqNullSafe(sort_key)
        return (
            df.withColumn("is_copy", is_duplicate)
            .filter(~F.col("is_copy"))
            .drop("is_copy")
        )

    def previous(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the previous row's ``value`` (lag); null for a key's first row."""
        return df.withColumn(output_col, F.lag(value).over(self._window))

    def following(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the next row's ``value`` (lead); null for a key's last row."""
        return df.withColumn(output_col, F.lead(value).over(self._window))

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key."""
        return df.withColumn(output_col, F.row_number().over(self._window))

    def running_max(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the maximum ``value`` up to and including the current row."""
        return df.withColumn(
            output_col, F.max(value).over(_cumulative_window(self._window))
        )

    def overall_max(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the maximum ``value`` across all of the key's rows."""
        unbounded_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumn(output_col, F.max(value).over(unbounded_window))


class SlicedHistoryWindow(HistoryWindow):
    """A :class:`HistoryWindow` for hot keys that are too large for one task.

    A key's rows are range-partitioned into slices by the order columns. Each operation runs within
    each slice and is then combined with a carry value derived from the other slices' aggregates.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        super().__init__(keys, order)
        self._window = Window.partitionBy(*keys, "slice").orderBy(*order)
        self._slices = Window.partitionBy(*keys).orderBy("slice")

    def prepare(self, df):
        partitioned = df.distinct().repartitionByRange(*self.keys, *self.order)
        return checkpointed(partitioned.withColumn("slice", F.spark_partition_id()))

    def previous(self, df, output_col, value):
        return self._shifted(df, output_col, value, F.lag, F.max_by)

    def following(self, df, output_col, value):
        return self._shifted(df, output_col, value, F.lead, F.min_by)

    def numbered(self, df, output_col):
        row_offset = F.sum("summary").over(_cumulative_window(self._slices)) - F.col(
            "summary"
        )
        row_number = F.col("carried") + F.row_number().over(self._window)
        return self._scan(
            df, output_col, F.count("*"), row_offset, row_number.cast("int")
        )

    def running_max(self, df, output_col, value):
        preceding_max = F.max("summary").over(
            self._slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative_max = F.greatest(
            "carried", F.max(value).over(_cumulative_window(self._window))
        )
        return self._scan(df, output_col, F.max(value), preceding_max, cumulative_max)

    def overall_max(self, df, output_col, value):
        max_per_key = F.max("summary").over(Window.partitionBy(*self.keys))
        return self._scan(df, output_col, F.max(value), max_per_key, F.col("carried"))

    def _shifted(self, df, output_col, value, shift_fn, boundary_agg):
        wrapped = F.struct(as_column(value).alias("value"))
        summary = boundary_agg(wrapped, F.struct(*self.order))
        shifted = F.coalesce(shift_fn(wrapped).over(self._window), "carried")["value"]
        return self._scan(
            df, output_col, summary, shift_fn("summary").over(self._slices), shifted
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        summary: Column,
        carry: Column,
        result: Column,
    ) -> DataFrame:
        slice_key = [*self.keys, "slice"]
        summaries = df.groupBy(*slice_key).agg(summary.alias("summary"))
        carry_lookup = prepare_join_lookup(
            summaries.select(*slice_key, carry.alias("carried"))
        )
        return df.join(carry_lookup, slice_key).select(
            *df.columns, result.alias(output_col)
        )


HistoryTransform = Callable[[DataFrame, HistoryWindow], DataFrame]


def apply_history_transform(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: HistoryTransform,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Deduplicate ``df`` and apply ``transform(df, history)``, which may filter and add columns.

    ``hot_keys`` holds the skewed keys to slice, as found by :func:`tierseries.sizing.crowded_keys`.
    """

    def apply_transform(subset: DataFrame, history: HistoryWindow) -> DataFrame:
        return transform(history.prepare(subset), history)

    if hot_keys is None:
        return apply_transform(df, HistoryWindow(keys, order))
    regular_df = apply_transform(
        df.join(hot_keys, list(keys), "left_anti"), HistoryWindow(keys, order)
    )
    skewed_df = apply_transform(
        df.join(hot_keys, list(keys), "left_semi"), SlicedHistoryWindow(keys, order)
    )
    return regular_df.unionByName(skewed_df.drop("slice"))
