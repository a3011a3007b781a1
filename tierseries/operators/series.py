"""Basic operations on hourly rows: filter, time shift, union, deduplicate and index."""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName
from tierseries.functions.readings import has_reading
from tierseries.functions.times import month_of, timestamp_ntz_literal
from tierseries.model import MONTH_KEY
from tierseries.sizing import prepare_join_lookup


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows that have no reading."""
    return df.filter(has_reading())


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Keep rows dated from ``start`` through ``end``, including both days in full."""
    end_ts = datetime.combine(end, time.max)
    return df.filter(
        F.col("ts").between(timestamp_ntz_literal(start), timestamp_ntz_literal(end_ts))
    )


def shift_time(df: DataFrame, hours: int = -1) -> DataFrame:
    """Shift timestamps by ``hours``. The default converts hour-ending to hour-beginning."""
    return df.withColumn("ts", F.timestamp_add("HOUR", F.lit(hours), "ts"))


def union_series(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate hours."""
    return reduce(DataFrame.unionByName, dfs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row when sorted by ``order`` with nulls first.

    Spark pushes the row number limit below the shuffle, so even a hot key shuffles only one row
    per task. This is about twice as fast as ``max_by`` on structs.
    """
    window = Window.partitionBy(*keys).orderBy(*[F.desc(column) for column in order])
    ranked = df.withColumn("from_last", F.row_number().over(window))
    return ranked.filter("from_last = 1").drop("from_last")


def add_time_index(df: DataFrame, index_col: str = "row_no") -> DataFrame:
    """Add a 1-based row number per series in time order, and sort by series and time.

    Rows are numbered within each month, then offset by the row count of all earlier months.
    """
    with_month = df.withColumn("month_start", month_of("ts"))
    by_month = Window.partitionBy("series_id").orderBy("month_start")
    n_before = F.sum("count").over(by_month) - F.col("count")
    offsets = (
        with_month.groupBy(*MONTH_KEY)
        .count()
        .select(*MONTH_KEY, n_before.alias("n_before"))
    )
    row_in_month = F.row_number().over(Window.partitionBy(*MONTH_KEY).orderBy("ts"))
    return (
        with_month.join(prepare_join_lookup(offsets), list(MONTH_KEY))
        .repartitionByRange(*MONTH_KEY)
        .withColumn(index_col, F.col("n_before") + row_in_month)
        .sortWithinPartitions(*MONTH_KEY, "ts")
        .select(*df.columns, index_col)
    )
