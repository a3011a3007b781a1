"""Build the DataFrames that back the charts. Plotting is left to the caller."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.columns import with_pushdown_barrier
from tierseries.functions.readings import is_storm
from tierseries.functions.times import day_of, to_epoch_hour, month_of
from tierseries.model import HOUR_KEY, MONTH_KEY, STORM_THRESHOLD_NT
from tierseries.operators.blocks import hour_to_block
from tierseries.operators.pages import decode_hours, get_recent_pages
from tierseries.operators.requests import (
    join_months,
    on_requested_day,
    explode_request_months,
    filter_to_requests,
)
from tierseries.operators.series import drop_missing
from tierseries.scratch import checkpointed, stage_to_parquet
from tierseries.sizing import prepare_join_lookup, fan_out

CHART_COLUMNS = 1200

# Each requested month explodes into up to 744 rows, so hot keys are split at a low threshold.
_SKEW_SAFE_REQUESTS = 500


def recent_chart(
    pages: DataFrame, today: date, threshold: float = STORM_THRESHOLD_NT
) -> DataFrame:
    """Return the previous and current months' real-time readings with a storm threshold flag.

    Pages are partitioned by series before decoding, which avoids shuffling hourly rows.
    """
    recent_pages = fan_out(get_recent_pages(pages, today, months_back=1), "series_id")
    is_current = day_of("ts") >= today.replace(day=1)
    series_window = Window.partitionBy("series_id")
    return drop_missing(decode_hours(recent_pages)).select(
        *HOUR_KEY,
        "value_nt",
        F.when(is_current, "current").otherwise("last").alias("month_label"),
        is_storm(threshold=threshold).alias("below_threshold"),
        F.min("ts").over(series_window).alias("axis_start"),
        F.max("ts").over(series_window).alias("axis_end"),
    )


def build_range_chart(
    requests: DataFrame, readings: DataFrame, threshold: float = STORM_THRESHOLD_NT
) -> DataFrame:
    """Return the stored readings for each request with a storm threshold flag.

    The store is scanned once and aggregated to one row per requested month. Axis limits are
    computed before those rows are exploded, so the result, which can be many times the size of the
    store, is never shuffled.
    """
    with_month = readings.withColumn("month_start", month_of("ts"))
    monthly_readings = stage_to_parquet(
        _collect_monthly_readings(filter_to_requests(with_month, requests)),
        "chart-months",
    )
    limits = F.filter("limits", on_requested_day)
    request_window = Window.partitionBy("request_id")
    request_months = join_months(
        explode_request_months(requests), monthly_readings.drop("readings")
    ).select(
        "request_id",
        *MONTH_KEY,
        "days",
        F.min(F.array_min(limits)).over(request_window).alias("axis_start"),
        F.max(F.array_max(limits)).over(request_window).alias("axis_end"),
    )
    return (
        join_months(
            checkpointed(request_months),
            monthly_readings.drop("limits"),
            harmless_rows=_SKEW_SAFE_REQUESTS,
        )
        .select("*", F.inline("readings"))
        .filter(on_requested_day("ts"))
        .withColumn("below_threshold", is_storm(threshold=threshold))
        .select(
            "request_id",
            *HOUR_KEY,
            "value_nt",
            "below_threshold",
            "axis_start",
            "axis_end",
        )
    )


def downsample(readings: DataFrame, n_columns: int = CHART_COLUMNS) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum reading per pixel column.

    These four points render the same pixels as the full series (Jugel et al., "M4", VLDB 2014).
    """
    hours = readings.withColumn("hour", to_epoch_hour("ts").cast("bigint"))
    extents = (
        hours.groupBy("series_id")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        .withColumn(
            "block",
            F.explode(F.sequence(hour_to_block("first"), hour_to_block("last"))),
        )
    )
    first_hour = F.col("first")
    column_no = _floor_divide(
        (F.col("hour") - first_hour) * n_columns, F.col("last") - first_hour + 1
    )
    return (
        hours.withColumn("block", hour_to_block("hour"))
        .join(prepare_join_lookup(extents), ["series_id", "block"])
        .groupBy("series_id", column_no.cast("int").alias("column_no"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("value_nt", "ts").alias("first_nt"),
            F.max_by("value_nt", "ts").alias("last_nt"),
            F.min("value_nt").alias("min_nt"),
            F.max("value_nt").alias("max_nt"),
        )
    )


def _collect_monthly_readings(readings: DataFrame) -> DataFrame:
    """Collect each month's ``readings`` (at most 744) and ``limits`` (each day's first and last hour)."""

    def is_day_boundary(ts: Column, index: Column) -> Column:
        prev_row_day, next_row_day = (
            day_of(F.get("hours", index + offset)) for offset in (-1, 1)
        )
        return F.coalesce(prev_row_day != next_row_day, F.lit(True))

    return (
        readings.groupBy(*MONTH_KEY)
        .agg(F.collect_list(F.struct("ts", "value_nt")).alias("readings"))
        .withColumn("hours", with_pushdown_barrier(F.sort_array("readings.ts")))
        .select(
            *MONTH_KEY, "readings", F.filter("hours", is_day_boundary).alias("limits")
        )
    )


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
