"""Summary statistics for the stored readings by series, month, hour and year."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions import times
from tierseries.functions.readings import has_reading, is_storm, mask_sentinel
from tierseries.model import HOUR_KEY, HOURS_PER_DAY, MONTH_KEY
from tierseries.operators.blocks import (
    block_window,
    value_at_offset,
    rolling_total,
    with_block_overlap,
    without_margins,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def reading_aggregates() -> list[Column]:
    """Return the standard aggregate expressions for a group of readings."""
    return [
        F.count("value_nt").alias("n_readings"),
        F.avg("value_nt").alias("mean_nt"),
        F.min("value_nt").alias("min_nt"),
        F.max("value_nt").alias("max_nt"),
        F.count_if(is_storm()).alias("hours_below"),
    ]


def describe_years(readings: DataFrame) -> DataFrame:
    """Return reconciliation metrics (count, time range and value sum) per series and year."""
    return readings.groupBy("series_id", F.year("ts").alias("store_year")).agg(
        F.count("*").alias("n_readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("value_nt").alias("value_sum"),
    )


def series_extent(
    store_rows: DataFrame, sources: DataFrame, now: datetime
) -> DataFrame:
    """Return each series' time range, its coverage of that range and its lag behind ``now``.

    A series is included even if ``store_rows`` contains only tombstones for it.
    """
    reading_ts = F.when(has_reading(), F.col("ts"))
    extents = store_rows.groupBy("series_id").agg(
        F.min(reading_ts).alias("first_ts"),
        F.max(reading_ts).alias("last_ts"),
        F.count("value_nt").alias("n_readings"),
        F.max_by("value_nt", reading_ts).alias("last_value_nt"),
    )
    n_hours = times.hours_between("first_ts", "last_ts") + 1
    return sources.join(extents, "series_id", "full").select(
        "series_id",
        "series_name",
        "first_ts",
        "last_ts",
        F.zeroifnull("n_readings").alias("n_readings"),
        "last_value_nt",
        (F.col("n_readings") / n_hours).alias("coverage"),
        times.hours_between("last_ts", times.timestamp_ntz_literal(now)).alias(
            "hours_behind"
        ),
    )


def monthly_means(readings: DataFrame) -> DataFrame:
    """Aggregate each series by month, including empty months between its first and last reading."""
    next_month = F.lead("month_start").over(
        Window.partitionBy("series_id").orderBy("month_start")
    )
    n_empty_months = F.zeroifnull(times.months_between("month_start", "next_month") - 1)
    metric_cols = ("n_readings", "mean_nt", "min_nt", "max_nt", "hours_below")
    coverage = F.col("n_readings") / (
        times.days_in_month("month_start") * HOURS_PER_DAY
    )
    return (
        readings.groupBy("series_id", times.month_of("ts").alias("month_start"))
        .agg(*reading_aggregates())
        .withColumn("next_month", next_month)
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_empty_months)))
        .select(
            "series_id",
            F.add_months("month_start", "step").alias("month_start"),
            *[
                F.when(F.col("step") == 0, F.col(name)).alias(name)
                for name in metric_cols
            ],
        )
        .fillna(0, ["n_readings", "hours_below"])
        .select(
            *MONTH_KEY, metric_cols[0], coverage.alias("coverage"), *metric_cols[1:]
        )
    )


def rolling_day_stats(readings: DataFrame) -> DataFrame:
    """Return each reading with its trailing 24-hour statistics and hour-over-hour change."""
    day_window = block_window().rangeBetween(1 - HOURS_PER_DAY, 0)
    n_readings = rolling_total(F.count("*"), HOURS_PER_DAY)
    metrics = {
        "n_24h": n_readings,
        "mean_24h": rolling_total(F.sum("value_nt"), HOURS_PER_DAY) / n_readings,
        "min_24h": F.min("value_nt").over(day_window),
        "change_1h": F.col("value_nt") - value_at_offset(-1),
    }
    return (
        with_block_overlap(readings, before=HOURS_PER_DAY - 1)
        .withColumns(metrics)
        .transform(without_margins)
        .select(*HOUR_KEY, "value_nt", *metrics)
    )


def cross_series_hourly(readings: DataFrame) -> DataFrame:
    """Compute hourly statistics across all series, including the exact median.

    Readings are integers, so each hour is pre-aggregated into a histogram before the shuffle. The
    median is derived from the cumulative counts, which scales to any number of series.
    """
    value = F.col("value_nt")
    count = F.col("count")
    total = F.col("n_series")
    by_value = Window.partitionBy("ts").orderBy("value_nt")
    all_rows = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lower_median = F.min(F.when(F.col("n_up_to") * 2 >= total, value))
    upper_median = F.min(F.when(F.col("n_up_to") * 2 > total, value))
    return (
        readings.groupBy("ts", "value_nt")
        .agg(F.count("*").alias("count"), F.min("series_id").alias("series_id"))
        .withColumns(
            {
                "n_up_to": F.sum(count).over(by_value),
                "n_series": F.sum(count).over(all_rows),
            }
        )
        .groupBy("ts", "n_series")
        .agg(
            (F.sum(value * count) / total).alias("mean_nt"),
            ((lower_median + upper_median) / 2).alias("median_nt"),
            F.min(value).alias("min_nt"),
            F.min_by("series_id", value).alias("lowest_series_id"),
            (F.sum(F.when(is_storm(), count).otherwise(0)) / total).alias(
                "share_below"
            ),
        )
    )


def value_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per year and tier using a mergeable sketch.

    The relative rank error is ``1 / accuracy``.
    """
    estimates = F.percentile_approx(
        "value_nt", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        readings.groupBy(F.year("ts").alias("store_year"), "tier")
        .agg(F.count("*").alias("n_readings"), estimates.alias("quantile_nt"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "store_year",
            "tier",
            "n_readings",
            F.inline(F.arrays_zip("pct", "quantile_nt")),
        )
        .select("store_year", "tier", "pct", "n_readings", "quantile_nt")
    )


def estimate_distinct_hours(feed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Count feed rows and estimate distinct series-hours per month, per year and overall.

    Each month uses a HyperLogLog sketch, with a standard error of 0.8 percent by default.
    Months are disjoint, so their estimates can be summed.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(*HOUR_KEY), lg_config_k)
    month = times.format_month("month_start")
    return (
        feed.filter(mask_sentinel("value_nt").isNotNull())
        .groupBy(times.month_of("ts").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_hours"),
        )
        .withColumn(
            "span_key",
            F.explode(F.array(month, F.substring(month, 1, 4), F.lit("all"))),
        )
        .groupBy("span_key")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.sum("approx_hours").alias("approx_hours")
        )
    )
