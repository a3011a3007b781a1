"""Compare requests with the store to find available, missing and stale data.

The store is aggregated by day or month during the scan, so hourly rows are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions import bits
from tierseries.functions.matrix import hours_of_day
from tierseries.functions.readings import has_reading, is_storm
from tierseries.functions.times import day_of, timestamp_at_hour, month_of
from tierseries.model import FINAL, HOURS_PER_DAY, MONTH_KEY, PROVISIONAL
from tierseries.operators import requests as ranges
from tierseries.operators.catalog import expected_tier, pivot_tier_bounds
from tierseries.sizing import KeyBloomFilter, fan_out


def prefilter_requested_years(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Bloom-filter hourly rows to the requested series and years. False positives may remain."""
    bloom_filter = KeyBloomFilter(
        ranges.explode_request_years(requests), ["series_id", "year"]
    )
    return bloom_filter.passing(df.withColumn("year", F.year("ts"))).drop("year")


def stored_months(readings: DataFrame) -> DataFrame:
    """Summarize the store per series and month.

    ``n_readings``, ``n_final`` and ``n_provisional`` are reading counts, ``full_days`` is a bitmask
    of the days with all 24 readings, and ``daily`` holds the metrics for each day with data.
    """
    metric_cols = ("n_readings", "min_nt", "hours_below")
    full_day_bit = F.when(
        F.col("n_readings") == HOURS_PER_DAY, bits.bit_mask("day")
    ).otherwise(0)
    return (
        readings.groupBy("series_id", day_of("ts").alias("obs_date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(F.col("tier") == FINAL).alias("n_final"),
            F.count_if(F.col("tier") == PROVISIONAL).alias("n_provisional"),
            F.min("value_nt").alias("min_nt"),
            F.count_if(is_storm()).alias("hours_below"),
        )
        .withColumn("day", F.dayofmonth("obs_date"))
        .groupBy("series_id", month_of("obs_date").alias("month_start"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_readings", "n_final", "n_provisional")
            ],
            F.bit_or(full_day_bit).alias("full_days"),
            F.collect_list(F.struct("day", *metric_cols)).alias("daily"),
        )
    )


def n_stale(tier: Column) -> Column:
    """Count a stored month's readings that are not in ``tier``; null if no tier is expected."""
    n_matching = F.when(tier == FINAL, F.col("n_final")).when(
        tier == PROVISIONAL, F.col("n_provisional")
    )
    return F.col("n_readings") - n_matching


def find_missing_hours(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every requested hour that has no reading. ``stored`` includes deleted rows.

    Requests are joined to the store at month grain. The months are repartitioned across all tasks
    before being exploded into hours, so no further shuffle is needed.
    """
    hour_bit = bits.bit_mask(F.hour("ts"))
    day_entry = F.struct("obs_date", F.struct("with_row", "with_reading"))
    stored_masks = (
        prefilter_requested_years(stored, requests)
        .groupBy("series_id", day_of("ts").alias("obs_date"))
        .agg(
            F.bit_or(hour_bit).alias("with_row"),
            F.bit_or(F.when(has_reading(), hour_bit)).alias("with_reading"),
        )
        .groupBy("series_id", month_of("obs_date").alias("month_start"))
        .agg(F.map_from_entries(F.collect_list(day_entry)).alias("held"))
    )
    months = ranges.requested_day_masks(requests).join(
        stored_masks, list(MONTH_KEY), "left"
    )
    hour_masks = F.try_element_at("held", "obs_date")
    return (
        ranges.explode_days(fan_out(months, "month_start", "series_id", "days"))
        .withColumns(
            {
                name: F.zeroifnull(hour_masks[name])
                for name in ("with_row", "with_reading")
            }
        )
        .withColumn("hour", F.explode(hours_of_day()))
        .filter(~bits.has_bit("with_reading", "hour"))
        .select(
            "series_id",
            timestamp_at_hour("obs_date", F.col("hour")).alias("ts"),
            bits.has_bit("with_row", "hour").alias("was_deleted"),
        )
    )


def find_missing_years(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each requested series and year that has no stored readings, with its request count."""
    requested_years = (
        ranges.explode_request_years(requests)
        .groupBy("series_id", F.col("year").alias("store_year"))
        .agg(F.count("*").alias("n_requests"))
    )
    stored_years = readings.select(
        "series_id", F.year("ts").alias("store_year")
    ).distinct()
    return requested_years.join(stored_years, ["series_id", "store_year"], "left_anti")


def missing_months(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each request's months with missing hours, and all twelve for a year with no data."""
    n_missing = F.bit_count("days") * HOURS_PER_DAY - _sum_over_request("n_readings")
    year_absent = (
        F.count("n_readings").over(Window.partitionBy("request_id", "year")) == 0
    )
    year_months = ranges.expand_years_to_months(ranges.explode_request_years(requests))
    month_summaries = stored_months(prefilter_requested_years(readings, requests))
    return (
        ranges.join_months(year_months, month_summaries, "left")
        .withColumn("n_missing", n_missing)
        .withColumn("year_absent", year_absent)
        .filter((F.col("n_missing") > 0) | F.col("year_absent"))
        .select("request_id", *MONTH_KEY, "n_missing", "year_absent")
    )


def stale_months(
    requests: DataFrame, readings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each request's months that contain readings whose tier differs from the catalog's."""
    stale = (
        stored_months(prefilter_requested_years(readings, requests))
        .join(pivot_tier_bounds(catalog), "series_id")
        .withColumn("expected_tier", expected_tier("month_start"))
        .withColumn("n_stale", n_stale(F.col("expected_tier")))
        .filter(F.col("n_stale") > 0)
    )
    return ranges.join_months(ranges.explode_request_months(requests), stale).select(
        "request_id", *MONTH_KEY, "expected_tier", "n_stale"
    )


def summarize_request_coverage(
    checked_requests: DataFrame, month_summaries: DataFrame
) -> DataFrame:
    """Summarize coverage for each checked request, valid or not, using :func:`stored_months` output.

    The ``status`` is invalid, empty, partial or complete.
    """
    request_cols = ("request_id", "series_id", "requested_at", "n_hours")
    status = (
        F.when(F.col("n_readings") == 0, "empty")
        .when(F.col("n_readings") == F.col("n_hours"), "complete")
        .otherwise("partial")
    )
    request_months = ranges.explode_request_months(
        checked_requests.filter(ranges.is_valid())
    )
    valid_df = (
        ranges.join_months(
            request_months, month_summaries.select(*MONTH_KEY, "daily"), "left"
        )
        .groupBy(*request_cols)
        .agg(
            F.sum(_sum_over_request("n_readings")).alias("n_readings"),
            F.min(F.array_min(_days_in_request()["min_nt"])).alias("min_nt"),
            F.sum(_sum_over_request("hours_below")).alias("hours_below"),
        )
        .withColumn("status", status)
    )
    invalid_df = checked_requests.filter(~ranges.is_valid()).select(
        *request_cols, F.lit("invalid").alias("status")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def _days_in_request() -> Column:
    return F.filter("daily", lambda metrics: bits.has_bit("days", metrics["day"]))


def _sum_over_request(metric: str) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.zeroifnull(
        F.aggregate(_days_in_request()[metric], zero, lambda acc, x: acc + x)
    )
