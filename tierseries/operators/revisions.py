"""Track revisions to hourly readings over time and across tiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.functions import bits
from tierseries.functions.columns import struct_of
from tierseries.functions.matrix import hours_of_day
from tierseries.functions.readings import is_storm
from tierseries.functions.times import timestamp_at_hour, month_of, seconds_between
from tierseries.model import (
    DELIVERY_ORDER,
    FINAL,
    HOUR_KEY,
    MONTH_KEY,
    PROVISIONAL,
    REAL_TIME,
    TIERS,
)
from tierseries.operators.feed import deliveries, version
from tierseries.operators.history import (
    HistoryWindow,
    HistoryTransform,
    apply_history_transform,
)
from tierseries.operators.requests import (
    explode_days,
    join_months,
    explode_request_months,
    filter_to_requests,
)
from tierseries.scratch import checkpointed
from tierseries.sizing import crowded_keys, fan_out

TIER_STEPS = ((REAL_TIME, PROVISIONAL), (PROVISIONAL, FINAL), (REAL_TIME, FINAL))


def latest_readings(feed: DataFrame) -> DataFrame:
    """Return each hour's latest version and version count. The value is null if withdrawn."""

    def keep_latest(df: DataFrame, history: HistoryWindow) -> DataFrame:
        df = history.numbered(df, "n_versions")
        return history.following(df, "successor", "batch_id").filter(
            F.isnull("successor")
        )

    return _apply_hourly_history(deliveries(feed), DELIVERY_ORDER, keep_latest).select(
        *HOUR_KEY,
        "value_nt",
        "tier",
        *DELIVERY_ORDER,
        F.col("n_versions").cast("bigint"),
    )


def revision_history(feed: DataFrame) -> DataFrame:
    """Return one row per version of each hour, with its validity interval (SCD Type 2).

    A delivery with the same value and tier as the previous one does not start a new version.
    """

    def build_versions(df: DataFrame, history: HistoryWindow) -> DataFrame:
        content = F.struct("value_nt", "tier")
        df = history.following(df, "next_at", "fetched_at")
        df = df.filter(~F.equal_null("next_at", "fetched_at"))
        df = history.previous(df, "before", content).filter(
            ~F.equal_null("before", content)
        )
        return history.following(
            history.numbered(df, "version_no"), "valid_to", "fetched_at"
        )

    valid_from = F.col("fetched_at").alias("valid_from")
    return _apply_hourly_history(
        deliveries(feed), DELIVERY_ORDER, build_versions
    ).select(*HOUR_KEY, "version_no", "value_nt", "tier", valid_from, "valid_to")


def late_batches(feed: DataFrame) -> DataFrame:
    """Find late-arriving batches: those received after newer data for some of their hours."""

    def with_max_fetched_at(df: DataFrame, history: HistoryWindow) -> DataFrame:
        return history.running_max(df, "newest_at", "fetched_at")

    arrivals = deliveries(feed).select(*HOUR_KEY, *DELIVERY_ORDER)
    is_late = F.col("newest_at") > F.col("fetched_at")
    late_seconds = F.when(is_late, seconds_between("fetched_at", "newest_at"))
    return (
        _apply_hourly_history(arrivals, ["batch_id"], with_max_fetched_at)
        .groupBy("series_id", "batch_id")
        .agg(
            F.count("*").alias("n_hours"),
            F.count_if(is_late).alias("n_overtaken"),
            F.max(late_seconds).alias("max_late_seconds"),
        )
        .filter(F.col("n_overtaken") > 0)
    )


def readings_as_known(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the readings that were available to each request at the time it was made.

    This is an as-of join. Each hour's deliveries and requests are unioned into one timeline, and
    each request takes the latest preceding delivery. The rows processed are the sum of both sides,
    whereas an equi-join on the hour would produce their product.
    """
    all_deliveries = deliveries(feed)
    requested_deliveries = filter_to_requests(all_deliveries, requests).select(
        *HOUR_KEY, F.col("fetched_at").alias("at"), "batch_id", "value_nt", "tier"
    )
    timeline = requested_deliveries.unionByName(
        _explode_requested_hours(requests, all_deliveries), allowMissingColumns=True
    )

    def with_as_of_and_latest(df: DataFrame, history: HistoryWindow) -> DataFrame:
        delivery = F.when(
            F.isnull("request_id"), F.struct("at", "batch_id", "value_nt", "tier")
        )
        return history.overall_max(
            history.running_max(df, "known", delivery), "now", delivery
        )

    order = ("at", "request_id", "batch_id")
    return (
        _apply_hourly_history(timeline, order, with_as_of_and_latest)
        .filter(F.isnotnull("request_id") & F.isnotnull("known.value_nt"))
        .select(
            "request_id",
            *HOUR_KEY,
            "known.value_nt",
            "known.tier",
            F.col("known.at").alias("fetched_at"),
            (~F.equal_null("known.value_nt", "now.value_nt")).alias("revised_since"),
        )
    )


def pivot_readings_by_tier(feed: DataFrame) -> DataFrame:
    """Pivot to one row per series and hour, with one column per tier holding its latest value."""
    latest_by_tier = [
        F.max(F.when(F.col("tier") == tier, version("value_nt")))["value_nt"].alias(
            tier
        )
        for tier in TIERS
    ]
    return deliveries(feed).groupBy(*HOUR_KEY).agg(*latest_by_tier)


def tier_revision_stats(feed: DataFrame) -> DataFrame:
    """Summarize how much each series' readings change in each transition to a higher tier."""
    transitions = [
        struct_of(
            from_tier=from_tier,
            to_tier=to_tier,
            change=F.col(to_tier) - F.col(from_tier),
            crossed=is_storm(to_tier) != is_storm(from_tier),
        )
        for from_tier, to_tier in TIER_STEPS
    ]
    change = F.col("change")
    return (
        pivot_readings_by_tier(feed)
        .select("series_id", F.inline(F.array(*transitions)))
        .filter(change.isNotNull())
        .groupBy("series_id", "from_tier", "to_tier")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(change).alias("mean_change"),
            F.sqrt(F.avg(change * change)).alias("rms_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
            F.count_if("crossed").alias("n_crossed"),
        )
    )


def _apply_hourly_history(
    df: DataFrame, order: Sequence[str], job: HistoryTransform
) -> DataFrame:
    return apply_history_transform(df, HOUR_KEY, order, job, crowded_keys(df, HOUR_KEY))


def _explode_requested_hours(
    requests: DataFrame, all_deliveries: DataFrame
) -> DataFrame:
    """Explode requests into hours, pruning days that cannot have had data at request time."""
    coverage = all_deliveries.groupBy(
        "series_id", month_of("ts").alias("month_start")
    ).agg(
        F.bit_or(bits.bit_mask(F.dayofmonth("ts"))).alias("delivered_days"),
        F.min("fetched_at").alias("first_delivery"),
    )
    months = (
        join_months(explode_request_months(requests), coverage)
        .filter(F.col("first_delivery") <= F.col("requested_at"))
        .select(
            "request_id",
            *MONTH_KEY,
            F.col("requested_at").alias("at"),
            F.col("days").bitwiseAND(F.col("delivered_days")).alias("days"),
        )
    )
    return (
        explode_days(checkpointed(fan_out(months, "request_id", "month_start")))
        .withColumn("hour", F.explode(hours_of_day()))
        .select(
            "series_id",
            timestamp_at_hour("obs_date", F.col("hour")).alias("ts"),
            "at",
            "request_id",
        )
    )
