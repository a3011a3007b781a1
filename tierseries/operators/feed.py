"""Process the hourly feed from other collectors and report how merging it changes the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions import bits
from tierseries.functions.readings import (
    fetched_before_month_end,
    has_reading,
    mask_sentinel,
)
from tierseries.functions.times import day_of, month_of
from tierseries.model import DELIVERY_ORDER, SOURCE_FEED, SOURCE_PAGE, HOUR_KEY
from tierseries.operators.series import keep_last


def deliveries(feed: DataFrame) -> DataFrame:
    """Drop placeholders for future hours from the feed. Any remaining null value is a tombstone."""
    masked = feed.withColumn("value_nt", mask_sentinel("value_nt"))
    return masked.filter(has_reading() | ~fetched_before_month_end("ts"))


def version(*columns: str) -> Column:
    """Build a struct of ``DELIVERY_ORDER`` followed by ``columns``; its maximum is the latest row."""
    return F.struct(*DELIVERY_ORDER, *columns)


def feed_to_store_updates(feed: DataFrame) -> DataFrame:
    """Convert the feed to store updates: the latest reading or tombstone for each hour."""
    latest = keep_last(deliveries(feed), HOUR_KEY, DELIVERY_ORDER)
    latest = latest.withColumn("source", F.lit(SOURCE_FEED))
    return latest.withColumnRenamed("batch_id", "delivery_id")


def build_change_log(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the net inserts, updates and deletes of a merge. ``stored`` includes deleted rows."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *HOUR_KEY,
            F.col("value_nt").alias(f"{prefix}_value"),
            F.when(has_reading(), F.col("tier")).alias(f"{prefix}_tier"),
            F.col("fetched_at").alias(f"{prefix}_at"),
        )

    should_apply = F.isnull("old_at") | (F.col("new_at") >= F.col("old_at"))
    is_unchanged = F.equal_null("old_value", "new_value") & F.equal_null(
        "old_tier", "new_tier"
    )
    change_kind = (
        F.when(F.isnull("old_value"), "insert")
        .when(F.isnull("new_value"), "delete")
        .otherwise("update")
    )
    return (
        select_with_prefix(feed_to_store_updates(feed), "new")
        .join(select_with_prefix(stored, "old").hint("merge"), list(HOUR_KEY), "left")
        .filter(should_apply & ~is_unchanged)
        .select(
            *HOUR_KEY,
            change_kind.alias("change_kind"),
            "old_value",
            "old_tier",
            "new_value",
            "new_tier",
        )
    )


def summarize_changes_by_month(hours: DataFrame) -> DataFrame:
    """Count readings by source and changes relative to ``before``, per series and month.

    ``hours`` holds store rows, including deleted ones. ``before`` is the hour's prior row, or null.
    """
    has_value = has_reading()
    had_value = F.isnotnull("before.value_nt")
    is_changed = ~F.equal_null("value_nt", "before.value_nt") | ~F.equal_null(
        "tier", "before.tier"
    )
    return (
        hours.filter(has_value | had_value)
        .groupBy("series_id", month_of("ts").alias("month_start"))
        .agg(
            F.count_if(has_value & F.isnull("source")).alias("n_from_store"),
            F.count_if(has_value & (F.col("source") == SOURCE_FEED)).alias(
                "n_from_feed"
            ),
            F.count_if(has_value & (F.col("source") == SOURCE_PAGE)).alias(
                "n_from_pages"
            ),
            F.sum("value_nt").alias("value_sum"),
            F.count_if(~had_value).alias("n_inserted"),
            F.count_if(has_value & had_value & is_changed).alias("n_updated"),
            F.count_if(~has_value).alias("n_deleted"),
        )
    )


def summarize_affected_years(feed: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate merge size by counting feed, stored and overlapping hours per series and year."""

    def to_hour_masks(df: DataFrame, mask_col: str) -> DataFrame:
        hour_bit = bits.bit_mask(F.hour("ts"))
        return df.select(
            "series_id", day_of("ts").alias("obs_date"), hour_bit.alias(mask_col)
        )

    def count_hours(mask: Column) -> Column:
        return F.zeroifnull(F.sum(F.bit_count(mask)))

    feed_mask = F.col("touched")
    stored_mask = F.col("stored")
    feed_month_mask = F.bit_or(
        F.when(feed_mask.isNotNull(), bits.bit_mask(F.month("obs_date")))
    )
    return (
        to_hour_masks(deliveries(feed), "touched")
        .unionByName(to_hour_masks(readings, "stored"), allowMissingColumns=True)
        .groupBy("series_id", "obs_date")
        .agg(
            F.bit_or(feed_mask).alias("touched"), F.bit_or(stored_mask).alias("stored")
        )
        .groupBy("series_id", F.year("obs_date").alias("store_year"))
        .agg(
            F.bit_count(feed_month_mask).cast("bigint").alias("n_months"),
            count_hours(feed_mask).alias("n_hours"),
            count_hours(stored_mask).alias("n_stored"),
            count_hours(feed_mask.bitwiseAND(stored_mask)).alias("n_overlap"),
        )
        .filter(F.col("n_hours") > 0)
    )
