"""Audits of the archive of fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions import matrix
from tierseries.functions.columns import struct_of
from tierseries.functions.times import day_of
from tierseries.model import (
    FETCH_ORDER,
    FINAL,
    MONTH_KEY,
    PAGE_KEY,
    PROVISIONAL,
    REAL_TIME,
)
from tierseries.operators.catalog import (
    CATALOG_KEY,
    parse_index_pages,
    get_latest_listings,
)
from tierseries.operators.history import HistoryWindow, apply_history_transform
from tierseries.operators.pages import (
    deduplicate_fetches,
    explode_lines,
    validate_pages,
    is_valid_page,
    filter_valid_pages,
    get_latest_store_updates,
    filter_pages_with_blocks,
    sound_pages,
)
from tierseries.operators.series import keep_last
from tierseries.scratch import checkpointed
from tierseries.sizing import crowded_keys, salted_join

# Pages are large rows, so the skew threshold for a month key is lower than for an hour key.
_HARMLESS_PAGES = 30_000


def with_recovered_flag(rejects: DataFrame, valid_pages: DataFrame) -> DataFrame:
    """Add ``recovered``: whether a valid page for the same month and tier was fetched later."""
    fetch_order = F.struct(*FETCH_ORDER)
    latest_valid = valid_pages.groupBy(*PAGE_KEY).agg(
        F.max(fetch_order).alias("last_sound")
    )
    recovered = F.coalesce(F.col("last_sound") > fetch_order, F.lit(False))
    return salted_join(rejects, latest_valid, PAGE_KEY, "fetch_id", "left").select(
        *rejects.columns, recovered.alias("recovered")
    )


def find_mislabelled_days(pages: DataFrame) -> DataFrame:
    """Return the day lines whose day label does not match their position.

    In a valid page, these are the readings whose date is inferred from position alone. In a page
    with a missing or extra line, the first mismatch shows where the line was dropped or inserted.
    """
    return (
        explode_lines(filter_pages_with_blocks(pages))
        .withColumn("label", matrix.day_label("line"))
        .filter(F.ltrim("label", F.lit("0")) != F.col("day_no").cast("string"))
        .select("fetch_id", *PAGE_KEY, "day_no", "label", "line")
    )


def count_refetch_changes(pages: DataFrame) -> DataFrame:
    """Count the hours that each valid page added, removed and changed since the previous one."""

    def with_previous_page(valid_pages: DataFrame, history: HistoryWindow) -> DataFrame:
        return history.previous(
            valid_pages, "before", F.struct("fetch_id", "tier", "days")
        )

    skewed_keys = crowded_keys(pages, MONTH_KEY, _HARMLESS_PAGES)
    pairs = apply_history_transform(
        sound_pages(pages), MONTH_KEY, FETCH_ORDER, with_previous_page, skewed_keys
    )
    changed_days = F.zip_with(
        "before.days",
        "days",
        lambda old, new: F.when(old != new, struct_of(old=old, new=new)),
    )
    group_keys = ("fetch_id", *MONTH_KEY, "prev_fetch_id", "tier_changed")
    old, new = F.col("old"), F.col("new")
    return (
        pairs.filter(F.isnotnull("before"))
        .select(
            "fetch_id",
            *MONTH_KEY,
            F.col("before.fetch_id").alias("prev_fetch_id"),
            (F.col("before.tier") != F.col("tier")).alias("tier_changed"),
            F.inline_outer(F.array_compact(changed_days)),
        )
        .withColumn(
            "hour", F.explode_outer(F.when(new.isNotNull(), matrix.hours_of_day()))
        )
        .withColumns({name: matrix.cell_value(name, "hour") for name in ("old", "new")})
        .groupBy(*group_keys)
        .agg(
            F.count_if(old.isNull() & new.isNotNull()).alias("n_added"),
            F.count_if(old.isNotNull() & new.isNull()).alias("n_removed"),
            F.count_if(old != new).alias("n_changed"),
            F.coalesce(F.max(F.abs(new - old)), F.lit(0.0)).alias("max_abs_change"),
        )
    )


def tier_arrival_lag(pages: DataFrame) -> DataFrame:
    """Report when each month first arrived in each tier, and whether its tier ever regressed."""

    def fetched_at_for_tier(tier: str) -> Column:
        return F.when(F.col("tier") == tier, F.col("fetched_at"))

    def days_after_month_end(timestamp_col: str) -> Column:
        return F.datediff(day_of(timestamp_col), F.last_day("month_start"))

    regressed = (F.col("last_rt_at") > F.least("first_p_at", "first_f_at")) | (
        F.col("last_p_at") > F.col("first_f_at")
    )
    return (
        sound_pages(pages)
        .groupBy(*MONTH_KEY)
        .agg(
            F.min(fetched_at_for_tier(REAL_TIME)).alias("first_rt_at"),
            F.min(fetched_at_for_tier(PROVISIONAL)).alias("first_p_at"),
            F.min(fetched_at_for_tier(FINAL)).alias("first_f_at"),
            F.max(fetched_at_for_tier(REAL_TIME)).alias("last_rt_at"),
            F.max(fetched_at_for_tier(PROVISIONAL)).alias("last_p_at"),
        )
        .withColumns(
            {
                "days_to_p": days_after_month_end("first_p_at"),
                "days_to_f": days_after_month_end("first_f_at"),
                "regressed": F.coalesce(regressed, F.lit(False)),
            }
        )
        .drop("last_rt_at", "last_p_at")
    )


def find_unfetched_months(index_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the listed months for which the archive has no valid page in that tier."""
    listed_months = get_latest_listings(index_pages).select(
        "series_id", "tier", F.explode("months").alias("month_start")
    )
    fetches = validate_pages(pages).select(
        *PAGE_KEY, *FETCH_ORDER, is_valid_page().alias("sound")
    )
    attempts = (
        deduplicate_fetches(fetches)
        .groupBy(*PAGE_KEY)
        .agg(
            F.bool_or("sound").alias("held"),
            F.count("*").alias("n_attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
    return (
        listed_months.join(attempts, list(PAGE_KEY), "left")
        .filter(~F.col("held").eqNullSafe(True))
        .select(
            "series_id",
            "tier",
            "month_start",
            F.zeroifnull("n_attempts").alias("n_attempts"),
            "last_attempt_at",
        )
    )


def classify_page_retention(pages: DataFrame) -> DataFrame:
    """Return each fetch's retention ``reason`` and the number of hours it supplies to the store.

    The reason is ``unsound`` (failed validation), ``latest`` (newest valid page for its month and
    tier), ``still_needed`` (supplies at least one hour) or ``superseded``.
    """
    validated = checkpointed(
        deduplicate_fetches(validate_pages(pages).drop("html", "url"))
    )
    valid_pages = filter_valid_pages(validated)
    hours_per_fetch = (
        get_latest_store_updates(valid_pages)
        .groupBy(F.col("delivery_id").alias("fetch_id"))
        .count()
    )
    latest = keep_last(valid_pages, PAGE_KEY, FETCH_ORDER).select(
        "fetch_id", F.lit(True).alias("latest")
    )
    reason = (
        F.when(~is_valid_page(), "unsound")
        .when(F.col("latest"), "latest")
        .when(F.col("count") > 0, "still_needed")
        .otherwise("superseded")
    )
    return (
        validated.join(hours_per_fetch, "fetch_id", "left")
        .join(latest, "fetch_id", "left")
        .withColumns({"n_hours_won": F.zeroifnull("count"), "reason": reason})
        .select("fetch_id", *PAGE_KEY, "n_hours_won", "reason")
    )


def describe_mirror(index_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Per series and tier, summarise its single index page and the fetches of its listed months."""
    fetch_failed = F.isnotnull("fetch_error")
    aggregates = {
        "n_sound": F.count_if(is_valid_page()),
        "n_unsound": F.count_if(~is_valid_page() & ~fetch_failed),
        "n_absent": F.count_if(fetch_failed),
        "n_bytes": F.sum("size"),
    }
    fetch_stats = (
        validate_pages(pages.withColumn("size", F.octet_length("html")))
        .groupBy(*CATALOG_KEY)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    status = (
        F.when(~is_valid_page(), "failed")
        .when(F.size("months") > 0, "ok")
        .otherwise("empty")
    )
    index_summary = parse_index_pages(index_pages).select(
        *CATALOG_KEY,
        status.alias("index_status"),
        F.array_min("months").alias("first_month"),
        F.array_max("months").alias("last_month"),
    )
    return index_summary.join(fetch_stats, list(CATALOG_KEY), "left").fillna(
        0, list(aggregates)
    )
