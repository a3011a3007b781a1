"""Validate monthly pages and decode them into hourly rows.

A page is *valid* if the fetch succeeded, it has a data block with one complete line per day of its
month, and every cell is numeric. Timestamps are derived from position, so one missing line would
shift every later reading; an invalid page is therefore rejected as a whole.

Each page is kept as a single row for as long as possible. Deduplication and joins run at page
level, and the explode into up to 744 hourly rows comes last and needs no shuffle.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions import matrix
from tierseries.functions.columns import with_pushdown_barrier
from tierseries.functions.markup import extract_data_block
from tierseries.functions.readings import (
    fetched_before_month_end,
    has_reading,
    tier_rank,
)
from tierseries.functions.times import days_in_month, timestamp_at_hour, month_of
from tierseries.model import FETCH_ORDER, SOURCE_PAGE, HOUR_KEY, MONTH_KEY, REAL_TIME
from tierseries.operators.series import keep_last
from tierseries.sizing import prepare_join_lookup, fan_out, get_shuffle_task_count

_PAGE_COLUMNS = ("fetch_id", *MONTH_KEY, "tier", "fetched_at")

# The minimum avoids small files; the maximum keeps a task from sorting millions of hourly rows.
_MIN_PAGES_PER_TASK = 128
_MAX_PAGES_PER_TASK = 4096


def is_valid_page() -> Column:
    """Return whether a page passed :func:`validate_pages`."""
    return F.col("reason").isNull()


def deduplicate_fetches(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``fetch_id``. Rows that share an ID are exact duplicates."""
    return pages.dropDuplicates(["fetch_id"])


def with_day_lines(
    pages: DataFrame, header_lines: int = matrix.HEADER_LINES
) -> DataFrame:
    """Add ``lines``, the day lines of the page's data block, or null if it has no block."""
    lines = matrix.day_lines(extract_data_block("html"), header_lines)
    return pages.withColumn("lines", with_pushdown_barrier(lines))


def filter_pages_with_blocks(pages: DataFrame) -> DataFrame:
    """Return distinct successful fetches that have a data block, valid or not, with ``lines``."""
    fetched = with_day_lines(pages.filter(F.isnull("fetch_error"))).filter(
        F.isnotnull("lines")
    )
    return deduplicate_fetches(fetched.select(*_PAGE_COLUMNS, "lines"))


def explode_lines(pages: DataFrame) -> DataFrame:
    """Explode ``lines`` into one row per ``line``, with its 1-based position as ``day_no``."""
    return (
        pages.select("*", F.posexplode("lines").alias("day_no", "line"))
        .withColumn("day_no", F.col("day_no") + 1)
        .drop("lines")
    )


def validate_pages(
    pages: DataFrame, header_lines: int = matrix.HEADER_LINES
) -> DataFrame:
    """Validate every page without raising on malformed input.

    Adds ``reason``, the first failed check or null for a valid page; ``first_bad_day``, the first
    offending line, if any; and ``days``, the packed cells for each day of a valid page. ``html``
    is retained only for invalid pages, since valid ones no longer need their raw content.
    """
    reason = (
        F.when(F.isnotnull("fetch_error"), "fetch_failed")
        .when(F.isnull("lines"), "no_block")
        .when(F.size("lines") != days_in_month("month_start"), "line_count")
        .when(~F.exists("lines", matrix.has_junk), None)
        .when(F.exists("lines", matrix.is_short), "short_line")
        .otherwise("junk_cell")
    )
    first_bad_day = F.when(
        F.col("reason") == "short_line",
        matrix.first_match_position("lines", matrix.is_short),
    ).when(
        F.col("reason") == "junk_cell",
        matrix.first_match_position("lines", matrix.has_junk),
    )
    days = F.when(is_valid_page(), F.transform("lines", matrix.packed_cells))
    html = F.when(~is_valid_page(), F.col("html"))
    return (
        with_day_lines(pages, header_lines)
        .withColumn("reason", with_pushdown_barrier(reason))
        .withColumns({"first_bad_day": first_bad_day, "days": days, "html": html})
        .drop("lines")
    )


def filter_valid_pages(validated_pages: DataFrame) -> DataFrame:
    """Keep the pages that passed validation, with their packed cells instead of the raw HTML."""
    return validated_pages.filter(is_valid_page()).select(*_PAGE_COLUMNS, "days")


def sound_pages(pages: DataFrame) -> DataFrame:
    """Validate raw pages and return the valid ones."""
    return filter_valid_pages(validate_pages(pages))


def drop_superseded_pages(validated_pages: DataFrame) -> DataFrame:
    """Keep the latest valid page of the highest tier for each series and month.

    Invalid pages are all retained, deduplicated by ``fetch_id``.
    """
    keyed_pages = validated_pages.withColumn(
        "apart", F.when(~is_valid_page(), F.col("fetch_id"))
    )
    return keep_last(
        keyed_pages, [*MONTH_KEY, "apart"], [tier_rank(), *FETCH_ORDER]
    ).drop("apart")


def get_recent_pages(pages: DataFrame, today: date, months_back: int = 0) -> DataFrame:
    """Return the latest valid real-time page for each series and recent month.

    Covers the current month and the ``months_back`` months before it.
    """
    current_month = F.lit(today.replace(day=1))
    is_recent = F.col("month_start").between(
        F.add_months(current_month, -months_back), current_month
    )
    candidates = pages.filter((F.col("tier") == REAL_TIME) & is_recent)
    return keep_last(sound_pages(candidates), MONTH_KEY, FETCH_ORDER)


def explode_page_days(valid_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per day, with its ``obs_date`` and packed ``cells``."""
    return (
        valid_pages.select("*", F.posexplode("days").alias("day_index", "cells"))
        .withColumn("obs_date", F.date_add("month_start", "day_index"))
        .drop("days", "day_index")
    )


def decode_day_matrix(valid_pages: DataFrame) -> DataFrame:
    """Decode pages into one row per day, with its 24 hourly values in the ``values_nt`` array."""
    return (
        explode_page_days(valid_pages)
        .withColumn("values_nt", matrix.cell_values("cells"))
        .drop("cells")
    )


def decode_hours(valid_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Decode pages into one row per hour, timestamped at the start of the hour.

    Missing hours have a null value. ``extra_cols`` names additional page columns to pass through.
    """
    return (
        explode_page_days(valid_pages)
        .withColumn("midnight", F.col("obs_date").cast("timestamp_ntz"))
        .withColumn("hour", F.explode(matrix.hours_of_day()))
        .withColumn("ts", timestamp_at_hour("midnight", F.col("hour")))
        .withColumn("value_nt", matrix.cell_value("cells", "hour"))
        .select(
            "fetch_id",
            *HOUR_KEY,
            "value_nt",
            "tier",
            "fetched_at",
            "month_start",
            *extra_cols
        )
    )


def repartition_by_month(valid_pages: DataFrame, n_pages: int) -> DataFrame:
    """Range-partition pages by month and series, given their approximate total ``n_pages``.

    The decoded hourly rows can then be written to a few files per month without another shuffle.
    """
    preferred_tasks = min(
        get_shuffle_task_count(valid_pages.sparkSession), n_pages // _MIN_PAGES_PER_TASK
    )
    n_tasks = max(1, preferred_tasks, math.ceil(n_pages / _MAX_PAGES_PER_TASK))
    return valid_pages.repartitionByRange(n_tasks, "month_start", "series_id")


def pages_to_store_updates(valid_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert pages to hourly store updates.

    Readings become upserts. Missing hours become deletes only if the page was fetched after its
    month ended.
    """
    valid_pages = valid_pages.withColumn(
        "is_closed", ~fetched_before_month_end("month_start")
    )
    hours = decode_hours(valid_pages, "is_closed", *extra_cols).filter(
        F.col("is_closed") | has_reading()
    )
    hours = hours.drop("is_closed").withColumn("source", F.lit(SOURCE_PAGE))
    return hours.withColumnRenamed("fetch_id", "delivery_id").drop("month_start")


def get_latest_store_updates(
    valid_pages: DataFrame, *extra_cols: str, gathered: bool = False
) -> DataFrame:
    """Return the latest update for each series and hour, given any number of pages per month.

    A page fetched after its month ended covers every hour, so only the latest such page is
    decoded. Months without one are deduplicated hour by hour. If ``gathered`` is set, those rows
    are rebalanced so that they also end up in a few partitions per month.
    """
    is_open = fetched_before_month_end("month_start")
    closed_pages = valid_pages.filter(~is_open)
    open_pages = valid_pages.filter(is_open)
    closed_months = prepare_join_lookup(closed_pages.select(*MONTH_KEY).distinct())
    open_only_pages = deduplicate_fetches(
        open_pages.join(closed_months, list(MONTH_KEY), "left_anti")
    )
    latest_closed = repartition_by_month(
        keep_last(closed_pages, MONTH_KEY, FETCH_ORDER), closed_months.count()
    )
    open_updates = pages_to_store_updates(
        fan_out(open_only_pages, "fetch_id"), *extra_cols
    )
    latest_by_hour = keep_last(open_updates, HOUR_KEY, ["fetched_at", "delivery_id"])
    if gathered:
        latest_by_hour = latest_by_hour.withColumn("month", month_of("ts")).hint(
            "rebalance", "month"
        )
    return pages_to_store_updates(latest_closed, *extra_cols).unionByName(
        latest_by_hour.drop("month")
    )


def last_valid_cells(valid_pages: DataFrame) -> DataFrame:
    """Return each page and day's reading count and the position and value of its last reading."""
    return (
        decode_day_matrix(valid_pages)
        .withColumn("last_hour_no", matrix.last_non_null_position("values_nt"))
        .select(
            "fetch_id",
            "obs_date",
            "last_hour_no",
            timestamp_at_hour("obs_date", F.col("last_hour_no") - 1).alias("last_ts"),
            F.try_element_at("values_nt", "last_hour_no").alias("last_value_nt"),
            F.size(F.array_compact("values_nt")).alias("n_readings"),
        )
    )


def with_latest_reading_ts(validated_pages: DataFrame) -> DataFrame:
    """Add ``newest_ts``, the timestamp of the latest reading on each valid page."""
    non_empty_days = F.transform(
        "days", lambda cells: F.nullif(cells, F.lit(matrix.EMPTY_DAY))
    )
    hour_no = matrix.last_non_null_position(
        matrix.cell_values(F.try_element_at("days", "day_no"))
    )
    day = F.date_add("month_start", F.col("day_no") - 1)
    return (
        validated_pages.withColumn(
            "day_no", matrix.last_non_null_position(non_empty_days)
        )
        .withColumn("newest_ts", timestamp_at_hour(day, hour_no - 1))
        .drop("day_no")
    )
