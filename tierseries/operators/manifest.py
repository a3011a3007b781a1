"""Build the fetch manifest: which months to fetch, in which tier, and from which URL."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.columns import struct_of
from tierseries.functions.times import format_compact_month
from tierseries.model import FINAL, MONTH_KEY, PROVISIONAL, REAL_TIME
from tierseries.operators.catalog import expected_tier, pivot_tier_bounds, tier_to_fetch
from tierseries.operators.coverage import (
    prefilter_requested_years,
    n_stale,
    stored_months,
)
from tierseries.operators.requests import expand_years_to_months, explode_request_years

# Folder for each tier, relative to the publisher's base URL.
TIER_FOLDERS = {FINAL: "final", PROVISIONAL: "provisional", REAL_TIME: "realtime"}

# Real-time folders with fixed names, mapped to how many months they lag the current month.
UNDATED_FOLDERS = {"presentmonth": 0, "lastmonth": 1}

_REFRESH_FLAGS = ("is_missing", "is_stale", "is_open")


def years_to_check(requests: DataFrame, today: date) -> DataFrame:
    """Return the requested years through the current one. Future years have nothing to fetch."""
    year_end = F.lit(date(today.year, 12, 31))
    eligible_requests = requests.filter(F.col("start_date") <= year_end)
    return explode_request_years(
        eligible_requests.withColumn("end_date", F.least("end_date", year_end))
    )


def months_to_refresh(
    requests: DataFrame, readings: DataFrame, catalog: DataFrame, today: date
) -> DataFrame:
    """Return one row per series and month to fetch, with its ``tier`` and reason flags.

    ``is_missing``: a requested hour has no reading, or nothing is stored for the whole year.
    ``is_stale``: the month is requested and has readings whose tier differs from the catalog's.
    ``is_open``: it is the current, still incomplete month, and a request ends in it or later.
    Future months are excluded.
    """
    current_month = F.lit(today.replace(day=1))
    year_months = expand_years_to_months(years_to_check(requests, today)).select(
        *MONTH_KEY, "days"
    )
    open_months = requests.filter(F.col("end_date") >= current_month).select(
        "series_id", current_month.alias("month_start"), F.lit(True).alias("is_open")
    )
    candidate_months = (
        year_months.unionByName(open_months, allowMissingColumns=True)
        .groupBy(*MONTH_KEY)
        .agg(F.bit_or("days").alias("days"), F.bool_or("is_open").alias("is_open"))
    )
    day_mask = F.col("days")
    year_window = Window.partitionBy("series_id", F.year("month_start"))
    year_absent = day_mask.isNotNull() & (F.count("n_readings").over(year_window) == 0)
    has_missing_hours = (
        day_mask.bitwiseAND(F.bitwise_not(F.zeroifnull("full_days"))) != 0
    )
    is_stale = (day_mask != 0) & (n_stale(expected_tier("month_start")) > 0)
    return (
        candidate_months.join(
            stored_months(prefilter_requested_years(readings, requests)),
            list(MONTH_KEY),
            "left",
        )
        .join(pivot_tier_bounds(catalog), "series_id", "left")
        .withColumns(
            {"is_missing": year_absent | has_missing_hours, "is_stale": is_stale}
        )
        .fillna(False, list(_REFRESH_FLAGS))
        .filter(F.greatest(*_REFRESH_FLAGS) & (F.col("month_start") <= current_month))
        .select(*MONTH_KEY, *_REFRESH_FLAGS, tier_to_fetch("month_start").alias("tier"))
    )


def undated_months(series: DataFrame, today: date) -> DataFrame:
    """Resolve each undated ``address`` to the real-time month it serves on ``today``, per series."""
    current_month = F.lit(today.replace(day=1))
    month_structs = [
        struct_of(
            month_start=F.add_months(current_month, -months_back),
            tier=REAL_TIME,
            address=folder,
        )
        for folder, months_back in UNDATED_FOLDERS.items()
    ]
    return series.select("series_id", F.inline(F.array(*month_structs)))


def undated_page_path(folders: Mapping[str, str] = TIER_FOLDERS) -> Column:
    """Build the page path for ``tier`` and an undated ``address``, relative to the base URL."""
    return F.concat_ws("/", _tier_folder_name(folders), "address", _page_name())


def month_page_path(folders: Mapping[str, str] = TIER_FOLDERS) -> Column:
    """Build the page path for ``tier`` and ``month_start``, relative to the base URL."""
    return F.concat_ws(
        "/",
        _tier_folder_name(folders),
        format_compact_month("month_start"),
        _page_name(),
    )


def index_page_path(folders: Mapping[str, str] = TIER_FOLDERS) -> Column:
    """Build the path of the index page listing the months of ``tier``, relative to the base URL."""
    return F.concat_ws("/", _tier_folder_name(folders), _page_name())


def with_urls(df: DataFrame, sources: DataFrame, path: Column) -> DataFrame:
    """Add ``url`` by appending ``path`` to the series' ``base_url``; null if that is unknown."""
    url = F.concat(F.rtrim("base_url", F.lit("/")), F.lit("/"), path)
    base_urls = sources.select("series_id", "base_url")
    return df.join(base_urls, "series_id", "left").select(*df.columns, url.alias("url"))


def _tier_folder_name(folders: Mapping[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(folders)), F.lit(list(folders.values())))[
        F.col("tier")
    ]


def _page_name() -> Column:
    return F.lit("index.html")
