"""Build and query the tier catalog, which records each series' final and provisional months.

A *catalog* has ``series_id``, ``tier``, ``start_month`` and ``end_month``, with inclusive bounds
and at most one row per series and tier. Real-time is never listed; it covers all remaining months.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column, with_pushdown_barrier
from tierseries.functions.markup import has_table, extract_listed_months
from tierseries.functions.times import (
    month_of,
    format_month,
    months_between,
    parse_month,
)
from tierseries.model import FETCH_ORDER, FINAL, PROVISIONAL, REAL_TIME
from tierseries.operators.pages import deduplicate_fetches
from tierseries.operators.series import keep_last
from tierseries.sizing import prepare_join_lookup

CATALOG_KEY = ("series_id", "tier")
CATALOG_HEADER = "datatype,starttime,endtime"
CATALOG_COLUMNS = (*CATALOG_KEY, "start_month", "end_month")


def parse_index_pages(index_pages: DataFrame) -> DataFrame:
    """Add each page's ``months``, and a ``reason`` if the fetch failed or the page has no table.

    ``html`` is retained only for pages with a ``reason``.
    """
    reason = F.when(F.isnotnull("fetch_error"), "fetch_failed").when(
        ~has_table("html"), "no_table"
    )
    months = F.when(F.isnull("fetch_error"), extract_listed_months("html"))
    parsed = index_pages.withColumns(
        {"months": with_pushdown_barrier(months), "reason": reason}
    )
    return parsed.withColumn("html", F.when(F.isnotnull("reason"), F.col("html")))


def extract_listings(index_pages: DataFrame) -> DataFrame:
    """Return the index pages that list at least one month, with their ``months`` array."""
    return (
        index_pages.filter(F.isnull("fetch_error"))
        .select(
            *CATALOG_KEY,
            *FETCH_ORDER,
            with_pushdown_barrier(extract_listed_months("html")).alias("months"),
        )
        .filter(F.size("months") > 0)
    )


def published_months(index_pages: DataFrame) -> DataFrame:
    """Return one row per index page and listed month."""
    return deduplicate_fetches(extract_listings(index_pages)).select(
        "fetch_id", *CATALOG_KEY, F.explode("months").alias("month_start")
    )


def get_latest_listings(index_pages: DataFrame) -> DataFrame:
    """Return the latest listing per series and tier, ignoring failed and empty pages."""
    return keep_last(extract_listings(index_pages), CATALOG_KEY, FETCH_ORDER)


def build_tier_catalog(index_pages: DataFrame) -> DataFrame:
    """Build the catalog from the publishers' latest listings."""
    return listings_to_intervals(
        extract_listings(index_pages.filter(F.col("tier") != REAL_TIME))
    )


def listings_to_intervals(listings: DataFrame) -> DataFrame:
    """Build the catalog from final and provisional index pages with ``months`` already parsed."""
    return keep_last(
        listings.filter(F.size("months") > 0), CATALOG_KEY, FETCH_ORDER
    ).select(
        *CATALOG_KEY,
        F.array_min("months").alias("start_month"),
        F.array_max("months").alias("end_month"),
    )


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Format a catalog as the string columns used in catalog files."""
    return catalog.select(
        "series_id",
        F.col("tier").alias("datatype"),
        format_month("start_month").alias("starttime"),
        format_month("end_month").alias("endtime"),
    )


def render_catalog_files(catalog: DataFrame) -> DataFrame:
    """Render one CSV ``file_text`` per series, omitting the series column and listing final first."""
    lines = F.sort_array(F.collect_list(F.concat_ws(",", *CATALOG_HEADER.split(","))))
    text = F.concat_ws("\n", F.lit(CATALOG_HEADER), lines, F.lit(""))
    return catalog_entries(catalog).groupBy("series_id").agg(text.alias("file_text"))


def parse_catalog(entries: DataFrame) -> DataFrame:
    """Parse catalog file entries into typed columns, with ``status`` ok, bad_month or reversed."""
    status = (
        F.when(F.isnull("start_month") | F.isnull("end_month"), "bad_month")
        .when(F.col("start_month") > F.col("end_month"), "reversed")
        .otherwise("ok")
    )
    n_months = F.when(
        F.col("status") == "ok", months_between("start_month", "end_month") + 1
    )
    parsed = entries.select(
        "series_id",
        F.col("datatype").alias("tier"),
        parse_month("starttime").alias("start_month"),
        parse_month("endtime").alias("end_month"),
    )
    return parsed.withColumn("status", status).withColumn("n_months", n_months)


def parse_valid_catalog(entries: DataFrame) -> DataFrame:
    """Parse catalog file entries into a catalog, dropping invalid ones."""
    return (
        parse_catalog(entries).filter(F.col("status") == "ok").select(*CATALOG_COLUMNS)
    )


def merge_catalogs(saved: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the saved catalog by series and tier."""
    combined = saved.withColumn("is_fresh", F.lit(False)).unionByName(
        updates.withColumn("is_fresh", F.lit(True))
    )
    return keep_last(combined, CATALOG_KEY, ["is_fresh"]).select(*CATALOG_COLUMNS)


def catalog_drift(saved: DataFrame, published: DataFrame) -> DataFrame:
    """Full-outer-join two catalogs and classify ``drift`` as new, unlisted, same or moved."""

    def prefix_bounds(catalog: DataFrame, prefix: str) -> DataFrame:
        renames = {"start_month": f"{prefix}_start", "end_month": f"{prefix}_end"}
        return catalog.withColumnsRenamed(renames)

    same_start = F.col("saved_start") == F.col("published_start")
    same_end = F.col("saved_end") == F.col("published_end")
    drift = (
        F.when(F.isnull("saved_start"), "new")
        .when(F.isnull("published_start"), "unlisted")
        .when(same_start & same_end, "same")
        .otherwise("moved")
    )
    joined = prefix_bounds(saved, "saved").join(
        prefix_bounds(published, "published"), list(CATALOG_KEY), "full"
    )
    return joined.withColumn("drift", drift)


def pivot_tier_bounds(catalog: DataFrame) -> DataFrame:
    """Pivot the catalog to one row per series, so that month lookups can use an equi-join."""

    def tier_bound(tier: str, bound_col: str) -> Column:
        return F.max(F.when(F.col("tier") == tier, F.col(bound_col)))

    return catalog.groupBy("series_id").agg(
        tier_bound(FINAL, "start_month").alias("final_start"),
        tier_bound(FINAL, "end_month").alias("final_end"),
        tier_bound(PROVISIONAL, "start_month").alias("provisional_start"),
        tier_bound(PROVISIONAL, "end_month").alias("provisional_end"),
    )


def expected_tier(month: ColumnOrName) -> Column:
    """Return the tier a month should be stored in, or null if it is outside the catalog's bounds.

    Requires the columns from :func:`pivot_tier_bounds`.
    """
    month = as_column(month)
    return F.when(month.between(F.col("final_start"), F.col("final_end")), FINAL).when(
        month.between(F.col("provisional_start"), F.col("provisional_end")), PROVISIONAL
    )


def tier_to_fetch(month: ColumnOrName) -> Column:
    """Return the highest tier published through ``month``, falling back to real-time.

    Requires the columns from :func:`pivot_tier_bounds`.
    """
    month = as_column(month)
    return (
        F.when(month <= F.col("final_end"), FINAL)
        .when(month <= F.col("provisional_end"), PROVISIONAL)
        .otherwise(REAL_TIME)
    )


def find_tier_mismatches(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return readings whose tier differs from the catalog's, including those in a higher tier."""
    return (
        readings.join(prepare_join_lookup(pivot_tier_bounds(catalog)), "series_id")
        .withColumn("expected_tier", expected_tier(month_of("ts")))
        .filter(F.col("tier") != F.col("expected_tier"))
        .select("series_id", "ts", "value_nt", "tier", "expected_tier")
    )
