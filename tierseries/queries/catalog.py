"""Queries on the publishers' index pages and the tier catalog."""

from pyspark.sql import DataFrame, SparkSession

from tierseries.operators import catalog
from tierseries.plans.sync import save_catalog
from tierseries.queries.terms import (
    LISTINGS_CTE,
    READINGS_CTE,
    SAVED_CATALOG_CTE,
    build_statement,
)
from tierseries.scratch import new_scratch_path
from tierseries.sources.catalog_file import CatalogFile
from tierseries.sources.tables import Tables


def published_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months listed on each index page."""
    return catalog.published_months(Tables(spark, data_dir).read("index_pages"))


PUBLISHED_MONTHS_SQL = build_statement(
    LISTINGS_CTE, "SELECT fetch_id, series_id, tier, month_start FROM listed"
)


def update_tier_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final and provisional intervals listed on the index pages and read them back."""
    catalog_file = CatalogFile(spark, new_scratch_path(spark, "catalog"))
    published_catalog = catalog.build_tier_catalog(
        Tables(spark, data_dir).read("index_pages")
    )
    return save_catalog(catalog_file, published_catalog, keep_unlisted=False)


UPDATE_TIER_CATALOG_SQL = build_statement(LISTINGS_CTE, "SELECT * FROM intervals")


def read_tier_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved catalog text into typed intervals, flagging invalid entries."""
    catalog_file = CatalogFile(spark, new_scratch_path(spark, "catalog"))
    catalog_file.write_entries(Tables(spark, data_dir).read("tier_catalog"))
    return catalog.parse_catalog(catalog_file.read_entries())


READ_TIER_CATALOG_SQL = build_statement(
    SAVED_CATALOG_CTE,
    """
SELECT *, CASE WHEN start_month <= end_month THEN 'ok' WHEN start_month > end_month THEN 'reversed'
               ELSE 'bad_month' END AS status,
       if(status = 'ok', date_diff('month', start_month, end_month) + 1, NULL)::INT AS n_months
FROM catalog_entries
""",
)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved catalog with the publishers' current listings."""
    tables = Tables(spark, data_dir)
    saved_catalog = catalog.parse_valid_catalog(tables.read("tier_catalog"))
    return catalog.catalog_drift(
        saved_catalog, catalog.build_tier_catalog(tables.read("index_pages"))
    )


CATALOG_DRIFT_SQL = build_statement(
    SAVED_CATALOG_CTE,
    LISTINGS_CTE,
    """
SELECT series_id, tier, s.start_month AS saved_start, s.end_month AS saved_end,
       p.start_month AS published_start, p.end_month AS published_end,
       CASE WHEN saved_start IS NULL THEN 'new' WHEN published_start IS NULL THEN 'unlisted'
            WHEN saved_start = published_start AND saved_end = published_end THEN 'same'
            ELSE 'moved' END AS drift
FROM saved_intervals s FULL JOIN intervals p USING (series_id, tier)
""",
)


def tier_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings whose tier differs from the expected tier in the saved catalog."""
    tables = Tables(spark, data_dir)
    saved_catalog = catalog.parse_valid_catalog(tables.read("tier_catalog"))
    return catalog.find_tier_mismatches(tables.readings(), saved_catalog)


TIER_MISMATCH_ROWS_SQL = build_statement(
    READINGS_CTE,
    SAVED_CATALOG_CTE,
    """
SELECT series_id, ts, value_nt, r.tier, min(c.tier) AS expected_tier
FROM readings r JOIN saved_intervals c USING (series_id)
WHERE date_trunc('month', ts) BETWEEN start_month AND end_month
GROUP BY series_id, ts, value_nt, r.tier HAVING expected_tier <> r.tier
""",
)
