"""Queries that plan and run a sync, using the page archive in place of the live publishers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierseries.model import HOUR_KEY
from tierseries.operators import manifest
from tierseries.plans import sync
from tierseries.queries.catalog import update_tier_catalog
from tierseries.queries.requests import MISSING_MONTHS_IN, STALE_MONTHS_IN
from tierseries.queries.snapshot import (
    TODAY,
    create_loaded_warehouse,
    create_empty_warehouse,
)
from tierseries.queries.terms import (
    FEED_CTE,
    LISTINGS_CTE,
    PAGES_CTE,
    READINGS_CTE,
    REQUESTS_CTE,
    build_statement,
)
from tierseries.sources.publishers import ArchivePublisher
from tierseries.sources.tables import Tables
from tierseries.sources.warehouse import Warehouse

_PLAN = f"""
{{plan}}_reasons AS (
  SELECT series_id, month_start, 'missing' AS why FROM ({MISSING_MONTHS_IN})
  UNION ALL SELECT series_id, month_start, 'stale' FROM ({STALE_MONTHS_IN})
  UNION ALL SELECT series_id, DATE '2024-03-01', 'open' FROM valid_requests
            WHERE end_date >= '2024-03-01'),
{{plan}} AS (
  SELECT r.series_id, month_start, bool_or(why = 'missing') AS is_missing,
         bool_or(why = 'stale') AS is_stale, bool_or(why = 'open') AS is_open,
         coalesce(min(i.tier), 'RT') AS tier
  FROM {{plan}}_reasons r
  LEFT JOIN intervals i ON i.series_id = r.series_id AND month_start <= end_month
  WHERE month_start <= '2024-03-01' GROUP BY ALL)
"""
_FIRST_PLAN = _PLAN.format(plan="plan", readings="readings")
_ANSWERS = """
answers AS (
  SELECT * FROM checked_pages QUALIFY row_number()
    OVER (PARTITION BY series_id, month_start, tier ORDER BY fetched_at DESC, fetch_id DESC) = 1),
fetched_hours AS (
  SELECT * FROM page_hours WHERE (closed OR value_nt IS NOT NULL) AND fetch_id IN
    (SELECT fetch_id FROM plan JOIN answers USING (series_id, month_start, tier)))
"""
_SYNCED = """
synced AS (
  SELECT series_id, ts, value_nt, tier
  FROM (FROM hourly_store UNION ALL BY NAME FROM fetched_hours)
  QUALIFY value_nt IS NOT NULL AND row_number() OVER (
    PARTITION BY series_id, ts ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST) = 1)
"""


def _create_archive_publisher(tables: Tables) -> ArchivePublisher:
    return ArchivePublisher(tables.read("index_pages"), tables.read("month_pages"))


def _run_sync(tables: Tables, warehouse: Warehouse, today: date) -> sync.SyncRun:
    return sync.sync(
        tables.read("range_requests"),
        warehouse,
        _create_archive_publisher(tables),
        today,
    )


def refresh_plan(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Build the fetch manifest: every missing, stale or open month, with its tier and URL."""
    tables = Tables(spark, data_dir)
    catalog_df = update_tier_catalog(spark, data_dir)
    months_df = manifest.months_to_refresh(
        tables.valid_requests(), tables.readings(), catalog_df, today
    )
    return manifest.with_urls(
        months_df, tables.read("series_sources"), manifest.month_page_path()
    )


REFRESH_PLAN_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    LISTINGS_CTE,
    _FIRST_PLAN,
    """
SELECT plan.*, rtrim(base_url, '/')
       || CASE tier WHEN 'F' THEN '/final/' WHEN 'P' THEN '/provisional/' ELSE '/realtime/' END
       || strftime(month_start, '%Y%m') || '/index.html' AS url
FROM plan LEFT JOIN series_sources USING (series_id)
""",
)


def sync_range(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Sync the store for the requested ranges and return the requested readings."""
    tables = Tables(spark, data_dir)
    sync_run = _run_sync(tables, create_loaded_warehouse(tables), today)
    return sync_run.readings().select(*HOUR_KEY, "value_nt", "tier")


SYNC_RANGE_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    LISTINGS_CTE,
    PAGES_CTE,
    _FIRST_PLAN,
    _ANSWERS,
    _SYNCED,
    "SELECT * FROM synced SEMI JOIN request_hours USING (series_id, ts)",
)


def sync_cold_start(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Sync into an empty warehouse, loading each requested year in full, and report per year."""
    tables = Tables(spark, data_dir)
    return _run_sync(tables, create_empty_warehouse(tables), today).report()


SYNC_COLD_START_SQL = build_statement(
    "readings AS (SELECT * FROM hourly_store WHERE false)",
    REQUESTS_CTE,
    LISTINGS_CTE,
    PAGES_CTE,
    _FIRST_PLAN,
    _ANSWERS,
    """
SELECT series_id, year(month_start)::INT AS store_year, count(DISTINCT month_start) AS n_planned,
       count(DISTINCT month_start) FILTER (a.fetch_id IS NULL OR reason IS NOT NULL) AS n_rejected,
       count(ts) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts, sum(value_nt) AS value_sum
FROM plan LEFT JOIN answers a USING (series_id, month_start, tier)
LEFT JOIN (FROM fetched_hours WHERE value_nt IS NOT NULL) USING (series_id, month_start)
GROUP BY ALL
""",
)


def sync_rerun_backlog(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Sync, replan from persisted state only, and report why each remaining month is pending."""
    tables = Tables(spark, data_dir)
    warehouse_root = _run_sync(
        tables, create_loaded_warehouse(tables), today
    ).warehouse.root
    plan_df = sync.materialize_refresh_plan(
        tables.valid_requests(), Warehouse(spark, warehouse_root), today
    )
    return sync.explain_backlog(plan_df, _create_archive_publisher(tables), today)


SYNC_RERUN_BACKLOG_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    LISTINGS_CTE,
    PAGES_CTE,
    _FIRST_PLAN,
    _ANSWERS,
    _SYNCED,
    _PLAN.format(plan="second_plan", readings="synced"),
    """
SELECT series_id, month_start, tier,
       CASE WHEN month_start = '2024-03-01' THEN 'open_month' WHEN fetch_id IS NULL THEN 'no_page'
            WHEN reason IS NOT NULL THEN 'bad_page' WHEN is_stale THEN 'still_stale'
            ELSE 'gap' END AS cause
FROM second_plan LEFT JOIN answers USING (series_id, month_start, tier)
""",
)


def nightly_update(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Merge the feed, sync, and report monthly reading counts by source and by change type."""
    tables = Tables(spark, data_dir)
    feed_df = tables.read("hourly_feed")
    requests_df = tables.read("range_requests")
    warehouse = create_loaded_warehouse(tables)
    return sync.run_nightly_update(
        feed_df, requests_df, warehouse, _create_archive_publisher(tables), today
    )


NIGHTLY_UPDATE_SQL = build_statement(
    FEED_CTE,
    """
merged AS (
  FROM (FROM hourly_store UNION ALL BY NAME FROM latest) QUALIFY row_number() OVER (
    PARTITION BY series_id, ts ORDER BY fetched_at DESC NULLS LAST, batch_id NULLS LAST) = 1),
readings AS (FROM merged WHERE value_nt IS NOT NULL)
""",
    REQUESTS_CTE,
    LISTINGS_CTE,
    PAGES_CTE,
    _FIRST_PLAN,
    _ANSWERS,
    """
afterwards AS (
  FROM (FROM merged UNION ALL BY NAME FROM fetched_hours)
  QUALIFY value_nt IS NOT NULL AND row_number() OVER (
    PARTITION BY series_id, ts ORDER BY fetched_at DESC NULLS LAST, fetch_id NULLS LAST) = 1)
""",
    """
SELECT series_id, date_trunc('month', ts)::DATE AS month_start,
       count(n.tier) - count(batch_id) - count(fetch_id) AS n_from_store,
       count(batch_id) AS n_from_feed, count(fetch_id) AS n_from_pages,
       sum(n.value_nt) AS value_sum, count(*) - count(o.tier) AS n_inserted,
       count(*) FILTER (o.value_nt <> n.value_nt OR o.tier <> n.tier) AS n_updated,
       count(*) - count(n.tier) AS n_deleted
FROM (FROM hourly_store WHERE value_nt IS NOT NULL) o FULL JOIN afterwards n USING (series_id, ts)
GROUP BY 1, 2
""",
)
