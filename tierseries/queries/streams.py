"""Streaming queries, backfilled from the archived tables in batches with restarts in between."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierseries.queries.snapshot import (
    NOW,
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
from tierseries.sources.tables import Tables
from tierseries.streaming.backfill import backfill
from tierseries.streaming.feed_views import (
    DailySummary,
    FeedView,
    StormCatalog,
    ThresholdAlerts,
)
from tierseries.streaming.monitors import FetchHealth, SeriesFreshness
from tierseries.streaming.refresh import StoreRefresh
from tierseries.streaming.store_lookups import RequestResults, TierPromotions


def _backfill_feed_view(
    spark: SparkSession, data_dir: str, view_cls: type[FeedView]
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return backfill(view_cls(create_empty_warehouse(tables)), tables, "hourly_feed")


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of month pages, including late arrivals, and return the updated store."""
    tables = Tables(spark, data_dir)
    return backfill(
        StoreRefresh(create_loaded_warehouse(tables)), tables, "month_pages"
    )


STREAM_REFRESH_SQL = build_statement(
    PAGES_CTE,
    """
SELECT series_id, ts, value_nt, tier, fetched_at
FROM (FROM hourly_store UNION ALL BY NAME FROM page_hours WHERE closed OR value_nt IS NOT NULL)
QUALIFY value_nt IS NOT NULL AND row_number() OVER (
  PARTITION BY series_id, ts ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST) = 1
""",
)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily aggregates per series as readings are inserted, updated and deleted."""
    return _backfill_feed_view(spark, data_dir, DailySummary)


STREAM_DAILY_SUMMARY_SQL = build_statement(
    FEED_CTE,
    """
SELECT series_id, ts::DATE AS obs_date, count(*) AS n_readings, avg(value_nt) AS mean_nt,
       min(value_nt) AS min_nt, max(value_nt) AS max_nt,
       count(*) FILTER (value_nt < -50) AS hours_below
FROM latest WHERE value_nt IS NOT NULL GROUP BY ALL
""",
)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per hour reported below -50 nT, flagged if later revised or withdrawn."""
    return _backfill_feed_view(spark, data_dir, ThresholdAlerts)


STREAM_THRESHOLD_ALERTS_SQL = build_statement(
    FEED_CTE,
    """
SELECT series_id, ts, d.fetched_at AS first_reported_at, d.value_nt AS first_value_nt,
       l.value_nt AS current_nt,
       CASE WHEN current_nt < -50 THEN 'standing' WHEN current_nt >= -50 THEN 'revised'
            ELSE 'withdrawn' END AS status
FROM deliveries d JOIN latest l USING (series_id, ts) WHERE d.value_nt < -50
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY d.fetched_at, d.batch_id) = 1
""",
)


def stream_storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a storm catalog in which revisions can extend, split, merge or remove storms."""
    return _backfill_feed_view(spark, data_dir, StormCatalog)


STREAM_STORM_EPISODES_SQL = build_statement(
    FEED_CTE,
    """
storms AS (
  SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
         min(value_nt) AS min_nt
  FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY ts)) AS island
        FROM latest WHERE value_nt < -50)
  GROUP BY series_id, island)
""",
    """
SELECT s.*, l.value_nt IS NOT NULL AS ended
FROM storms s LEFT JOIN latest l ON l.series_id = s.series_id AND l.ts = end_ts + INTERVAL 1 HOUR
""",
)


def stream_tier_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months promoted to provisional or final, with counts of readings in a lower tier."""
    tables = Tables(spark, data_dir)
    job = TierPromotions(create_empty_warehouse(tables), tables.readings())
    return backfill(job, tables, "index_pages")


STREAM_TIER_PROMOTIONS_SQL = build_statement(
    READINGS_CTE,
    LISTINGS_CTE,
    """
promotions AS (
  SELECT series_id, month_start, min(tier) AS best_tier,
         first(fetched_at ORDER BY tier, fetched_at) AS first_listed_at
  FROM listed WHERE tier <> 'RT' GROUP BY ALL)
""",
    """
SELECT p.*, count(*) FILTER (r.tier > best_tier) AS n_behind
FROM promotions p
LEFT JOIN readings r ON r.series_id = p.series_id AND date_trunc('month', ts) = month_start
GROUP BY ALL
""",
)


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of range requests from the store and return the result of each."""
    tables = Tables(spark, data_dir)
    job = RequestResults(create_empty_warehouse(tables), tables.readings())
    return backfill(job, tables, "range_requests")


STREAM_REQUEST_ANSWERS_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    """
served AS (
  SELECT request_id, count(*) AS n_hours, count(value_nt) AS n_readings, min(value_nt) AS min_nt,
         count(*) FILTER (value_nt < -50) AS hours_below
  FROM request_hours LEFT JOIN readings USING (series_id, ts) GROUP BY ALL)
""",
    """
SELECT request_id, series_id,
       CASE WHEN n_hours IS NULL THEN 'invalid' WHEN n_readings = 0 THEN 'empty'
            WHEN n_readings = n_hours THEN 'complete' ELSE 'partial' END AS status,
       n_hours, n_readings, min_nt, hours_below
FROM dated_requests LEFT JOIN served USING (request_id)
""",
)


def stream_series_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the latest published hour and the consecutive fetch failures for each series."""
    tables = Tables(spark, data_dir)
    job = SeriesFreshness(create_empty_warehouse(tables), now)
    return backfill(job, tables, "month_pages")


STREAM_SERIES_FRESHNESS_SQL = build_statement(
    PAGES_CTE,
    """
newest AS (
  SELECT series_id, max(ts) AS newest_ts FROM page_hours WHERE value_nt IS NOT NULL GROUP BY ALL),
fetches AS (
  SELECT series_id, fetched_at, bool_and(reason IS NOT NULL)
    OVER (PARTITION BY series_id ORDER BY fetched_at DESC, fetch_id DESC) AS failing_since
  FROM checked_pages)
""",
    """
SELECT series_id, count(*) AS n_fetches, max(fetched_at) AS last_fetch_at, newest_ts,
       date_diff('hour', newest_ts, TIMESTAMP '2024-03-20 11:00:00') AS hours_behind,
       count(*) FILTER (failing_since) AS failures_in_a_row
FROM fetches LEFT JOIN newest USING (series_id) GROUP BY ALL
""",
)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch volume and failures by publisher host and day."""
    tables = Tables(spark, data_dir)
    job = FetchHealth(create_empty_warehouse(tables))
    return backfill(job, tables, "month_pages", "index_pages")


STREAM_FETCH_HEALTH_SQL = """
SELECT lower(regexp_extract(url, '://([^/]*)', 1)) AS host, fetched_at::DATE AS fetch_date,
       count(month_start) AS n_month_fetches, count(*) - count(month_start) AS n_index_fetches,
       count(fetch_error) AS n_failed, coalesce(sum(strlen(html)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM month_pages UNION ALL BY NAME SELECT DISTINCT * FROM index_pages)
GROUP BY ALL
"""
