"""Queries on the hourly feed and its revisions."""

from pyspark.sql import DataFrame, SparkSession

from tierseries.operators import feed, revisions, summaries
from tierseries.plans.maintenance import merge_feed
from tierseries.queries.snapshot import create_loaded_warehouse
from tierseries.queries.terms import (
    FEED_CTE,
    READINGS_CTE,
    REQUESTS_CTE,
    build_statement,
)
from tierseries.sources.tables import Tables

_MERGED = """
merged AS (
  SELECT series_id, ts, value_nt, tier, fetched_at
  FROM (FROM hourly_store UNION ALL BY NAME FROM deliveries)
  QUALIFY value_nt IS NOT NULL AND row_number() OVER (
    PARTITION BY series_id, ts ORDER BY fetched_at DESC NULLS LAST, batch_id DESC NULLS LAST) = 1)
"""


def _read_hourly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("hourly_feed")


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the yearly store and return the stored readings."""
    store = create_loaded_warehouse(Tables(spark, data_dir)).store
    merge_feed(_read_hourly_feed(spark, data_dir), store)
    return store.readings()


UPSERT_READINGS_SQL = build_statement(FEED_CTE, _MERGED, "SELECT * FROM merged")


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes that result from merging the feed."""
    tables = Tables(spark, data_dir)
    return feed.build_change_log(
        tables.read("hourly_store"), tables.read("hourly_feed")
    )


UPSERT_CHANGE_LOG_SQL = build_statement(
    READINGS_CTE,
    FEED_CTE,
    _MERGED,
    """
SELECT series_id, ts,
       CASE WHEN o.tier IS NULL THEN 'insert' WHEN n.tier IS NULL THEN 'delete'
            WHEN o.value_nt <> n.value_nt OR o.tier <> n.tier THEN 'update' END AS change_kind,
       o.value_nt AS old_value, o.tier AS old_tier, n.value_nt AS new_value, n.tier AS new_tier
FROM readings o FULL JOIN merged n USING (series_id, ts) WHERE change_kind IS NOT NULL
""",
)


def touched_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed and store counts for each series and year that a feed merge would affect."""
    tables = Tables(spark, data_dir)
    return feed.summarize_affected_years(tables.read("hourly_feed"), tables.readings())


TOUCHED_YEARS_SQL = build_statement(
    READINGS_CTE,
    FEED_CTE,
    """
SELECT series_id, year(ts)::INT AS store_year, count(DISTINCT month(f.ts)) AS n_months,
       count(f.ts) AS n_hours, count(r.ts) AS n_stored, count(*) FILTER (f.ts = r.ts) AS n_overlap
FROM latest f FULL JOIN readings r USING (series_id, ts)
GROUP BY 1, 2 HAVING n_hours > 0
""",
)


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed record for each series and hour, regardless of tier."""
    return revisions.latest_readings(_read_hourly_feed(spark, data_dir))


LATEST_READINGS_SQL = build_statement(
    FEED_CTE,
    "counts AS (SELECT series_id, ts, count(*) AS n_versions FROM deliveries GROUP BY ALL)",
    """
SELECT series_id, ts, value_nt, tier, fetched_at, batch_id, n_versions
FROM latest JOIN counts USING (series_id, ts)
""",
)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an hourly reading with its validity interval (SCD Type 2)."""
    return revisions.revision_history(_read_hourly_feed(spark, data_dir))


REVISION_HISTORY_SQL = build_statement(
    FEED_CTE,
    """
untied AS (
  FROM deliveries QUALIFY batch_id = max(batch_id) OVER (PARTITION BY series_id, ts, fetched_at)),
changes AS (
  FROM untied WINDOW w AS (PARTITION BY series_id, ts ORDER BY fetched_at)
  QUALIFY value_nt IS DISTINCT FROM lag(value_nt) OVER w OR tier IS DISTINCT FROM lag(tier) OVER w)
""",
    """
SELECT series_id, ts, (row_number() OVER w)::INT AS version_no, value_nt, tier,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY series_id, ts ORDER BY fetched_at)
""",
)


def readings_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time readings for each request, as of its request time."""
    tables = Tables(spark, data_dir)
    return revisions.readings_as_known(
        tables.valid_requests(), tables.read("hourly_feed")
    )


READINGS_AS_KNOWN_SQL = build_statement(
    REQUESTS_CTE,
    FEED_CTE,
    """
SELECT request_id, series_id, ts, d.value_nt, d.tier, d.fetched_at,
       d.value_nt IS DISTINCT FROM l.value_nt AS revised_since
FROM request_hours JOIN deliveries d USING (series_id, ts) JOIN latest l USING (series_id, ts)
WHERE d.fetched_at <= requested_at
QUALIFY d.value_nt IS NOT NULL AND row_number()
  OVER (PARTITION BY request_id, ts ORDER BY d.fetched_at DESC, d.batch_id DESC) = 1
""",
)


def tier_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value changes between the real-time, provisional and final tiers."""
    return revisions.tier_revision_stats(_read_hourly_feed(spark, data_dir))


TIER_REVISION_STATS_SQL = build_statement(
    FEED_CTE,
    """
SELECT series_id, a.tier AS from_tier, b.tier AS to_tier, count(*) AS n_hours,
       avg(b.value_nt - a.value_nt) AS mean_change,
       sqrt(avg((b.value_nt - a.value_nt) ** 2)) AS rms_change,
       max(abs(b.value_nt - a.value_nt)) AS max_abs_change,
       count(*) FILTER ((a.value_nt < -50) <> (b.value_nt < -50)) AS n_crossed
FROM latest_by_tier a JOIN latest_by_tier b USING (series_id, ts)
WHERE b.tier < a.tier GROUP BY ALL
""",
)


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving batches that would overwrite newer data if applied in arrival order."""
    return revisions.late_batches(_read_hourly_feed(spark, data_dir))


LATE_BATCHES_SQL = build_statement(
    FEED_CTE,
    """
lateness AS (
  SELECT d.series_id, d.batch_id, d.ts, floor(epoch(max(e.fetched_at - d.fetched_at))) AS seconds
  FROM deliveries d LEFT JOIN deliveries e ON e.series_id = d.series_id AND e.ts = d.ts
    AND e.batch_id < d.batch_id AND e.fetched_at > d.fetched_at
  GROUP BY ALL)
""",
    """
SELECT series_id, batch_id, count(*) AS n_hours, count(seconds) AS n_overtaken,
       max(seconds)::BIGINT AS max_late_seconds
FROM lateness GROUP BY series_id, batch_id HAVING n_overtaken > 0
""",
)


def distinct_hours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct series-hour count to show how much of it is refetched data."""
    return summaries.estimate_distinct_hours(_read_hourly_feed(spark, data_dir))
