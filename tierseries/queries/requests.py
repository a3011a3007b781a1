"""Queries on the requested date ranges and their coverage in the store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierseries.operators import charts, coverage, requests
from tierseries.queries.catalog import update_tier_catalog
from tierseries.queries.snapshot import TODAY
from tierseries.queries.terms import (
    LISTINGS_CTE,
    READINGS_CTE,
    REQUESTS_CTE,
    build_statement,
)
from tierseries.sources.tables import Tables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each range request with its parsed dates, validation status and length in hours."""
    validated = requests.validate_requests(
        Tables(spark, data_dir).read("range_requests")
    )
    return validated.select(
        "request_id", "series_id", "start_date", "end_date", "status", "n_hours"
    )


VALIDATE_REQUESTS_SQL = build_statement(
    REQUESTS_CTE,
    """
SELECT request_id, series_id, start_date, end_date,
       CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
            WHEN start_date > end_date THEN 'reversed' ELSE 'ok' END AS status,
       if(status = 'ok', 24 * (end_date - start_date + 1), NULL) AS n_hours
FROM dated_requests
""",
)


def request_calendar(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Explode each valid request into one row per month, with calendar attributes."""
    return requests.build_request_calendar(
        Tables(spark, data_dir).valid_requests(), today
    )


REQUEST_CALENDAR_SQL = build_statement(
    REQUESTS_CTE,
    """
SELECT request_id, month_start, strftime(month_start, '%Y-%m') AS month_key,
       year(month_start)::INT AS calendar_year, day(last_day(month_start))::INT AS days_in_month,
       month_start - 1 AS prev_month_end, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS n_hours,
       CASE WHEN month_start < '2024-03-01' THEN 'closed'
            WHEN month_start = '2024-03-01' THEN 'open' ELSE 'future' END AS month_state
FROM request_hours GROUP BY request_id, month_start
""",
)


def merge_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each series' overlapping or adjacent requests into disjoint date ranges."""
    return requests.merge_ranges(Tables(spark, data_dir).valid_requests())


MERGE_REQUEST_RANGES_SQL = build_statement(
    REQUESTS_CTE,
    """
islands AS (
  SELECT *, ts::DATE - dense_rank() OVER (PARTITION BY series_id ORDER BY ts::DATE)::INT AS island
  FROM request_hours)
""",
    """
SELECT series_id, min(ts)::DATE AS start_date, max(ts)::DATE AS end_date,
       count(DISTINCT ts::DATE) AS n_days, count(DISTINCT request_id) AS n_requests
FROM islands GROUP BY series_id, island
""",
)


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested hours that have no stored reading."""
    tables = Tables(spark, data_dir)
    return coverage.find_missing_hours(
        tables.valid_requests(), tables.read("hourly_store")
    )


MISSING_HOURS_SQL = build_statement(
    REQUESTS_CTE,
    """
SELECT DISTINCT series_id, ts, tier IS NOT NULL AS was_deleted
FROM request_hours LEFT JOIN hourly_store USING (series_id, ts) WHERE value_nt IS NULL
""",
)


def absent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested years with no stored readings, which a sync backfills in full."""
    tables = Tables(spark, data_dir)
    return coverage.find_missing_years(tables.valid_requests(), tables.readings())


ABSENT_YEARS_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    """
SELECT series_id, year(ts)::INT AS store_year, count(DISTINCT request_id) AS n_requests
FROM request_hours h ANTI JOIN readings r ON r.series_id = h.series_id AND year(r.ts) = year(h.ts)
GROUP BY ALL
""",
)


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's months with missing hours, including all months of any missing year."""
    tables = Tables(spark, data_dir)
    return coverage.missing_months(tables.valid_requests(), tables.readings())


MISSING_MONTHS_IN = """
SELECT request_id, series_id, month_start,
       count(ts) AS n_missing, count(*) > count(ts) AS year_absent
FROM (SELECT request_id, series_id, month_start, ts
      FROM request_hours ANTI JOIN {readings} USING (series_id, ts)
      UNION ALL
      SELECT request_id, series_id, make_date(y, unnest(range(1, 13)), 1), NULL
      FROM (SELECT DISTINCT request_id, series_id, year(ts) AS y FROM request_hours)
      ANTI JOIN (SELECT series_id, year(ts) AS y FROM {readings}) USING (series_id, y))
GROUP BY ALL
"""
MISSING_MONTHS_SQL = build_statement(
    READINGS_CTE, REQUESTS_CTE, MISSING_MONTHS_IN.format(readings="readings")
)


def stale_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog, then find requested months with readings not in the expected tier."""
    tables = Tables(spark, data_dir)
    catalog = update_tier_catalog(spark, data_dir)
    return coverage.stale_months(tables.valid_requests(), tables.readings(), catalog)


STALE_MONTHS_IN = """
SELECT request_id, series_id, month_start, expected_tier, count(*) AS n_stale
FROM (SELECT request_id, series_id, month_start, min(tier) AS expected_tier
      FROM request_hours JOIN intervals USING (series_id)
      WHERE month_start BETWEEN start_month AND end_month GROUP BY ALL)
JOIN (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM {readings})
  USING (series_id, month_start)
WHERE tier <> expected_tier GROUP BY ALL
"""
STALE_MONTHS_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    LISTINGS_CTE,
    STALE_MONTHS_IN.format(readings="readings"),
)


def chart_requested_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart data for each requested range, using only stored readings."""
    tables = Tables(spark, data_dir)
    return charts.build_range_chart(tables.valid_requests(), tables.readings())


CHART_REQUESTED_RANGES_SQL = build_statement(
    READINGS_CTE,
    REQUESTS_CTE,
    """
SELECT request_id, series_id, ts, value_nt, value_nt < -50 AS below_threshold,
       min(ts) OVER (PARTITION BY request_id) AS axis_start,
       max(ts) OVER (PARTITION BY request_id) AS axis_end
FROM request_hours JOIN readings USING (series_id, ts)
""",
)
