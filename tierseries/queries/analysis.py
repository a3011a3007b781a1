"""Analytical queries over the stored readings: summaries, storms and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierseries.operators import charts, quality, storms, summaries
from tierseries.queries.snapshot import NOW
from tierseries.queries.terms import READINGS_CTE, build_statement
from tierseries.sources.tables import Tables

_STORMS = """
storms AS (
  SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
         min(value_nt) AS min_nt, first(ts ORDER BY value_nt, ts) AS peak_ts,
         bool_and(tier = 'F') AS all_final
  FROM (SELECT *, ts - to_hours(row_number() OVER (PARTITION BY series_id ORDER BY ts)) AS island
        FROM readings WHERE value_nt < -50)
  GROUP BY series_id, island)
"""


def series_extent(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return each series' first and last stored hour, its coverage and its lag behind ``now``."""
    tables = Tables(spark, data_dir)
    return summaries.series_extent(
        tables.read("hourly_store"), tables.read("series_sources"), now
    )


SERIES_EXTENT_SQL = build_statement(
    READINGS_CTE,
    """
SELECT series_id, series_name, min(ts) AS first_ts, max(ts) AS last_ts, count(ts) AS n_readings,
       arg_max(value_nt, ts) AS last_value_nt,
       n_readings / (date_diff('hour', first_ts, last_ts) + 1) AS coverage,
       date_diff('hour', last_ts, TIMESTAMP '2024-03-20 11:00:00') AS hours_behind
FROM series_sources FULL JOIN (SELECT DISTINCT series_id FROM hourly_store) USING (series_id)
LEFT JOIN readings USING (series_id) GROUP BY 1, 2
""",
)


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to calendar months, with coverage and storm hours."""
    return summaries.monthly_means(Tables(spark, data_dir).readings())


MONTHLY_MEANS_SQL = build_statement(
    READINGS_CTE,
    """
months AS (
  SELECT series_id, unnest(
    generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH))::DATE AS month_start
  FROM readings GROUP BY series_id)
""",
    """
SELECT m.series_id, month_start, count(ts) AS n_readings,
       n_readings / (24 * day(last_day(month_start))) AS coverage, avg(value_nt) AS mean_nt,
       min(value_nt) AS min_nt, max(value_nt) AS max_nt,
       count(*) FILTER (value_nt < -50) AS hours_below
FROM months m
LEFT JOIN readings r ON r.series_id = m.series_id AND date_trunc('month', ts) = month_start
GROUP BY 1, 2
""",
)


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its trailing 24-hour statistics and hour-over-hour change."""
    return summaries.rolling_day_stats(Tables(spark, data_dir).readings())


ROLLING_DAY_STATS_SQL = build_statement(
    READINGS_CTE,
    """
SELECT series_id, ts, value_nt, count(*) OVER one_day AS n_24h,
       avg(value_nt) OVER one_day AS mean_24h, min(value_nt) OVER one_day AS min_24h,
       value_nt - min(value_nt) OVER hour_before AS change_1h
FROM readings
WINDOW one_day AS (PARTITION BY series_id ORDER BY ts RANGE INTERVAL 23 HOURS PRECEDING),
       hour_before AS (PARTITION BY series_id ORDER BY ts
                       RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
""",
)


def cross_series_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all series by hour, to distinguish widespread storms from local ones."""
    return summaries.cross_series_hourly(Tables(spark, data_dir).readings())


CROSS_SERIES_HOURLY_SQL = build_statement(
    READINGS_CTE,
    """
SELECT ts, count(*) AS n_series, avg(value_nt) AS mean_nt, median(value_nt) AS median_nt,
       min(value_nt) AS min_nt, first(series_id ORDER BY value_nt, series_id) AS lowest_series_id,
       avg((value_nt < -50)::INT) AS share_below
FROM readings GROUP BY ts
""",
)


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per year and tier, including the lower tail where storms fall."""
    return summaries.value_quantiles(Tables(spark, data_dir).readings())


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to at most 1,200 chart columns, preserving peaks."""
    return charts.downsample(Tables(spark, data_dir).readings())


CHART_DOWNSAMPLE_SQL = build_statement(
    READINGS_CTE,
    """
placed AS (
  SELECT *, 1200 * date_diff('hour', min(ts) OVER w, ts)
            // (date_diff('hour', min(ts) OVER w, max(ts) OVER w) + 1) AS column_no
  FROM readings WINDOW w AS (PARTITION BY series_id))
""",
    """
SELECT series_id, column_no::INT AS column_no, count(*) AS n_readings, min(ts) AS first_ts,
       max(ts) AS last_ts, arg_min(value_nt, ts) AS first_nt, arg_max(value_nt, ts) AS last_nt,
       min(value_nt) AS min_nt, max(value_nt) AS max_nt
FROM placed GROUP BY ALL
""",
)


def storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per storm: a run of consecutive hours in which a series is below -50 nT."""
    return storms.storm_episodes(Tables(spark, data_dir).readings())


STORM_EPISODES_SQL = build_statement(READINGS_CTE, _STORMS, "SELECT * FROM storms")


def deepest_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten storms with the lowest minimum in each year, across all series."""
    return storms.deepest_storms(storm_episodes(spark, data_dir))


DEEPEST_STORMS_SQL = build_statement(
    READINGS_CTE,
    _STORMS,
    """
SELECT year(start_ts)::INT AS storm_year, (row_number() OVER by_depth)::INT AS storm_rank,
       series_id, start_ts, n_hours, min_nt
FROM storms
WINDOW by_depth AS (PARTITION BY year(start_ts) ORDER BY min_nt, n_hours DESC, start_ts, series_id)
QUALIFY storm_rank <= 10
""",
)


def storm_mean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' mean profile from one day before storm onset to three days after."""
    return storms.storm_mean_profile(Tables(spark, data_dir).readings())


STORM_MEAN_PROFILE_SQL = build_statement(
    READINGS_CTE,
    """
onsets AS (
  SELECT series_id, ts AS onset_ts FROM readings WHERE value_nt < -50
  QUALIFY count(*) OVER (PARTITION BY series_id ORDER BY ts RANGE INTERVAL 24 HOURS PRECEDING) = 1),
around AS (
  SELECT *, onset_ts + to_hours(offset_hours) AS ts
  FROM (SELECT *, unnest(range(-24, 73))::INT AS offset_hours FROM onsets))
""",
    """
SELECT series_id, offset_hours, count(*) AS n_onsets, avg(value_nt) AS mean_nt,
       min(value_nt) AS min_nt
FROM around JOIN readings USING (series_id, ts) GROUP BY ALL
""",
)


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' gaps as runs of consecutive missing hours."""
    return quality.gap_runs(Tables(spark, data_dir).read("hourly_store"))


GAP_RUNS_SQL = build_statement(
    READINGS_CTE,
    """
gaps AS (
  SELECT series_id, ts + INTERVAL 1 HOUR AS gap_start,
         lead(ts) OVER (PARTITION BY series_id ORDER BY ts) - INTERVAL 1 HOUR AS gap_end
  FROM readings QUALIFY gap_start <= gap_end)
""",
    """
SELECT g.*, date_diff('hour', gap_start, gap_end) + 1 AS n_hours, count(d.ts) AS n_deleted
FROM gaps g LEFT JOIN (FROM hourly_store WHERE value_nt IS NULL) d
  ON d.series_id = g.series_id AND d.ts BETWEEN gap_start AND gap_end
GROUP BY ALL
""",
)


def stored_tier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' runs of consecutive final, provisional or real-time readings."""
    return quality.find_tier_runs(Tables(spark, data_dir).readings())


STORED_TIER_RUNS_SQL = build_statement(
    READINGS_CTE,
    """
SELECT series_id, min(ts) AS run_start, max(ts) AS run_end, tier, count(*) AS n_readings
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts)
                - row_number() OVER (PARTITION BY series_id, tier ORDER BY ts) AS island
      FROM readings)
GROUP BY series_id, tier, island
""",
)


def suspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated spikes and stuck values in the store."""
    return quality.suspect_readings(Tables(spark, data_dir).readings())


SUSPECT_READINGS_SQL = build_statement(
    READINGS_CTE,
    """
islands AS (
  SELECT *,
         ts - to_hours(row_number() OVER (PARTITION BY series_id, value_nt ORDER BY ts)) AS island
  FROM readings)
""",
    """
SELECT series_id, ts, value_nt, tier, 'stuck' AS finding FROM islands
QUALIFY count(*) OVER (PARTITION BY series_id, value_nt, island) >= 8
UNION ALL
SELECT r.series_id, r.ts, r.value_nt, r.tier, 'spike'
FROM readings r
JOIN readings a ON a.series_id = r.series_id AND a.ts = r.ts - INTERVAL 1 HOUR
JOIN readings b ON b.series_id = r.series_id AND b.ts = r.ts + INTERVAL 1 HOUR
WHERE r.value_nt > greatest(a.value_nt, b.value_nt) + 40
   OR r.value_nt < least(a.value_nt, b.value_nt) - 40
""",
)
