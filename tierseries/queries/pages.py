"""Queries on the archive of month pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.model import HOUR_KEY, MONTH_KEY
from tierseries.operators import archive, charts, pages, tokens
from tierseries.plans import maintenance
from tierseries.queries.snapshot import TODAY, create_empty_warehouse
from tierseries.queries.terms import LISTINGS_CTE, PAGES_CTE, build_statement
from tierseries.scratch import new_scratch_path
from tierseries.sources import landing
from tierseries.sources.tables import Tables

_RECENT_HOURS = """
recent_hours AS (
  SELECT * FROM page_hours WHERE tier = 'RT' AND month_start IN ('2024-02-01', '2024-03-01')
  QUALIFY rank()
    OVER (PARTITION BY series_id, month_start ORDER BY fetched_at DESC, fetch_id DESC) = 1)
"""
_DAY_TOKENS = """
day_tokens AS (
  SELECT fetch_id, day_no, len(words)::INT - 1 AS n_tokens,
         list_transform(range(2, 26), lambda i: nullif(words[i], repeat('9', 32))) AS tokens
  FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS words FROM day_lines)
  WHERE fetch_id IN (SELECT fetch_id FROM month_pages WHERE fetch_error IS NULL))
"""


def _read_month_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("month_pages")


def _read_valid_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.deduplicate_fetches(
        pages.sound_pages(_read_month_pages(spark, data_dir))
    )


def decode_month_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid pages into one row per fetch and hour."""
    return pages.decode_hours(_read_valid_fetches(spark, data_dir)).drop("month_start")


DECODE_MONTH_PAGES_SQL = build_statement(
    PAGES_CTE,
    "SELECT fetch_id, series_id, ts, value_nt, tier, fetched_at FROM page_hours",
)


def current_month_series(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each series' current month from its latest real-time page; future hours are null."""
    latest_pages = pages.get_recent_pages(_read_month_pages(spark, data_dir), today)
    return pages.decode_hours(latest_pages).select(*HOUR_KEY, "value_nt")


CURRENT_MONTH_SERIES_SQL = build_statement(
    PAGES_CTE,
    _RECENT_HOURS,
    "SELECT series_id, ts, value_nt FROM recent_hours WHERE month_start = '2024-03-01'",
)


def recent_months_chart(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the real-time chart data for the previous and current months."""
    return charts.recent_chart(_read_month_pages(spark, data_dir), today)


RECENT_MONTHS_CHART_SQL = build_statement(
    PAGES_CTE,
    _RECENT_HOURS,
    """
SELECT series_id, ts, value_nt, if(month(ts) = 3, 'current', 'last') AS month_label,
       value_nt < -50 AS below_threshold,
       min(ts) OVER (PARTITION BY series_id) AS axis_start,
       max(ts) OVER (PARTITION BY series_id) AS axis_end
FROM recent_hours WHERE value_nt IS NOT NULL
""",
)


def export_monthly_files(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Export the previous and current real-time months as text files and read the lines back."""
    output_dir = new_scratch_path(spark, "month-files")
    lines = maintenance.export_recent_months(
        _read_month_pages(spark, data_dir), today, output_dir
    )
    date_text = F.substring_index("line", "\t", 1).alias("date_text")
    return lines.select(*MONTH_KEY, date_text, "value_nt")


EXPORT_MONTHLY_FILES_SQL = build_statement(
    PAGES_CTE,
    _RECENT_HOURS,
    "SELECT series_id, month_start, ts::VARCHAR AS date_text, value_nt FROM recent_hours",
)


def scan_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fetched page to a landing directory and return metadata for the landed files."""
    landing_dir = new_scratch_path(spark, "landing")
    landing.land_pages(_read_month_pages(spark, data_dir), landing_dir)
    return landing.read_landed_pages(spark, landing_dir).select(
        "fetch_id",
        "series_id",
        "tier",
        "month_start",
        "fetched_at",
        F.length("html").cast("bigint").alias("n_chars"),
        F.sha2("html", 256).alias("body_sha256"),
    )


SCAN_LANDED_PAGES_SQL = """
SELECT DISTINCT fetch_id, series_id, tier, month_start, fetched_at,
       length(html) AS n_chars, sha256(html) AS body_sha256
FROM month_pages WHERE html <> ''
"""


def quarantine_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid pages with a rejection reason, flagging those with a later valid fetch."""
    tables = Tables(spark, data_dir)
    warehouse = create_empty_warehouse(tables)
    rejects = maintenance.quarantine_invalid_pages(
        tables.read("month_pages"), warehouse
    )
    return rejects.select(
        "fetch_id", *MONTH_KEY, "tier", "reason", "first_bad_day", "recovered"
    )


QUARANTINE_BAD_PAGES_SQL = build_statement(
    PAGES_CTE,
    """
SELECT fetch_id, series_id, month_start, tier, reason,
       CASE reason WHEN 'short_line' THEN short_day WHEN 'junk_cell' THEN junk_day
       END AS first_bad_day,
       EXISTS (FROM sound_pages s
               WHERE s.series_id = p.series_id AND s.month_start = p.month_start AND s.tier = p.tier
                 AND (s.fetched_at, s.fetch_id) > (p.fetched_at, p.fetch_id)) AS recovered
FROM checked_pages p WHERE reason IS NOT NULL
""",
)


def split_day_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw day lines of every fetched page, valid or not, for debugging."""
    lines = pages.explode_lines(
        pages.filter_pages_with_blocks(_read_month_pages(spark, data_dir))
    )
    return lines.select("fetch_id", "day_no", "line")


SPLIT_DAY_LINES_SQL = build_statement(
    PAGES_CTE,
    """
SELECT fetch_id, day_no, line FROM page_lines JOIN day_lines USING (fetch_id)
WHERE fetch_error IS NULL
""",
)


def split_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid page as fixed-width text into one row per day with 24 hourly values."""
    days = pages.decode_day_matrix(_read_valid_fetches(spark, data_dir))
    return days.select("fetch_id", "series_id", "obs_date", "values_nt")


SPLIT_FIXED_WIDTH_SQL = build_statement(
    PAGES_CTE,
    """
SELECT fetch_id, series_id, ts::DATE AS obs_date, list(value_nt ORDER BY ts) AS values_nt
FROM page_hours GROUP BY ALL
""",
)


def split_day_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each day line on spaces into 24 tokens, revealing cells with no separator."""
    day_tokens = tokens.split_day_tokens(_read_month_pages(spark, data_dir))
    return day_tokens.select("fetch_id", "day_no", "n_tokens", "tokens")


SPLIT_DAY_TOKENS_SQL = build_statement(
    PAGES_CTE, _DAY_TOKENS, "SELECT * FROM day_tokens"
)


def decode_spaced_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse open-month pages as space-delimited text, flagging malformed or misaligned values."""
    return tokens.decode_spaced_pages(_read_month_pages(spark, data_dir))


DECODE_SPACED_PAGES_SQL = build_statement(
    PAGES_CTE,
    _DAY_TOKENS,
    """
hour_tokens AS (
  SELECT fetch_id, series_id, month_start, fetched_at, day_no, n_tokens,
         unnest(tokens) AS found, unnest(range(24)) AS h
  FROM day_tokens JOIN page_lines USING (fetch_id)
  WHERE date_trunc('month', fetched_at) = month_start AND len(lines) = day(last_day(month_start))),
masked AS (
  SELECT *, if(day_no = day(fetched_at) AND h = max(h) FILTER (found IS NOT NULL)
               OVER (PARTITION BY fetch_id, day_no), NULL, found) AS token
  FROM hour_tokens)
""",
    r"""
SELECT fetch_id, series_id, month_start + to_hours(24 * (day_no - 1) + h) AS ts,
       if(regexp_full_match(token, '-?\d{1,4}'), nullif(try_cast(token AS DOUBLE), 9999), NULL)
         AS value_nt,
       coalesce(NOT regexp_full_match(token, '-?\d{1,4}'), false) AS malformed,
       n_tokens = 24 AS aligned
FROM masked
""",
)


def last_valid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null reading and the reading count for each day of each valid page."""
    return pages.last_valid_cells(_read_valid_fetches(spark, data_dir))


LAST_VALID_CELL_SQL = build_statement(
    PAGES_CTE,
    """
SELECT fetch_id, ts::DATE AS obs_date,
       max(hour(ts)::INT + 1) FILTER (value_nt IS NOT NULL) AS last_hour_no,
       max(ts) FILTER (value_nt IS NOT NULL) AS last_ts,
       arg_max(value_nt, ts) AS last_value_nt, count(value_nt)::INT AS n_readings
FROM page_hours GROUP BY ALL
""",
)


def mislabelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day lines whose day label differs from the day derived from their line position."""
    return archive.find_mislabelled_days(_read_month_pages(spark, data_dir))


MISLABELLED_DAYS_SQL = build_statement(
    PAGES_CTE,
    """
SELECT fetch_id, series_id, month_start, tier, day_no, trim(line[:3], ' ') AS label, line
FROM page_lines JOIN day_lines USING (fetch_id)
WHERE fetch_error IS NULL AND ltrim(label, '0') <> day_no::VARCHAR
""",
)


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings added, removed and changed by each refetch of a month."""
    return archive.count_refetch_changes(_read_month_pages(spark, data_dir))


PAGE_REFETCH_CHANGES_SQL = build_statement(
    PAGES_CTE,
    """
refetches AS (
  SELECT fetch_id, lag(fetch_id)
    OVER (PARTITION BY series_id, month_start ORDER BY fetched_at, fetch_id) AS prev_fetch_id
  FROM sound_pages)
""",
    """
SELECT n.fetch_id, n.series_id, n.month_start, prev_fetch_id, n.tier <> o.tier AS tier_changed,
       count(n.value_nt) FILTER (o.value_nt IS NULL) AS n_added,
       count(o.value_nt) FILTER (n.value_nt IS NULL) AS n_removed,
       count(*) FILTER (n.value_nt <> o.value_nt) AS n_changed,
       coalesce(max(abs(n.value_nt - o.value_nt)), 0) AS max_abs_change
FROM refetches JOIN page_hours n USING (fetch_id)
JOIN page_hours o ON o.fetch_id = prev_fetch_id AND o.ts = n.ts
GROUP BY ALL
""",
)


def tier_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag from each month's end to its first provisional and final fetches."""
    return archive.tier_arrival_lag(_read_month_pages(spark, data_dir))


TIER_ARRIVAL_LAG_SQL = build_statement(
    PAGES_CTE,
    """
marked AS (
  SELECT *, EXISTS (FROM sound_pages b
                    WHERE b.series_id = p.series_id AND b.month_start = p.month_start
                      AND b.tier < p.tier AND b.fetched_at < p.fetched_at) AS after_better
  FROM sound_pages p)
""",
    """
SELECT series_id, month_start,
       min(fetched_at) FILTER (tier = 'RT') AS first_rt_at,
       min(fetched_at) FILTER (tier = 'P') AS first_p_at,
       min(fetched_at) FILTER (tier = 'F') AS first_f_at,
       (first_p_at::DATE - last_day(month_start))::INT AS days_to_p,
       (first_f_at::DATE - last_day(month_start))::INT AS days_to_f,
       bool_or(after_better) AS regressed
FROM marked GROUP BY series_id, month_start
""",
)


def unfetched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published months that have no valid archived page in the listed tier."""
    tables = Tables(spark, data_dir)
    return archive.find_unfetched_months(
        tables.read("index_pages"), tables.read("month_pages")
    )


UNFETCHED_MONTHS_SQL = build_statement(
    PAGES_CTE,
    LISTINGS_CTE,
    """
SELECT series_id, tier, month_start, count(p.fetch_id) AS n_attempts,
       max(p.fetched_at) AS last_attempt_at
FROM listed_now ANTI JOIN sound_pages USING (series_id, tier, month_start)
LEFT JOIN checked_pages p USING (series_id, tier, month_start)
GROUP BY ALL
""",
)


def prune_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune pages not needed to rebuild the store and return each page's retention status."""
    return maintenance.prune_archive(
        _read_month_pages(spark, data_dir), new_scratch_path(spark, "pruned")
    )


PRUNE_PAGE_ARCHIVE_SQL = build_statement(
    PAGES_CTE,
    """
won AS (
  SELECT fetch_id FROM page_hours WHERE closed OR value_nt IS NOT NULL QUALIFY row_number()
    OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1),
newest AS (
  SELECT fetch_id FROM sound_pages QUALIFY row_number()
    OVER (PARTITION BY series_id, month_start, tier ORDER BY fetched_at DESC, fetch_id DESC) = 1),
fates AS (
  SELECT fetch_id, series_id, month_start, tier, coalesce(n, 0) AS n_hours_won,
         CASE WHEN reason IS NOT NULL THEN 'unsound' WHEN fetch_id IN (FROM newest) THEN 'latest'
              WHEN n > 0 THEN 'still_needed' ELSE 'superseded' END AS reason
  FROM checked_pages
  LEFT JOIN (SELECT fetch_id, count(*) AS n FROM won GROUP BY 1) USING (fetch_id))
""",
    "SELECT *, reason IN ('latest', 'still_needed') AS kept FROM fates",
)
