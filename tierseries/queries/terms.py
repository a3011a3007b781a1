"""Shared DuckDB common table expressions (CTEs) used to build the ``*_SQL`` constants."""


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final ``SELECT`` into a single SQL statement."""
    *ctes, final_select = [part.strip() for part in parts]
    return "WITH " + ",\n".join(ctes) + "\n" + final_select


READINGS_CTE = "readings AS (SELECT * FROM hourly_store WHERE value_nt IS NOT NULL)"

PAGES_CTE = r"""
page_blocks AS (
  SELECT *, regexp_extract_all(
    regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
    '(?s)<(?i:pre)(?:\s[^>]*?)?\s(?i:class)\s*=\s*'
    || '(?:["''](?:[^"'']*\s)?data(?:\s[^"'']*)?["''][^>]*|data(?:\s[^>]*)?)>'
    || '(.*?)(?:</(?i:pre)\s*>|$)', 1)[1] AS block
  FROM (SELECT DISTINCT * FROM month_pages)),
page_lines AS (
  SELECT * EXCLUDE (block), list_filter(
    regexp_split_to_array(regexp_replace(block, '</?[A-Za-z][^>]*>', '', 'g'), '\r?\n')[9:],
    lambda line: trim(line, ' ') <> '') AS lines
  FROM page_blocks),
day_lines AS (
  SELECT fetch_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS day_no
  FROM page_lines),
page_cells AS (
  SELECT *, substr(line, 4 + 4 * h + h // 8, 4) AS cell
  FROM (SELECT *, unnest(range(24)) AS h FROM day_lines)),
page_faults AS (
  SELECT fetch_id, min(day_no) FILTER (length(line) < 101) AS short_day,
         min(day_no) FILTER (NOT regexp_full_match(cell, ' *-?[0-9]+')) AS junk_day
  FROM page_cells GROUP BY ALL),
checked_pages AS (
  SELECT *, CASE WHEN fetch_error IS NOT NULL THEN 'fetch_failed'
                 WHEN lines IS NULL THEN 'no_block'
                 WHEN len(lines) <> day(last_day(month_start)) THEN 'line_count'
                 WHEN short_day IS NOT NULL THEN 'short_line'
                 WHEN junk_day IS NOT NULL THEN 'junk_cell' END AS reason
  FROM page_lines LEFT JOIN page_faults USING (fetch_id)),
sound_pages AS (SELECT * FROM checked_pages WHERE reason IS NULL),
page_hours AS (
  SELECT fetch_id, series_id, month_start, tier, fetched_at,
         month_start + to_hours(24 * (day_no - 1) + h) AS ts,
         nullif(try_cast(cell AS INT), 9999)::DOUBLE AS value_nt,
         fetched_at >= month_start + INTERVAL 1 MONTH AS closed
  FROM sound_pages JOIN page_cells USING (fetch_id))
"""

LISTINGS_CTE = r"""
index_rows AS (
  SELECT fetch_id, series_id, tier, fetched_at, unnest(regexp_extract_all(
    regexp_extract(html, '(?is)<table[^>]*>(.*?)</table>', 1), '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tr
  FROM index_pages WHERE fetch_error IS NULL),
index_cells AS (
  SELECT *, unnest(range(1, 13)) AS m, list_transform(
    regexp_extract_all(tr, '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1),
    lambda cell: trim(regexp_replace(cell, '<[^>]*>', '', 'g'))) AS cells
  FROM index_rows),
listed AS (
  SELECT DISTINCT fetch_id, series_id, tier, fetched_at,
         make_date(try_cast(cells[1] AS INT), m, 1) AS month_start
  FROM index_cells
  WHERE regexp_full_match(cells[1], '[0-9]{4}') AND regexp_matches(cells[m + 2], '[0-9]')),
listed_now AS (
  SELECT * FROM listed
  QUALIFY rank() OVER (PARTITION BY series_id, tier ORDER BY fetched_at DESC, fetch_id DESC) = 1),
intervals AS (
  SELECT series_id, tier, min(month_start) AS start_month, max(month_start) AS end_month
  FROM listed_now WHERE tier IN ('F', 'P') GROUP BY ALL)
"""

SAVED_CATALOG_CTE = r"""
catalog_entries AS (
  SELECT series_id, tier, ends[1] AS start_month, ends[2] AS end_month
  FROM (SELECT series_id, datatype AS tier, list_transform([starttime, endtime], lambda t:
          CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}') AND t >= '0001'
               THEN try_cast(t || '-01' AS DATE) END) AS ends
        FROM tier_catalog)),
saved_intervals AS (SELECT * FROM catalog_entries WHERE start_month <= end_month)
"""

REQUESTS_CTE = r"""
dated_requests AS (
  SELECT request_id, series_id, requested_at, ends[1] AS start_date, ends[2] AS end_date
  FROM (SELECT DISTINCT *, list_transform([starttime, endtime], lambda t:
          CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND t >= '0001'
               THEN try_cast(t AS DATE) END) AS ends
        FROM range_requests)),
valid_requests AS (SELECT * FROM dated_requests WHERE start_date <= end_date),
request_hours AS (
  SELECT *, date_trunc('month', ts)::DATE AS month_start
  FROM (SELECT request_id, series_id, requested_at, unnest(
          range(start_date::TIMESTAMP, (end_date + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
        FROM valid_requests))
"""

FEED_CTE = """
deliveries AS (
  SELECT DISTINCT * REPLACE (nullif(value_nt, 9999) AS value_nt) FROM hourly_feed
  WHERE value_nt <> 9999 OR fetched_at >= date_trunc('month', ts) + INTERVAL 1 MONTH),
latest AS (
  SELECT * FROM deliveries QUALIFY row_number()
    OVER (PARTITION BY series_id, ts ORDER BY fetched_at DESC, batch_id DESC) = 1),
latest_by_tier AS (
  SELECT * FROM deliveries QUALIFY value_nt IS NOT NULL AND row_number()
    OVER (PARTITION BY series_id, ts, tier ORDER BY fetched_at DESC, batch_id DESC) = 1)
"""

SAVED_FILES_CTE = r"""
saved_texts AS (
  SELECT series_id, 'year' AS origin, printf('%04d', file_year) AS period, file_text FROM year_files
  UNION ALL
  SELECT series_id, file_kind, strftime(month_start, '%Y-%m'), file_text FROM month_files),
saved_lines AS (
  SELECT series_id, origin, period, generate_subscripts(lines, 1) AS line_no,
         string_split(unnest(lines), chr(9)) AS fields
  FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM saved_texts)),
good_lines AS (
  SELECT series_id, origin, line_no, try_cast(fields[1] AS TIMESTAMP) AS ts,
         nullif(try_cast(fields[2] AS DOUBLE), 9999) AS value_nt, coalesce(fields[3], 'RT') AS tier
  FROM saved_lines
  WHERE len(fields) = if(origin = 'year', 3, 2) AND starts_with(fields[1], period)
    AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):00:00') AND ts IS NOT NULL
    AND regexp_full_match(fields[2], '(-?\d+(\.0)?)?') AND tier IN ('F', 'P', 'RT')),
file_readings AS (
  SELECT series_id, ts, value_nt, tier FROM good_lines WHERE origin = 'year'
  QUALIFY value_nt IS NOT NULL
    AND row_number() OVER (PARTITION BY series_id, ts ORDER BY line_no DESC) = 1)
"""
