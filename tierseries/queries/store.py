"""Queries that read, load, restore or export the yearly store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierseries.model import HOUR_KEY
from tierseries.operators import saved_files
from tierseries.operators.catalog import parse_valid_catalog
from tierseries.operators.pages import sound_pages
from tierseries.operators.quality import audit_values
from tierseries.operators.series import add_time_index
from tierseries.plans import maintenance
from tierseries.queries.snapshot import create_loaded_warehouse, create_empty_warehouse
from tierseries.queries.terms import (
    FEED_CTE,
    PAGES_CTE,
    READINGS_CTE,
    SAVED_CATALOG_CTE,
    SAVED_FILES_CTE,
    build_statement,
)
from tierseries.scratch import checkpointed, new_scratch_path
from tierseries.sources import text_files
from tierseries.sources.tables import Tables

WINTER_START = date(2023, 12, 15)
WINTER_END = date(2024, 3, 1)


def read_store_range(
    spark: SparkSession,
    data_dir: str,
    start: date = WINTER_START,
    end: date = WINTER_END,
) -> DataFrame:
    """Read a date range from the yearly store, with each series' rows numbered in time order."""
    store = create_loaded_warehouse(Tables(spark, data_dir)).store
    return add_time_index(store.readings_between(start, end).drop("fetched_at"))


READ_STORE_RANGE_SQL = build_statement(
    READINGS_CTE,
    """
SELECT series_id, ts, value_nt, tier,
       row_number() OVER (PARTITION BY series_id ORDER BY ts) AS row_no
FROM readings WHERE ts::DATE BETWEEN '2023-12-15' AND '2024-03-01'
""",
)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and pages, replay the feed, then compact the store and return all its rows."""
    tables = Tables(spark, data_dir)
    store = create_loaded_warehouse(tables).store
    store.merge_feed(tables.read("hourly_feed"))
    store.merge_pages(checkpointed(sound_pages(tables.read("month_pages"))))
    store.merge_feed(tables.read("hourly_feed"))
    return maintenance.compact_store(spark, store.table.path)


COMPACT_STORE_SQL = build_statement(
    FEED_CTE,
    PAGES_CTE,
    """
SELECT series_id, ts, value_nt, tier, fetched_at
FROM (FROM hourly_store UNION ALL BY NAME FROM deliveries
      UNION ALL BY NAME FROM page_hours WHERE closed OR value_nt IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY series_id, ts
  ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC NULLS LAST, batch_id DESC NULLS LAST) = 1
""",
)


def audit_store_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored readings the latest page confirms, revises or withdraws, per month and tier."""
    tables = Tables(spark, data_dir)
    return audit_values(tables.readings(), sound_pages(tables.read("month_pages")))


AUDIT_STORE_VALUES_SQL = build_statement(
    READINGS_CTE,
    PAGES_CTE,
    """
latest_hours AS (
  FROM page_hours QUALIFY rank()
    OVER (PARTITION BY series_id, month_start, tier ORDER BY fetched_at DESC, fetch_id DESC) = 1),
findings AS (
  SELECT series_id, ts, tier, fetch_id, abs(p.value_nt - r.value_nt) AS change,
         CASE WHEN fetch_id IS NULL OR r.fetched_at > p.fetched_at THEN 'unchecked'
              WHEN p.value_nt IS NULL THEN if(closed, 'withdrawn', 'unchecked')
              WHEN change > 0 THEN 'revised' ELSE 'confirmed' END AS finding
  FROM readings r LEFT JOIN latest_hours p USING (series_id, ts, tier))
""",
    """
SELECT series_id, date_trunc('month', ts)::DATE AS month_start, tier, fetch_id,
       count(*) AS n_readings, count(*) FILTER (finding = 'unchecked') AS n_unchecked,
       count(*) FILTER (finding = 'withdrawn') AS n_withdrawn,
       count(*) FILTER (finding = 'revised') AS n_revised,
       count(*) FILTER (finding = 'confirmed') AS n_confirmed,
       coalesce(max(change) FILTER (finding = 'revised'), 0) AS max_abs_change
FROM findings GROUP BY ALL
""",
)


def rebuild_best_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the page archive alone, using the best tier fetched for each month."""
    tables = Tables(spark, data_dir)
    warehouse = create_empty_warehouse(tables)
    maintenance.rebuild_store(tables.read("month_pages"), warehouse)
    return warehouse.store.readings()


REBUILD_BEST_TIER_SQL = build_statement(
    PAGES_CTE,
    """
SELECT series_id, ts, value_nt, tier, fetched_at FROM page_hours
QUALIFY value_nt IS NOT NULL AND rank()
  OVER (PARTITION BY series_id, month_start ORDER BY tier, fetched_at DESC, fetch_id DESC) = 1
""",
)


def import_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archived year files to a staging directory and load them into a new store."""
    tables = Tables(spark, data_dir)
    staging_dir = new_scratch_path(spark, "year-files")
    warehouse = create_empty_warehouse(tables)
    text_files.write_year_files(tables.read("year_files"), staging_dir)
    maintenance.import_year_folder(staging_dir, warehouse)
    return warehouse.store.readings().drop("fetched_at")


IMPORT_YEAR_FILES_SQL = build_statement(SAVED_FILES_CTE, "SELECT * FROM file_readings")


def export_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one text file per series and year, then read the files back and summarize them."""
    readings = Tables(spark, data_dir).readings()
    return maintenance.export_years(readings, new_scratch_path(spark, "year-files"))


EXPORT_YEAR_FILES_SQL = build_statement(
    READINGS_CTE,
    """
SELECT series_id, year(ts)::INT AS file_year, count(*) AS n_lines, min(ts)::VARCHAR AS first_date,
       max(ts)::VARCHAR AS last_date, sum(value_nt) AS value_sum,
       count(*) FILTER (tier = 'F') AS n_final, count(*) FILTER (tier = 'P') AS n_provisional,
       count(*) FILTER (tier = 'RT') AS n_realtime
FROM readings GROUP BY ALL
""",
)


def restore_store_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the store's year partitions from the year files and summarize every stored year."""
    tables = Tables(spark, data_dir)
    return maintenance.restore_years(
        tables.read("year_files"), create_loaded_warehouse(tables)
    )


RESTORE_STORE_YEARS_SQL = build_statement(
    READINGS_CTE,
    SAVED_FILES_CTE,
    """
SELECT series_id, year(ts)::INT AS store_year, restored, count(*) AS n_readings,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(value_nt) AS value_sum
FROM (SELECT series_id, ts, value_nt, true AS restored FROM file_readings
      UNION ALL SELECT series_id, ts, value_nt, false FROM readings)
GROUP BY series_id, store_year, restored
QUALIFY restored = bool_or(restored) OVER (PARTITION BY series_id, store_year)
""",
)


def append_saved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the saved year and month files without deduplicating."""
    tables = Tables(spark, data_dir)
    return saved_files.union_saved_files(
        tables.read("year_files"), tables.read("month_files")
    )


APPEND_SAVED_FILES_SQL = build_statement(
    SAVED_FILES_CTE,
    "SELECT series_id, ts, value_nt, tier, origin FROM good_lines WHERE value_nt IS NOT NULL",
)


def reconcile_year_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours that differ between the year files and the store."""
    tables = Tables(spark, data_dir)
    return saved_files.reconcile(tables.read("year_files"), tables.readings())


RECONCILE_YEAR_FILES_SQL = build_statement(
    READINGS_CTE,
    SAVED_FILES_CTE,
    """
in_filed_years AS (
  FROM readings r SEMI JOIN year_files y ON y.series_id = r.series_id AND file_year = year(ts))
""",
    """
SELECT series_id, ts,
       CASE WHEN s.tier IS NULL THEN 'only_file' WHEN f.tier IS NULL THEN 'only_store'
            WHEN f.value_nt <> s.value_nt THEN 'value' WHEN f.tier <> s.tier THEN 'tier'
       END AS difference,
       f.value_nt AS file_value, f.tier AS file_tier,
       s.value_nt AS store_value, s.tier AS store_tier
FROM file_readings f FULL JOIN in_filed_years s USING (series_id, ts) WHERE difference IS NOT NULL
""",
)


def import_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archived month files, deduplicate by series and hour, then export and read back."""
    tables = Tables(spark, data_dir)
    staging_dir = new_scratch_path(spark, "month-files")
    text_files.write_month_files(tables.read("month_files"), staging_dir)
    hourly_rows = maintenance.import_month_folder(
        staging_dir, create_empty_warehouse(tables)
    )
    exported_rows = maintenance.export_months(
        hourly_rows, new_scratch_path(spark, "merged-months")
    )
    return exported_rows.select(*HOUR_KEY, "value_nt", "file_kind")


IMPORT_MONTH_FILES_SQL = build_statement(
    SAVED_FILES_CTE,
    """
SELECT series_id, ts, value_nt, origin AS file_kind FROM good_lines WHERE origin <> 'year'
QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY origin DESC, line_no DESC) = 1
""",
)


def export_series_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each series' year files and catalog to a flat directory and read all lines back."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "series-folders")
    catalog = parse_valid_catalog(tables.read("tier_catalog"))
    return maintenance.export_series_folders(tables.readings(), catalog, output_dir)


EXPORT_SERIES_FOLDERS_SQL = build_statement(
    READINGS_CTE,
    SAVED_CATALOG_CTE,
    """
lines AS (
  SELECT series_id, strftime(ts, '%Y') AS file_label,
         concat_ws(chr(9), ts, value_nt::BIGINT, tier) AS line_text
  FROM readings
  UNION ALL
  SELECT series_id, 'catalog',
         concat_ws(',', tier, strftime(start_month, '%Y-%m'), strftime(end_month, '%Y-%m'))
  FROM saved_intervals)
""",
    """
SELECT series_id, file_label,
       (1 + row_number() OVER (PARTITION BY series_id, file_label ORDER BY line_text))::INT
         AS line_no, line_text
FROM lines
UNION ALL
SELECT DISTINCT series_id, file_label, 1,
       if(file_label = 'catalog', 'datatype,starttime,endtime',
          concat_ws(chr(9), 'Date', 'Values', 'datatype'))
FROM lines
""",
)
