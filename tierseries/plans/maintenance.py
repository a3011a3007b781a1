"""Offline jobs that load, repair or export the store without contacting any publisher."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.filesystem import ReplaceableFolder, escape_glob
from tierseries.model import CURRENT_FILE, HOURLY_STORE_SCHEMA, LAST_FILE
from tierseries.operators import pages, saved_files
from tierseries.operators.archive import classify_page_retention, with_recovered_flag
from tierseries.operators.catalog import render_catalog_files
from tierseries.operators.summaries import describe_years
from tierseries.overlap import run_concurrently
from tierseries.scratch import checkpointed, stage_to_parquet
from tierseries.sizing import KeyBloomFilter, fan_out
from tierseries.sources import text_files
from tierseries.sources.store import HourlyStore
from tierseries.sources.warehouse import Warehouse


def merge_feed(feed: DataFrame, store: HourlyStore) -> None:
    """Upsert the feed into the store: newer rows win, and withdrawals delete readings."""
    store.merge_feed(feed)
    store.tidy()


def merge_archive(archive: DataFrame, store: HourlyStore) -> None:
    """Merge all valid pages of an archive, such as a mirror, using the same rules as the feed."""
    store.merge_pages(checkpointed(pages.sound_pages(archive)))
    store.tidy()


def compact_store(spark: SparkSession, path: str) -> DataFrame:
    """Compact the store at ``path`` and return its files read as plain Parquet.

    The result has one row per series and hour, where a null value is a tombstone. Months that are
    already compacted are not rewritten, and any interrupted compaction is completed first.
    """
    HourlyStore(spark, path).table.compact()
    reader = spark.read.schema(HOURLY_STORE_SCHEMA)
    return reader.parquet(escape_glob(path), recursiveFileLookup=True)


def quarantine_invalid_pages(archive: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write invalid pages to the rejects table and return that table with a ``recovered`` flag."""
    validated_pages = checkpointed(pages.validate_pages(archive).drop("days"))
    warehouse.reject_unsound(validated_pages)
    return with_recovered_flag(
        warehouse.rejected_pages.read(), validated_pages.filter(pages.is_valid_page())
    )


def prune_archive(archive: DataFrame, path: str) -> DataFrame:
    """Write the pages needed for a rebuild to ``path`` and return each page's retention status.

    Any existing table at ``path``, including the archive itself, is moved to ``<path>-history``.
    """
    retention = checkpointed(classify_page_retention(archive))
    to_retain = retention.filter(F.col("reason").isin("latest", "still_needed"))
    candidates = pages.deduplicate_fetches(
        KeyBloomFilter(to_retain, ["fetch_id"]).passing(archive)
    )
    with ReplaceableFolder(archive.sparkSession, path).replacement() as staging_path:
        candidates.join(to_retain, "fetch_id", "left_semi").select(
            *archive.columns
        ).write.parquet(staging_path)
    pruned = archive.sparkSession.read.schema(archive.schema).parquet(escape_glob(path))
    retained_ids = pruned.select("fetch_id", F.lit(True).alias("kept"))
    return retention.join(retained_ids, "fetch_id", "left").fillna(False, ["kept"])


def rebuild_store(archive: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the store from the page archive alone, using the best tier fetched for each month."""
    selected_pages = checkpointed(
        fan_out(pages.drop_superseded_pages(pages.validate_pages(archive)), "fetch_id")
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.reject_unsound(selected_pages),
        lambda: warehouse.store.replace_years(
            pages.pages_to_store_updates(pages.filter_valid_pages(selected_pages))
        ),
    )


def import_year_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite entire years in the store from saved files and return the imported readings.

    Invalid lines go to the rejects table. A file with no readings overwrites nothing.
    """
    lines = stage_to_parquet(
        saved_files.deduplicate_year_lines(saved_files.parse_year_files(files)), "lines"
    )
    readings = saved_files.lines_to_readings(lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.rejected_lines.append_new(
            lines.filter(~saved_files.is_valid_line())
        ),
        lambda: warehouse.store.replace_years(readings),
    )
    return readings


def import_year_folder(
    root: str, warehouse: Warehouse, series_id: int | None = None
) -> None:
    """Import the year files under ``root``. Files with invalid names go to the rejects table."""
    files = text_files.read_year_files(warehouse.spark, root, series_id)
    import_year_files(_filter_valid_file_names(files, warehouse), warehouse)


def import_month_folder(
    root: str, warehouse: Warehouse, series_id: int | None = None
) -> DataFrame:
    """Return deduplicated hourly rows, with their file kind, from the month files under ``root``.

    Invalid lines and files with invalid names go to the rejects tables.
    """
    files = _filter_valid_file_names(
        text_files.read_month_files(warehouse.spark, root, series_id), warehouse
    )
    lines = saved_files.parse_month_files(files).withColumn(
        "file_year", F.year("month_start")
    )
    warehouse.rejected_lines.append_new(lines.filter(~saved_files.is_valid_line()))
    return saved_files.deduplicate_month_lines(lines)


def restore_years(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Import saved year files and return a summary of each stored year with a ``restored`` flag."""
    restored_years = (
        import_year_files(files, warehouse)
        .select(
            "series_id", F.year("ts").alias("store_year"), F.lit(True).alias("restored")
        )
        .distinct()
    )
    year_stats = describe_years(warehouse.store.readings())
    return restored_years.join(year_stats, ["series_id", "store_year"], "right").fillna(
        False, ["restored"]
    )


def export_years(rows: DataFrame, root: str) -> DataFrame:
    """Write one text file per series and year, then read the files back and summarize them."""
    files = text_files.write_year_files(saved_files.render_year_files(rows), root)
    return saved_files.describe_year_files(files)


def export_series_folders(
    rows: DataFrame,
    catalog: DataFrame,
    root: str,
    prefix: str = text_files.DEFAULT_PREFIX,
) -> DataFrame:
    """Write each series' year files and catalog to a flat folder and return the lines read back.

    ``rows`` may include tombstones, so that a series with no remaining readings is still updated.
    """
    year_files = saved_files.render_year_files(rows)
    catalog_files = render_catalog_files(catalog)
    series_ids = rows.select("series_id").union(catalog.select("series_id"))
    lines = F.posexplode(F.split(F.rtrim("file_text", F.lit("\n")), "\n"))
    return (
        text_files.write_series_folders(
            year_files, catalog_files, series_ids, root, prefix
        )
        .select("series_id", "file_label", lines.alias("line_no", "line_text"))
        .withColumn("line_no", F.col("line_no") + 1)
    )


def export_months(hours: DataFrame, root: str) -> DataFrame:
    """Write one file per series, month and ``file_kind``, and return the lines read back."""
    files = text_files.write_month_files(saved_files.render_month_files(hours), root)
    return saved_files.parse_month_files(files)


def export_recent_months(archive: DataFrame, today: date, root: str) -> DataFrame:
    """Write each series' previous and current real-time month and return the lines read back."""
    hours = pages.decode_hours(pages.get_recent_pages(archive, today, months_back=1))
    file_kind = F.when(
        F.col("month_start") < today.replace(day=1), LAST_FILE
    ).otherwise(CURRENT_FILE)
    return export_months(hours.withColumn("file_kind", file_kind), root)


def _filter_valid_file_names(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    files = checkpointed(files)
    warehouse.rejected_files.append_new(files.filter(~text_files.has_valid_path()))
    return files.filter(text_files.has_valid_path())
