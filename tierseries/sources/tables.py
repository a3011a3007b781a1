"""A directory of Parquet tables, each stored as ``<name>.parquet`` and read with a fixed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierseries import model
from tierseries.filesystem import Location, append_parquet, escape_glob
from tierseries.operators.requests import valid_requests
from tierseries.operators.series import drop_missing

SCHEMAS = {
    "series_sources": model.SERIES_SOURCES_SCHEMA,
    "month_pages": model.MONTH_PAGES_SCHEMA,
    "index_pages": model.INDEX_PAGES_SCHEMA,
    "tier_catalog": model.CATALOG_FILE_SCHEMA,
    "range_requests": model.RANGE_REQUESTS_SCHEMA,
    "hourly_store": model.HOURLY_STORE_SCHEMA,
    "hourly_feed": model.HOURLY_FEED_SCHEMA,
    "year_files": model.YEAR_FILES_SCHEMA,
    "month_files": model.MONTH_FILES_SCHEMA,
}


class Tables:
    """The input tables under one directory."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self._folder = base_path

    def read(self, name: str) -> DataFrame:
        """Read a whole table without repartitioning its input splits."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self._path(name))
        )

    def add_fetches(self, name: str, fetches_df: DataFrame) -> DataFrame:
        """Append new fetches to a page table, and return the stored rows for all of ``fetches_df``.

        ``fetches_df`` must already be deduplicated.
        """
        Location(self.spark, self._path(name)).create_folder()
        new_df = fetches_df.join(self.read(name), "fetch_id", "left_anti")
        append_parquet(
            new_df.to(StructType.fromDDL(SCHEMAS[name])).write, self._path(name)
        )
        return self.read(name).join(fetches_df, "fetch_id", "left_semi")

    def readings(self) -> DataFrame:
        """Return ``hourly_store`` without its deleted rows."""
        return drop_missing(self.read("hourly_store"))

    def valid_requests(self) -> DataFrame:
        """Return the valid ``range_requests``, deduplicated and with parsed dates."""
        return valid_requests(self.read("range_requests"))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
