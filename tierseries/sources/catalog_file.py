"""Read and write the tier catalog as CSV with a header row and months formatted as ``YYYY-MM``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.filesystem import ReplaceableFolder, escape_glob
from tierseries.model import CATALOG_FILE_SCHEMA
from tierseries.operators.catalog import catalog_entries, parse_valid_catalog

# Malformed entries must round-trip unchanged, so whitespace is not trimmed on read or write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CatalogFile:
    """Reader and writer for the tier catalog stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = ReplaceableFolder(spark, path)

    def exists(self) -> bool:
        return self._folder.latest().exists()

    def read(self) -> DataFrame:
        """Return the valid entries as a typed catalog, which is empty if the file is missing."""
        if not self.exists():
            return parse_valid_catalog(
                self.spark.createDataFrame([], CATALOG_FILE_SCHEMA)
            )
        return parse_valid_catalog(self.read_entries())

    def write(self, catalog_df: DataFrame) -> None:
        """Overwrite the file with a typed catalog."""
        self.write_entries(catalog_entries(catalog_df))

    def read_entries(self, series_id: int | None = None) -> DataFrame:
        """Read the raw entries. Pass ``series_id`` for a single-series file without that column."""
        reader = self.spark.read.options(multiLine=True, **_CSV_OPTIONS)
        path = escape_glob(self._folder.latest().path)
        if series_id is None:
            return reader.csv(path, CATALOG_FILE_SCHEMA)
        entries_df = reader.csv(
            path, CATALOG_FILE_SCHEMA.removeprefix("series_id bigint, ")
        )
        return entries_df.select(
            F.lit(series_id).cast("bigint").alias("series_id"), "*"
        )

    def write_entries(self, entries_df: DataFrame) -> None:
        """Overwrite the file with raw entries. A failed write leaves the existing file intact."""
        with self._folder.replacement() as staging_path:
            entries_df.write.options(**_CSV_OPTIONS).csv(staging_path)
