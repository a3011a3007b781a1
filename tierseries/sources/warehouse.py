"""The root directory for all state that jobs persist between runs."""

from pyspark.sql import DataFrame, SparkSession

from tierseries.model import (
    INDEX_PAGES_SCHEMA,
    MONTH_PAGES_SCHEMA,
    PAGE_KEY,
    RANGE_REQUESTS_SCHEMA,
)
from tierseries.operators.pages import is_valid_page
from tierseries.sources.catalog_file import CatalogFile
from tierseries.sources.partitioned import TableLayout, PartitionedTable
from tierseries.sources.store import HourlyStore

# Rejected rows are partitioned by arrival time, never by a user-supplied date.
REJECTED_PAGES_LAYOUT = TableLayout(
    f"{MONTH_PAGES_SCHEMA}, reason string, first_bad_day int",
    (*PAGE_KEY, "fetch_id", "url"),
    dated_by="fetched_at",
)
REJECTED_INDEXES_LAYOUT = TableLayout(
    f"{INDEX_PAGES_SCHEMA}, reason string", ("fetch_id",), "fetched_at"
)
REJECTED_REQUESTS_LAYOUT = TableLayout(
    f"{RANGE_REQUESTS_SCHEMA}, status string", ("request_id",), dated_by="requested_at"
)
REJECTED_LINES_LAYOUT = TableLayout(
    "series_id bigint, file_year int, line_no int, line string, path string",
    ("series_id", "file_year", "line_no", "line", "path"),
)
REJECTED_FILES_LAYOUT = TableLayout("path string", ("path",))


class Warehouse:
    """The store, the tier catalog and the tables of rejected input under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = HourlyStore(spark, f"{root}/store")
        self.catalog = CatalogFile(spark, f"{root}/catalog")
        self.rejected_pages = self.table("rejected_pages", REJECTED_PAGES_LAYOUT)
        self.rejected_indexes = self.table("rejected_indexes", REJECTED_INDEXES_LAYOUT)
        self.rejected_requests = self.table(
            "rejected_requests", REJECTED_REQUESTS_LAYOUT
        )
        self.rejected_lines = self.table("rejected_lines", REJECTED_LINES_LAYOUT)
        self.rejected_files = self.table("rejected_files", REJECTED_FILES_LAYOUT)

    def table(self, name: str, layout: TableLayout) -> PartitionedTable:
        """Return the named table under the warehouse root."""
        return PartitionedTable(self.spark, f"{self.root}/{name}", layout)

    def reject_unsound(self, validated_df: DataFrame) -> None:
        """Append invalid pages to the rejected pages table, skipping fetches already recorded."""
        self.rejected_pages.append_new(validated_df.filter(~is_valid_page()))
