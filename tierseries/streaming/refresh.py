"""Keep the store up to date from a stream of month pages."""

from pyspark.sql import DataFrame

from tierseries.operators import pages
from tierseries.overlap import run_concurrently
from tierseries.sources.warehouse import Warehouse
from tierseries.streaming.job import StreamJob


class StoreRefresh(StreamJob):
    """Upserts valid pages and records each invalid page once in the rejected pages table.

    After each batch, a month's files hold at most ``max_growth`` rows per hour. Every refetch
    contains the entire current month, so a limit as strict as a batch job's would make the stream
    compact that month every other batch.
    """

    name = "store_refresh"
    parses_documents = True

    def __init__(self, warehouse: Warehouse, max_growth: float = 4):
        super().__init__(warehouse)
        self.max_growth = max_growth

    def prepare(self, month_pages_df: DataFrame) -> DataFrame:
        return pages.validate_pages(month_pages_df)

    def update(self, batch_df: DataFrame) -> None:
        store = self.warehouse.store
        valid_df = pages.filter_valid_pages(batch_df)
        run_concurrently(
            self.warehouse.spark,
            lambda: self.warehouse.reject_unsound(batch_df),
            lambda: store.merge_pages(valid_df),
        )
        store.tidy(self.max_growth)

    def result(self) -> DataFrame:
        return self.warehouse.store.readings()
