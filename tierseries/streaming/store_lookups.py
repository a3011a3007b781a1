"""Streaming jobs that join their input to a precomputed summary of the store.

The store is aggregated by month when a job is first created, and again on each explicit refresh.
A batch reads only the series and months it needs from that summary, and never reads hourly rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.filesystem import ReplaceableFolder
from tierseries.functions.readings import tier_rank
from tierseries.model import FINAL, MONTH_KEY, PROVISIONAL, REAL_TIME
from tierseries.operators import coverage, requests
from tierseries.operators.catalog import extract_listings
from tierseries.operators.series import keep_last
from tierseries.sources.partitioned import TableLayout, PartitionedTable
from tierseries.sources.warehouse import Warehouse
from tierseries.streaming.job import StreamJob


def _best_tier_ordering() -> list[Column]:
    negated_listing_delay = F.col("month_start").cast("timestamp_ntz") - F.col(
        "first_listed_at"
    )
    return [tier_rank("best_tier"), negated_listing_delay]


TIER_COUNTS_LAYOUT = TableLayout(
    "series_id bigint, month_start date, n_readings bigint, n_final bigint, n_provisional bigint",
    MONTH_KEY,
    dated_by="month_start",
)
DAILY_STATS_LAYOUT = TableLayout(
    "series_id bigint, month_start date, "
    "daily array<struct<day int, n_readings bigint, min_nt double, hours_below bigint>>",
    MONTH_KEY,
    dated_by="month_start",
)
PROMOTIONS_LAYOUT = TableLayout(
    "series_id bigint, month_start date, best_tier string, first_listed_at timestamp_ntz, "
    "n_behind bigint",
    MONTH_KEY,
    dated_by="month_start",
    precedence=_best_tier_ordering,
)
REQUEST_RESULTS_LAYOUT = TableLayout(
    "request_id bigint, series_id bigint, status string, n_hours bigint, n_readings bigint, "
    "min_nt double, hours_below bigint, requested_at timestamp_ntz",
    ("request_id",),
    dated_by="requested_at",
)


class StoreLookup(StreamJob):
    """Base job with a monthly lookup table, ``stored``, that persists across restarts."""

    def __init__(
        self, warehouse: Warehouse, readings: DataFrame, summary_layout: TableLayout
    ):
        super().__init__(warehouse)
        self.stored = self._table("stored_months", summary_layout)
        if not self.stored.exists():
            self._summarise(readings)

    def refresh(self, readings: DataFrame) -> None:
        """Rebuild the summary after a store change, such as a sync. The stream must be stopped."""
        self._summarise(readings)

    def _summarise(self, readings: DataFrame) -> None:
        spark = self.warehouse.spark
        layout = self.stored.layout
        with ReplaceableFolder(spark, self.stored.path).replacement() as staging_path:
            PartitionedTable(spark, staging_path, layout).overwrite(
                coverage.stored_months(readings)
            )


class TierPromotions(StoreLookup):
    """Tracks the best tier ever listed for each month and counts stored readings in lower tiers."""

    name = "tier_promotions"
    parses_documents = True

    def __init__(self, warehouse: Warehouse, readings: DataFrame):
        super().__init__(warehouse, readings, TIER_COUNTS_LAYOUT)
        self.promotions = self._table("promotions", PROMOTIONS_LAYOUT)

    def prepare(self, index_pages_df: DataFrame) -> DataFrame:
        return extract_listings(
            index_pages_df.filter(F.col("tier") != REAL_TIME)
        ).select(
            "series_id",
            F.explode("months").alias("month_start"),
            F.col("tier").alias("best_tier"),
            F.col("fetched_at").alias("first_listed_at"),
        )

    def update(self, batch_df: DataFrame) -> None:
        n_non_final = F.col("n_readings") - F.col("n_final")
        n_behind = F.when(F.col("best_tier") == FINAL, n_non_final).when(
            F.col("best_tier") == PROVISIONAL, n_non_final - F.col("n_provisional")
        )
        promotions_df = (
            keep_last(batch_df, MONTH_KEY, PROMOTIONS_LAYOUT.precedence())
            .join(self.stored.read_groups(batch_df), list(MONTH_KEY), "left")
            .withColumn("n_behind", F.zeroifnull(n_behind))
        )
        self.promotions.merge(promotions_df)

    def refresh(self, readings: DataFrame) -> None:
        """Rebuild the summary and recompute ``n_behind`` for every month listed so far."""
        super().refresh(readings)
        self.update(self.promotions.read())

    def result(self) -> DataFrame:
        return self.promotions.read()


class RequestResults(StoreLookup):
    """Records one result per range request: validity, completeness and the minimum reading."""

    name = "request_answers"

    def __init__(self, warehouse: Warehouse, readings: DataFrame):
        super().__init__(warehouse, readings, DAILY_STATS_LAYOUT)
        self.answers = self._table("answers", REQUEST_RESULTS_LAYOUT)

    def prepare(self, raw_requests_df: DataFrame) -> DataFrame:
        return requests.with_request_status(raw_requests_df)

    def update(self, batch_df: DataFrame) -> None:
        requested_months_df = requests.explode_request_months(
            batch_df.filter(requests.is_valid())
        )
        stored_months_df = self.stored.read_groups(requested_months_df)
        results_df = coverage.summarize_request_coverage(
            requests.deduplicate_requests(batch_df), stored_months_df
        )
        self.answers.append_new(results_df)

    def result(self) -> DataFrame:
        return self.answers.read().drop("requested_at")
