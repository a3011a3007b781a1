"""Streaming jobs that monitor fetch health and data freshness.

Both monitors count fetches and must not double-count redelivered ones. Each therefore keeps a
narrow, deduplicated log with one row per fetch, and reaggregates only the hosts or series, and the
days or months, affected by a batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.times import (
    day_of,
    hours_between,
    month_of,
    timestamp_ntz_literal,
)
from tierseries.model import FETCH_ORDER
from tierseries.operators import pages
from tierseries.sizing import prepare_join_lookup
from tierseries.sources.partitioned import TableLayout
from tierseries.sources.warehouse import Warehouse
from tierseries.streaming.job import StreamJob

HOST_FETCHES_LAYOUT = TableLayout(
    "host string, is_index boolean, fetch_id bigint, fetch_date date, failed boolean, n_bytes int",
    ("host", "is_index", "fetch_id"),
    dated_by="fetch_date",
)
HOST_DAYS_LAYOUT = TableLayout(
    "host string, fetch_date date, n_month_fetches bigint, n_index_fetches bigint, "
    "n_failed bigint, n_bytes bigint",
    ("host", "fetch_date"),
    dated_by="fetch_date",
)
SERIES_FETCHES_LAYOUT = TableLayout(
    "series_id bigint, fetch_id bigint, fetched_at timestamp_ntz, sound boolean, "
    "newest_ts timestamp_ntz",
    ("series_id", "fetch_id"),
    dated_by="fetched_at",
)
_STATUS_SCHEMA = (
    "series_id bigint, n_fetches bigint, last_fetch_at timestamp_ntz, newest_ts timestamp_ntz, "
    "failures_in_a_row bigint"
)
SERIES_MONTHS_LAYOUT = TableLayout(
    f"{_STATUS_SCHEMA}, fetch_month date",
    ("series_id", "fetch_month"),
    dated_by="fetch_month",
)
SERIES_STATUS_LAYOUT = TableLayout(_STATUS_SCHEMA, ("series_id",))


class FetchHealth(StreamJob):
    """Tracks load and failures per publisher host and day, across month and index page fetches."""

    name = "fetch_health"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.fetches = self._table("fetches", HOST_FETCHES_LAYOUT)
        self.days = self._table("days", HOST_DAYS_LAYOUT)

    def prepare(
        self, month_pages_df: DataFrame, index_pages_df: DataFrame
    ) -> DataFrame:
        def to_fetch_log(fetches_df: DataFrame, is_index: bool) -> DataFrame:
            return fetches_df.select(
                F.lower(F.regexp_extract("url", "://([^/]*)", 1)).alias("host"),
                F.lit(is_index).alias("is_index"),
                "fetch_id",
                day_of("fetched_at").alias("fetch_date"),
                F.isnotnull("fetch_error").alias("failed"),
                F.zeroifnull(F.octet_length("html")).alias("n_bytes"),
            )

        return to_fetch_log(month_pages_df, False).unionByName(
            to_fetch_log(index_pages_df, True)
        )

    def update(self, batch_df: DataFrame) -> None:
        self.fetches.append_new(batch_df)
        self.days.merge(
            self.fetches.read_groups(batch_df, period=day_of)
            .groupBy("host", "fetch_date")
            .agg(
                F.count_if(~F.col("is_index")).alias("n_month_fetches"),
                F.count_if("is_index").alias("n_index_fetches"),
                F.count_if("failed").alias("n_failed"),
                F.sum("n_bytes").alias("n_bytes"),
            )
        )

    def result(self) -> DataFrame:
        return self.days.read()


class SeriesFreshness(StreamJob):
    """Tracks the lag of each series' latest published hour and its consecutive fetch failures.

    The fetch log is aggregated by fetch month, then rolled up into one status row per series.
    """

    name = "series_freshness"
    parses_documents = True

    def __init__(self, warehouse: Warehouse, now: datetime):
        super().__init__(warehouse)
        self.now = now
        self.fetches = self._table("fetches", SERIES_FETCHES_LAYOUT)
        self.months = self._table("months", SERIES_MONTHS_LAYOUT)
        self.status = self._table("status", SERIES_STATUS_LAYOUT)

    def prepare(self, month_pages_df: DataFrame) -> DataFrame:
        validated_df = pages.with_latest_reading_ts(
            pages.validate_pages(month_pages_df)
        )
        return validated_df.select(
            "series_id", *FETCH_ORDER, pages.is_valid_page().alias("sound"), "newest_ts"
        )

    def update(self, batch_df: DataFrame) -> None:
        self.fetches.append_new(batch_df)
        self.months.merge(self._by_month(self.fetches.read_groups(batch_df)))
        self.status.merge(
            self._by_series(self.months.read_groups(batch_df, period=None))
        )

    def result(self) -> DataFrame:
        return self.status.read().select(
            "series_id",
            "n_fetches",
            "last_fetch_at",
            "newest_ts",
            hours_between("newest_ts", timestamp_ntz_literal(self.now)).alias(
                "hours_behind"
            ),
            "failures_in_a_row",
        )

    @staticmethod
    def _by_month(fetches_df: DataFrame) -> DataFrame:
        key_cols = ["series_id", "fetch_month"]
        sort_key = F.struct(*FETCH_ORDER)
        fetches_df = fetches_df.withColumn("fetch_month", month_of("fetched_at"))
        totals_df = fetches_df.groupBy(*key_cols).agg(
            F.count("*").alias("n_fetches"),
            F.max("fetched_at").alias("last_fetch_at"),
            F.max("newest_ts").alias("newest_ts"),
            F.max(F.when(F.col("sound"), sort_key)).alias("last_sound"),
        )
        trailing_failures_df = (
            fetches_df.filter(~F.col("sound"))
            .join(
                prepare_join_lookup(totals_df.select(*key_cols, "last_sound")), key_cols
            )
            .filter(F.isnull("last_sound") | (sort_key > F.col("last_sound")))
            .groupBy(*key_cols)
            .agg(F.count("*").alias("failures_in_a_row"))
        )
        return totals_df.join(trailing_failures_df, key_cols, "left").fillna(
            0, ["failures_in_a_row"]
        )

    @staticmethod
    def _by_series(monthly_df: DataFrame) -> DataFrame:
        newest_first_window = Window.partitionBy("series_id").orderBy(
            F.desc("last_fetch_at")
        )
        later_months_window = newest_first_window.rowsBetween(
            Window.unboundedPreceding, -1
        )
        has_valid_fetch = F.col("failures_in_a_row") < F.col("n_fetches")
        streak_failures = F.when(
            F.count_if(has_valid_fetch).over(later_months_window) == 0,
            F.col("failures_in_a_row"),
        )
        return (
            monthly_df.withColumn("unbroken", streak_failures)
            .groupBy("series_id")
            .agg(
                F.sum("n_fetches").alias("n_fetches"),
                F.max("last_fetch_at").alias("last_fetch_at"),
                F.max("newest_ts").alias("newest_ts"),
                F.sum("unbroken").alias("failures_in_a_row"),
            )
        )
