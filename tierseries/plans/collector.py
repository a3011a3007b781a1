"""High-level API for processing one date range at a time, for one or many series."""

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.functions.times import timestamp_ntz_literal
from tierseries.model import HOUR_KEY, MONTH_KEY, PAGE_KEY, REAL_TIME
from tierseries.operators import charts, coverage, pages, requests
from tierseries.operators.manifest import TIER_FOLDERS
from tierseries.plans import maintenance, sync
from tierseries.plans.mirror import mirror
from tierseries.plans.polling import PollResult, poll
from tierseries.sources.publishers import WebPublisher
from tierseries.sources.tables import Tables
from tierseries.sources.transfer import FetchPolicy
from tierseries.sources.warehouse import Warehouse


def create_single_source(
    spark: SparkSession, base_url: str, series_id: int = 1
) -> DataFrame:
    """Create a sources DataFrame containing a single series."""
    return spark.range(series_id, series_id + 1, numPartitions=1).select(
        F.col("id").alias("series_id"), F.lit(base_url).alias("base_url")
    )


def parse_range(start: str, end: str) -> tuple[date, date]:
    """Parse a range into its start and end dates. Raises ``ValueError`` if it is invalid."""
    start_date, end_date = [
        datetime.strptime(text, "%Y-%m-%d").date() for text in (start, end)
    ]
    if start_date > end_date:
        raise ValueError(
            f"the range starts on {start_date}, after its end on {end_date}"
        )
    return start_date, end_date


class Collector:
    """Keeps the series in ``sources`` (``series_id``, ``base_url``) up to date in a warehouse.

    Date ranges are inclusive and given as two ``YYYY-MM-DD`` strings; anything else raises
    ``ValueError``. Results are sorted by series and time. ``today`` defaults to the date in UTC.
    """

    def __init__(
        self,
        sources: DataFrame,
        warehouse: Warehouse,
        policy: FetchPolicy = FetchPolicy(),
        folders: Mapping[str, str] = TIER_FOLDERS,
        today: date | None = None,
    ):
        self.sources = sources
        self.warehouse = warehouse
        self.publisher = WebPublisher(
            sources, f"{warehouse.root}/fetched", policy, folders
        )
        self._today = today

    @property
    def today(self) -> date:
        return self._today or datetime.now(UTC).date()

    def sync(self, start: str, end: str) -> DataFrame:
        """Fetch data that is missing or stored in a stale tier, and return the range's readings.

        All series change in the same months, so the store is also compacted. Any Parquet reader
        then sees one row per series and hour.
        """
        run = sync.sync(
            self._typed(start, end), self.warehouse, self.publisher, self.today
        )
        self.warehouse.store.table.compact()
        return run.readings().orderBy(*HOUR_KEY)

    def audit(self, start: str, end: str, repair: bool = False) -> DataFrame:
        """Count the stored readings in the range that their publishers have since corrected."""
        valid_requests = requests.valid_requests(self._typed(start, end))
        readings = sync.read_requested(self.warehouse.store, valid_requests)
        report = sync.audit_readings(
            readings, self.warehouse, self.publisher, self.today, repair
        )
        return report.orderBy(*PAGE_KEY)

    def update_catalog(self) -> DataFrame:
        """Refresh the catalog of final and provisional months from the publishers' index pages."""
        index_pages = self._new_run("catalog").index_pages(self.sources, self.today)
        return sync.ingest_index_pages(index_pages, self.warehouse).orderBy(
            "series_id", "tier"
        )

    def poll(self) -> PollResult:
        """Fetch the current and previous month from their undated URLs into the warehouse."""
        return poll(self.publisher, self.warehouse.root, self.today)

    def mirror(self, archive_path: str) -> DataFrame:
        """Copy every available page, in all three tiers, into the tables under ``archive_path``."""
        tables = Tables(self.warehouse.spark, archive_path)
        report = mirror(self.publisher, tables, self.warehouse, self.today)
        return report.orderBy("series_id", "tier")

    def missing_months(self, start: str, end: str) -> DataFrame:
        """List the months with hours in the range missing from the store, without fetching."""
        missing = coverage.missing_months(*self._requests_and_readings(start, end))
        return missing.drop("request_id").orderBy(*MONTH_KEY)

    def stale_months(self, start: str, end: str) -> DataFrame:
        """Update the catalog and list the months in the range whose stored tier differs from it."""
        valid_requests, readings = self._requests_and_readings(start, end)
        stale = coverage.stale_months(valid_requests, readings, self.update_catalog())
        return stale.drop("request_id").orderBy(*MONTH_KEY)

    def chart(self, start: str, end: str) -> DataFrame:
        """Return chart data for the range from the store, without fetching."""
        chart = charts.build_range_chart(*self._requests_and_readings(start, end))
        return chart.drop("request_id").orderBy(*HOUR_KEY)

    def current_month(self, save_to: str | None = None) -> DataFrame:
        """Return the current month's real-time hourly values, bypassing the store.

        Future hours are null. If ``save_to`` is set, the current and previous month are also
        written there as text files.
        """
        hours = pages.decode_hours(
            pages.get_recent_pages(self._recent_pages(save_to), self.today)
        )
        return hours.select(*HOUR_KEY, "value_nt").orderBy(*HOUR_KEY)

    def recent_chart(self, save_to: str | None = None) -> DataFrame:
        """Return chart data for the previous and current month, bypassing the store."""
        return charts.recent_chart(self._recent_pages(save_to), self.today).orderBy(
            *HOUR_KEY
        )

    def _new_run(self, job: str) -> WebPublisher:
        """Start a fresh run for a job that needs current data and must never resume an old run."""
        publisher = self.publisher.for_job(job)
        publisher.finish_run()
        return publisher

    def _recent_pages(self, save_to: str | None) -> DataFrame:
        current_month = F.lit(self.today.replace(day=1))
        months = self.sources.select(
            "series_id",
            F.explode(F.array(F.add_months(current_month, -1), current_month)).alias(
                "month_start"
            ),
            F.lit(REAL_TIME).alias("tier"),
        )
        fetched_pages = self._new_run("recent").month_pages(months, self.today)
        self.warehouse.reject_unsound(pages.validate_pages(fetched_pages))
        if save_to is not None:
            maintenance.export_recent_months(fetched_pages, self.today, save_to)
        return fetched_pages

    def _requests_and_readings(
        self, start: str, end: str
    ) -> tuple[DataFrame, DataFrame]:
        valid_requests = requests.valid_requests(self._typed(start, end))
        return valid_requests, self.warehouse.store.readings_near(
            requests.explode_request_years(valid_requests)
        )

    def _typed(self, start: str, end: str) -> DataFrame:
        start_date, end_date = parse_range(start, end)
        return self.sources.select(
            F.col("series_id").alias("request_id"),
            "series_id",
            F.lit(start_date.isoformat()).alias("starttime"),
            F.lit(end_date.isoformat()).alias("endtime"),
            timestamp_ntz_literal(self.today).alias("requested_at"),
        )
