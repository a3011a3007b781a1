"""Incrementally sync the store for requested date ranges, fetching only the months that need it.

Every write is either an overwrite or an idempotent merge, and the refresh plan is recomputed from
the store's contents on each run, so a run interrupted at any point can safely be retried.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.functions.times import month_of
from tierseries.model import FETCH_ORDER, MONTH_KEY, PAGE_KEY
from tierseries.operators import pages, requests
from tierseries.operators.catalog import (
    CATALOG_KEY,
    parse_index_pages,
    listings_to_intervals,
    merge_catalogs,
)
from tierseries.operators.feed import summarize_changes_by_month
from tierseries.operators.manifest import months_to_refresh, years_to_check
from tierseries.operators.quality import audit_values
from tierseries.operators.series import keep_last
from tierseries.operators.summaries import describe_years
from tierseries.overlap import run_concurrently
from tierseries.scratch import checkpointed, stage_to_parquet
from tierseries.sizing import fan_out, small_splits
from tierseries.sources.catalog_file import CatalogFile
from tierseries.sources.publishers import Publisher
from tierseries.sources.store import HourlyStore
from tierseries.sources.warehouse import Warehouse

NO_PAGE = "no_page"


@dataclass(frozen=True)
class SyncRun:
    """A completed sync. ``answers`` has one page per planned month, with its validation result."""

    warehouse: Warehouse
    requests: DataFrame
    answers: DataFrame

    def readings(self) -> DataFrame:
        """Return the requested readings currently in the store, without duplicates."""
        return read_requested(self.warehouse.store, self.requests)

    def report(self) -> DataFrame:
        """Summarize fetch attempts and stored readings per series and year with a planned month."""
        attempts = self.answers.groupBy(
            "series_id", F.year("month_start").alias("store_year")
        ).agg(F.count("*").alias("n_planned"), F.count("reason").alias("n_rejected"))
        stored_readings = self.warehouse.store.readings_near(
            attempts.withColumnRenamed("store_year", "year")
        )
        report = attempts.join(
            describe_years(stored_readings), ["series_id", "store_year"], "left"
        )
        return report.fillna(0, ["n_readings"])


def sync(
    raw_requests: DataFrame, warehouse: Warehouse, publisher: Publisher, today: date
) -> SyncRun:
    """Sync the store for a table of unvalidated date range requests.

    Invalid requests, failed index pages, and missing or invalid month pages go to the
    warehouse's rejects tables without failing the run.
    """
    run = _fetch_and_merge(raw_requests, warehouse, publisher, today)
    warehouse.store.tidy()
    return run


def run_nightly_update(
    feed: DataFrame,
    raw_requests: DataFrame,
    warehouse: Warehouse,
    publisher: Publisher,
    today: date,
) -> DataFrame:
    """Merge the feed, fetch what the requests still need, and report the changes by month.

    The report is materialized before ``store.tidy()``, while the store still holds the rows that
    this run replaced.
    """
    store = warehouse.store
    store.table.recover()
    baseline_version = store.table.last_change()
    store.merge_feed(feed)
    _fetch_and_merge(raw_requests, warehouse, publisher, today)
    with small_splits(warehouse.spark):
        hourly_diff = store.table.read_against(baseline_version, ["value_nt", "tier"])
        report = stage_to_parquet(summarize_changes_by_month(hourly_diff), "changes")
    store.tidy()
    return report


def audit_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    publisher: Publisher,
    today: date,
    repair: bool,
) -> DataFrame:
    """Refetch the page for every month and tier in the stored ``readings`` and report differences.

    With ``repair``, each month with a revised or withdrawn reading is merged again from its page.
    A month with mixed tiers uses the page of the best tier.
    """
    publisher = publisher.for_job("audit")
    months = readings.select(
        "series_id", month_of("ts").alias("month_start"), "tier"
    ).distinct()
    responses = _fetch_planned_pages(publisher, checkpointed(months), today)
    valid_pages = pages.filter_valid_pages(responses)
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_to_parquet(audit_values(readings, valid_pages), "audit"),
        lambda: warehouse.reject_unsound(responses),
    )
    if repair:
        changed_months = report.filter(F.col("n_revised") + F.col("n_withdrawn") > 0)
        best_pages = pages.filter_valid_pages(pages.drop_superseded_pages(responses))
        repair_pages = checkpointed(
            best_pages.join(changed_months, list(MONTH_KEY), "left_semi")
        )
        warehouse.store.merge_pages(repair_pages, one_per_month=True)
        warehouse.store.tidy()
    publisher.finish_run()
    return report


def ingest_index_pages(index_pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the catalog from final and provisional index pages, and return the saved catalog.

    A page whose latest fetch failed goes to the rejects table. Its saved interval is preserved, so
    that a transient publisher failure does not downgrade the series' entire history to real-time.
    """
    listings = checkpointed(parse_index_pages(fan_out(index_pages, "fetch_id")))
    failed_pages = keep_last(listings, CATALOG_KEY, FETCH_ORDER).filter(
        ~pages.is_valid_page()
    )
    catalog, _ = run_concurrently(
        warehouse.spark,
        lambda: save_catalog(
            warehouse.catalog, listings_to_intervals(listings), keep_unlisted=True
        ),
        lambda: warehouse.rejected_indexes.append_new(failed_pages),
    )
    return catalog


def save_catalog(
    catalog_file: CatalogFile, catalog: DataFrame, keep_unlisted: bool
) -> DataFrame:
    """Overwrite the catalog file and return its contents as read back.

    With ``keep_unlisted``, existing intervals with no entry in the new catalog are preserved.
    """
    if keep_unlisted and catalog_file.exists():
        catalog = merge_catalogs(catalog_file.read(), catalog)
    catalog_file.write(catalog)
    return catalog_file.read()


def plan_refresh(
    valid_requests: DataFrame, warehouse: Warehouse, today: date
) -> DataFrame:
    """Return the months to fetch for the requests, based only on the store and catalog."""
    stored_readings = warehouse.store.readings_near(
        years_to_check(valid_requests, today)
    )
    return months_to_refresh(
        valid_requests, stored_readings, warehouse.catalog.read(), today
    )


def materialize_refresh_plan(
    valid_requests: DataFrame, warehouse: Warehouse, today: date
) -> DataFrame:
    """Materialize :func:`plan_refresh`, distributing the store's files evenly across tasks."""
    with small_splits(warehouse.spark):
        return checkpointed(plan_refresh(valid_requests, warehouse, today))


def read_requested(store: HourlyStore, valid_requests: DataFrame) -> DataFrame:
    """Return the distinct stored readings covered by the requests, without fetching."""
    stored_readings = store.readings_near_months(
        requests.explode_request_months(valid_requests)
    )
    return requests.filter_to_requests(stored_readings, valid_requests)


def explain_backlog(
    planned_months: DataFrame, publisher: Publisher, today: date
) -> DataFrame:
    """Report why each month in a plan computed right after a sync would be fetched again."""
    responses = pages.validate_pages(publisher.month_pages(planned_months, today))
    cause = (
        F.when(F.col("month_start") == today.replace(day=1), "open_month")
        .when(F.isnull("fetch_id"), NO_PAGE)
        .when(~pages.is_valid_page(), "bad_page")
        .when(F.col("is_stale"), "still_stale")
        .otherwise("gap")
    )
    return planned_months.join(responses, list(PAGE_KEY)).select(
        *PAGE_KEY, cause.alias("cause")
    )


def _fetch_and_merge(
    raw_requests: DataFrame, warehouse: Warehouse, publisher: Publisher, today: date
) -> SyncRun:
    spark, store, publisher = (
        warehouse.spark,
        warehouse.store,
        publisher.for_job("sync"),
    )
    all_requests = checkpointed(requests.validate_requests(raw_requests))
    valid_requests = all_requests.filter(requests.is_valid())
    run_concurrently(
        spark,
        lambda: warehouse.rejected_requests.append_new(
            all_requests.filter(~requests.is_valid())
        ),
        lambda: ingest_index_pages(
            publisher.index_pages(valid_requests, today), warehouse
        ),
    )

    store.table.recover()
    responses = _fetch_planned_pages(
        publisher, materialize_refresh_plan(valid_requests, warehouse, today), today
    )
    run_concurrently(
        spark,
        lambda: warehouse.reject_unsound(responses),
        lambda: store.merge_pages(
            pages.filter_valid_pages(responses), one_per_month=True
        ),
    )
    publisher.finish_run()
    return SyncRun(warehouse, valid_requests, responses)


def _fetch_planned_pages(
    publisher: Publisher, planned_months: DataFrame, today: date
) -> DataFrame:
    responses = pages.validate_pages(publisher.month_pages(planned_months, today))
    reason = F.when(F.isnull("fetch_id"), NO_PAGE).otherwise(F.col("reason"))
    return checkpointed(responses.withColumn("reason", reason))
