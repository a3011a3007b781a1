"""Poll real-time data daily, without using the store, catalog or index pages.

Publishers serve the current and previous month at two fixed URLs. Their content depends on the
date, so responses from earlier runs, complete or not, are never reused.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.functions.readings import is_storm
from tierseries.model import HOUR_KEY, MONTH_KEY
from tierseries.operators import charts, pages
from tierseries.operators.series import drop_missing
from tierseries.overlap import run_concurrently
from tierseries.plans.maintenance import export_recent_months
from tierseries.scratch import stage_to_parquet
from tierseries.sources.publishers import WebPublisher
from tierseries.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PollResult:
    """The output of one poll, unaffected by later runs.

    ``hours`` holds the current month's hourly values, with nulls for future hours. ``chart`` holds
    chart data for both months. ``report`` has one row per series and address.
    """

    hours: DataFrame
    chart: DataFrame
    report: DataFrame


def poll(publisher: WebPublisher, output_dir: str, today: date) -> PollResult:
    """Fetch both undated pages of every series and save them as text in ``<output_dir>/months``.

    There is one file per series, month and address, and only a valid page overwrites it. Invalid
    pages go to ``<output_dir>/rejected_pages`` with their rejection reason.
    """
    spark = publisher.sources.sparkSession
    publisher = publisher.for_job("poll")
    publisher.finish_run()
    fetched_pages = publisher.undated_pages(today)
    validated_pages = pages.validate_pages(fetched_pages)
    lines, _ = run_concurrently(
        spark,
        lambda: export_recent_months(fetched_pages, today, f"{output_dir}/months"),
        lambda: Warehouse(spark, output_dir).reject_unsound(validated_pages),
    )
    return PollResult(
        hours=pages.decode_hours(pages.get_recent_pages(fetched_pages, today)).select(
            *HOUR_KEY, "value_nt"
        ),
        chart=charts.recent_chart(fetched_pages, today),
        report=stage_to_parquet(
            _build_poll_report(validated_pages, lines, today), "poll"
        ),
    )


def _build_poll_report(
    validated_pages: DataFrame, lines: DataFrame, today: date
) -> DataFrame:
    """Return each page's ``status`` and metrics for the readings in its exported file."""
    status = (
        F.when(pages.is_valid_page(), "saved")
        .when(F.isnull("fetch_error"), "unsound")
        .otherwise("unserved")
    )
    by_month = drop_missing(lines).groupBy(*MONTH_KEY)
    metrics = {
        "n_readings": F.count("*"),
        "value_sum": F.sum("value_nt"),
        "last_ts": F.max("ts"),
        "hours_below": F.count_if(is_storm()),
    }
    file_stats = by_month.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return (
        validated_pages.withColumns({"run_date": F.lit(today), "status": status})
        .join(file_stats, list(MONTH_KEY), "left")
        .select("run_date", "series_id", "address", "month_start", "status", *metrics)
        .fillna(0, ["n_readings", "hours_below"])
    )
