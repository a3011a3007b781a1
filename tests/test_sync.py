"""End-to-end sync tests against an archive and a local directory that mimics a publisher's site."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    at,
    delivery,
    make_feed_df,
    hours_in_month,
    make_index_html,
    make_index_page_row,
    index_pages,
    month,
    make_month_html,
    month_pages,
    page,
    collect_sorted_rows,
    make_series_rows,
    make_store_df,
    make_raw_requests_df,
)
from tierseries.cli import main
from tierseries.operators.manifest import TIER_FOLDERS
from tierseries.plans.collector import Collector, create_single_source
from tierseries.plans.sync import run_nightly_update, sync
from tierseries.sources.publishers import ArchivePublisher
from tierseries.sources.store import HourlyStore
from tierseries.sources.tables import Tables
from tierseries.sources.transfer import FetchPolicy
from tierseries.sources.warehouse import Warehouse

TODAY = date(2024, 3, 20)
JANUARY = month("2024-01")
FEBRUARY = month("2024-02")
MARCH = month("2024-03")


def publish_pages(site, tier, values_by_month):
    tier_dir = site / TIER_FOLDERS[tier]
    for month_start, values in values_by_month.items():
        (tier_dir / f"{month_start:%Y%m}").mkdir(parents=True, exist_ok=True)
        (tier_dir / f"{month_start:%Y%m}" / "index.html").write_text(
            make_month_html(month_start, values)
        )
    (tier_dir / "index.html").write_text(make_index_html(values_by_month))


@pytest.fixture
def site(tmp_path):
    root = tmp_path / "site"
    publish_pages(root, "P", {JANUARY: -2})
    publish_pages(root, "RT", {FEBRUARY: -3, MARCH: {at("2024-03-01"): -60}})
    return root


@pytest.fixture
def collector(spark, site, warehouse):
    policy = FetchPolicy(schemes=("file",))
    return Collector(
        create_single_source(spark, site.as_uri()), warehouse, policy, today=TODAY
    )


def counts(readings_df):
    return collect_sorted_rows(readings_df.groupBy("tier", "value_nt").count())


def lose_the_cluster(*_, **__):
    raise ConnectionError


def test_incremental_sync_fetches_only_open_month_and_tier_upgrades(
    spark, site, collector
):
    first_df = collector.sync("2024-01-31", "2024-3-2")
    assert counts(first_df) == [("P", -2, 24), ("RT", -60, 1), ("RT", -3, 696)]
    assert collector.warehouse.store.readings().count() == 744 + 696 + 1
    assert collect_sorted_rows(
        collector.missing_months("2024-01-01", "2024-03-02")
    ) == [(1, MARCH, 47, False)]

    publish_pages(site, "F", {JANUARY: dict.fromkeys(hours_in_month(JANUARY)[:-1], -1)})
    assert collect_sorted_rows(collector.stale_months("2024-01-31", "2024-03-02")) == [
        (1, JANUARY, "F", 744)
    ]
    second_df = collector.sync("2024-01-31", "2024-03-02")
    assert counts(second_df) == [("F", -1, 23), ("RT", -60, 1), ("RT", -3, 696)]
    assert (
        spark.read.parquet(collector.warehouse.store.table.path).count()
        == 744 + 696 + 1
    )

    fetched_df = spark.read.parquet(f"{collector.publisher.landing}/month_pages/*")
    assert collect_sorted_rows(fetched_df, "month_start", "tier") == [
        (JANUARY, "F"),
        (JANUARY, "P"),
        (FEBRUARY, "RT"),
        (MARCH, "RT"),
        (MARCH, "RT"),
    ]
    assert collect_sorted_rows(
        collector.chart("2024-03-01", "2024-03-31"), "below_threshold"
    ) == [(True,)]


def test_syncing_open_month_does_not_delete_readings(spark, collector):
    store = collector.warehouse.store
    store.replace_years(
        make_store_df(spark, make_series_rows(at("2024-03-02"), [-9], "RT"))
    )
    assert collect_sorted_rows(
        collector.sync("2024-03-01", "2024-03-31"), "value_nt"
    ) == [(-60,), (-9,)]
    fetch_dates = collect_sorted_rows(store.table.read().selectExpr("date(fetched_at)"))
    assert fetch_dates == [(None,), (TODAY,)]


def test_invalid_index_page_is_rejected_without_downgrading_tier(site, collector):
    collector.update_catalog()
    (site / "provisional/index.html").write_text("<p>Made-up maintenance notice</p>")
    assert counts(collector.sync("2024-01-31", "2024-01-31")) == [("P", -2, 24)]
    rejected_rows = collect_sorted_rows(
        collector.warehouse.rejected_indexes.read(), "tier", "reason"
    )
    assert rejected_rows == [
        ("F", "fetch_failed"),
        ("F", "fetch_failed"),
        ("P", "no_table"),
    ]


def test_request_starting_in_year_one_writes_rejects_to_single_partition(
    spark, warehouse
):
    publisher = ArchivePublisher(index_pages(spark), month_pages(spark))
    sync(
        make_raw_requests_df(spark, ("0001-01-01", "2024-03-01")),
        warehouse,
        publisher,
        TODAY,
    )
    assert warehouse.rejected_pages.read().count() == 2023 * 12 + 3
    assert len(list(Path(warehouse.rejected_pages.path).rglob("*=*"))) == 1


def test_resumed_mirror_does_not_refetch_pages(spark, site, collector, monkeypatch):
    archive_dir = f"{collector.warehouse.root}/archive"
    (site / "realtime/index.html").write_text(make_index_html([JANUARY, MARCH]))
    (site / "provisional/202401/index.html").write_text("")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Tables, "add_fetches", lose_the_cluster)
        collector.mirror(archive_dir)
    march_path = site / "realtime/202403/index.html"
    n_bytes = len(march_path.read_bytes())
    march_path.write_text("changed afterwards")

    assert collect_sorted_rows(collector.mirror(archive_dir).drop("series_id")) == [
        ("F", "failed", None, None, 0, 0, 0, 0),
        ("P", "ok", JANUARY, JANUARY, 0, 1, 0, 0),
        ("RT", "ok", JANUARY, MARCH, 1, 0, 1, n_bytes),
    ]
    assert Tables(spark, archive_dir).read("month_pages").count() == 3
    assert collector.warehouse.rejected_pages.read().count() == 2


def make_collector_for_day(collector, day):
    return Collector(
        collector.sources, collector.warehouse, collector.publisher.policy, today=day
    )


def test_sync_resumed_on_later_day_refetches_potentially_stale_pages(
    spark, site, collector, monkeypatch
):
    (site / "provisional/202401/index.html").rename(site / "not-yet-served")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HourlyStore, "merge_pages", lose_the_cluster)
        make_collector_for_day(collector, date(2024, 3, 2)).sync(
            "2024-01-01", "2024-03-31"
        )
    publish_pages(site, "P", {JANUARY: -2, month("2023-12"): -2})
    publish_pages(site, "RT", {FEBRUARY: -4, MARCH: {at("2024-03-19"): -70}})

    readings_df = collector.sync("2024-01-01", "2024-03-31")
    assert counts(readings_df) == [("P", -2, 744), ("RT", -70, 1), ("RT", -3, 696)]
    assert collect_sorted_rows(collector.warehouse.catalog.read(), "start_month") == [
        (month("2023-12"),)
    ]


def test_job_does_not_resume_interrupted_run_of_another_job(
    spark, site, collector, monkeypatch
):
    archive_dir = f"{collector.warehouse.root}/archive"
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Tables, "add_fetches", lose_the_cluster)
        collector.mirror(archive_dir)
    publish_pages(site, "RT", {FEBRUARY: -4, MARCH: -5})
    assert collect_sorted_rows(
        collector.current_month().select("value_nt").distinct()
    ) == [(-5,)]

    collector.mirror(archive_dir)
    main(["merge-pages", "--warehouse", collector.warehouse.root, archive_dir])
    stored_counts = counts(collector.warehouse.store.readings())
    assert stored_counts == [("P", -2, 744), ("RT", -60, 1), ("RT", -3, 696)]


def test_nightly_rerun_with_same_feed_does_not_overwrite_page_values(spark, warehouse):
    fetched_at, hour = "2024-02-02", "2024-01-05"
    page_row = page(
        1, JANUARY, dict.fromkeys(hours_in_month(JANUARY)[:24], 7), fetched=fetched_at
    )
    publisher = ArchivePublisher(index_pages(spark), month_pages(spark, page_row))
    feed_df = make_feed_df(spark, delivery(900, hour, -1, fetched_at))
    requests_df = make_raw_requests_df(spark, ("2024-01-01", "2024-01-01"))
    first_df, second_df = (
        run_nightly_update(feed_df, requests_df, warehouse, publisher, TODAY)
        for _ in "12"
    )
    assert collect_sorted_rows(first_df) == [(1, JANUARY, 0, 0, 24, 168, 24, 0, 0)]
    assert collect_sorted_rows(second_df) == [(1, JANUARY, 0, 0, 24, 168, 0, 0, 0)]


def test_audit_detects_and_applies_corrections_within_tier(spark, site, collector):
    stored_rows = make_series_rows(
        at("2024-01-01"), [-2, -9, -2], "P"
    ) + make_series_rows(at("2024-02-01"), [-3])
    collector.warehouse.store.replace_years(make_store_df(spark, stored_rows))
    publish_pages(site, "P", {JANUARY: dict.fromkeys(hours_in_month(JANUARY)[:2], -2)})

    report_df = collector.audit("2024-01-01", "2024-02-29", repair=True).drop(
        "series_id", "fetch_id"
    )
    assert collect_sorted_rows(report_df) == [
        (JANUARY, "P", 3, 0, 1, 1, 1, 7),
        (FEBRUARY, "F", 1, 1, 0, 0, 0, 0),
    ]
    assert counts(collector.warehouse.store.readings()) == [("F", -3, 1), ("P", -2, 2)]


def test_poll_infers_months_from_run_date_and_keeps_last_valid_file(site, collector):
    def poll_on(day, **html_by_subdir):
        for subdir, html in html_by_subdir.items():
            (site / "realtime" / subdir).mkdir(exist_ok=True)
            (site / "realtime" / subdir / "index.html").write_text(html)
        return make_collector_for_day(collector, day).poll()

    first = poll_on(
        date(2024, 2, 29),
        presentmonth=make_month_html(FEBRUARY, {at("2024-02-28"): -51}),
    )
    march_html = make_month_html(MARCH, {at("2024-03-01"): 4})
    second = poll_on(
        TODAY, presentmonth=march_html, lastmonth=make_month_html(FEBRUARY, -3)
    )
    third = poll_on(TODAY, presentmonth="<p>Made-up error page</p>")

    columns = ("month_start", "status", "n_readings", "hours_below")
    assert [
        collect_sorted_rows(run.report, *columns) for run in (first, second, third)
    ] == [
        [(JANUARY, "unserved", 0, 0), (FEBRUARY, "saved", 1, 1)],
        [(FEBRUARY, "saved", 696, 0), (MARCH, "saved", 1, 0)],
        [(FEBRUARY, "saved", 696, 0), (MARCH, "unsound", 0, 0)],
    ]
    assert (second.hours.count(), second.chart.count()) == (744, 697)
    assert third.hours.isEmpty()
    output_dir = Path(collector.warehouse.root, "months/0/1")
    assert len(list(output_dir.iterdir())) == 3
    assert (
        "2024-03-01 00:00:00\t4\n"
        in (output_dir / "series_2024_3_realtime.txt").read_text()
    )
    rejected_rows = collect_sorted_rows(
        collector.warehouse.rejected_pages.read(), "month_start", "reason"
    )
    assert rejected_rows == [(JANUARY, "fetch_failed"), (MARCH, "no_block")]


def test_current_month_does_not_require_store(collector, tmp_path):
    hours = collector.current_month(save_to=str(tmp_path / "saved")).toArrow()
    assert hours["ts"].to_pylist() == hours_in_month(MARCH)
    assert hours["value_nt"].to_pylist() == [-60] + [None] * 743
    saved_names = {path.stem for path in (tmp_path / "saved/0/1").iterdir()}
    assert saved_names == {"series_2024_2_lastmonth", "series_2024_3_realtime"}
    assert not collector.warehouse.store.table.exists()


def test_empty_store_returns_empty_chart(collector):
    assert collector.chart("2024-01-01", "2024-01-31").isEmpty()


@pytest.mark.parametrize("start", ["2024/01/01", "2024-02-30", "2024-03-03"])
def test_invalid_date_range_raises(collector, start):
    with pytest.raises(ValueError):
        collector.sync(start, "2024-03-02")


def test_interrupted_sync_can_be_retried(spark, warehouse, monkeypatch):
    warehouse.store.replace_years(
        make_store_df(spark, make_series_rows(at("2024-01-31 23:00"), [7, 8]))
    )
    publisher = ArchivePublisher(
        index_pages(spark, make_index_page_row(1, "P", [JANUARY])),
        month_pages(
            spark,
            page(1, FEBRUARY, 1, fetched="2024-03-01"),
            page(2, FEBRUARY, "<p>Made-up error page</p>", fetched="2024-03-02"),
            page(3, MARCH, {at("2024-03-01"): 9}),
        ),
    )
    requests_df = make_raw_requests_df(
        spark, ("2024-01-01", "2024-03-31"), ("yesterday", "today")
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HourlyStore, "merge_pages", lose_the_cluster)
        sync(requests_df, warehouse, publisher, TODAY)
    run = sync(requests_df, Warehouse(spark, warehouse.root), publisher, TODAY)

    assert collect_sorted_rows(run.readings(), "value_nt") == [(7,), (8,), (9,)]
    assert collect_sorted_rows(
        warehouse.rejected_requests.read(), "starttime", "status"
    ) == [("yesterday", "bad_start")]
    assert collect_sorted_rows(
        warehouse.rejected_pages.read(), "month_start", "reason", "html"
    ) == [
        (JANUARY, "no_page", None),
        (FEBRUARY, "no_block", "<p>Made-up error page</p>"),
    ]


def test_cli_syncs_and_exports(spark, site, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    publisher_args = [
        "--base-url",
        site.as_uri(),
        "--schemes",
        "file",
        "--today",
        "2024-03-20",
    ]
    output_path = str(tmp_path / "result")
    main(
        [
            "sync",
            *warehouse_args,
            *publisher_args,
            "--output",
            output_path,
            "2024-02-29",
            "2024-02-29",
        ]
    )
    main(["export-years", *warehouse_args, str(tmp_path / "years")])

    assert counts(spark.read.parquet(output_path)) == [("RT", -3, 24)]
    assert (
        len((tmp_path / "years/0/1_2024.txt").read_text().splitlines())
        == 1 + 744 + 696 + 1
    )


def test_cli_reads_store_without_publisher(spark, warehouse, capsys):
    warehouse.store.replace_years(
        make_store_df(spark, make_series_rows(at("2024-01-01"), [-77], series=5))
    )
    main(
        [
            "chart",
            "--warehouse",
            warehouse.root,
            "--series-id",
            "5",
            "2024-1-1",
            "2024-1-1",
        ]
    )
    assert "-77.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "start", "complaint"),
    [
        ("chart", "2024-02-01", "after its end"),
        ("sync", "2024-01-01", "--base-url is required"),
    ],
)
def test_cli_reports_invalid_arguments(command, start, complaint, capsys):
    with pytest.raises(SystemExit):
        main([command, "--warehouse", "unused", start, "2024-01-31"])
    assert complaint in capsys.readouterr().err
