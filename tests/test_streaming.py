"""Tests for streaming jobs with revisions, out-of-order data, duplicates and failures."""

import itertools
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    make_arrow_table,
    at,
    list_parquet_files,
    delivery,
    make_feed_df,
    make_index_page_row,
    index_pages,
    month,
    month_pages,
    page,
    collect_sorted_rows,
    make_series_rows,
    make_store_df,
    make_raw_requests_df,
)
from tests.comparing import assert_same_rows, run_sql
from tierseries import sizing
from tierseries.cli import main
from tierseries.queries.registry import get_reference_sql
from tierseries.queries.snapshot import NOW
from tierseries.sources import landing
from tierseries.sources.tables import SCHEMAS, Tables
from tierseries.sources.warehouse import Warehouse
from tierseries.streaming import job as stream_job
from tierseries.streaming.feed_views import DailySummary, StormCatalog, ThresholdAlerts
from tierseries.streaming.job import read_inbox
from tierseries.streaming.monitors import FetchHealth, SeriesFreshness
from tierseries.streaming.refresh import StoreRefresh
from tierseries.streaming.store_lookups import RequestResults, TierPromotions

# Query name -> (job factory that takes a warehouse, source tables that the job streams).
JOBS = {
    "stream_refresh": (StoreRefresh, ["month_pages"]),
    "stream_storm_episodes": (StormCatalog, ["hourly_feed"]),
    "stream_daily_summary": (DailySummary, ["hourly_feed"]),
    "stream_threshold_alerts": (ThresholdAlerts, ["hourly_feed"]),
    "stream_series_freshness": (lambda w: SeriesFreshness(w, NOW), ["month_pages"]),
    "stream_fetch_health": (FetchHealth, ["month_pages", "index_pages"]),
    "stream_tier_promotions": (
        lambda w: TierPromotions(w, w.store.readings()),
        ["index_pages"],
    ),
    "stream_request_answers": (
        lambda w: RequestResults(w, w.store.readings()),
        ["range_requests"],
    ),
}

# Timestamp column used to split each table's later batches, so each touches only some partitions.
TIME_COLUMNS = {
    "hourly_feed": "ts",
    "month_pages": "fetched_at",
    "index_pages": "fetched_at",
    "range_requests": "requested_at",
}


def make_overlapping_batches(table, time_column):
    """Return three batches: a random sample, then the rest plus duplicates, split by odd/even month."""
    indices = random.Random(0).sample(range(len(table)), len(table))
    first = indices[: len(indices) * 6 // 10]
    rest = indices[len(indices) * 4 // 10 :]
    is_odd_month = [ts.month % 2 for ts in table[time_column].to_pylist()]
    later_batches = [
        [n for n in rest if is_odd_month[n]],
        [n for n in rest if not is_odd_month[n]],
    ]
    return [table.take(batch) for batch in (first, *later_batches)]


def run_badly(spark, name, data_dir, work_dir):
    """Run a job on out-of-order, duplicated rows, crashing after a batch is written but not committed."""
    make_job, tables = JOBS[name]
    warehouse = Warehouse(spark, str(work_dir / "warehouse"))
    warehouse.store.replace_years(Tables(spark, data_dir).read("hourly_store"))

    def stage_batch(batch_index):
        for table in tables:
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            (work_dir / table).mkdir(exist_ok=True)
            batch = make_overlapping_batches(rows, TIME_COLUMNS[table])[batch_index]
            pq.write_table(batch, work_dir / table / f"{batch_index}.parquet")
        return [
            read_inbox(spark, str(work_dir / table), SCHEMAS[table]) for table in tables
        ]

    failing_job = make_job(warehouse)
    original_update = failing_job.update

    def update_then_crash(batch):
        original_update(batch)
        raise ConnectionError("made-up crash")

    failing_job.update = update_then_crash
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        failing_job.catch_up(*stage_batch(0))
    restarted_job = make_job(Warehouse(spark, warehouse.root))
    restarted_job.catch_up(*stage_batch(1))
    restarted_job.catch_up(*stage_batch(2))
    return restarted_job.result().toArrow()


@pytest.fixture(scope="module")
def badly_run(spark, awkward_dir, tmp_path_factory):
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            name: pool.submit(
                run_badly, spark, name, awkward_dir, tmp_path_factory.mktemp(name)
            )
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_despite_reordering_duplicates_and_crash(
    badly_run, awkward_dir, name
):
    assert_same_rows(
        badly_run[name].result(), run_sql(get_reference_sql(name), awkward_dir)
    )


@pytest.fixture
def revise(spark):
    """Provide a function that applies one batch of revised values to a job and returns its result rows."""
    batch_ids = itertools.count()

    def apply_batch(job, values):
        batch_id = next(batch_ids)
        rows = [
            delivery(batch_id, ts, value, "2024-03-01") for ts, value in values.items()
        ]
        job.update(job.prepare(make_feed_df(spark, *rows)))
        return collect_sorted_rows(job.result().drop("series_id"))

    return apply_batch


def test_revisions_extend_merge_split_and_remove_storms_across_year_boundary(
    warehouse, revise
):
    job = StormCatalog(warehouse)
    a = "2023-12-31 22:00"
    b = "2023-12-31 23:00"
    c = "2024-01-01 00:00"
    d = "2024-01-01 01:00"
    assert revise(job, {a: -60, b: -61, d: -70}) == [
        (at(a), at(b), 2, -61, False),
        (at(d), at(d), 1, -70, False),
    ]
    assert revise(job, {c: -51}) == [(at(a), at(d), 4, -70, False)]
    assert revise(job, {c: -50, d: None}) == [(at(a), at(b), 2, -61, True)]
    assert revise(job, {a: 0, b: 9999}) == []


def test_non_storm_hour_in_unchanged_month_ends_new_storm(warehouse, revise):
    job = StormCatalog(warehouse)
    last_hour = "2023-12-31 23:00"
    assert revise(job, {last_hour: 0, "2024-01-01 00:00": 0}) == []
    assert revise(job, {last_hour: -60}) == [
        (at(last_hour), at(last_hour), 1, -60, True)
    ]


def test_daily_summary_drops_day_when_all_readings_are_deleted(warehouse, revise):
    job = DailySummary(warehouse)
    assert revise(job, {"2024-01-01": -80}) == [(month("2024-01"), 1, -80, -80, -80, 1)]
    assert revise(job, {"2024-01-01": -5}) == [(month("2024-01"), 1, -5, -5, -5, 0)]
    assert revise(job, {"2024-01-01": None}) == []


def test_alert_keeps_first_reported_value(warehouse, revise):
    job = ThresholdAlerts(warehouse)
    for value, status in [(-80, "standing"), (-50, "revised"), (None, "withdrawn")]:
        assert [row[2:] for row in revise(job, {"2024-01-01": value})] == [
            (-80, value, status)
        ]


def test_late_arriving_page_does_not_restore_deleted_reading(
    spark, warehouse, tmp_path
):
    january = month("2024-01")
    first_ts = at("2024-01-01")
    second_ts = at("2024-01-02")
    landing_dir = str(tmp_path / "landing")
    job = StoreRefresh(warehouse)
    batches = [
        [
            page(1, january, {first_ts: 5}, "P", "2024-03-01"),
            page(2, january, "made-up error body"),
        ],
        [page(3, january, {first_ts: 1, second_ts: 2}, "RT", "2024-01-03")],
    ]
    for batch in batches:
        landing.land_pages(month_pages(spark, *batch), landing_dir)
        job.catch_up(landing.stream_landed_pages(spark, landing_dir, 2**20))
        assert collect_sorted_rows(job.result()) == [
            (1, first_ts, 5, "P", at("2024-03-01"))
        ]
        assert collect_sorted_rows(
            warehouse.rejected_pages.read(), "fetch_id", "reason"
        ) == [(2, "no_block")]


@pytest.mark.parametrize("name", list(JOBS)[:5])
def test_single_series_batch_appends_only_that_series_without_rewriting_files(
    spark, warehouse, name
):
    make_job, (table,) = JOBS[name]
    job, hour = make_job(warehouse), "2024-01-01"

    def apply_batch(base_id, value, *series_ids):
        if table == "hourly_feed":
            rows = [
                delivery(base_id + n, hour, value, hour, series=n) for n in series_ids
            ]
            job.update(job.prepare(make_feed_df(spark, *rows)))
        else:
            rows = [
                page(base_id + n, month("2024-01"), value, series=n) for n in series_ids
            ]
            job.update(job.prepare(month_pages(spark, *rows)))
        return list_parquet_files(warehouse.root)

    files_before = apply_batch(0, -60, 1, 2, 3)
    files_after = apply_batch(10, -70, 2)
    added_tables = [
        pq.ParquetFile(f"{warehouse.root}/{name}").read()
        for name in files_after - files_before
    ]
    assert files_before < files_after
    assert {
        series for rows in added_tables for series in rows["series_id"].to_pylist()
    } == {2}


def test_storms_are_preserved_despite_prefilter_false_positives(
    warehouse, revise, monkeypatch
):
    monkeypatch.setattr(sizing, "_SIEVE_CLASSES", 1)
    monkeypatch.setattr(sizing, "_SIEVE_MARKS", 0)
    job = StormCatalog(warehouse)
    revise(job, {"2024-01-05": -60})
    assert [row[3] for row in revise(job, {"2024-02-05": -70})] == [-60, -70]


def test_restart_does_not_rescan_store(spark, warehouse):
    readings_df = make_store_df(spark, make_series_rows(at("2024-01-01"), [-60]))
    RequestResults(warehouse, readings_df)
    job = RequestResults(
        warehouse, readings_df.filter(F.raise_error("scanned again").isNull())
    )
    job.update(job.prepare(make_raw_requests_df(spark, ("2024-01-01", "2024-01-01"))))
    assert collect_sorted_rows(job.result(), "status", "min_nt") == [("partial", -60)]


def test_refresh_picks_up_store_changes(spark, warehouse):
    def make_readings_df(tier, *days):
        return make_store_df(
            spark, [row for day in days for row in make_series_rows(at(day), [1], tier)]
        )

    job = TierPromotions(warehouse, make_readings_df("RT", "2023-12-01", "2024-01-01"))
    index_row = make_index_page_row(1, "F", [month("2023-12"), month("2024-01")])
    job.update(job.prepare(index_pages(spark, index_row)))
    assert collect_sorted_rows(job.result(), "n_behind") == [(1,), (1,)]
    job.refresh(make_readings_df("P", "2024-01-01", "2024-01-02"))
    assert collect_sorted_rows(job.result(), "n_behind") == [(0,), (2,)]


@pytest.mark.parametrize("name", list(JOBS)[:6])
def test_restarts_match_single_run_when_clock_moves_backward(
    spark, tmp_path, backward_clock, name
):
    make_job, tables = JOBS[name]
    rows_by_table = {
        "hourly_feed": [
            delivery(n, "2024-01-01", -60 - n, "2024-03-01") for n in range(3)
        ],
        "month_pages": [page(n, month("2024-01"), n) for n in range(3)],
        "index_pages": [make_index_page_row(n, "F", []) for n in range(3)],
    }

    def run_job(warehouse_dir):
        job = make_job(Warehouse(spark, str(tmp_path / warehouse_dir)))
        job.catch_up(
            *[read_inbox(spark, str(tmp_path / x), SCHEMAS[x]) for x in tables]
        )
        return job

    for n in range(3):
        for table in tables:
            (tmp_path / table).mkdir(exist_ok=True)
            rows = make_arrow_table(SCHEMAS[table], rows_by_table[table][n : n + 1])
            pq.write_table(rows, tmp_path / table / f"{n}.parquet")
        restarted_job = run_job("restarted")
    assert (
        collect_sorted_rows(restarted_job.result())
        == collect_sorted_rows(run_job("at-once").result())
        != []
    )


def test_view_is_compacted_at_configured_batch_interval(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "BATCHES_PER_COMPACTION", 2)
    job = DailySummary(warehouse)
    inbox_dir = str(tmp_path / "inbox")
    for n in range(2):
        feed_df = make_feed_df(spark, delivery(n, "2024-01-01", n, "2024-03-01"))
        feed_df.write.parquet(inbox_dir, mode="append")
        job.catch_up(read_inbox(spark, inbox_dir, SCHEMAS["hourly_feed"]))
    assert collect_sorted_rows(
        spark.read.parquet(job.days.path), "min_nt", "change_no"
    ) == [(1, 0)]


def test_follow_command_processes_backlog_in_batches_and_compacts(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    page_rows = [page(n, month("2024-01"), n) for n in range(5)]
    landing.land_pages(month_pages(spark, *page_rows), str(landing_dir))
    (landing_dir / "stray.html").write_text("made-up page that is in the wrong place")
    main(
        [
            "follow",
            "--warehouse",
            warehouse.root,
            "--batch-bytes",
            "10",
            str(landing_dir),
        ]
    )

    raw_df = spark.read.parquet(warehouse.store.table.path)
    assert collect_sorted_rows(raw_df.groupBy("value_nt", "change_no").count()) == [
        (4, 0, 744)
    ]
    ((url,),) = collect_sorted_rows(warehouse.rejected_pages.read(), "url")
    assert url.endswith("/stray.html")
