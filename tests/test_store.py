"""Tests for the hourly store and its underlying partitioned tables."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import (
    at,
    list_parquet_files,
    delivery,
    make_feed_df,
    make_df,
    month,
    month_pages,
    page,
    get_query_plan,
    make_valid_requests_df,
    collect_sorted_rows,
    make_series_rows,
    count_shuffled_rows,
    make_store_df,
)
from tierseries.model import CATALOG_FILE_SCHEMA
from tierseries.operators import pages
from tierseries.operators.feed import summarize_changes_by_month
from tierseries.operators.series import add_time_index
from tierseries.plans.maintenance import compact_store, merge_feed
from tierseries.plans.sync import plan_refresh, read_requested
from tierseries.sources import partitioned
from tierseries.sources.partitioned import TableLayout, PartitionedTable
from tierseries.sources.store import MAX_GROWTH_FACTOR, HourlyStore
from tierseries.sources.warehouse import Warehouse

HOUR = "2024-01-05 00:00"
STORED_AT = "2024-01-10"
JANUARY = month("2024-01")
VALUES_LAYOUT = TableLayout(
    "id bigint, day date, value int", ("id", "day"), dated_by="day", by_month=True
)

# Arrival order of feed batches (f<id>) and pages (p<id>) with equal fetch times -> expected winner.
TIE_BREAK_CASES = {
    "f9 p5 - -": "p5",
    "- p5 f2 -": "f2",
    "f9 p5 f9 -": "p5",
    "f9 p5 f2 -": "p5",
    "f2 p5 f9 -": "f9",
    "f2 p5 f9 p5": "f9",
    "f2 p5 f9 p4": "f9",
    "f2 p5 f9 p6": "p6",
    "f9 - f2 -": "f9",
    "- p5 - p4": "p5",
}

# Each case: stored (value, tier, fetch time), incoming (value, fetch time, tier), expected (value, tier).
MERGE_CASES = [
    ((-10, "RT", STORED_AT), (-12, "2024-02-01", "P"), (-12, "P")),
    ((-10, "F", STORED_AT), (-12, "2024-02-01", "P"), (-12, "P")),
    ((-10, "RT", STORED_AT), None, (-10, "RT")),
    (None, (-12, "2024-01-06", "RT"), (-12, "RT")),
    ((-10, "RT", STORED_AT), (9999, "2024-02-01 00:00", "P"), None),
    ((-10, "RT", STORED_AT), (None, "2024-02-01 00:00", "P"), None),
    ((-10, "RT", STORED_AT), (9999, "2024-01-31 23:59:59.9", "RT"), (-10, "RT")),
    ((-10, "P", STORED_AT), (-12, "2024-01-09", "RT"), (-10, "P")),
    ((-10, "RT", STORED_AT), (-12, STORED_AT, "F"), (-12, "F")),
    ((-10, "RT", None), (-12, "2024-01-06", "RT"), (-12, "RT")),
    ((None, "RT", STORED_AT), (-12, "2024-01-09", "RT"), None),
]


def make_new_year_rows(series, value=1):
    return [
        (series, at(f"{year}-01-01"), value, "F", None) for year in (2021, 2022, 2023)
    ]


def test_merge_rules(spark, warehouse):
    stored_rows = [
        (n, at(HOUR), old[0], old[1], old[2] and at(old[2]))
        for n, (old, _, _) in enumerate(MERGE_CASES)
        if old
    ]
    feed_rows = [
        delivery(n, HOUR, *new, series=n)
        for n, (_, new, _) in enumerate(MERGE_CASES)
        if new
    ]
    warehouse.store.replace_years(make_store_df(spark, stored_rows))
    merge_feed(make_feed_df(spark, *feed_rows), warehouse.store)
    expected = [(n, *result) for n, (_, _, result) in enumerate(MERGE_CASES) if result]
    assert (
        collect_sorted_rows(warehouse.store.readings(), "series_id", "value_nt", "tier")
        == expected
    )


def test_replaying_old_feed_batch_is_noop(spark, warehouse):
    fetched_at = "2024-02-02"
    old = [
        delivery(1, "2024-01-01", -1, fetched_at),
        delivery(1, "2024-01-02", 9, fetched_at),
    ]
    new = [
        delivery(2, "2024-01-01", None, fetched_at),
        delivery(2, "2024-01-02", 2, fetched_at),
    ]
    for batch in (old + new, old, []):
        merge_feed(make_feed_df(spark, *batch), warehouse.store)
        assert collect_sorted_rows(warehouse.store.readings(), "ts", "value_nt") == [
            (at("2024-01-02"), 2)
        ]


def merge_tied_updates(spark, store, updates):
    """Merge one update per series: ``f<id>`` is a feed batch, ``p<id>`` a page that deletes the hour."""
    fetched_at = "2024-02-02"
    feed_rows = []
    page_rows = []
    for series, label in updates.items():
        update_id = int(label[1:])
        if label.startswith("f"):
            feed_rows.append(
                delivery(
                    1000 * series + update_id,
                    HOUR,
                    update_id,
                    fetched_at,
                    series=series,
                )
            )
        else:
            page_rows.append(
                page(
                    1000 * series + update_id,
                    JANUARY,
                    {},
                    fetched=fetched_at,
                    series=series,
                )
            )
    if feed_rows:
        store.merge_feed(make_feed_df(spark, *feed_rows))
    if page_rows:
        store.merge_pages(
            pages.sound_pages(month_pages(spark, *page_rows)), one_per_month=True
        )


@pytest.mark.parametrize("compacts", [False, True])
def test_tie_break_prefers_new_delivery_and_ignores_replay(spark, warehouse, compacts):
    for step in range(4):
        store = HourlyStore(spark, warehouse.store.table.path)
        updates = {n: order.split()[step] for n, order in enumerate(TIE_BREAK_CASES)}
        merge_tied_updates(
            spark, store, {n: label for n, label in updates.items() if label != "-"}
        )
        if compacts:
            store.table.compact()
    winners = collect_sorted_rows(
        store.table.read().filter(f"ts = '{HOUR}'"), "delivery_id", "source"
    )
    assert [
        f"{source[0]}{delivery_id % 1000}" for delivery_id, source in winners
    ] == list(TIE_BREAK_CASES.values())


@pytest.mark.parametrize("lost", ["store", "page"])
def test_merge_can_be_retried_after_partial_write_failure(
    spark, warehouse, monkeypatch, lost
):
    store = warehouse.store
    original_merge = PartitionedTable.merge

    def failing_merge(table, *args):
        if table.path.endswith(lost):
            raise ConnectionError
        original_merge(table, *args)

    merge_tied_updates(spark, store, {1: "f9"})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PartitionedTable, "merge", failing_merge)
        merge_tied_updates(spark, store, {1: "p5"})
    for label in ("p5", "f9"):
        merge_tied_updates(spark, store, {1: label})
    assert store.readings().isEmpty()


def test_last_merge_wins_when_clock_moves_backward(spark, tmp_path, backward_clock):
    for value in range(4):
        table = PartitionedTable(spark, str(tmp_path / "table"), VALUES_LAYOUT)
        table.merge(make_df(spark, VALUES_LAYOUT.schema, [(1, JANUARY, -value)]))
        assert collect_sorted_rows(table.read(), "value") == [(-value,)]


def test_million_changed_series_in_one_month_do_not_shuffle_other_months(
    spark, tmp_path
):
    def make_values_df(n_series, month_start, value):
        return spark.range(n_series).selectExpr(
            "id", f"DATE '{month_start}' day", f"{value} value"
        )

    table = PartitionedTable(spark, str(tmp_path / "table"), VALUES_LAYOUT)
    n_changed = 2**20 + 1
    table.overwrite(
        make_values_df(300_000, "2024-02-01", 0).union(
            make_values_df(300_000, "2024-03-01", 0)
        )
    )
    table.merge(
        make_values_df(n_changed, "2024-01-01", 1).union(
            make_values_df(10, "2024-02-01", 1)
        )
    )

    totals_df = table.read().groupBy("day").agg(F.count("*"), F.sum("value"))
    assert count_shuffled_rows(totals_df) == pytest.approx(n_changed, rel=0.005)
    assert [row[1:] for row in collect_sorted_rows(totals_df)] == [
        (n_changed, n_changed),
        (300_000, 10),
        (300_000, 0),
    ]
    other_months_df = table.read().filter("day >= '2024-02-01'").agg(F.sum("value"))
    assert 20 <= count_shuffled_rows(other_months_df) < 40


def test_single_series_request_does_not_shuffle_changes_in_other_series(
    spark, warehouse
):
    store = warehouse.store
    requests_df = make_valid_requests_df(spark, ("2024-01-01", "2024-01-01"), series=1)
    rows = [
        row
        for n in range(9)
        for row in make_series_rows(at("2024-01-01"), [1] * 100, series=n)
    ]
    store.replace_years(make_store_df(spark, rows))
    store.merge_feed(
        make_feed_df(spark, *[delivery(n, HOUR, 5, HOUR, series=n) for n in range(9)])
    )
    for result_df in (
        read_requested(store, requests_df),
        plan_refresh(requests_df, warehouse, date(2024, 3, 20)),
    ):
        assert 100 < count_shuffled_rows(result_df) < 200


def test_single_month_request_does_not_shuffle_changes_in_other_months(
    spark, warehouse
):
    store = warehouse.store
    requests_df = make_valid_requests_df(spark, ("2024-01-31", "2024-01-31"))
    store.replace_years(
        make_store_df(spark, make_series_rows(at("2024-01-31"), [1] * 600))
    )
    changes = [
        delivery(1, day, 5, "2024-03-01") for day in ("2024-01-31", "2024-02-01")
    ]
    store.merge_feed(make_feed_df(spark, *changes))
    result_df = read_requested(store, requests_df)
    assert 24 < count_shuffled_rows(result_df) < 40
    assert collect_sorted_rows(result_df.groupBy("value_nt").count()) == [
        (1, 23),
        (5, 1),
    ]


@pytest.mark.parametrize("one_per_month", [False, True])
def test_merge_pages_partitions_by_month_without_shuffling_hourly_rows(
    slicing_session, tmp_path, monkeypatch, one_per_month
):
    store = HourlyStore(slicing_session, str(tmp_path / "store"))
    written_dfs = {}
    original_writer = PartitionedTable._writer

    def spy_writer(table, df):
        written_dfs[table.path] = df
        return original_writer(table, df)

    monkeypatch.setattr(PartitionedTable, "_writer", spy_writer)
    monkeypatch.setattr(pages, "_MAX_PAGES_PER_TASK", 10)
    page_rows = [
        page(n, JANUARY if n else month("2024-02"), n, series=n) for n in range(40)
    ]
    store.merge_pages(
        pages.sound_pages(month_pages(slicing_session, *page_rows)), one_per_month
    )

    assert 40 <= count_shuffled_rows(written_dfs[store.table.path]) <= 3 * 40
    files_per_partition = Counter(
        str(Path(name).parent) for name in list_parquet_files(store.table.path)
    )
    assert files_per_partition == {"year=2024/month=1": 4, "year=2024/month=2": 1}
    hour_counts = collect_sorted_rows(
        store.readings().groupBy("series_id", "value_nt").count()
    )
    assert hour_counts == [(n, n, 744 if n else 696) for n in range(40)]


def test_compacted_partitions_are_read_in_one_scan_without_shuffle(spark, warehouse):
    warehouse.store.replace_years(make_store_df(spark, make_new_year_rows(1)))
    warehouse.store.merge_feed(make_feed_df(spark, delivery(1, HOUR, 5, STORED_AT)))
    plan = get_query_plan(
        warehouse.store.readings_between(date(2021, 1, 1), date(2023, 12, 31))
    )
    assert plan.count(") Scan parquet") == 1 and "Exchange" not in plan


def test_repeated_merges_keep_partitions_within_max_growth_factor(spark, warehouse):
    store, start = warehouse.store, at("2024-01-31")
    store.replace_years(make_store_df(spark, make_series_rows(start, [1] * 48)))
    initial_files = list_parquet_files(store.table.path)
    hours = [f"2024-01-31 {hour:02}:00" for hour in range(20)] + ["2024-02-01"]
    for _ in range(4):
        merge_feed(
            make_feed_df(spark, *[delivery(1, ts, 5, "2024-03-01") for ts in hours]),
            store,
        )
        row_counts = collect_sorted_rows(
            spark.read.parquet(store.table.path).groupBy("month").count(), "count"
        )
        assert max(row_counts) <= (MAX_GROWTH_FACTOR * 24,)
    (unchanged_file,) = initial_files & list_parquet_files(store.table.path)
    assert "month=2" in unchanged_file
    assert collect_sorted_rows(store.readings().groupBy("value_nt").count()) == [
        (1, 27),
        (5, 21),
    ]


def test_many_small_merges_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_CHANGES", 2)
    table = PartitionedTable(spark, str(tmp_path / "table"), VALUES_LAYOUT)
    file_counts = []
    for key in range(3):
        table.merge(make_df(spark, VALUES_LAYOUT.schema, [(key, JANUARY, 0)]))
        table.compact_overgrown(math.inf)
        file_counts.append(len(list_parquet_files(str(tmp_path))))
    assert file_counts == [1, 2, 1] and table.read().count() == 3


def test_change_report_does_not_shuffle_unchanged_months(spark, warehouse):
    store = warehouse.store
    rows = [
        row
        for n in range(3)
        for row in make_series_rows(at("2024-01-31"), [1] * 600, series=n)
    ]
    store.replace_years(make_store_df(spark, rows))
    store.merge_feed(make_feed_df(spark, delivery(1, "2024-01-31", 2, "2024-03-01")))
    baseline_change = store.table.last_change()
    changes = {
        "2024-01-30": 3,
        "2024-01-31": 2,
        "2024-01-31 01:00": None,
        "2024-01-31 02:00": 4,
    }
    store.merge_feed(
        make_feed_df(spark, *[delivery(2, *x, "2024-03-02") for x in changes.items()])
    )

    report_df = summarize_changes_by_month(store.table.read_against(baseline_change))
    assert count_shuffled_rows(report_df) < 24 + 5 + 20
    assert collect_sorted_rows(report_df.filter("n_from_feed > 0")) == [
        (1, JANUARY, 21, 3, 0, 30, 1, 1, 1)
    ]


def test_paths_are_not_treated_as_glob_patterns(spark, tmp_path):
    for value, name in enumerate(["w1", "w[1]", "w*", "{w1,x}"]):
        warehouse = Warehouse(spark, str(tmp_path / name))
        for _ in range(2):
            warehouse.store.replace_years(
                make_store_df(spark, make_new_year_rows(value, value))
            )
        warehouse.catalog.write_entries(
            make_df(spark, CATALOG_FILE_SCHEMA, [(value, "F", "", "")])
        )
        assert (
            collect_sorted_rows(warehouse.store.readings(), "value_nt")
            == [(value,)] * 3
        )
        assert collect_sorted_rows(warehouse.catalog.read_entries(), "series_id") == [
            (value,)
        ]


def test_single_row_merge_is_append_only_and_does_not_shuffle_other_series(
    spark, warehouse
):
    store = warehouse.store
    rows = [
        row
        for n in range(12)
        for row in make_series_rows(at("2022-01-31"), [1] * 48, series=n)
    ]
    store.replace_years(make_store_df(spark, rows))
    initial_files = list_parquet_files(store.table.path)
    merge_feed(make_feed_df(spark, delivery(1, "2022-02-01", 5, "2024-01-01")), store)

    (added_file,) = initial_files ^ list_parquet_files(store.table.path)
    assert pq.read_metadata(f"{store.table.path}/{added_file}").num_rows == 1
    assert 24 < count_shuffled_rows(store.readings()) < 30
    merged_rows = collect_sorted_rows(store.readings())
    assert [row[2] for row in merged_rows] == [1] * 72 + [5] + [1] * 503

    store.table.compact()
    rewritten_files = initial_files ^ list_parquet_files(store.table.path)
    assert {str(Path(name).parent) for name in rewritten_files} == {"year=2022/month=2"}
    assert (
        collect_sorted_rows(
            spark.read.parquet(store.table.path), *store.readings().columns
        )
        == merged_rows
    )


def test_replace_years_clears_months_missing_from_input(spark, warehouse):
    warehouse.store.replace_years(make_store_df(spark, make_new_year_rows(1)))
    for _ in range(2):
        warehouse.store.replace_years(
            make_store_df(spark, make_series_rows(at("2022-06-01"), [7]))
        )
        assert collect_sorted_rows(warehouse.store.readings(), "ts", "value_nt") == [
            (at("2021-01-01"), 1),
            (at("2022-06-01"), 7),
            (at("2023-01-01"), 1),
        ]
    raw_df = spark.read.parquet(warehouse.store.table.path)
    assert raw_df.filter("series_id IS NULL OR ts IS NULL OR tier IS NULL").isEmpty()


def test_range_read_includes_full_end_date_and_prunes_other_years(spark, warehouse):
    rows = make_new_year_rows(1) + make_series_rows(
        at("2022-01-15 22:00"), [None, 2, 3]
    )
    warehouse.store.replace_years(make_store_df(spark, rows))
    result_df = warehouse.store.readings_between(date(2022, 1, 1), date(2022, 1, 15))
    assert collect_sorted_rows(result_df, "value_nt") == [(1,), (2,)]
    assert all("year=2022" in name for name in result_df.inputFiles())
    assert warehouse.store.readings_between(
        date(1990, 1, 1), date(1991, 1, 1)
    ).isEmpty()


def test_missing_store_reads_as_empty_and_is_not_created(warehouse):
    assert warehouse.store.readings().isEmpty()
    assert warehouse.store.readings_between(
        date(2022, 1, 1), date(2022, 1, 15)
    ).isEmpty()
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("dying_mode", ["append", "overwrite"])
def test_failed_compaction_loses_no_rows(spark, tmp_path, monkeypatch, dying_mode):
    store = HourlyStore(spark, str(tmp_path / "store"))
    original_write = DataFrameWriter.parquet
    store.replace_years(make_store_df(spark, make_new_year_rows(1)))
    store.merge_feed(make_feed_df(spark, delivery(1, "2022-01-02", 2, "2024-01-01")))

    def failing_write(writer, path, mode):
        if mode != dying_mode:
            return original_write(writer, path, mode=mode)
        if mode == "overwrite":
            (tmp_path / "store/year=2022/month=1").rename(tmp_path / "half-swapped")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        store.table.compact()
    if dying_mode == "overwrite":
        with pytest.raises(RuntimeError, match="unfinished"):
            store.readings()

    for batch_id in (3, 4):
        store.merge_feed(
            make_feed_df(spark, delivery(batch_id, f"2022-01-0{batch_id}", 5, HOUR))
        )
    assert [
        row[2] for row in collect_sorted_rows(compact_store(spark, store.table.path))
    ] == [1, 1, 2, 5, 5, 1]


def test_uncommitted_files_from_killed_write_do_not_create_duplicates(spark, tmp_path):
    store = HourlyStore(spark, str(tmp_path / "store"))
    df = make_store_df(spark, make_new_year_rows(1))
    HourlyStore(
        spark, f"{store.table.path}/_temporary/0/task_of_a_killed_job"
    ).replace_years(df)
    store.replace_years(df)
    assert collect_sorted_rows(store.readings()) == collect_sorted_rows(df)


def test_compaction_keeps_tombstones_and_is_idempotent(spark, warehouse):
    store = warehouse.store
    path = warehouse.store.table.path
    store.replace_years(make_store_df(spark, make_new_year_rows(1)))
    store.merge_feed(make_feed_df(spark, delivery(1, "2022-01-01", 9999, HOUR)))
    assert [row[2] for row in collect_sorted_rows(compact_store(spark, path))] == [
        1,
        None,
        1,
    ]
    files = list_parquet_files(warehouse.root)
    compact_store(spark, path)
    assert list_parquet_files(warehouse.root) == files and not any(
        Path(f"{path}-staging").iterdir()
    )


def test_append_new_deduplicates_keys_containing_nulls(spark, tmp_path):
    layout = TableLayout(
        "id bigint, part string, day date", ("id", "part"), dated_by="day"
    )
    table = PartitionedTable(spark, str(tmp_path), layout)
    rows = [(1, None, month("2024-01")), (1, "a", month("2024-01"))]
    for batch in (rows[:1] * 2, rows, rows):
        table.append_new(make_df(spark, layout.schema, batch))
    assert collect_sorted_rows(table.read()) == rows


def test_time_index_is_continuous_across_months_and_sorted(spark):
    start = at("2023-12-31 22:00")
    values = [1, ..., 1, 1]
    rows = make_series_rows(start, values, series=1) + make_series_rows(
        start, values, series=2
    )
    indexed_df = add_time_index(make_store_df(spark, rows[::-1])).select(
        "series_id", "row_no"
    )
    assert [tuple(row) for row in indexed_df.collect()] == [
        (s, n) for s in (1, 2) for n in (1, 2, 3)
    ]
