"""Test that bundled and row-level deduplication select the same version of each hourly record."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_df, collect_sorted_rows, count_shuffled_rows
from tierseries import sizing
from tierseries.model import HOUR_KEY, HOURLY_STORE_SCHEMA
from tierseries.operators import bundles
from tierseries.operators.series import keep_last
from tierseries.sources.partitioned import PartitionedTable
from tierseries.sources.store import HourlyStore

ORDER_COLUMNS = ["fetched_at", "tier"]


def make_multi_series_feed(spark, n_series, value_expr, fetched_at):
    """Build a feed with two days of hourly rows and one batch per series."""
    hourly_df = spark.range(48 * n_series).selectExpr(
        "id div 48 AS series_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 HOUR * (id % 48) AS ts",
    )
    batch_exprs = [
        "series_id AS batch_id",
        "'P' AS tier",
        f"TIMESTAMP_NTZ '{fetched_at}' AS fetched_at",
    ]
    return hourly_df.selectExpr("*", f"double({value_expr}) AS value_nt", *batch_exprs)


@pytest.mark.parametrize("hours_at_once", [7, 2**17])
def test_edge_case_versions_match_window_deduplication(
    spark, monkeypatch, hours_at_once
):
    monkeypatch.setattr(bundles, "_HOURS_AT_ONCE", hours_at_once)
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    timestamps = [
        "1969-12-31 23:00",
        "2024-01-31 23:59:59.9",
        "2024-02-01",
        "2024-03-10 02:00",
    ]
    column_values = [
        [None, *range(20)],
        [None, *map(at, timestamps), *[at(f"2024-02-0{day}") for day in range(2, 6)]],
        [
            None,
            math.nan,
            -math.inf,
            -0.0,
            0.25,
            7.0,
            -32768.0,
            -32767.0,
            32766.0,
            1e300,
        ],
        [None, "F", "RT"],
        [None, at("2024-04-01")],
        [0, 1],
    ]
    rows = [tuple(map(rng.choice, column_values)) for _ in range(900)]
    versions_df = make_df(session, f"{HOURLY_STORE_SCHEMA}, is_old int", rows)
    versions_df = versions_df.withColumn("is_old", F.col("is_old") == 1)
    columns = versions_df.drop("is_old").columns

    def count_row_reprs(df):
        return Counter(map(repr, df.select(*columns).collect()))

    bundled_df = bundles.pack_bundles(versions_df, ORDER_COLUMNS, "is_old").repartition(
        2, *bundles.BUNDLE_GROUP
    )
    actual_df = bundles.resolve_latest_versions(bundled_df, ORDER_COLUMNS, "is_old")
    assert count_row_reprs(actual_df) == count_row_reprs(
        keep_last(versions_df, HOUR_KEY, [*ORDER_COLUMNS, "value_nt"])
    )
    expected_before_df = keep_last(
        versions_df.filter("is_old"), HOUR_KEY, [*ORDER_COLUMNS, "value_nt"]
    )
    assert count_row_reprs(
        actual_df.filter(F.isnotnull("before")).select("before.*")
    ) == count_row_reprs(expected_before_df)


def test_feed_merge_and_compaction_avoid_row_level_shuffle(
    spark, tmp_path, monkeypatch
):
    store = HourlyStore(spark, str(tmp_path / "store"))
    shuffle_counts = []
    original_writer = PartitionedTable._writer
    original_conf = spark.conf.getAll

    def spy_writer(table, df):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_writer(table, df)

    store.replace_years(make_multi_series_feed(spark, 10, 1, "2024-02-01"))
    monkeypatch.setattr(PartitionedTable, "_writer", spy_writer)
    store.merge_feed(make_multi_series_feed(spark, 6, 2, "2024-02-02"))
    store.table.compact()
    assert 0 < max(shuffle_counts) <= 20
    value_counts_df = spark.read.parquet(store.table.path).groupBy("value_nt").count()
    assert collect_sorted_rows(value_counts_df) == [(1, 4 * 48), (2, 6 * 48)]
    default_conf = spark.newSession().conf
    assert all(
        original_conf.get(key, default_conf.get(key)) == value
        for key, value in spark.conf.getAll.items()
    )


def test_partition_count_scales_with_hourly_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 480)
    bundled_df = bundles.repartition_bundles(
        bundles.pack_bundles(
            make_multi_series_feed(spark, 80, 1, "2024-02-01"), ORDER_COLUMNS
        )
    )
    partition_sizes = collect_sorted_rows(
        bundles.resolve_latest_versions(bundled_df, ORDER_COLUMNS)
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) <= (480 + 48,)


def make_updated_store(spark, path):
    """Return a store with two merges (300 series, two days) and the first merge's change number."""
    store = HourlyStore(spark, path)
    store.replace_years(
        make_multi_series_feed(spark, 301, 1, "2024-02-01").filter("hour(ts) > 0")
    )
    store.merge_feed(
        make_multi_series_feed(spark, 300, 2, "2024-02-03").filter("hour(ts) > 11")
    )
    first_change = store.table.last_change()
    store.merge_feed(
        make_multi_series_feed(spark, 300, "nullif(hour(ts), 5)", "2024-02-02")
    )
    return store, first_change


def test_large_change_report_avoids_row_level_shuffle(spark, tmp_path, monkeypatch):
    store, first_change = make_updated_store(spark, str(tmp_path / "store"))
    hourly_df = store.table.read_against(first_change)
    assert (
        count_shuffled_rows(hourly_df) <= (3 + 2) * 300
    ), "three bundles and two marks of change a series"
    monkeypatch.setattr(PartitionedTable, "_pays_to_bundle", lambda *_: False)
    assert Counter(hourly_df.collect()) == Counter(
        store.table.read_against(first_change).collect()
    )


def test_read_after_many_changes_avoids_row_level_shuffle(spark, tmp_path, monkeypatch):
    store, _ = make_updated_store(spark, str(tmp_path / "store"))
    hourly_df = store.table.read()
    assert (
        count_shuffled_rows(hourly_df) <= (3 + 2) * 300
    ), "three bundles and two marks of change a series"
    monkeypatch.setattr(PartitionedTable, "_pays_to_bundle", lambda *_: False)
    assert Counter(hourly_df.collect()) == Counter(store.table.read().collect())
