"""Tests for the query plan and partitioning properties that jobs need on large or skewed data."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    list_parquet_files,
    get_query_plan,
    make_valid_requests_df,
    collect_sorted_rows,
    make_series_rows,
    count_shuffled_rows,
    make_store_df,
)
from tests.comparing import assert_same_rows, run_sql
from tierseries import scratch, sizing
from tierseries.models.shapes import extract_storm_shapes
from tierseries.operators import charts, coverage, pages, storms
from tierseries.overlap import run_concurrently
from tierseries.queries.registry import QUERIES, get_reference_sql
from tierseries.sizing import (
    KeyBloomFilter,
    prepare_join_lookup,
    crowded_keys,
    salted_join,
)
from tierseries.sources import publishers
from tierseries.sources.store import HourlyStore
from tierseries.sources.tables import Tables


def test_decoding_avoids_shuffles_and_python_udfs_and_parses_each_page_once(
    spark, sample_dir
):
    archive_df = Tables(spark, sample_dir).read("month_pages")
    plan = get_query_plan(pages.pages_to_store_updates(pages.sound_pages(archive_df)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_recent_month_filters_are_pushed_down(spark, sample_dir):
    plan = get_query_plan(QUERIES["current_month_series"](spark, sample_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "EqualTo(tier,RT)" in pushed_filters
        and "GreaterThanOrEqual(month_start,2024-03-01)" in pushed_filters
    )


def test_range_read_prunes_partitions_and_row_groups(spark, warehouse):
    warehouse.store.replace_years(
        make_store_df(spark, make_series_rows(at("2024-01-31"), [1] * 48))
    )
    plan = get_query_plan(
        warehouse.store.readings_between(date(2024, 2, 1), date(2024, 2, 2))
    )
    assert re.search(r"PartitionFilters: .*202402", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts,", plan)


@pytest.mark.parametrize(
    "name", ["rolling_day_stats", "suspect_readings", "storm_episodes", "gap_runs"]
)
def test_no_shuffle_partitions_by_series_id_alone(spark, sample_dir, name):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), \d+\)",
        get_query_plan(QUERIES[name](spark, sample_dir)),
    )
    assert shuffle_keys and "series_id" not in shuffle_keys


@pytest.mark.parametrize(
    ("name", "n_kept"), [("deepest_storms", 10), ("upsert_change_log", 1)]
)
def test_top_n_per_key_is_applied_before_shuffle(spark, sample_dir, name, n_kept):
    assert f"row_number(), {n_kept}, Partial" in get_query_plan(
        QUERIES[name](spark, sample_dir)
    )


def test_single_series_year_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    store_df = make_store_df(session, make_series_rows(at("2023-01-01"), [1] * 8760))
    HourlyStore(session, str(tmp_path)).replace_years(store_df)
    assert len(list_parquet_files(str(tmp_path))) > 1


@pytest.mark.parametrize(
    ("n_rows", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_exploded_lookup_is_broadcast_only_if_actual_size_is_small(spark, n_rows, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    underestimated_df = session.range(1).select(
        F.explode(F.sequence("id", F.lit(n_rows))).alias("id")
    )
    assert join in get_query_plan(
        session.range(10**6).join(prepare_join_lookup(underestimated_df), "id")
    )


@pytest.mark.parametrize(
    "name", ["sync_range", "chart_requested_ranges", "storm_mean_profile"]
)
def test_results_match_reference_sql_with_broadcast_disabled(spark, awkward_dir, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = QUERIES[name](session, awkward_dir)
    assert "Broadcast" not in get_query_plan(result_df)
    assert_same_rows(result_df, run_sql(get_reference_sql(name), awkward_dir))


def test_archive_ranking_window_excludes_html_column(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(publishers, "checkpointed", lambda df: df)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    archive_df = Tables(session, sample_dir).read("month_pages")
    months_df = session.sql(
        "SELECT 1 AS series_id, DATE '2024-01-01' AS month_start, 'RT' AS tier"
    )
    plan = get_query_plan(
        publishers.ArchivePublisher(archive_df, archive_df).month_pages(
            months_df, date.max
        )
    )
    window_inputs = re.findall(r"\) Window.*\nInput .*", plan)
    assert window_inputs and not any("html" in columns for columns in window_inputs)


def test_bloom_filter_has_no_false_negatives_when_key_types_differ(spark):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 7).selectExpr("int(id) AS id")
    filtered_rows = collect_sorted_rows(KeyBloomFilter(keys_df, ["id"]).passing(df))
    assert (
        set(collect_sorted_rows(keys_df)) <= set(filtered_rows)
        and len(filtered_rows) < 150
    )
    assert len(set(filtered_rows)) == len(filtered_rows)


def test_bloom_filter_hashes_key_once_per_row(spark):
    bloom_filter = KeyBloomFilter(scratch.checkpointed(spark.range(3)), ["id"])
    df = spark.range(100).select(F.bit_count("id").cast("bigint").alias("id"))
    (condition,) = re.findall(
        "Join condition: .*", get_query_plan(bloom_filter.passing(df))
    )
    assert "key_hash" in condition and "xxhash64" not in condition


def test_bloom_filter_has_low_false_positive_rate_with_a_million_keys(spark):
    bloom_filter = KeyBloomFilter(spark.range(10**6), ["id"])
    assert bloom_filter.passing(spark.range(-100_000, 0)).count() < 200


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_long_request_is_exploded_into_hours_across_partitions(spark, threshold):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    store_df = make_store_df(session, make_series_rows(at("2001-01-01"), [1, None, 1]))
    missing_df = coverage.find_missing_hours(
        make_valid_requests_df(session, ("2001-01-01", "2008-12-31")), store_df
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            missing_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 8 and sum(partition_sizes) == (8 * 365 + 2) * 24 - 2


def test_skewed_key_must_exceed_absolute_and_relative_thresholds(spark):
    def find_skewed_keys(n_rows, key_expr):
        return crowded_keys(
            spark.range(n_rows).selectExpr(f"{key_expr} AS key"), ["key"], 1000
        )

    assert collect_sorted_rows(
        find_skewed_keys(300_000, "if(id % 3 = 0, -1, id)"), "key"
    ) == [(-1,)]
    assert find_skewed_keys(300, "if(id % 3 = 0, -1, id)") is None
    assert find_skewed_keys(300_000, "id % 100") is None


@pytest.mark.parametrize(
    "name",
    [
        "latest_readings",
        "revision_history",
        "late_batches",
        "readings_as_known",
        "page_refetch_changes",
    ],
)
def test_results_match_reference_sql_when_skewed_keys_are_split(
    slicing_session, awkward_dir, name
):
    result_df = QUERIES[name](slicing_session, awkward_dir)
    assert "slice" in get_query_plan(result_df)
    assert_same_rows(result_df, run_sql(get_reference_sql(name), awkward_dir))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_spreads_skewed_key(slicing_session, how):
    skewed_df = slicing_session.range(3000).selectExpr(
        "id", "if(id < 1000, -1, id % 50) AS key"
    )
    lookup_df = slicing_session.range(-2, 60).selectExpr(
        "id AS fact", "floor(id / 2) AS key"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how, harmless_rows=100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    key_partitions = set(
        collect_sorted_rows(joined_df.select("key", F.spark_partition_id()))
    )
    assert sum(key == -1 for key, _ in key_partitions) > 1


def test_storm_join_scales_partitions_and_filters_non_storm_days_before_shuffle(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    values = [-60] + [-30] * 999
    rows = [
        row
        for n in range(10)
        for row in make_series_rows(at("2024-01-01"), values, series=n)
    ]
    store_df = make_store_df(session, rows)
    joined_df = storms.join_readings_to_onsets(
        store_df, storms.find_storm_onsets(store_df), before=0, after=47
    )
    assert count_shuffled_rows(joined_df) < 10 * 60 and joined_df.count() == 10 * 48

    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 96)
    shapes_df = extract_storm_shapes(store_df)
    assert [row.shape for row in shapes_df.collect()] == [[1] + [0.5] * 47] * 10
    assert "hashpartitioning(series_id, onset, 5)" in get_query_plan(shapes_df)


def test_range_chart_handles_many_requests_for_same_day(spark):
    requests_df = make_valid_requests_df(spark, *[("2024-03-01", "2024-03-01")] * 2000)
    store_df = make_store_df(spark, make_series_rows(at("2024-03-01 21:00"), [1] * 5))
    chart_df = charts.build_range_chart(requests_df, store_df)
    counts_df = chart_df.groupBy("request_id", "axis_end").count()
    assert collect_sorted_rows(counts_df) == [
        (n, at("2024-03-01 23:00"), 3) for n in range(2000)
    ]


def test_range_chart_scans_store_once(spark):
    store_df = make_store_df(spark, make_series_rows(at("2024-02-29 21:00"), [1] * 50))
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    requests_df = make_valid_requests_df(
        spark, ("2024-02-29", "2024-03-01"), ("2024-03-02", "2024-03-09")
    )
    chart_df = charts.build_range_chart(
        requests_df, store_df.mapInArrow(count_rows, store_df.schema)
    )
    assert collect_sorted_rows(
        chart_df.groupBy("request_id", "axis_start", "axis_end").count()
    ) == [
        (0, at("2024-02-29 21:00"), at("2024-03-01 23:00"), 27),
        (1, at("2024-03-02 00:00"), at("2024-03-02 22:00"), 23),
    ]
    assert n_rows_read.value == 50


def test_scratch_path_is_under_shared_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        scratch.get_shared_dir(spark)
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_raises_after_other_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
