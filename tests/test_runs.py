"""Tests for runs and windows that cross time block boundaries."""

from datetime import datetime

from tests.builders import HOUR, collect_sorted_rows, make_series_rows, make_store_df
from tierseries.operators import quality, storms, summaries
from tierseries.operators.blocks import BLOCK_HOURS
from tierseries.operators.series import drop_missing

BLOCK_BOUNDARY = datetime(1970, 1, 1) + 230 * BLOCK_HOURS * HOUR


def after(hours: int) -> datetime:
    return BLOCK_BOUNDARY + hours * HOUR


def test_storm_spans_multiple_blocks_and_ends_at_missing_hour(spark):
    n_hours = 3 * BLOCK_HOURS
    rows = make_series_rows(
        after(-2), [-50, -90, *[-60] * n_hours, ..., -51, None, -70, -70]
    )
    episodes_df = storms.storm_episodes(drop_missing(make_store_df(spark, rows)))
    assert collect_sorted_rows(
        episodes_df, "start_ts", "n_hours", "min_nt", "peak_ts"
    ) == [
        (after(-1), n_hours + 1, -90, after(-1)),
        (after(n_hours + 1), 1, -51, after(n_hours + 1)),
        (after(n_hours + 3), 2, -70, after(n_hours + 3)),
    ]


def test_gaps_span_empty_blocks_and_count_deleted_hours(spark):
    absent_hours = [...] * (2 * BLOCK_HOURS)
    rows = make_series_rows(
        after(-4), [None, 1, None, 1, *absent_hours, None, *absent_hours, 1, 1, None]
    )
    assert collect_sorted_rows(quality.gap_runs(make_store_df(spark, rows))) == [
        (1, after(-2), after(-2), 1, 1),
        (1, after(0), after(4 * BLOCK_HOURS), 4 * BLOCK_HOURS + 1, 1),
    ]


def test_first_and_last_tier_runs_in_a_block_are_not_merged(spark):
    tiers = {-5000: "F", 1: "F", 2: "P", 3: "F", 9000: "F"}
    rows = [(1, after(hour), 0, tier, None) for hour, tier in tiers.items()]
    assert collect_sorted_rows(quality.find_tier_runs(make_store_df(spark, rows))) == [
        (1, after(-5000), after(1), "F", 2),
        (1, after(2), after(2), "P", 1),
        (1, after(3), after(9000), "F", 2),
    ]


def test_stuck_runs_and_spikes_are_detected_at_any_boundary_offset(spark):
    values = [0, 41, 0, 40, 0, *[5] * 8, 0, *[6] * 7, ..., 6, -60]
    offsets = range(len(values) + 1)
    rows = [
        row for n in offsets for row in make_series_rows(after(-n), values, series=n)
    ]
    findings_df = quality.suspect_readings(make_store_df(spark, rows))
    assert collect_sorted_rows(
        findings_df.groupBy("series_id", "finding", "value_nt").count()
    ) == [row for n in offsets for row in [(n, "spike", 41, 1), (n, "stuck", 5, 8)]]


def test_rolling_day_window_is_time_based_and_includes_previous_block(spark):
    values = {-24: -9, -23: 2, -1: 4, 0: 9}
    rows = [(1, after(hour), value, "F", None) for hour, value in values.items()]
    last_row = collect_sorted_rows(
        summaries.rolling_day_stats(make_store_df(spark, rows))
    )[-1]
    assert last_row == (1, BLOCK_BOUNDARY, 9, 3, 5, 2, 5)


def test_onset_requires_24_preceding_storm_free_hours(spark):
    rows = [(1, after(hour), -60, "F", None) for hour in (-24, 0, 25)]
    onsets = collect_sorted_rows(
        storms.find_storm_onsets(make_store_df(spark, rows)), "onset"
    )
    assert [hour - 230 * BLOCK_HOURS for (hour,) in onsets] == [-24, 25]
