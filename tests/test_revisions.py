"""Tests for the revision history of hourly readings."""

import pytest

from tests.builders import (
    at,
    delivery,
    make_feed_df,
    make_valid_requests_df,
    collect_sorted_rows,
)
from tierseries.operators import revisions

HOUR = "2024-01-05"


@pytest.fixture
def one_hour(spark):
    return make_feed_df(
        spark,
        delivery(1, HOUR, 9999, "2024-01-04"),
        delivery(2, HOUR, -5, "2024-01-06"),
        delivery(2, HOUR, -5, "2024-01-06"),
        delivery(3, HOUR, -6, "2024-01-07"),
        delivery(4, HOUR, -5, "2024-01-07"),
        delivery(5, HOUR, -5, "2024-03-01"),
        delivery(6, HOUR, 9999, "2024-02-01 00:00:00.5"),
    )


def test_history_skips_placeholders_ties_and_unchanged_values(one_hour):
    assert collect_sorted_rows(
        revisions.revision_history(one_hour).drop("series_id", "ts", "tier")
    ) == [
        (1, -5, at("2024-01-06"), at("2024-02-01 00:00:00.5")),
        (2, None, at("2024-02-01 00:00:00.5"), at("2024-03-01")),
        (3, -5, at("2024-03-01"), None),
    ]


def test_latest_readings_orders_by_fetch_time_and_counts_duplicates_once(one_hour):
    assert collect_sorted_rows(
        revisions.latest_readings(one_hour), "batch_id", "n_versions"
    ) == [(5, 5)]


def test_lateness_is_rounded_down(one_hour):
    assert collect_sorted_rows(revisions.late_batches(one_hour)) == [
        (1, 6, 1, 1, 29 * 86_400 - 1)
    ]


@pytest.mark.parametrize(
    ("asked", "seen"),
    [
        ("2024-01-05 23:59", []),
        ("2024-01-07", [(-5, at("2024-01-07"), False)]),
        ("2024-02-15", []),
    ],
)
def test_returns_readings_as_of_request_time(spark, one_hour, asked, seen):
    as_of_df = revisions.readings_as_known(
        make_valid_requests_df(spark, (HOUR, HOUR), asked=asked), one_hour
    )
    assert (
        collect_sorted_rows(as_of_df, "value_nt", "fetched_at", "revised_since") == seen
    )
