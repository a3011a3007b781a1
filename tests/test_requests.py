"""Tests for range request validation and refresh planning."""

from datetime import date

import pytest

from tests.builders import (
    at,
    make_df,
    hours_in_month,
    month,
    make_valid_requests_df,
    collect_sorted_rows,
    make_series_rows,
    make_store_df,
    make_raw_requests_df,
)
from tierseries.model import RANGE_REQUESTS_SCHEMA, SERIES_SOURCES_SCHEMA
from tierseries.operators import charts, coverage, manifest, requests

TODAY = date(2022, 10, 22)


def make_year_tiers(year, default_tier, **overrides):
    """Map each hour of the year, up to and including ``TODAY``, to its tier.

    An override such as ``F=predicate`` sets the tier of matching hours;
    ``absent=predicate`` omits them.
    """
    hours = [
        ts
        for n in range(1, 13)
        for ts in hours_in_month(date(year, n, 1))
        if ts.date() <= TODAY
    ]
    tiers = {
        ts: next(
            (t for t, predicate in overrides.items() if predicate(ts)), default_tier
        )
        for ts in hours
    }
    return {ts: tier for ts, tier in tiers.items() if tier != "absent"}


def expected_month_rows(year, reason, tier, last=12):
    return [(f"{year}-{n:02d}", reason, tier) for n in range(1, last + 1)]


# Each scenario is (stored tier by hour, requested range, expected months to refresh).
SCENARIOS = {
    "cold": (
        {},
        ("2020-03-10", "2020-03-20"),
        expected_month_rows(2020, "missing", "P"),
    ),
    "cold, this year": (
        {},
        ("2022-11-01", "2022-12-31"),
        [
            *expected_month_rows(2022, "missing", "RT", last=9),
            ("2022-10", "missing open", "RT"),
        ],
    ),
    "before the catalog": (
        {},
        ("1950-01-01", "1950-01-01"),
        expected_month_rows(1950, "missing", "F"),
    ),
    "far future": ({}, ("2023-01-01", "9999-12-31"), [("2022-10", "open", "RT")]),
    "warm": (make_year_tiers(2020, "P"), ("2020-01-01", "2020-12-31"), []),
    "gap": (
        make_year_tiers(2020, "P", absent=lambda ts: ts == at("2020-02-29 23:00")),
        ("2020-01-01", "2020-12-31"),
        [("2020-02", "missing", "P")],
    ),
    "gap outside the request": (
        make_year_tiers(2020, "P", absent=lambda ts: ts == at("2020-02-29 00:00")),
        ("2020-01-01", "2020-02-28"),
        [],
    ),
    "stored and absent years": (
        make_year_tiers(2020, "P"),
        ("2020-12-01", "2021-01-15"),
        expected_month_rows(2021, "missing", "P"),
    ),
    "upgrade of the interval's last day": (
        make_year_tiers(2016, "F", P=lambda ts: ts >= at("2016-12-31")),
        ("2016-12-15", "2016-12-16"),
        [("2016-12", "stale", "F")],
    ),
    "better than the catalog": (
        make_year_tiers(2017, "P", F=lambda ts: ts.month in (1, 7)),
        ("2017-01-01", "2017-06-30"),
        [("2017-01", "stale", "P")],
    ),
    "open month": (
        make_year_tiers(2022, "RT"),
        ("2022-10-01", "2022-10-05"),
        [("2022-10", "open", "RT")],
    ),
}


@pytest.fixture(scope="module")
def planned(spark):
    """Compute a single refresh plan for all scenarios, using one series per scenario."""
    store_rows = []
    request_rows = []
    interval_rows = []
    for series_id, (tiers, (start, end), _) in enumerate(SCENARIOS.values()):
        store_rows += [(series_id, ts, 1, tier, None) for ts, tier in tiers.items()]
        request_rows += [(series_id, series_id, start, end, at("2022-10-22"))] * 2
        interval_rows += [
            (series_id, "F", month("1957-01"), month("2016-12")),
            (series_id, "P", month("2017-01"), month("2021-12")),
        ]
    plan_df = manifest.months_to_refresh(
        requests.valid_requests(make_df(spark, RANGE_REQUESTS_SCHEMA, request_rows)),
        make_store_df(spark, store_rows),
        make_df(
            spark,
            "series_id bigint, tier string, start_month date, end_month date",
            interval_rows,
        ),
        TODAY,
    )
    months_by_scenario = {name: [] for name in SCENARIOS}
    for series_id, month_start, *flags, tier in collect_sorted_rows(plan_df):
        reasons = " ".join(
            reason for reason, flag in zip(("missing", "stale", "open"), flags) if flag
        )
        months_by_scenario[list(SCENARIOS)[series_id]].append(
            (f"{month_start:%Y-%m}", reasons, tier)
        )
    return months_by_scenario


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_months_to_refresh(planned, scenario):
    assert planned[scenario] == SCENARIOS[scenario][2]


def test_validate_requests(spark):
    cases = {
        ("2020-01-01", "2022-10-22"): ("ok", 24_624),
        ("2020-02-29", "2020-02-29"): ("ok", 24),
        ("2021-12-30", "2022-1-5"): ("ok", 168),
        ("2022-9-1", "2022-10-1"): ("ok", 744),
        ("1900-02-29", "x"): ("bad_start", None),
        ("2022/01/05", "2022-01-06"): ("bad_start", None),
        ("0000-01-01", "2022-01-06"): ("bad_start", None),
        ("２０２２-01-05", "2022-01-06"): ("bad_start", None),
        ("2022-01-05", "2022-01-06\n"): ("bad_end", None),
        ("2022-01-05", "2022-01-06T00"): ("bad_end", None),
        ("2022-01-05", None): ("bad_end", None),
        ("2022-03-02", "2022-03-01"): ("reversed", None),
    }
    validated_df = requests.validate_requests(make_raw_requests_df(spark, *cases))
    actual = collect_sorted_rows(
        validated_df, "starttime", "endtime", "status", "n_hours"
    )
    assert {row[:2]: row[2:] for row in actual} == cases


def test_merges_overlapping_nested_and_adjacent_ranges(spark):
    requests_df = make_valid_requests_df(
        spark,
        ("2023-12-01", "2024-1-31"),
        ("2023-12-05", "2023-12-06"),
        ("2024-01-10", "2024-01-11"),
        ("2024-02-01", "2024-02-02"),
        ("2024-02-04", "2024-02-04"),
        ("2024-02-04", "2024-02-05"),
    )
    assert collect_sorted_rows(requests.merge_ranges(requests_df)) == [
        (1, date(2023, 12, 1), date(2024, 2, 2), 64, 4),
        (1, date(2024, 2, 4), date(2024, 2, 5), 2, 2),
    ]


def test_missing_hours_include_hour_skipped_by_daylight_saving(spark):
    store_df = make_store_df(
        spark, make_series_rows(at("2024-03-10"), [1, 1, ..., None, *[1] * 20])
    )
    requests_df = make_valid_requests_df(spark, *[("2024-03-10", "2024-03-10")] * 2)
    assert collect_sorted_rows(coverage.find_missing_hours(requests_df, store_df)) == [
        (1, at("2024-03-10 02:00"), False),
        (1, at("2024-03-10 03:00"), True),
    ]


def test_chart_axes_span_the_readings_of_each_request(spark):
    store_df = make_store_df(
        spark, make_series_rows(at("2023-12-31 23:00"), [-50, ..., -51])
    )
    ranges = [
        ("0001-1-1", "9999-12-31"),
        ("2024-1-1", "2024-1-1"),
        ("2024-1-2", "2024-1-9"),
    ]
    first_ts = at("2023-12-31 23:00")
    last_ts = at("2024-01-01 01:00")
    assert collect_sorted_rows(
        charts.build_range_chart(make_valid_requests_df(spark, *ranges), store_df)
    ) == [
        (0, 1, first_ts, -50, False, first_ts, last_ts),
        (0, 1, last_ts, -51, True, first_ts, last_ts),
        (1, 1, last_ts, -51, True, last_ts, last_ts),
    ]


def test_month_without_base_url_is_kept_with_null_url(spark):
    month_rows = [(series_id, month("2024-02"), "P") for series_id in (1, 2, 3)]
    months_df = make_df(
        spark, "series_id bigint, month_start date, tier string", month_rows
    )
    source_rows = [(1, "a", "https://a.example/x//"), (2, "b", None)]
    sources_df = make_df(spark, SERIES_SOURCES_SCHEMA, source_rows)
    assert collect_sorted_rows(
        manifest.with_urls(months_df, sources_df, manifest.month_page_path()), "url"
    ) == [
        (None,),
        (None,),
        ("https://a.example/x/provisional/202402/index.html",),
    ]
