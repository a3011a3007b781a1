"""Test each query on small synthetic tables against hand-computed expected rows."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    HOUR,
    make_arrow_table,
    at,
    delivery,
    hours_in_month,
    make_index_page_row,
    month,
    page,
    collect_sorted_rows,
    make_series_rows,
)
from tierseries.queries.registry import QUERIES
from tierseries.sources.tables import SCHEMAS

OCT, NOV, DEC, JAN, FEB, MAR = map(
    month, "2023-10 2023-11 2023-12 2024-01 2024-02 2024-03".split()
)
JAN_HOURS = hours_in_month(JAN)
LAST_HOUR_OF_2023 = at("2023-12-31 23:00")
YEAR_HEADER = "Date\tValues\tdatatype\n"

EXAMPLES = {}


def example(func):
    """Register a function, named after a query, that returns inputs and sorted expected rows."""
    EXAMPLES[func.__name__] = func
    return func


def asked(*ranges, series=1):
    return [
        (series * 100 + i, series, *bounds, at("2024-03-20"))
        for i, bounds in enumerate(ranges)
    ]


def make_feed_batch(batch_id, values, fetched="2024-02-01", **kwargs):
    """Build feed rows for the first hours of January. A value of ``...`` skips that hour."""
    readings = [
        (str(ts), value) for ts, value in zip(JAN_HOURS, values) if value is not ...
    ]
    return [delivery(batch_id, ts, value, fetched, **kwargs) for ts, value in readings]


@example
def sync_cold_start():
    """Full years are planned up to the open month, using only the latest page for each month."""
    tables = {
        "range_requests": asked(("2023-12-31", "2024-01-01"), ("junk", "2020-01-01"))
        + asked(("2025-01-01", "2025-01-02"), series=2),
        "index_pages": [make_index_page_row(1, "F", [DEC])],
        "month_pages": [
            page(1, DEC, {LAST_HOUR_OF_2023: -4}, "F"),
            page(2, NOV, 1, "P"),
            page(3, JAN, 2),
            page(4, FEB, 3, fetched="2024-03-01"),
            page(5, FEB, "made-up error body", fetched="2024-03-01"),
        ],
    }
    return tables, [
        (1, 2023, 12, 11, 1, LAST_HOUR_OF_2023, LAST_HOUR_OF_2023, -4),
        (1, 2024, 3, 2, 744, JAN_HOURS[0], JAN_HOURS[-1], 1488),
        (2, 2024, 1, 1, 0, None, None, None),
    ]


@example
def sync_rerun_backlog():
    """February completes; each other month stays in the backlog for a different reason."""
    later_fetch_time = at("2024-03-20 10:00")
    tables = {
        "range_requests": asked(("2023-10-01", "2024-03-01")),
        "index_pages": [make_index_page_row(1, "F", [OCT, DEC])],
        "hourly_store": make_series_rows(
            LAST_HOUR_OF_2023, [1, 1], "RT", fetched=later_fetch_time
        ),
        "month_pages": [
            page(1, NOV, None, "F", error="timeout"),
            page(2, DEC, 1, "F"),
            page(3, JAN, dict.fromkeys(JAN_HOURS[:-1], 1)),
            page(4, FEB, 1),
        ],
    }
    return tables, [
        (1, OCT, "F", "no_page"),
        (1, NOV, "F", "bad_page"),
        (1, DEC, "F", "still_stale"),
        (1, JAN, "RT", "gap"),
        (1, MAR, "RT", "open_month"),
    ]


@example
def nightly_update():
    """On equal fetch times, the feed overrides the store and a page (lower ID) overrides both."""
    tie_time = "2024-01-10"
    tables = {
        "hourly_store": make_series_rows(
            JAN_HOURS[0], [1, 1, 1, 1], "RT", fetched=at(tie_time)
        ),
        "hourly_feed": make_feed_batch(900, [..., 1, 2], tie_time)
        + make_feed_batch(901, [..., ..., ..., None]),
        "range_requests": asked(("2024-01-01", "2024-01-01")),
        "month_pages": [
            page(
                5,
                JAN,
                {JAN_HOURS[2]: 3, JAN_HOURS[3]: 3, JAN_HOURS[4]: 3},
                fetched=tie_time,
            )
        ],
    }
    return tables, [(1, JAN, 1, 1, 2, 8, 1, 1, 1)]


@example
def prune_page_archive():
    snapshots = [
        {JAN_HOURS[0]: 1},
        {JAN_HOURS[0]: 1, JAN_HOURS[1]: 1},
        {JAN_HOURS[0]: 2},
    ]
    pages = [
        page(i, JAN, values, fetched="2024-01-02") for i, values in enumerate(snapshots)
    ]
    pages += [
        page(3, JAN, "made-up error body"),
        page(4, DEC, 1, "F"),
        page(5, DEC, {}),
    ]
    return {"month_pages": pages * 2}, [
        (0, 1, JAN, "RT", 0, "superseded", False),
        (1, 1, JAN, "RT", 1, "still_needed", True),
        (2, 1, JAN, "RT", 1, "latest", True),
        (3, 1, JAN, "RT", 0, "unsound", False),
        (4, 1, DEC, "F", 0, "latest", True),
        (5, 1, DEC, "RT", 744, "latest", True),
    ]


@example
def catalog_drift():
    catalog = [(1, "F", "2023-10", "2023-11"), (1, "P", "2023-12", "2023-12")]
    catalog += [(2, "F", "2023-10", "2023-6.0"), (2, "P", "2023-10", "2023-10")]
    index_pages = [
        make_index_page_row(1, "F", [OCT, NOV]),
        make_index_page_row(2, "P", [DEC, FEB]),
    ]
    index_pages += [
        make_index_page_row(3, "F", [OCT], series=2),
        make_index_page_row(4, "RT", [MAR], series=2),
    ]
    return {"tier_catalog": catalog, "index_pages": index_pages}, [
        (1, "F", OCT, NOV, OCT, NOV, "same"),
        (1, "P", DEC, DEC, DEC, FEB, "moved"),
        (2, "F", None, None, OCT, OCT, "new"),
        (2, "P", OCT, OCT, None, None, "unlisted"),
    ]


@example
def tier_mismatch_rows():
    """Final takes precedence on overlap, higher tiers also mismatch, and end months are inclusive."""
    store_rows = make_series_rows(LAST_HOUR_OF_2023, [1, 2], "P") + make_series_rows(
        JAN_HOURS[-2], [None, 3, 4], "F"
    )
    catalog = [(1, "F", "2023-12", "2023-12"), (1, "P", "2023-12", "2024-01")]
    tables = {
        "hourly_store": store_rows + make_series_rows(LAST_HOUR_OF_2023, [5], series=2),
        "tier_catalog": catalog,
    }
    return tables, [
        (1, LAST_HOUR_OF_2023, 1, "P", "F"),
        (1, JAN_HOURS[-1], 3, "F", "P"),
    ]


@example
def request_calendar():
    requests = asked(("2024-2-29", "2024-04-01"), ("2024-02-30", "2024-03-01"))
    day_ranges = [
        ("02-29", "02-29", 24),
        ("03-01", "03-31", 744),
        ("04-01", "04-01", 24),
    ]
    hour_ranges = [
        (at(f"2024-{first}"), at(f"2024-{last} 23:00"), n_hours)
        for first, last, n_hours in day_ranges
    ]
    return {"range_requests": requests * 2}, [
        (100, FEB, "2024-02", 2024, 29, date(2024, 1, 31), *hour_ranges[0], "closed"),
        (100, MAR, "2024-03", 2024, 31, date(2024, 2, 29), *hour_ranges[1], "open"),
        (
            100,
            month("2024-04"),
            "2024-04",
            2024,
            30,
            date(2024, 3, 31),
            *hour_ranges[2],
            "future",
        ),
    ]


@example
def absent_years():
    """A year that contains only tombstones is reported as missing."""
    requests = asked(("2022-12-31", "2024-01-01"), ("2023-05-01", "2023-05-01"))
    tables = {
        "range_requests": requests,
        "hourly_store": make_series_rows(LAST_HOUR_OF_2023, [None, 1]),
    }
    return tables, [(1, 2022, 1), (1, 2023, 2)]


@example
def page_refetch_changes():
    revised = {JAN_HOURS[0]: 1, JAN_HOURS[1]: -5, JAN_HOURS[3]: 4}
    pages = [
        page(
            9,
            JAN,
            {JAN_HOURS[0]: 1, JAN_HOURS[1]: 2, JAN_HOURS[2]: 3},
            fetched="2024-02-01",
        )
    ]
    pages += [
        page(1, JAN, revised),
        page(2, JAN, "made-up error"),
        page(3, JAN, revised, "P"),
    ]
    return {"month_pages": pages * 2}, [
        (1, 1, JAN, 9, False, 1, 1, 1, 7),
        (3, 1, JAN, 1, True, 0, 0, 0, 0),
    ]


@example
def tier_arrival_lag():
    """A lower tier with the same fetch time does not count as a regression."""
    earlier, later = "2024-02-02 23:59", "2024-03-01"
    pages = [page(1, DEC, 1, "P", earlier), page(2, DEC, 1, "RT", later)]
    pages += [
        page(3, JAN, 1, "F", earlier),
        page(4, JAN, 1, "P", earlier),
        page(5, JAN, None),
    ]
    return {"month_pages": pages}, [
        (1, DEC, at(later), at(earlier), None, 33, None, True),
        (1, JAN, None, at(earlier), at(earlier), 2, 2, False),
    ]


@example
def unfetched_months():
    index_pages = [
        make_index_page_row(1, "P", [FEB]),
        make_index_page_row(2, "P", [OCT, DEC, JAN]),
    ]
    index_pages.append(make_index_page_row(3, "P", []))
    pages = [
        page(1, OCT, 1, "F"),
        page(2, JAN, 1, "P"),
        page(3, DEC, None, "P", "2024-01-01"),
    ]
    tables = {
        "index_pages": index_pages,
        "month_pages": pages + [page(4, DEC, "", "P")] * 2,
    }
    return tables, [(1, "P", OCT, 0, None), (1, "P", DEC, 2, at("2024-03-20"))]


@example
def reconcile_year_files():
    fields = ["-12.0\tF", "2\tP", "3\tP", "4\tF", "5\tF"]
    text = (
        YEAR_HEADER
        + "".join(f"{ts}\t{rest}\n" for ts, rest in zip(JAN_HOURS, fields))
        + f"{JAN_HOURS[4]}\t\tF"
    )
    store_rows = make_series_rows(LAST_HOUR_OF_2023, [9, -12, 7, 3, None, 5])
    return {"year_files": [(1, 2024, text)], "hourly_store": store_rows}, [
        (1, JAN_HOURS[1], "value", 2, "P", 7, "F"),
        (1, JAN_HOURS[2], "tier", 3, "P", 3, "F"),
        (1, JAN_HOURS[3], "only_file", 4, "F", None, None),
        (1, JAN_HOURS[4], "only_store", None, None, 5, "F"),
    ]


@example
def append_saved_files():
    year_text = f"{YEAR_HEADER}{JAN_HOURS[0]}\t1\tF\r\n{JAN_HOURS[0]}\t1.0\tF\n{JAN_HOURS[1]}\t9999\tF\n{LAST_HOUR_OF_2023}\t2\tF"
    month_files = [
        (
            1,
            JAN,
            "last",
            JAN_HOURS[0],
            f"Date\tvalue\n{JAN_HOURS[0]}\t3\n{JAN_HOURS[1]}\t\n",
        )
    ]
    tables = {
        "year_files": [(1, 2024, year_text), (2, 2024, None)],
        "month_files": month_files,
    }
    return tables, [(1, JAN_HOURS[0], 1, "F", "year")] * 2 + [
        (1, JAN_HOURS[0], 3, "RT", "last")
    ]


@example
def upsert_change_log():
    """Fetch-time ties are applied; older rows, placeholders and fetch-time-only changes are not logged."""
    store_rows = make_series_rows(
        JAN_HOURS[0], [1, 1, None, 1, 1, 1, 1], "RT", fetched=at("2024-02-01")
    )
    feed = make_feed_batch(1, [2, 9999, 3]) + make_feed_batch(
        2, [..., ..., ..., 1], tier="P"
    )
    feed += make_feed_batch(3, [...] * 4 + [5, None], "2024-01-31") + make_feed_batch(
        4, [...] * 6 + [1], "2024-03-01"
    )
    return {"hourly_store": store_rows, "hourly_feed": feed}, [
        (1, JAN_HOURS[0], "update", 1, "RT", 2, "RT"),
        (1, JAN_HOURS[1], "delete", 1, "RT", None, None),
        (1, JAN_HOURS[2], "insert", None, None, 3, "RT"),
        (1, JAN_HOURS[3], "update", 1, "RT", 1, "P"),
    ]


@example
def touched_years():
    feed = make_feed_batch(1, [1, None]) * 2 + [
        delivery(2, "2024-02-01", 1, "2024-02-02")
    ]
    feed.append(delivery(3, "2024-03-31", 9999, "2024-03-20"))
    tables = {
        "hourly_feed": feed,
        "hourly_store": make_series_rows(LAST_HOUR_OF_2023, [1, None, 1, 1]),
    }
    return tables, [(1, 2024, 2, 3, 2, 1)]


@example
def tier_revision_stats():
    """Exactly -50 is not below the storm threshold, and deleted readings are not compared."""
    feed = (
        make_feed_batch(1, [0, 0])
        + make_feed_batch(2, [-50, -57, 5])
        + make_feed_batch(3, [-51, -50, 5], tier="F")
    )
    feed += make_feed_batch(4, [..., ..., None], tier="F")
    return {"hourly_feed": feed}, [(1, "RT", "F", 2, 3, 5, 7, 2)]


@example
def calibrate_realtime():
    feed = make_feed_batch(1, [0, 1, 2, 3]) + make_feed_batch(
        2, [1, 1, 4, 9999], tier="F"
    )
    feed += make_feed_batch(3, [5, 5], series=2) + make_feed_batch(
        4, [4, 6], tier="F", series=2
    )
    return {"hourly_feed": feed}, [
        (1, 3, 1.5, 0.5, math.sqrt(5 / 3), math.sqrt(0.5)),
        (2, 2, None, None, 1, None),
    ]


@example
def series_extent():
    start = at("2024-03-20 05:00")
    store_rows = make_series_rows(start, [1, None, ..., -4, None]) + make_series_rows(
        start, [None], series=3
    )
    return {"hourly_store": store_rows, "series_sources": [(2, "Quiet", None)]}, [
        (1, None, start, start + 3 * HOUR, 2, -4, 0.5, 3),
        (2, "Quiet", None, None, 0, None, None, None),
        (3, None, None, None, 0, None, None, None),
    ]


@example
def monthly_means():
    store_rows = make_series_rows(
        LAST_HOUR_OF_2023 - HOUR, [-50, -51, None]
    ) + make_series_rows(at("2024-02-29"), [7])
    return {"hourly_store": store_rows}, [
        (1, DEC, 2, 2 / 744, -50.5, -51, -50, 1),
        (1, JAN, 0, 0, None, None, None, 0),
        (1, FEB, 1, 1 / 696, 7, 7, 7, 0),
    ]


@example
def cross_series_hourly():
    """An even-count median averages the middle two; the lower series ID breaks ties for the minimum."""
    values = {4: -60, 3: -60, 2: -50, 1: 10, 0: None}
    store_rows = [
        row
        for series_id, value in values.items()
        for row in make_series_rows(LAST_HOUR_OF_2023, [value], series=series_id)
    ]
    return {"hourly_store": store_rows}, [(LAST_HOUR_OF_2023, 4, -40, -55, -60, 3, 0.5)]


@example
def chart_downsample():
    """A 3,600-hour range is downsampled into three-hour buckets."""
    end = JAN_HOURS[0] + 3599 * HOUR
    return {
        "hourly_store": make_series_rows(JAN_HOURS[0], [2, -9, 5, 1])
        + make_series_rows(end, [4, None])
    }, [
        (1, 0, 3, JAN_HOURS[0], JAN_HOURS[2], 2, 5, -9, 5),
        (1, 1, 1, JAN_HOURS[3], JAN_HOURS[3], 1, 1, 1, 1),
        (1, 1199, 1, end, end, 4, 4, 4, 4),
    ]


@example
def deepest_storms():
    """Ties on depth are broken by duration, start time, then series; each year keeps its top ten."""
    store_rows = make_series_rows(
        LAST_HOUR_OF_2023, [-51, -99, -50] + [-70, 0] * 9 + [-70, -60, None, -80]
    )
    store_rows += make_series_rows(JAN_HOURS[2], [-70], series=0)
    sorted_storms = [
        (1, JAN_HOURS[23], 1, -80),
        (1, JAN_HOURS[20], 2, -70),
        (0, JAN_HOURS[2], 1, -70),
    ]
    sorted_storms += [(1, JAN_HOURS[hour], 1, -70) for hour in range(2, 16, 2)]
    ranked = [(2024, rank, *storm) for rank, storm in enumerate(sorted_storms, 1)]
    return {"hourly_store": store_rows}, [
        (2023, 1, 1, LAST_HOUR_OF_2023, 2, -99),
        *ranked,
    ]


@example
def storm_mean_profile():
    """A storm reading is a new onset 25 hours after the previous one, but not 24 hours after."""
    readings = {0: -60, 1: -50, 24: -70, 49: -80}
    store_rows = [
        row
        for hour, value in readings.items()
        for row in make_series_rows(JAN_HOURS[hour], [value])
    ]
    return {"hourly_store": store_rows}, [
        (1, 0, 2, -70, -80),
        (1, 1, 1, -50, -50),
        (1, 24, 1, -70, -70),
        (1, 49, 1, -80, -80),
    ]


@example
def stream_tier_promotions():
    index_pages = [
        make_index_page_row(1, "P", [DEC, JAN], "2024-02-05"),
        make_index_page_row(2, "F", [DEC], "2024-03-01"),
        make_index_page_row(3, "P", [DEC, JAN], "2024-02-01"),
        make_index_page_row(4, "F", [JAN], error="timeout"),
        make_index_page_row(5, "RT", [FEB]),
        make_index_page_row(6, "P", [NOV]),
    ]
    store_rows = make_series_rows(LAST_HOUR_OF_2023, [1, 1], "P") + make_series_rows(
        JAN_HOURS[1], [1, None], "RT"
    )
    return {
        "index_pages": index_pages,
        "hourly_store": store_rows + make_series_rows(JAN_HOURS[5], [1]),
    }, [
        (1, NOV, "P", at("2024-03-20"), 0),
        (1, DEC, "F", at("2024-03-01"), 1),
        (1, JAN, "P", at("2024-02-01"), 1),
    ]


@example
def stream_request_answers():
    day1, day2 = "2024-01-01", "2024-01-02"
    requests = asked((day1, day1), (day1, day2), (day2, day2), (day2, day1))
    store_rows = make_series_rows(JAN_HOURS[0], [-50, -51] + [0] * 22 + [None])
    return {"range_requests": requests * 2, "hourly_store": store_rows}, [
        (100, 1, "complete", 24, 24, -51, 1),
        (101, 1, "partial", 48, 24, -51, 1),
        (102, 1, "empty", 24, 0, None, 0),
        (103, 1, "invalid", None, None, None, None),
    ]


@example
def stream_series_freshness():
    """Failures are counted in fetch-time order, even when they arrive late."""
    latest_ts = at("2024-03-20 08:00")
    pages = [
        page(1, MAR, None),
        page(2, MAR, {latest_ts: 1}),
        page(3, MAR, {}),
        page(4, MAR, ""),
    ]
    pages.append(page(5, JAN, None, fetched="2024-01-01"))
    pages += [page(4 + n, JAN, None, fetched=f"2024-0{n}-01", series=2) for n in (2, 3)]
    return {"month_pages": pages * 2}, [
        (1, 5, at("2024-03-20"), latest_ts, 3, 1),
        (2, 2, at("2024-03-01"), None, None, 2),
    ]


@example
def stream_fetch_health():
    """The two tables have independent fetch IDs, and sizes are measured in bytes."""
    month_pages = [
        (1, 1, JAN, "F", "https://A.example/x://y", "é", JAN_HOURS[0], None)
    ] * 2
    month_pages.append((2, 1, JAN, "F", "no scheme", None, JAN_HOURS[23], "refused"))
    index_pages = [
        (n, 1, "F", "http://a.EXAMPLE", "abc", JAN_HOURS[22 + n], "timeout")
        for n in (1, 2)
    ]
    return {"month_pages": month_pages, "index_pages": index_pages}, [
        ("", JAN, 1, 0, 1, 0),
        ("a.example", JAN, 1, 1, 1, 5),
        ("a.example", date(2024, 1, 2), 0, 1, 1, 3),
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples concurrently, since job scheduling dominates runtime on such small data."""

    def run_example(name, data_dir):
        tables, _ = EXAMPLES[name]()
        for table, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(table, [])),
                data_dir / f"{table}.parquet",
            )
        return collect_sorted_rows(QUERIES[name](spark, str(data_dir)))

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    _, expected = EXAMPLES[name]()
    expected_approx = [
        [pytest.approx(x) if isinstance(x, float) else x for x in row]
        for row in expected
    ]
    assert [list(row) for row in results[name].result()] == expected_approx
