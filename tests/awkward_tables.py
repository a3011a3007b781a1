"""Generate small input tables that cover edge cases.

All data is synthetic, and much of it is deliberately corrupted. It covers ties, duplicates,
fractional seconds, negative ids, pre-1970 timestamps, the hour skipped by daylight saving time,
runs that cross every kind of boundary, and series that are missing from some of the tables.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    HOUR,
    make_arrow_table,
    at,
    day_lines,
    hours_in_month,
    make_index_html,
    month,
    make_page_html,
)
from tierseries.model import TIERS
from tierseries.sources.tables import SCHEMAS

SERIES = (-7, 0, 3, 2**40)
MONTHS = list(
    map(month, ["1969-12", "1970-01", "2023-12", "2024-01", "2024-02", "2024-03"])
)
FETCH_TIMES = [
    at(text)
    for text in (
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00:00",
        "2024-02-10 08:00:00.5",
        "2024-03-01 00:00:00",
        "2024-03-10 02:30:00",
        "2024-03-20 10:59:00.25",
    )
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "series_sources": [
            (-7, "Ørsted 台", "https://a.example//"),
            (0, None, None),
            (99, "x", ""),
        ],
        "month_pages": _with_duplicates(rng, _generate_month_pages(rng)),
        "index_pages": _with_duplicates(rng, _generate_index_pages(rng)),
        "tier_catalog": _generate_catalog_rows(),
        "range_requests": _with_duplicates(rng, _generate_range_requests(rng)),
        "hourly_store": _generate_store_rows(rng),
        "hourly_feed": _with_duplicates(rng, _generate_feed_rows(rng)),
        "year_files": _generate_year_files(rng),
        "month_files": _generate_month_files(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), output_dir / f"{name}.parquet"
        )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)


def _generate_hourly_values(rng: random.Random, n_hours: int) -> list[int]:
    values, level = [], -10.0
    while len(values) < n_hours:
        if rng.random() < 0.01:
            drop_per_hour = rng.uniform(5, 25)
            values += [round(level - drop_per_hour * step) for step in range(1, 7)]
            level = values[-1]
        level += 0.1 * (-10 - level) + rng.gauss(0, 2)
        anomaly = rng.choice([[-50], [-51], [round(level) + 60], [5] * 7, [5] * 8])
        values += anomaly if rng.random() < 0.01 else [round(level)]
    return values[:n_hours]


def _generate_month_pages(rng: random.Random) -> list:
    rows = []
    for fetch_id in range(-20, 140):
        month_start, fetched_at = rng.choice(MONTHS), rng.choice(FETCH_TIMES)
        hours = [
            ts
            for ts in hours_in_month(month_start)
            if ts < fetched_at and rng.random() > 0.002
        ]
        lines = day_lines(
            month_start, dict(zip(hours, _generate_hourly_values(rng, len(hours))))
        )
        n = rng.randrange(len(lines))
        corruption_type = rng.randrange(30)
        lines[n : n + 1] = {
            0: [],
            1: [lines[n]] * 2,
            2: [lines[n][:100]],
            3: [
                lines[n][:7]
                + rng.choice([" NaN", "    ", "  −5", "1 2 "])
                + lines[n][11:]
            ],
            4: ["   ", "é台" + lines[n][2:] + " note", ""],
            5: [lines[n][:50] + "<b><!-- a > b\n -->" + lines[n][50:] + "</b>"],
        }.get(corruption_type, [lines[n]])
        html = make_page_html(lines)
        html_overrides = {
            6: None,
            7: "",
            8: "<pre>busy</pre>",
            9: html.replace("\n", "\r\n"),
        }
        html = html_overrides.get(corruption_type, html)
        url = rng.choice(
            ["https://A.example/x://y", "http://a.EXAMPLE", "no scheme", "x://"]
        )
        error = {10: "timeout", 11: ""}.get(corruption_type)
        series = rng.choice(SERIES[:3])
        tier = rng.choice(TIERS)
        rows.append((fetch_id, series, month_start, tier, url, html, fetched_at, error))
    return [*rows, (500, 55, MONTHS[-1], "RT", "x", None, FETCH_TIMES[0], "refused")]


def _generate_index_pages(rng: random.Random) -> list:
    months_by_tier = {"F": MONTHS[:4], "P": MONTHS[2:5], "RT": MONTHS}
    rows = []
    for fetch_id in range(40):
        tier = rng.choice(TIERS)
        html = make_index_html(rng.sample(months_by_tier[tier], rng.randrange(3)))
        html = rng.choice(
            [html, html, html.upper(), html + make_index_html(MONTHS), None, "none"]
        )
        error = "status 503" if rng.random() < 0.1 else None
        fetched_at = rng.choice(FETCH_TIMES)
        rows.append(
            (fetch_id, rng.choice(SERIES), tier, "ftp://b/", html, fetched_at, error)
        )
    return rows


def _generate_catalog_rows() -> list:
    return [
        (-7, "F", "0001-01", "2023-12"),
        (-7, "P", "2023-12", "9999-12"),
        (0, "F", "2024-02", "2024-01"),
        (0, "P", "2024-01", "2024-01"),
        (3, "F", " 2023-12", "2024-01 "),
        (3, "P", "2023-12\n", '2024,"01\\'),
        (4, "F", "0000-01", "2023-13"),
        (4, "P", "", None),
        (5, "F", "2023-6.0", "2023-12\r"),
        (5, "P", "#2023-06", "2023-06\r\n7,F,x,y"),
    ]


def _generate_range_requests(rng: random.Random) -> list:
    ranges = [
        ("2024-03-10", "2024-3-10"),
        ("0001-01-01", "0001-1-2"),
        ("1582-10-04", "1582-10-15"),
        ("9999-12-30", "9999-12-31"),
        ("2024-06-01", "2025-01-01"),
        ("2024-02-30", "2024-03-01"),
        ("2024-01-01", "2024-01-02\n"),
        ("0000-01-01", None),
        ("2024-01-02", "2024-01-01"),
    ]
    for _ in range(30):
        start = rng.choice(MONTHS) + timedelta(days=rng.randrange(31))
        ranges.append(
            (str(start), str(start + timedelta(days=rng.choice([0, 1, 9, 45]))))
        )
    return [
        (n, rng.choice([*SERIES, 404]), start, end, rng.choice(FETCH_TIMES))
        for n, (start, end) in enumerate(ranges)
    ] + [(900, 405, "2025-01-01", "2025-01-01", FETCH_TIMES[0])]


def _generate_store_rows(rng: random.Random) -> list:
    rows = []
    for series in SERIES:
        hours = [
            ts for m in MONTHS for ts in hours_in_month(m) if ts < datetime(2024, 3, 20)
        ]
        gap_hours = rng.randrange(900)
        tier = "P"
        fetched_at = None
        for ts, value in zip(hours, _generate_hourly_values(rng, len(hours))):
            if rng.random() < 0.003:
                gap_hours = rng.choice([1, 2, 24, 25, 100])
            if rng.random() < 0.003:
                tier = rng.choice(TIERS)
                fetched_at = rng.choice([None, *FETCH_TIMES])
            if not gap_hours:
                rows.append((series, ts, value + series % 5, tier, fetched_at))
            elif rng.random() < 0.3:
                rows.append((series, ts, None, rng.choice(TIERS), fetched_at))
            gap_hours = max(0, gap_hours - 1)
    long_storm_rows = [
        (8, at("2022-08-01") + n * HOUR, -70, "F", None) for n in range(5000)
    ]
    sparse_rows = [
        (9, at("2020-01-01") + n**3 * HOUR, n, "RT", None) for n in range(30)
    ]
    return [
        *rows,
        *long_storm_rows,
        *sparse_rows,
        (10, at("2024-01-01"), None, "F", None),
    ]


def _generate_feed_rows(rng: random.Random) -> list:
    start_dates = ["1969-12-31", "2023-12-31", "2024-01-31", "2024-02-29", "2024-03-09"]
    rows = []
    for batch_id in range(-30, 170):
        start = at(rng.choice(start_dates)) + rng.randrange(24) * HOUR
        series, tier = rng.choice([*SERIES, -7, -7]), rng.choice(TIERS)
        fetched_at = rng.choice(FETCH_TIMES)
        for n in range(rng.randrange(1, 40)):
            value = rng.choice([None, 9999, -50, -51, -51, -80, -80, -120, 4])
            rows.append((batch_id, series, start + n * HOUR, value, tier, fetched_at))
    same_hour_rows = [
        (900 + n, 6, at("2020-01-01"), n, tier, FETCH_TIMES[0])
        for n, tier in enumerate(TIERS)
    ]
    return rows + same_hour_rows


def _generate_file_text(
    rng: random.Random, header: str, month_start: date, tier_suffixes: list[str]
) -> str:
    timestamps = [str(ts) for ts in rng.sample(hours_in_month(month_start), 40)]
    timestamps += [
        "2024-02-30 00:00:00",
        "2024-03-10 02:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01",
    ]
    values = [
        "-12",
        "-12.0",
        "-9",
        "007",
        "-0",
        "",
        "9999",
        "9999.0",
        "1.5",
        " 3",
        "NaN",
        "1e2",
    ]
    lines = [
        f"{rng.choice(timestamps)}\t{rng.choice(values)}{rng.choice(tier_suffixes)}"
        for _ in range(300)
    ]
    return rng.choice(["\n", "\r\n"]).join(
        [header, *lines[:99], "", header, *lines[99:]]
    )


def _generate_year_files(rng: random.Random) -> list:
    header = "Date\tValues\tdatatype"
    tier_suffixes = ["\tF", "\tP", "\tRT", "\tfinal", "", "\tF\t"]
    rows = [
        (
            series,
            month_start.year,
            _generate_file_text(rng, header, month_start, tier_suffixes),
        )
        for series in (-7, 3, 77)
        for month_start in (MONTHS[0], MONTHS[-1])
    ]
    deleted_reading_text = (
        f"{header}\n2023-12-01 00:00:00\t1\tF\n2023-12-01 00:00:00\t\tF\n"
    )
    return [
        *rows,
        (0, 2024, None),
        (0, 1970, ""),
        (0, 1969, header),
        (0, 2023, deleted_reading_text),
    ]


def _generate_month_files(rng: random.Random) -> list:
    header = "Date\tvalue"
    tier_suffixes = ["", "\tRT"]
    return [
        (
            3,
            month_start,
            kind,
            FETCH_TIMES[0],
            _generate_file_text(rng, header, month_start, tier_suffixes),
        )
        for month_start in MONTHS[-2:]
        for kind in ("current", "last")
    ] + [(0, MONTHS[0], "last", FETCH_TIMES[0], None)]
