"""Tests for validating and decoding month pages. All malformed pages are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import (
    at,
    day_lines,
    make_df,
    hours_in_month,
    month,
    month_pages,
    page,
    make_page_html,
    collect_sorted_rows,
)
from tierseries.functions.markup import extract_data_block
from tierseries.operators import archive, charts, pages, tokens

MARCH = month("2024-03")
FILL = "9" * 32

# Written by hand so that a bug in the page builder cannot mask the same bug in the decoder.
HANDWRITTEN_LINES = [
    " 1  -12 -11 -10  -9  -8  -7  -6  -5   -4  -3  -2  -1   0   1   2   3 "
    "   4   5   6   7   8   9  10  11",
    " 2  -48 -50 -87-105-132-118 -99 -76  -60 -59 -58 -57 -56 -55 -54 -53 "
    " -52 -51 -50 -49 -48 -47 -46 -45",
    " 3   -9  -89999  -7  -7  -7  -7  -7   -7  -7  -7  -7  -7  -7  -7  -7 "
    "  -7  -7  -7  -7  -7  -7  -7  -7",
    f" 4   -5  -5  -5  -5  -5  -5  -5  -5   -5  -5 -1299999999999999999999 {FILL}",
    f" 5   -3  -3  -3  -3  -3  -3  -3  -7 {FILL} {FILL}",
    *[f" 6 {FILL} {FILL} {FILL}"] * 26,
]


@pytest.fixture
def hand_typed(spark):
    return month_pages(
        spark,
        page(1, MARCH, make_page_html(HANDWRITTEN_LINES), fetched="2024-03-05 09:00"),
    )


def make_page_with_line(day_no: int, line: str) -> str:
    lines = day_lines(MARCH, 1)
    lines[day_no - 1] = line
    return make_page_html(lines)


def test_fixed_width_decoding_splits_undelimited_cells(hand_typed):
    values = dict(
        collect_sorted_rows(
            pages.decode_hours(pages.sound_pages(hand_typed)), "ts", "value_nt"
        )
    )
    assert list(values) == hours_in_month(MARCH)
    assert [values[at(f"2024-03-02 0{h}:00")] for h in range(2, 6)] == [
        -87,
        -105,
        -132,
        -118,
    ]
    assert [values[at(f"2024-03-03 0{h}:00")] for h in range(1, 4)] == [-8, None, -7]
    daily_sums = [
        sum(v or 0 for ts, v in values.items() if ts.day == day) for day in range(1, 7)
    ]
    assert daily_sums == [-12, -1555, -164, -62, -28, 0]


def test_last_valid_cell_skips_missing_values_and_keeps_empty_days(hand_typed):
    days = collect_sorted_rows(
        pages.last_valid_cells(pages.sound_pages(hand_typed)).drop("fetch_id")
    )
    assert days[2:6] == [
        (date(2024, 3, 3), 24, at("2024-03-03 23:00"), -7, 23),
        (date(2024, 3, 4), 11, at("2024-03-04 10:00"), -12, 11),
        (date(2024, 3, 5), 8, at("2024-03-05 07:00"), -7, 8),
        (date(2024, 3, 6), None, None, None, 0),
    ]


def test_whitespace_tokenizer_does_not_split_undelimited_cells(hand_typed):
    days = collect_sorted_rows(
        tokens.split_day_tokens(hand_typed), "day_no", "n_tokens", "tokens"
    )
    assert [n_tokens for _, n_tokens, _ in days[:6]] == [24, 21, 23, 12, 10, 3]
    assert days[1][2][2] == "-87-105-132-118"
    assert days[5][2] == [None] * 24


def test_incomplete_tail_is_masked_by_position_not_value(hand_typed):
    decoded_rows = collect_sorted_rows(
        tokens.decode_spaced_pages(hand_typed).drop("fetch_id", "series_id")
    )
    by_hour = {ts: tuple(rest) for ts, *rest in decoded_rows}
    assert by_hour[at("2024-03-05 06:00")] == (-3, False, False)
    assert by_hour[at("2024-03-05 07:00")] == (None, False, False)
    assert by_hour[at("2024-03-01 05:00")] == (-7, False, True)
    assert by_hour[at("2024-03-03 01:00")] == (None, True, False)


def test_mislabelled_days_are_reported(hand_typed):
    actual = collect_sorted_rows(
        archive.find_mislabelled_days(hand_typed), "day_no", "label"
    )
    assert actual == [(day, "6") for day in range(7, 32)]


@settings(max_examples=12, deadline=None, database=None)
@given(
    first_day=st.dates(date(1957, 1, 1), date(2100, 12, 31)).map(
        lambda day: day.replace(day=1)
    ),
    cycle=st.lists(st.integers(-999, 9998) | st.none(), min_size=1, max_size=50),
)
def test_render_decode_round_trip(spark, first_day, cycle):
    expected = [
        (ts, cycle[n % len(cycle)]) for n, ts in enumerate(hours_in_month(first_day))
    ]
    pages_df = month_pages(
        spark, page(1, first_day, {t: v for t, v in expected if v is not None})
    )
    assert (
        collect_sorted_rows(
            pages.decode_hours(pages.sound_pages(pages_df)), "ts", "value_nt"
        )
        == expected
    )


def test_extract_data_block_follows_html_syntax(spark):
    cases = {
        '<PRE CLASS="data">a</PRE>': "a",
        "<pre id='x' class='wide data'>b</pre><pre class=data>second</pre>": "b",
        "<pre\nclass = data\nlang=en>c</pre >": "c",
        '<pre class="metadata">no</pre><pre class="data-note">no</pre><pre class=data>d</pre>': "d",
        '<!-- <pre class="data">no</pre> --><pre class="data">e<!-- </pre> -->e</pre>': "ee",
        '<pre title="a > b class=data">no</pre><pre title=">" class="data">f</pre>': "f",
        '<pre class="data"><a href="x>y">g</a> < 5</pre>': "g < 5",
        '<pre class="data">cut off': "cut off",
        '<pre class="data"></pre>': "",
        '<pre data-class="data">no</pre><present class="data">no</present>': None,
        '<pre class="DATA">no</pre>': None,
    }
    html_df = make_df(spark, "html string", [(html,) for html in cases])
    assert (
        dict(
            collect_sorted_rows(html_df.withColumn("block", extract_data_block("html")))
        )
        == cases
    )


def test_data_block_is_found_at_end_of_large_page(spark):
    filler = "<p class='x'>note</p><!-- c -->" * 100_000
    lines = [line + "<i></i>" * 2_000 for line in day_lines(MARCH, 3)]
    large_page_df = month_pages(spark, page(1, MARCH, filler + make_page_html(lines)))
    assert (
        collect_sorted_rows(
            pages.decode_hours(pages.sound_pages(large_page_df)), "value_nt"
        )
        == [(3,)] * 744
    )


def test_validation_reports_first_matching_reason(spark):
    valid_lines = day_lines(MARCH, 1)
    invalid_lines = [
        valid_lines[0][:3] + cell + valid_lines[0][7:]
        for cell in (" NaN", "    ", "  −1", " 1 2", "1-23")
    ]
    bodies = [
        make_page_html(valid_lines).replace("\n", "\r\n"),
        None,
        "",
        make_page_html(valid_lines[1:]),
        make_page_html(
            [
                invalid_lines[0],
                *valid_lines[1:8],
                valid_lines[8][:100],
                *valid_lines[9:],
            ]
        ).replace("\n", "\r\n"),
        *[make_page_with_line(4, line) for line in invalid_lines],
    ]
    rows = [page(n, MARCH, body) for n, body in enumerate(bodies)]
    validated_df = pages.validate_pages(
        month_pages(spark, *rows, page(99, MARCH, 1, error=""))
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            validated_df, "fetch_id", "reason", "first_bad_day"
        )
    ] == [
        (None, None),
        ("no_block", None),
        ("no_block", None),
        ("line_count", None),
        ("short_line", 9),
        *[("junk_cell", 4)] * 5,
        ("fetch_failed", None),
    ]


def test_page_deduplication_ranks_by_tier_then_fetch_time_then_id(spark):
    pages_df = month_pages(
        spark,
        page(1, MARCH, 1, "P", "2024-05-01"),
        page(2, MARCH, 2, "P", "2024-05-01"),
        page(3, MARCH, 3, "P", "2024-04-01"),
        page(4, MARCH, 4, "RT", "2024-06-01"),
        page(5, MARCH, "unsound", "F", "2024-07-01"),
    )
    deduplicated_df = pages.drop_superseded_pages(
        pages.validate_pages(pages_df.union(pages_df))
    )
    assert collect_sorted_rows(deduplicated_df, "fetch_id", "reason") == [
        (2, None),
        (5, "no_block"),
    ]


def test_recent_chart_spans_year_boundary(spark):
    first_ts = at("2023-12-31 23:00")
    last_ts = at("2024-01-02 00:00")
    pages_df = month_pages(
        spark,
        page(1, month("2023-11"), 1),
        page(2, month("2023-12"), {first_ts: -50}),
        page(3, month("2024-01"), {last_ts: -51}),
        page(4, month("2024-01"), 7, tier="P"),
    )
    assert collect_sorted_rows(charts.recent_chart(pages_df, date(2024, 1, 2))) == [
        (1, first_ts, -50, "last", False, first_ts, last_ts),
        (1, last_ts, -51, "current", True, first_ts, last_ts),
    ]
