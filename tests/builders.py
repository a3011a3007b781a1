"""Helpers for building test inputs and inspecting results. All pages and readings are synthetic."""

import calendar
import contextlib
import io
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tierseries import model
from tierseries.operators.requests import valid_requests

HOUR = timedelta(hours=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def hours_in_month(month_start: date) -> list[datetime]:
    start = datetime(month_start.year, month_start.month, 1)
    return [
        start + n * HOUR
        for n in range(24 * calendar.monthrange(start.year, start.month)[1])
    ]


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[type_name] for name, type_name in fields.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def day_lines(month_start: date, values: Mapping[datetime, int] | int) -> list[str]:
    """Render one line per day from a constant or a per-hour mapping. Missing hours get 9999."""
    hours = hours_in_month(month_start)
    values_by_hour = dict.fromkeys(hours, values) if isinstance(values, int) else values
    cells = "".join(f"{values_by_hour.get(ts, 9999):4d}" for ts in hours)
    groups = [cells[start : start + 32] for start in range(0, len(cells), 32)]
    return [
        f"{n + 1:2d} " + " ".join(groups[3 * n : 3 * n + 3])
        for n in range(len(hours) // 24)
    ]


def make_page_html(lines: Sequence[str], start_tag: str = '<pre class="data">') -> str:
    header = ["", "Test station", "", "2024", "", "nT", " 1 2 3", "DAY"]
    return (
        f"<html><body>{start_tag}"
        + "\n".join([*header, *lines])
        + "\n</pre></body></html>\n"
    )


def make_month_html(month_start: date, values: Mapping[datetime, int] | int) -> str:
    return make_page_html(day_lines(month_start, values))


def make_index_html(months: Iterable[date]) -> str:
    listed_months = set(months)
    rows = ["<tr><th>Year</th></tr>"]
    for year in sorted({month_start.year for month_start in listed_months}):
        cells = [
            n if date(year, n, 1) in listed_months else "&nbsp;" for n in range(1, 13)
        ]
        rows.append(
            "<tr>"
            + "".join(f"<td>{c}</td>" for c in [year, "", *cells, "v2"])
            + "</tr>"
        )
    return "<html><table>" + "\n".join(rows) + "</table></html>"


def page(
    fetch_id, month_start, body, tier="RT", fetched="2024-03-20", series=1, error=None
) -> tuple:
    """Build a page archive row. ``body`` is either the raw HTML or the values to render."""
    html = (
        body
        if body is None or isinstance(body, str)
        else make_month_html(month_start, body)
    )
    return (
        fetch_id,
        series,
        month_start,
        tier,
        "https://a.example/x",
        html,
        at(fetched),
        error,
    )


def make_index_page_row(
    fetch_id, tier, months, fetched="2024-03-20", series=1, error=None
) -> tuple:
    html = (
        months if months is None or isinstance(months, str) else make_index_html(months)
    )
    return (fetch_id, series, tier, "https://a.example/x", html, at(fetched), error)


def month_pages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, model.MONTH_PAGES_SCHEMA, rows)


def index_pages(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, model.INDEX_PAGES_SCHEMA, rows)


def make_series_rows(
    start: datetime, values: Iterable, tier="F", series=1, fetched=None
) -> list[tuple]:
    """Build store rows for consecutive hours. None is a tombstone, and ``...`` omits the row."""
    indexed_values = enumerate(values)
    return [
        (series, start + n * HOUR, v, tier, fetched)
        for n, v in indexed_values
        if v is not ...
    ]


def make_store_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, model.HOURLY_STORE_SCHEMA, rows)


def delivery(batch_id, ts, value, fetched, tier="RT", series=1) -> tuple:
    return (batch_id, series, at(ts), value, tier, at(fetched))


def make_feed_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, model.HOURLY_FEED_SCHEMA, rows)


def make_raw_requests_df(
    spark: SparkSession, *ranges: tuple, series=1, asked="2024-03-20"
) -> DataFrame:
    rows = [(n, series, start, end, at(asked)) for n, (start, end) in enumerate(ranges)]
    return make_df(spark, model.RANGE_REQUESTS_SCHEMA, rows)


def make_valid_requests_df(spark: SparkSession, *ranges: tuple, **kwargs) -> DataFrame:
    return valid_requests(make_raw_requests_df(spark, *ranges, **kwargs))


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", stdout.getvalue())


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total row count across its shuffle stages."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(df)
    )
    return round(sum(map(float, row_counts)))


def list_parquet_files(directory: str) -> set[str]:
    """Return relative paths of Parquet files under a directory. Names change on every rewrite."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }
