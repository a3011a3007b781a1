"""Test index page parsing and the tier catalog."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_index_html,
    make_index_page_row,
    index_pages,
    month,
    collect_sorted_rows,
)
from tierseries.operators import catalog
from tierseries.plans.sync import save_catalog, ingest_index_pages
from tierseries.sources.catalog_file import CatalogFile


def months(*texts):
    return [month(text) for text in texts]


def test_published_month_is_derived_from_cell_position(spark):
    html = (
        f"<!-- {make_index_html(months('1999-01'))} --><TABLE border=1>"
        "<TR><TH> <b>2021</b>\n<TD>7<TD><a href='202101'></a><TD>&#160;<TD><a href='x'>9</a>"
        "<tr><td>2020</td><td></td>"
        + "<td></td>" * 11
        + "<td>12</td><td>note 3</td></tr>"
        "<tr><td>2021</td><td></td><td></td>5<td></td><td>3</td></tr>"
        "<tr><td>20211</td><td></td><td>1</td></tr><tr></tr>"
        f"</TABLE>{make_index_html(months('1998-01'))}"
    )
    published_df = catalog.published_months(
        index_pages(spark, *[make_index_page_row(1, "F", html)] * 2)
    )
    assert collect_sorted_rows(published_df, "month_start") == [
        (month("2020-12"),),
        (month("2021-03"),),
    ]


def test_failed_and_empty_pages_do_not_override_earlier_listing(spark):
    pages_df = index_pages(
        spark,
        make_index_page_row(1, "F", months("1957-01", "2017-01"), "2024-01-01"),
        make_index_page_row(2, "F", months("1957-01", "2016-06"), "2024-01-01"),
        make_index_page_row(3, "F", months("2020-01"), "2024-02-01", error="timeout"),
        make_index_page_row(4, "F", [], "2024-02-02"),
        make_index_page_row(5, "F", None, "2024-02-03"),
        make_index_page_row(6, "RT", months("2024-01")),
    )
    assert collect_sorted_rows(catalog.build_tier_catalog(pages_df)) == [
        (1, "F", *months("1957-01", "2016-06"))
    ]


def test_refresh_overwrites_file_but_preserves_unlisted_entries(spark, warehouse):
    first_batch = [
        make_index_page_row(1, "F", months("2016-12")),
        make_index_page_row(2, "P", months("2017-01")),
    ]
    ingest_index_pages(index_pages(spark, *first_batch), warehouse)
    failed_page = make_index_page_row(3, "F", None, error="down")
    second_batch = [
        failed_page,
        make_index_page_row(4, "P", months("2017-02", "2021-06")),
    ]
    ingest_index_pages(index_pages(spark, *second_batch), warehouse)

    files = Path(warehouse.catalog.path).glob("*.csv")
    assert {line for file in files for line in file.read_text().splitlines()} == {
        "series_id,datatype,starttime,endtime",
        "1,F,2016-12,2016-12",
        "1,P,2017-02,2021-06",
    }


def test_failed_or_interrupted_write_preserves_previous_catalog(spark, warehouse):
    catalog_file = warehouse.catalog
    old_df, new_df = (
        catalog.build_tier_catalog(
            index_pages(spark, make_index_page_row(1, tier, months("2016-12")))
        )
        for tier in "FP"
    )
    catalog_file.write(old_df)
    with pytest.raises(Exception, match="made-up failure"):
        catalog_file.write(new_df.filter(F.raise_error("made-up failure").isNull()))
    assert collect_sorted_rows(catalog_file.read()) == collect_sorted_rows(old_df)

    Path(catalog_file.path).rename(f"{catalog_file.path}-history/replaced-1")
    assert collect_sorted_rows(catalog_file.read()) == collect_sorted_rows(old_df)
    assert collect_sorted_rows(
        save_catalog(catalog_file, new_df, keep_unlisted=False)
    ) == collect_sorted_rows(new_df)


def test_single_series_file_is_parsed_by_tier_not_row_order(spark, tmp_path):
    path = tmp_path / "intervals.txt"
    path.write_bytes(
        b"datatype,starttime,endtime\r\nP,2011-01,2011-12\r\nF,1990-01,2010-6.0\r\n"
    )
    parsed_df = catalog.parse_catalog(
        CatalogFile(spark, str(path)).read_entries(series_id=4)
    )
    assert collect_sorted_rows(parsed_df) == [
        (4, "F", month("1990-01"), None, "bad_month", None),
        (4, "P", *months("2011-01", "2011-12"), "ok", 12),
    ]
