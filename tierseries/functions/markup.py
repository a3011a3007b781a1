"""Extract the data block from month pages and the list of months from index pages.

The regexes use possessive quantifiers to avoid backtracking and stack growth on large pages.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column, full_match

# Index row layout: year, one padding cell, January to December, then more padding.
_JANUARY_CELL = 3

_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+(?:{_QUOTED})?+)*+>"
_ANY_TAG = rf"<[/!?]?[A-Za-z]{_REST_OF_TAG}"
_OTHER_ATTRIBUTE = rf"(?!(?i:class)\s*=)[^\s>=]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_DATA_CLASS = (
    r"(?i:class)\s*=\s*"
    r"""(?:"(?:[^"]*\s)?data(?:\s[^"]*)?"|'(?:[^']*\s)?data(?:\s[^']*)?'|data(?=[\s>]))"""
)
_DATA_BLOCK_START = (
    rf"<(?i:pre)\s++(?:{_OTHER_ATTRIBUTE}\s*+)*+{_DATA_CLASS}{_REST_OF_TAG}"
)
_WHITESPACE = r"(?i)(?:[\s\h]|&nbsp;|&#160;|&#xa0;)++"


def _start_tag_pattern(tag: str) -> str:
    return rf"<(?i:{tag})(?=[\s/>]){_REST_OF_TAG}"


def _element_content_pattern(tag: str) -> str:
    return rf"((?:[^<]++|<(?!/(?i:{tag})[\s>]))*+)"


def _strip_pattern(html: Column, prefix: str, pattern: str) -> Column:
    """Remove regex matches. Most inputs have none, so run a cheaper substring check first."""
    return F.when(html.contains(prefix), F.regexp_replace(html, pattern, "")).otherwise(
        html
    )


def _strip_comments(html: ColumnOrName) -> Column:
    return _strip_pattern(as_column(html), "<!--", _COMMENT)


def _strip_tags(html: Column) -> Column:
    return _strip_pattern(html, "<", _ANY_TAG)


def _extract_elements(html: Column, tag: str) -> Column:
    """Return the HTML from each matching start tag to the next, as table end tags are optional."""
    return F.filter(F.split(html, _start_tag_pattern(tag)), lambda _, index: index > 0)


def _extract_cell_text(cell: Column) -> Column:
    content = F.regexp_extract(cell, _element_content_pattern("t[dhr]"), 1)
    return F.trim(
        F.regexp_replace(F.regexp_replace(content, _ANY_TAG, ""), _WHITESPACE, " ")
    )


def extract_data_block(html: ColumnOrName) -> Column:
    """Return the text of the first ``pre`` element with class ``data``, or null if there is none."""
    pattern = F.lit(_DATA_BLOCK_START + _element_content_pattern("pre"))
    blocks = F.regexp_extract_all(_strip_comments(html), pattern, 1)
    return F.get(F.transform(blocks, _strip_tags), 0)


def has_table(html: ColumnOrName) -> Column:
    """Check whether the page contains a table."""
    return F.coalesce(
        _strip_comments(html).rlike(_start_tag_pattern("table")), F.lit(False)
    )


def extract_table_rows(html: ColumnOrName) -> Column:
    """Parse the first table into an array of rows, each an array of trimmed cell strings."""
    pattern = _start_tag_pattern("table") + _element_content_pattern("table")
    rows = _extract_elements(F.regexp_extract(_strip_comments(html), pattern, 1), "tr")
    return F.transform(
        rows,
        lambda row: F.transform(_extract_elements(row, "t[dh]"), _extract_cell_text),
    )


def extract_listed_months(html: ColumnOrName) -> Column:
    """Return the distinct months listed on an index page, inferred from cell positions."""

    def parse_year_row(cells: Column) -> Column:
        year = cells[0].cast("int")
        return F.transform(
            F.slice(cells, _JANUARY_CELL, 12),
            lambda text, index: F.when(
                text.rlike("[0-9]"), F.make_date(year, index + 1, F.lit(1))
            ),
        )

    year_rows = F.filter(
        extract_table_rows(html), lambda cells: full_match(F.get(cells, 0), "[0-9]{4}")
    )
    return F.array_distinct(
        F.array_compact(F.flatten(F.transform(year_rows, parse_year_row)))
    )
