"""Space-delimited parser for month pages, as an alternative to fixed-width parsing.

It handles publishers with misaligned columns and reproduces what a space-splitting collector would
parse from a page. It cannot separate cells with no space between them, so its output is never
written to the store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierseries.functions import matrix
from tierseries.functions.columns import with_pushdown_barrier, full_match
from tierseries.functions.readings import mask_sentinel
from tierseries.functions.times import days_in_month, timestamp_at_hour, month_of
from tierseries.model import HOURS_PER_DAY
from tierseries.operators.pages import explode_lines, filter_pages_with_blocks
from tierseries.operators.series import shift_time


def split_day_tokens(pages: DataFrame) -> DataFrame:
    """Return one row per day line of every fetched page, valid or not, with its 24 ``tokens``.

    ``n_tokens`` is the number of tokens found; fewer than 24 means that some adjacent cells have
    no delimiter between them.
    """
    return _tokenize_day_lines(filter_pages_with_blocks(pages))


def mask_incomplete_token(token_rows: DataFrame) -> DataFrame:
    """Null out the fetch day's last token, which is usually concatenated with fill digits."""
    is_fetch_day = F.col("day_no") == F.dayofmonth("fetched_at")
    last_pos = matrix.last_non_null_position("tokens")
    masked = F.transform(
        "tokens", lambda token, index: F.when(index + 1 != last_pos, token)
    )
    return token_rows.withColumn(
        "tokens", F.when(is_fetch_day, masked).otherwise(F.col("tokens"))
    )


def decode_spaced_pages(pages: DataFrame) -> DataFrame:
    """Parse pages that were fetched during the month they cover into hourly rows.

    Token k is the hour ending at k:00 and is timestamped with the start of that hour.
    ``malformed`` flags tokens that are not integers of up to four digits. If ``aligned`` is false,
    the line did not have 24 tokens, so its values may be assigned to the wrong hours.
    """
    open_pages = filter_pages_with_blocks(
        pages.filter(month_of("fetched_at") == F.col("month_start"))
    )
    complete_pages = open_pages.filter(F.size("lines") == days_in_month("month_start"))
    hour_end = timestamp_at_hour(
        "month_start", (F.col("day_no") - 1) * HOURS_PER_DAY + F.col("index") + 1
    )
    parsed_value = F.when(
        full_match("token", "-?[0-9]{1,4}"), F.col("token").try_cast("int")
    )
    return (
        mask_incomplete_token(_tokenize_day_lines(complete_pages))
        .select("*", F.posexplode_outer("tokens").alias("index", "token"))
        .withColumn("number", parsed_value)
        .select(
            "fetch_id",
            "series_id",
            hour_end.alias("ts"),
            mask_sentinel("number").cast("double").alias("value_nt"),
            (F.isnotnull("token") & F.isnull("number")).alias("malformed"),
            (F.col("n_tokens") == HOURS_PER_DAY).alias("aligned"),
        )
        .transform(shift_time)
    )


def _tokenize_day_lines(pages: DataFrame) -> DataFrame:
    return (
        explode_lines(pages)
        .withColumn("found", with_pushdown_barrier(matrix.split_on_spaces("line")))
        .withColumns(
            {"n_tokens": F.size("found"), "tokens": matrix.hour_tokens("found")}
        )
        .drop("line", "found")
    )
