"""Validate requested date ranges and split them into months.

Ranges are never joined to hourly rows on a range condition alone, which would pair every request
for a series with every one of its hours. They are split into months first, so each join is an
equi-join on ``(series_id, month_start)`` and a bitmask identifies the requested days of the month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions import bits, times
from tierseries.functions.columns import ColumnOrName
from tierseries.model import HOURS_PER_DAY, MONTH_KEY
from tierseries.sizing import HARMLESS_ROWS, prepare_join_lookup, salted_join


def with_request_status(raw_requests: DataFrame) -> DataFrame:
    """Add the parsed dates, ``n_hours`` and validation ``status`` to each request.

    The status is the first of ``bad_start``, ``bad_end``, ``reversed`` and ``ok`` that applies.
    """
    status = (
        F.when(F.isnull("start_date"), "bad_start")
        .when(F.isnull("end_date"), "bad_end")
        .when(F.col("start_date") > F.col("end_date"), "reversed")
        .otherwise("ok")
    )
    dates = {
        "start_date": times.parse_day("starttime"),
        "end_date": times.parse_day("endtime"),
    }
    n_hours = times.days_spanned("start_date", "end_date") * HOURS_PER_DAY
    return (
        raw_requests.withColumns(dates)
        .withColumn("status", status)
        .withColumn("n_hours", F.when(is_valid(), n_hours))
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``. Rows that share an ID are exact duplicates."""
    return requests.dropDuplicates(["request_id"])


def validate_requests(raw_requests: DataFrame) -> DataFrame:
    """Add a validation status to each request and remove duplicates."""
    return deduplicate_requests(with_request_status(raw_requests))


def is_valid() -> Column:
    """Return whether a request passed validation."""
    return F.col("status") == "ok"


def valid_requests(raw_requests: DataFrame) -> DataFrame:
    """Return the distinct valid requests, which the functions below expect as input."""
    return validate_requests(raw_requests).filter(is_valid())


def explode_request_years(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per calendar ``year`` that it overlaps."""
    years = F.sequence(F.year("start_date"), F.year("end_date"))
    return requests.withColumn("year", F.explode(years))


def explode_request_months(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per month, with a bitmask of the requested ``days``."""
    month_offsets = F.sequence(F.lit(0), times.months_between("start_date", "end_date"))
    return (
        requests.withColumn("step", F.explode(month_offsets))
        .withColumn("month_start", F.add_months(times.month_of("start_date"), "step"))
        .withColumn("days", _request_day_mask())
        .drop("step")
    )


def expand_years_to_months(request_years: DataFrame) -> DataFrame:
    """Expand each requested year to twelve months. ``days`` is 0 for months outside the request."""
    return (
        request_years.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .withColumn("month_start", F.make_date("year", "month", F.lit(1)))
        .withColumn("days", _request_day_mask())
        .drop("month")
    )


def requested_day_masks(requests: DataFrame) -> DataFrame:
    """Return one row per series and month, with a bitmask of the ``days`` any request covers."""
    return (
        explode_request_months(requests)
        .groupBy(*MONTH_KEY)
        .agg(F.bit_or("days").alias("days"))
    )


def explode_days(months: DataFrame) -> DataFrame:
    """Explode the ``days`` bitmask into one row per ``obs_date``."""
    return (
        months.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(bits.has_bit("days", "day"))
        .withColumn("obs_date", F.date_add("month_start", F.col("day") - 1))
        .drop("day", "days")
    )


def join_months(
    months: DataFrame,
    facts: DataFrame,
    how: str = "inner",
    harmless_rows: int = HARMLESS_ROWS,
) -> DataFrame:
    """Join request months to monthly ``facts``, with salting since popular months cause skew."""
    return salted_join(months, facts, MONTH_KEY, "request_id", how, harmless_rows)


def on_requested_day(time: ColumnOrName) -> Column:
    """Return whether the day of ``time`` is set in the ``days`` bitmask."""
    return bits.has_bit("days", F.dayofmonth(time))


def filter_to_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the hourly rows covered by at least one request, without duplicating them."""
    return (
        df.withColumn("month_start", times.month_of("ts"))
        .join(prepare_join_lookup(requested_day_masks(requests)), list(MONTH_KEY))
        .filter(on_requested_day("ts"))
        .select(*df.columns)
    )


def build_request_calendar(requests: DataFrame, today: date) -> DataFrame:
    """Return one row per request and month, with the calendar attributes needed for planning."""
    month = F.col("month_start")
    current_month = today.replace(day=1)
    state = (
        F.when(month < current_month, "closed")
        .when(month > current_month, "future")
        .otherwise("open")
    )
    return explode_request_months(requests).select(
        "request_id",
        "month_start",
        times.format_month(month).alias("month_key"),
        F.year(month).alias("calendar_year"),
        times.days_in_month(month).alias("days_in_month"),
        F.date_sub(month, 1).alias("prev_month_end"),
        times.timestamp_at_hour(_first_day(), 0).alias("first_ts"),
        times.timestamp_at_hour(_last_day(), HOURS_PER_DAY - 1).alias("last_ts"),
        (times.days_spanned(_first_day(), _last_day()) * HOURS_PER_DAY).alias(
            "n_hours"
        ),
        state.alias("month_state"),
    )


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge each series' overlapping or adjacent requests into disjoint ranges.

    Requests with the same start date are pre-aggregated before the shuffle, so each window
    partition has at most one row per calendar day, however many requests the series has.
    """
    by_start = Window.partitionBy("series_id").orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        requests.groupBy("series_id", "start_date")
        .agg(F.max("end_date").alias("end_date"), F.count("*").alias("n_requests"))
        .withColumn("after_hole", F.datediff("start_date", prev_max_end) > 1)
        .withColumn("range_no", F.count_if("after_hole").over(by_start))
        .groupBy("series_id", "range_no")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("n_requests").alias("n_requests"),
        )
        .select(
            "series_id",
            "start_date",
            "end_date",
            times.days_spanned("start_date", "end_date").alias("n_days"),
            "n_requests",
        )
    )


def _first_day() -> Column:
    return F.greatest("start_date", "month_start")


def _last_day() -> Column:
    return F.least("end_date", F.last_day("month_start"))


def _request_day_mask() -> Column:
    first, last = _first_day(), _last_day()
    day_mask = bits.bit_range(F.dayofmonth(first), F.dayofmonth(last))
    return F.when(first <= last, day_mask).otherwise(0)
