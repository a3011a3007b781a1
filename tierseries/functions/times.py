"""Calendar arithmetic on dates and timezone-naive (``timestamp_ntz``) timestamps.

Unlike ``date_trunc``, ``date_format`` and ``timestampdiff``, these functions never convert to a
timezone-aware timestamp. Every day therefore has 24 hours, regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column, full_match
from tierseries.model import HOURS_PER_DAY

_YEAR = r"(?!0000)[0-9]{4}"


def day_of(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def month_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in the month containing ``day``."""
    return F.dayofmonth(F.last_day(day))


def timestamp_at_hour(day: ColumnOrName, hours: Column | int) -> Column:
    """Return the timestamp ``hours`` after the start of ``day``."""
    return as_column(day).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR") * hours


def to_epoch_hour(ts: ColumnOrName) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch (negative before 1970)."""
    return F.unix_date(day_of(ts)) * HOURS_PER_DAY + F.hour(ts)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour to a timestamp. Inverse of :func:`to_epoch_hour`."""
    return timestamp_at_hour(F.date_from_unix_date(F.lit(0)), as_column(epoch_hour))


def timestamp_ntz_literal(value) -> Column:
    """Convert a Python date or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the signed difference in hours between two hour-aligned timestamps."""
    return (to_epoch_hour(later) - to_epoch_hour(earlier)).cast("bigint")


def seconds_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``earlier`` to ``later``."""
    return (as_column(later) - as_column(earlier)).cast("bigint")


def months_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Return the number of month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def days_spanned(first_day: ColumnOrName, last_day: ColumnOrName) -> Column:
    """Return the number of days in an inclusive date range."""
    return (F.datediff(last_day, first_day) + 1).cast("bigint")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(as_column(day).cast("string"), 1, 7)


def format_compact_month(day: ColumnOrName) -> Column:
    """Format a date as ``YYYYMM``."""
    return F.translate(format_month(day), "-", "")


def parse_day(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD``, allowing an unpadded month and day. Return null if invalid."""
    is_well_formed = full_match(text, _YEAR + "-[0-9]{1,2}-[0-9]{1,2}")
    return F.when(is_well_formed, as_column(text).try_cast("date"))


def parse_month(text: ColumnOrName) -> Column:
    """Parse strict ``YYYY-MM`` to the first day of that month. Return null if invalid."""
    return F.when(
        full_match(text, _YEAR + "-[0-9]{2}"), as_column(text).try_cast("date")
    )
