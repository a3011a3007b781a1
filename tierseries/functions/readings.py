"""Column expressions for interpreting reading values, tiers and fetch times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column
from tierseries.functions.times import day_of
from tierseries.model import MISSING_VALUE_SENTINEL, STORM_THRESHOLD_NT, TIERS


def has_reading() -> Column:
    """Check whether a row has a reading. In the store, a null value is a tombstone."""
    return F.col("value_nt").isNotNull()


def mask_sentinel(value: ColumnOrName) -> Column:
    """Replace the publishers' missing-value sentinel with null."""
    return F.nullif(as_column(value), F.lit(MISSING_VALUE_SENTINEL))


def is_storm(
    value: ColumnOrName = "value_nt", threshold: float = STORM_THRESHOLD_NT
) -> Column:
    """Check whether a value is strictly below the storm threshold."""
    return as_column(value) < threshold


def fetched_before_month_end(time: ColumnOrName) -> Column:
    """Check whether ``fetched_at`` is before the end of the month containing ``time``.

    Until the month ends, a missing value means "not yet published". After that, it is a deletion.
    """
    return day_of("fetched_at") <= F.last_day(day_of(time))


def tier_rank(tier: ColumnOrName = "tier") -> Column:
    """Return the tier's rank: 1 for real-time, 2 for provisional and 3 for final."""
    return F.array_position(F.lit(list(TIERS)), as_column(tier))
