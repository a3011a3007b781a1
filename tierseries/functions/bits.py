"""Bitsets stored in a single bigint, representing the days of a month or the hours of a day.

``bit_or`` merges bitsets before the shuffle, so coverage can be compared without an hour-level
join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column


def bit_mask(position: ColumnOrName) -> Column:
    """Return a mask with only the bit at ``position`` (0 to 62) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), as_column(position))


def bit_range(first: Column, last: Column) -> Column:
    """Return a mask with bits ``first`` to ``last`` set, inclusive."""
    return bit_mask(last + 1) - bit_mask(first)


def has_bit(mask: ColumnOrName, position: ColumnOrName) -> Column:
    """Check whether the bit at ``position`` is set."""
    return F.getbit(mask, position) == 1


def run_starts(mask: ColumnOrName) -> Column:
    """Return a mask of the lowest bit in each run of consecutive set bits."""
    return as_column(mask).bitwiseAND(F.bitwise_not(F.shiftleft(mask, 1)))


def run_length(mask: ColumnOrName, start: ColumnOrName) -> Column:
    """Count consecutive set bits from ``start``. Adding that bit flips the run plus a carry bit."""
    mask = as_column(mask)
    return F.bit_count(mask.bitwiseXOR(mask + bit_mask(start))) - 1
