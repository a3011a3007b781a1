"""Parse the fixed-width, day-by-hour text matrix in a month page.

After the header, each line is one day: a label, then three groups of eight cells. Cells have no
delimiter, so ``-87-105`` is two readings and ``-89999`` is a reading next to a missing hour::

     2  -48 -50 -87-105-132-118 -99 -76  -60 -59  -89999 -56 -55 -54 -53  -52 -51 ...
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName, as_column
from tierseries.functions.readings import mask_sentinel
from tierseries.model import HOURS_PER_DAY, MISSING_VALUE_SENTINEL

# The publishers' layout. Widths are in characters; cell groups have a one-character separator.
HEADER_LINES = 8
LABEL_WIDTH = 3
CELL_WIDTH = 4
CELLS_PER_GROUP = 8
LINE_WIDTH = 101

# The token produced by a full group of missing hours when a line is split on spaces.
FILL_RUN = str(MISSING_VALUE_SENTINEL) * CELLS_PER_GROUP

# Packed cells for a day with no readings.
EMPTY_DAY = str(MISSING_VALUE_SENTINEL).encode() * HOURS_PER_DAY

_NUMBER_CELL = "(?: [-0-9][0-9]{2}|  [-0-9][0-9]|[-0-9][0-9]{3}|   [0-9])"
_NUMBER_GROUPS = [f"{_NUMBER_CELL}{{{CELLS_PER_GROUP}}}+"] * (
    HOURS_PER_DAY // CELLS_PER_GROUP
)
_NUMBER_LINE = rf"(?s)\A.{{{LABEL_WIDTH}}}" + ".".join(_NUMBER_GROUPS)


def hours_of_day() -> Column:
    """Return an array of the hours 0 to 23."""
    return F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1))


def day_lines(block: ColumnOrName, header_lines: int = HEADER_LINES) -> Column:
    """Return the non-blank lines after the header. The n-th line corresponds to day n."""
    return F.filter(
        F.split(F.replace(block, F.lit("\r\n"), F.lit("\n")), "\n"),
        lambda line, index: (index >= header_lines) & (F.trim(line) != ""),
    )


def day_label(line: ColumnOrName) -> Column:
    """Return a line's leading day number as a string. Parsing never relies on this label."""
    return F.trim(F.substring(line, 1, LABEL_WIDTH))


def is_short(line: Column) -> Column:
    """Check whether a day line is truncated before the end of its last cell."""
    return F.length(line) < LINE_WIDTH


def has_junk(line: Column) -> Column:
    """Check whether any cell in a day line is not a right-aligned integer."""
    return ~line.rlike(_NUMBER_LINE)


def packed_cells(line: Column) -> Column:
    """Concatenate the 24 cells of a valid day line, as binary for fast random access."""
    group_width = CELL_WIDTH * CELLS_PER_GROUP
    group_starts = range(LABEL_WIDTH + 1, LINE_WIDTH, group_width + 1)
    return F.concat(
        *[F.substring(line, start, group_width) for start in group_starts]
    ).cast("binary")


def cell_value(cells: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the reading for ``hour`` (0 to 23) from a day's packed cells, or null if missing."""
    cell = F.substring(cells, as_column(hour) * CELL_WIDTH + 1, CELL_WIDTH).cast(
        "string"
    )
    return mask_sentinel(cell.try_cast("int")).cast("double")


def cell_values(cells: ColumnOrName) -> Column:
    """Return all 24 readings from a day's packed cells."""
    return F.transform(hours_of_day(), lambda hour: cell_value(cells, hour))


def split_on_spaces(line: ColumnOrName) -> Column:
    """Split a line on spaces and drop the day label. Cells with no space between stay one token."""
    return F.filter(F.split(F.trim(line), " +"), lambda _, index: index > 0)


def hour_tokens(tokens: ColumnOrName) -> Column:
    """Truncate or null-pad to exactly 24 tokens, replacing each ``FILL_RUN`` token with null."""
    return F.transform(
        hours_of_day(), lambda hour: F.nullif(F.get(tokens, hour), F.lit(FILL_RUN))
    )


def last_non_null_position(cells: ColumnOrName) -> Column:
    """Return the 1-based position of an array's last non-null element."""
    return F.array_max(
        F.transform(cells, lambda cell, index: F.when(cell.isNotNull(), index + 1))
    )


def first_match_position(lines: ColumnOrName, predicate) -> Column:
    """Return the 1-based position of the first line matching ``predicate``, or 0 if none does."""
    return F.array_position(F.transform(lines, predicate), True).cast("int")
