"""General helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(column) if isinstance(column, str) else column


def struct_of(**fields) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def with_pushdown_barrier(expression: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse an expensive expression's value.

    The optimizer pushes a filter through a projection by inlining the expression at every
    reference in the filter. It does not do this for generator output.
    """
    return F.explode(F.array(expression))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")
