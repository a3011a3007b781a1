"""Attach the results of batch functions to a table, whatever other columns it has."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import ColumnOrName
from tierseries.llm.ragged import prefix_sums, slice_by_size
from tierseries.scratch import stage_to_parquet
from tierseries.session import temporary_setting

# Small enough for a slice and the arrays derived from it to stay in the processor's cache.
_SLICE_VALUES = 2**19

# The rows that are decoded from Parquet at once, where each may hold kilobytes.
_WIDE_ROWS_PER_READ = 256


def apply_in_batches(
    compute: Callable[[pa.Array], pa.Array],
    column: ColumnOrName,
    result_type: str,
    slice_values: int = _SLICE_VALUES,
) -> Column:
    """Apply ``compute`` to texts or lists, about ``slice_values`` bytes or elements at a time.

    The result is declared nondeterministic only so that the optimizer never copies the call.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                compute(batch[rows]) for rows in row_slices(batch, slice_values)
            )

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def materialize_in_batches(rows: DataFrame, label: str, batch_bytes: int) -> DataFrame:
    """Compute wide rows now into a Parquet table, handing Python ``batch_bytes`` at a time.

    Slicing inside Python comes too late to save memory: by then the whole batch lies in the JVM's
    queue of rows, in its Arrow and socket buffers, and in the worker.
    """
    spark = rows.sparkSession
    with (
        temporary_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes
        ),
        temporary_setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", _WIDE_ROWS_PER_READ
        ),
    ):
        return stage_to_parquet(rows, label)


def row_slices(values: pa.Array, slice_values: int) -> list[slice]:
    """Cut texts or lists into slices of about so many bytes or elements."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_size(measure(values).fill_null(0).to_numpy(), slice_values)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut wherever ``column`` has come to ``n_bytes``, however they were batched.

    Every row counts one byte more than it holds, so that empty ones cannot pile up.
    """
    held, room = [], n_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        totals, start = prefix_sums(sizes + 1), 0
        while (end := totals.searchsorted(totals[start] + room)) <= len(batch):
            yield pa.concat_batches([*held, batch[start:end]])
            held, room, start = [], n_bytes, end
        held.append(batch[start:])
        room -= totals[-1] - totals[start]
    if room < n_bytes:
        yield pa.concat_batches(held)


def unique_column_name(rows: DataFrame, wish: str) -> str:
    """A name for a working column that hides none of the table's own."""
    taken = {name.lower() for name in rows.columns}
    while wish in taken:
        wish += "_"
    return wish


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing any of the same name."""
    name = unique_column_name(rows, "fields")
    rows = rows.withColumn(name, struct)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)
