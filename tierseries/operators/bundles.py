"""Resolve the latest version of each hour without shuffling or sorting one row per version.

Hourly rows from the same series, month and delivery differ only in ``ts`` and ``value_nt``. A
*bundle* packs them into a single row: their shared columns, ``month_start``, ``n_hours``, and their
timestamps and values encoded in a few bytes each. Spark shuffles and sorts the bundles, and tasks
deduplicate the hours inside them in bounded batches. The encoding is lossless.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierseries.scratch import checkpointed
from tierseries.session import temporary_setting
from tierseries.sizing import get_bounded_task_count, small_splits

# Pickle by value because this package may not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_GROUP = ("month_start", "series_id")

_HOURS_AT_ONCE = 2**17
_PACKED = ("n_hours", "steps", "codes", "others")
_PACKED_SCHEMA = (
    "month_start date, n_hours bigint, steps binary, codes binary, others binary"
)

# Small integers are encoded as themselves; all other values use one of these sentinel codes.
_NULL, _OTHER = -(2**15), 1 - 2**15

# Number of bits needed for a microsecond offset within a month.
_OFFSET_BITS = 42

# With any other limit, Spark recomputes the Arrow batch size after every row, which triples the
# runtime for narrow rows. The row limit per batch still applies.
_UNMEASURED_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))


def pack_bundles(
    hours: DataFrame, order: Sequence[str], earlier: str | None = None
) -> DataFrame:
    """Eagerly pack hourly rows into bundles, dropping versions superseded within the same batch.

    Uses the same precedence as :func:`resolve_latest_versions`.
    """
    shared_schema = hours.drop("ts", "value_nt").schema
    schema = StructType(
        [*shared_schema, *StructType.fromDDL(_PACKED_SCHEMA)]
    ).toNullable()
    spark = hours.sparkSession
    with small_splits(spark), temporary_setting(spark, *_UNMEASURED_BATCHES):
        return checkpointed(
            hours.mapInArrow(
                partial(_pack_batches, order=order, earlier=earlier), schema
            )
        )


def repartition_bundles(bundles: DataFrame) -> DataFrame:
    """Range-partition by month and series to bound task size and limit the files per month."""
    n_hours = bundles.agg(F.sum("n_hours")).first()[0] or 0
    n_tasks = get_bounded_task_count(bundles.sparkSession, n_hours)
    return bundles.repartitionByRange(n_tasks, *BUNDLE_GROUP)


def resolve_latest_versions(
    bundles: DataFrame, order: Sequence[str], earlier: str | None = None
) -> DataFrame:
    """Return the latest version of each hour. ``bundles`` must be partitioned by ``BUNDLE_GROUP``.

    Keeps the last version by ``order``, breaking ties by the greatest value; nulls sort first.
    If ``earlier`` names a boolean column, ``before`` holds the latest version for which it is
    true, or null if there is none.
    """
    shared_schema = bundles.drop(*_PACKED).schema
    values_ddl = "value_nt double, before_nt double" if earlier else "value_nt double"
    added_schema = StructType.fromDDL(
        f"hours array<struct<ts timestamp_ntz, {values_ddl}>>"
    )
    if earlier:
        added_schema.add(StructField("before", shared_schema))
    resolved = (
        bundles.select(*shared_schema.names, *_PACKED)
        .sortWithinPartitions(*BUNDLE_GROUP)
        .mapInArrow(
            partial(_resolve_batches, order=order, earlier=earlier),
            StructType([*shared_schema, *added_schema]).toNullable(),
        )
    )
    hours = resolved.select("*", F.inline("hours")).drop("hours")
    if not earlier:
        return hours
    hour_cols = [F.col("ts"), F.col("before_nt").alias("value_nt")]
    before = F.when(
        F.isnotnull("before"),
        F.struct(*[f"before.{x}" for x in shared_schema.names], *hour_cols),
    )
    return hours.withColumn("before", before).drop("before_nt")


class _Hours:
    """Columnar batch of hourly record versions.

    ``heads`` holds the header rows (the shared columns). Each version has a header index in
    ``owners``, a microsecond offset from the month start in ``offsets`` and a value in ``values``.
    """

    def __init__(
        self,
        heads: pa.RecordBatch,
        owners: np.ndarray,
        offsets: np.ndarray,
        values: pa.Array,
    ):
        self.heads = heads
        self.owners = owners
        self.offsets = offsets
        self.values = values

    @classmethod
    def of_rows(cls, batch: pa.RecordBatch) -> "_Hours":
        timestamps = batch["ts"].to_numpy(zero_copy_only=False)
        months = timestamps.astype("M8[M]")
        shared_cols = batch.drop_columns(["ts", "value_nt"])
        is_first = _is_run_start([*shared_cols.columns, months.view(np.int64)])
        header_indices = is_first.cumsum() - 1
        months = months[is_first]
        month_start = pa.array(months.astype("M8[D]"), mask=np.isnat(months))
        headers = shared_cols.filter(is_first).append_column("month_start", month_start)
        offsets = (
            timestamps.view(np.int64)
            - months.astype("M8[us]").view(np.int64)[header_indices]
        )
        return cls(headers, header_indices, offsets, batch["value_nt"])

    @classmethod
    def of_bundles(cls, bundles: pa.RecordBatch) -> "_Hours":
        sizes = bundles["n_hours"].to_numpy()
        header_indices = np.repeat(np.arange(len(sizes)), sizes)
        prefix_sums = np.append(0, _from_binary(bundles["steps"], np.int64)).cumsum()
        offsets = prefix_sums[1:] - prefix_sums[sizes.cumsum() - sizes][header_indices]
        codes = _from_binary(bundles["codes"], np.int16)
        values = codes.astype(np.float64)
        values[codes == _OTHER] = _from_binary(bundles["others"], np.float64)
        headers = bundles.drop_columns(list(_PACKED))
        return cls(
            headers, header_indices, offsets, pa.array(values, mask=codes == _NULL)
        )

    def take(self, indices: np.ndarray) -> "_Hours":
        values = self.values.take(indices)
        return _Hours(self.heads, self.owners[indices], self.offsets[indices], values)

    def ranks(self, *names: str) -> np.ndarray:
        """Return each version's dense rank by ``BUNDLE_GROUP`` and ``names``, given sorted headers."""
        return _is_run_start(
            self.heads.select([*BUNDLE_GROUP, *names]).columns
        ).cumsum()[self.owners]

    def keys(self) -> np.ndarray:
        """Return an integer key identifying each series and hour. Requires sorted headers."""
        return self.ranks() << _OFFSET_BITS | self.offsets

    def unbeaten(self, order: Sequence[str], earlier: str | None) -> "_Hours":
        """Keep each hour's latest ``earlier`` version and latest overall version, in that order."""
        sort_cols = dict.fromkeys([*BUNDLE_GROUP, *order, *self.heads.schema.names])
        sort_keys = [(name, "ascending") for name in sort_cols]
        sort_indices = pc.sort_indices(
            self.heads, sort_keys, null_placement="at_start"
        ).to_numpy()
        headers = self.heads.take(sort_indices)
        is_first = _is_run_start(headers.columns)
        header_indices = (is_first.cumsum() - 1)[sort_indices.argsort()][self.owners]
        hours = _Hours(
            headers.filter(is_first), header_indices, self.offsets, self.values
        )
        keys = hours.keys()
        if (np.diff(np.sort(keys, kind="stable")) > 0).all():
            return hours.take(keys.argsort(kind="stable"))

        hours = hours.take(np.lexsort((header_indices, keys)))
        keys, ranks = hours.keys(), hours.ranks(*order)
        if (_is_run_start([hours.values]) & ~_is_run_start([keys, ranks])).any():
            tiebreakers = np.asarray(hours.values), np.asarray(hours.values.is_valid())
            hours = hours.take(np.lexsort((*tiebreakers, ranks, keys)))
        keep_mask = _is_run_end(keys)
        if earlier:
            flagged_indices = hours.flagged(earlier)
            keep_mask[flagged_indices[_is_run_end(keys[flagged_indices])]] = True
        return hours if keep_mask.all() else hours.take(np.flatnonzero(keep_mask))

    def flagged(self, flag_col: str) -> np.ndarray:
        return np.flatnonzero(
            np.asarray(self.heads[flag_col].fill_null(False))[self.owners]
        )

    def to_bundles(self) -> pa.RecordBatch:
        hours = self.take(self.owners.argsort(kind="stable"))
        starts = np.flatnonzero(_is_run_start([hours.owners]))
        bounds = np.append(starts, len(hours.owners))
        deltas = np.diff(hours.offsets, prepend=0)
        deltas[starts] = hours.offsets[starts]
        values = hours.values.fill_null(0).to_numpy()
        codes = np.where(np.abs(values) < -_OTHER, values, 0).astype(np.int16)
        raw_indices = np.flatnonzero(
            codes.astype(np.float64).view(np.int64) != values.view(np.int64)
        )
        codes[raw_indices], codes[np.asarray(hours.values.is_null())] = _OTHER, _NULL
        headers = hours.heads.take(hours.owners[starts])
        packed_cols = [
            pa.array(np.diff(bounds)),
            _to_binary(deltas, bounds),
            _to_binary(codes, bounds),
        ]
        packed_cols.append(
            _to_binary(values[raw_indices], raw_indices.searchsorted(bounds))
        )
        return pa.record_batch(
            [*headers.columns, *packed_cols], [*headers.schema.names, *_PACKED]
        )

    def to_lists(self, earlier: str | None) -> pa.RecordBatch:
        """Collect the latest versions from :meth:`unbeaten` output into ``hours`` arrays.

        Emits one row per run of hours with the same header and, if requested, ``before`` header.
        """
        is_latest = _is_run_end(self.keys())
        latest = self.take(np.flatnonzero(is_latest))
        months = np.asarray(self.heads["month_start"]).astype("M8[us]")[latest.owners]
        timestamps = pa.array(
            months + latest.offsets.view("m8[us]"), mask=np.isnat(months)
        )
        fields = {"ts": timestamps, "value_nt": latest.values}
        before_header_indices = []
        if earlier:
            flagged_indices = self.flagged(earlier)
            before_indices = np.full(len(timestamps), -1)
            before_indices[(is_latest.cumsum() - is_latest)[flagged_indices]] = (
                flagged_indices
            )
            before_indices = pa.array(before_indices, mask=before_indices < 0)
            fields["before_nt"], before_header_indices = self.values.take(
                before_indices
            ), [pc.take(self.owners, before_indices)]
        starts = np.flatnonzero(_is_run_start([latest.owners, *before_header_indices]))
        bounds = pa.array(np.append(starts, len(timestamps)), pa.int32())
        hour_lists = pa.ListArray.from_arrays(
            bounds, pa.record_batch(fields).to_struct_array()
        )
        batch = self.heads.take(latest.owners[starts]).append_column(
            "hours", hour_lists
        )
        if not earlier:
            return batch
        before = self.heads.to_struct_array().take(
            before_header_indices[0].take(starts)
        )
        return batch.append_column("before", before)


def _pack_batches(
    batches: Iterable[pa.RecordBatch], order: Sequence[str], earlier: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        yield _Hours.of_rows(batch).unbeaten(order, earlier).to_bundles()


def _resolve_batches(
    batches: Iterable[pa.RecordBatch], order: Sequence[str], earlier: str | None
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a sorted stream of bundles.

    A group may continue in the next batch. Only its latest versions so far are buffered, so memory
    stays bounded regardless of the number of versions.
    """
    pending = None
    for bundles in _split_batches(batches):
        if pending is not None:
            bundles = pa.concat_batches(
                [pending.to_bundles().cast(bundles.schema), bundles]
            )
        hours = _Hours.of_bundles(bundles).unbeaten(order, earlier)
        group_ids = hours.ranks()
        if n_complete := group_ids.searchsorted(group_ids[-1]):
            yield hours.take(np.arange(n_complete)).to_lists(earlier)
        pending = hours.take(np.arange(n_complete, len(group_ids)))
    if pending is not None:
        yield pending.to_lists(earlier)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= _HOURS_AT_ONCE:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bundles in batches:
        ends = np.flatnonzero(
            _is_run_end(bundles["n_hours"].to_numpy().cumsum() // _HOURS_AT_ONCE)
        )
        yield from (
            bundles[start:end] for start, end in pairwise([0, *(ends + 1).tolist()])
        )


def _is_run_start(columns: Sequence[pa.Array | np.ndarray]) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. Null-safe; needs at least one row."""

    def differs_from_previous(column: pa.Array | np.ndarray) -> np.ndarray:
        current, previous = column[1:], column[:-1]
        if isinstance(column, np.ndarray):
            return current != previous
        changed = pc.not_equal(current, previous)
        if column.null_count:
            changed = pc.or_(
                changed.fill_null(False), pc.xor(current.is_null(), previous.is_null())
            )
        return np.asarray(changed)

    return np.append(True, reduce(np.logical_or, map(differs_from_previous, columns)))


def _is_run_end(keys: np.ndarray) -> np.ndarray:
    is_last = np.ones(len(keys), bool)
    is_last[:-1] = keys[1:] != keys[:-1]
    return is_last


def _to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.int32(bounds * values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_binary(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
