"""Keyed Parquet tables, partitioned by date and updated with merge-on-read.

A merge appends its rows as files named ``change-<number>-...`` and rewrites nothing, so its cost is
proportional to the change. Its change number is the table's highest plus one, independent of any
clock. A read scans partitions without change files directly, and shuffles only the changed groups
of the others. Compaction permanently deduplicates a partition. Every write is idempotent, which
makes restarts and replayed stream batches safe. A table supports a single writer.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Row,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierseries.filesystem import Location, append_parquet, escape_glob
from tierseries.functions.columns import ColumnOrName
from tierseries.functions.times import month_of
from tierseries.operators import bundles
from tierseries.sizing import (
    KeyBloomFilter,
    get_bounded_task_count,
    max_broadcast_keys,
    small_splits,
)

# A partition is compacted once it holds files from this many merges, regardless of their size.
MAX_CHANGES = 32

# The ``change_no`` of base rows, which were the only version of their key when written.
_SETTLED = 0

# Below this many changed groups, shuffling individual rows is cheaper than bundling them.
_MIN_BUNDLED_GROUPS = 256

# Approximate row versions per changed group: one month of hourly rows plus one redelivery of it.
_VERSIONS_PER_GROUP = 1500

# Sorted hourly timestamps delta-encode well, which halves file size versus dictionary encoding.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ts": "false",
}
_FILE_NAME_OPTION = "mapreduce.output.basename"

Period = Callable[[str], Column]


@dataclass(frozen=True)
class TableLayout:
    """The schema, key, partitioning and version ordering of a table.

    ``dated_by`` names the date column to partition on: by year, and also by month if ``by_month``.
    The last version of a key in ``precedence`` order wins, with ties going to the latest merge.
    Hourly readings can be ``bundled`` if their precedence is column names ending in ``value_nt``.
    """

    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    by_month: bool = False
    precedence: Callable[[], Sequence[ColumnOrName]] = tuple
    bundled: bool = False


class Partition(NamedTuple):
    """One table partition. An unused or unknown partition value is 0."""

    year: int = 0
    month: int = 0


class PartitionedTable:
    """A partitioned table stored at ``path``. A table that does not exist yet reads as empty."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._schema = StructType.fromDDL(layout.schema)
        self._levels = ("year", "month") if layout.by_month else ("year",)

    def exists(self) -> bool:
        return bool(self.years())

    def years(self) -> set[int]:
        """Return the years that have a partition directory."""
        return {int(name.removeprefix("year=")) for name in self._folder.find("year=*")}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that the rows of ``df`` belong to, within the table's years."""
        if not (years := self.years()):
            return set()
        partitions_df = (
            self._placed(df).select(*self._levels).filter(F.col("year").isin(years))
        )
        return {Partition(*row) for row in partitions_df.distinct().collect()}

    def last_change(self) -> int:
        """Return the latest change number: 0 if fully compacted, or -1 before the first write."""
        if not self.exists():
            return _SETTLED - 1
        return max(map(max, self._changes().values()), default=_SETTLED)

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        key_filter: KeyBloomFilter | None = None,
    ) -> DataFrame:
        """Return the current row for each key, from all partitions or only the given ones.

        ``key_filter`` is a Bloom filter. Changed keys it rejects are dropped before the shuffle.
        """
        unique_df, versions_df, n_groups = self._versions(partitions)
        columns = self._schema.names
        if key_filter is not None:
            versions_df = key_filter.passing(versions_df)
        if self._pays_to_bundle(n_groups):
            latest_df = self._bundled_winners(versions_df.select(*columns), n_groups)
        else:
            latest_df = self._winners(versions_df)
        return unique_df.select(*columns).union(latest_df.select(*columns))

    def read_against(
        self, change_no: int, compare_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current row for each key, with its row as of ``change_no`` in ``before``.

        ``change_no`` comes from :meth:`last_change` and is valid until the next compaction.
        If ``compare_cols`` is given, ``before`` contains only those columns.
        """
        unique_df, versions_df, n_groups = self._versions(None)
        columns = self._schema.names
        is_old = F.col("change_no") <= change_no
        compare_cols = compare_cols or columns
        old_row = F.when(is_old, F.struct(*compare_cols))
        if self._pays_to_bundle(n_groups):
            flagged_df = versions_df.select(*columns, is_old.alias("is_old"))
            before = F.when(
                F.isnotnull("before"), F.struct(*[f"before.{x}" for x in compare_cols])
            )
            changed_df = self._bundled_winners(flagged_df, n_groups, "is_old")
            changed_df = changed_df.withColumn("before", before)
        else:
            window = self._rivals().rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            before = F.last(old_row, ignorenulls=True).over(window)
            changed_df = self._winners(versions_df.withColumn("before", before))
        return unique_df.select(*columns, old_row.alias("before")).union(
            changed_df.select(*columns, "before")
        )

    def read_groups(self, df: DataFrame, period: Period | None = month_of) -> DataFrame:
        """Return the current rows that match ``df`` on the first key column and ``period``.

        With no period, rows match across all time. Bloom filter false positives may add a few
        other groups, each of them complete.
        """
        versions_df = self._scan(None if period is None else self.partitions_of(df))
        filtered_df = KeyBloomFilter(df, self._group(period)).passing(versions_df)
        return self._winners(filtered_df).select(*self._schema.names)

    def merge(self, df: DataFrame, gathered: bool = False) -> None:
        """Upsert rows that are unique by key, without reading or rewriting any stored file.

        Set ``gathered`` if ``df`` is already clustered by table partition, to skip the shuffle.
        """
        self.recover()
        self._append(df, self.path, self.last_change() + 1, gathered)

    def append_new(self, df: DataFrame) -> None:
        """Insert one row for each key that is not already in the table."""
        self.recover()
        df = df.to(self._schema).dropDuplicates(list(self.layout.key))
        if self.exists():
            stored_df = self._scan(self.partitions_of(df))
            existing_df = (
                KeyBloomFilter(df, self.layout.key).passing(stored_df).alias("known")
            )
            same_key = [
                F.equal_null(f"new.{name}", f"known.{name}") for name in self.layout.key
            ]
            df = df.alias("new").join(existing_df, same_key, "left_anti")
        self._append(df, self.path)

    def overwrite(self, df: DataFrame, gathered: bool = False) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table.

        An interrupted overwrite can leave a partition partly deleted, so the rows are first written
        to ``<path>-staging``, and a pending marker is kept there until they have been copied in.
        """
        self.recover()
        if not self.exists():
            self._append(df, self.path, gathered=gathered)
            return
        staging_id = uuid.uuid4().hex
        with (self._staging / staging_id).kept_on_failure() as staging_path:
            self._append(df, staging_path, gathered=gathered)
            with (self._staging / f"{staging_id}.pending").kept_on_failure():
                self._copy_in(staging_path)

    def recover(self) -> None:
        """Replay any interrupted overwrite. Its staged data is not needed afterwards."""
        for marker in self._staging.find("*.pending"):
            staging_id = marker.removesuffix(".pending")
            self._copy_in((self._staging / staging_id).path)
            (self._staging / marker).move_to(self._staging / f"{staging_id}.done")

    def compact(self) -> None:
        """Rewrite the partitions that have change files, leaving one row per key."""
        self.recover()
        self._settle(self._changes())

    def compact_overgrown(self, max_growth: float) -> None:
        """Compact only as needed to keep every partition within ``max_growth`` rows per key.

        Keys are unique within each merge and within the base rows, so the largest of these row
        counts is a lower bound on the number of keys, and no key columns have to be read.
        """
        self.recover()
        changes = self._changes()
        to_compact = {
            part
            for part, change_nos in changes.items()
            if len(change_nos) >= MAX_CHANGES
        }
        candidates = {
            part
            for part, change_nos in changes.items()
            if len(change_nos) + 1 > max_growth
        }
        if to_check := candidates - to_compact:
            counts_df = self._scan(to_check).groupBy(*self._levels, "change_no").count()
            row_counts = defaultdict(list)
            for *partition_values, _, n_rows in counts_df.collect():
                row_counts[Partition(*partition_values)].append(n_rows)
            to_compact |= {
                part
                for part, counts in row_counts.items()
                if sum(counts) > max_growth * max(counts)
            }
        self._settle(to_compact)

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _staging(self) -> Location:
        return self._folder.beside("staging")

    @cached_property
    def _bundle_order(self) -> Sequence[str]:
        return self.layout.precedence()[:-1]

    def _settle(self, partitions: Collection[Partition]) -> None:
        if partitions and self.layout.bundled:
            versions_df = self._scan(partitions).select(*self._schema.names)
            bundles_df = bundles.repartition_bundles(
                bundles.pack_bundles(versions_df, self._bundle_order)
            )
            self.overwrite(
                bundles.resolve_latest_versions(bundles_df, self._bundle_order),
                gathered=True,
            )
        elif partitions:
            self.overwrite(self.read(partitions))

    def _changes(self) -> dict[Partition, set[int]]:
        """Return the change numbers of each partition that has any, parsed from its file names."""
        changes = defaultdict(set)
        for name in self._folder.find(
            "".join(f"{x}=*/" for x in self._levels) + "change-*"
        ):
            *partition_values, change_no = map(
                int, re.findall(r"(?:=|/change-)(-?\d+)", name)
            )
            changes[Partition(*partition_values)].add(change_no)
        return changes

    def _versions(
        self, partitions: Collection[Partition] | None
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return the rows known to be unique by key, all other rows, and the changed group count.

        Changed groups are identified by hash. Partitions contribute their hashes, fewest first,
        until the broadcast limit is reached. Any remaining partition is treated as fully changed,
        so a heavily updated partition never makes the others more expensive to read.
        """
        df = self._scan(partitions)
        changed_partitions = [
            x for x in self._changes() if partitions is None or x in partitions
        ]
        if not changed_partitions:
            return df, df.limit(0), 0
        in_changed = self._lies_in(changed_partitions)
        is_base = F.col("change_no") == _SETTLED
        group_cols = [self.layout.key[0], *self._levels]
        group_hash = F.xxhash64(
            *(group_cols if self.layout.by_month else self._group(month_of))
        )
        changes_df = df.filter(in_changed & ~is_base)
        groups_df = changes_df.select(
            *self._levels, group_hash.alias("changed_group")
        ).distinct()
        group_counts = groups_df.groupBy(*self._levels).count().collect()
        n_groups = sum(row[-1] for row in group_counts)
        if not (broadcastable := self._quietest(group_counts)):
            return df.filter(~in_changed), df.filter(in_changed), n_groups

        hashes_df = F.broadcast(
            groups_df.filter(self._lies_in(broadcastable)).select("changed_group")
        )
        is_prunable = self._lies_in(broadcastable) & is_base
        unmatched_df, matched_df = (
            df.filter(is_prunable).join(
                hashes_df, group_hash == F.col("changed_group"), how
            )
            for how in ("left_anti", "left_semi")
        )
        versions_df = df.filter(in_changed & ~is_prunable).union(matched_df)
        return df.filter(~in_changed).union(unmatched_df), versions_df, n_groups

    def _quietest(self, group_counts: list[Row]) -> list[Partition]:
        group_counts = sorted(group_counts, key=lambda row: row[-1])
        totals = accumulate(row[-1] for row in group_counts)
        limit = max_broadcast_keys(self.spark)
        return [
            Partition(*row[:-1])
            for row, total in zip(group_counts, totals)
            if total <= limit
        ]

    def _scan(self, partitions: Collection[Partition] | None) -> DataFrame:
        if self._staging.find("*.pending"):
            raise RuntimeError(
                f"an overwrite of {self.path} is unfinished; compact() completes it"
            )
        years = self.years()
        if partitions is None:
            return self._files(self.path, years)
        df = self._files(
            self.path, years & {partition.year for partition in partitions}
        )
        return df.filter(self._lies_in([x for x in partitions if x.year in years]))

    def _files(self, root: str, years: Collection[int]) -> DataFrame:
        partition_ddl = ", ".join(f"{name} int" for name in self._levels)
        schema = StructType.fromDDL(
            f"{self.layout.schema}, change_no bigint, {partition_ddl}"
        )
        if not years:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        # Without a unique option value, Spark treats two reads of the same directories as the same
        # scan, even if files were added in between.
        reader = self.spark.read.schema(schema).options(
            basePath=root, listing=uuid.uuid4().hex
        )
        return reader.parquet(
            *[f"{escape_glob(root)}/year={year}" for year in sorted(years)]
        )

    def _lies_in(self, partitions: Collection[Partition]) -> Column:
        codes = ", ".join(str(year * 100 + month) for year, month in sorted(partitions))
        month = "month" if self.layout.by_month else "0"
        return F.expr(f"year * 100 + {month} IN ({codes})") if codes else F.lit(False)

    def _placed(self, df: DataFrame) -> DataFrame:
        date_col = self.layout.dated_by or F.lit(None).cast("date")
        extractors = zip(self._levels, (F.year, F.month))
        return df.withColumns(
            {name: F.zeroifnull(extract(date_col)) for name, extract in extractors}
        )

    def _group(self, period: Period | None) -> list[ColumnOrName]:
        period_cols = (
            [period(self.layout.dated_by)] if period and self.layout.dated_by else []
        )
        return [self.layout.key[0], *period_cols]

    def _rivals(self) -> WindowSpec:
        """Return a window over a key's versions, at most one per merge since the last compaction."""
        return Window.partitionBy(*self.layout.key).orderBy(
            *self.layout.precedence(), "change_no"
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        ranked_df = versions_df.withColumn(
            "beaten", F.lead(F.lit(1)).over(self._rivals())
        )
        return ranked_df.filter(F.isnull("beaten")).drop("beaten")

    def _pays_to_bundle(self, n_groups: int) -> bool:
        return self.layout.bundled and n_groups >= _MIN_BUNDLED_GROUPS

    def _bundled_winners(
        self, versions_df: DataFrame, n_groups: int, earlier: str | None = None
    ) -> DataFrame:
        n_tasks = get_bounded_task_count(self.spark, n_groups * _VERSIONS_PER_GROUP)
        bundles_df = bundles.pack_bundles(versions_df, self._bundle_order, earlier)
        repartitioned_df = bundles_df.repartition(n_tasks, *bundles.BUNDLE_GROUP)
        return bundles.resolve_latest_versions(
            repartitioned_df, self._bundle_order, earlier
        )

    def _append(
        self,
        df: DataFrame,
        root: str,
        change_no: int = _SETTLED,
        gathered: bool = False,
    ) -> None:
        """Append ``df``. Rebalancing gives small partitions one file and splits up large ones."""
        versioned_df = df.to(self._schema).withColumn(
            "change_no", F.lit(change_no).cast("bigint")
        )
        output_df = self._placed(versioned_df)
        writer = self._writer(
            output_df if gathered else output_df.hint("rebalance", *self._levels)
        )
        file_name = "part" if change_no == _SETTLED else f"change-{change_no}"
        append_parquet(writer.option(_FILE_NAME_OPTION, file_name), root)

    def _copy_in(self, staging_path: str) -> None:
        years = PartitionedTable(self.spark, staging_path, self.layout).years()
        with small_splits(self.spark):
            self._writer(self._files(staging_path, years)).parquet(
                self.path, mode="overwrite"
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(*self._levels, *self.layout.key)
        return sorted_df.write.partitionBy(*self._levels).options(**_WRITE_OPTIONS)
