"""The hourly readings store: Parquet partitioned by year and month, one row per series and hour.

A deleted reading is kept as a tombstone, a row with a null value. Every row records its fetch time,
its ``source`` (page or feed), that source's ``delivery_id`` (fetch or batch), and its ``turn`` (the
order in which that delivery first arrived). An old delivery can therefore be replayed at any time,
before or after a compaction, without overwriting a later one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierseries.functions.times import month_of
from tierseries.model import (
    SOURCE_FEED,
    SOURCE_PAGE,
    HOUR_KEY,
    HOURLY_STORE_SCHEMA,
    MONTH_KEY,
)
from tierseries.operators import bundles, feed, pages
from tierseries.operators.series import drop_missing, filter_date_range
from tierseries.overlap import run_concurrently
from tierseries.sizing import KeyBloomFilter, prepare_join_lookup
from tierseries.sources.deliveries import DELIVERY_KEY, DeliveryLog
from tierseries.sources.partitioned import TableLayout, Partition, PartitionedTable

# Maximum ratio of stored rows to distinct keys in a month partition after a batch job.
MAX_GROWTH_FACTOR = 2

_SERIES_YEAR_KEY = ["series_id", "year"]
_LINEAGE_COLUMNS = ("turn", "source", "delivery_id")
_BATCH_SCHEMA = f"{HOURLY_STORE_SCHEMA}, delivery_id bigint"
_BATCH_ORDER = ("fetched_at", "delivery_id")

# The latest fetch wins regardless of tier. Tier and value are only deterministic tie-breakers.
STORE_LAYOUT = TableLayout(
    f"{HOURLY_STORE_SCHEMA}, source string, delivery_id bigint, turn int",
    HOUR_KEY,
    dated_by="ts",
    by_month=True,
    precedence=lambda: ["fetched_at", *_LINEAGE_COLUMNS, "tier", "value_nt"],
    bundled=True,
)


class HourlyStore:
    """The hourly store at ``path``, with its delivery log at ``<path>-deliveries``.

    It reads as empty until the first write creates it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, STORE_LAYOUT)
        self._log = DeliveryLog(spark, f"{path.rstrip('/')}-deliveries")

    def readings(self) -> DataFrame:
        """Return all stored readings."""
        return _to_readings(self.table.read())

    def readings_between(self, start: date, end: date) -> DataFrame:
        """Return all readings on the days ``start`` to ``end``, scanning only those months."""
        months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
        partitions = {Partition(index // 12, index % 12 + 1) for index in months}
        return _to_readings(filter_date_range(self.table.read(partitions), start, end))

    def readings_near(self, series_years_df: DataFrame) -> DataFrame:
        """Return a superset of the readings for the given ``series_id`` and ``year`` pairs."""
        key_filter = KeyBloomFilter(
            _to_year_start(series_years_df), ["series_id", F.year("ts")]
        )
        return _to_readings(
            self.table.read(self._partitions_of_years(series_years_df), key_filter)
        )

    def readings_near_months(self, series_months_df: DataFrame) -> DataFrame:
        """Return a superset of the readings for the given ``series_id`` and ``month_start`` pairs.

        Only the partitions of those months are scanned.
        """
        keys_df = series_months_df.select("series_id", F.col("month_start").alias("ts"))
        key_filter = KeyBloomFilter(keys_df, ["series_id", month_of("ts")])
        return _to_readings(
            self.table.read(self.table.partitions_of(keys_df), key_filter)
        )

    def merge_feed(self, feed_df: DataFrame) -> None:
        """Upsert feed rows, which may repeat an hour, by appending files to their month partitions.

        The feed is read once. Its rows are shuffled in bundles to the task that writes their month.
        """
        batches_df = feed.deliveries(feed_df).withColumnRenamed(
            "batch_id", "delivery_id"
        )
        batches_df = batches_df.to(StructType.fromDDL(_BATCH_SCHEMA))
        bundles_df = bundles.pack_bundles(batches_df, _BATCH_ORDER)
        bundles_df = _add_merge_turns(
            bundles_df, self._log.tied(bundles_df, SOURCE_FEED)
        )
        latest_df = bundles.resolve_latest_versions(
            bundles.repartition_bundles(bundles_df), _BATCH_ORDER
        )
        updates_df = latest_df.withColumn("source", F.lit(SOURCE_FEED))
        self._upsert(updates_df, bundles_df, SOURCE_FEED, gathered=True)

    def merge_pages(
        self, valid_pages_df: DataFrame, one_per_month: bool = False
    ) -> None:
        """Upsert the readings of valid pages by appending files to their month partitions.

        ``valid_pages_df`` is evaluated more than once. Pages are shuffled to the task that writes
        their month, and only decoded there. Set ``one_per_month`` to skip deduplication when there
        is at most one page per series and month.
        """
        fetches_df = valid_pages_df.withColumn("delivery_id", F.col("fetch_id"))
        fetches_df = _add_merge_turns(
            fetches_df, self._log.tied(fetches_df, SOURCE_PAGE)
        )
        if one_per_month:
            updates_df = pages.pages_to_store_updates(
                pages.repartition_by_month(fetches_df, valid_pages_df.count()), "turn"
            )
        else:
            updates_df = pages.get_latest_store_updates(
                fetches_df, "turn", gathered=True
            )
        self._upsert(updates_df, fetches_df, SOURCE_PAGE, gathered=True)

    def tidy(self, max_growth: float = MAX_GROWTH_FACTOR) -> None:
        """Compact the month partitions that have grown past ``max_growth`` rows per key."""
        self.table.compact_overgrown(max_growth)

    def replace_years(self, df: DataFrame) -> None:
        """Replace all stored readings of each series and year that appears in ``df``.

        Dynamic partition overwrite only replaces partitions that receive a row, so each month that
        is removed from a series keeps its first hour as a tombstone.
        """
        df = df.withColumn("turn", F.lit(0))
        self.table.recover()
        if not self.table.exists():
            self.table.merge(df)
            return
        by_series_year = df.groupBy("series_id", F.year("ts").alias("year"))
        replaced_df = prepare_join_lookup(
            by_series_year.agg(F.collect_set(month_of("ts")).alias("months"))
        )
        stored_df = (
            self.table.read(self._partitions_of_years(replaced_df))
            .withColumns({"year": F.year("ts"), "month_start": month_of("ts")})
            .join(replaced_df, _SERIES_YEAR_KEY, "left")
        )
        removed_months = stored_df.filter(
            ~F.array_contains("months", F.col("month_start"))
        ).groupBy(*MONTH_KEY)
        tombstones_df = removed_months.agg(
            F.min("ts").alias("ts"), F.min_by("tier", "ts").alias("tier")
        )
        retained_df = stored_df.filter(F.isnull("months")).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self.table.overwrite(retained_df.unionByName(df, allowMissingColumns=True))

    def _upsert(
        self,
        updates_df: DataFrame,
        deliveries_df: DataFrame,
        source: str,
        gathered: bool = False,
    ) -> None:
        """Write the table and the log concurrently. If either fails, a retry restores consistency."""
        run_concurrently(
            self.table.spark,
            lambda: self.table.merge(updates_df, gathered),
            lambda: self._log.record(deliveries_df, source),
        )

    def _partitions_of_years(self, series_years_df: DataFrame) -> set[Partition]:
        partitions = self.table.partitions_of(_to_year_start(series_years_df))
        return {
            Partition(year, month) for year, _ in partitions for month in range(1, 13)
        }


def _add_merge_turns(df: DataFrame, ties_df: DataFrame | None) -> DataFrame:
    if ties_df is None:
        return df.withColumn("turn", F.lit(0))
    return df.join(ties_df, list(DELIVERY_KEY), "left").fillna(0, ["turn"])


def _to_year_start(series_years_df: DataFrame) -> DataFrame:
    return series_years_df.select(
        "series_id", F.make_date("year", F.lit(1), F.lit(1)).alias("ts")
    )


def _to_readings(df: DataFrame) -> DataFrame:
    return drop_missing(df).drop(*_LINEAGE_COLUMNS)
