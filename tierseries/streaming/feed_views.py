"""Materialized views of the feed, updated as readings are added, revised and withdrawn."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.readings import is_storm
from tierseries.functions.times import (
    day_of,
    timestamp_at_hour,
    from_epoch_hour,
    to_epoch_hour,
    month_of,
)
from tierseries.model import DELIVERY_ORDER, HOUR_KEY, MONTH_KEY
from tierseries.operators.feed import deliveries
from tierseries.operators.runs import (
    PreviousValueFn,
    adjoins,
    collapse_runs,
    collapse_within,
    collapse_hours_to_spans,
)
from tierseries.operators.series import keep_last
from tierseries.operators.summaries import reading_aggregates
from tierseries.sources.partitioned import TableLayout, PartitionedTable
from tierseries.sources.warehouse import Warehouse
from tierseries.streaming.job import StreamJob

LATEST_HOURS_LAYOUT = TableLayout(
    "series_id bigint, ts timestamp_ntz, value_nt double, "
    "fetched_at timestamp_ntz, batch_id bigint",
    HOUR_KEY,
    dated_by="ts",
    by_month=True,
    precedence=lambda: DELIVERY_ORDER,
)
DAILY_SUMMARY_LAYOUT = TableLayout(
    "series_id bigint, obs_date date, n_readings bigint, mean_nt double, min_nt double, "
    "max_nt double, hours_below bigint",
    ("series_id", "obs_date"),
    dated_by="obs_date",
)
ALERTS_LAYOUT = TableLayout(
    "series_id bigint, ts timestamp_ntz, first_reported_at timestamp_ntz, first_batch_id bigint, "
    "first_value_nt double, current_nt double, status string",
    HOUR_KEY,
    dated_by="ts",
)
STORM_SEGMENTS_LAYOUT = TableLayout(
    "series_id bigint, start_ts timestamp_ntz, first int, last int, n_hours bigint, "
    "min_nt double, ended boolean",
    ("series_id", "start_ts"),
    dated_by="start_ts",
)
STORMS_LAYOUT = TableLayout(
    "series_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_hours bigint, "
    "min_nt double, ended boolean",
    ("series_id", "start_ts"),
)


class FeedView(StreamJob):
    """Base job that upserts the latest version of each hour and recomputes the affected view rows.

    A minimum cannot be updated incrementally when its underlying value is revised, so views are
    recomputed from the latest hourly rows.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.hours = self._table("hours", LATEST_HOURS_LAYOUT)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return deliveries(feed_df).drop("tier")

    def update(self, batch_df: DataFrame) -> None:
        self.hours.merge(keep_last(batch_df, HOUR_KEY, DELIVERY_ORDER))
        self.refresh(batch_df)

    @abstractmethod
    def refresh(self, batch_df: DataFrame) -> None:
        """Recompute the view for the series and periods affected by the batch."""


class DailySummary(FeedView):
    """Maintains aggregates for each series and day with at least one current reading."""

    name = "daily_summary"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.days = self._table("days", DAILY_SUMMARY_LAYOUT)

    def refresh(self, batch_df: DataFrame) -> None:
        hourly_df = self.hours.read_groups(batch_df, period=day_of)
        daily_df = hourly_df.groupBy("series_id", day_of("ts").alias("obs_date")).agg(
            *reading_aggregates()
        )
        self.days.merge(daily_df)

    def result(self) -> DataFrame:
        return self.days.read().filter(F.col("n_readings") > 0)


class ThresholdAlerts(FeedView):
    """Maintains one alert for each hour ever reported below the storm threshold.

    An alert's status is ``standing``, ``revised`` or ``withdrawn``.
    """

    name = "threshold_alerts"

    _FIRST_REPORT = {
        "fetched_at": "first_reported_at",
        "batch_id": "first_batch_id",
        "value_nt": "first_value_nt",
    }

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.alerts = self._table("alerts", ALERTS_LAYOUT)

    def refresh(self, batch_df: DataFrame) -> None:
        existing_alerts_df = self.alerts.read_groups(batch_df, period=day_of)
        new_reports_df = batch_df.filter(is_storm()).withColumnsRenamed(
            self._FIRST_REPORT
        )
        first_reports_df = (
            new_reports_df.unionByName(existing_alerts_df, allowMissingColumns=True)
            .groupBy(*HOUR_KEY)
            .agg(F.min(F.struct(*self._FIRST_REPORT.values())).alias("first"))
            .select(*HOUR_KEY, "first.*")
        )
        status = (
            F.when(F.isnull("current_nt"), "withdrawn")
            .when(is_storm("current_nt"), "standing")
            .otherwise("revised")
        )
        hourly_df = self.hours.read_groups(batch_df, period=day_of)
        current_df = hourly_df.withColumnRenamed("value_nt", "current_nt").hint("merge")
        self.alerts.merge(
            current_df.join(first_reports_df, list(HOUR_KEY)).withColumn(
                "status", status
            )
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("first_batch_id")


class StormCatalog(FeedView):
    """Maintains the storms in the current readings. Revisions can extend, split, merge or remove them.

    Storm segments are first computed for each affected series and month. Each series' segments are
    then merged into storms, so a storm can span any number of months without rereading their hourly
    rows. Only changed rows are written.
    """

    name = "storm_catalog"

    _MEASURES = {"n_hours": F.sum, "min_nt": F.min, "ended": F.bool_or}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.pieces = self._table("pieces", STORM_SEGMENTS_LAYOUT)
        self.storms = self._table("storms", STORMS_LAYOUT)

    def refresh(self, batch_df: DataFrame) -> None:
        affected_df = batch_df.withColumnRenamed("ts", "start_ts")
        segments_df = self._cut_pieces(self.hours.read_groups(batch_df))
        months_df = batch_df.select(
            "series_id", month_of("ts").alias("month_start")
        ).distinct()
        existing_df = self.pieces.read_groups(affected_df).withColumn(
            "month_start", month_of("start_ts")
        )
        self._replace(
            self.pieces,
            existing_df.join(months_df, list(MONTH_KEY)).drop("month_start"),
            segments_df,
        )
        segments_df = self.pieces.read_groups(affected_df, period=None).dropna(
            subset="n_hours"
        )
        storms_df = (
            collapse_runs(segments_df, self._storm_goes_on, self._MEASURES)
            .filter(F.col("n_hours") > 0)
            .withColumn("start_ts", from_epoch_hour("first"))
            .withColumn(
                "end_ts", from_epoch_hour(F.col("first") + F.col("n_hours") - 1)
            )
        )
        self._replace(
            self.storms, self.storms.read_groups(affected_df, period=None), storms_df
        )

    def result(self) -> DataFrame:
        return self.storms.read().dropna(subset="n_hours")

    @staticmethod
    def _replace(table: PartitionedTable, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df`` with ``new_df``, writing key-only tombstones for deleted rows."""
        key_cols = list(table.layout.key)
        value_struct = F.struct(*old_df.drop(*key_cols).columns)
        joined_df = new_df.join(
            old_df.select(*key_cols, value_struct.alias("old")), key_cols, "full"
        )
        table.merge(joined_df.filter(~value_struct.eqNullSafe(F.col("old"))))

    @staticmethod
    def _storm_goes_on(previous: PreviousValueFn) -> Column:
        return adjoins(previous) & ~previous("ended")

    def _cut_pieces(self, hourly_df: DataFrame) -> DataFrame:
        """Return each month's storm segments, including the non-storm hours that end them.

        A segment with no storm hours is kept only at the start of a month, where it may end a storm
        from the previous month.
        """
        hourly_df = hourly_df.withColumn("month_start", month_of("ts"))
        storm_df = hourly_df.filter(is_storm()).select(
            *MONTH_KEY,
            to_epoch_hour("ts").alias("first"),
            to_epoch_hour("ts").alias("last"),
            F.lit(1).alias("n_hours"),
            F.col("value_nt").alias("min_nt"),
            F.lit(False).alias("ended"),
        )
        non_storm_df = collapse_hours_to_spans(
            hourly_df.filter(~is_storm()), "month_start"
        )
        non_storm_df = non_storm_df.withColumns(
            {"n_hours": F.lit(0), "ended": F.lit(True)}
        )
        return (
            storm_df.unionByName(non_storm_df, allowMissingColumns=True)
            .transform(
                collapse_within, "month_start", self._storm_goes_on, self._MEASURES
            )
            .withColumn("start_ts", from_epoch_hour("first"))
            .filter(
                (F.col("n_hours") > 0)
                | (F.col("start_ts") == timestamp_at_hour("month_start", 0))
            )
        )
