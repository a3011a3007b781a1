"""Detect and analyze storms: runs of consecutive hours with readings below the storm threshold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.readings import is_storm
from tierseries.functions.times import from_epoch_hour, to_epoch_hour
from tierseries.model import FINAL, HOURS_PER_DAY, STORM_THRESHOLD_NT
from tierseries.operators.blocks import (
    block_window,
    with_block_overlap,
    without_margins,
)
from tierseries.operators.runs import adjoins, collapse_runs
from tierseries.sizing import repartition_by_row_count, sparse_join

QUIET_HOURS_BEFORE_ONSET = 24


def storm_episodes(
    readings: DataFrame, threshold: float = STORM_THRESHOLD_NT
) -> DataFrame:
    """Return one row per storm. A storm ends at the first missing or non-storm hour."""
    storm_hours = readings.filter(is_storm(threshold=threshold)).select(
        "series_id",
        to_epoch_hour("ts").alias("first"),
        to_epoch_hour("ts").alias("last"),
        F.struct("value_nt", "ts").alias("peak"),
        (F.col("tier") == FINAL).alias("all_final"),
    )
    return collapse_runs(
        storm_hours, adjoins, {"peak": F.min, "all_final": F.bool_and}
    ).select(
        "series_id",
        from_epoch_hour("first").alias("start_ts"),
        from_epoch_hour("last").alias("end_ts"),
        (F.col("last") - F.col("first") + 1).cast("bigint").alias("n_hours"),
        F.col("peak.value_nt").alias("min_nt"),
        F.col("peak.ts").alias("peak_ts"),
        "all_final",
    )


def deepest_storms(storms: DataFrame, per_year: int = 10) -> DataFrame:
    """Return the top ``per_year`` storms of each year across all series, by lowest ``min_nt``.

    Spark pushes the limit below the shuffle, so no task has to receive all of a year's storms.
    """
    by_intensity = Window.partitionBy("storm_year").orderBy(
        "min_nt", F.desc("n_hours"), "start_ts", "series_id"
    )
    return (
        storms.withColumn("storm_year", F.year("start_ts"))
        .withColumn("storm_rank", F.row_number().over(by_intensity))
        .filter(F.col("storm_rank") <= per_year)
        .select(
            "storm_year", "storm_rank", "series_id", "start_ts", "n_hours", "min_nt"
        )
    )


def find_storm_onsets(
    readings: DataFrame, threshold: float = STORM_THRESHOLD_NT
) -> DataFrame:
    """Find storm hours with no storm in the preceding 24 hours. ``onset`` is the epoch hour."""
    storm_hours = readings.filter(is_storm(threshold=threshold)).select(
        "series_id", "ts"
    )
    hours_since_previous = F.col("hour") - F.lag("hour").over(block_window())
    blocks = with_block_overlap(storm_hours, before=QUIET_HOURS_BEFORE_ONSET)
    return (
        repartition_by_row_count(blocks, storm_hours.count(), "series_id", "block")
        .withColumn("pause", hours_since_previous)
        .transform(without_margins)
        .filter(F.isnull("pause") | (F.col("pause") > QUIET_HOURS_BEFORE_ONSET))
        .select("series_id", F.col("hour").alias("onset"))
    )


def join_readings_to_onsets(
    readings: DataFrame, onsets: DataFrame, before: int, after: int
) -> DataFrame:
    """Join each onset to its series' readings with ``offset_hours`` in ``[-before, after]``.

    The range join is binned by day, so a reading only matches the few onsets whose window overlaps
    its day.
    """

    def to_epoch_day(hour: Column) -> Column:
        return F.floor(hour / HOURS_PER_DAY)

    onset = F.col("onset")
    binned_onsets = onsets.withColumn(
        "day",
        F.explode(
            F.sequence(to_epoch_day(onset - before), to_epoch_day(onset + after))
        ),
    )
    binned_readings = readings.withColumn("hour", to_epoch_hour("ts")).withColumn(
        "day", to_epoch_day(F.col("hour"))
    )
    return (
        sparse_join(binned_readings, binned_onsets, ["series_id", "day"])
        .select(
            "series_id",
            "onset",
            (F.col("hour") - onset).alias("offset_hours"),
            "value_nt",
        )
        .filter(F.col("offset_hours").between(-before, after))
    )


def storm_mean_profile(
    readings: DataFrame, before: int = 24, after: int = 72
) -> DataFrame:
    """Compute each series' mean profile around its storm onsets (a superposed epoch analysis)."""
    return (
        join_readings_to_onsets(readings, find_storm_onsets(readings), before, after)
        .groupBy("series_id", "offset_hours")
        .agg(
            F.count("*").alias("n_onsets"),
            F.avg("value_nt").alias("mean_nt"),
            F.min("value_nt").alias("min_nt"),
        )
    )
