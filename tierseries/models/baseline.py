"""Estimate each month's quiet baseline by sigma clipping storms and spikes until convergence.

A month has at most 744 readings, so its histogram fits in one row. All iterations run within that
row and need no additional shuffle, regardless of the number of passes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.columns import struct_of
from tierseries.functions.times import month_of
from tierseries.model import MONTH_KEY
from tierseries.sizing import fan_out

CLIP_DEVIATIONS = 3


def quiet_baseline(readings: DataFrame, n_sigma: float = CLIP_DEVIATIONS) -> DataFrame:
    """Return each month's mean and population standard deviation after sigma clipping."""

    def apply_clip_pass(state: Column, _: Column) -> Column:
        retained_bins = state["kept"]
        next_state = struct_of(
            kept=_sigma_clip(retained_bins, n_sigma),
            size_before=F.size(retained_bins),
            n_passes=state["n_passes"] + 1,
        )
        return F.when(F.size(retained_bins) == state["size_before"], state).otherwise(
            next_state
        )

    # Clipping only removes whole bins, so one iteration per bin guarantees convergence.
    initial_state = struct_of(kept=F.col("bins"), size_before=0, n_passes=0)
    converged_state = F.aggregate("bins", initial_state, apply_clip_pass)
    sums = F.col("sums")
    return (
        readings.groupBy("series_id", month_of("ts").alias("month_start"), "value_nt")
        .count()
        .transform(fan_out, *MONTH_KEY)
        .groupBy(*MONTH_KEY)
        .agg(
            F.sum("count").alias("n_readings"),
            F.collect_list(F.struct("value_nt", "count")).alias("bins"),
        )
        .withColumn("settled", converged_state)
        .withColumn(
            "sums", _with_histogram_sums(F.col("settled.kept"), lambda acc: acc)
        )
        .select(
            *MONTH_KEY,
            "n_readings",
            sums["n"].cast("bigint").alias("n_kept"),
            (F.col("settled.n_passes") - 1).alias("n_rounds"),
            (sums["origin"] + sums["total"] / sums["n"]).alias("baseline_nt"),
            (F.sqrt(_scaled_variance(sums)) / sums["n"]).alias("spread_nt"),
        )
    )


def _with_histogram_sums(bins: Column, finish: Callable[[Column], Column]) -> Column:
    """Apply ``finish`` to a histogram's count, sum and sum of squares, relative to its first bin."""

    def accumulate(acc: Column, hist_bin: Column) -> Column:
        delta = hist_bin["value_nt"] - acc["origin"]
        count = hist_bin["count"]
        return struct_of(
            origin=acc["origin"],
            n=acc["n"] + count,
            total=acc["total"] + count * delta,
            squares=acc["squares"] + count * delta * delta,
        )

    initial_sums = struct_of(
        origin=F.get(bins, 0)["value_nt"], n=0.0, total=0.0, squares=0.0
    )
    return F.aggregate(bins, initial_sums, accumulate, finish)


def _scaled_variance(sums: Column) -> Column:
    return sums["n"] * sums["squares"] - sums["total"] * sums["total"]


def _sigma_clip(bins: Column, n_sigma: float) -> Column:
    """Keep the bins within ``n_sigma`` standard deviations of the mean.

    Both sides of the comparison are scaled to integers, so a reading exactly on the limit is kept.
    """

    def is_inlier(hist_bin: Column, sums: Column) -> Column:
        scaled_deviation = (
            sums["n"] * (hist_bin["value_nt"] - sums["origin"]) - sums["total"]
        )
        return scaled_deviation * scaled_deviation <= n_sigma**2 * _scaled_variance(
            sums
        )

    return _with_histogram_sums(
        bins, lambda sums: F.filter(bins, lambda hist_bin: is_inlier(hist_bin, sums))
    )
