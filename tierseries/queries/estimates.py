"""Queries that fit statistical models to the readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierseries.models import (
    baseline,
    calibration,
    forecast,
    offsets,
    shapes,
    spline,
    warning,
)
from tierseries.queries.terms import FEED_CTE, build_statement
from tierseries.sources.tables import Tables

# Train/test cutoff: models are trained on data before this timestamp and evaluated on the rest.
HOLD_OUT_FROM = datetime(2024, 2, 1)


def quiet_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quiet-time baseline per series and month, clipping storms and spikes."""
    return baseline.quiet_baseline(Tables(spark, data_dir).readings())


def fill_gaps_spline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing hours with a cubic spline, for gaps of up to one day."""
    return spline.fill_gaps(Tables(spark, data_dir).readings())


def level_series_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' constant offset from the disturbance common to all series."""
    return offsets.fit_level_offsets(Tables(spark, data_dir).readings())


def calibrate_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per series that maps real-time readings to final readings."""
    return calibration.fit_calibration(Tables(spark, data_dir).read("hourly_feed"))


CALIBRATE_REALTIME_SQL = build_statement(
    FEED_CTE,
    """
pairs AS (
  SELECT series_id, a.value_nt AS x, b.value_nt AS y
  FROM latest_by_tier a JOIN latest_by_tier b USING (series_id, ts)
  WHERE a.tier = 'RT' AND b.tier = 'F'),
fits AS (
  SELECT series_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept_nt
  FROM pairs GROUP BY series_id HAVING min(x) < max(x))
""",
    """
SELECT series_id, count(*) AS n_pairs, slope, intercept_nt, sqrt(avg((y - x) ** 2)) AS rmse_before,
       sqrt(avg((y - intercept_nt - slope * x) ** 2)) AS rmse_after
FROM pairs LEFT JOIN fits USING (series_id) GROUP BY ALL
""",
)


def forecast_six_hours(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return six-hour forecasts and actual values for the holdout period."""
    readings = Tables(spark, data_dir).readings()
    model = forecast.fit_forecast(readings, before=hold_out_from)
    return forecast.forecast(readings, model, since=hold_out_from).filter(
        F.isnotnull("actual_nt")
    )


def storm_warning(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return the probability of a storm within six hours and the outcome for the holdout period."""
    readings = Tables(spark, data_dir).readings()
    model = warning.fit_warning(readings, before=hold_out_from)
    return warning.warn(readings, model, since=hold_out_from).filter(
        F.isnotnull("storm_follows")
    )


def storm_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the storms of all series into four clusters by shape."""
    storm_shapes = shapes.extract_storm_shapes(Tables(spark, data_dir).readings())
    return shapes.cluster_shapes(storm_shapes).drop("shape")
