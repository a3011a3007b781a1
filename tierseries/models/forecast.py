"""Forecast each series six hours ahead, with one linear model shared by all series.

The model predicts the change from the current reading. Its features capture mean reversion to the
quiet baseline, momentum at storm onset, and daily seasonality. No feature looks ahead, and lagged
changes that span a gap are imputed as zero.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.times import timestamp_ntz_literal
from tierseries.model import HOUR_KEY, HOURS_PER_DAY
from tierseries.models.linear import LinearModel, clamp, fit_least_squares
from tierseries.operators.blocks import (
    block_window,
    value_at_offset,
    rolling_total,
    with_block_overlap,
    without_margins,
)

HORIZON_HOURS = 6

_LOOKBACK_HOURS = 7 * HOURS_PER_DAY


def fit_forecast(readings: DataFrame, before: datetime) -> LinearModel:
    """Fit the forecast model using only readings earlier than ``before``."""
    examples = _with_window_features(
        readings.filter(F.col("ts") < timestamp_ntz_literal(before))
    )
    label = F.col("actual_nt") - F.col("value_nt")
    return fit_least_squares(
        examples.filter(label.isNotNull()), _feature_columns(), label
    )


def forecast(readings: DataFrame, model: LinearModel, since: datetime) -> DataFrame:
    """Return ``forecast_nt`` for each reading from ``since`` on, with ``actual_nt`` if known."""
    recent = readings.filter(
        F.col("ts") >= timestamp_ntz_literal(since - timedelta(hours=_LOOKBACK_HOURS))
    )
    prediction = F.col("value_nt") + model.of(_feature_columns())
    return (
        _with_window_features(recent)
        .filter(F.col("ts") >= timestamp_ntz_literal(since))
        .select(*HOUR_KEY, "value_nt", "actual_nt", prediction.alias("forecast_nt"))
    )


def _with_window_features(readings: DataFrame) -> DataFrame:
    value, window = F.col("value_nt"), block_window()
    change_yesterday = value_at_offset(HORIZON_HOURS - HOURS_PER_DAY) - value_at_offset(
        -HOURS_PER_DAY
    )
    window_columns = {
        **{
            f"change_{hours}h": F.zeroifnull(value - value_at_offset(-hours))
            for hours in (1, 3, 6)
        },
        "change_yesterday": F.zeroifnull(change_yesterday),
        "week_mean": rolling_total(F.sum(value), _LOOKBACK_HOURS)
        / rolling_total(F.count("*"), _LOOKBACK_HOURS),
        "actual_nt": F.max(value).over(
            window.rangeBetween(HORIZON_HOURS, HORIZON_HOURS)
        ),
    }
    blocks = with_block_overlap(readings, before=_LOOKBACK_HOURS, after=HORIZON_HOURS)
    return without_margins(blocks.withColumns(window_columns))


def _feature_columns() -> dict[str, Column]:
    raw_features = (
        "value_nt",
        "week_mean",
        "change_1h",
        "change_3h",
        "change_6h",
        "change_yesterday",
    )
    hour_angle = F.hour("ts") * (2 * math.pi / HOURS_PER_DAY)
    return {
        **{name: F.col(name) for name in raw_features},
        "drift_1h": clamp(F.col("change_1h"), -15, 15),
        "fall_3h": clamp(F.col("change_3h"), -40, 0),
        "day_sine": F.sin(hour_angle),
        "day_cosine": F.cos(hour_angle),
    }
