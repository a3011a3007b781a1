"""Predict the probability that a series not currently in a storm enters one within six hours.

A logistic regression uses the distance to the storm threshold and the rate of decline. Both are
clamped integers, so any amount of history aggregates to a bounded table of counts before the
iterative fit starts.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.functions.readings import is_storm
from tierseries.functions.times import timestamp_ntz_literal
from tierseries.model import HOUR_KEY, STORM_THRESHOLD_NT
from tierseries.models.linear import LinearModel, clamp, fit_logistic
from tierseries.operators.blocks import (
    block_window,
    value_at_offset,
    with_block_overlap,
    without_margins,
)

HORIZON_HOURS = 6

_LOOKBACK_HOURS = 3


def fit_warning(readings: DataFrame, before: datetime) -> LinearModel:
    """Fit the warning model on examples whose entire horizon is earlier than ``before``."""
    example_counts = (
        _build_examples(readings.filter(F.col("ts") < timestamp_ntz_literal(before)))
        .filter(F.isnotnull("storm_follows"))
        .groupBy("margin", "change_1h", "change_3h", "storm_follows")
        .count()
    )
    return fit_logistic(
        example_counts, _feature_columns(), F.col("storm_follows"), F.col("count")
    )


def warn(readings: DataFrame, model: LinearModel, since: datetime) -> DataFrame:
    """Return the storm ``probability`` for each non-storm reading from ``since`` on.

    ``storm_follows`` is the observed outcome, or null if any of the next six hours has no reading.
    """
    recent = readings.filter(
        F.col("ts") >= timestamp_ntz_literal(since - timedelta(hours=_LOOKBACK_HOURS))
    )
    probability = 1 / (1 + F.exp(-model.of(_feature_columns())))
    return (
        _build_examples(recent)
        .filter(F.col("ts") >= timestamp_ntz_literal(since))
        .select(*HOUR_KEY, "storm_follows", probability.alias("probability"))
    )


def _build_examples(readings: DataFrame) -> DataFrame:
    value = F.col("value_nt")
    horizon_min = F.min(value).over(block_window().rowsBetween(1, HORIZON_HOURS))
    example_columns = {
        "margin": clamp(value - STORM_THRESHOLD_NT, 0, 100),
        "change_1h": clamp(F.zeroifnull(value - value_at_offset(-1)), -20, 15),
        "change_3h": clamp(
            F.zeroifnull(value - value_at_offset(-_LOOKBACK_HOURS)), -40, 30
        ),
        "storm_follows": F.when(
            value_at_offset(HORIZON_HOURS).isNotNull(), is_storm(horizon_min)
        ),
    }
    blocks = with_block_overlap(readings, before=_LOOKBACK_HOURS, after=HORIZON_HOURS)
    return without_margins(blocks.withColumns(example_columns)).filter(~is_storm())


def _feature_columns() -> dict[str, Column]:
    return {
        **{name: F.col(name) for name in ("margin", "change_1h", "change_3h")},
        "log_margin": F.log1p("margin"),
        "fall_1h": F.least("change_1h", F.lit(0)),
        "fall_3h": F.least("change_3h", F.lit(0)),
    }
