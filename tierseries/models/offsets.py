"""Align all series to a common level by fitting: reading = series offset + hourly level.

Eliminating the levels leaves one linear equation per series, solved with the preconditioned
conjugate gradient method. The values appear only on the right-hand side, so an iteration only needs
to know which hours each series covers. Coverage is stored as the *change points* where runs of
consecutive hours start and end, a table hundreds of times smaller than the readings. The unknowns
stay distributed throughout.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierseries.operators.blocks import hour_to_block
from tierseries.operators.runs import collapse_hours_to_spans
from tierseries.overlap import run_concurrently
from tierseries.scratch import stage_to_parquet
from tierseries.sizing import prepare_join_lookup

TOLERANCE_NT = 0.01


def fit_level_offsets(
    readings: DataFrame, tolerance_nt: float = TOLERANCE_NT, max_iterations: int = 1000
) -> DataFrame:
    """Fit each series' least-squares ``offset_nt``, with a zero mean weighted by ``n_readings``.

    Iterates until every series' mean residual is within ``tolerance_nt``. Raises ``RuntimeError``
    rather than returning an inaccurate result if it does not converge within ``max_iterations``.
    """
    n = F.col("n_readings")
    residual = F.col("residual")
    direction = F.col("direction")
    response = F.col("response")
    metric_exprs = [
        F.zeroifnull(F.max(F.abs(residual) / n)).alias("worst"),
        F.sum(residual * residual / n).alias("energy"),
        F.sum(direction * response).alias("curvature"),
        F.sum(response * response / n).alias("response_energy"),
    ]
    change_points, state = run_concurrently(
        readings.sparkSession,
        lambda: stage_to_parquet(_coverage_change_points(readings), "edges"),
        lambda: stage_to_parquet(_initial_state(readings), "offsets"),
    )
    for _ in range(max_iterations):
        state = stage_to_parquet(
            _with_residual_response(state, change_points), "offsets"
        )
        metrics = state.agg(*metric_exprs).first()
        if metrics["worst"] <= tolerance_nt:
            return state.select("series_id", "n_readings", "offset_nt")
        step_size = metrics["energy"] / metrics["curvature"]
        # Ratio of the next ``energy`` to the current one, derived algebraically to save a pass.
        beta = step_size * metrics["response_energy"] / metrics["curvature"] - 1
        next_residual = residual - step_size * response
        state = state.withColumns(
            {
                "offset_nt": F.col("offset_nt") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / n + beta * direction,
            }
        ).drop("response")
    raise RuntimeError(f"the offsets did not settle in {max_iterations} iterations")


def _initial_state(readings: DataFrame) -> DataFrame:
    """Initialise offsets to zero and residuals to the summed deviation from the hourly means."""
    hourly_means = readings.groupBy("ts").agg(F.avg("value_nt").alias("level"))
    return (
        readings.join(prepare_join_lookup(hourly_means), "ts")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.sum(F.col("value_nt") - F.col("level")).alias("residual"),
        )
        .withColumns(
            {"offset_nt": F.lit(0.0), "direction": F.expr("residual / n_readings")}
        )
    )


def _coverage_change_points(readings: DataFrame) -> DataFrame:
    """Per block, emit ``sign`` +1 at the first hour of each run and -1 at the hour after it."""
    boundaries = F.stack(
        F.lit(2), "first", F.lit(1), F.col("last") + 1, F.lit(-1)
    ).alias("hour", "sign")
    return (
        collapse_hours_to_spans(readings)
        .select("series_id", hour_to_block("first").alias("block"), boundaries)
        .groupBy("series_id", "block", "hour")
        .agg(F.sum("sign").alias("sign"))
        .filter(F.col("sign") != 0)
    )


def _with_residual_response(state: DataFrame, change_points: DataFrame) -> DataFrame:
    """Add ``response``, the decrease in each residual when all offsets move by ``direction``.

    The move shifts an hour's level by the mean direction of the series covering it. That mean is
    constant between change points, so its sum over any run is a difference of running totals.
    """
    sign = F.col("sign")
    window = Window.partitionBy("block").orderBy("hour")
    mean_direction = F.try_divide(
        F.sum("moves").over(window), F.sum("joiners").over(window)
    )
    area = F.zeroifnull(mean_direction * (F.lead("hour").over(window) - F.col("hour")))
    running_totals = (
        change_points.join(state, "series_id")
        .groupBy("block", "hour")
        .agg(
            F.sum(sign * F.col("direction")).alias("moves"),
            F.sum(sign).alias("joiners"),
        )
        .withColumn("area", area)
        .select(
            "block", "hour", (F.sum("area").over(window) - F.col("area")).alias("total")
        )
    )
    level_shifts = (
        change_points.join(running_totals, ["block", "hour"])
        .groupBy("series_id")
        .agg(F.sum(-sign * F.col("total")).alias("shared"))
    )
    response = F.col("n_readings") * F.col("direction") - F.col("shared")
    return state.join(level_shifts, "series_id").select(
        *state.columns, response.alias("response")
    )
