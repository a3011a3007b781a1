"""Fill short gaps in a series using natural cubic spline interpolation.

The spline's slopes solve a diagonally dominant tridiagonal system, in which the influence of a
reading at least halves with each intervening reading. After 48 readings it is on the order of
double-precision rounding error. Each gap is therefore solved independently from the 48 readings on
either side, however distant in time, and no task needs a whole series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierseries.functions.times import from_epoch_hour, to_epoch_hour
from tierseries.operators.blocks import hour_to_block

MAX_GAP_HOURS = 24

_KNOTS_PER_SIDE = 48
_BLOCK_KEY = ["series_id", "block"]


def fill_gaps(readings: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Return an interpolated ``estimate_nt`` for each hour in gaps of at most ``max_gap_hours``."""
    left, right = F.col("left"), F.col("right")
    width = right["hour"] - left["hour"]
    rise = right["value"] - left["value"]

    # Solve the remaining 2x2 system for the two endpoint slopes, each scaled by the interval width.
    left_diag, right_diag = [side["weight"] * width + 2 for side in (left, right)]
    left_rhs, right_rhs = [
        side["pull"] * width * width + 3 * rise for side in (left, right)
    ]
    determinant = left_diag * right_diag - 1
    gaps = _find_short_gaps(_knots_by_block(readings), max_gap_hours).select(
        "series_id",
        left["hour"].alias("origin"),
        left["value"].alias("level"),
        rise.alias("rise"),
        (width - 1).alias("gap_hours"),
        ((left_rhs * right_diag - right_rhs) / determinant - rise).alias("left_bend"),
        (rise - (right_rhs * left_diag - left_rhs) / determinant).alias("right_bend"),
    )
    t = F.col("step") / (F.col("gap_hours") + 1)
    cubic_term = t * (1 - t) * ((1 - t) * F.col("left_bend") + t * F.col("right_bend"))
    return gaps.withColumn("step", F.explode(F.sequence(F.lit(1), "gap_hours"))).select(
        "series_id",
        from_epoch_hour(F.col("origin") + F.col("step")).alias("ts"),
        "gap_hours",
        (F.col("level") + t * F.col("rise") + cubic_term).alias("estimate_nt"),
    )


def _knots_by_block(readings: DataFrame) -> DataFrame:
    """Collect each block's ``own`` knots in time order, and the nearest ``before`` and ``after``."""
    knot = F.struct("hour", F.col("value_nt").alias("value"))
    blocks = (
        readings.withColumn("hour", to_epoch_hour("ts"))
        .groupBy("series_id", hour_to_block("hour").alias("block"))
        .agg(F.sort_array(F.collect_list(knot)).alias("own"))
    )
    window = Window.partitionBy("series_id").orderBy("block")
    tails = F.flatten(
        F.collect_list("tail").over(window.rowsBetween(-_KNOTS_PER_SIDE, -1))
    )
    heads = F.flatten(
        F.collect_list("head").over(window.rowsBetween(1, _KNOTS_PER_SIDE))
    )
    adjacent_knots = (
        blocks.select(
            *_BLOCK_KEY,
            _first_knots("own").alias("head"),
            _last_knots("own").alias("tail")
        )
        .select(*_BLOCK_KEY, tails.alias("before"), heads.alias("after"))
        .withColumns({"before": _last_knots("before"), "after": _first_knots("after")})
    )
    # A full outer join adds no filter to either side, so both reuse one shuffle of the readings.
    return blocks.join(adjacent_knots, _BLOCK_KEY, "full")


def _first_knots(knots: str) -> Column:
    return F.slice(knots, 1, _KNOTS_PER_SIDE)


def _last_knots(knots: str) -> Column:
    return F.slice(
        knots,
        F.greatest(F.size(knots) - _KNOTS_PER_SIDE + 1, F.lit(1)),
        _KNOTS_PER_SIDE,
    )


def _find_short_gaps(blocks: DataFrame, max_gap_hours: int) -> DataFrame:
    """Return one row per short gap starting in a block, with ``left`` and ``right`` coefficients."""

    def hour_at(position: Column) -> Column:
        return F.try_element_at("knots", position)["hour"]

    def is_gap_start(position: Column) -> Column:
        return (hour_at(position + 1) - hour_at(position) - 1).between(1, max_gap_hours)

    def slice_surrounding_knots(position: Column) -> Column:
        n_left = F.least(position, F.lit(_KNOTS_PER_SIDE))
        return F.struct(
            F.slice("knots", position - n_left + 1, n_left).alias("left"),
            F.reverse(F.slice("knots", position + 1, _KNOTS_PER_SIDE)).alias("right"),
        )

    own_positions = F.sequence(F.size("before") + 1, F.size("before") + F.size("own"))
    return (
        blocks.withColumn("knots", F.concat("before", "own", "after"))
        .select(
            "series_id",
            F.inline(
                F.transform(
                    F.filter(own_positions, is_gap_start), slice_surrounding_knots
                )
            ),
        )
        .withColumns(
            {side: _eliminate_slopes(F.col(side)) for side in ("left", "right")}
        )
    )


def _eliminate_slopes(knots: Column) -> Column:
    """Eliminate slopes from the far end of ``knots`` towards the gap (the Thomas algorithm).

    This side's contribution to the equation for the last slope reduces to ``weight * slope - pull``.
    """

    def build_state(knot: Column, diag: Column, rhs: Column) -> Column:
        return knot.withField("weight", diag).withField("pull", rhs)

    def eliminate(acc: Column, knot: Column) -> Column:
        distance = knot["hour"] - acc["hour"]
        off_diag = 1 / F.abs(distance)
        rhs = 3 * off_diag * (knot["value"] - acc["value"]) / distance
        multiplier = off_diag / (acc["weight"] + 2 * off_diag)
        return build_state(
            knot, off_diag * (2 - multiplier), rhs - multiplier * (acc["pull"] + rhs)
        )

    return F.aggregate(
        F.slice(knots, 2, _KNOTS_PER_SIDE),
        build_state(knots[0], F.lit(0.0), F.lit(0.0)),
        eliminate,
    )
