"""Per-series linear calibration from real-time readings to final readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierseries.model import FINAL, REAL_TIME
from tierseries.operators.revisions import pivot_readings_by_tier


def fit_calibration(feed: DataFrame) -> DataFrame:
    """Fit a least-squares line to the hours with a reading in both tiers, and report the RMSE.

    The fit needs only sums, which Spark partially aggregates before the shuffle. They are computed
    over the correction (final minus real-time), so they remain small integers and are exact. A
    series with constant real-time values gets a null slope and intercept.
    """
    pairs = (
        pivot_readings_by_tier(feed)
        .withColumns({"x": F.col(REAL_TIME), "d": F.col(FINAL) - F.col(REAL_TIME)})
        .filter(F.isnotnull("d"))
    )
    product_sums = {a + b: F.sum(F.col(a) * F.col(b)) for a, b in ("xx", "xd", "dd")}
    aggregates = {
        "n_pairs": F.count("*"),
        "x": F.sum("x"),
        "d": F.sum("d"),
        **product_sums,
    }
    n = F.col("n_pairs")

    def scaled_cov(a: str, b: str) -> Column:
        return n * F.col(a + b) - F.col(a) * F.col(b)

    xx = F.nullif(scaled_cov("x", "x"), F.lit(0))
    xd = scaled_cov("x", "d")
    dd = scaled_cov("d", "d")
    return (
        pairs.groupBy("series_id")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .select(
            "series_id",
            "n_pairs",
            (1 + xd / xx).alias("slope"),
            ((F.col("d") - xd / xx * F.col("x")) / n).alias("intercept_nt"),
            F.sqrt(F.col("dd") / n).alias("rmse_before"),
            (F.sqrt(F.abs(dd * xx - xd * xd) / xx) / n).alias("rmse_after"),
        )
    )
