"""Test estimates and sketches against brute-force reference implementations and held-out data."""

from datetime import timedelta
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import at, collect_sorted_rows, make_series_rows, make_store_df
from tierseries.functions.times import timestamp_ntz_literal
from tierseries.models import baseline, forecast, offsets, shapes, spline, warning
from tierseries.queries import analysis, estimates, feed
from tierseries.queries.estimates import HOLD_OUT_FROM
from tierseries.sources.tables import Tables

KEY_COLUMNS = ["series_id", "ts"]


@pytest.fixture(scope="module")
def readings(data_dir) -> pd.DataFrame:
    store_pdf = pd.read_parquet(f"{data_dir}/hourly_store.parquet")
    return store_pdf.dropna(subset="value_nt").sort_values(KEY_COLUMNS)


@pytest.fixture(scope="module")
def grid(readings) -> pd.DataFrame:
    """Pivot readings to one column per series and one row per hour, with NaN for missing values."""
    return readings.pivot(index="ts", columns="series_id", values="value_nt").asfreq(
        "h"
    )


def to_pandas(df, *order) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(order), ignore_index=True)


def cells(grid: pd.DataFrame, mask: pd.DataFrame) -> list[tuple]:
    series_idx, hour_idx = np.nonzero(mask.T.to_numpy())
    return list(
        zip(
            grid.columns[series_idx],
            grid.index[hour_idx],
            grid.to_numpy()[hour_idx, series_idx],
        )
    )


def to_records(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False, name=None))


def reference_sigma_clip(values: list[Fraction]) -> tuple:
    retained, n_passes = values, 0
    while True:
        mean_value, variance = mean(retained), pvariance(retained)
        inliers = [
            value for value in retained if (value - mean_value) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            return (
                len(values),
                len(retained),
                n_passes,
                float(mean_value),
                float(variance) ** 0.5,
            )
        retained, n_passes = inliers, n_passes + 1


def reference_natural_spline(
    x: np.ndarray, y: np.ndarray, x_new: np.ndarray
) -> np.ndarray:
    """Evaluate a natural cubic spline at ``x_new``, solving for all second derivatives at once."""
    h, second_derivs = np.diff(x), np.zeros(len(x))
    diagonal = 2.0 * (h[:-1] + h[1:])
    rhs = 6 * np.diff(np.diff(y) / h)
    for i in range(1, len(diagonal)):
        rhs[i] -= h[i] / diagonal[i - 1] * rhs[i - 1]
        diagonal[i] -= h[i] ** 2 / diagonal[i - 1]
    for i in reversed(range(len(diagonal))):
        second_derivs[i + 1] = (rhs[i] - h[i + 1] * second_derivs[i + 2]) / diagonal[i]
    i = np.searchsorted(x, x_new) - 1
    a = (x[i + 1] - x_new) / h[i]
    b = (x_new - x[i]) / h[i]
    cubic_term = (a**3 - a) * second_derivs[i] + (b**3 - b) * second_derivs[i + 1]
    return a * y[i] + b * y[i + 1] + cubic_term * h[i] ** 2 / 6


def test_quiet_baseline_matches_exact_sigma_clipping(spark, data_dir, readings):
    monthly_groups = readings.groupby(
        ["series_id", readings.ts.dt.to_period("M")]
    ).value_nt
    expected = [
        reference_sigma_clip([Fraction(value) for value in values])
        for _, values in monthly_groups
    ]
    actual = to_pandas(
        estimates.quiet_baseline(spark, data_dir), "series_id", "month_start"
    )
    np.testing.assert_allclose(actual.iloc[:, 2:], expected, atol=1e-9)


def test_reading_at_exactly_three_sigma_is_not_clipped(spark):
    start = at("2024-01-01")
    rows = make_series_rows(start, [1] * 9 + [8]) + make_series_rows(
        start, [1] * 10 + [8], series=2
    )
    actual_df = baseline.quiet_baseline(make_store_df(spark, rows)).drop("month_start")
    assert collect_sorted_rows(actual_df) == [
        pytest.approx((1, 10, 10, 0, 1.7, 2.1)),
        (2, 11, 10, 1, 1, 0),
    ]


def test_gap_filling_matches_full_series_spline(spark, data_dir, readings):
    expected = []
    for series_id, series_pdf in readings.groupby("series_id"):
        x = series_pdf.ts.to_numpy().astype("datetime64[h]").astype(int)
        gaps = [range(a + 1, b) for a, b in zip(x, x[1:]) if b - a - 1 <= 24]
        missing_hours = np.array([hour for gap in gaps for hour in gap], dtype=int)
        gap_lengths = [len(gap) for gap in gaps for _ in gap]
        values = reference_natural_spline(
            x, series_pdf.value_nt.to_numpy(), missing_hours
        )
        expected += [
            (series_id, *row) for row in zip(missing_hours, gap_lengths, values)
        ]
    actual = to_pandas(estimates.fill_gaps_spline(spark, data_dir), *KEY_COLUMNS)
    actual["ts"] = actual.ts.to_numpy().astype("datetime64[h]").astype(int)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-6)


def test_spline_interpolates_linearly_with_two_readings(spark):
    rows = make_series_rows(at("1969-12-31 22:00"), [0, None, ..., 9])
    filled_df = spline.fill_gaps(make_store_df(spark, rows).dropna(subset="value_nt"))
    assert [row[2:] for row in collect_sorted_rows(filled_df)] == [
        pytest.approx((2, 3)),
        pytest.approx((2, 6)),
    ]


def test_offsets_yield_zero_mean_residual_per_series(spark, data_dir, grid):
    actual = to_pandas(estimates.level_series_offsets(spark, data_dir), "series_id")
    assert to_records(actual, "series_id", "n_readings") == list(grid.count().items())
    adjusted = grid - actual.offset_nt.to_numpy()
    residuals = adjusted.sub(adjusted.mean(axis=1), axis=0)
    assert residuals.mean().abs().max() <= offsets.TOLERANCE_NT + 1e-9
    assert np.average(actual.offset_nt, weights=actual.n_readings) == pytest.approx(
        0, abs=1e-6
    )


def test_offsets_propagate_across_overlapping_series(spark):
    start = at("2024-01-01")
    true_offsets = [-9, 3, 20, -14]
    rows = [
        (series_id, start + timedelta(hours=hour), hour % 17 + offset, "F", None)
        for series_id, offset in enumerate(true_offsets)
        for hour in range(40 * series_id, 40 * series_id + 50)
    ]
    actual = collect_sorted_rows(
        offsets.fit_level_offsets(make_store_df(spark, rows), tolerance_nt=1e-6)
    )
    assert [offset for _, _, offset in actual] == pytest.approx(true_offsets, abs=1e-4)


def test_forecast_outperforms_persistence_baseline(spark, data_dir, grid):
    predictions = to_pandas(estimates.forecast_six_hours(spark, data_dir), *KEY_COLUMNS)
    current = grid[HOLD_OUT_FROM:]
    targets = grid.shift(-6)[HOLD_OUT_FROM:]
    assert to_records(predictions, *KEY_COLUMNS, "actual_nt") == cells(
        targets, current.notna() & targets.notna()
    )
    model_error, baseline_error = [
        np.linalg.norm(predictions[c] - predictions.actual_nt)
        for c in ("forecast_nt", "value_nt")
    ]
    assert model_error <= 0.95 * baseline_error


def test_storm_warning_outperforms_base_rate(spark, data_dir, grid):
    predictions = to_pandas(estimates.storm_warning(spark, data_dir), *KEY_COLUMNS)
    future_min = grid.rolling(6).min().shift(-6)
    labels = future_min < -50
    is_eligible = (grid >= -50) & future_min.notna()
    held_out = cells(labels[HOLD_OUT_FROM:], is_eligible[HOLD_OUT_FROM:])
    assert to_records(predictions, *KEY_COLUMNS, "storm_follows") == held_out

    train_period = slice(None, HOLD_OUT_FROM - timedelta(hours=7))
    base_rate = np.mean(
        [
            value
            for _, _, value in cells(labels[train_period], is_eligible[train_period])
        ]
    )
    model_error, baseline_error = [
        np.mean((p - predictions.storm_follows) ** 2)
        for p in (predictions.probability, base_rate)
    ]
    assert predictions.probability.between(0, 1).all()
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize(
    ("fit", "apply", "output"),
    [
        (forecast.fit_forecast, forecast.forecast, "forecast_nt"),
        (warning.fit_warning, warning.warn, "probability"),
    ],
)
def test_predictions_do_not_leak_future_readings(
    spark, awkward_dir, fit, apply, output
):
    readings_df = Tables(spark, awkward_dir).readings()
    within_cutoff = F.col("ts") <= timestamp_ntz_literal(
        HOLD_OUT_FROM + timedelta(hours=30)
    )

    def predict(df):
        predictions_df = apply(df, fit(df, HOLD_OUT_FROM), HOLD_OUT_FROM)
        return to_pandas(
            predictions_df.where(within_cutoff).select(*KEY_COLUMNS, output),
            *KEY_COLUMNS,
        )

    full_data_predictions = predict(readings_df)
    assert len(full_data_predictions) > 0
    pd.testing.assert_frame_equal(
        predict(readings_df.where(within_cutoff)), full_data_predictions
    )


@pytest.mark.parametrize(
    "start", ["2024-01-30", "2024-02-02"], ids=["flat history", "no history"]
)
def test_models_handle_constant_or_empty_training_data(spark, start):
    store_df = make_store_df(spark, make_series_rows(at(start), [-4] * 100))
    forecast_df = forecast.forecast(
        store_df, forecast.fit_forecast(store_df, HOLD_OUT_FROM), HOLD_OUT_FROM
    )
    warning_df = warning.warn(
        store_df, warning.fit_warning(store_df, HOLD_OUT_FROM), HOLD_OUT_FROM
    )
    np.testing.assert_allclose(collect_sorted_rows(forecast_df, "forecast_nt"), -4)
    assert all(
        0 <= probability <= 0.5
        for (probability,) in collect_sorted_rows(warning_df, "probability")
    )


def test_storms_are_assigned_to_nearest_centroid(spark, data_dir, grid):
    actual = to_pandas(
        estimates.storm_shape_clusters(spark, data_dir), "series_id", "onset_ts"
    )
    is_onset = (grid < -50) & ((grid < -50).rolling(25, min_periods=1).sum() == 1)
    window_min = grid.rolling(48).min().shift(-47)
    onsets = to_records(actual, "series_id", "onset_ts", "min_nt")
    assert onsets == cells(window_min, is_onset & window_min.notna())

    shape_vectors = np.array(
        [grid[series_id][ts:].iloc[:48] / min_nt for series_id, ts, min_nt in onsets]
    )
    assert set(actual.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [shape_vectors[actual.cluster_no == n].mean(axis=0) for n in range(4)]
    )
    nearest_cluster = np.linalg.norm(shape_vectors[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert (nearest_cluster == actual.cluster_no).mean() >= 0.98


@pytest.mark.parametrize("n_kinds", [0, 1, 2, 4])
def test_rare_shapes_form_separate_clusters(spark, n_kinds):
    durations = [*range(1, n_kinds + 1), *[1] * (40 * n_kinds)]
    rows = [
        row
        for series_id, n in enumerate(durations)
        for row in make_series_rows(
            at("2024-01-01"), [-60] * n + [0] * (48 - n), series=series_id
        )
    ]
    actual = collect_sorted_rows(
        shapes.cluster_shapes(shapes.extract_storm_shapes(make_store_df(spark, rows)))
    )
    assignments = {(durations[row[0]], row[-1]) for row in actual}
    assert sorted(cluster for _, cluster in assignments) == list(range(n_kinds))


def test_approx_quantiles_are_within_rank_error(spark, data_dir, readings):
    groups = readings.groupby([readings.ts.dt.year, "tier"]).value_nt
    actual = collect_sorted_rows(analysis.value_quantiles_approx(spark, data_dir))
    assert len(actual) == 7 * groups.ngroups
    for year, tier, pct, n_readings, quantile in actual:
        values = groups.get_group((year, tier)).to_numpy()
        assert n_readings == len(values) and quantile in values
        assert (values < quantile).mean() <= pct / 100 + 0.001
        assert (values <= quantile).mean() >= pct / 100 - 0.001


def test_approx_distinct_hours_are_within_five_percent(spark, data_dir):
    feed_pdf = pd.read_parquet(f"{data_dir}/hourly_feed.parquet")
    feed_pdf = feed_pdf.dropna().query("value_nt != 9999")
    expected = {
        period: (
            len(rows),
            pytest.approx(len(rows.drop_duplicates(KEY_COLUMNS)), rel=0.05, abs=5),
        )
        for period_format in ("%Y-%m", "%Y", "all")
        for period, rows in feed_pdf.groupby(feed_pdf.ts.dt.strftime(period_format))
    }
    actual = collect_sorted_rows(feed.distinct_hours_approx(spark, data_dir))
    assert {period: (n_rows, n_hours) for period, n_rows, n_hours in actual} == expected
