from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from isotherm.evaluation import classification, regression, residuals
from isotherm.evaluation.stationarity import stationarity_test
from isotherm.plans import climate, verification
from isotherm.schema import HOURLY
from isotherm.session import create_local_dataframe
from tests.support import data_dir, to_sorted_pandas, hour, run_statement, make_series


def make_scored_df(spark, rows, prediction_col="prediction"):
    return create_local_dataframe(
        spark, rows, f"actual double, {prediction_col} double"
    )


def test_regression_metrics(spark):
    metrics_df = regression.regression_metrics(
        make_scored_df(spark, [(1, 1), (2, 2), (3, 5), (99, None)]), count_all="rows"
    )
    assert metrics_df.first() == pytest.approx((4, 3, math.sqrt(4 / 3), 2 / 3, -1))
    assert (
        regression.regression_metrics(make_scored_df(spark, [(1, 2), (1, 3)]))
        .first()
        .r2
        is None
    )


def test_roc_auc_gives_half_credit_for_ties(spark):
    scored_df = make_scored_df(
        spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "probability"
    )
    assert classification.roc_auc(scored_df).first() == (2, 2, 0.875)
    assert classification.roc_auc(scored_df.where("actual = 1")).first().auc is None


def test_threshold_is_exclusive_for_predictions_and_inclusive_for_sweep(spark):
    scored_df = make_scored_df(
        spark, [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "probability"
    )
    assert classification.confusion_matrix(
        classification.with_prediction(scored_df)
    ).first() == (1, 0, 1, 2)
    assert classification.threshold_sweep(scored_df).where(
        "threshold_pct = 50"
    ).first() == (50, 2, 1, 0, 1)


def test_classification_report(spark):
    scored_df = make_scored_df(
        spark, [(1, 1)] * 112 + [(0, 1)] * 54 + [(1, 0)] * 58 + [(0, 0)] * 141
    )
    wet_metrics = (
        classification.classification_report(scored_df).where("label = 'wet'").first()
    )
    assert (
        wet_metrics.precision_score,
        wet_metrics.recall_score,
        wet_metrics.f1_score,
    ) == pytest.approx((0.675, 0.659, 0.667), abs=5e-4)


def test_qq_points_match_sorted_residuals_per_series(spark, awkward):
    points = to_sorted_pandas(
        verification.residual_qq_points(spark, awkward),
        "model",
        "station_id",
        "order_no",
    )
    errors = (
        run_statement("standardized_residuals", awkward)
        .to_pandas()
        .sort_values(["model", "station_id", "error"])
    )
    groups = errors.groupby(["model", "station_id"]).error
    ranks = groups.cumcount() + 1
    assert points.order_no.tolist() == ranks.tolist()
    np.testing.assert_allclose(points.z, errors.z, atol=1e-9)
    plotting_positions = ranks / (groups.transform("size") + 1)
    np.testing.assert_allclose(
        points.normal_quantile, plotting_positions.map(NormalDist().inv_cdf), atol=1e-7
    )


def test_approx_quartile_rank_error_is_within_one_percent(spark):
    input_dir = data_dir("sf0.01")
    readings = (
        run_statement("first_hourly_readings", input_dir)
        .to_pandas()
        .dropna(subset="temp")
    )
    monthly_groups = readings.groupby(["station_id", readings.obs_time.dt.month]).temp
    estimates = climate.approx_temperature_quartiles(spark, input_dir).collect()
    assert len(estimates) == monthly_groups.ngroups
    for row in estimates:
        values = monthly_groups.get_group((row.station_id, row.month))
        assert (row.n, row.temp_min, row.temp_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            tolerance = 0.01 + 1 / row.n
            assert (
                (values < estimate).mean() - tolerance
                <= quantile
                <= (values <= estimate).mean() + tolerance
            )


def test_residual_tests_accept_white_noise_and_reject_correlated_skewed_errors(spark):
    noise = np.random.default_rng(1).normal(size=2000)

    def compute_p_values(values):
        result = residuals.residual_tests(
            make_series(spark, values).withColumnRenamed("x", "error"), HOURLY
        ).first()
        return result.ljung_box_p, result.jarque_bera_p

    assert min(compute_p_values(noise)) > 0.05
    assert max(compute_p_values(np.convolve(noise, [1, 1]) ** 2)) < 0.001


def dickey_fuller_reference(y):
    def fit_ols(n_lags, n_obs):
        diffs = np.diff(y)
        lagged_diffs = [diffs[-n_obs - lag : -lag] for lag in range(1, n_lags + 1)]
        design = np.column_stack([y[-n_obs - 1 : -1], np.ones(n_obs), *lagged_diffs])
        coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs[-n_obs:])
        variance = (
            rss / (n_obs - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
        )
        return n_obs * np.log(rss / n_obs) + 2 * n_lags, coefficients[0] / np.sqrt(
            variance
        )

    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    best_lag = min(
        range(max_lag + 1), key=lambda n_lags: fit_ols(n_lags, len(y) - 1 - max_lag)[0]
    )
    return best_lag, fit_ols(best_lag, len(y) - 1 - best_lag)[1]


def test_stationarity(spark):
    noise = np.random.default_rng(2).normal(size=600)
    valid_series = {
        "noise": np.convolve(noise, [1, 0.8, 0.5]),
        "walk": noise.cumsum(),
        "thirty": noise[:30],
    }
    degenerate_series = {
        "short": noise[:29],
        "flat": np.full(50, 4.2),
        "line": np.arange(50) / 10,
        "null": [None] * 50,
    }
    series_by_station = valid_series | degenerate_series
    rows = [
        (name, hour(n), value)
        for name, values in series_by_station.items()
        for n, value in enumerate(values)
    ]
    df = create_local_dataframe(
        spark, rows, "station_id string, obs_time timestamp_ntz, x double"
    )
    results = {row.station_id: row for row in stationarity_test(df, "x").collect()}

    for name, values in valid_series.items():
        assert results[name][2:4] == pytest.approx(dickey_fuller_reference(values))
        assert results[name].stationary == (results[name].p_value < 0.05)
    assert results["noise"].stationary and not results["walk"].stationary
    for name, values in degenerate_series.items():
        assert results[name][1:] == (len(values), None, None, None, None)
