"""Test that each model job returns exactly its holdout rows and satisfies the model's invariants."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from inspect import signature

import numpy as np
import pandas as pd
import pytest

from isotherm.cli import discover_jobs
from tests.support import run_statement

JOBS = discover_jobs()
DATE_KEY = ["station_id", "obs_date"]
TIME_KEY = ["station_id", "obs_time"]
PERIOD_FEATURE_SETS = {
    "snapshot": "snapshot_features",
    "lag": "lag_features",
    "spatial": "spatial_features",
}


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def finished(spark, sample, output, request):
    """Run the selected jobs concurrently with three trees per model and return their futures by job name."""

    def run_job(job):
        options = {"output_dir": str(output), "trees": 3}
        job_kwargs = {
            name: value
            for name, value in options.items()
            if name in signature(job).parameters
        }
        return job(spark, sample, **job_kwargs).toArrow().to_pandas()

    job_names = {
        item.callspec.params["job"]
        for item in request.session.items
        if "finished" in item.fixturenames
    }
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, JOBS[name]) for name in sorted(job_names)}


@pytest.fixture
def result(finished, job):
    return finished[job].result()


@pytest.fixture
def report(finished, output, job):
    return lambda name: pd.read_parquet(output / job / "reports" / name)


@pytest.fixture(scope="module")
def stated(sample):
    return cache(lambda name: run_statement(name, sample).to_pandas())


def get_last_rows(df, key, n=365):
    return df.sort_values(key).groupby([key[0], *key[2:]]).tail(n)


def filter_last_year(df):
    return df[
        df.obs_time
        > df.groupby("station_id").obs_time.transform("max") - pd.Timedelta(days=365)
    ]


def assert_covers_expected_rows(result, expected, key, label_col):
    result, expected = (
        df.sort_values(key, ignore_index=True) for df in (result, expected)
    )
    assert len(result) > 0 and result[key].equals(expected[key])
    np.testing.assert_allclose(result.actual, expected[label_col], atol=1e-9)


def assert_predictions_match_probability(result):
    assert (
        result.probability.between(0, 1).all()
        and (result.prediction == (result.probability > 0.5)).all()
    )
    assert (
        result.probability[result.actual == 1].mean()
        > result.probability[result.actual == 0].mean()
    )


def assert_valid_feature_ranking(ranking, n, features):
    ordered = ranking.sort_values(["importance", "feature"], ascending=[False, True])
    assert ordered.place.tolist() == list(range(1, n + 1))
    assert ranking.feature.is_unique and set(ranking.feature) <= set(features)


def assert_null_only_if_unfittable(result, train_df, label_col, min_rows):
    stats = train_df.dropna().groupby("station_id")[label_col].agg(["count", "std"])
    is_fittable = result.station_id.isin(
        stats.index[(stats["count"] >= min_rows) & (stats["std"] > 1e-6)]
    )
    assert is_fittable.any() and np.isfinite(result.prediction[is_fittable]).all()
    assert result.prediction[~is_fittable].isna().all()


def assert_valid_diagnostics(report, result, keys):
    fitted_keys = set(result.dropna().groupby(keys).size().index)
    for name in (
        "standardized_residuals",
        "residual_qq_points",
        "residual_distribution",
        "residual_autocorrelation",
    ):
        assert set(report(name).groupby(keys).size().index) == fitted_keys
    standardized = report("standardized_residuals")
    qq_points = report("residual_qq_points")
    std_devs = standardized.groupby(keys)[["error", "z"]].std(ddof=0)
    np.testing.assert_allclose(std_devs.z, np.where(std_devs.error >= 1e-6, 1, np.nan))
    sorted_z = standardized.sort_values([*keys, "z"]).z
    np.testing.assert_allclose(
        qq_points.sort_values([*keys, "order_no"]).z, sorted_z, atol=1e-9
    )


@pytest.mark.parametrize("job", ["tree_daily_forecasts"])
def test_daily_tree_forecasts_cover_holdout(result, report, stated):
    assert (
        set(result.model) == {"forest", "boosted"}
        and np.isfinite(result.prediction).all()
    )
    for _, group in result.groupby("model"):
        assert_covers_expected_rows(
            group,
            get_last_rows(stated("daily_lag_features"), DATE_KEY),
            DATE_KEY,
            "target",
        )
    assert report("importances").groupby(
        "model"
    ).importance.sum().tolist() == pytest.approx([1, 1])


@pytest.mark.parametrize("job", ["ridge_coefficient_ranking"])
def test_ridge_coefficients_keep_sign_and_rank_by_magnitude(result, stated):
    df = stated("daily_linear_features")
    train_df = df.drop(get_last_rows(df, DATE_KEY).index)
    x = train_df.drop(columns=[*DATE_KEY, "target"])
    x = (x - x.mean()) / x.std(ddof=0)
    weights = pd.Series(
        np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ train_df.target), x.columns
    )
    top_weights = weights.sort_values(key=abs, ascending=False)[:10]
    result = result.sort_values("place")
    assert result.place.tolist() == list(
        range(1, 11)
    ) and result.feature.tolist() == list(top_weights.index)
    np.testing.assert_allclose(result.weight, top_weights, atol=1e-6)
    assert top_weights.min() < 0


@pytest.mark.parametrize("job", ["sarimax_three_hour_forecast"])
def test_three_hour_forecast_covers_holdout(result, report, stated):
    df = stated("three_hour_regressors")
    holdout_df = get_last_rows(df, TIME_KEY, 2920)
    assert_covers_expected_rows(result, holdout_df, TIME_KEY, "temp")
    assert_null_only_if_unfittable(result, df.drop(holdout_df.index), "temp", 300)
    assert_valid_diagnostics(report, result, ["station_id"])


@pytest.mark.parametrize("job", ["sarimax_day_night_forecast"])
def test_day_night_forecast_covers_holdout(result, report, stated):
    df = stated("day_night_pairs")
    assert set(result.period) == {"day", "night"}
    for period, group in result.groupby("period"):
        assert_covers_expected_rows(
            group, df[df.split == "test"], DATE_KEY, f"target_temp_{period}"
        )
        assert_null_only_if_unfittable(
            group, df[df.split != "test"], f"target_temp_{period}", 300
        )
    assert_valid_diagnostics(report, result, ["station_id", "period"])


@pytest.mark.parametrize("job", ["sarimax_interval_forecast"])
def test_prediction_intervals_are_symmetric_with_nondecreasing_width(
    result, report, stated
):
    df = stated("concurrent_regressors")
    assert_covers_expected_rows(result, df[df.split == "test"], TIME_KEY, "temp")
    assert_null_only_if_unfittable(result, df[df.split != "test"], "temp", 1000)
    assert_valid_diagnostics(report, result, ["station_id"])
    np.testing.assert_allclose(
        result.lower_95 + result.upper_95, 2 * result.prediction, atol=1e-9
    )
    widths = (
        result.assign(width=result.upper_95 - result.lower_95)
        .sort_values(TIME_KEY)
        .groupby("station_id")
        .width
    )
    assert widths.diff().min() > -1e-9


@pytest.mark.parametrize("job", ["additive_daily_forecast"])
def test_additive_forecast_and_in_sample_components(result, report, stated):
    daily = stated("first_daily_readings")[[*DATE_KEY, "temp"]]
    history = daily.drop(get_last_rows(daily, DATE_KEY).index).dropna()
    train_df = history.groupby("station_id").filter(lambda group: len(group) > 1)
    end_dates = train_df.groupby("station_id").obs_date.max()
    future = [
        (station, end + pd.Timedelta(days=step))
        for station, end in end_dates.items()
        for step in range(1, 366)
    ]
    assert_covers_expected_rows(
        result,
        pd.DataFrame(future, columns=DATE_KEY).merge(daily, "left"),
        DATE_KEY,
        "temp",
    )
    assert_covers_expected_rows(report("components"), train_df, DATE_KEY, "temp")
    np.testing.assert_allclose(
        result.prediction, result.trend + result.yearly, equal_nan=False
    )
    np.testing.assert_allclose(
        np.diff(result.sort_values(DATE_KEY).trend.to_numpy().reshape(-1, 365), 2),
        0,
        atol=1e-9,
    )


def fit_dickey_fuller(y, lags, n_rows):
    """Return the AIC and t-statistic of an ADF regression on the last ``n_rows`` first differences."""
    diffs = np.diff(y)
    lagged_diffs = [diffs[-n_rows - lag : -lag] for lag in range(1, lags + 1)]
    x = np.column_stack([y[-n_rows - 1 : -1], np.ones(n_rows), *lagged_diffs])
    weights, (rss,), *_ = np.linalg.lstsq(x, diffs[-n_rows:])
    std_error = np.sqrt(rss / (n_rows - x.shape[1]) * np.linalg.inv(x.T @ x)[0, 0])
    return n_rows * np.log(rss / n_rows) + 2 * lags, weights[0] / std_error


@pytest.mark.parametrize("job", ["stationarity_test"])
def test_adf_statistic_and_stationarity_flag(result, report, stated):
    station_temps = (
        stated("concurrent_regressors").sort_values(TIME_KEY).groupby("station_id").temp
    )
    assert dict(zip(result.station_id, result.n)) == station_temps.size().to_dict()
    is_testable = (station_temps.count() >= 30) & (station_temps.std() > 1e-6)
    assert (
        dict(zip(result.station_id, result.statistic.notna())) == is_testable.to_dict()
    )

    shortest = result.dropna().sort_values("n").iloc[0]
    y = station_temps.get_group(shortest.station_id).to_numpy()
    max_lags = min(int(np.ceil(12 * (len(y) / 100) ** 0.25)), len(y) // 2 - 2)
    lags = min(
        range(max_lags + 1),
        key=lambda lags: fit_dickey_fuller(y, lags, len(y) - 1 - max_lags)[0],
    )
    assert (shortest.lags, shortest.statistic) == pytest.approx(
        (lags, fit_dickey_fuller(y, lags, len(y) - 1 - lags)[1])
    )
    unit_roots = report("unit_roots").dropna()
    assert (
        len(unit_roots) == is_testable.sum()
        and (unit_roots.stationary == (unit_roots.p_value < 0.05)).all()
    )
