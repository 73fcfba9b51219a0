"""Test that per-series models recover the known components of synthetic data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from isotherm.functions.times import timestamp_literal
from isotherm.models import additive
from isotherm.operators.splits import split_last_rows
from isotherm.schema import DAY
from isotherm.session import create_local_dataframe
from isotherm.sources.outputs import materialize
from tests.support import to_sorted_pandas, hour, make_series


def simulate_sarimax_series(seed, n=2200):
    """Return a regressor x and a target 5 + 2x with SARMA errors (AR 0.6, seasonal AR 0.5, MA 0.3)."""
    x, shocks = np.random.default_rng(seed).normal(size=(2, n))
    errors = np.zeros(n)
    for t in range(5, n):
        errors[t] = (
            0.6 * errors[t - 1]
            + 0.5 * errors[t - 4]
            - 0.3 * errors[t - 5]
            + shocks[t]
            + 0.3 * shocks[t - 1]
        )
    return x.tolist(), (5 + 2 * x + errors).tolist()


@pytest.fixture(scope="module")
def fleet(spark):
    x, y = simulate_sarimax_series(0)
    series_by_station = {
        f"S{seed}": simulate_sarimax_series(seed) for seed in range(6)
    } | {
        "short": (x[:250], y[:250]),
        "new": (x[:10], y[:10]),
        "constant": (x, [4.2] * len(x)),
        "holed": ([None, *x[1:]], y),
        "idle regressor": ([1.0] * len(x), y),
        "walk": (x, np.cumsum(y).tolist()),
    }
    rows = [
        (name, hour(t), *values, "test" if t >= len(columns[0]) - 200 else "train")
        for name, columns in series_by_station.items()
        for t, values in enumerate(zip(*columns))
    ]
    schema = "station_id string, obs_time timestamp_ntz, x double, actual double, split string"
    return materialize(create_local_dataframe(spark, rows[::-1], schema))


def test_additive_model_separates_piecewise_trend_from_seasonality(spark):
    days = np.arange(1826 + 365)
    trend = 8 + 0.004 * np.maximum(days - 700, 0)
    yearly = 10 * np.sin(2 * np.pi * days / 365.25)
    values = (
        trend + yearly + np.random.default_rng(5).normal(0, 0.5, len(days))
    ).tolist()
    lengths = {"long": 1826, "two rows": 2, "one row": 1}
    rows = [
        (name, date(2018, 1, 1) + n * DAY, values[n])
        for name, length in lengths.items()
        for n in range(length)
    ]
    train_df = create_local_dataframe(
        spark, rows, "station_id string, obs_date date, x double"
    )
    models = additive.fit_additive(train_df, "x")
    forecasts = to_sorted_pandas(
        additive.forecast_additive(models, 365), "station_id", "obs_date"
    )
    in_sample = to_sorted_pandas(
        additive.predict_additive_in_sample(models, train_df, "x"),
        "station_id",
        "obs_date",
    )

    assert forecasts.station_id.value_counts().to_dict() == {
        "long": 365,
        "two rows": 365,
    }
    assert forecasts.prediction.abs().max() < 50
    assert forecasts.obs_date[0] == date(2023, 1, 1)
    np.testing.assert_allclose(forecasts.trend[:365], trend[-365:], atol=0.3)
    np.testing.assert_allclose(forecasts.yearly[:365], yearly[-365:], atol=0.3)
    np.testing.assert_allclose(in_sample.trend[:1826], trend[:1826], atol=0.3)
