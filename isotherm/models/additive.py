"""Piecewise linear trend plus yearly seasonality for each daily series (based on Taylor and Letham 2018).

Fitting produces a small table of coefficients, from which Spark expressions compute the forecast.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.per_series import summarize_series
from isotherm.schema import DAILY, Timeline
from isotherm.session import register_pickle_by_value

DAYS_PER_YEAR = 365.25
NUM_HARMONICS = 10

# Number of potential trend changepoints, and the fraction of the training rows they are spread over.
NUM_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior scales for the slope changes (a Laplace prior, which shrinks most to zero), the linear trend and
# the first harmonic. They assume values scaled to at most 1 and a training span of 1.
CHANGEPOINT_PRIOR_SCALE = 0.05
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 1.0

# Trend and seasonality can't be separated with less than two years of data.
FULL_TREND_DAYS = 2 * DAYS_PER_YEAR

_IRLS_ITERATIONS = 15
_FREQUENCIES = 2 * math.pi * np.arange(1, NUM_HARMONICS + 1) / DAYS_PER_YEAR

register_pickle_by_value(__name__)


def fit_additive(
    train_df: DataFrame,
    col: str,
    timeline: Timeline = DAILY,
    full_trend_days: float = FULL_TREND_DAYS,
) -> DataFrame:
    """Fit the final level and slope, changepoints and Fourier terms of each series with two or more non-null values.

    For a series that spans less than ``full_trend_days``, the slope and changepoint prior scales are
    multiplied by ``(span / full_trend_days) ** 4``. Pass 0 to use the same priors for all series.
    """
    non_null_df = train_df.where(F.col(col).isNotNull())
    daily_df = non_null_df.select(
        *timeline.keys, F.unix_date(timeline.time).alias(timeline.time), col
    )
    time_col = timeline.time

    def fit_series(pdf: pd.DataFrame) -> dict:
        return (
            _fit_coefficients(
                pdf[time_col].to_numpy(), pdf[col].to_numpy(float), full_trend_days
            )
            if len(pdf) > 1
            else {}
        )

    array_fields = ", ".join(
        f"{name} array<double>" for name in ("bend_days", "bends", "sines", "cosines")
    )
    schema = f"last_day int, level double, slope double, {array_fields}"
    return summarize_series(daily_df, timeline, fit_series, schema).dropna()


def forecast_additive(
    models: DataFrame, periods: int, timeline: Timeline = DAILY
) -> DataFrame:
    """Forecast ``prediction``, ``trend`` and ``yearly`` for the ``periods`` days after each series ends."""
    day = F.explode(F.sequence(F.col("last_day") + 1, F.col("last_day") + periods))
    return _predict_components(models.withColumn("day", day), timeline)


def predict_additive_in_sample(
    models: DataFrame, train_df: DataFrame, col: str, timeline: Timeline = DAILY
) -> DataFrame:
    """Return each training value with its fitted ``prediction``, ``trend`` (showing the changepoints) and ``yearly``."""
    daily_df = train_df.select(
        *timeline.keys, F.unix_date(timeline.time).alias("day"), col
    )
    return _predict_components(
        daily_df.join(models, list(timeline.keys)), timeline, col
    )


def _predict_components(
    models: DataFrame, timeline: Timeline, *passthrough_cols: str
) -> DataFrame:
    """Evaluate each row's model on its ``day``.

    The trend is computed backward from its endpoint, reversing the slope change at each changepoint.
    """
    day = F.col("day")
    fourier_terms = (
        F.col("sines")[k] * F.sin(day * frequency)
        + F.col("cosines")[k] * F.cos(day * frequency)
        for k, frequency in enumerate(_FREQUENCIES.tolist())
    )
    adjustments_sql = (
        "zip_with(bend_days, bends, (at, bend) -> bend * greatest(at - day, 0))"
    )
    trend = F.expr(
        f"aggregate({adjustments_sql}, level + slope * (day - last_day), (total, part) -> total + part)"
    )
    return models.withColumns({"trend": trend, "yearly": sum(fourier_terms)}).select(
        *timeline.keys,
        F.date_from_unix_date(day).alias(timeline.time),
        *passthrough_cols,
        (F.col("trend") + F.col("yearly")).alias("prediction"),
        "trend",
        "yearly",
    )


def _fit_coefficients(
    days: np.ndarray, values: np.ndarray, full_trend_days: float
) -> dict:
    """Estimate MAP coefficients, approximating the Laplace prior by iteratively reweighted ridge regression."""
    scale = np.abs(values).max() or 1.0
    span = float(days[-1] - days[0])
    y = values / scale
    scaled_time = (days - days[0]) / span
    changepoints = np.quantile(
        scaled_time, np.linspace(0, CHANGEPOINT_RANGE, NUM_CHANGEPOINTS + 1)[1:]
    )
    angles = np.outer(days, _FREQUENCIES)
    trend_terms = np.column_stack(
        [
            np.ones(len(y)),
            scaled_time,
            np.maximum(scaled_time[:, None] - changepoints, 0),
        ]
    )
    design = np.column_stack([trend_terms, np.sin(angles), np.cos(angles)])

    shrinkage = (span / max(span, full_trend_days)) ** 4
    seasonal_variances = np.tile(
        (SEASONALITY_PRIOR_SCALE / np.arange(1, NUM_HARMONICS + 1)) ** 2, 2
    )
    gram, moments = design.T @ design, design.T @ y
    noise_variance = max(y.var(), 1e-6)
    abs_deltas = np.full(NUM_CHANGEPOINTS, CHANGEPOINT_PRIOR_SCALE)
    for _ in range(_IRLS_ITERATIONS):
        trend_variances = [
            TREND_PRIOR_SCALE**2,
            (shrinkage * TREND_PRIOR_SCALE) ** 2,
            *(shrinkage * CHANGEPOINT_PRIOR_SCALE * abs_deltas),
        ]
        coefs = np.linalg.solve(
            gram
            + np.diag(noise_variance / np.append(trend_variances, seasonal_variances)),
            moments,
        )
        noise_variance = max(np.mean((y - design @ coefs) ** 2), 1e-6)
        abs_deltas = np.maximum(np.abs(coefs[2 : 2 + NUM_CHANGEPOINTS]), 1e-9)

    trend_coefs, sines, cosines = np.split(
        coefs * scale, [-2 * NUM_HARMONICS, -NUM_HARMONICS]
    )
    return {
        "last_day": int(days[-1]),
        "level": trend_terms[-1] @ trend_coefs,
        "slope": trend_coefs[1:].sum() / span,
        "bend_days": days[0] + span * changepoints,
        "bends": trend_coefs[2:] / span,
        "sines": sines,
        "cosines": cosines,
    }
