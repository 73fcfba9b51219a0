"""The augmented Dickey-Fuller test, with a constant and the lag order chosen by AIC."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.operators.per_series import summarize_series
from isotherm.schema import HOURLY, Timeline
from isotherm.session import register_pickle_by_value

MIN_ROWS = 30
CRITICAL_VALUE_5_PERCENT = -2.86

# MacKinnon's (1994) response surface for one variable and a constant: polynomial coefficients, lowest power
# first, for statistics below and above _SWITCH. Outside [_LOWEST, _HIGHEST] the p-value is 0 or 1.
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_SWITCH, _LOWEST, _HIGHEST = -1.61, -18.83, 2.74

# A column is treated as collinear if its residual norm is at most this fraction of its original norm.
_RANK_TOLERANCE = 1e-9

register_pickle_by_value(__name__)


def stationarity_test(
    df: DataFrame, col: str, timeline: Timeline = HOURLY
) -> DataFrame:
    """Run the ADF test per series, returning ``n``, ``lags``, ``statistic``, ``p_value`` and ``stationary``.

    ``stationary`` uses the 5% significance level. All results except ``n`` are null if the series is too
    short, contains nulls, or gives a rank-deficient regression.
    """

    def run_adf(series_pdf: pd.DataFrame) -> dict:
        return {"n": len(series_pdf), **_dickey_fuller(series_pdf[col].to_numpy(float))}

    schema = "n bigint, lags int, statistic double, p_value double"
    results = summarize_series(
        df.select(*timeline.columns, col), timeline, run_adf, schema
    )
    return results.withColumn(
        "stationary", F.col("statistic") < CRITICAL_VALUE_5_PERCENT
    )


def _dickey_fuller(values: np.ndarray) -> dict:
    n = len(values)
    if n < MIN_ROWS or np.isnan(values).any():
        return {}
    max_lags = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    r_full = _qr_r_factor(values, max_lags)
    if r_full is None:
        return {}
    # The regressions are nested, so one factorisation gives the residual sum of squares for every lag order.
    rss = np.cumsum(r_full[::-1, -1] ** 2)[::-1][2:]
    n_obs = n - 1 - max_lags
    lags = int(np.argmin(n_obs * np.log(rss / n_obs) + 2 * np.arange(max_lags + 1)))

    r_selected = _qr_r_factor(values, lags)
    if r_selected is None:
        return {}
    level_row = np.linalg.inv(r_selected[:-1, :-1])[1]
    residual_stddev = abs(r_selected[-1, -1]) / math.sqrt(n - 1 - lags - (lags + 2))
    statistic = float(
        level_row @ r_selected[:-1, -1] / (residual_stddev * np.linalg.norm(level_row))
    )
    return {"lags": lags, "statistic": statistic, "p_value": _p_value(statistic)}


def _qr_r_factor(values: np.ndarray, lags: int) -> np.ndarray | None:
    """Return R from the QR factorisation of [1, lagged level, lagged diffs, diff], or None if rank deficient."""
    diffs = np.lib.stride_tricks.sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    design = np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )
    r_factor = np.linalg.qr(design, mode="r")
    is_collinear = np.abs(np.diag(r_factor)) <= _RANK_TOLERANCE * np.linalg.norm(
        r_factor, axis=0
    )
    return None if is_collinear.any() else r_factor


def _p_value(statistic: float) -> float:
    if not _LOWEST <= statistic <= _HIGHEST:
        return float(statistic > _HIGHEST)
    coefficients = (
        _SMALL_P_COEFFICIENTS if statistic <= _SWITCH else _LARGE_P_COEFFICIENTS
    )
    return NormalDist().cdf(np.polynomial.polynomial.polyval(statistic, coefficients))
