"""Features for forecasting the next day or night period from a snapshot taken the hour before it begins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns
from isotherm.functions.times import (
    PERIOD_HOURS,
    PERIOD_START_HOURS,
    half_day_period,
    encode_day_of_year,
)
from isotherm.functions.weather import (
    dew_point,
    encode_wind_direction,
    spatial_gradients,
)
from isotherm.operators.selection import drop_incomplete
from isotherm.operators.snapshots import (
    Frame,
    at_lag,
    over_lags,
    snapshot_delta,
    summarize_snapshots,
    target_mean,
)
from isotherm.schema import DAILY, HOURLY, PERIODS, SIDES

PERIOD_TIMELINE = DAILY.per("period")
SNAPSHOT_KEYS = ("station_id", "obs_date", "period")

# The hour at which each period's forecast is made: just before the period starts, or on the previous evening.
DAY_HOUR, NIGHT_HOUR = 5, 17
SNAPSHOT_HOURS = {"day": DAY_HOUR, "night": NIGHT_HOUR}
EVENING_SNAPSHOT_HOURS = {"day": 18, "night": 22}
EVENING_LAG_HOURS = {"day": 17, "night": 22}

# Snapshot feature set: measures used unchanged, and trends as (measure, hours).
SNAPSHOT_MEASURES = ("temp", "pres", "rhum", "wspd", "cldc", "prcp")
SNAPSHOT_TRENDS = (("pres", 3), ("temp", 1), ("temp", 3))

# Lag feature set: lagged measures and their lags, then trends and rolling windows as (measure, rows).
CORE_MEASURES = ("temp", "pres", "rhum", "wspd")
LAGS = (0, 1, 3, 6, 12, 24)
LAG_TRENDS = (("temp", 3), ("temp", 12), ("pres", 6), ("pres", 24))
ROLLING_WINDOWS = (("temp", 6), ("temp", 24), ("pres", 6), ("pres", 24))


def snapshot_features(
    filled: DataFrame, hours: Mapping[str, int] = SNAPSHOT_HOURS
) -> DataFrame:
    """Build 13 features from a station's own snapshot, with the period's mean temperature as ``target``.

    Snapshot hours from 6 (day) or 18 (night) onwards fall inside the period and cause target leakage.
    """
    frames = {
        period: _build_frame(period, hour, (0, 1, 3)) for period, hour in hours.items()
    }
    return drop_incomplete(
        _with_calendar_and_target(filled, frames, _snapshot_aggregates())
    )


def lag_features(
    filled: DataFrame, hours: Mapping[str, int] = SNAPSHOT_HOURS, aligned: bool = False
) -> DataFrame:
    """Build 40 lag, trend and rolling features and the ``target``. Rows with nulls are kept.

    By default, lags skip the hours after the snapshot hour on each earlier day: at 05:00, lag 6 is
    05:00 on the previous day. With ``aligned``, lags count clock hours and the wind direction is added.
    """
    lags = range(max(LAGS) + 1)
    frames = {
        period: _build_frame(period, hour, lags, skip_later_hours=not aligned)
        for period, hour in hours.items()
    }
    wind_features = encode_wind_direction(at_lag("wdir", 0)) if aligned else {}
    return _with_calendar_and_target(
        filled, frames, _lag_aggregates(LAGS) | wind_features
    )


def mask_spatial_inputs(
    filled: DataFrame, hours: Mapping[str, int] = SNAPSHOT_HOURS
) -> DataFrame:
    """Null out values that :func:`spatial_features` does not read, to make alignment cheaper. Keep all rows."""
    is_required_hour = F.hour("obs_time").isin(
        0, *[hour % 24 for hour in hours.values()]
    )
    masked_cols = {
        name: F.when(is_required_hour, F.col(name))
        for name in (*CORE_MEASURES, "wdir")
        if name != "temp"
    }
    return filled.select(*HOURLY.columns, "temp", *alias_columns(masked_cols))


def spatial_features(
    panel: DataFrame,
    hours: Mapping[str, int] = SNAPSHOT_HOURS,
    sides: Sequence[str] = SIDES,
    aligned: bool = False,
) -> DataFrame:
    """Build each main station's snapshot, neighbour difference and wind features, and the ``target``.

    The wind direction is taken at 00:00 on the same date, or at the snapshot hour if ``aligned`` is set.
    """
    snapshot_lag, midnight_lag = 0, 1
    frames = {
        period: Frame({snapshot_lag: hour, midnight_lag: 0}, _target_hours(period))
        for period, hour in hours.items()
    }
    neighbour_cols = [f"{name}_{side}" for side in sides for name in ("temp", "pres")]
    aggregates = {
        name: at_lag(name, snapshot_lag) for name in (*CORE_MEASURES, *neighbour_cols)
    }
    aggregates |= {
        "wdir": at_lag("wdir", snapshot_lag if aligned else midnight_lag),
        "target": target_mean("temp"),
    }
    features = {f"{name}_start": name for name in CORE_MEASURES}
    features |= (
        spatial_gradients(sides, "diff")
        | encode_wind_direction("wdir")
        | encode_day_of_year("obs_date")
    )
    return drop_incomplete(
        summarize_snapshots(panel, frames, aggregates).select(
            *SNAPSHOT_KEYS, *alias_columns(features), "target"
        )
    )


def build_evening_features(filled: DataFrame, lags: bool = False) -> DataFrame:
    """Build evening snapshot features (or lag features, excluding lag 0), with the next day's mean as ``target``.

    A date is kept only if the following date has both a day and a night mean.
    """
    if lags:
        hours = {
            period: _lag_hours(hour, range(max(LAGS) + 1), True)
            for period, hour in EVENING_LAG_HOURS.items()
        }
        aggregates = _lag_aggregates(LAGS[1:])
        calendar = _calendar_features()
    else:
        hours = {
            period: _lag_hours(hour, (0, 1, 3))
            for period, hour in EVENING_SNAPSHOT_HOURS.items()
        }
        aggregates, calendar = _snapshot_aggregates(), {}
    next_day_hours = [24 + hour for period in PERIODS for hour in _target_hours(period)]
    frames = {
        period: Frame(lag_hours, next_day_hours) for period, lag_hours in hours.items()
    }
    means = {
        period: target_mean(
            F.when(half_day_period("obs_time") == period, F.col("temp"))
        )
        for period in PERIODS
    }
    snapshots = drop_incomplete(
        summarize_snapshots(filled, frames, aggregates | means), list(means)
    )
    return snapshots.select(
        *SNAPSHOT_KEYS,
        *aggregates,
        *alias_columns(calendar),
        F.expr("if(period = 'day', day, night) as target"),
    )


def _snapshot_aggregates() -> dict[str, Column]:
    current = {f"{name}_now": at_lag(name, 0) for name in SNAPSHOT_MEASURES}
    trends = {
        f"{name}_trend_{hours}h": snapshot_delta(name, hours)
        for name, hours in SNAPSHOT_TRENDS
    }
    return (
        current
        | trends
        | {"dew_point": dew_point(current["temp_now"], current["rhum_now"])}
    )


def _lag_aggregates(lags: Sequence[int]) -> dict[str, Column]:
    aggregates = {
        f"{name}_lag_{lag}": at_lag(name, lag) for name in CORE_MEASURES for lag in lags
    }
    aggregates |= {
        f"{name}_trend_{lag}": snapshot_delta(name, lag) for name, lag in LAG_TRENDS
    }
    for name, window_size in ROLLING_WINDOWS:
        aggregates[f"{name}_mean_{window_size}"] = over_lags(F.avg, name, window_size)
        aggregates[f"{name}_std_{window_size}"] = over_lags(
            F.stddev_samp, name, window_size
        )
    return aggregates | {"dew_point": dew_point(at_lag("temp", 0), at_lag("rhum", 0))}


def _with_calendar_and_target(
    filled: DataFrame, frames: Mapping[str, Frame], aggregates: Mapping[str, Column]
) -> DataFrame:
    snapshots = summarize_snapshots(
        filled, frames, {**aggregates, "target": target_mean("temp")}
    )
    return snapshots.select(
        *SNAPSHOT_KEYS, *aggregates, *alias_columns(_calendar_features()), "target"
    )


def _calendar_features() -> dict[str, Column]:
    return encode_day_of_year("obs_date") | {"month": F.month("obs_date")}


def _build_frame(
    period: str, hour: int, lags: Iterable[int], skip_later_hours: bool = False
) -> Frame:
    return Frame(_lag_hours(hour, lags, skip_later_hours), _target_hours(period))


def _lag_hours(
    hour: int, lags: Iterable[int], skip_later_hours: bool = False
) -> dict[int, int]:
    """Map each lag to its hour offset from midnight. With ``skip_later_hours``, each day ends at ``hour``."""
    day_length = hour + 1 if skip_later_hours else 24
    return {lag: hour - 24 * (lag // day_length) - lag % day_length for lag in lags}


def _target_hours(period: str) -> range:
    return range(PERIOD_START_HOURS[period], PERIOD_START_HOURS[period] + PERIOD_HOURS)
