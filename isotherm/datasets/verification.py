"""Join third-party forecasts to observations for verification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.times import half_day_period
from isotherm.functions.weather import forecast_error, threshold_flag
from isotherm.operators.dedupe import dedupe_by_time
from isotherm.operators.joins import align_forecast, filter_to_time_spans
from isotherm.schema import DAILY, READINGS, Timeline

TEMP_FORECAST_TIMELINE = Timeline(("model", "station_id"), "obs_time", bounded=False)
RAIN_FORECAST_TIMELINE = Timeline(("model", "station_id"), "obs_date")


def join_temperature_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each latest forecast to the first reading for its timestamp and compute the error.

    There is no fallback for a missing forecast or reading value.
    """
    latest = dedupe_by_time(
        forecasts,
        ["issued_at", "prediction"],
        "forecast_id",
        TEMP_FORECAST_TIMELINE,
        keep_last=True,
    )
    observed = dedupe_by_time(
        filter_to_time_spans(readings, forecasts), ["temp"]
    ).withColumnRenamed("temp", "actual")
    return align_forecast(observed, latest, READINGS).select(
        *TEMP_FORECAST_TIMELINE.columns,
        "issued_at",
        half_day_period("obs_time").alias("period"),
        "actual",
        "prediction",
        forecast_error().alias("error"),
        F.abs(forecast_error()).alias("abs_error"),
    )


def join_rain_actuals(forecasts: DataFrame, daily_readings: DataFrame) -> DataFrame:
    """Label each latest rain ``probability`` with ``actual``: 1 if the date's first reading was wet, otherwise 0."""
    latest = dedupe_by_time(
        forecasts,
        ["probability"],
        "forecast_id",
        RAIN_FORECAST_TIMELINE,
        keep_last=True,
    )
    observed = dedupe_by_time(daily_readings, ["prcp"], timeline=DAILY)
    joined = align_forecast(observed, latest, DAILY)
    return joined.select(
        *RAIN_FORECAST_TIMELINE.columns,
        threshold_flag("prcp").alias("actual"),
        "probability",
    )
