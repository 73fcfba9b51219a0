"""Prediction targets for the temperature models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.datasets.preparation import ZERO_FILLED_MEASURES, clean_station_readings
from isotherm.functions.columns import all_of, stack_cases
from isotherm.operators.resample import day_night_means
from isotherm.operators.selection import drop_incomplete, on_the_hour
from isotherm.operators.splits import split_last_period
from isotherm.operators.windows import add_leads, shift_by_rows
from isotherm.schema import DAILY, HOURLY, HOURLY_MEASURES, PERIODS, READINGS

TEST_DAYS = 365
HORIZONS = (1, 24)

# The hourly baselines add about seven sorts to the task that cleans their rows.
_HOURLY_ROWS_PER_TASK = 300_000


def day_night_pairs(hourly: DataFrame, night: str = "following") -> DataFrame:
    """Pair each date's day and night means with those of the next date that has both, and add the train/test split."""
    targets = {
        f"target_temp_{period}": shift_by_rows(f"temp_{period}", 1, DAILY)
        for period in PERIODS
    }
    return (
        _complete_day_night_means(hourly, night)
        .withColumns(targets | {"month": F.month("obs_date")})
        .transform(drop_incomplete, list(targets))
        .transform(split_last_period, TEST_DAYS, DAILY)
    )


def unpivot_pairs_by_period(pairs: DataFrame) -> DataFrame:
    """Unpivot :func:`day_night_pairs` to a row per ``period``, with its ``current`` and next (``actual``) mean."""
    period_cols = {
        period: {"current": f"temp_{period}", "actual": f"target_temp_{period}"}
        for period in PERIODS
    }
    return pairs.select(*DAILY.columns, stack_cases("period", period_cols), "split")


def build_next_day_targets(hourly: DataFrame) -> DataFrame:
    """Key each date's day and night means by the previous calendar date, so that targets never span a gap."""
    return _complete_day_night_means(hourly, "following").select(
        "station_id",
        F.date_sub("obs_date", 1).alias("obs_date"),
        *[F.col(f"temp_{period}").alias(f"target_temp_{period}") for period in PERIODS],
    )


def build_hourly_targets(readings: DataFrame) -> DataFrame:
    """Return cleaned on-the-hour readings with 1- and 24-row temperature leads and the train/test split.

    A row is kept only if it has every measure that its station records.
    """
    nullable_cols = [
        name for name in HOURLY_MEASURES if name not in ZERO_FILLED_MEASURES
    ]
    is_complete = all_of(
        F.col(name).isNotNull() | ~F.col(f"has_{name}") for name in nullable_cols
    )
    # Measures other than temp are only null-checked, so replace their values with zeros to reduce shuffle size.
    placeholders = {
        name: F.when(F.col(name).isNotNull(), 0.0)
        for name in nullable_cols
        if name != "temp"
    }
    return (
        clean_station_readings(
            readings.withColumns(placeholders),
            nullable_cols,
            READINGS,
            _HOURLY_ROWS_PER_TASK,
        )
        .transform(on_the_hour)
        .select(*HOURLY.columns, "temp", is_complete.alias("is_complete"))
        .transform(add_leads, "temp", HORIZONS)
        .filter("is_complete")
        .drop("is_complete")
        .transform(drop_incomplete)
        .transform(split_last_period, TEST_DAYS, HOURLY)
    )


def _complete_day_night_means(hourly: DataFrame, night: str) -> DataFrame:
    return drop_incomplete(day_night_means(hourly, "temp", {"temp_night": night}))
