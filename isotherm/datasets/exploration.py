"""Data quality profiles of the archives and climate summaries for each station.

Unless a function states that it takes raw rows, ``hourly`` and ``daily`` must already be deduplicated,
keeping the first record to arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.datasets.preparation import RAIN_START
from isotherm.functions.columns import stack_cases
from isotherm.functions.times import as_date, season
from isotherm.operators import grids, profiles
from isotherm.operators.resample import resample_agg
from isotherm.operators.selection import union_with_label, on_the_hour, slice_time
from isotherm.operators.windows import add_forward_rolling_mean, rolling_mean_centered
from isotherm.schema import DAILY, DAILY_MEASURES, DAY, HOURLY_MEASURES, READINGS

# Year ranges before and after regular rain recording began.
RAIN_ERAS = {"2019-2022": (2019, 2022), "2023-2025": (2023, 2025)}
CATEGORICAL_MEASURES = ("cldc", "coco")


def build_gap_report(raw_hourly: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Union the gap reports of the raw hourly and daily archives, labelled by ``grain``."""
    reports = {
        "hourly": grids.gap_report(raw_hourly),
        "daily": grids.gap_report(raw_daily, DAY, DAILY),
    }
    return union_with_label(reports, "grain")


def build_code_inventory(raw_hourly: DataFrame) -> DataFrame:
    """List the distinct categorical codes per station, across all versions of its raw readings."""
    return profiles.distinct_values(raw_hourly, CATEGORICAL_MEASURES, ["station_id"])


def null_profile(
    hourly: DataFrame, daily: DataFrame, by_year: bool = False
) -> DataFrame:
    """Profile nulls per station, ``grain`` and measure, either overall (with the first valid time) or per ``year``."""

    def profile_nulls(
        df: DataFrame, measures: Sequence[str], time_col: str
    ) -> DataFrame:
        if by_year:
            return profiles.null_profile(
                df.withColumn("year", F.year(time_col)),
                measures,
                ["station_id", "year"],
            )
        return profiles.null_profile(df, measures, ["station_id"], time_col)

    grains = {
        "hourly": (hourly, HOURLY_MEASURES, READINGS.time),
        "daily": (daily, DAILY_MEASURES, DAILY.time),
    }
    return union_with_label(
        {grain: profile_nulls(*args) for grain, args in grains.items()}, "grain"
    )


def compute_wet_day_percentages(daily: DataFrame) -> DataFrame:
    """Compute the percentages of wet days and of days with null precipitation, by year and era."""
    percentages = profiles.event_ratio_by_range(daily, "prcp", RAIN_ERAS)
    return percentages.withColumnsRenamed(
        {"n_rows": "n_days", "event_pct": "wet_pct"}
    ).drop("total")


def compute_wet_hour_percentages(hourly: DataFrame) -> DataFrame:
    """Compute the percentages of wet hours and of hours with null precipitation, by year."""
    percentages = profiles.event_frequency(
        hourly, "prcp", ["station_id", F.year("obs_time").alias("year")]
    )
    return percentages.withColumnsRenamed(
        {"n_rows": "n_hours", "event_pct": "wet_pct"}
    ).drop("total")


def compute_temperature_moving_averages(daily: DataFrame) -> DataFrame:
    """Return the daily temperature with its centred 365-day and forward 7-day moving averages."""
    temperatures = daily.select(*DAILY.columns, "temp")
    return add_forward_rolling_mean(
        rolling_mean_centered(temperatures, "temp", 365, DAILY), "temp", 7, DAILY
    )


def compute_monthly_temperature_box_stats(daily: DataFrame) -> DataFrame:
    """Compute box plot statistics of the daily temperature per station and month."""
    return profiles.box_stats(
        daily.withColumn("month", F.month("obs_date")), "temp", ["month"]
    )


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Compute the mean temperature per station, month and hour, labelled with the season."""
    profile = profiles.diurnal_profile(hourly, "temp")
    return profile.select(
        "station_id", "month", "hour", season("month").alias("season"), "n", "temp_mean"
    )


def pivot_diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Pivot :func:`diurnal_profile` to one column per month."""
    return profiles.pivot_profile(
        diurnal_profile(hourly),
        "temp_mean",
        ["station_id", "hour"],
        "month",
        range(1, 13),
    )


def compute_rain_climatology(hourly: DataFrame) -> DataFrame:
    """Compute total rainfall and the wet-hour percentage from on-the-hour readings, by month and by hour of day."""
    dimensions = {
        "month": {"slot": F.month("obs_time")},
        "hour": {"slot": F.hour("obs_time")},
    }
    return (
        slice_time(hourly, RAIN_START)
        .transform(on_the_hour)
        .select("station_id", stack_cases("dimension", dimensions), "prcp")
        .transform(
            profiles.event_frequency, "prcp", ["station_id", "dimension", "slot"]
        )
        .withColumnsRenamed(
            {"n_rows": "n_hours", "total": "prcp_total", "event_pct": "wet_pct"}
        )
        .drop("null_pct")
    )


def compute_daily_rain_trend(hourly: DataFrame) -> DataFrame:
    """Compute total rainfall for every date in a station's date range, and its centred 30-day moving average."""
    return (
        resample_agg(
            slice_time(hourly, RAIN_START), DAY, {}, totals={"prcp_sum": F.sum("prcp")}
        )
        .select("station_id", as_date("obs_time").alias("obs_date"), "prcp_sum")
        .transform(rolling_mean_centered, "prcp_sum", 30, DAILY)
    )
