"""Jobs that build feature and target tables for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm.datasets import (
    preparation,
    rain,
    regressors,
    snapshots,
    summaries,
    targets,
)
from isotherm.datasets.snapshots import DAY_HOUR, NIGHT_HOUR
from isotherm.operators.joins import join_target
from isotherm.operators.selection import slice_time
from isotherm.operators.splits import split_by_rows_and_period, split_last_rows
from isotherm.operators.windows import add_recent_event_flags, add_rolling_stats
from isotherm.plans.preparation import filled_hours
from isotherm.schema import DAILY, HOUR, HOURLY, NEIGHBOR_MEASURES, READINGS, SIDES
from isotherm.sources.tables import read_deduplicated_daily, read_table


def daily_archive_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join daily archive measures to the next date's day and night means from the hourly archive."""
    return join_target(
        read_deduplicated_daily(spark, input_dir),
        targets.build_next_day_targets(filled_hours(spark, input_dir)),
    )


def chronological_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each station's distinct timestamps to fit, validation or test sets, by row count and by period."""
    timestamps_df = (
        read_table(spark, input_dir, "hourly_readings")
        .select(*READINGS.columns)
        .distinct()
    )
    return split_by_rows_and_period(
        timestamps_df,
        rows=24 * targets.TEST_DAYS,
        days=targets.TEST_DAYS,
        timeline=READINGS,
    )


def day_night_pairs(
    spark: SparkSession, input_dir: str, night: str = "following"
) -> DataFrame:
    """Pair each date's day and night means with the next date's, holding out the last year."""
    return targets.day_night_pairs(filled_hours(spark, input_dir), night)


def hourly_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add temperature targets 1 and 24 rows ahead to the cleaned hourly readings, holding out the last year."""
    return targets.build_hourly_targets(read_table(spark, input_dir, "hourly_readings"))


def snapshot_features(
    spark: SparkSession,
    input_dir: str,
    day_hour: int = DAY_HOUR,
    night_hour: int = NIGHT_HOUR,
) -> DataFrame:
    """Build 13 features from a station's snapshot before each day and night, plus the target."""
    return snapshots.snapshot_features(
        filled_hours(spark, input_dir), {"day": day_hour, "night": night_hour}
    )


def lag_features(
    spark: SparkSession, input_dir: str, aligned: bool = False
) -> DataFrame:
    """Build 40 lag, trend and rolling features from readings before each day and night, plus the target."""
    return snapshots.lag_features(filled_hours(spark, input_dir), aligned=aligned)


def spatial_features(
    spark: SparkSession,
    input_dir: str,
    day_hour: int = DAY_HOUR,
    night_hour: int = NIGHT_HOUR,
    sides: Sequence[str] = SIDES,
    aligned: bool = False,
) -> DataFrame:
    """Build 16 features comparing a main station with its neighbours before each day and night."""
    snapshot_hours = {"day": day_hour, "night": night_hour}
    masked_df = snapshots.mask_spatial_inputs(
        filled_hours(spark, input_dir), snapshot_hours
    )
    panel_df = preparation.combined_panel(
        masked_df, read_table(spark, input_dir, "stations")
    )
    return snapshots.spatial_features(panel_df, snapshot_hours, sides, aligned)


def evening_features(
    spark: SparkSession, input_dir: str, lags: bool = False
) -> DataFrame:
    """Build evening features, with the next date's day or night temperature as the target."""
    return snapshots.build_evening_features(filled_hours(spark, input_dir), lags)


def rain_daily_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 10 daily features and a next-day rain label, holding out the last year."""
    return split_last_rows(
        rain.rain_daily_features(filled_hours(spark, input_dir)),
        targets.TEST_DAYS,
        DAILY,
    )


def rain_snapshot_features(
    spark: SparkSession, input_dir: str, aligned: bool = False
) -> DataFrame:
    """Build 20 late-evening features from a main station and its neighbours, plus a next-day rain label."""
    panel_df = _load_combined(
        spark, input_dir, NEIGHBOR_MEASURES, preparation.RAIN_START
    )
    return rain.rain_snapshot_features(panel_df, aligned=aligned)


def recent_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add rolling temperature statistics and rain flags over the preceding hours to the gap-filled hourly grid."""
    hourly_df = filled_hours(spark, input_dir).select(*HOURLY.columns, "temp", "prcp")
    return add_recent_event_flags(
        add_rolling_stats(hourly_df, "temp", [6, 24], prior=True),
        "prcp",
        rain.RECENT_RAIN_HOURS,
    )


def daily_summary_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 19 daily aggregates of cleaned hourly readings, with next-day mean temperature as the target."""
    return summaries.daily_summary_features(_load_clean_hourly(spark, input_dir))


def daily_linear_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the 11 daily aggregates for the ridge model, with next-day mean temperature as the target."""
    return summaries.daily_linear_features(_load_clean_hourly(spark, input_dir))


def hourly_panel_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add gradients and previous-day features to the cleaned panel for day-ahead forecasting."""
    return summaries.hourly_panel_features(_load_clean_panel(spark, input_dir))


def next_hour_rain_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add short-term trends and a next-hour rain label to the cleaned panel."""
    return rain.next_hour_rain_features(_load_clean_panel(spark, input_dir))


def daily_lag_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 10 backward-looking features from the daily archive, with the next temperature as the target."""
    return summaries.daily_lag_features(read_deduplicated_daily(spark, input_dir))


def hourly_lag_features(
    spark: SparkSession, input_dir: str, aligned: bool = False
) -> DataFrame:
    """Add lags, rolling statistics and the daily archive's mean to each hourly temperature reading."""
    hourly_df = preparation.select_hourly_readings(
        read_table(spark, input_dir, "hourly_readings"), None, ["temp"]
    )
    return summaries.hourly_lag_features(
        hourly_df, read_deduplicated_daily(spark, input_dir, ["temp"]), aligned
    )


def three_hour_regressors(
    spark: SparkSession, input_dir: str, hours: int = 3, aligned: bool = False
) -> DataFrame:
    """Build mean temperatures per bucket with annual cycle, climatology and lagged weather regressors."""
    return regressors.resampled_regressors(
        filled_hours(spark, input_dir), hours * HOUR, aligned
    )


def half_day_regressors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build day and night means with annual cycle, climatology and previous-period weather regressors."""
    return regressors.half_day_regressors(filled_hours(spark, input_dir))


def cutoff_regressors(
    spark: SparkSession, input_dir: str, aligned: bool = False
) -> DataFrame:
    """Build 3-hour means with weather regressors as of the cut-off before each day or night."""
    return regressors.cutoff_regressors(filled_hours(spark, input_dir), aligned)


def concurrent_regressors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a gap-free 3-hour series of temperature, humidity, wind and pressure, holding out 30 days."""
    return regressors.concurrent_regressors(_load_clean_hourly(spark, input_dir))


def _load_clean_hourly(spark: SparkSession, input_dir: str) -> DataFrame:
    return preparation.clean_hourly_readings(
        read_table(spark, input_dir, "hourly_readings")
    )


def _load_combined(
    spark: SparkSession,
    input_dir: str,
    measures: Sequence[str],
    start: str | None = None,
) -> DataFrame:
    """Build the neighbour panel for only the requested measures and time range."""
    filled_df = slice_time(filled_hours(spark, input_dir), start).select(
        *HOURLY.columns, *measures
    )
    return preparation.combined_panel(
        filled_df, read_table(spark, input_dir, "stations")
    )


def _load_clean_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    hourly_df = preparation.select_hourly_readings(
        read_table(spark, input_dir, "hourly_readings"), preparation.ARCHIVE_START
    )
    return preparation.build_clean_panel(
        hourly_df, read_table(spark, input_dir, "stations")
    )
