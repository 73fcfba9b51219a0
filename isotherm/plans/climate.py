"""Jobs that compute per-station climate statistics for standard charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.datasets import exploration
from isotherm.datasets.preparation import RAIN_START, select_hourly_readings
from isotherm.functions.times import as_date, day_of_year
from isotherm.operators import profiles, resample
from isotherm.operators.dedupe import dedupe_by_arrival
from isotherm.operators.selection import slice_time
from isotherm.schema import DAILY, HOUR
from isotherm.sources.tables import (
    read_deduplicated_daily,
    read_deduplicated_hourly,
    read_table,
)

RESAMPLED_MEASURES = ("temp", "rhum", "wspd", "pres", "cldc")


def resampled_means(spark: SparkSession, input_dir: str, hours: int = 3) -> DataFrame:
    """Resample each station's readings into regular buckets of ``hours`` hours, including empty buckets."""
    if hours < 1 or 24 % hours:
        raise ValueError(f"buckets must divide a day evenly, which {hours} hours don't")
    readings_df = read_deduplicated_hourly(
        spark, input_dir, [*RESAMPLED_MEASURES, "prcp"]
    )
    totals = {"n_readings": F.count("*"), "prcp_sum": F.sum("prcp")}
    return resample.resample_agg(
        readings_df, hours * HOUR, resample.means(RESAMPLED_MEASURES), totals
    ).select(
        "station_id",
        F.col("obs_time").alias("bucket_start"),
        "n_readings",
        *RESAMPLED_MEASURES,
        "prcp_sum",
    )


def day_night_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean day and night temperatures per date, using all three definitions of night."""
    night_definitions = {
        f"night_{night}": night for night in resample.NIGHT_DAY_OFFSETS
    }
    return resample.day_night_means(
        read_deduplicated_hourly(spark, input_dir, ["temp"]), "temp", night_definitions
    )


def seasonal_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's typical temperature by day of year."""
    return profiles.seasonal_profile(
        read_deduplicated_daily(spark, input_dir, ["temp"]), "temp"
    )


def temperature_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily temperature anomalies by subtracting the station's mean for that day of year."""
    seasonal_mean = F.avg("temp").over(DAILY.grouped_by(day_of_year("obs_date")))
    daily_df = read_deduplicated_daily(spark, input_dir, ["temp"]).withColumn(
        "temp_mean", seasonal_mean
    )
    return daily_df.withColumn("anomaly", F.col("temp") - F.col("temp_mean"))


def temperature_moving_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the temperature trend as a centred yearly moving average, plus the mean of the following week."""
    return exploration.compute_temperature_moving_averages(
        read_deduplicated_daily(spark, input_dir, ["temp"])
    )


def monthly_temperature_box(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of daily temperature by month."""
    return exploration.compute_monthly_temperature_box_stats(
        read_deduplicated_daily(spark, input_dir, ["temp"])
    )


def approx_temperature_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate monthly quartiles of all temperature readings, with the exact count, min and max."""
    readings_df = read_deduplicated_hourly(spark, input_dir, ["temp"]).withColumn(
        "month", F.month(as_date("obs_time"))
    )
    return profiles.approx_quartiles(readings_df, "temp", ["station_id", "month"])


def diurnal_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's mean temperature by hour of day and month, labelled with the season."""
    return exploration.diurnal_profile(
        read_deduplicated_hourly(spark, input_dir, ["temp"])
    )


def hour_month_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each station's mean temperature to one row per hour and one column per month, for heat maps."""
    return exploration.pivot_diurnal_profile(
        read_deduplicated_hourly(spark, input_dir, ["temp"])
    )


def rain_climatology(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's rainfall amount and frequency, by month and by hour of day."""
    readings_df = read_table(spark, input_dir, "hourly_readings")
    return exploration.compute_rain_climatology(
        select_hourly_readings(readings_df, RAIN_START, ["prcp"])
    )


def daily_rain_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each station's daily rainfall and its centred 30-day mean, from the start of regular recording."""
    readings_df = slice_time(
        read_table(spark, input_dir, "hourly_readings"), RAIN_START
    )
    return exploration.compute_daily_rain_trend(
        dedupe_by_arrival(readings_df, ["prcp"])
    )
