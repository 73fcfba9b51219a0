"""Data quality jobs that report gaps, missing values and unexpected codes in the archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.datasets import exploration
from isotherm.datasets.preparation import select_hourly_readings
from isotherm.operators import grids
from isotherm.schema import DAILY, DAY
from isotherm.sources.tables import (
    read_deduplicated_daily,
    read_deduplicated_hourly,
    read_table,
)


def gap_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each station's time range, missing steps, off-grid timestamps and longest gap in both archives."""
    hourly = read_table(spark, input_dir, "hourly_readings")
    daily = read_table(spark, input_dir, "daily_readings")
    return exploration.build_gap_report(hourly, daily)


def gap_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """List gaps longer than one hour in each station's hourly readings."""
    return grids.find_gaps(read_table(spark, input_dir, "hourly_readings"))


def grid_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each station's missing hours and off-grid readings."""
    return grids.find_grid_mismatches(read_table(spark, input_dir, "hourly_readings"))


def missing_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the dates missing from the daily archive within each station's date range."""
    return grids.find_missing_times(
        read_table(spark, input_dir, "daily_readings"), DAY, DAILY
    )


def null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report null statistics and the first non-null observation time per archive, station and measure."""
    return exploration.null_profile(
        read_deduplicated_hourly(spark, input_dir),
        read_deduplicated_daily(spark, input_dir),
    )


def null_profile_by_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report yearly null statistics per station and measure, to show when each measure becomes reliable."""
    return exploration.null_profile(
        read_deduplicated_hourly(spark, input_dir),
        read_deduplicated_daily(spark, input_dir),
        by_year=True,
    )


def code_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct cloud-cover and condition codes reported by each station."""
    return exploration.build_code_inventory(
        read_table(spark, input_dir, "hourly_readings")
    )


def wet_day_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare wet days with null-precipitation days by year and era, to assess whether null means dry."""
    return exploration.compute_wet_day_percentages(
        read_deduplicated_daily(spark, input_dir, ["prcp"])
    )


def wet_hour_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare wet hours with null-precipitation hours by year, to show when precipitation recording began."""
    return exploration.compute_wet_hour_percentages(
        select_hourly_readings(
            read_table(spark, input_dir, "hourly_readings"), None, ["prcp"]
        )
    )
