"""Jobs that transform raw readings into regularised, imputed or cleaned model input tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.datasets import preparation, targets
from isotherm.functions.weather import null_to_zero
from isotherm.operators.dedupe import dedupe_by_arrival
from isotherm.operators.grids import regularize
from isotherm.operators.profiles import null_profile
from isotherm.operators.selection import on_the_hour, select_features, slice_time
from isotherm.schema import (
    DAILY,
    DAILY_MEASURES,
    DAY,
    HOURLY,
    HOURLY_MEASURES,
    MAIN_MEASURES,
)
from isotherm.sources.outputs import Workspace, materialize
from isotherm.sources.tables import read_deduplicated_daily, read_table

log = logging.getLogger(__name__)


def filled_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a continuous hourly grid per station from 2018, with rule-based imputation of missing values."""
    return preparation.filled_hours(read_table(spark, input_dir, "hourly_readings"))


def regular_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reindex the daily archive to each station's full date range, with nulls for missing dates."""
    return regularize(read_deduplicated_daily(spark, input_dir), DAY, DAILY)


def combined_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each main station's filled hourly grid to its four neighbours' and write ``combined`` and ``rain``.

    The rain table is the combined table filtered to the period with regular precipitation records.
    The reports cover gaps and nulls before and after imputation, and nulls introduced by alignment.
    """
    workspace = Workspace(spark, "combined_panel", output_dir)
    readings = read_table(spark, input_dir, "hourly_readings")
    hourly = preparation.select_hourly_readings(
        readings, preparation.GRID_START, compress=True
    )
    filled = materialize(preparation.fill_grid_with_audit_flags(hourly))
    panel = preparation.combined_panel(
        filled, read_table(spark, input_dir, "stations"), compress=True
    )
    panel = workspace.write(
        "combined", panel, filling=preparation.build_fill_audit(filled)
    )
    null_stats = null_profile(panel, select_features(panel).columns, ["station_id"])
    workspace.write(
        "rain",
        slice_time(panel, preparation.RAIN_START),
        nulls_after_aligning=null_stats,
    )
    return panel


def enriched_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the combined panel with cyclical and gradient features; return the keys, temp, pres and new features."""
    filled = preparation.filled_hours(
        read_table(spark, input_dir, "hourly_readings"), compress=True
    )
    panel = preparation.combined_panel(
        filled, read_table(spark, input_dir, "stations"), compress=True
    )
    enriched = Workspace(spark, "enriched_panel", output_dir).write(
        "enriched", preparation.add_panel_features(panel)
    )
    return enriched.select(
        *HOURLY.columns, "temp", "pres", *enriched.drop(*panel.columns).columns
    )


def next_day_targets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the next day's mean day and night temperatures as the targets for each date."""
    labels = targets.build_next_day_targets(filled_hours(spark, input_dir))
    return Workspace(spark, "next_day_targets", output_dir).write("targets", labels)


def clean_hourly_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full hourly archive, interpolated and zero-filled, with calendar columns."""
    workspace = Workspace(spark, "clean_hourly_history", output_dir)
    cleaned = workspace.write(
        "hourly",
        preparation.clean_hourly_readings(
            read_table(spark, input_dir, "hourly_readings")
        ),
    )
    workspace.report(
        never_recorded=preparation.find_unrecorded_measures(cleaned, HOURLY_MEASURES)
    )
    return cleaned


def clean_daily_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full daily archive, interpolated and zero-filled, with calendar columns."""
    workspace = Workspace(spark, "clean_daily_history", output_dir)
    cleaned = workspace.write(
        "daily",
        preparation.clean_daily_readings(
            read_table(spark, input_dir, "daily_readings")
        ),
    )
    workspace.report(
        never_recorded=preparation.find_unrecorded_measures(cleaned, DAILY_MEASURES)
    )
    return cleaned


def clean_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill short gaps and write the hours with complete data for a main station and three neighbours."""
    workspace = Workspace(spark, "clean_panel", output_dir)
    readings = on_the_hour(
        slice_time(
            read_table(spark, input_dir, "hourly_readings"), preparation.ARCHIVE_START
        )
    )
    stations = read_table(spark, input_dir, "stations")
    panel = workspace.write(
        "panel",
        preparation.build_clean_panel(
            dedupe_by_arrival(readings, MAIN_MEASURES, HOURLY), stations
        ),
        stations_without_readings=preparation.find_stations_without_readings(
            readings, stations
        ),
        hours_with_readings=preparation.compute_panel_coverage(readings, stations),
    )
    hour_counts = workspace.reports["hours_with_readings"].join(
        panel.groupBy("station_id").count(), "station_id", "left"
    )
    workspace.report(
        dropped_hours=hour_counts.withColumn(
            "n_dropped", F.col("n_hours") - null_to_zero("count")
        ).drop("count")
    )
    if n_missing_stations := workspace.reports["stations_without_readings"].count():
        log.warning(
            "stations of the panel without readings: %d; see %s",
            n_missing_stations,
            workspace.path("reports"),
        )
    return panel
