"""Ingestion and export jobs for the readings archives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.datasets.preparation import select_hourly_readings
from isotherm.functions.columns import alias_columns
from isotherm.functions.times import as_timestamp
from isotherm.operators.dedupe import dedupe_with_version_counts
from isotherm.operators.joins import build_station_links
from isotherm.operators.selection import (
    drop_empty_columns,
    filter_hours,
    union_with_label,
    snapshot_at_hour,
)
from isotherm.schema import (
    DAILY,
    DAILY_MEASURES,
    HOURLY_MEASURES,
    READINGS,
    SIDES,
    Timeline,
)
from isotherm.session import checkpoint, run_concurrently
from isotherm.sources import station_files
from isotherm.sources.archive import (
    extract_observations,
    read_series_csv,
    write_by_station,
)
from isotherm.sources.keyed_table import KeyedTable
from isotherm.sources.outputs import Workspace, materialize, write_series
from isotherm.sources.refetches import upsert_refetches, initialize_archive
from isotherm.sources.tables import double_columns_ddl, read_table


class _ExportSpec(NamedTuple):
    """Export settings for the hourly or daily archive."""

    table: str
    timeline: Timeline
    measures: Sequence[str]
    time_type: str
    file_ending: str


_EXPORT_SPECS = {
    "hourly": _ExportSpec(
        "hourly_readings", READINGS, HOURLY_MEASURES, "timestamp_ntz", ".csv"
    ),
    "daily": _ExportSpec("daily_readings", DAILY, DAILY_MEASURES, "date", "_daily.csv"),
}


def first_hourly_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate readings by station and time, keeping the first arrival and counting the versions received."""
    return dedupe_with_version_counts(
        read_table(spark, input_dir, "hourly_readings"), HOURLY_MEASURES
    )


def export_station_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: str | date = "2015-01-01 00:00",
    end: str | date = "2025-12-31 00:00",
) -> DataFrame:
    """Export per-station CSVs: hourly for main stations and their neighbours, daily for main stations only.

    Files are written to ``<grain>/station_id=<id>/`` because station names may not be unique. The result,
    also written as ``manifest``, lists each export's file name and statistics from reading the CSV back.
    """
    workspace = Workspace(spark, "export_station_archive", output_dir)
    stations_df = read_table(spark, input_dir, "stations")
    stations_by_grain = {
        "hourly": stations_df.join(
            build_station_links(stations_df, SIDES).select("station_id").distinct(),
            "station_id",
        ),
        "daily": stations_df.filter("is_main"),
    }

    def export_grain(grain: str) -> DataFrame:
        spec = _EXPORT_SPECS[grain]
        archive_df = read_table(spark, input_dir, spec.table)
        observations_df = extract_observations(
            archive_df, stations_by_grain[grain], start, end, spec.timeline
        )
        write_by_station(
            observations_df, workspace.path(grain), spec.measures, spec.timeline
        )
        return checkpoint(
            _manifest(stations_by_grain[grain], workspace.path(grain), spec)
        )

    manifest_df = union_with_label(
        run_concurrently(
            spark, {grain: partial(export_grain, grain) for grain in _EXPORT_SPECS}
        ),
        "grain",
    )
    return workspace.write(
        "manifest",
        manifest_df.select("station_id", *manifest_df.drop("station_id").columns),
    )


def noon_bulletin(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, hour: int = 12
) -> DataFrame:
    """Export each station's daily reading at ``hour`` as CSV, dropping measures that are all null at that hour.

    Returns the exported values in long format, with one row per non-null value.
    """
    readings_df = filter_hours(
        read_table(spark, input_dir, "hourly_readings"), hour, hour
    )
    snapshot_df = materialize(
        snapshot_at_hour(
            select_hourly_readings(readings_df, None, HOURLY_MEASURES), hour
        )
    )
    populated_cols = drop_empty_columns(snapshot_df.select(*HOURLY_MEASURES)).columns
    path = Workspace(spark, "noon_bulletin", output_dir).path("csv")
    write_series(snapshot_df.select(*DAILY.columns, *populated_cols), path, "csv")
    return snapshot_df.unpivot(
        DAILY.columns, list(HOURLY_MEASURES), "measure", "value"
    ).dropna()


def load_station_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load the downloaded station CSVs into one typed table and quarantine invalid lines.

    Files are read from ``csv_folder`` if given, otherwise from the ``station_files`` table.
    """
    files_df = _read_station_files(spark, input_dir, csv_folder)
    stations_df = read_table(spark, input_dir, "stations")
    parsed_lines_df = materialize(
        station_files.parse_expected_files(files_df, stations_df)
    )
    return Workspace(spark, "load_station_files", output_dir).write(
        "readings",
        station_files.extract_station_readings(parsed_lines_df, stations_df),
        rejected_lines=station_files.get_rejected_lines(parsed_lines_df),
    )


def station_file_audit(
    spark: SparkSession, input_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Report whether each station's downloaded file is usable, along with any data quality issues."""
    files_df = _read_station_files(spark, input_dir, csv_folder)
    return station_files.audit_files(files_df, read_table(spark, input_dir, "stations"))


def merge_refetches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert refetched readings into a stored copy of the hourly archive, creating it on the first run."""
    refetches_df = read_table(spark, input_dir, "hourly_refetches")
    archive = KeyedTable(
        spark, Workspace(spark, "merge_refetches", output_dir).path("archive"), READINGS
    )
    initialize_archive(archive, read_table(spark, input_dir, "hourly_readings"))
    upsert_refetches(archive, refetches_df)
    return archive.read().select(*READINGS.columns, "fetched_at", *HOURLY_MEASURES)


def _manifest(stations: DataFrame, export_dir: str, spec: _ExportSpec) -> DataFrame:
    """Build a manifest with each station's file name and statistics from reading its exported CSV back."""
    schema = (
        f"time {spec.time_type}, {double_columns_ddl(spec.measures)}, station_id string"
    )
    aggregates = {
        "n_rows": F.count("*"),
        "first_time": as_timestamp(F.min("time")),
        "last_time": as_timestamp(F.max("time")),
        "temp_mean": F.avg("temp"),
    }
    stats_df = (
        read_series_csv(stations.sparkSession, export_dir, schema)
        .groupBy("station_id")
        .agg(*alias_columns(aggregates))
    )
    file_name = station_files.station_file_name(
        F.coalesce("station_name", "station_id"), spec.file_ending
    )
    files_df = stations.select("station_id", file_name.alias("file_name"))
    return files_df.join(stats_df, "station_id", "left").fillna(0, "n_rows")


def _read_station_files(
    spark: SparkSession, input_dir: str, csv_folder: str | None
) -> DataFrame:
    if csv_folder is None:
        return read_table(spark, input_dir, "station_files")
    return station_files.read_csv_files(spark, csv_folder)
