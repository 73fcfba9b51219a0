"""Jobs that match forecast sites to weather stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.datasets.preparation import clean_daily_readings, clean_hourly_readings
from isotherm.operators import nearest
from isotherm.operators.skew import join_dimension
from isotherm.schema import DAILY
from isotherm.session import checkpoint
from isotherm.sources.archive import extract_observations
from isotherm.sources.outputs import Workspace
from isotherm.sources.tables import read_table


def nearest_stations(spark: SparkSession, input_dir: str, k: int = 4) -> DataFrame:
    """Return the ``k`` catalogued stations nearest to each site, with their great-circle distances."""
    sites = read_table(spark, input_dir, "sites")
    stations = read_table(spark, input_dir, "stations")
    return nearest.nearest_stations(sites, stations, k)


def site_history_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each site its nearest station and write the cleaned history of each distinct assigned station."""
    workspace = Workspace(spark, "site_history_extract", output_dir)
    sites, stations, hourly, daily = (
        read_table(spark, input_dir, name)
        for name in ("sites", "stations", "hourly_readings", "daily_readings")
    )
    site_stations = workspace.write(
        "site_stations", nearest.nearest_stations(sites, stations, k=1).drop("nearness")
    )
    selected_stations = checkpoint(
        stations.select("station_id", "station_name").join(
            site_stations.select("station_id").distinct(), "station_id"
        )
    )
    cleaned = {
        "hourly": clean_hourly_readings(
            extract_observations(hourly, selected_stations)
        ),
        "daily": clean_daily_readings(
            extract_observations(daily, selected_stations, timeline=DAILY)
        ),
    }
    histories = workspace.write_all(
        cleaned, sites_without_station=sites.join(site_stations, "site_id", "left_anti")
    )

    station_summary = selected_stations
    for grain, history in histories.items():
        row_counts = (
            history.groupBy("station_id")
            .count()
            .withColumnRenamed("count", f"{grain}_rows")
        )
        station_summary = station_summary.join(row_counts, "station_id", "left")
    site_summary = join_dimension(
        site_stations,
        station_summary.fillna(0),
        ["station_id"],
        "site_id",
        rows=selected_stations.count(),
    )
    return site_summary.select("site_id", *station_summary.columns)
