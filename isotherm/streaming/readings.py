"""Incremental views over the stream of hourly readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns
from isotherm.functions.times import (
    PERIOD_HOURS,
    add_seconds,
    as_date,
    half_day_start,
    duration_seconds,
)
from isotherm.functions.weather import spatial_gradients
from isotherm.operators.joins import (
    align_stations,
    fan_out_to_main_stations,
    filter_to_referenced_rows,
    build_station_links,
)
from isotherm.operators.pieces import repartition_series
from isotherm.operators.resample import aggregate_by_half_day, means, build_aggregates
from isotherm.operators.selection import on_the_hour
from isotherm.operators.skew import join_dimension
from isotherm.operators.windows import add_rolling_stats, shift_by_rows
from isotherm.schema import HALF_DAILY, HOUR, HOURLY, SIDES
from isotherm.streaming.views import IncrementalView

ROLLING_HOURS = 6


class HalfDayMeans(IncrementalView):
    """Per-station means and total precipitation for each day and night period, including incomplete ones."""

    timeline = HALF_DAILY
    measures = ("temp", "pres", "rhum", "wspd", "cldc", "prcp")
    reach = PERIOD_HOURS * HOUR

    def compute(self, readings: DataFrame) -> DataFrame:
        mean_cols = [name for name in self.measures if name != "prcp"]
        return aggregate_by_half_day(
            readings,
            {"n_readings": F.count("*")}
            | means(mean_cols)
            | build_aggregates({"prcp": ["sum"]}),
        )

    def affected_by(self, changed_keys: DataFrame) -> DataFrame:
        return changed_keys.select(
            "station_id", half_day_start("obs_time").alias("period_start")
        ).distinct()

    def inputs_of(self, result_keys: DataFrame, readings: DataFrame) -> DataFrame:
        with_period = readings.withColumn("period_start", half_day_start("obs_time"))
        return filter_to_referenced_rows(with_period, result_keys, HALF_DAILY).drop(
            "period_start"
        )


class RollingStats(IncrementalView):
    """Rolling mean and standard deviation of temperature over six-hour windows with no missing hours."""

    timeline = HOURLY
    measures = ("temp",)
    reach = (ROLLING_HOURS - 1) * HOUR

    def relevant(self, readings: DataFrame) -> DataFrame:
        return on_the_hour(readings)

    def arranged(self, readings: DataFrame) -> DataFrame:
        return repartition_series(readings, HOURLY.keys, readings.count())

    def compute(self, readings: DataFrame) -> DataFrame:
        return (
            add_rolling_stats(readings, "temp", [ROLLING_HOURS])
            .withColumn("oldest", shift_by_rows("temp", 1 - ROLLING_HOURS, step=HOUR))
            .dropna()
            .select(
                *HOURLY.columns,
                f"temp_mean_{ROLLING_HOURS}",
                f"temp_std_{ROLLING_HOURS}",
            )
        )

    def affected_by(self, changed_keys: DataFrame) -> DataFrame:
        return _expand_hour_offsets(changed_keys, 0, ROLLING_HOURS - 1)

    def inputs_of(self, result_keys: DataFrame, readings: DataFrame) -> DataFrame:
        return filter_to_referenced_rows(
            readings, _expand_hour_offsets(result_keys, 1 - ROLLING_HOURS, 0)
        )


class CompleteHours(IncrementalView):
    """Hourly readings and gradients per main station, emitted once it and all its neighbours have reported."""

    timeline = HOURLY
    measures = ("temp", "pres")
    reach = timedelta()

    def __init__(self, stations: DataFrame):
        self.stations = stations
        self.links = build_station_links(stations, SIDES)

    def relevant(self, readings: DataFrame) -> DataFrame:
        return on_the_hour(readings)

    def compute(self, readings: DataFrame) -> DataFrame:
        # Dates are independent, so one shuffle by date co-locates the stations. Each has at most 24 rows per date.
        partitioned = readings.dropna().repartition(as_date("obs_time"))
        aligned = align_stations(
            partitioned, self.stations, self.measures, self.measures, SIDES
        )
        main_stations = self.stations.filter("is_main").select(
            "station_id", *[f"{side}_id" for side in SIDES]
        )
        return (
            join_dimension(
                aligned, main_stations, ["station_id"], "obs_time", bounded=True
            )
            .filter(
                " and ".join(
                    f"({side}_id is null or temp_{side} is not null)" for side in SIDES
                )
            )
            .filter("temp is not null")
            .select(
                *HOURLY.columns,
                *self.measures,
                *alias_columns(spatial_gradients(SIDES)),
            )
        )

    def affected_by(self, changed_keys: DataFrame) -> DataFrame:
        return (
            fan_out_to_main_stations(changed_keys, self.links)
            .select(*HOURLY.columns)
            .distinct()
        )

    def inputs_of(self, result_keys: DataFrame, readings: DataFrame) -> DataFrame:
        main_keys = result_keys.withColumnRenamed("station_id", "main_id")
        input_keys = join_dimension(
            main_keys, self.links, ["main_id"], "obs_time", bounded=True
        )
        return filter_to_referenced_rows(readings, input_keys)


def _expand_hour_offsets(
    keys: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    shifted_time = add_seconds(
        "obs_time", F.col("hours") * duration_seconds(HOUR)
    ).alias("obs_time")
    exploded = keys.withColumn(
        "hours", F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset)))
    )
    return exploded.select("station_id", shifted_time).distinct()
