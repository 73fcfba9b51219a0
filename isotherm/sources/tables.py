"""Schemas and readers for the input tables: ``<name>.parquet`` files or directories in the input directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from isotherm.operators.dedupe import dedupe_by_arrival
from isotherm.schema import DAILY, DAILY_MEASURES, HOURLY_MEASURES
from isotherm.sources import storage


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "stations": (
        "station_id string, station_name string, lat double, lon double, elevation double, is_main boolean, "
        "west_id string, east_id string, north_id string, south_id string"
    ),
    "sites": "site_id bigint, lat double, lon double, elevation double",
    "hourly_readings": f"seq bigint, station_id string, obs_time timestamp_ntz, {double_columns_ddl(HOURLY_MEASURES)}",
    "daily_readings": f"seq bigint, station_id string, obs_date date, {double_columns_ddl(DAILY_MEASURES)}",
    "hourly_refetches": (
        "refetch_id bigint, station_id string, obs_time timestamp_ntz, fetched_at timestamp_ntz, "
        + double_columns_ddl(HOURLY_MEASURES)
    ),
    "station_files": "file_name string, csv_text string",
    "temp_forecasts": (
        "forecast_id bigint, model string, station_id string, obs_time timestamp_ntz, "
        "issued_at timestamp_ntz, prediction double"
    ),
    "rain_forecasts": "forecast_id bigint, model string, station_id string, obs_date date, probability double",
}


def resolve_table_path(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the path of an input table, or raise ``FileNotFoundError`` if it is missing."""
    return storage.require_path(
        spark, storage.join_path(input_dir, f"{name}.parquet"), f"input table {name!r}"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns. NaN would satisfy ``> 0`` and propagate through means."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, null)") for name in double_columns}
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN with null."""
    return nan_to_null(
        spark.read.schema(SCHEMAS[name]).parquet(
            resolve_table_path(spark, input_dir, name)
        )
    )


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including files added later."""
    path = resolve_table_path(spark, input_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. A glob pattern also matches a single file.
    pattern = storage.escape_glob(path.removesuffix("parquet")) + "{parquet}"
    return nan_to_null(reader.parquet(pattern))


def read_deduplicated_hourly(
    spark: SparkSession, input_dir: str, measures: Sequence[str] = HOURLY_MEASURES
) -> DataFrame:
    """Read the hourly readings, keeping the first one received for each station and timestamp."""
    return dedupe_by_arrival(read_table(spark, input_dir, "hourly_readings"), measures)


def read_deduplicated_daily(
    spark: SparkSession, input_dir: str, measures: Sequence[str] = DAILY_MEASURES
) -> DataFrame:
    """Read the daily readings, keeping the first one received for each station and date."""
    return dedupe_by_arrival(
        read_table(spark, input_dir, "daily_readings"), measures, DAILY
    )
