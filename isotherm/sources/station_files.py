"""Parse and audit raw per-station CSV files, which may have differing headers and malformed lines.

Spark's CSV reader applies one header to all files and provides no line numbers, so the files are read
as text and parsed with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, alias_columns
from isotherm.functions.weather import null_to_zero
from isotherm.operators.selection import coerce_numeric
from isotherm.operators.skew import join_dimension
from isotherm.schema import HOURLY_MEASURES
from isotherm.session import create_local_dataframe, get_target_partitions
from isotherm.sources import storage
from isotherm.sources.tables import SCHEMAS

_LINE_END_PATTERN = r"\r?\n"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def station_file_name(station_name: ColumnLike, suffix: str = ".csv") -> Column:
    """Build a file name from the lowercased station name and ``suffix``."""
    return F.concat(F.lower(station_name), F.lit(suffix))


def read_csv_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of CSV files into a DataFrame of ``file_name`` and ``csv_text``."""
    storage.require_path(spark, directory, "folder of station files")
    pattern = storage.join_path(storage.escape_glob(directory), "*.csv")
    if not storage.glob_exists(spark, pattern):
        return create_local_dataframe(spark, [], SCHEMAS["station_files"])
    # The DataFrame readers skip zero-byte files, which the audit must include.
    files = spark.sparkContext.wholeTextFiles(
        pattern, get_target_partitions(spark)
    ).toDF(SCHEMAS["station_files"])
    return files.withColumn("file_name", F.substring_index("file_name", "/", -1))


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line into its ``line_no``, raw text, timestamp, measures and any ``problem``."""
    positions = [
        F.array_position("header", name).cast("int") - 1
        for name in ("time", *HOURLY_MEASURES)
    ]

    def get_field(index: int) -> Column:
        return F.get("cells", F.col("positions")[index])

    rejection_reason = (
        F.when(F.col("positions")[0] < 0, "no time column")
        .when(F.size("cells") != F.col("width"), "wrong number of cells")
        .when(F.col("obs_time").isNull(), "unreadable time")
    )
    return (
        _with_header(_repartition_for_parsing(files))
        .select(
            "file_name",
            "csv_text",
            F.size("header").alias("width"),
            F.array(*positions).alias("positions"),
        )
        .select(
            "file_name",
            "width",
            "positions",
            F.posexplode(F.split("csv_text", _LINE_END_PATTERN)).alias("index", "line"),
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("cells", F.split("line", ","))
        .withColumn(
            "obs_time",
            F.when(
                get_field(0).rlike(_TIMESTAMP_PATTERN),
                get_field(0).try_cast("timestamp_ntz"),
            ),
        )
        .select(
            "file_name",
            (F.col("index") + 1).cast("long").alias("line_no"),
            "line",
            rejection_reason.alias("problem"),
            "obs_time",
            *[
                get_field(index).alias(name)
                for index, name in enumerate(HOURLY_MEASURES, start=1)
            ],
        )
        .transform(coerce_numeric, HOURLY_MEASURES)
    )


def parse_expected_files(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Apply :func:`parse_lines` to the files whose names match a station."""
    expected = _expected_files(stations).select("file_name").distinct()
    return parse_lines(
        join_dimension(
            files, expected, ["file_name"], "file_name", "left_semi", bounded=True
        )
    )


def extract_station_readings(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's valid parsed lines as typed readings. Stations with the same name share a file."""
    valid_lines = lines.filter(F.col("problem").isNull())
    readings = join_dimension(
        valid_lines, _expected_files(stations), ["file_name"], spread_by="line_no"
    )
    return readings.select("station_id", "line_no", "obs_time", *HOURLY_MEASURES)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its rejection reason."""
    return lines.filter(F.col("problem").isNotNull()).select(
        "file_name", "line_no", "problem", "line"
    )


def audit_files(files: DataFrame, stations: DataFrame) -> DataFrame:
    """Report each station's file status, counts of valid, invalid and duplicate lines, and missing measures."""
    valid_time = F.when(F.col("problem").isNull(), F.col("obs_time"))
    line_counts = (
        parse_expected_files(files, stations)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("lines"),
            F.count(valid_time).alias("good"),
            F.count_distinct(valid_time).alias("times"),
        )
    )
    status = (
        F.when(F.col("header").isNull(), "missing")
        .when(F.col("lines").isNull(), "empty")
        .when(~F.array_contains("header", "time"), "no_time")
        .otherwise("ok")
    )
    audit_columns = {
        "status": status,
        "good_lines": null_to_zero("good"),
        "bad_lines": null_to_zero(F.col("lines") - F.col("good")),
        "repeated_times": null_to_zero(F.col("good") - F.col("times")),
        "absent_measures": F.array_except(
            F.lit(sorted(HOURLY_MEASURES)), F.coalesce("header", F.array())
        ),
    }
    file_stats = (
        _with_header(files).drop("csv_text").join(line_counts, "file_name", "left")
    )
    audited = join_dimension(
        _expected_files(stations),
        file_stats,
        ["file_name"],
        "station_id",
        "left",
        files.count(),
    )
    return audited.select("station_id", *alias_columns(audit_columns))


def _repartition_for_parsing(files: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Text compresses so well that a scan may produce fewer."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= cores
        else files.repartition(cores, "file_name")
    )


def _with_header(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "header", F.split(F.split("csv_text", _LINE_END_PATTERN, 2)[0], ",")
    )


def _expected_files(stations: DataFrame) -> DataFrame:
    return stations.select(
        "station_id", station_file_name("station_name").alias("file_name")
    )
