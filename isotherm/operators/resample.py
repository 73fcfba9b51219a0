"""Time series aggregation by bucket, date and half day."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns
from isotherm.functions.times import (
    PERIOD_START_HOURS,
    bucket_start,
    as_date,
    half_day_start,
    in_hour_range,
    is_daytime,
)
from isotherm.functions.weather import null_to_zero
from isotherm.operators.grids import add_missing_steps
from isotherm.schema import READINGS, Timeline

AGG_FUNCTIONS = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "sum": lambda col: null_to_zero(F.sum(col)),
}

# For each night definition: the day offsets that map the hours before 06:00 and the
# hours from 18:00 to the date they are aggregated under.
NIGHT_DAY_OFFSETS = {"following": (-1, 0), "preceding": (0, 1), "calendar": (0, 0)}


def means(cols: Iterable[str]) -> dict[str, Column]:
    """Build a mean aggregate for each column, keyed by column name."""
    return {name: F.avg(name) for name in cols}


def build_aggregates(spec: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Build aggregates named ``<col>_<statistic>``. ``std`` is the sample standard deviation; an empty sum is 0."""
    return {
        f"{col}_{stat}": AGG_FUNCTIONS[stat](col)
        for col, stats in spec.items()
        for stat in stats
    }


def bucket_endpoints(col: str, time_col: str = "obs_time") -> dict[str, Column]:
    """Build aggregates for the last value, the last non-null value, and the change from first row to last."""
    last_value = F.max_by(col, time_col)
    return {
        f"{col}_last": last_value,
        f"{col}_last_known": F.max_by(
            col, F.when(F.col(col).isNotNull(), F.col(time_col))
        ),
        f"{col}_change": last_value - F.min_by(col, time_col),
    }


def hour_band_means(
    col: str, bands: Mapping[str, tuple[int, int]], time_col: str = "obs_time"
) -> dict[str, Column]:
    """Build a mean aggregate named ``<col>_<band>`` for each hour range in ``bands``."""
    return {
        f"{col}_{name}": F.avg(F.when(in_hour_range(time_col, *band), F.col(col)))
        for name, band in bands.items()
    }


def value_at_hour(col: str, hour: int, time_col: str = "obs_time") -> Column:
    """Build an aggregate that selects the value at ``hour`` from a date's hourly rows."""
    return F.max(F.when(F.hour(time_col) == hour, F.col(col)))


def aggregate_by_date(
    df: DataFrame, aggregates: Mapping[str, Column], timeline: Timeline = READINGS
) -> DataFrame:
    """Aggregate by series and ``obs_date``, omitting dates with no rows."""
    return df.groupBy(*timeline.keys, as_date(timeline.time).alias("obs_date")).agg(
        *alias_columns(aggregates)
    )


def aggregate_by_bucket(
    df: DataFrame,
    step: timedelta,
    aggregates: Mapping[str, Column],
    timeline: Timeline = READINGS,
) -> DataFrame:
    """Aggregate by series and non-empty time bucket. Buckets are aligned to midnight and labelled by start time."""
    start = bucket_start(timeline.time, step).alias(timeline.time)
    return df.groupBy(*timeline.keys, start).agg(*alias_columns(aggregates))


def resample_agg(
    df: DataFrame,
    step: timedelta,
    aggregates: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    timeline: Timeline = READINGS,
) -> DataFrame:
    """Resample to one row per bucket in each series' time range. Empty buckets get null aggregates and zero totals."""
    totals = totals or {}
    buckets_df = aggregate_by_bucket(df, step, {**aggregates, **totals}, timeline)
    gap_filled_df = add_missing_steps(buckets_df, step, timeline.on_grid(timeline.time))
    return gap_filled_df.withColumns({name: null_to_zero(name) for name in totals})


def resample_mean(
    df: DataFrame, step: timedelta, cols: Iterable[str], timeline: Timeline = READINGS
) -> DataFrame:
    """Return the means of ``cols`` for every bucket in each series' time range."""
    return resample_agg(df, step, means(cols), timeline=timeline)


def aggregate_by_half_day(
    df: DataFrame, aggregates: Mapping[str, Column], timeline: Timeline = READINGS
) -> DataFrame:
    """Aggregate by series and non-empty day or night period, adding ``period_start`` and ``is_day``."""
    return (
        df.groupBy(*timeline.keys, half_day_start(timeline.time).alias("period_start"))
        .agg(*alias_columns(aggregates))
        .select(
            *timeline.keys,
            "period_start",
            is_daytime("period_start").cast("int").alias("is_day"),
            *aggregates,
        )
    )


def day_night_means(
    df: DataFrame,
    col: str,
    night_definitions: Mapping[str, str],
    timeline: Timeline = READINGS,
) -> DataFrame:
    """Compute the daytime mean ``<col>_day`` and one night mean per ``night_definitions`` entry for each ``obs_date``.

    ``night_definitions`` maps an output column to 'following' (the night after the date's daytime), 'preceding'
    (the night before it) or 'calendar' (the night hours at both ends of the date). Partial periods are included.
    """
    unknown_definitions = set(night_definitions.values()) - set(NIGHT_DAY_OFFSETS)
    if unknown_definitions:
        raise ValueError(
            f"a night is one of {sorted(NIGHT_DAY_OFFSETS)}, not {sorted(unknown_definitions)}"
        )
    hour = F.hour(timeline.time)
    day_part = F.col("_part")
    day_offset = F.col("_move")
    day_part_expr = F.when(hour < PERIOD_START_HOURS["day"], "early").when(
        hour < PERIOD_START_HOURS["night"], "day"
    )
    day_offsets = sorted(
        {0}.union(
            *[
                NIGHT_DAY_OFFSETS[definition]
                for definition in night_definitions.values()
            ]
        )
    )

    def mean_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_sum"))) / F.sum(
            F.when(condition, F.col("_count"))
        )

    def is_night(early_offset: int, late_offset: int) -> Column:
        return ((day_part == "early") & (day_offset == early_offset)) | (
            (day_part == "late") & (day_offset == late_offset)
        )

    aggregates = {f"{col}_day": mean_if((day_part == "day") & (day_offset == 0))}
    aggregates |= {
        name: mean_if(is_night(*NIGHT_DAY_OFFSETS[definition]))
        for name, definition in night_definitions.items()
    }
    return (
        df.groupBy(
            *timeline.keys,
            as_date(timeline.time).alias("_date"),
            day_part_expr.otherwise("late").alias("_part"),
        )
        .agg(F.sum(col).alias("_sum"), F.count(col).alias("_count"))
        .filter(F.col("_count") > 0)
        .withColumn("_move", F.explode(F.lit(day_offsets)))
        .groupBy(*timeline.keys, F.date_add("_date", day_offset).alias("obs_date"))
        .agg(*alias_columns(aggregates))
        .dropna(how="all", subset=list(aggregates))
    )
