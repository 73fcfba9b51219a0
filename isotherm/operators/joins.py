"""Joins across stations, time grains, profiles and forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, stack_cases
from isotherm.functions.times import (
    PERIOD_START_HOURS,
    as_timestamp,
    as_date,
    date_ordinal,
    is_daytime,
    snapshot_cutoff,
)
from isotherm.functions.weather import null_to_zero
from isotherm.operators.blocks import cumulative_frame
from isotherm.operators.grids import add_missing_steps, series_extent
from isotherm.operators.pieces import unpack_column, pack_series
from isotherm.operators.resample import aggregate_by_date
from isotherm.operators.skew import join_dimension
from isotherm.schema import DAILY, DAY, HOURLY, READINGS, Timeline
from isotherm.session import checkpoint, get_target_partitions

MAIN_SIDE = "main"

# If a station is linked to more main stations than this, repartition before the fan-out to avoid skew.
MAX_MAINS_PER_STATION = 32

# Windows over a panel buffer several wide copies of each hourly row, so keep few main stations per task.
_MAINS_PER_TASK = 2
_MAX_PANEL_PARTITIONS = 50_000

# Packed series are aligned in spans of this many days, with each task sized for this many main stations' spans.
_SPAN_DAYS = 1024
_COMPRESSED_MAINS_PER_TASK = 16


def build_station_links(stations_df: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Map each ``main_id`` and ``side`` to its source ``station_id``. Each main station also links to itself."""
    id_cols_by_side = {MAIN_SIDE: {"station_id": "station_id"}} | {
        side: {"station_id": f"{side}_id"} for side in sides
    }
    return (
        stations_df.filter("is_main")
        .select(
            F.col("station_id").alias("main_id"), stack_cases("side", id_cols_by_side)
        )
        .filter(F.col("station_id").isNotNull())
    )


def fan_out_to_main_stations(
    df: DataFrame, links_df: DataFrame, time_col: str = "obs_time"
) -> DataFrame:
    """Replicate each station's rows to every linked main station, replacing ``station_id`` with the main station's id."""
    linked_df = join_dimension(
        df, links_df, ["station_id"], spread_by=time_col, bounded=True
    )
    return linked_df.withColumn("station_id", F.col("main_id")).drop("main_id")


def align_stations(
    hourly_df: DataFrame,
    stations_df: DataFrame,
    main_cols: Sequence[str],
    neighbor_cols: Sequence[str],
    sides: Sequence[str],
    by_station: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Return one row per main station and hour at which it or a neighbour has a row, with ``<col>_<side>`` for neighbours.

    This replaces one outer join per side. To keep shuffles small, hourly rows are collected into one row per
    date, with arrays of offsets from midnight and of each column the main station needs. If any station is
    a neighbour of many, daily rows are repartitioned before the fan-out to avoid skew. With ``by_station``,
    the result is partitioned for per-series windows. For a panel that is written out in full, ``compress``
    reduces the shuffle size further by packing the rows with :mod:`isotherm.operators.pieces` instead.
    """
    if by_station and compress:
        raise ValueError("a panel of compressed hours can't be partitioned by station")
    cols = list(dict.fromkeys([*main_cols, *neighbor_cols]))
    links_df = build_station_links(stations_df, sides)
    link_counts_df = links_df.groupBy("station_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("side") == MAIN_SIDE).alias("own")
    )
    max_fan_out, n_mains = link_counts_df.agg(
        null_to_zero(F.max("n")), null_to_zero(F.sum("own"))
    ).first()
    column_sources = {col: (MAIN_SIDE, col) for col in main_cols}
    column_sources |= {
        f"{col}_{side}": (side, col) for side in sides for col in neighbor_cols
    }
    if compress:
        return _align_packed_series(
            hourly_df.select(*HOURLY.columns, *cols),
            links_df,
            column_sources,
            max_fan_out,
            n_mains,
        )
    hour_struct = F.struct(
        (F.col("obs_time") - as_timestamp(as_date("obs_time"))).alias("_clock"), *cols
    )
    daily_df = aggregate_by_date(hourly_df, {"hours": F.collect_list(hour_struct)})
    linked_df = fan_out_to_main_stations(
        (
            daily_df.repartition(*DAILY.columns)
            if max_fan_out > MAX_MAINS_PER_STATION
            else daily_df
        ),
        links_df,
        "obs_date",
    )
    is_main = F.col("side") == MAIN_SIDE
    is_required = {
        col: F.when(is_main, col in main_cols).otherwise(col in neighbor_cols)
        for col in cols
    }
    array_cols = [
        F.when(is_required[col], F.col("hours")[col]).alias(col) for col in cols
    ]
    linked_df = linked_df.withColumn(
        "hours", F.struct(F.col("hours._clock").alias("_clock"), *array_cols)
    )
    if by_station:
        n_partitions = min(n_mains // _MAINS_PER_TASK, _MAX_PANEL_PARTITIONS)
        linked_df = linked_df.repartition(
            max(n_partitions, get_target_partitions(hourly_df.sparkSession)),
            "station_id",
        )

    all_sides = (MAIN_SIDE, *sides)
    all_times_sql = ", ".join(f"coalesce({side}_times, array())" for side in all_sides)
    return (
        linked_df.groupBy(*DAILY.columns)
        .agg(
            *[
                F.expr(f"first(if(side = '{side}', hours, null), true) as {side}")
                for side in all_sides
            ]
        )
        .selectExpr(
            *DAILY.columns,
            *[f"{side}._clock as {side}_times" for side in all_sides],
            *[
                f"{side}.`{col}` as `{name}`"
                for name, (side, col) in column_sources.items()
            ],
        )
        .selectExpr(
            "*",
            f"explode(sort_array(array_distinct(concat({all_times_sql})))) as _clock",
        )
        .selectExpr(
            "*",
            *[
                f"int(array_position({side}_times, _clock)) - 1 as {side}_place"
                for side in all_sides
            ],
        )
        .selectExpr(
            "station_id",
            "cast(obs_date as timestamp_ntz) + _clock as obs_time",
            *[
                f"get(`{name}`, {side}_place) as `{name}`"
                for name, (side, _) in column_sources.items()
            ],
        )
    )


def join_target(
    features_df: DataFrame,
    target_df: DataFrame,
    timeline: Timeline = DAILY,
    drop_nulls: bool = False,
) -> DataFrame:
    """Inner-join features to the target on series keys and time."""
    joined_df = features_df.join(target_df.hint("merge"), timeline.columns)
    return joined_df.dropna() if drop_nulls else joined_df


def join_daily(
    hourly_df: DataFrame,
    daily_df: DataFrame,
    lag_days: int = 0,
    timeline: Timeline = HOURLY,
) -> DataFrame:
    """Left-join each hourly row to the ``daily_df`` rows whose ``obs_date`` is its date minus ``lag_days``.

    For bounded series, daily rows are collected into one array indexed by day offset. The join then uses
    only the series keys, so hourly rows already partitioned by a window aren't shuffled again.
    """
    keys = list(timeline.keys)
    lookup_date = F.date_sub(as_date(timeline.time), lag_days)
    if not timeline.bounded:
        return (
            hourly_df.withColumn("obs_date", lookup_date)
            .join(daily_df, [*keys, "obs_date"], "left")
            .drop("obs_date")
        )
    daily_timeline = timeline.on_grid("obs_date")
    daily_arrays_df = (
        daily_df.dropna(subset="obs_date")
        .repartition(*keys)
        .groupBy(*daily_timeline.columns)
        .agg(
            F.collect_list(
                F.struct(*daily_df.drop(*daily_timeline.columns).columns)
            ).alias("_rows")
        )
        .transform(add_missing_steps, DAY, daily_timeline)
        .groupBy(*keys)
        .agg(
            F.min("obs_date").alias("_first"),
            F.expr("sort_array(collect_list(struct(obs_date, _rows))) as _dates"),
        )
    )
    matched_row = F.explode_outer(
        F.get("_dates", F.datediff(lookup_date, "_first"))["_rows"]
    )
    joined_df = hourly_df.join(daily_arrays_df.hint("merge"), keys, "left").withColumn(
        "_day", matched_row
    )
    return joined_df.select(*keys, *hourly_df.drop(*keys, "obs_date").columns, "_day.*")


def lookup_profile(
    df: DataFrame,
    profile_df: DataFrame,
    key_exprs: Mapping[str, Column],
    timeline: Timeline = HOURLY,
    default: float | None = None,
) -> DataFrame:
    """Left-join each series' profile values. ``key_exprs`` derives the profile's join keys from each row."""
    join_keys = {f"_{name}": expr for name, expr in key_exprs.items()}
    value_cols = [
        name for name in profile_df.columns if name not in (*timeline.keys, *key_exprs)
    ]
    lookup_df = profile_df.withColumnsRenamed({name: f"_{name}" for name in key_exprs})
    joined_df = (
        df.withColumns(join_keys)
        .join(lookup_df, [*timeline.keys, *join_keys], "left")
        .drop(*join_keys)
    )
    return joined_df if default is None else joined_df.fillna(default, value_cols)


def month_hour_keys_ahead(time_col: str, hours: ColumnLike | int) -> dict[str, Column]:
    """Return the month-by-hour profile join keys for ``hours`` later. The hour wraps; the month is not advanced."""
    return {
        "month": F.month(as_date(time_col)),
        "hour": F.pmod(F.hour(time_col) + hours, 24),
    }


def lookup_profile_ahead(
    df: DataFrame, profile_df: DataFrame, hours: int, timeline: Timeline = HOURLY
) -> DataFrame:
    """Add the values of each series' month-by-hour profile for ``hours`` later in the day."""
    return lookup_profile(
        df, profile_df, month_hour_keys_ahead(timeline.time, hours), timeline
    )


def join_snapshot(
    df: DataFrame, cols: Sequence[str], lead_hours: int = 3, timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``cutoff_time`` and ``<col>_snap`` columns with the values at exactly that time.

    This as-of join avoids a self-join by forward-filling the latest day and night cutoff rows.
    """
    time = F.col(timeline.time)

    def get_latest_snapshot(period: str) -> Column:
        is_cutoff = F.hour(time) == (PERIOD_START_HOURS[period] - lead_hours) % 24
        return F.last(F.when(is_cutoff, F.struct(time, *cols)), ignorenulls=True).over(
            cumulative_frame(timeline.ordered)
        )

    snapshot = F.when(is_daytime(time), get_latest_snapshot("day")).otherwise(
        get_latest_snapshot("night")
    )
    matches_cutoff = F.col("_snapshot")[timeline.time] == F.col("cutoff_time")
    return (
        df.withColumn("_snapshot", snapshot)
        .withColumn("cutoff_time", snapshot_cutoff(time, lead_hours))
        .withColumns(
            {
                f"{col}_snap": F.when(matches_cutoff, F.col("_snapshot")[col])
                for col in cols
            }
        )
        .drop("_snapshot")
    )


def filter_to_referenced_rows(
    df: DataFrame, reference_df: DataFrame, timeline: Timeline = HOURLY
) -> DataFrame:
    """Keep rows whose series keys and time appear in ``reference_df``."""
    return df.join(
        reference_df.select(*timeline.columns).distinct(), timeline.columns, "left_semi"
    )


def filter_to_time_spans(
    df: DataFrame, reference_df: DataFrame, timeline: Timeline = READINGS
) -> DataFrame:
    """Keep rows within their series' time range in ``reference_df``, which avoids shuffling most of an archive."""
    spans_df = checkpoint(series_extent(reference_df, timeline))
    joined_df = join_dimension(df, spans_df, timeline.keys, timeline.time)
    return joined_df.filter(
        F.col(timeline.time).between(F.col("first_time"), F.col("last_time"))
    ).select(*df.columns)


def align_forecast(
    actual_df: DataFrame, predicted_df: DataFrame, timeline: Timeline
) -> DataFrame:
    """Inner-join forecasts to observations on series keys and time, dropping rows with nulls."""
    return predicted_df.dropna().join(actual_df.dropna(), timeline.columns)


def _align_packed_series(
    hourly_df: DataFrame,
    links_df: DataFrame,
    column_sources: Mapping[str, tuple[str, str]],
    max_fan_out: int,
    n_mains: int,
) -> DataFrame:
    """Build the panel with one shuffle of packed rows. ``column_sources`` maps each output column to a (side, column) pair."""

    def align_group(group: pa.Table) -> pa.Table:
        sides = {
            *group["side"].unique().to_pylist(),
            *(side for side, _ in column_sources.values()),
        }
        tables_by_side = {
            side: group.filter(pc.equal(group["side"], side)) for side in sides
        }
        times_by_side = {
            side: unpack_column(table, "obs_time").combine_chunks()
            for side, table in tables_by_side.items()
        }
        times = pa.concat_arrays(times_by_side.values()).unique().sort()
        indices_by_side = {
            side: pc.index_in(times, side_times, skip_nulls=True)
            for side, side_times in times_by_side.items()
        }
        values = {
            name: unpack_column(tables_by_side[side], col).take(indices_by_side[side])
            for name, (side, col) in column_sources.items()
        }
        return pa.table(
            {
                "station_id": pa.repeat(group["station_id"][0], len(times)),
                "obs_time": times,
            }
            | values
        )

    keys = ["station_id", "_span"]
    packed_df = pack_series(
        hourly_df.withColumn("_span", F.floor(date_ordinal("obs_time") / _SPAN_DAYS)),
        keys,
    )
    linked_df = fan_out_to_main_stations(
        (
            packed_df.repartition(*keys)
            if max_fan_out > MAX_MAINS_PER_STATION
            else packed_df
        ),
        links_df,
        "_span",
    )
    sides_by_col = {
        col: [side for side, source_col in column_sources.values() if source_col == col]
        for _, col in column_sources.values()
    }
    linked_df = linked_df.withColumns(
        {
            col: F.when(F.col("side").isin(sides), F.col(col))
            for col, sides in sides_by_col.items()
        }
    )
    n_partitions = max(
        n_mains // _COMPRESSED_MAINS_PER_TASK,
        hourly_df.sparkSession.sparkContext.defaultParallelism,
    )
    schema_df = hourly_df.select(
        *HOURLY.columns,
        *[F.col(col).alias(name) for name, (_, col) in column_sources.items()],
    )
    return (
        linked_df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(align_group, schema_df.schema.toNullable())
    )
