"""Prepare time series from raw readings, either by rule-based filling of an hourly grid or by interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns
from isotherm.functions.times import (
    calendar_parts,
    epoch_seconds,
    encode_hour_of_day,
    duration_seconds,
    encode_day_of_year,
)
from isotherm.functions.weather import spatial_gradients
from isotherm.operators.dedupe import dedupe_by_arrival, dedupe_presized_by_arrival
from isotherm.operators.impute import FillRules, fill_by_rules, interpolate_linear
from isotherm.operators.joins import (
    align_stations,
    fan_out_to_main_stations,
    build_station_links,
)
from isotherm.operators.resample import aggregate_by_date
from isotherm.operators.selection import on_the_hour, select_available, slice_time
from isotherm.operators.skew import apply_with_skew_split
from isotherm.operators.windows import shift_by_rows
from isotherm.schema import (
    DAILY,
    DAILY_MEASURES,
    HOUR,
    HOURLY,
    HOURLY_MEASURES,
    MAIN_MEASURES,
    NEIGHBOR_MEASURES,
    READINGS,
    SIDES,
    Timeline,
)

# The archive begins in 2015. Most measures are reliable from 2018, and rain from May 2022.
ARCHIVE_START = "2015-01-01"
GRID_START = "2018-01-01"
RAIN_START = "2022-05-26"

GRID_FILL_RULES = FillRules(
    zero=("prcp", "snwd", "coco"),
    forward=("temp", "rhum", "wdir", "wspd", "pres", "cldc"),
    fallback={"wpgt": "wspd"},
)

# Cleaning interpolates measures that vary smoothly and fills missing amounts with 0.
INTERPOLATED_MEASURES = ("temp", "tmin", "tmax", "pres", "wspd", "rhum")
ZERO_FILLED_MEASURES = ("prcp", "snwd", "wpgt", "cldc", "tsun")

CLEAN_PANEL_SIDES = ("west", "east", "north")
CLEAN_PANEL_MAX_GAP = 3

# Cleaning buffers a task's rows in two sorts at once, using under 0.5 KB per row in total.
CLEANING_ROWS_PER_TASK = 1_000_000


def select_hourly_readings(
    readings: DataFrame,
    start: str | None,
    measures: Sequence[str] = MAIN_MEASURES,
    compress: bool = False,
) -> DataFrame:
    """Select on-the-hour readings from ``start`` onwards, keeping the first to arrive per station and hour.

    Throughout this module, ``compress`` reduces shuffle size for jobs that use every row and column downstream.
    """
    return dedupe_by_arrival(
        on_the_hour(slice_time(readings, start)), measures, HOURLY, compress
    )


def filled_hours(
    readings: DataFrame, start: str = GRID_START, compress: bool = False
) -> DataFrame:
    """Build a continuous hourly grid per station from raw readings since ``start``, and apply the fill rules."""
    return fill_hourly_grid(select_hourly_readings(readings, start, compress=compress))


def fill_hourly_grid(hourly: DataFrame) -> DataFrame:
    """Add the hours missing from :func:`select_hourly_readings`, with ``observed`` false, and apply the fill rules."""
    flagged = hourly.select(
        *HOURLY.columns, F.lit(True).alias("observed"), *MAIN_MEASURES
    )
    return fill_by_rules(flagged, GRID_FILL_RULES, step=HOUR).fillna(False, "observed")


def fill_grid_with_audit_flags(hourly: DataFrame) -> DataFrame:
    """Fill the grid like :func:`fill_hourly_grid`, adding the audit columns that :func:`build_fill_audit` reads.

    Each reading's time gap and null bitmask are preserved through the fill, so a single pass
    produces both the filled grid and the before and after metrics.
    """
    null_mask = F.expr(
        " + ".join(
            f"if({name} is null, {1 << bit}, 0)"
            for bit, name in enumerate(MAIN_MEASURES)
        )
    )

    def add_audit_cols(df: DataFrame, stage: str) -> DataFrame:
        flagged = df.withColumns(
            {f"nulls_{stage}": null_mask, "at": epoch_seconds("obs_time")}
        )
        return flagged.withColumn(f"gap_{stage}", F.col("at") - shift_by_rows("at", -1))

    return add_audit_cols(
        fill_by_rules(add_audit_cols(hourly, "before"), GRID_FILL_RULES, step=HOUR),
        "after",
    ).drop("at")


def build_fill_audit(flagged: DataFrame) -> DataFrame:
    """Summarise gaps and null percentages per station and ``stage`` ('before', 'after').

    Expects the output of :func:`fill_grid_with_audit_flags`.
    """
    step = duration_seconds(HOUR)

    def aggregate_stage(stage: str) -> Column:
        metrics = [
            f"count(nulls_{stage}) as n_rows",
            f"coalesce(sum(gap_{stage} div {step} - 1), 0) as missing_hours",
            f"max(if(gap_{stage} > {step}, gap_{stage}, 0)) as longest_gap_seconds",
            *[
                f"100 * avg(getbit(nulls_{stage}, {bit})) as {name}_null_pct"
                for bit, name in enumerate(MAIN_MEASURES)
            ],
        ]
        return F.expr(f"struct({', '.join(metrics)}) as {stage}")

    return (
        flagged.groupBy("station_id")
        .agg(aggregate_stage("before"), aggregate_stage("after"))
        .unpivot("station_id", ["before", "after"], "stage", "findings")
        .select("station_id", "stage", "findings.*")
    )


def combined_panel(
    filled: DataFrame, stations: DataFrame, compress: bool = False
) -> DataFrame:
    """Align each main station's filled hourly rows with its four neighbours', for the measures in ``filled``."""
    main_cols, neighbour_cols = (
        select_available(filled, measures).columns
        for measures in (MAIN_MEASURES, NEIGHBOR_MEASURES)
    )
    aligned = align_stations(
        filled, stations, main_cols, neighbour_cols, SIDES, compress=compress
    )
    return aligned.withColumns(calendar_parts("obs_time"))


def add_panel_features(panel: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Add cyclical hour-of-day and day-of-year encodings, and each neighbour's temperature and pressure gradients."""
    return panel.withColumns(
        encode_hour_of_day("obs_time")
        | encode_day_of_year("obs_time")
        | spatial_gradients(sides)
    )


def clean_station_readings(
    readings: DataFrame,
    measures: Sequence[str],
    timeline: Timeline,
    rows_per_task: int = CLEANING_ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate by earliest arrival, interpolate smoothly varying measures and fill missing amounts with 0.

    No rows are added. A measure that a station never records stays null, with ``has_<measure>`` false.
    """
    interpolated_cols = [name for name in measures if name in INTERPOLATED_MEASURES]
    fill_exprs = {
        name: f"coalesce({name}, 0)" if name in ZERO_FILLED_MEASURES else name
        for name in measures
    }

    def dedupe_and_interpolate(df: DataFrame, sized_timeline: Timeline) -> DataFrame:
        deduped = dedupe_presized_by_arrival(
            df, measures, sized_timeline, backwards=True
        )
        return interpolate_linear(
            deduped, interpolated_cols, sized_timeline, flag_recorded=measures
        )

    cleaned = apply_with_skew_split(
        readings, timeline, dedupe_and_interpolate, rows_per_task
    )
    return cleaned.withColumns(
        {
            name: F.expr(f"if(has_{name}, {expr}, null)")
            for name, expr in fill_exprs.items()
        }
    )


def clean_hourly_readings(readings: DataFrame) -> DataFrame:
    """Clean the hourly archive, including off-hour readings, and add calendar columns and the hour-of-day encoding."""
    calendar = (
        calendar_parts("obs_time")
        | {"hour": F.hour("obs_time")}
        | encode_hour_of_day("obs_time")
    )
    cleaned = clean_station_readings(readings, HOURLY_MEASURES, READINGS)
    return cleaned.select(*READINGS.columns, *HOURLY_MEASURES, *alias_columns(calendar))


def clean_daily_readings(readings: DataFrame) -> DataFrame:
    """Clean the daily archive and add calendar columns."""
    cleaned = clean_station_readings(readings, DAILY_MEASURES, DAILY)
    return cleaned.select(
        *DAILY.columns, *DAILY_MEASURES, *alias_columns(calendar_parts("obs_date"))
    )


def find_unrecorded_measures(cleaned: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row for each station and ``measure`` whose values are all null."""
    counts = cleaned.groupBy("station_id").agg(
        *[F.count(name).alias(name) for name in measures]
    )
    return (
        counts.unpivot("station_id", list(measures), "measure", "n")
        .filter("n = 0")
        .drop("n")
    )


def build_clean_panel(
    hourly: DataFrame, stations: DataFrame, sides: Sequence[str] = CLEAN_PANEL_SIDES
) -> DataFrame:
    """Align main stations' hourly readings with their neighbours', interpolate short gaps and drop incomplete rows.

    A side with no readings at all keeps its null columns and is excluded from the completeness check.
    """
    flagged = hourly.withColumn("reading", F.lit(True))
    wide = align_stations(
        flagged,
        stations,
        MAIN_MEASURES,
        (*NEIGHBOR_MEASURES, "reading"),
        sides,
        by_station=True,
    )

    # Map each column to its measure and a SQL predicate for whether its station has any readings.
    sources = {name: (name, "true") for name in MAIN_MEASURES}
    sources |= {
        f"{name}_{side}": (name, f"has_reading_{side}")
        for side in sides
        for name in NEIGHBOR_MEASURES
    }
    zero_fills = {
        name: F.expr(f"if({has_data}, coalesce({name}, 0), null)")
        for name, (measure, has_data) in sources.items()
        if measure in ZERO_FILLED_MEASURES
    }
    is_complete = " and ".join(
        f"({name} is not null or not {has_data})"
        for name, (_, has_data) in sources.items()
    )
    flag_cols = [f"reading_{side}" for side in sides]
    interpolated = interpolate_linear(
        wide, list(sources), limit=CLEAN_PANEL_MAX_GAP, flag_recorded=flag_cols
    )
    return (
        interpolated.withColumns(zero_fills)
        .filter(is_complete)
        .select(*HOURLY.columns, *sources)
    )


def compute_panel_coverage(
    readings: DataFrame, stations: DataFrame, sides: Sequence[str] = CLEAN_PANEL_SIDES
) -> DataFrame:
    """Count the hours (``n_hours``) in which each main station or any of its neighbours has a reading.

    Expects raw on-the-hour readings. Each date's hours are stored as a bitmask, so no deduplication is needed.
    """
    hour_masks = aggregate_by_date(
        readings, {"hours": F.expr("bit_or(shiftleft(1, hour(obs_time)))")}
    )
    return (
        fan_out_to_main_stations(
            hour_masks, build_station_links(stations, sides), "obs_date"
        )
        .groupBy(*DAILY.columns)
        .agg(F.bit_count(F.bit_or("hours")).alias("n_hours"))
        .groupBy("station_id")
        .agg(F.sum("n_hours").alias("n_hours"))
    )


def find_stations_without_readings(
    readings: DataFrame, stations: DataFrame, sides: Sequence[str] = CLEAN_PANEL_SIDES
) -> DataFrame:
    """Return the main stations and neighbours that have no rows in ``readings``."""
    panel_stations = (
        build_station_links(stations, sides).select("station_id").distinct()
    )
    return panel_stations.join(
        readings.select("station_id").distinct(), "station_id", "left_anti"
    )
