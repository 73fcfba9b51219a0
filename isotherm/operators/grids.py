"""Build regular time grids and detect gaps and off-grid timestamps in time series."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, alias_columns
from isotherm.functions.times import (
    add_seconds,
    as_timestamp,
    epoch_seconds,
    from_epoch_seconds,
    duration_seconds,
)
from isotherm.functions.weather import null_to_zero
from isotherm.operators.blocks import (
    BLOCK_COL,
    BLOCK_DAYS,
    cross_block_window,
    unbounded_frame,
    within_block_window,
    repartition_by_block,
    join_block_context,
)
from isotherm.operators.skew import apply_with_skew_split
from isotherm.schema import DAY, HOUR, HOURLY, READINGS, Timeline

_STEPS_PER_CHUNK = 1024


def series_extent(
    df: DataFrame, timeline: Timeline = READINGS, min_rows: int | None = None
) -> DataFrame:
    """Return ``first_time``, ``last_time`` and ``n_rows`` for each series.

    If ``min_rows`` is given, an ``enough`` column flags series with at least that many rows.
    """
    extent_df = df.groupBy(*timeline.keys).agg(
        F.min(timeline.time).alias("first_time"),
        F.max(timeline.time).alias("last_time"),
        F.count("*").alias("n_rows"),
    )
    return (
        extent_df
        if min_rows is None
        else extent_df.withColumn("enough", F.col("n_rows") >= min_rows)
    )


def build_time_grid(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Build a regular grid from each series' first timestamp up to its last, in chunks of bounded size."""
    return (
        series_extent(df, timeline)
        .transform(_explode_steps, _steps_between("first_time", "last_time", step))
        .select(*timeline.keys, _time_at_step(df, "first_time", step, timeline))
    )


def build_future_grid(
    df: DataFrame, step: timedelta, periods: int, timeline: Timeline = READINGS
) -> DataFrame:
    """Build a grid of ``periods`` steps after each series' last timestamp."""
    return (
        series_extent(df, timeline)
        .withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
        .select(*timeline.keys, _time_at_step(df, "last_time", step, timeline))
    )


def add_missing_steps(
    df: DataFrame,
    step: timedelta = HOUR,
    timeline: Timeline = HOURLY,
    carry: Collection[str] = (),
) -> DataFrame:
    """Insert rows for missing steps in series that are already aligned to a grid.

    Each row is exploded into the steps up to the next row, which avoids joining against a grid.
    Inserted rows forward-fill the ``carry`` columns and are null in all other value columns.
    """
    steps_to_next = _steps_between(
        timeline.time, F.lead(timeline.time).over(timeline.ordered), step
    )

    def build_output_column(name: str) -> ColumnLike:
        if name == timeline.time:
            return _time_at_step(df, name, step, timeline)
        if name in timeline.keys or name in carry:
            return name
        return F.when(F.col("_step") == 0, F.col(name)).alias(name)

    return _explode_steps(df, null_to_zero(steps_to_next - 1)).select(
        *[build_output_column(name) for name in df.columns]
    )


def regularize(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Align deduplicated series to their grids, adding null rows for missing steps and dropping off-grid rows."""
    return build_time_grid(df, step, timeline).join(
        df.hint("merge"), timeline.columns, "left"
    )


def find_missing_times(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Return the grid timestamps that are missing from each series."""
    return (
        find_grid_mismatches(df, step, timeline)
        .filter(F.col("kind") == "missing")
        .drop("kind")
    )


def find_off_grid_times(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Return the distinct timestamps of each series that are not aligned to its grid."""
    return (
        find_grid_mismatches(df, step, timeline)
        .filter(F.col("kind") == "off_grid")
        .drop("kind")
    )


def find_grid_mismatches(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Return timestamps found only in the grid (``kind`` 'missing') or only in the series ('off_grid')."""
    step_seconds = duration_seconds(step)
    next_grid_time_sql = (
        f"previous - (previous - origin) % {step_seconds} + {step_seconds}"
    )
    # Generate steps from the next expected grid time to the current row, including the row only if it is off-grid.
    last_step_sql = f"(at - due + {step_seconds} - 1) div {step_seconds} - int((at - origin) % {step_seconds} = 0)"
    return (
        _add_previous_and_origin_times(df, timeline)
        .withColumn("due", F.expr(next_grid_time_sql))
        .filter("at > previous and at <> due")
        .transform(_explode_steps, F.expr(last_step_sql))
        .withColumn("at", F.expr(f"least(due + _step * {step_seconds}, at)"))
        .select(
            *timeline.keys,
            from_epoch_seconds("at")
            .cast(df.schema[timeline.time].dataType)
            .alias(timeline.time),
            F.expr(
                f"if((at - origin) % {step_seconds} = 0, 'missing', 'off_grid')"
            ).alias("kind"),
        )
    )


def find_gaps(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``gap_seconds`` for consecutive timestamps more than a step apart."""
    gap = F.col("at") - F.col("previous")
    gap_cols = {
        "gap_start": from_epoch_seconds("previous"),
        "gap_end": from_epoch_seconds("at"),
        "gap_seconds": gap,
    }
    return (
        _add_previous_and_origin_times(df, timeline)
        .filter(gap > duration_seconds(step))
        .select(*timeline.keys, *alias_columns(gap_cols))
    )


def gap_report(
    df: DataFrame, step: timedelta = HOUR, timeline: Timeline = READINGS
) -> DataFrame:
    """Summarize each series' time range, row and timestamp counts, missing steps, off-grid times and longest gap."""
    step_seconds = duration_seconds(step)
    gap = F.col("at") - F.col("previous")
    is_new_time = ~gap.eqNullSafe(0)
    n_times = F.count_if(is_new_time)
    n_on_grid = F.count_if(
        is_new_time & ((F.col("at") - F.col("origin")) % step_seconds == 0)
    )
    metrics = {
        "first_time": from_epoch_seconds(F.min("at")),
        "last_time": from_epoch_seconds(F.max("at")),
        "n_rows": F.sum("copies"),
        "n_times": n_times,
        "missing_steps": F.floor((F.max("at") - F.min("at")) / step_seconds)
        + 1
        - n_on_grid,
        "off_grid": n_times - n_on_grid,
        "longest_gap_seconds": null_to_zero(F.max(F.when(gap > step_seconds, gap))),
    }
    return (
        _add_previous_and_origin_times(df, timeline)
        .groupBy(*timeline.keys)
        .agg(*alias_columns(metrics))
    )


def _add_previous_and_origin_times(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each row's time (``at``), the prior row's (``previous``) and the series' first (``origin``).

    All times are in epoch seconds. ``copies`` is the number of input rows that a row represents.
    Where duplicate timestamps are not aggregated into one row, ``previous`` equals ``at``.
    """
    keys = timeline.keys

    def add_time_context(split_df: DataFrame, split_timeline: Timeline) -> DataFrame:
        if split_timeline.bounded:
            context_cols = {
                "previous": F.lag("at").over(split_timeline.ordered),
                "origin": F.min("at").over(unbounded_frame(split_timeline.ordered)),
            }
            return split_df.withColumns(context_cols | {"copies": F.lit(1)})
        block_id = null_to_zero(
            F.floor(F.col("at") / duration_seconds(BLOCK_DAYS * DAY))
        )
        partitioned_df = repartition_by_block(
            split_df.groupBy(*split_timeline.columns).agg(F.count("*").alias("copies")),
            keys,
            block_id,
        )
        block_bounds_df = split_df.groupBy(*keys, block_id.alias(BLOCK_COL)).agg(
            F.min("at").alias("start"), F.max("at").alias("end")
        )
        across_blocks = cross_block_window(keys)
        context_cols = {
            "previous": F.lag("end").over(across_blocks),
            "origin": F.min("start").over(unbounded_frame(across_blocks)),
        }
        previous_time = F.coalesce(
            F.lag("at").over(within_block_window(keys, "at")), "previous"
        )
        joined_df = join_block_context(
            partitioned_df,
            block_bounds_df.select(*keys, BLOCK_COL, *alias_columns(context_cols)),
            keys,
        )
        return joined_df.withColumn("previous", previous_time).drop(BLOCK_COL)

    return apply_with_skew_split(
        df.select(*keys, epoch_seconds(timeline.time).alias("at")),
        Timeline(keys, "at"),
        add_time_context,
    )


def _explode_steps(df: DataFrame, last: Column) -> DataFrame:
    """Explode each row into one row per ``_step`` from 0 to ``last``, inclusive.

    Steps are generated in chunks so that even a gap of centuries does not create a large array.
    """
    return (
        df.withColumn("_last", last)
        .withColumn("_run", F.expr(f"explode(sequence(0, _last, {_STEPS_PER_CHUNK}))"))
        .withColumn(
            "_step",
            F.expr(
                f"explode(sequence(_run, least(_run + {_STEPS_PER_CHUNK - 1}, _last)))"
            ),
        )
    )


def _steps_between(start: ColumnLike, end: ColumnLike, step: timedelta) -> Column:
    return F.floor(
        (as_timestamp(end) - as_timestamp(start)).cast("long") / duration_seconds(step)
    )


def _time_at_step(
    df: DataFrame, origin: str, step: timedelta, timeline: Timeline
) -> Column:
    """Return the time ``_step`` steps after ``origin``, with the name and type of the time column of ``df``."""
    time = add_seconds(origin, F.col("_step") * duration_seconds(step))
    return time.cast(df.schema[timeline.time].dataType).alias(timeline.time)
