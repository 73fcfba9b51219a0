"""Lags, differences and rolling statistics.

Offsets count rows unless a ``step`` is given. A rolling statistic is null unless its window frame is
complete and has no nulls. For unbounded series, wrap these operators in
:func:`isotherm.operators.blocks.apply_in_overlapping_chunks`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, to_column
from isotherm.functions.times import as_timestamp, as_date, shift_time
from isotherm.functions.weather import null_to_zero, threshold_flag
from isotherm.operators.blocks import preceding_frame, unbounded_frame, cumulative_frame
from isotherm.schema import HOURLY, Timeline


def shift_by_rows(
    value: ColumnLike,
    offset: int,
    timeline: Timeline = HOURLY,
    step: timedelta | None = None,
) -> Column:
    """Return the value ``offset`` rows later, or earlier if negative. With ``step``, return null across time gaps."""
    if offset == 0:
        return to_column(value)
    window = timeline.ordered
    shifted_value = F.lead(value, offset).over(window)
    if step is None:
        return shifted_value
    shifted_time = as_timestamp(F.lead(timeline.time, offset).over(window))
    return F.when(
        shifted_time == shift_time(timeline.time, offset * step), shifted_value
    )


def rolling(
    agg_func: Callable[[str], Column],
    col: str,
    start_offset: int,
    end_offset: int,
    timeline: Timeline = HOURLY,
) -> Column:
    """Aggregate ``col`` over the rows from ``start_offset`` to ``end_offset``, inclusive."""
    window = timeline.ordered.rowsBetween(start_offset, end_offset)
    return F.when(
        F.count(col).over(window) == end_offset - start_offset + 1,
        agg_func(col).over(window),
    )


def add_lags(
    df: DataFrame,
    cols: Iterable[str],
    lags: Sequence[int],
    timeline: Timeline = HOURLY,
    step: timedelta | None = None,
) -> DataFrame:
    """Add ``<col>_lag_<k>``: the value ``k`` rows earlier."""
    return df.withColumns(
        {
            f"{col}_lag_{k}": shift_by_rows(col, -k, timeline, step)
            for col in cols
            for k in lags
        }
    )


def add_leads(
    df: DataFrame, col: str, horizons: Iterable[int], timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``target_<k>``: the value ``k`` rows later."""
    return df.withColumns(
        {f"target_{k}": shift_by_rows(col, k, timeline) for k in horizons}
    )


def add_diffs(
    df: DataFrame,
    cols: Iterable[str],
    periods: Sequence[int],
    timeline: Timeline = HOURLY,
    suffix: str = "diff",
) -> DataFrame:
    """Add ``<col>_<suffix>_<k>``: the change over the last ``k`` rows."""
    return df.withColumns(
        {
            f"{col}_{suffix}_{k}": F.col(col) - shift_by_rows(col, -k, timeline)
            for col in cols
            for k in periods
        }
    )


def add_lagged_diffs(
    df: DataFrame,
    cols: Iterable[str],
    timeline: Timeline = HOURLY,
    step: timedelta | None = None,
) -> DataFrame:
    """Add ``<col>_trend``: lag 1 minus lag 2, which does not leak the current row's value."""
    return df.withColumns(
        {
            f"{col}_trend": shift_by_rows(col, -1, timeline, step)
            - shift_by_rows(col, -2, timeline, step)
            for col in cols
        }
    )


def add_rolling_stats(
    df: DataFrame,
    col: str,
    window_sizes: Iterable[int],
    timeline: Timeline = HOURLY,
    prior: bool = False,
) -> DataFrame:
    """Add the mean ``<col>_mean_<n>`` and sample standard deviation ``<col>_std_<n>`` of the last ``n`` rows.

    The window ends at the current row, or at the previous row if ``prior`` is set.
    """
    end_offset = -1 if prior else 0
    return df.withColumns(
        {
            f"{col}_{stat_name}_{n}": rolling(
                agg_func, col, end_offset - n + 1, end_offset, timeline
            )
            for n in window_sizes
            for stat_name, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
        }
    )


def rolling_mean_centered(
    df: DataFrame, col: str, n: int, timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``centred_<n>``: a centred moving average. An even window extends one row further back than forward.

    Uses a difference of cumulative sums, because these windows are wide and Spark would re-sum each one.
    """
    aggregates = {"sum": F.sum(col), "count": F.count(col)}
    running_totals = {
        f"_{name}_through": agg_expr.over(cumulative_frame(timeline.ordered))
        for name, agg_expr in aggregates.items()
    }
    running_totals |= {
        f"_{name}_before": null_to_zero(
            agg_expr.over(preceding_frame(timeline.ordered))
        )
        for name, agg_expr in aggregates.items()
    }

    def window_total(name: str) -> Column:
        return shift_by_rows(
            f"_{name}_through", (n - 1) // 2, timeline
        ) - shift_by_rows(f"_{name}_before", -(n // 2), timeline)

    mean = F.when(window_total("count") == n, window_total("sum") / n)
    return (
        df.withColumns(running_totals)
        .withColumn(f"centred_{n}", mean)
        .drop(*running_totals)
    )


def add_forward_rolling_mean(
    df: DataFrame, col: str, n: int, timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``ahead_<n>``: the mean of the next ``n`` rows."""
    return df.withColumn(f"ahead_{n}", rolling(F.avg, col, 1, n, timeline))


def add_recent_event_flags(
    df: DataFrame, col: str, window_sizes: Iterable[int], timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``<col>_in_last_<n>``: 1 if the previous ``n`` values are all non-null and have a positive sum, else 0."""
    return df.withColumns(
        {
            f"{col}_in_last_{n}": threshold_flag(rolling(F.sum, col, -n, -1, timeline))
            for n in window_sizes
        }
    )


def add_previous_date_aggregates(
    df: DataFrame, aggregates: Mapping[str, Column], timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``<name>_lag_1``: each aggregate over the previous calendar date, or null if that date has no rows.

    The first row of each date gets the previous summary via ``lag``, and ``first`` propagates it to the rest.
    All three windows share one sort, and the input is evaluated once rather than twice as in a self-join.
    """
    date_window = unbounded_frame(timeline.grouped_by("_date").orderBy(timeline.time))
    daily_summary = F.struct(
        "_date",
        *[
            agg_expr.over(date_window).alias(name)
            for name, agg_expr in aggregates.items()
        ],
    )
    is_previous_date = F.datediff("_date", "_summary._date") == 1
    return (
        df.withColumn("_date", as_date(timeline.time))
        .withColumn("_summary", daily_summary)
        .withColumn(
            "_summary",
            F.lag("_summary").over(timeline.whole.orderBy("_date", timeline.time)),
        )
        .withColumn("_summary", F.first("_summary").over(date_window))
        .withColumns(
            {
                f"{name}_lag_1": F.when(is_previous_date, F.col("_summary")[name])
                for name in aggregates
            }
        )
        .drop("_date", "_summary")
    )


def add_expanding_climatology(
    df: DataFrame,
    col: str,
    group_cols: Sequence[ColumnLike],
    timeline: Timeline = HOURLY,
) -> DataFrame:
    """Add ``climatology``: the expanding mean per series and ``group_cols``, excluding the current row."""
    history_window = preceding_frame(
        timeline.grouped_by(*group_cols).orderBy(timeline.time)
    )
    return df.withColumn("climatology", F.avg(col).over(history_window))


def add_next_event_label(
    df: DataFrame,
    col: str,
    output_col: str,
    timeline: Timeline = HOURLY,
    step: timedelta | None = None,
) -> DataFrame:
    """Add ``output_col``: 1 if the next row's value is positive, 0 if it is not, and null if it is missing."""
    return df.withColumn(
        output_col, (shift_by_rows(col, 1, timeline, step) > 0).cast("int")
    )


def add_alternating_label(
    df: DataFrame, labels: Sequence[str], output_col: str, timeline: Timeline = HOURLY
) -> DataFrame:
    """Add ``output_col``, cycling through ``labels`` by row position."""
    label_index = (F.row_number().over(timeline.ordered) - 1) % len(labels)
    return df.withColumn(output_col, F.get(F.lit(list(labels)), label_index))
