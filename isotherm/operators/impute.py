"""Missing value imputation. Non-null values are never modified."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.columns import alias_columns
from isotherm.functions.weather import null_to_zero
from isotherm.operators.blocks import (
    BLOCK_COL,
    cross_block_window,
    preceding_frame,
    unbounded_frame,
    within_block_window,
    repartition_by_block,
    join_block_context,
    cumulative_frame,
    time_block_id,
)
from isotherm.operators.grids import add_missing_steps
from isotherm.schema import HOURLY, Timeline


@dataclass(frozen=True)
class FillRules:
    """Imputation rules for each measure, applied in field order.

    ``zero`` and ``forward`` also cover a measure's suffixed columns, such as ``temp_west``.
    ``fallback`` maps a column to the already imputed column used to fill its nulls.
    """

    zero: Sequence[str] = ()
    forward: Sequence[str] = ()
    fallback: Mapping[str, str] = field(default_factory=dict)


def fill_constant(df: DataFrame, cols: Iterable[str], value: float = 0.0) -> DataFrame:
    """Replace nulls with a constant."""
    return df.withColumns({name: F.coalesce(name, F.lit(value)) for name in cols})


def fill_from_column(df: DataFrame, col: str, fallback_col: str) -> DataFrame:
    """Replace nulls with the value of ``fallback_col`` in the same row."""
    return df.withColumn(col, F.coalesce(col, fallback_col))


def fill_forward(
    df: DataFrame, cols: Iterable[str], timeline: Timeline = HOURLY
) -> DataFrame:
    """Forward-fill nulls within each series, with no limit on gap length. Leading nulls are not filled."""
    frame = cumulative_frame(timeline.ordered)
    return df.withColumns({name: _last_non_null(f"`{name}`", frame) for name in cols})


def fill_backward(
    df: DataFrame, cols: Iterable[str], timeline: Timeline = HOURLY
) -> DataFrame:
    """Backward-fill nulls within each series. Trailing nulls are not filled."""
    frame = cumulative_frame(timeline.whole.orderBy(F.desc(timeline.time)))
    return df.withColumns({name: _last_non_null(f"`{name}`", frame) for name in cols})


def fill_by_rules(
    df: DataFrame,
    rules: FillRules,
    timeline: Timeline = HOURLY,
    step: timedelta | None = None,
) -> DataFrame:
    """Fill nulls according to ``rules``. If ``step`` is set, also insert and fill missing steps in the same pass."""
    columns = df.columns

    def match_columns(measures: Sequence[str]) -> list[str]:
        return [
            name
            for name in columns
            if any(f"{name}_".startswith(f"{measure}_") for measure in measures)
        ]

    zero_fill_cols = match_columns(rules.zero)
    forward_fill_cols = [
        name for name in match_columns(rules.forward) if name not in zero_fill_cols
    ]
    df = fill_forward(df, forward_fill_cols, timeline)
    if step is not None:
        df = add_missing_steps(df, step, timeline, carry=forward_fill_cols)
    df = fill_constant(df, zero_fill_cols)
    for name, fallback_col in rules.fallback.items():
        if name in columns and fallback_col in columns:
            df = fill_from_column(df, name, fallback_col)
    return df


def interpolate_linear(
    df: DataFrame,
    cols: Sequence[str],
    timeline: Timeline = HOURLY,
    limit: int | None = None,
    flag_recorded: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolate nulls between the nearest non-null values, by row position rather than elapsed time.

    Leading nulls are not filled and trailing nulls are forward-filled. With ``limit``, only that many rows
    at the start of each run of nulls are filled, using the slope across the whole run. For each column in
    ``flag_recorded``, the same pass adds ``has_<column>``, which is true if the series has any non-null value.
    """
    keys = timeline.keys if timeline.bounded else (*timeline.keys, BLOCK_COL)
    desc_window, asc_window = (
        Window.partitionBy(*keys).orderBy(order(timeline.time))
        for order in (F.desc, F.asc)
    )
    if timeline.bounded:
        indexed_df = df.withColumn("_row", -F.row_number().over(desc_window))
        flags = {
            f"has_{name}": F.count(name).over(unbounded_frame(asc_window)) > 0
            for name in flag_recorded
        }
    else:
        indexed_df = _add_block_boundary_values(df, cols, timeline, flag_recorded)
        flags = {}

    def build_endpoint_columns(side: str, window: WindowSpec) -> dict[str, Column]:
        endpoints = {
            f"_{side}_{name}": _last_non_null(f"`{name}`", cumulative_frame(window))
            for name in cols
        }
        endpoints |= {
            f"_{side}_row_{name}": _last_non_null(
                _row_number_if_not_null(name), cumulative_frame(window)
            )
            for name in cols
        }
        return (
            endpoints
            if timeline.bounded
            else {
                name: F.coalesce(in_block_value, name)
                for name, in_block_value in endpoints.items()
            }
        )

    # Run the descending pass first so that rows end up in time order for downstream operations.
    # A non-null value is its own right endpoint, so drop the source columns during the sort and restore them after.
    indexed_df = (
        indexed_df.withColumns(build_endpoint_columns("right", desc_window))
        .drop(*cols)
        .sortWithinPartitions(*keys, timeline.time)
        .withColumns(
            {
                name: F.expr(f"if(`_right_row_{name}` = _row, `_right_{name}`, null)")
                for name in cols
            }
        )
        .withColumns(build_endpoint_columns("left", asc_window) | flags)
    )

    def build_interpolation_sql(name: str) -> str:
        slope = f"(`_right_{name}` - `_left_{name}`) / (`_right_row_{name}` - `_left_row_{name}`)"
        distance = f"(_row - `_left_row_{name}`)"
        estimate = f"`_left_{name}` + coalesce({slope}, 0) * {distance}"
        fill_value = (
            estimate
            if limit is None
            else f"if({distance} <= {limit}, {estimate}, null)"
        )
        return f"coalesce(`{name}`, {fill_value}) as `{name}`"

    select_exprs = [
        build_interpolation_sql(name) if name in cols else f"`{name}`"
        for name in df.columns
    ]
    return indexed_df.selectExpr(
        *select_exprs, *[f"`has_{name}`" for name in flag_recorded]
    )


def _last_non_null(value_sql: str, frame: WindowSpec) -> Column:
    """Return the last non-null value in ``frame``. To look ahead, reverse the order: a following frame takes quadratic time."""
    return F.expr(f"last({value_sql}, true)").over(frame)


def _row_number_if_not_null(name: str) -> str:
    return f"if(`{name}` is null, null, _row)"


def _add_block_boundary_values(
    df: DataFrame, cols: Sequence[str], timeline: Timeline, flag_cols: Sequence[str]
) -> DataFrame:
    """Add row numbers and the nearest non-null values before and after each row's block."""
    keys = timeline.keys
    partitioned_df = repartition_by_block(df, keys, time_block_id(timeline.time))
    partitioned_df = partitioned_df.withColumn(
        "_row", F.row_number().over(within_block_window(keys, timeline.time))
    )

    asc_window = cross_block_window(keys)
    desc_window = asc_window.orderBy(F.desc(BLOCK_COL))
    block_aggs = {"_rows": F.count("*")} | {
        f"has_{name}": F.count(name) > 0 for name in flag_cols
    }
    context_cols = {
        f"has_{name}": F.max(f"has_{name}").over(unbounded_frame(asc_window))
        for name in flag_cols
    }
    for side, agg_name, frame in (
        ("left", "max", preceding_frame(asc_window)),
        ("right", "min", preceding_frame(desc_window)),
    ):
        for name in cols:
            value_col = f"_{side}_{name}"
            row_col = f"_{side}_row_{name}"
            block_aggs[value_col] = F.expr(
                f"{agg_name}_by(`{name}`, {_row_number_if_not_null(name)})"
            )
            block_aggs[row_col] = F.expr(f"{agg_name}({_row_number_if_not_null(name)})")
            context_cols |= {
                value_col: _last_non_null(f"`{value_col}`", frame),
                row_col: _last_non_null(f"_offset + `{row_col}`", frame),
            }
    block_context_df = (
        partitioned_df.groupBy(*keys, BLOCK_COL)
        .agg(*alias_columns(block_aggs))
        .withColumn(
            "_offset", null_to_zero(F.sum("_rows").over(preceding_frame(asc_window)))
        )
        .select(*keys, BLOCK_COL, "_offset", *alias_columns(context_cols))
    )
    return join_block_context(partitioned_df, block_context_df, keys).withColumn(
        "_row", F.expr("_offset + _row")
    )
