"""Window computations over series too large for a single task.

Each series is split into consecutive blocks. Each block is aggregated to one summary row, a window
over those summaries computes the cross-block context, and that context is joined back. Row-level
windows are then partitioned by block, which distributes them across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike
from isotherm.functions.times import date_ordinal
from isotherm.functions.weather import null_to_zero
from isotherm.schema import Timeline
from isotherm.session import get_target_partitions

BLOCK_COL = "_block"

# Distinct timestamps are at least a second apart, so a block holds at most 1.4 million of them.
BLOCK_DAYS = 16
CHUNK_ROWS = 100_000


def time_block_id(time_col: ColumnLike) -> Column:
    """Return the ID of the block containing a timestamp."""
    return F.floor(date_ordinal(time_col) / BLOCK_DAYS)


def repartition_by_block(
    df: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Repartition by ``keys`` and block. The aggregation, join and windows all reuse this shuffle."""
    # A nullable block ID would get a null filter on only one side of the join, preventing shuffle reuse.
    return df.withColumn(BLOCK_COL, null_to_zero(block)).repartition(
        get_target_partitions(df.sparkSession), *keys, BLOCK_COL
    )


def within_block_window(keys: Sequence[str], *order: ColumnLike) -> WindowSpec:
    """Return a window over the rows of one block."""
    return Window.partitionBy(*keys, BLOCK_COL).orderBy(*order)


def cross_block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the block summaries of one series."""
    return Window.partitionBy(*keys).orderBy(BLOCK_COL)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows. The ordering is kept, so it shares a pass with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def join_block_context(
    partitioned_df: DataFrame, context_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its block's context. ``context_df`` must have one row per block."""
    return partitioned_df.join(context_df.hint("shuffle_hash"), [*keys, BLOCK_COL])


def add_row_numbers(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``row_no`` (1-based, in time order) and the series' ``n_rows`` and ``last_time``."""
    keys, time_col = timeline.keys, timeline.time
    if timeline.bounded:
        return df.withColumns(
            {
                "row_no": F.row_number().over(timeline.ordered).cast("long"),
                "n_rows": F.count("*").over(unbounded_frame(timeline.ordered)),
                "last_time": F.max(time_col).over(unbounded_frame(timeline.ordered)),
            }
        )
    partitioned_df = repartition_by_block(df, keys, time_block_id(time_col))
    summary_window = cross_block_window(keys)
    context_df = (
        partitioned_df.groupBy(*keys, BLOCK_COL)
        .agg(F.count("*").alias("rows"), F.max(time_col).alias("end"))
        .select(
            *keys,
            BLOCK_COL,
            null_to_zero(F.sum("rows").over(preceding_frame(summary_window))).alias(
                "row_no"
            ),
            F.sum("rows").over(unbounded_frame(summary_window)).alias("n_rows"),
            F.max("end").over(unbounded_frame(summary_window)).alias("last_time"),
        )
    )
    row_no = F.col("row_no") + F.row_number().over(within_block_window(keys, time_col))
    return (
        join_block_context(partitioned_df, context_df, keys)
        .withColumn("row_no", row_no)
        .drop(BLOCK_COL)
    )


def sum_before(
    df: DataFrame,
    value: str,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add column ``name``: each group's running sum of ``value`` by ``order``, excluding the current row.

    ``block`` must be non-decreasing in ``order``, for example a range bucket of the first ordering column.
    """
    partitioned_df = repartition_by_block(df, keys, block)
    context_df = (
        partitioned_df.groupBy(*keys, BLOCK_COL)
        .agg(F.sum(value).alias(name))
        .withColumn(
            name,
            null_to_zero(F.sum(name).over(preceding_frame(cross_block_window(keys)))),
        )
    )
    total = F.col(name) + null_to_zero(
        F.sum(value).over(preceding_frame(within_block_window(keys, *order)))
    )
    return (
        join_block_context(partitioned_df, context_df, keys)
        .withColumn(name, total)
        .drop(BLOCK_COL)
    )


def apply_in_overlapping_chunks(
    df: DataFrame,
    timeline: Timeline,
    overlap: int,
    operator: Callable[[DataFrame, Timeline], DataFrame],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply a window operator that reads at most ``overlap`` rows in either direction to series of any length.

    Each chunk is padded with ``overlap`` rows on both sides and processed as a separate series.
    The padding is dropped afterwards, so the result matches a single window over the whole series.
    """
    index = F.col("row_no") - 1
    first_chunk = F.floor(F.greatest(index - overlap, F.lit(0)) / chunk_rows)
    last_chunk = F.floor((index + overlap) / chunk_rows)
    chunked_df = add_row_numbers(df, timeline).withColumn(
        "_chunk", F.explode(F.sequence(first_chunk, last_chunk))
    )
    result_df = operator(chunked_df, timeline.per("_chunk").on_grid(timeline.time))
    trimmed_df = result_df.filter(F.col("_chunk") == F.floor(index / chunk_rows))
    return trimmed_df.drop("_chunk", "row_no", "n_rows", "last_time")
