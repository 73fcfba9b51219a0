"""Row filtering and column selection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from isotherm.functions.columns import ColumnLike, to_column
from isotherm.functions.times import (
    bucket_start,
    as_date,
    in_hour_range,
    timestamp_literal,
    shift_time,
)
from isotherm.operators.skew import apply_with_skew_split
from isotherm.schema import DAY, HOUR, HOURLY, READINGS, Timeline
from isotherm.session import get_target_partitions

# A decimal number with an optional sign and exponent.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def select_available(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Select the requested columns in order, skipping any that are missing."""
    existing_cols = set(df.columns)
    return df.select(*[name for name in cols if name in existing_cols])


def rename_measures(
    df: DataFrame,
    cols: Iterable[str] = (),
    suffix: str = "",
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append ``suffix`` to ``cols``, and rename other columns using ``mapping``."""
    return df.withColumnsRenamed(
        {name: name + suffix for name in cols} | dict(mapping or {})
    )


def select_features(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Select all numeric columns except those in ``exclude``."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.select(*numeric_cols).drop(*exclude)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop all-null columns. Runs one aggregation to find them."""
    non_null_counts = df.agg(
        *[F.count(name).alias(name) for name in df.columns]
    ).first()
    return df.drop(*[name for name in df.columns if non_null_counts[name] == 0])


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim ``cols`` and cast them to double. Values that are not finite decimal numbers become null."""

    def parse_double(name: str) -> Column:
        text = F.trim(F.col(name).cast("string"))
        value = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    return df.withColumns({name: parse_double(name) for name in cols})


def slice_time(
    df: DataFrame,
    start: str | date | None = None,
    end: str | date | None = None,
    time: str = "obs_time",
) -> DataFrame:
    """Filter to rows from ``start`` to ``end``, inclusive. A date-only ``end`` includes that entire day."""
    if start is not None:
        df = df.filter(F.col(time) >= timestamp_literal(start))
    if end is not None and ":" in str(end):
        df = df.filter(F.col(time) <= timestamp_literal(end))
    elif end is not None:
        df = df.filter(F.col(time) < shift_time(timestamp_literal(end), DAY))
    return df


def on_the_hour(df: DataFrame, time: str = "obs_time") -> DataFrame:
    """Filter to rows whose timestamp falls exactly on the hour."""
    return (
        df.withColumn("_hour", bucket_start(time, HOUR))
        .filter(F.col("_hour") == F.col(time))
        .drop("_hour")
    )


def filter_hours(
    df: DataFrame, start_hour: int, end_hour: int, time: str = "obs_time"
) -> DataFrame:
    """Filter to hours from ``start_hour`` to ``end_hour``, wrapping past midnight if ``start_hour > end_hour``."""
    return df.filter(in_hour_range(time, start_hour, end_hour))


def filter_months(
    df: DataFrame, months: Iterable[int], time: str = "obs_time"
) -> DataFrame:
    """Filter to the given months of every year."""
    return df.filter(F.month(as_date(time)).isin(*months))


def snapshot_at_hour(
    df: DataFrame, hour: int, timeline: Timeline = HOURLY
) -> DataFrame:
    """Return each date's row at ``hour``, replacing the time column with ``obs_date``."""
    value_cols = [name for name in df.columns if name not in timeline.columns]
    snapshot_df = filter_hours(df, hour, hour, timeline.time)
    return snapshot_df.select(
        *timeline.keys, as_date(timeline.time).alias("obs_date"), *value_cols
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows containing a null, checking only the ``subset`` columns if given."""
    return df.dropna(subset=subset)


def sort_by_time(
    df: DataFrame, timeline: Timeline = READINGS, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort each series by time for output, in one partition or, if skewed, across consecutive range partitions."""
    sort_cols = [*timeline.columns, *tiebreak_cols]

    def repartition_subset(
        subset_df: DataFrame, subset_timeline: Timeline
    ) -> DataFrame:
        if subset_timeline.bounded:
            return subset_df.repartition(*subset_timeline.keys)
        return subset_df.repartitionByRange(
            get_target_partitions(subset_df.sparkSession), *sort_cols
        )

    return apply_with_skew_split(df, timeline, repartition_subset).sortWithinPartitions(
        *sort_cols
    )


def head_tail(
    df: DataFrame, n: int, timeline: Timeline = HOURLY, from_end: bool = False
) -> DataFrame:
    """Return the first or last ``n`` rows of each series, numbered from that end in ``place``."""
    time_col = F.col(timeline.time)
    return _first_n_per_group(
        df, timeline.keys, [time_col.desc() if from_end else time_col.asc()], n
    )


def top_k(
    df: DataFrame,
    score: ColumnLike,
    k: int,
    tiebreak_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` rows by score, ranked in ``place``. Ties sort by ascending ``tiebreak_col``."""
    return _first_n_per_group(
        df, group_cols, [to_column(score).desc(), F.col(tiebreak_col).asc()], k
    )


def common_times(a: DataFrame, b: DataFrame, timeline: Timeline = HOURLY) -> DataFrame:
    """Return the distinct (series key, time) combinations present in both DataFrames."""
    return (
        a.select(*timeline.columns)
        .distinct()
        .intersect(b.select(*timeline.columns).distinct())
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``label_col`` with each one's key in ``tables``."""
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()],
    )


def _first_n_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered in ``place``.

    Spark also applies the rank filter before the shuffle, so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
