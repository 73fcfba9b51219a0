"""Deduplication to one row per series and timestamp.

Archive rows carry an arrival sequence number, ``seq``; rows with the same ``seq`` are exact duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike, to_column, alias_columns
from isotherm.operators.pieces import repartition_series
from isotherm.operators.skew import apply_with_skew_split, measure_series_skew
from isotherm.schema import READINGS, Timeline


def dedupe_by_time(
    df: DataFrame,
    cols: Iterable[str],
    order_by: ColumnLike = "seq",
    timeline: Timeline = READINGS,
    keep_last: bool = False,
) -> DataFrame:
    """Deduplicate by series and timestamp, keeping ``cols`` from the first (or last) row by ``order_by``.

    Rows that tie on ``order_by`` must be exact duplicates. This uses an aggregation rather than a
    window, so even a heavily duplicated timestamp is reduced to one row per task before the shuffle.
    """
    agg_fn = F.max_by if keep_last else F.min_by
    order_col = to_column(order_by)
    return df.groupBy(*timeline.columns).agg(
        *[agg_fn(name, order_col).alias(name) for name in cols]
    )


def dedupe_by_arrival(
    df: DataFrame,
    cols: Sequence[str],
    timeline: Timeline = READINGS,
    compress: bool = False,
) -> DataFrame:
    """Keep ``cols`` from the earliest arrival per series and timestamp, using the cheapest skew-safe strategy.

    On a bounded timeline, only duplicates can cause skew. Skewed series are pre-aggregated, and the
    result is partitioned by series and sorted by time, ready for window functions. With ``compress``,
    series are shuffled in packed form (see :mod:`isotherm.operators.pieces`).
    """
    df = (
        df.select(*dict.fromkeys([*timeline.columns, "seq", *cols])) if compress else df
    )
    if not timeline.bounded:
        return apply_with_skew_split(
            df,
            timeline,
            lambda subset_df, subset_timeline: dedupe_presized_by_arrival(
                subset_df, cols, subset_timeline
            ),
            compress=compress,
        )
    is_skewed, _, n_rows = measure_series_skew(df, timeline)
    if is_skewed is not None:
        deduped_df = dedupe_by_time(
            df.filter(is_skewed), dict.fromkeys([*cols, "seq"]), timeline=timeline
        )
        df = df.filter(~is_skewed).select(*deduped_df.columns).union(deduped_df)
    return dedupe_presized_by_arrival(
        repartition_series(df, timeline.keys, n_rows) if compress else df,
        cols,
        timeline,
    )


def dedupe_presized_by_arrival(
    df: DataFrame, cols: Sequence[str], timeline: Timeline, backwards: bool = False
) -> DataFrame:
    """Like :func:`dedupe_by_arrival`, for rows already split by :func:`isotherm.operators.skew.apply_with_skew_split`.

    ``backwards`` leaves a bounded series in descending time order, which avoids a sort if the next window needs it.
    """
    if not timeline.bounded:
        return dedupe_by_time(df, cols, timeline=timeline)
    order = F.desc(timeline.time) if backwards else F.asc(timeline.time)
    previous_time = F.lag(timeline.time).over(timeline.whole.orderBy(order, "seq"))
    deduped_df = df.withColumn(
        "_repeat", previous_time.eqNullSafe(F.col(timeline.time))
    ).filter("not _repeat")
    return deduped_df.select(*timeline.columns, *cols)


def dedupe_with_version_counts(
    df: DataFrame, cols: Sequence[str], timeline: Timeline = READINGS
) -> DataFrame:
    """Like :func:`dedupe_by_arrival`, but also return ``seq`` and ``n_versions``, the number of distinct arrivals."""

    def dedupe_and_count(subset_df: DataFrame, subset_timeline: Timeline) -> DataFrame:
        if not subset_timeline.bounded:
            aggs = {"seq": F.min("seq"), "n_versions": F.count_distinct("seq")}
            return subset_df.groupBy(*subset_timeline.columns).agg(
                *alias_columns(aggs | {name: F.min_by(name, "seq") for name in cols})
            )
        newest_first = subset_timeline.grouped_by(subset_timeline.time).orderBy(
            F.desc("seq")
        )
        n_versions = F.dense_rank().over(newest_first).cast("long")
        older_seq = F.lead("seq").over(newest_first)
        earliest_df = subset_df.withColumns(
            {"n_versions": n_versions, "_older": older_seq}
        ).filter("_older is null")
        return earliest_df.select(*subset_timeline.columns, "seq", "n_versions", *cols)

    return apply_with_skew_split(df, timeline, dedupe_and_count)
