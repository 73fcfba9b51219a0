"""Detection and handling of data skew: the few hot keys that are too large for one task.

A non-skewed series is cheapest to process whole: one shuffle moves it to a task, and one sort is reused
for deduplication and all later windows. A skewed series must be pre-aggregated or split into blocks,
which costs extra shuffles. Skew is detected by counting rows per key, which only scans the key column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from isotherm.functions.columns import ColumnLike
from isotherm.functions.weather import null_to_zero
from isotherm.operators.pieces import repartition_series
from isotherm.schema import Timeline
from isotherm.session import (
    BROADCAST_BYTES_KEY,
    BROADCAST_ROWS_KEY,
    MAX_SERIES_ROWS_KEY,
    get_setting,
    get_target_partitions,
)

# Maximum number of keys collected to the driver, largest first.
MAX_LISTED_KEYS = 1000

# A dimension key with more rows than this causes too much join fan-out for one task.
MAX_FAN_OUT = 1000
FAN_OUT_SALTS = 64

# A key under the row limit still causes a straggler task if it holds this fraction of all rows, unless it is tiny.
_DOMINANT_FRACTION = 0.25
_TINY_TABLE_ROWS = 20_000

# Target rows per partition, as long as the partition count is low enough for Spark to bypass the shuffle sort.
_SMALL_TASK_ROWS = 125_000
_UNSORTED_PARTITIONS = 200


def detect_skewed_series(df: DataFrame, timeline: Timeline) -> Column | None:
    """Return a predicate matching rows of skewed series, or None if there are none. Runs one aggregation.

    If there are too many skewed series to list, all series are treated as skewed.
    """
    return measure_series_skew(df, timeline)[0]


def measure_series_skew(
    df: DataFrame, timeline: Timeline
) -> tuple[Column | None, int, int]:
    """Return the :func:`detect_skewed_series` predicate, the non-skewed row count and the total row count."""
    hot_key_counts, has_unskewed_keys, total_rows = _find_hot_keys(
        df, timeline.keys, get_setting(df.sparkSession, MAX_SERIES_ROWS_KEY)
    )
    if not hot_key_counts:
        return None, total_rows, total_rows
    if not has_unskewed_keys:
        return F.lit(True), 0, total_rows
    return (
        _key_is_in(timeline.keys, list(hot_key_counts)),
        total_rows - sum(hot_key_counts.values()),
        total_rows,
    )


def apply_with_skew_split(
    df: DataFrame,
    timeline: Timeline,
    operator: Callable[[DataFrame, Timeline], DataFrame],
    rows_per_task: int | None = None,
    compress: bool = False,
) -> DataFrame:
    """Apply ``operator`` with a bounded timeline to non-skewed series, and an unbounded one to skewed series.

    Spark sizes tasks by compressed bytes, which yields too many rows for an operator that sorts several
    times. ``rows_per_task`` sets an approximate cap on non-skewed rows per task, regardless of table size.
    With ``compress``, :func:`isotherm.operators.pieces.repartition_series` handles their shuffle and task
    sizing instead.
    """
    is_skewed, unskewed_rows, _ = measure_series_skew(df, timeline)
    unskewed_df = df if is_skewed is None else df.filter(~is_skewed)
    if compress:
        unskewed_df = repartition_series(unskewed_df, timeline.keys, unskewed_rows)
    elif rows_per_task and unskewed_rows > min(rows_per_task, _SMALL_TASK_ROWS):
        preferred_partitions = min(
            math.ceil(unskewed_rows / _SMALL_TASK_ROWS), _UNSORTED_PARTITIONS
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        unskewed_df = unskewed_df.repartition(
            max(
                preferred_partitions,
                parallelism,
                math.ceil(unskewed_rows / rows_per_task),
            ),
            *timeline.keys,
        )
    unskewed_result_df = operator(unskewed_df, replace(timeline, bounded=True))
    if is_skewed is None:
        return unskewed_result_df
    return unskewed_result_df.unionByName(
        operator(df.filter(is_skewed), replace(timeline, bounded=False))
    )


def can_broadcast(spark: SparkSession, rows: int, size_bytes: int = 0) -> bool:
    """Return whether a lookup table's row count and optional byte size are within the broadcast thresholds."""
    return rows <= get_setting(spark, BROADCAST_ROWS_KEY) and size_bytes <= get_setting(
        spark, BROADCAST_BYTES_KEY
    )


def size_aggregates(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count (``rows``) and estimated size in bytes (``size``)."""
    row_bytes = sum(map(_estimate_column_bytes, df.schema), F.lit(0).cast("long"))
    return [F.count("*").alias("rows"), null_to_zero(F.sum(row_bytes)).alias("size")]


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: ColumnLike,
    how: str = "inner",
    rows: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join a fact table to a smaller dimension table, handling hot keys on either side.

    The dimension is broadcast if it is small enough; its size is computed unless ``rows`` gives the row
    count. Otherwise, hot keys are detected and salted using ``spread_by``, a column of ``fact_df`` that
    varies within a key. Set ``bounded`` to skip fact-side detection when no key has too many fact rows.
    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    dimension_stats = (
        dimension_df.agg(*size_aggregates(dimension_df)).first()
        if rows is None
        else [rows]
    )
    if can_broadcast(fact_df.sparkSession, *dimension_stats):
        return fact_df.join(F.broadcast(dimension_df), list(join_keys), how)
    return join_salted(fact_df, dimension_df, join_keys, spread_by, how, bounded)


def join_salted(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: ColumnLike,
    how: str,
    bounded: bool = False,
) -> DataFrame:
    """Run a salted sort-merge join for a dimension too large to broadcast. See :func:`join_dimension`."""
    spark = fact_df.sparkSession
    fact_salt_count = (
        F.lit(1)
        if bounded
        else _salt_count(
            fact_df,
            join_keys,
            get_setting(spark, MAX_SERIES_ROWS_KEY),
            get_target_partitions(spark),
        )
    )
    salt_count = F.greatest(
        fact_salt_count,
        _salt_count(
            dimension_df.dropna(subset=list(join_keys)),
            join_keys,
            MAX_FAN_OUT,
            FAN_OUT_SALTS,
        ),
    )
    salted_df = fact_df.withColumn("_salt", F.pmod(F.hash(spread_by), salt_count))
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _salt_count(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int, hot_key_salts: int
) -> Column:
    """Return the number of salt buckets for a row's key: ``hot_key_salts`` for a hot key, otherwise 1.

    If there are too many hot keys to list, all unlisted keys get enough buckets for the largest of them,
    up to ``hot_key_salts``.
    """
    hot_key_counts, _, _ = _find_hot_keys(df, keys, max_rows_per_key)
    default_salts = (
        min(hot_key_salts, math.ceil(min(hot_key_counts.values()) / max_rows_per_key))
        if len(hot_key_counts) == MAX_LISTED_KEYS
        else 1
    )
    return F.when(_key_is_in(keys, list(hot_key_counts)), hot_key_salts).otherwise(
        default_salts
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows_per_key: int
) -> tuple[dict, bool, int]:
    """Find hot keys among the ``MAX_LISTED_KEYS`` largest keys.

    Returns the row count per hot key, whether any collected key is not hot, and the total row count.
    """
    key_counts_df = df.groupBy(_key_column(keys).alias("key")).agg(
        F.count("*").alias("rows")
    )
    # Calling collect() directly on the limit would fetch that many rows from every partition.
    top_keys_df = (
        key_counts_df.orderBy(F.desc("rows"))
        .limit(MAX_LISTED_KEYS)
        .selectExpr("collect_list(struct(*))", "0L")
    )
    (top_keys, _), (_, total_rows) = top_keys_df.union(
        key_counts_df.selectExpr("null", "coalesce(sum(rows), 0)")
    ).collect()
    dominance_threshold = max(
        _DOMINANT_FRACTION * sum(entry.rows for entry in top_keys), _TINY_TABLE_ROWS
    )
    hot_key_counts = {
        entry.key: entry.rows
        for entry in top_keys
        if entry.rows > min(max_rows_per_key, dominance_threshold)
    }
    return hot_key_counts, len(hot_key_counts) < len(top_keys), total_rows


def _estimate_column_bytes(field: StructField) -> Column:
    """Estimate a column's size in bytes for each row."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(8)
    return 8 + null_to_zero(F.octet_length(value))


def _key_column(keys: Sequence[str]) -> Column:
    """Hash a composite key into one column. A single key is left unhashed so that filters on it can skip files."""
    return F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)


def _key_is_in(keys: Sequence[str], values: Sequence) -> Column:
    """Test whether the key is in ``values``. The result is never null, so negating it keeps all remaining rows."""
    key = _key_column(keys)
    is_listed = key.isNotNull() & key.isin(
        [value for value in values if value is not None]
    )
    return is_listed | key.isNull() if None in values else is_listed
