"""Test that skewed series use a separate code path that produces the same results as the default path."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.datasets.preparation import clean_station_readings
from isotherm.functions.times import from_epoch_seconds
from isotherm.operators import blocks, skew
from isotherm.operators.dedupe import dedupe_by_time, dedupe_by_arrival
from isotherm.operators.impute import fill_forward
from isotherm.operators.skew import join_dimension
from isotherm.operators.windows import add_lags, rolling_mean_centered
from isotherm.schema import HOURLY, READINGS
from isotherm.session import (
    BROADCAST_BYTES_KEY,
    BROADCAST_ROWS_KEY,
    MAX_SERIES_ROWS_KEY,
    create_local_dataframe,
)
from isotherm.sources.outputs import materialize
from tests.support import (
    assert_same_rows,
    to_sorted_pandas,
    get_physical_plan,
    make_series,
    settings,
    collect_column,
)


@pytest.fixture
def lopsided(spark):
    """Return skewed data where one station has a third of the rows but only two distinct timestamps."""
    row_id = F.col("id")
    is_hot = row_id % 3 == 0
    seconds = F.when(is_hot, row_id % 2).otherwise(F.floor(row_id / 100)) * 3600
    return spark.range(90_000).select(
        row_id.alias("seq"),
        F.when(is_hot, "hot")
        .otherwise((row_id % 100).cast("string"))
        .alias("station_id"),
        from_epoch_seconds(seconds).alias("obs_time"),
        row_id.cast("double").alias("x"),
    )


def test_detects_only_skewed_series(lopsided):
    is_skewed = skew.detect_skewed_series(lopsided, READINGS)
    assert collect_column(
        lopsided.where(is_skewed).select("station_id").distinct(),
        "station_id",
        "station_id",
    ) == ["hot"]
    assert skew.detect_skewed_series(lopsided.where(~is_skewed), READINGS) is None


def test_treats_all_series_as_skewed_above_hot_key_limit(spark):
    df = spark.range(5000).select((F.col("id") % 3000).alias("station_id"))
    with settings(spark, {MAX_SERIES_ROWS_KEY: 1}):
        assert df.where(skew.detect_skewed_series(df, READINGS)).count() == 5000


@pytest.mark.parametrize("timeline", [READINGS, HOURLY])
def test_dedupe_keeps_first_arrival_for_heavily_duplicated_timestamps(
    lopsided, timeline
):
    deduped = dedupe_by_arrival(lopsided, ["x"], timeline)
    assert_same_rows(deduped.toArrow(), dedupe_by_time(lopsided, ["x"]).toArrow())
    assert collect_column(deduped.where("station_id = 'hot'"), "x") == [0, 3]


def test_window_over_unbounded_series_raises(spark):
    with pytest.raises(ValueError, match="one task"):
        fill_forward(make_series(spark, [1.0]), ["x"], READINGS)


def test_blockwise_row_numbers_match_single_window(spark):
    df = make_series(spark, range(40), hours=[offset**2 * 3 for offset in range(40)])
    assert_same_rows(
        blocks.add_row_numbers(df, READINGS).toArrow(),
        blocks.add_row_numbers(df, HOURLY).toArrow(),
    )


@pytest.mark.parametrize("chunk_rows", [2, 7, 1000])
def test_chunked_windows_match_single_window(spark, chunk_rows):
    df = make_series(
        spark,
        [None if offset == 11 else offset**2 for offset in range(30)],
        hours=range(0, 3000, 100),
    )

    def add_window_features(input_df, timeline):
        return rolling_mean_centered(
            add_lags(input_df, ["x"], [3], timeline), "x", 5, timeline
        )

    chunked = blocks.apply_in_overlapping_chunks(
        df, READINGS, 3, add_window_features, chunk_rows
    )
    assert_same_rows(chunked.toArrow(), add_window_features(df, HOURLY).toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, lopsided, how):
    facts = lopsided.where("seq < 600")
    dimension = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("1", 3), (None, 4)],
        "station_id string, tag int",
    )
    broadcast = join_dimension(facts, dimension, ["station_id"], "seq", how)
    with settings(spark, {BROADCAST_ROWS_KEY: 3, MAX_SERIES_ROWS_KEY: 100}):
        salted = join_dimension(facts, dimension, ["station_id"], "seq", how)
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast
    ) and "Broadcast" not in get_physical_plan(salted)
    assert_same_rows(salted.toArrow(), broadcast.toArrow())


@pytest.mark.parametrize(("fact_rows", "dimension_rows"), [(30_000, 1), (60, 1500)])
def test_hot_key_on_either_join_side_is_distributed_across_partitions(
    spark, fact_rows, dimension_rows
):
    facts = spark.range(fact_rows).withColumn("station_id", F.lit("hot"))
    dimension = spark.range(dimension_rows).select(
        F.lit("hot").alias("station_id"), F.col("id").alias("tag")
    )
    with settings(spark, {BROADCAST_ROWS_KEY: 0, "spark.sql.adaptive.enabled": False}):
        joined = join_dimension(
            materialize(facts), materialize(dimension), ["station_id"], "id"
        )
        partition_sizes = collect_column(
            joined.groupBy(F.spark_partition_id()).count(), "count", "count"
        )
    assert (
        sum(partition_sizes) == fact_rows * dimension_rows
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_salts_all_keys_above_hot_key_limit(spark):
    facts = spark.range(1500 * 100).withColumn("key", F.col("id") % 1500)
    dimension = spark.range(1500).toDF("key")
    with settings(
        spark,
        {
            BROADCAST_ROWS_KEY: 0,
            MAX_SERIES_ROWS_KEY: 10,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined = join_dimension(facts, dimension, ["key"], "id").withColumn(
            "task", F.spark_partition_id()
        )
        task_counts = collect_column(
            joined.groupBy("key").agg(F.count_distinct("task").alias("tasks")),
            "tasks",
            "key",
        )
    assert len(task_counts) == 1500 and min(task_counts) > 1


def test_dimension_above_byte_threshold_is_not_broadcast(spark):
    wide_df = materialize(
        spark.range(10).withColumn("weights", F.sequence(F.lit(1), F.lit(1000)))
    )
    with settings(spark, {BROADCAST_BYTES_KEY: 10_000}):
        assert "Broadcast" not in get_physical_plan(
            join_dimension(spark.range(100), wide_df, ["id"], "id")
        )
        assert "Broadcast" in get_physical_plan(
            join_dimension(spark.range(100), wide_df.select("id"), ["id"], "id")
        )


def test_high_frequency_station_is_cleaned_across_many_partitions(spark):
    row_id = F.col("id")
    readings = spark.range(60_000).select(
        row_id.alias("seq"),
        F.when(row_id % 2 == 0, "mast")
        .otherwise((row_id % 40).cast("string"))
        .alias("station_id"),
        from_epoch_seconds(row_id * 1000).alias("obs_time"),
        F.when(row_id % 20_000 < 40, row_id.cast("double")).alias("temp"),
    )
    cleaned = clean_station_readings(readings, ["temp"], READINGS).withColumn(
        "task", F.spark_partition_id()
    )
    hot_station_df = to_sorted_pandas(cleaned, "obs_time").query("station_id == 'mast'")
    assert hot_station_df.task.value_counts().max() < len(hot_station_df) / 5
    np.testing.assert_allclose(
        hot_station_df.temp, np.minimum(np.arange(0, 60_000, 2), 40_038)
    )


def test_skew_split_preserves_rows_with_null_keys(spark):
    df = create_local_dataframe(
        spark, [(None,), ("A",), ("A",), ("B",)], "station_id string"
    )
    with settings(spark, {MAX_SERIES_ROWS_KEY: 1}):
        assert (
            skew.apply_with_skew_split(
                df, READINGS, lambda subset_df, _: subset_df
            ).count()
            == 4
        )
