"""Example-based tests for imputation, windows, splits, profiles and joins."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from isotherm.operators import impute, joins, resample, splits, windows
from isotherm.schema import HOUR, HOURLY, PERIODS, READINGS, Timeline
from isotherm.session import create_local_dataframe
from tests.support import make_series, collect_column

_ = None


@pytest.mark.parametrize("timeline", [HOURLY, READINGS], ids=["whole", "in blocks"])
def test_interpolation_with_limit_uses_slope_of_full_gap(spark, timeline):
    df = make_series(
        spark, [_, 0, _, _, _, _, 10, _, _, _, _], hours=range(0, 3300, 300)
    )
    filled = impute.interpolate_linear(df, ["x"], timeline, limit=3)
    assert collect_column(filled, "x") == [_, 0, 2, 4, 6, _, 10, 10, 10, 10, _]


def test_fill_rules_apply_in_order_and_match_suffixed_columns(spark):
    df = make_series(spark, [_, 3, _]).withColumns(
        dict.fromkeys(["coco", "wspd", "wspd_west", "wspdx"], F.col("x"))
    )
    rules = impute.FillRules(
        zero=["coco"], forward=["coco", "wspd"], fallback={"x": "wspd", "absent": "x"}
    )
    filled = impute.fill_by_rules(df, rules)
    assert collect_column(filled, "coco") == [0, 3, 0]
    assert (
        collect_column(filled, "wspd_west") == collect_column(filled, "x") == [_, 3, 3]
    )
    assert collect_column(filled, "wspdx") == [_, 3, _]


def test_even_sized_centered_window_includes_extra_preceding_row(spark):
    centered = windows.rolling_mean_centered(make_series(spark, range(6)), "x", 4)
    assert collect_column(centered, "centred_4") == [_, _, 1.5, 2.5, 3.5, _]


def test_lag_with_step_is_null_after_gap(spark):
    df = make_series(spark, [1, 2, 3], hours=[0, 1, 3])
    assert collect_column(windows.add_lags(df, ["x"], [1]), "x_lag_1") == [_, 1, 2]
    assert collect_column(windows.add_lags(df, ["x"], [1], step=HOUR), "x_lag_1") == [
        _,
        1,
        _,
    ]


def test_labels_and_climatology(spark):
    df = make_series(spark, [2, 4, 0])
    assert collect_column(
        windows.add_expanding_climatology(df, "x", []), "climatology"
    ) == [_, 2, 3]
    assert collect_column(windows.add_next_event_label(df, "x", "next"), "next") == [
        1,
        0,
        _,
    ]
    assert collect_column(
        windows.add_alternating_label(df, PERIODS, "period"), "period"
    ) == ["day", "night", "day"]


def test_day_night_means_for_each_night_definition(spark):
    daily = resample.day_night_means(
        make_series(spark, range(120)),
        "x",
        {name: name for name in resample.NIGHT_DAY_OFFSETS},
    )
    means = {row.obs_date: row[2:] for row in daily.collect()}
    assert means[date(2024, 1, 2)] == (35.5, 47.5, 23.5, 35.5)
    assert means[date(2023, 12, 31)] == (_, 2.5, _, _)
    assert means[date(2024, 1, 5)][1] == 116.5
    with pytest.raises(ValueError, match="polar"):
        resample.day_night_means(make_series(spark, [1]), "x", {"night": "polar"})


def test_splits_round_down_and_preserve_time_order(spark):
    df = make_series(spark, range(14), hours=range(0, 14 * 24, 24))
    split_df = splits.split_last_rows(df, 3, HOURLY)
    assert collect_column(split_df, "split") == ["train"] * 11 + ["test"] * 3
    assert (
        collect_column(splits.split_fraction(split_df, HOURLY), "split")
        == ["fit"] * 9 + ["validate"] * 2 + ["test"] * 3
    )
    assert (
        collect_column(splits.split_last_period(df, 2, HOURLY), "split")
        == ["train"] * 12 + ["test"] * 2
    )
    assert set(collect_column(splits.split_last_rows(df, 99, HOURLY), "split")) == {
        "test"
    }


def test_profile_lookahead_wraps_hour_without_advancing_month(spark):
    midnight_rows = [("A", 1, 0, 5.0), ("A", 2, 0, 6.0)]
    profile = create_local_dataframe(
        spark, midnight_rows, "station_id string, month int, hour int, y double"
    )
    df = make_series(spark, [0, 0], hours=[30 * 24 + 22, 30 * 24 + 23])
    assert collect_column(joins.lookup_profile_ahead(df, profile, 1), "y") == [_, 5]
    join_keys = joins.month_hour_keys_ahead("obs_time", 1)
    assert collect_column(
        joins.lookup_profile(df, profile, join_keys, default=0.0), "y"
    ) == [0, 5]


def test_snapshot_join_returns_cutoff_value_or_null(spark):
    hours = [3, 5, 6, 15, 17, 18, 29, 30]
    snapshots = joins.join_snapshot(make_series(spark, hours, hours), ["x"])
    assert collect_column(snapshots, "x_snap") == [_, _, 3, 3, 3, 15, 15, _]


def test_previous_date_aggregates_require_consecutive_dates(spark):
    df = make_series(spark, [1, 3, 5, 7, 9], hours=[0, 1, 24, 30, 72])
    assert collect_column(
        windows.add_previous_date_aggregates(df, {"mean": F.avg("x")}), "mean_lag_1"
    ) == [_, _, 2, 2, _]


def test_operators_chain_with_custom_column_names(spark):
    readings = make_series(spark, [1, 3, 7], hours=[0, 0.5, 2]).toDF(
        "sensor", "at", "level"
    )
    raw_timeline = Timeline(keys=("sensor",), time="at", bounded=False)
    hourly_timeline = raw_timeline.on_grid("at")
    features = (
        readings.transform(resample.resample_mean, HOUR, ["level"], raw_timeline)
        .transform(impute.fill_forward, ["level"], hourly_timeline)
        .transform(windows.add_lags, ["level"], [1, 24], hourly_timeline)
    )
    assert collect_column(features, "level_lag_1", "at") == [_, 2, 2]
