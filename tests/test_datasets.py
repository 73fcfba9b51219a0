"""Tests for dataset builder options and look-ahead leakage in features."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from isotherm.datasets import preparation, snapshots, targets
from isotherm.functions.columns import alias_columns
from isotherm.functions.times import add_seconds, timestamp_literal
from isotherm.schema import MAIN_MEASURES, NEIGHBOR_MEASURES, SIDES
from isotherm.sources.tables import read_table
from tests.support import assert_same_rows


def make_linear_series(spark, n_hours=120):
    """Build a gap-free, single-station series where every measure equals the hours since the start of 2024."""
    value = F.col("id").cast("double")
    obs_time = add_seconds(timestamp_literal("2024-01-01"), F.col("id") * 3600).alias(
        "obs_time"
    )
    return spark.range(n_hours).select(
        F.lit("A").alias("station_id"),
        obs_time,
        *alias_columns(dict.fromkeys(MAIN_MEASURES, value)),
    )


def add_neighbor_columns(hourly_df):
    return hourly_df.withColumns(
        {f"{name}_{side}": F.col(name) for side in SIDES for name in NEIGHBOR_MEASURES}
    )


def get_row_for_day(df, day, period=None):
    day_df = df.filter(F.col("obs_date") == date(2024, 1, day))
    return (day_df.filter(F.col("period") == period) if period else day_df).first()


@pytest.mark.parametrize(
    ("aligned", "lags"), [(False, (77, 53, 5)), (True, (95, 89, 77))]
)
def test_lags_skip_hours_after_snapshot_unless_aligned(spark, aligned, lags):
    row = get_row_for_day(
        snapshots.lag_features(make_linear_series(spark), aligned=aligned), 5, "day"
    )
    assert (
        row.temp_lag_0,
        row.temp_lag_6,
        row.temp_lag_12,
        row.temp_lag_24,
        row.target,
    ) == (101, *lags, 107.5)
    assert ("wdir_sin" in row) == aligned


def test_custom_snapshot_hours_do_not_change_target(spark):
    row = get_row_for_day(
        snapshots.snapshot_features(make_linear_series(spark), {"day": 6, "night": 18}),
        2,
        "night",
    )
    assert (row.temp_now, row.temp_trend_3h, row.target) == (42, 3, 47.5)


@pytest.mark.parametrize(("aligned", "degrees"), [(False, 24), (True, 41)])
def test_wind_direction_uses_midnight_reading_unless_aligned(spark, aligned, degrees):
    features_df = snapshots.spatial_features(
        add_neighbor_columns(make_linear_series(spark)), sides=["west"], aligned=aligned
    )
    assert [name for name in features_df.columns if name.startswith("diff")] == [
        "diff_temp_west",
        "diff_pres_west",
    ]
    assert get_row_for_day(features_df, 2, "night").wdir_sin == pytest.approx(
        math.sin(math.radians(degrees))
    )


def test_evening_features_exclude_lag_zero(spark):
    features_df = snapshots.build_evening_features(make_linear_series(spark), lags=True)
    assert not [name for name in features_df.columns if name.endswith("_lag_0")]
    row = get_row_for_day(features_df, 2, "night")
    assert (row.temp_lag_1, row.target) == (45, 71.5)


def test_day_night_pairs_can_assign_night_to_its_end_date(spark):
    assert get_row_for_day(
        targets.day_night_pairs(make_linear_series(spark), "preceding"), 2
    )[2:6] == (35.5, 23.5, 59.5, 47.5)


@pytest.mark.parametrize(
    ("build", "known_until", "row", "label"),
    [
        (
            snapshots.snapshot_features,
            "05:00",
            "obs_date = '2025-01-10' and period = 'day'",
            "target",
        ),
        (
            snapshots.lag_features,
            "17:00",
            "obs_date = '2025-01-10' and period = 'night'",
            "target",
        ),
    ],
)
def test_features_do_not_leak_future_data(spark, build, known_until, row, label):
    hourly_df = make_linear_series(spark, 24 * 380)
    is_future = F.col("obs_time") > timestamp_literal(f"2025-01-10 {known_until}")
    perturbed_df = hourly_df.withColumns(
        {name: F.when(is_future, 0.0).otherwise(F.col(name)) for name in MAIN_MEASURES}
    )
    before, after = (
        build(add_neighbor_columns(df)).filter(row).first().asDict()
        for df in (hourly_df, perturbed_df)
    )
    assert before.pop(label) != after.pop(label)
    assert before == after


def test_fill_audit_reports_metrics_before_and_after_filling(spark):
    hourly_df = (
        make_linear_series(spark, 10)
        .filter("temp not in (3, 4, 7)")
        .withColumn("pres", F.when(F.col("temp") > 0, 1.0))
    )
    after, before = sorted(
        preparation.build_fill_audit(
            preparation.fill_grid_with_audit_flags(hourly_df)
        ).collect()
    )
    assert (before[2:5], after[2:5]) == ((7, 3, 3 * 3600), (10, 0, 0))
    assert (before.pres_null_pct, after.pres_null_pct) == pytest.approx((100 / 7, 10))


def test_hourly_targets_are_computed_independently_per_station(spark, awkward):
    readings_df = read_table(spark, awkward, "hourly_readings")
    station_filter = "station_id = '0000EAST'"
    single_station_df = targets.build_hourly_targets(readings_df.filter(station_filter))
    all_stations_df = targets.build_hourly_targets(readings_df)
    assert_same_rows(
        single_station_df.toArrow(), all_stations_df.filter(station_filter).toArrow()
    )
