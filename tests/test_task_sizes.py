"""Tests that partition count, not partition size, scales with the input and that wide rows avoid extra shuffles."""

from __future__ import annotations

from datetime import date

import pytest

from isotherm.datasets.preparation import clean_station_readings
from isotherm.datasets.targets import build_hourly_targets
from isotherm.operators import joins
from isotherm.operators.windows import add_lags
from isotherm.schema import DAILY, HOURLY_MEASURES, READINGS
from isotherm.session import create_local_dataframe
from tests.support import assert_same_rows, get_physical_plan, make_series, settings


def make_main_stations(spark, n_stations, west_id_expr):
    return spark.range(n_stations).selectExpr(
        "string(id) as station_id", "true as is_main", f"{west_id_expr} as west_id"
    )


def test_panel_partition_count_scales_with_main_stations(spark):
    stations_df = make_main_stations(spark, 4000, "string(id + 1)")
    panel = joins.align_stations(
        make_series(spark, [1.0]), stations_df, ["x"], ["x"], ["west"], by_station=True
    )
    assert ", 2000), REPARTITION_BY_NUM" in get_physical_plan(panel)


@pytest.mark.parametrize(("n_mains", "spread"), [(3, False), (100, True)])
def test_repartitions_by_date_only_for_high_neighbour_fanout(spark, n_mains, spread):
    hourly_df = make_series(spark, [1.0, 2.0]).repartition(2, "station_id")
    panel = joins.align_stations(
        hourly_df, make_main_stations(spark, n_mains, "'A'"), ["x"], ["x"], ["west"]
    )
    assert ("REPARTITION_BY_COL" in get_physical_plan(panel)) == spread
    assert (
        sorted(row.x_west for row in panel.collect())
        == [1.0] * n_mains + [2.0] * n_mains
    )


def test_cleaning_partition_count_scales_with_row_count(spark):
    daily_df = spark.range(20_000_000).selectExpr(
        "id as seq",
        "id div 4000 as station_id",
        "date_from_unix_date(int(id % 4000)) as obs_date",
        "1d as temp",
    )
    assert ", 160), REPARTITION_BY_NUM" in get_physical_plan(
        clean_station_readings(daily_df, ["temp"], DAILY)
    )


def test_cleaning_plan_has_only_two_sorts(spark):
    daily_df = spark.range(24).selectExpr(
        "id as seq",
        "'A' as station_id",
        "date_from_unix_date(int(id % 12)) as obs_date",
        "if(id % 4 = 1 or id >= 12, double(id), null) as temp",
    )
    cleaned_df = clean_station_readings(daily_df, ["temp"], DAILY)
    assert get_physical_plan(cleaned_df).count("Sort [") == 2
    assert [row.temp for row in cleaned_df.orderBy("obs_date").collect()] == [
        None,
        *range(1, 10),
        9,
        9,
    ]


def test_hourly_targets_are_shuffled_once_into_small_partitions(spark):
    time_expr = "timestampadd(hour, id % 4000, timestamp_ntz'2024-01-01') as obs_time"
    measure_exprs = [f"double(id) as {name}" for name in HOURLY_MEASURES]
    hourly_df = spark.range(20_000_000).selectExpr(
        "id as seq", "id div 4000 as station_id", time_expr, *measure_exprs
    )
    plan = get_physical_plan(build_hourly_targets(hourly_df))
    assert plan.count("Exchange ") == 1 and ", 160), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("lag_days", [0, 1])
def test_join_daily_avoids_shuffle_by_date(spark, lag_days):
    hourly_df = add_lags(
        make_series(spark, [float(i) for i in range(14)], range(0, 168, 12)), ["x"], [1]
    )
    daily_rows = [
        ("A", date(2024, 1, day), value)
        for day, value in [(2, 1.0), (4, 2.0), (4, 2.0), (5, None)]
    ]
    unmatched_rows = [
        ("A", None, 8.0),
        ("B", date(2024, 1, 3), 9.0),
        (None, date(2024, 1, 3), 7.0),
    ]
    daily_df = create_local_dataframe(
        spark, daily_rows + unmatched_rows, "station_id string, obs_date date, y double"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = joins.join_daily(hourly_df, daily_df, lag_days)
        assert not any(
            "Exchange" in line and "obs_date" in line
            for line in get_physical_plan(joined_df).splitlines()
        )
        assert_same_rows(
            joined_df.toArrow(),
            joins.join_daily(hourly_df, daily_df, lag_days, READINGS).toArrow(),
        )
