"""Test that station alignment shuffles only the data that the main stations need."""

from __future__ import annotations

import re

from isotherm.operators.impute import interpolate_linear
from isotherm.operators.joins import align_stations
from isotherm.operators.windows import add_lags
from isotherm.session import create_local_dataframe
from tests.support import hour, get_physical_plan, make_series


def test_unused_neighbor_columns_are_pruned_before_shuffle(spark, capsys):
    main_cols = [f"x{n}" for n in range(10)]
    times = [*range(2400), 2400.5]
    hourly_df = make_series(spark, times, times).selectExpr(
        "*", *[f"x as {name}" for name in main_cols]
    )
    stations = create_local_dataframe(
        spark, [("B", True, "A")], "station_id string, is_main boolean, west_id string"
    )
    panel = align_stations(
        hourly_df, stations, main_cols, ["x"], ["west"], by_station=True
    )
    assert sorted(map(tuple, panel.collect())) == [
        ("B", hour(time), *[None] * 10, time) for time in times
    ]
    panel.explain("formatted")
    (shuffle_size, unit), *_ = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out
    )
    assert unit == "KiB" and float(shuffle_size) * 1024 < 32 * len(times)


def test_interpolation_followed_by_lag_uses_two_sorts(spark):
    filled = interpolate_linear(
        make_series(spark, [None, 1.0, None, None, 4.0, None]),
        ["x"],
        limit=1,
        flag_recorded=["x"],
    )
    lagged = add_lags(filled, ["x"], [1])
    assert get_physical_plan(lagged).count("Sort [") == 2
    rows = lagged.orderBy("obs_time").collect()
    assert [row.x for row in rows] == [None, 1.0, 2.0, None, 4.0, 4.0] and all(
        row.has_x for row in rows
    )
