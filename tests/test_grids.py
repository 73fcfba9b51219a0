from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from isotherm.operators import grids
from isotherm.schema import HOUR
from isotherm.session import MAX_SERIES_ROWS_KEY
from tests.support import hour, get_physical_plan, make_series, settings, collect_column


@pytest.fixture(params=[1, 1000], ids=["heavy", "ordinary"])
def gappy(spark, request):
    with settings(spark, {MAX_SERIES_ROWS_KEY: request.param}):
        yield make_series(spark, [0, 1, 2, 3, 4], hours=[0.5, 1.5, 2, 4.5, 5.5])


def test_grid_starts_at_first_timestamp_even_if_not_hour_aligned(gappy):
    assert collect_column(grids.find_missing_times(gappy), "obs_time") == [
        hour(2.5),
        hour(3.5),
    ]
    assert collect_column(grids.find_off_grid_times(gappy), "obs_time") == [hour(2)]
    assert collect_column(grids.regularize(gappy), "x") == [0, 1, None, None, 3, 4]


def test_duplicates_only_affect_row_count_in_gap_report(gappy):
    report = grids.gap_report(gappy.union(gappy)).first()
    assert report[1:] == (hour(0.5), hour(5.5), 10, 5, 2, 1, 9000)


def test_long_grid_contains_each_timestamp_once(spark):
    grid_df = grids.build_time_grid(make_series(spark, [0, 1], hours=[0, 5000.5]))
    assert collect_column(grid_df, "obs_time") == [
        hour(offset) for offset in range(5001)
    ]


def test_future_grid_and_extent(spark):
    df = make_series(spark, [0, 1])
    assert collect_column(grids.build_future_grid(df, 3 * HOUR, 2), "obs_time") == [
        hour(4),
        hour(7),
    ]
    assert grids.series_extent(df, min_rows=3).first()[1:] == (
        hour(0),
        hour(1),
        2,
        False,
    )


def test_add_missing_steps_forward_fills_only_carry_columns(spark):
    df = make_series(spark, [1, 2], hours=[0, 3]).withColumn("y", F.col("x"))
    filled_df = grids.add_missing_steps(df, carry=["y"])
    assert collect_column(filled_df, "x") == [1, None, None, 2]
    assert collect_column(filled_df, "y") == [1, 1, 1, 2]


def test_large_gap_is_exploded_in_bounded_chunks(spark):
    n_hours = 300 * 8766
    df = make_series(spark, [1, 2], hours=[0, n_hours])
    for result_df, expected in (
        (grids.add_missing_steps(df), n_hours + 1),
        (grids.find_missing_times(df), n_hours - 1),
    ):
        assert result_df.agg(F.count("*"), F.count_distinct("obs_time")).first() == (
            expected,
            expected,
        )
        assert get_physical_plan(result_df).count("explode(sequence(") == 2
