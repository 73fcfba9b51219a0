from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from isotherm.operators import selection
from isotherm.session import create_local_dataframe
from tests.support import hour, make_series, collect_column


def test_selects_drops_and_renames_columns(spark):
    df = make_series(spark, [1.0]).withColumn("empty", F.lit(None).cast("double"))
    assert selection.select_available(df, ["x", "absent", "station_id"]).columns == [
        "x",
        "station_id",
    ]
    assert selection.select_features(df, exclude=["empty"]).columns == ["x"]
    assert selection.drop_empty_columns(df).columns == ["station_id", "obs_time", "x"]
    assert selection.rename_measures(df, ["x"], "_west", {"empty": "none"}).columns[
        2:
    ] == ["x_west", "none"]


def test_slice_time_includes_full_day_for_end_date_but_not_end_datetime(spark):
    df = make_series(spark, [0, 1, 2, 3], hours=[23, 24, 47.5, 48])
    assert collect_column(
        selection.slice_time(df, "2024-01-02", "2024-01-02"), "x"
    ) == [1, 2]
    assert collect_column(selection.slice_time(df, end=date(2024, 1, 1)), "x") == [0]
    assert collect_column(selection.slice_time(df, end=datetime(2024, 1, 2)), "x") == [
        0,
        1,
    ]


def test_on_the_hour_excludes_nonzero_seconds(spark):
    assert collect_column(
        selection.on_the_hour(
            make_series(spark, [0, 1, 2], hours=[0, 1 + 1 / 3600, 2])
        ),
        "x",
    ) == [0, 2]


def test_filters_by_hour_and_month(spark):
    df = make_series(spark, range(48))
    assert collect_column(selection.filter_hours(df, 23, 1), "x") == [
        0,
        1,
        23,
        24,
        25,
        47,
    ]
    assert collect_column(selection.snapshot_at_hour(df, 5), "x", "obs_date") == [5, 29]
    assert selection.filter_months(df, [12, 1, 2]).count() == 48
    assert selection.filter_months(df, [6]).count() == 0


def test_coerce_numeric_accepts_only_finite_decimals(spark):
    # The malformed inputs are intentional.
    cases = {
        " 3.1 ": 3.1,
        "-2e1": -20.0,
        ".5": 0.5,
        "1d": None,
        "0x10": None,
        "NaN": None,
        "1e999": None,
        "1\n": None,
    }
    df = create_local_dataframe(
        spark, [(raw, raw) for raw in cases], "cell string, x string"
    )
    assert dict(selection.coerce_numeric(df, ["x"]).collect()) == cases


def test_head_tail_and_top_k(spark):
    df = make_series(spark, [5, 9, 9, 1]).withColumn("name", F.hour("obs_time"))
    assert collect_column(selection.head_tail(df, 2), "x", "place") == [5, 9]
    assert collect_column(selection.head_tail(df, 2, from_end=True), "x", "place") == [
        1,
        9,
    ]
    assert collect_column(
        selection.top_k(df, "x", 3, "name", ["station_id"]), "name", "place"
    ) == [1, 2, 0]


def test_common_times(spark):
    result = selection.common_times(
        make_series(spark, [0] * 3, [0, 1, 1]), make_series(spark, [0] * 2, [1, 2])
    )
    assert collect_column(result, "obs_time") == [hour(1)]
