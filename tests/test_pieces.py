"""Test that packing series into chunks to reduce shuffle size is lossless."""

from __future__ import annotations

import pytest

from isotherm.operators.joins import align_stations
from isotherm.operators.pieces import repartition_series
from isotherm.operators.windows import add_lags
from isotherm.session import create_local_dataframe
from tests.support import get_physical_plan


def collect_as_strings(df):
    """Collect rows as sorted strings so that comparisons distinguish NaN from null and 0.0 from -0.0."""
    return sorted(
        df.selectExpr("string(struct(*)) as text").toArrow()["text"].to_pylist()
    )


def make_hourly_df(spark, n_rows, station_expr):
    return spark.range(0, n_rows, 1, 2).selectExpr(
        f"{station_expr} as station_id",
        "timestampadd(minute, 60 * (id + id div 700) + int(id % 997 = 0), timestamp_ntz'1969-06-01') as obs_time",
        "get(array(0d, -0d, double('nan'), null, double('inf'), 1e-300d), int(id % 6)) as odd",
        "id % 1000 / 10d as tenths",
        "sin(id) as dense",
        "nullif(id, 17) as seq",
        "if(id % 3 = 0, 9223372036854775807, -9223372036854775807) as huge",
        "date_from_unix_date(int(id div 24)) as date",
    )


@pytest.mark.parametrize(
    "station",
    [
        "nullif(string(id div 70000), '1')",
        "string(id % 5000)",
        "string(if(id % 50 = 0, id, -1))",
    ],
    ids=["long", "short", "mixed"],
)
def test_repartition_preserves_values_and_avoids_extra_window_shuffle(spark, station):
    hourly_df = make_hourly_df(spark, 150_000, station)
    result = repartition_series(hourly_df, ["station_id"], 150_000)
    assert result.dtypes == hourly_df.dtypes and collect_as_strings(
        result
    ) == collect_as_strings(hourly_df)
    assert get_physical_plan(add_lags(result, ["tenths"], [1])).count("Exchange ") == 1


def test_partition_count_scales_with_row_count(spark):
    hourly_df = make_hourly_df(spark, 10, "string(id)")
    assert ", 500), REPARTITION_BY_NUM" in get_physical_plan(
        repartition_series(hourly_df, ["station_id"], 500_000_000)
    )
    assert (
        repartition_series(hourly_df.filter("seq < 0"), ["station_id"], 0).collect()
        == []
    )


@pytest.mark.parametrize("n_more", [0, 40], ids=["few mains", "a neighbour of many"])
def test_compressed_alignment_matches_uncompressed(spark, n_more):
    hourly_df = make_hourly_df(spark, 30_000, "if(id % 7 = 0, 'B', 'A')").union(
        make_hourly_df(spark, 100, "'C'")
    )
    main_stations = [("A", "B", "C"), ("B", None, "absent"), ("silent", "C", "C")]
    main_stations += [(str(n), "C", None) for n in range(n_more)]
    neighbors_df = create_local_dataframe(
        spark, main_stations, "station_id string, west_id string, east_id string"
    )
    stations = neighbors_df.selectExpr("*", "true as is_main")
    args = (hourly_df, stations, ["odd", "dense"], ["odd", "tenths"], ["west", "east"])
    compressed = align_stations(*args, compress=True)
    expected = align_stations(*args)
    assert compressed.dtypes == expected.dtypes and collect_as_strings(
        compressed
    ) == collect_as_strings(expected)
