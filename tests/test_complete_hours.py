"""Test that ``CompleteHours`` needs only one shuffle."""

from __future__ import annotations

from isotherm.schema import SIDES
from isotherm.streaming.readings import CompleteHours
from tests.support import get_physical_plan, make_series, collect_column


def test_aligns_readings_with_neighbours_in_one_shuffle(spark):
    stations_df = spark.range(1).selectExpr(
        "'A' as station_id", "true as is_main", *[f"'A' {side}_id" for side in SIDES]
    )
    readings_df = make_series(spark, [1.0, None, 3.0], [0, 1, 30]).selectExpr(
        "*", "x as temp", "x as pres"
    )
    complete_df = CompleteHours(stations_df).compute(readings_df)
    assert get_physical_plan(complete_df).count("Exchange hashpartitioning") == 1
    assert collect_column(complete_df, "temp") == [1.0, 3.0]
