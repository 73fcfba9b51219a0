from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from isotherm.functions import times, weather
from isotherm.schema import HOUR
from tests.support import hour


def evaluate(spark, *columns):
    return [*spark.range(1).select(*columns).first()]


def test_timestamps_in_session_timezone_dst_gap_are_not_adjusted(spark):
    dst_gap_time = times.timestamp_literal("2024-03-10 02:30:15")
    assert evaluate(
        spark,
        times.shift_time(dst_gap_time, HOUR),
        times.bucket_start(dst_gap_time, 2 * HOUR),
        times.from_epoch_seconds(times.epoch_seconds(dst_gap_time)),
    ) == [
        datetime(2024, 3, 10, 3, 30, 15),
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 2, 30, 15),
    ]


def test_bucket_start_floors_pre_epoch_timestamps(spark):
    start = times.bucket_start(times.timestamp_literal("1969-12-31 22:59:59"), 3 * HOUR)
    assert evaluate(spark, start) == [datetime(1969, 12, 31, 21)]


@pytest.mark.parametrize(
    ("clock", "period", "start", "cutoff", "quarter"),
    [
        ("00:00:00", "night", -6, -9, "Night"),
        ("05:59:59", "night", -6, -9, "Night"),
        ("06:00:00", "day", 6, 3, "Morning"),
        ("17:59:59", "day", 6, 3, "Day"),
        ("18:00:00", "night", 18, 15, "Evening"),
    ],
)
def test_half_day_boundaries(spark, clock, period, start, cutoff, quarter):
    timestamp = times.timestamp_literal(f"2024-01-01 {clock}")
    funcs = (
        times.half_day_period,
        times.half_day_start,
        times.snapshot_cutoff,
        times.time_of_day,
    )
    assert evaluate(spark, *[func(timestamp) for func in funcs]) == [
        period,
        hour(start),
        hour(cutoff),
        quarter,
    ]


def test_calendar_features(spark):
    timestamp = times.timestamp_literal("2024-12-31 06:00:00")
    assert evaluate(spark, *times.calendar_parts(timestamp).values()) == [
        2024,
        12,
        31,
        366,
    ]
    assert evaluate(spark, times.date_ordinal(timestamp)) == [
        date(2024, 12, 31).toordinal()
    ]
    assert evaluate(
        spark, *times.encode_hour_of_day(timestamp).values()
    ) == pytest.approx([1, 0])
    seasons = evaluate(
        spark, *[times.season(F.lit(month)) for month in (2, 3, 8, 11, 12)]
    )
    assert seasons == ["winter", "spring", "summer", "autumn", "winter"]


def test_derived_quantities(spark):
    null = F.lit(None).cast("double")
    assert evaluate(
        spark,
        weather.dew_point(F.lit(20.0), F.lit(50.0)),
        weather.row_sum([F.lit(1.5), null]),
        weather.threshold_flag(null),
        weather.threshold_flag(F.lit(0.5), 0.5),
        weather.threshold_flag(F.lit(0.5), 0.5, inclusive=True),
        weather.smoothed_ratio(F.lit(1.0), F.lit(-1e-5)),
    ) == [10.0, 1.5, 0, 0, 1, None]
