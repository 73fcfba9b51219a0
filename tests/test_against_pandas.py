"""Test imputation, window and resampling operators against pandas on generated series with gaps and nulls."""

from __future__ import annotations

from itertools import accumulate

import hypothesis
import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies
from pyspark.sql import functions as F

from isotherm.operators import impute, resample, windows
from isotherm.schema import HOUR, READINGS
from isotherm.session import create_local_dataframe
from tests.support import to_sorted_pandas, hour

VALUE = strategies.none() | strategies.integers(-500, 500).map(
    lambda tenths: tenths / 10
)
HOUR_GAPS = strategies.sampled_from([1, 1, 1, 2, 7, 400])
NETWORKS = strategies.lists(
    strategies.lists(strategies.tuples(HOUR_GAPS, VALUE), min_size=1, max_size=30),
    min_size=12,
    max_size=12,
)
HYPOTHESIS_SETTINGS = hypothesis.settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(hypothesis.HealthCheck),
)

# Case name -> (Spark operator, output column, pandas equivalent).
CASES = {
    "forward": (lambda df: impute.fill_forward(df, ["x"]), "x", lambda x: x.ffill()),
    "backward": (lambda df: impute.fill_backward(df, ["x"]), "x", lambda x: x.bfill()),
    "interpolate": (
        lambda df: impute.interpolate_linear(df, ["x"]),
        "x",
        lambda x: x.interpolate(),
    ),
    "interpolate in blocks": (
        lambda df: impute.interpolate_linear(df, ["x"], READINGS, limit=2),
        "x",
        lambda x: x.interpolate(limit=2) if len(x) > 2 else x.interpolate(),
    ),
    "diff": (
        lambda df: windows.add_diffs(df, ["x"], [2]),
        "x_diff_2",
        lambda x: x.diff(2),
    ),
    "lagged diff": (
        lambda df: windows.add_lagged_diffs(df, ["x"]),
        "x_trend",
        lambda x: x.diff().shift(),
    ),
    "lead": (
        lambda df: windows.add_leads(df, "x", [2]),
        "target_2",
        lambda x: x.shift(-2),
    ),
    "deviation": (
        lambda df: windows.add_rolling_stats(df, "x", [2]),
        "x_std_2",
        lambda x: x.rolling(2).std(),
    ),
    "prior mean": (
        lambda df: windows.add_rolling_stats(df, "x", [2], prior=True),
        "x_mean_2",
        lambda x: x.rolling(2).mean().shift(),
    ),
    "even centred mean": (
        lambda df: windows.rolling_mean_centered(df, "x", 2),
        "centred_2",
        lambda x: x.rolling(2, center=True).mean(),
    ),
    "mean ahead": (
        lambda df: windows.add_forward_rolling_mean(df, "x", 2),
        "ahead_2",
        lambda x: x.rolling(2).mean().shift(-2),
    ),
    "recent event": (
        lambda df: windows.add_recent_event_flags(df, "x", [2]),
        "x_in_last_2",
        lambda x: (x.shift(1) + x.shift(2) > 0).astype(float),
    ),
}


def make_spark_and_pandas_dfs(spark, network):
    rows = [
        (f"{station_index:02d}", hour(offset), value)
        for station_index, readings in enumerate(network)
        for offset, (_, value) in zip(
            accumulate(gap_hours for gap_hours, _ in readings), readings
        )
    ]
    df = create_local_dataframe(
        spark, rows[::-1], "station_id string, obs_time timestamp_ntz, x double"
    )
    return df, pd.DataFrame(rows, columns=df.columns).astype({"x": float})


@pytest.mark.parametrize("case", CASES)
@HYPOTHESIS_SETTINGS
@hypothesis.given(network=NETWORKS)
def test_row_operators_match_pandas(spark, case, network):
    spark_op, output_col, pandas_op = CASES[case]
    df, pdf = make_spark_and_pandas_dfs(spark, network)
    result = to_sorted_pandas(spark_op(df), "station_id", "obs_time")[output_col]
    np.testing.assert_allclose(
        result, pdf.groupby("station_id").x.transform(pandas_op), atol=1e-5
    )


@HYPOTHESIS_SETTINGS
@hypothesis.given(network=NETWORKS)
def test_resampling_matches_pandas(spark, network):
    df, pdf = make_spark_and_pandas_dfs(spark, network)
    aggregates = resample.build_aggregates(
        {"x": ["mean", "min", "max", "std"]}
    ) | resample.bucket_endpoints("x")
    resampled_df = resample.resample_agg(
        df, 6 * HOUR, aggregates, {"x_sum": F.sum("x")}
    )
    expected = pdf.set_index("obs_time").groupby("station_id").x.resample("6h")
    np.testing.assert_allclose(
        to_sorted_pandas(resampled_df, "station_id", "obs_time")[
            ["x_mean", "x_min", "x_max", "x_std", "x_last_known", "x_sum"]
        ],
        expected.agg(["mean", "min", "max", "std", "last", "sum"]),
        atol=1e-9,
    )
