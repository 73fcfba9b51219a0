"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from isotherm.cli import discover_jobs
from tests.support import assert_same_rows, get_physical_plan, settings

JOBS = discover_jobs()


@pytest.mark.parametrize(
    "name",
    [
        "filled_hours",
        "gap_list",
        "resampled_means",
        "lag_features",
        "three_hour_regressors",
        "concurrent_regressors",
        "daily_summary_features",
    ],
)
def test_unskewed_data_uses_one_shuffle_and_no_python_udfs(spark, sample, name):
    plan = get_physical_plan(JOBS[name](spark, sample))
    assert plan.count("Exchange ") == 1
    assert not re.search("SinglePartition|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_stations",
        "spatial_features",
        "rain_roc_auc",
        "rain_threshold_sweep",
        "residual_qq_points",
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_exchanges(spark, sample, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition",
        get_physical_plan(JOBS[name](spark, sample)),
    )


def test_scan_prunes_columns_and_pushes_down_time_filter(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(JOBS["day_night_pairs"](spark, sample))
    assert (
        "ReadSchema: struct<seq:bigint,station_id:string,obs_time:timestamp_ntz,temp:double>"
        in plan
    )
    assert "GreaterThanOrEqual(obs_time,2018-01-01T00:00)" in plan


def simulate_executor_loss(spark):
    """Forget every cached block and shuffle file, as the loss of all executors would."""
    jsc = spark.sparkContext._jsc
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("name", ["nearest_stations", "residual_distribution"])
def test_result_is_unchanged_after_executor_loss(spark, awkward, name):
    result = JOBS[name](spark, awkward)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result.toArrow(), expected)
