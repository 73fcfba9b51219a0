"""Streaming job entry points. ``files_per_batch`` limits the number of input files per micro-batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import __version__
from isotherm.datasets.targets import TEST_DAYS
from isotherm.functions.times import PERIOD_HOURS
from isotherm.models import presets
from isotherm.models.sarimax import sarimax_fit
from isotherm.operators.splits import is_test, split_last_rows
from isotherm.plans import features
from isotherm.schema import HALF_DAILY, HOUR, PERIODS
from isotherm.sources import storage
from isotherm.sources.outputs import Workspace
from isotherm.sources.tables import read_table, stream_table, resolve_table_path
from isotherm.streaming.readings import CompleteHours, HalfDayMeans, RollingStats
from isotherm.streaming.views import ViewMaintainer
from isotherm.streaming.walk_forward import forecast_stream, store_forecasts


def stream_half_day_means(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each station's day and night aggregates, handling late and duplicate readings."""
    maintainer = ViewMaintainer(
        HalfDayMeans(), Workspace(spark, "stream_half_day_means", output_dir)
    )
    return maintainer.catch_up(
        stream_table(spark, input_dir, "hourly_readings", files_per_batch)
    )


def stream_rolling_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the six-hour rolling mean and standard deviation of temperature."""
    maintainer = ViewMaintainer(
        RollingStats(), Workspace(spark, "stream_rolling_stats", output_dir)
    )
    return maintainer.catch_up(
        stream_table(spark, input_dir, "hourly_readings", files_per_batch)
    )


def stream_complete_hours(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit a main station's hourly row, with gradients, once it and all its neighbours have reported."""
    view = CompleteHours(read_table(spark, input_dir, "stations"))
    maintainer = ViewMaintainer(
        view, Workspace(spark, "stream_complete_hours", output_dir)
    )
    return maintainer.catch_up(
        stream_table(spark, input_dir, "hourly_readings", files_per_batch)
    )


def stream_walk_forward(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Fit the half-day models, then stream walk-forward forecasts over each station's last year.

    The year is split into ``batches`` chronological slices, one per micro-batch. An interrupted run
    resumes from its last slice, using the stored models and state.

    The state is only valid for the models that produced it, so each version of the archive gets its
    own stream and forecast table.
    """
    workspace = Workspace(spark, "stream_walk_forward", output_dir)
    spec = presets.HALF_DAY_SARIMAX
    version = storage.fingerprint(
        spark,
        [resolve_table_path(spark, input_dir, "hourly_readings")],
        __version__,
        batches,
    )

    def build_periods() -> DataFrame:
        regressors = features.half_day_regressors(spark, input_dir).withColumnRenamed(
            "temp", "actual"
        )
        return split_last_rows(regressors, len(PERIODS) * TEST_DAYS, HALF_DAILY)

    periods = workspace.stage("periods", version, build_periods)
    models = workspace.stage(
        "models", version, lambda: sarimax_fit(periods, spec, HALF_DAILY)
    )
    test_slices = periods.filter(is_test()).withColumn(
        "slice", F.ntile(batches).over(HALF_DAILY.ordered)
    )
    landing_dir = f"arrivals-{version}"
    for slice_id in range(
        max(len(storage.list_dir(spark, workspace.path(landing_dir))), 1), batches + 1
    ):
        workspace.stage(
            f"{landing_dir}/{slice_id}",
            version,
            partial(test_slices.where, F.col("slice") == slice_id),
        )
        stream_df = spark.readStream.schema(periods.schema).parquet(
            workspace.path(landing_dir), recursiveFileLookup=True
        )
        forecasts = store_forecasts(
            forecast_stream(stream_df, models, spec, HALF_DAILY, PERIOD_HOURS * HOUR),
            workspace.path(f"forecasts-{version}"),
            workspace.path(f"checkpoint-{version}"),
        )
    return forecasts
