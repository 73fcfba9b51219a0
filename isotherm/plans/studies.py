"""End-to-end pipelines that build the final output tables from raw readings in one run.

The two model studies are resumable: a rerun with the same output directory and inputs reuses all
completed stages. Changing the inputs or ``trees`` invalidates those stages. ``trees`` overrides the
number of trees configured for each model in ``models.presets``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import __version__
from isotherm.datasets import (
    exploration,
    preparation,
    rain,
    regressors,
    snapshots,
    targets,
)
from isotherm.datasets.preparation import RAIN_START
from isotherm.evaluation.classification import compare_classifiers
from isotherm.evaluation.regression import mae_by_month, regression_metrics
from isotherm.functions.columns import stack_cases
from isotherm.models import baselines, presets
from isotherm.models.recipes import (
    half_day_predictions,
    half_day_rows,
    period_trials,
    rain_trial,
)
from isotherm.models.sarimax import sarimax_fit
from isotherm.models.trials import union_predictions
from isotherm.operators.grids import find_grid_mismatches
from isotherm.operators.profiles import class_balance, seasonal_profile
from isotherm.operators.selection import union_with_label, slice_time
from isotherm.operators.splits import is_training, split_last_rows
from isotherm.plans.baselines import DAILY_BASELINES
from isotherm.schema import DAILY, HALF_DAILY
from isotherm.session import run_concurrently
from isotherm.sources import storage
from isotherm.sources.outputs import Workspace, materialize
from isotherm.sources.tables import (
    read_deduplicated_daily,
    read_deduplicated_hourly,
    read_table,
    resolve_table_path,
)


def exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all data quality and climate tables, and return the row and station counts of each written table."""
    raw_hourly, raw_daily = (
        read_table(spark, input_dir, name)
        for name in ("hourly_readings", "daily_readings")
    )
    hourly = materialize(read_deduplicated_hourly(spark, input_dir))
    daily = materialize(read_deduplicated_daily(spark, input_dir))
    tables = {
        "gap_report": exploration.build_gap_report(raw_hourly, raw_daily),
        "grid_mismatches": find_grid_mismatches(raw_hourly),
        "null_profile": exploration.null_profile(hourly, daily),
        "null_profile_by_year": exploration.null_profile(hourly, daily, by_year=True),
        "code_inventory": exploration.build_code_inventory(raw_hourly),
        "wet_day_share": exploration.compute_wet_day_percentages(daily),
        "seasonal_profile": seasonal_profile(daily, "temp"),
        "temperature_moving_means": exploration.compute_temperature_moving_averages(
            daily
        ),
        "monthly_temperature_box": exploration.compute_monthly_temperature_box_stats(
            daily
        ),
        "diurnal_profile": exploration.diurnal_profile(hourly),
        "hour_month_matrix": exploration.pivot_diurnal_profile(hourly),
        "rain_climatology": exploration.compute_rain_climatology(hourly),
        "daily_rain_trend": exploration.compute_daily_rain_trend(hourly),
    }
    written = Workspace(spark, "exploration_report", output_dir).write_all(tables)
    count_exprs = [
        F.count("*").alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
    ]
    return union_with_label(
        {name: table.agg(*count_exprs) for name, table in written.items()}, "table_name"
    )


def temperature_study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Compare three baselines, three boosted models and the half-day ARMA model on day and night temperatures."""
    study = _StudyContext(spark, "temperature_study_run", input_dir, output_dir, trees)
    filled = study.stage("filled", lambda: preparation.filled_hours(study.readings))
    combined = study.stage(
        "combined", lambda: preparation.combined_panel(filled, study.stations)
    )

    def fit_predict_boosted(dataset: DataFrame) -> DataFrame:
        return union_predictions(period_trials(dataset, trees), "period")

    def fit_predict_sarimax() -> DataFrame:
        dataset = half_day_rows(regressors.half_day_regressors(filled))
        return half_day_predictions(
            dataset, sarimax_fit(dataset, presets.HALF_DAY_SARIMAX, HALF_DAILY)
        )

    predictions = study.stages(
        "predictions",
        {
            "baselines": lambda: baselines.daily_forecasts(
                targets.day_night_pairs(filled)
            ),
            "boosted_snapshot": lambda: fit_predict_boosted(
                snapshots.snapshot_features(filled)
            ),
            "boosted_lag": lambda: fit_predict_boosted(snapshots.lag_features(filled)),
            "boosted_spatial": lambda: fit_predict_boosted(
                snapshots.spatial_features(combined)
            ),
            "sarimax_half_day": fit_predict_sarimax,
        },
    )
    common_cols = ["obs_date", "period", "actual"]
    unpivot_expr = stack_cases(
        "model", {name: {"prediction": name} for name in DAILY_BASELINES}
    )
    baseline_predictions = predictions.pop("baselines").select(
        *common_cols, unpivot_expr
    )
    predictions["sarimax_half_day"] = predictions["sarimax_half_day"].withColumn(
        "obs_date", F.to_date("period_start")
    )
    model_predictions = {
        name: table.select(*common_cols, "prediction")
        for name, table in predictions.items()
    }
    all_predictions = baseline_predictions.unionByName(
        union_with_label(model_predictions, "model")
    )
    return study.workspace.write(
        "comparison",
        regression_metrics(
            all_predictions, ["model", "period"], count_all="n_test"
        ).withColumnRenamed("n", "n_scored"),
        mae_by_month=mae_by_month(all_predictions, "obs_date", ["model", "period"]),
    )


def rain_study_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Compare four baselines and four classifiers for next-day rain."""
    study = _StudyContext(spark, "rain_study_run", input_dir, output_dir, trees)
    filled = study.stage(
        "filled",
        lambda: slice_time(preparation.filled_hours(study.readings), RAIN_START),
    )
    panel = study.stage(
        "rain", lambda: preparation.combined_panel(filled, study.stations)
    )
    datasets = study.stages(
        "features",
        {
            "daily": lambda: split_last_rows(
                rain.rain_daily_features(filled), targets.TEST_DAYS, DAILY
            ),
            "snapshot": lambda: split_last_rows(
                rain.rain_snapshot_features(panel), targets.TEST_DAYS, DAILY
            ),
        },
    )
    model_inputs = {
        name: dataset.withColumnRenamed("rain_tomorrow", "actual")
        for name, dataset in datasets.items()
    }
    predictions = study.stages(
        "predictions",
        {
            "baselines": lambda: baselines.rain_forecasts(datasets["daily"]),
            "boosted_daily": lambda: rain_trial(
                model_inputs["daily"], "boosted", trees
            ).predictions(),
            "boosted_snapshot": lambda: rain_trial(
                model_inputs["snapshot"], "boosted", trees
            ).predictions(),
            "forest": lambda: rain_trial(
                model_inputs["snapshot"], "forest", trees
            ).predictions(),
            "adaboost": lambda: rain_trial(
                model_inputs["snapshot"], "adaboost", trees
            ).predictions(),
        },
    )
    baseline_predictions = predictions.pop("baselines").withColumnRenamed(
        "baseline", "model"
    )
    labels = union_with_label(
        {name: table.select("actual", "split") for name, table in model_inputs.items()},
        "feature_set",
    )
    return study.workspace.write(
        "comparison",
        compare_classifiers(
            baseline_predictions.unionByName(union_with_label(predictions, "model")),
            ["model"],
        ),
        wet_training_days=class_balance(
            labels.filter(is_training()), "actual", ["feature_set"]
        ),
    )


class _StudyContext:
    """Holds a study's inputs and runs its stages, building each stage's table once per input version."""

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        input_dir: str,
        output_dir: str | None,
        trees: int | None,
    ):
        input_paths = [
            resolve_table_path(spark, input_dir, name)
            for name in ("hourly_readings", "stations")
        ]
        self.version = storage.fingerprint(spark, input_paths, __version__, trees)
        self.readings = read_table(spark, input_dir, "hourly_readings")
        self.stations = read_table(spark, input_dir, "stations")
        self.workspace = Workspace(spark, job, output_dir)

    def stage(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return self.workspace.stage(name, self.version, builder)

    def stages(
        self, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        tasks = {
            name: partial(self.stage, f"{folder}/{name}", builder)
            for name, builder in builders.items()
        }
        return run_concurrently(self.workspace.spark, tasks)
