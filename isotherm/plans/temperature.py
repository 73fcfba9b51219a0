"""Jobs that forecast temperature with one linear or tree model pooled over all stations.

Each job writes its test ``predictions`` and evaluation reports. ``trees`` overrides the maximum
number of trees configured in ``models.presets``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.datasets.snapshots import DAY_HOUR, NIGHT_HOUR
from isotherm.datasets.summaries import HOURLY_LAG_FEATURES
from isotherm.evaluation.regression import mae_by_month, regression_metrics
from isotherm.models import presets
from isotherm.models.linear import fit_least_squares, fit_ridge
from isotherm.models.recipes import period_trials
from isotherm.models.trees import BoostingParams, fit_boosted, fit_forest
from isotherm.models.trials import (
    Trial,
    union_predictions,
    union_feature_importances,
    union_split_counts,
    get_feature_names,
    forecast_latest,
    split_holdout_rows,
    split_holdout_year,
)
from isotherm.operators.grids import series_extent
from isotherm.operators.selection import union_with_label
from isotherm.plans import features
from isotherm.schema import DAILY, HOURLY, SIDES
from isotherm.session import run_concurrently
from isotherm.sources.archive import extract_observations
from isotherm.sources.outputs import Workspace, materialize

MIN_PANEL_ROWS = 1000
HOURS_PER_WEEK = 168


def boosted_snapshot_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day_hour: int = DAY_HOUR,
    night_hour: int = NIGHT_HOUR,
    trees: int | None = None,
) -> DataFrame:
    """Forecast the upcoming day and night temperatures with boosted trees on single-station snapshot features."""
    dataset = features.snapshot_features(spark, input_dir, day_hour, night_hour)
    return _forecast_periods(
        Workspace(spark, "boosted_snapshot_forecast", output_dir), dataset, trees
    )


def boosted_lag_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    aligned: bool = False,
    trees: int | None = None,
) -> DataFrame:
    """Forecast the upcoming day and night temperatures with boosted trees on lags, trends and rolling statistics."""
    dataset = features.lag_features(spark, input_dir, aligned)
    return _forecast_periods(
        Workspace(spark, "boosted_lag_forecast", output_dir), dataset, trees
    )


def boosted_spatial_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    day_hour: int = DAY_HOUR,
    night_hour: int = NIGHT_HOUR,
    sides: Sequence[str] = SIDES,
    aligned: bool = False,
    cautious: bool = False,
    trees: int | None = None,
) -> DataFrame:
    """Forecast a main station's upcoming day and night temperatures with boosted trees, including neighbour features.

    ``cautious`` selects the regularised preset: a lower learning rate and lower row and feature sampling rates.
    """
    settings = (
        presets.REGULARIZED_PERIOD_BOOSTING if cautious else presets.PERIOD_BOOSTING
    )
    dataset = features.spatial_features(
        spark, input_dir, day_hour, night_hour, sides, aligned
    )
    return _forecast_periods(
        Workspace(spark, "boosted_spatial_forecast", output_dir),
        dataset,
        trees,
        settings,
    )


def boosted_next_day_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lags: bool = False,
    trees: int | None = None,
) -> DataFrame:
    """Forecast the next day's day and night temperatures from the evening snapshot, or lag features if ``lags`` is set."""
    dataset = features.evening_features(spark, input_dir, lags)
    return _forecast_periods(
        Workspace(spark, "boosted_next_day_forecast", output_dir), dataset, trees
    )


def tree_feature_importance(
    spark: SparkSession, input_dir: str, k: int = 12, trees: int | None = None
) -> DataFrame:
    """Return the top ``k`` features by gain for the day and night models of the snapshot, lag and spatial sets."""
    builders = {
        "snapshot": features.snapshot_features,
        "lag": features.lag_features,
        "spatial": features.spatial_features,
    }

    def compute_importances(name: str) -> DataFrame:
        return union_feature_importances(
            period_trials(builders[name](spark, input_dir), trees), "period", k
        )

    return union_with_label(
        run_concurrently(
            spark, {name: partial(compute_importances, name) for name in builders}
        ),
        "feature_set",
    )


def boosted_daily_mean_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Forecast the next day's mean temperature with boosted trees on daily aggregates of the hourly readings."""
    dataset = split_holdout_rows(
        features.daily_summary_features(spark, input_dir), "target", DAILY
    )
    settings = presets.with_num_trees(presets.DAILY_MEAN_BOOSTING, trees)
    trial = Trial(
        fit_boosted(dataset, get_feature_names(dataset), DAILY, settings),
        dataset,
        DAILY,
    )
    workspace = Workspace(spark, "boosted_daily_mean_forecast", output_dir)
    return _write_predictions_and_reports(
        workspace, trial.predictions(), importances=trial.ranking(15)
    )


def boosted_panel_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Forecast hourly temperature a day ahead with boosted trees on features from a main station and three neighbours."""
    workspace = Workspace(spark, "boosted_panel_forecast", output_dir)
    dataset = split_holdout_year(
        features.hourly_panel_features(spark, input_dir), "target", HOURLY
    )
    series_sizes = materialize(series_extent(dataset, HOURLY, MIN_PANEL_ROWS))
    dataset = extract_observations(dataset, series_sizes.filter("enough"))
    settings = presets.with_num_trees(presets.PANEL_BOOSTING, trees)
    trial = Trial(
        fit_boosted(dataset, get_feature_names(dataset), HOURLY, settings),
        dataset,
        HOURLY,
    )
    excluded_stations = series_sizes.filter("not enough").drop("enough")
    return _write_predictions_and_reports(
        workspace,
        trial.predictions(),
        importances=trial.ranking(20),
        refused_stations=excluded_stations,
    )


def next_24_hours_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    aligned: bool = False,
    trees: int | None = None,
) -> DataFrame:
    """Fit boosted trees on hourly lags, test on each station's last week, and forecast the following 24 hours."""
    hourly_features = materialize(
        features.hourly_lag_features(spark, input_dir, aligned)
    )
    dataset = split_holdout_rows(
        hourly_features.select(*HOURLY.columns, *HOURLY_LAG_FEATURES, "target"),
        "target",
        HOURLY,
        HOURS_PER_WEEK,
    )
    settings = presets.with_num_trees(presets.HOURLY_LAG_BOOSTING, trees)
    trial = Trial(
        fit_boosted(dataset, HOURLY_LAG_FEATURES, HOURLY, settings), dataset, HOURLY
    )
    forecasts_by_kind = {
        "test": trial.predictions().withColumn(
            "forecast_time", F.lit(None).cast("timestamp_ntz")
        ),
        "future": forecast_latest(trial.model, hourly_features).withColumn(
            "actual", F.lit(None).cast("double")
        ),
    }
    forecasts = union_with_label(forecasts_by_kind, "kind").select(
        *HOURLY.columns, "kind", "forecast_time", "actual", "prediction"
    )
    return _write_predictions_and_reports(
        Workspace(spark, "next_24_hours_forecast", output_dir), forecasts
    )


def ridge_daily_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the next day's mean temperature by ridge regression on standardised daily aggregates."""
    workspace = Workspace(spark, "ridge_daily_forecast", output_dir)
    return _write_predictions_and_reports(
        workspace, _fit_ridge_trial(spark, input_dir).predictions()
    )


def ridge_coefficient_ranking(
    spark: SparkSession, input_dir: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` largest ridge coefficients, to identify the main predictors of next-day temperature."""
    return _fit_ridge_trial(spark, input_dir).ranking(k, "weight")


def linear_daily_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the next day's temperature by least squares on lags from the daily archive."""
    dataset = split_holdout_rows(
        features.daily_lag_features(spark, input_dir), "target", DAILY
    )
    trial = Trial(
        fit_least_squares(dataset, get_feature_names(dataset)), dataset, DAILY
    )
    return _write_predictions_and_reports(
        Workspace(spark, "linear_daily_forecast", output_dir), trial.predictions()
    )


def tree_daily_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trees: int | None = None,
) -> DataFrame:
    """Forecast the next day's temperature from daily lags with a random forest and with boosted trees."""
    dataset = split_holdout_rows(
        features.daily_lag_features(spark, input_dir), "target", DAILY
    )
    forest_settings, boosting_settings = (
        presets.with_num_trees(preset, trees)
        for preset in (presets.DAILY_LAG_FOREST, presets.DAILY_LAG_BOOSTING)
    )
    fit_tasks = {
        "forest": partial(
            fit_forest, dataset, get_feature_names(dataset), DAILY, forest_settings
        ),
        "boosted": partial(
            fit_boosted, dataset, get_feature_names(dataset), DAILY, boosting_settings
        ),
    }
    trials = {
        name: Trial(model, dataset, DAILY)
        for name, model in run_concurrently(spark, fit_tasks).items()
    }
    workspace = Workspace(spark, "tree_daily_forecasts", output_dir)
    reports = {
        "importances": union_feature_importances(trials, "model"),
        "split_counts": union_split_counts(trials, "model"),
    }
    return _write_predictions_and_reports(
        workspace, union_predictions(trials, "model"), ["model"], **reports
    )


def _write_predictions_and_reports(
    workspace: Workspace,
    predictions: DataFrame,
    group_cols: Sequence[str] = (),
    **reports: DataFrame,
) -> DataFrame:
    written = workspace.write("predictions", predictions, **reports)
    workspace.report(scores=regression_metrics(written, group_cols))
    return written


def _forecast_periods(
    workspace: Workspace,
    dataset: DataFrame,
    trees: int | None,
    settings: BoostingParams = presets.PERIOD_BOOSTING,
) -> DataFrame:
    trials = period_trials(dataset, trees, settings)
    predictions = workspace.write(
        "predictions",
        union_predictions(trials, "period"),
        importances=union_feature_importances(trials, "period", 12),
        split_counts=union_split_counts(trials, "period"),
    )
    workspace.report(
        scores=regression_metrics(predictions, ["period"]),
        mae_by_month=mae_by_month(predictions, "obs_date", ["period"]),
    )
    return predictions


def _fit_ridge_trial(spark: SparkSession, input_dir: str) -> Trial:
    dataset = split_holdout_rows(
        features.daily_linear_features(spark, input_dir), "target", DAILY
    )
    return Trial(fit_ridge(dataset, get_feature_names(dataset)), dataset, DAILY)
