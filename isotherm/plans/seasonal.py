"""Jobs that fit a separate time-series model for each station.

The ARMA jobs write the fitted ``models`` and the test ``predictions``, and report the coefficients
and fit status of each series. They also report diagnostics for the training ``residuals``:
standardised values over time, distribution, Q-Q points and autocorrelation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.datasets.snapshots import PERIOD_TIMELINE
from isotherm.datasets.targets import TEST_DAYS, unpivot_pairs_by_period
from isotherm.evaluation import stationarity
from isotherm.evaluation.regression import (
    mae_by_month,
    metrics_by_period,
    regression_metrics,
    daily_mean_metrics,
)
from isotherm.evaluation.residuals import (
    autocorrelation,
    qq_points,
    residual_distribution,
    residual_tests,
    standardized_residuals,
)
from isotherm.functions.times import encode_day_of_year
from isotherm.models import presets
from isotherm.models.additive import (
    FULL_TREND_DAYS,
    fit_additive,
    forecast_additive,
    predict_additive_in_sample,
)
from isotherm.models.recipes import half_day_predictions, half_day_rows
from isotherm.models.sarimax import (
    Sarimax,
    fit_summary,
    sarimax_fit,
    sarimax_forecast,
    sarimax_residuals,
    sarimax_walk_forward,
)
from isotherm.models.trials import split_holdout_rows
from isotherm.operators.splits import is_test, is_training, split_last_rows
from isotherm.plans import features
from isotherm.schema import DAILY, HALF_DAILY, HOURLY, Timeline
from isotherm.sources.outputs import Workspace, materialize
from isotherm.sources.tables import read_deduplicated_daily

_PREDICTION_COLS = (*HOURLY.columns, "actual", "prediction")


def sarimax_three_hour_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    hours: int = 3,
    aligned: bool = False,
) -> DataFrame:
    """Run a walk-forward forecast of each station's last year of ``hours``-hour means, without refitting."""
    workspace = Workspace(spark, "sarimax_three_hour_forecast", output_dir)
    dataset, spec = _prepare_bucketed_inputs(spark, input_dir, hours, aligned)
    models = workspace.write("models", sarimax_fit(dataset, spec, HOURLY))
    forecasts = sarimax_walk_forward(
        dataset.filter(is_test()), models, spec, HOURLY
    ).select(*_PREDICTION_COLS)
    predictions, diagnostics = _write_with_residuals(
        workspace, forecasts, dataset, models, spec, HOURLY
    )
    workspace.report(scores=regression_metrics(predictions), **diagnostics)
    return predictions


def sarimax_fit_summary(
    spark: SparkSession, input_dir: str, hours: int = 3, aligned: bool = False
) -> DataFrame:
    """Summarise each station's 3-hour model: one row per coefficient, with fit status, criteria and residual tests."""
    dataset, spec = _prepare_bucketed_inputs(spark, input_dir, hours, aligned)
    models = materialize(sarimax_fit(dataset, spec, HOURLY))
    test_stats = residual_tests(
        materialize(sarimax_residuals(dataset, models, spec, HOURLY)), HOURLY
    )
    return fit_summary(models, spec).join(
        test_stats.drop("n", "mean_error", "deviation"), "station_id", "left"
    )


def sarimax_half_day_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward forecast of each station's last year of day and night means, without refitting."""
    workspace = Workspace(spark, "sarimax_half_day_forecast", output_dir)
    spec = presets.HALF_DAY_SARIMAX
    dataset = half_day_rows(features.half_day_regressors(spark, input_dir))
    models = workspace.write("models", sarimax_fit(dataset, spec, HALF_DAILY))
    forecasts = half_day_predictions(dataset, models)
    predictions, diagnostics = _write_with_residuals(
        workspace, forecasts, dataset, models, spec, HALF_DAILY
    )
    workspace.report(
        scores=metrics_by_period(predictions),
        mae_by_month=mae_by_month(predictions, "period_start", ["period"]),
        **diagnostics,
    )
    return predictions


def sarimax_cutoff_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    aligned: bool = False,
) -> DataFrame:
    """Forecast a year of 3-hour means from regressors as of a cutoff before each period, without updating on actuals."""
    workspace = Workspace(spark, "sarimax_cutoff_forecast", output_dir)
    spec = presets.CUTOFF_SARIMAX
    regressors = features.cutoff_regressors(spark, input_dir, aligned)
    dataset = split_holdout_rows(
        regressors, "temp", HOURLY, spec.order.season * TEST_DAYS
    )
    predictions, diagnostics = _forecast_out_of_sample(workspace, dataset, spec, HOURLY)
    workspace.report(
        day_and_night_scores=daily_mean_metrics(predictions, ["station_id"]),
        **diagnostics,
    )
    return predictions.select(*_PREDICTION_COLS)


def sarimax_day_night_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast a year of day and night means from yearly seasonality, without updating on actuals."""
    workspace = Workspace(spark, "sarimax_day_night_forecast", output_dir)
    periods = unpivot_pairs_by_period(features.day_night_pairs(spark, input_dir))
    dataset = materialize(periods.withColumns(encode_day_of_year("obs_date", 365.25)))
    predictions, diagnostics = _forecast_out_of_sample(
        workspace, dataset, presets.DAY_NIGHT_SARIMAX, PERIOD_TIMELINE
    )
    workspace.report(scores=regression_metrics(predictions, ["period"]), **diagnostics)
    return predictions.select(*DAILY.columns, "period", "actual", "prediction")


def sarimax_interval_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast 30 days of 3-hour means with 95% prediction intervals, using concurrent weather regressors."""
    workspace = Workspace(spark, "sarimax_interval_forecast", output_dir)
    dataset = materialize(
        features.concurrent_regressors(spark, input_dir).withColumnRenamed(
            "temp", "actual"
        )
    )
    predictions, diagnostics = _forecast_out_of_sample(
        workspace, dataset, presets.INTERVAL_SARIMAX, HOURLY
    )
    workspace.report(scores=regression_metrics(predictions), **diagnostics)
    return predictions


def additive_daily_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    full_trend_days: float = FULL_TREND_DAYS,
) -> DataFrame:
    """Forecast a year of each station's daily temperature as a piecewise trend plus yearly seasonality.

    The ``components`` report contains both components over the training period. The trend is damped
    for histories shorter than ``full_trend_days``.
    """
    workspace = Workspace(spark, "additive_daily_forecast", output_dir)
    daily = read_deduplicated_daily(spark, input_dir, ["temp"]).withColumnRenamed(
        "temp", "actual"
    )
    daily = materialize(split_last_rows(daily, TEST_DAYS, DAILY))
    training = daily.filter(is_training()).dropna()
    models = workspace.write(
        "models", fit_additive(training, "actual", DAILY, full_trend_days)
    )
    forecasts = forecast_additive(models, TEST_DAYS).join(daily, DAILY.columns, "left")
    predictions = workspace.write(
        "predictions",
        forecasts.select(*DAILY.columns, "actual", "prediction", "trend", "yearly"),
        components=predict_additive_in_sample(models, training, "actual"),
    )
    workspace.report(scores=regression_metrics(predictions))
    return predictions


def stationarity_test(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test each station's 3-hour temperature series for a unit root. The ``unit_roots`` report adds the p-value."""
    workspace = Workspace(spark, "stationarity_test", output_dir)
    buckets = features.concurrent_regressors(spark, input_dir)
    workspace.report(unit_roots=stationarity.stationarity_test(buckets, "temp"))
    return workspace.reports["unit_roots"].drop("p_value")


def _prepare_bucketed_inputs(
    spark: SparkSession, input_dir: str, hours: int, aligned: bool
) -> tuple[DataFrame, Sarimax]:
    """Return the bucketed regressors with a one-year holdout, and a model spec with a one-day seasonal period."""
    buckets_per_day = 24 // hours
    spec = presets.THREE_HOUR_SARIMAX
    regressors = features.three_hour_regressors(spark, input_dir, hours, aligned)
    dataset = split_holdout_rows(
        regressors, "temp", HOURLY, buckets_per_day * TEST_DAYS
    )
    return dataset, spec._replace(order=spec.order._replace(season=buckets_per_day))


def _forecast_out_of_sample(
    workspace: Workspace, rows: DataFrame, spec: Sarimax, timeline: Timeline
) -> tuple[DataFrame, dict[str, DataFrame]]:
    models = workspace.write("models", sarimax_fit(rows, spec, timeline))
    forecasts = sarimax_forecast(rows.filter(is_test()), models, spec, timeline)
    forecasts = forecasts.select(
        *timeline.columns, "actual", "prediction", "lower_95", "upper_95"
    )
    return _write_with_residuals(workspace, forecasts, rows, models, spec, timeline)


def _write_with_residuals(
    workspace: Workspace,
    forecasts: DataFrame,
    rows: DataFrame,
    models: DataFrame,
    spec: Sarimax,
    timeline: Timeline,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the predictions and training residuals; return the predictions and residual diagnostics."""
    tables = {
        "predictions": forecasts,
        "residuals": sarimax_residuals(rows, models, spec, timeline),
    }
    written = workspace.write_all(tables, coefficients=fit_summary(models, spec))
    return written["predictions"], {
        "standardized_residuals": standardized_residuals(
            written["residuals"], timeline
        ).drop("n"),
        "residual_qq_points": qq_points(written["residuals"], timeline),
        "residual_distribution": residual_distribution(written["residuals"], timeline),
        "residual_autocorrelation": autocorrelation(written["residuals"], timeline),
    }
