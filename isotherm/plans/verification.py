"""Jobs that evaluate external providers' forecasts against archived observations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.datasets.verification import (
    TEMP_FORECAST_TIMELINE,
    join_rain_actuals,
    join_temperature_actuals,
)
from isotherm.evaluation import classification, regression, residuals
from isotherm.functions.times import as_date
from isotherm.operators.joins import filter_to_referenced_rows
from isotherm.operators.selection import (
    common_times,
    filter_hours,
    filter_months,
    head_tail,
)
from isotherm.sources.outputs import materialize
from isotherm.sources.tables import read_table

SERIES_KEYS = TEMP_FORECAST_TIMELINE.keys


def forecast_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each current temperature forecast to its observation and compute the error."""
    forecasts = read_table(spark, input_dir, "temp_forecasts")
    return join_temperature_actuals(
        forecasts, read_table(spark, input_dir, "hourly_readings")
    )


def forecast_scoreboard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute day, night and overall RMSE, MAE and R-squared per provider and station."""
    return regression.metrics_by_period(forecast_errors(spark, input_dir), SERIES_KEYS)


def forecast_error_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each provider's MAE by month (day and night separately) and by issue hour."""
    stack_expr = F.stack(
        F.lit(2),
        *(F.concat("period", F.lit("_month")), F.month(as_date("obs_time"))),
        *(F.lit("issue_hour"), F.hour("issued_at")),
    )
    errors = forecast_errors(spark, input_dir).select(
        "*", stack_expr.alias("dimension", "slot")
    )
    return regression.mae_by(errors, ["model", "dimension", "slot"])


def rolled_up_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each provider's error metrics after averaging forecasts and observations by date and day/night period."""
    return regression.daily_mean_metrics(forecast_errors(spark, input_dir), SERIES_KEYS)


def winter_night_scoreboard(
    spark: SparkSession,
    input_dir: str,
    months: Sequence[int] = (12, 1, 2),
    first_hour: int = 18,
    last_hour: int = 5,
) -> DataFrame:
    """Compare providers over the given months and hour range, defaulting to frost-prone winter nights.

    Only timestamps covered by every provider are evaluated, so omitting difficult forecasts gives no advantage.
    """
    errors = materialize(
        filter_hours(
            filter_months(forecast_errors(spark, input_dir), months),
            first_hour,
            last_hour,
        )
    )
    provider_errors = [
        errors.filter(F.col("model") == model)
        for (model,) in errors.select("model").distinct().collect()
    ]
    shared_times = reduce(common_times, provider_errors or [errors])
    return regression.regression_metrics(
        filter_to_referenced_rows(errors, shared_times), ["model"]
    ).drop("r2")


def latest_forecasts(spark: SparkSession, input_dir: str, n: int = 120) -> DataFrame:
    """Return the latest ``n`` verified forecasts per series with their actuals, for plotting."""
    forecasts = forecast_errors(spark, input_dir).select(
        *TEMP_FORECAST_TIMELINE.columns, "actual", "prediction"
    )
    return head_tail(forecasts, n, TEMP_FORECAST_TIMELINE, from_end=True).drop("place")


def standardized_residuals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the z-score of each forecast error within its series, to show drift and outliers over time."""
    standardized = residuals.standardized_residuals(
        _materialize_errors(spark, input_dir), TEMP_FORECAST_TIMELINE
    )
    return standardized.select(*TEMP_FORECAST_TIMELINE.columns, "error", "z")


def residual_autocorrelation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute autocorrelations and the Ljung-Box statistic to test whether each series' errors are white noise."""
    return residuals.autocorrelation(
        _materialize_errors(spark, input_dir), TEMP_FORECAST_TIMELINE
    )


def residual_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute normality diagnostics for each series' errors: moments, the Jarque-Bera statistic and a histogram."""
    return residuals.residual_distribution(
        _materialize_errors(spark, input_dir), TEMP_FORECAST_TIMELINE
    )


def residual_qq_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return Q-Q plot points for each forecast series: sorted, standardised errors against normal quantiles."""
    return residuals.qq_points(
        _materialize_errors(spark, input_dir), TEMP_FORECAST_TIMELINE
    )


def rain_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and accuracy of rain forecasts per provider and station."""
    return classification.classification_report(
        classification.with_prediction(_load_rain_pairs(spark, input_dir)), SERIES_KEYS
    )


def rain_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ROC AUC of each provider's rain forecasts, per station and overall (``station_id`` 'all')."""
    pairs_with_overall = _load_rain_pairs(spark, input_dir).withColumn(
        "station_id", F.explode(F.array("station_id", F.lit("all")))
    )
    return classification.roc_auc(pairs_with_overall, SERIES_KEYS)


def rain_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each provider's false positives and false negatives at 99 thresholds, for threshold tuning."""
    return classification.threshold_sweep(_load_rain_pairs(spark, input_dir), ["model"])


def _materialize_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialise the errors, since diagnostics scan them repeatedly and they have far fewer rows than the readings."""
    return materialize(
        forecast_errors(spark, input_dir).select(
            *TEMP_FORECAST_TIMELINE.columns, "error"
        )
    )


def _load_rain_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    forecasts = read_table(spark, input_dir, "rain_forecasts")
    return join_rain_actuals(forecasts, read_table(spark, input_dir, "daily_readings"))
