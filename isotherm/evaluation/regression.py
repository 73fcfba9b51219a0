"""Regression metrics for numeric forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.columns import ColumnLike
from isotherm.functions.times import as_date, half_day_period
from isotherm.functions.weather import forecast_error

# Values with a variance below this threshold are treated as constant.
MIN_VARIANCE = 1e-12


def regression_metrics(
    scored: DataFrame, by: Sequence[ColumnLike] = (), count_all: str | None = None
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` per group, over the ``n`` rows that have a prediction.

    ``r2`` is null if the actual values are constant. ``count_all`` names an optional column for the total row count.
    """
    error = forecast_error()
    mse = F.avg(error * error)
    variance = F.var_pop(F.when(error.isNotNull(), F.col("actual")))
    return scored.groupBy(*by).agg(
        *([F.count("*").alias(count_all)] if count_all else []),
        F.count(error).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(variance >= MIN_VARIANCE, 1 - F.try_divide(mse, variance)).alias("r2"),
    )


def metrics_by_period(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`regression_metrics` for each ``period``, and for both combined as period 'all'."""
    exploded = scored.withColumn("period", F.explode(F.array("period", F.lit("all"))))
    return regression_metrics(exploded, [*by, "period"])


def mae_by(scored: DataFrame, by: Sequence[ColumnLike]) -> DataFrame:
    """Compute the mean absolute error per group, over the ``n`` rows that have a prediction."""
    return regression_metrics(scored, by).drop("rmse", "r2")


def mae_by_month(scored: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean absolute error for each ``month`` of the year."""
    return mae_by(scored, [*by, F.month(as_date(time_col)).alias("month")])


def mae_by_hour(scored: DataFrame, time_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean absolute error for each ``hour`` of the day."""
    return mae_by(scored, [*by, F.hour(time_col).alias("hour")])


def daily_mean_metrics(
    scored: DataFrame, by: Sequence[str], time_col: str = "obs_time"
) -> DataFrame:
    """Average actuals and predictions per calendar date and period (day or night), then compute metrics on the means."""
    period_means = (
        scored.filter(forecast_error().isNotNull())
        .groupBy(*by, half_day_period(time_col).alias("period"), as_date(time_col))
        .agg(F.avg("actual").alias("actual"), F.avg("prediction").alias("prediction"))
    )
    return (
        regression_metrics(period_means, [*by, "period"])
        .withColumnRenamed("n", "n_dates")
        .drop("r2")
    )
