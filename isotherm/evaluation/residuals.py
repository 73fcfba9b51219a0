"""Residual diagnostics: test the ``error`` column of each series for normality and autocorrelation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.evaluation.regression import MIN_VARIANCE
from isotherm.functions.columns import alias_columns
from isotherm.functions.distributions import normal_quantile
from isotherm.functions.weather import null_to_zero
from isotherm.operators.blocks import (
    apply_in_overlapping_chunks,
    sum_before,
    time_block_id,
)
from isotherm.operators.skew import join_dimension
from isotherm.operators.windows import add_lags
from isotherm.schema import Timeline
from isotherm.session import checkpoint

MIN_STDDEV = 1e-6

# Errors are bucketed by value and ranked within each bucket, so that no task sorts a whole series.
_BUCKETS_PER_DEGREE = 16


def residual_moments(errors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n``, the mean, standard deviation, ``skew``, ``kurt`` and ``jarque_bera`` for each group.

    The last three are null if the group's errors are constant.
    """
    return errors.groupBy(*group_cols).agg(*alias_columns(_moment_aggregates()))


def residual_distribution(
    errors: DataFrame, timeline: Timeline, bins: int = 10
) -> DataFrame:
    """Compute :func:`residual_moments` and an equal-width ``histogram`` of the errors rounded to two decimals."""
    keys = timeline.keys
    scaled_error = F.round(F.col("error") * 100)
    range_aggs = {"lowest": F.min(scaled_error), "highest": F.max(scaled_error)}
    summary = checkpoint(
        errors.groupBy(*keys).agg(*alias_columns(_moment_aggregates() | range_aggs))
    )
    bin_position = F.try_divide(
        bins * (scaled_error - F.col("lowest")), F.col("highest") - F.col("lowest")
    )
    bin_counts = F.array(*[F.count_if(F.col("bin") == index) for index in range(bins)])
    return (
        join_dimension(errors, summary, keys, timeline.time, bounded=timeline.bounded)
        .withColumn(
            "bin", F.least(F.floor(null_to_zero(bin_position)), F.lit(bins - 1))
        )
        .groupBy(*keys)
        .agg(
            *[F.first(name).alias(name) for name in _moment_aggregates()],
            bin_counts.alias("histogram"),
        )
    )


def standardized_residuals(errors: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the series size ``n`` and each error's z-score ``z`` within its series."""
    keys = timeline.keys
    summary = checkpoint(
        residual_moments(errors, keys).select(*keys, "n", "mean_error", "deviation")
    )
    z = F.try_divide(F.col("error") - F.col("mean_error"), "deviation")
    return (
        join_dimension(errors, summary, keys, timeline.time, bounded=timeline.bounded)
        .withColumn("z", F.when(F.col("deviation") >= MIN_STDDEV, z))
        .drop("mean_error", "deviation")
    )


def qq_points(errors: DataFrame, timeline: Timeline) -> DataFrame:
    """Return Q-Q plot points: each series' standardised errors with their ascending rank and normal quantile.

    Equal errors are pre-aggregated per time block before ranking, so heavy ties don't cause data skew.
    """
    keys = timeline.keys
    rank = F.col("below") + F.col("tie")
    return (
        standardized_residuals(errors, timeline)
        .groupBy(*keys, "n", "error", "z", time_block_id(timeline.time).alias("when"))
        .count()
        .transform(
            sum_before,
            "count",
            "below",
            keys,
            ["error", "when"],
            F.floor(F.col("error") * _BUCKETS_PER_DEGREE),
        )
        .withColumn("tie", F.explode(F.sequence(F.lit(1), "count")))
        .select(
            *keys, rank.alias("order_no"), "z", (rank / (F.col("n") + 1)).alias("share")
        )
        .withColumn("normal_quantile", normal_quantile("share"))
        .drop("share")
    )


def autocorrelation(
    errors: DataFrame, timeline: Timeline, max_lag: int = 10
) -> DataFrame:
    """Compute the ``acf`` and cumulative ``ljung_box`` statistic per series, for each ``lag_rows`` below ``n``.

    The lagged products are centred on the series mean after aggregation, using the covariance and the
    two means of the pairs, so a single pass is enough.
    """
    keys, lags = timeline.keys, range(1, max_lag + 1)

    def add_error_lags(df: DataFrame, chunk_timeline: Timeline) -> DataFrame:
        return add_lags(df, ["error"], lags, chunk_timeline)

    errors = errors.select(*timeline.columns, "error")
    lagged = (
        add_error_lags(errors, timeline)
        if timeline.bounded
        else apply_in_overlapping_chunks(errors, timeline, max_lag, add_error_lags)
    )
    pairs = lagged.select(
        *keys, "error", F.posexplode(F.array(*[f"error_lag_{k}" for k in lags]))
    )

    n = F.count("*")
    mean = F.avg("error")
    variance = F.var_pop("error")
    paired_mean = F.avg(F.when(F.col("col").isNotNull(), F.col("error")))
    product_sum = F.count("col") * (
        F.covar_pop("error", "col") + (paired_mean - mean) * (F.avg("col") - mean)
    )
    acf = F.when(variance >= MIN_VARIANCE, F.try_divide(product_sum, n * variance))
    ljung_box_terms = F.expr("acf * acf / (n - lag_rows)")
    return (
        pairs.groupBy(*keys, (F.col("pos") + 1).alias("lag_rows"))
        .agg(n.alias("n"), acf.alias("acf"))
        .filter("lag_rows < n")
        .withColumn(
            "ljung_box",
            F.sum(ljung_box_terms).over(Window.partitionBy(*keys).orderBy("lag_rows")),
        )
        .withColumn("ljung_box", F.expr("ljung_box * n * (n + 2)"))
    )


def residual_tests(errors: DataFrame, timeline: Timeline, lag: int = 10) -> DataFrame:
    """Return one row per series with its moments and the Jarque-Bera and Ljung-Box statistics and p-values.

    ``lag`` must be even, so that the chi-squared survival function has a closed form.
    """
    if lag % 2:
        raise ValueError(f"lag must be even, not {lag}")
    keys = list(timeline.keys)
    ljung_box = (
        autocorrelation(errors, timeline, lag)
        .filter(F.col("lag_rows") == lag)
        .select(*keys, "ljung_box")
    )
    return (
        residual_moments(errors, keys)
        .withColumn("jarque_bera_p", _chi_squared_sf("jarque_bera", 2))
        .join(ljung_box, keys, "left")
        .withColumn("ljung_box_p", _chi_squared_sf("ljung_box", lag))
    )


def _moment_aggregates() -> dict[str, Column]:
    n = F.count("error")
    stddev = F.stddev_pop("error")
    skew = F.when(stddev >= MIN_STDDEV, F.skewness("error"))
    excess_kurtosis = F.when(stddev >= MIN_STDDEV, F.kurtosis("error"))
    return {
        "n": n,
        "mean_error": F.avg("error"),
        "deviation": stddev,
        "skew": skew,
        "kurt": excess_kurtosis + 3,
        "jarque_bera": n / 6 * (skew**2 + excess_kurtosis**2 / 4),
    }


def _chi_squared_sf(statistic_col: str, even_dof: int) -> Column:
    half_statistic = F.col(statistic_col) / 2
    return F.exp(-half_statistic) * sum(
        half_statistic**j / F.factorial(F.lit(j)) for j in range(even_dof // 2)
    )
