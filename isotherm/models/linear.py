"""Single-pass least squares and ridge regression.

Spark aggregates the means and covariances, and the driver solves the normal equations.
The solution is exact even for collinear features, where an iterative solver only approximates it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.models.base import Model, NullModel
from isotherm.operators.splits import is_training

# Singular values below this fraction of the largest are treated as exact collinearity.
_RANK_TOLERANCE = 1e-13
_CONSTANT_STD_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Scaler:
    """Per-feature centre and scale used for standardisation."""

    features: Sequence[str]
    centres: Sequence[float]
    scales: Sequence[float]

    def standardize(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Standardise each feature, replacing its column or adding a new one if ``suffix`` is given."""
        params = zip(self.features, self.centres, self.scales)
        return df.withColumns(
            {
                name + suffix: (F.col(name) - centre) / scale
                for name, centre, scale in params
            }
        )


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose intercept and weights apply to features transformed by ``scaler``."""

    scaler: Scaler
    intercept: float
    weights: Sequence[float]

    @property
    def features(self) -> Sequence[str]:
        return self.scaler.features

    @property
    def importances(self) -> dict[str, float]:
        """The signed weight of each feature."""
        return dict(zip(self.features, self.weights))

    def predict(self, df: DataFrame) -> DataFrame:
        terms = (
            F.col(f"{name}_scaled") * weight
            for name, weight in self.importances.items()
        )
        prediction = sum(terms, F.lit(self.intercept)).alias("prediction")
        return self.scaler.standardize(df, "_scaled").select(*df.columns, prediction)


def fit_least_squares(df: DataFrame, features: Sequence[str]) -> Model:
    """Fit ordinary least squares, choosing the minimum-norm solution if it isn't unique."""
    return _fit_linear_model(df, features, penalty=0.0, standardize=False)


def fit_ridge(df: DataFrame, features: Sequence[str], alpha: float = 1.0) -> Model:
    """Fit ridge regression with L2 penalty ``alpha`` on standardised features.

    Features are scaled by their population standard deviation over the training rows, or by 1 if constant.
    """
    return _fit_linear_model(df, features, penalty=alpha, standardize=True)


def _fit_linear_model(
    df: DataFrame, features: Sequence[str], penalty: float, standardize: bool
) -> Model:
    columns = [F.col(name).cast("double") for name in (*features, "actual")]
    moments = sorted(
        df.filter(is_training())
        .select("*", F.posexplode(F.array(*columns)).alias("_index", "_value"))
        .groupBy("_index")
        .agg(
            F.count("*").alias("n"),
            F.avg("_value").alias("mean"),
            F.array(*[F.covar_pop("_value", other) for other in columns]).alias(
                "covariances"
            ),
        )
        .collect()
    )
    if not moments:
        return NullModel()
    *centres, intercept = [row.mean for row in moments]
    covariance = np.array([row.covariances for row in moments])
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    scales = np.where(standardize & (stddevs > _CONSTANT_STD_TOLERANCE), stddevs, 1.0)
    normal_matrix = (
        covariance[:-1, :-1] / np.outer(scales, scales)
        + np.eye(len(features)) * penalty / moments[0].n
    )
    weights = np.linalg.lstsq(
        normal_matrix, covariance[:-1, -1] / scales, rcond=_RANK_TOLERANCE
    )[0]
    return LinearModel(
        Scaler(features, centres, scales.tolist()), intercept, weights.tolist()
    )
