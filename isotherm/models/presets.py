"""Hyperparameter presets for every model that the jobs train."""

from __future__ import annotations

from dataclasses import replace
from typing import TypeVar

from isotherm.datasets import regressors
from isotherm.models.adaboost import AdaBoostParams
from isotherm.models.arma import Order
from isotherm.models.sarimax import Sarimax
from isotherm.models.trees import BoostingParams, ForestParams

Ensemble = TypeVar("Ensemble", BoostingParams, ForestParams, AdaBoostParams)

# Tree ensembles for temperature.
PERIOD_BOOSTING = BoostingParams(
    trees=1500, rate=0.02, depth=5, row_share=0.8, feature_share=0.8, patience=50
)
REGULARIZED_PERIOD_BOOSTING = BoostingParams(
    trees=2000, rate=0.015, depth=5, row_share=0.7, feature_share=0.5, patience=50
)
DAILY_MEAN_BOOSTING = BoostingParams(trees=2000, rate=0.03, depth=5, patience=50)
PANEL_BOOSTING = BoostingParams(
    trees=4000, rate=0.02, depth=8, row_share=0.7, feature_share=0.7, patience=100
)
DAILY_LAG_BOOSTING = BoostingParams(trees=1000, rate=0.01, depth=5, patience=50)
HOURLY_LAG_BOOSTING = BoostingParams(trees=500, rate=0.05, depth=6)
DAILY_LAG_FOREST = ForestParams(trees=100, depth=10, split_features="all")

# Tree ensembles for rain.
RAIN_BOOSTING = BoostingParams(
    trees=300, rate=0.05, depth=4, row_share=0.8, feature_share=0.8
)
NEXT_HOUR_RAIN_BOOSTING = BoostingParams(
    trees=1000, rate=0.05, depth=6, row_share=0.8, feature_share=0.8, patience=50
)
RAIN_FOREST = ForestParams(trees=500, depth=10, split_features="sqrt", leaf_rows=10)
RAIN_ADABOOST = AdaBoostParams(trees=300, rate=0.05, leaf_rows=10)

# Regression with seasonal ARMA errors for temperature.
THREE_HOUR_SARIMAX = Sarimax(
    regressors.THREE_HOUR_REGRESSORS, Order(3, 1, 1, 1, season=8)
)
HALF_DAY_SARIMAX = Sarimax(regressors.HALF_DAY_REGRESSORS, Order(2, 1, 0, 1, season=2))
CUTOFF_SARIMAX = Sarimax(
    regressors.CUTOFF_REGRESSORS, Order(3, 2, 2, 1, season=8), far_ahead=True
)
DAY_NIGHT_SARIMAX = Sarimax(("doy_sin", "doy_cos"), Order(7, 3), far_ahead=True)
INTERVAL_SARIMAX = Sarimax(
    regressors.CONCURRENT_REGRESSORS,
    Order(7, 7, 5, 5, season=24),
    max_iterations=20,
    min_rows=1000,
)


def with_num_trees(settings: Ensemble, n_trees: int | None) -> Ensemble:
    """Return ``settings`` with the number of trees overridden by ``n_trees``, if given."""
    return settings if n_trees is None else replace(settings, trees=n_trees)
