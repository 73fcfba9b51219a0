"""Test that linear models, tree ensembles and AdaBoost recover a synthetic signal without test-set leakage."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.evaluation.classification import roc_auc
from isotherm.evaluation.importance import permutation_importance
from isotherm.evaluation.regression import regression_metrics
from isotherm.models import linear, trees
from isotherm.models.adaboost import AdaBoostParams, fit_adaboost
from isotherm.models.trees import BoostingParams, ForestParams
from isotherm.models.trials import Trial
from isotherm.operators.splits import is_training, split_fraction
from isotherm.schema import DAILY, DAY
from isotherm.session import create_local_dataframe
from isotherm.sources.outputs import materialize
from tests.support import assert_same_rows, to_sorted_pandas

FEATURES = ["signal", "noise", "constant"]
CLASSIFIERS = {
    "boosted": partial(
        trees.fit_boosted, settings=BoostingParams(4, 0.1, 3, 0.8, 0.8), classify=True
    ),
    "forest": partial(
        trees.fit_forest, settings=ForestParams(8, 4, "sqrt", 10), classify=True
    ),
    "adaboost": partial(fit_adaboost, settings=AdaBoostParams(4, 0.5, 10)),
}


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data for three stations where ``actual`` is three times ``signal`` plus random error."""
    rng = np.random.default_rng(3)
    rows = [
        (
            station,
            date(2020, 1, 1) + n * DAY,
            signal,
            noise,
            1.0,
            3 * signal + error,
            "test" if n >= 400 else "train",
        )
        for station in "ABC"
        for n, (signal, noise, error) in enumerate(rng.normal(size=(500, 3)).tolist())
    ]
    measure_schema = "signal double, noise double, constant double, actual double"
    df = create_local_dataframe(
        spark, rows, f"station_id string, obs_date date, {measure_schema}, split string"
    )
    return materialize(split_fraction(df, DAILY))


@pytest.fixture(scope="module")
def wet_and_dry(planted):
    return planted.withColumn("actual", (F.col("actual") > 1).cast("int"))


def predictions(model, df):
    return Trial(model, df, DAILY).predictions()


def test_least_squares_returns_minimum_norm_solution_for_collinear_features(planted):
    df = planted.withColumn("difference", F.col("signal") - F.col("noise"))
    feature_cols = [*FEATURES, "difference"]
    train_df = to_sorted_pandas(df.where(is_training()), "obs_date")
    centered = (
        train_df[[*feature_cols, "actual"]] - train_df[[*feature_cols, "actual"]].mean()
    )
    expected = np.linalg.lstsq(centered[feature_cols], centered.actual)[0]
    np.testing.assert_allclose(
        linear.fit_least_squares(df, feature_cols).weights, expected, atol=1e-8
    )


def test_ridge_matches_closed_form_solution(planted):
    df = to_sorted_pandas(planted, "station_id", "obs_date")
    train_mask = df.split != "test"
    scaled = (df[FEATURES] - df[FEATURES][train_mask].mean()) / df[FEATURES][
        train_mask
    ].std(ddof=0).replace(0, 1)
    x = scaled[train_mask].to_numpy()
    y = df.actual[train_mask]
    weights = np.linalg.solve(x.T @ x + 50 * np.eye(3), x.T @ y)
    predicted = to_sorted_pandas(
        predictions(linear.fit_ridge(planted, FEATURES, alpha=50), planted),
        "station_id",
        "obs_date",
    )
    np.testing.assert_allclose(
        predicted.prediction, y.mean() + scaled[~train_mask] @ weights, atol=1e-9
    )


@pytest.mark.parametrize(
    "fit",
    [
        partial(
            trees.fit_boosted, settings=BoostingParams(4, 0.1, 4, 0.8, 0.8, patience=2)
        ),
        partial(trees.fit_forest, settings=ForestParams(8, 5)),
    ],
    ids=["boosted", "forest"],
)
def test_trees_recover_signal_regardless_of_test_data_and_row_order(planted, fit):
    df = planted.withColumn("noise", F.when(F.col("noise") > -1, F.col("noise")))
    model = fit(df, FEATURES, DAILY)
    metrics = regression_metrics(predictions(model, df)).first()
    assert metrics.n == 300 and metrics.r2 > 0.8
    assert model.importances["signal"] > 0.8
    assert (
        model.importances["constant"]
        == model.split_counts["constant"]
        == 0
        < model.split_counts["signal"]
    )

    corrupted = df.withColumns(
        {
            name: F.when(is_training(), F.col(name)).otherwise(99)
            for name in ("noise", "actual")
        }
    )
    refitted_model = fit(corrupted.repartition(5, "signal"), FEATURES, DAILY)
    assert_same_rows(
        predictions(refitted_model, df).toArrow(), predictions(model, df).toArrow()
    )


@pytest.mark.parametrize(
    ("losses", "keep", "stopped"),
    [
        ([3, 2, 2.5, 1], 4, False),
        ([3, 2, 2.5], 2, False),
        ([3, 2, 2, 2.1], 2, True),
        ([1, 2, 3, 0], 1, True),
    ],
)
def test_stopping_point(losses, keep, stopped):
    assert trees.stopping_point(losses, patience=2) == (keep, stopped)


@pytest.mark.parametrize("classify", [False, True])
def test_boosting_on_noise_stops_early_and_matches_fit_with_same_tree_count(
    planted, wet_and_dry, classify
):
    df = wet_and_dry if classify else planted
    model = trees.fit_boosted(
        df, ["noise"], DAILY, BoostingParams(50, 0.5, 4, 0.8, patience=2), classify
    )
    reference = trees.fit_boosted(
        df,
        ["noise"],
        DAILY,
        BoostingParams(model.n_trees, 0.5, 4, 0.8, patience=2),
        classify,
    )
    assert reference.n_trees == model.n_trees < 6
    assert (
        model.importances == {"noise": 1.0} and model.ensemble.getLabelCol() == "actual"
    )
    assert_same_rows(
        predictions(model, df).toArrow(), predictions(reference, df).toArrow()
    )


@pytest.fixture(scope="module")
def two_switches(planted):
    """Return data where two independent binary features explain 80% and 20% of the variance of ``actual``."""
    day = F.unix_date("obs_date")
    df = planted.withColumns(
        {"strong": (day % 2).cast("double"), "weak": (day % 4 > 1).cast("double")}
    )
    return df.withColumn("actual", F.expr("2 * strong + weak"))


def test_boosting_reaches_max_trees_in_one_pass_while_validation_loss_decreases(
    two_switches, monkeypatch
):
    def stopping_point_spy(losses, patience):
        loss_counts.append(len(losses))
        return original_stopping_point(losses, patience)

    loss_counts = []
    original_stopping_point = trees.stopping_point
    monkeypatch.setattr(trees, "stopping_point", stopping_point_spy)
    assert (
        trees.fit_boosted(
            two_switches,
            ["strong", "weak"],
            DAILY,
            BoostingParams(64, 0.01, 1, patience=1),
        ).n_trees
        == 64
    )
    assert loss_counts == list(range(1, 65))


def test_feature_importances_use_same_scale_across_trees(two_switches):
    model = trees.fit_boosted(
        two_switches, ["strong", "weak"], DAILY, BoostingParams(2, 0.5, 1)
    )
    assert model.importances == pytest.approx({"strong": 0.8, "weak": 0.2})
    assert model.split_counts == {"strong": 1, "weak": 1}


@pytest.mark.parametrize(
    ("n_rows", "partitions"), [(50_000, 3), (1_000_000, 8), (10_000_000, 20)]
)
def test_training_partition_count_ignores_default_parallelism(
    spark, planted, monkeypatch, n_rows, partitions
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    assert (
        trees.repartition_for_training(
            planted, n_rows, DAILY, 20_000
        ).rdd.getNumPartitions()
        == partitions
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifiers_separate_classes_and_rank_signal_feature_first(wet_and_dry, name):
    trial = Trial(CLASSIFIERS[name](wet_and_dry, FEATURES, DAILY), wet_and_dry, DAILY)
    scored = to_sorted_pandas(trial.predictions(), "obs_date")
    assert (
        scored.probability.between(0, 1).all()
        and (scored.prediction == (scored.probability > 0.5)).all()
    )
    assert roc_auc(trial.predictions()).first().auc > 0.9
    assert trial.ranking(1).first().feature == "signal"

    ranking = to_sorted_pandas(
        permutation_importance(trial.model, trial.test, DAILY, repeats=3), "place"
    ).set_index("feature")
    assert (
        ranking.index[0] == "signal"
        and ranking.importance["signal"] > 0.2
        and ranking.importance["constant"] == 0
    )
    true_pos = (scored.prediction * scored.actual).sum()
    assert ranking.base_f1["signal"] == pytest.approx(
        2 * true_pos / (scored.prediction.sum() + scored.actual.sum())
    )
    assert len(set(ranking.shuffled_f1["signal"])) == 3
    np.testing.assert_allclose(
        ranking.importance,
        ranking.base_f1 - ranking.shuffled_f1.map(np.mean),
        atol=1e-12,
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_single_class_training_data_yields_null_predictions(wet_and_dry, name):
    df = wet_and_dry.where("actual = 0 or split = 'test'")
    scored = predictions(CLASSIFIERS[name](df, FEATURES, DAILY), df)
    assert scored.dtypes[-2:] == [("probability", "double"), ("prediction", "int")]
    assert scored.where("probability is null and prediction is null").count() == 300


@pytest.mark.parametrize("name", [*CLASSIFIERS, "regression"])
@pytest.mark.parametrize("feature", [1.0, None])
def test_two_rows_with_constant_or_null_feature_yield_finite_predictions(
    spark, name, feature
):
    rows = [
        ("A", date(2024, 1, 1 + n), feature, n % 2, split)
        for n, split in enumerate(["fit", "fit", "test"])
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "station_id string, obs_date date, x double, actual int, split string",
    )
    fit = CLASSIFIERS.get(
        name,
        partial(
            trees.fit_boosted, settings=BoostingParams(4, 0.1, 3, 0.3, 0.3, patience=2)
        ),
    )
    assert all(map(math.isfinite, predictions(fit(df, ["x"], DAILY), df).first()[2:]))


def test_class_balancing_improves_minority_recall(planted):
    df = planted.withColumn(
        "actual", (F.col("actual") + 4 * F.col("noise") > 7).cast("int")
    )

    def compute_recall(balance):
        model = trees.fit_boosted(
            df,
            ["signal"],
            DAILY,
            BoostingParams(3, 0.1, 2),
            classify=True,
            balance=balance,
        )
        return (
            predictions(model, df)
            .where("actual = 1")
            .agg(F.avg("prediction"))
            .first()[0]
        )

    assert compute_recall(balance=True) > compute_recall(balance=False) + 0.3


def brute_force_adaboost(x, y, n_trees, learning_rate):
    """Return the AdaBoost decision score for each row, searching every split of every feature."""

    def find_best_split(node_mask):
        def impurity(mask):
            pos_weight = weights[mask & (y > 0)].sum()
            neg_weight = weights[mask & (y < 0)].sum()
            return pos_weight * neg_weight / (pos_weight + neg_weight)

        candidates = [
            column > threshold
            for column in x.T
            for threshold in np.unique(column[node_mask])[:-1]
        ]
        right = min(
            candidates,
            key=lambda split: round(
                impurity(node_mask & split) + impurity(node_mask & ~split), 9
            ),
        )
        return node_mask & ~right, node_mask & right

    scores = np.zeros(len(y))
    for _ in range(n_trees):
        weights, y_pred = np.exp(-y * scores), np.zeros(len(y))
        for branch in find_best_split(np.ones(len(y), bool)):
            for leaf in find_best_split(branch):
                y_pred[leaf] = 1 if weights[leaf] @ y[leaf] > 0 else -1
        error = weights[y_pred != y].sum() / weights.sum()
        scores += learning_rate * np.log((1 - error) / error) / 2 * y_pred
    return scores


def test_adaboost_matches_brute_force_reference(wet_and_dry):
    binned_cols = {
        name: F.greatest(F.least(F.round(name), F.lit(1)), F.lit(-2))
        for name in ("signal", "noise")
    }
    df = wet_and_dry.withColumns(binned_cols).where(is_training())
    model = fit_adaboost(df, list(binned_cols), DAILY, AdaBoostParams(22, 0.3))
    scored = to_sorted_pandas(model.predict(df), "station_id", "obs_date")
    scores = brute_force_adaboost(
        scored[list(binned_cols)].to_numpy(), 2 * scored.actual.to_numpy() - 1, 22, 0.3
    )
    np.testing.assert_allclose(
        scored.probability, 1 / (1 + np.exp(-2 * scores)), atol=1e-9
    )


def test_adaboost_stops_after_zero_error_tree(wet_and_dry):
    df = wet_and_dry.withColumn("signal", F.col("actual"))
    model = CLASSIFIERS["adaboost"](df, FEATURES, DAILY)
    assert len(model.trees) == 1
    assert predictions(model, df).where("prediction <> actual").count() == 0
