"""Tests that tree ensembles train in few passes over the data and match an exhaustive split search."""

from __future__ import annotations

import gc
import uuid
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from isotherm.models import binned, histograms, trees
from isotherm.models.adaboost import AdaBoostParams, fit_adaboost
from isotherm.models.trees import BoostingParams, ForestParams
from isotherm.schema import DAILY
from isotherm.sources.outputs import materialize
from tests.support import to_sorted_pandas

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def grid(spark):
    """Return a DataFrame with two features, each with fewer distinct values than bins, and a label based on both."""
    features_df = spark.range(3000).selectExpr(
        "id", "double(id % 23) as a", "double(id % 29) as b"
    )
    label_expr = "sin(a / 3) * b + sin(id * id) as actual"
    key_exprs = ["'A' as station_id", "date_from_unix_date(int(id)) as obs_date"]
    return materialize(
        features_df.selectExpr(*key_exprs, *FEATURES, label_expr, "'fit' as split")
    )


@pytest.fixture(scope="module")
def classes(grid):
    return grid.withColumn("actual", (F.col("actual") > 0).cast("int"))


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def brute_force_tree(x, y, depth):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [
        column > threshold for column in x.T for threshold in np.unique(column)
    ]
    split_masks = [
        mask
        for mask in split_masks
        if min(mask.sum(), (~mask).sum()) >= trees.BOOSTING_MIN_LEAF_ROWS
    ]
    predictions = np.full(len(y), y.mean())
    if depth and split_masks:
        best_mask = min(
            split_masks,
            key=lambda mask: sum(
                y[child].var() * child.sum() for child in (mask, ~mask)
            ),
        )
        for child in (best_mask, ~best_mask):
            predictions[child] = brute_force_tree(x[child], y[child], depth - 1)
    return predictions


@pytest.mark.parametrize("fetched_partitions", [0, 24], ids=["shuffled", "fetched"])
def test_trees_from_partitioned_histograms_match_exhaustive_search(
    grid, monkeypatch, fetched_partitions
):
    monkeypatch.setattr(trees, "_BOOSTING_PARTITION_ROWS", 1000)
    monkeypatch.setattr(binned, "_FETCHED_PARTITIONS", fetched_partitions)
    scored_pdf = to_sorted_pandas(
        trees.fit_boosted(grid, FEATURES, DAILY, BoostingParams(2, 0.25, 7)).predict(
            grid
        ),
        "obs_date",
    )
    x = scored_pdf[FEATURES].to_numpy()
    y = scored_pdf.actual.to_numpy()
    first_tree_pred = brute_force_tree(x, y, 7)
    np.testing.assert_allclose(
        scored_pdf.prediction,
        first_tree_pred + 0.5 * brute_force_tree(x, y - first_tree_pred, 7),
        atol=1e-5,
    )


def test_boosting_with_low_learning_rate_runs_about_one_job_per_tree(spark, grid):
    assert (
        count_jobs(
            spark,
            lambda: trees.fit_boosted(
                grid, FEATURES, DAILY, BoostingParams(40, 0.02, 5)
            ),
        )
        < 2 * 40
    )


def test_pipelined_tree_fits_residuals_of_all_previous_trees(grid):
    model = trees.fit_boosted(grid, FEATURES, DAILY, BoostingParams(105, 0.02, 3))
    *previous_trees, last_tree = model.ensemble.trees
    tree_groups = {"before": previous_trees, "step": [last_tree]}
    columns = {
        name: binned.sum_tree_predictions(
            group, model.ensemble.edges, F.array(*FEATURES)
        )
        for name, group in tree_groups.items()
    }
    scored_pdf = to_sorted_pandas(grid.withColumns(columns), "obs_date")
    mean_residual_by_leaf = (
        (scored_pdf.actual - scored_pdf.before).groupby(scored_pdf.step).mean()
    )
    assert model.n_trees == 105 and len(mean_residual_by_leaf) > 4
    np.testing.assert_allclose(
        mean_residual_by_leaf.index, 2 * 0.02 * mean_residual_by_leaf, rtol=1e-6
    )


def test_forest_classifies_in_session_with_observed_metrics(spark, classes):
    spark.range(3).observe(Observation(), F.count("*")).collect()
    model = trees.fit_forest(
        classes, FEATURES, DAILY, ForestParams(14, 7, "sqrt", 10), classify=True
    )
    scored_pdf = to_sorted_pandas(model.predict(classes), "obs_date")
    assert model.n_trees == 14 and scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.prediction == scored_pdf.actual).mean() > 0.9


def test_adaboost_runs_about_one_job_per_tree(spark, classes):
    assert (
        count_jobs(
            spark,
            lambda: fit_adaboost(
                classes, FEATURES, DAILY, AdaBoostParams(40, 0.05, 10)
            ),
        )
        < 2 * 40
    )


@pytest.mark.parametrize(
    ("row_share", "positive_weight"), [(1.0, 1.0), (0.8, 1.0), (0.8, 7.5)]
)
def test_shared_scan_histograms_match_per_tree_histograms(row_share, positive_weight):
    rng, n_rows = np.random.default_rng(0), 65_536
    bins = rng.integers(0, 64, (5, n_rows), dtype=np.uint8)
    labels = (bins.sum(axis=0) + rng.normal(0, 30, n_rows) > 170).astype(float)
    block = histograms.Block((0, 0), True, bins, labels, rng.random(n_rows))
    growth_params = histograms.TreeGrowthParams(5, 4, 64, 10)
    residual = labels - block.score
    weight, active_trees = np.where(labels == 1, positive_weight, 1.0), []
    for tree_index in range(5):
        active_trees = [
            growth_params.deepen(
                tree, growth_params.histogram(tree, bins, residual, weight)
            )
            for tree in active_trees
        ]
        active_trees.append(histograms.Tree(tree_index))

    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        sums_by_tree = dict(
            histograms.boosting_sums(
                growth_params, row_share, False, positive_weight, active_trees, block
            )
        )
    assert add_spy.at.call_count <= 2 * len(bins)
    for tree in active_trees:
        sample_mask = histograms._draw_uniform(tree, block) < row_share
        expected = growth_params.histogram(tree, bins, residual, weight * sample_mask)
        np.testing.assert_allclose(sums_by_tree[tree.number][:2], expected, atol=1e-9)
        np.testing.assert_array_equal(
            sums_by_tree[tree.number][-1],
            growth_params.histogram(tree, bins, residual, sample_mask)[1],
        )


def test_worker_freezes_gc_tracked_objects_after_pass(spark):
    def get_freeze_count_after_pass(blocks):
        histograms.partition_sums(None, [], blocks)
        yield gc.get_freeze_count()

    assert (
        spark.sparkContext.parallelize([], 1)
        .mapPartitions(get_freeze_count_after_pass)
        .sum()
        > 0
    )


def test_worker_freezes_objects_allocated_between_passes(spark):
    def get_unfrozen_ratio_after_passes(_):
        histograms.partition_sums(None, [], [])
        allocated_objects = [[] for _ in range(50_000)]
        histograms.partition_sums(None, [], [])
        yield len(gc.get_objects()) / len(allocated_objects)

    assert (
        spark.sparkContext.parallelize([], 1)
        .mapPartitions(get_unfrozen_ratio_after_passes)
        .sum()
        < 0.2
    )


@pytest.mark.parametrize("n_rows", [3, 10_001, 65_536])
def test_leaf_indices_match_tree_traversal(n_rows):
    rng, growth_params, tree = (
        np.random.default_rng(0),
        histograms.TreeGrowthParams(5, 4, 64, 10),
        histograms.Tree(0),
    )
    bins = rng.integers(0, 64, (5, n_rows), dtype=np.uint8)
    target, expected_leaves = (bins[0] > 9) * bins.sum(axis=0, dtype=float), np.zeros(
        n_rows, int
    )
    for _ in range(9):
        tree = growth_params.deepen(
            tree, growth_params.histogram(tree, bins, target, np.ones(n_rows))
        )
        feature, threshold, right_child = (
            level_array[expected_leaves] for level_array in tree.levels[-1]
        )
        expected_leaves = np.where(
            bins[feature, np.arange(n_rows)] > threshold, right_child, expected_leaves
        )
        np.testing.assert_array_equal(
            histograms._get_leaf_indices(tree, bins), expected_leaves
        )
        np.testing.assert_array_equal(
            histograms._get_leaf_indices(tree, bins, np.arange(0, n_rows, 2)),
            expected_leaves[::2],
        )
