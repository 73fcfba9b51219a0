"""Discrete AdaBoost with depth-2 trees (Freund and Schapire 1997), which MLlib does not provide.

Features are binned once. Each boosting iteration then sums sample weights by feature and bin; this small
histogram determines the tree's splits and its weighted error. Rows stay cached on the executors,
using one byte per feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.evaluation.classification import with_prediction
from isotherm.models.base import Model, NullModel
from isotherm.models.binned import BinnedRows, sum_tree_predictions
from isotherm.models.histograms import Tree as Levels
from isotherm.models.histograms import adaboost_sums
from isotherm.models.trees import repartition_for_training
from isotherm.operators.splits import is_training
from isotherm.schema import Timeline

NUM_BINS = 32
_ROWS_PER_PARTITION = 50_000

# Root splits often repeat. Computing histograms for this many recent roots usually avoids a second pass.
_NUM_ROOT_CANDIDATES = 3


@dataclass(frozen=True)
class AdaBoostParams:
    """AdaBoost hyperparameters."""

    trees: int
    rate: float
    leaf_rows: int = 1


@dataclass(frozen=True)
class Split:
    """A split that sends rows with a feature bin above ``cut`` to the high branch. The default sends all rows low."""

    feature: int = 0
    cut: int = NUM_BINS - 1


@dataclass(frozen=True)
class Tree:
    """A depth-2 tree: a root split, two child splits and four weighted leaf votes (positive for class 1)."""

    root: Split
    low: Split
    high: Split
    votes: Sequence[float]


@dataclass(frozen=True)
class AdaBoostModel:
    """Fitted trees, with the upper edges of each feature's bins."""

    features: Sequence[str]
    edges: Sequence[Sequence[float]]
    trees: Sequence[Tree]

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's fraction of all splits, weighted by tree weight."""
        split_weights = np.zeros(len(self.features))
        for tree in self.trees:
            for split in (tree.root, tree.low, tree.high):
                split_weights[split.feature] += abs(tree.votes[0]) * (split != Split())
        return dict(
            zip(self.features, (split_weights / (split_weights.sum() or 1.0)).tolist())
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` columns.

        The sum of the votes estimates half the log-odds of class 1 (Friedman, Hastie and Tibshirani 2000).
        """
        raw_score = sum_tree_predictions(
            [_tree_to_levels(tree) for tree in self.trees],
            self.edges,
            _assemble_features(self.features),
        )
        return with_prediction(
            df.withColumn("probability", (1 + F.tanh(raw_score)) / 2)
        )


def fit_adaboost(
    rows: DataFrame,
    features: Sequence[str],
    timeline: Timeline,
    settings: AdaBoostParams,
) -> Model:
    """Fit up to ``settings.trees`` trees, stopping early if one has zero error or is no better than chance."""
    train_df = rows.filter(is_training())
    percentiles_sql = ", ".join(f"{i / NUM_BINS}d" for i in range(1, NUM_BINS))
    quantiles = [
        F.expr(
            f"array_distinct(percentile_approx(double(`{name}`), array({percentiles_sql})))"
        )
        for name in features
    ]
    n_rows, positive_rate, edges = train_df.agg(
        F.count("*"), F.avg("actual"), F.array(*quantiles)
    ).first()
    if positive_rate in (None, 0, 1):
        return NullModel(is_classifier=True)

    edges = [feature_edges or [] for feature_edges in edges]
    examples = repartition_for_training(
        train_df, n_rows, timeline, _ROWS_PER_PARTITION
    ).select(
        _assemble_features(features).alias("_features"),
        F.col("actual").cast("double"),
        F.lit(True).alias("_fits"),
    )
    trees = []
    with closing(BinnedRows(examples, edges)) as binned:
        for _ in range(settings.trees):
            candidate_roots = list(
                dict.fromkeys(tree.root for tree in reversed(trees))
            )[:_NUM_ROOT_CANDIDATES]
            tree, error = _fit_next_tree(binned, candidate_roots, settings)
            if error < 0.5:
                trees.append(tree)
            if not 0 < error < 0.5:
                break
            binned.add(_tree_to_levels(tree))
    return AdaBoostModel(features, edges, trees)


def _fit_next_tree(
    rows: BinnedRows, candidate_roots: Sequence[Split], settings: AdaBoostParams
) -> tuple[Tree, float]:
    """Fit the next tree and return it with its weighted error."""
    histograms = _compute_histograms(rows, candidate_roots)
    root = _find_best_split(histograms.sum(axis=0), settings.leaf_rows)
    if root not in candidate_roots:
        candidate_roots = [root]
        histograms = _compute_histograms(rows, [root])
    is_high = (np.arange(len(histograms)) >> candidate_roots.index(root)) % 2 == 1
    child_splits, leaf_weights = [], []
    for child_histogram in (
        histograms[~is_high].sum(axis=0),
        histograms[is_high].sum(axis=0),
    ):
        split = _find_best_split(child_histogram, settings.leaf_rows)
        child_splits.append(split)
        leaf_weights += [
            leaf_bins.sum(axis=0)
            for leaf_bins in np.split(
                child_histogram[split.feature, :, :2], [split.cut + 1]
            )
        ]
    error = float(np.min(leaf_weights, axis=1).sum() / np.sum(leaf_weights))
    tree_weight = (
        settings.rate * math.log((1 - error) / error) / 2 if error > 0 else 1.0
    )
    return (
        Tree(
            root,
            *child_splits,
            [tree_weight if pos > neg else -tree_weight for neg, pos in leaf_weights],
        ),
        error,
    )


def _compute_histograms(rows: BinnedRows, roots: Sequence[Split]) -> np.ndarray:
    """Aggregate both class weights and the row count by branch bitmask (one bit per root), feature and bin."""
    sums = rows.collect_sums(
        partial(adaboost_sums, [astuple(root) for root in roots], NUM_BINS)
    )
    return np.stack([sums[feature] for feature in sorted(sums)], axis=1)


def _find_best_split(histogram: np.ndarray, min_leaf_rows: int) -> Split:
    """Return the split with the lowest weighted Gini impurity that has at least ``min_leaf_rows`` rows per child."""
    low_stats = histogram.cumsum(axis=1)
    child_stats = np.stack([low_stats, low_stats[:, -1:] - low_stats])
    is_valid = (child_stats[..., 2] >= min_leaf_rows).all(axis=0)
    if not is_valid.any():
        return Split()
    weights = np.maximum(child_stats[..., :2].sum(axis=-1), np.finfo(float).tiny)
    impurity = (child_stats[..., 0] * child_stats[..., 1] / weights).sum(
        axis=0
    ) / weights.sum(axis=0)
    # Round so that floating-point summation order can't affect tie-breaking.
    return Split(
        *divmod(int(np.where(is_valid, impurity.round(12), np.inf).argmin()), NUM_BINS)
    )


def _assemble_features(features: Sequence[str]) -> Column:
    """Combine the features into one array column. Nulls fall in the lowest bin."""
    return F.array(
        *[F.coalesce(F.col(name).cast("double"), F.lit(-math.inf)) for name in features]
    )


def _tree_to_levels(tree: Tree) -> Levels:
    """Convert a tree to the level-wise format used by tasks, where both low leaves precede both high leaves."""
    root_level = [(*astuple(tree.root), 1)]
    child_level = [(*astuple(tree.low), 2), (*astuple(tree.high), 3)]
    return Levels(
        0,
        (tuple(np.transpose(root_level)), tuple(np.transpose(child_level))),
        np.take(tree.votes, [0, 2, 1, 3]),
    )
