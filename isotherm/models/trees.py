"""Gradient-boosted trees and random forests, trained on histograms that Spark aggregates over all training rows.

Each pass over the data grows several trees, since launching a job costs more than computing one tree
level. Training ends only at the model's configured limit or through early stopping.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark import ml
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.evaluation.classification import with_prediction
from isotherm.models.base import Model, NullModel
from isotherm.models.binned import BinnedRows, compute_bin_edges, sum_tree_predictions
from isotherm.models.histograms import (
    LOSS_KEY,
    TreeGrowthParams,
    Tree,
    boosting_sums,
    forest_sums,
)
from isotherm.operators.splits import is_training
from isotherm.schema import Timeline
from isotherm.session import checkpoint, run_concurrently

log = logging.getLogger(__name__)

BOOSTING_BINS = 64
FOREST_BINS = 32

# The first tree has no shrinkage, so a leaf holding a single faulty reading would reach forecasts at full weight.
BOOSTING_MIN_LEAF_ROWS = 10

# Upper bound on the summed learning rates of trees grown concurrently.
_PIPELINED_RATE_LIMIT = 0.32

# With fewer rows than this, a partition costs more to schedule than to scan. A forest's histograms
# are larger, so it parallelises over trees first, growing this many groups concurrently.
_BOOSTING_PARTITION_ROWS = 50_000
_FOREST_PARTITION_ROWS = 250_000
_FOREST_GROUPS = 12

# Beyond this partition count, increase the partition size instead, up to the largest size that caches well.
_SMALL_PARTITIONS = 8
_MAX_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Setting ``patience`` enables early stopping: rows whose ``split`` is 'validate' are held out, and boosting
    stops once that many consecutive trees fail to lower their loss. Trees after the best iteration are discarded.
    """

    trees: int
    rate: float
    depth: int
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int | None = None


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. ``split_features`` is 'all' or 'sqrt'."""

    trees: int
    depth: int
    split_features: str = "all"
    leaf_rows: int = 1


class TreeEnsemble(ml.Model, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Sums tree predictions. With ``log_odds``, the sum is half the log-odds and is converted to a probability."""

    def __init__(
        self, trees: Sequence[Tree], edges: Sequence[np.ndarray], log_odds: bool = False
    ):
        super().__init__()
        self._setDefault(
            featuresCol="_features", labelCol="actual", predictionCol="_estimate"
        )
        self.trees = trees
        self.edges = edges
        self.log_odds = log_odds

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = sum_tree_predictions(
            self.trees, self.edges, F.col(self.getFeaturesCol())
        )
        return dataset.withColumn(
            self.getPredictionCol(), (1 + F.tanh(score)) / 2 if self.log_odds else score
        )


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble. Missing feature values are imputed with the training mean."""

    ensemble: TreeEnsemble
    feature_means: Mapping[str, float]
    is_classifier: bool = False

    @property
    def features(self) -> list[str]:
        return list(self.feature_means)

    @property
    def n_trees(self) -> int:
        return len(self.ensemble.trees)

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's fraction of the total split gain."""
        gains = np.bincount(*self._splits, minlength=len(self.features))
        return dict(zip(self.features, (gains / (gains.sum() or 1.0)).tolist()))

    @property
    def split_counts(self) -> dict[str, int]:
        """The number of splits on each feature."""
        return dict(
            zip(
                self.features,
                np.bincount(self._splits[0], minlength=len(self.features)).tolist(),
            )
        )

    @cached_property
    def _splits(self) -> tuple[np.ndarray, np.ndarray]:
        """The feature index and gain of every split."""
        features = np.concatenate(
            [level[0] for tree in self.ensemble.trees for level in tree.levels]
        )
        gains = np.concatenate(
            [level for tree in self.ensemble.trees for level in tree.gains]
        )
        return features[gains > 0], gains[gains > 0]

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = self.ensemble.transform(_assemble_features(df, self.feature_means))
        estimate = F.col(self.ensemble.getPredictionCol())
        if not self.is_classifier:
            return scored_df.select(*df.columns, estimate.alias("prediction"))
        # Clip the probability: rounding error can push it just above 1 when all trees in a forest agree.
        return with_prediction(
            scored_df.select(
                *df.columns, F.least(estimate, F.lit(1.0)).alias("probability")
            )
        )


class _TrainingData(NamedTuple):
    """Training examples (``_features``, ``actual``, ``_fits``), feature means and the positive class weight."""

    examples: DataFrame
    means: dict[str, float]
    positive_weight: float


def fit_boosted(
    rows: DataFrame,
    features: Sequence[str],
    timeline: Timeline,
    settings: BoostingParams,
    classify: bool = False,
    balance: bool = False,
) -> Model:
    """Fit gradient-boosted trees with squared loss, or logistic loss if ``classify``.

    With ``balance``, positive rows are weighted by the ratio of negatives to positives in the training data.
    """
    validate = bool(settings.patience)
    prepared = _prepare_training_data(
        rows, features, timeline, _BOOSTING_PARTITION_ROWS, classify, balance, validate
    )
    if prepared is None:
        return NullModel(classify)
    edges = compute_bin_edges(
        prepared.examples.filter("_fits"), len(features), BOOSTING_BINS
    )
    growth = TreeGrowthParams(
        len(features),
        math.ceil(settings.feature_share * len(features)),
        BOOSTING_BINS,
        BOOSTING_MIN_LEAF_ROWS,
    )
    with closing(BinnedRows(prepared.examples, edges)) as binned:
        trees = _fit_boosted_trees(
            binned, growth, settings, classify, prepared.positive_weight
        )
    log.info("boosted %d trees, of at most %d", len(trees), settings.trees)
    return TreeModel(
        TreeEnsemble(trees, edges, log_odds=classify), prepared.means, classify
    )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    timeline: Timeline,
    settings: ForestParams,
    classify: bool = False,
) -> Model:
    """Fit a random forest on bootstrap samples: a regressor, or a probabilistic classifier if ``classify``."""
    prepared = _prepare_training_data(
        rows, features, timeline, _FOREST_PARTITION_ROWS, classify
    )
    if prepared is None:
        return NullModel(classify)
    edges = compute_bin_edges(prepared.examples, len(features), FOREST_BINS)
    n_candidates = {"all": len(features), "sqrt": math.ceil(math.sqrt(len(features)))}[
        settings.split_features
    ]
    # For binary labels, squared error ranks splits the same way as Gini impurity.
    growth = TreeGrowthParams(
        len(features), n_candidates, FOREST_BINS, settings.leaf_rows, per_leaf=True
    )

    def grow_group(group_id: int) -> list[Tree]:
        group = [
            Tree(number) for number in range(group_id, settings.trees, _FOREST_GROUPS)
        ]
        for _ in range(settings.depth):
            group = (
                binned.sums(partial(forest_sums, growth, group))
                .map(partial(growth.deepen_among, group))
                .collect()
            )
        return sorted(group, key=lambda tree: tree.number)

    with closing(BinnedRows(prepared.examples, edges)) as binned:
        group_ids = range(min(_FOREST_GROUPS, settings.trees))
        groups = run_concurrently(
            rows.sparkSession, {i: partial(grow_group, i) for i in group_ids}
        )
    trees = [
        _scaled(tree, 1 / settings.trees) for group in groups.values() for tree in group
    ]
    return TreeModel(TreeEnsemble(trees, edges), prepared.means, classify)


def stopping_point(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """Return the best tree count given per-iteration losses, and whether ``patience`` more failed to improve on it."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return best_index + 1, True
    return best_index + 1, False


def repartition_for_training(
    rows: DataFrame, n_rows: int, timeline: Timeline, rows_per_partition: int
) -> DataFrame:
    """Repartition and sort using only the row count and keys, so seeded sampling is reproducible on any cluster."""
    min_partitions = min(math.ceil(n_rows / rows_per_partition), _SMALL_PARTITIONS)
    n_partitions = max(min_partitions, math.ceil(n_rows / _MAX_PARTITION_ROWS))
    return rows.repartition(n_partitions, *timeline.columns).sortWithinPartitions(
        *timeline.columns
    )


def _prepare_training_data(
    rows: DataFrame,
    features: Sequence[str],
    timeline: Timeline,
    rows_per_partition: int,
    classify: bool,
    balance: bool = False,
    validate: bool = False,
) -> _TrainingData | None:
    """Assemble and checkpoint the training data. Return None if there are no labels to fit, or only one class."""
    train_df = rows.filter(is_training())
    is_fit_row = F.col("split") != "validate" if validate else F.lit(True)
    # Cast the means to single precision so that summation order can't change a split.
    summary = train_df.agg(
        F.count("*").alias("n"),
        F.avg("actual").alias("label_mean"),
        F.avg(F.when(is_fit_row, F.col("actual"))).alias("fit_mean"),
        F.array(
            *[F.avg(F.when(is_fit_row, F.col(name))).cast("float") for name in features]
        ).alias("means"),
    ).first()
    if summary.fit_mean is None or (classify and summary.fit_mean in (0, 1)):
        return None
    means = {name: mean or 0.0 for name, mean in zip(features, summary.means)}
    positive_weight = 1 / summary.label_mean - 1 if balance else 1.0
    examples = _assemble_features(
        repartition_for_training(train_df, summary.n, timeline, rows_per_partition),
        means,
    ).select(
        "_features",
        F.col("actual").cast("double"),
        is_fit_row.alias("_fits"),
    )
    return _TrainingData(checkpoint(examples), means, positive_weight)


def _assemble_features(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    imputed_cols = [
        F.coalesce(F.col(name).cast("double"), F.lit(mean))
        for name, mean in means.items()
    ]
    return df.withColumn("_features", F.array(*imputed_cols))


def _fit_boosted_trees(
    rows: BinnedRows,
    growth: TreeGrowthParams,
    settings: BoostingParams,
    classify: bool,
    positive_weight: float,
) -> list[Tree]:
    """Run pipelined boosting with early stopping, at one pass per tree if the learning rate is small.

    Trees are staggered by one level, and each pass deepens all active trees. A tree's upper splits are
    therefore chosen before the preceding few trees are added to the scores. Its last splits and all its leaf
    values are fitted to the residuals of all earlier trees. The same pass computes the validation loss.
    """
    measure = partial(
        boosting_sums, growth, settings.row_share, classify, positive_weight
    )
    max_active = max(int(_PIPELINED_RATE_LIMIT / settings.rate), 1)
    active_trees, losses, best_n_trees = [], [], settings.trees
    while True:
        n_started = len(rows.trees) + len(active_trees)
        if n_started < settings.trees and len(active_trees) < (
            max_active if rows.trees else 1
        ):
            active_trees.append(Tree(n_started))
        sums = rows.collect_sums(partial(measure, active_trees))
        should_stop = False
        if LOSS_KEY in sums and len(losses) < len(rows.trees):
            losses.append(float(sums[LOSS_KEY]))
            best_n_trees, should_stop = stopping_point(losses, settings.patience)
        if should_stop or not active_trees:
            return rows.trees[:best_n_trees]
        active_trees = [growth.deepen(tree, sums[tree.number]) for tree in active_trees]
        if len(active_trees[0].levels) >= settings.depth:
            # The first tree fits the label directly. For later trees, either loss's gradient is twice the residual.
            rows.add(
                _scaled(active_trees.pop(0), 2 * settings.rate if rows.trees else 1.0)
            )


def _scaled(tree: Tree, factor: float) -> Tree:
    return tree._replace(values=tree.values.astype(float) * factor)
