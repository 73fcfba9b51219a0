"""Training data for tree ensembles, binned once and cached on the executors for repeated passes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.models import histograms
from isotherm.models.histograms import Tree, predict_raw_scores
from isotherm.session import get_shared_dir, register_pickle_by_value

register_pickle_by_value(histograms.__name__)

_QUANTILE_POINTS = 16_384

# Intervals, in trees, for updating the cached scores and for checkpointing to truncate the RDD lineage.
_TREES_PER_CACHE = 10
_TREES_PER_CHECKPOINT = 100

# Up to this many partitions, collecting partial sums to the driver is cheaper than reducing them with a shuffle.
_FETCHED_PARTITIONS = 24


class BinnedRows:
    """Cached rows of binned ``_features``, ``actual`` and ``_fits``, with raw scores from the trees added so far."""

    def __init__(self, examples: DataFrame, edges: Sequence[np.ndarray]):
        get_shared_dir(examples.sparkSession)
        packed = examples.mapInArrow(
            partial(histograms.pack, edges), "fits boolean, bins binary, actual binary"
        )
        self._caches = [
            packed.rdd.mapPartitionsWithIndex(histograms.unpack).persist(
                StorageLevel.MEMORY_AND_DISK
            )
        ]
        self._caches[0].checkpoint()
        self._caches[0].count()
        self._n_cached = 0
        self.trees: list[Tree] = []

    def add(self, tree: Tree) -> None:
        """Add a fitted tree so that all later passes include it in their scores."""
        self.trees.append(tree)
        if len(self.trees) % _TREES_PER_CACHE == 0:
            blocks = self._caches[-1].map(
                partial(histograms.scored, self.trees[self._n_cached :])
            )
            self._caches.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            self._n_cached = len(self.trees)
            if len(self.trees) % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()

    def sums(self, stats_fn: Callable) -> RDD:
        """Apply ``stats_fn`` to every block and sum the resulting key-value pairs by key."""
        return self._by_partition(stats_fn).reduceByKey(
            add, self._caches[-1].getNumPartitions()
        )

    def collect_sums(self, stats_fn: Callable) -> dict:
        """Collect the result of :meth:`sums` to the driver in a single job."""
        reduce_on_driver = self._caches[-1].getNumPartitions() <= _FETCHED_PARTITIONS
        pairs = (
            self._by_partition(stats_fn) if reduce_on_driver else self.sums(stats_fn)
        ).collect()
        self._release(keep=1)
        return histograms.sum_by_key(pairs)

    def close(self) -> None:
        """Unpersist all cached RDDs to free executor memory."""
        self._release(keep=0)

    def _by_partition(self, stats_fn: Callable) -> RDD:
        return self._caches[-1].mapPartitions(
            partial(histograms.partition_sums, stats_fn, self.trees[self._n_cached :])
        )

    def _release(self, keep: int) -> None:
        while len(self._caches) > keep:
            self._caches.pop(0).unpersist()


def compute_bin_edges(
    examples: DataFrame, n_features: int, n_bins: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges by merging per-partition quantiles. Assumes evenly distributed rows."""
    points_per_partition = max(
        4 * n_bins, _QUANTILE_POINTS // examples.rdd.getNumPartitions()
    )
    summaries = examples.mapInArrow(
        partial(histograms.quantile_points, points_per_partition), "points binary"
    ).collect()
    edges = []
    for values in np.hstack(
        [np.frombuffer(row.points).reshape(n_features, -1) for row in summaries]
    ):
        distinct, counts = np.unique(values, return_counts=True)
        thresholds = distinct[:-1] / 2 + distinct[1:] / 2
        if len(distinct) > n_bins:
            edge_indices = np.searchsorted(
                counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins
            )
            thresholds = thresholds[
                np.unique(edge_indices.clip(max=len(thresholds) - 1))
            ]
        edges.append(thresholds)
    return edges


def sum_tree_predictions(
    trees: Sequence[Tree], edges: Sequence[np.ndarray], features: Column
) -> Column:
    """Sum the trees' predictions for a feature array column, which must not contain nulls."""
    return F.arrow_udf(lambda batch: predict_raw_scores(trees, edges, batch), "double")(
        features
    )
