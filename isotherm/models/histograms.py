"""Executor-side routines for tree ensembles: feature binning, tree traversal and histogram aggregation."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from isotherm.schema import SEED

# Histograms are keyed by tree number. This key is reserved for the validation loss.
LOSS_KEY = -1

# Small enough for one column of a block to fit in the CPU cache.
_BLOCK_ROWS = 65_536

# With at most this many leaves and at least this many rows per leaf, column comparisons beat per-row split lookups.
_SMALL_TREE_MAX_LEAVES = 32
_ROWS_PER_LEAF = 1500

# Minimum rows per leaf combination for several trees to share one scan of a block.
_ROWS_PER_COMBINATION = 400

# Larger than any block's row count, so two counts can be packed into one sum.
_COUNT_BASE = 2 * _BLOCK_ROWS

# Scratch space for the temporary arrays of one block.
_SCRATCH_BYTES = 30 << 20

# After gc.freeze(), a worker has far fewer objects than this for the garbage collector to traverse.
_GC_FREEZE_THRESHOLD = 10_000

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(10)]).tolist()


class Block(NamedTuple):
    """A batch of rows, either all training or all validation. ``bins`` has shape (n_features, n_rows)."""

    key: tuple[int, int]
    fits: bool
    bins: np.ndarray
    actual: np.ndarray
    score: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored by level, with a split feature, threshold and new leaf index for each existing leaf.

    Rows above the threshold move to the new leaf.
    """

    number: int
    levels: tuple[tuple[np.ndarray, np.ndarray, np.ndarray], ...] = ()
    values: np.ndarray = np.zeros(1)
    gains: tuple[np.ndarray, ...] = ()


def quantile_points(
    points: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute up to ``points`` evenly spaced quantiles of each feature within a partition."""
    if matrices := [
        _to_feature_matrix(batch["_features"]) for batch in batches if len(batch)
    ]:
        values = np.hstack(matrices)
        values.sort()
        ranks = np.unique(
            np.linspace(0, values.shape[1] - 1, points).round().astype(int)
        )
        yield pa.record_batch({"points": [values[:, ranks].tobytes()]})


def pack(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's rows and serialise them as one record per block."""
    parts = [
        (
            _bin_features(batch["_features"], edges),
            np.asarray(batch["actual"]),
            np.asarray(batch["_fits"]),
        )
        for batch in batches
        if len(batch)
    ]
    if not parts:
        return
    bins, actual, train_mask = map(np.hstack, zip(*parts))
    for is_train in (True, False):
        indices = np.flatnonzero(train_mask == is_train)
        for start in range(0, len(indices), _BLOCK_ROWS):
            rows = indices[start : start + _BLOCK_ROWS]
            record = {
                "fits": is_train,
                "bins": bins[:, rows].tobytes(),
                "actual": actual[rows].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([record])


def unpack(
    partition: int, records: Iterable[tuple[bool, bytes, bytes]]
) -> Iterator[Block]:
    """Deserialise the records from :func:`pack` into blocks, with scores initialised to 0."""
    for index, (is_train, bins, labels) in enumerate(records):
        actual = np.frombuffer(labels)
        bin_matrix = np.frombuffer(bins, np.uint8).reshape(-1, len(actual))
        yield Block(
            (partition, index), is_train, bin_matrix, actual, np.zeros(len(actual))
        )


def scored(trees: Sequence[Tree], block: Block) -> Block:
    """Return the block with the predictions of ``trees`` added to its scores."""
    return block._replace(score=_add_tree_scores(trees, block.bins, block.score))


def predict_raw_scores(
    trees: Sequence[Tree], edges: Sequence[np.ndarray], features: pa.Array
) -> pa.Array:
    """Return the sum of the tree predictions for each feature vector."""
    return pa.array(
        _add_tree_scores(trees, _bin_features(features, edges), np.zeros(len(features)))
    )


def partition_sums(
    measure: Callable, trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterable[tuple]:
    """Update each block's scores with ``trees``, apply ``measure``, and sum the results by key."""
    _tune_worker_memory()
    return sum_by_key(
        pair for block in blocks for pair in measure(scored(trees, block))
    ).items()


def sum_by_key(pairs: Iterable[tuple]) -> dict:
    """Sum the values for each key."""
    sums = {}
    for key, value in pairs:
        sums[key] = sums[key] + value if key in sums else value
    return sums


class TreeGrowthParams(NamedTuple):
    """Split parameters. ``n_open`` candidate features are sampled per level, or per leaf if ``per_leaf``."""

    n_features: int
    n_open: int
    n_bins: int
    leaf_rows: int
    per_leaf: bool = False

    def open_features(self, tree: Tree) -> np.ndarray:
        """Sample candidate features for the next split: one row per leaf, or a single row shared by all leaves."""
        rng = np.random.default_rng([SEED, 0, tree.number, len(tree.levels)])
        n_subsets = (
            len(tree.values) if self.per_leaf and self.n_open < self.n_features else 1
        )
        return np.sort(
            rng.random((n_subsets, self.n_features)).argsort()[:, : self.n_open]
        )

    def histogram(
        self, tree: Tree, bins: np.ndarray, target: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        """Sum the weighted target and the weight by candidate feature, leaf and bin."""
        rows = np.flatnonzero(weight != 0)
        n_rows = len(weight)
        leaf = _get_leaf_indices(tree, bins, rows).astype(np.intp, copy=False)
        features = self.open_features(tree)
        offsets = leaf * self.n_bins
        weight = weight.take(rows)
        n_cells = len(tree.values) * self.n_bins
        pairs = _pack_complex(weight * target.take(rows), weight)
        sums = np.zeros((self.n_open, n_cells), complex)
        for feature_sums, feature in zip(sums, features.T):
            bin_ids = (
                bins[feature[0]].take(rows)
                if len(feature) == 1
                else bins.take((feature * n_rows).take(leaf) + rows)
            )
            np.add.at(feature_sums, offsets + bin_ids, pairs)
        return np.reshape([sums.real, sums.imag], (2, self.n_open, -1, self.n_bins))

    def shared_histograms(
        self, trees: Sequence[Tree], block: Block, pairs: np.ndarray, row_share: float
    ) -> Iterator[np.ndarray]:
        """Sum ``pairs`` over each tree's sampled rows, by candidate feature, leaf and bin.

        Each feature is scanned once, grouping rows by their combination of leaves across the trees.
        Rows outside a tree's sample are assigned to a dummy leaf.
        """
        sizes = [_places(tree, row_share) for tree in trees]
        candidates = [self.open_features(tree)[0] for tree in trees]
        n_cells = math.prod(sizes) * self.n_bins
        combination = np.zeros(len(pairs), np.min_scalar_type(n_cells))
        for tree, size in zip(trees, sizes):
            leaf = _get_leaf_indices(tree, block.bins).astype(combination.dtype)
            if row_share < 1:
                leaf = (leaf + 1) * (_draw_uniform(tree, block) < row_share)
            combination = combination * size + leaf
        offsets = combination * self.n_bins
        features = np.unique(candidates)
        sums = np.zeros((len(features), n_cells), complex)
        cell_ids = np.empty(len(pairs), np.intp)
        for feature_sums, feature in zip(sums, features):
            cell_ids[:] = offsets + block.bins[feature]
            np.add.at(feature_sums, cell_ids, pairs)
        for tree, size, subset in zip(trees, sizes, candidates):
            sums = sums.reshape(len(features), size, -1, self.n_bins)
            by_leaf, sums = (
                (sums[:, :, 0], None)
                if tree is trees[-1]
                else (sums.sum(axis=2), sums.sum(axis=1))
            )
            yield by_leaf[
                (
                    features.searchsorted(subset)
                    if len(subset) < len(features)
                    else slice(None)
                ),
                -len(tree.values) :,
            ]

    def deepen(self, tree: Tree, histogram: np.ndarray) -> Tree:
        """Add a level: split each leaf to minimise squared error, and set leaf values to their mean target."""
        left = histogram.swapaxes(1, 2).cumsum(axis=-1)
        right = left[..., -1:] - left
        total = left[:, :, 0, -1]
        is_valid = np.minimum(left[-1], right[-1]) >= self.leaf_rows
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = left[0] / left[1] - right[0] / right[1]
            is_valid &= np.abs(mean_diff * left[1]) > 1e-9 * np.abs(left[0])
            gain = np.where(
                is_valid, mean_diff**2 * left[1] * right[1] / left[1, ..., -1:], 0
            )
        # Compare gains in single precision so that summation order can't break ties between splits.
        gain = gain.astype(np.float32).reshape(len(tree.values), -1)
        (slot, threshold), best_gain, leaf = (
            divmod(gain.argmax(axis=1), self.n_bins),
            gain.max(axis=1),
            np.arange(len(gain)),
        )
        is_split = best_gain > 0
        sums = np.hstack(
            [
                np.where(is_split, left[:, leaf, slot, threshold], total),
                right[:, leaf, slot, threshold][:, is_split],
            ]
        )
        values = (sums[0] / np.where(sums[1] > 0, sums[1], 1)).astype(np.float32)
        feature = np.broadcast_to(self.open_features(tree), (len(leaf), self.n_open))[
            leaf, slot
        ]
        new_leaf = np.where(is_split, len(leaf) - 1 + is_split.cumsum(), leaf)
        level = (
            feature.astype(np.int32),
            threshold.astype(np.uint8),
            new_leaf.astype(np.int32),
        )
        return Tree(
            tree.number, (*tree.levels, level), values, (*tree.gains, best_gain)
        )

    def deepen_among(
        self, trees: Sequence[Tree], keyed_histogram: tuple[int, np.ndarray]
    ) -> Tree:
        """Apply :meth:`deepen` to the tree identified by a (tree number, histogram) pair."""
        return self.deepen(
            next(tree for tree in trees if tree.number == keyed_histogram[0]),
            keyed_histogram[1],
        )


def boosting_sums(
    growth: TreeGrowthParams,
    row_share: float,
    classify: bool,
    positive_weight: float,
    trees: Sequence[Tree],
    block: Block,
) -> Iterator[tuple]:
    """Yield each tree's residual histogram over its sample of a training block, or a validation block's loss."""
    label = 2 * block.actual - 1 if classify else block.actual
    residual = label - (np.tanh(block.score) if classify else block.score)
    weight = np.where(block.actual == 1, positive_weight, 1.0)
    if not block.fits:
        yield LOSS_KEY, (
            weight
            * (np.logaddexp(0, -2 * label * block.score) if classify else residual**2)
        ).sum()
        return
    pairs = _pack_complex(
        weight * residual,
        1 if positive_weight == 1 else 1 + _COUNT_BASE * (block.actual == 1),
    )
    for group in _group_trees_for_scan(
        trees, row_share, len(pairs) // _ROWS_PER_COMBINATION
    ):
        for tree, sums in zip(
            group, growth.shared_histograms(group, block, pairs, row_share)
        ):
            if positive_weight == 1:
                yield tree.number, np.array([sums.real, sums.imag])
            else:
                positives, count = np.divmod(sums.imag.astype(np.int64), _COUNT_BASE)
                yield tree.number, np.array(
                    [sums.real, count - positives + positive_weight * positives, count]
                )


def forest_sums(
    growth: TreeGrowthParams, trees: Sequence[Tree], block: Block
) -> Iterator[tuple]:
    """Yield each tree's label histogram over its bootstrap sample of a block."""
    for tree in trees:
        draws = _draw_uniform(tree, block)
        sample_counts = sum(
            (draws >= cum_prob).view(np.uint8) for cum_prob in _POISSON_CDF
        )
        yield tree.number, growth.histogram(
            tree, block.bins, block.actual, sample_counts
        )


def adaboost_sums(
    roots: Sequence[tuple[int, int]], n_bins: int, block: Block
) -> Iterator[tuple]:
    """Yield each feature's class weights and row counts, by root branch (one bit per root split) and bin."""
    label = block.actual.astype(np.intp)
    n_cells = n_bins << len(roots)
    weight = np.exp((1 - 2 * label) * block.score)
    branch_bits = sum(
        (block.bins[feature] > threshold) * (1 << bit)
        for bit, (feature, threshold) in enumerate(roots)
    )
    offsets = label * n_cells + branch_bits * n_bins
    pairs = weight + 1j
    for feature, bin_ids in enumerate(block.bins):
        sums = np.zeros(2 * n_cells, complex)
        np.add.at(sums, offsets + bin_ids, pairs)
        negatives, positives = sums.reshape(2, -1, n_bins)
        yield feature, np.stack(
            [negatives.real, positives.real, negatives.imag + positives.imag], axis=-1
        )


def _tune_worker_memory() -> None:
    """Reduce GC and allocator overhead, once per worker. Both would otherwise rival the cost of a short task.

    Workers collect garbage after every task, so library objects are frozen to exclude them. Freeing one
    large array stops the allocator from returning small arrays' memory to the OS after every use.
    The check counts unfrozen objects because counting the frozen ones would traverse them.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()
        np.empty(_SCRATCH_BYTES, np.uint8)


def _pack_complex(real: np.ndarray, imag: np.ndarray | int) -> np.ndarray:
    """Pack two values per row into a complex array so that both can be summed in one scan."""
    pairs = np.empty(len(real), complex)
    pairs.real, pairs.imag = real, imag
    return pairs


def _places(tree: Tree, row_share: float) -> int:
    return len(tree.values) + (row_share < 1)


def _group_trees_for_scan(
    trees: Sequence[Tree], row_share: float, limit: int
) -> list[list[Tree]]:
    """Pack trees into a few balanced groups, each with a single tree or at most ``limit`` leaf combinations."""

    def count_combinations(group: Sequence[Tree]) -> int:
        return math.prod(_places(tree, row_share) for tree in group)

    for n_groups in range(1, len(trees)):
        groups = [[] for _ in range(n_groups)]
        for tree in sorted(trees, key=lambda tree: -len(tree.values)):
            min(
                groups, key=lambda group: (count_combinations(group), len(group))
            ).append(tree)
        if all(
            len(group) == 1 or count_combinations(group) <= limit for group in groups
        ):
            return groups
    return [[tree] for tree in trees]


def _draw_uniform(tree: Tree, block: Block) -> np.ndarray:
    """Draw a uniform value in [0, 1) per row. Converting raw bits in bulk is faster than drawing each value."""
    bits = np.random.PCG64([SEED, 1, tree.number, *block.key]).random_raw(
        (len(block.actual) + 1) // 2
    )
    return (bits.view(np.uint32)[: len(block.actual)] >> 8).view(np.int32).astype(
        np.float32
    ) * np.float32(2**-24)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return np.asarray(features.flatten()).reshape(len(features), -1).T


def _bin_features(features: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(edges, _to_feature_matrix(features))
        ],
        np.uint8,
    )


def _add_tree_scores(
    trees: Sequence[Tree], bins: np.ndarray, score: np.ndarray
) -> np.ndarray:
    score = score.copy()
    for tree in trees:
        score += tree.values.take(_get_leaf_indices(tree, bins), mode="wrap")
    return score


def _get_leaf_indices(
    tree: Tree, bins: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index of every row, or only of ``rows``. Indices never wrap; that mode is just the fastest."""
    n_rows = bins.shape[1]
    top_levels = [
        level
        for level in tree.levels
        if len(level[0]) <= min(_SMALL_TREE_MAX_LEAVES, n_rows // _ROWS_PER_LEAF)
    ]
    leaf = _get_leaf_indices_bitwise(top_levels, bins)
    if rows is not None:
        leaf = leaf.take(rows)
    if len(top_levels) < len(tree.levels):
        leaf = leaf.astype(np.intp)
        rows = np.arange(n_rows) if rows is None else rows
    for features, thresholds, new_leaves in tree.levels[len(top_levels) :]:
        bin_ids = bins.take(
            (features.astype(np.intp) * n_rows).take(leaf, mode="wrap") + rows,
            mode="wrap",
        )
        is_right = bin_ids > thresholds.take(leaf, mode="wrap")
        leaf = np.column_stack([np.arange(len(features)), new_leaves]).take(
            leaf + leaf + is_right, mode="wrap"
        )
    return leaf


def _get_leaf_indices_bitwise(levels: Sequence[tuple], bins: np.ndarray) -> np.ndarray:
    """Compute leaf indices using bitmaps (eight rows per byte) for leaf membership and for each bit of the index."""
    n_rows = bins.shape[1]
    bitmaps = [np.full(math.ceil(n_rows / 8), 255, np.uint8)]
    for level in levels:
        for old_leaf, (feature, threshold, new_leaf) in enumerate(
            zip(*[part.tolist() for part in level])
        ):
            if new_leaf != old_leaf:
                bitmaps.append(
                    np.packbits(bins[feature] > threshold, bitorder="little")
                    & bitmaps[old_leaf]
                )
                bitmaps[old_leaf] ^= bitmaps[new_leaf]
    leaf = np.zeros(n_rows, np.uint8)
    bitmaps = np.array(bitmaps)
    while len(bitmaps) > 1:
        half = 2 ** ((len(bitmaps) - 1).bit_length() - 1)
        bitmaps, upper_half = bitmaps[:half], bitmaps[half:]
        leaf += leaf + np.unpackbits(
            np.bitwise_or.reduce(upper_half), count=n_rows, bitorder="little"
        )
        bitmaps[: len(upper_half)] |= upper_half
    return leaf
