"""Task-local decision tree training and scoring for subtrees whose patterns fit in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from purser.models import keyed

UNLIMITED = 2**31 - 1
LEAF = -1
# Small trees are processed in batches of up to roughly this many patterns in total.
_PATTERNS_AT_ONCE = 16_384
# Maximum size of the dense (node, bin) lookup table. Larger histograms fall back to binary search.
_MAX_TABLED_CELLS = 1 << 23
# Number of levels to traverse before filtering out rows that have reached a leaf.
_LEVELS_AT_ONCE = 6


class PruningParams(NamedTuple):
    """Limits that only truncate a tree, so one fitted tree can be evaluated under many of them."""

    max_depth: int
    min_split: int


class SplitParams(NamedTuple):
    """Hyperparameters that control split selection."""

    criterion: str
    splitter: str
    min_leaf: int
    n_tried: int
    bootstrap: bool
    seed: int


@dataclass(frozen=True)
class FeatureLayout:
    """Input layout: numeric columns, then categorical codes that each represent ``code_counts`` one-hot features."""

    n_numbers: int
    code_counts: Sequence[int]

    @property
    def n_features(self) -> int:
        return self.n_numbers + sum(self.code_counts)

    @property
    def first_features(self) -> list[int]:
        """The index of each column's first feature."""
        return [
            *range(self.n_numbers),
            *accumulate(self.code_counts, initial=self.n_numbers),
        ][:-1]


class TreeArrays(NamedTuple):
    """Trees stored as parallel node arrays plus root indices. Children are at ``child`` and ``child + 1``."""

    root: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    weight: np.ndarray
    share: np.ndarray


# Salts for deriving random keys from a node's key. 0 and 1 are reserved for its left and right child.
_FOR_FEATURES, _FOR_THRESHOLDS = 2, 3


def node_keys(seed: int, tree_ids: Sequence[int], path: str = "") -> np.ndarray:
    """Return each tree's key for the node at an L/R path. The key determines all of that node's random draws."""
    keys = keyed.derive_keys(keyed.seed_key(seed), np.array(tree_ids))
    for side in path:
        keys = keyed.derive_keys(keys, "LR".index(side))
    return keys


def bootstrap_counts(
    root_keys: np.ndarray,
    pattern_keys: np.ndarray,
    n: np.ndarray,
    positives: np.ndarray,
) -> np.ndarray:
    """Return Poisson bootstrap row counts and positive counts for each tree and pattern."""
    keys = root_keys[:, None] ^ pattern_keys
    n_neg, n_pos = (
        keyed.sample_poisson(keyed.derive_keys(keys, y), count)
        for y, count in enumerate([n - positives, positives])
    )
    return np.array([n_pos + n_neg, n_pos])


@lru_cache(maxsize=4)
def _doubled_permutation(n_features: int) -> np.ndarray:
    return np.tile(np.random.default_rng(n_features).permutation(n_features), 2)


def random_feature_ranks(
    keys: np.ndarray, node: np.ndarray, feature: np.ndarray, n_features: int
) -> np.ndarray:
    """Rank features randomly per node, using three rounds of a random rotation and a fixed permutation."""
    keys = keyed.derive_keys(keys, _FOR_FEATURES)
    for rotation in (keyed.derive_keys(keys, np.arange(3)[:, None]) % n_features).view(
        np.int64
    ):
        feature = _doubled_permutation(n_features)[feature + rotation[node]]
    return feature


def draw_threshold_fractions(keys: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Draw the random splitter's thresholds as fractions of each column's range within a node."""
    return keyed.uniform(keyed.derive_keys(keys, column + _FOR_THRESHOLDS))


def goes_right(
    x: np.ndarray,
    row: np.ndarray,
    column: np.ndarray,
    threshold: np.ndarray,
    n_numeric: int,
) -> np.ndarray:
    """Return a mask of rows that exceed a numeric threshold or do not match the split category."""
    value = x.ravel()[row * x.shape[1] + column]
    return (value > threshold) | ((column >= n_numeric) & (value < threshold))


def _impurity(criterion: str, n: np.ndarray, positives: np.ndarray) -> np.ndarray:
    if criterion == "gini":
        return positives * (n - positives) / n
    return -sum(
        count * np.log(np.maximum(count, 1) / n) for count in (positives, n - positives)
    )


def _find_runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys and the run ID of each key."""
    is_start = np.diff(sorted_keys, prepend=-1) != 0
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1


def _factorize(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and inverse indices. Dictionary encoding first keeps the sort small."""
    encoded = pa.array(column).dictionary_encode()
    values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return values, ranks.take(encoded.indices.to_numpy())


class TreeBuilder:
    """Grows trees level by level on the patterns ``x``, using per-node histograms of label counts.

    Within a level, entry i assigns pattern ``row[i]`` to ``node[i]`` with row and positive counts ``counts[:, i]``.
    A bin is a distinct value of one column, and a histogram cell holds the counts for one (node, bin) pair.
    Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction. Each pattern
    is therefore counted a logarithmic number of times, even if a long chain of splits isolates one rare category each.
    """

    def __init__(
        self,
        x: np.ndarray,
        layout: FeatureLayout,
        split_params: SplitParams,
        pruning: PruningParams,
    ):
        self.x = x
        self.layout = layout
        self.growth = split_params
        self.pruning = pruning
        values, ranks = zip(*map(_factorize, x.T))
        sizes = list(map(len, values))
        self.bins = (np.array(ranks) + np.cumsum([0, *sizes[:-1]])[:, None]).astype(
            np.int32
        )
        self.value = np.concatenate(values)
        self.column = np.repeat(np.arange(len(sizes)), sizes)
        self.is_number = self.column < layout.n_numbers
        is_indicator = ~self.is_number & (self.value >= 0)
        self.is_feature = self.is_number | is_indicator
        self.feature = np.array(layout.first_features)[self.column] + np.where(
            is_indicator, self.value, 0
        ).astype(int)

    def grow(
        self, n: np.ndarray, positives: np.ndarray, keys: np.ndarray, resample: bool
    ) -> TreeArrays:
        """Grow one tree per node key. With ``resample``, each uses a bootstrap sample unless that sample is empty."""
        batch_size = max(_PATTERNS_AT_ONCE // len(n), 1)
        levels = []
        roots = []
        pattern_keys = keyed.row_keys(self.x) if resample else None
        for batch_keys in np.split(keys, range(batch_size, len(keys), batch_size)):
            samples = np.repeat(
                np.array([n, positives], float)[:, None], len(batch_keys), axis=1
            )
            if resample:
                resampled = bootstrap_counts(batch_keys, pattern_keys, n, positives)
                samples = np.where(
                    resampled[0].any(axis=1, keepdims=True), resampled, samples
                )
            node_offset = sum(len(level[0]) for level in levels)
            roots.extend(range(node_offset, node_offset + len(batch_keys)))
            levels.extend(self._levels(samples, batch_keys, node_offset))
        return TreeArrays(np.array(roots), *map(np.concatenate, zip(*levels)))

    def _levels(
        self, samples: np.ndarray, keys: np.ndarray, node_offset: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        node, row = np.nonzero(samples[0])
        counts = np.ascontiguousarray(samples[:, node, row])
        entry = np.arange(len(row))
        cells, totals, depth = self._cells(node, row, counts), samples.sum(axis=2), 0
        cells = [
            array.compress(self._is_open(totals, depth)[cells[0]], axis=-1)
            for array in cells
        ]
        while True:
            column = np.full(len(keys), LEAF)
            threshold = np.zeros(len(keys))
            split_bin = np.zeros_like(column)
            left = np.zeros_like(totals)
            if len(cells[0]):
                split, *rules = self._best_splits(*cells, totals, keys)
                split_bin[split], threshold[split], left[:, split] = rules
                column[split] = self.column[split_bin[split]]

            is_split, node_offset = column != LEAF, node_offset + len(keys)
            split = np.flatnonzero(is_split)
            rank = np.cumsum(is_split) - 1
            yield column, threshold, node_offset + 2 * rank, totals[0], totals[
                1
            ] / totals[0]
            if not len(split):
                return
            is_active = is_split.take(node)
            node = rank.take(node[is_active])
            row = row[is_active]
            entry = entry[is_active]
            node = 2 * node + self._goes_right(node, row, split_bin[split])
            totals = np.stack(
                [left[:, split], (totals - left)[:, split]], axis=2
            ).reshape(2, -1)
            keys, depth = (
                keyed.derive_keys(keys[split, None], np.arange(2)).ravel(),
                depth + 1,
            )

            parent, bins, parent_hist = (
                array.compress(is_split[cells[0]], axis=-1) for array in cells
            )
            smaller_child = 2 * np.arange(len(split)) + (
                totals[0, 1::2] < totals[0, ::2]
            )
            selected = np.flatnonzero(
                (np.repeat(smaller_child, 2) == np.arange(len(keys))).take(node)
            )
            parent = rank[parent]
            selected_counts = counts.take(entry[selected], axis=1)
            child = smaller_child[parent]
            child_hist = self._counted(
                parent, bins, node[selected] // 2, row[selected], selected_counts
            )
            cells = (
                np.concatenate([child, child ^ 1]),
                np.tile(bins, 2),
                np.hstack([child_hist, parent_hist - child_hist]),
            )
            active_cells = np.flatnonzero(
                self._is_open(totals, depth).take(cells[0]) & (cells[2][0] > 0)
            )
            cells = [array.take(active_cells, axis=-1) for array in cells]

    def _is_open(self, totals: np.ndarray, depth: int) -> np.ndarray:
        """Return a mask of impure nodes that meet the size and depth limits for splitting."""
        (weight, positives), min_weight = totals, max(
            self.pruning.min_split, 2 * self.growth.min_leaf
        )
        return (
            (0 < positives)
            & (positives < weight)
            & (weight >= min_weight)
            & (depth < self.pruning.max_depth)
        )

    def _goes_right(
        self, node: np.ndarray, row: np.ndarray, split_bin: np.ndarray
    ) -> np.ndarray:
        """Return a mask of entries above their node's split bin (numeric) or outside it (categorical)."""
        column = self.column[split_bin]
        bin_diff = self.bins.take(
            (column * len(self.x)).take(node) + row
        ) - split_bin.astype(np.int32).take(node)
        return (bin_diff > 0) | (
            (bin_diff < 0) & (column >= self.layout.n_numbers).take(node)
        )

    def _counted(
        self,
        cell_node: np.ndarray,
        cell_bin: np.ndarray,
        node: np.ndarray,
        row: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Aggregate the counts of a subset of entries into the given histogram cells."""
        cells = cell_node * len(self.value) + cell_bin
        table_size = (cell_node.max() + 1) * len(self.value)
        keys = (self.bins.take(row, axis=1) + node * len(self.value)).ravel()
        if table_size <= _MAX_TABLED_CELLS:
            lookup = np.empty(table_size, np.int32)
            lookup[cells] = np.arange(len(cells))
            cell_indices = lookup.take(keys).astype(np.intp)
        else:
            order = np.argsort(cells, kind="stable")
            cell_indices = order[np.searchsorted(cells[order], keys)]
        return np.array(
            [
                np.bincount(cell_indices, np.tile(count, len(self.bins)), len(cells))
                for count in counts
            ]
        )

    def _cells(
        self, node: np.ndarray, row: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the node, bin and total counts of each non-empty histogram cell, sorted by node and bin."""
        keys = (self.bins.take(row, axis=1) + node * len(self.value)).ravel()
        is_sparse = (node.max() + 1) * len(self.value) > 8 * len(keys)
        cells, keys = (
            np.unique(keys, return_inverse=True) if is_sparse else (None, keys)
        )
        n, positives = (
            np.bincount(keys, np.tile(count, len(self.bins))) for count in counts
        )
        nonempty = np.flatnonzero(n > 0)
        return *np.divmod(cells if is_sparse else nonempty, len(self.value)), np.array(
            [n[nonempty], positives[nonempty]]
        )

    def _drawn(
        self, node: np.ndarray, bins: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Flag the cells of each node's sampled features, or of its next non-constant feature if all are constant."""
        rank, (starts, run) = random_feature_ranks(
            keys, node, self.feature[bins], self.layout.n_features
        ), _find_runs(node)
        return (rank < self.growth.n_tried) | (
            rank == np.minimum.reduceat(rank, starts)[run]
        )

    def _best_splits(
        self,
        node: np.ndarray,
        bins: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        keys: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return splittable nodes with their best bins, thresholds and left counts. Ties go to the first split."""
        starts, run = _find_runs(node * len(self.bins) + self.column[bins])
        value = self.value[bins]
        is_numeric = self.is_number[bins]
        cumulative = np.cumsum(counts, axis=1)
        left = np.where(
            is_numeric,
            cumulative - (cumulative - counts).take(starts[run], axis=1),
            counts,
        )

        cell = np.flatnonzero(self.is_feature[bins] & (left[0] < totals[0][node]))
        if self.growth.n_tried < self.layout.n_features:
            cell = cell[self._drawn(node[cell], bins[cell], keys)]
        next_value = value[np.minimum(cell + 1, len(value) - 1)]
        if self.growth.splitter == "random":
            low = value[starts]
            high = value[np.r_[starts[1:], len(value)] - 1]
            fraction = draw_threshold_fractions(
                keys[node[starts]], self.column[bins[starts]]
            )
            threshold = ((1 - fraction) * low + fraction * high)[run[cell]]
        else:
            midpoint = value[cell] / 2 + next_value / 2
            threshold = np.where(midpoint < next_value, midpoint, value[cell])
        is_valid = ~is_numeric[cell] | (
            (value[cell] <= threshold) & (threshold < next_value)
        )
        is_valid &= (
            np.minimum(left[0][cell], totals[0][node[cell]] - left[0][cell])
            >= self.growth.min_leaf
        )
        cell, threshold = (
            cell[is_valid],
            np.where(is_numeric[cell], threshold, value[cell])[is_valid],
        )

        node, left = node[cell], left.take(cell, axis=1)
        impurity = sum(
            _impurity(self.growth.criterion, *side)
            for side in (left, totals.take(node, axis=1) - left)
        )
        starts, run = _find_runs(node)
        minima = np.flatnonzero(impurity == np.minimum.reduceat(impurity, starts)[run])
        best = minima[_find_runs(node[minima])[0]]
        return node[best], bins[cell[best]], threshold[best], left[:, best]


def sum_tree_probabilities(
    trees: TreeArrays, x: np.ndarray, n_numeric: int, prunings: Sequence[PruningParams]
) -> np.ndarray:
    """Sum positive-class leaf probabilities across trees for each row and pruning configuration."""
    batch_size = max(_PATTERNS_AT_ONCE // len(trees.root), 1)
    batches = (x[start : start + batch_size] for start in range(0, len(x), batch_size))
    if list(prunings) == [PruningParams(UNLIMITED, 0)]:
        return np.vstack(list(_traverse_unpruned(trees, batches, n_numeric)))
    return np.vstack(
        [_traverse_pruned(trees, batch, n_numeric, prunings) for batch in batches]
    )


def _traverse_unpruned(
    trees: TreeArrays, batches: Iterable[np.ndarray], n_numeric: int
) -> Iterator[np.ndarray]:
    """Score batches without tracking intermediate nodes. Values in a node's range go left; leaves self-loop."""
    is_internal = trees.column != LEAF
    column = np.maximum(trees.column, 0)
    low = np.where(trees.column >= n_numeric, trees.threshold, -np.inf)
    high = np.where(is_internal, trees.threshold, np.inf)
    child = np.where(is_internal, trees.child, np.arange(len(column)))
    for x in batches:
        leaf = np.repeat(trees.root, len(x))
        values = x.ravel()
        active = np.arange(len(leaf))
        while len(active):
            node = leaf[active]
            row_offset = active % len(x) * x.shape[1]
            for _ in range(_LEVELS_AT_ONCE):
                value = values.take(row_offset + column.take(node))
                node = child.take(node) + (
                    (value > high.take(node)) | (value < low.take(node))
                )
            leaf[active] = node
            active = active[is_internal.take(node)]
        yield trees.share[leaf].reshape(len(trees.root), len(x), 1).sum(axis=0)


def _traverse_pruned(
    trees: TreeArrays, x: np.ndarray, n_numeric: int, prunings: Sequence[PruningParams]
) -> np.ndarray:
    max_depths, split_limits = np.array(prunings).T
    min_splits, split_idx = np.unique(split_limits, return_inverse=True)
    node = np.repeat(trees.root, len(x))
    active = np.arange(len(node))
    probs = np.tile(trees.share[node, None], len(min_splits))
    sums, depth = np.zeros((len(x), len(prunings))), 0
    while len(active):
        internal = np.flatnonzero(trees.column[node] != LEAF)
        finished = np.flatnonzero(
            max_depths == depth if len(internal) else max_depths >= depth
        )
        if len(finished):
            sums[:, finished] = probs.reshape(len(trees.root), len(x), -1).sum(axis=0)[
                :, split_idx[finished]
            ]
        active = active[internal]
        node = node[internal]
        depth = depth + 1
        can_split = trees.weight[node, None] >= min_splits
        node = trees.child[node] + goes_right(
            x, active % len(x), trees.column[node], trees.threshold[node], n_numeric
        )
        probs[active] = np.where(
            can_split, trees.share[node, None], probs.take(active, axis=0)
        )
    return sums
