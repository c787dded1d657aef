"""Histogram-based decision tree over binned games: traversal, histogram building and level-wise growth.

``codes`` has one column per game, holding the bin index of each numeric feature followed by the two team indices.
A single histogram over team indices covers all one-hot team features of a side. Histogram entries are complex numbers,
so one addition updates two statistics: the real part is the sample count and the imaginary part is the target sum.
"""

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np

from moundcast.models.compact import FeatureLayout

NUM_BINS = 32

# Up to this depth, a vectorized byte comparison at every node is faster than traversing each sample's path.
_COMPARED_LEVELS = 5

# Above this node count, a joint histogram of two features no longer fits in the CPU cache.
_MAX_NODES_FOR_PAIRS = 16

# A block's ``codes``, its sampled game indices, each sample's histogram index, and each sample's statistics.
SampledBlock = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def get_code_dtype(layout: FeatureLayout) -> np.dtype:
    """Return the smallest unsigned dtype that fits every code and leaves its maximum value free as a sentinel."""
    return np.min_scalar_type(max(NUM_BINS, layout.home, layout.away) + 1)


def _compute_split_gain(
    right: np.ndarray, total: np.ndarray, min_samples_leaf: float
) -> np.ndarray:
    """Compute a split's reduction in squared error, which is proportional to its Gini gain for binary targets."""
    left = total - right
    is_valid = np.minimum(left.real, right.real) >= max(min_samples_leaf, 1)
    numerator = (right.imag * left.real - left.imag * right.real) ** 2
    return np.divide(
        numerator,
        total.real * left.real * right.real,
        out=np.zeros(right.shape),
        where=is_valid,
    )


def _gather_node_codes(
    codes: np.ndarray,
    feature_offsets: np.ndarray,
    nodes: np.ndarray,
    sample_idx: np.ndarray,
) -> np.ndarray:
    """Gather each sample's code for its node's feature. ``feature_offsets`` maps nodes to flat offsets in ``codes``."""
    flat_idx = feature_offsets.take(nodes)
    flat_idx += sample_idx
    return codes.take(flat_idx)


class Tree(NamedTuple):
    """Array-backed binary tree. A sample goes right (``child + 1``) if its code in ``column`` is between ``low`` and
    ``low + span``, and left (``child``) otherwise. Leaves point to themselves. Nodes from ``first_open`` onward are
    open, meaning they can still be split.
    """

    column: np.ndarray
    low: np.ndarray
    span: np.ndarray
    child: np.ndarray
    mean: np.ndarray
    depth: int = 0
    first_open: int = 0

    @classmethod
    def leaves(cls, dtype: np.dtype, start: int = 0, num_nodes: int = 1) -> "Tree":
        """Create leaf nodes for codes of type ``dtype``. Defaults to a single root node."""
        sentinels = np.full(num_nodes, np.iinfo(dtype).max, dtype)
        node_ids = np.arange(start, start + num_nodes, dtype=np.int32)
        return cls(
            np.zeros(num_nodes, np.int32),
            sentinels,
            np.zeros(num_nodes, dtype),
            node_ids,
            np.zeros(num_nodes),
        )

    @property
    def open_nodes(self) -> int:
        """Number of nodes in the last level that can still be split."""
        return len(self.child) - self.first_open

    def _nodes_below(self, codes: np.ndarray, node: int, levels: int) -> np.ndarray:
        """Return the node each sample reaches ``levels`` below ``node``. Near the root, node IDs fit in a byte."""
        child = self.child.item(node)
        if not levels or child == node:
            return np.uint8(node)
        column = codes[self.column.item(node)]
        low = self.low[node]
        goes_right = (column >= low if self.span.item(node) else column == low).view(
            np.uint8
        )
        if levels == 1:
            return np.add(goes_right, child, out=goes_right)
        left = self._nodes_below(codes, child, levels - 1)
        goes_right *= self._nodes_below(codes, child + 1, levels - 1) - left
        return np.add(goes_right, left, out=goes_right)

    def nodes_of(
        self, codes: np.ndarray, sample_idx: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf node ID of each sample in ``sample_idx``, which defaults to the whole block."""
        nodes = self._nodes_below(codes, 0, min(int(self.depth), _COMPARED_LEVELS))
        nodes = nodes if nodes.ndim else np.full(codes.shape[1], nodes)
        nodes = (nodes if sample_idx is None else nodes.take(sample_idx)).astype(
            np.intp
        )
        if self.depth > _COMPARED_LEVELS:
            sample_idx = np.arange(codes.shape[1]) if sample_idx is None else sample_idx
            feature_offsets = self.column.astype(np.intp) * codes.shape[1]
            child = self.child.astype(np.intp)
            for _ in range(_COMPARED_LEVELS, self.depth):
                # Codes are unsigned, so a code below ``low`` wraps around to a value larger than any span.
                deltas = _gather_node_codes(
                    codes, feature_offsets, nodes, sample_idx
                ) - self.low.take(nodes)
                goes_right = deltas <= self.span.take(nodes)
                nodes = child.take(nodes)
                nodes += goes_right
        return nodes

    def predict(self, codes: np.ndarray, weight: float = 1.0) -> np.ndarray:
        """Return the mean target of each sample's leaf, scaled by ``weight``."""
        return (weight * self.mean).take(self.nodes_of(codes))

    def _make_leaves(self, nodes: np.ndarray) -> None:
        self.child[nodes], self.low[nodes], self.span[nodes] = (
            nodes,
            np.iinfo(self.low.dtype).max,
            0,
        )

    def cut(self, depth: int) -> "Tree":
        """Return a copy of the tree truncated to ``depth`` levels, with no open nodes."""
        tree = Tree(*map(np.copy, self[:5]), min(depth, self.depth), len(self.child))
        level = np.array([0])
        for _ in range(tree.depth):
            left = self.child[level][self.child[level] != level]
            level = np.append(left, left + 1)
        tree._make_leaves(level)
        return tree

    def pruned(self) -> "Tree":
        """Merge sibling leaves that predict the same class, as Spark ML does for classification trees."""
        tree = Tree(*map(np.copy, self[:5]), *self[5:])
        home_wins = self.mean > 0.5
        for _ in range(self.depth):
            is_leaf = tree.child == np.arange(len(tree.child))
            parents = np.flatnonzero(~is_leaf)
            left = tree.child[~is_leaf]
            tree._make_leaves(
                parents[
                    is_leaf[left]
                    & is_leaf[left + 1]
                    & (home_wins[left] == home_wins[left + 1])
                ]
            )
        return tree

    def grown(
        self,
        layout: FeatureLayout,
        feature_mask: np.ndarray,
        histograms: np.ndarray,
        min_samples_leaf: float,
    ) -> tuple["Tree", np.ndarray]:
        """Split each open node on its best feature in ``feature_mask``, subject to ``min_samples_leaf``.

        ``histograms`` uses the ``build_selected_histograms`` layout. Also returns each new sibling pair's sample counts.
        """
        numeric_idx = np.nonzero(feature_mask[:, : layout.values])
        team_idx = np.nonzero(feature_mask[:, layout.values :])
        totals, by_bin, by_team = np.split(
            histograms, np.cumsum([len(feature_mask), NUM_BINS * len(numeric_idx[0])])
        )
        right_by_bin = totals[numeric_idx[0], None] - by_bin.reshape(
            -1, NUM_BINS
        ).cumsum(axis=1)
        best_bins = _compute_split_gain(
            right_by_bin, totals[numeric_idx[0], None], min_samples_leaf
        ).argmax(axis=1)
        team_codes = np.r_[1 : layout.home + 1, 1 : layout.away + 1]

        nodes = np.append(numeric_idx[0], team_idx[0])
        right = np.append(
            right_by_bin[np.arange(len(right_by_bin)), best_bins], by_team
        )
        columns = np.append(
            numeric_idx[1], layout.values + (team_idx[1] >= layout.home)
        )
        thresholds = np.append(best_bins + 1, team_codes[team_idx[1]])
        gains = _compute_split_gain(right, totals[nodes], min_samples_leaf)
        ranked = np.lexsort((-gains, nodes))
        best = ranked[(np.diff(nodes[ranked], prepend=-1) > 0) & (gains[ranked] > 0)]

        child_stats = np.column_stack([totals[nodes[best]] - right[best], right[best]])
        num_nodes = len(self.child)
        new_leaves = self.leaves(self.low.dtype, num_nodes, child_stats.size)._replace(
            mean=(child_stats.imag / child_stats.real).ravel()
        )
        tree = Tree(*map(np.append, self[:5], new_leaves), self.depth + 1, num_nodes)
        parents = self.first_open + nodes[best]
        tree.mean[self.first_open : num_nodes] = totals.imag / np.maximum(
            totals.real, 1
        )
        tree.column[parents], tree.low[parents], tree.child[parents] = (
            columns[best],
            thresholds[best],
            new_leaves.child[::2],
        )
        tree.span[parents] = NUM_BINS * (columns[best] < layout.values)
        return tree, child_stats.real


def build_selected_histograms(
    layout: FeatureLayout,
    feature_mask: np.ndarray,
    blocks: Iterable[SampledBlock],
    dtype: type = complex,
) -> np.ndarray:
    """Build flat histograms for ``feature_mask``: node totals, then numeric bins, then teams, each ordered by node."""
    numeric_mask, team_mask = np.split(feature_mask, [layout.values], axis=1)
    feature_counts = numeric_mask.sum(axis=1)
    # Each pass accumulates one numeric feature per node. Results for nodes with no features left are discarded.
    is_active = np.arange(feature_counts.max()) < feature_counts[:, None]
    columns = np.argsort(~numeric_mask, axis=1, kind="stable").T.copy()
    active_counts = is_active.sum(axis=0)
    by_pass = np.zeros((feature_counts.max(), len(feature_mask), NUM_BINS), dtype)
    home, away = (
        np.zeros((len(feature_mask), num_teams + 1), dtype) for num_teams in layout[1:]
    )
    for codes, sample_idx, nodes, stats in blocks:
        np.add.at(
            home.ravel(),
            (
                nodes * home.shape[1] + codes[-2].take(sample_idx)
                if layout.home
                else nodes
            ),
            stats,
        )
        if layout.away:
            np.add.at(
                away.ravel(), nodes * away.shape[1] + codes[-1].take(sample_idx), stats
            )
        num_retained = len(feature_mask)
        node_offsets = nodes * NUM_BINS
        for pass_idx, histogram in enumerate(by_pass):
            if 2 * active_counts[pass_idx] <= num_retained:
                num_retained = active_counts[pass_idx]
                active_idx = np.flatnonzero((feature_counts > pass_idx).take(nodes))
                sample_idx = sample_idx.take(active_idx)
                nodes = nodes.take(active_idx)
                stats = stats.take(active_idx)
                node_offsets = nodes * NUM_BINS
            np.add.at(
                histogram.ravel(),
                node_offsets
                + _gather_node_codes(
                    codes, columns[pass_idx] * codes.shape[1], nodes, sample_idx
                ),
                stats,
            )
    by_team = np.hstack([home[:, 1:], away[:, 1:]])
    return np.concatenate(
        [
            home.sum(axis=1),
            by_pass.swapaxes(0, 1)[is_active].ravel(),
            by_team[team_mask],
        ]
    )


def build_all_histograms(
    layout: FeatureLayout, num_nodes: int, blocks: Iterable[SampledBlock]
) -> np.ndarray:
    """Build the histogram of every feature for each of ``num_nodes`` nodes.

    Numeric features are paired in a joint histogram and recovered from its marginals, so one addition updates both.
    """
    num_pairs = layout.values // 2 if num_nodes <= _MAX_NODES_FOR_PAIRS else 0
    widths = [
        *[NUM_BINS**2] * num_pairs,
        *[NUM_BINS] * (layout.values - 2 * num_pairs),
        layout.home + 1,
        layout.away + 1,
    ]
    histograms = [np.zeros((num_nodes, width), complex) for width in widths]
    for codes, sample_idx, nodes, stats in blocks:
        joint_codes = (
            codes[2 * pair] * np.uint16(NUM_BINS) + codes[2 * pair + 1]
            for pair in range(num_pairs)
        )
        node_offsets = {width: nodes * width for width in set(widths)}
        for histogram, width, column in zip(
            histograms, widths, chain(joint_codes, codes[2 * num_pairs :])
        ):
            np.add.at(
                histogram.ravel(), node_offsets[width] + column.take(sample_idx), stats
            )
    marginals = [
        histogram.reshape(num_nodes, NUM_BINS, NUM_BINS).sum(axis=axis)
        for histogram in histograms[:num_pairs]
        for axis in (2, 1)
    ]
    return np.hstack([*marginals, *histograms[num_pairs:]])


def select_histograms(
    layout: FeatureLayout, feature_mask: np.ndarray, histograms: np.ndarray
) -> np.ndarray:
    """Convert ``build_all_histograms`` output to the ``build_selected_histograms`` layout for ``feature_mask``."""
    by_bin, home, away = np.split(
        histograms, np.cumsum([NUM_BINS * layout.values, layout.home + 1]), axis=1
    )
    by_bin = by_bin.reshape(len(histograms), layout.values, NUM_BINS)
    by_team = np.hstack([home[:, 1:], away[:, 1:]])
    numeric_mask, team_mask = np.split(feature_mask, [layout.values], axis=1)
    return np.concatenate(
        [home.sum(axis=1), by_bin[numeric_mask].ravel(), by_team[team_mask]]
    )
