"""Tree ensemble inference and exact Shapley values for a single Arrow batch."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

# Contributions below this are rounding noise, and are zeroed to avoid reporting a spurious sign.
NOISE_TOLERANCE = 1e-14
_DECISIONS_PER_INT = 30
# Lookup tables store one bit per leaf. Above these word limits (mean per tree, or total), fall back to tree traversal.
_WORD = 64
MAX_WORDS_PER_TREE = 5
MAX_TABLE_WORDS = 2_000_000
# Sized to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 15


class TreeEnsemble:
    """A bundle's tree nodes stored as flat arrays. Inputs are matrices with one column per entry in `features`."""

    def __init__(self, nodes: pd.DataFrame, features: Sequence[str]):
        nodes = nodes.sort_values(["tree_id", "node_id"])
        node_index = pd.MultiIndex.from_frame(nodes[["tree_id", "node_id"]])

        def get_child_indices(child_column: str) -> np.ndarray:
            """Map child IDs to flat array indices. Leaves point to themselves."""
            child_ids = nodes[child_column].fillna(nodes["node_id"]).astype("int32")
            return node_index.get_indexer(
                pd.MultiIndex.from_arrays([nodes["tree_id"], child_ids])
            )

        self.width = len(features)
        self._roots = np.flatnonzero(nodes["node_id"] == 0)
        self._feature = pd.Index(features).get_indexer(nodes["feature"])
        self._children = np.column_stack(
            [get_child_indices("left_id"), get_child_indices("right_id")]
        )
        self._threshold = nodes["threshold"].to_numpy(float)
        self._value = nodes["leaf_value"].to_numpy(float)
        self._cover = nodes["cover"].to_numpy(float)

    def leaf_sums(self, rows: np.ndarray) -> np.ndarray:
        """Return the sum of the leaf values reached by each row."""
        return self._look_up(rows) if self._leaf_tables else self._descend(rows)

    @cached_property
    def _leaf_tables(self) -> tuple[list[tuple], np.ndarray] | None:
        """Per-feature lookup tables (thresholds and a bitmask of reachable leaves per bin), plus the leaf values."""
        split_features = np.unique(self._feature[self._feature >= 0])
        leaves = np.flatnonzero(self._feature < 0)
        thresholds = {
            feature: np.unique(self._threshold[self._feature == feature])
            for feature in split_features
        }
        leaves_per_tree = np.diff(
            np.searchsorted(leaves, self._roots), append=len(leaves)
        )
        words_per_tree = -(-leaves_per_tree // _WORD)
        table_words = words_per_tree.sum() * sum(
            len(bin_edges) + 1 for bin_edges in thresholds.values()
        )
        if (
            not 0 < table_words <= MAX_TABLE_WORDS
            or words_per_tree.mean() > MAX_WORDS_PER_TREE
        ):
            return None
        padding = _WORD * words_per_tree - leaves_per_tree
        bit_positions = np.arange(len(leaves)) + np.repeat(
            padding.cumsum() - padding, leaves_per_tree
        )
        # A word with no bits set indexes the extra last column, which is zero.
        leaf_values = np.zeros((words_per_tree.sum(), _WORD + 1))
        leaf_values[np.divmod(bit_positions, _WORD)] = self._value[leaves]
        tables = []
        for feature, bin_edges in thresholds.items():
            (first_bin, last_bin), bins = (
                self._stretches(feature, bin_edges)[:, leaves],
                np.arange(len(bin_edges) + 1)[:, None],
            )
            reachable = np.zeros((len(bins), _WORD * len(leaf_values)), bool)
            reachable[:, bit_positions] = (first_bin <= bins) & (bins <= last_bin)
            tables.append(
                (
                    feature,
                    bin_edges,
                    np.packbits(reachable, axis=1, bitorder="little").view("<u8"),
                )
            )
        return tables, leaf_values

    def _stretches(self, feature: int, bin_edges: np.ndarray) -> np.ndarray:
        """Return the first and last bin of `feature` from which each node is reachable."""
        first_bin = np.zeros(len(self._feature), int)
        last_bin = np.full(len(self._feature), -1)
        frontier = self._roots
        last_bin[frontier] = len(bin_edges)
        while len(frontier := frontier[self._feature[frontier] >= 0]):
            children = self._children[frontier]
            splits = frontier[self._feature[frontier] == feature]
            first_bin[children], last_bin[children] = (
                first_bin[frontier, None],
                last_bin[frontier, None],
            )
            (left, right), split_bin = self._children[splits].T, np.searchsorted(
                bin_edges, self._threshold[splits]
            )
            last_bin[left], first_bin[right] = np.minimum(
                last_bin[splits], split_bin
            ), np.maximum(first_bin[splits], split_bin + 1)
            frontier = children.ravel()
        return np.stack([first_bin, last_bin])

    def _look_up(self, rows: np.ndarray) -> np.ndarray:
        """Score rows by intersecting per-feature bitmasks to find one leaf per tree. Missing values always go left."""
        tables, leaf_values = self._leaf_tables
        lookups = [
            (
                masks,
                np.where(
                    np.isnan(rows[:, feature]),
                    0,
                    np.searchsorted(bin_edges, rows[:, feature], side="right"),
                ),
            )
            for feature, bin_edges, masks in tables
        ]
        total = np.zeros(len(rows))
        word_offsets = np.arange(0, leaf_values.size, _WORD + 1)
        batch_size = max(_WORDS_PER_BATCH // len(leaf_values), 1)
        for start in range(0, len(rows), batch_size):
            feature_masks = (
                masks.take(bins[start : start + batch_size], axis=0)
                for masks, bins in lookups
            )
            leaf_masks = next(feature_masks)
            for masks in feature_masks:
                leaf_masks &= masks
            # cumsum adds trees in order, so floating-point rounding matches `_descend` exactly.
            total[start : start + batch_size] += leaf_values.take(
                word_offsets + np.bitwise_count(leaf_masks - 1)
            ).cumsum(axis=1)[:, -1]
        return total

    def _descend(self, rows: np.ndarray) -> np.ndarray:
        """Score rows with a vectorised, level-by-level traversal of each tree."""
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * self.width
        children = self._children.ravel()
        total = np.zeros(len(rows))
        for root in self._roots:
            nodes = np.full(len(rows), root)
            while (feature := self._feature[nodes]).max(initial=-1) >= 0:
                nodes = children[
                    2 * nodes
                    + (flat_values[row_offsets + feature] >= self._threshold[nodes])
                ]
            total += self._value[nodes]
        return total

    def expected_sum(self) -> float:
        """Return the ensemble's expected output when no feature is known (the SHAP base value)."""
        empty_rows = np.empty((0, self.width))
        leaves = (
            leaf for root in self._roots for leaf in self._leaves(root, empty_rows)
        )
        return float(
            sum(
                value * np.prod([cover_fraction for cover_fraction, _ in path.values()])
                for value, path in leaves
            )
        )

    def shapley_values(self, rows: np.ndarray) -> np.ndarray:
        """Return Shapley values per row and feature, marginalising unknown features by node cover."""
        points, weights = np.polynomial.legendre.leggauss((self.width + 1) // 2)
        column_major = np.asfortranarray(rows)
        total = np.zeros(rows.shape)
        for root, end in zip(self._roots, [*self._roots[1:], len(self._feature)]):
            unique_indices, group_ids = self._kinds_of_row(
                root + np.flatnonzero(self._feature[root:end] >= 0), column_major
            )
            total += self._tree_shapley(
                root, rows[unique_indices], (points + 1) / 2, weights / 2
            )[group_ids]
        return np.where(np.abs(total) < NOISE_TOLERANCE, 0.0, total)

    def _kinds_of_row(
        self, splits: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group rows by split decisions, which determine their Shapley values. Return one row index per group and each row's group."""
        decisions = np.zeros(len(rows), dtype=np.int64)
        for count, split in enumerate(splits, 1):
            decisions = 2 * decisions + (
                rows[:, self._feature[split]] < self._threshold[split]
            )
            if count % _DECISIONS_PER_INT == 0:
                decisions = np.unique(decisions, return_inverse=True)[1]
        return np.unique(decisions, return_index=True, return_inverse=True)[1:]

    def _leaves(self, root: int, rows: np.ndarray) -> Iterator[tuple[float, dict]]:
        """Yield each leaf's value and, per feature on its path, the cover fraction and a mask of rows satisfying its splits."""
        stack = [(root, {})]
        while stack:
            node, path = stack.pop()
            feature = self._feature[node]
            children = self._children[node]
            if feature < 0:
                yield self._value[node], path
                continue
            cover_fraction, row_mask = path.get(feature, (1.0, True))
            goes_left = rows[:, feature] < self._threshold[node]
            covers = self._cover[children]
            for child, child_fraction, branch_mask in zip(
                children, covers / covers.sum(), (goes_left, ~goes_left)
            ):
                stack.append(
                    (
                        child,
                        {
                            **path,
                            feature: (
                                cover_fraction * child_fraction,
                                row_mask & branch_mask,
                            ),
                        },
                    )
                )

    def _tree_shapley(
        self, root: int, rows: np.ndarray, points: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute Shapley values for one tree.

        The probability of reaching a leaf is a product with one factor per feature: `row_mask` if the
        feature is known, else `cover_fraction`. In this product game, a feature's Shapley value is
        (row_mask - cover_fraction) times the integral, over t from 0 to 1, of the other features' factors
        linearly interpolated by t. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
        """
        contributions = np.zeros((self.width, len(rows)))
        for leaf_value, path in self._leaves(root, rows):
            if not path:
                continue
            # Contributions depend only on which features' splits a row satisfies, so compute each distinct pattern once.
            row_patterns = sum(
                row_mask * (1 << bit) for bit, (_, row_mask) in enumerate(path.values())
            )
            patterns = np.flatnonzero(np.bincount(row_patterns))
            cover_fractions = np.array(
                [cover_fraction for cover_fraction, _ in path.values()]
            )[:, None]
            deltas = (patterns >> np.arange(len(path))[:, None] & 1) - cover_fractions
            factors = cover_fractions + deltas * points[:, None, None]
            integrals = (
                weights[:, None, None] * factors.prod(axis=1, keepdims=True) / factors
            ).sum(axis=0)
            pattern_contributions = np.empty((len(path), 1 << len(path)))
            pattern_contributions[:, patterns] = leaf_value * deltas * integrals
            contributions[list(path)] += pattern_contributions.take(
                row_patterns, axis=1
            )
        return np.ascontiguousarray(contributions.T)
