"""Exact path-dependent SHAP values for tree ensembles. Features outside a coalition are marginalized by node cover."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

import numpy as np

from boostframe.ensemble import Ensemble, Tree
from boostframe.kernels.matrices import to_feature_major

# Precompute all outcomes when a tree has at most this many splits, or a leaf's path at most this many features.
TABULATED_CHOICES = 8


class ShapExplainer:
    """Decomposes one class's margin into a bias and per-feature contributions."""

    def __init__(self, ensemble: Ensemble, class_no: int):
        self.header = ensemble.header
        self.games = [
            _TreeExplainer(tree) for tree in ensemble.trees if tree.class_no == class_no
        ]
        self.bias = self.header.base_margin + sum(
            explainer.expected_value for explainer in self.games
        )

    def contributions(self, matrix: np.ndarray) -> np.ndarray:
        features = to_feature_major(
            matrix, self.header.missing_value, self.header.double_precision
        )
        totals = np.zeros(features.shape)
        for explainer in self.games:
            for feature_no, contribution in explainer.shares(features).items():
                totals[feature_no] += contribution
        return totals.T

    def bias_and_contributions(self, matrix: np.ndarray) -> np.ndarray:
        return np.insert(self.contributions(matrix), 0, self.bias, axis=1)


class _TreeExplainer:
    """Computes one tree's SHAP values by summing the contributions of its leaves."""

    def __init__(self, tree: Tree):
        self.splits = tree.splits
        self.leaves = [
            _LeafExplainer(tree, node_no, path)
            for node_no, path in tree.paths()
            if tree.nodes[node_no].is_leaf
        ]
        self.expected_value = sum(
            leaf.value * float(leaf.cover_shares.prod()) for leaf in self.leaves
        )
        self.table = None
        if len(self.splits) <= TABULATED_CHOICES:
            self.table = self._solve(
                dict(zip(self.splits, _boolean_combinations(len(self.splits))))
            )

    def shares(self, features: np.ndarray) -> dict[int, np.ndarray]:
        goes_left = {}
        for node_no, split in self.splits.items():
            values = features[split.feature_no]
            threshold = features.dtype.type(split.threshold)
            goes_left[node_no] = (
                ~(values > threshold) if split.missing_left else values <= threshold
            )
        if self.table is None:
            return self._solve(goes_left)
        bitmasks = _encode_bitmask(goes_left.values())
        return {
            feature_no: column.take(bitmasks, mode="wrap")
            for feature_no, column in self.table.items()
        }

    def _solve(self, goes_left: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        totals = defaultdict(float)
        for leaf in self.leaves:
            for feature_no, contribution in zip(leaf.turns, leaf.shares(goes_left)):
                totals[feature_no] += contribution
        return totals


class _LeafExplainer:
    """Computes one leaf's SHAP values, modeling its output as its value times one factor per feature on its path.

    For a feature in the coalition, the factor is 1 if the vector satisfies that feature's path conditions and 0
    otherwise. For any other feature, it is the fraction of the cover that satisfies them.
    """

    def __init__(self, tree: Tree, node_no: int, path: Iterable[tuple[int, bool]]):
        self.value = tree.nodes[node_no].leaf_value
        self.turns = {}
        cover_shares = {}
        for split_no, went_left in path:
            split = tree.nodes[split_no]
            left = tree.nodes[split.left_no].cover
            right = tree.nodes[split.right_no].cover
            cover_share = (
                (left if went_left else right) / (left + right) if left + right else 0.5
            )
            self.turns.setdefault(split.feature_no, []).append((split_no, went_left))
            cover_shares[split.feature_no] = (
                cover_shares.get(split.feature_no, 1.0) * cover_share
            )
        self.cover_shares = np.array(list(cover_shares.values()))[:, None]
        self.table = (
            self._solve(_boolean_combinations(len(self.turns)))
            if len(self.turns) <= TABULATED_CHOICES
            else None
        )

    def shares(self, goes_left: Mapping[int, np.ndarray]) -> Iterable[np.ndarray]:
        on_path = [
            reduce(and_, (goes_left[split_no] == left for split_no, left in conditions))
            for conditions in self.turns.values()
        ]
        if self.table is None:
            return self._solve(np.array(on_path))
        bitmasks = _encode_bitmask(on_path)
        return (column.take(bitmasks, mode="wrap") for column in self.table)

    def _solve(self, on_path: np.ndarray) -> np.ndarray:
        """Compute Shapley values via Owen's integral; Gauss-Legendre quadrature is exact for its polynomial integrand."""
        deltas = on_path - self.cover_shares
        integrals = np.zeros(on_path.shape)
        points, weights = np.polynomial.legendre.leggauss(len(on_path) // 2 + 1)
        factors = self.cover_shares[..., None] + deltas[..., None] * (points + 1) / 2
        for index in range(len(on_path)):
            leave_one_out_product = np.delete(factors, index, axis=0).prod(axis=0)
            integrals[index] = (leave_one_out_product * weights).sum(axis=1) / 2
        return self.value * deltas * integrals


def _boolean_combinations(count: int) -> np.ndarray:
    """Return all combinations of `count` booleans; column c holds the combination with bitmask c."""
    return np.arange(1 << count) >> np.arange(count)[:, None] & 1 == 1


def _encode_bitmask(choices: Iterable[np.ndarray]) -> np.ndarray:
    return np.intp(
        sum(choice.view(np.uint8) * (1 << bit) for bit, choice in enumerate(choices))
    )
