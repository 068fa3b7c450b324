"""Grows one tree from the histograms that training passes return."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from boostframe.ensemble import Node, Tree
from boostframe.kernels.pairs import Cuts, bin_count, left_bin_mask
from boostframe.training.binning import to_binned_tree
from boostframe.training.settings import TIE_TOLERANCE, Settings

# Joint histograms over feature pairs grow two levels in one pass. They are used within these limits on the number
# of features and sums per tree; beyond that, a second pass is cheaper.
PAIRED_FEATURES = 10
PAIRED_SUMS = 1 << 17


class TreeGrower:
    """Grows a tree by alternating `probe` and `grow` until no node is open. Node k has children 2k + 1 and 2k + 2."""

    def __init__(self, round_no: int, class_no: int, cuts: Cuts, settings: Settings):
        self.tree = Tree(round_no, class_no, {0: Node()})
        self.open_nodes = [0]
        self._cuts, self._settings = cuts, settings
        rng = np.random.default_rng([settings.seed, round_no, class_no])
        self.offered = _sample_features(
            rng, range(len(cuts)), settings.colsample_bytree
        )
        self._offered_at = [
            _sample_features(rng, self.offered, settings.colsample_bylevel)
            for _ in range(settings.max_depth)
        ]
        self._probed = []
        self._views = []
        self.probe_size = 0

    def probe(self, sums_budget: int) -> tuple:
        """Build a histogram request for as many of the shallowest open nodes as fit in `sums_budget` (at least one)."""
        depth = _depth(self.open_nodes[0])
        level_nodes = [
            node_no for node_no in self.open_nodes if _depth(node_no) == depth
        ]
        self._views = [(feature_no,) for feature_no in self._offered_at[depth]]
        if depth + 1 < self._settings.max_depth:
            features = sorted({*self._offered_at[depth], *self._offered_at[depth + 1]})
            if 2 <= len(features) <= PAIRED_FEATURES:
                pairs = list(combinations(features, 2))
                if len(level_nodes) * self._node_size(pairs) <= min(
                    sums_budget, PAIRED_SUMS
                ):
                    self._views = pairs
        self._probed = level_nodes[
            : max(1, sums_budget // self._node_size(self._views))
        ]
        self.probe_size = len(self._probed) * self._node_size(self._views)
        leaf_indices = {
            node_no: leaf_idx for leaf_idx, node_no in enumerate(self._probed)
        }
        return (
            self.tree.class_no,
            to_binned_tree(self.tree.nodes, self._cuts, leaf_indices),
            len(leaf_indices),
            self._views,
        )

    def grow(self, sums: np.ndarray) -> None:
        """Finalize each probed node as a split or a leaf. With joint histograms, finalize its children too."""
        histograms, offset = {}, 0
        for feature_group in self._views:
            shape = (2, len(self._probed), *map(self._bin_count, feature_group))
            histograms[feature_group] = sums[
                offset : offset + math.prod(shape)
            ].reshape(shape)
            offset += math.prod(shape)
        for index, node_no in enumerate(self._probed):
            node_histograms = {
                feature_group: histogram[:, index]
                for feature_group, histogram in histograms.items()
            }
            if len(self._views[0]) == 1:
                self._settle(
                    node_no,
                    {
                        feature_no: histogram
                        for (feature_no,), histogram in node_histograms.items()
                    },
                )
            else:
                self._settle_two_levels(node_no, node_histograms)

    def _settle_two_levels(
        self, node_no: int, joint_histograms: dict[tuple[int, int], np.ndarray]
    ) -> None:
        joint_histograms |= {
            (second, first): joint.swapaxes(1, 2)
            for (first, second), joint in joint_histograms.items()
        }
        joint_by_feature = {
            first: joint for (first, _), joint in joint_histograms.items()
        }
        marginal_histograms = {
            feature_no: joint.sum(axis=2)
            for feature_no, joint in joint_by_feature.items()
        }
        node = self._settle(node_no, marginal_histograms)
        if node.is_leaf:
            return
        left_mask = left_bin_mask(node, self._cuts)
        for child_no, bin_mask in (
            (node.left_no, left_mask),
            (node.right_no, ~left_mask),
        ):
            child_histograms = {
                second: joint[:, bin_mask].sum(axis=1)
                for (first, second), joint in joint_histograms.items()
                if first == node.feature_no
            }
            self._settle(
                child_no,
                {
                    **child_histograms,
                    node.feature_no: marginal_histograms[node.feature_no] * bin_mask,
                },
            )

    def _settle(self, node_no: int, histograms: Mapping[int, np.ndarray]) -> Node:
        """Finalize the node as a split, or as a leaf if it has no valid split."""
        nodes = self.tree.nodes
        features = self._offered_at[_depth(node_no)]
        self.open_nodes.remove(node_no)
        total = histograms[features[0]].sum(axis=1)
        split = _find_best_split(
            [histograms[feature_no] for feature_no in features], total, self._settings
        )
        if split is None:
            nodes[node_no] = self._leaf(total)
            return nodes[node_no]

        feature_no = features[split.position]
        left_no = 2 * node_no + 1
        right_no = 2 * node_no + 2
        nodes[left_no], nodes[right_no] = self._leaf(split.left), self._leaf(
            split.right
        )
        nodes[node_no] = Node(
            feature_no=feature_no,
            threshold=self._cuts[feature_no][split.cut_no],
            missing_left=split.missing_left,
            left_no=left_no,
            right_no=right_no,
            gain=split.gain,
            cover=float(total[1]),
        )
        if _depth(left_no) < self._settings.max_depth:
            self.open_nodes += [left_no, right_no]
        return nodes[node_no]

    def _leaf(self, sums: np.ndarray) -> Node:
        return Node(leaf_value=self._settings.leaf_value(*sums), cover=float(sums[1]))

    def _bin_count(self, feature_no: int) -> int:
        return bin_count(self._cuts[feature_no])

    def _node_size(self, feature_groups: Sequence[tuple[int, ...]]) -> int:
        return 2 * sum(
            math.prod(map(self._bin_count, feature_group))
            for feature_group in feature_groups
        )


class _Split(NamedTuple):
    position: int
    cut_no: int
    missing_left: bool
    gain: float
    left: np.ndarray
    right: np.ndarray


def _find_best_split(
    histograms: Sequence[np.ndarray], total: np.ndarray, settings: Settings
) -> _Split | None:
    """Return the highest-gain valid split, or None. Ties are broken by first feature, lowest cut, then missing left."""
    # Axes: derivative, feature, bin. `left` and `right` add a trailing axis for the missing-value direction.
    padded = np.zeros(
        (2, len(histograms), max(histogram.shape[1] for histogram in histograms))
    )
    is_candidate = np.zeros((len(histograms), padded.shape[2] - 2, 1), bool)
    for position, histogram in enumerate(histograms):
        padded[:, position, : histogram.shape[1]] = histogram
        # Skip cuts whose bin is empty, since they duplicate another cut's split.
        is_candidate[position, : histogram.shape[1] - 2, 0] = histogram[1, 1:-1] > 0
    missing = padded[..., :1]
    below = padded[..., 1:-1].cumsum(2)
    above = padded[..., :1:-1].cumsum(2)[..., ::-1]
    left = np.stack([below + missing, below], axis=3)
    right = np.stack([above, above + missing], axis=3)
    gains = (
        settings.node_score(*left)
        + settings.node_score(*right)
        - settings.node_score(*total)
    ) / 2

    min_hessian = np.minimum(left[1], right[1])
    is_valid = (
        is_candidate
        & (min_hessian >= settings.min_child_weight)
        & (min_hessian > 0)
        & (gains > settings.gamma)
    )
    if not is_valid.any():
        return None
    is_near_best = is_valid & (gains >= gains[is_valid].max() * (1 - TIE_TOLERANCE))
    position, cut_no, missing_side = best_idx = np.unravel_index(
        is_near_best.argmax(), gains.shape
    )
    return _Split(
        position,
        cut_no,
        bool(missing_side == 0),
        float(gains[best_idx]),
        left[:, *best_idx],
        right[:, *best_idx],
    )


def _depth(node_no: int) -> int:
    return (node_no + 1).bit_length() - 1


def _sample_features(
    rng: np.random.Generator, features: Sequence[int], fraction: float
) -> list[int]:
    if fraction == 1:
        return list(features)
    sample_size = max(1, math.floor(round(fraction * len(features), 9)))
    return sorted(rng.choice(features, sample_size, replace=False).tolist())
